"""Training-data preparation on Spark: deduplication, scoring, mixing, packing and archives of text documents."""
