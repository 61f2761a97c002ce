"""adledger: daily ads-and-sales KPIs on Spark.

The library turns folders of ad-platform and sales reports into keyed fact
tables and computes blended daily KPIs, target scores and alerts from them.
Everything is expressed with the DataFrame API so Catalyst plans the work:

* ``adledger.functions`` - Column -> Column helpers (numbers, dates, flags).
* ``adledger.sources``   - readers for stored tables and report files.
* ``adledger.operators`` - DataFrame -> DataFrame steps (normalize, merge, KPIs).
* ``adledger.plans``     - batch jobs that compose the operators and write tables.
* ``adledger.streaming`` - the same jobs driven by Structured Streaming.
* ``adledger.jobs``      - one callable per named query, taking (spark, folder).
"""

__version__ = "0.1.0"
