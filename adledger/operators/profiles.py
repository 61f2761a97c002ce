"""Data-quality profiles of the uploaded reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adledger import config
from adledger.functions.dates import utc_date
from adledger.operators.kpis import TOTAL_MONEY


def line_keys(rows: DataFrame, kind: str) -> DataFrame:
    """Where each data row stands, and the SHA-256 digest of its cells.

    The digest is that of the cells' JSON text, which tells a null cell from an
    empty one. Rows are equal if their digests are.
    """
    digest = F.unhex(F.sha2(F.to_json(F.col("cells")), 256)).alias("digest")
    return rows.select(F.lit(kind).alias("report_kind"), "file_id", "row_no", digest)


def duplicate_lines(keys: DataFrame) -> DataFrame:
    """Data rows that repeat an earlier data row of the same file exactly.

    ``keys`` comes from ``line_keys`` and is read twice, so pass a written
    table; text is never shuffled. A large group of copies is handled by
    partial aggregation and adaptive skew joins, never gathered in one task.
    """
    same = ["report_kind", "file_id", "digest"]
    firsts = keys.groupBy(*same).agg(F.min("row_no").alias("first_row_no"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    repeats = keys.join(firsts, same).where(F.col("row_no") > F.col("first_row_no"))
    return repeats.select("report_kind", "file_id", "row_no", "first_row_no")


def total_line_gaps(orders: DataFrame, files: DataFrame) -> DataFrame:
    """Total line of each sales export against the sum of its other data rows.

    A file's last data row is its total line if it has neither an order id nor
    a date; other files give no row. A gap shows that lines are missing or that
    their amounts could not be read.
    """
    amount = F.coalesce(F.col("order_amount_bdt"), F.lit(0))
    per_file = orders.groupBy("file_id").agg(
        F.max_by(F.struct("order_id", "order_date", "order_amount_bdt"), "row_no").alias("last"),
        (F.count(F.lit(1)) - 1).alias("lines"),
        F.sum(amount).alias("everything"),
    )
    stated = F.col("last.order_amount_bdt")
    lines = (F.col("everything") - F.coalesce(stated, F.lit(0))).cast(TOTAL_MONEY)
    totals = per_file.where((F.coalesce(F.col("last.order_id"), F.lit("")) == "") & F.col("last.order_date").isNull())
    return totals.join(files.select("file_id", "file_name"), "file_id").select(
        "file_id",
        "file_name",
        stated.cast("decimal(18,6)").alias("stated_bdt"),
        "lines",
        lines.alias("lines_bdt"),
        (stated - lines).cast("decimal(29,6)").alias("gap_bdt"),
    )


def late_rows(order_records: DataFrame, max_lag_days: int = 1) -> DataFrame:
    """Valid order rows uploaded more than ``max_lag_days`` after their order date."""
    lag = F.datediff(utc_date(F.col("uploaded_at")), F.col("order_date"))
    return (
        order_records.where(F.col("valid"))
        .withColumn("lag_days", lag.cast("int"))
        .where(F.col("lag_days") > max_lag_days)
        .select("file_id", "row_no", "order_id", "order_date", "lag_days")
    )


def header_spellings(layouts: DataFrame, kind: str) -> DataFrame:
    """Per distinct non-blank header text: number of files whose header row has it."""
    names = F.array_distinct(F.filter(F.col("header_cells"), lambda h: h.isNotNull() & (h != "")))
    return (
        layouts.select("file_id", F.explode(names).alias("header"))
        .groupBy("header")
        .agg(F.count(F.lit(1)).alias("files"))
        .select(F.lit(kind).alias("report_kind"), "header", "files")
    )


def has_level_column(header_cells) -> Column:
    """True when the header row has a delivery level column (false, not null, when a header cell is null)."""
    found = F.lit(False)
    for h in config.AD_LEVEL_HEADERS:
        found = found | (F.array_position(header_cells, F.lit(h)) > 0)
    return F.coalesce(found, F.lit(False))


def levelless_files(layouts: DataFrame, ads: DataFrame) -> DataFrame:
    """Ads files without a delivery level column, with their rows and the campaign spend they lose."""
    levelless = layouts.where(~has_level_column(F.col("header_cells"))).select("file_id", "file_name")
    campaign_row = (
        F.coalesce(F.col("campaign_name"), F.lit("")) != ""
    ) & (F.col("adset_name") == "All") & (F.col("ad_name") == "All")
    per_file = ads.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("data_rows"),
        F.sum(F.when(campaign_row, F.col("ungated_spend_bdt"))).alias("lost"),
    )
    return levelless.join(per_file, "file_id", "left").select(
        "file_id",
        "file_name",
        F.coalesce("data_rows", F.lit(0).cast("bigint")).alias("data_rows"),
        F.coalesce(F.col("lost").cast(TOTAL_MONEY), F.lit(0).cast(TOTAL_MONEY)).alias("lost_spend_bdt"),
    )


def hierarchy_check(layouts: DataFrame, ads: DataFrame) -> DataFrame:
    """Per file (with a level column) and campaign: spend summed at campaign, ad set and ad level."""
    with_level = layouts.where(has_level_column(F.col("header_cells"))).select("file_id")
    level = F.lower(F.col("delivery_level"))

    def at(name):
        return F.sum(F.when(level == name, F.col("ungated_spend_bdt"))).cast(TOTAL_MONEY)

    sums = (
        ads.where(F.coalesce(F.col("campaign_name"), F.lit("")) != "")
        .join(with_level, "file_id", "left_semi")
        .groupBy("file_id", "campaign_name")
        .agg(at("campaign").alias("campaign_spend"), at("ad set").alias("adset_spend"), at("ad").alias("ad_spend"))
    )
    consistent = (
        F.col("campaign_spend").isNotNull()
        & F.col("adset_spend").isNotNull()
        & F.col("ad_spend").isNotNull()
        & (F.col("campaign_spend") == F.col("adset_spend"))
        & (F.col("adset_spend") == F.col("ad_spend"))
    )
    return sums.withColumn("consistent", F.coalesce(consistent, F.lit(False)))


def upload_audit(files: DataFrame, ads_records: DataFrame, order_records: DataFrame) -> DataFrame:
    """Per report file: data rows, rejected rows by reason and the report dates it covers.

    One aggregate per report kind over the validated rows (partial aggregation,
    so a large file is counted in many tasks), joined to the file list.
    """

    def per_file(records: DataFrame, date_col: str) -> DataFrame:
        reasons = F.explode_outer(F.col("reasons"))
        counted = records.groupBy("file_id").agg(
            F.count(F.lit(1)).alias("data_rows"),
            F.count_if(~F.col("valid")).alias("rejected_rows"),
            F.min(F.when(F.col("valid"), F.col(date_col))).alias("first_date"),
            F.max(F.when(F.col("valid"), F.col(date_col))).alias("last_date"),
        )
        by_reason = (
            records.where(~F.col("valid"))
            .select("file_id", reasons.alias("reason"))
            .groupBy("file_id", "reason")
            .agg(F.count(F.lit(1)).alias("n"))
            .groupBy("file_id")
            .agg(F.map_from_entries(F.collect_list(F.struct("reason", "n"))).alias("rejected_by_reason"))
        )
        return counted.join(by_reason, "file_id", "left")

    rows = per_file(ads_records, "date").unionByName(per_file(order_records, "order_date"))
    return files.join(rows, "file_id", "left").select(
        "file_id",
        "file_name",
        "report_kind",
        "uploaded_at",
        F.coalesce("data_rows", F.lit(0).cast("bigint")).alias("data_rows"),
        F.coalesce("rejected_rows", F.lit(0).cast("bigint")).alias("rejected_rows"),
        "rejected_by_reason",
        "first_date",
        "last_date",
    )
