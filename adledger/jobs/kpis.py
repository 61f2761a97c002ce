"""Daily KPI queries over the stored ads table (ad_stats) and orders table (order_book).

Each function takes a SparkSession and the folder holding the tables and
returns a lazy DataFrame. The ``*_SQL`` constants state the same results in
plain SQL over the tables registered as views; tests compare the two.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger import config
from adledger.functions.orders import order_amount, order_class, successful_order
from adledger.operators import kpis as K
from adledger.sources import tables

SALE_DAY = "2025-11-11"


def daily_kpis(spark: SparkSession, folder: str, dates=None) -> DataFrame:
    """One row of blended account KPIs per date (the flagship report)."""
    return K.daily_kpis(tables.ad_stats(spark, folder), tables.order_book(spark, folder), dates)


def daily_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    return K.daily_order_totals(tables.order_book(spark, folder)).select("date", "revenue_bdt", "orders")


def daily_class_split(spark: SparkSession, folder: str) -> DataFrame:
    return K.daily_order_totals(tables.order_book(spark, folder)).select(
        "date", "mco_orders", "pcmo_orders", "mco_revenue", "pcmo_revenue"
    )


def daily_ad_totals(spark: SparkSession, folder: str) -> DataFrame:
    return K.daily_ad_totals(tables.ad_stats(spark, folder))


def blend_orders_ads(spark: SparkSession, folder: str) -> DataFrame:
    o = K.daily_order_totals(tables.order_book(spark, folder))
    a = K.daily_ad_totals(tables.ad_stats(spark, folder))
    return K.blend_orders_ads(o, a)


def _kpi_column(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return daily_kpis(spark, folder).select("date", name)


def blended_cpa(spark: SparkSession, folder: str) -> DataFrame:
    return _kpi_column(spark, folder, "blended_cpa")


def roas(spark: SparkSession, folder: str) -> DataFrame:
    return _kpi_column(spark, folder, "roas")


def conv_to_order_pct(spark: SparkSession, folder: str) -> DataFrame:
    return _kpi_column(spark, folder, "conv_to_order_pct")


def aov(spark: SparkSession, folder: str) -> DataFrame:
    return _kpi_column(spark, folder, "aov")


def filter_run_date(spark: SparkSession, folder: str, dates=(SALE_DAY,)) -> DataFrame:
    """Stored orders of the run dates (default: the sale day), all columns."""
    return K.filter_run_dates(tables.order_book(spark, folder), dates, "order_date")


def filter_campaign_level(spark: SparkSession, folder: str) -> DataFrame:
    return K.filter_campaign_level(tables.ad_stats(spark, folder))


def order_amount_bdt(spark: SparkSession, folder: str) -> DataFrame:
    ob = tables.order_book(spark, folder)
    return ob.select("order_id", order_amount(F.col("paid_amount_bdt"), F.col("due_amount_bdt")).alias("order_amount_bdt"))


def successful_order_flags(spark: SparkSession, folder: str) -> DataFrame:
    ob = tables.order_book(spark, folder)
    return ob.select("order_id", successful_order(F.col("order_status")).alias("successful_order_flag"))


def order_classes(spark: SparkSession, folder: str, threshold: Decimal = config.ORDER_CLASS_THRESHOLD) -> DataFrame:
    ob = tables.order_book(spark, folder)
    amount = order_amount(F.col("paid_amount_bdt"), F.col("due_amount_bdt"))
    return ob.select("order_id", order_class(amount, threshold).alias("classification"))


_ORDER_DAYS_SQL = """
  select order_date as date,
         cast(sum(case when ok then amount else 0 end) as decimal(28,6)) as revenue_bdt,
         cast(count(*) filter (where ok) as bigint) as orders,
         cast(count(*) filter (where ok and amount < 2000) as bigint) as mco_orders,
         cast(count(*) filter (where ok and amount >= 2000) as bigint) as pcmo_orders,
         cast(coalesce(sum(amount) filter (where ok and amount < 2000), 0) as decimal(28,6)) as mco_revenue,
         cast(coalesce(sum(amount) filter (where ok and amount >= 2000), 0) as decimal(28,6)) as pcmo_revenue
  from (select order_date,
               coalesce(paid_amount_bdt, 0) + coalesce(due_amount_bdt, 0) as amount,
               lower(coalesce(order_status, '')) not like '%cancelled%' as ok
        from order_book)
  group by order_date
"""

_AD_DAYS_SQL = """
  select date, cast(sum(spend_bdt) as decimal(28,6)) as ad_spend_bdt,
         cast(sum(conversations) as decimal(28,6)) as conversations
  from ad_stats where lower(delivery_level) = 'campaign' group by date
"""

DAILY_ORDER_TOTALS_SQL = f"select date, revenue_bdt, orders from ({_ORDER_DAYS_SQL})"

DAILY_CLASS_SPLIT_SQL = f"select date, mco_orders, pcmo_orders, mco_revenue, pcmo_revenue from ({_ORDER_DAYS_SQL})"

DAILY_AD_TOTALS_SQL = _AD_DAYS_SQL

BLEND_ORDERS_ADS_SQL = f"""
select coalesce(o.date, a.date) as date,
       coalesce(o.revenue_bdt, 0)::decimal(28,6) as revenue_bdt,
       coalesce(o.orders, 0)::bigint as orders,
       coalesce(a.ad_spend_bdt, 0)::decimal(28,6) as ad_spend_bdt,
       nullif(a.conversations, 0)::decimal(28,6) as conversations,
       coalesce(o.mco_orders, 0)::bigint as mco_orders,
       coalesce(o.pcmo_orders, 0)::bigint as pcmo_orders,
       coalesce(o.mco_revenue, 0)::decimal(28,6) as mco_revenue,
       coalesce(o.pcmo_revenue, 0)::decimal(28,6) as pcmo_revenue
from ({_ORDER_DAYS_SQL}) o full outer join ({_AD_DAYS_SQL}) a on o.date = a.date
"""

DAILY_KPIS_SQL = f"""
select date, 'account' as scope, '{{}}' as scope_keys, revenue_bdt, orders, ad_spend_bdt,
       case when orders > 0 then ad_spend_bdt::double / orders end as blended_cpa,
       case when ad_spend_bdt > 0 then revenue_bdt::double / ad_spend_bdt::double end as roas,
       case when conversations > 0 then orders::double / conversations::double * 100 end as conv_to_order_pct,
       case when orders > 0 then revenue_bdt::double / orders end as aov,
       mco_orders, pcmo_orders, mco_revenue, pcmo_revenue
from ({BLEND_ORDERS_ADS_SQL})
"""

BLENDED_CPA_SQL = f"select date, blended_cpa from ({DAILY_KPIS_SQL})"
ROAS_SQL = f"select date, roas from ({DAILY_KPIS_SQL})"
CONV_TO_ORDER_PCT_SQL = f"select date, conv_to_order_pct from ({DAILY_KPIS_SQL})"
AOV_SQL = f"select date, aov from ({DAILY_KPIS_SQL})"

FILTER_RUN_DATE_SQL = f"select * from order_book where order_date = date '{SALE_DAY}'"

FILTER_CAMPAIGN_LEVEL_SQL = "select * from ad_stats where lower(delivery_level) = 'campaign'"

ORDER_AMOUNT_SQL = """
select order_id, (coalesce(paid_amount_bdt, 0) + coalesce(due_amount_bdt, 0))::decimal(19,6) as order_amount_bdt
from order_book
"""

FLAG_SUCCESSFUL_ORDER_SQL = """
select order_id, lower(coalesce(order_status, '')) not like '%cancelled%' as successful_order_flag from order_book
"""

CLASSIFY_ORDER_SQL = """
select order_id,
       case when coalesce(paid_amount_bdt, 0) + coalesce(due_amount_bdt, 0) < 2000 then 'MCO' else 'PCMO' end
         as classification
from order_book
"""
