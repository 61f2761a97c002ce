"""Analytics over the stored tables: campaign metrics, rolling and monthly KPIs, streaks,
status mix, anomalies, approximate distincts and quantiles, and a next-day forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adledger import config
from adledger.operators import analytics as A
from adledger.operators import budgets
from adledger.operators import kpis as K
from adledger.operators import scoring as S
from adledger.plans import store
from adledger.sources import tables


def _kpis(spark: SparkSession, folder: str) -> DataFrame:
    return K.daily_kpis(tables.ad_stats(spark, folder), tables.order_book(spark, folder))


def campaign_daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return A.campaign_daily_metrics(tables.ad_stats(spark, folder))


def campaign_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and return on spend that each campaign may claim, by its share of the day's conversations."""
    return A.campaign_revenue_share(tables.ad_stats(spark, folder), tables.order_book(spark, folder))


def plan_campaign_budgets(spark: SparkSession, folder: str, budget: float = config.DEFAULT_TARGETS.spend_max, since: dt.date | None = None) -> DataFrame:
    """A day's budget split among campaigns so that it brings the most conversations, judged by their days from ``since`` on."""
    ads = tables.ad_stats(spark, folder)
    days = A.campaign_daily_metrics(ads if since is None else ads.where(F.col("date") >= F.lit(since)))
    run = store.new_run_dir(spark, "plan_campaign_budgets")
    return budgets.plan_budgets(store.write_and_read(spark, budgets.campaign_strengths(days), f"{run}/strengths"), float(budget))


def top_campaigns_by_spend(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    return A.top_campaigns(A.campaign_daily_metrics(tables.ad_stats(spark, folder)), k)


def kpi_rolling_7d(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    return A.kpi_rolling(_kpis(spark, folder), days)


def kpi_monthly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return A.kpi_monthly(_kpis(spark, folder))


def green_streaks(spark: SparkSession, folder: str) -> DataFrame:
    return A.green_streaks(S.north_star(S.target_flags(_kpis(spark, folder))))


def daily_status_mix(spark: SparkSession, folder: str) -> DataFrame:
    return A.daily_status_mix(tables.order_book(spark, folder))


def kpi_anomaly_days(
    spark: SparkSession, folder: str, lookback: int = 28, min_rows: int = 14, z_min: float = 3.0
) -> DataFrame:
    return A.kpi_anomalies(_kpis(spark, folder), lookback, min_rows, z_min)


def order_status_values(spark: SparkSession, folder: str) -> DataFrame:
    return A.order_status_values(tables.order_book(spark, folder))


def approx_daily_conversations(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_daily_conversations(tables.order_book(spark, folder))


def approx_order_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return A.approx_amount_quantiles(tables.order_book(spark, folder))


def daily_orders_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return A.next_day_forecast(_kpis(spark, folder))


CAMPAIGN_DAILY_METRICS_SQL = """
select date, campaign_name,
       sum(spend_bdt)::decimal(28,6) as spend_bdt,
       sum(impressions)::bigint as impressions,
       sum(conversations)::decimal(28,6) as conversations,
       case when sum(spend_bdt) is not null and sum(conversations) > 0
            then sum(spend_bdt)::double / sum(conversations)::double end as cost_per_conversation_bdt
from ad_stats where lower(delivery_level) = 'campaign'
group by date, campaign_name
"""

CAMPAIGN_REVENUE_SHARE_SQL = f"""
with c as (
  select *, conversations::double / sum(conversations) over (partition by date)::double as share
  from ({CAMPAIGN_DAILY_METRICS_SQL}) where conversations > 0),
t as (
  select order_date as date, count(*) as orders,
         sum(coalesce(paid_amount_bdt, 0) + coalesce(due_amount_bdt, 0))::double as revenue
  from order_book where lower(coalesce(order_status, '')) not like '%cancelled%' group by order_date)
select c.date, campaign_name, spend_bdt,
       coalesce(revenue, 0) * share as revenue_bdt, coalesce(t.orders, 0) * share as orders,
       case when spend_bdt > 0 then coalesce(revenue, 0) * share / spend_bdt::double end as roas
from c left join t on t.date = c.date
"""

TOP_CAMPAIGNS_BY_SPEND_SQL = f"""
select date, rnk::int as rank, campaign_name, spend_bdt from (
  select date, campaign_name, spend_bdt,
         row_number() over (partition by date order by spend_bdt desc, campaign_name) as rnk
  from ({CAMPAIGN_DAILY_METRICS_SQL}) where spend_bdt is not null)
where rnk <= 3
"""

DAILY_STATUS_MIX_SQL = """
select order_date as date, order_status, count(*)::bigint as orders,
       sum(coalesce(paid_amount_bdt, 0) + coalesce(due_amount_bdt, 0))::decimal(28,6) as amount_bdt
from order_book group by order_date, order_status
"""

ORDER_STATUS_VALUES_SQL = """
select order_status, count(*)::bigint as orders,
       sum(coalesce(paid_amount_bdt, 0) + coalesce(due_amount_bdt, 0))::decimal(28,6) as amount_bdt,
       lower(coalesce(order_status, '')) not like '%cancelled%' as successful_order_flag
from order_book group by order_status
"""


def _kpi_sql() -> str:
    from adledger.jobs.kpis import DAILY_KPIS_SQL

    return DAILY_KPIS_SQL


KPI_ROLLING_7D_SQL = f"""
select date, days, revenue_bdt, orders, ad_spend_bdt,
       case when orders > 0 then ad_spend_bdt::double / orders end as blended_cpa,
       case when ad_spend_bdt > 0 then revenue_bdt::double / ad_spend_bdt::double end as roas,
       case when orders > 0 then revenue_bdt::double / orders end as aov
from (
  select date,
         count(*) over w as days,
         (sum(revenue_bdt) over w)::decimal(38,6) as revenue_bdt,
         (sum(orders) over w)::bigint as orders,
         (sum(ad_spend_bdt) over w)::decimal(38,6) as ad_spend_bdt
  from ({_kpi_sql()})
  window w as (order by date range between interval 6 days preceding and current row))
"""

KPI_MONTHLY_ROLLUP_SQL = f"""
select month, days, revenue_bdt, orders, ad_spend_bdt, mco_orders, pcmo_orders,
       case when orders > 0 then ad_spend_bdt::double / orders end as blended_cpa,
       case when ad_spend_bdt > 0 then revenue_bdt::double / ad_spend_bdt::double end as roas,
       case when orders > 0 then revenue_bdt::double / orders end as aov
from (
  select date_trunc('month', date)::date as month, count(*)::bigint as days,
         sum(revenue_bdt)::decimal(38,6) as revenue_bdt, sum(orders)::bigint as orders,
         sum(ad_spend_bdt)::decimal(38,6) as ad_spend_bdt,
         sum(mco_orders)::bigint as mco_orders, sum(pcmo_orders)::bigint as pcmo_orders
  from ({_kpi_sql()}) group by 1)
"""

KPI_ANOMALY_DAYS_SQL = f"""
select date, orders, mean_orders, sd_orders, (orders - mean_orders) / sd_orders as z
from (
  select date, orders,
         count(*) over w as n,
         avg(orders::double) over w as mean_orders,
         stddev_pop(orders::double) over w as sd_orders
  from ({_kpi_sql()})
  window w as (order by date range between interval 28 days preceding and interval 1 day preceding))
where n >= 14 and sd_orders > 0 and abs((orders - mean_orders) / sd_orders) >= 3
"""


def kpi_week_over_week(spark: SparkSession, folder: str) -> DataFrame:
    """Each KPI date against the same weekday a week earlier."""
    return A.week_over_week(_kpis(spark, folder))


KPI_WEEK_OVER_WEEK_SQL = f"""
with k as ({_kpi_sql()})
select k.date, p.date as prior_date,
       k.revenue_bdt, p.revenue_bdt as prior_revenue_bdt,
       case when p.revenue_bdt != 0 then k.revenue_bdt::double / p.revenue_bdt::double - 1 end as revenue_change,
       k.orders, p.orders as prior_orders,
       case when p.orders != 0 then k.orders::double / p.orders::double - 1 end as orders_change,
       k.ad_spend_bdt, p.ad_spend_bdt as prior_ad_spend_bdt,
       case when p.ad_spend_bdt != 0 then k.ad_spend_bdt::double / p.ad_spend_bdt::double - 1 end as spend_change,
       k.roas, p.roas as prior_roas
from k left join k p on p.date = k.date - interval 7 day
"""
