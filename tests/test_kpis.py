import pytest

from adledger.jobs import kpis as J
from tests.oracle import assert_same_rows, duck

CASES = [
    (J.daily_kpis, J.DAILY_KPIS_SQL),
    (J.daily_order_totals, J.DAILY_ORDER_TOTALS_SQL),
    (J.daily_class_split, J.DAILY_CLASS_SPLIT_SQL),
    (J.daily_ad_totals, J.DAILY_AD_TOTALS_SQL),
    (J.blend_orders_ads, J.BLEND_ORDERS_ADS_SQL),
    (J.blended_cpa, J.BLENDED_CPA_SQL),
    (J.roas, J.ROAS_SQL),
    (J.conv_to_order_pct, J.CONV_TO_ORDER_PCT_SQL),
    (J.aov, J.AOV_SQL),
    (J.filter_run_date, J.FILTER_RUN_DATE_SQL),
    (J.filter_campaign_level, J.FILTER_CAMPAIGN_LEVEL_SQL),
    (J.order_amount_bdt, J.ORDER_AMOUNT_SQL),
    (J.successful_order_flags, J.FLAG_SUCCESSFUL_ORDER_SQL),
    (J.order_classes, J.CLASSIFY_ORDER_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    n = assert_same_rows(job(spark, sf001), duck(sf001), sql)
    assert n > 0


def test_daily_kpis_schema(spark, sf001):
    df = J.daily_kpis(spark, sf001)
    types = dict(df.dtypes)
    assert types["revenue_bdt"] == "decimal(28,6)"
    assert types["orders"] == "bigint"
    assert types["blended_cpa"] == "double"
    assert types["mco_revenue"] == "decimal(28,6)"


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_same_rows(job(spark, odd), duck(odd), sql)
