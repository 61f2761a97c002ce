import pytest

from adledger.jobs import analytics as A
from tests.oracle import duck


def test_approximations_within_bounds(spark, sf001):
    import duckdb

    con = duck(sf001)
    exact = dict(con.execute(
        "select order_date, count(distinct conversation_id) from order_book group by 1").fetchall())
    for r in A.approx_daily_conversations(spark, sf001).collect():
        e = exact[r.date]
        assert (r.distinct_conversations == 0) if e == 0 else abs(r.distinct_conversations - e) <= 0.05 * e
    amounts = {}
    for d, a in con.execute(
        "select order_date, coalesce(paid_amount_bdt,0)+coalesce(due_amount_bdt,0) from order_book "
        "where lower(coalesce(order_status,'')) not like '%cancelled%'").fetchall():
        amounts.setdefault(d, []).append(a)
    import math
    for r in A.approx_order_amount_quantiles(spark, sf001).collect():
        xs = sorted(amounts[r.date])
        n = len(xs)
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n), (r.date, q)
    assert duckdb is not None
