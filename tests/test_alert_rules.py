"""Alert rules against plain Python over the test tables, and each of their terms on small rows."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from adledger.operators import alert_rules as R
from adledger.plans.store import TableFolder

DAY = dt.date(2025, 3, 1)
RULES = (
    "rule_no bigint, rule_id string, entity_level string, entity_id string, metric string, comparison string, "
    "threshold double, window_days bigint, severity string, finding string"
)


def fires(last, comparison, threshold):
    """Whether all of an entity's last values agree, as a loop over them."""
    if comparison in ("above", "below"):
        return threshold is not None and all(v > threshold if comparison == "above" else v < threshold for v in last)
    steps = zip(last, last[1:])
    return {"rising": all(b > a for a, b in steps), "falling": all(b < a for a, b in zip(last, last[1:]))}.get(comparison, False)


def plain(values, rules, eligible):
    newest = {}
    for r in sorted(rules, key=lambda r: r["rule_no"]):
        newest[r["entity_level"], r["entity_id"], r["rule_id"]] = r
    out = []
    for key, r in newest.items():
        series = sorted(values[key[0], key[1], r["metric"]].items())
        for k, (date, value) in enumerate(series):
            n = r["window_days"]
            if n >= 1 and k + 1 >= n and date in eligible and fires([v for _, v in series[k + 1 - n : k + 1]], r["comparison"], r["threshold"]):
                out.append((date, *key, r["severity"], r["finding"], value))
    return out


def judged(spark, numbers, *rules):
    """Days (from 0) on which rules with these terms fire for one campaign's numbers."""
    rows = [(DAY + dt.timedelta(days=3 * k), "campaign", "c", "spend_bdt", v) for k, v in enumerate(numbers) if v is not None]
    values = spark.createDataFrame(rows, "date date, entity_level string, entity_id string, metric string, value double")
    made = spark.createDataFrame([(k, f"R{k}", "campaign", "c", "spend_bdt", *terms, "low", "x") for k, terms in enumerate(rules)], RULES)
    found = defaultdict(list)
    for r in R.judge(values, R.rules_in_force(made)).collect():
        found[int(r.rule_id[1:])].append((r.date - DAY).days // 3)
    return [sorted(found[k]) for k in range(len(rules))]


def test_each_comparison(spark):
    numbers = [5.0, 6.0, 6.0, 7.0, None, 8.0, 3.0, 2.0, 1.0]
    terms = [("above", 5.0, 1), ("above", 5.0, 3), ("below", 6.0, 2), ("rising", None, 2), ("rising", None, 3), ("falling", None, 3), ("rising", None, 1), ("above", 0.0, 9), ("above", 0.0, 8)]
    assert judged(spark, numbers, *terms) == [[1, 2, 3, 5], [3, 5], [7, 8], [1, 3, 5], [5], [7, 8], [0, 1, 2, 3, 5, 6, 7, 8], [], [8]]
    never = [("above", None, 1), ("below", None, 1), ("near", 5.0, 1), ("above", 0.0, 0), (None, 1.0, 1), ("rising", None, None)]
    assert judged(spark, numbers, *never) == [[]] * len(never)


def test_only_the_latest_definition_counts(spark):
    rows = [(1, "R1", "campaign", "c", "spend_bdt", "above", 0.0, 1, "low", "old"), (7, "R1", "campaign", "c", "spend_bdt", "above", None, 1, "low", "new"), (3, "R1", "campaign", "C", "spend_bdt", "above", 1.0, 1, "low", "other")]
    kept = R.rules_in_force(spark.createDataFrame(rows, RULES)).select(F.col("finding")).collect()
    assert [r.finding for r in kept] == ["other"]
