"""Quality rules count injected defects, in one report; the gate fails on them."""

from datetime import date

import pytest

from factgrid.functions.time import DayWindow
from factgrid.operators import quality as q

SCHEMA = "sku_id string, date_id date, price double, sales bigint, revenue double"
D1, D2 = date(2025, 3, 1), date(2025, 3, 2)


def report(spark, rows, days=DayWindow("2025-03-01", "2025-03-02"), rules=q.DEFAULT_RULES):
    fact = spark.createDataFrame(rows, SCHEMA)
    return {r["rule"]: (r["violations"], r["passed"]) for r in q.fact_report(fact, days, rules).collect()}


def test_clean_fact_passes(spark):
    rows = [("A", D1, 2.0, 1, 2.0), ("A", D2, 2.0, 0, 0.0), ("B", D1, None, 3, None), ("B", D2, None, 0, None)]
    assert all(passed for _, passed in report(spark, rows).values())


def test_each_rule_counts_its_defects(spark):
    rows = [
        (None, D1, 2.0, 1, 2.0),  # null key
        ("A", None, 2.0, 1, 2.0),  # null day
        ("B", D1, 2.0, -1, -2.0),  # negative units and revenue
        ("C", D1, 2.0, 1, 3.0),  # revenue off by one
        ("D", D1, 2.0, 1, 2.0),
        ("D", D1, 2.0, 1, 2.0),  # duplicate key
        ("E", date(2025, 3, 9), 1.0, 0, 0.0),  # day outside the window
    ]
    r = report(spark, rows)
    assert r["null_keys"] == (2, False)
    assert r["negative_metrics"] == (1, False)
    assert r["revenue_mismatch"] == (1, False)
    # D2 missing, 2025-03-09 unexpected
    assert r["days_complete"] == (2, False)
    assert r["duplicate_keys"] == (1, False)


def test_single_day_rule(spark):
    one = [("A", D1, 1.0, 0, 0.0)]
    two = one + [("A", D2, 1.0, 0, 0.0)]
    with_null = one + [("A", None, 1.0, 0, 0.0)]
    rules = ("single_day",)
    assert report(spark, one, rules=rules)["single_day"] == (0, True)
    assert report(spark, two, rules=rules)["single_day"][1] is False
    assert report(spark, with_null, rules=rules)["single_day"][1] is False
    assert report(spark, [], rules=rules)["single_day"] == (1, False)


def test_gate_raises_on_failed_rule(spark):
    fact = spark.createDataFrame([("A", D1, 2.0, -3, -6.0)], SCHEMA)
    with pytest.raises(q.QualityGateError):
        q.gate(q.fact_report(fact, DayWindow("2025-03-01"), q.DAILY_JOB_RULES))


def test_window_gaps(spark):
    fact = spark.createDataFrame([("A", D1, 1.0, 0, 0.0), ("A", date(2025, 3, 5), 1.0, 0, 0.0)], SCHEMA)
    got = {(r["date_id"], r["problem"]) for r in q.window_gaps(fact, DayWindow("2025-03-01", "2025-03-02")).collect()}
    assert got == {(D2, "missing"), (date(2025, 3, 5), "unexpected")}


def test_duplicate_keys(spark):
    fact = spark.createDataFrame([("A", D1, 1.0, 0, 0.0)] * 3 + [("B", D1, 1.0, 0, 0.0)], SCHEMA)
    assert [(r["sku_id"], r["copies"]) for r in q.duplicate_keys(fact).collect()] == [("A", 3)]
