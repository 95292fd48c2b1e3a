"""The dense fact on a hand-made edge case with exact expected rows."""

from datetime import date, datetime, timezone

from pyspark.sql import functions as F

from factgrid.functions.time import DayWindow
from factgrid.operators.conform import conform_products
from factgrid.plans.common import build_daily_revenue


def ts(s):
    return datetime.fromisoformat(s).replace(tzinfo=timezone.utc) if s else None


def make_inputs(spark):
    products = spark.createDataFrame(
        [
            ("A", 20.0, ts("2025-01-01 00:00:00")),  # superseded load
            ("A", 12.5, ts("2025-01-02 00:00:00")),  # latest load wins
            ("B", 4.0, ts("2025-01-01 00:00:00")),  # no valid sale
            ("C", None, ts("2025-01-01 00:00:00")),  # no price
        ],
        "sku_id string, price double, insert_timestamp_utc timestamp",
    )
    sales = spark.createDataFrame(
        [
            ("A", ts("2025-03-01 00:00:00"), 2),  # first instant of the window
            ("A", ts("2025-03-01 00:00:00"), 2),  # a repeated row is counted
            ("A", ts("2025-03-01 18:30:00"), 1),
            ("A", ts("2025-03-01 12:00:00"), -1),  # return dropped
            ("A", ts("2025-03-02 23:59:59"), 1),  # last second of the window
            ("A", ts("2025-02-28 23:59:59"), 9),  # too early
            ("A", ts("2025-03-03 00:00:00"), 9),  # too late
            ("A", None, 7),  # no time
            ("B", ts("2025-03-01 08:00:00"), 0),  # zero units
            ("B", ts("2025-03-02 08:00:00"), None),  # no units
            ("C", ts("2025-03-02 09:00:00"), 4),  # sold without a price
            ("Z", ts("2025-03-01 10:00:00"), 6),  # unknown SKU
            (None, ts("2025-03-01 10:00:00"), 8),  # no SKU
        ],
        "sku_id string, order_ts timestamp, sales bigint",
    )
    return products, sales


EXPECTED = {
    ("A", date(2025, 3, 1), 12.5, 5, 62.5),
    ("A", date(2025, 3, 2), 12.5, 1, 12.5),
    ("B", date(2025, 3, 1), 4.0, 0, 0.0),
    ("B", date(2025, 3, 2), 4.0, 0, 0.0),
    ("C", date(2025, 3, 1), None, 0, None),
    ("C", date(2025, 3, 2), None, 4, None),
}


def test_golden_case(spark):
    products, sales = make_inputs(spark)
    fact = build_daily_revenue(conform_products(products), sales, DayWindow("2025-03-01", "2025-03-02"))
    assert fact.columns == ["sku_id", "date_id", "price", "sales", "revenue"]
    assert {tuple(r) for r in fact.collect()} == EXPECTED


def test_result_independent_of_session_time_zone(spark):
    products, sales = make_inputs(spark)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        fact = build_daily_revenue(conform_products(products), sales, DayWindow("2025-03-01", "2025-03-02"))
        assert {tuple(r) for r in fact.collect()} == EXPECTED
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_window_equals_union_of_days(spark):
    products, sales = make_inputs(spark)
    p = conform_products(products)
    whole = build_daily_revenue(p, sales, DayWindow("2025-03-01", "2025-03-02"))
    one = build_daily_revenue(p, sales, DayWindow("2025-03-01"))
    two = build_daily_revenue(p, sales, DayWindow("2025-03-02"))
    assert sorted(whole.collect()) == sorted(one.unionByName(two).collect())


def test_repartitioned_input_changes_nothing(spark):
    products, sales = make_inputs(spark)
    p = conform_products(products)
    days = DayWindow("2025-03-01", "2025-03-02")
    a = build_daily_revenue(p, sales, days).collect()
    b = build_daily_revenue(p.repartition(5), sales.repartition(7, "order_ts"), days).collect()
    assert sorted(a) == sorted(b)


def test_start_after_end_is_rejected():
    import pytest

    with pytest.raises(ValueError):
        DayWindow("2025-03-02", "2025-03-01")


def test_rows_are_products_times_days(spark, small_dir):
    from factgrid.plans.revenue import daily_revenue
    from factgrid.sources.tables import read_table

    fact = daily_revenue(spark, small_dir, start="2025-03-01", end="2025-03-10")
    n_products = read_table(spark, small_dir, "product_bv").select("sku_id").distinct().count()
    assert fact.count() == n_products * 10
    assert fact.select("sku_id", "date_id").distinct().count() == n_products * 10
    assert fact.where(F.col("sales").isNull()).count() == 0


def test_units_are_conserved_for_known_products(spark, odd_dir):
    """Every valid unit of a day is either in the fact or attributed to an unknown or missing SKU."""
    from factgrid.plans.reports import reconcile_units

    rows = reconcile_units(spark, odd_dir).collect()
    assert len(rows) == 31
    assert all(r["diff"] == 0 for r in rows)
    assert sum(r["fact_units"] for r in rows) > 0
