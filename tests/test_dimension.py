"""The product dimension: what opens a version, and loading in slices, again and at once."""

import os
from datetime import date, datetime, timezone

from factgrid.functions.time import DayWindow
from factgrid.plans.dimension import load_dimension, maintain_product_dimension, publish_star_schema, read_dimension
from factgrid.plans.revenue import daily_revenue
from factgrid.sources.tables import read_table
from tests.frames import sorted_rows

LOADS = "sku_id string, sku_description string, price double, insert_timestamp_utc timestamp"


def at(day, hour=0):
    return datetime(2025, 1, day, hour, tzinfo=timezone.utc)


def versions(df):
    return [(r.sku_id, r.sku_description, r.price, r.valid_from.day, r.valid_to and r.valid_to.day, r.is_current) for r in df.orderBy("sku_id", "valid_from").collect()]


def test_versions_of_hand_made_loads(spark, scratch):
    # Made-up loads: equal neighbours, values that return, NULLs, case, blanks and two loads at once.
    rows = [
        ("A", "mug", 1.0, at(1)), ("A", "mug", 1.0, at(2)), ("A", "mug", 2.0, at(3)), ("A", "mug", 1.0, at(4)), ("A", "mug", 1.0, at(4, 5)),
        ("B", None, None, at(1)), ("B", None, None, at(2)), ("B", "", None, at(3)), ("B", "X", None, at(4)), ("B", "x", None, at(5)), ("B", "x ", None, at(6)),
        ("C", "low", 1.0, at(1)), ("C", "high", 3.0, at(1)), ("C", "zebra", 3.0, at(1)), ("C", "none", None, at(1)), ("C", "zebra", 3.0, at(1)),
    ]
    expected = [
        ("A", "mug", 1.0, 1, 3, False), ("A", "mug", 2.0, 3, 4, False), ("A", "mug", 1.0, 4, None, True),
        ("B", None, None, 1, 3, False), ("B", "", None, 3, 4, False), ("B", "X", None, 4, 5, False), ("B", "x", None, 5, 6, False), ("B", "x ", None, 6, None, True),
        ("C", "zebra", 3.0, 1, None, True),
    ]
    loads = spark.createDataFrame(rows, LOADS)
    load_dimension(loads, f"{scratch}/once", DayWindow("2025-01-01", "2025-01-06"))
    assert versions(read_dimension(spark, f"{scratch}/once")) == expected
    for first, last in ((1, 1), (2, 3), (4, 4), (2, 3), (5, 6), (5, 6)):
        load_dimension(loads, f"{scratch}/slices", DayWindow(date(2025, 1, first), date(2025, 1, last)))
    assert versions(read_dimension(spark, f"{scratch}/slices")) == expected


def test_slices_leave_what_one_load_leaves(spark, small_dir, scratch):
    whole = [DayWindow("2020-01-01", "2026-01-01")]
    slices = [DayWindow("2020-01-01", "2025-02-10"), DayWindow("2025-02-11", "2025-02-11"), DayWindow("2025-02-12", "2025-04-01"), DayWindow("2025-04-02", "2026-01-01")]
    once = maintain_product_dimension(spark, small_dir, whole, f"{scratch}/once")
    assert sorted_rows(once) == sorted_rows(maintain_product_dimension(spark, small_dir, slices, f"{scratch}/slices"))


def test_a_new_slice_leaves_earlier_files_alone(spark, small_dir, scratch):
    products, path = read_table(spark, small_dir, "product_bv"), f"{scratch}/dimension"
    load_dimension(products, path, DayWindow("2020-01-01", "2025-03-31"))
    files = {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if "load_day" in d}
    load_dimension(products, path, DayWindow("2025-04-01", "2026-01-01"))
    assert files <= {os.path.join(d, f) for d, _, names in os.walk(path) for f in names}


def test_no_loads(spark, scratch):
    spark.createDataFrame([], LOADS).write.parquet(f"{scratch}/product_bv.parquet")
    assert maintain_product_dimension(spark, scratch).collect() == []


def test_star_fact_points_to_the_version_of_the_day(spark, odd_dir, scratch):
    star = publish_star_schema(spark, odd_dir, "2025-02-10", "2025-02-20", f"{scratch}/star")
    fact = daily_revenue(spark, odd_dir, "2025-02-10", "2025-02-20")
    assert sorted_rows(star.select(*fact.columns)) == sorted_rows(fact)
    loads = {}
    lowest = lambda x: (x is not None, x if x is not None else 0)
    for r in read_table(spark, odd_dir, "product_bv").collect():
        rank = (lowest(r.price), (r.sku_description is not None, (r.sku_description or "").encode()))
        known = loads.setdefault(r.sku_id, {})
        known[r.insert_timestamp_utc] = max(known.get(r.insert_timestamp_utc, (rank, r)), (rank, r), key=lambda x: x[0])
    for r in star.collect():
        known = {t.astimezone(timezone.utc): row for t, (_, row) in loads[r.sku_id].items()}
        midnight = datetime(r.date_id.year, r.date_id.month, r.date_id.day, tzinfo=timezone.utc)
        load = known[max((t for t in known if t <= midnight), default=min(known))]
        assert (r.sku_description, r.version_price) == (load.sku_description, load.price)
    products = spark.read.parquet(f"{scratch}/star/product")
    assert products.select("product_key").distinct().count() == products.count()
    assert star.select("product_key").distinct().join(products, "product_key", "left_anti").isEmpty()
    assert spark.read.parquet(f"{scratch}/star/revenue").columns == ["sku_id", "price", "sales", "revenue", "product_key", "date_id"]
