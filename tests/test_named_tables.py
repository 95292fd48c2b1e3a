"""The daily job by names: other days stay, a rerun changes nothing, a failed gate writes nothing."""

import uuid
from datetime import date

import pytest
from pyspark.sql import functions as F

from factgrid.operators.quality import QualityGateError
from factgrid.functions.time import DayWindow
from factgrid.plans.named_tables import publish_named, publish_named_day
from factgrid.sinks.partitioned import create_catalog_table
from factgrid.sources.schemas import FACT_SCHEMA
from factgrid.sources.tables import read_table, register_view
from tests.frames import sorted_rows


@pytest.fixture()
def table(scratch):
    return f"fact_{uuid.uuid4().hex[:8]}", f"{scratch}/fact"


def test_days_by_name(spark, small_dir, table):
    name, location = table
    register_view(read_table(spark, small_dir, "product_bv"), "catalogue")
    register_view(read_table(spark, small_dir, "sales_bv"), "orders_received")
    for day in ("2025-01-01", "2025-01-02"):
        publish_named_day(spark, day, "catalogue", "orders_received", name, location)
    before = sorted_rows(spark.table(name))
    publish_named_day(spark, "2025-01-01", "catalogue", "orders_received", name, location)
    assert sorted_rows(spark.table(name)) == before
    assert {r.date_id: r.n for r in spark.table(name).groupBy("date_id").agg(F.count("*").alias("n")).collect()} == {
        date(2025, 1, d): read_table(spark, small_dir, "product_bv").select("sku_id").distinct().count() for d in (1, 2)
    }
    # Without sales the day is rebuilt with zeros, and the other day stays.
    register_view(spark.table("orders_received").limit(0), "nothing_received")
    publish_named_day(spark, "2025-01-02", "catalogue", "nothing_received", name, location)
    after = spark.table(name)
    assert after.where("date_id = '2025-01-02'").agg(F.sum("sales")).first()[0] == 0
    assert sorted_rows(after.where("date_id = '2025-01-01'")) == [r for r in before if date(2025, 1, 1) in r]


@pytest.mark.parametrize("row", [("A", date(2025, 1, 1), 2.0, -1, -2.0), ("A", date(2025, 1, 1), 2.0, 1, 3.0), (None, date(2025, 1, 1), 2.0, 1, 2.0)])
def test_failed_gate_writes_nothing(spark, table, row):
    name, location = table
    create_catalog_table(spark, name, location)
    good = spark.createDataFrame([("A", date(2025, 1, 1), 2.0, 1, 2.0)], FACT_SCHEMA)
    publish_named(good, name, DayWindow("2025-01-01"))
    with pytest.raises(QualityGateError):
        publish_named(good.unionAll(spark.createDataFrame([row], FACT_SCHEMA)), name, DayWindow("2025-01-01"))
    assert sorted_rows(spark.table(name)) == sorted_rows(good.select(*spark.table(name).columns))


def test_two_days_fail_the_daily_gate(spark, table):
    name, location = table
    create_catalog_table(spark, name, location)
    two = spark.createDataFrame([("A", date(2025, 1, d), 2.0, 1, 2.0) for d in (1, 2)], FACT_SCHEMA)
    with pytest.raises(QualityGateError):
        publish_named(two, name, DayWindow("2025-01-01"))
    assert spark.table(name).isEmpty()
