"""The product dimension: one row per version of a product's description and price.

The stored table holds only where versions start, partitioned by load day. The end
of a version follows from the next start, so new loads never rewrite
the versions before them. `read_dimension` adds the ends.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType, TimestampType

from factgrid.functions.time import DayWindow, ceil_day, utc_day
from factgrid.operators.pricing import forward_fill
from factgrid.operators.quality import WINDOW_JOB_RULES, QualityGateError
from factgrid.operators.timegrid import daily_units, densify
from factgrid.operators.versions import latest_per_key, validity_ranges, version_starts
from factgrid.plans.common import fact_columns, products_of, sales_of
from factgrid.plans.publish import gated_copy
from factgrid.sinks.partitioned import create_table, new_table_path, read_partitioned, replace_partitions, write_window
from factgrid.sources.schemas import FACT_SCHEMA
from factgrid.sources.tables import read_table

STARTS_SCHEMA = StructType(
    [
        StructField("sku_id", StringType()),
        StructField("sku_description", StringType()),
        StructField("price", DoubleType()),
        StructField("valid_from", TimestampType()),
        StructField("load_day", DateType()),
    ]
)
VALUES = ["sku_description", "price"]
STAR_FACT_SCHEMA = StructType([*FACT_SCHEMA.fields, StructField("product_key", LongType())])


def load_dimension(products: DataFrame, path: str, days: DayWindow) -> None:
    """Add the product loads of some days to the dimension at `path`, which is created if absent.

    Days are loaded oldest first. A load opens a version only if its description or
    price differs from the SKU's load before, which for the first load of these
    days is the latest stored version. Loading the same days again replaces their
    partitions with the same rows. Of several loads of a SKU at one instant the one with the
    highest price counts, then the last description in code point order.
    """
    create_table(products.sparkSession, path, STARTS_SCHEMA, ("load_day",))
    new = latest_per_key(
        products.where(days.ts_filter("insert_timestamp_utc")), ["sku_id", "insert_timestamp_utc"], ["price", "sku_description"], VALUES
    ).withColumnRenamed("insert_timestamp_utc", "valid_from")
    stored = read_partitioned(products.sparkSession, path, STARTS_SCHEMA).where(F.col("load_day") < F.lit(days.start))
    touched = stored.join(new.select("sku_id").distinct(), "sku_id", "left_semi")
    current = latest_per_key(touched, ["sku_id"], ["valid_from"], [*VALUES, "valid_from"])
    starts = version_starts(new.unionByName(current), "sku_id", "valid_from", VALUES).withColumn("load_day", utc_day("valid_from"))
    replace_partitions(starts.where(days.contains("load_day")).select(*STARTS_SCHEMA.names), path, ("load_day",))


def read_dimension(spark: SparkSession, path: str) -> DataFrame:
    """All versions with `valid_from`, `valid_to` (NULL for the latest) and `is_current`."""
    starts = read_partitioned(spark, path, STARTS_SCHEMA)
    versions = validity_ranges(starts, "sku_id", "valid_from", VALUES)
    return versions.select("sku_id", *VALUES, "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"))


def maintain_product_dimension(
    spark: SparkSession, folder: str, slices: Sequence[DayWindow] | None = None, target: str | None = None
) -> DataFrame:
    """Load the product history slice by slice into the dimension table and return its versions.

    Without `slices`, everything before the month of the latest load is one slice and that
    month is another. The month is loaded twice, as a repeated run would.
    """
    path = target or new_table_path(spark, "product_dimension")
    products = read_table(spark, folder, "product_bv")
    if slices is None:
        first, last = products.agg(F.min(utc_day("insert_timestamp_utc")), F.max(utc_day("insert_timestamp_utc"))).first()
        create_table(spark, path, STARTS_SCHEMA, ("load_day",))
        if first is None:
            return read_dimension(spark, path)
        month = last.replace(day=1)
        latest = DayWindow(max(first, month), last)
        slices = [*([DayWindow(first, month - timedelta(days=1))] if first < month else []), latest, latest]
    for days in slices:
        load_dimension(products, path, days)
    return read_dimension(spark, path)


def with_product_keys(versions: DataFrame) -> DataFrame:
    """Add `product_key` to product versions: a hash of SKU and start, so a version keeps its key in every later load."""
    return versions.withColumn("product_key", F.xxhash64("sku_id", "valid_from"))


def star_fact(products: DataFrame, units: DataFrame, versions: DataFrame, days: DayWindow) -> DataFrame:
    """The dense fact with the key of the product version valid at each day's 00:00 UTC.

    Days before a SKU's first version point to that one. `versions` carries keys (see `with_product_keys`).
    """
    start = F.struct("valid_from", "product_key")
    first = versions.groupBy("sku_id").agg(F.min(start).alias("first"))
    first_day = F.greatest(ceil_day("valid_from"), F.lit(days.start))
    decided = versions.groupBy("sku_id", first_day.alias("date_id")).agg(F.max(start).alias("version"))
    dense = forward_fill(densify(products.join(first, "sku_id"), days, versions=decided, units=units), "version")
    key = F.coalesce("version", "first")["product_key"]
    return fact_columns(dense.withColumn("product_key", key), "product_key")


def publish_star_schema(
    spark: SparkSession, folder: str, start: str = "2025-01-01", end: str = "2025-04-30", target: str | None = None
) -> DataFrame:
    """Publish a product dimension with history and the daily revenue fact that points to it.

    `<target>/product` has one row per version, `<target>/revenue` is partitioned by day. The fact
    is written only if no two versions share a key and it passes the quality rules. Returns
    the fact with the description and price of each day's version.
    """
    base = target or new_table_path(spark, "star")
    days = DayWindow(start, end)
    history = maintain_product_dimension(spark, folder, target=f"{base}/product_history")
    with_product_keys(history).write.mode("overwrite").parquet(f"{base}/product")
    versions = spark.read.parquet(f"{base}/product")
    if not versions.groupBy("product_key").count().where("count > 1").isEmpty():
        raise QualityGateError("two product versions share a key")
    units = daily_units(sales_of(spark, folder), days)
    create_table(spark, f"{base}/revenue", STAR_FACT_SCHEMA)
    with gated_copy(star_fact(products_of(spark, folder), units, versions, days), days, WINDOW_JOB_RULES) as staged:
        write_window(staged, f"{base}/revenue", days, grouped=True)
    fact = read_partitioned(spark, f"{base}/revenue", STAR_FACT_SCHEMA).where(days.contains("date_id"))
    of_version = versions.select("product_key", "sku_description", F.col("price").alias("version_price"))
    columns = ["sku_id", "date_id", "product_key", "sku_description", "version_price", "price", "sales", "revenue"]
    return fact.join(of_version, "product_key").select(*columns)
