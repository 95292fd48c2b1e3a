"""Jobs applying the sales change feed to the current order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factgrid.operators import changes as ops
from factgrid.sources.tables import read_table


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    snapshot = ops.snapshot_lines(read_table(spark, folder, "sales_bv"))
    decided = ops.deciding_changes(read_table(spark, folder, "sales_changes"))
    return snapshot, decided


def apply_sales_changes(spark: SparkSession, folder: str) -> DataFrame:
    """The order lines after upserting the change feed, with the source deciding each line."""
    return ops.apply_changes(*_inputs(spark, folder))


def days_touched_by_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, the number of changed order lines whose old or new order day it is."""
    touched = ops.touched_days(*_inputs(spark, folder))
    return touched.groupBy("date_id").agg(F.count(F.lit(1)).alias("keys"))
