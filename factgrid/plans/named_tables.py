"""The daily job over tables known by name: sources and target are looked up in the catalog."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from factgrid.functions.time import DaySet, DayWindow
from factgrid.operators.conform import conform, conform_products
from factgrid.operators.quality import DAILY_JOB_RULES
from factgrid.plans.common import build_daily_revenue
from factgrid.plans.publish import gated_copy
from factgrid.sinks.partitioned import create_catalog_table, new_table_path, replace_catalog_partitions
from factgrid.sources.schemas import SALES_SCHEMA
from factgrid.sources.tables import read_table, read_view, register_view


def publish_named(fact: DataFrame, table: str, days: DayWindow | DaySet, rules: Sequence[str] = DAILY_JOB_RULES) -> None:
    """Gate a fact and replace its days in a named table; a failed gate raises and writes nothing."""
    with gated_copy(fact, days, rules) as staged:
        replace_catalog_partitions(staged.where(days.contains("date_id")), table)


def publish_named_day(spark: SparkSession, day: str, products: str, sales: str, table: str, location: str | None = None) -> None:
    """Build one day's dense fact from two named sources and replace that day in a named table.

    The target is created if absent, at `location` or where the catalog puts its
    tables. Its other days stay as they are, and running a day again
    writes the same rows.
    """
    days = DayWindow(day, day)
    create_catalog_table(spark, table, location)
    fact = build_daily_revenue(conform_products(read_view(spark, products)), conform(read_view(spark, sales), SALES_SCHEMA), days)
    publish_named(fact, table, days)


def publish_named_tables(
    spark: SparkSession,
    folder: str,
    days: Sequence[str] = ("2025-01-01", "2025-01-02", "2025-01-03", "2025-01-02"),
    table: str | None = None,
) -> DataFrame:
    """Run the daily job by names for some days, the last of them a rerun; returns the named target.

    The folder's tables are registered as the views `product_bv` and `sales_bv`.
    Without a `table` a new one is created, with its files in the shared folder.
    """
    location = None if table else new_table_path(spark, "named_fact")
    table = table or f"revenue_daily_{uuid.uuid4().hex[:12]}"
    for name in ("product_bv", "sales_bv"):
        register_view(read_table(spark, folder, name), name)
    for day in days:
        publish_named_day(spark, day, "product_bv", "sales_bv", table, location)
    return read_view(spark, table)
