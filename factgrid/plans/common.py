"""Shared steps of the jobs: loading inputs and finishing the fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factgrid.functions.time import DaySet, DayWindow
from factgrid.operators import conform as conform_ops
from factgrid.operators.timegrid import daily_units, densify
from factgrid.sources.tables import read_table

Days = DayWindow | DaySet


def products_of(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed products: one row per SKU with its current price."""
    return conform_ops.conform_products(read_table(spark, folder, "product_bv"))


def sales_of(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sales rows, only the columns the fact needs."""
    return read_table(spark, folder, "sales_bv").select("sku_id", "order_ts", "sales")


def fact_columns(dense: DataFrame, *more: str) -> DataFrame:
    """(sku_id, date_id, price, sales, revenue) and `more` from a dense frame with price and units."""
    units = F.coalesce(F.col("sales"), F.lit(0)).cast("long")
    return dense.select(
        F.col("sku_id"),
        F.col("date_id"),
        F.col("price").cast("double"),
        units.alias("sales"),
        (F.col("price") * units.cast("double")).alias("revenue"),
        *more,
    )


def build_daily_revenue(products: DataFrame, sales: DataFrame, days: Days) -> DataFrame:
    """The dense revenue fact: every product on every day, zero-sale days included.

    `products` is one row per SKU with its price; `sales` has sku_id, order_ts
    and units. Valid sales have a SKU, a time and positive units; SKUs match as
    exact text and sales of unknown SKUs are ignored.
    """
    units = daily_units(sales.where(F.col("sku_id").isNotNull()), days)
    dense = densify(products.select("sku_id", "price"), days, units=units)
    return fact_columns(dense)


def daily_fact(spark: SparkSession, folder: str, days: Days) -> DataFrame:
    """`build_daily_revenue` over the folder's product and sales tables."""
    return build_daily_revenue(products_of(spark, folder), sales_of(spark, folder), days)


def sold_days(spark: SparkSession, folder: str, days: Days) -> DataFrame:
    """The fact's rows with sales: (sku_id, date_id, sales, price), without building the days that sold nothing."""
    units = daily_units(sales_of(spark, folder).where(F.col("sku_id").isNotNull()), days)
    return units.join(products_of(spark, folder).select("sku_id", "price"), "sku_id")
