"""Estimates over the sales feed: distinct counts, quantiles, heavy hitters, forecasts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factgrid.functions.time import DayWindow, utc_day
from factgrid.plans.revenue import units_series
from factgrid.sources.tables import read_table

# Relative standard deviation of the HyperLogLog++ sketches (about 1%).
DISTINCT_RSD = 0.01


def _valid_sales(spark: SparkSession, folder: str) -> DataFrame:
    sales = read_table(spark, folder, "sales_bv")
    return sales.where(F.col("sku_id").isNotNull() & F.col("order_ts").isNotNull() & (F.col("sales") > 0))


def approx_distinct_orders_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day, the estimated number of distinct orders with valid sales.

    A HyperLogLog++ sketch per day merges across tasks, so no order ids are
    shuffled and memory per day is fixed.
    """
    return _valid_sales(spark, folder).groupBy(utc_day("order_ts").alias("date_id")).agg(
        F.approx_count_distinct("order_id", DISTINCT_RSD).cast("double").alias("orders")
    )


def approx_distinct_skus_sold(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day, the estimated number of distinct SKUs that sold at least one unit."""
    return _valid_sales(spark, folder).groupBy(utc_day("order_ts").alias("date_id")).agg(
        F.approx_count_distinct("sku_id", DISTINCT_RSD).cast("double").alias("skus")
    )


def _at_rank(sorted_values: Column, rank: int) -> Column:
    return F.element_at(sorted_values, rank)


def approx_daily_units_quantiles(
    spark: SparkSession, folder: str, start: str = "2025-01-01", end: str = "2025-04-30"
) -> DataFrame:
    """Per product, the median and 90th percentile of its daily units, zero days included.

    A product's series holds one value per window day, so it is sorted whole
    and the quantiles are read at their exact ranks (ceil(q * n)).
    """
    days = DayWindow(start, end)
    n = days.n_days
    series = units_series(spark, folder, days).withColumn("s", F.array_sort("units"))
    r50, r90 = max(1, -(-n * 50 // 100)), max(1, -(-n * 90 // 100))
    return series.select(
        "sku_id", _at_rank(F.col("s"), r50).alias("p50"), _at_rank(F.col("s"), r90).alias("p90")
    )


def approx_top_skus(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """The k SKUs with the most units over all valid sales.

    Units are summed per SKU with partial aggregation (a best seller costs one
    row per task), then a distributed top-k keeps k rows per task.
    """
    totals = _valid_sales(spark, folder).groupBy("sku_id").agg(F.sum("sales").alias("units"))
    top = totals.orderBy(F.desc("units"), F.asc("sku_id")).limit(k)
    return top.select("sku_id", F.col("units").cast("double").alias("units"))


def forecast_daily_units(
    spark: SparkSession,
    folder: str,
    train_start: str = "2025-01-01",
    train_end: str = "2025-04-16",
    horizon_end: str = "2025-04-30",
    half_life_days: float = 14.0,
) -> DataFrame:
    """Forecast each product's daily units after the training window.

    The forecast is the weighted median of the product's daily units over the
    whole training window, zero days included. A day's weight halves every
    `half_life_days`. For total absolute error the median is the best constant,
    and on intermittent sales it beats a recent mean, which zero days drag
    toward values that rarely occur.
    """
    train = DayWindow(train_start, train_end)
    horizon = DayWindow(train.end + timedelta(days=1), horizon_end)
    series = units_series(spark, folder, train)
    weight = lambda i: F.pow(F.lit(0.5), (train.n_days - 1 - i) / half_life_days)
    weighted = F.transform("units", lambda u, i: F.struct(u.alias("units"), weight(i).alias("weight")))
    # Every series has one value per training day, so all have the same total weight.
    half = sum(0.5 ** (age / half_life_days) for age in range(train.n_days)) / 2
    # Walk the days from fewest to most units until half of the weight is passed.
    start = F.struct(F.lit(0.0).alias("passed"), F.lit(0.0).alias("units"))
    median = F.aggregate(
        F.array_sort(weighted),
        start,
        lambda seen, d: F.struct(
            (seen["passed"] + d["weight"]).alias("passed"),
            F.when(seen["passed"] < half, d["units"].cast("double")).otherwise(seen["units"]).alias("units"),
        ),
        lambda seen: seen["units"],
    )
    out = series.select("sku_id", median.alias("forecast"))
    return out.select("sku_id", F.explode(horizon.days_array()).alias("date_id"), F.col("forecast").cast("double"))

