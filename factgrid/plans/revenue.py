"""Jobs building and rolling up the dense daily revenue fact."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factgrid.functions.time import DaySet, DayWindow, utc_day, utc_midnight
from factgrid.operators import conform as conform_ops
from factgrid.operators import timegrid
from factgrid.operators.pricing import attach_valid_price
from factgrid.operators.versions import latest_sales_lines
from factgrid.plans.common import (
    build_daily_revenue,
    daily_fact,
    fact_columns,
    products_of,
    sales_of,
    sold_days,
)
from factgrid.sources.schemas import PRODUCT_LOADS_SCHEMA, PRODUCT_SCHEMA, SALES_SCHEMA
from factgrid.sources.tables import read_csv, read_table


def conform_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products in the conformed shape: one row per SKU with its current price."""
    return products_of(spark, folder)


def conform_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales in the conformed shape, only lines with strictly positive units."""
    return conform_ops.conform_sales(read_table(spark, folder, "sales_bv"))


def filter_date_window(
    spark: SparkSession, folder: str, start: str = "2025-02-10", end: str = "2025-02-16"
) -> DataFrame:
    """Conformed sales whose UTC order day lies in the inclusive window, with that day."""
    days = DayWindow(start, end)
    sales = conform_ops.conform_sales(read_table(spark, folder, "sales_bv"))
    return sales.where(days.ts_filter("order_ts")).withColumn("date_id", utc_day("order_ts"))


def event_day(spark: SparkSession, folder: str) -> DataFrame:
    """Every sales row with the UTC calendar day of its order time."""
    sales = read_table(spark, folder, "sales_bv")
    return sales.select(
        "order_id", "sku_id", "order_ts", "insert_timestamp_utc", utc_day("order_ts").alias("date_id")
    )


def product_day_grid(
    spark: SparkSession, folder: str, start: str = "2025-03-01", end: str = "2025-03-07"
) -> DataFrame:
    """Every distinct SKU of the product loads crossed with every day of the window."""
    products = read_table(spark, folder, "product_bv")
    return timegrid.product_day_grid(products, DayWindow(start, end))


def attach_price(
    spark: SparkSession, folder: str, start: str = "2025-03-01", end: str = "2025-03-07"
) -> DataFrame:
    """The product-day grid with each SKU's current price, one row per cell."""
    grid = timegrid.day_grid(products_of(spark, folder), DayWindow(start, end))
    return grid.select("sku_id", "date_id", "price")


def daily_units(spark: SparkSession, folder: str) -> DataFrame:
    """Units per SKU and UTC day over all valid sales, all days."""
    return timegrid.daily_units(sales_of(spark, folder))


def fill_missing_days(
    spark: SparkSession, folder: str, start: str = "2025-04-01", end: str = "2025-04-30"
) -> DataFrame:
    """Units for every product on every day of the window, zero where nothing sold."""
    days = DayWindow(start, end)
    units = timegrid.daily_units(sales_of(spark, folder).where(F.col("sku_id").isNotNull()), days)
    keys = read_table(spark, folder, "product_bv").select("sku_id").distinct()
    return timegrid.fill_missing_days(keys, units, days)


def daily_revenue(
    spark: SparkSession, folder: str, start: str = "2025-03-01", end: str = "2025-03-31"
) -> DataFrame:
    """The dense revenue fact over a window: every product on every day."""
    return daily_fact(spark, folder, DayWindow(start, end))


def daily_revenue_of_files(
    spark: SparkSession, products: str, sales: str, start: str = "2025-01-01", end: str = "2025-01-31"
) -> DataFrame:
    """The dense fact from CSV files with a header: product loads and sales, each a file or a folder of files.

    Columns are found by name and cast to their declared types; a malformed value fails the job.
    """
    loads = conform_ops.conform(read_csv(spark, products), PRODUCT_LOADS_SCHEMA)
    lines = conform_ops.conform(read_csv(spark, sales), SALES_SCHEMA)
    return build_daily_revenue(conform_ops.conform_products(loads), lines, DayWindow(start, end))


def daily_revenue_latest_versions(
    spark: SparkSession, folder: str, start: str = "2025-03-01", end: str = "2025-03-31"
) -> DataFrame:
    """The dense fact counting only the latest load of each order line."""
    lines = latest_sales_lines(read_table(spark, folder, "sales_bv"))
    return build_daily_revenue(products_of(spark, folder), lines, DayWindow(start, end))


def valid_price_dense(spark: SparkSession, folder: str, days: DayWindow) -> DataFrame:
    """Products x days with units and the price valid at each day's 00:00 UTC."""
    units = timegrid.daily_units(sales_of(spark, folder).where(F.col("sku_id").isNotNull()), days)
    events = read_table(spark, folder, "price_events")
    return attach_valid_price(products_of(spark, folder), events, days, units)


def revenue_at_valid_price(
    spark: SparkSession, folder: str, start: str = "2025-03-01", end: str = "2025-03-31"
) -> DataFrame:
    """The dense fact priced with the price event valid at each day's 00:00 UTC."""
    dense = valid_price_dense(spark, folder, DayWindow(start, end))
    return fact_columns(dense.drop("price").withColumnRenamed("valid_price", "price"))


def dynamic_vs_static_revenue(
    spark: SparkSession, folder: str, start: str = "2025-03-01", end: str = "2025-03-31"
) -> DataFrame:
    """Product-days whose revenue at the day's valid price differs from today's static price."""
    dense = valid_price_dense(spark, folder, DayWindow(start, end))
    units = F.coalesce(F.col("sales"), F.lit(0)).cast("long")
    out = dense.select(
        "sku_id",
        "date_id",
        units.alias("sales"),
        F.col("price").alias("static_price"),
        F.col("valid_price"),
        (F.col("price") * units).alias("static_revenue"),
        (F.col("valid_price") * units).alias("valid_revenue"),
    )
    return out.where(~F.col("static_revenue").eqNullSafe(F.col("valid_revenue")))


def monthly_revenue_by_sku(
    spark: SparkSession, folder: str, start: str = "2025-01-01", end: str = "2025-04-30"
) -> DataFrame:
    """The fact rolled up to product and month, months without sales included.

    Only days with sales are summed. The months are generated after the join,
    so neither a day grid nor a month grid is shuffled.
    """
    days = DayWindow(start, end)
    months = DaySet(d.replace(day=1) for d in days.days())
    sold = timegrid.daily_units(sales_of(spark, folder).where(F.col("sku_id").isNotNull()), days)
    monthly = sold.groupBy("sku_id", F.trunc("date_id", "month").alias("month")).agg(
        F.sum("sales").alias("sales"), F.count(F.lit(1)).alias("days_with_sales")
    )
    products = products_of(spark, folder).select("sku_id", "price")
    sales = F.coalesce(F.col("sales"), F.lit(0))
    return timegrid.densify(products, months, day="month", units=monthly).select(
        "sku_id",
        "month",
        sales.alias("sales"),
        (F.col("price") * sales).alias("revenue"),
        F.coalesce(F.col("days_with_sales"), F.lit(0)).alias("days_with_sales"),
    )


def daily_revenue_totals(
    spark: SparkSession, folder: str, start: str = "2025-01-01", end: str = "2025-04-30"
) -> DataFrame:
    """Per day: products, products sold, units, revenue and units sold without a price.

    Days that sold nothing add only zeros, so the sums run over days with sales.
    `_none` is what all products together earn on a day without sales: 0, or
    NULL if none has a price.
    """
    days = DayWindow(start, end)
    catalog = products_of(spark, folder).agg(F.count(F.lit(1)).alias("products"), F.sum(F.col("price") * 0).alias("_none"))
    totals = sold_days(spark, folder, days).groupBy("date_id").agg(
        F.count(F.lit(1)).alias("products_sold"),
        F.sum("sales").alias("units"),
        F.sum(F.col("price") * F.col("sales")).alias("revenue"),
        F.sum(F.when(F.col("price").isNull(), F.col("sales")).otherwise(F.lit(0))).alias("unpriced_units"),
    )

    def or_zero(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)).alias(name)

    return timegrid.day_grid(catalog.where("products > 0"), days).join(totals, "date_id", "left").select(
        "date_id",
        "products",
        or_zero("products_sold"),
        or_zero("units"),
        (F.col("_none") + or_zero("revenue")).alias("revenue"),
        or_zero("unpriced_units"),
    )


def top_skus_by_revenue(
    spark: SparkSession, folder: str, start: str = "2025-03-01", end: str = "2025-03-31", k: int = 10
) -> DataFrame:
    """The k products with the highest revenue on each day (ties by sku_id).

    Only sold product-days can have revenue > 0, so the ranking starts from
    the sparse daily sums instead of the dense grid. Spark applies the rank
    limit per partition before the exchange, so each day's shuffle carries at
    most k rows per task however many products sold.
    """
    days = DayWindow(start, end)
    priced = sold_days(spark, folder, days).select(
        "date_id", "sku_id", "sales", (F.col("price") * F.col("sales")).alias("revenue")
    )
    w = Window.partitionBy("date_id").orderBy(F.desc("revenue"), F.asc("sku_id"))
    ranked = priced.where(F.col("revenue") > 0).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("date_id", "rank", "sku_id", "revenue", "sales")


def revenue_month_to_date(
    spark: SparkSession, folder: str, start: str = "2025-03-01", end: str = "2025-03-31"
) -> DataFrame:
    """Running month-to-date units and revenue per product and day."""
    fact = daily_fact(spark, folder, DayWindow(start, end))
    w = (
        Window.partitionBy("sku_id", F.trunc("date_id", "month"))
        .orderBy("date_id")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return fact.select(
        "sku_id",
        "date_id",
        F.sum("sales").over(w).alias("mtd_sales"),
        F.sum("revenue").over(w).alias("mtd_revenue"),
    )


def units_series(spark: SparkSession, folder: str, days: DayWindow) -> DataFrame:
    """(sku_id, units array) per product: daily units in day order, zeros included."""
    units = timegrid.daily_units(sales_of(spark, folder).where(F.col("sku_id").isNotNull()), days)
    keys = read_table(spark, folder, "product_bv").select("sku_id").distinct()
    packed = timegrid.pack_dense(units, days, "sku_id", "date_id", "_units")
    zeros = F.array_repeat(F.lit(0).cast("long"), days.n_days)
    series = F.coalesce(F.transform("_units", lambda x: F.coalesce(x["sales"], F.lit(0)).cast("long")), zeros)
    return keys.join(packed, "sku_id", "left").select("sku_id", series.alias("units"))


def zero_sale_days_per_sku(
    spark: SparkSession, folder: str, start: str = "2025-03-01", end: str = "2025-03-31"
) -> DataFrame:
    """Per product: days with sales, days without, and the longest run of days without."""
    days = DayWindow(start, end)
    series = units_series(spark, folder, days)
    run = F.aggregate(
        F.col("units"),
        F.struct(F.lit(0).alias("cur"), F.lit(0).alias("best")),
        lambda acc, u: F.struct(
            F.when(u > 0, 0).otherwise(acc["cur"] + 1).alias("cur"),
            F.greatest(acc["best"], F.when(u > 0, 0).otherwise(acc["cur"] + 1)).alias("best"),
        ),
        lambda acc: acc["best"],
    )
    sale_days = F.size(F.filter(F.col("units"), lambda u: u > 0))
    return series.select(
        "sku_id",
        sale_days.cast("int").alias("sale_days"),
        (F.lit(days.n_days) - sale_days).cast("int").alias("zero_days"),
        run.cast("int").alias("longest_zero_run"),
    )


def days_since_last_sale(
    spark: SparkSession,
    folder: str,
    start: str = "2025-04-01",
    end: str = "2025-04-30",
    lookback_start: str = "2025-01-01",
) -> DataFrame:
    """For every product and day, days since the product last sold (NULL if not since lookback)."""
    report = DayWindow(start, end)
    history = DayWindow(lookback_start, end)
    units = timegrid.daily_units(sales_of(spark, folder).where(F.col("sku_id").isNotNull()), history)
    keys = read_table(spark, folder, "product_bv").select("sku_id").distinct()
    sold = units.select("sku_id", "date_id", F.col("date_id").alias("sold_on"))
    dense = timegrid.densify(keys, history, units=sold)
    w = Window.partitionBy("sku_id").orderBy("date_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.last("sold_on", ignorenulls=True).over(w)
    out = dense.select("sku_id", "date_id", F.date_diff("date_id", last).cast("int").alias("days_since_sale"))
    return out.where(report.contains(F.col("date_id")))


def check_missing_price(
    spark: SparkSession, folder: str, start: str = "2025-03-01", end: str = "2025-03-31"
) -> DataFrame:
    """Products whose current price is NULL, with the units their NULL revenue hides."""
    days = DayWindow(start, end)
    unpriced = products_of(spark, folder).where(F.col("price").isNull()).select("sku_id")
    units = (
        timegrid.daily_units(sales_of(spark, folder).where(F.col("sku_id").isNotNull()), days)
        .groupBy("sku_id")
        .agg(F.sum("sales").alias("sales"))
    )
    return unpriced.join(units, "sku_id", "left").select(
        "sku_id", F.coalesce(F.col("sales"), F.lit(0)).cast("long").alias("sales")
    )


def check_missing_price_window(
    spark: SparkSession, folder: str, start: str = "2025-01-01", end: str = "2025-04-30"
) -> DataFrame:
    """Per day of the window, the products whose current price is missing but which sold, and their units."""
    days = DayWindow(start, end)
    unpriced = products_of(spark, folder).where(F.col("price").isNull()).select("sku_id")
    hidden = timegrid.daily_units(sales_of(spark, folder), days).join(unpriced, "sku_id", "left_semi")
    sums = hidden.groupBy("date_id").agg(F.count("*").alias("products_sold"), F.sum("sales").alias("units"))
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    calendar = spark.range(1).select(F.explode(days.days_array()).alias("date_id"))
    return calendar.join(sums, "date_id", "left").select("date_id", zero("products_sold"), zero("units"))


def valid_price_changes(
    spark: SparkSession, folder: str, start: str = "2025-03-01", end: str = "2025-03-31"
) -> DataFrame:
    """Per product, the window days whose valid price differs from the day before.

    The valid price of a day is the price event in force at its 00:00 UTC (see
    `revenue_at_valid_price`); the first window day is compared with the day
    before the window. A price appearing or vanishing (NULL) is a change.
    """
    days = DayWindow(start, end)
    wide = DayWindow(days.start - timedelta(days=1), days.end)
    events = read_table(spark, folder, "price_events")
    keys = read_table(spark, folder, "product_bv").select("sku_id").distinct()
    dense = attach_valid_price(keys, events, wide)
    w = Window.partitionBy("sku_id").orderBy("date_id")
    prev = F.lag("valid_price").over(w)
    out = dense.select("sku_id", "date_id", prev.alias("old_price"), F.col("valid_price").alias("new_price"))
    return out.where(days.contains(F.col("date_id")) & ~F.col("old_price").eqNullSafe(F.col("new_price")))


def daily_revenue_parts(
    spark: SparkSession, folder: str, start: str = "1997-01-01", end: str = "1997-01-31"
) -> DataFrame:
    """The dense revenue fact over a star schema of parts and line items.

    Parts are the products (key p_partkey, price p_retailprice); line items are
    the sales (l_partkey, units l_quantity truncated to whole units, day of
    l_shipdate). The ship date is a wall-clock date-time without zone, so its
    calendar date is taken as is and placed at 00:00 UTC.
    """
    parts = conform_ops.conform(
        read_table(spark, folder, "part"), PRODUCT_SCHEMA, rename={"sku_id": "p_partkey", "price": "p_retailprice"}
    )
    items = read_table(spark, folder, "lineitem").select(
        F.col("l_partkey").cast("string").alias("sku_id"),
        utc_midnight(F.to_date("l_shipdate")).alias("order_ts"),
        F.col("l_quantity").cast("long").alias("sales"),
    )
    return build_daily_revenue(parts, items, DayWindow(start, end))
