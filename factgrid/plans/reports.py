"""Reports on the sales feed and the run log: what the fact drops, repeats and receives late."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factgrid.functions.time import DayWindow, utc_day
from factgrid.operators import versions
from factgrid.operators.conform import conform_products
from factgrid.operators.joins import join_small
from factgrid.operators.versions import latest_sales_lines
from factgrid.plans.common import sold_days
from factgrid.sinks.partitioned import stage_table
from factgrid.sources.tables import read_table

HOUR_MICROS = 3_600_000_000


def _positive(c: str):
    """Units counted by the fact: positive values, else 0."""
    return F.when(F.col(c) > 0, F.col(c)).otherwise(F.lit(0))


def z(c: str):
    """A possibly missing count as a bigint, 0 when NULL."""
    return F.coalesce(F.col(c), F.lit(0)).cast("long")


def _product_keys(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "product_bv").select("sku_id").distinct()


def orphan_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per day and reason, the sales rows the revenue fact silently drops.

    Rows are first summed per (sku_id, day, reason) so the membership test
    against the catalog joins aggregated rows, never the raw feed of a hot SKU.
    """
    sales = read_table(spark, folder, "sales_bv")
    reason = (
        F.when(F.col("sales").isNull(), "null_units")
        .when(F.col("sales") <= 0, "non_positive_units")
        .when(F.col("order_ts").isNull(), "null_order_ts")
        .when(F.col("sku_id").isNull(), "null_sku")
    )
    pre = sales.groupBy("sku_id", utc_day("order_ts").alias("date_id"), reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.coalesce(F.col("sales"), F.lit(0))).alias("units")
    )
    known = _product_keys(spark, folder).withColumn("_known", F.lit(True))
    tagged = pre.join(known, "sku_id", "left").select(
        "date_id",
        F.coalesce(F.col("reason"), F.when(F.col("_known").isNull(), F.lit("unknown_sku"))).alias("reason"),
        "rows",
        "units",
    )
    return (
        tagged.where(F.col("reason").isNotNull())
        .groupBy("date_id", "reason")
        .agg(F.sum("rows").alias("rows"), F.sum("units").cast("long").alias("units"))
    )


def duplicate_sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per order day: rows, distinct rows, order lines, all units and latest-load units.

    Repeats are counted first, so that a line's few distinct loads are compared in
    one more shuffle by line, and days are summed from there.
    """
    loads = read_table(spark, folder, "sales_bv").groupBy("order_id", "sku_id", "sales", "order_ts", "insert_timestamp_utc").agg(
        F.count(F.lit(1)).alias("n")
    )
    line = Window.partitionBy("order_id", "sku_id")
    load = F.struct("insert_timestamp_utc", "sales", "order_ts")
    # Within a line and day, the first load stands for the line.
    first_of_day = Window.partitionBy("order_id", "sku_id", "date_id").orderBy(load)
    ranked = loads.select("*", utc_day("order_ts").alias("date_id"), load.eqNullSafe(F.max(load).over(line)).alias("latest"))
    ranked = ranked.where(F.col("order_ts").isNotNull()).withColumn("place", F.row_number().over(first_of_day))
    units = _positive("sales")
    return ranked.groupBy("date_id").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("place") == 1).alias("lines"),
        F.sum(units * F.col("n")).cast("long").alias("units_all"),
        F.sum(F.when(F.col("latest"), units).otherwise(0)).cast("long").alias("units_latest"),
    )


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per order day, how long rows take to arrive: under a day, under a week, later."""
    sales = read_table(spark, folder, "sales_bv").where(F.col("order_ts").isNotNull())
    lag = F.unix_micros("insert_timestamp_utc") - F.unix_micros("order_ts")
    day, week = 24 * HOUR_MICROS, 7 * 24 * HOUR_MICROS
    return sales.groupBy(utc_day("order_ts").alias("date_id")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag < day).alias("within_1d"),
        F.count_if((lag >= day) & (lag < week)).alias("within_7d"),
        F.count_if(lag >= week).alias("later"),
        (F.max(lag) / F.lit(float(HOUR_MICROS))).alias("max_lag_hours"),
    )


def reconcile_units(
    spark: SparkSession, folder: str, start: str = "2025-03-01", end: str = "2025-03-31"
) -> DataFrame:
    """Per day: units in the fact, units in the source, units of unknown SKUs, and the gap."""
    days = DayWindow(start, end)
    fact_units = sold_days(spark, folder, days).groupBy("date_id").agg(F.sum("sales").alias("fact_units"))
    sales = read_table(spark, folder, "sales_bv").where(
        (F.col("sales") > 0) & days.ts_filter("order_ts")
    )
    pre = sales.groupBy("sku_id", utc_day("order_ts").alias("date_id")).agg(F.sum("sales").alias("u"))
    known = _product_keys(spark, folder).withColumn("_known", F.lit(True))
    src = (
        pre.join(known, "sku_id", "left")
        .groupBy("date_id")
        .agg(
            F.sum("u").alias("source_units"),
            F.sum(F.when(F.col("_known").isNull(), F.col("u")).otherwise(0)).alias("unknown_sku_units"),
        )
    )
    cal = spark.range(1).select(F.explode(days.days_array()).alias("date_id"))
    out = cal.join(fact_units, "date_id", "left").join(src, "date_id", "left")
    return out.select(
        "date_id",
        z("fact_units").alias("fact_units"),
        z("source_units").alias("source_units"),
        z("unknown_sku_units").alias("unknown_sku_units"),
        (z("source_units") - z("unknown_sku_units") - z("fact_units")).alias("diff"),
    )


def run_log_by_day(runs: DataFrame) -> DataFrame:
    """Per process date: runs, successes, last status and last successful start."""
    return runs.groupBy(F.col("process_date").alias("date_id")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("status") == "success").alias("successes"),
        F.max(F.struct("started_at", "run_id", "status"))["status"].alias("last_status"),
        F.max(F.when(F.col("status") == "success", F.col("started_at"))).alias("last_success_at"),
    )


def schedule_status(
    spark: SparkSession, folder: str, start: str = "2025-01-01", end: str = "2025-04-30"
) -> DataFrame:
    """Per scheduled day: attempts, outcome and what catch-up must do."""
    days = DayWindow(start, end)
    cal = spark.range(1).select(F.explode(days.days_array()).alias("date_id"))
    log = run_log_by_day(read_table(spark, folder, "load_runs"))
    out = cal.join(log, "date_id", "left")
    runs = F.coalesce(F.col("runs"), F.lit(0)).cast("long")
    succ = F.coalesce(F.col("successes"), F.lit(0)).cast("long")
    return out.select(
        "date_id",
        runs.alias("runs"),
        succ.alias("successes"),
        "last_status",
        "last_success_at",
        F.when(succ > 0, "none").when(runs > 0, "retry").otherwise("backfill").alias("action"),
    )


def published_days(runs: DataFrame) -> DataFrame:
    """(date_id, last_success_at) for process dates with a successful run."""
    ok = runs.where(F.col("status") == "success")
    return ok.groupBy(F.col("process_date").alias("date_id")).agg(
        F.max("started_at").alias("last_success_at")
    )


def late_rows(sales: DataFrame, published: DataFrame) -> DataFrame:
    """Sales rows loaded after the last successful run of their order day.

    The published-day table has one row per calendar day and is broadcast
    after a size check, so the sales feed is never shuffled by day.
    """
    dated = sales.where(F.col("order_ts").isNotNull()).withColumn("date_id", utc_day("order_ts"))
    joined = join_small(dated, published, "date_id")
    return joined.where(F.col("insert_timestamp_utc") > F.col("last_success_at"))


def days_to_restate(spark: SparkSession, folder: str) -> DataFrame:
    """Published days that received sales after their last successful run."""
    published = published_days(read_table(spark, folder, "load_runs"))
    late = late_rows(read_table(spark, folder, "sales_bv"), published)
    counted = F.col("sku_id").isNotNull() & (F.col("sales") > 0)
    return late.groupBy("date_id", "last_success_at").agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.coalesce(F.sum(F.when(counted, F.col("sales"))), F.lit(0)).cast("long").alias("late_units"),
    )


def restatement_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Per product and published day, how restating changes the units last published.

    Only product-days with sales can differ, so the report is built from the
    sparse daily sums and never densified.
    """
    published = published_days(read_table(spark, folder, "load_runs"))
    sales = read_table(spark, folder, "sales_bv").where(
        F.col("sku_id").isNotNull() & F.col("order_ts").isNotNull() & (F.col("sales") > 0)
    )
    dated = join_small(sales.withColumn("date_id", utc_day("order_ts")), published, "date_id")
    sums = dated.groupBy("sku_id", "date_id").agg(
        F.sum(F.when(F.col("insert_timestamp_utc") <= F.col("last_success_at"), F.col("sales")).otherwise(0)).alias(
            "published_sales"
        ),
        F.sum("sales").alias("restated_sales"),
    )
    known = _product_keys(spark, folder)
    out = sums.where(F.col("published_sales") != F.col("restated_sales")).join(known, "sku_id", "left_semi")
    return out.select(
        "sku_id",
        "date_id",
        F.col("published_sales").cast("long"),
        F.col("restated_sales").cast("long"),
        (F.col("restated_sales") - F.col("published_sales")).cast("long").alias("delta"),
    )


def latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """The latest load of each sales order line, rows returned unchanged."""
    return latest_sales_lines(read_table(spark, folder, "sales_bv"))


def price_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Price events as half-open validity ranges per SKU."""
    return versions.price_ranges(read_table(spark, folder, "price_events"))


def product_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each SKU's price history from its historized product loads, as validity ranges."""
    return versions.product_price_history(read_table(spark, folder, "product_bv"))



def explain_restated_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Per published day, how late sales, changed prices and new products move its revenue if rebuilt today.

    Revenue as published counts what was loaded when the day last ran successfully.
    Products without a load then are new; a missing price counts as 0. Only products that sold on a day
    can move it, so daily sums are compared and nothing is densified.
    """
    products = read_table(spark, folder, "product_bv")
    published = published_days(read_table(spark, folder, "load_runs"))
    sales = read_table(spark, folder, "sales_bv").where(F.col("sku_id").isNotNull() & F.col("order_ts").isNotNull() & (F.col("sales") > 0))
    dated = join_small(sales.withColumn("date_id", utc_day("order_ts")), published, "date_id")
    known = F.col("insert_timestamp_utc") <= F.col("last_success_at")
    sums = dated.groupBy("sku_id", "date_id", "last_success_at").agg(
        F.sum("sales").alias("units_now"), F.sum(F.when(known, F.col("sales")).otherwise(0)).alias("units_then")
    )
    priced = versions.as_of(sums, "last_success_at", versions.load_history(products), "insert_timestamp_utc", "sku_id", ["price"], "load")
    current = conform_products(products).select("sku_id", F.coalesce("price", F.lit(0.0)).alias("now"))
    then, now, new = F.coalesce("load.price", F.lit(0.0)), F.col("now"), F.col("load").isNull()
    parts = {
        "published_revenue": then * F.col("units_then"),
        "late_sales": F.when(~new, then * (F.col("units_now") - F.col("units_then"))),
        "price_changes": F.when(~new, (now - then) * F.col("units_now")),
        "new_products": F.when(new, now * F.col("units_now")),
        "restated_revenue": now * F.col("units_now"),
    }
    days = priced.join(current, "sku_id").groupBy("date_id").agg(*[F.sum(part).alias(name) for name, part in parts.items()])
    return published.select("date_id").join(days, "date_id", "left").fillna(0.0)


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Per pair of products, the orders that contain both and how far they exceed chance (`lift`).

    An order contains a product with positive units, however often its line was
    loaded. Every pair is counted, those of single orders too.
    """
    sales = read_table(spark, folder, "sales_bv").where(F.col("sku_id").isNotNull() & (F.col("sales") > 0))
    bought = stage_table(sales.select("order_id", "sku_id").distinct(), "bought")
    orders = bought.select("order_id").distinct().count()
    sold = bought.groupBy("sku_id").agg(F.count("*").alias("n"))
    other = bought.withColumnRenamed("sku_id", "sku_b")
    pairs = (
        bought.withColumnRenamed("sku_id", "sku_a").join(other, "order_id").where("sku_a < sku_b")
        .groupBy("sku_a", "sku_b").agg(F.count("*").alias("orders"))
    )
    counted = pairs.join(sold.toDF("sku_a", "orders_a"), "sku_a").join(sold.toDF("sku_b", "orders_b"), "sku_b")
    lift = F.col("orders") * F.lit(float(orders)) / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counted.select("sku_a", "sku_b", "orders", "orders_a", "orders_b", lift.alias("lift"))


def sales_corrections_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per order day of the latest load: how much later loads corrected the order lines.

    Per order line (order_id, sku_id) the first load is the smallest by
    (insert_timestamp_utc, sales, order_ts) and the latest the largest, NULLs
    lowest; both come from one aggregate, so a line's loads never move as a
    group. Per UTC day of the latest load's order time (lines whose latest
    order time is NULL are left out): lines; reloaded_lines = lines loaded at
    more than one instant; unit_changes = lines whose latest units differ from
    the first load's (NULL-safe); day_moves = lines whose order day changed;
    units_first and units_latest = positive units of the first and the latest
    loads.
    """
    sales = read_table(spark, folder, "sales_bv")
    order = F.struct("insert_timestamp_utc", "sales", "order_ts")
    per_line = sales.groupBy("order_id", "sku_id").agg(
        F.min(order).alias("first"), F.max(order).alias("latest")
    )
    first_day, latest_day = utc_day("first.order_ts"), utc_day("latest.order_ts")
    return (
        per_line.where(F.col("latest.order_ts").isNotNull())
        .groupBy(latest_day.alias("date_id"))
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_if(F.col("first.insert_timestamp_utc") != F.col("latest.insert_timestamp_utc")).alias("reloaded_lines"),
            F.count_if(~F.col("first.sales").eqNullSafe(F.col("latest.sales"))).alias("unit_changes"),
            F.count_if(~first_day.eqNullSafe(latest_day)).alias("day_moves"),
            F.sum(_positive("first.sales")).cast("long").alias("units_first"),
            F.sum(_positive("latest.sales")).cast("long").alias("units_latest"),
        )
    )
