"""Jobs on prices that change: settling a month, restating repriced days and the effect of each change."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType

from factgrid.functions.time import DAY_MICROS, DaySet, DayWindow, utc_instant
from factgrid.operators import changes as change_ops
from factgrid.operators.pricing import deciding_events, events_known_at_runs, forward_fill, with_day_change
from factgrid.operators.timegrid import daily_units, densify
from factgrid.operators.versions import price_ranges, with_previous
from factgrid.plans.common import sales_of
from factgrid.plans.publish import gated_copy, publish
from factgrid.plans.reports import published_days
from factgrid.plans.revenue import revenue_at_valid_price
from factgrid.sinks.partitioned import create_table, new_table_path, read_partitioned, replace_partitions, stage_table
from factgrid.sources.tables import read_table

SETTLED_SCHEMA = StructType(
    [
        StructField("sku_id", StringType()),
        StructField("date_id", DateType()),
        StructField("sales", LongType()),
        StructField("revenue", DoubleType()),
        StructField("unpriced_sales", LongType()),
        StructField("month", DateType()),
    ]
)


def _counted(lines: DataFrame) -> DataFrame:
    return lines.where(F.col("sku_id").isNotNull() & F.col("order_ts").isNotNull() & (F.col("sales") > 0))


def settled_revenue(products: DataFrame, lines: DataFrame, events: DataFrame, days: DayWindow) -> DataFrame:
    """Dense units and revenue with every line at the price valid when it was ordered.

    Lines ordered before their day's first price change are summed per day and
    priced once, at the price valid at 00:00 UTC. Only the others carry a price of their own.
    `unpriced_sales` are the units without a price; they add no revenue.
    """
    priced = with_day_change(_counted(lines).where(days.ts_filter("order_ts")).select("sku_id", "order_ts", "sales"), events)
    price, units, changed = F.col("change.price"), F.col("sales"), F.col("change").isNotNull()
    sums = priced.groupBy("sku_id", "date_id").agg(
        F.sum(units).alias("units"),
        F.sum(F.when(~changed, units)).alias("opening_units"),
        F.sum(F.when(changed, price * units)).alias("changed_revenue"),
        F.sum(F.when(changed & price.isNull(), units)).alias("changed_unpriced"),
    )
    dense = densify(products.select("sku_id").distinct(), days, sums=sums, prices=deciding_events(events, days))
    opening = F.col("event.price")
    zero = lambda c: F.coalesce(c, F.lit(0))
    return forward_fill(dense, "event").select(
        "sku_id",
        "date_id",
        zero(F.col("units")).cast("long").alias("sales"),
        (zero(F.col("changed_revenue")) + zero(opening * F.col("opening_units"))).cast("double").alias("revenue"),
        (zero(F.col("changed_unpriced")) + F.when(opening.isNull(), zero(F.col("opening_units"))).otherwise(0)).cast("long").alias("unpriced_sales"),
    )


def settle_month_revenue(spark: SparkSession, folder: str, month: str = "2025-03-01", target: str | None = None) -> DataFrame:
    """Close a month: its final order lines, corrections and changes applied, at the prices they were ordered at.

    The month's partition of the settled table is replaced whole once the
    result has neither NULL keys nor negative values; other months stay.
    """
    path = target or new_table_path(spark, "settled_revenue")
    days = DayWindow(month).whole_months()
    lines = change_ops.apply_changes(
        change_ops.snapshot_lines(read_table(spark, folder, "sales_bv")),
        change_ops.deciding_changes(read_table(spark, folder, "sales_changes")),
    )
    settled = settled_revenue(read_table(spark, folder, "product_bv"), lines, read_table(spark, folder, "price_events"), days)
    create_table(spark, path, SETTLED_SCHEMA, ("month",))
    with gated_copy(settled.withColumn("month", F.trunc("date_id", "month")), days, ("null_keys", "negative_metrics"), ("month",)) as staged:
        replace_partitions(staged, path, ("month",), grouped=True)
    return read_partitioned(spark, path, SETTLED_SCHEMA).where(F.col("month") == F.lit(days.start)).drop("month")


def repriced_days(products: DataFrame, sales: DataFrame, events: DataFrame, runs: DataFrame) -> DataFrame:
    """Products and published days whose valid price is now another than the day's last successful run saw.

    Only products with an event that some run had not seen are compared. The runs,
    one per published day, reach the driver as a list.
    """
    known = sorted((r.date_id, r.last_success_at) for r in published_days(runs).collect())
    if not known:
        empty = "sku_id string, date_id date, published_price double, restated_price double, sales long, revenue double"
        return products.sparkSession.createDataFrame([], empty)
    window = DayWindow(known[0][0], known[-1][0])
    seen_by = F.array(*[F.struct(F.lit(day).alias("day"), F.lit(at).alias("at")) for day, at in known])
    seen = stage_table(events_known_at_runs(events, seen_by, window), "known_events")
    late = seen.where("late").select("sku_id").distinct()
    only_late = lambda frame: frame.join(late, "sku_id", "left_semi")
    dense = densify(
        only_late(products.select("sku_id").distinct()),
        window,
        seen=only_late(seen).select("sku_id", "date_id", "since", "once"),
        now=only_late(deciding_events(events, window)),
        units=only_late(daily_units(_counted(sales), window)),
    )
    until = Window.partitionBy("sku_id").orderBy("date_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    then = F.greatest(F.max("since").over(until), F.col("once"))
    units, price = F.coalesce("sales", F.lit(0)).cast("long"), F.col("event.price")
    compared = forward_fill(dense.withColumn("then", then), "event").select(
        "sku_id",
        "date_id",
        F.col("then.price").alias("published_price"),
        price.alias("restated_price"),
        units.alias("sales"),
        (price * units).alias("revenue"),
    )
    published = DaySet(day for day, _ in known).contains("date_id")
    return compared.where(published & ~F.col("published_price").eqNullSafe(F.col("restated_price")))


def restate_repriced_days(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Find published days whose prices were corrected or recorded late, and rebuild them at today's knowledge.

    Each such day is rebuilt for all products, gated and replaced; other days
    stay. Returns the products and days whose price changed, with both prices.
    """
    path = target or new_table_path(spark, "fact_repriced")
    tables = [read_table(spark, folder, name) for name in ("product_bv", "sales_bv", "price_events", "load_runs")]
    changed = stage_table(repriced_days(*tables), "repriced")
    days = DaySet(r.date_id for r in changed.select("date_id").distinct().collect())
    if days.n_days:
        span = revenue_at_valid_price(spark, folder, start=days.values[0], end=days.values[-1])
        publish(span.where(days.contains("date_id")), path, days)
    return changed


def price_change_effect(spark: SparkSession, folder: str, start: str = "2025-01-01", end: str = "2025-04-30") -> DataFrame:
    """Per price period its units a day, beside the period before it.

    A period runs from a price event to the SKU's next one. Only its part inside
    the window counts. Units are summed per day first, so a best seller's
    sales never meet in one task.
    """
    window = DayWindow(start, end)
    events = read_table(spark, folder, "price_events")
    sales = _counted(sales_of(spark, folder)).where(window.ts_filter("order_ts"))
    sums = with_day_change(sales, events).groupBy("sku_id", "date_id", F.col("change.valid_from").alias("valid_from")).agg(F.sum("sales").alias("units"))
    sums = stage_table(sums, "units_by_change")
    opening = sums.where("valid_from IS NULL").select("sku_id", "date_id", "units")
    dense = densify(opening.select("sku_id").distinct(), window, prices=deciding_events(events, window), units=opening)
    by_opening = forward_fill(dense, "event").where("units IS NOT NULL").select("sku_id", F.col("event.valid_from").alias("valid_from"), "units")
    units = by_opening.unionByName(sums.where("valid_from IS NOT NULL").drop("date_id")).groupBy("sku_id", "valid_from").agg(F.sum("units").alias("units"))

    first, last = F.lit(utc_instant(window.start)), F.date_add(F.lit(window.end), 1)
    last = F.timestamp_micros(F.unix_date(last).cast("long") * DAY_MICROS)
    periods = price_ranges(events).where((F.col("valid_from") < last) & (F.col("valid_to").isNull() | (F.col("valid_to") > first)))
    micros = F.unix_micros(F.least("valid_to", last)) - F.unix_micros(F.greatest("valid_from", first))
    rows = periods.join(units, ["sku_id", "valid_from"], "left").select(
        "sku_id", "valid_from", "price", F.coalesce("units", F.lit(0)).cast("long").alias("units"), (micros / DAY_MICROS).alias("days")
    )
    rates = rows.withColumn("units_per_day", F.col("units") / F.col("days")).drop("days")
    return with_previous(rates, "sku_id", "valid_from", ["price", "units_per_day"]).select(
        "*", F.col("previous.price").alias("previous_price"), F.col("previous.units_per_day").alias("previous_units_per_day")
    ).drop("previous")


def _root(prices: Column, steps: int = 64) -> Column:
    """The elasticity e at which days weighed by price^e have the units' mean log price, by bisection.

    `prices` is an array of (x, days), x being the log price less that mean. The weighted sum of
    x rises with e, and it changes its sign within the bounds taken here.
    """
    low, high = F.array_min(prices)["x"], F.array_max(prices)["x"]
    days = F.aggregate(prices, F.lit(0.0), lambda total, p: total + p["days"])
    reach = (F.log(days * F.greatest(-low / high, -high / low)) + 1) / F.least(-low, high)

    def halve(range_: Column, _: Column) -> Column:
        middle = (range_["low"] + range_["high"]) / 2
        # The largest exponent is taken off, so that nothing overflows.
        weight = lambda p: p["days"] * F.exp(middle * p["x"] - F.greatest(middle * low, middle * high))
        above = F.aggregate(prices, F.lit(0.0), lambda total, p: total + weight(p) * p["x"]) > 0
        return F.struct(F.when(above, range_["low"]).otherwise(middle).alias("low"), F.when(above, middle).otherwise(range_["high"]).alias("high"))

    start = F.struct((-reach).alias("low"), reach.alias("high"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(steps)), start, halve, lambda range_: (range_["low"] + range_["high"]) / 2)


def price_elasticity(spark: SparkSession, folder: str, start: str = "2025-01-01", end: str = "2025-04-30") -> DataFrame:
    """How strongly each product's daily units respond to its price: the exponent e of units ~ price^e.

    The best e under Poisson noise gives the days' prices, weighed by price^e, the same mean log as
    the units sold have. Days without units count; days without a price above 0 are left out.
    The exponent is NULL where it can't be told: with one price, without units, or with units only at the lowest or highest price.
    """
    days = DayWindow(start, end)
    events = read_table(spark, folder, "price_events")
    units = daily_units(_counted(sales_of(spark, folder)), days)
    dense = densify(events.select("sku_id").distinct(), days, prices=deciding_events(events, days), units=units)
    priced = forward_fill(dense, "event").select("sku_id", F.col("event.price").alias("price"), F.coalesce("sales", F.lit(0)).alias("units"))
    by_price = priced.where("price > 0").groupBy("sku_id", "price").agg(F.count("*").alias("days"), F.sum("units").alias("units"))
    per_sku = by_price.groupBy("sku_id").agg(
        F.sum("days").alias("days"),
        F.count("*").alias("prices"),
        F.sum("units").alias("units"),
        (F.sum(F.col("units") * F.log("price")) / F.sum(F.when(F.col("units") > 0, F.col("units")))).alias("mean"),
        F.min(F.when(F.col("units") > 0, F.col("price"))).alias("least_sold"),
        F.max(F.when(F.col("units") > 0, F.col("price"))).alias("most_sold"),
        F.collect_list(F.struct("price", "days")).alias("points"),
    )
    centred = F.transform("points", lambda p: F.struct((F.log(p["price"]) - F.col("mean")).alias("x"), p["days"].cast("double").alias("days")))
    # Units at a price that is neither the lowest nor the highest, or at both of these, fix the exponent.
    told = (F.col("most_sold") > F.array_min("points")["price"]) & (F.col("least_sold") < F.array_max("points")["price"])
    exponents = per_sku.withColumn("centred", centred)
    return exponents.select("sku_id", "days", "prices", F.col("units").cast("long"), F.when(told, _root(F.col("centred"))).alias("elasticity"))
