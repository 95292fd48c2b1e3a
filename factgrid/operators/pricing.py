"""Prices for the fact: today's static price or the price valid on each day.

The price valid on day D is that of the price event with the latest
valid_from at or before D 00:00 UTC (per (sku_id, valid_from) the event
recorded last wins, ties to the larger event_id).

The as-of lookup needs no range join and no window over the raw events:
every event first maps to the first day it can decide (the first midnight at
or after valid_from, clamped to the window start), one aggregate keeps the
deciding event per (sku_id, day), and after densification a per-key
forward fill over at most `n_days` rows carries it to the following days.
A SKU with many events therefore never lands on one task with all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factgrid.functions.time import DayWindow, ceil_day, utc_day, utc_instant, utc_midnight
from factgrid.operators.joins import join_small
from factgrid.operators.timegrid import densify
from factgrid.operators.versions import kept_price_events


def deciding_events(events: DataFrame, window: DayWindow) -> DataFrame:
    """(sku_id, date_id, event) for days on which a newer price event takes over.

    `event` is a struct (valid_from, insert_timestamp_utc, event_id, price).
    Events taking effect after the window are ignored; all events before the
    window compete for its first day.
    """
    first_day = ceil_day("valid_from")
    ev = events.where(F.col("valid_from") <= F.lit(utc_instant(window.end))).select(
        "sku_id",
        F.greatest(first_day, F.lit(window.start)).alias("date_id"),
        F.struct("valid_from", "insert_timestamp_utc", "event_id", "price").alias("event"),
    )
    return ev.groupBy("sku_id", "date_id").agg(F.max("event").alias("event"))


def forward_fill(dense: DataFrame, col: str, key: str = "sku_id", day: str = "date_id") -> DataFrame:
    """Replace NULLs in `col` by the key's latest earlier non-NULL value.

    The dense frame is already hash-partitioned by the key, so this window adds
    a sort within partitions but no exchange.
    """
    w = Window.partitionBy(key).orderBy(day).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return dense.withColumn(col, F.last(F.col(col), ignorenulls=True).over(w))


def attach_valid_price(
    keys: DataFrame, events: DataFrame, window: DayWindow, units: DataFrame | None = None
) -> DataFrame:
    """Dense (keys..., date_id[, sales], valid_price) with the price valid on each day."""
    sparse = {"prices": deciding_events(events, window)}
    if units is not None:
        sparse["units"] = units.select("sku_id", "date_id", "sales")
    dense = densify(keys, window, **sparse)
    filled = forward_fill(dense, "event")
    return filled.withColumn("valid_price", F.col("event.price")).drop("event")


def with_day_change(lines: DataFrame, events: DataFrame) -> DataFrame:
    """Add `date_id` and `change`: the latest price change of the order's own day up to the order.

    `change` is a struct (valid_from, price), or NULL where the price valid at
    00:00 UTC still holds. Only changes during a day are looked up, which few
    products have on few days; every line keeps its one row.
    """
    during = kept_price_events(events).withColumn("date_id", utc_day("valid_from")).where(F.col("valid_from") > utc_midnight("date_id"))
    changes = during.groupBy("sku_id", "date_id").agg(F.collect_list(F.struct("valid_from", "price")).alias("_changes"))
    dated = lines.withColumn("date_id", utc_day("order_ts"))
    joined = join_small(dated, changes, ["sku_id", "date_id"], "left")
    reached = F.filter("_changes", lambda change: change["valid_from"] <= F.col("order_ts"))
    return joined.select(*dated.columns, F.array_max(reached).alias("change"))


def events_known_at_runs(events: DataFrame, runs: Column, window: DayWindow) -> DataFrame:
    """Which events the last run of each published day had seen: (sku_id, date_id, since, once, late).

    `runs` is an array of structs (day, at), one per published day. `since` is the event that
    all published days from `date_id` on had seen, `once` the one that only
    this day had seen, thanks to a later rerun; both are the largest struct (valid_from,
    insert_timestamp_utc, event_id, price). `late` tells whether any published day missed an event.
    The price a run saw is that of the larger of `once` and the largest `since` up to its day.
    """
    ev = events.where(F.col("valid_from") <= F.lit(utc_instant(window.end))).select(
        "sku_id",
        F.greatest(ceil_day("valid_from"), F.lit(window.start)).alias("first_day"),
        F.struct("valid_from", "insert_timestamp_utc", "event_id", "price").alias("event"),
    )
    seen = lambda run: F.col("event.insert_timestamp_utc") <= run["at"]
    missed = F.filter(runs, lambda run: (run["day"] >= F.col("first_day")) & ~seen(run))
    ev = ev.withColumn("last_missed", F.array_max(F.transform(missed, lambda run: run["day"])))
    since = ev.select("sku_id", F.greatest("first_day", F.date_add("last_missed", 1)).alias("date_id"), F.col("event").alias("since"), "last_missed")
    reruns = F.filter(runs, lambda run: (run["day"] >= F.col("first_day")) & (run["day"] < F.col("last_missed")) & seen(run))
    once = ev.where("last_missed IS NOT NULL").select("sku_id", F.explode(F.transform(reruns, lambda run: run["day"])).alias("date_id"), F.col("event").alias("once"))
    return since.unionByName(once, allowMissingColumns=True).groupBy("sku_id", "date_id").agg(
        F.max("since").alias("since"), F.max("once").alias("once"), F.max(F.col("last_missed").isNotNull()).alias("late")
    )
