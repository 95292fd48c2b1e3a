"""Applying a change feed (insert, update, delete) to the current order lines.

Per key only the change with the largest change_seq counts, so redelivered
and reordered change rows give the same result. All steps are aggregates and
one full outer join on the order-line key; no key is hot, since an order line
has few versions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampType

from factgrid.functions.time import utc_day
from factgrid.operators.versions import latest_per_key, latest_sales_lines

KEYS = ["order_id", "sku_id"]

# Order lines and changes to them in one shape, as tables of order lines store them.
LINE_STATES_SCHEMA = StructType(
    [
        StructField("order_id", StringType()),
        StructField("sku_id", StringType()),
        StructField("order_ts", TimestampType()),
        StructField("sales", LongType()),
        StructField("deleted", BooleanType()),
        StructField("change_seq", LongType()),
    ]
)


def starting_states(sales: DataFrame) -> DataFrame:
    """The latest load of each order line as a state that any change replaces."""
    return snapshot_lines(sales).withColumns({"deleted": F.lit(False), "change_seq": F.lit(None).cast("long")})


def changed_states(changes: DataFrame) -> DataFrame:
    """The state that each change gives its order line."""
    return changes.select(*KEYS, "order_ts", "sales", (F.col("op") == "D").alias("deleted"), "change_seq")


def newest_states(states: DataFrame) -> DataFrame:
    """Per order line the state with the largest change_seq; repeats are identical."""
    return latest_per_key(states, KEYS, ["change_seq"], ["order_ts", "sales", "deleted", "change_seq"])


def snapshot_lines(sales: DataFrame) -> DataFrame:
    """The current order lines: the latest load of each (order_id, sku_id)."""
    return latest_sales_lines(sales).select("order_id", "sku_id", "order_ts", "sales")


def deciding_changes(changes: DataFrame) -> DataFrame:
    """Per key the change with the largest change_seq (repeats are identical)."""
    return latest_per_key(changes, KEYS, ["change_seq"], ["op", "order_ts", "sales"])


def merge_changes(snapshot: DataFrame, decided: DataFrame) -> DataFrame:
    """(order_id, sku_id, snap_ts, snap_sales, in_snapshot, op, new_ts, new_sales) per key."""
    s = snapshot.select(*KEYS, F.col("order_ts").alias("snap_ts"), F.col("sales").alias("snap_sales"), F.lit(True).alias("in_snapshot"))
    c = decided.select(*KEYS, "op", F.col("order_ts").alias("new_ts"), F.col("sales").alias("new_sales"))
    return s.join(c, KEYS, "full")


def apply_changes(snapshot: DataFrame, decided: DataFrame) -> DataFrame:
    """Order lines after the changes: deletes removed, inserts and updates applied.

    `source` is 'change' for lines a change decided, else 'snapshot'.
    """
    return lines_after(merge_changes(snapshot, decided))


def lines_after(m: DataFrame) -> DataFrame:
    """Order lines from a merged snapshot/change frame (see `merge_changes`)."""
    changed = F.col("op").isNotNull()
    return m.where(~changed | (F.col("op") != "D")).select(
        *KEYS,
        F.when(changed, F.col("new_ts")).otherwise(F.col("snap_ts")).alias("order_ts"),
        F.when(changed, F.col("new_sales")).otherwise(F.col("snap_sales")).alias("sales"),
        F.when(changed, F.lit("change")).otherwise(F.lit("snapshot")).alias("source"),
    )


def touched_days(snapshot: DataFrame, decided: DataFrame) -> DataFrame:
    """(order_id, sku_id, date_id): the old and the new UTC day of every changed line."""
    return days_of_changes(merge_changes(snapshot, decided))


def days_of_changes(merged: DataFrame) -> DataFrame:
    """Touched days from a merged snapshot/change frame (see `merge_changes`)."""
    m = merged.where(F.col("op").isNotNull())
    old = F.when(F.col("in_snapshot"), utc_day("snap_ts"))
    new = F.when(F.col("op") != "D", utc_day("new_ts"))
    days = F.array_distinct(F.array_compact(F.array(old, new)))
    return m.select(*KEYS, F.explode(days).alias("date_id"))


def loaded_states(sales: DataFrame) -> DataFrame:
    """Every load of the order lines as a state that any change replaces; `restated_lines` finds the latest."""
    return sales.select(*KEYS, "order_ts", "sales", F.lit(False).alias("deleted"), F.lit(None).cast("long").alias("change_seq"), "insert_timestamp_utc")


def restated_lines(before: DataFrame, feed: DataFrame) -> DataFrame:
    """Order line states after a feed, with `changed` (the feed names the line) and `old_ts` (its order time before, if it was there).

    `before` holds any number of states per line, from `loaded_states` or as stored. A change older
    than the stored state leaves the line as it is. Lines have few states, so rows are brought
    together by line first and sorted once, instead of once before and once after the shuffle.
    """
    rows = before.withColumn("fed", F.lit(False)).unionByName(feed.withColumn("fed", F.lit(True)), allowMissingColumns=True)
    if "insert_timestamp_utc" not in rows.columns:
        rows = rows.withColumn("insert_timestamp_utc", F.lit(None).cast("timestamp"))
    state = F.struct("change_seq", "insert_timestamp_utc", "sales", "order_ts", "deleted")
    lines = rows.repartition(*KEYS).groupBy(*KEYS).agg(
        F.max(F.when(~F.col("fed"), state)).alias("old"), F.max(F.when(F.col("fed"), state)).alias("new")
    )
    after = lines.withColumn("after", F.greatest("old", "new"))
    return after.select(
        *KEYS, "after.order_ts", "after.sales", "after.deleted", "after.change_seq",
        F.col("new").isNotNull().alias("changed"), F.when(F.col("new").isNotNull() & ~F.col("old.deleted"), F.col("old.order_ts")).alias("old_ts"),
    )


def days_of_lines(restated: DataFrame) -> DataFrame:
    """The UTC days (date_id) of changed order lines before and after the feed, from `restated_lines`."""
    days = F.array(utc_day("old_ts"), F.when(~F.col("deleted"), utc_day("order_ts")))
    return restated.where("changed").select(F.explode(F.array_compact(days)).alias("date_id")).distinct()
