"""Latest versions of historized records and validity ranges.

`latest_per_key` keeps, per key, the row that is largest by a list of ordering
columns (NULL lowest, compared left to right). It is one aggregate of
`max(struct(order..., payload...))`: partial aggregation runs before the
shuffle, so a key with many versions never moves all its rows to one task.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from factgrid.functions.time import utc_day


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    payload: Sequence[str] | None = None,
) -> DataFrame:
    """One row per key: the row with the largest `order` tuple, NULLs lowest.

    Rows tied on the whole ordering are interchangeable only if they agree on
    the payload; the payload fields then break the tie deterministically.
    """
    keys = list(keys)
    if payload is None:
        payload = [c for c in df.columns if c not in keys]
    fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    fields += [F.col(c).alias(f"_p{i}") for i, c in enumerate(payload)]
    best = df.groupBy(*keys).agg(F.max(F.struct(*fields)).alias("_best"))
    return best.select(*keys, *[F.col(f"_best._p{i}").alias(c) for i, c in enumerate(payload)])


def validity_ranges(
    df: DataFrame,
    key: str,
    start: str,
    value_cols: Sequence[str],
    end: str = "valid_to",
) -> DataFrame:
    """Half-open ranges [start, next start) per key; the last range is open (NULL end).

    `df` must hold one row per (key, start). The next start is found within
    (key, UTC day of start) groups first; the last row of a group takes the
    first start of the key's next day with rows, looked up in a table of one
    row per key and day. A key with very many rows is thus spread over its
    days instead of sorted whole on one task.
    """
    bucketed = df.select(key, *value_cols, start, utc_day(start).alias("_day"))
    within = Window.partitionBy(key, "_day").orderBy(start)
    local = bucketed.withColumn("_next", F.lead(start).over(within))
    firsts = bucketed.groupBy(key, "_day").agg(F.min(start).alias("_first"))
    across = Window.partitionBy(key).orderBy("_day")
    following = firsts.select(key, "_day", F.lead("_first").over(across).alias("_next_day_first"))
    joined = local.join(following, [key, "_day"])
    return joined.select(
        key, *value_cols, start, F.coalesce(F.col("_next"), F.col("_next_day_first")).alias(end)
    )


def with_previous(df: DataFrame, key: str, start: str, value_cols: Sequence[str], name: str = "previous") -> DataFrame:
    """Add the values of the key's row before each row as a struct, NULL for the first row.

    `df` must hold one row per (key, start). Like the ends of `validity_ranges`, the
    row before is found within the UTC day first, so a key with very many rows
    is spread over its days.
    """
    values = F.struct(*value_cols)
    bucketed = df.withColumn("_day", utc_day(start))
    within = Window.partitionBy(key, "_day").orderBy(start)
    local = bucketed.withColumn("_near", F.lag(values).over(within))
    lasts = bucketed.groupBy(key, "_day").agg(F.max_by(values, start).alias("_last"))
    across = Window.partitionBy(key).orderBy("_day")
    earlier = lasts.select(key, "_day", F.lag("_last").over(across).alias("_far"))
    return local.join(earlier, [key, "_day"]).select(*df.columns, F.coalesce("_near", "_far").alias(name))


def as_of(points: DataFrame, at: str, history: DataFrame, start: str, key: str, value_cols: Sequence[str], name: str) -> DataFrame:
    """Add to each point the key's row of `history` that started last at or before `at`, as a struct; NULL if none had.

    `history` holds one row per (key, start). Both frames are sorted together, first within
    the UTC day and then day by day, so there is no range join and a key with
    very many rows is spread over its days.
    """
    point = F.struct(*points.columns)
    rows = points.select(key, F.col(at).alias("_at"), F.lit(1).alias("_kind"), point.alias("_point")).unionByName(
        history.select(key, F.col(start).alias("_at"), F.lit(0).alias("_kind"), F.struct(*value_cols).alias("_state")), allowMissingColumns=True
    ).withColumn("_day", utc_day("_at"))
    within = Window.partitionBy(key, "_day").orderBy("_at", "_kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy(key).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    lasts = rows.groupBy(key, "_day").agg(F.max_by("_state", F.when(F.col("_kind") == 0, F.col("_at"))).alias("_last"))
    earlier = lasts.select(key, "_day", F.last("_last", ignorenulls=True).over(before).alias("_far"))
    found = rows.withColumn("_near", F.last("_state", ignorenulls=True).over(within)).where("_kind = 1").join(earlier, [key, "_day"])
    return found.select("_point.*", F.coalesce("_near", "_far").alias(name))


def version_starts(df: DataFrame, key: str, start: str, value_cols: Sequence[str]) -> DataFrame:
    """The rows whose values differ from the key's row before; NULL equals NULL, and a key's first row always counts."""
    previous = with_previous(df, key, start, value_cols, "_previous")
    return previous.where(~F.struct(*value_cols).eqNullSafe(F.col("_previous"))).drop("_previous")


def kept_price_events(events: DataFrame) -> DataFrame:
    """One price per (sku_id, valid_from): of the event recorded last, ties to the larger event_id."""
    return latest_per_key(events, ["sku_id", "valid_from"], ["insert_timestamp_utc", "event_id"], ["price"])


def price_ranges(events: DataFrame) -> DataFrame:
    """Price events as validity ranges (sku_id, price, valid_from, valid_to).

    Per (sku_id, valid_from) the event recorded last wins (ties: larger
    event_id), so re-sent copies collapse and corrections override.
    """
    return validity_ranges(kept_price_events(events), "sku_id", "valid_from", ["price"])


def load_history(products: DataFrame) -> DataFrame:
    """One price per (sku_id, load instant): the highest, NULL lowest."""
    return products.groupBy("sku_id", "insert_timestamp_utc").agg(F.max("price").alias("price"))


def product_price_history(products: DataFrame) -> DataFrame:
    """Each SKU's loads as price validity ranges (sku_id, price, valid_from, valid_to)."""
    loads = load_history(products).withColumnRenamed("insert_timestamp_utc", "valid_from")
    return validity_ranges(loads, "sku_id", "valid_from", ["price"])


def latest_sales_lines(sales: DataFrame) -> DataFrame:
    """The latest load of each order line (order_id, sku_id).

    Latest = largest insert_timestamp_utc, then larger units, then later
    order_ts, NULLs lowest. A NULL sku_id is a key value of its own.
    """
    return latest_per_key(
        sales,
        ["order_id", "sku_id"],
        ["insert_timestamp_utc", "sales", "order_ts"],
        ["sales", "order_ts", "insert_timestamp_utc"],
    ).select("sku_id", "order_id", "sales", "order_ts", "insert_timestamp_utc")
