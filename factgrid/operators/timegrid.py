"""Calendar grids, daily sums and densification.

The dense fact has one row per key per day. Shuffling that grid would move
keys x days rows, so it is never shuffled: sparse daily values are packed into
one array per key with a slot per window day, joined to the keys on the key
alone, and the days are generated after the join by `posexplode(sequence(...))`,
each reading its slot by position. Both join sides are hash-partitioned by the key, so
the join itself adds no exchange and the output stays partitioned by key for
later per-key windows and rollups.
"""

from __future__ import annotations

from typing import Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from factgrid.functions.time import DaySet, DayWindow, utc_day

Days = Union[DayWindow, DaySet]


def day_grid(keys: DataFrame, days: Days, day: str = "date_id") -> DataFrame:
    """Every row of `keys` once per day; a generator, not a join."""
    return keys.withColumn(day, F.explode(days.days_array()))


def product_day_grid(products: DataFrame, days: Days, key: str = "sku_id") -> DataFrame:
    """Every distinct key crossed with every day."""
    return day_grid(products.select(key).distinct(), days)


def daily_units(
    sales: DataFrame,
    days: Days | None = None,
    key: str = "sku_id",
    ts: str = "order_ts",
    units: str = "sales",
    day: str = "date_id",
) -> DataFrame:
    """Sum of positive units per key and UTC day (rows with a NULL time are skipped).

    A NULL key is a group of its own. With `days`, the time filter is a plain
    timestamp range that Parquet can use to skip row groups.
    """
    rows = sales.where((F.col(units) > 0) & F.col(ts).isNotNull())
    if days is not None:
        rows = rows.where(days.ts_filter(ts))
    return rows.groupBy(key, utc_day(ts).alias(day)).agg(F.sum(units).alias(units))


def day_offset(days: Days, day: Column) -> Column:
    """0-based position of a day within `days` (NULL when outside)."""
    if isinstance(days, DayWindow):
        return F.when(days.contains(day), F.date_diff(day, F.lit(days.start)))
    pos = F.array_position(days.days_array(), day).cast("int")
    return F.when(pos > 0, pos - 1)


def pack_dense(sparse: DataFrame, days: Days, key: str, day: str, name: str) -> DataFrame:
    """(key, day, values...) unique per (key, day) -> (key, array of the values in day order).

    The array has one slot per day of `days` (NULL where the key has no row).
    It is built in one pass over the key's entries sorted by day: each entry
    contributes the NULL slots of the gap before it and then itself. Slots are
    then read by position, so a key costs O(days + entries), never days x entries.
    """
    values = [c for c in sparse.columns if c not in (key, day)]
    v_type = sparse.select(F.struct(*values).alias("v")).schema["v"].dataType
    entries = sparse.select(key, day_offset(days, F.col(day)).alias("o"), F.struct(*values).alias("v")).where(
        F.col("o").isNotNull()
    )
    packed = entries.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("o", "v"))).alias("_e"))
    e = F.col("_e")
    blank = F.lit(None).cast(v_type)

    def piece(x, j):
        prev = F.when(j == 0, F.lit(-1)).otherwise(F.element_at(e, j)["o"])
        return F.concat(F.array_repeat(blank, x["o"] - prev - 1), F.array(x["v"]))

    last = F.element_at(e, -1)["o"]
    dense = F.concat(F.flatten(F.transform(e, piece)), F.array_repeat(blank, F.lit(days.n_days) - last - 1))
    return packed.select(key, dense.alias(name))


def densify(
    keys: DataFrame,
    days: Days,
    key: str = "sku_id",
    day: str = "date_id",
    **sparse: DataFrame,
) -> DataFrame:
    """One row per row of `keys` and per day, with the sparse values looked up.

    `keys` holds one row per key (plus attribute columns). Each keyword frame
    holds (key, day, values...) unique per (key, day); its values appear as
    columns, NULL on days it has no row. Rows outside `days` are ignored, so a
    key's packed array never holds more slots than the window has days.
    """
    joined = keys
    lookups: list[Column] = []
    for i, (name, frame) in enumerate(sparse.items()):
        packed_name = f"_d{i}"
        joined = joined.join(pack_dense(frame, days, key, day, packed_name), key, "left")
        for c in frame.columns:
            if c not in (key, day):
                lookups.append(F.element_at(F.col(packed_name), F.col("_pos") + 1)[c].alias(c))
    grid = joined.select("*", F.posexplode(days.days_array()).alias("_pos", day))
    return grid.select(*keys.columns, day, *lookups)


def fill_missing_days(
    keys: DataFrame, units: DataFrame, days: Days, key: str = "sku_id", measure: str = "sales"
) -> DataFrame:
    """Every key on every day with its units, zero where nothing sold."""
    dense = densify(keys.select(key), days, key=key, units=units.select(key, "date_id", measure))
    return dense.select(key, "date_id", F.coalesce(F.col(measure), F.lit(0)).cast("long").alias(measure))
