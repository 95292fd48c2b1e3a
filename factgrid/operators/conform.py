"""Conform silver-layer views into the shapes the fact is built from."""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factgrid.operators.versions import latest_per_key
from factgrid.sources.schemas import SALES_SCHEMA


def conform(
    df: DataFrame,
    schema: StructType,
    rename: Mapping[str, str] | None = None,
    lenient: bool = False,
) -> DataFrame:
    """Project and cast to a declared schema; extra columns are dropped.

    `rename` maps target names to source names. Strict casts fail on malformed
    values; `lenient` turns them into NULL instead.
    """
    rename = dict(rename or {})
    cols = []
    for field in schema.fields:
        src = F.col(rename.get(field.name, field.name))
        cast = src.try_cast(field.dataType) if lenient else src.cast(field.dataType)
        cols.append(cast.alias(field.name))
    return df.select(*cols)


def conform_products(products: DataFrame) -> DataFrame:
    """One row per SKU with its current price.

    The current price is that of the SKU's latest load (insert_timestamp_utc);
    among loads at the same instant the highest price wins, NULL lowest.
    """
    latest = latest_per_key(
        products.select("sku_id", "price", "insert_timestamp_utc"),
        ["sku_id"],
        ["insert_timestamp_utc", "price"],
        ["price"],
    )
    return latest.select(F.col("sku_id").cast("string"), F.col("price").cast("double"))


def conform_sales(sales: DataFrame) -> DataFrame:
    """Sales lines with strictly positive units, in the conformed shape.

    Zero, negative and NULL units are dropped before any sum, so returns never
    net off. Nothing is deduplicated.
    """
    return conform(sales, SALES_SCHEMA).where(F.col("sales") > 0)


def schema_violations(df: DataFrame, schema: StructType) -> DataFrame:
    """Validate a frame against a declared schema: (column, problem, rows).

    Problems: 'missing' (declared column absent; rows = all rows), 'unexpected'
    (column not declared; rows = 0) and, per declared column present,
    'bad_type' = non-NULL values that do not cast to the declared type. All
    counts come from one aggregate over the frame.
    """
    present = set(df.columns)
    declared = {f.name: f.dataType for f in schema.fields}
    checks = []
    for name, dtype in declared.items():
        if name in present:
            bad = F.col(name).isNotNull() & F.col(name).try_cast(dtype).isNull()
            checks.append((name, "bad_type", F.count_if(bad)))
        else:
            checks.append((name, "missing", F.count(F.lit(1))))
    for name in df.columns:
        if name not in declared:
            checks.append((name, "unexpected", F.lit(0).cast("long")))
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("column"), F.lit(p).alias("problem"), agg.cast("long").alias("rows"))
            for c, p, agg in checks
        ]
    )
    return df.agg(entries.alias("_e")).select(F.inline("_e"))
