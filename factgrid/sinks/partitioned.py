"""Partitioned Parquet tables with idempotent partition replacement.

A day (or month) partition is the unit of replacement: a write replaces
exactly the partitions present in its input and leaves every other partition
as it was (dynamic partition overwrite). Writing an empty frame changes
nothing, and rerunning a write with the same input gives the same table.

Replacement is per partition, not atomic across partitions: with one writer
per table a failed run is repaired by running it again.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from factgrid.functions.time import DaySet, DayWindow
from factgrid.sources.schemas import FACT_SCHEMA
from factgrid.sources.tables import CSV_FORMAT


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by `spark.checkpoint.dir`.

    When the session names none, a folder under the warehouse directory (shared
    storage on a cluster) is used and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = sc.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_factgrid_shared"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(d)
    return d.rstrip("/")


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for a table inside the shared folder."""
    return f"{shared_dir(spark)}/factgrid-tables/{name}-{uuid.uuid4().hex[:12]}"


def create_table(
    spark: SparkSession,
    path: str,
    schema: StructType = FACT_SCHEMA,
    partition_by: Sequence[str] = ("date_id",),
) -> None:
    """Create the partitioned table at `path` if absent; an existing table is left alone.

    Appending an empty frame creates the folder when it is missing and adds
    nothing when it exists, so no existence check is needed.
    """
    empty = spark.createDataFrame([], schema).coalesce(1)
    empty.write.mode("append").partitionBy(*partition_by).parquet(path)


def stage_table(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write a frame once to a fresh folder in the shared folder and read it back.

    Staged files stay in the shared folder, like checkpoint files; the
    cluster's retention of that folder governs their lifetime.
    """
    path = new_table_path(df.sparkSession, f"_{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def staged_table(df: DataFrame, name: str = "stage") -> Iterator[DataFrame]:
    """Like `stage_table`, for a copy that is needed only within a `with` block; its files go at the end."""
    path = new_table_path(df.sparkSession, f"_{name}")
    try:
        df.write.parquet(path)
        yield df.sparkSession.read.schema(df.schema).parquet(path)
    finally:
        remove_folder(df.sparkSession, path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder on any file system that Spark reaches. Only for folders that the same run has written."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def adaptive_execution(spark: SparkSession) -> Iterator[None]:
    """Run a block with adaptive execution, which Spark turns off in the sessions of streams."""
    key = "spark.sql.adaptive.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def group_rows(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Bring the rows of each partition together, so that a few tasks write it.

    With adaptive execution this is a rebalance, which also splits an oversized
    partition into several tasks; without it (as inside streaming micro-batches)
    a plain hash repartition.
    """
    if df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true":
        return df.hint("rebalance", *partition_by)
    return df.repartition(*partition_by)


def read_partitioned(
    spark: SparkSession, path: str, schema: StructType = FACT_SCHEMA
) -> DataFrame:
    """Read a partitioned table back in its declared column order."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def replace_partitions(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = ("date_id",),
    cluster_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
    grouped: bool = False,
) -> None:
    """Replace the partitions present in `df` and keep all others.

    Rows are grouped by the partition columns first, so each partition is
    written by a few tasks as a few files instead of one file per task; `grouped`
    says that they already are. With `cluster_by`, rows are range-partitioned and
    sorted so each clustering key is stored together, in one file; `sort_by`
    orders its rows there.
    """
    if cluster_by:
        out = df.repartitionByRange(*partition_by, *cluster_by).sortWithinPartitions(
            *partition_by, *cluster_by, *sort_by
        )
    else:
        out = df if grouped else group_rows(df, partition_by)
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def write_window(df: DataFrame, path: str, days: DayWindow | DaySet, day: str = "date_id", grouped: bool = False) -> None:
    """Replace the window's day partitions; rows outside the window are dropped silently."""
    replace_partitions(df.where(days.contains(F.col(day))), path, (day,), grouped=grouped)


def write_csv(df: DataFrame, path: str, rows_per_file: int = 1_000_000) -> None:
    """Write CSV files that `read_csv` reads back unchanged; files stay small enough for one task each."""
    micros = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    df.write.options(**CSV_FORMAT, nullValue="", emptyValue='""', timestampFormat=micros, maxRecordsPerFile=rows_per_file).csv(path)


def create_catalog_table(
    spark: SparkSession,
    name: str,
    location: str | None = None,
    schema: StructType = FACT_SCHEMA,
    partition: str = "date_id",
    provider: str = "parquet",
) -> None:
    """Create a partitioned table under a catalog name if it is absent.

    Without a `location` the catalog chooses where it lies. `provider` is any format that
    the catalog's tables can have.
    """
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING {provider} PARTITIONED BY ({partition}){where}")


def replace_catalog_partitions(df: DataFrame, name: str) -> None:
    """Dynamic partition overwrite into a catalog table, by the table's column order.

    The session setting is switched to dynamic for the write and restored, since
    `insertInto` ignores the writer option and would drop the other partitions.
    """
    spark = df.sparkSession
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        df.select(*spark.table(name).columns).write.insertInto(name, overwrite=True)
    finally:
        spark.conf.set(key, before)
