"""Scans: Parquet tables in a folder, catalog views and CSV files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# How CSV files are written and read, so that values come back as they were.
CSV_FORMAT = {
    "header": True, "escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "timeZone": "UTC",
}
# Readers compare texts with the sign for NULL, also quoted ones, so it is a code point that Unicode keeps out of texts.
NEVER_WRITTEN = "\uffff"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`. Column pruning and filters reach the scan."""
    return spark.read.parquet(os.path.join(folder, f"{name}.parquet"))


def read_view(spark: SparkSession, name: str) -> DataFrame:
    """Read a catalog table or view by name."""
    return spark.table(name)


def register_view(df: DataFrame, name: str) -> None:
    """Expose a frame under a view name, so jobs can read it by name."""
    df.createOrReplaceTempView(name)


def read_csv(
    spark: SparkSession, path: str, schema: StructType | None = None, infer: bool = False
) -> DataFrame:
    """Read CSV files with a header, as text unless a schema is given or `infer` is set.

    Quoted text keeps its blanks, quotes and line breaks. An empty field is NULL, a
    quoted empty one is the empty text. Times without a zone are UTC. A file is read by one task, since its texts can hold line breaks.
    """
    reader = spark.read.options(**CSV_FORMAT, multiLine=True, nullValue=NEVER_WRITTEN, emptyValue="")
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", infer).csv(path)
