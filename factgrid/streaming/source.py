"""Tables as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def source_stream(
    spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the Parquet table `name` of `folder`: a folder of files, or a single file.

    Works on any file system Spark reads: whether the table is one file is
    decided from the files Spark lists for it. A micro-batch takes all files that
    wait, or at most `files_per_trigger`.
    """
    path = f"{folder.rstrip('/')}/{name}.parquet"
    batch = spark.read.parquet(path)
    files = batch.inputFiles()
    reader = spark.readStream.schema(batch.schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if len(files) == 1 and files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
    return reader.parquet(path)
