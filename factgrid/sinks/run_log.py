"""An append-only run log of the publishing jobs, in the shape the catch-up jobs read.

Each publish appends a 'running' row per day before it starts and a row with
its outcome after it: run_id, process_date, status, started_at, finished_at.
`read_run_log` keeps the last row of a run and adds attempt, the run's number
among the runs of its day, so recording never has to read the log first. A run
that was killed stays 'running'.
Backfill and retry read the same shape to decide which days still need a run.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from factgrid.functions.time import DaySet, DayWindow

STORED_SCHEMA = StructType(
    [
        StructField("run_id", LongType()),
        StructField("process_date", DateType()),
        StructField("status", StringType()),
        StructField("started_at", TimestampType()),
        StructField("finished_at", TimestampType()),
    ]
)


def record_runs(
    spark: SparkSession,
    path: str,
    days: DayWindow | DaySet,
    status: str,
    started_at: datetime,
    finished_at: datetime | None = None,
) -> None:
    """Append one run row per day of `days`.

    The run id is the start instant in microseconds, so ids increase with
    started_at as in the scheduler's own log.
    """
    run_id = int(started_at.timestamp() * 1_000_000)
    rows = [(run_id, d, status, started_at, finished_at) for d in days.days()]
    spark.createDataFrame(rows, STORED_SCHEMA).coalesce(1).write.mode("append").parquet(path)


def read_run_log(spark: SparkSession, path: str) -> DataFrame:
    """The run log with attempt = 1, 2, ... per process_date in start order."""
    rows = spark.read.schema(STORED_SCHEMA).parquet(path)
    last = F.max(F.struct(F.col("finished_at").isNotNull().alias("ended"), "finished_at", "status", "started_at")).alias("last")
    log = rows.groupBy("run_id", "process_date").agg(last).select("run_id", "process_date", "last.*")
    w = Window.partitionBy("process_date").orderBy("started_at", "run_id")
    return log.select(
        "run_id",
        "process_date",
        F.row_number().over(w).cast("int").alias("attempt"),
        "status",
        "started_at",
        "finished_at",
    )


def now() -> datetime:
    return datetime.now(timezone.utc)
