"""Streaming jobs over the sales feed, the change feed and the landing files.

Each job runs a Structured Streaming query with `availableNow`, so it
processes everything present and stops; run again later it resumes from its
checkpoint. Most results are appended batch by batch (see `factgrid.sinks.batch_log`).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, DateType, LongType, StringType, StructField, StructType,
)

from factgrid.functions.time import DaySet, DayWindow, utc_day
from factgrid.operators import landing as landing_ops
from factgrid.operators.changes import LINE_STATES_SCHEMA, changed_states, newest_states, starting_states
from factgrid.operators.timegrid import densify
from factgrid.plans.common import fact_columns, products_of
from factgrid.plans.publish import publish
from factgrid.sinks.batch_log import BatchLog
from factgrid.sinks.partitioned import adaptive_execution, create_table, new_table_path, read_partitioned
from factgrid.sources.schemas import TYPED_LANDING_SCHEMA
from factgrid.sources.tables import read_table
from factgrid.streaming.source import source_stream

UNITS_SCHEMA = StructType(
    [StructField("sku_id", StringType()), StructField("date_id", DateType()), StructField("sales", LongType())]
)
ARRIVAL_SCHEMA = StructType(
    [StructField("date_id", DateType()), StructField("rows", LongType()), StructField("late_rows", LongType())]
)
QUARANTINE_SCHEMA = StructType(
    [
        StructField("source_file", StringType()),
        StructField("line_no", LongType()),
        StructField("sku_id", StringType()),
        StructField("order_id", StringType()),
        StructField("sales", StringType()),
        StructField("orderdate_utc", StringType()),
        StructField("insert_timestamp_utc", StringType()),
        StructField("failed", ArrayType(StringType())),
    ]
)
DAY_HOUR_LATE = 24 * 3_600_000_000


def _run(query_writer, checkpoint: str) -> None:
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def _sum_units(parts: DataFrame) -> DataFrame:
    return parts.groupBy("sku_id", "date_id").agg(F.sum("sales").alias("sales"))


def _units(sales: DataFrame) -> DataFrame:
    """Units per SKU and UTC day of the valid rows of one micro-batch."""
    valid = sales.where(F.col("sku_id").isNotNull() & F.col("order_ts").isNotNull() & (F.col("sales") > 0))
    return _sum_units(valid.select("sku_id", utc_day("order_ts").alias("date_id"), "sales"))


def stream_daily_units(
    spark: SparkSession, folder: str, base: str | None = None, files_per_trigger: int | None = None, fold_every: int = 50
) -> DataFrame:
    """Units per SKU and UTC day, kept current as sales loads stream in.

    Each micro-batch appends its own sums, which are added up when the table is
    read. So the stream holds no state, a late row costs no more than any other,
    and no stored day is rewritten.
    """
    base = base or new_table_path(spark, "stream_daily_units")
    log = BatchLog(spark, f"{base}/units", UNITS_SCHEMA, _sum_units, fold_every)
    sales = source_stream(spark, folder, "sales_bv", files_per_trigger)
    _run(sales.writeStream.foreachBatch(lambda batch, number: log.append(_units(batch), number)), f"{base}/_checkpoint")
    return log.read(spark)


def stream_late_arrival_counts(
    spark: SparkSession, folder: str, base: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Per order day, all rows and rows that arrived a day or more after the order."""
    base = base or new_table_path(spark, "stream_late_arrivals")
    add = lambda parts: parts.groupBy("date_id").agg(F.sum("rows").alias("rows"), F.sum("late_rows").alias("late_rows"))
    log = BatchLog(spark, f"{base}/arrivals", ARRIVAL_SCHEMA, add)
    sales = source_stream(spark, folder, "sales_bv", files_per_trigger).where(F.col("order_ts").isNotNull())
    lag = F.unix_micros("insert_timestamp_utc") - F.unix_micros("order_ts")
    rows = sales.select(
        utc_day("order_ts").alias("date_id"), F.lit(1).cast("long").alias("rows"), (lag >= DAY_HOUR_LATE).cast("long").alias("late_rows")
    )
    _run(rows.writeStream.foreachBatch(lambda batch, number: log.append(add(batch), number)), f"{base}/_checkpoint")
    return log.read(spark)


def stream_apply_changes(
    spark: SparkSession, folder: str, base: str | None = None, files_per_trigger: int | None = None, fold_every: int = 50
) -> DataFrame:
    """Upsert the streamed change feed into the order lines.

    The order lines start as the latest load of each sales line, written once.
    Each micro-batch appends its deciding change per key, and reading the table
    resolves them by change_seq. So an older change that arrives late or again never
    overrides a newer one, and a batch costs as much as it holds, however its
    keys are spread. Deletes are rows too, which the returned frame leaves out.
    """
    base = base or new_table_path(spark, "stream_order_lines")
    log = BatchLog(spark, f"{base}/lines", LINE_STATES_SCHEMA, newest_states, fold_every)
    log.start(lambda: starting_states(read_table(spark, folder, "sales_bv")), spark)
    changes = changed_states(source_stream(spark, folder, "sales_changes", files_per_trigger))
    _run(changes.writeStream.foreachBatch(lambda batch, number: log.append(newest_states(batch), number)), f"{base}/_checkpoint")
    return log.read(spark).where(~F.col("deleted")).drop("deleted", "change_seq")


def stream_restate_days(
    spark: SparkSession,
    folder: str,
    start: str = "2025-01-01",
    end: str = "2025-04-30",
    base: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the revenue fact current while sales arrive.

    Each batch appends its units per product and day, then rebuilds the days that
    its rows fall on from the sums of all batches and replaces them after the quality gate.
    """
    base = base or new_table_path(spark, "stream_fact")
    fact_path, window = f"{base}/fact", DayWindow(start, end)
    log = BatchLog(spark, f"{base}/units", UNITS_SCHEMA, _sum_units)
    sales = source_stream(spark, folder, "sales_bv", files_per_trigger)

    def rebuild(batch: DataFrame, number: int) -> None:
        log.append(_units(batch), number)
        days = DaySet(r[0] for r in batch.select(utc_day("order_ts")).distinct().collect())
        if days.n_days:
            session = batch.sparkSession
            units = log.read(session).where(days.contains("date_id"))
            with adaptive_execution(session):
                publish(fact_columns(densify(products_of(session, folder), days, units=units)), fact_path, days)

    create_table(spark, fact_path)
    _run(sales.where(window.ts_filter("order_ts")).writeStream.foreachBatch(rebuild), f"{base}/_checkpoint")
    return read_partitioned(spark, fact_path)


def stream_landing_quarantine(
    spark: SparkSession, folder: str, base: str | None = None, files_per_trigger: int | None = None, fold_every: int = 50
) -> DataFrame:
    """Validate landing rows as they arrive: typed rows and quarantined rows, each line once.

    Each batch appends its lines to both tables, and reading drops the copies that
    re-delivered files bring. Returns the typed table; `read_quarantine` reads the other.
    """
    base = base or new_table_path(spark, "stream_landing")
    typed, quarantine = _landing_log(spark, f"{base}/typed", TYPED_LANDING_SCHEMA, fold_every), _quarantine(spark, base, fold_every)
    raw = source_stream(spark, folder, "sales_landing", files_per_trigger)

    def validate(batch: DataFrame, number: int) -> None:
        checked = landing_ops.with_failures(landing_ops.landing_lines(batch)).persist(StorageLevel.MEMORY_AND_DISK)
        typed.append(landing_ops.typed_rows(checked), number)
        quarantine.append(landing_ops.quarantined_rows(checked), number)
        checked.unpersist()

    _run(raw.writeStream.foreachBatch(validate), f"{base}/_checkpoint")
    return typed.read(spark)


def _landing_log(spark: SparkSession, path: str, schema: StructType, fold_every: int) -> BatchLog:
    return BatchLog(spark, path, schema, landing_ops.landing_lines, fold_every)


def _quarantine(spark: SparkSession, base: str, fold_every: int) -> BatchLog:
    return _landing_log(spark, f"{base}/quarantine", QUARANTINE_SCHEMA, fold_every)


def read_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """The landing lines that `stream_landing_quarantine` kept back under `base`, with the columns they fail on."""
    return _quarantine(spark, base, 50).read(spark)


def stream_watermarked_units(
    spark: SparkSession,
    folder: str,
    lateness: str = "2 days",
    base: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Daily units per SKU, each (day, SKU) emitted once after the lateness allowance.

    Event time is order_ts. A day closes in the micro-batch after which the
    watermark (latest order time seen minus `lateness`) has passed its end; it
    is then emitted once, and rows arriving for it in later micro-batches are
    discarded. The file sink appends each closed day exactly once.
    """
    base = base or new_table_path(spark, "stream_watermarked")
    out = f"{base}/table"
    sales = source_stream(spark, folder, "sales_bv", files_per_trigger)
    valid = sales.where(F.col("sku_id").isNotNull() & F.col("order_ts").isNotNull() & (F.col("sales") > 0))
    agg = (
        valid.withWatermark("order_ts", lateness)
        .groupBy(F.window("order_ts", "1 day").alias("w"), "sku_id")
        .agg(F.sum("sales").alias("sales"))
        .select("sku_id", utc_day(F.col("w.start")).alias("date_id"), "sales")
    )
    writer = agg.writeStream.outputMode("append").format("parquet").option("path", out)
    _run(writer, f"{base}/_checkpoint")
    return spark.read.schema(UNITS_SCHEMA).parquet(out).select(*UNITS_SCHEMA.names)
