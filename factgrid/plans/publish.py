"""Publishing jobs: the daily load, window loads, catch-up, retries and restatements.

Every job follows the same path: build the fact for a set of days, stage it
once in the shared folder while observing the quality rule metrics, gate on
them, and only then replace exactly those day partitions. A failed
gate writes nothing; a rerun with the same inputs writes the same partitions.
The sets of days are bounded by the schedule window, so the only values
collected to the driver are day lists and rule reports.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from factgrid.functions.time import DAY_MICROS, DaySet, DayWindow, utc_day, utc_instant
from factgrid.operators import changes as change_ops
from factgrid.operators.quality import (
    DAILY_JOB_RULES,
    WINDOW_JOB_RULES,
    evaluate_observed,
    observed_metrics,
    raise_on_failures,
)
from factgrid.operators.timegrid import daily_units, pack_dense
from factgrid.operators.versions import load_history, validity_ranges
from factgrid.plans.common import build_daily_revenue, daily_fact, fact_columns, products_of
from factgrid.plans.reports import late_rows, published_days
from factgrid.plans.revenue import valid_price_dense
from factgrid.sinks.batch_log import BatchLog
from factgrid.sinks.partitioned import (
    create_table,
    group_rows,
    new_table_path,
    read_partitioned,
    replace_partitions,
    stage_table,
    staged_table,
    write_window,
)
from factgrid.sinks.run_log import now, read_run_log, record_runs
from factgrid.sources.schemas import FACT_SCHEMA
from factgrid.sources.tables import read_table


@contextmanager
def gated_copy(
    fact: DataFrame, days: DayWindow | DaySet, rules: Sequence[str], partition_by: Sequence[str] = ("date_id",)
) -> Iterator[DataFrame]:
    """A staged copy of a fact that has passed the rules, for use within a `with` block.

    The rule metrics are observed while the copy is written, so the gate costs no
    extra pass over the data. Rows are grouped by partition first, which also serves
    the final write. A failed rule raises before the block starts.
    """
    obs = Observation("quality_gate")
    with staged_table(group_rows(fact, partition_by).observe(obs, *observed_metrics(rules))) as staged:
        raise_on_failures(evaluate_observed(obs.get, days, rules))
        yield staged


def publish(
    fact: DataFrame,
    target: str,
    days: DayWindow | DaySet,
    rules=WINDOW_JOB_RULES,
    record: bool = True,
) -> DataFrame:
    """Stage, gate and write a fact for `days`; returns the table's rows of these days.

    The gate is `gated_copy`; the staged copy is removed in any case. Keys are unique by construction (products are
    grouped by SKU before the days are generated), so uniqueness is not
    re-checked here; `fact_report` checks it for facts of other origins.
    Creates the table if absent. Rows outside `days` are never written. With
    `record`, every run appends its days to the table's run log
    (`<target>/_run_log`, hidden from readers of the table): 'running' before the
    fact is built, then 'success', or 'failed' after any error. So a day whose
    partition may be half replaced is found by the retry job.
    """
    spark = fact.sparkSession
    started = now()
    create_table(spark, target)
    log = lambda status, ended=None: record and record_runs(spark, run_log_path(target), days, status, started, ended)
    log("running")
    try:
        with gated_copy(fact, days, rules) as staged:
            write_window(staged, target, days, grouped=True)
    except Exception:
        log("failed", now())
        raise
    log("success", now())
    return read_partitioned(spark, target).where(days.contains(F.col("date_id")))


def run_log_path(target: str) -> str:
    """Where a table's run log lives: a hidden folder inside the table folder."""
    return f"{target.rstrip('/')}/_run_log"


def _days_in(frame: DataFrame, col: str = "date_id") -> DaySet:
    """Collect a bounded set of calendar days."""
    return DaySet(r[0] for r in frame.select(col).distinct().collect())


def _target(spark: SparkSession, target: str | None, name: str) -> str:
    return target or new_table_path(spark, name)


def _per_day(staged: DataFrame) -> DataFrame:
    return staged.groupBy("date_id").agg(
        F.count(F.lit(1)).alias("rows_written"), F.sum("sales").cast("long").alias("units")
    )


def publish_day(
    spark: SparkSession, folder: str, day: str = "2025-03-03", target: str | None = None
) -> DataFrame:
    """The daily job: build one day's fact, gate it and replace that day's partition."""
    path = _target(spark, target, "fact")
    days = DayWindow(day, day)
    publish(daily_fact(spark, folder, days), path, days, DAILY_JOB_RULES)
    return read_partitioned(spark, path).where(F.col("date_id") == F.lit(days.start))


def publish_day_valid_price(
    spark: SparkSession, folder: str, day: str = "2025-04-15", target: str | None = None
) -> DataFrame:
    """The daily job priced from price events valid on the day."""
    path = _target(spark, target, "fact_valid_price")
    days = DayWindow(day, day)
    dense = valid_price_dense(spark, folder, days)
    fact = fact_columns(dense.drop("price").withColumnRenamed("valid_price", "price"))
    publish(fact, path, days, DAILY_JOB_RULES)
    return read_partitioned(spark, path).where(F.col("date_id") == F.lit(days.start))


def publish_window(
    spark: SparkSession,
    folder: str,
    start: str = "2025-02-01",
    end: str = "2025-02-14",
    target: str | None = None,
) -> DataFrame:
    """Idempotent multi-day load: the days present must equal the days requested."""
    path = _target(spark, target, "fact")
    days = DayWindow(start, end)
    publish(daily_fact(spark, folder, days), path, days)
    return read_partitioned(spark, path).where(days.contains(F.col("date_id")))


def _runs(spark: SparkSession, folder: str, run_log: str | None) -> DataFrame:
    """The run log to plan from: a table's own log if given, else the folder's load_runs."""
    return read_run_log(spark, run_log) if run_log else read_table(spark, folder, "load_runs")


def backfill_missing_days(
    spark: SparkSession,
    folder: str,
    start: str = "2025-01-01",
    end: str = "2025-04-30",
    target: str | None = None,
    run_log: str | None = None,
) -> DataFrame:
    """Publish every scheduled day without a successful run, in one build and one write.

    The run log is the folder's `load_runs` table, or with `run_log` the log a
    table keeps of its own publishes (see `run_log_path`).
    """
    path = _target(spark, target, "fact")
    window = DayWindow(start, end)
    runs = _runs(spark, folder, run_log)
    done = runs.where(F.col("status") == "success").select(F.col("process_date").alias("date_id"))
    cal = spark.range(1).select(F.explode(window.days_array()).alias("date_id"))
    missing = _days_in(cal.join(done, "date_id", "left_anti"))
    if not missing.n_days:
        return spark.createDataFrame([], "date_id date, rows_written bigint, units bigint")
    staged = publish(daily_fact(spark, folder, missing), path, missing)
    return _per_day(staged)


def retry_failed_days(
    spark: SparkSession, folder: str, target: str | None = None, run_log: str | None = None
) -> DataFrame:
    """Republish each day whose latest run failed or never finished and that never succeeded.

    The run log is the folder's `load_runs` table, or with `run_log` a table's own
    log. A failed run in a table's own log may have left a partition half
    replaced, so there a day is republished even if it had succeeded before.
    """
    path = _target(spark, target, "fact")
    runs = _runs(spark, folder, run_log)
    by_day = runs.groupBy(F.col("process_date").alias("date_id")).agg(
        F.max(F.struct("started_at", "run_id", "status"))["status"].alias("last_status"),
        F.count_if(F.col("status") == "success").alias("successes"),
    )
    todo = by_day.where(F.col("last_status").isin("failed", "running") & ((F.col("successes") == 0) | F.lit(run_log is not None))).select(
        "date_id", "last_status"
    )
    days = _days_in(todo)
    if not days.n_days:
        return spark.createDataFrame([], "date_id date, last_status string, rows_written bigint, units bigint")
    staged = publish(daily_fact(spark, folder, days), path, days)
    return _per_day(staged).join(todo, "date_id").select("date_id", "last_status", "rows_written", "units")


def restate_late_days(
    spark: SparkSession,
    folder: str,
    start: str = "2025-01-01",
    end: str = "2025-04-30",
    target: str | None = None,
) -> DataFrame:
    """Rebuild published days that received sales after their last successful run.

    The late rows of each day are counted in one scan of the sales and kept, so
    reading the result doesn't count them again.
    """
    path = _target(spark, target, "fact")
    window = DayWindow(start, end)
    published = published_days(read_table(spark, folder, "load_runs")).where(window.contains(F.col("date_id")))
    late = late_rows(read_table(spark, folder, "sales_bv"), published)
    counts = stage_table(late.groupBy("date_id").agg(F.count(F.lit(1)).alias("late_rows")), "late_days")
    days = _days_in(counts)
    if not days.n_days:
        return spark.createDataFrame([], "date_id date, late_rows bigint, units bigint")
    staged = publish(daily_fact(spark, folder, days), path, days)
    return _per_day(staged).join(counts, "date_id").select("date_id", "late_rows", "units")


def restate_from_changes(
    spark: SparkSession,
    folder: str,
    start: str = "2025-01-01",
    end: str = "2025-04-30",
    target: str | None = None,
) -> DataFrame:
    """Apply the change feed to the kept order lines and rebuild every day a change touched.

    `target` keeps the order lines beside the fact. They start as the latest loads of the sales;
    a later feed goes on from where the one before it ended. Lines and feed are brought together once, and
    both the touched days and their units are read from that copy. The order lines are kept
    only once the touched days are published, so a failed run is repaired by running it again.
    """
    base = _target(spark, target, "changes")
    window = DayWindow(start, end)
    fact_path = f"{base}/fact"
    schema = change_ops.LINE_STATES_SCHEMA
    log = BatchLog(spark, f"{base}/order_lines", schema, change_ops.newest_states)
    first = log.folded(spark) is None
    before = change_ops.loaded_states(read_table(spark, folder, "sales_bv")) if first else log.parts(spark)
    feed = change_ops.changed_states(read_table(spark, folder, "sales_changes"))
    create_table(spark, fact_path)
    restated = change_ops.restated_lines(before, feed)
    with log.starting(restated) if first else staged_table(restated, "lines") as lines:
        days = _days_in(change_ops.days_of_lines(lines).where(window.contains("date_id")))
        if days.n_days:
            publish(build_daily_revenue(products_of(spark, folder), lines.where("not deleted"), days), fact_path, days)
        if not first:
            log.append(lines.where("changed").select(*schema.names), log.next_batch(spark))
    return read_partitioned(spark, fact_path).where(days.contains(F.col("date_id")))


def sink_window_guard(
    spark: SparkSession,
    folder: str,
    build_start: str = "2025-03-01",
    build_end: str = "2025-03-10",
    start: str = "2025-03-04",
    end: str = "2025-03-06",
    target: str | None = None,
) -> DataFrame:
    """Write a wider fact through a window: only the window's days reach the table."""
    path = _target(spark, target, "fact")
    create_table(spark, path)
    write_window(daily_fact(spark, folder, DayWindow(build_start, build_end)), path, DayWindow(start, end))
    return read_partitioned(spark, path)


def sink_replace_partitions(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write a week from early loads, then replace two days from all loads."""
    path = _target(spark, target, "fact")
    create_table(spark, path)
    week = DayWindow("2025-03-01", "2025-03-07")
    early = sales_of_loaded_before(spark, folder, utc_instant("2025-03-05"))
    replace_partitions(build_daily_revenue(products_of(spark, folder), early, week), path)
    two = DayWindow("2025-03-03", "2025-03-04")
    replace_partitions(daily_fact(spark, folder, two), path)
    return read_partitioned(spark, path)


def sales_of_loaded_before(spark: SparkSession, folder: str, instant) -> DataFrame:
    """Sales rows whose load arrived before an instant."""
    sales = read_table(spark, folder, "sales_bv")
    return sales.where(F.col("insert_timestamp_utc") < F.lit(instant)).select("sku_id", "order_ts", "sales")


def sink_monthly_clustered(
    spark: SparkSession,
    folder: str,
    start: str = "2025-01-01",
    end: str = "2025-04-30",
    target: str | None = None,
) -> DataFrame:
    """Publish the fact into monthly partitions, rows of a SKU stored together, whole months only."""
    path = _target(spark, target, "fact_monthly")
    months = DayWindow(start, end).whole_months()
    fact = daily_fact(spark, folder, months).withColumn("month", F.trunc("date_id", "month"))
    replace_partitions(fact, path, ("month",), cluster_by=("sku_id",), sort_by=("date_id",))
    schema = StructType(FACT_SCHEMA.fields + [StructField("month", DateType())])
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def replay_daily_schedule(
    spark: SparkSession,
    folder: str,
    start: str = "2025-01-01",
    end: str = "2025-04-30",
    run_offset: timedelta = timedelta(days=1, hours=2),
    target: str | None = None,
) -> DataFrame:
    """Publish each day D as a run at D + run_offset would have, from rows loaded before the run.

    One build and one write cover all days: every product load becomes the
    range of days whose run it was the latest load before, and every sale
    counts on its order day only if it was loaded before that day's run.
    """
    path = _target(spark, target, "fact_replay")
    window = DayWindow(start, end)
    off = int(run_offset.total_seconds() * 1_000_000)
    history = validity_ranges(
        load_history(read_table(spark, folder, "product_bv")).withColumnRenamed("insert_timestamp_utc", "loaded"),
        "sku_id",
        "loaded",
        ["price"],
        "superseded",
    )
    # A load is the latest before the run of day D when loaded < run(D) <= superseded.
    lo = F.unix_micros("loaded") - F.lit(off)
    first = F.floor(lo / F.lit(DAY_MICROS)).cast("int") + 1
    hi = F.unix_micros("superseded") - F.lit(off)
    last = F.floor(hi / F.lit(DAY_MICROS)).cast("int")
    first_d = F.greatest(F.date_from_unix_date(first), F.lit(window.start))
    last_d = F.least(F.coalesce(F.date_from_unix_date(last), F.lit(window.end)), F.lit(window.end))
    ranges = history.select("sku_id", "price", first_d.alias("first_day"), last_d.alias("last_day")).where(
        F.col("first_day") <= F.col("last_day")
    )
    sales = read_table(spark, folder, "sales_bv").where(
        F.col("sku_id").isNotNull() & (F.col("sales") > 0) & window.ts_filter("order_ts")
    )
    run_of_day = F.timestamp_micros(F.unix_date(utc_day("order_ts")).cast("long") * DAY_MICROS + off)
    visible = sales.where(F.col("insert_timestamp_utc") < run_of_day)
    packed = pack_dense(daily_units(visible, window), window, "sku_id", "date_id", "_units")
    joined = ranges.join(packed, "sku_id", "left")
    grid = joined.select("sku_id", "price", "_units", F.explode(F.sequence("first_day", "last_day")).alias("date_id"))
    slot = F.date_diff("date_id", F.lit(window.start)) + 1
    fact = fact_columns(grid.withColumn("sales", F.element_at(F.col("_units"), slot)["sales"]))
    publish(fact, path, window, ("null_keys", "negative_metrics", "revenue_mismatch"))
    return read_partitioned(spark, path)
