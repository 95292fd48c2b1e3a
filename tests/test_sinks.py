"""Partition replacement: reruns, other days, failed gates, empty frames, months."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from factgrid.functions.time import DayWindow
from factgrid.operators.quality import QualityGateError
from factgrid.plans import publish
from factgrid.sinks.partitioned import (
    create_catalog_table,
    create_table,
    read_partitioned,
    replace_catalog_partitions,
    replace_partitions,
    write_window,
)
from factgrid.sources.schemas import FACT_SCHEMA
from tests.frames import sorted_rows


def files_of(path, day):
    import os

    d = os.path.join(path, f"date_id={day}")
    return sorted(os.listdir(d)) if os.path.isdir(d) else []


def rows(df):
    return sorted_rows(df)


def test_publish_day_rerun_changes_nothing_and_keeps_other_days(spark, small_dir, scratch):
    target = f"{scratch}/fact"
    publish.publish_window(spark, small_dir, start="2025-03-01", end="2025-03-05", target=target)
    before_other = files_of(target, "2025-03-01")
    first = rows(publish.publish_day(spark, small_dir, day="2025-03-03", target=target))
    second = rows(publish.publish_day(spark, small_dir, day="2025-03-03", target=target))
    assert first == second
    assert files_of(target, "2025-03-01") == before_other
    table = read_partitioned(spark, target)
    assert table.select("date_id").distinct().count() == 5
    assert table.where(F.col("date_id") == date(2025, 3, 3)).count() == len(first)


def test_failed_gate_writes_nothing(spark, scratch):
    target = f"{scratch}/fact"
    bad = spark.createDataFrame([("A", date(2025, 3, 1), 2.0, -1, -2.0)], FACT_SCHEMA)
    with pytest.raises(QualityGateError):
        publish.publish(bad, target, DayWindow("2025-03-01"))
    assert read_partitioned(spark, target).count() == 0


def test_empty_frame_changes_nothing(spark, scratch):
    target = f"{scratch}/fact"
    one = spark.createDataFrame([("A", date(2025, 3, 1), 2.0, 1, 2.0)], FACT_SCHEMA)
    replace_partitions(one, target)
    replace_partitions(one.where(F.lit(False)), target)
    assert rows(read_partitioned(spark, target)) == rows(one)


def test_window_guard_drops_rows_outside(spark, scratch):
    target = f"{scratch}/fact"
    create_table(spark, target)
    df = spark.createDataFrame(
        [("A", date(2025, 3, d), 1.0, 1, 1.0) for d in range(1, 8)], FACT_SCHEMA
    )
    write_window(df, target, DayWindow("2025-03-03", "2025-03-04"))
    got = {r["date_id"] for r in read_partitioned(spark, target).collect()}
    assert got == {date(2025, 3, 3), date(2025, 3, 4)}


def test_replace_partitions_keeps_first_build_elsewhere(spark, small_dir, scratch):
    out = publish.sink_replace_partitions(spark, small_dir, target=f"{scratch}/fact")
    assert out.select("date_id").distinct().count() == 7


def test_monthly_partitions_are_whole_and_clustered(spark, small_dir, scratch):
    import os

    import pyarrow.parquet as pq

    target = f"{scratch}/monthly"
    out = publish.sink_monthly_clustered(spark, small_dir, start="2025-03-10", end="2025-03-12", target=target)
    days = {r["date_id"] for r in out.select("date_id").distinct().collect()}
    assert len(days) == 31  # the whole month is rebuilt
    month_dir = os.path.join(target, "month=2025-03-01")
    seen_in = {}
    for f in sorted(os.listdir(month_dir)):
        if f.endswith(".parquet"):
            skus = pq.read_table(os.path.join(month_dir, f), columns=["sku_id"]).column(0).to_pylist()
            # rows of one SKU are contiguous within a file and in one file only
            runs = [s for i, s in enumerate(skus) if i == 0 or skus[i - 1] != s]
            assert len(runs) == len(set(runs))
            for s in set(skus):
                assert s not in seen_in
                seen_in[s] = f


def test_backfill_writes_only_missing_days(spark, small_dir, scratch):
    target = f"{scratch}/fact"
    out = publish.backfill_missing_days(spark, small_dir, target=target)
    written = {r["date_id"] for r in out.collect()}
    table_days = {r["date_id"] for r in read_partitioned(spark, target).select("date_id").distinct().collect()}
    assert written == table_days


def test_restatement_equals_full_rebuild(spark, small_dir, scratch):
    from factgrid.plans.revenue import daily_revenue

    target = f"{scratch}/fact"
    out = publish.restate_late_days(spark, small_dir, target=target)
    days = [r["date_id"] for r in out.collect()]
    assert days
    table = read_partitioned(spark, target)
    for d in days[:3]:
        full = daily_revenue(spark, small_dir, start=str(d), end=str(d))
        assert rows(table.where(F.col("date_id") == d)) == rows(full)


def test_catalog_table_dynamic_overwrite(spark, scratch):
    create_catalog_table(spark, "fact_catalog_test", f"{scratch}/catalog")
    a = spark.createDataFrame([("A", date(2025, 3, 1), 1.0, 1, 1.0), ("A", date(2025, 3, 2), 1.0, 1, 1.0)], FACT_SCHEMA)
    replace_catalog_partitions(a, "fact_catalog_test")
    b = spark.createDataFrame([("A", date(2025, 3, 2), 1.0, 5, 5.0)], FACT_SCHEMA)
    replace_catalog_partitions(b, "fact_catalog_test")
    got = {(r["date_id"], r["sales"]) for r in spark.table("fact_catalog_test").collect()}
    assert got == {(date(2025, 3, 1), 1), (date(2025, 3, 2), 5)}
    spark.sql("DROP TABLE fact_catalog_test")


def test_runs_are_recorded_in_the_table_run_log(spark, small_dir, scratch):
    from factgrid.sinks.run_log import read_run_log

    target = f"{scratch}/fact"
    publish.publish_day(spark, small_dir, day="2025-03-03", target=target)
    publish.publish_day(spark, small_dir, day="2025-03-03", target=target)
    bad = spark.createDataFrame([("A", date(2025, 3, 4), 2.0, -1, -2.0)], FACT_SCHEMA)
    with pytest.raises(QualityGateError):
        publish.publish(bad, target, DayWindow("2025-03-04"))
    log = sorted((r["process_date"], r["attempt"], r["status"]) for r in read_run_log(spark, publish.run_log_path(target)).collect())
    assert log == [(date(2025, 3, 3), 1, "success"), (date(2025, 3, 3), 2, "success"), (date(2025, 3, 4), 1, "failed")]
    # the log folder is hidden from readers of the table
    assert read_partitioned(spark, target).select("date_id").distinct().count() == 1


def test_a_write_that_breaks_is_found_by_the_retry_job(spark, small_dir, scratch, monkeypatch):
    target = f"{scratch}/fact"
    publish.publish_day(spark, small_dir, day="2025-03-03", target=target)

    def broken(*_, **__):
        raise OSError("disk full")

    with monkeypatch.context() as m, pytest.raises(OSError):
        m.setattr(publish, "write_window", broken)
        publish.publish_day(spark, small_dir, day="2025-03-03", target=target)
    retried = publish.retry_failed_days(spark, small_dir, target=target, run_log=publish.run_log_path(target))
    assert [(r["date_id"], r["last_status"]) for r in retried.collect()] == [(date(2025, 3, 3), "failed")]


def test_no_product_is_split_over_the_files_of_a_month(spark, small_dir, scratch):
    import glob

    import pyarrow.parquet as pq

    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    try:
        publish.sink_monthly_clustered(spark, small_dir, start="2025-03-10", end="2025-03-12", target=f"{scratch}/monthly")
    finally:
        spark.conf.unset(key)
    files = [set(pq.read_table(f, columns=["sku_id"])["sku_id"].to_pylist()) for f in glob.glob(f"{scratch}/monthly/month=*/*.parquet")]
    assert len(files) > 1 and sum(map(len, files)) == len(set().union(*files))


def test_backfill_and_retry_from_the_table_run_log(spark, small_dir, scratch):
    target = f"{scratch}/fact"
    log = publish.run_log_path(target)
    publish.publish_day(spark, small_dir, day="2025-03-03", target=target)
    bad = spark.createDataFrame([("A", date(2025, 3, 6), 2.0, -1, -2.0)], FACT_SCHEMA)
    with pytest.raises(QualityGateError):
        publish.publish(bad, target, DayWindow("2025-03-06"))
    retried = publish.retry_failed_days(spark, small_dir, target=target, run_log=log)
    assert [(r["date_id"], r["last_status"]) for r in retried.collect()] == [(date(2025, 3, 6), "failed")]
    filled = publish.backfill_missing_days(spark, small_dir, start="2025-03-01", end="2025-03-07", target=target, run_log=log)
    assert sorted(r["date_id"].day for r in filled.collect()) == [1, 2, 4, 5, 7]
    days = {r["date_id"].day for r in read_partitioned(spark, target).select("date_id").distinct().collect()}
    assert days == {1, 2, 3, 4, 5, 6, 7}


def test_publishing_leaves_no_staged_copy_and_few_files(spark, small_dir, scratch):
    import glob

    from factgrid.sinks.partitioned import shared_dir

    staged = lambda: set(glob.glob(f"{shared_dir(spark)}/factgrid-tables/_stage-*"))
    before, target = staged(), f"{scratch}/fact"
    publish.publish_window(spark, small_dir, start="2025-03-01", end="2025-03-05", target=target)
    bad = spark.createDataFrame([("A", date(2025, 3, 6), 2.0, -1, -2.0)], FACT_SCHEMA)
    with pytest.raises(QualityGateError):
        publish.publish(bad, target, DayWindow("2025-03-06"))
    assert staged() == before
    assert len(glob.glob(f"{target}/date_id=*/*.parquet")) == 5
