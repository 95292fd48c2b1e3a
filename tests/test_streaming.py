"""Streaming jobs: several batches, any order, redelivery and a restart give the batch result."""

import os
import shutil
from datetime import datetime, timezone

import pyarrow.parquet as pq

from tests.frames import sorted_rows

from factgrid.plans.changes import apply_sales_changes
from factgrid.plans.reports import late_arrival_report
from factgrid.plans.revenue import daily_revenue, daily_units
from factgrid.streaming import (
    stream_apply_changes,
    stream_daily_units,
    stream_landing_quarantine,
    stream_late_arrival_counts,
    stream_restate_days,
    stream_watermarked_units,
)


def split_table(src_dir, dst_dir, name, parts, shuffle_seed=None, repeat_first=False):
    """Write a table as a folder of `parts` files, optionally shuffled and with a redelivered file."""
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    if shuffle_seed is not None:
        import numpy as np

        order = np.random.default_rng(shuffle_seed).permutation(table.num_rows)
        table = table.take(order)
    out = os.path.join(dst_dir, f"{name}.parquet")
    os.makedirs(out, exist_ok=True)
    size = -(-table.num_rows // parts)
    files = []
    for i in range(parts):
        f = os.path.join(out, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), f)
        files.append(f)
    if repeat_first:
        shutil.copy(files[0], os.path.join(out, f"part-{parts:03d}-again.parquet"))
    return out


def stage_folder(src_dir, dst_dir, names):
    for n in names:
        shutil.copy(os.path.join(src_dir, f"{n}.parquet"), os.path.join(dst_dir, f"{n}.parquet"))


def rows(df):
    return sorted_rows(df)


def test_daily_units_stream_survives_restart(spark, small_dir, scratch):
    data = os.path.join(scratch, "data")
    os.makedirs(data)
    folder = split_table(small_dir, data, "sales_bv", 4, shuffle_seed=1)
    held = os.path.join(scratch, "held")
    os.makedirs(held)
    for f in sorted(os.listdir(folder))[2:]:
        shutil.move(os.path.join(folder, f), os.path.join(held, f))
    base = os.path.join(scratch, "job")
    stream_daily_units(spark, data, base=base, files_per_trigger=1)
    for f in sorted(os.listdir(held)):
        shutil.move(os.path.join(held, f), os.path.join(folder, f))
    out = stream_daily_units(spark, data, base=base, files_per_trigger=1)
    expected = daily_units(spark, small_dir).where("sku_id IS NOT NULL")
    assert rows(out) == rows(expected)


def test_apply_changes_stream_ignores_order_and_redelivery(spark, small_dir, scratch):
    data = os.path.join(scratch, "data")
    os.makedirs(data)
    stage_folder(small_dir, data, ["sales_bv"])
    split_table(small_dir, data, "sales_changes", 3, shuffle_seed=7, repeat_first=True)
    out = stream_apply_changes(spark, data, base=os.path.join(scratch, "job"), files_per_trigger=1)
    expected = apply_sales_changes(spark, small_dir).drop("source")
    assert rows(out) == rows(expected)


def test_apply_changes_stream_survives_restart(spark, small_dir, scratch):
    data = os.path.join(scratch, "data")
    os.makedirs(data)
    stage_folder(small_dir, data, ["sales_bv"])
    folder = split_table(small_dir, data, "sales_changes", 4, shuffle_seed=2)
    held = os.path.join(scratch, "held")
    os.makedirs(held)
    for f in sorted(os.listdir(folder))[2:]:
        shutil.move(os.path.join(folder, f), os.path.join(held, f))
    base = os.path.join(scratch, "job")
    stream_apply_changes(spark, data, base=base, files_per_trigger=1, fold_every=2)
    for f in sorted(os.listdir(held)):
        shutil.move(os.path.join(held, f), os.path.join(folder, f))
    out = stream_apply_changes(spark, data, base=base, files_per_trigger=1, fold_every=2)
    expected = apply_sales_changes(spark, small_dir).drop("source")
    assert rows(out) == rows(expected)


def change_feed(spark, folder, lines, changes):
    """Made-up order lines and changes as the tables that the job reads."""
    loads = "sku_id string, order_id string, sales long, order_ts timestamp, insert_timestamp_utc timestamp"
    feed = "change_seq long, op string, order_id string, sku_id string, order_ts timestamp, sales long, commit_ts timestamp"
    at = datetime(2025, 3, 1, tzinfo=timezone.utc)
    spark.createDataFrame([(s, o, n, at, at) for o, s, n in lines], loads).write.parquet(f"{folder}/sales_bv.parquet")
    rows = [(i, op, o, s, None if op == "D" else at, n, at) for i, (op, o, s, n) in enumerate(changes)]
    spark.createDataFrame(rows, feed).write.parquet(f"{folder}/sales_changes.parquet")


def test_a_deleted_line_goes_and_others_stay(spark, scratch):
    lines = [(f"o{i}", "A", i + 1) for i in range(6)]
    change_feed(spark, scratch, lines, [("D", f"o{i}", "A", None) for i in range(3)] + [("U", "o4", "A", 9)])
    out = stream_apply_changes(spark, scratch, base=f"{scratch}/job")
    assert {r.order_id: r.sales for r in out.collect()} == {"o3": 4, "o4": 9, "o5": 6}


def test_without_changes_the_starting_lines_are_returned(spark, scratch):
    change_feed(spark, scratch, [("o1", "A", 2)], [])
    out = stream_apply_changes(spark, scratch, base=f"{scratch}/job")
    assert [(r.order_id, r.sales) for r in out.collect()] == [("o1", 2)]


def test_batch_change_feed_ignores_order_and_redelivery(spark, small_dir, scratch):
    data = os.path.join(scratch, "data")
    os.makedirs(data)
    stage_folder(small_dir, data, ["sales_bv"])
    split_table(small_dir, data, "sales_changes", 3, shuffle_seed=3, repeat_first=True)
    assert rows(apply_sales_changes(spark, data)) == rows(apply_sales_changes(spark, small_dir))


def test_restate_stream_equals_batch_fact(spark, small_dir, scratch):
    data = os.path.join(scratch, "data")
    os.makedirs(data)
    stage_folder(small_dir, data, ["product_bv"])
    split_table(small_dir, data, "sales_bv", 3, shuffle_seed=5)
    out = stream_restate_days(spark, data, start="2025-03-01", end="2025-03-10", base=os.path.join(scratch, "job"), files_per_trigger=1)
    expected = daily_revenue(spark, small_dir, start="2025-03-01", end="2025-03-10")
    days = {r[0] for r in out.select("date_id").distinct().collect()}
    assert rows(out) == rows(expected.where(expected.date_id.isin(list(days))))


def test_late_arrival_counts_stream(spark, small_dir, scratch):
    data = os.path.join(scratch, "data")
    os.makedirs(data)
    split_table(small_dir, data, "sales_bv", 3, shuffle_seed=9)
    out = stream_late_arrival_counts(spark, data, base=os.path.join(scratch, "job"), files_per_trigger=1)
    report = late_arrival_report(spark, small_dir)
    expected = report.selectExpr("date_id", "rows", "within_7d + later AS late_rows")
    assert rows(out) == rows(expected)


def test_watermarked_units_emit_closed_days_once(spark, small_dir, scratch):
    data = os.path.join(scratch, "data")
    os.makedirs(data)
    split_table(small_dir, data, "sales_bv", 3)
    out = stream_watermarked_units(spark, data, base=os.path.join(scratch, "job"), files_per_trigger=1)
    assert out.count() == out.select("sku_id", "date_id").distinct().count()
    batch = {(r["sku_id"], r["date_id"]): r["sales"] for r in daily_units(spark, small_dir).collect()}
    # a day emitted from a single batch of all rows carries the batch total
    for r in out.collect():
        assert r["sales"] <= batch[(r["sku_id"], r["date_id"])]


def test_watermark_discards_rows_for_closed_days(spark, scratch):
    from datetime import datetime, timezone

    import pyarrow as pa

    def t(day, hour=12):
        return datetime(2025, 3, day, hour, tzinfo=timezone.utc)

    data = os.path.join(scratch, "data")
    folder = os.path.join(data, "sales_bv.parquet")
    os.makedirs(folder)
    schema = pa.schema(
        [("sku_id", pa.string()), ("order_id", pa.string()), ("sales", pa.int64()),
         ("order_ts", pa.timestamp("us", tz="UTC")), ("insert_timestamp_utc", pa.timestamp("us", tz="UTC"))]
    )
    # made-up loads, one file per micro-batch. The first moves event time to 4 March, so the
    # watermark (lateness 2 days) passes the end of 1 March and that day is emitted after the
    # second batch; the third file's row for 1 March arrives after the day closed and is dropped.
    first = [("A", "o1", 2, t(1), t(1)), ("A", "o2", 3, t(4), t(4))]
    second = [("A", "o4", 7, t(3), t(5)), ("A", "o5", 1, t(9), t(9))]
    third = [("A", "o3", 5, t(1), t(10))]
    for i, rows in enumerate((first, second, third)):
        f = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), f)
        os.utime(f, (1_700_000_000 + i * 100, 1_700_000_000 + i * 100))
    out = stream_watermarked_units(spark, data, lateness="2 days", base=os.path.join(scratch, "job"), files_per_trigger=1)
    got = {(r["date_id"].day, r["sales"]) for r in out.collect()}
    # 1 March keeps only its on-time units; 3 and 4 March close after the 9 March row; 9 March stays open
    assert got == {(1, 2), (3, 7), (4, 3)}
