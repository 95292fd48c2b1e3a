"""Change feeds that follow each other, on hand-made order lines."""

from datetime import date, datetime, timezone

import pytest

from factgrid.operators.changes import LINE_STATES_SCHEMA, changed_states, loaded_states, newest_states, restated_lines
from factgrid.plans.publish import restate_from_changes
from factgrid.sinks.batch_log import BatchLog
from factgrid.sinks.partitioned import read_partitioned
from factgrid.sources.tables import read_table
from tests.test_plans import plan_of

PRODUCTS = "sku_id string, price double, insert_timestamp_utc timestamp"
SALES = "sku_id string, order_id string, sales long, order_ts timestamp, insert_timestamp_utc timestamp"
CHANGES = "change_seq long, op string, order_id string, sku_id string, order_ts timestamp, sales long"


def at(day):
    return datetime(2025, 3, day, 9, tzinfo=timezone.utc)


def feed(spark, folder, changes, lines=(("o1", 1, at(1)), ("o2", 2, at(2)), ("o3", 4, at(3))), price=10.0):
    spark.createDataFrame([("A", price, at(1))], PRODUCTS).write.parquet(f"{folder}/product_bv.parquet")
    spark.createDataFrame([("A", o, n, t, at(9)) for o, n, t in lines], SALES).write.parquet(f"{folder}/sales_bv.parquet")
    spark.createDataFrame([(i, op, o, "A", t, n) for i, op, o, t, n in changes], CHANGES).write.parquet(f"{folder}/sales_changes.parquet")
    return folder


def units(df):
    return {r.date_id.day: r.sales for r in df.collect()}


def test_a_second_feed_goes_on_from_the_first(spark, scratch):
    first = feed(spark, f"{scratch}/first", [(5, "U", "o1", at(4), 8), (6, "D", "o2", None, None), (6, "D", "o2", None, None)])
    assert units(restate_from_changes(spark, first, target=f"{scratch}/out")) == {1: 0, 2: 0, 4: 8}
    # The line of o1 moves on from its changed day, an older change of o2 is void, and the sales are not read again.
    second = feed(spark, f"{scratch}/second", [(7, "U", "o1", at(5), 16), (4, "U", "o2", at(6), 99)], lines=[])
    assert units(restate_from_changes(spark, second, target=f"{scratch}/out")) == {4: 0, 5: 16}
    assert units(restate_from_changes(spark, second, target=f"{scratch}/out")) == {5: 16}
    whole = read_partitioned(spark, f"{scratch}/out/fact")
    assert units(whole) == {1: 0, 2: 0, 4: 0, 5: 16}
    assert {r.date_id for r in whole.collect()} == {date(2025, 3, d) for d in (1, 2, 4, 5)}


def test_no_changes(spark, scratch):
    assert restate_from_changes(spark, feed(spark, f"{scratch}/in", []), target=f"{scratch}/out").collect() == []


def test_a_failed_first_run_is_repaired_by_running_again(spark, scratch):
    changes = [(5, "U", "o1", at(4), 8)]
    with pytest.raises(Exception, match="negative"):
        restate_from_changes(spark, feed(spark, f"{scratch}/bad", changes, price=-10.0), target=f"{scratch}/out")
    good = feed(spark, f"{scratch}/good", changes)
    assert units(restate_from_changes(spark, good, target=f"{scratch}/out")) == {1: 0, 4: 8}
    assert units(restate_from_changes(spark, good, target=f"{scratch}/out")) == {4: 8}


def test_order_lines_are_stored_once_with_their_first_feed(spark, scratch):
    folder = feed(spark, f"{scratch}/in", [(5, "U", "o1", at(4), 8), (6, "I", "o4", at(5), 1)])
    restate_from_changes(spark, folder, target=f"{scratch}/out")
    assert BatchLog(spark, f"{scratch}/out/order_lines", LINE_STATES_SCHEMA, newest_states).parts(spark).count() == 4


def test_lines_and_feed_are_shuffled_and_sorted_once(spark, scratch):
    folder = feed(spark, f"{scratch}/in", [(5, "U", "o1", at(4), 8)])
    lines = restated_lines(loaded_states(read_table(spark, folder, "sales_bv")), changed_states(read_table(spark, folder, "sales_changes")))
    plan = plan_of(lines)
    assert plan.count("Exchange ") == 1 and plan.count("Sort [") == 1
