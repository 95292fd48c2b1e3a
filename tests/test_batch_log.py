"""The append-only table of streaming jobs: folding, replays and what a batch rewrites."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from factgrid.sinks.batch_log import BatchLog

SCHEMA = StructType([StructField("key", StringType()), StructField("n", LongType())])


def add(parts):
    return parts.groupBy("key").agg(F.sum("n").alias("n"))


def totals(log, spark):
    return {r.key: r.n for r in log.read(spark).collect()}


def parts(path):
    return {os.path.join(d, f) for d, _, names in os.walk(path) for f in names if f.endswith(".parquet")}


@pytest.mark.parametrize("fold_every", [1, 3, 50])
def test_replays_and_restarts_count_once(spark, scratch, fold_every):
    rows = lambda n: spark.createDataFrame([("a", n), (None, 1)], SCHEMA)
    log = BatchLog(spark, f"{scratch}/log", SCHEMA, add, fold_every)
    assert totals(log, spark) == {}
    for restarted in range(3):
        log = BatchLog(spark, f"{scratch}/log", SCHEMA, add, fold_every)
        log.start(lambda: rows(1000), spark)
        for batch in range(max(0, restarted * 3 - 1), restarted * 3 + 3):  # the last batch comes again after a restart
            log.append(rows(10**batch), batch)
            log.append(rows(10**batch), batch)
    assert totals(log, spark) == {"a": 1000 + 111_111_111, None: 10}


def test_a_batch_leaves_earlier_parts_alone(spark, scratch):
    log = BatchLog(spark, f"{scratch}/log", SCHEMA, add)
    for batch in range(4):
        before = parts(scratch)
        log.append(spark.createDataFrame([("a", 1)], SCHEMA), batch)
        assert before <= parts(scratch)


def test_only_parts_of_the_same_run_are_removed(spark, scratch):
    one = spark.createDataFrame([("a", 1)], SCHEMA)
    log = BatchLog(spark, f"{scratch}/log", SCHEMA, add, 3)
    log.append(one, 0)
    kept = {f for f in parts(scratch) if "batch=0" in f}
    log = BatchLog(spark, f"{scratch}/log", SCHEMA, add, 3)
    log.append(one, 1)
    log.append(one, 2)
    assert kept and {f for f in parts(scratch) if "batch=" in f} == kept
    assert totals(log, spark) == {"a": 3}
