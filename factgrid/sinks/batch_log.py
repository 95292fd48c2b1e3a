"""A table that grows by one part per batch and is put together when read.

Appending costs as much as the batch holds, whatever keys its rows have: no
earlier part is rewritten. Every so many batches all parts are folded into a new
base, so reading stays cheap. A replayed batch replaces its own part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from factgrid.sinks.partitioned import adaptive_execution, create_table, remove_folder, replace_partitions

FOLDED_SCHEMA = StructType([StructField("upto", LongType())])


class BatchLog:
    """Rows of `schema` under `path`, one part per batch, numbered from 0.

    `combine` turns any union of parts into the table they stand for, such as sums
    per key or the newest row per key. It is also applied to its own results, so
    it has to give the same table however the parts were folded before.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, combine: Callable[[DataFrame], DataFrame], fold_every: int = 50):
        self.path, self.combine, self.fold_every, self.made = path, combine, fold_every, []
        self.schemas = {part: StructType([*schema.fields, StructField(part, LongType())]) for part in ("batch", "upto")}
        for part, stored in self.schemas.items():
            create_table(spark, f"{path}/{part}", stored, (part,))
        create_table(spark, f"{path}/folded", FOLDED_SCHEMA, ())

    def folded(self, spark: SparkSession) -> int | None:
        """The last batch that the newest complete base holds; -1 for starting rows, None without a base."""
        return spark.read.schema(FOLDED_SCHEMA).parquet(f"{self.path}/folded").agg(F.max("upto")).first()[0]

    def start(self, rows: Callable[[], DataFrame], spark: SparkSession) -> None:
        """Put starting rows below all batches, unless the table has them already."""
        if self.folded(spark) is None:
            self._write_base(rows(), -1)

    @contextmanager
    def starting(self, rows: DataFrame) -> Iterator[DataFrame]:
        """Write starting rows for use within a `with` block; the table has them only once the block ends without an error.

        Columns of `rows` beyond the table's schema can be read within the block only.
        """
        spark = rows.sparkSession
        self._write(rows, "upto", -1)
        yield spark.read.schema(rows.schema).parquet(f"{self.path}/upto/upto=-1")
        self._name_base(spark, -1)

    def next_batch(self, spark: SparkSession) -> int:
        """The number after the last batch."""
        stored = spark.read.schema(self.schemas["batch"]).parquet(f"{self.path}/batch").agg(F.max("batch")).first()[0]
        return max(n for n in (stored, self.folded(spark), -1) if n is not None) + 1

    def append(self, rows: DataFrame, batch: int) -> None:
        """Store a batch's rows. A replayed batch that is part of the base already changes nothing."""
        spark = rows.sparkSession
        upto = self.folded(spark)
        if upto is not None and upto >= batch:
            return
        self._write(rows, "batch", batch)
        if (batch + 1) % self.fold_every == 0:
            self._write_base(self.read(spark), batch)

    def read(self, spark: SparkSession) -> DataFrame:
        """The table as of the last batch."""
        return self.combine(self.parts(spark))

    def parts(self, spark: SparkSession) -> DataFrame:
        """The rows of the newest base and of all later batches, not yet combined."""
        upto = self.folded(spark)
        stored = {part: spark.read.schema(schema).parquet(f"{self.path}/{part}") for part, schema in self.schemas.items()}
        later = stored["batch"].where(F.col("batch") > F.lit(-1 if upto is None else upto)).drop("batch")
        return later.unionByName(stored["upto"].where(F.col("upto") == F.lit(upto)).drop("upto"))

    def _write(self, rows: DataFrame, part: str, number: int) -> None:
        numbered = rows.withColumn(part, F.lit(number).cast("long"))
        with adaptive_execution(rows.sparkSession):  # a small batch then becomes few files
            replace_partitions(numbered, f"{self.path}/{part}", (part,), grouped=True)
        self.made.append(f"{self.path}/{part}/{part}={number}")

    def _write_base(self, rows: DataFrame, upto: int) -> None:
        """Write a new base, name it as the newest, then remove the parts in it that this run has written."""
        spark, replaced, self.made = rows.sparkSession, self.made, []
        self._write(rows, "upto", upto)
        self._name_base(spark, upto)
        for folder in replaced:
            remove_folder(spark, folder)

    def _name_base(self, spark: SparkSession, upto: int) -> None:
        spark.createDataFrame([(upto,)], FOLDED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{self.path}/folded")
