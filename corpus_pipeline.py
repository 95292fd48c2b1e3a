"""Turn raw documents into packed training sequences.

Toxic documents and documents without a language go, near-duplicates shrink to
one document per group, secrets are masked, and the rest is tokenised and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factgrid.llm.jaccard_join import jaccard_join
from factgrid.llm.language import language
from factgrid.llm.packing import default_tokenizer, pack_documents
from factgrid.llm.secrets import redact_secrets
from factgrid.llm.toxicity import toxicity
from factgrid.sinks.partitioned import stage_table
from factgrid.sources.tables import read_table

TOXIC = 0.3
BATCH_ROWS = 1000


def _small_batches(spark: SparkSession) -> None:
    """Hand fewer rows at once to Python than Spark does by default: whole documents are long, and batches take memory on both sides."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def _unused(docs: DataFrame, name: str) -> str:
    """A column name that the documents don't have."""
    return name if name not in docs.columns else _unused(docs, f"{name}_")


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that score below the toxicity threshold."""
    _small_batches(spark)
    return docs.where(toxicity(docs, read_table(spark, folder, "labels")) < TOXIC)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents in which a language can be told; null texts, texts without letters and unknown scripts score 0 and go."""
    _small_batches(spark)
    return docs.where(language(docs)["score"] > 0)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near-duplicates: one with the smallest id. Null ids come last.

    The rows are numbered and written first, so that the numbers stay the same.
    """
    _small_batches(spark)
    row = _unused(docs, "row")
    numbered = stage_table(docs.withColumn(row, F.monotonically_increasing_id()), "numbered")
    classes = jaccard_join(numbered, row).select(row, "class_id").join(numbered.select(row, F.col("doc_id").alias("of")), row)
    first = F.min(F.struct(F.col("of").isNull().alias("unknown"), "of", F.col(row).alias("number")))
    kept = classes.groupBy("class_id").agg(first.alias("first")).select(F.col("first.number").alias(row))
    return numbered.join(stage_table(kept, "kept"), row, "left_semi").drop(row)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask secrets in the texts; all documents stay."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of all documents and their places in training sequences."""
    _small_batches(spark)
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to `<folder>/documents.parquet`; each result is written and read again."""
    docs = read_table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stage_table(stage(spark, docs, folder), "corpus")
    return docs
