"""Bounded samples of labelled texts for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(id_col: str) -> Column:
    """True for the quarter of documents whose labels are never learned from."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(4)) == 2


def label_sample(labels: DataFrame, id_col: str, label: Column, size: int) -> DataFrame:
    """About `size` labelled ids at most, outside the held-out quarter: `id`, `label`.

    Every label value gets an equal share; a value with fewer rows gives all of
    them. Rows are chosen by a hash of the id, so the sample is the same each
    time. Null labels are left out.
    """
    known = labels.select(F.col(id_col).alias("id"), label.alias("label")).where(~held_out("id") & F.col("label").isNotNull())
    counts = {r.label: r.n for r in known.groupBy("label").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "label").limit(1000).collect()}
    if not counts:
        return known.where(F.lit(False))
    share = size / len(counts)
    limit = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, share / n))])
    place = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    return known.where(place < F.try_element_at(limit, F.col("label")))
