"""Drop lines that many documents share, such as menus and notices, keeping them in one document.

Two Bloom filters per shard of line keys tell which keys were seen once and which
again. Most lines occur once and go no further than their 8-byte hash. Only
suspected repeats are shuffled for exact counting and the choice of the document
that keeps them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factgrid.llm.text import mix, slices
from factgrid.sinks.partitioned import stage_table
from factgrid.sources.tables import read_table

BLANK = b" \t\n\v\f\r"
SHARD_LINES = 250_000
SLOTS = 1 << 22
PROBES = 3


def line_key(line: bytes) -> bytes:
    """A line without outer blanks and with A-Z in lower case."""
    return line.strip(BLANK).lower()


def long_keys(lines: list[bytes], min_chars: int) -> list[bytes | None]:
    """The SHA-256 of each line's key; None for keys of fewer than `min_chars` code points."""
    out = []
    for line in lines:
        key = line_key(line)
        # A code point takes up to four bytes, so most keys are judged by their size alone.
        long = len(key) >= 4 * min_chars or (len(key) >= min_chars and len(key.decode()) >= min_chars)
        out.append(hashlib.sha256(key).digest() if long else None)
    return out


class BloomFilter:
    """A set of 64-bit hashes that may also claim a few others."""

    def __init__(self):
        self.slots = np.zeros(SLOTS, bool)

    def places(self, hashes: np.ndarray) -> np.ndarray:
        low, high = hashes & np.uint64(0xFFFFFFFF), (hashes >> np.uint64(32)) | np.uint64(1)
        return (low + np.arange(PROBES, dtype=np.uint64)[:, None] * high) % np.uint64(SLOTS)

    def add(self, hashes: np.ndarray) -> None:
        self.slots[self.places(hashes)] = True

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        return self.slots[self.places(hashes)].all(axis=0)


def repeated_sightings(sightings: DataFrame, lines: int) -> DataFrame:
    """Rows of `sightings` (`key`, `docs`, `last`) whose key is seen again, and a few others.

    Each shard reads its hashes first and its rows after them, so a task holds two
    filters and no rows. The number of shards grows with the number of lines.
    """
    shards = max(1, -(-lines // SHARD_LINES))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = BloomFilter(), BloomFilter()
        for batch in batches:
            hashes = mix(np.asarray(batch.column("hash")).view(np.uint64))
            row = np.asarray(batch.column("row").cast(pa.int8())).astype(bool)
            seen, place, times = np.unique(hashes[~row], return_index=True, return_counts=True)
            if len(seen):
                many = np.asarray(batch.column("docs"))[~row][place] > 1
                again.add(seen[(times > 1) | many | once.holds(seen)])
                once.add(seen)
            if row.any():
                found = batch.filter(pa.array(row)).filter(pa.array(again.holds(hashes[row])))
                yield found.select(["key", "docs", "last"])

    hashed = sightings.withColumn("hash", F.xxhash64("key"))
    blank = [F.lit(None).cast(sightings.schema[c].dataType).alias(c) for c in ("key", "last")]
    both = hashed.select("hash", F.lit(False).alias("row"), "docs", *blank).unionByName(hashed.withColumn("row", F.lit(True)))
    return both.repartition(shards, "hash").sortWithinPartitions("row").select("hash", "row", "key", "docs", "last").mapInArrow(
        suspects, sightings.select("key", "docs", "last").schema
    )


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20, min_docs: int = 3
) -> DataFrame:
    r"""Texts without the lines that at least `min_docs` documents share.

    Lines end at \n. They are compared without outer blanks and without regard to the case of
    A-Z, by SHA-256, and only if at least `min_chars` code points long. A shared line stays in the document with the
    largest id and is dropped, every time it occurs, in all others. Returns `id_col`, `text`,
    `n_lines` (before dropping) and `n_dropped`. Null and empty texts have one empty line.
    Repeated rows count as documents of their own and are treated alike; null ids come before all others.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = docs.schema["id"].dataType.simpleString()

    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = [set(long_keys(t.encode().split(b"\n"), min_chars)) - {None} for t in part.column("text").to_pylist()]
                ids = part.column("id").take(pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found])))
                yield pa.RecordBatch.from_arrays([ids, pa.array([k for f in found for k in f], pa.binary())], ["id", "key"])

    def sight(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = pa.Table.from_batches([batch]).group_by("key").aggregate([("key", "count"), ("id", "max")])
            yield from seen.rename_columns(["key", "docs", "last"]).to_batches()

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                texts, counts, gone = [], [], []
                for text, repeated in zip(part.column("text").to_pylist(), part.column("repeated").to_pylist()):
                    lines = text.split("\n")
                    if repeated:
                        repeated = set(repeated)
                        hashes = long_keys([line.encode() for line in lines], min_chars)
                        kept = [line for line, key in zip(lines, hashes) if key not in repeated]
                        text = "\n".join(kept)
                    texts.append(text)
                    counts.append(len(lines))
                    gone.append(len(lines) - len(kept) if repeated else 0)
                columns = [part.column("id"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(gone, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, [id_col, "text", "n_lines", "n_dropped"])

    lines = stage_table(docs.mapInArrow(keys, f"id {id_type}, key binary"), "line_keys")
    sightings = lines.mapInArrow(sight, f"key binary, docs long, last {id_type}")
    shared = stage_table(
        repeated_sightings(sightings, lines.count()).groupBy("key").agg(F.sum("docs").alias("docs"), F.max("last").alias("last"))
        .where(F.col("docs") >= min_docs).select("key", "last"),
        "shared_lines",
    )
    losing = F.col("id").isNull() & F.col("last").isNotNull() | (F.col("id") < F.col("last"))
    lost = lines.join(shared, "key").where(losing).groupBy("id").agg(F.collect_set("key").alias("repeated"))
    lists = lost.withColumnRenamed("id", "of").hint("shuffle_hash")
    marked = docs.join(lists, F.col("id").eqNullSafe(F.col("of")), "left")
    return marked.select("id", "text", "repeated").mapInArrow(drop, f"`{id_col}` {id_type}, text string, n_lines long, n_dropped long")


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts of every document and a checksum of what is left of its text."""
    kept = drop_repeated_lines(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
