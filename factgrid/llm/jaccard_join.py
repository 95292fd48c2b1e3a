"""Near-duplicate join: MinHash bands find candidates, full n-gram sets decide.

Documents are compared as sets of word n-grams. Two are linked when the Jaccard
similarity of their sets reaches the threshold.

1. Every text becomes a set key (equal sets share it) and one hash per band of
   MinHash rows. Copies collapse to one representative.
2. Representatives that share a band hash form a star around the smallest id of
   the band. Connected stars are clusters: every candidate pair lies inside one.
3. Each cluster is cut into blocks of bounded size. A task gets two blocks and
   counts the common n-grams of all their pairs with matrix products. It
   returns one row per text: its number of links there and one linked text.
   Pairs themselves are never rows.
4. Linked texts are joined into classes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factgrid.llm.components import connected_components
from factgrid.llm.text import mix, shingle_hashes, slices, word_hashes, words_text
from factgrid.sinks.partitioned import stage_table
from factgrid.sources.tables import read_table

BLOCK_TEXTS = 512
BLOCK_GRAMS = 1 << 20


def bands_for(threshold: float, recall: float = 0.999, rows: int = 8) -> int:
    """How many bands of `rows` MinHashes find a pair at the threshold with the target recall."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))


def _band_hashes(grams: np.ndarray, factors: np.ndarray, rows: int) -> np.ndarray:
    values = (grams >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), 2**32 - 1, np.uint32)
    for i in range(0, len(values), 2048):
        np.minimum(least, (factors[:, None] * values[None, i : i + 2048]).min(axis=1), out=least)
    least = mix(least.astype(np.uint64) + np.arange(len(factors), dtype=np.uint64) * np.uint64(1 << 32))
    return mix(np.add.reduce(least.reshape(-1, rows), axis=1)).view(np.int64)


def signatures(docs: DataFrame, id_col: str, text_col: str, n: int, bands: int, rows: int) -> DataFrame:
    """Per text: `id`, `set_key` (binary, null without words), `grams` (set size), `bands`."""
    factors = np.random.Generator(np.random.PCG64(7)).integers(0, 2**31, bands * rows, dtype=np.uint32) * np.uint32(2) + np.uint32(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "words"):
                words, bounds = word_hashes(part.column("words"))
                keys, sizes, found = [], [], []
                for a, b in zip(bounds[:-1], bounds[1:]):
                    grams = shingle_hashes(words[a:b], n)
                    sizes.append(len(grams))
                    if len(grams):
                        keys.append(np.array([grams.sum(), mix(grams ^ np.uint64(0x5BD1E995)).sum()], np.uint64).tobytes())
                        found.append(_band_hashes(grams, factors, rows))
                    else:
                        keys.append(None)
                        found.append(None)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(keys, pa.binary()), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int64()))],
                    ["id", "set_key", "grams", "bands"],
                )

    source = docs.select(F.col(id_col).cast("long").alias("id"), words_text(F.col(text_col)).alias("words"))
    return source.mapInArrow(sign, "id long, set_key binary, grams long, bands array<long>")


def _common(sets_a: list[np.ndarray], sets_b: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of every set of the first list with every set of the second."""
    every = np.concatenate([*sets_a, *sets_b])
    known, column, seen = np.unique(every, return_inverse=True, return_counts=True)
    shared = np.cumsum(seen > 1) - 1
    row = np.repeat(np.arange(len(sets_a) + len(sets_b)), [len(s) for s in (*sets_a, *sets_b)])
    keep = seen[column] > 1
    row, column = row[keep], shared[column[keep]]
    out = np.zeros((len(sets_a), len(sets_b)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, (start, start + width))
        dense = np.zeros((len(sets_a) + len(sets_b), width), np.float32)
        dense[row[a:b], column[a:b] - start] = 1
        out += dense[: len(sets_a)] @ dense[len(sets_a) :].T
    return out


def _roots(linked: np.ndarray) -> np.ndarray:
    """The smallest position that each position of a symmetric link matrix reaches."""
    root = np.arange(len(linked))
    while True:
        near = np.minimum(root, np.where(linked, root[None, :], len(linked)).min(axis=1, initial=len(linked)))
        near = near[near]
        if (near == root).all():
            return root
        root = near


def _verify(n: int, threshold: float):
    """Compare the two blocks of a unit, or one block with itself, cluster by cluster."""

    def compare(cluster: pd.DataFrame) -> pd.DataFrame:
        words, bounds = word_hashes(pa.array(cluster["words"], pa.string()))
        sets = [shingle_hashes(words[a:b], n) for a, b in zip(bounds[:-1], bounds[1:])]
        sizes = np.array([len(s) for s in sets], np.float32)
        cut = int((cluster["block"] == cluster["low"]).sum())
        alone = cluster["low"].iloc[0] == cluster["high"].iloc[0]
        first, second = slice(0, cut), slice(0, cut) if alone else slice(cut, len(sets))
        linked = np.zeros((len(sets), len(sets)), bool)
        if len(sets[first]) and len(sets[second]):
            common = _common(sets[first], sets[second])
            union = sizes[first][:, None] + sizes[second][None, :] - common
            linked[first, second] = common >= threshold * union - 1e-3
            linked |= linked.T
            np.fill_diagonal(linked, False)
        links, ids = linked.sum(axis=1), cluster["id"].to_numpy()
        return pd.DataFrame({"id": ids, "to": ids[_roots(linked)], "links": links})[links > 0]

    def verify(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["component", "block", "id"], ignore_index=True)
        starts = np.flatnonzero(rows["component"].diff().to_numpy() != 0)
        ends = [*starts[1:], len(rows)]
        return pd.concat([compare(rows.iloc[a:b]) for a, b in zip(starts, ends)]).astype("int64")

    return verify


def jaccard_join(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
    rows: int = 8,
) -> DataFrame:
    """Join a corpus with itself on the Jaccard similarity of word n-gram sets.

    Returns one row per document:

    - `id_col`, which must be an integer without repeats;
    - `class_id`, the smallest id among the documents that a chain of links reaches;
    - `links`, the number of different n-gram sets linked with its own;
    - `copies`, the number of documents with exactly its set, itself included.

    A pair at the threshold is found with at least the target recall, a more
    similar pair more surely. Found pairs are decided exactly. Texts under `n`
    words count as one run of all their words. Null texts and texts without
    words are like nothing: they stay in a class of their own. Other columns
    are ignored.
    """
    signed = stage_table(signatures(docs, id_col, text_col, n, bands_for(threshold, recall, rows), rows))
    sets = stage_table(
        signed.where("set_key is not null").groupBy("set_key")
        .agg(F.min("id").alias("rep"), F.count("*").alias("copies"), F.first("grams").alias("grams"), F.first("bands").alias("bands"))
    )
    banded = sets.select(F.col("rep").alias("id"), F.explode("bands").alias("band"))
    stars = banded.groupBy("band").agg(F.min("id").alias("hub"), F.count("*").alias("size")).where("size > 1")
    clusters = connected_components(banded.join(stars.select("band", "hub"), "band").select("id", "hub"), "id", "hub")
    found = _links(docs, id_col, text_col, _units(clusters, sets), n, threshold)
    classes = connected_components(found, "id", "to").select(F.col("id").alias("rep"), "component")
    counts = found.groupBy(F.col("id").alias("rep")).agg(F.sum("links").alias("links"))
    known = stage_table(sets.select("set_key", "rep", "copies").join(classes, "rep", "left").join(counts, "rep", "left"))
    return signed.select("id", "set_key").join(known, "set_key", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("component", "rep", "id").alias("class_id"),
        F.coalesce("links", F.lit(0)).cast("long").alias("links"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("copies"),
    )


def _units(clusters: DataFrame, sets: DataFrame) -> DataFrame:
    """Deal clustered texts out to units of at most two bounded blocks.

    Small clusters share a group; a large one is a group of its own. A group of
    k blocks makes k(k+1)/2 units, and each text goes to the k units of its block.
    """
    members = stage_table(clusters.join(sets.select(F.col("rep").alias("id"), "grams"), "id"))
    sized = members.groupBy("component").agg(F.count("*").alias("texts"), F.sum("grams").alias("total"))
    blocks = F.ceil(F.greatest(F.col("texts") / BLOCK_TEXTS, F.col("total") / BLOCK_GRAMS))
    sized = stage_table(sized.select("component", "texts", "total", blocks.alias("blocks")))
    small = sized.where("blocks = 1").agg(F.sum("texts"), F.sum("total")).first()
    groups = max(1, math.ceil(max((small[0] or 0) / BLOCK_TEXTS, (small[1] or 0) / BLOCK_GRAMS) * 2))
    group = F.when(F.col("blocks") > 1, F.col("component")).otherwise(-1 - F.pmod(F.xxhash64("component"), F.lit(groups)))
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    return (
        members.join(sized.select("component", "blocks"), "component")
        .select("id", "component", group.alias("group"), block.alias("block"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
        .select("id", "component", "group", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    )


def _links(docs: DataFrame, id_col: str, text_col: str, units: DataFrame, n: int, threshold: float) -> DataFrame:
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return stage_table(
        texts.join(units, "id").select("id", "component", "group", "block", "low", "high", words_text(F.col("text")).alias("words"))
        .groupBy("group", "low", "high").applyInPandas(_verify(n, threshold), "id long, to long, links long")
    )


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class, links and copies of every document of `<folder>/documents.parquet`."""
    return jaccard_join(read_table(spark, folder, "documents"))
