"""Cross-entropy difference scores: how much more a text reads like a target corpus.

Two bigram models of equal form are counted over whole corpora: one over the
target documents, one over all documents as background. Both count every
distinct word and word pair, so they grow with the corpora, and they share one
vocabulary, so their losses are comparable. A document's score is the mean
difference of their losses per word.

No machine holds a whole model. Documents are dealt into parts of bounded size,
and keys (hashes of words and pairs) into ranges. Each part sends its distinct
keys with their numbers in both corpora to the ranges, which add them up and answer with the
totals. A frequent word or pair is thus sent once per part, however many
documents have it, and a part writes only to ranges that hold keys of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factgrid.llm.text import mix, slices, word_hashes, words_text
from factgrid.sources.tables import read_table

PART_BYTES = 12 << 20
RANGE_BYTES = 16 << 20
WEIGHT = 0.5
START = np.uint64(1)  # the key that stands before a text's first word
ASKED = "range int, part int, keys binary, target binary, background binary"
TOTALS = ["vocabulary", "target_words", "background_words"]
TOLD = "part int, range int, target binary, background binary, " + ", ".join(f"{t} long" for t in TOTALS)


def _events(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of each word, of each pair with the word before (or the text's start), and of each start.

    Keys of words are even, all others odd.
    """
    word = words & ~np.uint64(1)
    first = bounds[:-1][np.diff(bounds) > 0]
    before = np.roll(word, 1)
    before[first] = START
    return word, mix(before * np.uint64(0x9E3779B97F4A7C15) + word) | np.uint64(1), np.full(len(first), START)


def _bytes(texts: DataFrame, text_col: str) -> int:
    return texts.agg(F.sum(F.octet_length(text_col))).first()[0] or 0


def _pack(x: np.ndarray) -> bytes:
    """Numbers as compressed bytes: first the lowest byte of all, then the next."""
    planes = np.ascontiguousarray(x.view(np.uint8).reshape(len(x), x.itemsize).T)
    return len(x).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def _unpack(data: bytes, kind: type) -> np.ndarray:
    n, width = int.from_bytes(data[:8], "little"), np.dtype(kind).itemsize
    planes = np.frombuffer(pa.decompress(data[8:], n * width, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(width, n).T).view(kind).reshape(n)


def _column(table: pa.Table, name: str) -> pa.Array:
    return pa.concat_arrays(table.column(name).chunks) if table.num_rows else pa.array([], table.schema.field(name).type)


def _ask(words: pa.Array, wanted: np.ndarray, counted: bool, ranges: int, part: int) -> pa.RecordBatch:
    """The distinct keys of some texts, one row per range that holds any.

    Numbers are given for the target corpus, of which the `wanted` texts are part, and
    for the background, to which all texts belong if `counted`.
    """
    hashes, bounds = word_hashes(words)
    size = np.diff(bounds)
    own = np.repeat(wanted, size)
    keys, at = np.unique(np.concatenate(_events(hashes, bounds)), return_inverse=True)
    target = np.bincount(at, np.concatenate([own, own, wanted[size > 0]]), len(keys))
    background = np.bincount(at, minlength=len(keys)) * counted
    cuts = np.searchsorted((keys >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32), np.arange(ranges + 1))
    some = np.flatnonzero(np.diff(cuts))
    pack = lambda x: pa.array([_pack(x[cuts[r] : cuts[r + 1]].astype(np.uint32)) for r in some], pa.binary())
    # Sorted keys lie close together, so the steps between them take fewer bytes.
    steps = pa.array([_pack(np.diff(keys[cuts[r] : cuts[r + 1]], prepend=np.uint64(0))) for r in some], pa.binary())
    columns = [pa.array(some.astype(np.int32)), pa.array(np.full(len(some), part, np.int32)), steps, pack(target), pack(background)]
    return pa.RecordBatch.from_arrays(columns, [c.split(" ")[0] for c in ASKED.split(", ")])


def _tell(table: pa.Table) -> pa.Table:
    """Answer each part of the background with both corpora's totals of its keys in one range.

    One more row, for part -1, counts the range's different words and all their uses.
    """
    parts = table.column("part").to_numpy(zero_copy_only=False)
    asked = [np.cumsum(_unpack(x.as_py(), np.uint64), dtype=np.uint64) for x in table.column("keys")]
    keys, at = np.unique(np.concatenate(asked), return_inverse=True)
    total = lambda name: np.bincount(at, np.concatenate([_unpack(x.as_py(), np.uint32) for x in table.column(name)]), len(keys))
    target, background = total("target"), total("background")
    word = keys & np.uint64(1) == 0
    cuts, rows = np.cumsum([0, *map(len, asked)]), np.flatnonzero(parts >= 0)
    cut = lambda x: pa.array([*(_pack(x[at[cuts[i] : cuts[i + 1]]].astype(np.int64)) for i in rows), None], pa.binary())
    last = lambda x: pa.array([*[None] * len(rows), int(x)], pa.int64())
    number = table.column("range")[0].as_py()
    columns = [
        pa.array([*parts[rows].tolist(), -1], pa.int32()), pa.array([number] * (len(rows) + 1), pa.int32()), cut(target), cut(background),
        last(word.sum()), last(target[word].sum()), last(background[word].sum()),
    ]
    return pa.table(columns, [c.split(" ")[0] for c in TOLD.split(", ")])


def cross_entropy_difference(
    docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", within: bool = False
) -> DataFrame:
    """Score whole texts: `id_col`, `words`, `target_loss`, `background_loss` and `difference`.

    The target model is counted over all texts of `target`, the background model
    over all of `docs`. A word's probability is the mean of its share after the
    word before it and its add-one smoothed share of all words. Losses are means
    per word in nats. The difference is target minus background loss: the lower,
    the more a text is like those of `target`. Null texts and texts without
    words have 0 words and null losses. Repeated rows are counted and scored as
    often as they occur. If `target` is empty, its model knows nothing and all
    words are equal to it. With `within`, the target texts are those rows of `docs` whose
    id stands in `target`, which needs no other column then.
    """
    size = _bytes(docs, text_col)
    ranges = (size + (0 if within else _bytes(target, text_col))) // RANGE_BYTES + 1
    part = F.pmod(F.xxhash64(id_col), F.lit(size // PART_BYTES + 1)).cast("int").alias("part")
    texts = docs.select(part, F.col(id_col).alias("id"), words_text(F.col(text_col)).alias("words"))
    chosen = (target if within else docs.limit(0)).select(part, F.col(id_col).alias("id")).distinct()

    def ask_part(texts: pa.Table, chosen: pa.Table) -> pa.Table:
        if not texts.num_rows:
            return pa.Table.from_batches([], _ask(pa.array([], pa.string()), np.zeros(0), True, ranges, 0).schema)
        wanted = np.asarray(pc.is_in(_column(texts, "id"), value_set=_column(chosen, "id"), skip_nulls=True)).astype(float)
        return pa.Table.from_batches([_ask(_column(texts, "words"), wanted, True, ranges, texts.column("part")[0].as_py())])

    def ask_target(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for some in slices(batch, "words", PART_BYTES):
                yield _ask(some.column("words"), np.ones(some.num_rows), False, ranges, -1)

    asked = texts.groupBy("part").cogroup(chosen.groupBy("part")).applyInArrow(ask_part, ASKED)
    if not within:
        asked = asked.union(target.select(words_text(F.col(text_col)).alias("words")).mapInArrow(ask_target, ASKED))
    answers = asked.groupBy("range").applyInArrow(_tell, TOLD)
    # One row of totals goes with every answer.
    totals = answers.where("part = -1").groupBy((F.col("part") + 1).alias("all")).agg(*[F.sum(t).alias(t) for t in TOTALS])
    told = answers.where("part >= 0").drop(*TOTALS).withColumn("all", F.lit(0)).join(F.broadcast(totals), "all")

    def score(texts: pa.Table, told: pa.Table) -> pa.Table:
        hashes, bounds = word_hashes(_column(texts, "words"))
        n, told = np.diff(bounds), told.sort_by("range")
        keys, at = np.unique(np.concatenate(_events(hashes, bounds)), return_inverse=True)
        word, pair = at[: len(hashes)], at[len(hashes) : 2 * len(hashes)]
        before = np.roll(word, 1)
        before[bounds[:-1][n > 0]] = np.searchsorted(keys, START)
        text = np.repeat(np.arange(len(n)), n)

        def loss(corpus: str) -> np.ndarray:
            count = np.concatenate([_unpack(x.as_py(), np.int64) for x in told.column(corpus)])
            every = told.column(f"{corpus}_words")[0].as_py() + told.column("vocabulary")[0].as_py()
            chance = WEIGHT * count[pair] / np.maximum(count[before], 1) + (1 - WEIGHT) * (count[word] + 1.0) / max(every, 1)
            return np.bincount(text, -np.log(chance), len(n)) / np.maximum(n, 1)

        losses = [loss("target"), loss("background")] if len(hashes) else [np.zeros(len(n))] * 2
        columns = [pa.array(x, mask=n == 0) for x in (*losses, losses[0] - losses[1])]
        return pa.table([texts.column("id"), pa.array(n), *columns], [id_col, "words", "target_loss", "background_loss", "difference"])

    kind = docs.schema[id_col].dataType.simpleString()
    return texts.groupBy("part").cogroup(told.groupBy("part")).applyInArrow(
        score, f"`{id_col}` {kind}, words long, target_loss double, background_loss double, difference double"
    )


def document_quality_difference(spark: SparkSession, folder: str) -> DataFrame:
    """How much more every document reads like those labelled as good than like the whole corpus."""
    good = read_table(spark, folder, "labels").where("quality = 1")
    return cross_entropy_difference(read_table(spark, folder, "documents"), good, within=True)
