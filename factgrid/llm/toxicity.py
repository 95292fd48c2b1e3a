"""Toxicity scores from class-conditional Kneser-Ney word models.

Two models, toxic and ordinary, give a word's probability after the word before
it. Both count contexts instead of uses: after how many different words a word or
pair occurs, so copies of a text add nothing. Three levels back off to each other:
pairs to their second word, and words to counts that both classes share. At each
level a discount is taken off what sets a class apart from the level below. A rare
expression therefore scores alike under both models, and a phrase of ordinary
words can tell as much as a word that only one class uses.
A text's score comes from the difference of its log-likelihoods per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from factgrid.llm.labelled import held_out, label_sample
from factgrid.llm.text import slices, word_hashes, words_text
from factgrid.sources.tables import read_table

SAMPLE_TEXTS = 40_000
MARGINS = (2.0, 4.0, 7.0, 12.0)
WINDOW = 200
SLICE_BYTES = 1 << 19
PRIOR_WORDS = 40
TOPIC = np.log(1.5)  # how much a text's topic or language may move the ratio of a word
LEAST_CONTEXTS = 4  # pairs with fewer can't stand apart from their word


def _expressions(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each word's number, the key of it after the word before, and the number of the word two places before.

    Numbers take 32 bits and are 0 before a text's first word, so that a key holds two of them.
    """
    number = (words >> np.uint64(32)) | np.uint64(1)
    first = bounds[:-1][np.diff(bounds) > 0]
    before = np.roll(number, 1)
    before[first] = 0
    earlier = np.roll(before, 1)
    earlier[first] = 0
    return number, before << np.uint64(32) | number, earlier


def _contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word and pair with the word before it, once per slice, fold and class (`group`: twice the fold plus the label)."""
    for batch in batches:
        for part in slices(batch, "words", SLICE_BYTES):
            words, bounds = word_hashes(part.column("words"))
            number, pair, earlier = _expressions(words, bounds)
            group = np.repeat(np.asarray(part.column("fold")) * 2 + np.asarray(part.column("label")), np.diff(bounds))
            inner = pair != number
            keys, before = np.concatenate([number, pair[inner]]), np.concatenate([pair >> np.uint64(32), earlier[inner]])
            context = before << np.uint64(2) | np.concatenate([group, group[inner]]).astype(np.uint64)
            order = np.lexsort((context, keys))
            keys, context = keys[order], context[order]
            first = np.ones(len(keys), bool)
            first[1:] = (keys[1:] != keys[:-1]) | (context[1:] != context[:-1])
            yield pa.RecordBatch.from_arrays([pa.array(x[first].view(np.int64)) for x in (keys, context)], ["key", "context"])


def set_apart(ordinary: np.ndarray, toxic: np.ndarray, expected: np.ndarray | float, margin: float) -> np.ndarray:
    """The toxic share of each count, drawn towards the `expected` share by `margin` standard deviations.

    Counts that differ less than that keep the expected share itself.
    """
    both = ordinary + toxic
    apart = toxic - both * expected
    left = np.sign(apart) * np.maximum(np.abs(apart) - margin * np.sqrt(both * expected * (1 - expected) + 0.25), 0)
    return np.clip(expected + left / np.maximum(both, 1), 1e-4, 1 - 1e-4)


class Models:
    """Log ratios of words and pairs between the two models; measures texts. Small enough to travel with each task.

    `keys` ascend: words first, then pairs, whose lower half is the key of their second word.
    """

    def __init__(self, keys: np.ndarray, ordinary: np.ndarray, toxic: np.ndarray, margin: float):
        n = int(np.searchsorted(keys, np.uint64(1 << 32)))
        size = np.array([ordinary[:n].sum(), toxic[:n].sum()]) + 1.0
        base = size[1] / size.sum()
        word = set_apart(ordinary[:n], toxic[:n], base, margin)
        expected = np.full(len(keys) - n, base)
        if n:
            own = keys[n:] & np.uint64(0xFFFFFFFF)
            at = np.minimum(np.searchsorted(keys[:n], own), n - 1)
            expected = np.where(keys[at] == own, word[at], base)
        share = np.concatenate([word, set_apart(ordinary[n:], toxic[n:], expected, margin)])
        told = share != np.concatenate([np.full(n, base), expected])
        # A class's probability is its part of the count over its size, so the base share gives a ratio of 1.
        ratio = np.log(share / (1 - share)) - np.log(base / (1 - base))
        self.keys, self.ratios = keys[told], (np.sign(ratio) * np.maximum(np.abs(ratio) - TOPIC, 0))[told].astype(np.float32)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position of each key, or -1."""
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, -1)

    def measure(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Difference of the models' log-likelihoods per word of each text.

        An expression counts once in each window of 200 words, so that a repeated line
        or word weighs no more than its first use there.
        """
        n = np.diff(bounds)
        out = np.zeros(len(n))
        if not len(self.keys) or not len(words):
            return out
        number, pair, _ = _expressions(words, bounds)
        at = self.find(pair)
        at = np.where(at < 0, self.find(number), at)
        hit = np.flatnonzero(at >= 0)
        text = np.searchsorted(bounds, hit, side="right") - 1
        window = (hit - bounds[text]) // WINDOW
        cells = _distinct(text, window, at[hit])
        np.add.at(out, cells[0], self.ratios[cells[2]])
        return out / (n + PRIOR_WORDS)


def _distinct(*columns: np.ndarray) -> np.ndarray:
    rows = np.stack(columns)[:, np.lexsort(columns[::-1])]
    first = np.ones(rows.shape[1], bool)
    first[1:] = (rows[:, 1:] != rows[:, :-1]).any(axis=0)
    return rows[:, first]


def _logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float, float]:
    """Slope, offset and mean log loss of a logistic curve (Newton steps with a light ridge)."""
    scale = x.std() or 1.0
    design, w = np.stack([x / scale, np.ones_like(x)], axis=1), np.zeros(2)
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        slope = design.T @ (weight * (p - y)) + 0.01 * w
        bend = (design * (weight * p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        w -= np.clip(np.linalg.solve(bend, slope), -5, 5)
    p = np.clip(1 / (1 + np.exp(-np.clip(design @ w, -30, 30))), 1e-9, 1 - 1e-9)
    loss = -(weight * (y * np.log(p) + (1 - y) * np.log(1 - p))).sum() / weight.sum()
    return float(w[0] / scale), float(w[1]), float(loss)


def fit(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, sample: int) -> tuple[Models, float, float]:
    """Learn from at most about `sample` labelled texts outside the held-out quarter.

    Each half of the sample is measured with the models of the other half. Those
    measures choose the margin and fit the curve that turns one into a score.
    """
    chosen = label_sample(labels, id_col, F.col(label_col).cast("int"), sample).where("label in (0, 1)")
    rate = {r.label: r.n for r in labels.where(~held_out(id_col)).groupBy(F.col(label_col).cast("int").alias("label")).agg(F.count("*").alias("n")).where("label in (0, 1)").collect()}
    texts = (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .join(F.broadcast(chosen), "id")  # bounded by `sample`
        .select(words_text(F.col("text")).alias("words"), "label", F.pmod(F.xxhash64("text"), F.lit(2)).cast("int").alias("fold"))
    )
    groups = {c: F.count_if(F.col("context").bitwiseAND(3) == i) for i, c in enumerate(("o0", "t0", "o1", "t1"))}
    counted = (
        texts.mapInArrow(_contexts, "key long, context long").distinct()
        .groupBy("key").agg(*[n.alias(c) for c, n in groups.items()])
        .where(f"o0 + t0 + o1 + t1 >= if(key between 0 and 4294967295, 2, {LEAST_CONTEXTS})")
        .toArrow()
    )
    keys = counted["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    keys = keys[order]
    o0, t0, o1, t1 = (counted[c].to_numpy()[order].astype(float) for c in groups)
    trials = [(Models(keys, o1, t1, m), Models(keys, o0, t0, m)) for m in MARGINS]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "words", SLICE_BYTES):
                hashes = word_hashes(part.column("words"))
                fold = np.asarray(part.column("fold"))
                both = [np.where(fold == 0, a.measure(*hashes), b.measure(*hashes)) for a, b in trials]
                yield pa.RecordBatch.from_arrays([part.column("label"), *map(pa.array, both)], ["label", *(f"m{i}" for i in range(len(trials)))])

    seen = texts.mapInArrow(measure, "label int, " + ", ".join(f"m{i} double" for i in range(len(trials)))).toArrow()
    if not seen.num_rows:
        return Models(keys, o0, t0, MARGINS[0]), 0.0, -3.0
    y = seen["label"].to_numpy()
    share = np.bincount(y, minlength=2)
    weight = np.array([rate.get(k, 0) / max(1, share[k]) for k in (0, 1)])[y]
    curves = [_logistic(seen[f"m{i}"].to_numpy(), y, weight) for i in range(len(trials))]
    best = min(range(len(trials)), key=lambda i: curves[i][2])
    return Models(keys, o0 + o1, t0 + t1, MARGINS[best]), curves[best][0], curves[best][1]


def toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", sample: int = SAMPLE_TEXTS
) -> Column:
    """The chance (0 to 1) that a text's label would be 1, as a column for any frame with `text_col`.

    Labels are read only for fitting, and never from the held-out quarter. Null
    texts and texts without words get the score of a text that tells nothing.
    Without usable labels every text gets the same low score.
    """
    models, slope, offset = fit(docs, labels, id_col, text_col, label_col, sample)
    kept = docs.sparkSession.sparkContext.broadcast(models)

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for words in batches:
            parts = slices(pa.RecordBatch.from_arrays([words], ["words"]), "words", SLICE_BYTES)
            told = np.concatenate([np.zeros(0), *(kept.value.measure(*word_hashes(part.column("words"))) for part in parts)])
            yield pa.array(1 / (1 + np.exp(-np.clip(slope * told + offset, -30, 30))))

    return score(words_text(F.col(text_col)))


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Score every whole text: `id_col` and `score` by `toxicity`, which takes the same options. Repeated rows stay."""
    return docs.select(id_col, toxicity(docs, labels, id_col, text_col, **options).alias("score"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, as the labels mark it."""
    scored = score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
