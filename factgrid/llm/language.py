"""Language identification by rank-order n-gram profiles.

Each language is described by its most frequent character n-grams (one to three
characters) in order of frequency. A text's own order is compared with each
profile: the distance is how far its n-grams are out of place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factgrid.llm.labelled import held_out, label_sample
from factgrid.llm.text import letters_text, slices, text_bytes
from factgrid.sources.tables import read_table

SAMPLE_TEXTS = 20_000
PROFILE = 300
BINS = 1 << 16
SLICE_BYTES = 1 << 18
CELLS = 1 << 20  # most counts of texts by n-grams held at once
UNKNOWN = "und"


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bins of all 1- to 3-character n-grams of texts made by `letters_text`, and the text of each."""
    data, bounds = text_bytes(texts)
    first = (data & 0xC0) != 0x80  # first byte of a character
    chars = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32).astype(np.uint64)
    text = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(np.concatenate([[0], np.cumsum(first)])[bounds]))
    bins, owners, code = [], [], np.zeros(len(chars), np.uint64)
    for size in (1, 2, 3):
        n = len(chars) - size + 1
        if n <= 0:
            break
        code = (code[:n] * np.uint64(0x100000001B3)) ^ (chars[size - 1 :] + np.uint64(size))
        # Not across texts, not a lone space, and no space inside: a space only ends or starts a word.
        own = text[:n] == text[size - 1 :]
        own &= (chars[:n] != 32) if size == 1 else (chars[1 : n + 1] != 32) | (size == 2)
        bins.append(((code * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int32)[own])
        owners.append(text[:n][own])
    return (np.concatenate(bins), np.concatenate(owners)) if bins else (np.zeros(0, np.int32), np.zeros(0, np.int32))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for part in slices(batch, "letters", SLICE_BYTES):
            bins, owners = _grams(part.column("letters"))
            labels = part.column("label").dictionary_encode()
            of_gram = np.asarray(labels.indices, np.int32)[owners]
            for i, label in enumerate(labels.dictionary.to_pylist()):
                totals[label] = totals.get(label, 0) + np.bincount(bins[of_gram == i], minlength=BINS)
    for label, counts in totals.items():
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([label] * len(some), pa.string()), pa.array(some, pa.int32()), pa.array(counts[some], pa.int64())], ["label", "gram", "n"])


class Profiles:
    """The languages' n-grams in order of frequency. Small enough to travel with each task."""

    def __init__(self, ranks: dict[str, list[int]]):
        self.languages = np.array(sorted(ranks), object)
        grams = sorted({g for r in ranks.values() for g in r}, key=lambda g: (min(r.index(g) for r in ranks.values() if g in r), g))
        self.column = np.full(BINS, -1, np.int32)
        self.column[grams] = np.arange(len(grams))
        self.places = np.full((len(ranks), len(grams)), PROFILE, np.int32)
        for i, language in enumerate(self.languages):
            self.places[i, self.column[ranks[language]]] = np.arange(len(ranks[language]))

    def identify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The nearest language of each text and a score: 1 for every n-gram in place, 0 for none known."""
        bins, owners = _grams(texts)
        letters = np.bincount(owners, minlength=len(texts)) > 0
        names, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        if not self.places.size:
            return names, scores
        width = self.places.shape[1]
        column = self.column[bins]
        known = column >= 0
        counts = np.bincount(owners[known].astype(np.int64) * width + column[known], minlength=len(texts) * width).reshape(-1, width)
        order = np.argsort(-counts, axis=1, kind="stable")[:, :PROFILE]
        used = np.take_along_axis(counts, order, axis=1) > 0
        away = np.stack([(np.abs(p[order] - np.arange(order.shape[1])) * used).sum(axis=1) for p in self.places])
        distance = away / (np.maximum(used.sum(axis=1), 1) * PROFILE)
        best = distance.argmin(axis=0)
        names[letters] = self.languages[best][letters]
        scores[letters] = np.where(used.any(axis=1), 1 - distance.min(axis=0), 0)[letters]
        return names, np.clip(scores, 0, 1)


def fit(docs: DataFrame, id_col: str, text_col: str, lang_col: str, sample: int) -> Profiles:
    """Profiles from at most about `sample` texts outside the held-out quarter, in equal shares per language."""
    chosen = label_sample(docs, id_col, F.col(lang_col), sample)
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "id")  # bounded by `sample`
    counted = texts.select("label", letters_text(F.col("text")).alias("letters")).mapInArrow(_count_grams, "label string, gram int, n long")
    frequent_first = Window.partitionBy("label").orderBy(F.desc("n"), "gram")
    top = (
        counted.groupBy("label", "gram").agg(F.sum("n").alias("n"))
        .withColumn("place", F.row_number().over(frequent_first)).where(F.col("place") <= PROFILE)
    )
    ranks: dict[str, list[int]] = {}
    for row in top.orderBy("label", "place").collect():  # at most 300 rows per language
        ranks.setdefault(row.label, []).append(row.gram)
    return Profiles(ranks)


def language(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample: int = SAMPLE_TEXTS) -> Column:
    """The language of a text, as a column for any frame with `text_col`: a struct of `lang_pred` and `score`.

    The score is 0 to 1, and a higher one fits better. Languages are learned from texts with a non-null `lang_col` outside the
    held-out quarter. Null texts and texts without letters are `und` with score
    0, as is everything when nothing could be learned.
    """
    profiles = docs.sparkSession.sparkContext.broadcast(fit(docs, id_col, text_col, lang_col, sample))

    @F.arrow_udf("lang_pred string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        most = max(1, CELLS // max(1, profiles.value.places.shape[1]))
        for letters in batches:
            names, scores = [np.zeros(0, object)], [np.zeros(0)]
            for rows in slices(pa.RecordBatch.from_arrays([letters], ["letters"]), "letters", SLICE_BYTES):
                for i in range(0, rows.num_rows, most):
                    found = profiles.value.identify(rows.column("letters").slice(i, most))
                    names.append(found[0])
                    scores.append(found[1])
            yield pa.StructArray.from_arrays([pa.array(np.concatenate(names), pa.string()), pa.array(np.concatenate(scores))], ["lang_pred", "score"])

    return identify(letters_text(F.col(text_col)))


def identify_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Predict the language of every whole text: `id_col`, `lang_pred` and `score` by `language`, which takes the same options.

    Repeated rows stay.
    """
    return docs.select(id_col, language(docs, id_col, text_col, **options).alias("found")).select(id_col, "found.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document."""
    found = identify_languages(read_table(spark, folder, "documents"))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score")
