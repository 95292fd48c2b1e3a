"""Document fingerprints by consistent weighted sampling.

A text is a bag of words, each weighted by its count. For every sample the
words draw gamma-distributed values that depend only on the word and the sample
number; the word with the least resulting value is kept, with its quantised
weight. Two texts keep the same one with a chance equal to their generalised
Jaccard similarity (sum of smaller counts over sum of larger counts).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from factgrid.llm.text import mix, slices, word_hashes, words_text

SAMPLES = 64
_STEPS = 1 << 12


def _gamma_table() -> np.ndarray:
    """Quantiles of the gamma distribution with shape 2: F(x) = 1 - (1 + x) exp(-x)."""
    x = np.linspace(0, 40, 400_001)
    return np.interp((np.arange(_STEPS) + 0.5) / _STEPS, 1 - (1 + x) * np.exp(-x), x).astype(np.float32)


_GAMMA = _gamma_table()
_LOG_GAMMA = np.log(_GAMMA)
_SALT = mix(np.arange(1, 1025, dtype=np.uint64))


def weighted_samples(words: np.ndarray, counts: np.ndarray, samples: int = SAMPLES) -> np.ndarray:
    """One 16-bit value per sample for a bag of hashed words; all zeros for an empty bag."""
    if not len(words):
        return np.zeros(samples, np.uint16)
    log_weight = np.log(counts).astype(np.float32)
    least, kept = np.full(samples, np.inf, np.float32), np.zeros(samples, np.uint64)
    for i in range(0, len(words), 1024):
        draw = (words[i : i + 1024, None] ^ _SALT[None, :samples]) * np.uint64(0x9FB21C651E98DF25)
        draw ^= draw >> np.uint64(32)
        r = _GAMMA[draw & np.uint64(_STEPS - 1)]
        log_c = _LOG_GAMMA[(draw >> np.uint64(12)) & np.uint64(_STEPS - 1)]
        beta = ((draw >> np.uint64(24)) & np.uint64(0xFFFFFF)).astype(np.float32) * np.float32(2.0**-24)
        step = np.floor(log_weight[i : i + 1024, None] / r + beta)
        value = log_c - r * (step - beta + 1)
        best = value.argmin(axis=0)
        at = np.arange(samples)
        better = value[best, at] < least
        least = np.where(better, value[best, at], least)
        kept = np.where(better, mix(words[i : i + 1024][best] + step[best, at].astype(np.int64).view(np.uint64)), kept)
    return (kept >> np.uint64(48)).astype(np.uint16)


def fingerprints(texts: pa.Array, samples: int = SAMPLES) -> np.ndarray:
    """Samples (rows) of texts made by `words_text`."""
    words, bounds = word_hashes(texts)
    bags = (np.unique(words[a:b], return_counts=True) for a, b in zip(bounds[:-1], bounds[1:]))
    return np.stack([weighted_samples(*bag, samples) for bag in bags])


def add_fingerprints(df: DataFrame, columns: dict[str, str], samples: int = SAMPLES) -> DataFrame:
    """Add a fingerprint for each text column of `columns` (text column -> new column).

    A fingerprint is a hex string with four digits per sample. Equal texts have
    equal fingerprints. Nulls and texts without words share the fingerprint of
    nothing. Text columns are dropped; all other columns and rows stay. New
    columns replace old ones of the same name.
    """
    kept = [c for c in df.columns if c not in columns and c not in columns.values()]
    inner = [f"_{i}" for i in range(len(columns))]

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, inner[0]):
                # A text that occurs more than once in a slice, in any column, is sampled once.
                texts = pa.chunked_array([part.column(c).cast(pa.large_string()) for c in inner]).combine_chunks().dictionary_encode()
                signs = fingerprints(texts.dictionary, samples).astype(">u2") if len(texts.dictionary) else np.zeros((0, samples), ">u2")
                signed = pa.array([row.tobytes().hex() for row in signs], pa.string()).take(texts.indices)
                new = [signed.slice(i * part.num_rows, part.num_rows) for i in range(len(inner))]
                yield pa.RecordBatch.from_arrays([*(part.column(c) for c in kept), *new], [*kept, *columns.values()])

    source = df.select(*kept, *[words_text(F.col(c)).alias(n) for c, n in zip(columns, inner)])
    schema = StructType([*(df.schema[c] for c in kept), *(StructField(c, StringType()) for c in columns.values())])
    return source.mapInArrow(sign, schema)


def likeness(a: Column, b: Column, samples: int = SAMPLES) -> Column:
    """Share of equal samples of two fingerprints: an estimate of their generalised Jaccard similarity."""
    same = F.filter(F.sequence(F.lit(0), F.lit(samples - 1)), lambda i: F.substring(a, i * 4 + 1, F.lit(4)) == F.substring(b, i * 4 + 1, F.lit(4)))
    return F.size(same) / F.lit(float(samples))
