"""Shared text helpers: normalised words as a column, and their hashes as arrays.

Spark normalises the text; the array side then works on the UTF-8 bytes of an
Arrow batch, a few megabytes at a time, so memory stays bounded however long
the texts of a batch are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 2 << 20

_rng = np.random.Generator(np.random.PCG64(20240229))
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_PLACE = _rng.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def words_text(text: Column) -> Column:
    """Lower-case words (runs of letters, marks and digits), each followed by one space; null gives ''."""
    return F.regexp_replace(
        F.concat(F.lower(F.coalesce(text, F.lit(""))), F.lit(" ")), r"[^\p{L}\p{M}\p{N}]+", " "
    )


def letters_text(text: Column) -> Column:
    """Lower-case letter runs, each followed by one space; null gives ''."""
    return F.regexp_replace(
        F.concat(F.lower(F.coalesce(text, F.lit(""))), F.lit(" ")), r"[^\p{L}\p{M}]+", " "
    )


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on every other."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def slices(batch: pa.RecordBatch, column: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about `size` bytes of `column`; a longer text stands alone."""
    lengths = np.asarray(pc.binary_length(batch.column(column)).fill_null(0))
    ends = np.cumsum(lengths, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string array without copies, and each text's bounds in them."""
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    bounds = np.frombuffer(offsets, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def run_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of bytes; runs begin at `starts` (the first at 0) and fill `data`."""
    lengths = np.diff(np.append(starts, len(data)))
    place = np.arange(len(data), dtype=np.int32) - np.repeat(starts.astype(np.int32), lengths)
    return mix(np.add.reduceat(_BYTE[data] * _PLACE[place & 63], starts) + lengths.astype(np.uint64))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word of texts made by `words_text`, and each text's bounds among them."""
    data, bounds = text_bytes(texts)
    ends = np.flatnonzero(data == 32)
    if not len(ends):
        return np.zeros(0, np.uint64), np.zeros(len(texts) + 1, np.int64)
    starts = np.concatenate([[0], ends[:-1] + 1])
    full = ends > starts
    return run_hashes(data[: ends[-1] + 1], starts)[full], np.searchsorted(starts[full], bounds)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of `size` words of one text; a shorter text is one run."""
    if not len(words):
        return words
    size = min(size, len(words))
    n = len(words) - size + 1
    run = np.zeros(n, np.uint64)
    for k in range(size):
        run = run * np.uint64(0x9E3779B97F4A7C15) + words[k : k + n]
    return np.unique(mix(run))
