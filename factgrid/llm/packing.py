"""Pack tokenised documents into fixed-length training sequences.

Documents longer than a sequence are cut into full pieces; all others stay
whole. Pieces are placed by the sum-of-squares rule: take the open sequence
after which the squared numbers of open sequences per free length add up to the
least. That keeps many different free lengths in stock, so later pieces find
one that they fill exactly. Longer pieces go first, and a new sequence is opened
only when no open one has room.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factgrid.llm.text import slices
from factgrid.sources.tables import read_table

# How byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The pattern's engine fails on far longer runs of blanks, so they are found first and encoded whole.
WHOLE, LONG_BLANK = r"[\s\S]+", re.compile(r"[^\S\x1c-\x1f]{10000,}")
LENGTH = 2048
END = 0
GROUP_PIECES = 4096


@lru_cache(maxsize=2)
def load_encoding(vocabulary: str, split: str = SPLIT) -> tiktoken.Encoding:
    """A byte-level BPE encoder from the text of a `tokenizers` JSON file."""
    model = json.loads(vocabulary)
    special = {t["content"]: t["id"] for t in model["added_tokens"]}
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    ranks = {bytes(byte[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
    return tiktoken.Encoding("byte-level", pat_str=split, mergeable_ranks=ranks, special_tokens=special)


def token_ids(vocabulary: str, text: str, added: bool = True) -> np.ndarray:
    """Ids of a text by the vocabulary of `load_encoding`. With `added`, its added tokens in the text get their own ids."""
    encode = lambda part: load_encoding(vocabulary).encode_to_numpy(part, allowed_special="all" if added else set(), disallowed_special=())
    ids, at = [], 0
    for run in LONG_BLANK.finditer(text):
        end = run.end() - (run.end() < len(text))  # the last blank belongs to the next word
        ids += [encode(text[at : run.start()]), load_encoding(vocabulary, WHOLE).encode_to_numpy(text[run.start() : end])]
        at = end
    return np.concatenate([*ids, encode(text[at:])]) if ids else encode(text)


def place(lengths: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of every piece by the sum-of-squares rule."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    open_by_gap: list[list[int]] = [[] for _ in range(length + 1)]
    stock, opened = np.zeros(length + 1, np.int64), 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        here, after = stock[size:length], stock[: max(0, length - size)]
        # Moving one sequence from gap g to g - size changes the sum of squares by 2 (after - here) + 2,
        # or by 1 - 2 here if it is full then.
        change = np.where(here > 0, 2 * (after - here) + 2, np.iinfo(np.int64).max)
        if len(change) and here[0]:
            change[0] = 1 - 2 * here[0]
        if (here > 0).any():
            gap = size + int(change.argmin())
            number = open_by_gap[gap].pop()
            stock[gap] -= 1
        else:
            gap, number, opened = length, opened, opened + 1
        sequence[i], offset[i] = number, length - gap
        if gap > size:
            open_by_gap[gap - size].append(number)
            stock[gap - size] += 1
    return sequence, offset


def pack_documents(
    docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH
) -> DataFrame:
    """Tokenise whole documents and pack them into sequences of at most `length` ids.

    Each document's ids are closed by id 0. The vocabulary's added tokens, such
    as <|endoftext|>, get their own id where a text holds them. Returns one row per piece: `id_col`,
    `piece` (from 0), `start` (the document's ids before it), `length`, `ids`
    (little-endian unsigned 32-bit values), `sequence_id` and `offset`. Offsets
    leave no gaps. Only a document's first piece can be shorter than a full
    sequence. Null and empty texts give one piece holding the id 0; repeated
    rows are packed as often as they occur.

    Tokenising and packing share one pass without a shuffle: a task packs each
    4,096 pieces that it reads among themselves, so it holds at most that many.
    Every such group can leave about one sequence partly empty.

    `tokenizer` is the path of a byte-level BPE vocabulary in the JSON format of
    the `tokenizers` library. The caller's machine reads it.
    """
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())
    key_type = docs.schema[id_col].dataType.simpleString()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [id_col, "piece", "start", "length", "ids", "sequence_id", "offset"]
        task, used, waiting, kind = TaskContext.get().partitionId() << 40, 0, [], None

        def packed() -> pa.RecordBatch:
            nonlocal used
            keys, piece, start, ids = zip(*waiting)
            lengths = np.array([len(x) for x in ids], np.int64) // 4
            sequence, offset = place(lengths, length)
            columns = [
                pa.array(keys, kind), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(lengths),
                pa.array(ids, pa.binary()), pa.array(sequence + task + used), pa.array(offset),
            ]
            used += int(sequence.max()) + 1
            waiting.clear()
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            kind = batch.schema.field("key").type
            for part in slices(batch, "text"):
                for key, text in zip(part.column("key").to_pylist(), part.column("text").to_pylist()):
                    ids = np.append(token_ids(vocabulary.value, text or ""), END).astype("<u4")
                    starts = [0, *range(len(ids) % length or length, len(ids), length)]
                    for i, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                        waiting.append((key, i, a, ids[a:b].tobytes()))
                        if len(waiting) == GROUP_PIECES:
                            yield packed()
        if waiting:
            yield packed()

    source = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    return source.mapInArrow(
        pack, f"`{id_col}` {key_type}, piece int, start long, length long, ids binary, sequence_id long, offset long"
    )


def default_tokenizer() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    packed = pack_documents(read_table(spark, folder, "documents"), default_tokenizer())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
