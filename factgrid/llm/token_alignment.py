"""Align the tokens of two tokenizers and count which tokens stand for the same bytes.

Both token sequences cover the same bytes. Where tokens of both end together,
the text can be cut. Such a cut is looked for near the middle by bisection, and
both halves are cut again in the same way; a stretch without a cut is a group of
tokens that belong together. All texts of a batch are halved at once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from factgrid.llm.packing import default_tokenizer, load_encoding, token_ids
from factgrid.llm.pieces import SPACE, default_model
from factgrid.llm.text import slices
from factgrid.sinks.partitioned import stage_table
from factgrid.sources.tables import read_table

SLICE_BYTES = 4 << 20


class TokenizerPair:
    """A byte-level vocabulary (A) and a piece model (B), with the bytes of their tokens."""

    def __init__(self, vocabulary: str, model: bytes):
        self.vocabulary, self.pieces = vocabulary, sentencepiece.SentencePieceProcessor(model_proto=model)
        encoding = load_encoding(vocabulary)
        self.size_a, self.size_b = encoding.n_vocab, self.pieces.get_piece_size()
        self.length_a = np.zeros(self.size_a, np.int64)
        for token in encoding.token_byte_values():
            self.length_a[encoding.encode_single_token(token)] = len(token)
        names = [self.pieces.id_to_piece(i) for i in range(self.size_b)]
        self.bytes_b = [bytes([int(n[3:5], 16)]) if self.pieces.is_byte(i) else n.replace(SPACE, " ").encode() for i, n in enumerate(names)]
        self.length_b = np.array([len(b) for b in self.bytes_b])
        # How a token is written inside a group, and as the last one of its side.
        self.written = [f"{i}{end}" for i in range(self.size_a) for end in ",|"] + [f"{i}{end}" for i in range(self.size_b) for end in ",;"]

    def encode(self, texts: list[str | None]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of both tokenizers for each text after a space; none where the pieces don't give back its bytes."""
        a, b = [], []
        for text, pieces in zip(texts, self.pieces.encode([t or "" for t in texts], num_threads=1)):
            whole = bool(text) and b"".join(map(self.bytes_b.__getitem__, pieces)) == b" " + text.encode()
            a.append(token_ids(self.vocabulary, " " + text, added=False) if whole else np.zeros(0, np.uint32))
            b.append(np.array(pieces if whole else [], np.int64))
        return a, b


@lru_cache(maxsize=1)
def load_pair(vocabulary: str, model: bytes) -> TokenizerPair:
    return TokenizerPair(vocabulary, model)


def shared_ends(a: np.ndarray, b: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Positions in `a`, within each range from `low` up to `high`, of the ends that `b` holds as well.

    Each range is searched from its middle outwards, twice as far at every step.
    The end found is a cut, and the ranges on both sides of it are searched next.
    """
    def shared(places: np.ndarray) -> np.ndarray:
        return b[np.minimum(np.searchsorted(b, a[places]), len(b) - 1)] == a[places]

    cuts = []
    while (some := low < high).any():
        low, high = low[some], high[some]
        middle = (low + high) // 2
        found = np.where(shared(middle), middle, -1)
        live, near = np.flatnonzero(found < 0), 1
        while len(live):
            # The places less than twice as far from the middle as those already searched.
            left, right = np.maximum(low[live], middle[live] - 2 * near + 1), np.minimum(high[live], middle[live] + 2 * near)
            sizes = right - left
            begins = np.cumsum(sizes) - sizes
            place = np.arange(sizes.sum()) + np.repeat(left - begins, sizes)
            side = place - np.repeat(middle[live], sizes)
            distance = np.where(shared(place), 2 * np.abs(side) + (side > 0), 2 * len(a))
            best = np.minimum.reduceat(distance, begins)
            hit = best < 2 * len(a)
            found[live[hit]] = middle[live[hit]] + np.where(best[hit] & 1, best[hit] >> 1, -(best[hit] >> 1))
            live, near = live[~hit & ((left > low[live]) | (right < high[live]))], 2 * near
        cut = found >= 0
        cuts.append(found[cut])
        # Both halves of each range follow each other, which keeps the ranges in text order.
        low, high = np.column_stack([low[cut], found[cut] + 1]).ravel(), np.column_stack([found[cut], high[cut]]).ravel()
    return np.sort(np.concatenate(cuts)) if cuts else np.zeros(0, np.int64)


class Alignment:
    """The aligned tokens of several texts, laid end to end."""

    def __init__(self, pair: TokenizerPair, texts: list[str | None]):
        self.pair = pair
        a, b = pair.encode(texts)
        bounds = lambda parts: np.append(0, np.cumsum([len(p) for p in parts], dtype=np.int64))
        self.bounds_a, self.bounds_b = bounds(a), bounds(b)
        self.a, self.b = np.concatenate(a).astype(np.int64), np.concatenate(b).astype(np.int64)
        self.ends_a, self.ends_b = np.cumsum(pair.length_a[self.a]), np.cumsum(pair.length_b[self.b])
        last = self.bounds_a[1:][np.diff(self.bounds_a) > 0] - 1
        first = self.bounds_a[:-1][np.diff(self.bounds_a) > 0]
        # The last tokens of a text always end together.
        self.cuts_a = np.sort(np.concatenate([shared_ends(self.ends_a, self.ends_b, first, last), last]))
        self.cuts_b = np.searchsorted(self.ends_b, self.ends_a[self.cuts_a])

    def group_counts(self) -> np.ndarray:
        return np.diff(np.searchsorted(self.cuts_a, self.bounds_a))

    def written_groups(self) -> list[str]:
        """Each text's groups as ids: a1,a2|b1;a3|b2,b3."""
        last_a, last_b = np.zeros(len(self.a), np.int64), np.zeros(len(self.b), np.int64)
        last_a[self.cuts_a], last_b[self.cuts_b] = 1, 1
        before_b = np.append(0, self.cuts_b + 1)[np.cumsum(last_a) - last_a]
        before_a = (self.cuts_a + 1)[np.cumsum(last_b) - last_b]
        order = np.empty(len(self.a) + len(self.b), np.int64)
        order[np.arange(len(self.a)) + before_b] = 2 * self.a + last_a
        order[np.arange(len(self.b)) + before_a] = 2 * (self.b + self.pair.size_a) + last_b
        bounds = self.bounds_a + self.bounds_b
        return ["".join(map(self.pair.written.__getitem__, order[s:e].tolist()))[:-1] for s, e in zip(bounds[:-1], bounds[1:])]

    def links(self) -> tuple[np.ndarray, np.ndarray]:
        """Text number and pair code of every two tokens that share bytes: one for each stretch between token ends."""
        own_b = np.ones(len(self.b), bool)
        own_b[self.cuts_b] = False
        ends = np.sort(np.concatenate([self.ends_a, self.ends_b[own_b]]), kind="stable")
        a, b = np.searchsorted(self.ends_a, ends), np.searchsorted(self.ends_b, ends)
        return np.searchsorted(self.bounds_a, a, side="right") - 1, self.a[a] * self.pair.size_b + self.b[b]


def align_tokens(
    docs: DataFrame, tokenizer: str, model: str, id_col: str = "doc_id", text_col: str = "text",
    keep: Callable[[Column], Column] = lambda groups: groups,
) -> DataFrame:
    """Align the tokens of whole texts, each after a space, and weigh their links by the corpus.

    A link is a pair of tokens that share bytes of a text. Its count is the number
    of documents that hold a link of the same two ids. Returns per document: `id_col`, `n_a` and `n_b`
    tokens, `n_groups`, `groups` (`a1,a2|b1;a3|b2,b3` with ids in order), `n_links`, `n_best` (links with the
    highest count of their A id) and `count_sum` over all links. `keep` can replace the groups' text by something
    shorter before it is stored, such as a checksum.

    Null and empty texts, and texts whose pieces don't give back their bytes,
    have no tokens: their numbers are 0 and `groups` is ''. Repeated rows count as documents of their own.

    Documents are held in slices of a few megabytes of text. A slice asks once for each
    different pair of its documents, so what is shuffled grows with the number of slices and not with all links.
    `tokenizer` is a byte-level BPE vocabulary in the JSON format of `tokenizers`, `model` a
    SentencePiece model; both paths are read by the caller's machine.
    """
    with open(tokenizer, encoding="utf-8") as vocabulary, open(model, "rb") as pieces:
        files = docs.sparkSession.sparkContext.broadcast((vocabulary.read(), pieces.read()))
    id_type = docs.schema[id_col].dataType.simpleString()
    listed = lambda bounds, values, kind: pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values, kind))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, number = load_pair(*files.value), TaskContext.get().partitionId() << 32
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                n = part.num_rows
                aligned = Alignment(pair, part.column("text").to_pylist())
                text, code = aligned.links()
                space = pair.size_a * pair.size_b
                found, times = np.unique(text * space + code, return_counts=True)
                codes, index = np.unique(found % space, return_inverse=True)
                bounds = np.searchsorted(found // space, np.arange(n + 1))
                # The slice's own table of pairs stands in its first row.
                once = np.append(0, np.full(n, len(codes)))
                columns = {
                    "slice": pa.array(np.full(n, number)), "id": part.column("id"),
                    "n_a": pa.array(np.diff(aligned.bounds_a)), "n_b": pa.array(np.diff(aligned.bounds_b)),
                    "n_groups": pa.array(aligned.group_counts()), "groups": pa.array(aligned.written_groups(), pa.string()),
                    "n_links": pa.array(np.bincount(text, minlength=n)),
                    "pair": listed(bounds, index, pa.int32()), "times": listed(bounds, times, pa.int32()),
                    "codes": listed(once, codes, pa.int64()), "docs": listed(once, np.bincount(index, minlength=len(codes)), pa.int64()),
                }
                yield pa.RecordBatch.from_pydict(columns)
                number += 1

    def weigh(documents: pa.Table, counts: pa.Table) -> pa.Table:
        index = np.asarray(counts.column("pair"))
        docs_with, best = np.zeros(len(index) + 1, np.int64), np.zeros(len(index) + 1, np.int64)
        docs_with[index], best[index] = np.asarray(counts.column("docs")), np.asarray(counts.column("best").cast(pa.int64()))
        pair, times = (documents.column(c).combine_chunks() for c in ("pair", "times"))
        sizes = np.asarray(pair.value_lengths())
        row, pair, times = np.repeat(np.arange(len(sizes)), sizes), np.asarray(pair.flatten()), np.asarray(times.flatten())
        total = lambda weight: pa.array(np.diff(np.append(0, np.cumsum(weight[pair] * times))[np.append(0, np.cumsum(sizes))]))
        kept = [documents.column(c) for c in ("id", "n_a", "n_b", "n_groups", "groups", "n_links")]
        return pa.Table.from_arrays([*kept, total(best), total(docs_with)], out_names)

    out_names = [id_col, "n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum"]
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {id_type}, n_a long, n_b long, n_groups long, groups string, n_links long"
    aligned = source.mapInArrow(align, f"slice long, {schema}, pair array<int>, times array<int>, codes array<long>, docs array<long>")
    aligned = stage_table(aligned.withColumn("groups", F.when(F.col("n_a") > 0, keep(F.col("groups"))).otherwise("")), "aligned")

    asked = aligned.select("slice", F.posexplode(F.arrays_zip("codes", "docs")).alias("pair", "of")).select("slice", "pair", "of.codes", "of.docs")
    size_b = sentencepiece.SentencePieceProcessor(model_file=model).get_piece_size()
    of_a = Window.partitionBy(F.floor(F.col("codes") / size_b))
    counted = asked.groupBy("codes").agg(F.sum("docs").alias("docs")).withColumn("best", F.col("docs") == F.max("docs").over(of_a))
    answers = asked.drop("docs").join(counted, "codes").select(F.col("slice").alias("asker"), "pair", "docs", "best")
    return (
        aligned.drop("codes", "docs").groupBy("slice").cogroup(answers.groupBy("asker"))
        .applyInArrow(weigh, f"{schema.replace('id', f'`{id_col}`', 1)}, n_best long, count_sum long")
    )


def document_token_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of every document align, with a checksum of the groups."""
    docs = read_table(spark, folder, "documents")
    return align_tokens(docs, default_tokenizer(), default_model(), keep=lambda groups: F.sha2(groups, 256)).withColumnRenamed(
        "groups", "groups_sha256"
    )
