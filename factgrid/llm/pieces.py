"""SentencePiece encoding and decoding by suffix-array matching.

The distinct words of a stretch of text are joined and their suffixes sorted. A
binary search for every vocabulary piece gives all its occurrences at once. The
occurrences are edges between text positions; sorted by position, they are
relaxed from left to right, for all words together.

The vocabulary is of the byte-pair kind, where merges decide and not a sum of
scores. So relaxing an edge means to check that its piece can follow the piece
before it: merging the two pieces' text from scratch must give just these two.
Exactly one chain of such edges reaches each position, and it is the result of
merging.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factgrid.llm.text import run_hashes, slices, text_bytes
from factgrid.sources.tables import read_table

KEPT_WORDS = 800_000
SPACE = "▁"


def merge(text: str, rank: dict[str, int]) -> list[str]:
    """Byte-pair merging of one short text: best-ranked pair first, then leftmost."""
    parts: list[str | None] = list(text)
    after, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
    queue = [(rank[text[i : i + 2]], i, text[i : i + 2]) for i in range(len(parts) - 1) if text[i : i + 2] in rank]
    heapq.heapify(queue)
    while queue:
        _, i, made = heapq.heappop(queue)
        j = after[i]
        if parts[i] is None or j < 0 or parts[i] + parts[j] != made:
            continue
        parts[i], parts[j], after[i] = made, None, after[j]
        if after[i] >= 0:
            before[after[i]] = i
        for a, b in ((before[i], i), (i, after[i])):
            if a >= 0 and b >= 0 and parts[a] + parts[b] in rank:
                heapq.heappush(queue, (rank[parts[a] + parts[b]], a, parts[a] + parts[b]))
    return [p for p in parts if p is not None]


class Vocabulary:
    """Pieces of a byte-pair model with byte fallback, and which pieces can follow each other."""

    def __init__(self, model: bytes):
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        names = [source.id_to_piece(i) for i in range(source.get_piece_size())]
        special = [source.is_control(i) or source.is_unknown(i) or source.is_byte(i) for i in range(len(names))]
        self.byte = np.array([source.piece_to_id(f"<0x{b:02X}>") for b in range(256)])
        self.text = [b"" if s else n.replace(SPACE, " ").encode() for n, s in zip(names, special)]
        for b, i in enumerate(self.byte):
            self.text[i] = bytes([b])
        words = {n: i for i, (n, s) in enumerate(zip(names, special)) if not s and not n.startswith(SPACE * 2)}
        by_score = sorted(words, key=lambda n: (-source.get_score(words[n]), words[n]))
        rank = {n: k for k, n in enumerate(by_score)}
        self.spaces = {n: -source.get_score(i) for i, (n, s) in enumerate(zip(names, special)) if not s and not n.strip(SPACE) and len(n) > 1}
        self.space_ids = {n: i for i, n in enumerate(names) if not n.strip(SPACE) and n}
        self.space = words[SPACE]

        self.ids = np.array([words[n] for n in by_score])  # by rank
        self.rank = rank
        self.width = max(len(n.replace(SPACE, " ").encode()) for n in by_score)
        # Characters that stand side by side in some piece. No merge ever joins others.
        self.beside = np.array(sorted({ord(a) << 32 | ord(b) for n in by_score for a, b in zip(n.replace(SPACE, " "), n.replace(SPACE, " ")[1:])}))
        # Pieces that merging really makes, in byte order, for the search.
        whole = [k for k, n in enumerate(by_score) if len(n) == 1 or merge(n, rank) == [n]]
        self.whole = np.array(sorted(whole, key=lambda k: by_score[k].replace(SPACE, " ").encode()))
        self.keys = np.array([by_score[k].replace(SPACE, " ").encode() for k in self.whole])
        self.sizes = np.array([len(k) for k in self.keys.tolist()])
        self.left, self.right = np.full(len(by_score), -1), np.full(len(by_score), -1)
        pairs = []
        for k, name in enumerate(by_score):
            pairs += [(rank[name[:i]], rank[name[i:]], k) for i in range(1, len(name)) if name[:i] in rank and name[i:] in rank]
            if len(name) > 1:
                halves = merge(name, {n: r for n, r in ((name[i:j], rank.get(name[i:j])) for i in range(len(name)) for j in range(i + 2, len(name) + 1)) if r is not None and n != name})
                if len(halves) == 2:
                    self.left[k], self.right[k] = rank[halves[0]], rank[halves[1]]
        pairs = np.array(sorted(pairs)).reshape(-1, 3)
        self.pairs, self.made = pairs[:, 0] * len(by_score) + pairs[:, 1], pairs[:, 2]

    def can_follow(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether merging the joined text of two pieces (ranks) gives back just these two.

        The pieces are taken apart in reverse order of their merges. A pair of
        facing parts that would have merged before either part grew breaks them.
        """
        ok = np.ones(len(first), bool)
        live, a, b = np.arange(len(first)), first.copy(), second.copy()
        grown = np.full(len(first), np.iinfo(np.int64).max)  # rank of the later merge undone so far
        left_made = np.zeros(len(first), bool)  # that merge was in the left piece
        while len(live):
            key = a * len(self.rank) + b
            at = np.minimum(np.searchsorted(self.pairs, key), len(self.pairs) - 1)
            joined = np.where(self.pairs[at] == key, self.made[at], np.iinfo(np.int64).max)
            # Of equal merges the left one comes first.
            broken = (joined < grown) | ((joined == grown) & ~left_made & (joined < np.iinfo(np.int64).max))
            ok[live[broken]] = False
            parts_a, parts_b = self.left[a] >= 0, self.left[b] >= 0
            open_left = parts_a & (~parts_b | (a > b))
            going = ~broken & (parts_a | parts_b)
            grown = np.where(open_left, a, b)[going]
            left_made = open_left[going]
            a, b = np.where(open_left, self.right[a], a)[going], np.where(open_left, b, self.left[b])[going]
            live = live[going]
        return ok

    def solve(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of words that fill `data`, each starting with its only space, and each word's bounds.

        Words are cut where no piece can cross, so long stretches without spaces are solved side by side.
        """
        n, width = len(data), self.width
        chars = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32).astype(np.int64)
        apart = ~np.isin(chars[:-1] << 32 | chars[1:], self.beside)
        words, starts = starts, np.union1d(starts, np.flatnonzero((data & 0xC0) != 0x80)[1:][apart])
        padded = np.concatenate([data, np.zeros(width, np.uint8)])
        suffixes = np.lib.stride_tricks.sliding_window_view(padded, width)[:n].copy().view(f"S{width}").ravel()
        order = np.argsort(suffixes)
        suffixes = suffixes[order]
        low = np.searchsorted(suffixes, self.keys)
        found = np.searchsorted(suffixes, np.char.add(self.keys, b"\xff")) - low
        inner = np.arange(found.sum()) - np.repeat(np.cumsum(found) - found, found)
        start, piece, size = order[np.repeat(low, found) + inner], np.repeat(self.whole, found), np.repeat(self.sizes, found)

        # A character without a piece is an edge of its own, written as bytes later.
        first = np.flatnonzero((data & 0xC0) != 0x80)
        length = np.diff(np.append(first, n))
        known = np.zeros(n, bool)
        known[start[size == np.repeat(length, length)[start]]] = True
        missing = ~known[first]
        start, size = np.concatenate([start, first[missing]]), np.concatenate([size, length[missing]])
        piece = np.concatenate([piece, np.full(missing.sum(), -1)])

        ends = np.append(starts[1:], n)
        place = start - starts[np.searchsorted(starts, start, side="right") - 1]
        by_place = np.argsort(place, kind="stable")
        start, size, piece, place = start[by_place], size[by_place], piece[by_place], place[by_place]
        last, origin = np.full(n + 1, -2), np.zeros(n + 1, np.int64)
        cuts = np.flatnonzero(np.diff(place, prepend=-1, append=-2))
        for a, b in zip(cuts[:-1], cuts[1:]):
            s, p, e = start[a:b], piece[a:b], start[a:b] + size[a:b]
            if place[a]:
                ok = last[s] != -2
                s, p, e = s[ok], p[ok], e[ok]
                ok = (last[s] == -1) | (p == -1)
                ok[~ok] = self.can_follow(last[s[~ok]], p[~ok])
                s, p, e = s[ok], p[ok], e[ok]
            last[e], origin[e] = p, s

        word, at, chain = np.arange(len(starts)), ends.copy(), []
        while len(word):
            chain.append((word, origin[at], at, last[at]))
            at = origin[at]
            more = at > starts[word]
            word, at = word[more], at[more]
        word, begin, end, piece = (np.concatenate(c) for c in zip(*chain))
        in_order = np.argsort(begin)
        word, begin, end, piece = word[in_order], begin[in_order], end[in_order], piece[in_order]
        many = np.where(piece == -1, end - begin, 1)
        inner = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        ids = np.where(np.repeat(piece, many) == -1, self.byte[data[np.repeat(begin, many) + inner]], self.ids[np.repeat(piece, many)])
        bounds = np.append(0, np.cumsum(np.bincount(word, many, len(starts)).astype(np.int64)))
        return ids, bounds[np.append(np.searchsorted(starts, words), len(starts))]

    def joined_spaces(self, n: int) -> list[int]:
        """Ids of n spaces in a row that no word has taken."""
        return [self.space_ids[p] for p in merge(SPACE * n, self.spaces)]

    def decode(self, ids: np.ndarray) -> str:
        """The text of a run of ids, without the space that encoding puts first."""
        return b"".join(map(self.text.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]


class Encoder:
    """Encodes texts and remembers words that it has solved, up to a bounded number."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary, self.known, self.ids, self.bounds = vocabulary, {}, np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of texts that are empty or start with a space, and each text's bounds among them."""
        data, bounds = text_bytes(texts)
        starts = np.flatnonzero(data == 32)
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(texts) + 1, np.int64)
        hashes, first, word = np.unique(run_hashes(data, starts), return_index=True, return_inverse=True)
        if len(self.known) > KEPT_WORDS:
            self.__init__(self.vocabulary)
        slot = np.array([self.known.get(h, -1) for h in hashes.tolist()])
        new = np.flatnonzero(slot < 0)
        if len(new):
            lengths = np.diff(np.append(starts, len(data)))[first[new]]
            begins = np.cumsum(lengths) - lengths
            inner = np.arange(lengths.sum()) - np.repeat(begins, lengths)
            ids, ends = self.vocabulary.solve(data[np.repeat(starts[first[new]], lengths) + inner], begins)
            slot[new] = len(self.known) + np.arange(len(new))
            self.known.update(zip(hashes[new].tolist(), slot[new].tolist()))
            self.bounds = np.concatenate([self.bounds, ends[1:] + len(self.ids)])
            self.ids = np.concatenate([self.ids, ids.astype(np.int32)])
        slot = slot[word]
        size = self.bounds[slot + 1] - self.bounds[slot]
        total = np.append(0, np.cumsum(size))
        ids = self.ids[np.repeat(self.bounds[slot] - total[:-1], size) + np.arange(total[-1])]
        return self._join_spaces(ids, total[np.searchsorted(starts, bounds)])

    def _join_spaces(self, ids: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        bare = ids == self.vocabulary.space
        inside = np.ones(len(ids) + 1, bool)
        inside[bounds] = False
        follows = bare[1:] & bare[:-1] & inside[1:-1]
        if not follows.any():
            return ids, bounds
        edge = np.diff(np.concatenate([[0], follows, [0]]).astype(np.int8))
        parts, at, gone = [], 0, np.zeros(len(ids) + 1, np.int64)
        for a, b in zip(np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) + 1):
            joined = self.vocabulary.joined_spaces(int(b - a))
            parts += [ids[at:a], np.array(joined, np.int32)]
            gone[b] = b - a - len(joined)
            at = b
        return np.concatenate([*parts, ids[at:]]), bounds - np.cumsum(gone)[bounds]


def encode_pieces(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode whole texts: `id_col`, `ids` (array of piece ids) and `restored`.

    The ids equal those of the `sentencepiece` library for models of this kind:
    byte-pair merges, byte fallback, no normalisation, a space put before the
    text. `restored` tells whether decoding the ids gives the text back, where
    the sign that stands for a space in pieces counts as a space. Null and empty
    texts have no ids and are restored as the empty text. Repeated rows stay.

    `model` is the path of a SentencePiece model, read by the caller's machine.
    """
    with open(model, "rb") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(file.read()))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary.value)
        for batch in batches:
            for part in slices(batch, "text", 4 << 20):
                ids, bounds = encoder.encode(part.column("text"))
                texts = part.column("text").to_pylist()
                same = [vocabulary.value.decode(ids[a:b]) == t[1:] for t, a, b in zip(texts, bounds[:-1], bounds[1:])]
                listed = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids, pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column("id"), listed, pa.array(same)], [id_col, "ids", "restored"])

    text = F.translate(F.coalesce(F.col(text_col), F.lit("")), SPACE, " ")
    source = docs.select(F.col(id_col).alias("id"), F.when(text == "", "").otherwise(F.concat(F.lit(" "), text)).alias("text"))
    return source.mapInArrow(encode, f"`{id_col}` {docs.schema[id_col].dataType.simpleString()}, ids array<int>, restored boolean")


def default_model() -> str:
    """The piece vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Piece ids of every document, checked by decoding."""
    return encode_pieces(read_table(spark, folder, "documents"), default_model())
