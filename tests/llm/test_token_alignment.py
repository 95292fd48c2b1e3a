"""Aligned tokens against comparing every pair of tokens."""

import random
from collections import Counter

import sentencepiece
import tokenizers

from factgrid.llm import token_alignment
from factgrid.llm.packing import default_tokenizer
from factgrid.llm.pieces import default_model
from factgrid.llm.token_alignment import align_tokens

PICK = random.Random(12)
TEXTS = [
    None, "", " ", "  a  b ", "plain words here", "plain words here", "<s> <|endoftext|> </s> <0x41>", "held ▁ sign", "é𝔘Ω½ ﬁ 中文", "x" * 300,
    "\x00a\n\n\tb", "don't stop, представление", " ".join(map(str, range(400))), "\U0001F600" * 9,
    *(" ".join(PICK.choices(["unbelievably", "the", "straße", "tokenization", "of", "3.1415", "naïve", "--"], k=60)) for _ in range(60)),
]


def expected(texts):
    left, right = tokenizers.Tokenizer.from_file(default_tokenizer()), sentencepiece.SentencePieceProcessor(model_file=default_model())
    left.encode_special_tokens = True
    byte = {c: b for b, c in enumerate_bytes()}
    size = lambda i: 1 if right.is_byte(i) else len(right.id_to_piece(i).replace("▁", " ").encode())
    rows, holders = [], Counter()
    for text in texts:
        a, b, links, groups = [], [], [], []
        if text and "▁" not in text:
            end = 0
            for i in left.encode(" " + text, add_special_tokens=False).ids:
                start, end = end, end + len([byte[c] for c in left.id_to_token(i)])
                a.append((i, start, end))
            end = 0
            for i in right.encode(text):
                start, end = end, end + size(i)
                b.append((i, start, end))
            links = [(i, j) for i, s, e in a for j, t, f in b if max(s, t) < min(e, f)]
            cuts = sorted({e for *_, e in a} & {e for *_, e in b})
            for s, e in zip([0, *cuts], cuts):
                groups.append("|".join(",".join(str(i) for i, t, f in side if s <= t and f <= e) for side in (a, b)))
        holders.update(set(links))
        rows.append((len(a), len(b), groups, links))
    best = {}
    for (i, _), n in holders.items():
        best[i] = max(best.get(i, 0), n)
    return [
        (na, nb, len(g), ";".join(g), len(links), sum(holders[p] == best[p[0]] for p in links), sum(holders[p] for p in links))
        for na, nb, g, links in rows
    ]


def enumerate_bytes():
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    return [(b, chr(b)) for b in plain] + [(b, chr(256 + i)) for i, b in enumerate(b for b in range(256) if b not in plain)]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, 1, 2) for i, t in enumerate(texts)], "doc_id long, text string, slice int, docs int")


def test_equals_all_pairs_of_tokens(spark, monkeypatch):
    for size in (4 << 20, 500):
        monkeypatch.setattr(token_alignment, "SLICE_BYTES", size)
        found = align_tokens(frame(spark, TEXTS).repartition(3), default_tokenizer(), default_model())
        assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "groups", "n_links", "n_best", "count_sum"]
        rows = {r.doc_id: tuple(r)[1:] for r in found.collect()}
        for i, row in enumerate(expected(TEXTS)):
            assert rows[i] == row, TEXTS[i]


def test_no_tokens_at_all(spark):
    assert align_tokens(frame(spark, []), default_tokenizer(), default_model()).collect() == []
    rows = align_tokens(frame(spark, [None, ""]), default_tokenizer(), default_model()).collect()
    assert sorted(map(tuple, rows)) == [(0, 0, 0, 0, "", 0, 0, 0), (1, 0, 0, 0, "", 0, 0, 0)]
