"""Dropping shared lines against a plain version over all documents."""

import random

import numpy as np
import pytest

from factgrid.llm import line_dedup
from factgrid.llm.line_dedup import drop_repeated_lines

PICK = random.Random(11)
SHARED = ["All rights reserved by the owner", "exactly twenty chars", "nineteen characters", "größe und maß über alles", "É" * 20, "é" * 20, "x" * 5000]


def expected(rows, min_chars=20, min_docs=3):
    blank = " \t\n\v\f\r"
    key = lambda line: "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(blank))
    holders = {}
    for i, (doc_id, text) in enumerate(rows):
        for k in {key(line) for line in (text or "").split("\n")}:
            if len(k) >= min_chars:
                holders.setdefault(k, []).append(doc_id)
    order = lambda i: (i is not None, i or 0)
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        lost = lambda k: len(holders.get(k, ())) >= min_docs and order(doc_id) < max(map(order, holders[k]))
        kept = [line for line in lines if not lost(key(line))]
        out.append((doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


def cases():
    rows = [(i, None if i == 3 else "") for i in (3, 4)]
    for i in range(10, 300):
        lines = [PICK.choice(["", " ", "\t\r"]) + PICK.choice(SHARED) + PICK.choice(["", " ", "\r", " "]) for _ in range(PICK.randint(0, 4))]
        lines += [f"a line that only document {i} holds" for _ in range(2)] + [f"two documents hold line {i // 2}"]
        PICK.shuffle(lines)
        rows.append((i, "\n".join(PICK.choice([line, line.upper(), line + "\n"]) for line in lines)))
    return rows + [(2**62 + 1, SHARED[0]), (-5, SHARED[1]), (20, SHARED[0]), (20, SHARED[0]), (None, SHARED[0] + "\nkept"), (None, "a")]


@pytest.mark.parametrize("shard_lines", [250_000, 100])
def test_equals_plain_version(spark, monkeypatch, shard_lines):
    monkeypatch.setattr(line_dedup, "SHARD_LINES", shard_lines)
    rows = cases()
    docs = spark.createDataFrame([(*r, 1, b"x", 2) for r in rows], "doc_id long, text string, id int, key binary, last int").repartition(5)
    found = drop_repeated_lines(docs)
    assert found.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    assert sorted(map(tuple, found.collect()), key=str) == expected(rows)


def test_text_ids_and_other_limits(spark):
    rows = [("b", "same words\nown"), ("a", "Same words"), ("c", "other words")]
    docs = spark.createDataFrame(rows, "page string, body string")
    found = drop_repeated_lines(docs, "page", "body", min_chars=5, min_docs=2)
    assert sorted(map(tuple, found.collect())) == [("a", "", 1, 1), ("b", "same words\nown", 2, 0), ("c", "other words", 1, 0)]


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_filter_forgets_nothing_and_claims_little_else():
    hashes = np.random.default_rng(1).integers(0, 2**63, 500_000, dtype=np.uint64)
    bloom = line_dedup.BloomFilter()
    bloom.add(hashes[:250_000])
    assert bloom.holds(hashes[:250_000]).all() and bloom.holds(hashes[250_000:]).mean() < 0.01
