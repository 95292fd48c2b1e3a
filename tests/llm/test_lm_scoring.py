"""Cross-entropy differences against models counted in plain Python, on invented texts."""

import math
import random
from collections import Counter

import pytest

from factgrid.llm import lm_scoring


def plain_losses(texts, corpora):
    """Mean loss per word of each text under a model of each corpus."""
    words = [[(t or "").lower().split() for t in c] for c in corpora]
    vocabulary = len({w for c in words for t in c for w in t})
    models = []
    for corpus in words:
        single = Counter(w for t in corpus for w in t)
        before = single + Counter({None: sum(1 for t in corpus if t)})
        models.append((single, Counter(p for t in corpus for p in zip([None, *t], t)), before, sum(single.values()) + vocabulary))
    for text in texts:
        split = (text or "").lower().split()
        yield [
            sum(-math.log(0.5 * pair[a, b] / max(before[a], 1) + 0.5 * (single[b] + 1) / every) for a, b in zip([None, *split], split)) / len(split)
            if split else None
            for single, pair, before, every in models
        ]


@pytest.mark.parametrize("size", [1 << 10, 8 << 20])
def test_losses_equal_models_of_all_words_and_pairs(spark, monkeypatch, size):
    monkeypatch.setattr(lm_scoring, "PART_BYTES", size)
    monkeypatch.setattr(lm_scoring, "RANGE_BYTES", 4 * size)
    pick = random.Random(5)
    texts = [None, "", "  ", "One", *(" ".join(f"w{int(pick.paretovariate(0.4)) % 5000}" for _ in range(pick.randint(1, 60))) for _ in range(300))]
    target = [*texts[10:60], "seen only here"]
    frame = lambda rows: spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    found = {r.doc_id: r for r in lm_scoring.cross_entropy_difference(frame(texts), frame(target)).collect()}
    assert len(found) == len(texts)
    for i, losses in enumerate(plain_losses(texts, [target, texts])):
        assert [found[i].target_loss, found[i].background_loss] == (losses if losses[0] is None else pytest.approx(losses, rel=1e-5)), texts[i]


def test_empty_target_and_repeated_rows(spark):
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "c")], "doc_id long, text string")
    rows = lm_scoring.cross_entropy_difference(docs, docs.limit(0)).collect()
    assert sorted(r.words for r in rows) == [1, 2, 2]
    assert all(r.target_loss == pytest.approx(math.log(6)) for r in rows)
    assert lm_scoring.cross_entropy_difference(docs.limit(0), docs).collect() == []


def test_target_given_by_ids(spark):
    pick = random.Random(6)
    texts = [None, "", *(" ".join(pick.choices("abcdefgh", k=pick.randint(1, 9))) for _ in range(80))]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, part int")
    ids = spark.createDataFrame([(i,) for i in [*range(0, 80, 3), 3, 3, 5000, None]], "doc_id long")
    found = {r.doc_id: r for r in lm_scoring.cross_entropy_difference(docs, ids, within=True).collect()}
    for i, losses in enumerate(plain_losses(texts, [texts[0:80:3], texts])):
        assert [found[i].target_loss, found[i].background_loss] == (losses if losses[0] is None else pytest.approx(losses, rel=1e-5))


def test_a_part_writes_only_to_ranges_with_its_keys():
    import numpy as np
    import pyarrow as pa

    rows = lm_scoring._ask(pa.array(["a b a "]), np.ones(1), True, 10_000, 0)
    assert rows.num_rows <= 6
