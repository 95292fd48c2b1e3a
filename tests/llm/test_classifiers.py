"""Toxicity and language: held-out accuracy on invented texts, and odd rows."""

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from factgrid.llm.labelled import held_out
from factgrid.llm.language import identify_languages
from factgrid.llm.text import word_hashes
from factgrid.llm.toxicity import LEAST_CONTEXTS, TOPIC, Models, _contexts, score_toxicity

# Made-up stand-ins for insults; the other words are invented too.
BAD = ["grumph", "blarg", "snotwit", "dunderklod"]
ODD = [None, "", "!!! 123", "x", "long " * 200_000]


def is_held_out(i):
    return zlib.crc32(str(i).encode()) % 4 == 2


def invented_words(seed, parts, n=400):
    pick = random.Random(seed)
    return ["".join(pick.choices(parts, k=pick.randint(1, 3))) for _ in range(n)]


def test_held_out_rows_follow_the_checksum(spark):
    found = spark.range(200).select("id", held_out("id").alias("h")).collect()
    assert all(r.h == is_held_out(r.id) for r in found)


def test_toxicity_of_held_out_texts(spark):
    pick, words = random.Random(1), invented_words(2, ["ka", "lo", "mi", "ner", "tus", "vo"])
    rows = []
    for i in range(600):
        text, toxic = pick.choices(words, k=80), int(i % 6 == 0)
        for _ in range(3 * toxic):
            text[pick.randrange(80)] = pick.choice(BAD)
        rows.append((i, " ".join(text), toxic))
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows] + [(1000 + i, t, None) for i, t in enumerate(ODD)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(1000, None), (1001, 0)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, labels).collect()}
    assert len(scores) == len(rows) + len(ODD) and all(0 <= s <= 1 for s in scores.values())
    unseen = [(scores[i] >= 0.3) == bool(y) for i, _, y in rows if is_held_out(i)]
    assert sum(unseen) / len(unseen) > 0.97
    assert all(scores[1000 + i] < 0.3 for i in range(len(ODD)))


def test_a_phrase_of_ordinary_words_tells(spark):
    pick, words = random.Random(2), invented_words(3, ["ka", "lo", "mi", "ner", "tus", "vo"], 60)
    rows = []
    for i in range(1200):
        text, toxic = pick.choices(words, k=80), int(i % 4 == 0)
        for at in pick.sample(range(0, 80, 4), 3):  # the made-up insult is "grey frog"; apart, both words are harmless
            text[at : at + 3] = ["grey", "frog", pick.choice(words)] if toxic else pick.choice([["grey", pick.choice(words), "frog"], ["frog", "grey", pick.choice(words)]])
        rows.append((i, " ".join(text), toxic))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in score_toxicity(docs, labels).collect()}
    unseen = [(scores[i] >= 0.3) == bool(y) for i, _, y in rows if is_held_out(i)]
    assert sum(unseen) / len(unseen) > 0.97


def test_models_equal_plain_counts():
    """Ratios of words and pairs from sets of contexts in plain Python."""
    pick, margin = random.Random(4), 1.0
    texts = [(" ".join(pick.choices(["a", "b", "c", "d", "bad"][: 4 + y], k=30)) + " ", y) for y in [0, 1, 0, 0, 1] * 20]
    before = {}
    for text, y in texts:
        words = [None, None, *text.split()]
        for u, v, w in zip(words, words[1:], words[2:]):
            before.setdefault((None, w), (set(), set()))[y].add(v)
            if v:
                before.setdefault((v, w), (set(), set()))[y].add(u)
    counts = {k: (len(o), len(t)) for k, (o, t) in before.items()}
    size = [1 + sum(n[y] for (v, _), n in counts.items() if v is None) for y in (0, 1)]
    base = size[1] / sum(size)

    def share(key, expected):
        o, t = counts[key]
        apart = t - (o + t) * expected
        left = max(abs(apart) - margin * math.sqrt((o + t) * expected * (1 - expected) + 0.25), 0)
        return min(max(expected + math.copysign(left, apart) / (o + t), 1e-4), 1 - 1e-4)

    def expression(v, w):
        """The pair if it stands apart from its second word, else the word; and its log ratio."""
        told = word = share((None, w), base)
        if v and sum(counts.get((v, w), (0, 0))) >= LEAST_CONTEXTS:
            told = share((v, w), word)
        r = math.log(told / (1 - told)) - math.log(base / (1 - base))
        return (v if told != word else None, w), math.copysign(max(abs(r) - TOPIC, 0), r)

    batch = pa.RecordBatch.from_pydict({"words": [t for t, _ in texts], "label": [y for _, y in texts], "fold": [0] * len(texts)})
    found = {}
    for key, context in {(k, c) for b in _contexts([batch]) for k, c in zip(b["key"].to_pylist(), b["context"].to_pylist())}:
        found.setdefault(key, [0, 0])[context & 3] += 1
    kept = sorted((np.int64(k).view(np.uint64), *n) for k, n in found.items() if sum(n) >= LEAST_CONTEXTS or 0 <= k < 1 << 32)
    keys, ordinary, toxic = (np.array(c) for c in zip(*kept))
    models = Models(keys, ordinary.astype(float), toxic.astype(float), margin)
    for text in ("a b bad a", "bad bad", "d c", "zzz", "a zzz bad"):
        told = models.measure(*word_hashes(pa.array([text + " "])))[0]
        words = text.split()
        used = dict(expression(v, w) for v, w in zip([None, *words], words) if (None, w) in counts)
        assert told == pytest.approx(sum(used.values()) / (len(words) + 40), abs=1e-6), text


def test_toxicity_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert [r.score < 0.3 for r in score_toxicity(docs, none).collect()] == [True]
    assert score_toxicity(docs.limit(0), none).collect() == []


@pytest.mark.parametrize("extra", [[], [(9000, "ka", None)]])
def test_language_of_held_out_texts(spark, extra):
    parts = {"aa": ["ka", "lo", "mi", "ner"], "bb": ["sch", "ung", "ei", "ber"], "cc": ["привет", "мир", "да", "нет"]}
    pick, rows = random.Random(3), []
    for i in range(300):
        lang = "abc"[i % 3] * 2
        rows.append((i, " ".join(pick.choices(invented_words(i % 3, parts[lang]), k=40)), lang))
    odd = [(1000 + i, t, None) for i, t in enumerate(ODD)]
    docs = spark.createDataFrame(rows + odd + extra, "doc_id long, text string, lang string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(docs).collect()}
    assert len(found) == len(rows) + len(odd) + len(extra)
    assert all(found[i][0] == lang for i, _, lang in rows if is_held_out(i))
    assert [found[1000 + i][0] for i in range(3)] == ["und"] * 3 and found[1003][0] != "und"
    assert all(0 <= s <= 1 for _, s in found.values())


def test_language_with_nothing_to_learn(spark):
    docs = spark.createDataFrame([(1, "some words", None)], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in identify_languages(docs).collect()] == ["und"]
