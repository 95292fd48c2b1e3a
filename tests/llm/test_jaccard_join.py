"""Near-duplicate classes against all pairs compared one by one."""

import random
import re

from factgrid.llm import jaccard_join as module
from factgrid.llm.components import connected_components
from factgrid.llm.jaccard_join import bands_for, jaccard_join


def grams(text, n=5):
    words = re.findall(r"\w+", (text or "").lower())
    n = min(n, len(words)) or 1
    return {tuple(words[i : i + n]) for i in range(len(words) - n + 1)}


def brute_force(texts, threshold=0.8):
    """Class and number of links of every text."""
    sets = {i: frozenset(grams(t)) for i, t in texts.items()}
    root, links = {i: i for i in texts}, {i: set() for i in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
                if sets[a] != sets[b]:
                    links[a].add(sets[b])
                    links[b].add(sets[a])
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    return {i: (root[i], len(links[i])) for i in texts}


def made_up_texts():
    """Invented word lists: groups of near copies, exact copies, a shared passage and odd texts."""
    pick = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    shared, texts = " ".join(pick.choices(words, k=12)), []
    for group in range(12):
        base = pick.choices(words, k=pick.choice([9, 60, 200, 700]))
        for _ in range(pick.choice([1, 3, 30])):
            copy = list(base)
            for _ in range(pick.choice([0, 0, 1, 2, 4])):
                copy[pick.randrange(len(copy))] = pick.choice(words)
            texts.append(" ".join(copy) + (" " + shared if group % 3 == 0 else ""))
    texts += [None, None, "", "!!", "one two", "One, two!", "one two three", "é " * 50]
    return dict(enumerate(texts))


def run(spark, texts):
    rows = [(i, t, "x", 0) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, set_key string, links int")
    return {r.doc_id: (r.class_id, r.links) for r in jaccard_join(docs).collect()}


def test_matches_all_pairs(spark):
    texts = made_up_texts()
    assert run(spark, texts) == brute_force(texts)


def test_large_groups_are_split_into_blocks(spark, monkeypatch):
    monkeypatch.setattr(module, "BLOCK_TEXTS", 7)
    texts = made_up_texts()
    assert run(spark, texts) == brute_force(texts)


def test_empty_table(spark):
    assert run(spark, {}) == {}


def test_bands_reach_the_recall():
    assert (1 - 0.8**8) ** bands_for(0.8) <= 0.001


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 150)] + [(7, 7), (None, 3)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 150)}
