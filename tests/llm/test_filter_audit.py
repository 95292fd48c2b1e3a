"""Filter orders against applying the filters one after another."""

import re
from collections import Counter
from itertools import permutations

import pytest

from factgrid.llm import filter_audit

LONG = " ".join(f"word{i}" for i in range(250))
TEXTS = [
    None, "", LONG, LONG, LONG + " ", "a " * 300, "A b" * 5, "x & y", LONG + " #", LONG.upper(), "AB " * 400, LONG, "é É " * 210,
    "\t\x0b".join(f"w{i % 150}" for i in range(400)), LONG.replace("w", "W"), "| |", "x & y", "x & y",
]


def failed(rows, doc_id, text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    tests = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
        "E": doc_id is not None and any(i is not None and i < doc_id and (t or "") == text for i, t, *_ in rows),
    }
    return {f for f, fails in tests.items() if fails}


def expected(rows, labels):
    out, removed_by = {}, Counter()
    judged = [(lang or "", failed(rows, i, t or ""), i) for i, t, lang in rows]
    said = lambda i, k: any(r[0] == i and r[k] == 1 for r in labels if i is not None)
    for part in {p for p, *_ in judged}:
        for order in map("".join, permutations("ABCDE")):
            left, gone = [d for d in judged if d[0] == part], []
            for step, f in enumerate(order, 1):
                out_now = [d for d in left if f in d[1]]
                left = [d for d in left if f not in d[1]]
                removed_by[part, f] += len(out_now)
                out[part, order, step] = [
                    len(left), len(out_now), sum(f in d[1] for d in gone), sum(d[0] == part and d[1] == {f} for d in judged),
                    sum(said(d[2], 1) for d in out_now), sum(said(d[2], 2) for d in out_now),
                ]
                gone += out_now
    return {k: (*v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


@pytest.mark.parametrize("rows_per_salt", [1000, 2])
def test_equals_filtering_step_by_step(spark, monkeypatch, rows_per_salt):
    monkeypatch.setattr(filter_audit, "ROWS_PER_SALT", rows_per_salt)
    rows = [(50 - i, t, [None, "", "en", "de"][i % 4]) for i, t in enumerate(TEXTS)]
    rows += [(50, LONG, "en"), (7, "x & y", "en"), (7, "x & y", "en"), (7, "x & y", "fr"), (None, LONG, "en"), (None, "x & y", None)]
    labels = [(50, 1, 0), (48, 1, 1), (47, 1, None), (47, None, 1), (7, 0, 1), (None, 1, 1), (999, 1, 1)]
    docs = spark.createDataFrame([(*r, 1, 2, 3) for r in rows], "doc_id long, text string, lang string, id int, hash int, n int")
    found = filter_audit.audit_orders(
        filter_audit.failure_counts(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    ).collect()
    assert {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in found} == expected(rows, labels)
    assert len(found) == 600 * len({lang or "" for *_, lang in rows})


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit_orders(filter_audit.failure_counts(docs, labels)).collect() == []
    one = spark.createDataFrame([(1, "x", "en")], docs.schema)
    assert {r.good_lost for r in filter_audit.audit_orders(filter_audit.failure_counts(one, labels)).collect()} == {0}
