"""Top-k search, fingerprints, language-model scores and WARC archives on small made-up rows."""

import base64
import hashlib
import io
import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from factgrid.llm import nearest
from factgrid.llm.fingerprints import add_fingerprints, likeness
from factgrid.llm.lm_scoring import cross_entropy_difference
from factgrid.llm.nearest import top_k
from factgrid.llm.warc import read_archives, salvage, write_archives


@pytest.mark.parametrize("block", [5, 16384])
def test_top_k_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(nearest, "DATA_BLOCK", block)
    monkeypatch.setattr(nearest, "QUERY_BLOCK", block)
    pick = random.Random(6)
    vectors = {i: [pick.randint(-9, 9) for _ in range(6)] for i in range(120)}
    vectors |= {200 + i: [3, 3, 3, 0, 0, 0] for i in range(40)}  # many ties
    odd = [(400, None), (401, [1, None, 1, 1, 1, 1]), (402, [1, 2])]
    df = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, vector array<int>")
    found = {}
    for r in top_k(df, F.col("vec_id") % 10 == 0, 8).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    expected = {
        q: [(i, -s) for s, i in sorted((-sum(a * b for a, b in zip(x, y)), i) for i, y in vectors.items() if i != q)[:8]]
        for q, x in vectors.items() if q % 10 == 0
    }
    assert found == expected


def test_top_k_of_few_and_no_vectors(spark):
    df = spark.createDataFrame([(0, [1, 2]), (1, [3, 4])], "vec_id long, vector array<int>")
    assert [tuple(r) for r in top_k(df, F.col("vec_id") == 0).collect()] == [(0, 1, 1, 11)]
    assert top_k(df.limit(0), F.lit(True)).collect() == []


def all_pairs(vectors, is_query, k):
    return {
        q: [(i, -s) for s, i in sorted((-sum(a * b for a, b in zip(x, y)), i) for i, y in vectors.items() if i != q)[:k]]
        for q, x in vectors.items() if is_query(q)
    }


def neighbours(df, k):
    found = {}
    for r in top_k(df, F.col("vec_id") % 10 == 0, k).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return found


def test_clustered_vectors_reach_few_groups(spark, monkeypatch):
    """Vectors of equal length in tight, distant clusters: most matter to one group only."""
    pick = random.Random(12)
    centres = [[1000 if i == j else 0 for j in range(8)] for i in range(8)]
    vectors = {i: [c + pick.randint(-3, 3) for c in centres[i % 8]] for i in range(800)}
    made = []
    monkeypatch.setattr(nearest, "_groups", lambda *a, groups=nearest._groups: made.append((a[1], groups(*a))) or made[-1][1])
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<int>")
    assert neighbours(df, 5) == all_pairs(vectors, lambda q: q % 10 == 0, 5)
    space, groups = made[0]
    copies = groups.in_reach(space.distances(np.array(list(vectors.values()), float))).sum()
    assert copies < 0.5 * len(vectors) * len(groups.blocks)


def test_large_components_score_exactly(spark):
    pick = random.Random(13)
    vectors = {i: [pick.randint(-2**30, 2**30) for _ in range(3)] for i in range(60)}
    df = spark.createDataFrame(list(vectors.items()), "vec_id long, vector array<long>")
    assert neighbours(df, 4) == all_pairs(vectors, lambda q: q % 10 == 0, 4)


def test_fingerprints_estimate_generalised_jaccard(spark):
    pick, rows = random.Random(7), []
    for i in range(60):
        # Each text has words of its own: shared words would make the errors of all texts alike.
        base = pick.choices([f"w{i}x{k}" for k in range(150)], k=200)
        cut = pick.randrange(200)
        rows.append((i, " ".join(base), " ".join(base[:cut] + pick.choices(base, k=30))))
    rows += [(100, None, ""), (101, "Same words!", "same words"), (102, "some", None)]
    df = spark.createDataFrame(rows, "id long, a string, b string").withColumn("fa", F.lit("old"))
    found = {r.id: r for r in add_fingerprints(df, {"a": "fa", "b": "fb"}).withColumn("like", likeness(F.col("fa"), F.col("fb"))).collect()}
    errors = []
    for i, a, b in rows[:60]:
        x, y = Counter(a.split()), Counter(b.split())
        errors.append(found[i].like - sum((x & y).values()) / sum((x | y).values()))
    assert abs(sum(errors) / 60) < 0.03 and max(map(abs, errors)) < 0.25
    assert found[100].like == 1 and found[101].like == 1 and found[102].like < 0.2


def test_cross_entropy_difference_separates_the_target(spark):
    pick = random.Random(8)
    make = lambda letter: " ".join(pick.choices([letter + str(k) for k in range(50)] + ["the", "of"], k=60))
    rows = [(i, make("ab"[i % 2]), i % 2 == 0 and i < 100) for i in range(200)] + [(500, None, True), (501, "?", False), (502, "a1 a2", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    found = {r.doc_id: r for r in cross_entropy_difference(df, df.where("good")).collect()}
    assert max(found[i].difference for i in range(0, 200, 2)) < min(found[i].difference for i in range(1, 200, 2))
    assert found[500].words == 0 and found[500].difference is None and found[501].target_loss is None
    assert math.isclose(found[3].difference, found[3].target_loss - found[3].background_loss)


def test_cross_entropy_difference_without_texts(spark):
    df = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, "")], "doc_id long, text string")
    rows = cross_entropy_difference(df, df.limit(0)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.words) for r in rows] == [(1, 2), (1, 2), (2, 0)]
    assert rows[0] == rows[1] and rows[0].target_loss > rows[0].background_loss
    assert cross_entropy_difference(df.limit(0), df).collect() == []


PAGES = [(3, "http://a b/", "<p>é</p>"), (1, None, "<p>é</p>"), (2, "u", None), (4, "u", ""), (5, "u", "WARC/1.1\r\n\r\n" * 50), (6, "u", "x" * 3_000_000)]


def archive(spark, scratch, **options):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").withColumn("path", F.lit(0))
    return write_archives(pages.coalesce(1), scratch, **options)


def test_archives_round_trip(spark, scratch):
    found = {int(r.record_id): r for r in read_archives(archive(spark, scratch)).collect()}
    first = {}
    for i, _, html in sorted(PAGES, key=lambda p: p[0]):
        data = (html or "").encode()
        row, response = found[i], first.setdefault(data, i)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode() and row.payload_bytes == len(data)
        assert (row.record_type, row.refers_to) == (("response", None) if response == i else ("revisit", str(response)))
        assert row.payload == (data if response == i else None)
    assert len(found) == len(PAGES)


def test_small_payloads_can_stay_responses(spark, scratch):
    found = read_archives(archive(spark, scratch, least_bytes=5)).where("record_type = 'revisit'").collect()
    assert [r.record_id for r in found] == ["3"]


def test_salvage_recovers_records_after_damage(spark, scratch):
    """The archive is damaged on purpose."""
    path = archive(spark, scratch).first().path
    data = open(path.removeprefix("file:"), "rb").read()
    read = lambda raw: list(salvage(pa.PythonFile(io.BytesIO(raw), "r"), len(raw)))
    whole = read(data)
    for broken in (1, 3):
        spot, size = whole[broken]["offset"], whole[broken]["size"]
        raw = data[: spot + size // 2] + b"\x00\xff\x1f\x8b\x08junk" + data[spot + size // 2 + 3 :]
        found = read(b"noise" + raw + data[:40])
        gaps = [r for r in found if r["record_type"] == "gap"]
        kept = [r["record_id"] for r in found if r["record_type"] != "gap"]
        assert kept == [r["record_id"] for i, r in enumerate(whole) if i != broken]
        assert len(gaps) == 3 and sum(r["size"] for r in found) == len(raw) + 45


def test_plain_records_are_read_too():
    record = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nok\r\n\r\n"
    found = list(salvage(pa.PythonFile(io.BytesIO(record + b"bad" + record), "r"), 2 * len(record) + 3))
    assert [r["record_type"] for r in found] == ["warcinfo", "gap", "warcinfo"] and found[0]["payload"] == b"ok"


@pytest.mark.parametrize("digest, checked", [
    (f"sha256:{hashlib.sha256(b'page').hexdigest()}", True), (f"md5:{hashlib.md5(b'page').hexdigest().upper()}", True),
    (f"sha1:{hashlib.sha1(b'page').hexdigest()}", True), (f"sha-256:{base64.b64encode(hashlib.sha256(b'page').digest()).decode()}", True),
    ("whirl9:abc", False), (f"md5:{hashlib.md5(b'other').hexdigest()}", None),
])
@pytest.mark.parametrize("http, body", [("", b"page"), ("\r\nTransfer-Encoding: chunked", b"3;x=1\r\npag\r\n1\r\ne\r\n0\r\n\r\n")])
def test_digests_of_other_writers(digest, checked, http, body):
    """The records are made up; the last digest is wrong on purpose."""
    block = f"HTTP/1.1 200 OK{http}\r\n\r\n".encode() + body
    head = f"WARC/1.0\r\nWARC-Type: response\r\nContent-Type: application/http\r\nWARC-Payload-Digest: {digest}\r\nContent-Length: {len(block)}\r\n\r\n"
    record = head.encode() + block + b"\r\n\r\n"
    found = list(salvage(pa.PythonFile(io.BytesIO(record), "r"), len(record)))
    assert [(r["record_type"], r.get("checked")) for r in found] == [("gap" if checked is None else "response", checked)]
