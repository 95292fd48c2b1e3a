"""The ready-made queries over a folder of tables, against plain Python. Texts, credentials and vectors are made up."""

import base64
import hashlib
import random
import zlib

import numpy as np
import pytest
import tokenizers

from factgrid.llm import filter_audit, jaccard_join, language, line_dedup, lm_scoring, nearest, packing, pieces, secrets, token_alignment, toxicity, warc
from tests.llm.test_secrets import brute_force

WORDS = [a + b for a in ("ka", "lo", "mi", "ner", "tus", "vo") for b in ("ka", "lo", "mi", "ner", "tus", "vo", "")]
ODD = [None, "", " \n ", "!!!", "password: hunter2hunter2 and token=abc", "x" * 5000, "é\U0001F600 AKIA" + "Q7" * 9, "deadbeef" * 4]


def text(i):
    return " ".join(random.Random(i).choices(WORDS, k=40)) + "\nshared line of several documents\n" + WORDS[i % 42]


DOCS = {i: t for i, t in enumerate(ODD)} | {100 + i: text(i) for i in range(150)} | {2**60 + i: text(i) for i in range(20)}
VECTORS = {i: [random.Random(i * 7 + k).uniform(-2, 2) for k in range(5)] for i in range(90)}
PAGES = {0: "<p>same</p>", 7: "<p>same</p>", 3: None, 4: "", 5: "é", 2**59: "<p>same</p>"}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "aa" if i % 3 else None, "web", len(t or "")) for i, t in DOCS.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").repartition(4).write.parquet(f"{path}/documents.parquet")
    labels = [(i, i % 2, int(i % 5 == 0)) for i in DOCS if i % 7]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    vectors = [*VECTORS.items(), (200, None), (220, [1.0, None, 1.0, 1.0, 1.0]), (240, [float("nan")] + [1.0] * 4), (260, [float("inf")] + [1.0] * 4)]
    spark.createDataFrame(vectors, "vec_id long, embedding array<float>").write.parquet(f"{path}/embeddings.parquet")
    spark.createDataFrame([(i, f"http://example.org/{i}", h) for i, h in PAGES.items()], "page_id long, url string, html string").write.parquet(f"{path}/pages.parquet")
    return path


def by_document(df):
    rows = df.collect()
    assert len(rows) == len(DOCS)
    return {r.doc_id: r for r in rows}


def test_secrets(spark, folder):
    for i, r in by_document(secrets.document_secrets(spark, folder)).items():
        found = brute_force(DOCS[i])
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(kind == k for _, kind, _ in found) for k in range(3)]
        listed = ",".join(f"{secrets.KINDS[kind]}:{start}:{end}" for start, kind, end in found)
        assert r.base_sha256 == hashlib.sha256(listed.encode()).hexdigest() and r.spans.startswith(listed)


def test_classifiers(spark, folder):
    held_out = lambda i: zlib.crc32(str(i).encode()) % 4 == 2
    for i, r in by_document(toxicity.document_toxicity(spark, folder)).items():
        assert r.held_out == held_out(i) and 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3)
    for i, r in by_document(language.document_languages(spark, folder)).items():
        assert r.held_out == held_out(i) and 0 <= r.score <= 1
        assert r.lang_pred == ("aa" if any(c.isalpha() for c in DOCS[i] or "") else "und")


def test_near_duplicates_and_scores(spark, folder):
    classes = by_document(jaccard_join.near_duplicate_classes(spark, folder))
    assert all(classes[2**60 + i].class_id == classes[100 + i].class_id for i in range(20))
    assert len({classes[100 + i].class_id for i in range(150)}) == 150
    scores = by_document(lm_scoring.document_quality_difference(spark, folder))
    assert all((r.difference is None) == (r.words == 0) for r in scores.values())
    assert all(r.restored for r in by_document(pieces.document_pieces(spark, folder)).values())


def test_packed_ids(spark, folder):
    library, parts = tokenizers.Tokenizer.from_file(packing.default_tokenizer()), {}
    for r in packing.packed_documents(spark, folder).collect():
        parts.setdefault(r.doc_id, {})[r.start] = (r.length, r.ids_crc32)
    for i, t in DOCS.items():
        ids, at = [*library.encode(t or "", add_special_tokens=False).ids, 0], 0
        for start, (length, crc) in sorted(parts[i].items()):
            assert start == at and crc == zlib.crc32(np.array(ids[at : at + length], "<u4").tobytes())
            at += length
        assert at == len(ids)


def test_neighbours(spark, folder):
    whole = {i: np.floor(64 * np.array(v, np.float32).astype(float)).astype(int) for i, v in VECTORS.items()}
    found = {(r.query_id, r.rank): (r.vec_id, r.score) for r in nearest.embedding_neighbours(spark, folder).collect()}
    expected = {}
    for q in (i for i in whole if i % 20 == 0):
        ranked = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:20]
        expected |= {(q, n): (i, -score) for n, (score, i) in enumerate(ranked, 1)}
    assert found == expected


def test_archived_pages(spark, folder):
    rows = {r.page_id: r for r in warc.archived_pages(spark, folder).collect()}
    assert rows.keys() == PAGES.keys()
    for i, html in PAGES.items():
        payload = (html or "").encode()
        first = min(k for k, h in PAGES.items() if (h or "") == (html or ""))
        assert rows[i].payload_bytes == len(payload) and rows[i].payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (rows[i].record_type, rows[i].refers_to) == (("response", None) if i == first else ("revisit", first))


def test_lines_tokens_and_filters(spark, folder):
    last, shared = max(DOCS), "shared line of several documents"
    for i, r in by_document(line_dedup.documents_without_shared_lines(spark, folder)).items():
        lines = (DOCS[i] or "").split("\n")
        # The first twenty texts occur only twice, so of their lines just the shared one goes.
        kept = [line for line in lines if line != shared or i == last]
        assert (r.n_lines, r.n_dropped) == (len(lines), len(lines) - len(kept))
        assert r.kept_sha256 == hashlib.sha256("\n".join(kept).encode()).hexdigest()
    for i, r in by_document(token_alignment.document_token_alignment(spark, folder)).items():
        assert (r.n_a > 0) == bool(DOCS[i]) == (len(r.groups_sha256) == 64) and r.n_best <= r.n_links <= r.count_sum
    audit = filter_audit.document_filter_audit(spark, folder).where("filter_order = 'ABCDE'").collect()
    assert {r.part for r in audit} == {"", "aa"}
    assert sum(r.removed for r in audit) + sum(r.kept for r in audit if r.step == 5) == len(DOCS)
