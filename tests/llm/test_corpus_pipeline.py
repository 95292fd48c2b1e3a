"""Stages of the corpus pipeline on rows whose ids repeat or are null. Texts and credentials are made up."""

import random

import corpus_pipeline as pipeline


def test_stages_decide_by_row(spark):
    secret, other = "token=abcdef1 one two three four five six", "seven eight nine ten eleven twelve"
    rows = [(5, secret), (5, secret), (5, secret), (None, other), (None, other), (None, "123"), (7, other), (None, "token=ghijkl2 alone")]
    rows += [(100 + i, f"plain words number {'abcdefghijklmnopqrst'[i] * 5}") for i in range(20)]
    docs = spark.createDataFrame([(i, t, "aa") for i, t in rows], "doc_id long, text string, lang string")
    masked = pipeline.mask_secrets(spark, docs, "").where("text like '[secret]%'")
    assert masked.count() == 4
    told = pipeline.drop_unknown_language(spark, docs, "")
    assert told.count() == len(rows) - 1 and told.where("text = '123'").count() == 0
    left = pipeline.drop_near_duplicates(spark, told, "")
    assert sorted((r.doc_id or 0, r.text) for r in left.collect() if (r.doc_id or 0) < 100) == [(0, rows[7][1]), (5, secret), (7, other)]


def test_texts_in_an_unknown_script_go(spark):
    rows = [(i, f"plain words number {'abcdefghijklmnopqrst'[i] * 5}", "aa") for i in range(20)] + [(50, "ⴰⵣⵓⵍ ⴰⵎⴰⴹⴰⵍ", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in pipeline.drop_unknown_language(spark, docs, "").collect()) == list(range(20))


def test_columns_of_any_name_stay_as_they_are(spark):
    rows = [(i, f"plain words number {'abcdefghijklmnopqrst'[i] * 5}", "aa", 0, 0) for i in range(20)] + [(50, "123", None, 0, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, row int, row_ int")
    for stage in (pipeline.drop_unknown_language, pipeline.drop_near_duplicates, pipeline.mask_secrets):
        docs = stage(spark, docs, "")
        assert docs.columns == ["doc_id", "text", "lang", "row", "row_"]
        assert sorted(map(tuple, docs.collect())) == rows[:20]


def test_a_run_over_a_small_folder(spark, scratch):
    """Invented documents, some with a made-up insult, a copy, a made-up credential or nothing to read."""
    words = [a + b for a in ("ka", "lo", "mi", "ner", "tus", "vo") for b in ("ka", "lo", "mi", "ner", "tus", "vo", "")]
    text = lambda i: " ".join(random.Random(i).choices(words, k=60))
    rows = [(i, text(i) + (" blarg snotwit" * 8 if i % 5 == 0 else ""), "aa") for i in range(400)]
    rows += [(1000, text(1), "aa"), (1001, None, None), (1002, "", "aa"), (1003, text(777) + " password: hunter2hunter2", "aa")]
    spark.createDataFrame(rows, "doc_id long, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    packed = pipeline.run(spark, scratch)
    left = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert left == {i for i in range(400) if i % 5} | {1003}
