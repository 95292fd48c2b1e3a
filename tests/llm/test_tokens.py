"""Piece encoding and sequence packing against the tokenizer libraries."""

import os
import random
import zlib

import numpy as np
import sentencepiece
import tokenizers

from factgrid.llm.packing import default_tokenizer, pack_documents, place, token_ids
from factgrid.llm.pieces import default_model, encode_pieces

PICK = random.Random(4)
TEXTS = [
    None, "", " ", "   \t  x   ", "a  b\t\nc ", "é𝔘Ω½ ﬁ", "<s>x</s> <|endoftext|>", "a <|endoftext|> b<|endoftext|><|endoftext", "x" * 300, "ababab" * 50, "\x00a\x00",
    "hello\n\n\nworld", "don't stop", "представление 中文 текст", " ".join(str(i) for i in range(5000)),
    *("".join(PICK.choices("abehilnorst ", k=80)) for _ in range(150)),
    *("".join(PICK.choices("aA .,é1\n中", k=40)) for _ in range(80)),
]


def docs(spark, texts=TEXTS):
    return spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, ids int")


def test_pieces_equal_the_library_and_decode_to_the_text(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=default_model())
    found = {r.doc_id: r for r in encode_pieces(docs(spark), default_model()).collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert found[i].ids == library.encode(text or ""), text
        assert found[i].restored


def test_long_texts_without_spaces(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=default_model())
    letters = [chr(c) for c in range(0x4E00, 0x4E00 + 3000)]
    texts = ["".join(PICK.choices(letters, k=100_000)), "".join(PICK.choices("abcDEF0189+/中é", k=100_000))]
    found = {r.doc_id: r for r in encode_pieces(docs(spark, texts), default_model()).collect()}
    assert all(found[i].restored and found[i].ids == library.encode(t) for i, t in enumerate(texts))


def test_packing_keeps_every_id_in_order(spark):
    library = tokenizers.Tokenizer.from_file(default_tokenizer())
    rows = pack_documents(docs(spark), default_tokenizer(), length=64).collect()
    by_document, by_sequence = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert r.start == len(by_document.get(r.doc_id, [])) and r.length == len(ids) and (r.piece == 0 or r.length == 64)
        by_document.setdefault(r.doc_id, []).extend(ids)
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
    assert by_document == {i: [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in enumerate(TEXTS)}
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 64


def test_packing_comes_close_to_the_least_number_of_sequences():
    lengths = np.array([PICK.randint(1, 1000) for _ in range(4000)])
    sequence, offset = place(lengths, 1024)
    filled = np.bincount(sequence, lengths)
    assert filled.max() <= 1024 and len(filled) <= 1.01 * lengths.sum() / 1024 + 1


def test_empty_tables(spark):
    assert encode_pieces(docs(spark, []), default_model()).collect() == []
    assert pack_documents(docs(spark, []), default_tokenizer()).collect() == []


def test_long_runs_of_blanks_get_the_same_ids():
    library = tokenizers.Tokenizer.from_file(default_tokenizer())
    vocabulary = open(default_tokenizer(), encoding="utf-8").read()
    for text in ("a" + " " * 20_000 + "b", "a." + " \n\t" * 7_000 + "b", "\n" * 12_000, " " * 15_000 + "\x1c" + "\u3000" * 11_000 + "1<|endoftext|>"):
        assert token_ids(vocabulary, text).tolist() == library.encode(text, add_special_tokens=False).ids
    assert len(token_ids(vocabulary, "x" + " " * 1_500_000 + "y")) > 2


def test_checksum_of_ids_is_the_usual_one(spark):
    from pyspark.sql import functions as F

    row = pack_documents(docs(spark, ["abc"]), default_tokenizer()).select("ids", F.crc32("ids").alias("crc")).first()
    assert row.crc == zlib.crc32(bytes(row.ids))
