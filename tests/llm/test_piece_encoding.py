"""SentencePiece ids and texts against the library's own."""

from __future__ import annotations

import os
import random

import pytest
from corpus_rows import documents, odd_texts
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from buyerlens.llm.piece_encoding import PieceEncoder, decode_pieces, encode_pieces


@pytest.fixture(scope="module")
def model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def test_whole_texts_encode_and_decode_as_the_library_does(spark, model):
    # Invented texts; the last ones mix blanks, marks, characters without a piece and names of special pieces.
    chance = random.Random(5)
    signs = ["  ", " ", "▁", "\n", "\t", "a", "the", "ing", "TH", "9", ".", "é", "漢", "字", "🙂", "<s>", "</s>", "<0x0A>", "\x00"]
    texts = odd_texts() + [" " * n + "a" + " " * n for n in range(40)] + [
        "".join(chance.choices(signs, k=chance.randint(1, 40))) for _ in range(2000)]
    library = SentencePieceProcessor(model_proto=model)
    docs = documents(spark, texts).withColumn("tokens", F.lit("clash"))
    encoded = encode_pieces(docs, model)
    found = {r.doc_id: r.tokens for r in encoded.collect()}
    expected = {i: library.encode(t or "", add_eos=True) for i, t in enumerate(texts)}
    assert found == expected
    decoded = {r.doc_id: (r.text, r.label) for r in decode_pieces(encoded, model).collect()}
    assert decoded == {i: (library.decode(ids), "clash") for i, ids in expected.items()}


def test_empty_table_and_lists(spark, model):
    docs = documents(spark, ["a"])
    assert encode_pieces(docs.where("false"), model).collect() == []
    ids = spark.createDataFrame([(None,), ([],), ([2],)], "tokens array<int>")
    assert [r.text for r in decode_pieces(ids, model).collect()] == ["", "", ""]


def test_memory_bounds_do_not_change_results(model, monkeypatch):
    import pyarrow as pa

    encoder = PieceEncoder(model)
    texts = pa.array([t for t in odd_texts() if t])
    before = encoder.encode(texts)
    monkeypatch.setattr("buyerlens.llm.piece_encoding.MAX_WORDS", 0)
    monkeypatch.setattr("buyerlens.llm.piece_encoding.MAX_PAIRS", 0)
    assert encoder.encode(texts) == before == encoder.encode(texts)
