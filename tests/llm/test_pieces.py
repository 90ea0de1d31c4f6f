"""Piece ids equal the reference encoder's, and texts come back exactly."""

import os
import random

import pytest
import sentencepiece

from panelseries.llm.pieces import MODEL, Transducer, encode_documents


@pytest.fixture(scope="module")
def model():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, MODEL)


def made_up_texts():
    draw = random.Random(1)
    letters = "ab eé\n.,thing 0日🙂"
    odd = ["", " ", "  a  b ", "\n", "aaaaaaaaaa bbbbb", "\t x", "<s> </s> <0x41>", "hello    world", " ½ ﬁ", "\x00a\r\n"]
    return odd + ["".join(draw.choice(letters) for _ in range(draw.randrange(60))) for _ in range(1500)]


def test_ids_equal_the_reference_encoder(model):
    source = sentencepiece.SentencePieceProcessor(model_file=model)
    with open(model, "rb") as f:
        own = Transducer(f.read(), remembered=50)
    for text in made_up_texts():
        ids = own.encode(text)
        assert ids.tolist() == source.encode(text), text
        assert own.decode(ids) == text
    assert own.decode(own.encode("a ▁b")) == "a ▁b"  # the space mark itself is written as bytes


def test_remembered_words_stop_growing(model):
    with open(model, "rb") as f:
        own = Transducer(f.read(), remembered=100)
    for i in range(2000):
        own.encode(f"w{i} x{i * 7919}")
    assert len(own.words) <= 200 and len(own.joins) <= 800


def test_documents_round_trip(spark, model):
    texts = [None, *made_up_texts()[:40], "long text " * 30_000]
    docs = spark.createDataFrame([(i, x, "own") for i, x in enumerate(texts)], "doc_id long, text string, ids string")
    rows = {r.doc_id: r for r in encode_documents(docs, model).collect()}
    assert [rows[i].text for i in range(len(texts))] == texts
    assert rows[0].ids is None and all(len(r.ids or []) == r.n_ids for r in rows.values())
    assert encode_documents(docs.limit(0), model).count() == 0
