"""The corpus pipeline keeps clean documents and applies every stage's decisions."""

import os

import pytest

import corpus_pipeline


def test_every_stage_takes_effect(spark, tmp_path):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    sentence = lambda k, n: " ".join(f"w{k}x{i}" for i in range(n)) + "."
    body = lambda k: "\n".join(sentence(f"{k}s{j}", 20) for j in range(6))
    passage, item = "\n".join(sentence(f"p{j}", 20) for j in range(3)), sentence("item", 14)
    texts = {1: body(1), 2: body(2), 3: body(2), 4: "short", 5: body(5) + "\n" + passage,
             6: body(6) + "\n" + passage, 7: body(7) + " " + item, 8: None}
    spark.createDataFrame([(i, x, "en", "s", 1, i) for i, x in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars long, row long") \
        .write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    rows = {r.doc_id: r.text for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert rows == {1: texts[1], 2: texts[2], 5: texts[5], 6: body(6) + "\n"}


def test_stages_accept_an_empty_table(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, empty, str(tmp_path)).columns == empty.columns
        assert stage(spark, empty, str(tmp_path)).count() == 0
