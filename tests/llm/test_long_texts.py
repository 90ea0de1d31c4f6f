"""Very long texts, endless white space, repeated rows and clashing column names, for every operator on documents."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from panelseries.llm.chat import format_turns, read_back
from panelseries.llm.decontaminate import decontamination_report
from panelseries.llm.language_model import score_documents
from panelseries.llm.licenses import license_scan
from panelseries.llm.quality import quality_rules
from panelseries.llm.simhash import near_duplicates
from panelseries.llm.spans import remove_repeated_passages
from panelseries.llm.suffixes import remove_repeated_strings

WORDS = 200_000
ITEM = "which river runs past the oldest mill in the northern valley town"


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(6)
    long = " ".join(f"w{draw.randrange(10**6)}" + "." * (i % 12 == 11) for i in range(WORDS))
    other = " ".join(f"v{draw.randrange(10**6)}" for i in range(WORDS))
    return {1: long, 2: long, 3: f"{other}\n{ITEM}\nMIT License", 4: "a" + " " * 1_000_000 + "b", 5: "x" * 1_000_000, 6: None}


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Document 3 stands in two equal rows."""
    rows = [(i, texts[i], "host", "own", 7) for i in (1, 2, 3, 3, 4, 5, 6)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, word string, content int").repartition(3).cache()


def by_id(df):
    rows = df.collect()
    assert sorted(r.doc_id for r in rows) == [1, 2, 3, 3, 4, 5, 6]
    return {r.doc_id: r for r in rows}


def test_measures(docs):
    got = by_id(quality_rules(docs))
    assert {i: (r.n_words, r.kept) for i, r in got.items()} == {
        1: (WORDS, True), 2: (WORDS, True), 3: (WORDS + 14, True), 4: (2, False), 5: (1, False), 6: (0, False)}
    assert got[5].word_chars == 1_000_000


def test_groups_and_passages(docs, texts):
    assert {i: r.component_id for i, r in by_id(near_duplicates(docs, shingle_words=4, max_bits=4)).items()} == {
        1: 1, 2: 1, 3: 3, 4: 4, 5: 5, 6: 6}
    left = {i: r.text for i, r in by_id(remove_repeated_passages(docs)).items()}
    assert left[2].strip() == "" and {i: left[i] for i in (1, 3, 4, 5, 6)} == {i: texts[i] for i in (1, 3, 4, 5, 6)}


def test_repeated_strings(docs, texts):
    got = by_id(remove_repeated_strings(docs, length=200))
    assert got[1].n_removed == got[1].n_bytes == len(texts[1]) == got[2].n_removed
    # White space and a single letter repeat themselves from one place to the next.
    assert (got[4].n_removed, got[5].n_removed, got[6].n_removed) == (1_000_000, 1_000_000, 0)
    assert got[4].kept_sha256 == hashlib.sha256(b"ab").hexdigest()


def test_benchmark_passages_and_notices(spark, docs):
    benchmark = spark.createDataFrame([(1, ITEM)], "item_id long, text string")
    got = by_id(decontamination_report(docs, benchmark))
    assert {i: r.n_hit for i, r in got.items()} == {1: 0, 2: 0, 3: 12, 4: 0, 5: 0, 6: 0}
    got = by_id(license_scan(docs))
    assert (got[3].labels, got[3].first_word, got[3].n_words) == ("mit", WORDS + 12, WORDS + 14)
    assert not any(r.labels for i, r in got.items() if i != 3)


def test_scores(docs):
    got = by_id(score_documents(docs, F.col("doc_id") == 2, states=2, passes=1))
    assert got[1].n_tokens == got[2].n_known == WORDS + 1 and got[1].train_tokens == 3 * WORDS + 2 * 14 + 3 + 6
    assert abs(got[1].score - got[2].score) < 1e-6 * abs(got[1].score)


def test_turns(spark, texts):
    """The turns are made up for the test."""
    turns = spark.createDataFrame([(1, 0, "user", texts[4]), (1, 1, "assistant", texts[3])],
                                  "conv_id long, turn int, role string, text string")
    [got] = read_back(format_turns(turns)).collect()
    assert got.loss_sha256 == hashlib.sha256(texts[3].encode()).hexdigest() and got.n_turns == 2
