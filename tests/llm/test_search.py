"""Ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from panelseries.llm import search
from panelseries.llm.search import ranked_documents

TERM = "[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+"


def plain_ranking(docs, items, top=10):
    terms = lambda x: re.findall(TERM, re.sub("[A-Z]", lambda m: m[0].lower(), x or ""))
    counts = [(i, Counter(terms(x))) for i, x in docs if terms(x)]
    n_docs, length = len(counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    found = set()
    for item, text in items:
        scores = []
        for doc, c in counts:
            m = 10 + 90 * c.total() * n_docs // length
            scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                                * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in set(terms(text))), doc))
        found |= {(item, rank, doc, -s) for rank, (s, doc) in enumerate(sorted(scores)[:top], 1) if s}
    return found


@pytest.fixture(scope="module")
def corpus():
    """Made-up texts over a vocabulary of very common to very rare words."""
    draw = random.Random(11)
    word = lambda: f"É{int(draw.paretovariate(0.7))}a"
    docs = [(i, " ".join(word() for _ in range(draw.choice([1, 5, 40, 200])))) for i in range(400)]
    docs += [(1000 + i, docs[7][1]) for i in range(30)] + [(500, None), (501, ""), (502, "?!"), (503, "1a " * 100_000)]
    items = [(i, " ".join(word() for _ in range(12))) for i in range(25)] + [(90, None), (91, "..."), (92, "unheard of")]
    return docs, [*items, (93, docs[7][1])]


@pytest.mark.parametrize("block_terms", [2_000_000, 60])
def test_ranking_equals_scoring_everything(spark, corpus, monkeypatch, block_terms):
    monkeypatch.setattr(search, "OWNED_SHARES", (0.01, 0.1, 1.0))
    docs, items = corpus
    got = ranked_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                           spark.createDataFrame(items, "item_id long, text string"), block_terms=block_terms).collect()
    assert {tuple(r) for r in got} == plain_ranking(docs, items) and len(got) > 250


def test_repeated_rows_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b", 0), (1, "a b", 0), (2, "b c", 1), (3, "d", 2)], "doc_id long, text string, score int")
    items = spark.createDataFrame([("x", "a", 1), ("x", "c A", 1)], "item_id string, text string, rank int")
    got = sorted((r.item_id, r.rank, r.doc_id) for r in ranked_documents(docs, items).collect())
    assert got == [("x", 1, 2), ("x", 2, 1), ("x", 3, 1)]
    assert ranked_documents(docs.limit(0), items).count() == 0
    assert ranked_documents(docs, items.limit(0)).count() == 0
