"""Likelihoods against a sum over all state paths; training must help on held-out texts."""

import itertools
import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from panelseries.llm.language_model import Model, expected_counts, log10_likelihood, score_documents


def small_model():
    draw = np.random.default_rng(4)
    norm = lambda x, axis: x / x.sum(axis=axis, keepdims=True)
    return Model(norm(draw.random(3), 0), norm(draw.random((3, 3)), 1), norm(draw.random((5, 3)), 0))


def paths(model, seen):
    for states in itertools.product(range(3), repeat=len(seen)):
        p = model.start[states[0]] * model.emit[seen[0], states[0]]
        for t in range(1, len(seen)):
            p *= model.move[states[t - 1], states[t]] * model.emit[seen[t], states[t]]
        yield states, p


def test_likelihood_and_counts_equal_sums_over_all_paths():
    model, texts = small_model(), [[0], [4, 4, 1], [2, 0, 3, 1, 1, 0], [1, 2]]
    data, bounds = np.array(sum(texts, []), np.uint8), np.cumsum([0, *map(len, texts)])
    likelihood = [sum(p for _, p in paths(model, x)) for x in texts]
    assert np.allclose(log10_likelihood(model, data, bounds), np.log10(likelihood))
    start, moves, emitted = np.zeros(3), np.zeros((3, 3)), np.zeros((5, 3))
    for seen, total in zip(texts, likelihood, strict=True):
        for states, p in paths(model, seen):
            start[states[0]] += p / total
            for a, b in itertools.pairwise(states):
                moves[a, b] += p / total
            for s, k in zip(states, seen, strict=True):
                emitted[k, s] += p / total
    for stretch in (1, 2, 4, 256):
        got = expected_counts(model, data, bounds, stretch)
        assert np.allclose(got, np.concatenate([start, moves.ravel(), emitted.ravel()]))


def test_cuts_do_not_change_the_counts_of_long_texts():
    model, draw = small_model(), np.random.default_rng(5)
    data, bounds = draw.integers(0, 5, 30_000).astype(np.uint8), np.array([0, 1, 257, 20_000, 20_512, 30_000])
    whole = expected_counts(model, data, bounds, 30_000)
    assert np.allclose(expected_counts(model, data, bounds), whole)
    assert np.isclose(whole[:3].sum(), 5) and np.isclose(whole[3:12].sum(), 29_995) and np.isclose(whole[12:].sum(), 30_000)


def test_scores(spark):
    draw = random.Random(3)
    languages = [[f"{a}{b}" for a in "bcdfg" for b in ends] for ends in (("an", "en", "in"), ("ok", "uk", "ek"), ("ais", "ois", "uis"))]
    texts = [" ".join(draw.choice(languages[i % 3]) for _ in range(40)).title() for i in range(300)] + [None, "", "unseen words"]
    docs = spark.createDataFrame([(i, x, "own") for i, x in enumerate(texts)], "doc_id long, text string, word string")
    rows = {r.doc_id: r for r in score_documents(docs, F.col("doc_id") % 7 == 2, states=4, frequent_share=0.03).collect()}
    counts = Counter(w for i, x in enumerate(texts) if i % 7 != 2 for w in [*(x or "").lower().split(), "\n"])
    total = sum(counts.values())
    for i, x in enumerate(texts):
        own = [*(x or "").lower().split(), "\n"]
        base = sum(math.log10((counts[w] + 1) / (total + len(counts) + 1)) for w in own)
        r = rows[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i % 7 == 2, len(own), sum(w in counts for w in own), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
    held = [r for r in rows.values() if r.held_out]
    assert sum(r.score for r in held) > 0.85 * sum(r.base_score for r in held)
    assert score_documents(docs.limit(0), F.lit(False)).count() == 0
