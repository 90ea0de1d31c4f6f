"""The similarity join against all pairs compared one by one."""

import random
import re

import pytest

from panelseries.llm.jaccard import similar_documents


def plain_set(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_groups(sets, percent=80):
    group = {i: i for i in sets}
    links = [(i, j) for i, x in sets.items() for j, y in sets.items()
             if i < j and x and y and 100 * len(x & y) >= percent * len(x | y)]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            low = min(group[i], group[j])
            changed |= group[i] != low or group[j] != low
            group[i] = group[j] = low
    return group


@pytest.fixture(scope="module")
def texts():
    """Made-up families of edited copies, pages under a common passage, and odd texts."""
    draw, rows = random.Random(3), {}
    passage = [f"Common{i}" for i in range(40)]
    for family in range(14):
        words = [f"É{draw.randrange(9999)}Ab" for _ in range(draw.choice([6, 20, 60, 300]))]
        for copy in range(14):
            changed = [w if draw.random() > 0.004 * copy else "new" for w in words]
            rows[family * 100 + copy] = " \n".join(changed[:len(changed) - copy // 3])
    for i in range(60):
        rows[3000 + i] = " ".join(passage + [f"w{i}x{k}" for k in range(30)])
    return rows | {5000: None, 5001: "", 5002: " \t", 5003: "one", 5004: "One", 5005: "a b c d e", 5006: "a b c d",
                   5007: "A b c d", 5008: "x y " * 50_000, 5009: "x y " * 49_000}


def test_groups_equal_all_pairs(spark, texts):
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    sets = {i: plain_set(x) for i, x in texts.items()}
    groups = plain_groups(sets)
    for common in (100, 5):
        got = similar_documents(docs, common_documents=common).collect()
        assert len(got) == len(texts)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), groups[i]) for i in texts}
    assert 14 < len(set(groups.values())) < len(texts) - 60


def test_a_chain_of_near_copies_is_one_group(spark):
    """Each text drops words that the one before has; only neighbours link."""
    words = [f"w{i}" for i in range(400)]
    rows = {i: " ".join(words[12 * i:12 * i + 200]) for i in range(16)}
    sets = {i: plain_set(x) for i, x in rows.items()}
    assert 100 * len(sets[0] & sets[3]) < 80 * len(sets[0] | sets[3])
    got = similar_documents(spark.createDataFrame(list(rows.items()), "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0}


def test_repeated_rows_and_extra_columns(spark):
    rows = [(3, "same text here now ok", "a"), (1, "same text here now ok", None), (2, "other words stand in this", "b")]
    docs = spark.createDataFrame([*rows, rows[1]], "doc_id long, text string, n string")
    got = sorted(tuple(r) for r in similar_documents(docs).collect())
    assert got == [(1, 1, 1), (1, 1, 1), (2, 1, 2), (3, 1, 1)]
    assert similar_documents(docs.limit(0)).count() == 0
