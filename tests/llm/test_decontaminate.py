"""Benchmark matches against a plain search of every window in every document."""

import hashlib
import random
import re

import pytest

from panelseries.llm.decontaminate import benchmark_matches, decontamination_report, without_benchmark


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)


def plain(docs, items):
    found = {}
    for d, text in docs.items():
        own, hit, seen = words(text), set(), set()
        for i, item in items.items():
            parts = words(item)
            for a in range(max(1, len(parts) - 9)) if parts else ():
                window = parts[a:a + 10]
                for b in range(len(own) - len(window) + 1):
                    if own[b:b + len(window)] == window:
                        hit |= set(range(b, b + len(window)))
                        seen.add(str(i))
        found[d] = (len(own), len(hit), len(seen), hashlib.sha256(",".join(sorted(seen)).encode()).hexdigest(), bool(hit))
    return found


@pytest.fixture(scope="module")
def tables():
    draw = random.Random(2)
    text = lambda n: " ".join(draw.choice(["the", "of", "É", *(f"w{draw.randrange(300)}" for _ in range(3))]) for _ in range(n))
    items = {i: text(draw.randrange(8, 30)) for i in range(12)} | {20: "The of!", 21: "", 22: None, 23: "?", 24: "the the"}
    docs = {i: text(40) for i in range(30)} | {100: None, 101: "", 102: "...", 103: "THE of", 104: "the the the the"}
    for i in range(12):
        part = items[i].split()[draw.randrange(4):]
        docs[200 + i] = f"{text(5)}, {'; '.join(part).upper().replace('É', 'É')}. {text(5)}"
    return docs, items


def test_report_equals_a_plain_search(spark, tables):
    docs, items = tables
    table = spark.createDataFrame([(i, x, "own") for i, x in docs.items()], "doc_id long, text string, words string")
    benchmark = spark.createDataFrame([(i, x, "own") for i, x in items.items()], "item_id long, text string, window string")
    rows = {r.doc_id: r for r in decontamination_report(table, benchmark).collect()}
    want = plain(docs, items)
    assert {i: tuple(r)[1:6] for i, r in rows.items()} == want
    assert all(r.n_near_items >= r.n_items for r in rows.values())
    clean = without_benchmark(table, benchmark)
    assert clean.columns == table.columns
    assert {r.doc_id for r in clean.collect()} == {i for i, x in want.items() if not x[4]}
    assert decontamination_report(table.limit(0), benchmark).count() == 0
    assert not any(r.contaminated for r in decontamination_report(table, benchmark.limit(0)).collect())


def test_near_matches_allow_two_missing_words(spark):
    item = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
    docs = {1: item, 2: item.replace("beta", "x").replace("zeta", "y"), 3: item.replace("beta", "in between beta"),
            4: item.replace("beta", "x").replace("zeta", "y").replace("iota", "z")}
    found = benchmark_matches(spark.createDataFrame(list(docs.items()), "doc_id long, text string"),
                              spark.createDataFrame([(7, item)], "item_id long, text string"))
    kinds = {}
    for r in found.collect():
        kinds[r.doc_id] = kinds.get(r.doc_id, False) or r.exact
    assert kinds == {1: True, 2: False, 3: False}
