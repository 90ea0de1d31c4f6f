"""Near-duplicate groups against all pairs compared one by one."""

import random
import re

import pytest
import xxhash

from panelseries.llm.components import components
from panelseries.llm.simhash import near_duplicates, one_of_each_group


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(bits):
    group = {i: i for i in bits}
    changed = True
    while changed:
        changed = False
        for i in bits:
            for j in bits:
                if (bits[i] ^ bits[j]).bit_count() <= 4 and group[j] < group[i]:
                    group[i], changed = group[j], True
    return group


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(5)
    rows = {}
    for family in range(12):
        words = [f"É{draw.randrange(9999)}Ab" for _ in range(200)]
        for copy in range(12):
            changed = [w if draw.random() > 0.002 * copy else "new" for w in words]
            rows[family * 100 + copy] = " \n".join(changed)
    return rows | {5000: None, 5001: "", 5002: " \t", 5003: "one", 5004: "One", 5005: "a b c d e"}


def test_groups_equal_all_pairs(spark, texts):
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    bits = {i: plain_fingerprint(x) for i, x in texts.items()}
    groups = plain_groups(bits)
    got = near_duplicates(docs).collect()
    assert len(got) == len(texts)
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == \
        {i: (f"{bits[i]:016x}", groups[i]) for i in texts}
    assert 12 < len(set(groups.values())) < len(texts) - 20


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "same text here now", "a"), (1, "same text here now", None), (2, "other words stand in this", "b")]
    docs = spark.createDataFrame([*rows, rows[1]], "doc_id long, text string, bits string")
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 1, 2]
    assert one_of_each_group(docs.limit(0)).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    path = [(i, i + 1) for i in range(100, 160)]
    star = [(7, i) for i in range(1000, 1100)]
    links = spark.createDataFrame([*path, *star, (5, 5), (1000, 7)], "a long, b long")
    got = {r.node: r.component for r in components(links).collect()}
    assert got == {i: 100 for i in range(100, 161)} | {i: 7 for i in [7, *range(1000, 1100)]}


def test_close_fingerprints_of_different_roots_meet(spark, monkeypatch):
    # Made up: fingerprints that share most of their bits, so that blocks hold
    # several groups, some of which a few links join.
    draw = random.Random(9)
    centres = [draw.getrandbits(64)]
    centres += [centres[0] ^ sum(1 << draw.randrange(20) for _ in range(draw.randrange(3, 12))) for _ in range(150)]
    bits = {i: b for i, b in enumerate(dict.fromkeys(centres))}
    signed = [(i, b - (1 << 64) if b >> 63 else b) for i, b in bits.items()]
    rows = spark.createDataFrame(signed, "doc_id long, bits long")
    monkeypatch.setattr("panelseries.llm.simhash.fingerprints", lambda docs, words: docs)
    got = {r.doc_id: r.component_id for r in near_duplicates(rows).collect()}
    groups = plain_groups(bits)
    assert got == groups and 1 < len(set(groups.values())) < len(groups)
