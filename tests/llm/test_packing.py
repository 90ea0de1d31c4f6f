"""Packed rows give back every document, and packing is best fit, longest first."""

import os
import random

import numpy as np
import pytest

from panelseries.llm.packing import RANKS, encoding, pack, pack_documents


def plain_pack(sizes, length):
    rows = []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        fits = [r for r in rows if r[0] >= sizes[i]]
        if not fits:
            rows.append([length, []])
        row = min(fits, key=lambda r: r[0]) if fits else rows[-1]
        row[0] -= sizes[i]
        row[1].append(i)
    return sorted(r[0] for r in rows)


@pytest.mark.parametrize("length", [1, 7, 64, 100])
def test_free_places_equal_a_plain_search(length):
    draw = random.Random(length)
    for _ in range(50):
        sizes = [draw.randrange(1, length + 1) for _ in range(draw.randrange(60))]
        rows = pack(sizes, length)
        assert sorted(i for r in rows for i in r) == list(range(len(sizes)))
        assert sorted(length - sum(sizes[i] for i in r) for r in rows) == plain_pack(sizes, length)


def test_documents_come_back(spark):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    texts = [None, "", "a", "é 日本 🙂", *(f"text {i} " * i for i in range(60)), "very long " * 20_000,
             "a" + " " * 1_000_000 + "b\n" + "\t\n" * 100_000]
    docs = spark.createDataFrame([(i, x, "own") for i, x in enumerate(texts)], "doc_id long, text string, ids string")
    file = os.path.join(folder, RANKS)
    rows = pack_documents(docs, file, length=128, group_tokens=5000).collect()
    parts = {}
    for r in rows:
        ids, positions = (np.frombuffer(x, "<u2").tolist() for x in (r.ids, r.positions))
        assert len(ids) == len(positions) == 128 and r.segment_ends[0] == 0 and r.segment_ends[-1] == r.n_tokens
        for doc, offset, a, b in zip(r.doc_ids, r.doc_offsets, r.segment_ends, r.segment_ends[1:], strict=False):
            assert positions[a:b] == list(range(b - a))
            parts.setdefault(doc, []).append((offset, ids[a:b]))
    with open(file, "rb") as f:
        decoder = encoding(f.read())
    found = {d: decoder.decode([t for _, ids in sorted(p) for t in ids][:-1]) for d, p in parts.items()}
    assert found == {i: x for i, x in enumerate(texts) if x is not None}
    assert pack_documents(docs.limit(0), file).count() == 0
