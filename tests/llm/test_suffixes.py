"""Repeated strings against a plain search over all windows."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from panelseries.llm import suffixes
from panelseries.llm.suffixes import remove_repeated_strings, suffix_array


@pytest.mark.parametrize("packed", [suffixes.PACKED, 0])
def test_suffixes_are_in_order(monkeypatch, packed):
    monkeypatch.setattr(suffixes, "PACKED", packed)
    draw = random.Random(1)
    for n in [0, 1, 2, 3, 4, 5, 6, 7, 8, 9, 10, *range(11, 200, 7)]:
        for letters in (1, 2, 30):
            text = [draw.randrange(1, letters + 1) for _ in range(n)]
            assert suffix_array(np.array(text, np.int64)).tolist() == sorted(range(n), key=lambda i: text[i:])


def plain(texts, length):
    data = [(x or "").encode() for x in texts]
    count = Counter(x[i:i + length] for x in data for i in range(len(x) - length + 1))
    rows = []
    for x in data:
        gone = [False] * len(x)
        for i in range(len(x) - length + 1):
            if count[x[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        left = bytes(b for b, g in zip(x, gone, strict=True) if not g)
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        rows.append((len(x), sum(gone), runs, hashlib.sha256(left).hexdigest()))
    return rows


@pytest.mark.parametrize("length, group_bytes", [(40, 1 << 21), (200, 1 << 21), (40, 500), (200, 0)])
def test_removed_bytes_equal_a_plain_search(spark, length, group_bytes):
    draw = random.Random(length)
    text = lambda n: "".join(draw.choice("abcdé \n") for _ in range(n))
    passages = [text(length + k) for k in (-20, -3, 0, 1, 30, 300)]
    texts = [text(draw.randrange(300)) + draw.choice(passages) + text(draw.randrange(200)) + draw.choice(passages)
             for _ in range(60)]
    texts += [None, "", "a" * 700, "a" * length, "ab" * 400, texts[0], passages[4], text(length), text(5000)]
    docs = spark.createDataFrame([(i, x, "own") for i, x in enumerate(texts)] + [(70, texts[1], "own")] * 2,
                                 "doc_id long, text string, document string")
    got = {r.doc_id: tuple(r)[1:5] for r in remove_repeated_strings(docs, length, group_bytes).collect()}
    want = plain([*texts, texts[1], texts[1]], length)
    for i in range(len(texts)):
        assert got[i] == want[i], i
    assert got[70] == want[-1]
    assert remove_repeated_strings(docs.limit(0), length).count() == 0
