"""Licence notices in documents: known phrases, and runs of words that hold
most of a notice's words.

The second is an exact set-similarity join of all word windows with the
templates.  A window is as long as a template would be that makes up the
required share of it, and runs across line breaks, as notices are wrapped.
A template's distinct words are ordered from the rarest in the corpus to the
most frequent.  A window that holds the required share of them must hold one
of the first few (prefix filter) and enough of them in all, repeats included
(count filter).  Windows that pass are compared in full; they must also hold
the name of the licence, if the template has one.

Null and empty texts have no words and no labels; rows that repeat an id are
labelled one by one.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelseries.llm.text import BYTE_VALUES, LOWER, PUNCTUATION, Block, blocks, span_hashes

#: Phrases that name a licence by themselves.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Usual notices of common licences, by label.
TEMPLATES = {
    "apache": ["Licensed under the Apache License, Version 2.0"],
    "bsd": ["Released under the BSD License",
            "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"],
    "cc": ["Licensed under CC BY 4.0", "Licensed under CC BY-NC 4.0", "Licensed under CC BY-SA 4.0",
           "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"],
    "isc": ["Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
            "is hereby granted"],
    "mit": ["Released under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    "unlicense": ["This is free and unencumbered software released into the public domain"],
}

#: Words that tell one licence from another; a notice without its own is another's.
NAMES = {b"apache", b"bsd", b"cc", b"creative", b"gnu", b"mit", b"mozilla"}

_WORD = re.compile(b"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased (A-Z) runs of letters, digits and non-ASCII bytes."""
    return _WORD.findall(text.translate(LOWER.tobytes()))


def _hashes(words: list[bytes]) -> np.ndarray:
    block = Block(0, [b" ".join(words)])
    return span_hashes(BYTE_VALUES[block.data], *block.words())


def word_frequencies(docs: DataFrame, words: list[bytes]) -> dict[bytes, int]:
    """In how many lines of all documents each of a few words stands."""
    order = np.argsort(_hashes(words))
    known = _hashes(words)[order]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(known), np.int64)
        for batch in batches:
            for block in blocks(batch["text"]):
                start, end = block.words(PUNCTUATION)
                found = span_hashes(BYTE_VALUES[LOWER[block.data]], start, end)
                at = np.minimum(np.searchsorted(known, found), len(known) - 1)
                hit = np.flatnonzero(known[at] == found)
                line = np.searchsorted(np.flatnonzero(block.data == 10), start[hit])
                pairs = np.unique(line * len(known) + at[hit])
                counts += np.bincount(pairs % len(known), minlength=len(known))
        yield pa.RecordBatch.from_pydict({"word": pa.array(order), "n": pa.array(counts)})

    rows = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(run, "word long, n long")
    found = {r["word"]: r["n"] for r in rows.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return {w: found.get(i, 0) for i, w in enumerate(words)}


class Templates:
    """Notices prepared for the join: which known words each one holds, which
    of them are its prefix and its names, and the length of its windows."""

    def __init__(self, templates: Mapping[str, list[str]], threshold: float, frequency: Mapping[bytes, int]):
        known = list(frequency)
        hashes = _hashes(known)
        self.hashes = np.sort(hashes)
        number = dict(zip(known, np.searchsorted(self.hashes, hashes).tolist(), strict=True))
        self.notices = []
        for label, texts in templates.items():
            for text in texts:
                every = words_of(text.encode())
                words = sorted(set(every), key=lambda w: (frequency[w], w))
                needed = math.ceil(threshold * len(words) - 1e-9)
                holds, prefix = np.zeros((2, len(known)), bool)
                holds[[number[w] for w in words]] = True
                prefix[[number[w] for w in words[:len(words) - needed + 1]]] = True
                names = {number[w] for w in words if w in NAMES}
                self.notices.append((label, holds, prefix, names, needed, math.ceil(len(every) / threshold - 1e-9)))

    def matches(self, words: np.ndarray, owner: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, str, float]]:
        """(text, label, share of the template) of the windows that hold a notice."""
        number = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        places = np.flatnonzero(self.hashes[number] == words)
        number = number[places]
        for label, holds, prefix, names, needed, length in self.notices:
            rare = places[prefix[number]]
            if not len(rare):
                continue
            own = holds[number]
            at, which = places[own], number[own]
            stop = np.minimum(at + length, bounds[owner[at] + 1])
            until = np.searchsorted(at, stop)
            likely = ((until - np.arange(len(at)) >= needed)
                      & (np.searchsorted(rare, stop) > np.searchsorted(rare, at)))
            for i in np.flatnonzero(likely).tolist():
                shared = set(which[i:until[i]].tolist())
                if len(shared) >= needed and names <= shared:
                    yield int(owner[at[i]]), label, len(shared) / int(holds.sum())


def _scan(block: Block, phrases: list[tuple[np.ndarray, str]], templates: Templates) -> list[tuple]:
    start, end = block.words(PUNCTUATION)
    owner, bounds = block.owner(start)
    words = span_hashes(BYTE_VALUES[LOWER[block.data]], start, end)
    places = [[] for _ in block.texts]
    labels = [{} for _ in block.texts]
    base = [set() for _ in block.texts]
    for phrase, label in phrases:
        at = np.flatnonzero(words == phrase[0])
        at = at[at + len(phrase) <= len(words)]
        for k in range(1, len(phrase)):
            at = at[words[at + k] == phrase[k]]
        for i in at[owner[at] == owner[at + len(phrase) - 1]].tolist():
            places[owner[i]].append(i - int(bounds[owner[i]]))
            base[owner[i]].add(label)
            labels[owner[i]][label] = 1.0
    for doc, label, share in templates.matches(words, owner, bounds):
        labels[doc][label] = max(share, labels[doc].get(label, 0.0))
    return [(int(bounds[i + 1] - bounds[i]), len(p), min(p, default=None), max(p, default=None),
             ",".join(sorted(base[i])), ",".join(sorted(labels[i])), max(labels[i].values(), default=0.0))
            for i, p in enumerate(places)]


def license_scan(docs: DataFrame, templates: Mapping[str, list[str]] | None = None,
                 phrases: Mapping[str, str] | None = None, threshold: float = 0.8) -> DataFrame:
    """One row per document: words, places of known phrases (number, first and
    last word), their labels, all labels and the largest share of a phrase or
    template that was found."""
    templates, phrases = templates or TEMPLATES, phrases or PHRASES
    words = sorted({w for texts in templates.values() for x in texts for w in words_of(x.encode())})
    ready = Templates(templates, threshold, word_frequencies(docs, words))
    searched = [(_hashes(words_of(p.encode())), label) for p, label in phrases.items()]
    columns = [("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
               ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [r for block in blocks(batch["text"]) for r in _scan(block, searched, ready)]
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"]} | {
                name: pa.array([r[i] for r in rows], kind) for i, (name, kind) in enumerate(columns)})

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_words long, n_base long, "
                                "first_word long, last_word long, base_labels string, labels string, score double")
