"""Licence labels against comparing every window of words with every template."""

import math
import random
import re

from panelseries.llm.licenses import NAMES, PHRASES, TEMPLATES, license_scan


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text)
    return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)


def plain(text):
    own, labels, places = words(text or ""), {}, []
    for phrase, label in PHRASES.items():
        for i in range(len(own)):
            if own[i:i + len(phrase.split())] == phrase.split():
                places.append((i, label))
                labels[label] = 1.0
    for label, notices in TEMPLATES.items():
        for notice in notices:
            wanted = set(words(notice))
            length = math.ceil(len(words(notice)) / 0.8)
            for i in range(len(own)):
                shared = wanted & set(own[i:i + length])
                if len(shared) / len(wanted) >= 0.8 and not {w for w in wanted - shared if w.encode() in NAMES}:
                    labels[label] = max(len(shared) / len(wanted), labels.get(label, 0.0))
    at = [i for i, _ in places]
    return (len(own), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places})),
            ",".join(sorted(labels)), round(max(labels.values(), default=0.0), 9))


def test_labels_equal_all_comparisons(spark):
    draw = random.Random(1)
    notices = [x for texts in TEMPLATES.values() for x in texts]
    texts = [None, "", "...", "MIT\nLicense", "MIT license, mit-LICENSE; the Apache License", "mit licenseé", "general public license"]
    for _ in range(150):
        line = [w for w in draw.choice(notices).split() if draw.random() > 0.15] + ["é1", "the", "of"] * draw.randrange(3)
        draw.shuffle(line)
        texts.append("some words before\n" + " ".join(line) + "\nand after")
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (*r[1:7], round(r.score, 9)) for r in license_scan(docs).collect()}
    assert got == {i: plain(x) for i, x in enumerate(texts)}
    assert 20 < sum(bool(x[5]) for x in got.values()) < 150
    assert license_scan(docs.limit(0)).count() == 0


WRAPPED = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy
        // of this software and associated documentation files (the "Software"), to deal""",
    "bsd": """Redistribution and use in source and binary forms, with or without
        # modification, are permitted provided that the following conditions are met:""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any
         * purpose with or without fee is hereby granted, provided that the above""",
    "mpl": """This Source Code Form is subject to the terms of the Mozilla Public
        License, v. 2.0. If a copy of the MPL was not distributed with this""",
}


def test_wrapped_notices_and_names(spark):
    texts = WRAPPED | {
        "bsd ": "Released under the BSD License", "apache": "Released under the Apache License 2.0",
        "mit ": "Released under the MIT License", "": "The report was released under the new rules, and a license is needed",
        " ": "Released " + "by many people " * 30 + "under the MIT and other terms of a License"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    assert {r.doc_id: r.labels for r in license_scan(docs).collect()} == {k: k.strip() for k in texts}
