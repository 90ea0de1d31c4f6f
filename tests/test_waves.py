"""Wave matching equals a regular-expression scan of the trend labels."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from panelseries.operators.waves import (detect_waves, top_waves, wave_annotation_coverage,
                                         waves_with_annotations)

START = dt.date(2020, 3, 1)


def _flags_frame(spark, series: dict[str, tuple[str, list[float]]]):
    rows = []
    for country, (labels, values) in series.items():
        for i, (lab, v) in enumerate(zip(labels, values)):
            up = True if lab == "U" else (False if lab == "D" else None)
            down = True if lab == "D" else (False if lab == "U" else None)
            if lab == "F" and i % 2:
                up, down = False, False  # a tie: both flags false
            rows.append((country, START + dt.timedelta(days=i), v, up, down))
    return spark.createDataFrame(
        rows, "country_region string, date date, smoothed_new_cases double, "
              "is_up boolean, is_down boolean")


def _expected(labels: str, values: list[float]):
    """Brute force: Python's leftmost scan of '.U{3,}D{3,}' (greedy = longest here)."""
    out = []
    for n, m in enumerate(re.finditer(r".U{3,}D{3,}", labels), start=1):
        lo, hi = m.start(), m.end() - 1
        ups = [i for i in range(lo + 1, hi + 1) if labels[i] == "U"]
        peak = max(values[lo:hi + 1])
        out.append((n, START + dt.timedelta(days=lo + 1),
                    START + dt.timedelta(days=ups[-1]), START + dt.timedelta(days=hi),
                    int(peak + 0.5) if peak >= 0 else -int(-peak + 0.5)))
    return out


def _actual(df):
    return {c: sorted((r.wave_number, r.wave_start, r.peak_date, r.wave_end,
                       r.peak_smoothed_new_cases) for r in rows)
            for c, rows in _group(df.collect()).items()}


def _group(rows):
    out = {}
    for r in rows:
        out.setdefault(r.country_region, []).append(r)
    return out


def test_documented_label_strings(spark):
    cases = {
        "a": "FUUUDDD", "b": "FUUDDD", "c": "FUUUDD", "d": "FUUUFDDD",
        "e": "FUUUDDDUUUDDD", "f": "FUUUDDDUUUUDDD", "g": "FUUUDDDFUUUDDD",
        "h": "FUUUDDDUUUDDDUUUDDD",
    }
    series = {k: (s, [float(i) for i in range(len(s))]) for k, s in cases.items()}
    got = _actual(detect_waves(_flags_frame(spark, series)))
    spans = {k: [(w[1] - START).days - 1 for w in v] for k, v in got.items()}
    assert spans == {"a": [0], "e": [0], "f": [0, 7], "g": [0, 7], "h": [0, 12]}


def test_matches_regex_on_random_series(spark):
    rng = random.Random(7)
    series = {}
    for k in range(150):
        n = rng.randint(3, 80)
        body = "".join(rng.choice("UUUDDDF") for _ in range(n))
        if k % 3 == 0:  # long alternating stretches stress the anchor rule
            body = "".join(rng.choice(["UUU", "DDD", "UUUU", "DDDD", "F"]) for _ in range(n // 3))
        labels = "FFF" + body if k % 5 else body
        values = [round(rng.uniform(-5, 500), 1) for _ in labels]
        series[f"c{k:03d}"] = (labels, values)
    got = _actual(detect_waves(_flags_frame(spark, series)))
    want = {k: _expected(lab, vals) for k, (lab, vals) in series.items()}
    want = {k: v for k, v in want.items() if v}
    assert got == want


def test_top_waves_keeps_numbers(spark):
    df = spark.createDataFrame(
        [("x", i, START, START, START, p) for i, p in enumerate([5, 9, 9, 1, 7], start=1)],
        "country_region string, wave_number long, wave_start date, peak_date date, "
        "wave_end date, peak_smoothed_new_cases long")
    got = [r.wave_number for r in top_waves(df, n=3).orderBy("wave_number").collect()]
    assert got == [2, 3, 5]


def test_annotations_within_waves(spark):
    waves = spark.createDataFrame(
        [("x", 1, dt.date(2020, 3, 2), dt.date(2020, 3, 5)),
         ("x", 2, dt.date(2020, 3, 9), dt.date(2020, 3, 12))],
        "country_region string, wave_number long, wave_start date, wave_end date")
    notes = spark.createDataFrame(
        [("n1", "x", dt.date(2020, 3, 2), "edge start"), ("n2", "x", dt.date(2020, 3, 12), "edge end"),
         ("n3", "x", dt.date(2020, 3, 7), "between"), ("n4", "x", None, "no date"),
         ("n5", "X", dt.date(2020, 3, 3), "other case"), ("n6", "x", dt.date(2020, 3, 3), "inside")],
        "_id string, country_region string, date date, comment_text string")
    got = sorted((r._id, r.wave_number) for r in waves_with_annotations(waves, notes).collect())
    assert got == [("n1", 1), ("n2", 2), ("n6", 1)]


def test_wave_annotation_coverage(spark):
    waves = spark.createDataFrame(
        [("x", 1, dt.date(2020, 3, 2), dt.date(2020, 3, 5), 40),
         ("x", 2, dt.date(2020, 3, 9), dt.date(2020, 3, 12), 90),
         ("x", 3, dt.date(2020, 4, 1), dt.date(2020, 4, 9), 90),
         ("y", 1, dt.date(2020, 3, 1), dt.date(2020, 3, 3), 10)],
        "country_region string, wave_number long, wave_start date, wave_end date, "
        "peak_smoothed_new_cases long")
    notes = spark.createDataFrame(
        [("n1", "x", dt.date(2020, 3, 3), "a"), ("n2", "x", dt.date(2020, 3, 4), "b"),
         ("n3", "y", dt.date(2020, 3, 2), "c")],
        "_id string, country_region string, date date, comment_text string")
    got = {r.country_region: (r.waves, r.annotated_waves, r.annotated_share,
                              r.largest_unannotated_wave, r.largest_unannotated_peak)
           for r in wave_annotation_coverage(waves, notes).collect()}
    assert got == {"x": (3, 1, 1 / 3, 2, 90), "y": (1, 1, 1.0, None, None)}
