"""Similar courses against a plain alignment of every pair."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from panelseries.operators.courses import similar_courses, standard_courses, warped

DAY = dt.date(2021, 3, 1)


def _plain(a, b, shift):
    best = np.full((len(a) + 1, len(b) + 1), np.inf)
    best[0, 0] = 0
    for i in range(len(a)):
        for j in range(len(b)):
            if abs(i - j) <= shift:
                best[i + 1, j + 1] = (a[i] - b[j]) ** 2 + min(best[i, j], best[i, j + 1], best[i + 1, j])
    return best[-1, -1]


@pytest.mark.parametrize("days, shift", [(1, 3), (2, 3), (9, 0), (9, 2), (14, 3), (15, 40)])
def test_alignments_equal_a_plain_search(days, shift):
    draw = np.random.default_rng(days)
    a, b = draw.normal(size=(2, days, 6))
    expected = [_plain(a[:, k], b[:, k], shift) for k in range(6)]
    assert warped(a, b, shift) == pytest.approx(expected)
    assert (warped(a, b, shift) == warped(b, a, shift)).all()


def test_nearest_countries_equal_a_full_comparison(spark):
    draw = np.random.default_rng(5)
    rows, days = [], np.arange(60)
    for c in range(17):
        wave = 50 * np.exp(-((days - draw.integers(15, 45)) / draw.integers(4, 15)) ** 2) + draw.integers(0, 4, 60)
        rows += [(f"C{c:02d}", "Confirmed", DAY + dt.timedelta(days=int(d)), int(wave[d])) for d in days if d % 11 != c]
    rows += [(f"{r[0]} x9", *r[1:3], 9 * r[3]) for r in rows if r[0] == "C03"]
    rows += [("Silent", "Confirmed", DAY, None), ("Silent", "Confirmed", DAY + dt.timedelta(days=1), -5),
             ("Deadly", "Deaths", DAY - dt.timedelta(days=9), 5)]
    national = spark.createDataFrame(rows, "country_region string, case_type string, date date, new_cases long")
    courses = standard_courses(national).cache()
    known = {r.country_region: np.array(r.course) for r in courses.collect()}
    assert len(known) == 18 and all(len(c) == 60 for c in known.values())
    assert [known["C03"].mean(), known["C03"].std()] == pytest.approx([0, 1])
    got = {(r.country_region, r.rank): (r.similar_country, r.distance) for r in similar_courses(courses, 3, 7, 4).collect()}
    assert len(got) == 18 * 4 and got["C03", 1] == ("C03 x9", pytest.approx(0, abs=1e-12))
    for name, course in known.items():
        every = sorted((_plain(course, c, 7), other) for other, c in known.items() if other != name)
        assert [got[name, k][1] for k in range(1, 5)] == pytest.approx([d for d, _ in every[:4]], abs=1e-9)
        if not {"C03", "C03 x9"} & {other for _, other in every[:5]}:  # those two are equally near
            assert [got[name, k][0] for k in range(1, 5)] == [other for _, other in every[:4]]


def test_no_courses_give_no_rows(spark):
    national = spark.createDataFrame([], "country_region string, case_type string, date date, new_cases long")
    assert similar_courses(standard_courses(national), 1).collect() == []
