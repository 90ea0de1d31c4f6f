"""Phases, repaired totals and clusterings against exhaustive or plain versions."""

from __future__ import annotations

import datetime as dt
import random
from itertools import combinations

import numpy as np
import pytest

from panelseries.operators.clusterings import clusterings, compare_clusterings, k_means
from panelseries.operators.phases import Lines, best_cuts, corrected_totals, growth_phases, never_falling

DAY = dt.date(2021, 3, 1)


def _error(x, y):
    return float(((np.polyval(np.polyfit(x, y, 1), x) - y) ** 2).sum()) if len(x) > 1 else 0.0


@pytest.mark.parametrize("seed", range(12))
def test_phases_equal_an_exhaustive_search(seed):
    draw = random.Random(seed)
    n = draw.randrange(3, 17)
    x = np.cumsum([draw.choice([1, 1, 2, 6]) for _ in range(n)]).astype(float)
    y = np.array([draw.choice([0, 3]) + abs(i - n / 2) * draw.random() for i in range(n)])

    def total(cuts):
        return sum(_error(x[a:b], y[a:b]) + 1 for a, b in zip(cuts, [*cuts[1:], n], strict=True))

    every = [(0, *c) for k in range(n // 3 + 1) for c in combinations(range(1, n), k)
             if all(b - a >= 3 for a, b in zip((0, *c), (*c, n), strict=True))] or [(0,)]
    assert total(best_cuts(x, y, 3, 1.0)) == pytest.approx(min(map(total, every)))


def test_dropped_beginnings_do_not_change_long_series():
    draw = np.random.default_rng(3)
    y = np.concatenate([np.linspace(0, 5, 70), np.linspace(5, 1, 50), np.full(60, 2.0)]) + draw.normal(0, .1, 180)
    x, lines, least = np.arange(180.0), None, [0.0]
    lines = Lines(x, y)
    for end in range(1, 181):
        least.append(min([least[a] + float(lines.fit(a, end)[0]) + 1 for a in range(end - 6)], default=np.inf))
    cuts = best_cuts(x, y, 7, 1.0)
    found = sum(float(lines.fit(a, b)[0]) + 1 for a, b in zip(cuts, [*cuts[1:], 180], strict=True))
    assert found == pytest.approx(least[180]) and len(cuts) >= 3


def test_steady_growth_is_one_phase(spark):
    rows = [("A", DAY + dt.timedelta(days=3 * i), float(np.expm1(0.03 * i))) for i in range(60)] + [("B", DAY, 4.0), ("B", DAY, None)]
    got = growth_phases(spark.createDataFrame(rows, "country_region string, date date, smoothed_new_cases double")).collect()
    found = {r.country_region: (r.phase_number, r.phase_start, r.reported_rows, round(r.growth_per_day, 9)) for r in got}
    assert len(got) == 2 and found == {"A": (1, DAY, 60, 0.01), "B": (1, DAY, 1, 0.0)}


def test_repaired_totals_never_fall(spark):
    rows = [("A", "Confirmed", DAY + dt.timedelta(days=i), v) for i, v in enumerate([1, 5, 3, None, 4, 9, 9, -2])]
    rows += [("A", "Active", DAY, 3), ("B", "Deaths", DAY, 7)]
    got = corrected_totals(spark.createDataFrame(rows, "country_region string, case_type string, date date, total_cases long")).collect()
    own = sorted((r for r in got if r.country_region == "A"), key=lambda r: r.date)
    mean = 16 / 3  # 9, 9 and -2 are pooled
    assert [r.corrected_total for r in own] == [1, 4, 4, 4, mean, mean, mean]
    assert [r.corrected_new_cases for r in own] == pytest.approx([None, 3, 0, 0, mean - 4, 0, 0])
    assert len(got) == 8
    draw = random.Random(1)
    values = np.array([draw.randrange(100) for _ in range(200)])
    fitted = never_falling(values)
    assert (np.diff(fitted) >= 0).all() and fitted.sum() == pytest.approx(values.sum())
    # Least squares over rising series: max over starts of the min over ends of all means.
    means = [max(min(values[a:b + 1].mean() for b in range(i, 200)) for a in range(i + 1)) for i in range(200)]
    assert fitted == pytest.approx(np.array(means))


def test_every_cluster_has_rows():
    points = np.array([[0.0], [0.0], [0.0], [1.0], [5.0]])
    for seed in range(20):
        assert sorted(set(k_means(points, 3, seed).tolist())) == [0, 1, 2]


def test_clusterings_are_measured_like_a_plain_calculation(spark):
    draw = np.random.default_rng(7)
    points = np.vstack([draw.normal(c, .3, (9, 2)) for c in ((0, 0), (4, 0), (0, 5))])
    rows = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(points)], "row long, x double, y double")
    assigned = clusterings(rows, ["x", "y"], [2, 3, 4]).join(rows, "row").cache()
    labels = {k: np.array([r.cluster for r in sorted(assigned.where(f"k = {k}").collect(), key=lambda r: r.row)]) for k in (2, 3, 4)}
    apart = np.sqrt(((points[:, None] - points) ** 2).sum(axis=2))
    for r in compare_clusterings(assigned, ["x", "y"]).collect():
        own, scores = labels[r.k], []
        for i in range(27):
            mates = (own == own[i]) & (np.arange(27) != i)
            a, b = apart[i][mates].mean() if mates.any() else 0, min(apart[i][own == c].mean() for c in set(own) - {own[i]})
            scores.append((b - a) / max(a, b) if mates.any() else 0)
        within = sum(((points[own == c] - points[own == c].mean(axis=0)) ** 2).sum() for c in range(r.k))
        assert (r.countries, r.smallest_cluster) == (27, np.bincount(own).min())
        assert [r.silhouette, r.within_cost, r.total_cost] == pytest.approx(
            [np.mean(scores), within, ((points - points.mean(axis=0)) ** 2).sum()])
    assert np.bincount(labels[3]).tolist() == [9, 9, 9]
