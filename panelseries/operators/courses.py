"""Countries whose epidemics took a similar course.

Courses are compared by dynamic time warping: days of two courses are paired
in order, with a bounded shift, so that the squared differences add up to the
least.  Every country is compared with all others, in blocks of countries that
spread over the tasks.  Within a block, a bound that is cheap to compute
(Keogh 2002: how far a course leaves the band around the other) tells which
pairs cannot be among the nearest; only the others are aligned.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

import panelseries.operators.courses as _this_module

cloudpickle.register_pickle_by_value(_this_module)

COURSE_SCHEMA = "country_region string, course array<double>"


def warped(a: np.ndarray, b: np.ndarray, shift: int) -> np.ndarray:
    """Least sum of squared differences over all alignments of the columns of
    ``a`` with those of ``b`` that pair days at most ``shift`` apart.

    Cells are visited by i + j, all pairs at once.  Row ``shift + 1 + i - j``
    of ``best`` holds the latest cell of that diagonal; its neighbours hold
    those of the step before.
    """
    days, pairs = a.shape
    best = np.full((2 * shift + 3, pairs), np.inf)
    best[shift + 1] = 0
    for step in range(2 * days - 1):
        far = min(shift, step, 2 * (days - 1) - step)
        far -= (far - step) % 2
        i, j = (step - far) // 2, (step + far) // 2
        cost = a[i:j + 1] - b[i:j + 1][::-1]
        cost *= cost
        low, high = shift + 1 - far, shift + 1 + far
        before = np.minimum(best[low - 1:high:2], best[low + 1:high + 2:2])
        best[low:high + 1:2] = np.minimum(before, best[low:high + 1:2]) + cost
    return best[shift + 1]


def band(courses: np.ndarray, shift: int) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest value within ``shift`` days of each day."""
    edge = np.pad(courses, ((0, 0), (shift, shift)), mode="edge")
    near = np.lib.stride_tricks.sliding_window_view(edge, 2 * shift + 1, axis=1)
    return near.min(axis=2), near.max(axis=2)


def at_least(a: np.ndarray, b: np.ndarray, shift: int) -> np.ndarray:
    """Lower bounds of the warped distance of each row of ``a`` to each of ``b``:
    every day of ``a`` is paired with some day in the band around ``b``."""
    low, high = band(b, shift)
    return np.stack([((row - np.clip(row, low, high)) ** 2).sum(axis=1) for row in a])


def nearest(names: np.ndarray, courses: np.ndarray, other_names: np.ndarray, others: np.ndarray,
            shift: int, n: int) -> list[tuple[str, str, float]]:
    """All pairs that may be among the ``n`` nearest others of each course.

    The ``n`` most promising are aligned first; the rest only where their
    bound does not exceed the n-th distance found.
    """
    bounds = np.maximum(at_least(courses, others, shift), at_least(others, courses, shift).T)
    bounds[names[:, None] == other_names] = np.inf
    distances = np.full(bounds.shape, np.inf)

    def align(wanted: np.ndarray) -> None:
        i, j = np.nonzero(wanted & np.isfinite(bounds))
        if len(i):
            distances[i, j] = warped(courses[i].T.copy(), others[j].T.copy(), shift)

    first = np.zeros(bounds.shape, bool)
    np.put_along_axis(first, np.argsort(bounds, axis=1)[:, :n], True, axis=1)
    align(first)
    limit = np.sort(distances, axis=1)[:, min(n, len(others)) - 1, None]
    align(~first & (bounds <= limit * (1 + 1e-9)))
    i, j = np.nonzero(np.isfinite(distances))
    return list(zip(names[i], other_names[j], distances[i, j].tolist(), strict=True))


def standard_courses(national: DataFrame, window: int = 7) -> DataFrame:
    """Each country's smoothed new cases on all days of the table, scaled to mean
    0 and deviation 1; countries whose smoothed cases never change are left out."""
    daily = national.where("case_type = 'Confirmed' and date is not null")
    first, last = daily.agg(F.min("date")).scalar(), daily.agg(F.max("date")).scalar()
    rows = daily.select("country_region", F.date_diff("date", first).alias("day"),
                        (F.date_diff(last, first) + 1).alias("days"), "new_cases")

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(pdf["days"].iloc[0] + 1)
        total[pdf["day"].to_numpy() + 1] = pdf["new_cases"].fillna(0).clip(lower=0).to_numpy(float)
        total = total.cumsum()
        ends = np.arange(1, len(total))
        starts = np.maximum(ends - window, 0)
        course = (total[ends] - total[starts]) / (ends - starts)
        if course.min() == course.max():
            return pd.DataFrame(columns=["country_region", "course"], dtype=object)
        return pd.DataFrame({"country_region": pdf["country_region"].iloc[:1],
                             "course": [(course - course.mean()) / course.std()]})

    return rows.groupBy("country_region").applyInPandas(run, COURSE_SCHEMA)


def similar_courses(courses: DataFrame, blocks: int, shift: int = 28, n: int = 10) -> DataFrame:
    """The ``n`` countries with the most similar course to each one's, nearest
    first, ties by name.

    ``courses`` is best a stored table, as it is read twice.  It is dealt into
    ``blocks`` blocks; each task holds two of them.
    """
    dealt = courses.withColumn("block", F.pmod(F.xxhash64("country_region"), F.lit(blocks)).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    asking = dealt.select("country_region", "course", "block", every.alias("other"))
    asked = dealt.select("country_region", "course", F.col("block").alias("other"), every.alias("block"))

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            found = nearest(left["country_region"].to_numpy(), np.stack(left["course"]),
                            right["country_region"].to_numpy(), np.stack(right["course"]), shift, n)
        return pd.DataFrame(found, columns=["country_region", "similar_country", "distance"])

    # More partitions than pairs of blocks, so that few pairs share a task.
    tasks, keys = 2 * blocks * blocks + 1, ["block", "other"]
    pairs = (asking.repartition(tasks, *keys).groupBy(*keys)
             .cogroup(asked.repartition(tasks, *keys).groupBy(*keys))
             .applyInPandas(run, "country_region string, similar_country string, distance double"))
    order = Window.partitionBy("country_region").orderBy("distance", "similar_country")
    return (pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)
            .select("country_region", "rank", "similar_country", "distance"))
