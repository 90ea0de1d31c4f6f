"""Fits over whole series: phases of steady growth, and totals that never fall.

Spark groups the series by key and each group, at most one row per day, is
fitted in NumPy; the work spreads over the keys.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import panelseries.operators.phases as _this_module

cloudpickle.register_pickle_by_value(_this_module)


class Lines:
    """Least-squares lines through any stretch of a series, from running sums."""

    def __init__(self, x: np.ndarray, y: np.ndarray):
        x, y = x - x.mean(), y - y.mean()
        self.sums = np.zeros((6, len(x) + 1))
        np.cumsum([np.ones(len(x)), x, y, x * x, x * y, y * y], axis=1, out=self.sums[:, 1:])

    def fit(self, a: np.ndarray | int, b: int) -> tuple[np.ndarray, np.ndarray]:
        """Squared error and slope of the line through rows ``a`` to ``b - 1``."""
        n, x, y, xx, xy, yy = self.sums[:, b].reshape(6, *[1] * np.ndim(a)) - self.sums[:, a]
        xx, xy, yy = xx - x * x / n, xy - x * y / n, yy - y * y / n
        slope = np.divide(xy, xx, out=np.zeros_like(xy), where=n > 1)
        return np.maximum(yy - slope * xy, 0), slope


def best_cuts(x: np.ndarray, y: np.ndarray, min_rows: int, penalty: float) -> list[int]:
    """Where the phases begin in the cut with the least total error plus
    ``penalty`` per phase, each phase having ``min_rows`` rows.

    Dynamic programming over the end of the last phase.  A beginning that is
    worse than starting anew, even before paying for a new phase, stays worse
    and is dropped once a phase fits behind that point.
    """
    n, lines = len(y), Lines(x, y)
    if n < 2 * min_rows:
        return [0]
    least, begins = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    least[0] = 0
    useful = np.full(n + 1, n + 1)  # ends up to which a beginning may matter
    for end in range(min_rows, n + 1):
        starts = np.arange(end - min_rows + 1)
        starts = starts[np.isfinite(least[starts]) & (useful[starts] > end)]
        costs = least[starts] + lines.fit(starts, end)[0]
        at = int(costs.argmin())
        least[end], begins[end] = costs[at] + penalty, starts[at]
        worse = starts[costs > least[end] + 1e-9]
        useful[worse] = np.minimum(useful[worse], end + min_rows)
    cuts, at = [], n
    while at:
        at = int(begins[at])
        cuts.append(at)
    return cuts[::-1]


def _by_series(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.repartition(4 * df.sparkSession.sparkContext.defaultParallelism + 1, *keys)


def growth_phases(flags: DataFrame, min_rows: int = 7, penalty: float = 1.0) -> DataFrame:
    """Cut each country's smoothed new cases, on a logarithmic scale, into
    phases of steady growth or decline."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        days = (pd.to_datetime(pdf["date"]) - pd.Timestamp("2020-01-01")).dt.days.to_numpy(float)
        y = np.log1p(np.maximum(pdf["smoothed_new_cases"].to_numpy(float), 0))
        cuts = best_cuts(days, y, min_rows, penalty)
        ends, lines, dates = [*cuts[1:], len(y)], Lines(days, y), pdf["date"].to_numpy()
        return pd.DataFrame({
            "country_region": pdf["country_region"].iloc[0], "phase_number": range(1, len(cuts) + 1),
            "phase_start": dates[cuts], "phase_end": dates[[e - 1 for e in ends]],
            "reported_rows": [b - a for a, b in zip(cuts, ends, strict=True)],
            "growth_per_day": [float(lines.fit(a, b)[1]) for a, b in zip(cuts, ends, strict=True)]})

    rows = flags.where("smoothed_new_cases is not null").select("country_region", "date", "smoothed_new_cases")
    return _by_series(rows, ["country_region"]).groupBy("country_region").applyInPandas(
        run, "country_region string, phase_number long, phase_start date, phase_end date, reported_rows long, growth_per_day double")


def never_falling(values: np.ndarray) -> np.ndarray:
    """The closest series, by squared difference, that never falls: neighbours
    that fall are pooled into their mean until none do."""
    sums, sizes = [], []
    for value in values.tolist():
        sums.append(value)
        sizes.append(1)
        while len(sums) > 1 and sums[-2] * sizes[-1] >= sums[-1] * sizes[-2]:
            last, size = sums.pop(), sizes.pop()
            sums[-1] += last
            sizes[-1] += size
    return np.repeat([s / n for s, n in zip(sums, sizes, strict=True)], sizes)


def corrected_totals(national: DataFrame) -> DataFrame:
    """Cumulative totals repaired where revisions made them fall, and the new
    cases that follow.  Active cases may rightly fall and are left out."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("date")
        total = never_falling(pdf["total_cases"].to_numpy())
        return pdf.assign(corrected_total=total, corrected_new_cases=np.diff(total, prepend=np.nan))

    keys = ["country_region", "case_type"]
    rows = national.where("case_type != 'Active' and total_cases is not null").select(*keys, "date", "total_cases")
    fitted = _by_series(rows, keys).groupBy(*keys).applyInPandas(
        run, "country_region string, case_type string, date date, total_cases long, corrected_total double, corrected_new_cases double")
    return fitted.withColumn("corrected_new_cases", F.nanvl("corrected_new_cases", F.lit(None).cast("double")))
