"""Operators over keyed daily series: lags, rolling means, peaks, rates.

Every window here is partitioned by a series key over the national rollup,
where a partition holds at most one row per calendar day, so no window ever
gathers an unbounded group.  Windows that share a partitioning reuse one
shuffle.  Frames count rows, not calendar days, as the published queries do.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelseries.functions.columns import percent, rounded_percent
from panelseries.operators.rollup import SERIES_KEYS, latest_date

DateLike = str | dt.date | None

# Named presets of the dashboard's date picker, in days back from the end.
PRESET_DAYS = {"30d": 30, "90d": 90, "365d": 365, "all": None}


def _date(value: DateLike) -> Column | None:
    if value is None:
        return None
    return F.lit(value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value)))


def _between(df: DataFrame, start: DateLike, end: DateLike, col: str = "date") -> DataFrame:
    if start is not None:
        df = df.where(F.col(col) >= _date(start))
    if end is not None:
        df = df.where(F.col(col) <= _date(end))
    return df


def case_series(national: DataFrame, country: str | None = None, case_type: str = "Confirmed",
                start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Cumulative total and summed daily change by date, for one or all countries.

    Bounds are optional and inclusive.  ``new_cases`` is the summed reported
    change, not a lag of totals (see :func:`daily_from_cumulative`).
    """
    df = national.where(F.col("case_type") == case_type)
    if country:
        df = df.where(F.col("country_region") == country)
    df = _between(df, start, end)
    out = df.select("country_region", "date", F.col("total_cases").alias("cases"), "new_cases")
    return out.orderBy("date") if country else out


def vaccination_series(vax: DataFrame, country: str | None = None,
                       start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Fully vaccinated share by date as reported; nulls and repeats are kept."""
    df = vax if not country else vax.where(F.col("country_region") == country)
    df = _between(df, start, end)
    return df.select("country_region", "date", "people_fully_vaccinated_per_hundred")


def date_preset_filter(df: DataFrame, preset: int | str | None = 90,
                       end: DateLike = None, date_col: str = "date") -> DataFrame:
    """Keep the last ``preset`` days counted back from ``end``, both ends included.

    ``end`` defaults to the data's largest date, computed once as a scalar
    subquery.  A preset of 30 days therefore covers 31 calendar days; an
    unknown preset or ``None`` keeps everything.
    """
    days = PRESET_DAYS.get(preset, None) if isinstance(preset, str) else preset
    if days is None:
        return df
    last = _date(end) if end is not None else latest_date(df, date_col)
    return df.where(F.col(date_col).between(F.date_sub(last, days), last))


def _series_window(keys=SERIES_KEYS, order: str = "date") -> Window:
    return Window.partitionBy(*keys).orderBy(order)


def daily_from_cumulative(national: DataFrame) -> DataFrame:
    """Daily change as the difference to the previous present row's total.

    Null on each series' first row; negative values are kept.
    """
    w = _series_window()
    return national.select(
        "country_region", "case_type", "date",
        F.col("total_cases").alias("cumulative_cases"),
        (F.col("total_cases") - F.lag("total_cases").over(w)).alias("daily_new_cases"))


def rolling_average_7d(national: DataFrame) -> DataFrame:
    """Seven-row trailing mean of the lag-derived daily change, full history."""
    w = _series_window()
    daily = daily_from_cumulative(national)
    return daily.select(
        "country_region", "case_type", "date", "daily_new_cases",
        F.avg("daily_new_cases").over(w.rowsBetween(-6, 0)).alias("new_cases_7day_avg"))


def rolling_average(national: DataFrame, window: int = 7, country: str | None = None,
                    case_type: str = "Confirmed", start: DateLike = None,
                    end: DateLike = None) -> DataFrame:
    """Trailing ``window``-row mean of ``new_cases`` computed after the date filter.

    The frame restarts at ``start``: rows before it never count.  Partial
    frames count and nulls are skipped.
    """
    if not 1 <= window <= 30:
        raise ValueError("window must be between 1 and 30 rows")
    series = case_series(national, country, case_type, start, end)
    w = Window.partitionBy("country_region").orderBy("date").rowsBetween(1 - window, 0)
    return series.withColumn("rolling_avg", F.avg("new_cases").over(w))


def rolling_mean_by_series(national: DataFrame, window: int = 7) -> DataFrame:
    """Trailing mean of ``new_cases`` per country and case type, whole history."""
    w = _series_window().rowsBetween(1 - window, 0)
    return national.select(
        "country_region", "case_type", "date", F.col("total_cases").alias("cases"),
        "new_cases", F.avg("new_cases").over(w).alias("rolling_avg"))


def peak_day(national: DataFrame, n: int | None = 20, case_type: str = "Confirmed") -> DataFrame:
    """Each country's largest lag-derived daily rise, ranked across countries.

    Nulls never win and the earliest date wins a tie.
    """
    daily = (daily_from_cumulative(national.where(F.col("case_type") == case_type))
             .where(F.col("daily_new_cases").isNotNull()))
    w = Window.partitionBy("country_region").orderBy(F.desc("daily_new_cases"), F.asc("date"))
    peaks = (daily.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
             .select("country_region", F.col("date").alias("peak_date"),
                     F.col("daily_new_cases").alias("peak_new_cases")))
    out = peaks.orderBy(F.desc("peak_new_cases"), F.asc("country_region"))
    return out.limit(n) if n is not None else out


def latest_per_key(df: DataFrame, keys: list[str], order_by: str, values: list[str]) -> DataFrame:
    """The newest row per key, even when its values are null.

    Written as a struct maximum, a plain aggregate that Spark combines
    map-side, so a key with most of the rows is not sorted in one task.
    """
    newest = F.max(F.struct(F.col(order_by).alias("_o"), *[F.col(v) for v in values])).alias("_n")
    return (df.groupBy(*keys).agg(newest)
            .select(*keys, F.col("_n._o").alias(order_by), *[F.col(f"_n.{v}").alias(v) for v in values]))


def month_over_month_growth(monthly: DataFrame) -> DataFrame:
    """Growth of the cumulative total against the previous present month, in
    percent, rounded half away from zero to two decimals."""
    w = Window.partitionBy("country_region").orderBy("month")
    prev = F.lag("cumulative_cases").over(w)
    return (monthly.withColumn("prev_month_cases", prev)
            .withColumn("mom_growth_pct",
                        rounded_percent(F.col("cumulative_cases") - F.col("prev_month_cases"),
                                        F.col("prev_month_cases")))
            .select("country_region", "month", "cumulative_cases", "prev_month_cases",
                    "mom_growth_pct"))


def most_recent_rows(series: DataFrame, n: int = 30, keys=SERIES_KEYS,
                     date_col: str = "date") -> DataFrame:
    """The ``n`` newest rows of each series, cut after windows were computed.

    Spark pushes the per-key limit below the shuffle (a partial group limit).
    """
    w = Window.partitionBy(*keys).orderBy(F.desc(date_col))
    return (series.withColumn("_recent", F.row_number().over(w))
            .where(F.col("_recent") <= n).drop("_recent"))


def fatality_rate_latest(raw: DataFrame, n: int | None = 20) -> DataFrame:
    """Deaths over confirmed on the table's latest date, ranked by the rate.

    Both case types must report on that date and confirmed must be positive.
    The rate is rounded on the exact quotient, half away from zero.
    """
    last = latest_date(raw)
    confirmed = F.col("case_type") == "Confirmed"
    deaths = F.col("case_type") == "Deaths"
    per_country = (raw.where((F.col("date") == last) & (confirmed | deaths))
                   .groupBy("country_region")
                   .agg(F.sum(F.when(confirmed, F.col("cases"))).alias("confirmed"),
                        F.sum(F.when(deaths, F.col("cases"))).alias("deaths"),
                        F.count_if(confirmed).alias("_nc"), F.count_if(deaths).alias("_nd"))
                   .where((F.col("_nc") > 0) & (F.col("_nd") > 0) & (F.col("confirmed") > 0)))
    out = (per_country.select("country_region", "confirmed", "deaths",
                              rounded_percent("deaths", "confirmed").alias("case_fatality_rate_pct"))
           .orderBy(F.desc_nulls_last("case_fatality_rate_pct"), F.asc("country_region")))
    return out.limit(n) if n is not None else out


def _confirmed_and_deaths(national: DataFrame) -> DataFrame:
    """One row per country and date with both case types side by side.

    A grouped pivot of the rollup instead of a self-join: one shuffle.
    """
    confirmed = F.col("case_type") == "Confirmed"
    deaths = F.col("case_type") == "Deaths"
    return (national.where(confirmed | deaths)
            .groupBy("country_region", "date")
            .agg(F.count_if(confirmed).alias("_nc"), F.count_if(deaths).alias("_nd"),
                 F.max(F.when(confirmed, F.col("total_cases"))).alias("cases_confirmed"),
                 F.max(F.when(deaths, F.col("total_cases"))).alias("cases_deaths"),
                 F.max(F.when(confirmed, F.col("new_cases"))).alias("new_confirmed")))


def fatality_rate_series(national: DataFrame, country: str | None = None,
                         start: DateLike = None, end: DateLike = None) -> DataFrame:
    """Deaths total over confirmed total per date, in percent, unrounded.

    Dates lacking either case type, or with confirmed <= 0, drop out.
    """
    df = national if not country else national.where(F.col("country_region") == country)
    df = _between(df, start, end)
    pairs = _confirmed_and_deaths(df).where(
        (F.col("_nc") > 0) & (F.col("_nd") > 0) & (F.col("cases_confirmed") > 0))
    return pairs.select("country_region", "date", "cases_confirmed", "cases_deaths",
                        percent("cases_deaths", "cases_confirmed").alias("cfr_percent"))


def regularize_daily(series: DataFrame, value: str = "new_cases",
                     key: str = "country_region") -> DataFrame:
    """Gap-free daily series of non-negative counts between each key's first
    and last date; missing days and nulls become 0, negatives are clipped.

    Every row also stands for the missing days up to the next one, so the
    series is read once and joined with nothing.
    """
    following = F.lead("date").over(Window.partitionBy(key).orderBy("date"))
    last = F.greatest(F.col("date"), F.coalesce(F.date_sub(following, 1), F.col("date")))
    days = (series.where(F.col("date").isNotNull()).withColumn("_last", last)
            .select(key, F.col("date").alias("_observed"), F.col(value).alias("_v"),
                    F.explode(F.sequence("date", "_last")).alias("date")))
    seen = F.when(F.col("date") == F.col("_observed"), F.col("_v"))
    return days.select(key, "date", F.greatest(F.coalesce(seen, F.lit(0)), F.lit(0)).cast("long").alias(value))


def dashboard_country_view(national: DataFrame, vax: DataFrame, days: int = 90,
                           window: int = 7) -> DataFrame:
    """The dashboard's per-country view over the last ``days`` days.

    Confirmed totals and new cases, their trailing mean restarted at the window
    start, the fatality rate from the same day's deaths total, and the largest
    vaccination share reported under exactly that name and date.
    """
    recent = date_preset_filter(national, days)
    both = _confirmed_and_deaths(recent).where(F.col("_nc") > 0)
    w = Window.partitionBy("country_region").orderBy("date").rowsBetween(1 - window, 0)
    coverage = (vax.groupBy("country_region", "date")
                .agg(F.max("people_fully_vaccinated_per_hundred")
                     .alias("people_fully_vaccinated_per_hundred")))
    view = both.select(
        "country_region", "date", F.col("cases_confirmed").alias("cases"),
        F.col("new_confirmed").alias("new_cases"),
        F.avg("new_confirmed").over(w).alias("rolling_avg"),
        F.when(F.col("cases_confirmed") > 0, percent("cases_deaths", "cases_confirmed"))
        .alias("fatality_rate_percent"))
    return view.join(coverage, ["country_region", "date"], "left")


def answer_requests(national: DataFrame, requests: DataFrame, longest: int = 30) -> DataFrame:
    """Series for a batch of requests (request_id, country_region, case_type,
    start, end, window), each with its own trailing mean.

    Null bounds are open.  Averages see only the rows a request selects, and
    skip nulls.  ``window`` is at most ``longest``.
    """
    asked = requests.select("request_id", "country_region", "case_type", "start", "end", "window")
    rows = national.join(asked, ["country_region", "case_type"]).where(
        (F.col("start").isNull() | (F.col("date") >= F.col("start")))
        & (F.col("end").isNull() | (F.col("date") <= F.col("end"))))
    # A frame has one length for all rows, so the longest is cut to each request's.
    recent = Window.partitionBy("request_id").orderBy("date").rowsBetween(1 - longest, 0)
    values = F.collect_list(F.struct("new_cases")).over(recent)
    last = F.least(F.col("window"), F.size("values"))
    values_in_window = F.filter(F.slice("values", -last, last), lambda x: x["new_cases"].isNotNull())
    total = F.aggregate(values_in_window, F.lit(0).cast("long"), lambda s, x: s + x["new_cases"])
    return rows.withColumn("values", values).select(
        "request_id", "date", F.col("total_cases").alias("cases"), "new_cases",
        F.try_divide(total.cast("double"), F.size(values_in_window).cast("double")).alias("rolling_avg"))
