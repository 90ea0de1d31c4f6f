"""Epidemic waves: trend flags over the smoothed series and wave matching.

A wave is a non-overlapping, leftmost-longest match of the row pattern
"any row, at least ``min_up`` rising rows, at least ``min_down`` falling
rows" over each country's smoothed series, resuming after each match.
Spark has no row-pattern matching, so the match is computed exactly from a
run-length encoding of the labels with windows and joins: every window is
partitioned by country over at most one row per day.

How the encoding decides a match.  A *candidate* is a rising run of at least
``min_up`` rows followed at once by a falling run of at least ``min_down``.
A match normally uses the row before the rising run as its first ("any")
row.  When the previous candidate matched and ended on the row just before
this rising run, that row is taken, so the first rising row is spent instead
and the run needs ``min_up + 1`` rows.  Candidates adjacent to their
predecessor with exactly ``min_up`` rising rows ("fragile") therefore
alternate: in a streak of them after a matched candidate, the first fails,
the second matches, and so on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WAVE_COLUMNS = ["country_region", "wave_number", "wave_start", "peak_date", "wave_end",
                "peak_smoothed_new_cases"]


def trend_flags(national: DataFrame, window: int = 7, lag: int = 3,
                case_type: str = "Confirmed") -> DataFrame:
    """Smoothed new cases with rise and fall flags against ``lag`` rows earlier.

    ``smoothed_new_cases`` is the trailing ``window``-row mean (partial frames
    count, nulls skipped).  ``is_up``/``is_down`` compare strictly, so a tie is
    false for both, and both are null on the first ``lag`` rows.
    """
    w = Window.partitionBy("country_region").orderBy("date")
    smoothed = F.avg("new_cases").over(w.rowsBetween(1 - window, 0))
    df = (national.where(F.col("case_type") == case_type)
          .select("country_region", "date", "new_cases", smoothed.alias("smoothed_new_cases")))
    earlier = F.lag("smoothed_new_cases", lag).over(w)
    return (df.withColumn("_earlier", earlier)
            .select("country_region", "date", "new_cases", "smoothed_new_cases",
                    (F.col("smoothed_new_cases") > F.col("_earlier")).alias("is_up"),
                    (F.col("smoothed_new_cases") < F.col("_earlier")).alias("is_down")))


def detect_waves(flags: DataFrame, min_up: int = 3, min_down: int = 3,
                 key: str = "country_region", value: str = "smoothed_new_cases") -> DataFrame:
    """List every wave of each series with its start, peak date, end and peak.

    ``wave_start`` is the first rising row of the match, ``peak_date`` its last
    rising row and ``wave_end`` its last falling row.  The peak value is the
    largest smoothed value over the whole match, its first row included, rounded
    half away from zero.  Waves are numbered by date within each series.

    Everything is derived from per-run aggregates: the series is shuffled
    once by key, and the runs, candidates and matches reuse that
    partitioning, so the input is read once and never joined back.
    """
    w = Window.partitionBy(key).orderBy("date")
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    rows = flags.select(
        key, "date", F.col(value).alias("_v"),
        (F.row_number().over(w) - 1).alias("_idx"),
        F.when(F.col("is_up"), F.lit("U")).when(F.col("is_down"), F.lit("D"))
        .otherwise(F.lit("F")).alias("_label"))
    changed = F.coalesce(F.col("_label") != F.lag("_label").over(w), F.lit(True))
    rows = rows.withColumn("_changed", changed)
    rows = rows.select(
        "*", F.sum(F.col("_changed").cast("int")).over(upto).alias("_run"),
        (F.col("_idx") - F.max(F.when(F.col("_changed"), F.col("_idx"))).over(upto)).alias("_pos"))

    runs = (rows.groupBy(key, "_run")
            .agg(F.max("_label").alias("label"), F.min("_idx").alias("a"), F.max("_idx").alias("b"),
                 F.min("date").alias("first_date"),
                 F.max(F.when(F.col("_pos") == 1, F.col("date"))).alias("second_date"),
                 F.max("date").alias("last_date"), F.max("_v").alias("vmax"),
                 F.max(F.struct("_idx", "_v")).getField("_v").alias("last_v")))
    wr = Window.partitionBy(key).orderBy("_run")
    length = F.col("b") - F.col("a") + 1
    runs = runs.select(
        key, "label", "a", "b", length.alias("length"), "first_date", "second_date", "last_date",
        "vmax", F.lead("label").over(wr).alias("next_label"),
        F.lead(length).over(wr).alias("next_length"), F.lead("b").over(wr).alias("e"),
        F.lead("last_date").over(wr).alias("end_date"), F.lead("vmax").over(wr).alias("next_vmax"),
        F.lag("last_v").over(wr).alias("prev_last_v"))
    cands = runs.where((F.col("label") == "U") & (F.col("length") >= min_up)
                       & (F.col("next_label") == "D") & (F.col("next_length") >= min_down))

    wc = Window.partitionBy(key).orderBy("a")
    adjacent = F.coalesce(F.col("a") == F.lag("e").over(wc) + 1, F.lit(False))
    cands = cands.withColumn("adjacent", adjacent)
    # A candidate at the first row of a series has no spare row before it,
    # exactly like one right after a matched wave.
    fragile = (F.col("adjacent") | (F.col("a") == 0)) & (F.col("length") == min_up)
    cands = cands.withColumn("fragile", fragile).withColumn(
        "_streak", F.sum((~F.col("fragile")).cast("int")).over(
            wc.rowsBetween(Window.unboundedPreceding, 0)))
    ws = Window.partitionBy(key, "_streak").orderBy("a")
    position = F.when(F.col("_streak") == 0, F.row_number().over(ws)) \
        .otherwise(F.row_number().over(ws) - 1)
    cands = cands.withColumn("matched", position % 2 == 0)
    prev_matched = F.coalesce(F.lag("matched").over(wc), F.lit(False))
    # The "any row" of the match is the first rising row when the previous
    # wave ended just before it; otherwise it is the row before the run.
    inner = (F.col("adjacent") & prev_matched) | (F.col("a") == 0)
    cands = cands.withColumn("inner", inner)

    peak = F.greatest(F.col("vmax"), F.col("next_vmax"),
                      F.when(~F.col("inner"), F.col("prev_last_v")))
    return (cands.where("matched")
            .select(key, F.row_number().over(wc).cast("long").alias("wave_number"),
                    F.when(F.col("inner"), F.col("second_date")).otherwise(F.col("first_date"))
                    .alias("wave_start"),
                    F.col("last_date").alias("peak_date"), F.col("end_date").alias("wave_end"),
                    F.round(peak).cast("long").alias("peak_smoothed_new_cases")))


def top_waves(waves: DataFrame, n: int = 10, key: str = "country_region") -> DataFrame:
    """Each country's ``n`` largest waves by peak; numbers stay chronological."""
    w = Window.partitionBy(key).orderBy(F.desc("peak_smoothed_new_cases"), F.asc("wave_number"))
    return waves.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")


def waves_with_annotations(waves: DataFrame, annotations: DataFrame,
                           key: str = "country_region") -> DataFrame:
    """Each wave paired with every annotation of the same country dated
    within it, both ends included.

    Waves are expanded to their days and joined on (country, date): an equi
    join that touches each annotation once, instead of pairing every wave of
    a country with every one of its annotations.
    """
    days = waves.select(key, "wave_number", "wave_start", "wave_end",
                        F.explode(F.sequence("wave_start", "wave_end")).alias("date"))
    notes = annotations.where(F.col("date").isNotNull()).select(key, "date", "_id", "comment_text")
    return (days.join(notes, [key, "date"])
            .select(key, "wave_number", "wave_start", "wave_end", "_id", "date", "comment_text"))


def waves_with_sources(waves: DataFrame, sources: DataFrame, key: str = "country_region",
                       describe: Sequence[str] = ("_id", "title", "url")) -> DataFrame:
    """Each wave paired with every source about its country whose period
    overlaps it, the source's ``describe`` columns, and the days they share.

    Both sides are spread over the months that they touch and joined on
    country and month; a pair counts only in the first month that both touch,
    so it appears once.  A period without an end is open; one that ends
    before it starts shares no day.
    """
    def months(first, last):
        return F.explode(F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("interval 1 month"))).alias("month")

    last_day = waves.agg(F.max("wave_end")).scalar()
    periods = sources.select(F.explode(F.array_distinct("related_countries")).alias(key), *describe,
                             "date_range.start", "date_range.end").where(F.col("start") <= last_day)
    spread = periods.select("*", months("start", F.greatest("start", F.least(F.coalesce("end", last_day), last_day))))
    shared = F.greatest("wave_start", "start")
    return (waves.select(key, "wave_number", "wave_start", "wave_end", months("wave_start", "wave_end"))
            .join(spread, [key, "month"])
            .where((F.col("month") == F.trunc(shared, "month")) & (F.col("start") <= F.col("wave_end"))
                   & (F.col("end").isNull() | (F.col("end") >= F.col("wave_start"))))
            .select(key, "wave_number", "wave_start", "wave_end", *describe,
                    F.greatest(F.lit(0), F.datediff(F.least("wave_end", "end"), shared) + 1).alias("overlap_days")))


def wave_annotation_coverage(waves: DataFrame, annotations: DataFrame,
                             key: str = "country_region") -> DataFrame:
    """Per country: how many waves were detected, how many have at least one
    annotation dated inside them, and the largest wave that has none.

    Built on :func:`waves_with_annotations`, so each annotation is matched
    through (country, date) and no wave is paired with every annotation.
    """
    annotated = (waves_with_annotations(waves, annotations)
                 .select(key, "wave_number").distinct().withColumn("_annotated", F.lit(True)))
    marked = waves.join(annotated, [key, "wave_number"], "left").withColumn(
        "_annotated", F.coalesce("_annotated", F.lit(False)))
    largest = F.max(F.when(~F.col("_annotated"), F.struct(
        F.col("peak_smoothed_new_cases").alias("peak"), (-F.col("wave_number")).alias("_first"),
        F.col("wave_number").alias("wave_number"))))
    return (marked.groupBy(key)
            .agg(F.count(F.lit(1)).alias("waves"), F.count_if("_annotated").alias("annotated_waves"),
                 largest.alias("_largest"))
            .select(key, "waves", "annotated_waves",
                    (F.col("annotated_waves") / F.col("waves")).alias("annotated_share"),
                    F.col("_largest.wave_number").alias("largest_unannotated_wave"),
                    F.col("_largest.peak").alias("largest_unannotated_peak")))


def wave_report(waves: DataFrame, national: DataFrame, vax: DataFrame, annotations: DataFrame,
                sources: DataFrame, key: str = "country_region") -> DataFrame:
    """Each wave with its new cases and deaths, the vaccination coverage when
    it began, and how many annotations and sources bear on it.

    Daily values are joined by (country, date).  Coverage is carried forward
    in one pass over each country's dates.
    """
    wave = [key, "wave_number"]
    daily = national.groupBy(key, "date").agg(*[
        F.sum(F.when(F.col("case_type") == kind, F.col("new_cases"))).alias(name)
        for name, kind in (("new_confirmed", "Confirmed"), ("new_deaths", "Deaths"))])
    notes = annotations.groupBy(key, "date").agg(F.count("*").alias("annotations"))
    within = (waves.select(*wave, F.explode(F.sequence("wave_start", "wave_end")).alias("date"))
              .join(daily, [key, "date"], "left").join(notes, [key, "date"], "left").groupBy(*wave)
              .agg(F.sum("new_confirmed").alias("new_confirmed"), F.sum("new_deaths").alias("new_deaths"),
                   F.coalesce(F.sum("annotations"), F.lit(0)).alias("annotations")))

    share = "people_fully_vaccinated_per_hundred"
    reported = vax.where(F.col(share).isNotNull()).groupBy(key, "date").agg(F.max(share).alias("share"))
    begun = waves.select(key, F.col("wave_start").alias("date"), "wave_number")
    until = Window.partitionBy(key).orderBy("date", F.col("wave_number").asc_nulls_first()) \
        .rowsBetween(Window.unboundedPreceding, 0)
    coverage = (reported.unionByName(begun, allowMissingColumns=True)
                .withColumn("fully_vaccinated_at_start", F.last("share", ignorenulls=True).over(until))
                .where(F.col("wave_number").isNotNull()).select(*wave, "fully_vaccinated_at_start"))

    bearing = waves_with_sources(waves, sources, key, describe=()).groupBy(*wave).agg(F.count("*").alias("sources"))
    return (waves.join(within, wave, "left").join(coverage, wave, "left").join(bearing, wave, "left")
            .select(*waves.columns, "new_confirmed", "new_deaths", "fully_vaccinated_at_start",
                    F.coalesce("annotations", F.lit(0)).alias("annotations"),
                    F.coalesce("sources", F.lit(0)).alias("sources")))
