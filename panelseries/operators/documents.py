"""Annotation and external-source documents: filters, validation, stamping
and display lines, all as column expressions over whole batches.

Validation never drops a row silently: every submission gets a ``valid``
flag and an ``errors`` list naming the failing fields in a fixed order, so
invalid rows can be quarantined with their reasons.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelseries.functions.columns import (content_id, is_strict_iso_date, non_empty,
                                           split_tags, strict_iso_date)

ANNOTATION_FIELDS = ["country_region", "iso3166_1", "date", "case_type", "author",
                     "comment_text", "tags", "created_at", "updated_at"]
SOURCE_FIELDS = ["title", "description", "url", "related_countries", "date_range",
                 "added_by", "added_at"]

Clock = str | dt.datetime | Column | None


def clock(now: Clock) -> Column:
    """The stamping instant: a given time (naive values are UTC), or the
    current time.  The instant does not depend on the session time zone."""
    if now is None:
        return F.current_timestamp()
    if isinstance(now, Column):
        return now
    when = now if isinstance(now, dt.datetime) else dt.datetime.fromisoformat(str(now))
    if when.tzinfo is None:
        when = when.replace(tzinfo=dt.timezone.utc)
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    micros = (when - epoch) // dt.timedelta(microseconds=1)
    return F.timestamp_micros(F.lit(micros))


def _equals_or_any(c: str, value: str | Column | None) -> Column | None:
    if value is None or (isinstance(value, str) and value == ""):
        return None
    return F.col(c) == (F.lit(value) if isinstance(value, str) else value)


def filter_annotations(docs: DataFrame, country: str | Column | None = None,
                       case_type: str | Column | None = None) -> DataFrame:
    """Annotations matching every given filter exactly; an empty or missing
    filter means no filter.  The storage id is hidden."""
    for cond in (_equals_or_any("country_region", country), _equals_or_any("case_type", case_type)):
        if cond is not None:
            docs = docs.where(cond)
    return docs.drop("_id")


def filter_sources_by_country(docs: DataFrame, country: str | Column | None = None) -> DataFrame:
    """Sources whose country list holds ``country`` exactly; an empty list
    never matches a filter.  Without a filter every source is returned."""
    if country is not None and not (isinstance(country, str) and country == ""):
        value = F.lit(country) if isinstance(country, str) else country
        docs = docs.where(F.coalesce(F.array_contains("related_countries", value), F.lit(False)))
    return docs.drop("_id")


def _errors(checks: list[tuple[str, Column]]) -> Column:
    return F.array_compact(F.array(*[F.when(~ok, F.lit(name)) for name, ok in checks]))


def validate_annotations(submissions: DataFrame) -> DataFrame:
    """Check interface submissions of annotations.

    Country, author and text must be present and non-empty; the ISO code must
    be present (it may be empty); the date must be a real day written exactly
    ``YYYY-MM-DD``.  Case type and tags are never errors: they get defaults.
    """
    errors = _errors([
        ("country_region", non_empty("country_region")),
        ("iso3166_1", F.col("iso3166_1").isNotNull()),
        ("date_text", is_strict_iso_date("date_text")),
        ("author", non_empty("author")),
        ("comment_text", non_empty("comment_text"))])
    return submissions.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)


def annotation_documents(valid: DataFrame, now: Clock = None) -> DataFrame:
    """Stored form of validated annotation submissions.

    Values are kept as given; a missing case type becomes ``Confirmed`` and
    missing tags an empty list.  ``created_at`` is the stamping instant and
    ``_id`` a content hash of the stored fields.
    """
    docs = valid.select(
        "country_region", "iso3166_1", strict_iso_date("date_text").alias("date"),
        F.coalesce("case_type", F.lit("Confirmed")).alias("case_type"), "author", "comment_text",
        F.coalesce("tags", F.array().cast("array<string>")).alias("tags"),
        clock(now).alias("created_at"), F.lit(None).cast("timestamp").alias("updated_at"))
    return docs.select(content_id(docs, *ANNOTATION_FIELDS).alias("_id"), *ANNOTATION_FIELDS)


def parse_tags(df: DataFrame, col: str = "tags_text", out: str = "tags") -> DataFrame:
    """Split comma-separated tag text into stripped tags (empty items kept)."""
    return df.withColumn(out, split_tags(col))


def attach_iso_code(docs: DataFrame, countries: DataFrame, missing: str = "") -> DataFrame:
    """Look up each document's ISO code by exact country name.

    ``countries`` holds one row per country name.  An unknown or null country
    gets ``missing``; a known country whose code is null keeps null.
    """
    lookup = countries.select(F.col("country_region").alias("_country"),
                              F.col("iso3166_1").alias("_iso"), F.lit(True).alias("_known"))
    joined = docs.join(lookup, docs["country_region"] == lookup["_country"], "left")
    iso = F.when(F.col("_known"), F.col("_iso")).otherwise(F.lit(missing))
    return joined.withColumn("iso3166_1", iso).drop("_country", "_iso", "_known")


def validate_form_annotations(submissions: DataFrame, countries: DataFrame) -> DataFrame:
    """Check annotations typed into the dashboard form.

    The ISO code comes from the country list ('' when the country is unknown);
    a known country without a code makes the submission invalid.  Tags come
    from the comma-separated tag text.
    """
    with_iso = attach_iso_code(submissions.drop("iso3166_1", "tags"), countries)
    errors = _errors([
        ("country_region", non_empty("country_region")),
        ("iso3166_1", F.col("iso3166_1").isNotNull()),
        ("date_text", non_empty("date_text") & is_strict_iso_date("date_text")),
        ("author", non_empty("author")),
        ("comment_text", non_empty("comment_text"))])
    return (parse_tags(with_iso).withColumn("case_type", F.lit("Confirmed"))
            .withColumn("errors", errors).withColumn("valid", F.size("errors") == 0))


def validate_sources(submissions: DataFrame) -> DataFrame:
    """Check submitted external sources.

    Title, description, url and author must be present (empty strings pass);
    each range date, when given, must be a real day written ``YYYY-MM-DD``.
    """
    def optional_date(c: str) -> Column:
        return F.col(c).isNull() | is_strict_iso_date(c)

    errors = _errors([
        ("title", F.col("title").isNotNull()),
        ("description", F.col("description").isNotNull()),
        ("url", F.col("url").isNotNull()),
        ("date_range_start", optional_date("date_range_start")),
        ("date_range_end", optional_date("date_range_end")),
        ("added_by", F.col("added_by").isNotNull())])
    return submissions.withColumn("errors", errors).withColumn("valid", F.size("errors") == 0)


def source_documents(valid: DataFrame, now: Clock = None) -> DataFrame:
    """Stored form of validated sources: the optional dates nested as a range
    (a null end is open-ended), an empty country list by default, stamped."""
    docs = valid.select(
        "title", "description", "url",
        F.coalesce("related_countries", F.array().cast("array<string>")).alias("related_countries"),
        F.struct(strict_iso_date("date_range_start").alias("start"),
                 strict_iso_date("date_range_end").alias("end")).alias("date_range"),
        "added_by", clock(now).alias("added_at"))
    return docs.select(content_id(docs, *SOURCE_FIELDS).alias("_id"), *SOURCE_FIELDS)


def format_annotations(docs: DataFrame) -> DataFrame:
    """One display line per annotation:
    ``[date] text — author (tags: a, b)``; a missing date is blank and a
    missing author is ``unknown``."""
    line = F.concat(
        F.lit("["), F.coalesce(F.date_format("date", "yyyy-MM-dd"), F.lit("")), F.lit("] "),
        F.col("comment_text"), F.lit(" — "), F.coalesce("author", F.lit("unknown")),
        F.lit(" (tags: "), F.coalesce(F.array_join("tags", ", "), F.lit("")), F.lit(")"))
    return docs.select("_id", line.alias("line"))
