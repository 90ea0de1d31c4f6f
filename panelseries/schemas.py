"""Declared schemas of the input tables and of the stored document collections.

Tables are always read with these schemas, so a malformed file fails fast
instead of silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S, _D, _L, _F, _TS = T.StringType(), T.DateType(), T.LongType(), T.DoubleType(), T.TimestampType()
_TAGS = T.ArrayType(T.StringType())


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


CASE_REPORTS = _struct(
    ("country_region", _S), ("province_state", _S), ("fips", _S), ("iso3166_1", _S),
    ("date", _D), ("case_type", _S), ("cases", _L), ("difference", _L), ("last_updated", _TS))

VACCINATION_REPORTS = _struct(
    ("country_region", _S), ("date", _D), ("people_fully_vaccinated_per_hundred", _F),
    ("people_vaccinated_per_hundred", _F), ("total_vaccinations", _L))

GEO_INDEX = _struct(("geo_id", _S), ("geo_name", _S), ("iso_alpha2", _S), ("level", _S))

INDICATOR_SERIES = _struct(("geo_id", _S), ("variable", _S), ("date", _D), ("value", _F))

COUNTY_DEMOGRAPHICS = _struct(
    ("fips", _S), ("county_name", _S), ("state_name", _S), ("total_population", _L),
    ("median_age", _F), ("pct_over_65", _F))

ANNOTATION_DOCS = _struct(
    ("_id", _S), ("country_region", _S), ("iso3166_1", _S), ("date", _D), ("case_type", _S),
    ("author", _S), ("comment_text", _S), ("tags", _TAGS), ("created_at", _TS), ("updated_at", _TS))

ANNOTATION_SUBMISSIONS = _struct(
    ("submission_id", _L), ("channel", _S), ("country_region", _S), ("iso3166_1", _S),
    ("date_text", _S), ("case_type", _S), ("author", _S), ("comment_text", _S),
    ("tags", _TAGS), ("tags_text", _S), ("submitted_at", _TS))

DATE_RANGE = _struct(("start", _D), ("end", _D))

SOURCE_DOCS = _struct(
    ("_id", _S), ("title", _S), ("description", _S), ("url", _S),
    ("related_countries", _TAGS), ("date_range", DATE_RANGE), ("added_by", _S), ("added_at", _TS))

SOURCE_SUBMISSIONS = _struct(
    ("submission_id", _L), ("title", _S), ("description", _S), ("url", _S),
    ("related_countries", _TAGS), ("date_range_start", _S), ("date_range_end", _S),
    ("added_by", _S), ("submitted_at", _TS))

QUERY_HISTORY = _struct(
    ("query_id", _S), ("query_text", _S), ("bytes_scanned", _L), ("total_elapsed_time", _L),
    ("start_time", _TS), ("user_name", _S), ("execution_status", _S))

NATIONAL_DAILY = _struct(
    ("country_region", _S), ("iso3166_1", _S), ("case_type", _S), ("date", _D),
    ("total_cases", _L), ("new_cases", _L))

TABLES: dict[str, T.StructType] = {
    "case_reports": CASE_REPORTS,
    "vaccination_reports": VACCINATION_REPORTS,
    "geo_index": GEO_INDEX,
    "indicator_series": INDICATOR_SERIES,
    "county_demographics": COUNTY_DEMOGRAPHICS,
    "annotation_docs": ANNOTATION_DOCS,
    "annotation_submissions": ANNOTATION_SUBMISSIONS,
    "source_docs": SOURCE_DOCS,
    "source_submissions": SOURCE_SUBMISSIONS,
    "query_history": QUERY_HISTORY,
}
