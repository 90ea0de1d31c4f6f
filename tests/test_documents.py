"""Document filters, validation, stamping, display lines and idempotent loads."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from panelseries.functions.columns import content_id
from panelseries.operators import documents
from panelseries.plans import collections
from panelseries.schemas import ANNOTATION_DOCS, ANNOTATION_SUBMISSIONS, SOURCE_SUBMISSIONS
from panelseries.sources.documents import insert_if_absent, read_collection

NOW = "2027-01-01 00:00:00"


def _subs(spark, rows):
    full = [(i, ch, c, iso, d, ct, a, t, tags, tt, dt.datetime(2026, 1, 1))
            for i, ch, c, iso, d, ct, a, t, tags, tt in rows]
    return spark.createDataFrame(full, ANNOTATION_SUBMISSIONS)


def test_parse_tags(spark):
    df = spark.createDataFrame([(1, "a, b,,"), (2, ""), (3, None), (4, " , "), (5, "x\t, y ,z\n")],
                               "submission_id long, tags_text string")
    got = {r.submission_id: r.tags for r in documents.parse_tags(df).collect()}
    assert got == {1: ["a", "b", "", ""], 2: [], 3: [], 4: ["", ""], 5: ["x", "y", "z"]}


def test_format_annotations(spark):
    df = spark.createDataFrame(
        [("1", dt.date(2021, 5, 3), "Peak", "ana", ["a", "b"]), ("2", None, "No date", None, []),
         ("3", None, "Null tags", "bo", None)],
        "_id string, date date, comment_text string, author string, tags array<string>")
    got = {r._id: r.line for r in documents.format_annotations(df).collect()}
    assert got == {"1": "[2021-05-03] Peak — ana (tags: a, b)",
                   "2": "[] No date — unknown (tags: )", "3": "[] Null tags — bo (tags: )"}


def test_annotation_validation_lists_fields_in_order(spark):
    subs = _subs(spark, [
        (1, "api", "A", "", "2021-02-28", None, "ana", "ok", None, None),
        (2, "api", "", None, "2021-02-30", None, None, "", None, None),
        (3, "api", "A", "AA", " 2021-01-01", "Deaths", "bo", "t", ["x"], None),
        (4, "api", None, "AA", "yesterday", None, "bo", "t", None, None)])
    got = {r.submission_id: (r.valid, r.errors) for r in documents.validate_annotations(subs).collect()}
    assert got == {1: (True, []),
                   2: (False, ["country_region", "iso3166_1", "date_text", "author", "comment_text"]),
                   3: (False, ["date_text"]), 4: (False, ["country_region", "date_text"])}


def test_source_validation(spark):
    rows = [(1, "t", "", "u", None, "2021-01-01", None, "me", dt.datetime(2026, 1, 1)),
            (2, None, None, "u", None, "2021-13-01", "x", None, dt.datetime(2026, 1, 1))]
    df = spark.createDataFrame(rows, SOURCE_SUBMISSIONS)
    got = {r.submission_id: (r.valid, r.errors) for r in documents.validate_sources(df).collect()}
    assert got == {1: (True, []),
                   2: (False, ["title", "description", "date_range_start", "date_range_end", "added_by"])}


def test_filters(spark):
    docs = spark.createDataFrame(
        [("1", "A", "Confirmed"), ("2", "A", "confirmed"), ("3", "A ", "Confirmed"), ("4", "B", "Deaths")],
        "_id string, country_region string, case_type string")
    assert documents.filter_annotations(docs, "A", "Confirmed").count() == 1
    assert documents.filter_annotations(docs, "", None).count() == 4
    assert "_id" not in documents.filter_annotations(docs).columns
    src = spark.createDataFrame([("1", ["A", "B"]), ("2", []), ("3", None), ("4", ["a"])],
                                "_id string, related_countries array<string>")
    assert documents.filter_sources_by_country(src, "A").count() == 1
    assert documents.filter_sources_by_country(src).count() == 4


def test_attach_iso_code(spark):
    countries = spark.createDataFrame([("A", "AA"), ("N", None)], "country_region string, iso3166_1 string")
    docs = spark.createDataFrame([(1, "A"), (2, "N"), (3, "Z"), (4, None), (5, "a")],
                                 "submission_id long, country_region string")
    got = {r.submission_id: r.iso3166_1 for r in documents.attach_iso_code(docs, countries).collect()}
    assert got == {1: "AA", 2: None, 3: "", 4: "", 5: ""}


def test_insert_if_absent_keeps_first_and_is_idempotent(spark):
    target = spark.createDataFrame([("old",)], "comment_text string")
    incoming = spark.createDataFrame([(3, "new"), (1, "new"), (2, "old"), (4, ""), (5, None)],
                                     "submission_id long, comment_text string")
    first = insert_if_absent(target, incoming, "comment_text", "submission_id").collect()
    assert sorted((r.submission_id, r.comment_text) for r in first) == [(1, "new"), (4, "")]
    grown = target.unionByName(spark.createDataFrame([(r.comment_text,) for r in first], "comment_text string"))
    assert insert_if_absent(grown, incoming, "comment_text", "submission_id").count() == 0


def test_ingest_and_seed_round_trip(spark):
    run = tempfile.mkdtemp(prefix="docs-")
    collection = os.path.join(run, "annotations")
    subs = _subs(spark, [
        (1, "api", "A", "AA", "2021-02-28", None, "ana", "first text", None, None),
        (2, "api", "A", "AA", "bad", None, "ana", "second text", None, None),
        (3, "api", "A", "AA", "2021-03-01", "Deaths", "bo", "first text", ["t"], None)])
    inserted = collections.ingest_annotations(spark, subs, collection, os.path.join(run, "ingest"), NOW)
    rows = inserted.collect()
    assert sorted(r.comment_text for r in rows) == ["first text", "first text"]
    assert {r.created_at for r in rows} == {dt.datetime(2027, 1, 1)}
    assert {r.case_type for r in rows} == {"Confirmed", "Deaths"}
    assert read_collection(spark, collection, ANNOTATION_DOCS).count() == 2
    again = collections.ingest_annotations(spark, subs, collection, os.path.join(run, "ingest"), NOW)
    assert again.count() == 2 and read_collection(spark, collection, ANNOTATION_DOCS).count() == 2
    other = collections.ingest_annotations(spark, subs, collection, os.path.join(run, "other"), NOW)
    assert other.count() == 2 and read_collection(spark, collection, ANNOTATION_DOCS).count() == 4
    quarantined = spark.read.parquet(os.path.join(run, "ingest", "quarantine")).collect()
    assert [(r.submission_id, r.errors) for r in quarantined] == [(2, ["date_text"])]
    # Seeding the same collection: only texts it lacks, first submission wins.
    seeded = collections.seed_annotations(spark, subs, collection, os.path.join(run, "seed1"))
    assert [(r.submission_id, r.comment_text) for r in seeded.collect()] == [(2, "second text")]
    again = collections.seed_annotations(spark, subs, collection, os.path.join(run, "seed2"))
    assert again.count() == 0
    counts = spark.read.parquet(os.path.join(run, "seed2", "collection_counts")).collect()
    assert [(r.table_name, r.row_count) for r in counts] == [("annotations", 5)]


def test_content_ids_are_stable(spark):
    subs = _subs(spark, [(1, "api", "A", "AA", "2021-02-28", None, "ana", "t", None, None),
                         (2, "api", "A", "AA", "2021-02-28", None, "ana", "t", None, None)])
    docs = documents.annotation_documents(documents.validate_annotations(subs).where("valid"), NOW)
    ids = [r._id for r in docs.collect()]
    assert len(ids) == 2 and ids[0] == ids[1] and len(ids[0]) == 24
    assert docs.select(F.col("tags")).first().tags == []
    zone = spark.conf.get("spark.sql.session.timeZone")
    stamped = docs.drop("_id")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        elsewhere = stamped.select(content_id(stamped, *documents.ANNOTATION_FIELDS)).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert elsewhere == stamped.select(content_id(stamped, *documents.ANNOTATION_FIELDS)).first()[0]


def test_vaccination_name_matches(spark):
    import unicodedata

    from panelseries.operators.enrich import vaccination_name_matches

    # Made-up entity names for the test.
    vax = spark.createDataFrame(
        [("Caísorvenri",), (unicodedata.normalize("NFD", "Caísorvenri"),), ("NORFENLOWEN ",),
         ("Upper  Vale",), ("World",), (None,)], "country_region string")
    cases = spark.createDataFrame([("Caísorvenri",), ("Norfenlowen",), ("Upper Vale",)],
                                  "country_region string")
    got = {r.vaccination_country: (r.case_country, r.match)
           for r in vaccination_name_matches(vax, cases).collect()}
    assert got == {"Caísorvenri": ("Caísorvenri", "exact"),
                   unicodedata.normalize("NFD", "Caísorvenri"): ("Caísorvenri", "normalized"),
                   "NORFENLOWEN ": ("Norfenlowen", "normalized"),
                   "Upper  Vale": ("Upper Vale", "normalized"), "World": (None, None),
                   None: (None, None)}
