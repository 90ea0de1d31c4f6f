"""Name suggestions against comparing all names; sources against a plain range join."""

from __future__ import annotations

import datetime as dt
import random
import re

from panelseries.operators.enrich import with_reported_country
from panelseries.operators.names import suggest_countries
from panelseries.operators.waves import waves_with_sources


def _groups(folded):
    return {f" {w} "[i:i + 3] for w in re.findall(r"[^\W_]+", folded) for i in range(len(w))}


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def test_suggestions_equal_comparing_all_names(spark):
    countries = ["Nordland", "South Nordland", "Côte d'Or", "Ostia", "Ostria", "New Ostia 2"]
    names = ["Nordlund", "Nordland, South", "cote d'or", "Ostla", "Republic of Ostia", "Ostia", "zz", " ", None, "Ostia New", "NORDLAND", "?"]
    rows = spark.createDataFrame([(n,) for n in names + names[:3]], "name string")
    got = {(r.name, r.country_region): (r.similarity, r.edit_distance, r.uses)
           for r in suggest_countries(rows, spark.createDataFrame([(c,) for c in countries * 2], "country_region string")).collect()}
    want, folds = {}, {c: c.lower().replace("ô", "o") for c in countries}
    for name in {n for n in names if n and n.strip() and n.lower() not in folds.values()}:
        own = _groups(name.lower())
        scored = [(-len(own & _groups(f)) / len(own | _groups(f)), _edits(name.lower(), f), c) for c, f in folds.items()]
        if min(scored)[0] == 0:
            want[name, None] = (0.0, None, (names + names[:3]).count(name))
        else:
            want |= {(name, c): (-s, e, (names + names[:3]).count(name)) for s, e, c in scored if (s, e) == min(scored)[:2]}
    assert got == want and ("Nordland, South", "South Nordland") in got


def test_names_match_countries_that_report_deaths_only(spark):
    """A country spelled exactly so wins, whatever it reports."""
    vax = spark.createDataFrame([("nord", 1), ("NORD", 2)], "country_region string, n int")
    cases = spark.createDataFrame([("Nord", "Confirmed"), ("nord", "Deaths")], "country_region string, case_type string")
    got = {(r.vaccination_name, r.country_region) for r in with_reported_country(vax, cases).collect()}
    assert got == {("nord", "nord"), ("NORD", "Nord"), ("NORD", "nord")}


def test_sources_equal_a_plain_range_join(spark):
    draw = random.Random(6)
    day = lambda: dt.date(2020, 1, 1) + dt.timedelta(days=draw.randrange(900))
    waves = []
    for n in range(60):
        start = day()
        waves.append((draw.choice("AB"), n, start, start + dt.timedelta(days=draw.randrange(90))))
    sources = [(f"s{i}", f"t{i}", None, draw.choice([["A"], ["A", "A", "B"], [], None]),
                (draw.choice([day(), day(), day(), None]), draw.choice([day(), None]))) for i in range(120)]
    got = sorted((r.country_region, r.wave_number, r._id, r.overlap_days) for r in waves_with_sources(
        spark.createDataFrame(waves, "country_region string, wave_number long, wave_start date, wave_end date"),
        spark.createDataFrame(sources, "_id string, title string, url string, related_countries array<string>, "
                                       "date_range struct<start:date,end:date>")).collect())
    want = [(c, n, s, max(0, (min(b, end or b) - max(a, start)).days + 1)) for c, n, a, b in waves
            for s, _, _, about, (start, end) in sources
            if c in (about or []) and start and start <= b and (end is None or end >= a)]
    assert got == sorted(want) and any(d == 0 for *_, d in got)
