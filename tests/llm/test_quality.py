"""Quality rules against a plain Python version, and line removal by hand."""

import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from panelseries.llm.quality import BAND_ROWS, BANDS, COUNT_BITS, _measured, clean, quality_rules
from panelseries.llm.text import blocks

SCHEMA = "doc_id long, text string, source string, host string"
PROSE = " ".join(f"word{i}" for i in range(60))


def measures(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(runs)
    covered = {i + k for i, run in enumerate(runs) if often[run] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0d]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(covered))


ODD = [None, "", " \n\t ", "a", "a b a b a b", "é # é\né # é\n\né # é", "x\r\nx\r\nX\n", PROSE, PROSE + "\n" + PROSE,
       "日本語 テキスト 日本語 テキスト 日本語", "a b c a b c\x0bd", "| <a> & $5 | |", "w " * 300_000]


def test_measures_equal_a_plain_count(spark):
    rows = [(i, x, None if i % 3 else "h", None) for i, x in enumerate(ODD)]
    got = {r.doc_id: r for r in quality_rules(spark.createDataFrame(rows, SCHEMA)).collect()}
    for i, text in enumerate(ODD):
        r = got[i]
        want = measures(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, text
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert r.kept is not None and not (r.base_failed and r.kept)


@pytest.fixture(scope="module")
def site(spark):
    """Thirty different pages under one banner, ten versions of one page, a
    page that is little but banner, and the banner's words on another host."""
    banner = "Home About Contact us today for more"
    page = lambda i: f"{i} starts\n{banner}\n" + " ".join(f"w{i}x{k}" for k in range(80))
    version = lambda i: "Shared first line\nshared second line\n" + " ".join(f"v{k}" for k in range(80)) + f" {i}"
    rows = [(i, page(i), "a", "x") for i in range(30)] + [(100 + i, version(i), "a", "x") for i in range(25)]
    rows += [(200, f"{banner}\n" * 12 + "own", "a", "x"), (300, page(300), "b", "x")]
    return spark.createDataFrame(rows, SCHEMA), banner


def test_lines_many_documents_share_are_removed(site):
    docs, banner = site
    rows = {r.doc_id: r for r in quality_rules(docs).collect()}
    assert all(rows[i].removed_words == 7 and rows[i].kept for i in range(30))
    assert all(rows[100 + i].removed_words == 0 and rows[100 + i].kept for i in range(25))
    assert rows[200].removed_words == 84 and not rows[200].kept
    assert rows[300].removed_words == 0

    out = {r.doc_id: r for r in clean(docs).collect()}
    assert clean(docs).columns == docs.columns and 200 not in out
    before = {r.doc_id: r.text for r in docs.collect()}
    assert out[3].text == before[3].replace(banner + "\n", "") and out[300].text == before[300]


def test_copies_do_not_shield_a_line(spark):
    """A banner on 60 different pages and on 300 copies of one page, each with
    other words edited: the banner goes everywhere, the copies' own lines stay."""
    draw, banner = random.Random(5), "Home About Contact us today for more"
    lines = [[f"c{k}x{i}" for i in range(12)] for k in range(15)]

    def copy(n):
        edited = [[f"e{n}" if draw.random() < 0.03 else w for w in line] for line in lines]
        return "\n".join([banner, *map(" ".join, edited)])

    rows = [(i, f"{banner}\n" + " ".join(f"w{i}x{k}" for k in range(80)), "a", "x") for i in range(60)]
    rows += [(100, f"{banner}\n" * 12 + "own", "a", "x")] + [(200 + n, copy(n), "a", "x") for n in range(300)]
    got = {r.doc_id: r for r in quality_rules(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {r.removed_words for i, r in got.items() if i != 100} == {7}
    assert not got[100].kept and all(r.kept for i, r in got.items() if i != 100)


@pytest.mark.parametrize("pages, shared, own", [(300, 90, 20), (300, 90, 10), (600, 180, 20), (900, 60, 12)])
def test_pages_of_shared_lines_do_not_shield_each_other(spark, pages, shared, own):
    """Pages that are mostly shared lines are rejected, whatever their number,
    and 100 copies of one other page keep everything."""
    common = "\n".join(" ".join(f"s{i}x{k}" for k in range(10)) for i in range(shared // 10))
    text = lambda i: f"{common}\n" + " ".join(f"w{i}x{k}" for k in range(own))
    rows = [(i, text(i), "a", "x") for i in range(pages)]
    copied = "\n".join(" ".join(f"c{k}x{w}" for w in range(12)) for k in range(9))
    rows += [(10_000 + i, copied, "a", "x") for i in range(100)]
    got = {r.doc_id: r for r in quality_rules(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert {(r.removed_words, r.kept) for i, r in got.items() if i < 10_000} == {(shared, False)}
    assert {(r.removed_words, r.kept) for i, r in got.items() if i >= 10_000} == {(0, True)}


def test_only_short_lines_may_recur_in_a_large_host(spark):
    """Thirty of 400 documents hold each line; a share of a tenth allows 40."""
    long = ["Home About Contact us today for more", "本站所有内容均为原创作品未经许可不得转载", "Read more"]
    text = lambda i: "\n".join(long * (i < 30)) + "\n" + " ".join(f"w{i}x{k}" for k in range(60))
    docs = spark.createDataFrame([(i, text(i), "a", "x") for i in range(400)], SCHEMA)
    got = {r.doc_id: r.removed_words for r in quality_rules(docs, max_line_share=0.1).collect()}
    assert got == {i: 8 * (i < 30) for i in range(400)}


def test_an_empty_table_gives_an_empty_result(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert quality_rules(empty).count() == 0 and clean(empty).count() == 0


def test_lines_count_the_min_hashes_that_come_from_them():
    texts = ["", PROSE, f"{PROSE}\nsome other line\n{PROSE}\n\na third", None, "x"]
    found = [row for block in blocks(pa.array(texts)) for row in _measured(block)["line_hashes"].to_pylist()]
    assert [len(row) for row in found] == [0, 1, 3, 0, 1]
    every_hash = sum(BAND_ROWS << COUNT_BITS * band for band in range(BANDS))
    assert [sum(row) for row in found if row] == [every_hash] * 3
