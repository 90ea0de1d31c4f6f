"""Quality rules: text measures, and lines that too many documents of one
host repeat.

Lines are compared by the hash of their lower-cased words.  A line is
boilerplate when more documents of its host hold it than the limit allows,
where all versions of one document count once: deduplication is left to
decide on those.  Versions are told by many min-hashes of a document's word
pairs, of which edited copies still share some; at least one of the shared
ones must come from a line that few documents hold, so pages with little text
of their own are not taken for versions of each other.  Lines of a few words
recur by chance, so they must also stand in a share of the host's documents.
Boilerplate lines are removed, and a document that loses most of its words
that way is rejected.

Null or empty texts have no words and fail the base rule; a null host is a
host of its own; rows that repeat an id are judged one by one here and
together when :func:`clean` writes them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from panelseries.llm.storage import stored
from panelseries.llm.text import (BYTE_VALUES, LOWER, SPACE, Block, blocks, lists, mix, span_hashes,
                                  totals)

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
STARTS_CHARACTER = (np.arange(256) & 0xC0) != 0x80

#: Documents that agree in all ``BAND_ROWS`` min-hashes of one of ``BANDS``
#: bands are versions.  Of two with nine tenths of their word pairs in common
#: all but one in 10^5 do, of two with a third in common one in 45.
BANDS, BAND_ROWS = 16, 6
ORDERS = mix(np.arange(1, BANDS * BAND_ROWS + 1)) | np.uint64(1)
#: A document of which fewer min-hashes come from lines of its own (about a
#: twentieth of its text) is a version of any that it agrees with.
OWN_HASHES = 5
#: The low bits of a min-hash tell the line it comes from.
LINE_BITS = np.uint64(24)
#: How many min-hashes of each band come from a line is kept in one number, with
#: so many bits a band; the numbers of several lines of a text can be added.
COUNT_BITS = BAND_ROWS.bit_length()

#: Lines of more words than this, or of as many bytes as that, do not recur by
#: chance; bytes count for scripts that have no spaces.
SHORT_LINE_WORDS, LONG_LINE_BYTES = 4, 32

MEASURES = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
LINES = ("hashes array<int>, lines array<long>, line_words array<long>, line_hashes array<long>, "
         "long_lines array<boolean>")


class Lines:
    """The lines of a block that hold a word: where they begin and end, their
    text, and the hash of their lower-cased words."""

    def __init__(self, block: Block):
        self.start, self.end = block.words()
        self.word_owner, self.word_bounds = block.owner(self.start)
        stop = np.flatnonzero(block.data == 10)
        begin = np.concatenate(([0], stop[:-1] + 1))
        first, last = np.searchsorted(self.start, begin), np.searchsorted(self.start, stop)
        full = last > first
        self.begin, self.stop, self.first, self.last = begin[full], stop[full], first[full], last[full]
        self.owner, self.bounds = block.owner(self.begin)
        self.words = span_hashes(BYTE_VALUES[LOWER[block.data]], self.start, self.end)
        self.hash = span_hashes(self.words, self.first, self.last)


def _repeated_words(block: Block, lines: Lines, width: int = 3) -> np.ndarray:
    """Words of each text in a run of ``width`` words that it holds twice or more."""
    owner = lines.word_owner
    covered = np.zeros(len(owner), bool)
    begin = np.arange(max(0, len(owner) - width + 1))
    begin = begin[owner[begin] == owner[begin + width - 1]]
    if len(begin):
        exact = span_hashes(BYTE_VALUES[block.data], lines.start, lines.end)
        runs = span_hashes(exact, begin, begin + width) ^ mix(owner[begin] + 1)
        _, which, count = np.unique(runs, return_inverse=True, return_counts=True)
        for at in range(width):
            covered[begin[count[which] > 1] + at] = True
    return totals(covered, lines.word_bounds)


def _min_hashes(lines: Lines, line_numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Min-hashes of each text that has words, a row a text, the number of the
    line that each comes from, and which texts have words."""
    begin = np.arange(len(lines.word_owner))
    pairs = span_hashes(lines.words, begin, np.minimum(begin + 2, lines.word_bounds[lines.word_owner + 1]))
    full = np.diff(lines.word_bounds) > 0
    at = lines.word_bounds[:-1][full]
    found = np.zeros((len(at), len(ORDERS)), np.uint64)
    low = (np.uint64(1) << LINE_BITS) - np.uint64(1)
    numbers = np.repeat(line_numbers, lines.last - lines.first).astype(np.uint64) & low
    for i, order in enumerate(ORDERS if len(at) else ()):
        found[:, i] = np.minimum.reduceat(pairs * order & ~low | numbers, at)
    return (found >> np.uint64(32)).astype(np.uint32).view(np.int32), (found & low).astype(np.int64), full


def _measured(block: Block) -> dict[str, pa.Array]:
    lines, n = Lines(block), len(block.texts)
    inside = STARTS_CHARACTER[block.data] & ~SPACE[block.data]
    raw = span_hashes(BYTE_VALUES[block.data], lines.begin, lines.stop) ^ mix(lines.owner + 1)
    first = np.unique(raw, return_index=True)[1]
    # A line that a text repeats counts once for the host, with all its words.
    _, own, which = np.unique(lines.hash ^ mix(lines.owner + 1), return_index=True, return_inverse=True)
    size = np.bincount(which, lines.last - lines.first, len(own)).astype(np.int64)
    order = np.argsort(own)
    own, size = own[order], size[order]
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    first_word, last_word = lines.first[own], lines.last[own]
    word_bytes = np.concatenate(([0], np.cumsum(lines.end - lines.start)))
    long = ((last_word - first_word > SHORT_LINE_WORDS)
            | (word_bytes[last_word] - word_bytes[first_word] >= LONG_LINE_BYTES))
    bounds = np.searchsorted(lines.owner[own], np.arange(n + 1))
    hashes, hash_lines, full = _min_hashes(lines, place[which] - bounds[lines.owner])
    band = np.broadcast_to(np.arange(len(ORDERS)) // BAND_ROWS, hashes.shape)
    line_hashes = np.bincount((hash_lines + bounds[:-1][full][:, None]).ravel(),
                              np.exp2(COUNT_BITS * band).ravel(), len(own)).astype(np.int64)
    return {
        "n_words": pa.array(np.diff(lines.word_bounds)),
        "word_chars": pa.array(totals(inside, block.starts)),
        "n_symbols": pa.array(totals(SYMBOLS[block.data], block.starts)),
        "n_dup_lines": pa.array(np.bincount(lines.owner, minlength=n)
                                - np.bincount(lines.owner[first], minlength=n)),
        "n_repeat_words": pa.array(_repeated_words(block, lines)),
        "hashes": lists(hashes.ravel(), np.concatenate(([0], np.cumsum(full * len(ORDERS)))), pa.int32()),
        "lines": lists(lines.hash[own].view(np.int64), bounds, pa.int64()),
        "line_words": lists(size, bounds, pa.int64()),
        "line_hashes": lists(line_hashes, bounds, pa.int64()),
        "long_lines": lists(long, bounds, pa.bool_()),
    }


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in blocks(batch["text"]):
            rows = batch.slice(block.first, len(block.texts))
            yield pa.RecordBatch.from_pydict(
                {"doc_id": rows["doc_id"], "host": rows["host"]} | _measured(block))


def _bands() -> Column:
    """The bands of a row's ``hashes``, each as one hash."""
    return F.expr(f"transform(sequence(0, {BANDS - 1}), "
                  f"b -> xxhash64(b, slice(hashes, {BAND_ROWS} * b + 1, {BAND_ROWS})))")


def _versions(holders: DataFrame) -> DataFrame:
    """(row, version) from (row, bands, frequent): the first row that agrees in
    a band, where ``frequent`` counts the min-hashes of each band that come
    from the row's frequent lines.

    A band counts for a row if one of its min-hashes comes from a line of the
    row's own; all count if it has too few.  Links are followed one step
    only, so that chance links between different documents cannot chain a
    whole host into one version.
    """
    own = holders.withColumn("own", F.expr(
        f"transform(sequence(0, {BANDS - 1}), "
        f"b -> {BAND_ROWS} - (shiftright(frequent, {COUNT_BITS} * b) & {(1 << COUNT_BITS) - 1}))")) \
        .withColumn("few", F.expr(f"aggregate(own, 0L, (n, x) -> n + x) < {OWN_HASHES}"))
    # Stored, as both steps below read them.
    parts = stored(own.select("row", "few", F.explode(F.arrays_zip("bands", "own")).alias("part"))
                   .select("row", F.col("part.bands").alias("band"), F.expr("few or part.own > 0").alias("counts")),
                   "bands")
    firsts = stored(parts.groupBy("band").agg(F.min("row").alias("version"), F.count("*").alias("n"))
                    .where("n > 1").select("band", "version"), "shared-bands")
    return parts.where("counts").join(firsts, "band").groupBy("row").agg(F.min("version").alias("version"))


def quality_rules(docs: DataFrame, host: str = "source", min_words: int = 50,
                  max_repeat_percent: int = 50, max_line_documents: int = 20,
                  max_line_share: float = 0.001, max_removed_percent: int = 50) -> DataFrame:
    """One row per document: its measures, ``base_failed``, the hashes of its
    boilerplate lines (``removed_lines``), their words and ``kept``.

    A line is boilerplate above ``max_line_documents`` different documents; one
    of a few words only if it also stands in more than ``max_line_share`` of the
    host's documents.
    """
    rows = docs.select("doc_id", F.col(host).cast("string").alias("host"), F.col("text").cast("string").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    measured = stored(rows.mapInArrow(_measure, f"doc_id {kind}, host string, {MEASURES}, {LINES}")
                      .withColumn("row", F.monotonically_increasing_id()), "line-measures")

    lines = measured.select("row", F.coalesce("host", F.lit("")).alias("host"),
                            F.explode(F.arrays_zip("lines", "line_words", "line_hashes", "long_lines")).alias("line"))
    lines = lines.select("row", "host", "line.*")
    hosts = measured.groupBy(F.coalesce("host", F.lit("")).alias("host")).agg(F.count("*").alias("documents"))
    frequent = stored(lines.groupBy("host", "lines").agg(F.count("*").alias("n"), F.first("long_lines").alias("long"))
                      .where(F.col("n") > max_line_documents)
                      .join(hosts, "host")
                      .where(F.col("long") | (F.col("n") > max_line_share * F.col("documents")))
                      .select("host", "lines"), "frequent-lines")
    held = stored(lines.drop("long_lines").join(frequent, ["host", "lines"]), "held-lines")
    versions = _versions(measured.select("row", _bands().alias("bands")).join(
        held.groupBy("row").agg(F.sum("line_hashes").alias("frequent")), "row"))
    boilerplate = (held.join(versions, "row", "left")
                   .groupBy("host", "lines", F.coalesce("version", "row").alias("version")).agg(F.count("*"))
                   .groupBy("host", "lines").agg(F.count("*").alias("versions"))
                   .where(F.col("versions") > max_line_documents).select("host", "lines"))
    removed = (held.join(boilerplate, ["host", "lines"]).groupBy("row")
               .agg(F.collect_list("lines").alias("removed_lines"), F.sum("line_words").alias("removed_words")))

    base_failed = ((F.col("n_words") < min_words)
                   | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    removed_words = F.coalesce("removed_words", F.lit(0))
    depleted = 100 * removed_words > max_removed_percent * F.col("n_words")
    measures = measured.drop("lines", "line_words", "line_hashes", "long_lines", "hashes", "host")
    return measures.join(removed, "row", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), removed_words.alias("removed_words"),
        F.coalesce("removed_lines", F.array().cast("array<long>")).alias("removed_lines"),
        (~base_failed & ~depleted).alias("kept"))


@pandas_udf(T.StringType())
def without_lines(text, removed):
    """The text without the lines whose hashes are listed."""
    def cut(x, gone):
        if not isinstance(x, str) or gone is None or not len(gone):
            return x
        block = Block(0, [x.encode()])
        lines = Lines(block)
        drop = np.isin(lines.hash.view(np.int64), gone)
        keep = np.ones(len(block.data), bool)
        for a, b in zip(lines.begin[drop], lines.stop[drop], strict=True):
            keep[a:b + 1] = False
        return block.data[keep].tobytes().decode().removesuffix("\n" if keep[-1] else "")

    return text.combine(removed, cut)


def clean(docs: DataFrame, host: str = "source", **limits) -> DataFrame:
    """The documents that pass the rules, without their boilerplate lines, in
    the columns of ``docs``."""
    verdicts = (quality_rules(docs, host, **limits).groupBy(F.col("doc_id").alias("id"))
                .agg(F.min("kept").alias("kept"), F.flatten(F.collect_list("removed_lines")).alias("removed"))
                .where("kept"))
    rows = docs.select(F.struct("*").alias("row"))
    kept = rows.join(verdicts, F.col("row.doc_id").eqNullSafe(F.col("id")))
    text = without_lines(F.col("row.text"), F.col("removed"))
    return kept.select(*[(text if c == "text" else F.col(f"row.`{c}`")).alias(c) for c in docs.columns])
