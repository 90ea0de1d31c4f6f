"""Benchmark passages in training documents, found through a positional index.

Every benchmark item is cut into windows of consecutive words.  Counting its
words in the corpus tells each window's rarest ones; the index stores their
postings (word, document, position) with the words around them.  Moving a
posting back by its word's offset gives the place where the window would
begin, and the stored surroundings decide whether it stands there exactly or
nearly: with all but ``missing`` of its distinct words within ``slack`` words
of their place.  As ``missing + 1`` rare words are looked up for every
window, no such place is overlooked.

Null and empty texts have no words, and items without words have no windows.
Rows equal in id and text get equal results; rows that only share the id are
judged each by its own text.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelseries.llm.storage import stored

NOT_WORD = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
#: A side with at most so many rows is sent to all executors; others are shuffled.
BROADCAST_ROWS = 500_000


def words_of(text: Column) -> Column:
    """Lower-cased (A-Z) runs of letters, digits and non-ASCII characters."""
    lowered = F.translate(F.coalesce(text.cast("string"), F.lit("")), string.ascii_uppercase, string.ascii_lowercase)
    return F.array_remove(F.split(lowered, NOT_WORD), "")


def _small(df: DataFrame) -> DataFrame:
    """A stored table, marked for broadcasting if it is small enough."""
    kept = stored(df, "benchmark")
    return F.broadcast(kept) if kept.count() <= BROADCAST_ROWS else kept


def windows_of(benchmark: DataFrame, length: int = 10) -> DataFrame:
    """(item_id, window): every run of ``length`` words of an item, or all the
    words of a shorter one."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("words")) \
        .where(F.size("words") > 0)
    start = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - length + 1, F.lit(1))))
    return items.select("item_id", "words", start.alias("start")) \
        .select("item_id", F.slice("words", F.col("start"), F.lit(length)).alias("window")).distinct()


def _tokens(docs: DataFrame) -> DataFrame:
    text = F.col("text").cast("string")
    return docs.select("doc_id", F.xxhash64(text).alias("content"), words_of(text).alias("words"))


def anchors_of(docs: DataFrame, windows: DataFrame, rare: int) -> DataFrame:
    """(word, offset, others, window): the ``rare`` words of every window that
    stand least often in the documents, with their first place in the window.

    ``others`` are the rest of its ``rare + 1`` rarest words.  A near match
    misses fewer than ``rare`` words, so it holds one of them too."""
    placed = windows.select("window").distinct().select("window", F.posexplode("window").alias("offset", "word")) \
        .groupBy("window", "word").agg(F.min("offset").alias("offset"))
    vocabulary = _small(placed.select("word").distinct())
    counts = _tokens(docs).select(F.explode("words").alias("word")).join(vocabulary, "word") \
        .groupBy("word").agg(F.count("*").alias("n"))
    ranked = placed.join(counts, "word", "left").groupBy("window").agg(
        F.slice(F.array_sort(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "offset"))), 1, rare + 1)
        .alias("rarest"))
    each = ranked.select("window", F.col("rarest.word").alias("rarest"), F.explode(F.slice("rarest", 1, rare)).alias("r"))
    return each.select("r.word", "r.offset", F.array_remove("rarest", F.col("r.word")).alias("others"), "window")


def positional_index(docs: DataFrame, vocabulary: DataFrame, reach: int) -> DataFrame:
    """Postings of some words: (word, doc_id, content, position, around),
    where ``around`` holds up to ``reach`` words on either side and
    ``before`` tells how many of them stand before.

    ``vocabulary`` has (word, companions): a posting is kept if one of the
    word's companions stands around it; null companions keep all.
    """
    postings = _tokens(docs).select("doc_id", "content", "words", F.posexplode("words").alias("position", "word")) \
        .join(vocabulary, "word")
    before = F.least("position", F.lit(reach))
    around = F.slice("words", F.col("position") - before + 1, before + reach + 1)
    return postings.select("word", "doc_id", "content", "position", before.alias("before"), around.alias("around"),
                           "companions") \
        .where(F.coalesce(F.arrays_overlap("around", "companions"), F.lit(True))).drop("companions")


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, length: int = 10, missing: int = 2,
                      slack: int = 5) -> DataFrame:
    """(doc_id, content, item_id, start, size, exact): every place where a
    window stands exactly or nearly."""
    windows = stored(windows_of(benchmark, length), "windows")
    anchors = _small(anchors_of(docs, windows, missing + 1))
    # Windows with too few distinct words have no second rare word to ask for.
    companions = F.array_distinct(F.flatten(F.collect_list("others")))
    vocabulary = anchors.groupBy("word").agg(
        F.when(F.min(F.size("others")) > missing, companions).alias("companions"))
    index = stored(positional_index(docs, _small(vocabulary), length + slack), "postings")
    size, at = F.size("window"), F.col("before") - F.col("offset")
    # ``at`` is where the window would begin inside ``around``, from 0.
    exact = (at >= 0) & (F.slice("around", F.greatest(at, F.lit(0)) + 1, size) == F.col("window"))
    first = F.greatest(at - slack, F.lit(0))
    near = F.slice("around", first + 1, F.greatest(at + size + slack - first, F.lit(0)))
    distinct = F.size(F.array_distinct("window"))
    close = F.size(F.array_intersect("window", near)) >= F.greatest(distinct - missing, F.ceil(distinct * 0.8))
    # Few places hold a second rare word; only those are compared in full.
    second = F.size("others") < missing + 1
    for i in range(missing + 1):
        second = second | F.array_contains("around", F.get("others", F.lit(i)))
    found = index.join(anchors, "word").where(second).select(
        "doc_id", "content", "window", (F.col("position") - F.col("offset")).alias("start"), size.alias("size"),
        exact.alias("exact"), close.alias("close")).where("exact or close")
    return found.groupBy("doc_id", "content", "window", "start", "size").agg(F.max("exact").alias("exact")) \
        .join(windows, "window").select("doc_id", "content", "item_id", "start", "size", "exact")


def decontamination_report(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """One row per document: its words, how many lie in an exact match, the
    items matched exactly (number, digest of their ids) and nearly."""
    matches = stored(benchmark_matches(docs, benchmark, length), "matches")
    key = ["doc_id", "content"]
    hits = matches.where("exact").select(*key, F.explode(F.expr("sequence(start, start + size - 1)")).alias("at")) \
        .distinct().groupBy(*key).agg(F.count("*").alias("n_hit"))
    ids = F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("item_id"))))
    items = matches.groupBy(*key).agg(ids.alias("items"), F.size(F.collect_set("item_id")).cast("long").alias("n_near_items"))
    found = items.join(hits, [items[c].eqNullSafe(hits[c]) for c in key], "left") \
        .select(items.doc_id.alias("id"), items.content.alias("was"), "items", "n_near_items", "n_hit")
    rows = _tokens(docs).select("doc_id", "content", F.size("words").cast("long").alias("n_words"))
    none = F.array().cast("array<string>")
    n_hit, items = F.coalesce("n_hit", F.lit(0)), F.coalesce("items", none)
    return rows.join(found, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("content") == F.col("was")), "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ",").cast("binary"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"),
        F.coalesce("n_near_items", F.lit(0)).alias("n_near_items"))


def without_benchmark(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """The documents that hold no window of a benchmark item exactly."""
    matches = benchmark_matches(docs, benchmark, length).where("exact")
    found = matches.select(F.col("doc_id").alias("id"), F.col("content").alias("was")).distinct()
    rows = docs.select(F.struct("*").alias("row"))
    return rows.join(found, F.col("row.doc_id").eqNullSafe(F.col("id"))
                     & (F.xxhash64(F.col("row.text").cast("string")) == F.col("was")), "left_anti").select("row.*")
