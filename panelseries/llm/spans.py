"""Removal of passages that stand elsewhere, by runs of consecutive sentences.

A run begins at every sentence and takes in the following ones until it has
``min_sentences`` sentences and ``min_words`` words; another ends at every
sentence and takes in the ones before, so that the end of a passage is found
too.  A sentence of ``long_sentence`` words is also a run by itself.  In
scripts without spaces two characters count as a word.  Runs are compared
over all documents by the hash of their lower-cased words.  The first place of a
repeated run stays (smallest document id, then earliest sentence); the
sentences of its other places are removed.  A document too short for a run
is one run as a whole.

Null and empty texts have no sentences and stay as they are.  Rows equal in
id and text count as one document, so neither loses anything to the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from panelseries.llm.storage import stored
from panelseries.llm.text import BYTE_VALUES, LOWER, SPACE, Block, blocks, lists, span_hashes, totals

ENDS_SENTENCE = np.isin(np.arange(256), list(b".!?"))
WIDE_ENDS = ["。", "！", "？"]


def _spaceless() -> np.ndarray:
    """First two UTF-8 bytes of characters in scripts without spaces: Thai,
    Lao, Myanmar, Khmer, kana and Han."""
    found = np.zeros(1 << 16, bool)
    for first, last in ((0x0E00, 0x0EFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x3400, 0x9FFF),
                        (0x20000, 0x323AF)):
        found[[int.from_bytes(chr(c).encode()[:2], "big") for c in range(first, last + 1, 64)]] = True
    return found


SPACELESS = _spaceless()


def sentences(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words of a block (start, end), and each sentence's first word and the
    word after its last.  A sentence ends with a word in ``.!?`` or a line; the
    full-width marks ``。！？`` also end a word."""
    start, end = block.words()
    data = block.data
    wide = np.zeros(len(data) + 1, bool)  # places after a full-width mark
    for a, b, c in (mark.encode() for mark in WIDE_ENDS):
        at = np.flatnonzero(data[2:] == c)
        wide[at[(data[at] == a) & (data[at + 1] == b)] + 3] = True
    cuts = np.flatnonzero(wide)
    cuts = cuts[~SPACE[data[cuts]]]
    if len(cuts):
        start, end = np.sort(np.append(start, cuts)), np.sort(np.append(end, cuts))
    line = np.searchsorted(np.flatnonzero(data == 10), start)
    last = ENDS_SENTENCE[data[end - 1]] | wide[end] | (np.diff(line, append=len(data)) > 0)
    after = np.flatnonzero(last) + 1
    return start, end, np.concatenate(([0], after[:-1])).astype(np.int64)[:len(after)], after


def _lengths(block: Block, start: np.ndarray) -> np.ndarray:
    """Length of each word in words: 1, or half its characters without spaces."""
    pairs = block.data[:-1].astype(np.uint16) << 8 | block.data[1:]
    wide = np.append(SPACELESS[pairs], False)
    return np.maximum(1, totals(wide, np.append(start, len(wide))) // 2)


def _spans(sizes: np.ndarray, owner: np.ndarray, bounds: np.ndarray, min_sentences: int, min_words: int,
           long_sentence: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last sentence of every run, in order and each once."""
    at, sums = np.arange(len(sizes)), np.concatenate(([0], np.cumsum(sizes)))
    until = np.maximum(at + min_sentences - 1, np.searchsorted(sums, sums[:-1] + min_words) - 1)
    fits = until < bounds[owner + 1]
    since = np.minimum(at - min_sentences + 1, np.searchsorted(sums, sums[1:] - min_words, "right") - 1)
    ends = since >= bounds[owner]
    alone = sizes >= long_sentence
    short = np.bincount(owner[fits | alone], minlength=len(bounds) - 1) == 0
    whole = short[owner] & (at == bounds[owner])
    first = np.concatenate((at[fits], since[ends], at[alone], at[whole]))
    last = np.concatenate((until[fits], at[ends], at[alone], bounds[owner[whole] + 1] - 1))
    runs = np.unique(first * (len(sizes) + 1) + last)
    return runs // (len(sizes) + 1), runs % (len(sizes) + 1)


def _runs(min_sentences: int, min_words: int, long_sentence: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                start, end, first, after = sentences(block)
                owner, bounds = block.owner(start[first])
                sizes = totals(_lengths(block, start), np.append(first, len(start)))
                begin, last = _spans(sizes, owner, bounds, min_sentences, min_words, long_sentence)
                words = span_hashes(BYTE_VALUES[LOWER[block.data]], start, end)
                runs = span_hashes(words, first[begin], after[last])
                places = np.searchsorted(owner[begin], np.arange(len(block.texts) + 1))
                rows = batch.slice(block.first, len(block.texts))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows["doc_id"], "content": rows["content"],
                    "runs": lists(runs.view(np.int64), places, pa.int64()),
                    "at": lists(begin - bounds[owner[begin]], places, pa.int32()),
                    "lengths": lists(last - begin + 1, places, pa.int32())})
    return run


@pandas_udf(T.StringType())
def without_sentences(text, removed):
    """The text without the sentences whose numbers are listed."""
    def cut(x, gone):
        if gone is None or not len(gone) or not isinstance(x, str):
            return x
        block = Block(0, [x.encode()])
        start, _, first, _ = sentences(block)
        begin = np.append(start[first], len(block.data) - 1)
        keep = np.ones(len(block.data) - 1, bool)
        for i in gone:
            keep[begin[i]:begin[i + 1]] = False
        return block.data[:-1][keep].tobytes().decode()

    return text.combine(removed, cut)


def _with_first_place(runs: DataFrame, firsts: DataFrame, share: float = 1e-5, least: int = 1000) -> DataFrame:
    """Places of the repeated runs, each with the run's first one.

    A run with over ``share`` of all these places, and over ``least``, is dealt
    in parts, so that no task gets all places of a common run.  At most
    1 / ``share`` runs can be that common, which bounds what is broadcast.
    """
    limit = firsts.agg(F.greatest(F.sum("n") * share, F.lit(least))).scalar()
    dealt = firsts.select("runs", "first", F.ceil(F.col("n") / limit).cast("int").alias("parts"))
    common = F.broadcast(dealt.where("parts > 1").select("runs", "parts"))
    part = F.pmod(F.xxhash64("place"), F.coalesce("parts", F.lit(1))).cast("int")
    copies = dealt.select("runs", "first", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    return runs.join(common, "runs", "left").select("runs", "lengths", "place", part.alias("part")).join(copies, ["runs", "part"])


def repeated_sentences(docs: DataFrame, min_sentences: int = 2, min_words: int = 15,
                       long_sentence: int = 50) -> DataFrame:
    """(doc_id, content, removed) of the documents that lose sentences:
    ``content`` is the hash of the text, ``removed`` the sentences' numbers."""
    text = F.col("text").cast("string")
    rows = docs.select("doc_id", F.xxhash64(text).alias("content"), text.alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    found = stored(rows.mapInArrow(_runs(min_sentences, min_words, long_sentence),
                                   f"doc_id {kind}, content long, runs array<long>, at array<int>, lengths array<int>"), "runs")
    runs = found.select("doc_id", "content", F.explode(F.arrays_zip("runs", "at", "lengths")).alias("run")) \
        .select("doc_id", "content", "run.*").select("runs", "lengths", F.struct("doc_id", "content", "at").alias("place"))
    firsts = stored(runs.groupBy("runs").agg(F.min("place").alias("first"), F.count("*").alias("n")).where("n > 1"), "first-places")
    again = _with_first_place(runs, firsts).where(~F.col("place").eqNullSafe(F.col("first")))
    numbers = F.expr("array_sort(array_distinct(flatten(collect_set(sequence(place.at, place.at + lengths - 1)))))")
    return again.groupBy("place.doc_id", "place.content").agg(numbers.alias("removed"))


def remove_repeated_passages(docs: DataFrame, min_sentences: int = 2, min_words: int = 15,
                             long_sentence: int = 50) -> DataFrame:
    """``docs`` with every column, the repeated sentences cut from ``text``,
    and a last column ``removed_sentences`` with their numbers (null: none)."""
    gone = repeated_sentences(docs, min_sentences, min_words, long_sentence) \
        .select(F.col("doc_id").alias("id"), F.col("content").alias("was"), "removed")
    rows = docs.select(F.struct("*").alias("row"))
    joined = rows.join(gone, F.col("row.doc_id").eqNullSafe(F.col("id"))
                       & (F.xxhash64(F.col("row.text").cast("string")) == F.col("was")), "left")
    # Spark repeats a deterministic function for every later filter on its result, each time in a Python worker of its own.
    text = without_sentences.asNondeterministic()(F.col("row.text"), F.col("removed"))
    return joined.select(*[(text if c == "text" else F.col(f"row.`{c}`")).alias(c) for c in docs.columns],
                         F.col("removed").alias("removed_sentences"))
