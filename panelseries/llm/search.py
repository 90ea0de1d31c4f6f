"""Ranked search: the documents that score highest for each of many items.

The terms of the items are divided among owners, rarest terms first, and the
owners work one after the other.  An item's bundle holds the scores that its
candidate documents have so far.  At each stage the bundles meet the owner's
postings of the same stretch of documents, every owned term adds its integer
contribution, and the bundle moves on.  Documents are dealt into stretches of
a few thousand rows, so no term and no item gathers its postings in one task;
the best of all stretches are merged at the end.

On the way a bundle drops documents that cannot rank any more: those that
stay below the score of its tenth best even if they get all that later terms
can add.  The result is exact.

Terms are compared by 64-bit hashes.  Items are taken in blocks with a
bounded number of terms, and each block runs over all documents.  Null and
empty texts have no terms: such documents count for nothing and such items
have no result.  Rows that repeat an item's id are one item with the terms of
all; rows that repeat a document's id are ranked one by one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelseries.llm.storage import stored
from panelseries.llm.text import BYTE_VALUES, LOWER, PUNCTUATION, Block, blocks, lists, span_hashes

#: Documents of a stretch, as a power of two.
STRETCH_BITS = 12
#: Owners hold the terms that at most this share of all documents have.
OWNED_SHARES = (0.001, 0.02, 1.0)
#: A document's gain from a term stays below the term's weight times this.
UNIT = 1_000_000


def _terms(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term, and where each text's begin."""
    start, end = block.words(PUNCTUATION)
    return span_hashes(BYTE_VALUES[LOWER[block.data]], start, end), block.owner(start)[1]


def _item_terms(items: DataFrame) -> DataFrame:
    """(item_id, terms) with the hashes of each item's distinct terms."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                terms, bounds = _terms(block)
                yield pa.RecordBatch.from_pydict({
                    "item_id": batch["item_id"].slice(block.first, len(block.texts)),
                    "terms": lists(terms.view(np.int64), bounds, pa.int64())})

    rows = items.select("item_id", F.col("text").cast("string").alias("text"))
    kind = rows.schema["item_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"item_id {kind}, terms array<long>").groupBy("item_id") \
        .agg(F.array_distinct(F.flatten(F.collect_list("terms"))).alias("terms")).where("size(terms) > 0")


def _index(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """(doc_id, n, terms, counts) of every document with terms: their number,
    and the vocabulary's among them by number, each with its occurrences."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = known.value
        for batch in batches:
            for block in blocks(batch["text"]):
                terms, bounds = _terms(block)
                at = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
                found = np.flatnonzero(vocabulary[at] == terms)
                owner = np.searchsorted(bounds, found, "right") - 1
                keys, counts = np.unique(owner * len(vocabulary) + at[found], return_counts=True)
                places = np.searchsorted(keys, np.arange(len(block.texts) + 1) * len(vocabulary))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(block.first, len(block.texts)), "n": pa.array(np.diff(bounds)),
                    "terms": lists(keys % len(vocabulary), places, pa.int32()),
                    "counts": lists(counts, places, pa.int32())})

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<int>").where("n > 0") \
        .withColumn("row", F.monotonically_increasing_id())


class Terms:
    """What all stages know of a block of items: the corpus, each term's
    weight and owner, and each item's terms."""

    def __init__(self, items: list[np.ndarray], documents: int, length: int, frequency: np.ndarray):
        self.documents, self.length = documents, length
        self.weight = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1)))
                                for df in frequency.tolist()], np.int64)
        self.owner = np.searchsorted(np.array(OWNED_SHARES[:-1]) * documents, frequency)
        self.items = items

    def gains(self, n: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """What each term adds to the score of a document of ``n`` terms."""
        size = 10 + 90 * n * self.documents // self.length
        return self.weight[terms] * (1_000_000_000 * counts // (1000 * counts + 8 * size))


def _postings(index: DataFrame, known, owner: int) -> DataFrame:
    """(stretch, at, doc_id, terms, gains) for the terms of one owner."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms_ = known.value
        for batch in batches:
            terms, counts = (batch[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
            sizes = np.diff(batch["terms"].offsets.to_numpy())
            row = np.repeat(np.arange(len(batch)), sizes)
            own = np.flatnonzero(terms_.owner[terms] == owner)
            gains = terms_.gains(batch["n"].to_numpy()[row[own]], terms[own], counts[own])
            places = np.searchsorted(row[own], np.arange(len(batch) + 1))
            rows = batch["row"].to_numpy()
            yield pa.RecordBatch.from_pydict({
                "stretch": pa.array(rows >> STRETCH_BITS), "at": pa.array((rows & (1 << STRETCH_BITS) - 1).astype(np.int32)),
                "doc_id": batch["doc_id"], "terms": lists(terms[own], places, pa.int32()),
                "gains": lists(gains, places, pa.int64())})

    return index.mapInArrow(run, "stretch long, at int, doc_id long, terms array<int>, gains array<long>")


BUNDLE = "stretch long, item int, documents binary, scores binary"


def _stage(bundles: DataFrame, postings: DataFrame, known, owner: int, top: int) -> DataFrame:
    """Add one owner's contributions to all bundles.  The last owner returns
    (item, doc_id, score) of each stretch's best documents."""
    final = owner == len(OWNED_SHARES) - 1

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        terms_ = known.value
        doc_ids = np.zeros(1 << STRETCH_BITS, np.int64)
        at = right["at"].to_numpy()
        doc_ids[at] = right["doc_id"].fill_null(-1 << 63).to_numpy()
        lists_ = right["terms"].combine_chunks()
        terms = lists_.flatten().to_numpy()
        gains = right["gains"].combine_chunks().flatten().to_numpy()
        places = np.repeat(at, np.diff(lists_.offsets.to_numpy()))
        order = np.argsort(terms, kind="stable")
        terms, gains, places = terms[order], gains[order], places[order]
        carried = dict(zip(left["item"].to_pylist(),
                           zip(left["documents"].to_pylist(), left["scores"].to_pylist(), strict=True), strict=True))
        out: list[tuple] = []
        for item, own in enumerate(terms_.items):
            scores = np.zeros(1 << STRETCH_BITS, np.int64)
            if item in carried:
                before, had = carried[item]
                scores[np.frombuffer(before, np.uint16)] = np.frombuffer(had, np.int64)
            now = own[terms_.owner[own] == owner]
            begin, end = np.searchsorted(terms, now), np.searchsorted(terms, now, "right")
            for a, b in zip(begin.tolist(), end.tolist(), strict=True):
                scores[places[a:b]] += gains[a:b]
            held = np.flatnonzero(scores)
            if len(held) > top:
                rest = UNIT * int(terms_.weight[own[terms_.owner[own] > owner]].sum())
                held = held[scores[held] + rest >= np.partition(scores[held], -top)[-top]]
            if final:
                held = held[np.lexsort((doc_ids[held], -scores[held]))[:top]]
                out += [(item, d, s) for d, s in zip(doc_ids[held].tolist(), scores[held].tolist(), strict=True)]
            elif len(held):
                out.append((stretch(left, right), item, held.astype(np.uint16).tobytes(), scores[held].tobytes()))
        return pa.Table.from_arrays([pa.array([x[i] for x in out], kind) for i, kind in enumerate(kinds)], names)

    def stretch(*sides: pa.Table) -> int:
        return next(x["stretch"][0].as_py() for x in sides if len(x))

    names = ["item", "doc_id", "score"] if final else ["stretch", "item", "documents", "scores"]
    kinds = [pa.int32(), pa.int64(), pa.int64()] if final else [pa.int64(), pa.int32(), pa.binary(), pa.binary()]
    return bundles.groupBy("stretch").cogroup(postings.groupBy("stretch")) \
        .applyInArrow(run, "item int, doc_id long, score long" if final else BUNDLE)


def _search(docs: DataFrame, items: DataFrame, top: int) -> DataFrame:
    """The best documents for a block of items whose terms fit in memory."""
    spark = docs.sparkSession
    rows = items.toArrow()
    terms = rows["terms"].combine_chunks()
    vocabulary, numbers = np.unique(terms.flatten().to_numpy().view(np.uint64), return_inverse=True)
    index = stored(_index(docs, vocabulary), "term-index")
    documents, length = index.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    counted = index.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df")).toArrow()
    frequency = np.zeros(len(vocabulary), np.int64)
    frequency[counted["term"].to_numpy()] = counted["df"].to_numpy()
    own = np.split(numbers, terms.offsets.to_numpy()[1:-1] - terms.offsets.to_numpy()[0])
    known = spark.sparkContext.broadcast(Terms(own, documents, length, frequency))

    found = spark.createDataFrame([], BUNDLE)
    for owner in range(len(OWNED_SHARES)):
        found = _stage(found, _postings(index, known, owner), known, owner, top)
    best = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    ids = spark.createDataFrame(pa.table({"item": pa.array(np.arange(len(rows), dtype=np.int32)), "item_id": rows["item_id"]}))
    return ranked.join(ids, "item").select("item_id", "rank", "doc_id", "score")


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = 10, block_terms: int = 2_000_000) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents of each item with
    a score above zero, equal scores by smaller id.

    ``block_terms`` bounds the terms that are looked up in one pass over the
    documents.
    """
    wanted = stored(_item_terms(items), "item-terms")
    total = wanted.agg(F.sum(F.size("terms"))).first()[0] or 0
    parts = math.ceil(total / block_terms)
    if not parts:
        return _no_result(wanted)
    block = F.pmod(F.xxhash64("item_id"), F.lit(parts))
    return reduce(DataFrame.union, [_search(docs, wanted.where(block == i), top) for i in range(parts)])


def _no_result(items: DataFrame) -> DataFrame:
    return items.selectExpr("item_id", "1 as rank", "0L as doc_id", "0L as score").where("false")
