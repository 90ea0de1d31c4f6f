"""Exact similarity join of documents by their sets of word shingles.

Two documents link when their distinct shingles overlap in at least
``percent`` of their union.  If the shingles of all sets are put in one order,
two such sets share one of the first few (a fifth of the set, for 80 per
cent), so only documents that meet on a leading shingle are compared.
Shingles that very many documents hold come last in that order, or a common
passage would make everybody meet.

Documents that meet on a shingle form tiles by the size of their sets, each
tile reaching one size band further down, as linked sets differ in size by
little.  Inside a tile, bitmap signatures are compared first: every shingle
flips one of 512 bits, so the bits in which two signatures differ bound the
shingles that the sets share from above.  Pairs that pass are compared by
longer bitmaps, which grow with the set, and what is left is decided by
intersecting the sorted sets.

Equal sets enter once.  Everybody is first compared with the two outermost
documents of each shingle; only pairs that those links leave in different
groups are compared in tiles, so a large group of near copies never turns
into all its pairs.

A text without words (or null, or empty) has an empty set and links with
nothing.  Rows that repeat an id are one document as far as links go.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelseries.llm.components import components
from panelseries.llm.storage import stored
from panelseries.llm.text import BYTE_VALUES, LOWER, Block, blocks, lists, mix, span_hashes

SIGNATURE = [f"s{i}" for i in range(8)]
#: Shingles are counted in this many buckets; the counts of 4,096 travel together.
BUCKETS, SLICE = 1 << 20, 1 << 12


def _shingles(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every shingle, repeats included, and where each text's
    begin; a text of fewer words is one shingle."""
    start, end = block.words()
    words = span_hashes(BYTE_VALUES[LOWER[block.data]], start, end)
    owner, bounds = block.owner(start)
    first = np.arange(len(start))
    last = np.minimum(first + width, bounds[owner + 1])
    kept = (last - first == width) | (first == bounds[owner])
    return span_hashes(words, first[kept], last[kept]), np.searchsorted(first[kept], bounds)


def shingle_sets(block: Block, width: int) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct shingles."""
    hashes, edges = _shingles(block, width)
    return [np.unique(hashes[a:b]) for a, b in zip(edges, edges[1:], strict=False)]


def _bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(BUCKETS - 1)).astype(np.int64)


def _common_buckets(rows: DataFrame, width: int, common_documents: int) -> np.ndarray:
    """Which buckets hold a shingle that occurs far more often than usual.

    All shingles of all documents are counted; what reaches the driver is a
    bit per bucket.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for block in blocks(batch["text"]):
                found += np.bincount(_bucket(_shingles(block, width)[0]), minlength=BUCKETS)
        parts = found.astype(np.uint32).reshape(-1, SLICE)
        yield pa.RecordBatch.from_pydict({"slice": pa.array(np.arange(len(parts), dtype=np.int32)),
                                          "counts": pa.array([x.tobytes() for x in parts], pa.binary())})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[int, np.ndarray] = {}
        for batch in batches:
            for at, counts in zip(batch["slice"].to_pylist(), batch["counts"].to_pylist(), strict=True):
                found.setdefault(at, np.zeros(SLICE, np.int64))
                found[at] += np.frombuffer(counts, np.uint32)
        yield pa.RecordBatch.from_pydict({
            "slice": pa.array(list(found), pa.int32()),
            "common": pa.array([np.packbits(x > 2 * x.mean() + common_documents).tobytes() for x in found.values()],
                               pa.binary())})

    parts = rows.mapInArrow(count, "slice int, counts binary").repartition("slice") \
        .mapInArrow(add, "slice int, common binary").collect()
    common = np.zeros((BUCKETS // SLICE, SLICE), bool)
    for part in parts:
        common[part["slice"]] = np.unpackbits(np.frombuffer(part["common"], np.uint8))
    return common.ravel()


def _leading(hashes: np.ndarray, owner: np.ndarray, bounds: np.ndarray, common: np.ndarray,
             percent: int) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of which a linked set must share one (rare ones first, then
    by hash), and where each set's begin."""
    sizes = np.diff(bounds)
    wanted = np.where(sizes, sizes + (-percent * sizes) // 100 + 1, 0)
    order = np.argsort(2 * owner + common[_bucket(hashes)], kind="stable")
    kept = np.arange(len(hashes)) - bounds[owner] < wanted[owner]
    return hashes[order[kept]], np.concatenate(([0], np.cumsum(wanted)))


def _bitmap(hashes: np.ndarray) -> bytes:
    """A bit per shingle or more, as a power of two; every shingle flips one."""
    size = max(512, 1 << len(hashes).bit_length())
    return np.packbits((np.bincount((hashes & np.uint64(size - 1)).astype(np.int64), minlength=size) & 1).astype(bool)).tobytes()


def _described(rows: DataFrame, width: int, percent: int, common: np.ndarray) -> DataFrame:
    """(doc_id, n, digest, leading, bitmap, signature) of every document."""
    shared = rows.sparkSession.sparkContext.broadcast(np.packbits(common))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = np.unpackbits(shared.value).astype(bool)
        for batch in batches:
            for block in blocks(batch["text"]):
                sets = shingle_sets(block, width)
                bounds = np.cumsum([0, *map(len, sets)])
                hashes, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), np.diff(bounds))
                sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes), dtype=np.uint64)))
                flips = np.bincount(512 * owner + (hashes >> np.uint64(55)).astype(np.int64), minlength=512 * len(sets))
                signatures = np.packbits((flips & 1).astype(bool)).view(np.int64).reshape(-1, 8)
                leading, places = _leading(hashes, owner, bounds, common, percent)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].slice(block.first, len(sets)),
                    "n": pa.array(np.diff(bounds)),
                    "digest": pa.array((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64)),
                    "leading": lists(leading.view(np.int64), places, pa.int64()),
                    "bitmap": pa.array([_bitmap(x) for x in sets], pa.binary()),
                } | {name: pa.array(signatures[:, i]) for i, name in enumerate(SIGNATURE)})

    return rows.mapInArrow(run, "doc_id long, n long, digest long, leading array<long>, bitmap binary, "
                                + ", ".join(f"{x} long" for x in SIGNATURE))


def _may_link(percent: int, a: str = "", b: str = "other_") -> Column:
    """Whether sizes and signatures leave room for enough shared shingles."""
    sizes = F.col(a + "n") + F.col(b + "n")
    differing = sum((F.bit_count(F.col(a + x).bitwiseXOR(F.col(b + x))) for x in SIGNATURE), F.lit(0))
    return ((sizes - differing) * (100 + percent) >= 2 * percent * sizes) \
        & (100 * F.least(a + "n", b + "n") >= percent * F.greatest(a + "n", b + "n"))


def _differing(a: bytes, b: bytes) -> int:
    """Bits in which two bitmaps differ, the longer one folded to the other's length."""
    long, short = sorted((np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)), key=len, reverse=True)
    while len(long) > len(short):
        long = long[:len(long) // 2] ^ long[len(long) // 2:]
    return int(np.bitwise_count(long ^ short).sum())


def _linked(pairs: DataFrame, described: DataFrame, rows: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of documents whose sets overlap enough."""
    pairs = stored(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "shingle-pairs")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                found = [x.view(np.int64) for x in shingle_sets(block, width)]
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"].slice(block.first, len(found)),
                                                  "shingles": pa.array(found, pa.list_(pa.int64()))})

    def enough(both: float, sizes: int) -> bool:
        return (100 + percent) * both >= percent * sizes

    def by_bitmap(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (batch[c].to_pylist() for c in ("x", "y"))
            kept = [enough((a["n"] + b["n"] - _differing(a["bitmap"], b["bitmap"])) / 2, a["n"] + b["n"])
                    for a, b in zip(x, y, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    def by_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for x, y in zip(batch["x"], batch["y"], strict=True):
                x, y = x.values.to_numpy(), y.values.to_numpy()
                kept.append(enough(len(np.intersect1d(x, y, assume_unique=True)), len(x) + len(y)))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    def compared(pairs: DataFrame, known: DataFrame, by: Column, how) -> DataFrame:
        x, y = (known.select(F.col("doc_id").alias(side), by.alias(name)) for side, name in (("a", "x"), ("b", "y")))
        return pairs.join(x, "a").join(y, "b").select("a", "b", "x", "y").mapInArrow(how, "a long, b long")

    near = stored(compared(pairs, described, F.struct("n", "bitmap"), by_bitmap).distinct(), "near-pairs")
    wanted = near.select(F.col("a").alias("id")).union(near.select("b")).distinct()
    known = stored(rows.join(wanted, rows.doc_id == wanted.id, "left_semi").mapInArrow(sets, "doc_id long, shingles array<long>"),
                   "shingle-sets")
    return compared(near, known, F.col("shingles"), by_sets).distinct()


def _tiles(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs of documents in different groups that meet in a tile and may link.

    In every tile the members of its largest group are compared only with
    members of other groups.
    """
    band = F.floor(F.log("n") / math.log(100 / percent)).cast("int") if percent < 100 else F.col("n")
    members = entries.withColumn("band", band)
    guests = members.withColumn("band", F.explode(F.array("band", F.col("band") + 1)))
    largest = guests.groupBy("shingle", "band", "root").agg(F.count("*").alias("members")) \
        .groupBy("shingle", "band").agg(F.max(F.struct("members", "root")).alias("most"), F.count("*").alias("roots")) \
        .where("roots > 1").select("shingle", "band", F.col("most.root").alias("main"))

    def others(table: DataFrame) -> DataFrame:
        return table.join(largest, ["shingle", "band"]).where("root != main").select(
            "shingle", "band", *[F.col(x).alias(f"other_{x}") for x in ("node", "root", "n", *SIGNATURE)])

    apart = (F.col("root") != F.col("other_root")) & _may_link(percent)
    found = members.join(others(guests), ["shingle", "band"]).where(apart)
    below = guests.join(others(members), ["shingle", "band"]).where(apart)
    return found.union(below).select(F.col("node").alias("a"), F.col("other_node").alias("b"))


def similar_documents(docs: DataFrame, shingle_words: int = 5, percent: int = 80,
                      common_documents: int = 100) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document, where
    ``component_id`` is the smallest id that links lead to.

    ``common_documents`` only sets the cost: shingles that about so many
    documents more than usual hold are put last.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text"))
    common = _common_buckets(rows.select("text"), shingle_words, common_documents)
    described = stored(_described(rows, shingle_words, percent, common), "shingle-signatures")
    sets = stored(described.where("n > 0").groupBy("n", "digest").agg(F.min("doc_id").alias("node")), "equal-sets")
    nodes = described.join(sets.withColumnRenamed("node", "doc_id"), ["doc_id", "n", "digest"], "left_semi") \
        .withColumnRenamed("doc_id", "node")

    entries = nodes.select("node", F.explode("leading").alias("shingle")).repartition("shingle")
    ends = entries.groupBy("shingle").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first < last")
    met = stored(entries.join(ends, "shingle"), "leading-shingles")
    short = nodes.drop("leading", "bitmap", "digest").dropDuplicates(["node", "n", *SIGNATURE])
    other = short.select(*[F.col(x).alias(f"other_{x}") for x in short.columns])
    outer = met.select("node", F.explode(F.array("first", "last")).alias("other_node")).where("node != other_node").distinct()
    outer = outer.join(short, "node").join(other, "other_node").where(_may_link(percent))
    links = _linked(outer.select(F.col("node").alias("a"), F.col("other_node").alias("b")), described, rows, shingle_words, percent)
    roots = stored(components(links), "shingle-groups")

    # Most shingles lead to one group by now, and need no tile.
    placed = met.select("shingle", "node").join(roots, "node", "left") \
        .select("shingle", "node", F.coalesce("component", "node").alias("root")).repartition("shingle")
    mixed = placed.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    tiles = stored(placed.join(mixed.select("shingle"), "shingle").join(short, "node"), "tiles")
    apart = _linked(_tiles(tiles, percent), described, rows, shingle_words, percent)
    for side in ("a", "b"):
        apart = apart.join(roots.select(F.col("node").alias(side), F.col("component").alias(f"{side}_root")), side, "left") \
            .withColumn(side, F.coalesce(f"{side}_root", side)).drop(f"{side}_root")
    merged = components(apart.select("a", "b")).select(F.col("node").alias("component"), F.col("component").alias("final"))
    groups = sets.join(roots, "node", "left").withColumn("component", F.coalesce("component", "node")) \
        .join(merged, "component", "left").select("n", "digest", F.coalesce("final", "component").alias("component_id"))
    return described.select("doc_id", "n", "digest").join(groups, ["n", "digest"], "left") \
        .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))
