"""Near-duplicate documents by SimHash fingerprints.

Fingerprints at ``max_bits`` or fewer differing bits are linked.  Cut into
more blocks than that, two such fingerprints agree on some choice of whole
blocks, so joining on every choice finds all links; the distance is then
verified.  Documents without words share the fingerprint zero and are linked
like any others; null and empty texts have no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelseries.llm.components import components
from panelseries.llm.storage import stored

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_ROWS = 1 << 16  # hashes whose bits are counted at a time


def fingerprint(text: bytes, shingle_words: int, seed: int = 42) -> int:
    """SimHash over all word shingles: a bit is set if more than half of the
    shingles' XXH64 values have it."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    joined, width = b" ".join(words), min(shingle_words, len(words))
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    start = np.concatenate(([0], gaps + 1))[:len(words) - width + 1].tolist()
    end = np.concatenate((gaps, [len(joined)]))[width - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], seed) for a, b in zip(start, end, strict=True)), np.uint64, len(start))
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), _ROWS):
        part = np.unpackbits(hashes[at:at + _ROWS].astype(">u8").view(np.uint8)).reshape(-1, 64)
        counts += part.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = 4, seed: int = 42) -> DataFrame:
    """(doc_id, fingerprint as a signed 64-bit integer) of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            bits = np.array([fingerprint(x or b"", shingle_words, seed) for x in texts], np.uint64)
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "bits": pa.array(bits.view(np.int64))})

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, bits long")


def _block_keys(bits: Column, blocks: int, shared: int) -> Column:
    """One key per choice of ``shared`` blocks: the choice's number and the
    fingerprint with all other bits cleared."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << edges[i + 1]) - 1) ^ ((1 << edges[i]) - 1) for i in choice)
             for choice in combinations(range(blocks), shared)]
    return F.array(*[F.struct(F.lit(n).alias("choice"),
                              bits.bitwiseAND(F.lit(m - (1 << 64) if m >> 63 else m).cast("long")).alias("part"))
                     for n, m in enumerate(masks)])


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
                    blocks: int | None = None) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document, where
    ``component_id`` is the smallest id that links lead to.

    ``blocks`` only sets the cost: more blocks give longer keys and more of
    them.  Equal fingerprints enter the search once.  First every fingerprint
    is linked to one centre in each of its blocks' groups; only pairs that
    those links leave apart are then joined, so a large group of near copies
    never turns into all its pairs.
    """
    blocks = blocks or max_bits + 3
    documents = stored(fingerprints(docs, shingle_words), "fingerprints")
    nodes = documents.groupBy("bits").agg(F.min("doc_id").alias("node"))
    keys = stored(nodes.select("node", "bits", F.explode(_block_keys(F.col("bits"), blocks, blocks - max_bits)).alias("key"))
                  .select("node", "bits", "key.*"), "fingerprint-blocks")
    close = F.bit_count(F.col("bits").bitwiseXOR(F.col("other_bits"))) <= max_bits

    centre = F.min(F.struct(F.xxhash64("bits", "choice").alias("draw"), F.col("node").alias("other"),
                            F.col("bits").alias("other_bits")))
    centres = keys.groupBy("choice", "part").agg(centre.alias("c"), F.count("*").alias("n")).where("n > 1") \
        .select("choice", "part", "c.other", "c.other_bits")
    near = stored(keys.join(centres, ["choice", "part"]).where(close & (F.col("node") != F.col("other")))
                  .select("node", "other"), "links")
    roots = components(near)

    shared = keys.join(centres.select("choice", "part"), ["choice", "part"], "left_semi")
    placed = stored(shared.join(roots, "node", "left")
                    .select("choice", "part", "bits", F.coalesce("component", "node").alias("root")), "placed")
    # Most groups lie under one root by now.  In the others, members of the
    # most frequent root are compared only with members of different roots.
    main = placed.groupBy("choice", "part", "root").agg(F.count("*").alias("n")) \
        .groupBy("choice", "part").agg(F.max(F.struct("n", "root")).alias("most"), F.count("*").alias("roots")) \
        .where("roots > 1").select("choice", "part", F.col("most.root").alias("main"))
    mixed = placed.join(main, ["choice", "part"])
    others = mixed.where("root != main").select("choice", "part", F.col("bits").alias("other_bits"),
                                                F.col("root").alias("other_root"))
    apart = mixed.join(others, ["choice", "part"]).where(close & (F.col("root") != F.col("other_root"))) \
        .select("root", "other_root")
    merged = components(apart).select(F.col("node").alias("component"), F.col("component").alias("final"))
    final = nodes.join(roots, "node", "left").select("bits", F.coalesce("component", "node").alias("component")) \
        .join(merged, "component", "left").select("bits", F.coalesce("final", "component").alias("component_id"))
    return documents.join(final, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """The documents without near duplicates: of each group the smallest id
    stays (all rows of that id, if the input repeats it)."""
    first = near_duplicates(docs, shingle_words, max_bits).where(F.col("doc_id").eqNullSafe(F.col("component_id"))) \
        .select(F.col("doc_id").alias("id")).distinct()
    rows = docs.select(F.struct("*").alias("row"))
    return rows.join(first, F.col("row.doc_id").eqNullSafe(F.col("id")), "left_semi").select("row.*")
