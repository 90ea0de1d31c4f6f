"""Removal of byte strings that start more than once in a corpus.

Sorting all suffixes brings equal strings next to each other.  Spark splits
the work so that no task needs the whole text:

1. Every window of ``length`` bytes is signed with the smallest hash of the
   shorter strings inside it.  Equal windows have equal signatures, and
   neighbouring windows mostly share one, so a text becomes few stretches.
2. A stretch whose signature stands nowhere else, nor twice in itself, holds
   no repeated window.  One that stands elsewhere byte for byte is repeated
   as a whole.
3. Stretches that share a signature but differ are gathered by it, once per
   distinct content, and their suffixes are sorted with the difference-cover
   algorithm: sort the triples at two of three positions, recurse on their
   names, merge in the remaining suffixes, and compare adjacent prefixes.
4. A signature may gather more text than one task should sort, such as the
   surroundings of a passage that very many documents quote.  The windows of
   such stretches are counted by hash over all tasks instead.

Null texts are empty, texts shorter than ``length`` lose nothing, and equal
rows count as separate documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelseries.llm.storage import stored
from panelseries.llm.text import BYTE_VALUES, blocks, lists, span_hashes

INNER = 24  # bytes of the strings whose hashes sign a window
PACKED = 1 << 21  # three numbers below this fit one 64-bit key


def _pairs(first: np.ndarray, second: np.ndarray, bound: int) -> np.ndarray:
    return first.astype(np.int64) * bound + second


def _triples(a: np.ndarray, b: np.ndarray, c: np.ndarray, bound: int) -> np.ndarray:
    """Keys that sort like (a, b, c), all below ``bound``."""
    pairs = _pairs(a, b, bound)
    return _pairs(pairs if bound < PACKED else np.unique(pairs, return_inverse=True)[1], c, bound)


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Starts of all suffixes of a sequence of positive integers, in order."""
    n = len(text)
    if n < 3:
        return np.array(sorted(range(n), key=lambda i: text[i:].tolist()), np.int64)
    t = np.concatenate((text, np.zeros(3, text.dtype))).astype(np.int64)
    bound = max(int(t.max()), n) + 2
    sample = np.concatenate((np.arange(1, n + (n % 3 == 1), 3), np.arange(2, n, 3)))
    names = np.unique(_triples(t[sample], t[sample + 1], t[sample + 2], bound), return_inverse=True)[1] + 1
    if names.max() < len(sample):
        order = suffix_array(names)
    else:
        order = np.argsort(names)
    rank = np.zeros(n + 3, np.int64)
    rank[sample[order]] = np.arange(1, len(sample) + 1)
    order = sample[order]
    order = order[order < n]

    rest = np.arange(0, n, 3)
    rest = rest[np.argsort(_pairs(t[rest], rank[rest + 1], bound))]
    # How many sampled suffixes of either kind come before each remaining one.
    one, two = order[order % 3 == 1], order[order % 3 == 2]
    before = np.searchsorted(_pairs(t[one], rank[one + 1], bound), _pairs(t[rest], rank[rest + 1], bound))
    both = np.concatenate((two, rest))
    keys = _triples(t[both], t[both + 1], rank[both + 2], bound)
    before += np.searchsorted(keys[:len(two)], keys[len(two):])
    found, free = np.empty(n, np.int64), np.ones(n, bool)
    at = np.arange(len(rest)) + before
    found[at], free[at] = rest, False
    found[free] = order
    return found


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring values."""
    n = len(values) - width + 1
    padded = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, values.dtype)
    padded[:len(values)] = values
    rows = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def _recurring(hashes: np.ndarray, signs: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of neighbouring signing strings that are equal: a stretch that
    holds both may repeat a window within itself."""
    edge = np.zeros(width - 1, signs.dtype)
    highest = ~_least(~np.concatenate((edge, signs, edge)), width)
    at = np.flatnonzero(hashes == highest)
    again = np.flatnonzero(hashes[at[1:]] == hashes[at[:-1]])
    return at[again], at[again + 1]


def _stretches(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                size = np.diff(block.starts) - 1
                if size.max() < length:
                    continue
                values = BYTE_VALUES[block.data]
                at = np.arange(len(values) - INNER + 1)
                hashes, width = span_hashes(values, at, at + INNER), length - INNER + 1
                signs = _least(hashes, width)
                one, two = _recurring(hashes, signs, width)
                first = np.zeros(len(signs) + 1, bool)  # where a stretch begins
                first[1:-1] = signs[1:] != signs[:-1]
                edges = np.concatenate((block.starts[:-1], block.starts[:-1] + np.maximum(size - length + 1, 0)))
                first[edges[edges < len(first)]] = True
                begin = np.flatnonzero(first)
                until = np.append(begin[1:], len(signs))
                owner = np.searchsorted(block.starts, begin, "right") - 1
                inside = (owner < len(size)) & (until > begin)
                begin, until, owner = begin[inside], until[inside], owner[inside]
                inside = begin + length <= block.starts[owner] + size[owner]
                begin, until, owner = begin[inside], until[inside], owner[inside]
                near = np.searchsorted(one, begin)
                recurs = np.append(two, len(values))[near] < until + width - 1
                yield pa.RecordBatch.from_pydict({
                    "recurs": pa.array(recurs),
                    "sign": pa.array(signs[begin].view(np.int64)),
                    "content": pa.array(span_hashes(values, begin, until + length - 1).view(np.int64)),
                    "document": batch["document"].take(pa.array(owner + block.first)),
                    "start": pa.array((begin - block.starts[owner]).astype(np.int32)),
                    "windows": pa.array((until - begin).astype(np.int32))})
    return run


def _cut_out(length: int):
    """The bytes of chosen stretches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            for text, places in zip(texts, batch["places"].to_pylist(), strict=True):
                yield pa.RecordBatch.from_pylist(
                    [{"sign": p["sign"], "content": p["content"], "n": p["n"],
                      "bytes": text[p["start"]:p["start"] + p["windows"] + length - 1]} for p in places],
                    pa.schema([("sign", pa.int64()), ("content", pa.int64()), ("n", pa.int64()), ("bytes", pa.binary())]))
    return run


def _window_hashes(length: int):
    """The hashes of all windows in chosen stretches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.large_binary()).to_pylist()
            for text, places in zip(texts, batch["places"].to_pylist(), strict=True):
                at = np.concatenate([p["start"] + np.arange(p["windows"]) for p in places])
                hashes = span_hashes(BYTE_VALUES[np.frombuffer(text, np.uint8)], at, at + length)
                bounds = np.cumsum([0, *(p["windows"] for p in places)])
                yield pa.RecordBatch.from_pydict(
                    {c: pa.array([p[c] for p in places], pa.int64()) for c in ("sign", "content", "n")}
                    | {"windows": lists(hashes.view(np.int64), bounds, pa.int64())})
    return run


def _counted_runs(texts: DataFrame, places: DataFrame, length: int) -> DataFrame:
    """Runs of repeated windows in stretches whose signatures gather much text."""
    hashes = stored(texts.join(places, "document").select("text", "places").mapInArrow(
        _window_hashes(length), "sign long, content long, n long, windows array<long>"), "window-hashes")
    windows = hashes.select("sign", "content", "n", F.posexplode("windows").alias("at", "window"))
    again = windows.groupBy("window").agg(F.sum("n").alias("n")).where("n > 1").select("window")
    order = Window.partitionBy("sign", "content").orderBy("at")
    return windows.join(again, "window").withColumn("run", F.col("at") - F.dense_rank().over(order)) \
        .groupBy("sign", "content", "run").agg(F.min("at").alias("first"), (F.max("at") + 1).alias("last")) \
        .select("sign", "content", "first", "last")


def _repeated_windows(parts: list[bytes], counts: np.ndarray, length: int) -> np.ndarray:
    """For every byte of the parts end to end: whether the window from there
    lies in one part and stands elsewhere too."""
    data = np.frombuffer(b"".join(parts), np.uint8)
    size = np.array([len(x) for x in parts])
    stop = np.cumsum(size)
    owner = np.repeat(np.arange(len(parts)), size)
    order = suffix_array(data.astype(np.int64) + 1)
    order = order[order + length <= stop[owner[order]]]
    prefix = span_hashes(BYTE_VALUES[data], order, order + length)
    fresh = np.concatenate(([True], prefix[1:] != prefix[:-1]))
    group = np.cumsum(fresh) - 1
    total = np.bincount(group, counts[owner[order]])
    found = np.zeros(len(data), bool)
    found[order] = total[group] > 1
    return found


def _sorted_stretches(length: int, limit: int = 1 << 20):
    """Runs of repeated windows in stretches that arrive sorted by signature."""
    def solved(rows):
        parts = [r[3] for r in rows]
        found = _repeated_windows(parts, np.array([r[2] for r in rows]), length)
        out, at = [], 0
        for sign, content, _, part in rows:
            own = np.concatenate(([0], found[at:at + len(part)], [0]))
            edges = np.flatnonzero(np.diff(own)).tolist()
            out += [(sign, content, a, b) for a, b in zip(edges[0::2], edges[1::2], strict=True)]
            at += len(part)
        columns = list(zip(*out, strict=True)) or [()] * 4
        return pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32(), pa.int32()), strict=True)],
            ["sign", "content", "first", "last"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("sign", "content", "n", "bytes")), strict=True):
                if rows and row[:2] == rows[-1][:2]:
                    continue  # from an equal row of the input
                if held > limit and row[0] != rows[-1][0]:
                    yield solved(rows)
                    rows, held = [], 0
                rows.append(row)
                held += len(row[3])
        if rows:
            yield solved(rows)
    return run


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch["text"].cast(pa.large_binary()).to_pylist(), batch["spans"].to_pylist(), strict=True):
            kept, at, removed, runs = [], 0, 0, 0
            last = -1
            for span in sorted((s["start"], s["stop"]) for s in spans or ()):
                if span[0] > last:
                    kept.append(text[at:span[0]])
                    runs += 1
                    at = last = span[0]
                removed += max(0, span[1] - last)
                at = last = max(last, span[1])
            left = b"".join([*kept, text[at:]])
            rows.append((len(text), removed, runs, hashlib.sha256(left).hexdigest(), left.decode(errors="replace")))
        yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"]} | {
            name: pa.array([r[i] for r in rows], kind) for i, (name, kind) in enumerate([
                ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()),
                ("kept_sha256", pa.string()), ("kept", pa.string())])})


def remove_repeated_strings(docs: DataFrame, length: int = 200, group_bytes: int = 1 << 21) -> DataFrame:
    """One row per document: its bytes, how many of them lie in a string of
    ``length`` bytes that also starts elsewhere, in how many runs, and what is
    left (``kept``, where cut characters show as replacement marks, and the
    digest of the exact bytes).  Stretches that share a signature are sorted
    in one task up to ``group_bytes``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    texts = docs.select("doc_id", text.alias("text")).withColumn("document", F.xxhash64("doc_id", "text"))
    stretches = texts.select("document", "text").mapInArrow(
        _stretches(length), "recurs boolean, sign long, content long, document long, start int, windows int")
    signs = stretches.groupBy("sign").agg(F.count("*").alias("n"), F.min("content").alias("low"),
                                          F.max("content").alias("high"), F.max("recurs").alias("again")).where("n > 1 or again")
    differ = (F.col("low") != F.col("high")) | (F.col("n") == 1)
    shared = stored(stretches.join(signs, "sign").select("sign", "content", "document", "start", "windows",
                                                         differ.alias("differ")), "stretches")

    differ = shared.where("differ")
    contents = differ.groupBy("sign", "content").agg(F.min(F.struct("document", "start", "windows")).alias("p"),
                                                     F.count("*").alias("n"))
    large = stored(contents.groupBy("sign").agg(F.sum(F.col("p.windows") + (length - 1)).alias("size"))
                   .where(F.col("size") > group_bytes).select("sign"), "large-groups")

    def places(chosen: DataFrame) -> DataFrame:
        place = F.struct("sign", "content", "n", "p.start", "p.windows")
        return chosen.groupBy("p.document").agg(F.collect_list(place).alias("places"))

    pieces = texts.join(places(contents.join(large, "sign", "left_anti")), "document").select("text", "places") \
        .mapInArrow(_cut_out(length), "sign long, content long, n long, bytes binary") \
        .repartition("sign").sortWithinPartitions("sign", "content")
    runs = pieces.mapInArrow(_sorted_stretches(length), "sign long, content long, first int, last int")
    if not large.isEmpty():
        runs = runs.union(_counted_runs(texts, places(contents.join(large, "sign", "left_semi")), length))
    # ``last`` is the first window after a run.
    partly = differ.join(runs, ["sign", "content"]).select(
        "document", (F.col("start") + F.col("first")).alias("start"),
        (F.col("start") + F.col("last") + (length - 1)).alias("stop"))
    wholly = shared.where("not differ").select("document", "start", (F.col("start") + F.col("windows") + (length - 1)).alias("stop"))
    spans = wholly.union(partly).groupBy("document").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.join(spans, "document", "left").select("doc_id", "text", "spans").mapInArrow(
        _without, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept string")
