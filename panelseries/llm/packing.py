"""Token ids packed into rows of equal length for training.

Texts are encoded, closed with an end token, and cut where they are longer
than a row.  Pieces are then packed best fit first, longest piece first:
each goes to the open row that it leaves fullest, which a segment tree over
the rows' free places finds.  Every row carries where its pieces begin and
positions that restart with each, so attention can keep them apart.  Ids and
positions are little-endian 16-bit numbers (32-bit for larger vocabularies
or rows), so the rows of a file are a matrix that NumPy maps as it is.

A task packs what it reads in groups of ``group_tokens``, so memory stays
bounded and nothing is shuffled.  The encoder fails on very long runs of
white space, so texts are encoded in parts cut inside such runs.

Null texts are left out, as they hold no tokens; an empty text is its end
token; rows that repeat an id are packed one by one.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANKS = "byte_bpe_50k.tiktoken"
#: How the vocabulary's texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_LONG_SPACE = re.compile(r"\s{4096}")


def default_ranks() -> str:
    """The vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANKS)


def encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})


def encode(encoder: tiktoken.Encoding, text: str) -> list[int]:
    """Token ids of a text of any length and content."""
    cuts = [0, *(m.end() for m in _LONG_SPACE.finditer(text)), len(text)]
    return [i for a, b in zip(cuts, cuts[1:], strict=False) for i in encoder.encode_ordinary(text[a:b])]


class OpenRows:
    """Rows with free places, found by the least sufficient number of them.

    Leaf c of the tree counts the rows with c free places; each inner node
    holds the sum of its two children.
    """

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.tree = [0] * (2 * self.leaves)
        self.rows: dict[int, list[int]] = {}

    def _add(self, free: int, change: int) -> None:
        at = self.leaves + free
        while at:
            self.tree[at] += change
            at >>= 1

    def put(self, row: int, free: int) -> None:
        if free:
            self.rows.setdefault(free, []).append(row)
            self._add(free, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return the fullest row with ``size`` free places: (row, free)."""
        at = self.leaves + size
        if not self.tree[at]:
            while at > 1 and (at & 1 or not self.tree[at + 1]):  # up, until a right neighbour has rows
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self.leaves:
                at = 2 * at if self.tree[2 * at] else 2 * at + 1
        free = at - self.leaves
        self._add(free, -1)
        return self.rows[free].pop(), free


def pack(sizes: list[int], length: int) -> list[list[int]]:
    """Best-fit-decreasing: the pieces (by number) in each row."""
    rows: list[list[int]] = []
    space = OpenRows(length)
    for piece in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        row, free = space.take(sizes[piece]) or (len(rows), length)
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        space.put(row, free - sizes[piece])
    return rows


SCHEMA = ("ids binary, positions binary, segment_ends array<int>, doc_ids array<long>, "
          "doc_offsets array<int>, n_tokens int")


def number(below: int) -> np.dtype:
    """The type that holds the ids or positions below a bound."""
    return np.dtype("<u2" if below <= 1 << 16 else "<u4")


def _packed(texts: list[tuple[int, np.ndarray]], length: int, pad: int) -> Iterator[pa.RecordBatch]:
    pieces = [(doc, at, ids[at:at + length]) for doc, ids in texts for at in range(0, len(ids), length)]
    rows = pack([len(p[2]) for p in pieces], length)
    for first in range(0, len(rows), 256):
        some = rows[first:first + 256]
        ids, positions = np.full((len(some), length), pad, number(pad + 1)), np.zeros((len(some), length), number(length))
        ends = []
        for r, row in enumerate(some):
            at, own = 0, [0]
            for p in row:
                size = len(pieces[p][2])
                ids[r, at:at + size] = pieces[p][2]
                positions[r, at:at + size] = np.arange(size)
                own.append(at := at + size)
            ends.append(own)
        yield pa.RecordBatch.from_pydict({
            "ids": pa.array([x.tobytes() for x in ids], pa.binary()),
            "positions": pa.array([x.tobytes() for x in positions], pa.binary()),
            "segment_ends": pa.array(ends, pa.list_(pa.int32())),
            "doc_ids": pa.array([[pieces[p][0] for p in row] for row in some], pa.list_(pa.int64())),
            "doc_offsets": pa.array([[pieces[p][1] for p in row] for row in some], pa.list_(pa.int32())),
            "n_tokens": pa.array([x[-1] for x in ends], pa.int32())})


def pack_documents(docs: DataFrame, ranks_file: str | None = None, length: int = 2048,
                   group_tokens: int = 4_000_000) -> DataFrame:
    """One row per packed sequence: ``length`` token ids (filled up with the
    end token), positions that restart with each piece, cumulative segment
    lengths from 0, and each piece's document and offset in it, from which
    every document can be put together again."""
    with open(ranks_file or default_ranks(), "rb") as f:
        ranks = f.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks)
        end = encoder.max_token_value + 1
        texts, held = [], 0
        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"].to_pylist(), strict=True):
                texts.append((doc, np.array([*encode(encoder, text), end], np.int32)))
                held += len(texts[-1][1])
                if held >= group_tokens:
                    yield from _packed(texts, length, end)
                    texts, held = [], 0
        if texts:
            yield from _packed(texts, length, end)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string").alias("text")).where("text is not null")
    return rows.mapInArrow(run, SCHEMA)
