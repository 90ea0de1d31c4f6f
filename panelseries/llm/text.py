"""Words, lines and hashes of many texts at once, as NumPy arrays.

Texts are handled in blocks of about a megabyte: each block joins its texts
with line feeds into one byte buffer, and words or lines are index ranges
into that buffer.  A null text is an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 - 2  # odd, and 3 modulo 8, so that powers spread over all residues
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finaliser of the SplitMix64 generator)."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32  # A-Z only


def _table(members: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(members)] = True
    return table


SPACE = _table(b" \t\n\x0b\f\r")
#: Everything ASCII except digits and letters.
PUNCTUATION = ~_table(bytes([*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]))

_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(kind: str, n: int) -> np.ndarray:
    """The first n powers of the hash base (up) or of its inverse (down)."""
    if len(_powers[kind]) < n:
        steps = np.full(max(n, BLOCK_BYTES + 1), _BASE if kind == "up" else _INVERSE, np.uint64)
        steps[0] = 1
        _powers[kind] = np.cumprod(steps, dtype=np.uint64)
    return _powers[kind][:n]


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for every pair, each in constant time.

    Equal spans hash alike wherever they stand; different ones collide with
    a chance near 2^-60.
    """
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power("up", len(values)), out=sums[1:])
    found = (sums[end] - sums[start]) * _power("down", len(values) + 1)[start]
    return mix(found + (end - start).astype(np.uint64))


class Block:
    """Some texts of a batch, joined; text i is ``data[starts[i]:starts[i + 1] - 1]``."""

    def __init__(self, first: int, texts: list[bytes]):
        self.first, self.texts = first, texts
        self.data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        self.starts = np.zeros(len(texts) + 1, np.int64)
        np.cumsum([len(x) + 1 for x in texts], out=self.starts[1:])

    def words(self, separators: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray]:
        """Start and end of every word; words hold no separator byte."""
        inside = np.zeros(len(self.data) + 1, bool)
        np.logical_not(separators[self.data], out=inside[1:])
        edges = np.flatnonzero(inside[1:] != inside[:-1])
        return edges[0::2], edges[1::2]

    def owner(self, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For sorted positions: the text each lies in, and where each text's
        positions begin (one more entry than texts)."""
        bounds = np.searchsorted(start, self.starts)
        return np.repeat(np.arange(len(self.texts)), np.diff(bounds)), bounds


def blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a batch of texts into blocks of at most ``limit`` bytes (a longer
    text makes a block of its own)."""
    part, size, first = [], 0, 0
    # Texts leave Arrow a few at a time, so a batch is not held twice.
    few = (texts.slice(at, 256).cast(pa.large_binary()).to_pylist() for at in range(0, len(texts), 256))
    for i, text in enumerate(chain.from_iterable(few)):
        text = text or b""
        if part and size + len(text) > limit:
            yield Block(first, part)
            part, size, first = [], 0, i
        part.append(text)
        size += len(text) + 1
    if part:
        yield Block(first, part)


def totals(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values[bounds[i]:bounds[i + 1]]`` for every i."""
    sums = np.zeros(len(values) + 1, np.int64 if values.dtype.kind in "bui" else np.float64)
    np.cumsum(values, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def lists(values: np.ndarray, bounds: np.ndarray, kind: pa.DataType) -> pa.Array:
    """An Arrow list per text from values laid end to end."""
    return pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(values).cast(kind))
