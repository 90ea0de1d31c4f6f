"""SentencePiece encoding as a shortest path through a transducer.

The transducer reads normalised text and writes piece ids.  Its states are
the pieces last written.  An arc leads from one piece to the next at the cost
of one where merging the two pieces' characters would leave both as they
are, and is missing (an infinite cost) elsewhere; a character without a
piece costs one arc per UTF-8 byte.  Composed with a text and searched for
the cheapest path (costs add up, the smallest wins), it gives the ids that
the model's own merges give.

No piece joins the end of a word to the space after it, so a text is encoded
word by word, and the words met lately are looked up, up to a fixed number.

Null texts give null ids and empty texts none; rows that repeat an id are
encoded one by one.  Models that are not BPE with byte fallback, or that
change texts before they encode them, are refused.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from collections.abc import Iterator
from itertools import groupby, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from panelseries.llm.storage import short_batches

SPACE = "▁"
_WORD = re.compile(" *[^ ]+| +$")
MODEL = "piece_bpe_32k.model"


def default_model() -> str:
    """The model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)


class Recent:
    """A dictionary of the entries used lately: at least ``size``, at most twice as many."""

    def __init__(self, size: int):
        self.size, self.new, self.old = size, {}, {}

    def get(self, key):
        found = self.new.get(key)
        if found is None and (found := self.old.get(key)) is not None:
            self.put(key, found)
        return found

    def put(self, key, value) -> None:
        if len(self.new) >= self.size:
            self.new, self.old = {}, self.new
        self.new[key] = value

    def __len__(self) -> int:
        return len(self.new) + len(self.old)


def check_model(model: bytes) -> None:
    """Raise unless the transducer gives the model's own ids."""
    spec = sentencepiece_model_pb2.ModelProto.FromString(model)
    rules, trained = spec.normalizer_spec, spec.trainer_spec
    if trained.model_type != trained.BPE or not trained.byte_fallback or trained.treat_whitespace_as_suffix:
        raise ValueError("the model must be BPE with byte fallback and spaces before words")
    if rules.precompiled_charsmap or rules.remove_extra_whitespaces or not (rules.add_dummy_prefix and rules.escape_whitespaces):
        raise ValueError("the model must encode texts as they are, after one added space")


class Joins(dict):
    """Whether an arc leads from one piece to another, by the number of pieces
    times the first (-1: the start) plus the second; found out when asked for,
    and forgotten when there are ``most``."""

    def __init__(self, allowed, pieces: int, most: int):
        self.allowed, self.pieces, self.most = allowed, pieces, most

    def __missing__(self, key: int) -> bool:
        known = self.allowed(*divmod(key, self.pieces))
        if len(self) >= self.most:
            self.clear()
        self[key] = known
        return known


class Transducer:
    """A BPE model with byte fallback, compiled for search."""

    def __init__(self, model: bytes, remembered: int = 100_000):
        source = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.scores, self.ids, self.bytes_, self.texts = {}, {}, {}, []
        for i in range(source.get_piece_size()):
            piece = source.id_to_piece(i)
            self.texts.append(piece.replace(SPACE, " ").encode())
            if source.is_byte(i):
                self.bytes_[int(piece[3:5], 16)] = i
                self.texts[i] = bytes([int(piece[3:5], 16)])
            elif source.is_control(i) or source.is_unknown(i):
                self.texts[i] = b""
            else:
                text = piece.replace(SPACE, " ")
                self.ids[text], self.scores[text] = i, source.get_score(i)
        self.matches = ahocorasick.Automaton()
        for piece, i in self.ids.items():
            self.matches.add_word(piece, (i, len(piece)))
        self.matches.make_automaton()
        self.joins = Joins(self.allowed, len(self.texts), 4 * remembered)
        self.words = Recent(remembered)

    def merged(self, text: str) -> list[str]:
        """Pieces left when the best-scored neighbours are merged, leftmost
        first, until none can be."""
        parts, score, none = list(text), self.scores.get, -math.inf
        scores = [score(a + b, none) for a, b in pairwise(parts)]
        while scores and (best := max(scores)) > none:
            at = scores.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            del scores[at]
            if at:
                scores[at - 1] = score(parts[at - 1] + parts[at], none)
            if at < len(scores):
                scores[at] = score(parts[at] + parts[at + 1], none)
        return parts

    def allowed(self, last: int, piece: int) -> bool:
        """Whether there is an arc from piece ``last`` (-1: the start) to ``piece``."""
        sides = [self.texts[x].decode() for x in (last, piece) if x >= 0]
        return self.merged("".join(sides)) == sides

    def shortest_path(self, word: str) -> list[int]:
        """Ids on the cheapest path that reads ``word``.  Characters without a
        piece cut it, as no piece holds them."""
        ids = self._pieces(word)
        if ids is not None:
            return ids
        ids = []
        for known, part in groupby(word, self.ids.__contains__):
            part = "".join(part)
            ids += self._pieces(part) if known else [self.bytes_[b] for b in part.encode()]
        return ids

    def _pieces(self, word: str) -> list[int] | None:
        """The cheapest path without bytes, or None."""
        # By last character: cost, the last character before the last piece, that piece.
        # The start stands at -1, the end of the lists.
        size, count, joins = len(word), len(self.texts), self.joins
        costs, befores, pieces = [size + 1] * size + [0], [-1] * size, [-1] * (size + 1)
        for end, (piece, length) in self.matches.iter(word):  # by end, longest first
            before = end - length
            cost = costs[before] + 1
            if cost < costs[end] and joins[pieces[before] * count + piece]:
                costs[end], befores[end], pieces[end] = cost, before, piece
        if costs[size - 1] > size:
            return None
        ids, at = [], size - 1
        while at >= 0:
            ids.append(pieces[at])
            at = befores[at]
        return ids[::-1]

    def _ids(self, word: str) -> bytes:
        """Ids of a word that was not met lately."""
        ids = self.words.get(word)
        if ids is None:
            ids = array("i", self.shortest_path(word)).tobytes()
            if len(word) < 64:
                self.words.put(word, ids)
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Piece ids of a whole text, whose start counts as a word's start."""
        words, find = self.words, self._ids
        return np.frombuffer(b"".join([words.new.get(word) or find(word) for word in _WORD.findall(" " + text)] if text else ()),
                             np.int32)

    def decode(self, ids: np.ndarray) -> str:
        """The text that piece ids stand for."""
        return b"".join(map(self.texts.__getitem__, ids.tolist())).decode(errors="replace").removeprefix(" ")


_ready: dict[int, Transducer] = {}


def transducer(model: bytes) -> Transducer:
    """One transducer per Python process, which keeps its words between tasks."""
    key = hash(model)
    if key not in _ready:
        _ready[key] = Transducer(model)
    return _ready[key]


def encode_documents(docs: DataFrame, model_file: str | None = None) -> DataFrame:
    """(doc_id, n_ids, ids, text) of every document, where ``text`` is decoded
    from the ids again.  ``model_file`` is read on the driver and sent along."""
    short_batches(docs.sparkSession)
    with open(model_file or default_model(), "rb") as f:
        model = f.read()
    check_model(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = transducer(model)
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = batch.slice(at, 500)
                ids = [None if x is None else encoder.encode(x) for x in rows["text"].to_pylist()]
                bounds = np.cumsum([0, *(0 if x is None else len(x) for x in ids)]).astype(np.int32)
                values = np.concatenate([np.zeros(0, np.int32), *(x for x in ids if x is not None)])
                gone = pa.array([x is None for x in ids])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows["doc_id"], "n_ids": pa.array(np.diff(bounds).astype(np.int64)),
                    "ids": pa.ListArray.from_arrays(pa.array(bounds), pa.array(values), mask=gone),
                    "text": pa.array([None if x is None else encoder.decode(x) for x in ids], pa.string())})

    rows = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, n_ids long, ids array<int>, "
                                "text string")
