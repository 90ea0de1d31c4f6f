"""Texts scored by a hidden Markov model of their words.

Latent states follow each other along a text; each emits a word class, and
the class emits the word.  A word's class comes from its last letters, so
their number is fixed while the vocabulary grows with the corpus.

* Word counts come from all training texts.  A word has the chance
  (count + 1) / (class words + class vocabulary + 1) within its class, which
  leaves a share for unseen words.
* Baum-Welch passes train states on class sequences: every task sums the
  expected counts of its texts, and Spark adds them up.  Long texts are cut
  into stretches that are counted side by side; what the words before and
  after a stretch say about its states is worked out first, so the counts are
  those of the whole text.
* The scaled forward recursion over a whole text gives its exact likelihood.

The counts of the most frequent words are sent to all tasks; those of all
others, which are rare by definition, are joined.  Every text ends with one
extra token, so a null or empty text scores as that token alone.  Rows that
repeat an id or a text are learned from and scored one by one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelseries.llm.storage import stored
from panelseries.llm.text import BYTE_VALUES, LOWER, Block, blocks, lists, mix, span_hashes, totals

CLASSES = 255  # word classes; the last of 256 is the end of a text
END_WORD = np.int64(-1)


def _tokens(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and class of every token, texts end to end with their end tokens,
    and where each text's tokens begin."""
    start, end = block.words()
    _, bounds = block.owner(start)
    data = LOWER[block.data]
    words = span_hashes(BYTE_VALUES[data], start, end).view(np.int64)
    tail = np.zeros(len(start), np.uint64)
    for back in (1, 2, 3):
        tail = tail * np.uint64(256) + np.where(end - back >= start, data[np.maximum(end - back, 0)], 0).astype(np.uint64)
    kinds = (mix(tail) % np.uint64(CLASSES)).astype(np.uint8)
    return (np.insert(words, bounds[1:], END_WORD), np.insert(kinds, bounds[1:], CLASSES),
            bounds + np.arange(len(bounds)))


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, class, n): how often each word, known by its hash, stands in ``texts``."""
    def summed(parts):
        words, where, counts = np.unique(np.concatenate([p[0] for p in parts]), return_index=True, return_counts=True)
        kinds = np.concatenate([p[1] for p in parts])[where]
        return pa.RecordBatch.from_pydict({"word": pa.array(words), "class": pa.array(kinds.astype(np.int16)),
                                           "n": pa.array(counts)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = []
        for batch in batches:
            for block in blocks(batch["text"]):
                parts.append(_tokens(block)[:2])
                if sum(len(p[0]) for p in parts) > 4_000_000:
                    yield summed(parts)
                    parts = []
        if parts:
            yield summed(parts)

    return texts.select("text").mapInArrow(run, "word long, class short, n long") \
        .groupBy("word", "class").agg(F.sum("n").alias("n"))


@dataclass
class Model:
    start: np.ndarray  # chance of each state at a beginning
    move: np.ndarray   # from state to state
    emit: np.ndarray   # class by state

    @classmethod
    def drawn(cls, states: int, frequency: np.ndarray, seed: int) -> Model:
        """A first model: corpus frequencies, varied at random by state."""
        draw = np.random.default_rng(seed)
        emit = (frequency[:, None] + 1) * draw.uniform(0.5, 1.5, (len(frequency), states))
        move = np.full((states, states), 0.1 / states) + 0.9 * np.eye(states)
        return cls(np.full(states, 1 / states), move, emit / emit.sum(axis=0))

    @classmethod
    def counted(cls, counts: np.ndarray, states: int) -> Model:
        """The model that expected counts give, each raised a little above zero."""
        start, rest = counts[:states] + 1e-3, counts[states:]
        move, emit = rest[:states * states].reshape(states, states) + 1e-3, rest[states * states:].reshape(-1, states) + 1e-3
        return cls(start / start.sum(), move / move.sum(axis=1, keepdims=True), emit / emit.sum(axis=0))


def _forward(model: Model, data: np.ndarray, start: np.ndarray, length: np.ndarray, enter: np.ndarray | None = None):
    """Step through sequences sorted from the longest, all at once: yields the
    classes read, the scaled state chances and the scales of each step.
    ``enter`` has each sequence's state chances before its first class is read."""
    chance = None
    for t in range(int(length[0]) if len(length) else 0):
        n = int(np.searchsorted(-length, -t))  # sequences longer than t
        seen = data[start[:n] + t]
        if chance is None:
            chance = (model.start if enter is None else enter) * model.emit[seen]
        else:
            chance = (chance[:n] @ model.move) * model.emit[seen]
        scale = chance.sum(axis=1)
        chance = chance / scale[:, None]
        yield seen, chance, scale


def log10_likelihood(model: Model, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """log10 of each whole sequence's probability; sequence i is
    ``data[bounds[i]:bounds[i + 1]]``."""
    length = np.diff(bounds)
    order = np.argsort(-length, kind="stable")
    found = np.zeros(len(length))
    for _, _, scale in _forward(model, data, bounds[:-1][order], length[order]):
        found[order[:len(scale)]] += np.log10(scale)
    return found


def _transfers(model: Model, data: np.ndarray, start: np.ndarray, length: np.ndarray, first: np.ndarray) -> np.ndarray:
    """For each stretch, how likely its classes are and each state at its end
    is, by the state before it; scaled as a whole.  A text's ``first`` stretch
    begins in the model's start chances whatever the state before."""
    states, found = len(model.start), np.empty((len(start), len(model.start), len(model.start)))
    order = np.argsort(-length, kind="stable")
    for few in np.split(order, range(512, len(order), 512)):
        begin, size = start[few], length[few]
        part = np.where(first[few, None, None], model.start, model.move) * model.emit[data[begin]][:, None]
        for t in range(1, int(size[0]) if len(few) else 0):
            n = int(np.searchsorted(-size, -t))
            part[:n] = (part[:n].reshape(-1, states) @ model.move).reshape(n, states, states)
            part[:n] *= model.emit[data[begin[:n] + t]][:, None]
            if t % 8 == 0:
                part[:n] /= part[:n].sum(axis=(1, 2), keepdims=True)
        found[few] = part / part.sum(axis=(1, 2), keepdims=True)
    return found


def _surroundings(model: Model, data: np.ndarray, start: np.ndarray, length: np.ndarray,
                  first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """State chances just before each stretch, given all classes before it, and
    the weight that all classes after it give to each state at its end."""
    before, after = np.zeros((len(start), len(model.start))), np.ones((len(start), len(model.start)))
    cut = np.flatnonzero(~first)  # stretches that go on with a text
    parts = np.union1d(cut, cut - 1)
    moved = dict(zip(parts.tolist(), _transfers(model, data, start[parts], length[parts], first[parts]), strict=True))
    for i in cut.tolist():
        chance = (model.start if first[i - 1] else before[i - 1]) @ moved[i - 1]
        before[i] = chance / chance.sum()
    for i in cut[::-1].tolist():
        weight = moved[i] @ after[i]
        after[i - 1] = weight / (before[i] @ weight)
    return before, after


def expected_counts(model: Model, data: np.ndarray, bounds: np.ndarray, stretch: int = 256) -> np.ndarray:
    """Expected beginnings, moves and emissions (laid end to end) of some
    texts under the model; text i is ``data[bounds[i]:bounds[i + 1]]``."""
    start = np.concatenate([np.arange(a, b, stretch) for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
    text = np.searchsorted(bounds, start, "right")
    length, first = np.minimum(stretch, bounds[text] - start), start == bounds[text - 1]
    before, after = _surroundings(model, data, start, length, first)
    order = np.argsort(-length, kind="stable")
    return sum(_stretch_counts(model, data, *(x[few] for x in (start, length, first, before, after)))
               for few in np.split(order, range(2048, len(order), 2048)))


def _stretch_counts(model: Model, data: np.ndarray, start: np.ndarray, length: np.ndarray, first: np.ndarray,
                    before: np.ndarray, leave: np.ndarray) -> np.ndarray:
    """Expected counts of stretches sorted from the longest, with the moves into them."""
    steps = list(_forward(model, data, start, length, np.where(first[:, None], model.start, before @ model.move)))
    states = len(model.start)
    moves, emitted = np.zeros((states, states)), np.zeros((len(model.emit), states))
    seen, weight = [], []
    after = np.ones((0, states))
    for t in range(len(steps) - 1, -1, -1):
        kinds, chance, scale = steps[t]
        back = leave[:len(kinds)].copy()
        if len(after):
            back[:len(after)] = after @ model.move.T
            moves += chance[:len(after)].T @ after
        seen.append(kinds)
        weight.append(chance * back)
        after = model.emit[kinds] * back / scale[:, None]
    moves += before.T @ after  # ``before`` is zero where a text begins
    begun = weight[-1][first].sum(axis=0)
    seen, weight = np.concatenate(seen), np.concatenate(weight)
    for k in range(states):
        emitted[:, k] = np.bincount(seen, weight[:, k], len(model.emit))
    return np.concatenate([begun, (moves * model.move).ravel(), emitted.ravel()])


def train(sequences: DataFrame, model: Model, passes: int) -> Model:
    """Baum-Welch over the ``classes`` of all rows."""
    states = len(model.start)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(states + states * states + model.emit.size)
        for batch in batches:
            texts = batch["classes"].to_pylist()
            if texts:
                sums += expected_counts(model, np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
        yield pa.RecordBatch.from_pydict({"at": pa.array(np.arange(len(sums))), "n": pa.array(sums)})

    for _ in range(passes):
        rows = sequences.select("classes").mapInArrow(run, "at long, n double").groupBy("at").agg(F.sum("n")).collect()
        if not rows:
            break
        counts = np.zeros(states + states * states + model.emit.size)
        counts[[r[0] for r in rows]] = [r[1] for r in rows]
        model = Model.counted(counts, states)
    return model


def score_documents(docs: DataFrame, held_out: Column, states: int = 8, passes: int = 6,
                    frequent_share: float = 1e-6, seed: int = 1) -> DataFrame:
    """Score every document with a model of those that are not ``held_out``.

    Returns (doc_id, held_out, n_tokens, n_known, train_tokens, base_score,
    score): ``base_score`` is the log10 probability under single-word counts
    with one added to each, ``score`` that under the hidden Markov model.
    """
    texts = docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        F.col("text").cast("string").alias("text"))
    counts = stored(word_counts(texts.where("not held_out")), "word-counts")
    classes = {r["class"]: r for r in counts.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("v")).collect()}
    size = np.array([[classes[c]["n"], classes[c]["v"]] if c in classes else [0, 0] for c in range(CLASSES + 1)])
    tokens, vocabulary = (int(x) for x in size.sum(axis=0))
    # At most 1 / frequent_share words can have this share of all tokens.
    top = counts.where(F.col("n") >= frequent_share * tokens).select("word", "n").toPandas().sort_values("word")
    top_words, top_logs = top["word"].to_numpy(np.int64), np.log10(top["n"].to_numpy(np.float64) + 1)
    in_class = np.log10(size.sum(axis=1) + 1.0)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"]):
                words, kinds, bounds = _tokens(block)
                at = np.minimum(np.searchsorted(top_words, words), max(0, len(top_words) - 1))
                known = top_words[at] == words if len(top_words) else np.zeros(len(words), bool)
                logs = np.where(known, top_logs[at], 0.0) if len(top_words) else np.zeros(len(words))
                rest = np.concatenate(([0], np.cumsum(~known)))[bounds]
                data = kinds.tobytes()
                rows = batch.slice(block.first, len(block.texts))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows["doc_id"], "held_out": rows["held_out"], "n_tokens": pa.array(np.diff(bounds)),
                    "n_frequent": pa.array(totals(known, bounds)), "frequent_logs": pa.array(totals(logs, bounds)),
                    "class_logs": pa.array(totals(in_class[kinds], bounds)),
                    "classes": pa.array([data[a:b] for a, b in zip(bounds[:-1], bounds[1:], strict=True)], pa.binary()),
                    "others": lists(words[~known], rest, pa.int64())})

    kind = texts.schema["doc_id"].dataType.simpleString()
    encoded = stored(texts.mapInArrow(read, f"doc_id {kind}, held_out boolean, n_tokens long, n_frequent long, "
                                            "frequent_logs double, class_logs double, classes binary, others array<long>")
                     .withColumn("row", F.monotonically_increasing_id()), "encoded-texts")
    model = train(encoded.where("not held_out"), Model.drawn(states, size[:, 0], seed), passes)

    def likelihood(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequences = batch["classes"].to_pylist()
            bounds = np.cumsum([0, *map(len, sequences)])
            found = log10_likelihood(model, np.frombuffer(b"".join(sequences), np.uint8), bounds)
            yield pa.RecordBatch.from_pydict({n: batch[n] for n in batch.schema.names if n != "classes"}
                                             | {"states_log": pa.array(found)})

    rare = encoded.select("row", F.explode("others").alias("word")).join(counts.select("word", "n"), "word") \
        .groupBy("row").agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_logs"))
    scored = encoded.drop("others").mapInArrow(
        likelihood, f"doc_id {kind}, held_out boolean, n_tokens long, n_frequent long, frequent_logs double, "
                    "class_logs double, row long, states_log double").join(rare, "row", "left")
    logs = F.col("frequent_logs") + F.coalesce("rare_logs", F.lit(0.0))
    return scored.select(
        "doc_id", "held_out", "n_tokens", (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * math.log10(tokens + vocabulary + 1)).alias("base_score"),
        (logs - F.col("class_logs") + F.col("states_log")).alias("score"))
