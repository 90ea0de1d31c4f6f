"""Chat formatting that can be read back exactly.

A turn is written as ``<|im_start|>role<|im_sep|>text<|im_end|>``.  Control
strings inside a role or text would change what a parser or tokeniser sees,
so a rendered turn is parsed again; while the result differs from the
source, the content is escaped.  Escaping puts one backslash after the first
character of every control string, and after that of every string that
already looks escaped, so it can be undone.

A null role or text is an empty one.  A conversation's rows are ordered by
turn, then role and text, so repeated turns have one order; equal rows all
stay.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Marks of the template, and strings that common tokenisers treat as special.
CONTROLS = (START, SEPARATOR, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")

_PLAIN_OR_ESCAPED = re.compile("|".join(re.escape(c[0]) + r"\\*" + re.escape(c[1:]) for c in CONTROLS))
_MARK = re.compile("|".join(map(re.escape, CONTROLS)))


def escape(text: str) -> str:
    return _PLAIN_OR_ESCAPED.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return _PLAIN_OR_ESCAPED.sub(lambda m: m[0][0] + m[0][2:] if m[0][1] == "\\" else m[0], text)


def parse(formatted: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation.

    Raises ValueError where the text departs from the template.
    """
    turns, at = [], 0
    while at < len(formatted):
        marks, places = [], []
        for mark in _MARK.finditer(formatted, at):
            marks.append(mark[0])
            places.append(mark.span())
            if len(marks) == 3:
                break
        if marks != [START, SEPARATOR, END] or places[0][0] != at:
            raise ValueError(f"no turn at character {at}")
        turns.append((unescape(formatted[places[0][1]:places[1][0]]), unescape(formatted[places[1][1]:places[2][0]])))
        at = places[2][1]
    return turns


def render(role: str, text: str) -> tuple[str, int, int]:
    """A formatted turn and where its text begins and ends in it."""
    shown = role, text
    while True:
        head = START + shown[0] + SEPARATOR
        turn = head + shown[1] + END
        try:
            if parse(turn) == [(role, text)]:
                return turn, len(head), len(head) + len(shown[1])
        except ValueError:
            pass
        if shown != (role, text):
            raise AssertionError("escaped content must read back")
        shown = escape(role), escape(text)


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        roles, texts = ([x or "" for x in batch[c].to_pylist()] for c in ("role", "text"))
        turns = [render(*x) for x in zip(roles, texts, strict=True)]
        learned = [r == "assistant" for r in roles]
        yield pa.RecordBatch.from_pydict({
            "conv_id": batch["conv_id"], "turn": batch["turn"],
            "formatted": pa.array([t[0] for t in turns], pa.string()),
            "loss_start": pa.array([t[1] if x else 0 for t, x in zip(turns, learned, strict=True)], pa.int32()),
            "loss_end": pa.array([t[2] if x else 0 for t, x in zip(turns, learned, strict=True)], pa.int32())})


def format_turns(turns: DataFrame) -> DataFrame:
    """One row per turn: (conv_id, turn, formatted, loss_start, loss_end).

    A conversation is its turns' ``formatted`` texts end to end.  Characters
    ``loss_start`` to ``loss_end`` are learned: the text of assistant turns.
    Conversations of any length work, as nothing is gathered.
    """
    rows = turns.select("conv_id", "turn", F.col("role").cast("string").alias("role"),
                        F.col("text").cast("string").alias("text"))
    kinds = {f.name: f.dataType.simpleString() for f in rows.schema.fields}
    return rows.mapInArrow(_format, f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, formatted string, "
                                    "loss_start int, loss_end int")


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digests of conversations whose turns arrive in order, one at a time."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    open_id, state, kind = None, None, pa.int64()

    def row():
        return open_id, state[0], state[1].hexdigest(), state[2], state[3].hexdigest(), state[4]

    def out(rows):
        return pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in zip(zip(*rows, strict=True), [
                kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()], strict=True)], names)

    for batch in batches:
        kind, done = batch["conv_id"].type, []
        for conv, text, begin, end in zip(*(batch[c].to_pylist() for c in (
                "conv_id", "formatted", "loss_start", "loss_end")), strict=True):
            if state is None or conv != open_id:
                if state is not None:
                    done.append(row())
                open_id, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, said in parse(text):
                state[0] += 1
                state[1].update(f"{role}\n{said}\n".encode())
            learned = unescape(text[begin:end])
            state[2] += len(learned)
            state[3].update(learned.encode())
            state[4] += len(text)
        if done:
            yield out(done)
    if state is not None:
        yield out([row()])


def read_back(formatted: DataFrame) -> DataFrame:
    """One row per conversation, recovered by parsing the formatted turns:
    their number, a digest of roles and texts, and the length and digest of
    all learned text.  Turns stream through in order, so a conversation of
    any length takes constant memory."""
    kind = formatted.schema["conv_id"].dataType.simpleString()
    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
            .mapInArrow(_read_back, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, "
                                    "loss_sha256 string, formatted_chars long"))
