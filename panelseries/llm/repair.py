"""Repair of conversations whose turns are damaged or out of order.

A sound conversation is an optional system turn followed by pairs of a user
and an assistant turn.  Rows may be kept, given the role that fits, or
deleted, and empty turns may be inserted; the cheapest edits are sought, and
among equals those whose letters come first in ASCII order.

The search is a Viterbi recursion from the end of a conversation to its start
over four states (nothing yet, after system, after user, after assistant).  A
conversation of any length is cut into chunks that run side by side, each
from a guessed vector of costs at its end.  Choices depend only on how costs
differ between states, so a chunk stands if its guess and the true vector
differ by a constant; all others run again, until none is left.  The edits
are then traced forward from the stitched costs.

Rows are taken by turn (nulls first), then role and text.  A null text is
blank; a null or unknown role fits nowhere and must be replaced.  Equal rows
after the first are duplicates.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelseries.llm.storage import stored

WHITE_SPACE = " \t\n\x0b\f\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
BLANK, DUPLICATE, TRUNCATED = 1, 2, 3
#: States: 0 nothing yet, 1 after system, 2 after user, 3 after assistant.
FOLLOWS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The state after the one role that may be inserted or assigned in each state.
FILLED = (2, 2, 3, 2)
ROLES = {2: "user", 3: "assistant"}
#: Cost of completing a conversation that ends in each state.
AT_END = (0, 4, 2, 0)
INITIALS = "sua"


@lru_cache(1 << 16)
def step(code: int, after: tuple[int, ...]) -> tuple[tuple[int, ...], tuple[tuple[str, int], ...]]:
    """One row of the recursion: costs before the row, less the smallest, and
    the first of the best edits in each state with the state it leads to.

    ``code`` is four times the row's fault plus the place of its role's
    initial in ``INITIALS`` (3: none).
    """
    fault, initial = code // 4, INITIALS[code % 4:code % 4 + 1]
    extra, costs, choices = int(fault == TRUNCATED), [], []
    for state in range(4):
        options = [(COST[DELETE] + after[state], DELETE, state)]
        if fault not in (BLANK, DUPLICATE):
            options.append((COST[REROLE] + extra + after[FILLED[state]], REROLE, FILLED[state]))
            if initial in FOLLOWS[state]:
                options.append((extra + after[FOLLOWS[state][initial]], KEEP, FOLLOWS[state][initial]))
        costs.append(min(options)[0])
        choices.append(options)
    for _ in range(3):  # no useful insertion is longer
        costs = [min(c, COST[INSERT] + costs[FILLED[s]]) for s, c in enumerate(costs)]
    for state, options in enumerate(choices):
        options.append((COST[INSERT] + costs[FILLED[state]], INSERT, FILLED[state]))
        choices[state] = min(o[1:] for o in options if o[0] == costs[state])
    return tuple(c - min(costs) for c in costs), tuple(choices)


def backward(codes: list[int], after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs at the start of a chunk from those at its end."""
    for code in reversed(codes):
        after = step(code, after)[0]
    return after


def trace(codes: list[int], after: tuple[int, ...], state: int, last: bool) -> tuple[list[str], int]:
    """The edits at each row of a chunk entered in ``state``, and the state it is left in."""
    choices = []
    for code in reversed(codes):
        after, choice = step(code, after)
        choices.append(choice)
    edits = []
    for choice in reversed(choices):
        found = ""
        while not found or found[-1] == INSERT:
            edit, state = choice[state]
            found += edit
        edits.append(found)
    while last and AT_END[state]:
        edits[-1] += INSERT
        state = FILLED[state]
    return edits, state


def _ordered(turns: DataFrame) -> DataFrame:
    """All rows in order, numbered by ``at``, with their fault and code."""
    rows = turns.select("conv_id", "turn", F.col("role").cast("string").alias("role"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    order = ["conv_id", "turn", "role", "text", "row"]
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()).repartitionByRange(*order)
                  .sortWithinPartitions(*order).drop("row").withColumn("at", F.monotonically_increasing_id()), "turns")
    first = rows.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("at").alias("at")).select("at", F.lit(True).alias("first"))
    core = F.rtrim("text", F.lit(WHITE_SPACE))
    fault = F.when(core == "", BLANK).when(F.col("first").isNull(), DUPLICATE) \
        .when(~F.right(core, F.lit(1)).isin(".", "!", "?"), TRUNCATED).otherwise(0)
    initial = F.coalesce(F.instr(F.lit(INITIALS), F.nullif(F.left("role", F.lit(1)), F.lit(""))), F.lit(0))
    return rows.join(first, "at", "left").withColumn("fault", fault).drop("first") \
        .withColumn("code", (4 * F.col("fault") + F.when(initial > 0, initial - 1).otherwise(3)).cast("int"))


def _converged(chunks: DataFrame) -> DataFrame:
    """(conv_id, chunk, after): costs at the end of every chunk, right up to a constant.

    ``chunks`` are those of conversations with several.  Each pass runs only
    the chunks whose costs at the end still differ from those that the next
    chunk found at its start.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before = [backward(c, tuple(a)) for c, a in zip(batch["codes"].to_pylist(), batch["after"].to_pylist(), strict=True)]
            yield batch.select(["conv_id", "chunk", "next", "after"]).append_column("before", pa.array(before, pa.list_(pa.int32())))

    kind = chunks.schema["conv_id"].dataType.simpleString()
    schema = f"conv_id {kind}, chunk long, next long, after array<int>, before array<int>"
    end, guess = (F.array(*map(F.lit, x)) for x in (AT_END, (0, 0, 0, 0)))
    known = stored(chunks.withColumn("after", F.when(F.col("next").isNull(), end).otherwise(guess)).mapInArrow(run, schema), "costs")
    while True:
        starts = known.select(F.col("conv_id").alias("of"), F.col("chunk").alias("following"), F.col("before").alias("found"))
        checked = known.join(starts, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("next") == F.col("following")), "left") \
            .withColumn("wrong", F.expr("found is not null and size(array_distinct(zip_with(found, after, (x, y) -> x - y))) > 1"))
        checked = stored(checked.select("conv_id", "chunk", "next", "after", "before", "found", "wrong"), "checked-costs")
        again = checked.where("wrong").select("conv_id", "chunk", F.col("found").alias("after"))
        if again.isEmpty():
            return known.select("conv_id", "chunk", "after")
        same = F.col("c.chunk") == F.col("a.chunk")
        rerun = chunks.alias("c").join(again.alias("a"), same & F.col("c.conv_id").eqNullSafe(F.col("a.conv_id"))) \
            .select("c.*", "a.after").mapInArrow(run, schema)
        known = stored(checked.where("not wrong").drop("found", "wrong").union(rerun), "costs")


def repairs(turns: DataFrame, chunk_rows: int = 1 << 16) -> DataFrame:
    """Every row in order (conv_id, at, turn, role, text, fault) with its
    ``edits``: insertions before it, what happens to it, and insertions after."""
    rows = stored(_ordered(turns), "faults")
    chunk = F.floor(F.col("at") / chunk_rows).cast("long")
    codes = F.transform(F.array_sort(F.collect_list(F.struct("at", "code"))), lambda x: x["code"])
    chunks = rows.groupBy("conv_id", chunk.alias("chunk")).agg(F.min("at").alias("first"), codes.alias("codes"))
    chunks = stored(chunks.withColumn("next", F.expr("lead(chunk) over (partition by conv_id order by chunk)"))
                    .withColumn("start", F.expr("lag(chunk) over (partition by conv_id order by chunk) is null")), "chunks")
    several = chunks.where("next is not null or not start").select("conv_id", "chunk", "next", "codes")
    after = _converged(several).select(F.col("conv_id").alias("of"), F.col("chunk").alias("ends"), "after")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edits, left = [], []
            for row in batch.select(["codes", "after", "next", "start"]).to_pylist():
                found = [trace(row["codes"], tuple(row["after"] or AT_END), s, row["next"] is None)
                         for s in range(1 if row["start"] else 4)]
                edits.append([x[0] for x in found])
                left.append([x[1] for x in found])
            yield batch.select(["conv_id", "chunk", "first"]).append_column("edits", pa.array(edits, pa.list_(pa.list_(pa.string())))) \
                .append_column("left", pa.array(left, pa.list_(pa.int32())))

    kind = rows.schema["conv_id"].dataType.simpleString()
    traced = stored(chunks.join(after, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("chunk") == F.col("ends")), "left")
                    .select("conv_id", "chunk", "first", "codes", "after", "next", "start")
                    .mapInArrow(run, f"conv_id {kind}, chunk long, first long, edits array<array<string>>, left array<int>"), "edits")
    # A chunk is entered in the state in which the one before it is left.
    entered = traced.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("chunk", "first", "left"))).alias("parts")).select(
        F.explode(F.arrays_zip(F.col("parts.first").alias("first"), F.expr(
            "aggregate(parts, array(0), (s, x) -> concat(s, array(x.left[element_at(s, -1)])))").alias("state"))).alias("part")) \
        .select("part.*").where("first is not null")
    edits = traced.join(entered, "first").select("first", F.posexplode(F.expr("edits[state]")).alias("i", "edits")) \
        .select((F.col("first") + F.col("i")).alias("at"), "edits")
    return rows.join(edits, "at").select("conv_id", "at", "turn", "role", "text", "fault", "edits")


def edited(edits: str, role: str | None, text: str, state: int) -> tuple[list[tuple[str, str]], int]:
    """The (role, text) turns that a row becomes, and the state after them."""
    turns = []
    for edit in edits:
        if edit == KEEP:
            state = FOLLOWS[state][role[0]]
            turns.append((role, text))
        elif edit != DELETE:
            state = FILLED[state]
            turns.append((ROLES[state], text if edit == REROLE else ""))
    return turns, state


class _Report:
    """What the report says of one conversation, gathered row by row."""

    NAMES = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

    def __init__(self):
        self.faults, self.cost, self.illegal, self.state = [0] * 4, 0, 0, 0
        self.initial = self.low = self.turn = None
        self.turns, self.audit, self.text, self.begun = 0, [], hashlib.sha256(), False

    def add(self, turn: int | None, role: str | None, text: str, fault: int, edits: str) -> None:
        if turn is not None and turn != self.turn:
            self.low, self.turn, self.turns = turn if self.low is None else self.low, turn, self.turns + 1
        initial = (role or "")[:1]
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        self.faults[fault] += 1
        self.audit.append(edits)
        self.cost += sum(map(COST.__getitem__, edits)) + (fault == TRUNCATED and DELETE not in edits)
        kept, self.state = edited(edits, role, text, self.state)
        for turn_ in kept:
            self.text.update(("\n" * self.begun + ":".join(turn_)).encode())
            self.begun = True

    def row(self) -> tuple:
        gaps = self.turn - self.low + 1 - self.turns if self.turns else 0
        return gaps, *self.faults[1:], self.illegal, self.cost, "".join(self.audit), self.text.hexdigest()


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row per conversation from the rows of :func:`repairs`: missing turn
    numbers, faults, neighbours whose roles do not follow each other, the cost
    and letters of all edits, and a digest of the repaired turns.

    Rows stream through in order, so a long conversation takes little memory.
    """
    kind = repaired.schema["conv_id"].dataType

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["conv_id", *_Report.NAMES, "audit", "repaired_sha256"]
        kinds = [*[pa.int64()] * 6, pa.string(), pa.string()]
        current, open_id = None, None
        for batch in batches:
            done = []
            for conv, *row in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text", "fault", "edits")), strict=True):
                if current is None or conv != open_id:
                    if current:
                        done.append((open_id, *current.row()))
                    current, open_id = _Report(), conv
                current.add(*row)
            id_kind = batch["conv_id"].type
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in done], k) for i, k in enumerate([id_kind, *kinds])], names)
        if current:
            yield pa.RecordBatch.from_arrays([pa.array([x], k) for x, k in zip((open_id, *current.row()), [id_kind, *kinds], strict=True)], names)

    longs = ", ".join(f"{x} long" for x in _Report.NAMES)
    return repaired.repartition("conv_id").sortWithinPartitions("conv_id", "at") \
        .mapInArrow(run, f"conv_id {kind.simpleString()}, {longs}, audit string, repaired_sha256 string")
