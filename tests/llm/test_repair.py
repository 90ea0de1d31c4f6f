"""Conversation repair against a search over all edits."""

import hashlib
import heapq
import random
import re

import pytest

from panelseries.llm.repair import repair_report, repairs

GOOD = re.compile("(s?(ua)+)?")
BEGINS = re.compile("s?(ua)*u?")


def plain_repair(rows):
    """(cost, audit, turns) of the cheapest edits, by best-first search."""
    seen, faults = set(), []
    for _, role, text in rows:
        core = (text or "").rstrip(" \t\n\x0b\f\r")
        faults.append("blank" if not core else "duplicate" if (role, core and text) in seen
                      else "" if core[-1] in ".!?" else "truncated")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, roles, turns = heapq.heappop(heap)
        if at == len(rows) and GOOD.fullmatch(roles):
            return cost, audit, turns, faults
        if (at, roles[-1:]) in done or not BEGINS.fullmatch(roles):
            continue
        done.add((at, roles[-1:]))
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 2, audit + "I", at, roles + role[0], (*turns, (role, ""))))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, roles, turns))
            if faults[at] not in ("blank", "duplicate"):
                more = cost + (faults[at] == "truncated")
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (more + 2, audit + "R", at + 1, roles + new[0], (*turns, (new, text))))
                if role:
                    heapq.heappush(heap, (more, audit + "K", at + 1, roles + role[0], (*turns, (role, text))))


def plain_report(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    cost, audit, turns, faults = plain_repair(rows)
    numbers = {t for t, *_ in rows if t is not None}
    initials = [(r or "")[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    digest = hashlib.sha256("\n".join(f"{r}:{x}" for r, x in turns).encode()).hexdigest()
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit, digest)


@pytest.fixture(scope="module")
def conversations():
    """Made-up conversations with every kind of damage, and one long one."""
    draw = random.Random(2)
    text = lambda: draw.choice(["Yes.", "No!", "cut off", "", " \t", None, f"Text {draw.random()}.", f"Text {draw.random()}", "é。"])
    role = lambda: draw.choice(["user", "assistant", "user", "assistant", "system", "tool", None])
    found = {i: [(draw.choice([None, *range(9)]), role(), text()) for _ in range(draw.randrange(1, 9))] for i in range(150)}
    found[1000] = [(t, role(), text() or f"{t}?") for t in range(300)]
    found[1001] = [(t, "user" if t % 2 else "assistant", f"{t}.") for t in range(200)]
    found[1002] = [(1, "user", "Same.")] * 40
    return found


@pytest.mark.parametrize("chunk_rows", [1 << 16, 3])
def test_reports_equal_a_plain_search(spark, conversations, chunk_rows):
    rows = [(conv, *row, 0) for conv, found in conversations.items() for row in found]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, at int").repartition(5)
    got = {r[0]: tuple(r[1:]) for r in repair_report(repairs(turns, chunk_rows)).collect()}
    for conv, found in conversations.items():
        assert got[conv] == plain_report(found), (conv, found[:20])
    assert len(got) == len(conversations)


def test_an_empty_table_gives_an_empty_report(spark):
    assert repair_report(repairs(spark.createDataFrame([], "conv_id long, turn long, role string, text string"))).count() == 0
