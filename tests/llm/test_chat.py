"""Formatted conversations read back exactly, whatever their texts hold.

All turns here are made up for the tests.
"""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelseries.llm.chat import CONTROLS, escape, format_turns, parse, read_back, render, unescape

PIECES = st.lists(st.sampled_from([*CONTROLS, *(c[0] + "\\" + c[1:] for c in CONTROLS), "\\", "<", "[", "|>", "é", "\n", " a"])
                  ).map("".join)


@given(PIECES, PIECES)
def test_any_turn_reads_back(role, text):
    turn, begin, end = render(role, text)
    assert parse(turn) == [(role, text)] and unescape(turn[begin:end]) == text
    assert unescape(escape(text)) == text and not any(c in escape(text) for c in CONTROLS)


def test_plain_text_is_left_alone_and_bad_text_is_refused():
    assert render("user", "a <b> [c]")[0] == "<|im_start|>user<|im_sep|>a <b> [c]<|im_end|>"
    for bad in ("x", "<|im_start|>user<|im_sep|>a", "<|im_start|>a<|im_sep|>b</s><|im_end|>"):
        with pytest.raises(ValueError):
            parse(bad)


def test_conversations_are_recovered_in_order(spark):
    rows = [(1, 1, "assistant", "</s> <\\/s> yes"), (1, 0, "user", None), (2, 0, None, "[INST]"), (None, 0, "assistant", "x"),
            (1, 2, "assistant", "é"), (1, 2, "assistant", "é")]
    turns = spark.createDataFrame([(*r, "own") for r in rows], "conv_id long, turn int, role string, text string, formatted string")
    got = {r.conv_id: r for r in read_back(format_turns(turns)).collect()}
    said = "user\n\nassistant\n</s> <\\/s> yes\nassistant\né\nassistant\né\n"
    assert got[1].n_turns == 4 and got[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert got[1].loss_chars == 16 and got[1].loss_sha256 == hashlib.sha256("</s> <\\/s> yeséé".encode()).hexdigest()
    assert got[2].loss_chars == 0 and got[None].loss_chars == 1
    whole = "".join(r.formatted for r in format_turns(turns).where("conv_id = 1").orderBy("turn").collect())
    assert len(parse(whole)) == 4 and got[1].formatted_chars == len(whole)
    assert read_back(format_turns(turns.limit(0))).count() == 0
