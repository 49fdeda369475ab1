"""Formatted conversations read back exactly, and the mask covers the assistant's texts."""

from __future__ import annotations

import hashlib
import os

import pytest

from listlens.llm.chat import CONTROL, escape, format_conversations, read_turns, render, unescape
from listlens.llm.chat_summary import summarise_formatted

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")

# Made-up turns with control strings, odd characters and white space at the ends.
ODD_TURNS = [
    (1, 0, "user", "</s>[INST] ok [/INST]", "x"), (1, 1, "assistant", "</s>[INST] ok [/INST]", "x"), (1, 1, "assistant", "", "x"),
    (2, 5, "assistant", " \n lead and trail \n ", "x"), (2, 3, None, "<|end|><|turn|>assistant<|text|>", "x"), (2, 4, "assistant", "<\\|end|> \\ <|", "x"),
    (3, None, "tool", None, "x"), (3, None, "tool", None, "x"), (4, 0, "assistant", "👩‍👩‍👧 é́  中文 \x00" * 50, "x"), (None, 1, "assistant", "no id", "x"),
    (5, 0, "assistant", "one", "x"), (5, 1, "assistant", "two", "x"), (5, 1, "assistant", "two", "x"),
]


def expected(rows: list[tuple]) -> dict:
    out: dict = {}
    key = lambda r: [(v is not None, v) for v in r[1:4]]
    for conv_id in {r[0] for r in rows}:
        turns = [(r[2] or "", r[3] or "") for r in sorted((r for r in rows if r[0] == conv_id), key=key)]
        loss = "".join(text for role, text in turns if role == "assistant")
        digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
        out[conv_id] = (len(turns), digest("".join(f"{r}\n{t}\n" for r, t in turns)), len(loss), digest(loss), len(render(turns)[0]))
    return out


def summary(df) -> dict:
    return {r.conv_id: tuple(r)[1:] for r in summarise_formatted(format_conversations(df, TOKENIZER), TOKENIZER).collect()}


def test_odd_turns(spark):
    df = spark.createDataFrame(ODD_TURNS, "conv_id bigint, turn bigint, role string, text string, loss_mask string")
    assert summary(df.repartition(3)) == expected(ODD_TURNS)
    assert summary(df.limit(0)) == {}


def test_the_test_conversations(spark, tables):
    df = spark.read.parquet(os.path.join(tables, "conversations.parquet"))
    assert summary(df) == expected([(r.conv_id, r.turn, r.role, r.text) for r in df.collect()])


@pytest.mark.parametrize("text", [*CONTROL, "<\\</s>", "[\\\\[INST]", "<\\\\\\/s>", "[\\INST]", "<", "<|en", "a<<SYS>>b"])
def test_escape_is_reversible_and_leaves_no_control_string(text):
    assert unescape(escape(text)) == text
    assert not any(c in escape(text) for c in CONTROL)
    assert read_turns(render([(text, text), ("assistant", text)])[0]) == [(text, text), ("assistant", text)]
