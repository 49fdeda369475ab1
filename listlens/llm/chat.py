"""Format conversations for training, with a loss mask over the assistant's texts.

A conversation is rendered whole, as `<|turn|>role<|text|>text<|end|>` for each turn, and
encoded once. The template's marks are special tokens, so no token reaches across the end
of a text, and the spans of turns meet the offsets of tokens by binary search.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Strings that this template or other common ones use as control marks.
CONTROL = [TURN, TEXT, END, "<|endoftext|>", "<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"]

# A text's control string gets a backslash after its first character; one that already has
# some there gets one more, so taking one away restores the text.
_rest = "|".join(re.escape(c[1:]) for c in CONTROL)
_ESCAPE = re.compile(rf"([<\[])(\\*)(?={_rest})")
_UNESCAPE = re.compile(rf"([<\[])\\(\\*)(?={_rest})")
_TURNS = re.compile(f"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.DOTALL)

FORMATTED = "conv_id bigint, text string, token_ids array<int>, loss_mask array<boolean>"


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, np.ndarray]:
    """The formatted text of (role, text) turns, and the spans of the assistant's texts."""
    parts, spans, at = [], [], 0
    for role, text in turns:
        head, text = f"{TURN}{escape(role)}{TEXT}", escape(text)
        start = at + len(head)
        if role == "assistant" and text:
            spans.append((start, start + len(text)))
        parts += [head, text, END]
        at = start + len(text) + len(END)
    return "".join(parts), np.array(spans, np.int64).reshape(-1, 2)


def mask_tokens(offsets: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which tokens lie in a span; both are sorted (start, end) pairs of characters."""
    mask = np.zeros(len(offsets), bool)
    firsts = np.searchsorted(offsets[:, 0], spans[:, 0], "left")
    lasts = np.searchsorted(offsets[:, 0], spans[:, 1], "left")
    for a, b in zip(firsts.tolist(), lasts.tolist(), strict=True):
        mask[a:b] = True
    return mask


@cache
def tokenizer(path: str):
    from tokenizers import AddedToken, Tokenizer

    loaded = Tokenizer.from_file(path)
    loaded.add_special_tokens([AddedToken(t, special=True, normalized=False) for t in (TURN, TEXT, END)])
    return loaded


def _conversations(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int | None, list[tuple[str, str]]]]:
    """(conv_id, turns) of rows that are sorted by conversation."""
    current, turns = None, []
    for batch in batches:
        for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if turns and conv_id != current:
                yield current, turns
                turns = []
            current = conv_id
            turns.append((role or "", text or ""))
    if turns:
        yield current, turns


def _formatter(path: str) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    schema = pa.schema([("conv_id", pa.int64()), ("text", pa.string()), ("token_ids", pa.list_(pa.int32())), ("loss_mask", pa.list_(pa.bool_()))])

    def encode(held: list[tuple]) -> pa.RecordBatch:
        rows = []
        encoded = tokenizer(path).encode_batch([text for _, text, _ in held], add_special_tokens=False)
        for (conv_id, text, spans), tokens in zip(held, encoded, strict=True):
            offsets = np.array(tokens.offsets, np.int64).reshape(-1, 2)
            rows.append((conv_id, text, tokens.ids, mask_tokens(offsets, spans)))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema.names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One thread for each task, as Spark runs a task on each core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        held, size = [], 0
        for conv_id, turns in _conversations(batches):
            held.append((conv_id, *render(turns)))
            size += len(held[-1][1])
            if size > 500_000:
                yield encode(held)
                held, size = [], 0
        if held:
            yield encode(held)

    return run


def format_conversations(conversations: DataFrame, tokenizer_file: str) -> DataFrame:
    """Render and encode each conversation once.

    conversations: conv_id, turn, role, text, in any order; rows of one turn are ordered by
    role and text, and all are kept. tokenizer_file: a byte-level BPE vocabulary in the
    tokenizers library's JSON form, at this path on every worker.

    Returns conv_id, text (formatted), token_ids and loss_mask (true for the tokens of the
    assistant's texts). Null roles and texts are empty ones, and rows without a conv_id
    form one conversation. Control strings inside texts are escaped; see unescape().
    """
    return (
        conversations.select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn", "role", "text")
        .repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
        .select("conv_id", "role", "text").mapInArrow(_formatter(tokenizer_file), FORMATTED)
    )


def read_turns(text: str) -> list[tuple[str, str]]:
    """The (role, text) turns of a formatted conversation."""
    return [(unescape(role), unescape(said)) for role, said in _TURNS.findall(text)]


def masked_texts(token_ids: np.ndarray, mask: np.ndarray, tokenizer_file: str) -> list[str]:
    """The text of each run of tokens under the mask, unescaped."""
    edges = np.flatnonzero(np.diff(np.concatenate(([False], mask, [False]))))
    runs = [token_ids[a:b].tolist() for a, b in edges.reshape(-1, 2)]
    return [unescape(t) for t in tokenizer(tokenizer_file).decode_batch(runs, skip_special_tokens=False)]
