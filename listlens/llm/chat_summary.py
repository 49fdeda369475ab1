"""Digests of formatted conversations, computed from the formatted output alone."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from listlens.llm.chat import masked_texts, read_turns


def _summariser(tokenizer_file: str) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    schema = pa.schema([
        ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64())])
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()

    def summarise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conv_id, text, ids, mask in zip(*batch.columns, strict=True):
                text = text.as_py()
                turns = read_turns(text)
                loss = "".join(masked_texts(ids.values.to_numpy(), np.array(mask.values.to_numpy(zero_copy_only=False), bool), tokenizer_file))
                rows.append((
                    conv_id.as_py(), len(turns), digest("".join(f"{role}\n{said}\n" for role, said in turns)), len(loss), digest(loss), len(text)))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), schema.types, strict=True)], schema.names)

    return summarise


def summarise_formatted(formatted: DataFrame, tokenizer_file: str) -> DataFrame:
    """Check values for the result of format_conversations, a row for each conversation.

    Returns conv_id; n_turns; turns_sha256, of role, line feed, text, line feed for each
    turn read back from the formatted text; loss_chars and loss_sha256, of all text that
    the tokens under the loss mask stand for; formatted_chars.
    """
    return formatted.select("conv_id", "text", "token_ids", "loss_mask").mapInArrow(
        _summariser(tokenizer_file),
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint")
