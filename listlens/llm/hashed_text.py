"""Hashed word and character n-gram features of texts, and linear scores over them.

A text's features are its words, A-Z taken as a-z, and its runs of four bytes, each hashed
to one of 2**18 weights. Runs of bytes count by their share of the text; words by their
number over the square root of the text's words, so that a few telling words show in a
long text too.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listlens.llm.spans import Words, find_words, text_blocks

BITS = 18
N_WEIGHTS = 2 << BITS
#: Weight of every word that repeats the one before it.
REPEATED = N_WEIGHTS - 1
_RUN = 4


def _buckets(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The weight of each run of four bytes and of each word of a block."""
    data = words.data.astype(np.uint32)
    runs = data[: max(0, len(data) - _RUN + 1)].copy()
    for i in range(1, _RUN):
        runs |= data[i : len(runs) + i] << np.uint32(8 * i)
    runs = runs * np.uint32(2654435761) >> np.uint32(32 - BITS)
    own = (words.hashes >> np.uint64(64 - BITS)).astype(np.uint32) + np.uint32(1 << BITS)
    repeats = words.hashes[1:] == words.hashes[:-1]
    own[1:][repeats] = REPEATED
    return runs, own


def _scales(n_runs: np.ndarray, n_words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return 30 / np.maximum(n_runs, 1), 1 / np.sqrt(np.maximum(n_words, 1))


def linear_scores(words: Words, weights: np.ndarray) -> np.ndarray:
    """The sum of weight times feature for each text of a block."""
    runs, own = _buckets(words)
    sums = np.concatenate(([0], np.cumsum(weights[runs], dtype=np.float64)))
    ends = np.minimum(np.maximum(words.at[1:] - _RUN + 1, words.at[:-1]), len(runs))
    starts = np.minimum(words.at[:-1], ends)
    word_sums = np.concatenate(([0], np.cumsum(weights[own], dtype=np.float64)))
    by_run, by_word = _scales(ends - starts, words.counts)
    return (sums[ends] - sums[starts]) * by_run + np.diff(word_sums[words.first]) * by_word


class Features:
    """Features of some texts as the cells of a sparse matrix, given row by row."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, values: np.ndarray, n_rows: int) -> None:
        self.n_rows, self.columns, self.values = n_rows, columns, values
        self.row_starts = np.flatnonzero(np.diff(rows, prepend=-1))
        self.rows = rows[self.row_starts]
        order = np.argsort(columns, kind="stable")
        self.column_rows, self.column_values = rows[order], values[order]
        self.column_starts = np.flatnonzero(np.diff(columns[order].astype(np.int64), prepend=-1))
        self.used_columns = columns[order[self.column_starts]]

    def scores(self, weights: np.ndarray) -> np.ndarray:
        out = np.zeros(self.n_rows)
        if len(self.rows):
            out[self.rows] = np.add.reduceat(self.values * weights[self.columns], self.row_starts)
        return out

    def gradient(self, of_scores: np.ndarray) -> np.ndarray:
        out = np.zeros(N_WEIGHTS)
        if len(self.rows):
            out[self.used_columns] = np.add.reduceat(self.column_values * of_scores[self.column_rows], self.column_starts)
        return out

    def rows_with(self, chosen: np.ndarray) -> np.ndarray:
        """How many of the chosen rows, given as a mask, have each feature."""
        out = np.zeros(N_WEIGHTS)
        if len(self.rows):
            out[self.used_columns] = np.add.reduceat(chosen[self.column_rows].astype(np.int64), self.column_starts)
        return out

    def only(self, wanted: np.ndarray) -> Features:
        """The cells of wanted features, given as a mask over all."""
        keep = wanted[self.columns]
        rows = np.repeat(self.rows, np.diff(np.append(self.row_starts, len(self.columns))))
        return Features(rows[keep], self.columns[keep], self.values[keep], self.n_rows)


def features(texts: pa.Array) -> Features:
    """The features that linear_scores weighs, for training on a bounded number of texts."""
    cells = []
    for row, _, data, at in text_blocks(texts):
        words = find_words(data, at)
        runs, own = _buckets(words)
        for i, (a, b, c, d) in enumerate(zip(at[:-1], at[1:], words.first[:-1], words.first[1:], strict=True), row):
            b = max(a, min(b - _RUN + 1, len(runs)))
            for part, scale in zip((runs[a:b], own[c:d]), _scales(b - a, d - c), strict=True):
                columns, counts = np.unique(part, return_counts=True)
                cells.append((np.full(len(columns), i, np.int32), columns, (counts * scale).astype(np.float32)))
    rows, columns, values = map(np.concatenate, zip(*cells, strict=True))
    return Features(rows, columns, values, len(texts))


def descend(gradient: Callable, n_extra: int, rounds: int = 60, rate: float = 0.3) -> tuple[np.ndarray, np.ndarray]:
    """Minimise by AdaGrad: weights of all features and n_extra other parameters, from 0.

    gradient(weights, extra) returns the gradients of both.
    """
    weights, extra = np.zeros(N_WEIGHTS), np.zeros(n_extra)
    squares = np.full(N_WEIGHTS, 1e-8), np.full(n_extra, 1e-8)
    for _ in range(rounds):
        for parameter, square, slope in zip((weights, extra), squares, gradient(weights, extra), strict=True):
            square += slope**2
            parameter -= rate * slope / np.sqrt(square)
    return weights, extra


def sigmoid(scores: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(scores, -40, 40)))


def labelled_sample(documents: DataFrame, labels: DataFrame, values: list[int], per_value: int) -> DataFrame:
    """(doc_id, text, label) of up to per_value labelled documents for each label value.

    labels: doc_id, label. The documents are those with the smallest hashes of doc_id, so
    every run takes the same ones, and they are chosen before any text is read.
    """
    sample = None
    for value in values:
        own = labels.where(F.col("label") == value).where("doc_id is not null").select(F.col("doc_id").cast("bigint").alias("doc_id"), "label")
        own = own.distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_value)
        sample = sample.unionAll(own) if sample else own
    # At most len(values) * per_value short rows.
    return documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
