"""Quality rules for documents: fixed repetition rules and a trained, calibrated classifier."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listlens.llm.hashed_text import descend, features, labelled_sample, linear_scores, sigmoid
from listlens.llm.spans import Words, byte_set, find_words, span_hashes, text_blocks, window_hashes

#: Rows of each label that the classifier is trained on, at most; a tenth of them calibrates.
SAMPLE_PER_LABEL = 1500
#: Documents need this probability of good quality.
LEAST_PROBABILITY = 0.2

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8
_SYMBOLS = byte_set([ord(c) for c in "#*$%&|<>"])
_SPREAD = np.uint64(0x9E3779B97F4A7C15)

RESULT = (
    "doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint,"
    " base_failed boolean, kept boolean, probability double")


def _fit(sample: pa.Table) -> pa.Table:
    """Weights, then slope and offset of the calibration, of a logistic regression."""
    sample = sample.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    good = sample["label"].to_numpy() > 0
    if good.all() or not good.any():
        return pa.table({"model": pa.array([], pa.binary())})
    held = np.arange(len(good)) % 10 == 0
    found = features(sample["text"].filter(pa.array(~held)))
    target = good[~held].astype(float)
    balance = np.where(target > 0, 0.5 / max(1, target.sum()), 0.5 / max(1, (1 - target).sum()))

    def slopes(weights: np.ndarray, extra: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        off = balance * (sigmoid(found.scores(weights) + extra[0]) - target)
        return found.gradient(off) + 1e-7 * weights, np.array([off.sum()])

    weights, _ = descend(slopes, 1)
    # Platt's scaling on the rows that weren't trained on, with its smoothed targets.
    scores = features(sample["text"].filter(pa.array(held))).scores(weights)
    n_good, n_bad = good[held].sum(), (~good[held]).sum()
    target = np.where(good[held], (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    slope, offset = 1.0, 0.0
    for _ in range(50):
        p = sigmoid(slope * scores + offset)
        curve = p * (1 - p) + 1e-9
        hessian = np.array([[(curve * scores**2).sum() + 1e-3, (curve * scores).sum()], [(curve * scores).sum(), curve.sum() + 1e-3]])
        step = np.linalg.solve(hessian, [((p - target) * scores).sum() + 1e-3 * (slope - 1), (p - target).sum()])
        slope, offset = slope - np.clip(step[0], -1, 1), offset - np.clip(step[1], -1, 1)
    return pa.table({"model": [np.append(weights, [slope, offset]).astype(np.float32).tobytes()]})


def train_classifier(documents: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> bytes | None:
    """Train on labels (doc_id, quality: 0 is bad, 1 is good), in one task on a bounded sample.

    None unless both labels occur; documents are then judged by the fixed rules alone.
    """
    labels = labels.select("doc_id", F.expr("if(quality > 0, 1, if(quality = 0, 0, null))").alias("label"))
    sample = labelled_sample(documents, labels, [0, 1], per_label)
    fitted = sample.groupBy().applyInArrow(_fit, "model binary").first()
    return bytes(fitted.model) if fitted else None


def per_text(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many positions are set in each text."""
    return np.diff(np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))[at])


def repeated_in_text(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur more than once in their text, and which of these aren't the first."""
    keys = hashes ^ (owner.astype(np.uint64) + np.uint64(1)) * _SPREAD
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    repeated, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    later[order[1:][same]] = True
    return repeated, later


def repetition_counts(words: Words) -> np.ndarray:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words, a row for each text."""
    data, at = words.data, words.at
    inside = np.zeros(len(data) + 1, np.int8)
    inside[words.starts] += 1
    np.subtract.at(inside, words.ends, 1)
    inside = np.cumsum(inside, dtype=np.int8)[:-1] > 0
    # Lines end at a line feed or with their text.
    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate((at[:-1][np.diff(at) > 0], breaks + 1)))
    starts = starts[starts < len(data)]
    owner = np.searchsorted(at, starts, "right") - 1
    feed = np.append(breaks, len(data))
    ends = np.minimum(feed[np.searchsorted(feed, starts)], at[owner + 1])
    worded = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends, owner = starts[worded], ends[worded], owner[worded]
    _, later = repeated_in_text(span_hashes(words.sums, starts, ends), owner)
    n_texts = len(at) - 1
    # Windows of words, none across two texts.
    n_words = words.counts
    text = np.repeat(np.arange(n_texts), n_words)
    covered = np.zeros(len(text) + 1, np.int64)
    if len(text) >= REPEAT_WINDOW:
        from_word = np.flatnonzero(text[REPEAT_WINDOW - 1 :] == text[: len(text) - REPEAT_WINDOW + 1])
        sums = window_hashes(words.hashes, REPEAT_WINDOW)[from_word]
        repeated, _ = repeated_in_text(sums, text[from_word])
        np.add.at(covered, from_word[repeated], 1)
        np.subtract.at(covered, from_word[repeated] + REPEAT_WINDOW, 1)
    covered = np.cumsum(covered)[:-1] > 0
    return np.stack([
        n_words, per_text(inside & ((data & 0xC0) != 0x80), at), per_text(_SYMBOLS[data], at),
        np.bincount(owner[later], minlength=n_texts), per_text(covered, words.first)], 1)


def _judge(model: bytes | None, least: float) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = np.frombuffer(model, np.float32) if model else None
        for batch in batches:
            counts, probability = np.zeros((len(batch), 5), np.int64), np.ones(len(batch))
            for start, end, data, at in text_blocks(batch.column(1)):
                words = find_words(data, at, fold_case=False)
                counts[start:end] = repetition_counts(words)
                if weights is not None:
                    scores = linear_scores(find_words(data, at), weights[:-2])
                    probability[start:end] = sigmoid(weights[-2] * scores + weights[-1])
            n_words, *_, repeats = counts.T
            failed = (n_words < MIN_WORDS) | (100 * repeats > MAX_REPEATED_PERCENT * n_words)
            columns = [*counts.T, failed, ~failed & (probability >= least), probability]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(np.ascontiguousarray(c)) for c in columns)],
                ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "probability"])

    return judge


def judge_quality(documents: DataFrame, labels: DataFrame, least: float = LEAST_PROBABILITY) -> DataFrame:
    """Decide which documents to keep, from their whole texts.

    A document fails the fixed rules with fewer than 20 words, or if more than 30 % of its
    words stand in runs of eight words that occur twice or more in it. Of the others,
    those are kept that a classifier trained on the labelled ones gives at least the
    probability `least` of being good.

    Returns a row per input row: doc_id, n_words, word_chars (characters in words),
    n_symbols (characters of #*$%&|<>), n_dup_lines (lines with a word that equal an
    earlier line), n_repeat_words (words in repeated runs), base_failed, kept and
    probability (1 where no classifier could be trained). Words are runs of anything but
    white space. A null text has no words and so fails; null ids are kept as they are.
    """
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    model = train_classifier(documents, labels)
    return documents.mapInArrow(_judge(model, least), RESULT)
