"""Pack documents into training sequences of one length, as a cutting-stock problem.

A document is cut into whole sequences and a rest. Only the number of rests of each length
matters for packing them, so this histogram is all that a linear program gets: its columns
are patterns (how many rests of which length fill a sequence), and new ones are priced by
a knapsack over the lengths until none would save much. Each pattern is used a whole number
of times, and what is left over goes where it fits best. A rest then finds its place by its
rank among those of its length, without meeting the others.
"""

from __future__ import annotations

import base64
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listlens.llm.components import written

SEQUENCE_TOKENS = 1024
#: The token after each document's text.
END_TOKEN = 0
#: Column generation ends when no plan can need fewer sequences by more than this share, or by one.
GAP = 0.001
#: Token ids given out at once.
TOKENS_AT_ONCE = 4_000_000

#: How the vocabulary's text is split before its pairs are merged.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

PIECES = "doc_id bigint, start bigint, length bigint, token_ids binary, doc_tokens bigint, part int, nth bigint"


# ---------------------------------------------------------------- patterns

Pattern = dict[int, int]


def good_patterns(lengths: np.ndarray, values: np.ndarray, capacity: int) -> Iterator[tuple[float, Pattern]]:
    """The most valuable fillings of a sequence that hold each length, best first.

    An unbounded knapsack over the lengths finds the best filling of every room.
    """
    best, chosen = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    first = int(lengths[0])
    usable = np.searchsorted(lengths, np.arange(capacity + 1), "right").tolist()
    for room in range(first, capacity + 1):
        total = best[room - lengths[: usable[room]]] + values[: usable[room]]
        at = total.argmax()
        if total[at] > best[room - 1] + 1e-12:
            best[room], chosen[room] = total[at], at
        else:
            best[room] = best[room - 1]
    picked = chosen.tolist()
    worth = values + best[capacity - lengths]
    for i in np.argsort(-worth).tolist():
        pattern, room = Counter((int(lengths[i]),)), capacity - int(lengths[i])
        while room >= first:
            if picked[room] < 0:
                room -= 1
            else:
                length = int(lengths[picked[room]])
                pattern[length] += 1
                room -= length
        yield float(worth[i]), dict(pattern)


def first_patterns(counts: dict[int, int], capacity: int) -> dict[int, Pattern]:
    """A pattern for each length, which together can pack all counts, in parts.

    Each takes the longest pieces that still fit and is used until its length runs out, so
    no later one holds that length and their equations can be solved.
    """
    left, open_lengths, patterns = dict(counts), sorted(counts), {}
    while open_lengths:
        pattern, room = Counter(), capacity
        while at := bisect_right(open_lengths, room):
            length = open_lengths[at - 1]
            pattern[length] += 1
            room -= length
        times = min(left[length] / n for length, n in pattern.items())
        for length, n in pattern.items():
            left[length] -= n * times
        scarce = min(pattern, key=left.__getitem__)
        patterns[scarce] = dict(pattern)
        open_lengths.remove(scarce)
    return patterns


def fractional_patterns(counts: dict[int, int], capacity: int, gap: float = GAP) -> list[tuple[Pattern, float]]:
    """Patterns and how often to use each, in parts, so that all of counts are packed.

    Solves the linear program by the revised simplex method with column generation. It does
    without BLAS, whose threads may hang in a process that has been forked.
    """
    lengths = np.array(sorted(counts))
    row = {int(length): i for i, length in enumerate(lengths)}
    wanted = np.array([counts[int(length)] for length in lengths], float)
    started = first_patterns(counts, capacity)
    patterns = [started[int(length)] for length in lengths]
    inverse = np.eye(len(lengths))
    for length, pattern in started.items():
        own = inverse[row[length]]
        own /= pattern[length]
        for other, n in pattern.items():
            if other != length:
                inverse[row[other]] -= n * own
    used, values = (inverse * wanted).sum(axis=1), inverse.sum(axis=0)  # values: what a piece of each length costs at present
    full = lengths / capacity
    bound, trust = (full * wanted).sum(), 0.9  # no plan needs fewer sequences than the pieces fill
    while used.sum() - bound > max(gap * bound, 1):
        before = used.sum()
        # Priced by length, all full sequences are best; leaning on that keeps the search to them.
        for _, pattern in good_patterns(lengths, trust * full + (1 - trust) * values, capacity):
            rows, n = [row[length] for length in pattern], np.array(list(pattern.values()), float)
            if (values[rows] * n).sum() <= 1 + 1e-9:
                continue
            change = (inverse[:, rows] * n).sum(axis=1)
            rates = np.divide(used, change, out=np.full(len(used), np.inf), where=change > 1e-9)
            out = int(rates.argmin())
            step = rates[out]
            used = np.maximum(used - step * change, 0)
            used[out] = step
            patterns[out] = pattern
            pivot = inverse[out] / change[out]
            values = values + (1 - change.sum()) * pivot
            moved, across = np.flatnonzero(change), np.flatnonzero(pivot)
            inverse[np.ix_(moved, across)] -= np.outer(change[moved], pivot[across])
            inverse[out] = pivot
        if before - used.sum() < gap * before / 100:
            if not trust:
                break
            trust = trust / 2 if trust > 0.1 else 0.0
    return [(p, float(x)) for p, x in zip(patterns, used, strict=True) if x > 1e-9]


def fill_best(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Pack the pieces from the longest on, each where the least room is left."""
    bins: list[Pattern] = []
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            room = next((r for r in range(length, capacity) if open_bins[r]), capacity)
            if room == capacity:
                bins.append(Counter())
                at = len(bins) - 1
            else:
                at = open_bins[room].pop()
            bins[at][length] += 1
            open_bins[room - length].append(at)
    return bins


def plan_sequences(counts: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[tuple[Pattern, int]]:
    """Patterns and how many sequences to fill by each; together they hold exactly counts.

    counts: number of pieces of each length, 1 to capacity.
    """
    plan = [({capacity: 1}, counts[capacity])] if counts.get(capacity) else []
    left = {length: n for length, n in counts.items() if length < capacity and n}
    if not left:
        return plan
    for pattern, times in fractional_patterns(left, capacity):
        # An earlier pattern may have used up more than its part.
        whole = min(int(times + 1e-6), *(left[length] // n for length, n in pattern.items()))
        if whole:
            plan.append((pattern, whole))
            for length, n in pattern.items():
                left[length] -= whole * n
    same = Counter(tuple(sorted(p.items())) for p in fill_best(left, capacity))
    return plan + [(dict(pattern), n) for pattern, n in same.items()]


# ---------------------------------------------------------------- pieces

@cache
def _encoding(ranks_file: str):
    import tiktoken

    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _cutter(ranks_file: str, capacity: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Encode documents and cut them; nth counts the pieces of a length within a task."""
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int32(), pa.int64()]
    names = ["doc_id", "start", "length", "token_ids", "doc_tokens", "part", "nth"]

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, part = _encoding(ranks_file), TaskContext.get().partitionId()
        seen, rows, held = [0] * (capacity + 1), [], 0
        pack = lambda: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                ids = np.append(encoding.encode_to_numpy(text.as_py() or "", disallowed_special=()), END_TOKEN).astype("<u4")
                for start in range(0, len(ids), capacity):
                    own = ids[start : start + capacity]
                    rows.append((doc_id, start, len(own), own.tobytes(), len(ids), part, seen[len(own)]))
                    seen[len(own)] += 1
                    held += len(own)
                    if held >= TOKENS_AT_ONCE:
                        yield pack()
                        rows, held = [], 0
        if rows:
            yield pack()

    return cut


def _places(plan: list[tuple[Pattern, int]], capacity: int) -> Callable[[pd.Series, pd.Series], pd.DataFrame]:
    """The sequence and offset of a piece, by its length and its rank among those of its length."""
    slots: list[list[tuple[int, int, int, int]]] = [[] for _ in range(capacity + 1)]
    ranks, sequence = [0] * (capacity + 1), 0
    for pattern, times in plan:
        offset = 0
        for length, n in sorted(pattern.items(), reverse=True):
            slots[length].append((ranks[length], n, sequence, offset))
            ranks[length] += n * times
            offset += n * length
        sequence += times
    tables = [np.array(s, np.int64).reshape(-1, 4) for s in slots]

    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        length, rank = length.to_numpy(), rank.to_numpy()
        found = np.zeros((len(length), 2), np.int64)
        for own in np.unique(length).tolist():
            rows = np.flatnonzero(length == own)
            first, n, start, offset = tables[own][np.searchsorted(tables[own][:, 0], rank[rows], "right") - 1].T
            turn, slot = np.divmod(rank[rows] - first, n)
            found[rows] = np.column_stack((start + turn, offset + slot * own))
        return pd.DataFrame(found, columns=["sequence_id", "offset"])

    return place


def pack_documents(documents: DataFrame, ranks_file: str, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut documents into pieces and place these in sequences of at most capacity tokens.

    documents: doc_id, text; other columns are ignored. ranks_file: a byte-level BPE
    vocabulary, a line `base64 token, rank` for each, at this path on every worker.

    Returns a row for each piece: doc_id, start (tokens of its document before it), length,
    token_ids (little-endian, 32 bits each), doc_tokens, sequence_id and offset (its place
    there, without gaps from 0). A document's tokens are those of its text and END_TOKEN;
    a null text is empty. Each row is a document of its own, also with a null or repeated
    id. Strings that name special tokens are plain text.

    Only the histogram of lengths reaches Spark's driver, and only the patterns, at most
    some thousands, go to the tasks.
    """
    pieces = written(
        documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(_cutter(ranks_file, capacity), PIECES), "token-pieces")
    counts = written(pieces.groupBy("part", "length").agg(F.count("*").alias("n")), "piece-counts")
    plan = plan_sequences({r.length: r.n for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}, capacity)
    earlier = F.sum("n").over(Window.partitionBy("length").orderBy("part")) - F.col("n")
    place = F.pandas_udf(_places(plan, capacity), "sequence_id bigint, offset bigint")
    return (
        pieces.join(counts.select("part", "length", earlier.alias("earlier")), ["part", "length"])
        .withColumn("place", place("length", F.col("earlier") + F.col("nth")))
        .select("doc_id", "start", "length", "token_ids", "doc_tokens", "place.*"))
