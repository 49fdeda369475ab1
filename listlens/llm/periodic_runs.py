"""Find word sequences that repeat four times or more in a row, and collapse them.

A suffix automaton of the words has a state for every group of word sequences that end at
the same places. Its suffix links form a tree, in which the sequences that end at a word
lie on the path from that word's state to the root. Reading on by one word gives the states
on that path a new last occurrence. The path falls into pieces by their last occurrence so
far, which splay trees hold, as in a link-cut tree, so one access visits and joins them all.
A piece says how long the words up to here and those up to an earlier place agree. If they
agree for longer than the two are apart, the text repeats itself at that distance.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listlens.llm.spans import Words, find_words, mix, text_blocks, window_hashes

#: A run is at least this many words long and this many times as long as its period.
LEAST_WORDS, LEAST_TIMES = 6, 4
#: Every word of a run is in so many neighbouring words that stand in the run again.
REPEATED_WORDS = 5

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
COLLAPSED = "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, text string"


def suffix_automaton(words: list) -> tuple[list[int], list[int], list[int]]:
    """The longest sequence and the suffix link of each state, and the state of each prefix.

    States count from 1, the empty sequence; its link is 0.
    """
    steps, longest, link, prefixes = [{}, {}], [0, 0], [0, 0], []
    last = 1
    for n, word in enumerate(words, 1):
        new = len(longest)
        steps.append({})
        longest.append(n)
        at = last
        while at and word not in steps[at]:
            steps[at][word] = new
            at = link[at]
        link.append(1)
        if at:
            after = steps[at][word]
            if longest[after] > longest[at] + 1:
                # Its shorter sequences now end here too, so they get a state of their own.
                short = len(longest)
                steps.append(steps[after].copy())
                longest.append(longest[at] + 1)
                link.append(link[after])
                link[after] = short
                while at and steps[at].get(word) == after:
                    steps[at][word] = short
                    at = link[at]
                after = short
            link[new] = after
        prefixes.append(new)
        last = new
    return longest, link, prefixes


def agreements(longest: list[int], link: list[int], prefixes: list[int]) -> Iterator[tuple[int, int, int]]:
    """(end, earlier end, words): how far the words up to two places agree, going back.

    For each place (from 0) in order, the earlier places come that are the last occurrence
    of some sequence ending here.
    """
    size = len(longest)
    # Above and below a state in the splay tree of its piece; the root state stays out.
    above, below = [0] * size, [0] * size
    up = [0 if x == 1 else x for x in link]
    seen = [-1] * size  # the last occurrence of a piece, held at the root of its splay tree

    def rotate(x: int, parent: int) -> None:
        over = up[parent]
        if above[parent] == x:
            inner = above[parent] = below[x]
            below[x] = parent
        else:
            inner = below[parent] = above[x]
            above[x] = parent
        if inner:
            up[inner] = parent
        if above[over] == parent:
            above[over] = x
        elif below[over] == parent:
            below[over] = x
        up[parent], up[x], seen[x] = x, over, seen[parent]

    def splay(x: int) -> None:
        while True:
            parent = up[x]
            if above[parent] != x and below[parent] != x:
                return
            over = up[parent]
            if above[over] == parent or below[over] == parent:
                if (above[over] == parent) == (above[parent] == x):
                    rotate(parent, over)
                else:
                    rotate(x, parent)
                    parent = over
            rotate(x, parent)

    for end, state in enumerate(prefixes):
        joined, x = 0, state
        while x:
            splay(x)
            earlier = seen[x]
            if earlier >= 0:
                yield end, earlier, longest[x]
            if below[x]:
                seen[below[x]] = earlier
            below[x] = joined
            joined, x = x, up[x]
        splay(state)
        seen[state] = end


def find_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, by start and period.

    A run is a stretch of LEAST_WORDS or more words that equal those one period before, at
    least LEAST_TIMES periods long, which no neighbouring word continues. period is the
    smallest one. Memory is about 1 KB a word.
    """
    ends = {}
    for end, earlier, shared in agreements(*suffix_automaton(words)):
        period = end - earlier
        if shared >= (LEAST_TIMES - 1) * period and shared + period >= LEAST_WORDS:
            ends[end - shared - period + 1, period] = end
    return [(start, end - start + 1, period) for (start, period), end in sorted(ends.items())]


def repetitive_stretches(words: Words) -> np.ndarray:
    """First word and end of the stretches of a block of texts that can hold runs.

    Each of their words is in REPEATED_WORDS words that stand again at most a quarter of
    the stretch away. So most text never gets an automaton.
    """
    none = np.zeros((0, 2), np.int64)
    total = len(words.hashes)
    if total < LEAST_WORDS:
        return none
    text = np.repeat(np.arange(len(words.counts)), words.counts)
    keys = window_hashes(words.hashes, REPEATED_WORDS) ^ mix(text[: total - REPEATED_WORDS + 1].astype(np.uint64))
    whole = np.flatnonzero(text[: len(keys)] == text[REPEATED_WORDS - 1 :])
    order = whole[np.argsort(keys[whole], kind="stable")]
    again = np.flatnonzero(keys[order[1:]] == keys[order[:-1]])
    gaps = order[again + 1] - order[again]
    nearest = np.full(len(keys), total)
    nearest[order[again]] = gaps
    nearest[order[again + 1]] = np.minimum(nearest[order[again + 1]], gaps)
    starts = np.flatnonzero(nearest < total)
    reach = words.counts[text[starts]] // LEAST_TIMES
    while True:
        near = nearest[starts] <= reach
        starts = starts[near]
        if not len(starts):
            return none
        # Neighbours belong together if they overlap or touch within a text.
        cuts = np.flatnonzero((np.diff(starts) > REPEATED_WORDS) | (np.diff(text[starts]) > 0)) + 1
        firsts, lasts = starts[np.append(0, cuts)], starts[np.append(cuts - 1, -1)]
        if near.all():
            return np.column_stack((firsts, lasts + REPEATED_WORDS))
        reach = np.repeat((lasts + REPEATED_WORDS - firsts) // LEAST_TIMES, np.diff(np.concatenate(([0], cuts, [len(starts)]))))


def _collapse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, at in text_blocks(batch.column(1)):
            words = find_words(data, at, fold_case=False)
            kept = np.ones(len(words.hashes), bool)
            runs: list[list[tuple[int, int, int]]] = [[] for _ in range(end - row)]
            for a, b in repetitive_stretches(words).tolist():
                text = int(np.searchsorted(words.first, a, "right")) - 1
                for start, length, period in find_runs(words.hashes[a:b].tolist()):
                    kept[a + start + period : a + start + length] = False
                    runs[text].append((a + start - int(words.first[text]), length, period))
            raw, texts = data.tobytes(), []
            for i, (a, b) in enumerate(itertools.pairwise(at.tolist())):
                own = raw[a:b].split()
                if runs[i]:
                    own = itertools.compress(own, kept[words.first[i] : words.first[i + 1]].tolist())
                texts.append(b" ".join(own))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, end - row),
                 pa.array([[dict(zip(("start", "length", "period"), run, strict=True)) for run in own] for own in runs], pa.list_(_RUN)),
                 pa.array(texts, pa.binary()).cast(pa.string())], ["doc_id", "runs", "text"])


def collapse_runs(documents: DataFrame) -> DataFrame:
    """Each document's runs of repeated word sequences, and its text with each of them once.

    documents: doc_id, text; other columns are ignored. Returns a row for each row: doc_id;
    runs, an array of start (word from 0), length and period (in words), by start and
    period; and text, the words joined by single spaces, without those that any run holds
    after its first period. Words are runs of anything but ASCII white space, compared
    exactly. find_runs says what a run is. A null text has no words, a null id stays null,
    and repeated rows each count.
    """
    return documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(_collapse, COLLAPSED)


def summarise_runs(collapsed: DataFrame) -> DataFrame:
    """Counts and check values for the result of collapse_runs.

    Returns doc_id; n_runs; start, length, period and exponent_milli (1000 * length / period,
    rounded down) of the run with the most repetitions, the first of equal ones, or nulls;
    runs_sha256, of a line `start,length,period` for each run; collapsed_sha256, of the text.
    """
    most = F.expr("""aggregate(slice(runs, 2, size(runs)), try_element_at(runs, 1),
        (best, run) -> if(run.length * best.period > best.length * run.period, run, best))""")
    return collapsed.withColumn("_most", most).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "_most.start", "_most.length", "_most.period",
        F.expr("1000 * _most.length div _most.period").alias("exponent_milli"),
        F.expr("sha2(array_join(transform(runs, r -> concat_ws(',', r.start, r.length, r.period) || '\\n'), ''), 256)").alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"))
