"""Runs of repeated words, compared with a search over all starts and periods."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from listlens.llm.periodic_runs import collapse_runs, find_runs, summarise_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def slow_runs(words: list) -> list[tuple[int, int, int]]:
    """Every run, found by extending each period at each place."""
    found = set()
    for period in range(1, len(words) // 4 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            smaller = any(all(words[i] == words[i + p] for i in range(at, at + length - p)) for p in range(1, period))
            if length >= max(6, 4 * period) and not smaller:
                found.add((at, length, period))
            at = end + 1
    return sorted(found)


def expected(doc_id: int, text: str | None) -> tuple:
    words = WORD.findall(text or "")
    runs = slow_runs(words)
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    return (doc_id, len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
            digest("".join(f"{a},{b},{c}\n" for a, b, c in runs)), digest(" ".join(w for i, w in enumerate(words) if i not in dropped)))


@pytest.mark.parametrize("letters", [1, 2, 3, 5])
def test_runs_of_random_words(letters):
    random.seed(letters)
    for _ in range(150):
        words = random.choices("abcde"[:letters], k=random.randrange(60))
        assert find_runs(words) == slow_runs(words)


def made_up_texts() -> list[tuple[int, str | None]]:
    random.seed(5)
    texts = [None, "", " \n ", "no no no no no", "no no no no no no", "No no No no No no No no", "a b\tc\na b c a\x0bb c a b  c", "é 中 é 中 é 中 é 中 é 中 é"]
    for _ in range(150):
        parts = [random.choices("abcdefgh", k=random.randrange(12)) * random.choice([1, 1, 2, 4, 7]) for _ in range(6)]
        texts.append(random.choice([" ", "\n", "  "]).join(w for part in parts for w in part))
    return list(enumerate(texts)) + [(3, "no no no no no"), (7, "the same id")]


def test_collapsed_texts(spark):
    rows = made_up_texts()
    df = spark.createDataFrame([(i, t, "x", "y") for i, t in rows], "doc_id int, text string, runs string, _most string")
    found = [tuple(r) for r in summarise_runs(collapse_runs(df.repartition(3))).collect()]
    key = lambda r: (r[0], r[-1])
    assert sorted(found, key=key) == sorted((expected(*r) for r in rows), key=key)
    assert collapse_runs(df.limit(0)).collect() == []


def test_long_repetitions():
    phrase = [f"w{i}" for i in range(5000)]
    assert find_runs(["a"] * 20000) == [(0, 20000, 1)]
    assert find_runs(["x", *phrase * 4, "y"]) == [(1, 20000, 5000)]
    words = np.random.default_rng(1).integers(0, 1000, 20000).tolist()
    assert find_runs(words) == []
