"""The Jaccard join against a comparison of every pair, and the component search."""

from __future__ import annotations

import os
import random
import re

import numpy as np
import pytest

from listlens.llm import components as llm_components
from listlens.llm import jaccard_join
from listlens.llm.components import components


def shingle_set(text: str | None) -> frozenset:
    words = [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", text or "")]
    if len(words) < 5:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i : i + 5]) for i in range(len(words) - 4))


def expected_groups(rows: list[tuple], percent: int = 75) -> dict:
    """Set size and smallest reachable id of each document, from all pairs."""
    sets = {i: shingle_set(text) for i, text in rows}
    holders: dict = {}
    for i, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(i)
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, s in sets.items():
        for j in {j for x in s for j in holders[x] if j > i}:
            both = len(s & sets[j])
            if 100 * both >= percent * (len(s) + len(sets[j]) - both):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(s), find(i)) for i, s in sets.items()}


def groups_of(spark, rows: list[tuple]) -> dict:
    found = jaccard_join.jaccard_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert len(found) == len(rows)
    return {r.doc_id: (r.n_shingles, r.component_id) for r in found}


def varied_rows() -> list[tuple]:
    """Made-up texts: chains of edited copies, shared passages, short and blank texts."""
    pick = random.Random(5)
    word = lambda: f"w{pick.randrange(4000)}"
    common = [word() for _ in range(40)]
    texts: list = [None, "", " \n\t ", "one", "One", "two words", "a b c d", "a b c d e", "A B C D E"]
    for size in (8, 30, 31, 90, 400):
        for _ in range(6):
            text = [word() for _ in range(size)] + (common if pick.random() < 0.6 else [])
            texts.append(" ".join(text))
            for _ in range(pick.randrange(8)):
                text = list(text)
                for _ in range(max(1, len(text) // 60)):
                    text[pick.randrange(len(text))] = word()
                texts.append(" ".join(text))
            texts.append(texts[-1])
    pick.shuffle(texts)
    return list(enumerate(texts))


def test_equals_the_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_DOCUMENTS", 7)
    rows = varied_rows()
    assert groups_of(spark, rows) == expected_groups(rows)


def test_equals_the_comparison_of_all_pairs_on_documents(spark, llm_documents):
    rows = [(r.doc_id, r.text) for r in llm_documents.select("doc_id", "text").collect()]
    assert groups_of(spark, rows) == expected_groups(rows)


def test_missing_and_repeated_ids_and_an_empty_table(spark):
    rows = [(None, "a b c d e f"), (3, "a b c d e f"), (3, "a b c d e f"), (2, "a b c d e f"), (9, None)]
    found = jaccard_join.jaccard_groups(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted((r.doc_id or -1, r.n_shingles, r.component_id) for r in found if r.doc_id) == [(2, 2, 2), (3, 2, 2), (3, 2, 2), (9, 0, 9)]
    assert [(r.n_shingles, r.component_id) for r in found if r.doc_id is None] == [(2, None)]
    assert groups_of(spark, [(1, "x")][:0]) == {}


@pytest.mark.parametrize("at_once", [10**6, 90])
def test_components_of_paths_stars_and_loops(spark, monkeypatch, at_once):
    monkeypatch.setattr(llm_components, "LINKS_AT_ONCE", at_once)
    pick = np.random.default_rng(1)
    links = [(i, i + 1) for i in range(100, 160)] + [(200, i) for i in range(201, 240)] + [(5, 5)]
    links += [tuple(map(int, x)) for x in pick.integers(300, 400, (60, 2))]
    pick.shuffle(links)
    nodes = sorted({n for a, b in links for n in (a, b) if a != b})
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            if a != b:
                root[a] = root[b] = min(root[a], root[b])
    found = components(spark.createDataFrame([tuple(map(int, x)) for x in links], "a bigint, b bigint").repartition(5))
    assert {r.node: r.component for r in found.collect()} == root
    assert os.path.isdir(spark.conf.get("spark.checkpoint.dir"))
