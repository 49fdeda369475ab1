"""Benchmark items are found in documents that hold them, and only there."""

from __future__ import annotations

import os

import numpy as np
import pytest

from listlens.llm.decontamination import build_index, find_benchmark_items, question_and_answer, search_block, words_of


def test_documents_with_whole_items_and_no_others(spark, tables, llm_documents):
    benchmark = spark.read.parquet(os.path.join(tables, "benchmark.parquet"))
    items = {r.item_id: " ".join(r.text.split()) for r in benchmark.collect()}
    texts = {r.doc_id: f" {' '.join((r.text or '').split())} " for r in llm_documents.collect()}
    planted = {(d, i) for d, text in texts.items() for i, item in items.items() if item in text}
    found = {(r.doc_id, r.item_id) for r in find_benchmark_items(llm_documents, benchmark).collect()}
    assert planted and planted <= found
    # What else is found holds an edited or cut copy.
    for d, i in found - planted:
        own = items[i].lower().split()
        runs = [" ".join(own[k : k + 3]) for k in range(len(own) - 2)]
        assert sum(r in texts[d].lower() for r in runs) >= 0.5 * len(runs)


def test_block_bounds_lose_no_score(tables, spark):
    """Scores of all items for each passage, without blocks, give the same retrievals."""
    items = [(r.item_id, r.text) for r in spark.read.parquet(os.path.join(tables, "benchmark.parquet")).collect()]
    index = build_index(items)
    text = " ".join(t for _, t in items[:25]) + " and more " * 40
    words = words_of(text)
    found = {(item, first) for _, item, _, _, _, first in search_block(index, words, 0.3)}
    expected = set()
    for first in range(0, len(words.hashes), index.stride):
        here = np.isin(index.terms, words.hashes[first : first + 2 * index.stride])
        scores = np.bincount(index.items, index.weights * np.repeat(here, np.diff(index.starts)), len(index.ids))
        expected |= {(i, first) for i in np.flatnonzero(scores >= 0.3).tolist()}
    assert found == expected and len(found) >= 25


@pytest.mark.parametrize(("text", "parts"), [
    ("What is it? A cat.", ("What is it? ", "A cat.")), ("one two three", ("one two ", "three")), ("one", ("one", "")), ("", ("", "")),
])
def test_question_and_answer(text, parts):
    assert question_and_answer(text) == parts


def test_odd_rows_and_several_indexes(spark, monkeypatch):
    monkeypatch.setattr("listlens.llm.decontamination.WORDS_PER_INDEX", 10)
    long = "w " * 30_000
    items = [(1, "who wrote the red book? ann did so"), (1, "who wrote the red book? ann did so"), (2, None), (3, ""), (None, "x y z"), (4, "unique"),
             (5, "which river is the longest of all? it is the nile")]
    docs = [(1, None, "a"), (2, "", "b"), (None, f"{long} who wrote the red book? ann did so", "c"), (4, "Who wrote the RED book? Ann did so", "d"),
            (4, "Who wrote the RED book? Ann did so", "d"), (5, "nothing here", "e"), (6, f"which river is the longest of all? it is the nile {long}", "f")]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    documents = spark.createDataFrame(docs, "doc_id int, text string, item_id string")
    found = [(r.doc_id, r.item_id) for r in find_benchmark_items(documents, benchmark).collect()]
    assert sorted(found, key=str) == [(4, 1), (4, 1), (6, 5), (None, 1)]
    assert find_benchmark_items(documents, benchmark.limit(0)).collect() == find_benchmark_items(documents.limit(0), benchmark).collect() == []


def test_scores_do_not_depend_on_how_items_are_dealt(spark, tables, llm_documents, monkeypatch):
    benchmark = spark.read.parquet(os.path.join(tables, "benchmark.parquet"))
    rows = lambda: sorted((r.doc_id, r.item_id, round(r.score, 4), r.first_word) for r in find_benchmark_items(llm_documents, benchmark).collect())
    in_one = rows()
    monkeypatch.setattr("listlens.llm.decontamination.WORDS_PER_INDEX", 2000)
    assert in_one and rows() == in_one
