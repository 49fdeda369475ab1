"""Find benchmark items in training documents: a BM25 index of the items, queried by passages.

Each document is cut into overlapping passages, long enough that any item lies whole in
one. A passage's words are a query to an inverted index of the items, whose scores are
shares of an item's score for its own text. Items are in blocks; the highest weight of each
word in each block bounds the scores there, and only blocks that may reach the threshold
are scored (block-max WAND). What is retrieved is verified by the runs of words that
passage and item share, in the item's question and in its answer.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listlens.llm.components import written
from listlens.llm.spans import NON_LETTERS, Words, find_words, text_blocks, window_hashes, word_hash

#: Share of an item's own BM25 score that retrieves it.
LEAST_SCORE = 0.6
#: Share of the word runs of question and of answer that must be in the passage.
LEAST_QUESTION, LEAST_ANSWER = 0.6, 0.5
RUN = 3
K1, B = 1.2, 0.75

#: An index holds items of about so many words; the documents are read once for each index.
WORDS_PER_INDEX = 500_000
BLOCKS = 64
#: A word as a pattern, for what Spark counts over all items.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_SENTENCE_END = re.compile(r"[.!?]\s+(?=\S)")

FOUND = "doc_id bigint, item_id bigint, score double, question_overlap double, answer_overlap double, first_word bigint"


def question_and_answer(text: str) -> tuple[str, str]:
    """An item's answer is its last sentence, or the last third of the words of its only one."""
    ends = [m.end() for m in _SENTENCE_END.finditer(text)]
    if not ends:
        words = [m.start() for m in re.finditer(r"\S+", text)]
        ends = words[-(-2 * len(words) // 3) :][:1] or [len(text)]
    return text[: ends[-1]], text[ends[-1] :]


def words_of(text: str) -> Words:
    data = np.frombuffer(text.encode(), np.uint8)
    return find_words(data, np.array([0, len(data)]), NON_LETTERS)


def runs_of(hashes: np.ndarray) -> np.ndarray:
    """Distinct runs of three words; a shorter text is one run."""
    return np.unique(window_hashes(hashes, min(RUN, len(hashes)))) if len(hashes) else hashes


@dataclass
class Benchmark:
    """What word weights and passages depend on, over all items whichever index they are in.

    terms: sorted word hashes, with frequency, the number of items that have each.
    """

    n_items: int
    mean_words: float
    most_words: int
    terms: np.ndarray
    frequency: np.ndarray


@dataclass
class Index:
    """Postings by term, with each item's weights adding up to 1, and block maxima.

    edges: where the postings of each term in each block start, block by block.
    """

    ids: np.ndarray
    terms: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    weights: np.ndarray
    edges: np.ndarray
    block_max: np.ndarray
    questions: list[np.ndarray]
    answers: list[np.ndarray]
    stride: int


def build_index(items: list[tuple[int, str]], whole: Benchmark | None = None) -> Index | None:
    """Index (item_id, text) pairs, by default as if they were the whole benchmark.

    Items without words can't be found and are left out.
    """
    found = [(i, text, words_of(text).hashes) for i, text in items]
    found = sorted(((i, text, h) for i, text, h in found if len(h)), key=lambda x: len(x[2]))
    if not found:
        return None
    lengths = np.array([len(h) for _, _, h in found])
    all_terms, at, counts = np.unique(
        np.stack([np.concatenate([h for *_, h in found]), np.repeat(np.arange(len(found)), lengths).astype(np.uint64)], 1), axis=0,
        return_index=True, return_counts=True)
    terms, starts = np.unique(all_terms[:, 0], return_index=True)
    items_of = all_terms[:, 1].astype(np.int64)
    frequency = np.diff(np.append(starts, len(items_of)))
    whole = whole or Benchmark(len(found), lengths.mean(), lengths.max(), terms, frequency)
    having = whole.frequency[np.searchsorted(whole.terms, terms)]
    idf = np.log(1 + (whole.n_items - having + 0.5) / (having + 0.5))
    weight = np.repeat(idf, frequency) * counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths[items_of] / whole.mean_words))
    weight = (weight / np.bincount(items_of, weight)[items_of]).astype(np.float32)
    block_of = np.arange(len(found)) * BLOCKS // max(BLOCKS, len(found))
    n_blocks = int(block_of[-1]) + 1
    cell = np.repeat(np.arange(len(terms)), frequency) * n_blocks + block_of[items_of]
    block_max = np.zeros(len(terms) * n_blocks, np.float32)
    np.maximum.at(block_max, cell, weight)
    parts = [question_and_answer(text) for _, text, _ in found]
    return Index(
        np.array([i for i, *_ in found], np.int64), terms, np.append(starts, len(items_of)), items_of, weight,
        np.searchsorted(cell, np.arange(len(block_max) + 1)), block_max.reshape(-1, n_blocks),
        [runs_of(words_of(q).hashes) for q, _ in parts], [runs_of(words_of(a).hashes) for _, a in parts], max(32, int(whole.most_words)))


def search_block(index: Index, words: Words, least: float) -> Iterator[tuple[int, int, float, float, float, int]]:
    """(text number, item number, score, question and answer overlap, first word) in a block of texts.

    A passage is two neighbouring strides of a text.
    """
    counts = words.counts
    text = np.repeat(np.arange(len(counts)), counts)
    strides = np.concatenate(([0], np.cumsum(-(-counts // index.stride))))
    stride = strides[text] + (np.arange(len(text)) - words.first[text]) // index.stride
    term = np.minimum(np.searchsorted(index.terms, words.hashes), len(index.terms) - 1)
    known = index.terms[term] == words.hashes
    pairs = np.unique(stride[known] * len(index.terms) + term[known])
    stride, term = np.divmod(pairs, len(index.terms))
    edges = np.searchsorted(stride, np.arange(strides[-1] + 1))
    bound = np.zeros((strides[-1] + 1, index.block_max.shape[1]), np.float32)
    for a in range(0, strides[-1], 2000):
        b = min(a + 2000, strides[-1])
        full = np.flatnonzero(np.diff(edges[a : b + 1])) + a
        if len(full):
            bound[full] = np.add.reduceat(index.block_max[term[edges[a] : edges[b]]], edges[full] - edges[a])
    # The last stride of a text has none after it.
    after = bound[1:].copy()
    after[strides[1:][counts > 0] - 1] = 0
    # Bounds are summed in 32 bits, so a little below the threshold may be on it.
    reach = bound[:-1] + after >= least - 1e-4
    for at in np.flatnonzero(reach.any(1)).tolist():
        own = int(np.searchsorted(strides, at, "right")) - 1
        query = np.unique(term[edges[at] : edges[min(at + 2, strides[own + 1])]])
        cells = (query[:, None] * reach.shape[1] + np.flatnonzero(reach[at])).ravel()
        sizes = index.edges[cells + 1] - index.edges[cells]
        postings = np.repeat(index.edges[cells] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        scores = np.bincount(index.items[postings], index.weights[postings], len(index.ids))
        if not len(hits := np.flatnonzero(scores >= least)):
            continue
        first = int(words.first[own]) + (at - int(strides[own])) * index.stride
        hashes = words.hashes[first : min(first + 2 * index.stride, int(words.first[own + 1]))]
        for item in hits.tolist():
            overlap = []
            for wanted, size in ((index.questions[item], RUN), (index.answers[item], RUN)):
                runs = np.concatenate([window_hashes(hashes, n) for n in range(1, size + 1)])
                overlap.append(float(np.isin(wanted, runs).mean()) if len(wanted) else 1.0)
            yield own, item, float(scores[item]), *overlap, first - int(words.first[own])


def _searcher(index: Index, least: float) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best: dict[tuple[int, int], tuple] = {}
            for row, _, data, at in text_blocks(batch.column(1)):
                for own, item, *found in search_block(index, find_words(data, at, NON_LETTERS), least):
                    if found[1] >= LEAST_QUESTION and found[2] >= LEAST_ANSWER:
                        best[row + own, item] = max(best.get((row + own, item), (0,)), tuple(found))
            rows = [(batch.column(0)[row].as_py(), int(index.ids[item]), *found) for (row, item), found in best.items()]
            kinds = [pa.int64(), pa.int64(), *[pa.float64()] * 3, pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds)],
                ["doc_id", "item_id", "score", "question_overlap", "answer_overlap", "first_word"])

    return search


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, least: float = LEAST_SCORE) -> DataFrame:
    """Benchmark items that documents contain, from their whole texts.

    documents: doc_id, text; benchmark: item_id, text. Returns a row for each document and
    item found in it: doc_id, item_id, score (share of the item's own BM25 score),
    question_overlap and answer_overlap (shares of their runs of three words in the
    passage) and first_word, where the best passage starts. Clean documents have no row.

    Words are runs of letters, digits and characters beyond ASCII, A-Z taken as a-z.
    Null texts hold nothing and are found nowhere; equal items are each found. Items are
    dealt into indexes of a bounded number of words, each small enough for every task.
    Word weights and the length of passages come from all items, so the result does not
    depend on how they are dealt.
    """
    documents = documents.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    items = (
        benchmark.select(F.col("item_id").cast("bigint").alias("item_id"), "text").where("item_id is not null").distinct()
        .withColumn("n_words", F.regexp_count("text", F.lit(WORD))).where("n_words > 0")
    )
    n_items, n_words, most_words = items.agg(F.count("*"), F.sum("n_words"), F.max("n_words")).first()
    if not n_items:
        return documents.sparkSession.createDataFrame([], FOUND)
    parts = n_words // WORDS_PER_INDEX + 1
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)))
    words = F.regexp_extract_all(F.translate("text", ascii_uppercase, ascii_lowercase), F.lit(WORD), F.lit(0))
    frequency = written(
        items.select("part", F.explode(F.array_distinct(words)).alias("word"))
        .groupBy("word").agg(F.count("*").alias("items"), F.collect_set("part").alias("parts")), "item-words")
    found = []
    for part in range(parts):
        own = frequency.where(F.array_contains("parts", F.lit(part).cast("bigint"))).select("word", "items").collect()
        terms = np.array([word_hash(r.word) for r in own], np.uint64)
        order = np.argsort(terms)
        whole = Benchmark(n_items, n_words / n_items, most_words, terms[order], np.array([r["items"] for r in own])[order])
        if index := build_index([(r.item_id, r.text) for r in items.where(F.col("part") == part).collect()], whole):
            found.append(written(documents.mapInArrow(_searcher(index, least), FOUND), "benchmark-items"))
    return reduce(DataFrame.unionAll, found)
