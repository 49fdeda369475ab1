"""Packed documents hold every token once, in sequences with little padding."""

from __future__ import annotations

import itertools
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from listlens.llm.packing import fractional_patterns, pack_documents, plan_sequences

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def check(rows: list, documents: list[tuple[int | None, str | None]], capacity: int) -> float:
    """Compare with the documents' tokens; returns the share of padding."""
    tokenizer = Tokenizer.from_file(VOCABULARY)
    tokenizer.encode_special_tokens = True
    wanted = Counter((i, tuple(tokenizer.encode(text or "", add_special_tokens=False).ids) + (0,)) for i, text in documents)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        ids = np.frombuffer(r.token_ids, "<u4").tolist()
        assert len(ids) == r.length
        pieces[r.doc_id, r.doc_tokens].append((r.start, ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    for own in sequences.values():
        ends = [0, *itertools.accumulate(length for _, length in sorted(own))]
        assert [offset for offset, _ in sorted(own)] == ends[:-1] and ends[-1] <= capacity
    # Rows that share an id and a length are equal in these tests.
    found = Counter()
    for (doc_id, tokens), own in pieces.items():
        copies = len(own) // len({start for start, _ in own})
        starts = sorted({start: ids for start, ids in own}.items())
        assert sum(len(ids) for _, ids in starts) == tokens
        found[doc_id, tuple(t for _, ids in starts for t in ids)] += copies
    assert found == wanted
    return 1 - sum(r.length for r in rows) / (capacity * len(sequences)) if rows else 0.0


def test_odd_documents(spark):
    random.seed(3)
    texts = [None, "", " ", "<|endoftext|> [INST]", "é 中 👩‍👩‍👧 \x00", "word " * 5000, "x" * 3000]
    texts += [" ".join(random.choices(["one", "two", "xyzzy", "\n"], k=random.randrange(150))) for _ in range(200)]
    documents = [*enumerate(texts), (None, "no id"), (5, "word " * 5000)]
    df = spark.createDataFrame([(i, t, 1, 2) for i, t in documents], "doc_id int, text string, length int, part int")
    assert check(pack_documents(df.repartition(5), RANKS, 64).collect(), documents, 64) < 0.05
    assert pack_documents(df.limit(0), RANKS).collect() == []


def test_the_test_documents(spark, llm_documents):
    documents = [(r.doc_id, r.text) for r in llm_documents.select("doc_id", "text").collect()]
    assert check(pack_documents(llm_documents, RANKS).collect(), documents, 1024) < 0.01


def test_column_generation_beats_the_longest_first():
    # Longest first needs 50 sequences of 4 + 4 and 67 of 3 + 3 + 3.
    assert sum(x for _, x in fractional_patterns({4: 100, 3: 200}, 10)) == pytest.approx(100)


@pytest.mark.parametrize("seed", range(8))
def test_plans_hold_all_pieces(seed):
    random.seed(seed)
    capacity = random.choice([1, 10, 100, 1024])
    counts = {random.randint(1, capacity): random.choice([1, 5, 1000, 10**7]) for _ in range(random.choice([1, 5, 300]))}
    packed, sequences = Counter(), 0
    for pattern, times in plan_sequences(counts, capacity):
        assert times > 0 and sum(length * n for length, n in pattern.items()) <= capacity
        packed.update({length: n * times for length, n in pattern.items()})
        sequences += times
    assert packed == counts
    # Two pieces of different sequences never fit into one, but for a few left over.
    assert sequences <= 2 * sum(length * n for length, n in counts.items()) / capacity + 2
