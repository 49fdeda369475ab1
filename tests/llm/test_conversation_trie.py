"""The trie of conversations, compared with one built from all their prefixes."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from listlens.llm import conversation_trie
from listlens.llm.conversation_trie import PrefixTrie, fattest, prefix_keys, prefix_trie

SCHEMA = "conv_id int, turn int, role string, text string, path string, part int"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    nodes = set()
    for node, ids in members.items():
        below = [other for other in members if other[: len(node)] == node]
        saved = sum((len(members[o]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", o[-1][1])) for o in below if o)
        ends = ",".join(str(i) for i in sorted(ids) if len(conversations[i]) == len(node))
        nodes.add((
            min(ids), len(node), min(members[node[:-1]]) if node else None, len(ids), sum(len(o) == len(node) + 1 for o in below),
            sum(not any(p[: len(o)] == o and len(p) > len(o) for p in below) for o in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return nodes


def made_up_conversations() -> dict[int, list[tuple[str, str]]]:
    random.seed(11)
    say = lambda: random.choice([("user", "hi there"), ("assistant", "hi there"), ("user", ""), ("", "a  b\nc")])
    conversations = {i: [say() for _ in range(random.choice([0, 1, 2, 3, 9]))] for i in range(-5, 150)}
    # A third of all are alike, and some go on from there.
    for i in range(300, 380):
        conversations[i] = [("user", "same"), ("assistant", "same again")]
    for i in range(400, 410):
        conversations[i] = [*conversations[300], ("user", str(i % 3))]
    conversations[500] = [("user", "long")] * 70
    return conversations


@pytest.mark.parametrize("turns_at_once", [500_000, 20])
def test_all_nodes(spark, monkeypatch, turns_at_once):
    monkeypatch.setattr(conversation_trie, "TURNS_AT_ONCE", turns_at_once)
    conversations = made_up_conversations()
    rows = [(i, t, role or None, text or None, "x", 1) for i, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    rows.append((None, 0, "user", "no id", "x", 1))
    random.shuffle(rows)
    ids = spark.createDataFrame([(i,) for i in conversations], "conv_id int")
    found = [tuple(r) for r in prefix_trie(spark.createDataFrame(rows, SCHEMA), ids).collect()]
    assert len(found) == len(set(found))
    assert set(found) == expected(conversations)


def test_odd_rows(spark):
    rows = [(1, None, "user", "first", "x", 1), (1, 3, "user", "b", "x", 1), (1, 3, "user", "a", "x", 1), (2, 9, "user", "first", "x", 1), (2, 9, "user", "first", "x", 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    nodes = {(r.conv_id, r.depth): r for r in prefix_trie(df).collect()}
    assert set(nodes) == {(1, 0), (1, 1), (1, 2), (1, 3), (2, 2)}
    assert (nodes[1, 1].n_convs, nodes[1, 1].n_children, nodes[1, 0].n_leaves) == (2, 2, 2)
    assert prefix_trie(df.limit(0)).collect() == []


def test_sequences_leave_the_trie_where_they_part():
    random.seed(2)
    assert [fattest(0, 7), fattest(4, 7), fattest(8, 9), fattest(5, 16)] == [4, 6, 9, 16]
    trie, known = PrefixTrie(), {}
    for row in range(3000):
        path = b"".join(random.choice([b"a", b"b"]) * 16 for _ in range(random.randrange(14)))
        node = trie.insert(prefix_keys(path), row)
        assert known.setdefault(path, node) == node
        assert trie.keys[node][trie.extent[node]] == prefix_keys(path)[-1]
    assert len(set(known.values())) == len(known)
