"""The prefixes that conversations share, as a trie whose nodes are turns.

Conversations are dealt out in the order of their turns, so each task builds the trie of its
own and shares with others only nodes on the paths of its first and last conversation. A
task's trie is a z-fast trie: unbranched turns are one compact node, and a hash table finds
it at one depth, its handle, the number with the most trailing zero bits between its ends.
So a conversation finds where it leaves the trie by a binary search over its depths, one
lookup each, however long it is.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listlens.llm.components import written

#: About so many turns are in a task's trie.
TURNS_AT_ONCE = 500_000
KEY_BYTES = 16

_LOCAL = pa.schema([
    ("key", pa.binary()), ("parent_key", pa.binary()), ("shared", pa.bool_()), ("part", pa.int32()), ("conv_id", pa.int64()), ("depth", pa.int64()),
    ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()),
    ("ends", pa.binary()), ("ends_sha256", pa.string())])
_LOCAL_DDL = """key binary, parent_key binary, shared boolean, part int, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint,
    n_children bigint, n_leaves bigint, saved_tokens bigint, ends binary, ends_sha256 string"""


def fattest(above: int, to: int) -> int:
    """The number from above + 1 to `to` with the most trailing zero bits."""
    return to & -1 << (above ^ to).bit_length() - 1


class PrefixTrie:
    """A z-fast trie of sequences that are given by the keys of their prefixes.

    Each compact node has the sequences that agree from depth upper + 1 to depth extent.
    """

    def __init__(self) -> None:
        self.upper, self.extent, self.parent = [-1], [0], [-1]
        self.keys: list[list[bytes]] = [[b""]]
        self.origin = [-1]  # the row that a node's keys come from
        self.handles: dict[bytes, int] = {}
        self.branches: dict[bytes, int] = {}  # nodes by the key of their first depth

    def _add(self, parent: int, extent: int, keys: list[bytes], row: int) -> int:
        upper, node = self.extent[parent], len(self.extent)
        self.upper.append(upper)
        self.extent.append(extent)
        self.parent.append(parent)
        self.keys.append(keys)
        self.origin.append(row)
        self.branches[keys[upper + 1]] = node
        self.handles[keys[fattest(upper, extent)]] = node
        return node

    def last_whole(self, keys: list[bytes]) -> int:
        """The deepest node whose extent is a prefix of the sequence."""
        node, low, high = 0, 0, len(keys) - 1
        while low < high:
            depth = fattest(low, high)
            found = self.handles.get(keys[depth])
            if found is None:
                high = depth - 1
            elif (extent := self.extent[found]) <= high and keys[extent] == self.keys[found][extent]:
                node, low = found, extent
            else:
                # The sequence leaves the trie within this node.
                return self.parent[found]
        return node

    def insert(self, keys: list[bytes], row: int) -> int:
        """The node that ends where the sequence of a row does; keys has that of the empty prefix first."""
        node, size = self.last_whole(keys), len(keys) - 1
        extent = self.extent[node]
        if extent == size:
            return node
        below = self.branches.get(keys[extent + 1])
        if below is None:
            return self._add(node, size, keys, row)
        other = self.keys[below]
        low, high = extent + 1, min(size, self.extent[below])
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if keys[middle] == other[middle] else (low, middle - 1)
        # Split the node below where the two part.
        del self.handles[other[fattest(extent, self.extent[below])]]
        fork = self._add(node, low, other, self.origin[below])
        self.upper[below], self.parent[below] = low, fork
        self.branches[other[low + 1]] = below
        self.handles[other[fattest(low, self.extent[below])]] = below
        return fork if low == size else self._add(fork, size, keys, row)


def prefix_keys(path: bytes) -> list[bytes]:
    """A key for each prefix of a path, which is a row of digests."""
    keys = [b""]
    for at in range(0, len(path), KEY_BYTES):
        keys.append(hashlib.blake2b(keys[-1] + path[at : at + KEY_BYTES], digest_size=KEY_BYTES).digest())
    return keys


def _joined(ids: np.ndarray) -> bytes:
    return ",".join(map(str, ids.tolist())).encode()


def _trie_nodes(part: pa.Table) -> pa.Table:
    """The nodes of a part's conversations, one for each depth.

    Counts of a node that other parts have too are this part's shares of them: a node
    counts as child, and with its own words, where it comes first, and as leaf where it
    comes last.
    """
    ids, paths, words = part["conv_id"].to_numpy(), part["path"].to_pylist(), part["words"]
    before, after, number = (part[c][0].as_py() for c in ("before", "after", "part"))
    trie, members = PrefixTrie(), defaultdict(list)
    for row, path in enumerate(paths):
        members[path].append(row)
    ends = {trie.insert(prefix_keys(path), rows[0]): np.sort(ids[rows]) for path, rows in members.items()}
    first, last = (set(prefix_keys(path)[: shared + 1]) for path, shared in ((min(members), before), (max(members), after)))

    count = len(trie.extent)
    lowest, n_convs, saved, leaves, children = [None] * count, [0] * count, [0] * count, [0] * count, [0] * count
    branched = set(trie.parent)
    columns = {name: [] for name in _LOCAL.names}
    sha_none = hashlib.sha256(b"").hexdigest()
    order = sorted(range(count), key=trie.extent.__getitem__, reverse=True)
    for node in order:
        own = ends.get(node)
        if own is not None:
            n_convs[node] += len(own)
            lowest[node] = int(own[0]) if lowest[node] is None else min(lowest[node], int(own[0]))
        up = trie.parent[node]
        if up >= 0:
            n_convs[up] += n_convs[node]
            lowest[up] = lowest[node] if lowest[up] is None else min(lowest[up], lowest[node])
    for node in order:
        own, keys, up, extent = ends.get(node), trie.keys[node], trie.parent[node], trie.extent[node]
        said = words[trie.origin[node]].as_py() if node else []
        if node not in branched and keys[extent] not in last:
            leaves[node] = 1
        total, below = saved[node], children[node]
        for depth in range(extent, trie.upper[node], -1):
            key = keys[depth]
            new = key not in first
            shared = not new or key in last
            total += (n_convs[node] - new) * said[depth - 1] if depth else 0
            above = keys[depth - 1] if depth else None
            ending = own if depth == extent else None
            row = (key, above if above is not None and (above in first or above in last) else None, shared, number, lowest[node], depth,
                   None if not depth else lowest[node] if depth - 1 > trie.upper[node] else lowest[up], n_convs[node], below, leaves[node], total,
                   ending.astype("<i8").tobytes() if shared and ending is not None else None,
                   None if shared else sha_none if ending is None else hashlib.sha256(_joined(ending)).hexdigest())
            for column, value in zip(columns.values(), row, strict=True):
                column.append(value)
            below = int(new)
        if up >= 0:
            saved[up] += total
            leaves[up] += leaves[node]
            children[up] += below
    return pa.table(columns, _LOCAL)


def _agreements(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many turns the ends of neighbouring parts have in common; -1 without a neighbour."""
    def common(a: bytes | None, b: bytes | None) -> int:
        if a is None or b is None:
            return -1
        size = min(len(a), len(b))
        differ = np.flatnonzero(np.frombuffer(a[:size], np.uint8) != np.frombuffer(b[:size], np.uint8))
        return (int(differ[0]) if len(differ) else size) // KEY_BYTES

    for batch in batches:
        rows = batch.to_pylist()
        yield pa.RecordBatch.from_pydict({
            "part": pa.array([r["part"] for r in rows], pa.int32()),
            "before": pa.array([common(r["earlier"], r["low"]) for r in rows], pa.int32()),
            "after": pa.array([common(r["high"], r["later"]) for r in rows], pa.int32())})


def _digest_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest the ids of each key, which come in sorted rows, without holding them."""
    current, digest = None, None
    done = lambda: pa.RecordBatch.from_pydict({"key": [current], "ends_sha256": [digest.hexdigest()]})
    for batch in batches:
        for key, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            if key != current or digest is None:
                if digest is not None:
                    yield done()
                current, digest = key, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(_joined(np.frombuffer(ids, "<i8")))
    if digest is not None:
        yield done()


def conversation_paths(turns: DataFrame, conv_ids: DataFrame | None) -> DataFrame:
    """conv_id, path (a digest of each turn, in order) and words (of each turn's text)."""
    said = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"),
        F.expr("""struct(turn, unhex(md5(length(coalesce(role, '')) || ':' || coalesce(role, '') || coalesce(text, ''))) as digest,
            regexp_count(coalesce(text, ''), r'[^\\x20\\x09-\\x0D]+') as words)""").alias("said"))
    if conv_ids is not None:
        said = said.unionByName(conv_ids.where("conv_id is not null").select(F.col("conv_id").cast("bigint").alias("conv_id")), allowMissingColumns=True)
    return said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said")).select(
        "conv_id", F.expr("unhex(array_join(transform(said, t -> hex(t.digest)), ''))").alias("path"), F.col("said.words").alias("words"))


def prefix_trie(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie of all conversations.

    turns: conv_id, turn, role, text. A conversation is its rows by turn, null first; those
    of one turn come in an order that only their role and text decide, and all count. Null
    roles and texts are empty, rows without a conv_id are left out. conv_ids: further ids;
    those without turns are members of the root alone.

    Each distinct sequence of the first d turns of a conversation is a node, the root with
    d = 0 included, and the conversations that start with it are its members. Returns
    conv_id (the smallest member, which with depth names the node), depth, parent_conv_id
    (null for the root), n_convs, n_children, n_leaves (nodes below or here without
    children), saved_tokens (words of the last text of each node below or here, times its
    members but one: what storing each node once saves) and ends_sha256 (of the members
    that end here: their ids, ascending, joined by commas). No conversations, no rows.

    A conversation is handled whole, by 20 bytes a turn. Equal conversations and shared
    beginnings may be spread over any number of tasks.
    """
    paths = written(conversation_paths(turns, conv_ids), "conversation-paths")
    size = paths.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    dealt = written(
        paths.repartitionByRange(size // TURNS_AT_ONCE + 1, "path", "conv_id").withColumn("part", F.spark_partition_id()), "sorted-conversations")
    # A row for each part.
    in_order = Window.orderBy("part")
    neighbours = (
        dealt.groupBy("part").agg(F.min("path").alias("low"), F.max("path").alias("high"))
        .withColumns({"earlier": F.lag("high").over(in_order), "later": F.lead("low").over(in_order)})
        .mapInArrow(_agreements, "part int, before int, after int"))
    nodes = written(dealt.join(neighbours, "part").groupBy("part").applyInArrow(_trie_nodes, _LOCAL_DDL), "trie-nodes")

    counts = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
    columns = ["parent_key", "conv_id", "depth", "parent_conv_id", *counts, "ends_sha256"]
    digests = (
        nodes.where("ends is not null").select("key", "part", "ends").repartition("key").sortWithinPartitions("key", "part")
        .select("key", "ends").mapInArrow(_digest_ends, "key binary, ends_sha256 string"))
    shared = written(
        nodes.where("shared").groupBy("key").agg(
            F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *[F.sum(c).alias(c) for c in counts])
        .join(digests, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)))
        .withColumn("parent_conv_id", F.lit(None).cast("bigint")), "shared-nodes")
    parents = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("shared_parent"))
    return (
        nodes.where("not shared").select(columns).unionByName(shared.select(columns)).join(parents, "parent_key", "left")
        .select("conv_id", "depth", F.coalesce("shared_parent", "parent_conv_id").alias("parent_conv_id"), *counts, "ends_sha256"))
