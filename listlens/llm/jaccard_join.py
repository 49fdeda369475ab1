"""Exact Jaccard join of documents by their word shingles, as groups of linked documents.

Two documents link when their sets of five-word shingles have a Jaccard similarity of at
least 0.75. No link is missed and no group is compared pair by pair through a shuffle:

1. Equal sets are one document from here on.
2. A document can only link when three quarters of its shingles occur elsewhere. The
   shingles are dealt out by value, packed, and each document's shared ones are counted.
3. The documents left are split into families: similar documents share one of the rarest
   shingles of either, so documents without such a chain between them are never compared.
4. Each family is cut into blocks by set size. Pairs of blocks whose sizes are compatible
   are tiles; in a tile, differing bits of hashed bitmaps bound the overlap from above,
   and what passes is intersected exactly, until all its documents are known to connect.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listlens.llm.components import components, written
from listlens.llm.shared_values import shared_counts
from listlens.llm.spans import find_words, mix, shingle_sets, text_blocks

SIMILAR_PERCENT = 75
TILE_DOCUMENTS = 1000


def _sets(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and sorted shingle hashes of each text in a batch of (id, text)."""
    for row, _, data, at in text_blocks(batch.column(1)):
        yield from enumerate(shingle_sets(find_words(data, at)), row)


def _fingerprints(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Set size and a 128-bit fingerprint of the set of each document."""
    for batch in batches:
        out = np.zeros((3, len(batch)), np.uint64)
        for row, found in _sets(batch):
            out[:, row] = len(found), found.sum(), mix(found).sum()
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(x.view(np.int64)) for x in out)],
            ["doc_id", "n_shingles", "print_a", "print_b"])


def _set_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), 500):
            part = batch.slice(start, 500)
            found = [x.view(np.int64) for _, x in _sets(part)]
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array([len(x) for x in found], pa.int64()), pa.array(found, pa.list_(pa.int64()))],
                ["doc_id", "n", "shingles"])


def bitmaps(sets: list[np.ndarray]) -> np.ndarray:
    """A row of 64-bit words for each set, with the bit of each member's hash set."""
    bits = 1 << max(8, int(2 * max(map(len, sets))).bit_length())
    out = np.zeros((len(sets), bits // 64), np.uint64)
    for row, found in zip(out, sets, strict=True):
        at = found % np.uint64(bits)
        np.bitwise_or.at(row, (at >> np.uint64(6)).astype(np.int64), np.uint64(1) << (at & np.uint64(63)))
    return out


def _tile_comparer(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links that connect what is similar in a tile: at most one for each document."""

    def compare(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("n", "ascending"), ("doc_id", "ascending")])
        ids, sizes, blocks = (tile[x].to_numpy() for x in ("doc_id", "n", "block"))
        lists = tile["shingles"].combine_chunks()
        offsets, values = lists.offsets.to_numpy(), lists.values.to_numpy().view(np.uint64)
        sets = [values[a:b] for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        maps, group, links = bitmaps(sets), np.arange(len(ids)), []
        one_block = blocks.min() == blocks.max()
        for i in range(len(ids) - 1):
            end = int(np.searchsorted(sizes, sizes[i] * 100 // percent, "right"))
            near = np.arange(i + 1, end)
            near = near[(group[near] != group[i]) & (one_block | (blocks[near] != blocks[i]))]
            total = sizes[near] + sizes[i]
            most = (total - np.bitwise_count(maps[near] ^ maps[i]).sum(1, dtype=np.int64)) // 2
            keep = most * (100 + percent) >= total * percent
            near, total = near[keep], total[keep]
            for j, both in zip(near[np.argsort(-most[keep])].tolist(), total[np.argsort(-most[keep])].tolist(), strict=True):
                if group[i] == group[j]:
                    continue
                at = np.searchsorted(sets[j], sets[i])
                overlap = int((sets[j][np.minimum(at, len(sets[j]) - 1)] == sets[i]).sum())
                if overlap * (100 + percent) >= both * percent:
                    links.append((ids[i], ids[j]))
                    group[group == group[j]] = group[i]
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return compare


def _families(sets: DataFrame, percent: int) -> DataFrame:
    """(node, component) of documents that may be similar to another one.

    Of two similar documents, each has one of the other's rarest shingles among its own
    rarest: so many of them that a document without any of these is not similar.
    """
    by_shingle, by_doc = Window.partitionBy("shingle"), Window.partitionBy("doc_id")
    rare = (
        sets.select("doc_id", "n", F.explode("shingles").alias("shingle"))
        .withColumn("documents", F.count("*").over(by_shingle)).where("documents > 1")
        .withColumn("shared", F.count("*").over(by_doc)).where(f"100 * shared >= {percent} * n")
        .withColumn("rank", F.row_number().over(by_doc.orderBy("documents", "shingle")))
        # The shingles that no other document has come first.
        .where(f"rank + n - shared <= n - ceil({percent} * n / 100) + 1")
    )
    by_size = by_shingle.orderBy("n", "doc_id")
    links = (
        rare.select("doc_id", F.lag("doc_id").over(by_size).alias("other"), "n", F.lag("n").over(by_size).alias("less"))
        .where(f"100 * less >= {percent} * n").select("doc_id", "other").distinct()
    )
    return components(links)


def _family_links(sets: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """Links between similar documents of each family, found tile by tile.

    Blocks follow from the number of documents of each set size, and documents of one size
    are dealt among its blocks by hash, so no task has to put a whole family in order.
    """
    sized = written(sets.select("doc_id", "n").join(families.toDF("doc_id", "family"), "doc_id"), "families")
    before = F.sum("documents").over(Window.partitionBy("family").orderBy("n")) - F.col("documents")
    sizes = sized.groupBy("family", "n").agg(F.count("*").alias("documents")).withColumn("before", before)
    members = sized.join(sizes, ["family", "n"]).withColumn(
        "block", F.expr(f"(before + pmod(xxhash64(doc_id), documents)) div {TILE_DOCUMENTS}"))
    blocks = members.groupBy("family", "block").agg(F.min("n").alias("low"), F.max("n").alias("high"))
    tiles = (
        blocks.select("family", F.col("block").alias("small"), "high")
        .join(blocks.select("family", F.col("block").alias("large"), "low"), "family")
        .where(f"small <= large and 100 * high >= {percent} * low")
        .select("family", "small", "large", F.explode(F.array_distinct(F.array("small", "large"))).alias("block"))
    )
    return (
        members.select("doc_id", "family", "block").join(tiles, ["family", "block"])
        .join(sets, "doc_id").groupBy("family", "small", "large")
        .applyInArrow(_tile_comparer(percent), "a bigint, b bigint")
    )


def jaccard_groups(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", percent: int = SIMILAR_PERCENT
) -> DataFrame:
    """Group documents whose sets of five-word shingles are linked by similarity.

    Returns a row per input row: doc_id, n_shingles (size of its set) and component_id,
    the smallest id that links lead to, itself included. Two documents link when
    100 * intersection >= percent * union.

    Words are runs of anything but white space, with A-Z taken as a-z. A text of fewer
    than five words has one shingle, its whole sequence. A null, empty or blank text has
    none and links with nothing. Rows that repeat an id count as one document with
    several texts; a row without an id keeps its set size and has no component.
    """
    documents = documents.select(F.col(id_column).cast("bigint").alias("doc_id"), F.col(text_column).alias("text"))
    named = documents.where("doc_id is not null")

    prints = written(
        documents.mapInArrow(_fingerprints, "doc_id bigint, n_shingles bigint, print_a bigint, print_b bigint"), "shingle-prints")
    n_values = prints.agg(F.sum("n_shingles")).first()[0] or 0
    shared = shared_counts(named, _sets, n_values)
    full = prints.where("doc_id is not null and n_shingles > 0")
    firsts = (
        full.groupBy("n_shingles", "print_a", "print_b")
        .agg(F.min("doc_id").alias("first"), F.count("*").alias("rows")).where("rows > 1").drop("rows")
    )
    copies = written(full.join(firsts, ["n_shingles", "print_a", "print_b"]).where("doc_id > first").select("doc_id", "first"), "copies")
    open_ids = (
        full.join(shared, "doc_id").where(f"100 * shared >= {percent} * n_shingles").select("doc_id").distinct()
        .join(copies, "doc_id", "left_anti")
    )
    sets = written(
        named.join(open_ids, "doc_id", "left_semi").mapInArrow(_set_rows, "doc_id bigint, n bigint, shingles array<bigint>"), "shingle-sets")
    links = written(_family_links(sets, _families(sets, percent), percent), "similar-documents")
    groups = components(links.unionByName(copies.toDF("a", "b")))
    return prints.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
