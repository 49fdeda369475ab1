"""Connected components of link tables, and written tables between steps."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listlens.sources.storage import run_folder

LINKS_AT_ONCE = 1_000_000


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write df to a new folder below the shared checkpoint folder and read it from there.

    This cuts the lineage, and the rows outlive any executor.
    """
    path = run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of the links (a, b) and, for each, the smallest node that links lead to."""
    nodes, at = np.unique(np.concatenate((a, b)), return_inverse=True)
    a, b, root = at[: len(a)], at[len(a) :], np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, before[a], low)
        np.minimum.at(root, before[b], low)
        while (root[root] != root).any():
            root = root[root]
        if (root == before).all():
            return nodes, nodes[root]


def _contract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of a partition by one link per node."""
    def stars(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(held)
        nodes, roots = smallest_reachable(table["a"].to_numpy(), table["b"].to_numpy())
        moved = nodes != roots
        return pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(roots[moved])], ["a", "b"])

    if held := list(batches):
        yield stars(held)


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node: (node, component), both bigint.

    links: two bigint columns, a row for each link, in either direction and any number
    of times; rows with a null are ignored. component is the smallest node that can be
    reached. Nodes without a link to another node are not returned.

    Links are dealt into parts of about LINKS_AT_ONCE and each part is replaced by one link
    per node, which is the result if there is one part. Otherwise every node's neighbours
    are tied to the smallest of them (a grouped minimum and a join, so no node's links are
    gathered in one place), and the next round has fewer links.
    """
    a, b = links.columns
    links = written(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a > b"), "links")
    while True:
        parts = links.count() // LINKS_AT_ONCE + 1
        links = links.repartition(parts).mapInArrow(_contract, "a bigint, b bigint")
        if parts > 1:
            both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
            lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
            # Neighbours above a node move to the lowest node around it, and so does the node.
            links = (
                links.withColumnRenamed("b", "node").join(lowest.withColumnRenamed("a", "node"), "node")
                .select("a", F.col("low").alias("b"))
                .unionByName(lowest.select("a", F.col("low").alias("b"))).where("a > b").distinct())
        links = written(links, "links")
        heads = links.select(F.col("b").alias("node")).distinct()
        # Done when no node has two links up, or links both up and down.
        if parts == 1 or links.select(F.col("a").alias("node")).unionAll(heads).groupBy("node").count().where("count > 1").isEmpty():
            return links.toDF("node", "component").unionAll(heads.select("node", F.col("node").alias("component")))
