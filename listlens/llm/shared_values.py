"""Count, for each document, how many of its values another document has too.

Values are 64-bit hashes, very many of them, so they are dealt out by value in packed rows
rather than in a row each, and the counts come back in the same way.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from listlens.llm.spans import mix

VALUES_AT_ONCE = 1_000_000
#: A cell, which one task holds in memory, has about so many values at most.
VALUES_PER_CELL = 4_000_000

#: Row number and sorted distinct values of each row of a batch of (id, text).
Sets = Callable[[pa.RecordBatch], Iterator[tuple[int, np.ndarray]]]

_LOW = np.uint64(0xFFFFFFFF)


def _dealer(cells: int, sets_of: Sets) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Deal the values of documents into cells by value, packed into a few rows.

    A row holds, for one cell, the ids of documents with their numbers of values in it,
    these values (32 bits of each are enough within a cell), and the values that several
    documents at hand share. The latter are counted here, so a value that very many
    documents have takes one entry per row, not one per document.
    """
    names = ["cell", "ids", "counts", "values", "repeated"]

    def pack(ids: list[int], sets: list[np.ndarray]) -> pa.RecordBatch:
        values, ids = np.concatenate(sets), np.array(ids, np.int64)
        owner = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
        cell_of = lambda x: ((x >> np.uint64(32)) * np.uint64(cells) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(values)
        starts = np.flatnonzero(np.concatenate(([True], np.diff(values[order]) != 0)))
        lengths = np.diff(np.append(starts, len(values)))
        repeated = values[order[starts[lengths > 1]]]
        known = np.bincount(owner[order[np.repeat(lengths > 1, lengths)]], minlength=len(sets))
        # The others go cell by cell, and in a cell document by document.
        single = order[starts[lengths == 1]]
        single = single[np.lexsort((single, cell_of(values[single])))]
        cell = cell_of(values[single])
        runs = np.flatnonzero(np.diff(cell * len(sets) + owner[single], prepend=-1))
        run_cells, run_sizes = cell[runs], np.diff(np.append(runs, len(single))).astype(np.uint32)
        rows = [(int(ids[0]) % cells, ids[known > 0].tobytes(), known[known > 0].astype(np.uint32).tobytes(), b"", b"")]
        edges = np.arange(cells + 1)
        for k, a, b, c, d, e, f in zip(edges[:-1].tolist(), *(
                x.tolist() for at in (run_cells, cell, cell_of(repeated))
                for x in (np.searchsorted(at, edges[:-1]), np.searchsorted(at, edges[1:]))), strict=True):
            if b > a or f > e:
                rows.append((k, ids[owner[single[runs[a:b]]]].tobytes(), run_sizes[a:b].tobytes(),
                             (values[single[c:d]] & _LOW).astype(np.uint32).tobytes(),
                             (repeated[e:f] & _LOW).astype(np.uint32).tobytes()))
        kinds = [pa.int32(), *[pa.binary()] * 4]
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), kinds, strict=True)], names)

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, sets, held = [], [], 0
        for batch in batches:
            own = batch.column(0).to_pylist()
            for row, found in sets_of(batch):
                if len(found):
                    ids.append(own[row])
                    sets.append(found)
                    held += len(found)
                if held >= VALUES_AT_ONCE:
                    yield pack(ids, sets)
                    ids, sets, held = [], [], 0
        if sets:
            yield pack(ids, sets)

    return deal


def _shared_in(cells: int) -> Callable[[pa.Table], pa.Table]:
    """Count each document's values in a cell that occur in another document.

    The counts are packed and dealt out anew by document.
    """

    def count(cell: pa.Table) -> pa.Table:
        joined = lambda name, kind, own=cell: np.frombuffer(b"".join(own[name].to_pylist()), kind)
        repeated = joined("repeated", np.uint32)
        counted = pc.equal(pc.binary_length(cell["values"]), 0)
        known, rest = cell.filter(counted), cell.filter(pc.invert(counted))
        ids, sizes, single = joined("ids", np.int64, rest), joined("counts", np.uint32, rest), joined("values", np.uint32, rest)
        values = np.concatenate((single, repeated))
        order = np.argsort(values)
        same = np.diff(values[order]) == 0
        shared = np.zeros(len(values), np.uint32)
        shared[order[:-1][same]] = 1
        shared[order[1:][same]] = 1
        starts = np.cumsum(sizes, dtype=np.int64) - sizes
        found = np.add.reduceat(shared[: len(single)], starts) if len(starts) else sizes
        ids = np.concatenate((ids[found > 0], joined("ids", np.int64, known)))
        found = np.concatenate((found[found > 0], joined("counts", np.uint32, known))).astype(np.uint32)
        to = (mix(ids.view(np.uint64)) % np.uint64(cells)).astype(np.int64)
        order = np.argsort(to, kind="stable")
        edges = np.searchsorted(to[order], np.arange(cells + 1))
        rows = [(k, ids[own].tobytes(), found[own].tobytes())
                for k, own in enumerate(order[a:b] for a, b in itertools.pairwise(edges.tolist())) if len(own)]
        return pa.Table.from_pylist([dict(zip(("cell", "ids", "counts"), row, strict=True)) for row in rows], _COUNTS)

    return count


_COUNTS = pa.schema({"cell": pa.int32(), "ids": pa.binary(), "counts": pa.binary()})


def _sum_counts(cell: pa.Table) -> pa.Table:
    """The packed counts of a cell's documents, summed: a row for each document."""
    ids, at = np.unique(np.frombuffer(b"".join(cell["ids"].to_pylist()), np.int64), return_inverse=True)
    counts = np.frombuffer(b"".join(cell["counts"].to_pylist()), np.uint32)
    return pa.table({"doc_id": ids, "shared": np.bincount(at, counts, len(ids)).astype(np.int64)})


def shared_counts(documents: DataFrame, sets_of: Sets, n_values: int) -> DataFrame:
    """(doc_id, shared) of all documents that share a value with another one.

    documents: doc_id (bigint, not null), text; n_values: about how many values they have
    in all, from which the number of cells and of their tasks follows. Two values are taken for equal if 32 bits
    are, within a cell, so shared may
    rarely be too large and never too small.
    """
    cells = max(int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")), n_values // VALUES_PER_CELL + 1)
    return (
        documents.mapInArrow(_dealer(cells, sets_of), "cell int, ids binary, counts binary, values binary, repeated binary")
        .repartition(cells, "cell").groupBy("cell").applyInArrow(_shared_in(cells), "cell int, ids binary, counts binary")
        .repartition(cells, "cell").groupBy("cell").applyInArrow(_sum_counts, "doc_id bigint, shared bigint")
    )
