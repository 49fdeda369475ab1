"""Tables are read with declared schemas; a missing or retyped column fails the read."""

from __future__ import annotations

import datetime as dt
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from listlens.sources.tables import SchemaMismatch, read_table


def _write(folder: str, table: pa.Table) -> None:
    pq.write_table(table, f"{folder}/growth_history.parquet")


def test_declared_schema_reads_and_checks(spark):
    folder = tempfile.mkdtemp(prefix="tables-")
    good = pa.table({"snapshot_date": pa.array([dt.date(2026, 5, 1)]), "gained": pa.array([3], pa.int64()),
                     "lost": pa.array([1], pa.int64()), "total_active": pa.array([10], pa.int64())})
    _write(folder, good)
    assert read_table(spark, folder, "growth_history", check=True).first().total_active == 10

    _write(folder, good.drop(["lost"]))
    with pytest.raises(SchemaMismatch, match="lost"):
        read_table(spark, folder, "growth_history", check=True)

    _write(folder, good.set_column(1, "gained", pa.array(["3"])))
    with pytest.raises(SchemaMismatch, match="gained"):
        read_table(spark, folder, "growth_history", check=True)
