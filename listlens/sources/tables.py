"""Reading the raw extracts with declared schemas, and writing conformed copies."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listlens.sources.schemas import TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """A raw table lacks a declared column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


#: Tables found to be as declared, by application and path.
_checked: set[tuple[str, str]] = set()


def _check_physical(spark: SparkSession, path: str, name: str) -> None:
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    for field in TABLE_SCHEMAS[name].fields:
        if field.name not in stored:
            raise SchemaMismatch(f"{name}: column {field.name!r} is missing")
        if stored[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{name}: column {field.name!r} is {stored[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    _checked.add((spark.sparkContext.applicationId, path))


def read_table(spark: SparkSession, root: str, name: str, *, check: bool | None = None) -> DataFrame:
    """Read one raw table with its declared schema.

    The stored Parquet schema is compared with the declared one first (a footer
    read), so a missing or retyped column fails instead of reading as NULL. By default that
    happens once a session; check says whether to do it now.
    """
    path = table_path(root, name)
    if check or check is None and (spark.sparkContext.applicationId, path) not in _checked:
        _check_physical(spark, path, name)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


def load_tables(spark: SparkSession, root: str, *, check: bool | None = None) -> dict[str, DataFrame]:
    """All ten raw tables, keyed by name."""
    return {name: read_table(spark, root, name, check=check) for name in TABLE_SCHEMAS}


def write_conformed(spark: SparkSession, root: str, out_root: str, workers: int = 4) -> DataFrame:
    """Write every raw table, unchanged and with its declared schema, to a new folder under out_root.

    The tables are checked and written as independent jobs, a few at a time.
    Returns one row per table with the number of rows in the written copy,
    which equals the number of rows read since nothing is dropped or merged.
    """
    def copy(name: str) -> DataFrame:
        target = f"{out_root.rstrip('/')}/{name}"
        read_table(spark, root, name, check=True).write.parquet(target)
        return (spark.read.schema(TABLE_SCHEMAS[name]).parquet(target)
                .agg(F.count(F.lit(1)).alias("row_count"))
                .select(F.lit(name).alias("table_name"), "row_count"))

    with ThreadPoolExecutor(max_workers=workers) as pool:
        counts = list(pool.map(copy, TABLE_SCHEMAS))
    return reduce(DataFrame.unionByName, counts)
