"""Building blocks of the published documents, and their publication at a fixed place.

A document's sections come from reports. Each report is packed into one row, whose columns
are the values of one or more of the document's keys: single values, parallel arrays for
charts, or lists of records for tables. These rows are computed as small jobs, several at a
time, and written as (position, section, value) with the value as JSON text.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listlens.sources.storage import replace_file, run_folder

#: A report packed into one row, built when its job starts.
Section = Callable[[], DataFrame]


def records(report: DataFrame, columns: dict[str, str], by: tuple[str, ...] = ()) -> DataFrame:
    """The report's rows, in its order, as one array `rows` of structs; with by, one array for each group.

    columns: the SQL expression behind each field. `place` is the place of a group's first row.
    """
    numbered = report.withColumn("_i", F.monotonically_increasing_id())
    values = F.struct(*[F.expr(sql).alias(name) for name, sql in columns.items()])
    return numbered.groupBy(*by).agg(
        F.array_sort(F.collect_list(F.struct("_i", values.alias("v")))).getField("v").alias("rows"), F.min("_i").alias("place"))


def arrays(columns: dict[str, str] | list[str]) -> str:
    """SQL that turns `rows` into one array for each field, all of one length; NULLs keep their places."""
    return f"struct({', '.join(f'rows.{name} as {name}' for name in columns)})"


def charted(report: DataFrame, section: str, columns: dict[str, str]) -> DataFrame:
    """A section of parallel arrays."""
    return records(report, columns).select(F.expr(arrays(columns)).alias(section))


def listed(report: DataFrame, section: str, columns: dict[str, str]) -> DataFrame:
    """A section that is a list of records."""
    return records(report, columns).select(F.col("rows").alias(section))


def series_payload(series: DataFrame, order_by: str, columns: list[str], key: str | None = None) -> DataFrame:
    """Rows ordered by a date as parallel arrays: its labels and one for each column, NULL slots kept.

    With key, a row for each of its values, which holds that value's arrays.
    """
    fields = {"labels": f"date_format({order_by}, 'yyyy-MM-dd')"} | {c: c for c in columns}
    by = (key,) if key else ()
    return records(series.orderBy(order_by), fields, by).select(*by, *[F.col(f"rows.{name}").alias(name) for name in fields])


def weekday_series_payload(by_weekday: DataFrame) -> DataFrame:
    """The raw click series of each weekday as parallel arrays, a row for each."""
    fields = {"labels": "label", "days": "date_format(day, 'yyyy-MM-dd')", "clicks": "clicks", "clicks_no_ss": "clicks_no_ss", "is_current": "is_current"}
    return records(by_weekday.orderBy("day"), fields, ("dow",)).select("dow", *[F.col(f"rows.{name}").alias(name) for name in fields])


def _json(column: str) -> Column:
    """Any value as JSON text; a NULL is the text null, and NULL fields stay."""
    wrapped = F.to_json(F.struct(F.col(column).alias("v")), {"ignoreNullFields": "false"})
    return F.substring(wrapped, 6, F.length(wrapped) - 6)


def write_sections(spark: SparkSession, sections: list[Section], workers: int = 8) -> DataFrame:
    """Compute the sections and return their keys and values: pos, section, value."""
    out = run_folder(spark, "document-sections")

    def run(pos: int, build: Section) -> None:
        row = build()
        keys = [F.struct(F.lit(1000 * pos + i).alias("pos"), F.lit(key).alias("section"), _json(key).alias("value")) for i, key in enumerate(row.columns)]
        row.select(F.inline(F.array(*keys))).write.parquet(f"{out}/part={pos}")

    with ThreadPoolExecutor(max_workers=workers) as pool:
        for done in [pool.submit(run, pos, build) for pos, build in enumerate(sections)]:
            done.result()
    return spark.read.parquet(out).select("pos", "section", "value")


def assemble(sections: DataFrame) -> DataFrame:
    """One row with the JSON document that holds all sections, in order."""
    parts = F.transform(F.array_sort(F.collect_list(F.struct("pos", "section", "value"))), lambda p: F.concat(F.lit('"'), p["section"], F.lit('":'), p["value"]))
    return sections.agg(F.concat(F.lit("{"), F.array_join(parts, ","), F.lit("}")).alias("document"))


def publish_snapshot(document: DataFrame, path: str, dry_run: bool = False) -> None:
    """Make the one-row document the content of the file at path, in place of the last version.

    Readers find the last version there until the new one is complete. If writing fails,
    it stays and the error is raised.
    """
    if not dry_run:
        replace_file(document.select("document").coalesce(1), path)
