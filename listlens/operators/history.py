"""A dated history of the subscriber list, kept from extracts that hold only the current state.

The history lies in a folder with one part for each extract taken in. A part holds the
versions that ended with its extract and, apart from them, all that were current after it.
So taking in an extract reads the current versions alone and rewrites nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, StructField, StructType

from listlens.settings import as_date
from listlens.sources.schemas import SUBSCRIBERS
from listlens.sources.storage import written_folders

HISTORY = StructType([*SUBSCRIBERS.fields, StructField("valid_from", DateType()), StructField("valid_to", DateType())])
_STORED = StructType([*HISTORY.fields, StructField("is_current", BooleanType())])


def _date_of(part: str) -> str:
    return part.rpartition("=")[2][:10]


def _stored(spark: SparkSession, out: str, parts: list[str]) -> DataFrame:
    return spark.read.schema(_STORED).option("basePath", out).parquet(*parts)


def take_in(spark: SparkSession, extract: DataFrame, date, out: str) -> None:
    """Add the subscriber rows of one day to the history in the folder out.

    Extracts come in by date. The latest one taken in again changes nothing, and an earlier
    one is refused. An e-mail, as exact text, stands once in an extract. A part that was not
    finished is never read, so a job that failed is simply run again.
    """
    day = as_date(date)
    parts = written_folders(spark, f"{out}/taken=*")
    if parts and _date_of(parts[-1]) >= day.isoformat():
        if _date_of(parts[-1]) == day.isoformat():
            return
        raise ValueError(f"the history already goes to {_date_of(parts[-1])}; it can't take in {day}")
    row = F.struct(*SUBSCRIBERS.names)
    new = extract.select(F.col("email").alias("new_email"), row.alias("new"))
    old = _current(spark, out, parts).select(F.col("email").alias("old_email"), row.alias("old"), "valid_from")
    both = old.join(new, F.col("old_email") == F.col("new_email"), "full").withColumn("today", F.lit(day))
    # An unchanged row goes on; else the old version ends and the new one begins, where there is one.
    versions = both.select(F.explode(F.expr("""
        if(old <=> new, array(struct(old as row, valid_from, cast(null as date) as valid_to)),
           filter(array(struct(old as row, valid_from, today as valid_to), struct(new as row, today as valid_from, cast(null as date) as valid_to)),
                  v -> v.row is not null))""")).alias("version"))
    versions.select("version.row.*", "version.valid_from", "version.valid_to").withColumn("is_current", F.col("valid_to").isNull()).write.partitionBy(
        "is_current").parquet(f"{out}/taken={day}-{uuid.uuid4().hex[:12]}")


def _current(spark: SparkSession, out: str, parts: list[str]) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], HISTORY)
    return _stored(spark, out, parts[-1:]).where("is_current").select(*HISTORY.names)


def read_history(spark: SparkSession, out: str) -> DataFrame:
    """Every version of every subscriber row, with the dates from which and before which it held.

    valid_to is null for what the latest extract holds. The list of an extract's date is
    made up of the versions with valid_from on or before it and valid_to after it or null.
    """
    parts = written_folders(spark, f"{out}/taken=*")
    current = _current(spark, out, parts)
    return current.unionByName(_stored(spark, out, parts).where("not is_current").select(*HISTORY.names)) if parts else current


def list_on(history: DataFrame, date) -> DataFrame:
    """The subscriber rows as the latest extract on or before a date held them."""
    day = F.lit(as_date(date))
    return history.where((F.col("valid_from") <= day) & (F.col("valid_to").isNull() | (F.col("valid_to") > day))).select(*SUBSCRIBERS.names)
