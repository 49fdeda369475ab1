"""Keep the attributed subscriber table current as sign-up records stream in.

The table lies in a folder for its report date and grows by one part for each micro-batch:
the attributed rows of the people whose records came in it. A person's rows are those of
the last part that has any, so each batch replaces the rows of its own people and touches
no others. Parts bear the batch's number, so a batch that is run again after a failure
overwrites its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listlens.functions.keys import email_key
from listlens.operators.attribution import ATTRIBUTED_COLUMNS, attribute_sources
from listlens.operators.prepare import acquisition_records
from listlens.settings import DEFAULT_AS_OF, as_date
from listlens.sources.schemas import ACQUISITIONS
from listlens.sources.storage import is_written
from listlens.sources.tables import read_table
from listlens.streaming.click_streams import FILES_PER_BATCH, stream_table

#: The batch number of what was there before the first batch.
START = -1


def _records(spark: SparkSession, out: str, last_batch: int | None = None) -> DataFrame:
    """The accepted sign-up records stored so far, or up to a batch."""
    stored = spark.read.schema(f"{ACQUISITIONS.simpleString()[7:-1].replace(':', ' ')}, batch_id bigint").parquet(f"{out}/records")
    return (stored if last_batch is None else stored.where(F.col("batch_id") <= last_batch)).select(*ACQUISITIONS.names)


def _table_folder(out: str, as_of) -> str:
    return f"{out}/attributed-{as_date(as_of).isoformat()}"


def upsert_attribution(spark: SparkSession, source: str, out: str, as_of=DEFAULT_AS_OF,
                       max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Merge the sign-up records that have arrived into the attributed table; returns the table.

    The first run for a report date attributes every subscriber by the records stored so
    far; after that only people with new records are attributed again. Subscribers are
    those of the report date's extract: one added later gets rows with the next date.
    """
    if not is_written(spark, f"{out}/records/batch_id={START}"):
        spark.createDataFrame([], ACQUISITIONS).write.mode("overwrite").parquet(f"{out}/records/batch_id={START}")
    folder = _table_folder(out, as_of)
    if not is_written(spark, f"{folder}/batch_id={START}"):
        everyone = attribute_sources(read_table(spark, source, "subscribers"), _records(spark, out), as_of)
        everyone.write.mode("overwrite").parquet(f"{folder}/batch_id={START}")

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        accepted = acquisition_records(batch).select("email_key").distinct()
        batch.join(accepted, email_key("email") == accepted["email_key"], "left_semi").write.mode("overwrite").parquet(f"{out}/records/batch_id={batch_id}")
        touched = session.read.schema(ACQUISITIONS).parquet(f"{out}/records/batch_id={batch_id}").select(email_key("email").alias("email_key")).distinct()
        of_touched = lambda table: table.join(touched, email_key("email") == touched["email_key"], "left_semi")
        attribute_sources(of_touched(read_table(session, source, "subscribers")), of_touched(_records(session, out, batch_id)), as_of).write.mode(
            "overwrite").parquet(f"{folder}/batch_id={batch_id}")

    query = (stream_table(spark, source, "acquisitions", max_files).writeStream
             .option("checkpointLocation", f"{out}/_checkpoint")
             .foreachBatch(merge)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return current_attribution(spark, out, as_of)


def current_attribution(spark: SparkSession, out: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The attributed table as the last batch left it."""
    parts = spark.read.parquet(_table_folder(out, as_of))
    latest = parts.where(F.col("batch_id") > START).groupBy("email_key").agg(F.max("batch_id").alias("latest"))
    return parts.join(latest, "email_key", "left").where(F.col("batch_id") == F.coalesce("latest", F.lit(START))).select(*ATTRIBUTED_COLUMNS)
