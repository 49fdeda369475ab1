"""Structured Streaming jobs over click events arriving as Parquet files in a landing folder.

Both jobs keep their progress in a checkpoint folder next to their output, so a
stopped job resumes where it left off: the file sink's commit log makes the
clean click table exactly-once, and the per-day counts are upserted from
foreachBatch with writes keyed by batch id, so a replayed batch overwrites
its own output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from listlens.operators.prepare import clean_clicks
from listlens.sources.schemas import CLICK_EVENTS, TABLE_SCHEMAS
from listlens.sources.tables import read_table

# Tasks, and so files per micro-batch, that one click date is spread over by default.
DATE_SPREAD = 8
# Input files that a micro-batch takes by default, so that a first run and a retry are bounded.
FILES_PER_BATCH = 200
CLEAN_CLICK_SCHEMA = StructType([
    CLICK_EVENTS["email"], StructField("email_key", CLICK_EVENTS["email"].dataType, True),
    CLICK_EVENTS["issue_name"], CLICK_EVENTS["clicked_at"], StructField("click_date", DateType(), True),
])


def stream_table(spark: SparkSession, folder: str, name: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """A streaming read of one table, stored as a file or as a folder of part files."""
    # The source lists the files of a pattern's matches; [.] makes a plain name a pattern.
    return (spark.readStream.schema(TABLE_SCHEMAS[name]).option("maxFilesPerTrigger", max_files)
            .parquet(f"{folder.rstrip('/')}/{name}[.]parquet"))


def ingest_clicks(spark: SparkSession, source: str, out: str, max_files: int = FILES_PER_BATCH,
                  spread: int = DATE_SPREAD) -> DataFrame:
    """Append clean clicks to a table partitioned by click date; returns the table.

    Runs until the files present at start are processed (availableNow), so a
    scheduler can call it repeatedly; rows are never lost or written twice.
    """
    clean = clean_clicks(stream_table(spark, source, "click_events", max_files))
    # Rows of one date go to up to `spread` tasks, by a hash of the whole click, so that
    # one mailbox's clicks are spread too; each batch adds as many files per date at most.
    query = (clean.repartition("click_date", date_salt(spread)).writeStream.format("parquet")
             .option("checkpointLocation", f"{out}/_checkpoint")
             .partitionBy("click_date")
             .trigger(availableNow=True)
             .start(f"{out}/clicks"))
    query.awaitTermination()
    return (spark.read.schema(CLEAN_CLICK_SCHEMA).parquet(f"{out}/clicks")
            .select(*[f.name for f in CLEAN_CLICK_SCHEMA.fields]))


def date_salt(spread: int) -> Column:
    """The part of its date that a click is written with, from 0 to spread - 1."""
    return F.pmod(F.xxhash64("email_key", "clicked_at", "issue_name"), F.lit(spread))


def daily_click_counts(spark: SparkSession, source: str, out: str, max_files: int = FILES_PER_BATCH) -> DataFrame:
    """Keep per-day click counts, with and without Sunday-send clicks, current as files arrive.

    The running totals live in the streaming state (one row per date, so the
    state stays small without a watermark and a late click still reaches its
    own date).  Each micro-batch's updated dates are written under their batch
    id; the table is the latest write per date.
    """
    campaigns = read_table(spark, source, "campaigns")
    sunday = campaigns.filter(F.dayofweek("sent_at") == 1)
    names = sunday.filter(F.col("name").isNotNull()).select(F.col("name").alias("_sunday_name")).distinct()
    null_name = bool(sunday.agg(F.max(F.col("name").isNull())).first()[0])

    clicks = stream_table(spark, source, "click_events", max_files).filter(F.col("clicked_at").isNotNull())
    flagged = clicks.join(names, clicks["issue_name"] == names["_sunday_name"], "left").withColumn(
        "not_sunday", F.when(F.col("issue_name").isNull() | F.lit(null_name), F.lit(False))
        .otherwise(F.col("_sunday_name").isNull()))
    totals = flagged.groupBy(F.to_date("clicked_at").alias("click_date")).agg(
        F.count(F.lit(1)).alias("clicks"), F.count_if(F.col("not_sunday")).alias("clicks_no_ss"))

    # Without events there is no batch, and the table is empty.
    spark.createDataFrame([], totals.schema).write.mode("overwrite").parquet(f"{out}/updates/batch_id=-1")

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/updates/batch_id={batch_id}")

    query = (totals.writeStream.outputMode("update")
             .option("checkpointLocation", f"{out}/_checkpoint")
             .foreachBatch(upsert)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return current_daily_counts(spark, out)


def current_daily_counts(spark: SparkSession, out: str) -> DataFrame:
    """The per-date table: for each date, the counts of its latest update."""
    updates = spark.read.parquet(f"{out}/updates")
    latest = updates.groupBy("click_date").agg(
        F.max(F.struct("batch_id", "clicks", "clicks_no_ss")).alias("v"))
    return latest.select("click_date", F.col("v.clicks").alias("clicks"),
                         F.col("v.clicks_no_ss").alias("clicks_no_ss")).orderBy("click_date")
