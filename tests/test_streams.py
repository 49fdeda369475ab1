"""Streaming jobs give the batch result however often they are stopped and restarted.

The landing folder receives the extract's rows as several files in two waves;
the job runs once per wave on the same output and checkpoint folders.
"""

from __future__ import annotations

import glob
import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from listlens.operators.attribution import ATTRIBUTED_COLUMNS, attribute_sources
from listlens.operators.prepare import acquisition_records, clean_clicks, flag_sunday_clicks
from listlens.sources.schemas import ACQUISITIONS
from listlens.sources.tables import read_table
from listlens.streaming import attribution_updates, click_streams
from tests.compare import rows_of_spark, same_bag


def _landing(src_root: str, name: str, parts: int, static: list[str]) -> tuple[str, list[str]]:
    """A landing folder with the static tables and an empty folder for the streamed one, and its part files."""
    folder = tempfile.mkdtemp(prefix="landing-")
    for t in static:
        pq.write_table(pq.read_table(f"{src_root}/{t}.parquet"), f"{folder}/{t}.parquet")
    os.mkdir(f"{folder}/{name}.parquet")
    # A neighbour whose name begins like the table's.
    pq.write_table(pq.read_table(f"{src_root}/{name}.parquet"), f"{folder}/{name}_old.parquet")
    table = pq.read_table(f"{src_root}/{name}.parquet")
    step = -(-table.num_rows // parts)
    staged = tempfile.mkdtemp(prefix="staged-")
    files = []
    for i in range(parts):
        path = f"{staged}/part-{i:05d}.parquet"
        pq.write_table(table.slice(i * step, step), path)
        files.append(path)
    return folder, files


def _arrive(folder: str, name: str, files: list[str]) -> None:
    for f in files:
        os.link(f, f"{folder}/{name}.parquet/{os.path.basename(f)}")


def test_click_ingest_resumes_without_loss_or_duplicates(spark, odd):
    folder, files = _landing(odd, "click_events", 4, ["campaigns"])
    out = tempfile.mkdtemp(prefix="ingest-")
    _arrive(folder, "click_events", files[:2])
    click_streams.ingest_clicks(spark, folder, out, max_files=1)
    _arrive(folder, "click_events", files[2:])
    got = click_streams.ingest_clicks(spark, folder, out, max_files=1)
    want = clean_clicks(read_table(spark, odd, "click_events"))
    assert same_bag(rows_of_spark(got), rows_of_spark(want))


def test_daily_counts_include_late_rows_after_restart(spark, odd):
    folder, files = _landing(odd, "click_events", 4, ["campaigns"])
    out = tempfile.mkdtemp(prefix="daily-")
    _arrive(folder, "click_events", files[:3])
    click_streams.daily_click_counts(spark, folder, out, max_files=2)
    _arrive(folder, "click_events", files[3:])
    got = click_streams.daily_click_counts(spark, folder, out, max_files=2)
    flagged = flag_sunday_clicks(read_table(spark, odd, "click_events"), read_table(spark, odd, "campaigns"))
    want = (flagged.filter(F.col("clicked_at").isNotNull())
            .groupBy(F.to_date("clicked_at").alias("click_date"))
            .agg(F.count(F.lit(1)).alias("clicks"), F.count_if("not_sunday").alias("clicks_no_ss")))
    assert same_bag(rows_of_spark(got), rows_of_spark(want))


def test_attribution_upsert_replaces_only_touched_people(spark, odd):
    folder, files = _landing(odd, "acquisitions", 3, ["subscribers"])
    out = tempfile.mkdtemp(prefix="attr-")
    people = read_table(spark, odd, "subscribers")
    for wave in (files[:1], files[1:], []):
        _arrive(folder, "acquisitions", wave)
        before = set(glob.glob(f"{out}/attributed-*/*/*.parquet"))
        got = attribution_updates.upsert_attribution(spark, folder, out, max_files=1)
        arrived = spark.read.schema(ACQUISITIONS).parquet(f"{folder}/acquisitions.parquet")
        assert same_bag(rows_of_spark(got.select(*ATTRIBUTED_COLUMNS)), rows_of_spark(attribute_sources(people, arrived)))
        after = set(glob.glob(f"{out}/attributed-*/*/*.parquet"))
        # Earlier parts stay as they are; new ones hold only people with new records.
        assert before <= after and len(glob.glob(f"{out}/attributed-*/batch_id=*")) == 1 + len(os.listdir(f"{folder}/acquisitions.parquet"))
        if before and wave:
            written = {r.email_key for r in spark.read.parquet(*(after - before)).select("email_key").distinct().collect()}
            new = acquisition_records(spark.read.schema(ACQUISITIONS).parquet(*wave)).select("email_key").distinct()
            assert written and written <= {r.email_key for r in new.collect()}
        elif before:
            assert after == before


def test_a_batch_that_runs_again_changes_nothing(spark, odd):
    folder, files = _landing(odd, "acquisitions", 2, ["subscribers"])
    out = tempfile.mkdtemp(prefix="attr-")
    _arrive(folder, "acquisitions", files)
    attribution_updates.upsert_attribution(spark, folder, out, max_files=1)
    # As after a failure between a batch's output and its commit.
    for name in ("1", ".1.crc"):
        os.remove(f"{out}/_checkpoint/commits/{name}")
    got = attribution_updates.upsert_attribution(spark, folder, out, max_files=1)
    want = attribute_sources(read_table(spark, odd, "subscribers"), read_table(spark, odd, "acquisitions"))
    assert same_bag(rows_of_spark(got), rows_of_spark(want))


def test_streams_of_single_files_and_without_rows(spark, odd):
    """A table may be one file, and a folder without part files is an empty table."""
    got = click_streams.ingest_clicks(spark, odd, tempfile.mkdtemp(prefix="ingest-"))
    assert same_bag(rows_of_spark(got), rows_of_spark(clean_clicks(read_table(spark, odd, "click_events"))))
    folder, _ = _landing(odd, "click_events", 1, ["campaigns"])
    assert click_streams.daily_click_counts(spark, folder, tempfile.mkdtemp(prefix="daily-")).count() == 0


def test_attribution_follows_later_dates_and_new_subscribers(spark, odd):
    folder, files = _landing(odd, "acquisitions", 2, [])
    people = pq.read_table(f"{odd}/subscribers.parquet")
    pq.write_table(people.slice(0, people.num_rows // 2), f"{folder}/subscribers.parquet")
    out = tempfile.mkdtemp(prefix="attr-")
    _arrive(folder, "acquisitions", files)
    attribution_updates.upsert_attribution(spark, folder, out, "2025-06-01")
    pq.write_table(people, f"{folder}/subscribers.parquet")
    spark.catalog.refreshByPath(folder)
    got = attribution_updates.upsert_attribution(spark, folder, out, "2026-05-22")
    want = attribute_sources(read_table(spark, odd, "subscribers"), read_table(spark, odd, "acquisitions"), "2026-05-22")
    assert same_bag(rows_of_spark(got), rows_of_spark(want))


def test_one_mailbox_is_spread_over_tasks(spark):
    clicks = spark.range(1000).selectExpr("'scan@a.example' as email_key", "timestamp_seconds(id) as clicked_at", "'Issue 1' as issue_name")
    assert clicks.select(click_streams.date_salt(8).alias("s")).distinct().count() == 8
