"""Reports on small inputs whose expected rows are worked out by hand."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from listlens import reports
from listlens.functions.numeric import round_div
from listlens.operators import audience, comparison, digest, prepare
from listlens.operators.attribution import attribute_sources
from listlens.sources.schemas import ACQUISITIONS, TABLE_SCHEMAS
from listlens.sources.tables import SchemaMismatch


def table(spark, name: str, rows: list[dict]):
    """A table with its declared schema; columns that a row leaves out are NULL."""
    schema = TABLE_SCHEMAS[name]
    return spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)


JOINED = dt.datetime(2026, 5, 12, 9)


def people(spark):
    return table(spark, "subscribers", [
        {"email": "\tAnn@a.example\n", "state": "Active", "date_joined": JOINED, "source": "meta", "took_menu_quiz": "1", "has_taken_longevity_quiz": True},
        {"email": "ann@a.example", "state": "Active", "date_joined": JOINED, "source": "meta", "took_fitness_quiz": "true"},
        {"email": "bo@a.example", "state": "Active", "date_joined": JOINED, "source": "meta", "took_fitness_quiz": "1"},
        {"email": "new@a.example", "state": "Active", "date_joined": dt.datetime(2026, 5, 22, 1), "source": "meta"},
    ])


def records(spark, n: int = 1):
    record = {"email": "bo@a.example", "acquisition_date": JOINED, "acquisition_utm_source": "meta", "acquisition_status": "added", "dynamo_id": "r1"}
    return table(spark, "acquisitions", [record] * n)


def test_white_space_around_keys_and_labels(spark):
    keys = [r.email_key for r in prepare.subscriber_lifecycle(people(spark)).collect()]
    assert keys[:2] == ["ann@a.example"] * 2
    articles = table(spark, "articles", [{"post_id": 1, "article_url": "https://a.example/x", "categories": "\tFood\n", "tags": "\t"}])
    assert prepare.latest_articles(articles).select("categories", "tags").first() == ("Food", "")


@pytest.mark.parametrize(("amount", "value"), [(" 12.50\t", 12.5), ("-3", -3), ("1e3", None), ("1,000", None)])
def test_amounts_are_plain_decimals(spark, amount, value):
    lines = table(spark, "sponsor_lines", [{"record_id": "a", "line_amount": amount, "sponsor_type": "x"}])
    if value is None:
        with pytest.raises(Exception, match="not a plain decimal"):
            prepare.clean_sponsor_lines(lines).collect()
    else:
        assert float(prepare.clean_sponsor_lines(lines).first().amount) == value


def test_open_rate_means_are_not_rounded(spark):
    from decimal import Decimal

    sends = [(dt.datetime(2026, 5, 11 + d), rate) for d, rate in ((0, 10), (1, 10), (2, 11))] + [(dt.datetime(2026, 5, 5), 20)]
    campaigns = table(spark, "campaigns", [
        {"name": f"Issue {i}", "sent_at": at, "recipients": 500_000, "open_rate": Decimal(rate)} for i, (at, rate) in enumerate(sends)])
    row = comparison.open_rate_delta(campaigns).first()
    assert (row.latest_avg, row.earlier_avg, row.delta) == (31 / 3, 20.0, 31 / 3 - 20)


def test_weekly_mix_counts_a_subscriber_once(spark):
    mix = digest.weekly_source_mix(attribute_sources(people(spark), records(spark, 3)))
    assert sum(r.subs for r in mix.collect()) == 3


def test_missing_column_fails_the_report(spark, odd, tmp_path):
    growth = pq.read_table(f"{odd}/growth_history.parquet")
    pq.write_table(growth.drop_columns(["lost"]), tmp_path / "growth_history.parquet")
    with pytest.raises(SchemaMismatch, match="lost"):
        reports.growth_series(spark, str(tmp_path))


def test_mean_lifespan_of_very_many_people(spark):
    counts = spark.range(1).select(
        F.lit(110_000_000).cast("decimal(20,0)").alias("n"), (F.lit(110_000_000).cast("decimal(38,0)") * 86_400_000_000 * 30).cast("decimal(38,0)").alias("total"))
    assert counts.select(round_div("total", "n * 86400000000", 0, when_zero=0).cast("bigint")).first()[0] == 30


def test_clicks_and_clickers_per_channel_and_week(spark):
    clicks = table(spark, "click_events", [
        {"email": " ANN@a.example", "clicked_at": dt.datetime(2026, 5, 11)}, {"email": "ann@a.example", "clicked_at": dt.datetime(2026, 5, 17, 23)},
        {"email": "bo@a.example", "clicked_at": dt.datetime(2026, 5, 12)}, {"email": "bo@a.example", "clicked_at": dt.datetime(2026, 5, 18)},
        {"email": "new@a.example", "clicked_at": dt.datetime(2026, 5, 18)}, {"email": "other@a.example", "clicked_at": dt.datetime(2026, 5, 18)}])
    attributed = attribute_sources(people(spark), records(spark, 2))
    found = [tuple(r)[1:] for r in audience.channel_click_trend(prepare.clean_clicks(clicks), attributed).collect()]
    assert found == [(dt.date(2026, 5, 11), 3, 2), (dt.date(2026, 5, 18), 1, 1)]


def test_quiz_takers_per_channel(spark):
    found = audience.quiz_takers_by_channel(people(spark), records(spark, 2)).collect()
    assert [tuple(r)[1:] for r in found] == [(3, 1, 1, 1, 33.3, 33.3, 33.3)]
    twice = people(spark).unionAll(people(spark))
    assert [r.subscribers for r in audience.quiz_takers_by_channel(twice, spark.createDataFrame([], ACQUISITIONS)).collect()] == [6]


ATTRIBUTED = "email string, email_key string, state string, in_base boolean, date_unsubscribed timestamp_ntz, source_label string, effective_date date"


def attributed_people(spark):
    day = dt.date
    return spark.createDataFrame([
        ("a@a.example", "a@a.example", "Active", True, None, "Meta", day(2026, 5, 10)),
        ("b@a.example", "b@a.example", "Unsubscribed", True, dt.datetime(2026, 2, 10, 8), "Meta", day(2026, 1, 1)),
        ("c@a.example", "c@a.example", "Active", True, None, "Organic", None),
        (" ", "", "Active", True, None, "Organic", day(2026, 5, 10)),
        ("e@a.example", "e@a.example", "Active", False, None, "Organic", day(2026, 5, 10)),
    ], ATTRIBUTED)


def test_acquisition_quality_by_window(spark):
    """b left after 40 days; a joined within 30 days and has one click within them, one before."""
    clicks = table(spark, "click_events", [
        {"email": "A@a.example", "clicked_at": dt.datetime(2026, 5, 12)}, {"email": "a@a.example", "clicked_at": dt.datetime(2026, 1, 1)},
        {"email": "e@a.example", "clicked_at": dt.datetime(2026, 5, 12)}])
    found = {tuple(r)[:2]: tuple(r)[2:] for r in audience.acquisition_quality(attributed_people(spark), clicks).collect()}
    recent = (1, 1, 1, 1.0, 100.0, 0, 0, 0, 0.0, 0.0, 0.0)
    assert found == {
        ("all", "Meta"): (2, 1, 2, 1.0, 50.0, 0, 1, 1, 0.0, 50.0, 50.0),
        ("all", "Organic"): (1, 0, 0, 0.0, 0.0, 0, 0, 0, 0.0, 0.0, 0.0),
        ("30", "Meta"): recent, ("60", "Meta"): recent, ("90", "Meta"): recent}


def test_clicks_of_all_addresses_of_a_channel(spark):
    totals = table(spark, "click_totals", [
        {"email_address": "a@a.example", "unique_clicks": 3, "non_unique_clicks": 5},
        {"email_address": " A@a.example", "unique_clicks": 2, "non_unique_clicks": 2},
        {"email_address": "other@a.example", "unique_clicks": 9, "non_unique_clicks": 9}])
    found = audience.source_click_performance(attributed_people(spark), totals).collect()
    assert [tuple(r) for r in found] == [("Meta", 2, 5, 7, 2.5)]


def test_stored_attribution_feeds_reports_by_channel(spark, odd, tmp_path):
    computed = sorted(map(str, reports.source_click_performance(spark, odd).collect()))
    spark.conf.set("listlens.output", str(tmp_path))
    try:
        for _ in range(2):
            reports.attribute_sources(spark, odd)
        editions = sorted((tmp_path / "attributed").iterdir())
        assert len(editions) == 2
        spark.conf.set("listlens.attributed", str(editions[-1]))
        report = reports.source_click_performance(spark, odd)
        assert sorted(map(str, report.collect())) == computed
        assert any("attributed" in f for f in report.inputFiles()) and not any("acquisitions" in f for f in report.inputFiles())
    finally:
        spark.conf.unset("listlens.output")
        spark.conf.unset("listlens.attributed")


def test_output_setting_gives_a_lasting_folder(spark, odd, tmp_path):
    spark.conf.set("listlens.output", str(tmp_path))
    try:
        first = reports.click_ingest_stream(spark, odd)
        n = first.count()
        assert reports.click_ingest_stream(spark, odd).count() == n > 0
        assert first.inputFiles() and all(str(tmp_path) in f for f in first.inputFiles())
    finally:
        spark.conf.unset("listlens.output")
