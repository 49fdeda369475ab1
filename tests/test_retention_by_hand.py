"""Churn, cohort and digest reports on made-up people and sends, with rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from listlens import reports
from listlens.operators import digest, retention
from listlens.operators.attribution import attribute_sources
from tests.test_worked_examples import table

D = lambda *day: dt.datetime(*day, 8)


def people(spark, rows: list[tuple]):
    """(name, state, joined, unsubscribed) rows as subscribers."""
    return table(spark, "subscribers", [
        {"email": f"{name}@a.example", "state": state, "date_joined": joined, "date_unsubscribed": left, "source": "meta",
         "engagement_segment": "Engaged"} for name, state, joined, left in rows])


def sends(spark):
    return table(spark, "campaigns", [
        {"name": "a", "sent_at": D(2026, 1, 5), "recipients": 1000, "unsubs": 3, "complaints": 1},
        {"name": "b", "sent_at": D(2026, 1, 20), "recipients": 2000, "unsubs": None, "complaints": 2},
        {"name": "small", "sent_at": D(2026, 1, 21), "recipients": 10, "unsubs": 5, "complaints": 5},
        {"name": "c", "sent_at": D(2026, 3, 2), "recipients": 300, "unsubs": 1, "complaints": 0}])


def test_monthly_churn(spark):
    subscribers = people(spark, [
        ("a", "Unsubscribed", None, D(2026, 1, 31)), ("b", "Unsubscribed", D(2026, 1, 1), D(2026, 1, 1)), ("c", "Unsubscribed", D(2026, 1, 1), D(2026, 2, 3)),
        ("d", "Bounced", D(2026, 1, 1), D(2026, 2, 3)), ("e", "Unsubscribed", D(2026, 1, 1), D(2026, 5, 22)), ("f", "Unsubscribed", D(2026, 1, 1), None)])
    found = [tuple(r) for r in retention.monthly_churn(subscribers, sends(spark)).collect()]
    assert found == [
        (dt.date(2026, 1, 1), 2, 3000, 2, 3, 3, 0.0667, 0.1, 0.1),
        (dt.date(2026, 2, 1), 1, 0, 0, 0, 0, None, None, None),
        (dt.date(2026, 3, 1), 0, 300, 1, 1, 0, 0.0, 0.3333, 0.0)]


def test_cohort_heatmap_and_kpis(spark):
    # Of three who joined on 10 January, one left 30 days later and one 31 days later.
    subscribers = people(spark, [
        ("a", "Active", D(2026, 1, 10), None), ("b", "Unsubscribed", D(2026, 1, 10), D(2026, 2, 9)), ("c", "Unsubscribed", D(2026, 1, 10), D(2026, 2, 10)),
        ("d", "Bounced", D(2026, 4, 30), None), ("today", "Active", D(2026, 5, 22), None)])
    heatmap = retention.cohort_heatmap(subscribers)
    assert [tuple(r) for r in heatmap.collect()] == [
        (dt.date(2026, 1, 1), 3, 66.7, 33.3, 33.3, 33.3, None, None, None, None),
        (dt.date(2026, 4, 1), 1, 100.0, None, None, None, None, None, None, None)]
    assert tuple(retention.cohort_kpis(heatmap, min_size=2).first()) == (2, dt.date(2026, 1, 1), 33.3, dt.date(2026, 1, 1), 33.3, 33.3)
    assert tuple(retention.cohort_kpis(heatmap).first()) == (2, None, None, None, None, None)


def test_cohort_kpis_take_the_earliest_of_equal_cohorts(spark):
    day = lambda m: dt.date(2025, m, 1)
    rows = [(day(1), 20, 80.0), (day(2), 20, 90.5), (day(3), 30, 90.5), (day(4), 25, 80.0), (day(5), 19, 10.0), (day(6), 99, None)]
    heatmap = spark.createDataFrame(rows, "cohort date, size bigint, m3 double")
    # The mean of 80, 90.5, 90.5 and 80 is 85.25.
    assert tuple(retention.cohort_kpis(heatmap).first()) == (6, day(2), 90.5, day(1), 80.0, 85.3)


def test_cohort_table(spark):
    subscribers = people(spark, [
        *[(f"a{i}", "Active", D(2026, 1, 10), None) for i in range(2)], ("b", "Bounced", D(2026, 1, 11), None), ("c", "Unsubscribed", D(2026, 1, 12), D(2026, 1, 13)),
        ("d", None, D(2026, 1, 14), None), ("e", "Deleted", D(2026, 1, 14), None), ("few", "Active", D(2026, 2, 1), None), ("old", "Active", D(2024, 12, 31), None)])
    found = [tuple(r) for r in retention.cohort_table(subscribers, sends(spark), min_size=2).collect()]
    assert found == [(dt.date(2026, 1, 1), "Jan 2026", 6, 3, 2, 1, 33.3, 16.7, 2)]


def test_retention_by_source(spark):
    subscribers = people(spark, [
        ("a", "Active", D(2026, 1, 10), None), ("b", "Unsubscribed", D(2026, 1, 10), D(2026, 1, 25)), ("c", "Unsubscribed", D(2026, 1, 10), D(2026, 1, 26)),
        ("d", "Unsubscribed", D(2026, 1, 10), D(2026, 3, 1)), ("e", "Bounced", D(2026, 1, 10), None)])
    totals = table(spark, "click_totals", [
        {"email_address": " A@a.example", "unique_clicks": 3}, {"email_address": "a@a.example", "unique_clicks": 2}, {"email_address": "b@a.example", "unique_clicks": None}])
    attributed = attribute_sources(subscribers, table(spark, "acquisitions", []))
    # Lifespans are 15, 16 and 50 days; the two people with click totals made 5 clicks.
    assert [tuple(r) for r in retention.retention_by_source(attributed, totals, min_size=4).collect()] == [
        ("Meta", 4, 1, 3, 1, 2, 25.0, 50.0, 27.0, 16.0, 5, 2, 50.0, 2.5)]
    assert retention.retention_by_source(attributed, totals, min_size=5).collect() == []


def test_digest_tiles(spark):
    week = lambda day, *values: (dt.date(2026, 5, day), *values)
    rows = [week(18, 9, 9, 9, 9.0, 9.0, 9.0, True), week(11, 10, 4, 3, 45.5, 2.0, 0.0012, False), week(4, 5, 7, 4, None, 2.5, 0.001, False), week(1, 1, 1, 1, 1.0, 1.0, 1.0, False)]
    weeks = spark.createDataFrame(rows, """week_start date, new_subs bigint, unsubs bigint, campaigns_sent bigint, avg_open_rate double, avg_click_rate double,
        churn_pct_of_sends double, is_current boolean""")
    assert {r.metric: tuple(r)[1:] for r in digest.digest_tiles(weeks).collect()} == {
        "net_change": (6.0, -2.0, 8.0), "churn_pct_of_sends": (0.0012, 0.001, 0.0002), "campaigns_sent": (3.0, 4.0, -1.0),
        "avg_open_rate": (45.5, None, None), "avg_click_rate": (2.0, 2.5, -0.5)}


def test_stored_attributions_of_another_date_are_refused(spark, odd):
    import tempfile
    spark.conf.set("listlens.output", tempfile.mkdtemp(prefix="stored-"))
    try:
        path = reports.attribute_sources(spark, odd).inputFiles()[0].rsplit("/", 1)[0]
        wanted = reports.survival_by_source(spark, odd).collect()
        spark.conf.set("listlens.attributed", path)
        assert reports.survival_by_source(spark, odd).collect() == wanted
        spark.conf.set("listlens.as_of", "2026-01-01")
        with pytest.raises(ValueError, match="attributed for 2026-05-22"):
            reports.survival_by_source(spark, odd)
    finally:
        for setting in ("listlens.output", "listlens.attributed", "listlens.as_of"):
            spark.conf.unset(setting)
