"""The published documents parse, keep NULLs, and carry the same rows as the reports."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from listlens import reports
from listlens.operators import audience, retention
from listlens.operators.attribution import attribute_sources
from listlens.plans.comparison_document import comparison_sections
from listlens.plans.dashboard import publish_dashboard
from listlens.plans.documents import publish_snapshot, weekday_series_payload
from listlens.plans.metrics_document import attribution_table, base_counts, metrics_sections
from listlens.sources.schemas import SUBSCRIBERS
from listlens.sources.tables import read_table


@pytest.fixture(scope="module")
def published(spark, sf001):
    """Both documents after two runs, with the merged sections of the second."""
    folder = tempfile.mkdtemp(prefix="published-")
    for _ in range(2):
        merged = {r.section: r for r in publish_dashboard(spark, sf001, folder).collect()}
    return folder, merged


def _document(folder: str, name: str) -> dict:
    with open(f"{folder}/{name}.json", encoding="utf-8") as text:
        return json.load(text)


def test_two_runs_leave_one_document_of_each_kind(published):
    folder, merged = published
    assert sorted(f for f in os.listdir(folder) if not f.startswith(".")) == ["comparison.json", "metrics.json"]
    metrics, compared = _document(folder, "metrics"), _document(folder, "comparison")
    assert (len(metrics), len(compared), len(merged)) == (55, 18, 72)
    assert metrics["data_as_of"] == "May 22, 2026" and compared["data_as_of"] == "2026-05-22"
    for section, row in merged.items():
        assert row.document == ("comparison" if section in compared else "metrics")
        assert json.loads(row.value) == (compared if section in compared else metrics)[section]


def test_metrics_document_holds_the_reports(spark, sf001, published):
    doc = _document(published[0], "metrics")
    overview = reports.subscriber_overview(spark, sf001).first()
    assert (doc["total_subscribers"], doc["active_rate"]) == (overview.total_subscribers, f"{overview.active_rate:.1f}%")
    kpis = reports.campaign_kpis(spark, sf001).first()
    assert (doc["total_campaigns"], doc["avg_open_rate"]) == (kpis.total_campaigns, f"{kpis.avg_open_rate:.2f}%")
    sales = reports.revenue_kpis(spark, sf001).first()
    assert doc["total_line_amount_fmt"] == f"${round(sales.total_amount):,}"
    table = reports.campaign_table(spark, sf001).collect()
    assert [(r["name"], r["recipients"], r["url"]) for r in doc["campaign_table"]] == [(r.name, f"{r.recipients:,}", r.url or "") for r in table]
    assert [r["unique_clicks"] for r in doc["content_drill_table"]] == [r.unique_clicks for r in reports.content_drill(spark, sf001).collect()]
    heat = [[r[f"m{m}"] for m in (1, 2, 3, 4, 5, 6, 9, 12)] for r in doc["cohort_heatmap"]]
    assert heat == [list(r)[2:] for r in reports.cohort_heatmap(spark, sf001).collect()]
    assert any(v is None for row in heat for v in row)  # immature cells stay null
    monthly = doc["subscriber_growth_series"]["monthly"]
    payload = reports.series_payload(spark, sf001).first()
    assert doc["subscriber_monthly"] == monthly
    assert [monthly[c] for c in ("new_subs", "unsubs", "active_count")] == [payload.new_subs, payload.unsubs, payload.active_count]
    quality = doc["acquisition_quality"]["utm_source"]
    wanted = {(r.window, r.source_label): (r.subscribers, r.clicks) for r in reports.acquisition_quality(spark, sf001).collect()}
    found = {(w, r["label"]): (r["subscribers"], r["clicks"]) for w, key in (("all", "rows_all"), ("30", "rows_30d"), ("60", "rows_60d"), ("90", "rows_90d")) for r in quality[key]}
    assert found == wanted
    curves = {(s["label"], m): (a, r) for s in doc["survival_curve_by_source"]["series"] for m, (a, r) in enumerate(zip(s["alive_counts"], s["rates"], strict=True))}
    assert curves == {(r.source_label, r.month): (r.alive, r.rate) for r in reports.survival_by_source(spark, sf001).collect()}
    cohorts = doc["survival_curve_cohorts"]["cohorts"]
    assert [c["month"] for c in cohorts] == sorted((c["month"] for c in cohorts), reverse=True)
    assert all(c["series"][0]["label"] == "All (cohort)" and len(c["series"][0]["rates"]) == 13 for c in cohorts)


def test_comparison_document_holds_the_reports(spark, sf001, published):
    doc = _document(published[0], "comparison")
    weeks = {r.metric: r for r in reports.week_over_week(spark, sf001).collect()}
    assert doc["week_over_week"]["current"] == {m: r.current for m, r in weeks.items()}
    assert doc["week_over_week"]["delta"]["avg_open_rate"] == {"value": weeks["avg_open_rate"].delta, "pct_change": None, "unit": "pp"}
    assert [d["weekday"] for d in doc["day_comparison"]] == ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
    for side in ("current", "previous"):
        assert sorted(s["name"] for d in doc["day_comparison"] for s in d[f"{side}_campaigns"]) == sorted(s["name"] for s in doc[f"{side}_campaigns"])
    by_day = {(r.dow, str(r.day)): r.clicks for r in reports.raw_clicks_by_weekday(spark, sf001).collect()}
    assert {(dow, day): n for dow, s in doc["raw_clicks_by_weekday"].items() for day, n in zip(s["days"], s["clicks"], strict=True)} == by_day
    articles = reports.digest_top_articles(spark, sf001).where("type = 'sponsor'").collect()
    assert [a["title"] for a in doc["weekly_digest"]["top_sponsors_this_week"]] == [a.title for a in articles]


def test_sections_share_what_is_computed_from_the_list(spark, sf001):
    """Only reports that group the list in a way of their own read it again."""
    attributed = attribution_table(spark, sf001)
    files = [build().inputFiles() for build in metrics_sections(spark, sf001, attributed=attributed)]
    assert sum(any("/subscribers.parquet" in file for file in read) for read in files) == 3  # states, churn by month, cohort table
    digest = comparison_sections(spark, sf001, attributed=attributed)[-1]().inputFiles()
    assert not any("/acquisitions.parquet" in file for file in digest)


def test_counts_of_one_pass_give_the_reports_of_the_base(spark):
    day, loyal = dt.datetime, "Loyal"
    # Made up for the test: (state, segment, joined, unsubscribed); the first row comes twice.
    people = [("Active", loyal, day(2026, 5, 1), None), ("Active", loyal, day(2026, 5, 1), None), ("Active", "Zombies", day(2025, 1, 1), None),
              ("Active", None, day(2026, 5, 1), None), ("Unsubscribed", loyal, day(2026, 1, 1), day(2026, 1, 11)),
              ("Unsubscribed", loyal, day(2026, 5, 1), day(2026, 6, 1)), (None, "Ghosts", day(2026, 5, 1), None), ("Active", loyal, None, None)]
    empty = dict.fromkeys(SUBSCRIBERS.names)
    rows = [empty | {"email": "a@inbox.test", "state": s, "engagement_segment": g, "date_joined": j, "date_unsubscribed": u} for s, g, j, u in people]
    subs = spark.createDataFrame([tuple(r.values()) for r in rows], SUBSCRIBERS)
    once = base_counts(subs)
    for counts in (lambda report: None, lambda report: once.select(f"{report}.*")):
        overview = audience.subscriber_overview(subs, counts=counts("overview")).first()
        assert (overview.total_all_states, overview.total_subscribers, overview.unsubscribed_count, overview.quiz_takers) == (7, 4, 2, 0)
        mix = audience.engagement_mix(subs, counts=counts("engagement")).first()
        assert (mix.active, mix.send_to, mix.zombies, mix.ghosts, mix.other) == (4, 2, 1, 0, 1)
        overall = retention.retention_overall(subs, counts=counts("overall")).first()
        assert (overall.total, overall.active, overall.churned, overall.avg_lifespan_days, overall.median_lifespan_days) == (7, 2, 2, 10, 10)
        bands = {r.bucket: r.cnt for r in retention.lifespan_distribution(subs, counts=counts("lifespans")).collect()}
        assert bands == {"0-30": 5, "31-90": 0, "91-180": 0, "181-365": 0, "365+": 1}
        curve = [(r.total, r.alive) for r in retention.survival_curve(subs, counts=counts("survival")).collect()]
        assert curve == [(6, 6)] + 12 * [(6, 5)]


def test_a_failed_write_keeps_the_last_version(spark):
    path = tempfile.mkdtemp(prefix="kept-") + "/document.json"
    publish_snapshot(spark.sql("select 'first' as document"), path)
    with pytest.raises(Exception, match="no new version"):
        publish_snapshot(spark.sql("select raise_error('no new version') || id as document from range(1)"), path)
    publish_snapshot(spark.sql("select 'skipped' as document"), path, dry_run=True)
    with open(path, encoding="utf-8") as text:
        assert text.read() == "first\n"


def test_weekday_series_keep_their_places(spark):
    rows = [(dt.date(2026, 5, d), dow, str(d), n, None, False) for d, dow, n in ((11, "Mon", 4), (4, "Mon", 0), (5, "Tue", 7), (12, "Tue", 1))]
    clicks = spark.createDataFrame(rows, "day date, dow string, label string, clicks bigint, clicks_no_ss bigint, is_current boolean")
    found = {r.dow: (r.labels, r.days, r.clicks, r.clicks_no_ss) for r in weekday_series_payload(clicks).collect()}
    assert found == {"Mon": (["4", "11"], ["2026-05-04", "2026-05-11"], [0, 4], [None, None]), "Tue": (["5", "12"], ["2026-05-05", "2026-05-12"], [7, 1], [None, None])}


def test_approximate_median_is_a_near_middle_value(spark, sf001):
    attributed = attribute_sources(read_table(spark, sf001, "subscribers"), read_table(spark, sf001, "acquisitions"))
    approx = {r.source_label: r for r in retention.lifespan_median_approx(attributed).collect()}
    lives = {}
    pop = attributed.filter("in_base AND state IN ('Active', 'Unsubscribed')")
    for r in pop.selectExpr("source_label", "datediff(to_date(churned_at), effective_date) AS d").collect():
        lives.setdefault(r.source_label, []).append(r.d)
    kept = {k: v for k, v in lives.items() if len(v) >= 100}
    assert set(approx) == set(kept)
    for label, values in kept.items():
        churned = sorted(v for v in values if v is not None)
        assert approx[label].churned == len(churned)
        if not churned:
            assert approx[label].median_approx is None
            continue
        m = approx[label].median_approx
        below = sum(1 for v in churned if v < m)
        at_or_below = sum(1 for v in churned if v <= m)
        slack = 0.01 * len(churned) + 1
        assert below - slack <= len(churned) / 2 <= at_or_below + slack


def test_comparison_document_without_launched_sends_is_an_error_document(spark, odd):
    folder = tempfile.mkdtemp(prefix="no-launch-")
    for name in ("click_events", "subscribers", "acquisitions", "growth_history", "placements"):
        pq.write_table(pq.read_table(f"{odd}/{name}.parquet"), f"{folder}/{name}.parquet")
    campaigns = pq.read_table(f"{odd}/campaigns.parquet")
    recent = pc.greater(campaigns["sent_at"], pc.cast(dt.datetime(2026, 5, 21), campaigns["sent_at"].type))
    pq.write_table(campaigns.filter(pc.fill_null(recent, False)), f"{folder}/campaigns.parquet")
    doc = json.loads(reports.comparison_snapshot(spark, folder).first().document)
    assert doc == {"data_as_of": "2026-05-22", "error": "no launched campaigns"}
