"""Edge cases and published worked examples, on small rows built here.

All e-mail addresses, names and numbers below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from listlens.functions.channels import canonical_channel
from listlens.functions.keys import url_key
from listlens.functions.numeric import pct
from listlens.operators import (
    attribution,
    audience,
    campaigns,
    comparison,
    content,
    digest,
    prepare,
    retention,
    revenue,
)
from listlens.sources import schemas

AS_OF = dt.date(2026, 5, 22)


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def subscribers(spark, rows):
    cols = [f.name for f in schemas.SUBSCRIBERS.fields]
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, schemas.SUBSCRIBERS)


def table(spark, schema, rows):
    cols = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], schema)


def test_exact_half_away_rounding(spark):
    got = spark.range(1).select(pct(F.lit(1), F.lit(16), 1).alias("a"), pct(F.lit(1), F.lit(8), 1).alias("b"),
                                pct(F.lit(0), F.lit(0), 1).alias("c")).first()
    assert (got.a, got.b, got.c) == (6.3, 12.5, 0.0)


def test_send_to_segments(spark):
    rows = [dict(email=f"p{i}@example.com", state="Active", engagement_segment=seg,
                 date_joined=ts("2025-01-01 08:00")) for i, seg in enumerate([None, "", "New", "Ghosts"])]
    mix = audience.engagement_mix(subscribers(spark, rows), AS_OF).first()
    assert (mix.send_to, mix.disengaged_total, mix.other, mix.active) == (2, 1, 1, 4)


def test_lifespan_band_gaps(spark):
    days = [30, 30.5, 31, 365.5, -1]
    rows = [dict(email=f"p{i}@example.com", state="Unsubscribed", date_joined=ts("2024-01-01 00:00"),
                 date_unsubscribed=ts("2024-01-01 00:00") + dt.timedelta(days=d)) for i, d in enumerate(days)]
    got = {r.bucket: r.cnt for r in retention.lifespan_distribution(subscribers(spark, rows), AS_OF).collect()}
    assert got == {"0-30": 1, "31-90": 1, "91-180": 0, "181-365": 0, "365+": 1}


def test_survival_is_not_kaplan_meier(spark):
    # 100 subscribers of one channel: 11 churn by day 30, one more by day 60, 40 joined recently.
    rows = []
    for i in range(100):
        joined = dt.date(2026, 5, 1) if i >= 60 else dt.date(2025, 1, 1)
        churn = None
        if i < 11:
            churn = ts("2025-01-20 10:00")
        elif i == 11:
            churn = ts("2025-02-20 10:00")
        rows.append(dict(email=f"s{i}@example.com", state="Unsubscribed" if churn else "Active",
                         source="fb", date_joined=dt.datetime.combine(joined, dt.time(9)),
                         date_unsubscribed=churn))
    subs = subscribers(spark, rows)
    acq = spark.createDataFrame([], schemas.ACQUISITIONS)
    attributed = attribution.attribute_sources(subs, acq, AS_OF)
    curve = retention.survival_by_source(attributed, AS_OF).filter("month <= 3").orderBy("month")
    assert [r.rate for r in curve.collect()] == [100.0, 89.0, 88.0, 88.0]


def test_cohort_maturity_starts_on_the_month_start(spark):
    rows = [dict(email=f"c{i}@example.com", state="Active", source="fb",
                 date_joined=ts("2026-05-02 09:00")) for i in range(60)]
    subs = subscribers(spark, rows)
    acq = spark.createDataFrame([], schemas.ACQUISITIONS)
    for as_of, shown in [(dt.date(2026, 5, 30), False), (dt.date(2026, 5, 31), True)]:
        attributed = attribution.attribute_sources(subs, acq, as_of)
        day30 = retention.survival_by_cohort(attributed, as_of).filter("month = 1").first()
        assert (day30.rate is not None) is shown


def test_cohort_totals_keep_only_large_groups(spark):
    rows = [dict(email=f"a{i}@example.com", state="Active", source="fb", date_joined=ts("2025-03-03 09:00"))
            for i in range(60)]
    rows += [dict(email=f"b{i}@example.com", state="Active", source="website", date_joined=ts("2025-03-04 09:00"))
             for i in range(49)]
    attributed = attribution.attribute_sources(subscribers(spark, rows), spark.createDataFrame([], schemas.ACQUISITIONS), AS_OF)
    totals = retention.survival_cohort_totals(retention.survival_by_cohort(attributed, AS_OF))
    assert {r.total for r in totals.collect()} == {60}


def test_channel_rules_use_like_wildcards(spark):
    df = spark.createDataFrame([("ageistx",), ("tdxcpl2",), (" PartnerX ",), ("NULL",), ("  ",), ("Welcome+Flow",)],
                               "raw string")
    got = [r.label for r in df.select(canonical_channel("raw").alias("label")).collect()]
    assert got == ["TheAgeist", "TDCPL", "PartnerX", None, None, "Welcome Flow"]


def test_meta_url_attribution_starts_on_its_date_and_taboola_variants(spark):
    rows = [
        dict(email="m1@example.com", url_variables="utm_source=Meta", date_joined=ts("2025-10-31 12:00")),
        dict(email="m2@example.com", url_variables="x=1&utm_source=meta&y=2", date_joined=ts("2025-11-01 12:00")),
        dict(email="t1@example.com", sub_source="taboola", source="fb", date_joined=ts("2025-06-01 12:00")),
        dict(email="d1@example.com", source="fb", date_joined=ts("2025-06-01 12:00")),
    ]
    acq = table(spark, schemas.ACQUISITIONS, [
        dict(email="D1@example.com ", acquisition_utm_source="direct", acquisition_status="added",
             acquisition_date=ts("2026-01-01 06:30"), dynamo_id="x1", ingested_at=ts("2026-01-01 07:00")),
        dict(email="d1@example.com", acquisition_utm_source="n/a", acquisition_status="resubscribed",
             acquisition_date=ts("2026-07-01 06:30"), dynamo_id="x2", ingested_at=ts("2026-07-01 07:00")),
    ])
    out = attribution.attribute_sources(subscribers(spark, rows), acq, AS_OF)
    got = sorted((r.email, r.source_label, r.digest_label, r.effective_date) for r in out.collect())
    assert got == [
        ("d1@example.com", "Meta", "Meta", dt.date(2026, 7, 1)),
        ("d1@example.com", "Organic", "Organic", dt.date(2025, 12, 31)),
        ("m1@example.com", "Organic", "Organic", dt.date(2025, 10, 31)),
        ("m2@example.com", "Meta", "Meta", dt.date(2025, 11, 1)),
        ("t1@example.com", "Meta", "taboola", dt.date(2025, 6, 1)),
    ]


def test_url_keys(spark):
    df = spark.createDataFrame([("HTTPS://WWW.Example.com/A/?x=1",), ("www.example.com/a",),
                                ("https://example.com/a#top",), ("",), (None,)], "u string")
    got = [r.k for r in df.select(url_key("u").alias("k")).collect()]
    assert got == ["example.com/a", "www.example.com/a", "example.com/a#top", "", None]


def test_sunday_flag_follows_not_in(spark):
    clicks = table(spark, schemas.CLICK_EVENTS, [dict(issue_name=n, clicked_at=ts("2026-05-01 10:00"))
                                                 for n in ["a", "b", None]])
    sunday = ts("2026-05-17 08:00")
    cases = [([("a", sunday)], 1), ([("a", sunday), (None, sunday)], 0), ([], 2)]
    for sends, expected in cases:
        camps = table(spark, schemas.CAMPAIGNS, [dict(name=n, sent_at=t, recipients=1000) for n, t in sends])
        flagged = prepare.flag_sunday_clicks(clicks, camps)
        assert flagged.filter("not_sunday").count() == expected


def test_sponsor_names_and_amounts(spark):
    lines = table(spark, schemas.SPONSOR_LINES, [
        dict(record_id="r1", line_amount=" 1200 ", sponsor_type="Ad", sponsor_name='["A","B"]'),
        dict(record_id="r2", line_amount="10.5", sponsor_type="Ad", sponsor_name="[]"),
        dict(record_id="r3", line_amount="3", sponsor_type="Ad", sponsor_name="[null]"),
        dict(record_id="r4", line_amount="4", sponsor_type="Ad", sponsor_name=None),
        dict(record_id="r5", line_amount="", sponsor_type="Ad", sponsor_name='["C"]'),
        dict(record_id="r6", line_amount="5", sponsor_type=" ", sponsor_name='["C"]'),
    ])
    clean = prepare.clean_sponsor_lines(lines)
    assert sorted((r.record_id, r.sponsor) for r in clean.collect()) == [
        ("r1", "A"), ("r2", "[]"), ("r3", "[null]"), ("r4", "Unknown")]
    kpis = revenue.revenue_kpis(clean).first()
    assert (kpis.deals, kpis.total_amount, kpis.avg_amount) == (4, Decimal("1217.5000"), Decimal("304.3750"))
    assert revenue.sponsor_type_distribution(lines).first().cnt == 5


def test_same_day_of_month_clamps_to_month_end(spark):
    camps = table(spark, schemas.CAMPAIGNS, [dict(name="x", sent_at=ts("2026-04-30 08:00"), recipients=500, clicks=7)])
    got = comparison.campaign_clicks_same_dom(camps, dt.date(2026, 5, 31)).collect()
    assert [r.day for r in got] == [dt.date(2026, 2, 28), dt.date(2026, 3, 31), dt.date(2026, 4, 30),
                                    dt.date(2026, 5, 31)]
    assert [r.clicks for r in got] == [0, 0, 7, 0]


def test_today_counts_only_midnight_clicks_in_raw_series(spark):
    clicks = table(spark, schemas.CLICK_EVENTS, [
        dict(email="a@example.com", issue_name="i", clicked_at=ts("2026-05-22 00:00")),
        dict(email="a@example.com", issue_name="i", clicked_at=ts("2026-05-22 09:00"))])
    camps = table(spark, schemas.CAMPAIGNS, [])
    flagged = prepare.flag_sunday_clicks(clicks, camps)
    today = comparison.raw_clicks_same_weekday(flagged, AS_OF).filter("is_current").first()
    assert today.clicks == 1
    assert audience.repeat_clickers(clicks, AS_OF).filter("window_days = 7").first().repeaters == 1


def golden_week_campaigns(spark):
    rows = [("2026-05-11", 824240, 274354, 19706, 1192, 3355, "33.29", "2.39"),
            ("2026-05-14", 662852, 344568, 14194, 1373, 1507, "51.98", "2.14"),
            ("2026-05-17", 662508, 355975, 10836, 1316, 1396, "53.73", "1.64"),
            ("2026-05-18", 817633, 365772, 23884, 1496, 2937, "44.74", "2.92")]
    return table(spark, schemas.CAMPAIGNS, [
        dict(name=f"Issue {i}", sent_at=ts(d + " 07:00"), recipients=r, unique_opens=o, clicks=c, unsubs=u,
             bounced=b, open_rate=Decimal(orate), click_rate=Decimal(crate))
        for i, (d, r, o, c, u, b, orate, crate) in enumerate(rows)])


def test_week_over_week_golden(spark):
    got = {r.metric: r for r in comparison.week_over_week(golden_week_campaigns(spark), AS_OF).collect()}
    assert (got["campaigns"].current, got["campaigns"].previous, got["campaigns"].pct_change) == (1, 3, -66.7)
    assert (got["recipients"].previous, got["recipients"].delta, got["recipients"].pct_change) == (
        2149600, -1331967, -62.0)
    assert got["clicks"].pct_change == -46.6 and got["unsubs"].pct_change == -61.5
    assert got["bounced"].delta is None
    assert (got["avg_open_rate"].current, got["avg_open_rate"].previous, got["avg_open_rate"].delta) == (
        44.74, 46.33, -1.59)
    assert got["avg_click_rate"].delta == 0.86
    assert (got["best_open_rate"].previous, got["best_click_rate"].previous) == (53.73, 2.39)


def test_weekday_comparison_golden(spark):
    rows = comparison.weekday_comparison(golden_week_campaigns(spark), AS_OF).filter("isodow = 1").collect()
    got = {r.metric: r for r in rows}
    assert (got["clicks"].delta, got["clicks"].pct_change) == (4178, 21.2)
    assert got["avg_open_rate"].delta == 11.45


def test_no_launched_send_gives_no_week_rows(spark):
    camps = table(spark, schemas.CAMPAIGNS, [dict(name="x", sent_at=ts("2026-05-21 08:00"), recipients=500)])
    assert comparison.week_over_week(camps, AS_OF).count() == 0
    assert comparison.weekly_trend(camps, AS_OF).count() == 0


def test_qualifying_profiles(spark):
    camps = table(spark, schemas.CAMPAIGNS, [
        dict(name=f"c{r}-{d}", sent_at=ts(f"2026-05-{d} 08:00"), recipients=r)
        for r in (95, 96, 199999, 200000) for d in (20, 21, 22)])
    got = {r.name: r for r in prepare.qualifying_campaigns(camps, AS_OF).collect()}
    assert not any(got[f"c95-{d}"].is_any_date for d in (20, 21, 22))
    assert got["c96-20"].is_launched and not got["c96-21"].is_launched
    assert got["c96-21"].is_standard and not got["c96-22"].is_standard
    assert got["c200000-21"].is_mass and not got["c199999-21"].is_mass


def test_digest_level_is_week_maximum(spark):
    growth = spark.createDataFrame([(dt.date(2026, 5, 11), 1, 1, 100), (dt.date(2026, 5, 12), 1, 1, 120),
                                    (dt.date(2026, 5, 13), 1, 1, 110)], schemas.GROWTH_HISTORY)
    subs = subscribers(spark, [])
    camps = table(spark, schemas.CAMPAIGNS, [])
    week = digest.weekly_digest(subs, camps, growth, AS_OF).filter(F.col("week_start") == dt.date(2026, 5, 11))
    assert week.first().active_eow == 120
    series = audience.growth_series(growth, AS_OF).filter("grain = 'week'").first()
    assert series.active_count == 110


def test_category_means_round_half_away(spark):
    drill = spark.createDataFrame([("Sleep", 372615, 421027)], "categories string, u bigint, t bigint")
    # 63 placements carrying one category with these click sums.
    rows = drill.select(F.col("categories"), F.explode(F.array_repeat(F.lit(1), 63)).alias("_"),
                        (F.col("u") / 63).alias("unique_clicks"), (F.col("t") / 63).alias("total_clicks"))
    top = content.top_categories(rows.drop("_")).first()
    assert (top.articles, top.avg_unique, top.avg_total) == (63, 5915, 6683)


def test_campaign_rate_means_skip_nulls(spark):
    camps = table(spark, schemas.CAMPAIGNS, [
        dict(name="a", sent_at=ts("2026-05-18 08:00"), recipients=500, open_rate=Decimal("40")),
        dict(name="b", sent_at=ts("2026-05-19 08:00"), recipients=500, open_rate=None)])
    assert campaigns.campaign_kpis(camps, AS_OF).first().avg_open_rate == 40.0
    wow = {r.metric: r for r in comparison.week_over_week(camps, AS_OF).collect()}
    assert wow["avg_open_rate"].current == 20.0


def test_content_facets_trim_list_items(spark):
    # Made-up drill rows with spaced, comma-separated categories and tags.
    drill = spark.createDataFrame(
        [("A Sleep Guide", "high", 1, "Ann", "Health, Sleep", "rest ,nap", 10, 12),
         ("Walking", "low", 0, "Bo", "Fitness", "", 5, 6)],
        "title string, position_category string, story_position int, written_by string, "
        "categories string, tags string, unique_clicks bigint, total_clicks bigint")
    assert [r.title for r in content.filter_content(drill, category="Sleep").collect()] == ["A Sleep Guide"]
    assert [r.title for r in content.filter_content(drill, tag="rest").collect()] == ["A Sleep Guide"]
    assert [r.title for r in content.filter_content(drill, position="none").collect()] == ["Walking"]
    assert [r.title for r in content.filter_content(drill, title="sleep", author="Ann").collect()] == ["A Sleep Guide"]
    assert content.filter_content(drill).count() == 2
    top = {r.label: r.articles for r in content.top_categories(drill).collect()}
    assert top == {"Health": 1, "Sleep": 1, "Fitness": 1}


def test_recent_sends_table_is_newest_first_with_full_names(spark):
    camps = table(spark, schemas.CAMPAIGNS, [
        dict(name=f"Issue {i}: a headline long enough to cut", sent_at=ts(f"2026-05-{10 + i} 08:00"), recipients=500)
        for i in range(5)])
    trend = campaigns.campaign_trend(camps, AS_OF, n=3).collect()
    assert [r.label for r in trend] == ["Issue 2: a headline ", "Issue 3: a headline ", "Issue 4: a headline "]
    recent = campaigns.campaign_trend(camps, AS_OF, n=3, newest_first=True, label_chars=None).collect()
    assert [r.label[:7] for r in recent] == ["Issue 4", "Issue 3", "Issue 2"]
    assert recent[0].label.endswith("cut")
