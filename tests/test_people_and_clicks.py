"""Profiles, reports on clicks and churn risk on made-up people, and the risk's ranking on the test extract."""

from __future__ import annotations

import datetime as dt

import numpy as np

from listlens import reports
from listlens.operators.churn_risk import churn_risk
from listlens.operators.clicks import also_clicked, click_arrival_curve, machine_clicks, sponsor_clicks_by_channel
from listlens.operators.profiles import subscriber_profiles
from listlens.sources.tables import read_table
from tests.test_worked_examples import table

D = lambda *day: dt.datetime(*day, 8)


def test_profiles_merge_without_multiplying(spark):
    subscribers = table(spark, "subscribers", [
        {"email": "Ann@a.example", "state": "Unsubscribed", "date_joined": D(2026, 1, 1), "source": "google"},
        {"email": " ann@a.example", "state": "Active", "engagement_segment": "New", "date_joined": D(2026, 3, 1), "source": "meta"},
        {"email": "ann@a.example ", "state": "Bounced", "source": "meta"}, {"email": "bo@a.example", "state": "Active"}, {"email": " ", "state": "Active"}])
    signup = lambda i, status: {"email": "ANN@a.example", "acquisition_status": status, "dynamo_id": i, "acquisition_date": D(2026, 1, 1), "acquisition_utm_source": "refind"}
    signups = table(spark, "acquisitions", [signup("r1", "added"), signup("r1", "added"), signup("r2", "resubscribed"), signup("r3", "rejected")])
    clicks = table(spark, "click_events", [{"email": "ann@a.example", "clicked_at": D(2026, 2, d)} for d in (3, 3, 5)] + [{"email": "other@a.example", "clicked_at": D(2026, 2, 3)}])
    answers = table(spark, "quiz_responses", [{"email": "ann@A.example", "response_id": i, "submitted_at": D(2026, 2, i)} for i in (7, 7, 8)])
    found = {r.email_key: tuple(r)[1:] for r in subscriber_profiles(subscribers, signups, clicks, answers).collect()}
    assert found == {
        "ann@a.example": ("Active", D(2026, 3, 1), True, 3, ["Refind"], 2, 3, D(2026, 2, 5), 2, D(2026, 2, 8)),
        "bo@a.example": ("Active", None, False, 1, ["Organic"], 0, 0, None, 0, None)}


def test_clicks_go_to_the_latest_earlier_send(spark):
    campaigns = table(spark, "campaigns", [
        {"name": "a", "sent_at": D(2026, 1, 1), "recipients": 500}, {"name": "a", "sent_at": D(2026, 1, 10), "recipients": 500},
        {"name": "a", "sent_at": D(2026, 1, 10), "recipients": 5}, {"name": "test", "sent_at": D(2026, 1, 1), "recipients": 5}, {"name": "new", "sent_at": D(2026, 5, 1), "recipients": 500}])
    click = lambda name, *day: {"issue_name": name, "clicked_at": D(*day) if day else None}
    clicks = table(spark, "click_events", [
        click("a", 2026, 1, 1), click("a", 2026, 1, 9), click("a", 2026, 1, 10), click("a", 2026, 1, 10), click("a", 2025, 12, 31), click("a"),
        click("test", 2026, 1, 2), click("new", 2026, 5, 2), click("none", 2026, 1, 2), click(None, 2026, 1, 2), click("a", 2026, 1, 12)])
    assert [tuple(r) for r in click_arrival_curve(clicks, campaigns).collect()] == [(0, 3, 3, 60.0), (2, 1, 4, 80.0), (8, 1, 5, 100.0)]


def _ranked(scores: np.ndarray, left: np.ndarray) -> float:
    """How often a leaver's score exceeds a stayer's; ties count half."""
    _, at, counts = np.unique(scores, return_inverse=True, return_counts=True)
    ranks = (np.cumsum(counts) - (counts - 1) / 2)[at]
    n = left.sum()
    return (ranks[left].sum() - n * (n + 1) / 2) / (n * (len(left) - n))


def test_risk_ranks_leavers_and_sees_no_later_date(spark, sf001):
    rows = reports.churn_risk(spark, sf001).collect()
    assert all(0 <= r.risk <= 1 for r in rows) and len({(r.score_date, r.email) for r in rows}) == len(rows)
    past = {r.email: r for r in rows if r.score_date == dt.date(2026, 4, 22)}
    assert all(r.has_left is None for r in rows if r.email not in past or r is not past[r.email])
    joined = {r.email: r.joined_at for r in reports.subscriber_lifecycle(spark, sf001).collect()}
    left = np.array([r.has_left for r in past.values()])
    newest = np.array([joined[e].timestamp() for e in past])
    assert left.sum() >= 100
    assert _ranked(np.array([r.risk for r in past.values()]), left) >= _ranked(newest, left) - 0.03
    # With the later clicks and departures gone, the earlier scores are the same.
    cut = "timestamp_ntz'2026-04-22'"
    subscribers = read_table(spark, sf001, "subscribers").selectExpr(
        "* except (state, date_unsubscribed)", f"if(date_unsubscribed >= {cut} and state = 'Unsubscribed', 'Active', state) as state",
        f"if(date_unsubscribed >= {cut}, null, date_unsubscribed) as date_unsubscribed")
    again = churn_risk(subscribers, read_table(spark, sf001, "click_events").where(f"clicked_at < {cut}"), dt.date(2026, 4, 22)).where("score_date = '2026-04-22'")
    scores = {r.email: r.risk for r in again.collect()}
    assert set(scores) == set(past) and all(abs(scores[e] - r.risk) < 1e-6 for e, r in past.items())


def test_risk_without_any_leavers(spark):
    people = table(spark, "subscribers", [{"email": "a", "state": "Active", "date_joined": D(2026, 5, 1)}])
    rows = churn_risk(people, table(spark, "click_events", [])).collect()
    assert len(rows) == 1 and 0 <= rows[0].risk <= 1


def test_a_scanner_is_known_by_its_links_within_seconds(spark):
    # The spans cross the border of an hour, and a repeated click is no further link.
    at = lambda second: dt.datetime(2026, 1, 1, 9, 59, 50) + dt.timedelta(seconds=second)
    click = lambda email, issue, second, link: {"email": email, "issue_name": issue, "clicked_at": at(second), "link_url": link}
    clicks = table(spark, "click_events", [
        click("bot", "a", 5, "1"), click("BOT ", "a", 10, "2"), click("bot", "b", 15, "3"), click("bot", "b", 16, None), click("bot", None, 15, None),
        click("ann", "a", 0, "1"), click("ann", "a", 0, "1"), click("ann", "a", 2, "2"), click("ann", "a", 10.000001, "3"), click(" ", "a", 1, "1")])
    found = {r.issue_name: tuple(r)[1:] for r in machine_clicks(clicks).collect()}
    assert found == {"a": (6, 2, 2, 1), "b": (2, 1, 1, 1), None: (1, 1, 1, 0)}


def test_sponsor_clicks_count_once_and_for_each_channel(spark):
    attributed = spark.createDataFrame(
        [("ann", "Meta", True), ("ann", "Meta", True), ("ann", "Refind", True), ("bo", "Meta", True), ("cy", "AI", True), ("di", "AI", False), ("", "Meta", True)],
        "email_key string, source_label string, in_base boolean")
    slot = lambda issue, url, kind: {"issue_name": issue, "url": url, "type": kind}
    placements = table(spark, "placements", [
        slot("i", "https://www.s.example/x?a=1", " Sponsor"), slot("i", "http://s.example/x", "sponsor"), slot("i", "e.example", "editorial"), slot(None, "s.example/x", "sponsor"), slot("i", "", "sponsor")])
    click = lambda email, issue, url: {"email": email, "issue_name": issue, "link_url": url, "clicked_at": D(2026, 1, 1)}
    clicks = table(spark, "click_events", [
        click("Ann", "i", "https://s.example/x/"), click("Ann", "i", "https://s.example/x/"), click("ann", "i", "https://S.example/x?b"), click("ann", "j", "https://s.example/x"),
        click("bo", "i", "e.example"), click("bo", None, "https://s.example/x"), click("di", "i", "https://s.example/x"), click("cy", "i", ""), click("cy", "i", None)])
    found = {tuple(r) for r in sponsor_clicks_by_channel(clicks, placements, attributed).collect()}
    assert found == {("Meta", 2, 1, 3, 1.5), ("Refind", 1, 1, 3, 3.0), ("AI", 1, 0, 0, 0.0)}


def test_long_lists_of_links_are_paired_whole(spark):
    # One reader of 150 links, more than a row pairs at once, and one of two of them.
    clicks = table(spark, "click_events", [{"email": "bot", "link_url": f"l{i:03}"} for i in range(150)] + [{"email": "ann", "link_url": x} for x in ("l001", "L149?x")])
    rows = also_clicked(clicks, n=149).collect()
    assert len(rows) == 150 * 149 and {r.rank for r in rows} == set(range(1, 150))
    assert {(r.link, r.related_link, r.shared_readers) for r in rows if r.similarity == 1 and r.link in ("l001", "l149")} == {("l001", "l149", 2), ("l149", "l001", 2)}


def test_related_links_count_for_both_and_skip_odd_rows(spark):
    click = lambda email, url: {"email": email, "link_url": url}
    clicks = table(spark, "click_events", [
        click("ann", "a"), click("ANN ", "a?again"), click("ann", "b"), click("bo", "b"), click("bo", "a"), click("cy", "b"), click("cy", "c"), click("di", "d"),
        click("ann", None), click("ann", ""), click(None, "a"), click(None, "c"), click(" ", "c"), click(" ", "a")])
    found = {tuple(r) for r in also_clicked(clicks).collect()}
    assert found == {("a", 1, "b", 2, 2 / 3), ("b", 1, "a", 2, 2 / 3), ("b", 2, "c", 1, 1 / 3), ("c", 1, "b", 1, 1 / 3)}
    assert {tuple(r) for r in also_clicked(clicks, n=1).collect()} == {r for r in found if r[1] == 1}
