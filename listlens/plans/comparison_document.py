"""The six-hourly comparison document that the dashboard reads: weeks against each other, and click series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listlens.functions.periods import py_add_months
from listlens.operators import attribution, comparison, digest, prepare
from listlens.plans.documents import Section, charted, records, weekday_series_payload
from listlens.settings import DEFAULT_AS_OF, as_date
from listlens.sources.storage import run_folder
from listlens.sources.tables import read_table

COMPARED = {"metric": "metric", "current": "current", "previous": "previous", "delta": "delta", "pct_change": "pct_change"}
SEND = {"name": "coalesce(name, '')", "subject": "coalesce(subject, '')", "sent_date": "sent_date", "weekday": "weekday", "recipients": "recipients",
        "unique_opens": "unique_opens", "clicks": "clicks", "unsubs": "unsubs", "open_rate": "open_rate", "click_rate": "click_rate", "url": "coalesce(url, '')"}
ARTICLE = {"title": "coalesce(title, '')", "url": "coalesce(url, '')", "issue_name": "coalesce(issue_name, '')", "issue_date": "issue_date",
           "unique_clicks": "unique_clicks", "total_clicks": "total_clicks"}

# Both sides of a comparison by measure, null without sends, and the differences: in percent
# for counts, in points (pp) for rates. `rows` holds COMPARED.
_SIDE = "if(exists(rows, r -> r.metric = 'campaigns' and r.{0} > 0), map_from_entries(transform(rows, r -> struct(r.metric, r.{0}))), null)"
COMPARISON = f"""struct({_SIDE.format('current')} as current, {_SIDE.format('previous')} as previous, map_from_entries(transform(
    filter(rows, r -> r.metric not in ('bounced', 'best_open_rate', 'best_click_rate') and r.delta is not null),
    r -> struct(r.metric, struct(r.delta as value, if(r.metric like '%rate', null, r.pct_change) as pct_change, if(r.metric like '%rate', 'pp', null) as unit)))) as delta)"""


def chosen(condition: str, fields: dict[str, str]) -> str:
    """SQL for the records of `rows` that meet a condition on r, with the given fields."""
    return f"transform(filter(rows, r -> {condition}), r -> struct({', '.join(f'r.{name}' for name in fields)}))"


def day_comparison(days: DataFrame, sends: DataFrame) -> DataFrame:
    """Each weekday of the two weeks with its measures and its sends."""
    measured = records(days, COMPARED, ("isodow", "weekday", "current_date", "previous_date")).withColumn("comparison", F.expr(COMPARISON)).drop("rows")
    sent = records(sends, SEND | {"period": "period"}, ("weekday",)).drop("place")
    sides = ", ".join(f"{chosen(f"r.period = '{side}'", SEND)} as {side}_campaigns" for side in ("current", "previous"))
    return measured.join(sent, "weekday", "left").withColumn("rows", F.expr("coalesce(rows, array())")).selectExpr(
        "isodow", f"struct(weekday, current_date, previous_date, comparison, {sides}) as day").agg(
        F.expr("transform(array_sort(collect_list(struct(isodow, day)), (a, b) -> a.isodow - b.isodow), x -> x.day)").alias("day_comparison"))


def week_sends(sends: DataFrame) -> DataFrame:
    """The sends of both weeks."""
    return records(sends, SEND | {"period": "period"}).selectExpr(*[f"{chosen(f"r.period = '{side}'", SEND)} as {side}_campaigns" for side in ("current", "previous")])


def digest_section(weekly: DataFrame, sources: DataFrame, articles: DataFrame) -> DataFrame:
    """Nine weeks as parallel arrays, with their channels and last week's articles as lists."""
    names = ("is_current", "new_subs", "unsubs", "campaigns_sent", "total_sent", "avg_open_rate", "avg_click_rate", "churn_pct_of_sends", "active_eow")
    fields = {"labels": "label", "week_starts": "week_start"} | {n: n for n in names}
    weeks = records(weekly, fields).select("rows", F.lit(1).alias("one"))
    channels = records(sources, {"week_start": "week_start", "bucket": "bucket", "subs": "subs"}).select(F.col("rows").alias("channels"), F.lit(1).alias("one"))
    typed = records(articles, ARTICLE | {"type": "type"}).selectExpr("1 as one", *[f"{chosen(f"r.type = '{kind}'", ARTICLE)} as {kind}" for kind in ("editorial", "sponsor", "immersion")])
    series = ", ".join(f"rows.{name} as {name}" for name in fields)
    return weeks.join(channels, "one").join(typed, "one").selectExpr(f"""struct({series}, channels as top_sources_by_week, editorial as top_editorial_this_week,
        sponsor as top_sponsors_this_week, immersion as top_immersions_this_week) as weekly_digest""")


def by_weekday(clicks: DataFrame) -> DataFrame:
    """One set of arrays for each weekday, from Monday on."""
    fields = ["labels", "days", "clicks", "clicks_no_ss", "is_current"]
    sets = weekday_series_payload(clicks).select("dow", F.struct(*fields).alias("series"))
    return sets.agg(F.struct(*[F.first(F.expr(f"if(dow = '{day}', series, null)"), ignorenulls=True).alias(day) for day in (
        "Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")]).alias("raw_clicks_by_weekday"))


def comparison_sections(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, attributed: DataFrame | None = None) -> list[Section]:
    """The sections of the comparison document; without a launched send only the date and an error.

    attributed: the attributed subscribers, if they are written already.
    """
    as_of = as_date(as_of)
    t = {n: read_table(spark, root, n) for n in ("campaigns", "click_events", "subscribers", "acquisitions", "growth_history", "placements")}
    camps = t["campaigns"]
    launched = prepare.campaigns_flagged(camps, "is_launched", as_of)
    if launched.isEmpty():
        return [lambda: spark.range(1).select(F.lit(as_of.isoformat()).alias("data_as_of"), F.lit("no launched campaigns").alias("error"))]

    flagged = prepare.flag_sunday_clicks(t["click_events"], camps)
    # One daily aggregate of click events feeds all four raw click series.
    first = min(py_add_months(as_of.replace(day=1), -5), as_of - dt.timedelta(days=7 * 12 + 7))
    path = run_folder(spark, "daily-clicks")
    comparison.daily_click_counts(flagged, first, as_of).write.parquet(path)
    daily = spark.read.parquet(path)
    if attributed is None:
        attributed = attribution.attribute_sources(t["subscribers"], t["acquisitions"], as_of)
    anchor = comparison.anchor_monday(launched)
    sends = comparison.week_campaign_detail(camps, as_of)
    sent = lambda start, dates: {"labels": "label", dates: start, "clicks": "clicks", "unique_opens": "unique_opens", "campaigns": "campaigns", "is_current": "is_current"}
    raw = lambda start, dates: {"labels": "label", dates: start, "clicks": "clicks", "clicks_no_ss": "clicks_no_ss", "is_current": "is_current"}
    return [
        lambda: spark.range(1).select(F.lit(as_of.isoformat()).alias("data_as_of"), F.lit((as_of - dt.timedelta(days=2)).isoformat()).alias("launch_cutoff")),
        lambda: spark.range(1).select(anchor.alias("monday")).selectExpr(
            "struct(monday as start, date_add(monday, 6) as end) as current_week", "struct(date_sub(monday, 7) as start, date_sub(monday, 1) as end) as previous_week"),
        lambda: records(comparison.week_over_week(camps, as_of), COMPARED).select(F.expr(COMPARISON).alias("week_over_week")),
        lambda: day_comparison(comparison.weekday_comparison(camps, as_of), sends),
        lambda: week_sends(sends),
        lambda: charted(comparison.weekly_trend(camps, as_of), "weekly_trend", {
            "labels": "label", **{n: n for n in ("campaigns", "avg_open_rate", "avg_click_rate", "recipients", "clicks")}}),
        lambda: charted(comparison.campaign_clicks_weekly(camps, as_of), "campaign_clicks_weekly", sent("week_start", "week_starts")),
        lambda: charted(comparison.campaign_clicks_monthly(camps, as_of), "campaign_clicks_monthly", sent("month_start", "month_starts")),
        lambda: charted(comparison.campaign_clicks_same_weekday(camps, as_of), "campaign_clicks_same_weekday", sent("day", "days")),
        lambda: charted(comparison.campaign_clicks_same_dom(camps, as_of), "campaign_clicks_same_dom", sent("day", "days")),
        lambda: charted(comparison.raw_clicks_same_weekday(flagged, as_of, daily=daily), "raw_clicks_same_weekday", raw("day", "days")),
        lambda: by_weekday(comparison.raw_clicks_by_weekday(flagged, as_of, daily=daily)),
        lambda: charted(comparison.raw_clicks_weekly(flagged, as_of, daily=daily), "raw_clicks_weekly", raw("week_start", "week_starts")),
        lambda: charted(comparison.raw_clicks_monthly(flagged, as_of, daily=daily), "raw_clicks_monthly", raw("month_start", "month_starts")),
        lambda: digest_section(digest.weekly_digest(t["subscribers"], camps, t["growth_history"], as_of), digest.top_sources_by_week(attributed, as_of),
                               digest.digest_top_articles(t["placements"], as_of)),
    ]
