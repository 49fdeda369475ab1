"""The daily metrics document that the dashboard reads: 55 keys, many with display texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listlens.operators import attribution, audience, campaigns, content, persona, prepare, retention, revenue
from listlens.plans.documents import Section, arrays, charted, listed, records
from listlens.settings import DEFAULT_AS_OF, as_date
from listlens.sources.storage import run_folder
from listlens.sources.tables import read_table

MONTHS = "transform(sequence(0, 12), m -> 'Month ' || m)"
DISTRIBUTION = {"labels": "label", "data": "cnt"}
SURVIVAL = {"rates": "rate", "alive_counts": "alive"}


def percent(value: str, digits: int = 1) -> str:
    return f"format_string('%.{digits}f%%', {value})"


def dollars(value: str) -> str:
    return f"concat('$', format_number(coalesce({value}, 0), 0))"


def text(value: str, default: str = "") -> str:
    return f"coalesce(cast({value} as string), '{default}')"


def growth(series: DataFrame) -> DataFrame:
    """The monthly chart and the three grains that the growth chart can switch between."""
    fields = {"labels": "date_format(bucket, if(grain = 'month', 'yyyy-MM', 'yyyy-MM-dd'))", "new_subs": "new_subs", "unsubs": "unsubs", "active_count": "active_count"}
    grains = records(series.orderBy("grain", "bucket"), fields, ("grain",)).select("grain", F.expr(arrays(fields)).alias("series"))
    one = grains.agg(*[F.first(F.expr(f"if(grain = '{grain}', series, null)"), ignorenulls=True).alias(name)
                       for grain, name in (("day", "daily"), ("week", "weekly"), ("month", "monthly"))])
    return one.select(F.col("monthly").alias("subscriber_monthly"), F.struct("daily", "weekly", "monthly").alias("subscriber_growth_series"))


def acquisition(quality: DataFrame) -> DataFrame:
    """Channels per window; the arrays, `rows` and the second names serve older pages."""
    fields = {
        "label": "source_label", "subscribers": "subscribers", "clickers": "clickers", "clicks": "clicks", "unique_clicks": "clicks", "non_unique_clicks": "clicks",
        "avg_clicks_per_subscriber": "avg_clicks_per_subscriber", "avg_unique_clicks_per_subscriber": "avg_clicks_per_subscriber",
        "clicker_rate": percent("coalesce(clicker_rate, 0)"),
        **{name: sql for d in (30, 60, 90) for name, sql in ((f"churned_{d}d", f"churned_{d}d"), (f"churned_{d}d_rate", f"coalesce(churn_{d}d_rate, 0)"))},
        "_rate": "clicker_rate"}
    windows = records(quality.orderBy(F.desc("subscribers"), "source_label"), fields, ("window",))
    by_window = windows.agg(F.map_from_entries(F.collect_list(F.struct("window", "rows"))).alias("w"))
    shown = "struct(" + ", ".join(f"r.{name}" for name in fields if name != "_rate") + ")"
    rows = lambda window: f"transform(coalesce(w['{window}'], array()), r -> {shown})"
    series = {"labels": "label", "subscribers": "subscribers", "clickers": "clickers", "unique_clicks": "clicks", "non_unique_clicks": "clicks",
              "avg_unique_clicks_per_subscriber": "avg_clicks_per_subscriber", "clicker_rate": "_rate"}
    old = ", ".join(f"w['all'].{field} as {name}" for name, field in series.items())
    return by_window.selectExpr(f"""struct(struct({old}, {rows('all')} as rows, {rows('all')} as rows_all,
        {rows('30')} as rows_30d, {rows('60')} as rows_60d, {rows('90')} as rows_90d) as utm_source) as acquisition_quality""")


def survival(curve: DataFrame) -> DataFrame:
    return records(curve.orderBy("month"), SURVIVAL | {"total": "total"}).selectExpr(
        f"struct({MONTHS} as labels, coalesce(rows[0].total, 0) as total, rows.rates as rates, rows.alive_counts as alive_counts) as survival_curve")


def _curves(curves: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """One curve for each group, as a struct `series`."""
    packed = records(curves, SURVIVAL | {"total": "total", "month": "month"}, by)
    return packed.select(*by, "place", F.expr("""struct(source_label as label, rows[0].total as total, array_sort(rows, (a, b) -> a.month - b.month) as r)""").alias("s")).select(
        *by, "place", F.expr("struct(s.label as label, s.total as total, s.r.rates as rates, s.r.alive_counts as alive_counts)").alias("series"))


def survival_by_source(curves: DataFrame) -> DataFrame:
    series = _curves(curves, ("source_label",)).agg(F.array_sort(F.collect_list(F.struct("place", "series"))).getField("series").alias("series"))
    return series.selectExpr(f"struct({MONTHS} as labels, series) as survival_curve_by_source")


def survival_by_cohort(by_cohort: DataFrame, totals: DataFrame) -> DataFrame:
    """Cohorts from the latest on, each with the curve of all its channels first."""
    curves = _curves(totals.unionByName(by_cohort), ("cohort_month", "source_label"))
    order = F.struct((F.col("series.label") != retention.ALL_CHANNELS).alias("own"), (-F.col("series.total")).alias("size"), "source_label", "series")
    cohorts = curves.groupBy("cohort_month").agg(F.array_sort(F.collect_list(order)).getField("series").alias("series"))
    return cohorts.agg(F.sort_array(F.collect_list(F.struct("cohort_month", "series")), asc=False).alias("c")).selectExpr(f"""struct({MONTHS} as labels,
        transform(c, x -> struct(date_format(x.cohort_month, 'yyyy-MM') as month, date_format(x.cohort_month, 'MMM yyyy') as label, x.series as series)) as cohorts)
        as survival_curve_cohorts""")


def written(table: DataFrame, purpose: str) -> DataFrame:
    """The table from a copy in a run folder, so that what reads it doesn't compute it anew."""
    path = run_folder(table.sparkSession, purpose)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def attribution_table(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """The attributed subscribers, written once for all sections by channel."""
    return written(attribution.attribute_sources(read_table(spark, root, "subscribers"), read_table(spark, root, "acquisitions"), as_of), "attributed")


def base_counts(subscribers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One row with the counts that five reports on the base start from, taken in one pass over the list."""
    return prepare.in_base(subscribers, as_of).agg(*[F.struct(*counts).alias(report) for report, counts in {
        "overview": audience.overview_counts(), "engagement": audience.engagement_counts(), "overall": retention.overall_counts(as_of),
        "lifespans": retention.lifespan_counts(as_of), "survival": retention.survival_counts(as_of)}.items()])


def metrics_sections(spark: SparkSession, root: str, as_of=DEFAULT_AS_OF, attributed: DataFrame | None = None) -> list[Section]:
    """The sections of the metrics document. attributed: the attribution_table, if it is written already."""
    as_of = as_date(as_of)
    t = {n: read_table(spark, root, n) for n in (
        "subscribers", "growth_history", "campaigns", "click_events", "click_totals", "placements", "articles", "quiz_responses", "sponsor_lines")}
    subs, camps, placed, quiz = t["subscribers"], t["campaigns"], t["placements"], t["quiz_responses"]
    if attributed is None:
        attributed = attribution_table(spark, root, as_of)
    counted = written(base_counts(subs, as_of), "base-counts")
    counts = lambda report: counted.select(f"{report}.*")
    sales = prepare.clean_sponsor_lines(t["sponsor_lines"])
    by_cohort = retention.survival_by_cohort(attributed, as_of)
    heatmap = written(retention.cohort_heatmap(subs, as_of), "cohort-heatmap").orderBy("cohort")
    same = lambda *names: {n: n for n in names}
    spread = lambda report, key: charted(report, key, DISTRIBUTION)
    return [
        lambda: spark.range(1).select(F.date_format(F.lit(as_of), "MMM d, yyyy").alias("data_as_of")),
        lambda: audience.subscriber_overview(subs, as_of, counts("overview")).selectExpr(
            "total_subscribers", "unsubscribed_count", "bounced_count", "quiz_takers", "coalesce(quiz_takers_pct, 0) as quiz_takers_pct",
            f"{percent('coalesce(active_rate, 0)')} as active_rate"),
        lambda: audience.engagement_mix(subs, as_of, counts("engagement")).selectExpr(
            "send_to as send_to_active", f"{percent('coalesce(send_to_rate, 0)')} as send_to_rate",
            """struct(array('Send-To', 'Dormant / Ghost / Zombie', 'Other') as labels, array(send_to, disengaged_total, other) as data)
            as subscriber_engagement_mix"""),
        lambda: charted(audience.state_distribution(subs, as_of), "subscriber_states", {"labels": "state", "data": "cnt"}),
        lambda: growth(audience.growth_series(t["growth_history"], as_of)),
        lambda: audience.clicker_buckets(t["click_totals"]).selectExpr(
            "total_clickers as total_article_clickers",
            "struct(bucket_1 as b_1, bucket_2_5 as b_2_5, bucket_6_10 as b_6_10, bucket_11_20 as b_11_20, bucket_20_plus as b_20_plus) as clicker_buckets"),
        lambda: audience.repeat_clickers(t["click_events"], as_of).selectExpr(
            "struct(coalesce(max(if(window_days = 7, repeaters, null)), 0) as repeat_7d, coalesce(max(if(window_days = 30, repeaters, null)), 0) as repeat_30d) as clicker_repeat"),
        lambda: acquisition(audience.acquisition_quality(attributed, t["click_events"], as_of)),
        lambda: charted(audience.source_click_performance(attributed, t["click_totals"]), "utm_clicks_performance",
                        {"labels": "source_label", **same("clickers", "unique_clicks", "total_clicks", "avg_per_clicker")}),
        lambda: campaigns.campaign_kpis(camps, as_of).selectExpr(
            "total_campaigns", "coalesce(total_recipients, 0) as total_recipients",
            *[f"{percent(f'coalesce({c}, 0)', 2)} as {c}" for c in ("avg_open_rate", "avg_click_rate", "best_open_rate", "best_click_rate")]),
        lambda: listed(campaigns.campaign_table(camps, as_of), "campaign_table", {
            "name": text("name"), "subject": text("subject"), "sent_date": text("sent_date"), "recipients": "format_number(recipients, 0)",
            "unique_opens": "format_number(unique_opens, 0)", "open_rate": percent("open_rate", 2), "clicks": "format_number(clicks, 0)",
            "click_rate": percent("click_rate", 2), "unsubs": "unsubs", "bounced": "bounced", "url": text("url")}),
        lambda: charted(campaigns.campaign_trend(camps, as_of), "campaign_trend",
                        {"labels": "label", "open_rates": "open_rate", "click_rates": "click_rate", "recipients": "recipients"}),
        lambda: content.content_summary(placed).selectExpr(
            "struct(placements, unique_articles, unique_clicks, total_clicks as non_unique_clicks) as content_summary", "total_article_clicks"),
        lambda: listed(content.top_articles(placed), "top_articles", {
            "rank": "rank", "title": text("title", "Unknown"), "issue": text("issue"), "issue_date": text("issue_date"), "url": text("url"), "type": text("type", "Unknown"),
            "story_position": "story_position", "position_category": text("position_category"), "unique_clicks": "unique_clicks",
            "total_clicks": "total_clicks", "bar_width": "bar_width || '%'"}),
        lambda: listed(content.content_drill(placed, t["articles"], as_of), "content_drill_table", {
            "title": text("title", "Unknown"), "url": text("url"), "issue_name": text("issue_name"), "issue_date": text("issue_date"),
            **same("unique_clicks", "total_clicks", "story_position"), "position_category": text("position_category"),
            "categories": text("categories", "Uncategorized"), "tags": text("tags"), "written_by": text("written_by", "Unknown")}),
        lambda: persona.quiz_kpis(quiz, subs, as_of, counts("overview")).selectExpr("struct(quiz_takers as total_takers, avg_age, fitness_quiz_takers, menu_quiz_takers) as quiz_kpis"),
        lambda: spread(persona.age_distribution(quiz), "quiz_age_dist"),
        lambda: spread(persona.gender_distribution(quiz), "quiz_gender_dist"),
        lambda: spread(persona.exercise_distribution(quiz), "quiz_exercise_dist"),
        lambda: spread(persona.sleep_distribution(quiz), "quiz_sleep_dist"),
        lambda: spread(persona.education_distribution(quiz), "quiz_education_dist"),
        lambda: spread(persona.marital_distribution(quiz), "quiz_marital_dist"),
        lambda: spread(persona.obesity_distribution(quiz), "quiz_obesity_dist"),
        lambda: revenue.revenue_kpis(sales).selectExpr(
            "coalesce(total_amount, 0) as total_line_amount", f"{dollars('total_amount')} as total_line_amount_fmt", f"{dollars('avg_amount')} as avg_deal_size_fmt",
            "deals as total_sponsor_deals"),
        lambda: charted(revenue.revenue_monthly(sales, as_of), "line_amount_monthly", {"labels": "label", **same("line_amount", "deals")}),
        lambda: listed(revenue.top_sponsors(sales), "top_sponsors",
                       {"name": "name", "deals": "deals", "line_amount": dollars("line_amount"), "bar_width": "bar_width || '%'"}),
        lambda: spread(revenue.sponsor_type_distribution(t["sponsor_lines"]), "sponsor_type_dist"),
        lambda: retention.retention_overall(subs, as_of, counts("overall")).selectExpr(
            f"""struct(total, active, churned, {percent('coalesce(active_rate, 0)')} as active_rate, {percent('coalesce(churn_rate, 0)')} as churn_rate,
            avg_lifespan_days, median_lifespan_days) as retention_overall"""),
        lambda: charted(retention.lifespan_distribution(subs, as_of, counts=counts("lifespans")), "lifespan_dist", {"labels": "regexp_replace(bucket, '([0-9])([+]?)$', '$1d$2')", "data": "cnt"}),
        lambda: survival(retention.survival_curve(subs, as_of, counts("survival"))),
        lambda: survival_by_source(retention.survival_by_source(attributed, as_of)),
        lambda: survival_by_cohort(by_cohort, retention.survival_cohort_totals(by_cohort)),
        lambda: charted(retention.monthly_churn(subs, camps, as_of), "monthly_churn", {
            "labels": "date_format(month, 'yyyy-MM')", "data": "churned", **same(
                "total_sent", "campaigns", "churn_pct", "campaign_unsubs", "campaign_unsub_pct", "campaign_complaints", "campaign_complaint_pct")}),
        lambda: listed(retention.retention_by_source(attributed, t["click_totals"], as_of), "retention_by_source", {
            "source": "source_label", **same(
                "subscribers", "active_now", "churned", "unsub_15d", "unsub_30d", "unsub_15d_rate", "unsub_30d_rate", "avg_lifespan_days",
                "median_lifespan_days", "total_unique_clicks", "clickers", "clicker_rate", "avg_clicks_per_clicker")}),
        lambda: listed(heatmap, "cohort_heatmap", {
            "cohort": "date_format(cohort, 'yyyy-MM')", **same("size", "m1", "m2", "m3", "m4", "m5", "m6", "m9", "m12")}),
        lambda: listed(retention.cohort_table(subs, camps, as_of), "cohort_table", {
            "cohort": "label", "size": "size", "total_subscribers": "still_listed", **same("active_now", "churned"),
            "active_pct": percent("active_pct"), "churn_rate_pct": percent("churn_rate_pct"), "campaigns_sent": "campaigns_sent"}),
        lambda: retention.cohort_kpis(heatmap).selectExpr(f"""struct(total_cohorts, if(avg_90d is null, '—', {percent('avg_90d')}) as avg_90d_retention,
            coalesce(date_format(best_cohort, 'yyyy-MM'), '—') as best_cohort_label, if(best_m3 is null, '—', {percent('best_m3')}) as best_cohort_m3,
            coalesce(date_format(worst_cohort, 'yyyy-MM'), '—') as worst_cohort_label, if(worst_m3 is null, '—', {percent('worst_m3')}) as worst_cohort_m3) as cohort_kpis"""),
    ]
