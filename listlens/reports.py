"""Runnable reports: each function takes a SparkSession and the folder of raw extracts.

These are the entry points a scheduler calls; the report date comes from the
session setting `listlens.as_of` and defaults to the extract's date.  Each reads only the tables its
report needs (with declared schemas), applies the operators and returns a lazy
DataFrame; jobs that must persist something (conformed copies, the attributed
table, streamed tables, published documents) write under the session's shared
checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listlens.operators import (
    attribution,
    audience,
    campaigns,
    churn_risk as risk,
    clicks,
    comparison,
    content,
    digest,
    erasure,
    persona,
    prepare,
    profiles,
    retention,
    revenue,
)
from listlens.plans import dashboard, documents
from listlens.settings import DEFAULT_AS_OF, as_date
from listlens.sources.storage import edition_folder, job_folder, run_folder
from listlens.sources.tables import read_table, write_conformed
from listlens.streaming import attribution_updates, click_streams

AS_OF_SETTING = "listlens.as_of"
#: Session setting that names a table written by attribute_sources, for the reports by channel.
ATTRIBUTED_SETTING = "listlens.attributed"


def as_of(spark: SparkSession):
    """The report date: the session's listlens.as_of setting (YYYY-MM-DD), else the default."""
    return as_date(spark.conf.get(AS_OF_SETTING, None) or DEFAULT_AS_OF)


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _attribute(spark: SparkSession, root: str) -> DataFrame:
    return attribution.attribute_sources(_t(spark, root, "subscribers"), _t(spark, root, "acquisitions"), as_of(spark))


def _attributed(spark: SparkSession, root: str) -> DataFrame:
    """Attributed subscribers: the table that listlens.attributed names, else computed from the extracts.

    A table of another report date is refused, as its lifecycle columns would be wrong.
    """
    path = spark.conf.get(ATTRIBUTED_SETTING, None)
    if not path:
        return _attribute(spark, root)
    stored = spark.read.parquet(path)
    row = stored.select("as_of").first()
    if row and row.as_of != as_of(spark):
        raise ValueError(f"{path} was attributed for {row.as_of}, not for the report date {as_of(spark)}")
    return stored.drop("as_of")


def _drill(spark: SparkSession, root: str) -> DataFrame:
    return content.content_drill(_t(spark, root, "placements"), _t(spark, root, "articles"), as_of(spark))


def _flagged(spark: SparkSession, root: str) -> DataFrame:
    return prepare.flag_sunday_clicks(_t(spark, root, "click_events"), _t(spark, root, "campaigns"))


def _clean_sales(spark: SparkSession, root: str) -> DataFrame:
    return prepare.clean_sponsor_lines(_t(spark, root, "sponsor_lines"))


# ---------------------------------------------------------------- sources and preparation

def load_tables(spark: SparkSession, root: str) -> DataFrame:
    return write_conformed(spark, root, run_folder(spark, "conformed"))


def subscriber_lifecycle(spark, root):
    return prepare.subscriber_lifecycle(_t(spark, root, "subscribers"), as_of(spark))


def qualifying_campaigns(spark, root):
    return prepare.qualifying_campaigns(_t(spark, root, "campaigns"), as_of(spark)).select(
        "name", "sent_at", "sent_date", "isodow", "recipients",
        "is_standard", "is_launched", "is_mass", "is_any_date")


def clean_clicks(spark, root):
    return prepare.clean_clicks(_t(spark, root, "click_events"), as_of(spark))


def canonicalize_sources(spark, root):
    return attribution.canonicalize_sources(_t(spark, root, "subscribers"), _t(spark, root, "acquisitions"))


def acquisition_records(spark, root):
    return prepare.acquisition_records(_t(spark, root, "acquisitions"))


def attribute_sources(spark, root):
    """Attribute every subscriber and write the attributed table for later reports."""
    target = edition_folder(spark, "attributed")
    _attribute(spark, root).withColumn("as_of", F.lit(as_of(spark))).write.parquet(target)
    return spark.read.parquet(target).select(*attribution.ATTRIBUTED_COLUMNS)


def keyed_placements(spark, root):
    return prepare.keyed_placements(_t(spark, root, "placements"))


def latest_articles(spark, root):
    return prepare.latest_articles(_t(spark, root, "articles"), as_of(spark))


def clean_sponsor_lines(spark, root):
    return _clean_sales(spark, root)


def flag_sunday_clicks(spark, root):
    return _flagged(spark, root)


def non_spotlight_campaigns(spark, root):
    return prepare.non_spotlight_campaigns(_t(spark, root, "campaigns")).select(
        "name", "subject", "sent_at", "recipients", "unique_opens", "clicks",
        "open_rate", "click_rate", "url")


def erase_deleted(spark, root):
    """Write the tables with addresses to a new edition of the folder `without-deleted`."""
    return erasure.erase_deleted(spark, root, edition_folder(spark, "without-deleted"))


# ---------------------------------------------------------------- audience

def subscriber_overview(spark, root):
    return audience.subscriber_overview(_t(spark, root, "subscribers"), as_of(spark))


def engagement_mix(spark, root):
    return audience.engagement_mix(_t(spark, root, "subscribers"), as_of(spark))


def state_distribution(spark, root):
    return audience.state_distribution(_t(spark, root, "subscribers"), as_of(spark))


def growth_series(spark, root):
    return audience.growth_series(_t(spark, root, "growth_history"), as_of(spark))


def growth_net_change(spark, root):
    return audience.growth_net_change(growth_series(spark, root))


def series_payload(spark, root):
    return documents.series_payload(growth_series(spark, root).filter("grain = 'month'"), "bucket",
                                    ["new_subs", "unsubs", "active_count"])


def clicker_buckets(spark, root):
    return audience.clicker_buckets(_t(spark, root, "click_totals"))


def repeat_clickers(spark, root):
    return audience.repeat_clickers(_t(spark, root, "click_events"), as_of(spark))


def acquisition_quality(spark, root):
    return audience.acquisition_quality(_attributed(spark, root), _t(spark, root, "click_events"), as_of(spark))


def source_click_performance(spark, root):
    return audience.source_click_performance(_attributed(spark, root), _t(spark, root, "click_totals"))


def source_share(spark, root):
    return audience.source_share(acquisition_quality(spark, root))


def channel_click_trend(spark, root):
    return audience.channel_click_trend(prepare.clean_clicks(_t(spark, root, "click_events")), _attributed(spark, root))


def subscriber_profiles(spark, root):
    return profiles.subscriber_profiles(
        *[_t(spark, root, name) for name in ("subscribers", "acquisitions", "click_events", "quiz_responses")], as_of(spark))


def churn_risk(spark, root):
    return risk.churn_risk(_t(spark, root, "subscribers"), _t(spark, root, "click_events"), as_of(spark))


def quiz_takers_by_channel(spark, root):
    return audience.quiz_takers_by_channel(_t(spark, root, "subscribers"), _t(spark, root, "acquisitions"), as_of(spark))


# ---------------------------------------------------------------- campaigns

def campaign_kpis(spark, root):
    return campaigns.campaign_kpis(_t(spark, root, "campaigns"), as_of(spark))


def campaign_table(spark, root):
    return campaigns.campaign_table(_t(spark, root, "campaigns"), as_of(spark))


def campaign_trend(spark, root):
    return campaigns.campaign_trend(_t(spark, root, "campaigns"), as_of(spark))


def campaign_rate_series(spark, root):
    return campaigns.campaign_rate_series(_t(spark, root, "campaigns"), as_of(spark))


def top_campaigns(spark, root):
    return campaigns.top_campaigns(_t(spark, root, "campaigns"), as_of(spark))


def campaign_click_kpis(spark, root):
    return campaigns.campaign_click_kpis(_t(spark, root, "campaigns"), as_of(spark))


def campaign_period_metrics(spark, root):
    return campaigns.campaign_period_metrics(_t(spark, root, "campaigns"), as_of(spark))


def weekday_send_benchmark(spark, root):
    return campaigns.weekday_send_benchmark(_t(spark, root, "campaigns"), as_of(spark))


def campaigns_with_url(spark, root):
    return campaigns.campaigns_with_url(_t(spark, root, "campaigns"))


def click_arrival_curve(spark, root):
    return clicks.click_arrival_curve(_t(spark, root, "click_events"), _t(spark, root, "campaigns"), as_of(spark))


def send_click_audit(spark, root):
    return clicks.send_click_audit(*[_t(spark, root, name) for name in ("campaigns", "click_events", "placements")])


def machine_clicks(spark, root):
    return clicks.machine_clicks(_t(spark, root, "click_events"))


def sponsor_clicks_by_channel(spark, root):
    return clicks.sponsor_clicks_by_channel(_t(spark, root, "click_events"), _t(spark, root, "placements"), _attributed(spark, root))


def also_clicked(spark, root):
    return clicks.also_clicked(_t(spark, root, "click_events"))


# ---------------------------------------------------------------- content

def content_summary(spark, root):
    return content.content_summary(_t(spark, root, "placements"))


def top_articles(spark, root):
    return content.top_articles(_t(spark, root, "placements"))


def content_drill(spark, root):
    return _drill(spark, root)


def filter_content(spark, root, **facets):
    """The drill rows scoped by facets (position_category, position, author, category, tag, title).

    With no facets it returns every drill row.
    """
    return content.filter_content(_drill(spark, root), **facets)


def top_categories(spark, root):
    return content.top_categories(_drill(spark, root))


def top_tags(spark, root):
    return content.top_tags(_drill(spark, root))


def top_authors(spark, root):
    return content.top_authors(_drill(spark, root))


def position_performance(spark, root):
    return content.position_performance(_drill(spark, root))


def sleeper_hits(spark, root):
    return content.sleeper_hits(_drill(spark, root))


def content_type_breakdown(spark, root):
    return content.content_type_breakdown(_drill(spark, root))


def placement_type_trend(spark, root):
    return content.placement_type_trend(_t(spark, root, "placements"))


def unclicked_articles(spark, root):
    return content.unclicked_articles(_t(spark, root, "articles"), _t(spark, root, "placements"), as_of(spark))


def orphan_placements(spark, root):
    return content.orphan_placements(_t(spark, root, "placements"), _t(spark, root, "articles"))


def find_url(spark, root):
    return content.find_url(_t(spark, root, "placements"), _t(spark, root, "articles"))


# ---------------------------------------------------------------- persona

def quiz_kpis(spark, root):
    return persona.quiz_kpis(_t(spark, root, "quiz_responses"), _t(spark, root, "subscribers"), as_of(spark))


def age_distribution(spark, root):
    return persona.age_distribution(_t(spark, root, "quiz_responses"))


def gender_distribution(spark, root):
    return persona.gender_distribution(_t(spark, root, "quiz_responses"))


def exercise_distribution(spark, root):
    return persona.exercise_distribution(_t(spark, root, "quiz_responses"))


def sleep_distribution(spark, root):
    return persona.sleep_distribution(_t(spark, root, "quiz_responses"))


def education_distribution(spark, root):
    return persona.education_distribution(_t(spark, root, "quiz_responses"))


def marital_distribution(spark, root):
    return persona.marital_distribution(_t(spark, root, "quiz_responses"))


def obesity_distribution(spark, root):
    return persona.obesity_distribution(_t(spark, root, "quiz_responses"))


# ---------------------------------------------------------------- revenue

def revenue_kpis(spark, root):
    return revenue.revenue_kpis(_clean_sales(spark, root))


def revenue_monthly(spark, root):
    return revenue.revenue_monthly(_clean_sales(spark, root), as_of(spark))


def top_sponsors(spark, root):
    return revenue.top_sponsors(_clean_sales(spark, root))


def sponsor_share(spark, root):
    return revenue.sponsor_share(_clean_sales(spark, root))


def sponsor_type_distribution(spark, root):
    return revenue.sponsor_type_distribution(_t(spark, root, "sponsor_lines"))


# ---------------------------------------------------------------- retention

def retention_overall(spark, root):
    return retention.retention_overall(_t(spark, root, "subscribers"), as_of(spark))


def lifespan_distribution(spark, root):
    return retention.lifespan_distribution(_t(spark, root, "subscribers"), as_of(spark))


def lifespan_median_approx(spark, root):
    return retention.lifespan_median_approx(_attributed(spark, root), as_of(spark))


def survival_curve(spark, root):
    return retention.survival_curve(_t(spark, root, "subscribers"), as_of(spark))


def survival_by_source(spark, root):
    return retention.survival_by_source(_attributed(spark, root), as_of(spark))


def survival_by_cohort(spark, root):
    return retention.survival_by_cohort(_attributed(spark, root), as_of(spark))


def survival_cohort_totals(spark, root):
    return retention.survival_cohort_totals(survival_by_cohort(spark, root))


def monthly_churn(spark, root):
    return retention.monthly_churn(_t(spark, root, "subscribers"), _t(spark, root, "campaigns"), as_of(spark))


def retention_by_source(spark, root):
    return retention.retention_by_source(_attributed(spark, root), _t(spark, root, "click_totals"), as_of(spark))


def cohort_heatmap(spark, root):
    return retention.cohort_heatmap(_t(spark, root, "subscribers"), as_of(spark))


def cohort_table(spark, root):
    return retention.cohort_table(_t(spark, root, "subscribers"), _t(spark, root, "campaigns"), as_of(spark))


def cohort_kpis(spark, root):
    return retention.cohort_kpis(cohort_heatmap(spark, root))


# ---------------------------------------------------------------- period comparison

def week_over_week(spark, root):
    return comparison.week_over_week(_t(spark, root, "campaigns"), as_of(spark))


def weekday_comparison(spark, root):
    return comparison.weekday_comparison(_t(spark, root, "campaigns"), as_of(spark))


def week_campaign_detail(spark, root):
    return comparison.week_campaign_detail(_t(spark, root, "campaigns"), as_of(spark))


def weekly_trend(spark, root):
    return comparison.weekly_trend(_t(spark, root, "campaigns"), as_of(spark))


def campaign_clicks_weekly(spark, root):
    return comparison.campaign_clicks_weekly(_t(spark, root, "campaigns"), as_of(spark))


def campaign_clicks_monthly(spark, root):
    return comparison.campaign_clicks_monthly(_t(spark, root, "campaigns"), as_of(spark))


def campaign_clicks_same_weekday(spark, root):
    return comparison.campaign_clicks_same_weekday(_t(spark, root, "campaigns"), as_of(spark))


def campaign_clicks_same_dom(spark, root):
    return comparison.campaign_clicks_same_dom(_t(spark, root, "campaigns"), as_of(spark))


def raw_clicks_same_weekday(spark, root):
    return comparison.raw_clicks_same_weekday(_flagged(spark, root), as_of(spark))


def raw_clicks_by_weekday(spark, root):
    return comparison.raw_clicks_by_weekday(_flagged(spark, root), as_of(spark))


def raw_clicks_weekly(spark, root):
    return comparison.raw_clicks_weekly(_flagged(spark, root), as_of(spark))


def raw_clicks_monthly(spark, root):
    return comparison.raw_clicks_monthly(_flagged(spark, root), as_of(spark))


def weekday_series_payload(spark, root):
    return documents.weekday_series_payload(raw_clicks_by_weekday(spark, root))


def completed_period_delta(spark, root):
    return comparison.completed_period_delta(raw_clicks_weekly(spark, root), "week_start", "clicks")


def open_rate_delta(spark, root):
    return comparison.open_rate_delta(_t(spark, root, "campaigns"), as_of(spark))


# ---------------------------------------------------------------- weekly digest

def weekly_digest(spark, root):
    return digest.weekly_digest(_t(spark, root, "subscribers"), _t(spark, root, "campaigns"),
                                _t(spark, root, "growth_history"), as_of(spark))


def top_sources_by_week(spark, root):
    return digest.top_sources_by_week(_attributed(spark, root), as_of(spark))


def digest_top_articles(spark, root):
    return digest.digest_top_articles(_t(spark, root, "placements"), as_of(spark))


def digest_tiles(spark, root):
    return digest.digest_tiles(weekly_digest(spark, root))


def weekly_source_mix(spark, root):
    return digest.weekly_source_mix(_attributed(spark, root), as_of(spark))


def digest_source_mix(spark, root):
    return digest.digest_source_mix(top_sources_by_week(spark, root), as_of(spark))


# ---------------------------------------------------------------- documents and streams

def metrics_snapshot(spark, root):
    return dashboard.publish_metrics(spark, root, job_folder(spark, "dashboard"), as_of(spark))


def comparison_snapshot(spark, root):
    return dashboard.publish_comparison(spark, root, job_folder(spark, "dashboard"), as_of(spark))


def publish_dashboard(spark, root):
    """Refresh both documents in the folder `dashboard` and return the sections that the dashboard merges."""
    return dashboard.publish_dashboard(spark, root, job_folder(spark, "dashboard"), as_of(spark))


def click_ingest_stream(spark, root):
    return click_streams.ingest_clicks(spark, root, job_folder(spark, "click-ingest"))


def click_daily_counts_stream(spark, root):
    return click_streams.daily_click_counts(spark, root, job_folder(spark, "click-daily"))


def attribution_upsert_stream(spark, root):
    return attribution_updates.upsert_attribution(spark, root, job_folder(spark, "attribution"), as_of(spark))
