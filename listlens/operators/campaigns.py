"""Campaign reports: totals, the send table, trends, top sends and per-weekday benchmarks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listlens.functions.numeric import mean_rate, pct, round_div
from listlens.functions.periods import month_start, monday
from listlens.operators.prepare import (
    campaigns_flagged,
    in_scope_campaigns,
    non_spotlight_campaigns,
)
from listlens.settings import DEFAULT_AS_OF, LAUNCH_DELAY_DAYS, MIN_CAMPAIGN_RECIPIENTS, as_date


def _zero(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint")


def _sum0(c: str) -> F.Column:
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def _rate0(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("double")


def campaign_kpis(campaigns: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Totals over standard sends, with unweighted mean and best open and click rates."""
    std = campaigns_flagged(campaigns, "is_standard", as_of)
    agg = std.agg(
        F.count(F.lit(1)).alias("total_campaigns"),
        _sum0("recipients").alias("total_recipients"),
        _sum0("unique_opens").alias("total_unique_opens"),
        _sum0("clicks").alias("total_clicks"),
        _sum0("unsubs").alias("total_unsubs"),
        _sum0("bounced").alias("total_bounced"),
        _sum0("complaints").alias("total_complaints"),
        F.sum("open_rate").alias("_so"), F.count("open_rate").alias("_no"),
        F.sum("click_rate").alias("_sc"), F.count("click_rate").alias("_nc"),
        F.max("open_rate").alias("_bo"), F.max("click_rate").alias("_bc"))
    return agg.select(
        "total_campaigns", "total_recipients", "total_unique_opens", "total_clicks",
        "total_unsubs", "total_bounced", "total_complaints",
        mean_rate("_so", "_no", 2, when_zero=0.0).alias("avg_open_rate"),
        mean_rate("_sc", "_nc", 2, when_zero=0.0).alias("avg_click_rate"),
        _rate0("_bo").alias("best_open_rate"),
        _rate0("_bc").alias("best_click_rate"))


def campaign_table(campaigns: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One display row per standard send, NULLs defaulted; newest day first, earliest time first."""
    std = campaigns_flagged(campaigns, "is_standard", as_of)
    return (std.select(
        F.coalesce("name", F.lit("")).alias("name"),
        F.coalesce("subject", F.lit("")).alias("subject"),
        "sent_date", "sent_at",
        _zero("recipients").alias("recipients"), _zero("unique_opens").alias("unique_opens"),
        _rate0("open_rate").alias("open_rate"),
        _zero("clicks").alias("clicks"), _rate0("click_rate").alias("click_rate"),
        _zero("unsubs").alias("unsubs"), _zero("bounced").alias("bounced"),
        F.coalesce("url", F.lit("")).alias("url"))
        .orderBy(F.desc("sent_date"), F.asc("sent_at"), F.asc("name")))


def campaign_trend(campaigns: DataFrame, as_of=DEFAULT_AS_OF, n: int = 30, *,
                   newest_first: bool = False, label_chars: int | None = 20) -> DataFrame:
    """The latest n standard sends with labels, recipients and both rates.

    By default oldest first with 20-character labels (the trend chart); with
    newest_first=True and label_chars=None it is the recent-sends table.
    """
    std = campaigns_flagged(campaigns, "is_standard", as_of)
    latest = std.orderBy(F.desc("sent_at"), F.asc_nulls_first("name")).limit(n)
    name = F.coalesce("name", F.lit(""))
    label = F.substring(name, 1, label_chars) if label_chars else name
    order = [F.desc("sent_at"), F.asc_nulls_first("_name")] if newest_first else \
        [F.asc("sent_at"), F.asc_nulls_first("_name")]
    return (latest.select(
        label.alias("label"), "sent_at",
        _zero("recipients").alias("recipients"),
        _rate0("open_rate").alias("open_rate"), _rate0("click_rate").alias("click_rate"),
        F.col("name").alias("_name"))
        .orderBy(*order).drop("_name"))


def campaign_rate_series(campaigns: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Open and click rate of every in-scope send, in send order."""
    return (in_scope_campaigns(campaigns, as_of)
            .select("sent_date", "name", F.col("open_rate").cast("double").alias("open_rate"),
                    F.col("click_rate").cast("double").alias("click_rate"), "sent_at")
            .orderBy("sent_at", "name").drop("sent_at"))


def top_campaigns(campaigns: DataFrame, as_of=DEFAULT_AS_OF, n: int = 15) -> DataFrame:
    """The n in-scope sends with the highest open rate."""
    ranked = (in_scope_campaigns(campaigns, as_of).filter(F.col("open_rate").isNotNull())
              .orderBy(F.desc("open_rate"), F.desc("sent_at"), F.asc_nulls_first("name")).limit(n))
    w = Window.orderBy(F.desc("open_rate"), F.desc("sent_at"), F.asc_nulls_first("name"))
    return ranked.select(
        F.row_number().over(w).alias("rank"), "name", "sent_date", "recipients",
        F.col("open_rate").cast("double").alias("open_rate"),
        F.col("click_rate").cast("double").alias("click_rate"))


def campaign_click_kpis(campaigns: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Sends, recipients, clicks and clicks per send over in-scope sends."""
    agg = in_scope_campaigns(campaigns, as_of).agg(
        F.count(F.lit(1)).alias("campaigns"), _sum0("recipients").alias("recipients"),
        _sum0("clicks").alias("clicks"))
    return agg.select("campaigns", "recipients", "clicks",
                      round_div("clicks", "campaigns", 0, when_zero=0).cast("bigint")
                      .alias("clicks_per_campaign"))


def campaign_period_metrics(campaigns: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Weekly and monthly in-scope totals, clicks per send and click-to-open percentage."""
    tags = F.array(F.struct(F.lit("week").alias("grain"), monday("sent_date").alias("period")),
                   F.struct(F.lit("month").alias("grain"), month_start("sent_date").alias("period")))
    agg = (in_scope_campaigns(campaigns, as_of)
           .select("recipients", "unique_opens", "clicks", F.inline(tags))
           .groupBy("grain", "period").agg(
               F.count(F.lit(1)).alias("campaigns"), _sum0("recipients").alias("recipients"),
               _sum0("unique_opens").alias("unique_opens"), _sum0("clicks").alias("clicks")))
    return agg.select(
        "grain", "period", "campaigns", "recipients", "unique_opens", "clicks",
        round_div("clicks", "campaigns", 0).cast("bigint").alias("clicks_per_campaign"),
        pct("clicks", "unique_opens", 1, when_zero=None).alias("click_to_open_pct"))


def weekday_send_benchmark(campaigns: DataFrame, as_of=DEFAULT_AS_OF, n: int = 5) -> DataFrame:
    """Latest n sends per weekday against the weekday's mean clicks among mature sends."""
    as_of = as_date(as_of)
    sends = non_spotlight_campaigns(
        campaigns_flagged(campaigns, "is_any_date", as_of).filter(F.col("sent_date") <= F.lit(as_of)))
    latest = (sends.withColumn("_rn", F.row_number().over(
        Window.partitionBy("isodow").orderBy(F.desc("sent_at"), F.asc_nulls_first("name"))))
        .filter(F.col("_rn") <= n))
    in_progress = F.col("sent_date") > F.lit(as_of - dt.timedelta(days=LAUNCH_DELAY_DAYS))
    clicks = F.coalesce("clicks", F.lit(0))
    day = Window.partitionBy("isodow")
    mature_clicks = F.when(~F.col("in_progress"), F.col("clicks"))
    with_mean = (latest.withColumns({"in_progress": in_progress, "clicks": clicks.cast("bigint")})
                 .withColumns({"_s": F.sum(mature_clicks).over(day),
                               "_k": F.count(mature_clicks).over(day)})
                 .withColumn("weekday_mean", (F.col("_s") / F.col("_k")).cast("double")))
    # 100 * (clicks - s/k) / (s/k) = 100 * (clicks*k - s) / s, kept exact on integers.
    diff = F.when((F.col("_k") > 0) & (F.col("_s") != 0),
                  round_div("100 * (clicks * _k - _s)", "_s", 1))
    return (with_mean.select(
        "isodow", "name", "sent_at", "clicks", "in_progress", "weekday_mean",
        diff.alias("pct_diff"),
        F.when(F.col("weekday_mean").isNotNull(), F.col("clicks") >= F.col("weekday_mean"))
        .alias("at_or_above"))
        .orderBy("isodow", F.desc("sent_at"), "name"))


def campaigns_with_url(campaigns: DataFrame, n: int = 10) -> DataFrame:
    """Audit: the latest sends over the proof size that carry a web URL."""
    return (campaigns.filter((F.col("recipients") > MIN_CAMPAIGN_RECIPIENTS)
                             & F.col("url").isNotNull() & (F.col("url") != ""))
            .orderBy(F.desc_nulls_first("sent_at"), F.asc_nulls_first("name")).limit(n)
            .select("name", "sent_at", "url"))
