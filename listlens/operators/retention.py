"""Retention: lifespans, milestone survival curves, cohorts and monthly churn.

A subscriber is alive at day N unless they churned at or before day N; the
whole group is the denominator, so recent joiners count as alive (this is a
retention ratio, not a Kaplan-Meier estimate).  All milestone counts of a group
come from one filtered aggregate; milestones are exploded only afterwards.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listlens.functions.keys import email_key, is_blank
from listlens.functions.numeric import pct, round_div
from listlens.functions.periods import LABEL_MONTH, month_start, wall_clock
from listlens.functions.quantiles import exact_median
from listlens.operators.prepare import campaigns_flagged, in_base, unsub_before
from listlens.settings import DEFAULT_AS_OF, HEATMAP_MILESTONES, SURVIVAL_MILESTONES, as_date

DAY_MICROS = 86_400_000_000
LIFESPAN_BANDS = [("0-30", 0, 30), ("31-90", 31, 90), ("91-180", 91, 180), ("181-365", 181, 365)]
OVER_A_YEAR = ("365+", 365)
RETAINED_STATES = ["Active", "Unsubscribed"]


#: Label of the curve over all channels of a cohort.
ALL_CHANNELS = "All (cohort)"


def _micros(start: str, end) -> Column:
    end_col = F.col(end) if isinstance(end, str) else end
    return F.timestamp_diff("MICROSECOND", F.col(start), end_col)


def _milestone_counts(df: DataFrame, keys: list[str], gone: str) -> DataFrame:
    """One aggregate per group: size and the number alive at every milestone.

    gone is SQL for the churn offset in whole days, NULL when not churned.
    """
    alive = [F.expr(f"count_if(({gone}) IS NULL OR ({gone}) > {days})").alias(f"_a{m}")
             for m, days in SURVIVAL_MILESTONES]
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("total"), *alive)


def _explode_milestones(counts: DataFrame, keys: list[str]) -> DataFrame:
    points = ", ".join(
        f"named_struct('month', {m}, 'days', {days}, 'alive', {'total' if m == 0 else f'_a{m}'})"
        for m, days in SURVIVAL_MILESTONES)
    return counts.select(*keys, "total", F.expr(f"inline(array({points}))")).select(
        *keys, "month", "days", "total", "alive")


def _rate(alive: str = "alive", total: str = "total") -> Column:
    return pct(alive, total, 1)


# ---------------------------------------------------------------- overall

def _left_before(as_of: dt.date) -> Column:
    """Unsubscribed, with a date before as_of."""
    return ((F.col("state") == "Unsubscribed") & F.col("date_unsubscribed").isNotNull()
            & (F.to_date("date_unsubscribed") < F.lit(as_of)))


def overall_counts(as_of=DEFAULT_AS_OF) -> list[Column]:
    """What retention_overall counts and sums among the subscribers in the base."""
    life = F.when(_left_before(as_date(as_of)), _micros("joined_at", "date_unsubscribed"))
    return [
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("is_send_to")).alias("active"),
        F.count_if(F.coalesce(F.col("state") == "Unsubscribed", F.lit(False))).alias("churned"),
        F.sum(life.cast("decimal(38,0)")).alias("_life_sum"), F.count(life).cast("decimal(20,0)").alias("_life_n")]


def retention_overall(subscribers: DataFrame, as_of=DEFAULT_AS_OF, counts: DataFrame | None = None) -> DataFrame:
    """In-base total, send-to, churned, rates, and mean and median lifespan of the churned.

    The median is exact and interpolated; it is found by histogram refinement
    (functions.quantiles), so no task holds all lifespans of a large list.
    counts: the overall_counts of the base as one row, if they are known already.
    """
    as_of = as_date(as_of)
    base = in_base(subscribers, as_of)
    lifespans = base.filter(_left_before(as_of)).select(_micros("joined_at", "date_unsubscribed").alias("us"))
    median_days = F.round(exact_median(lifespans, "us") / F.lit(DAY_MICROS), 0)
    if counts is None:
        counts = base.agg(*overall_counts(as_of))
    return counts.select(
        "total", "active", "churned", _rate("active").alias("active_rate"),
        _rate("churned").alias("churn_rate"),
        round_div("_life_sum", f"_life_n * {DAY_MICROS}", 0, when_zero=0)
        .cast("bigint").alias("avg_lifespan_days"),
        F.coalesce(median_days, F.lit(0)).cast("bigint").alias("median_lifespan_days"))


def lifespan_counts(as_of=DEFAULT_AS_OF, now=None) -> list[Column]:
    """What lifespan_distribution counts among the subscribers in the base: one column for each band."""
    as_of = as_date(as_of)
    now = now or dt.datetime.combine(as_of, dt.time())
    days = _micros("joined_at", F.coalesce(F.col("churned_at"), wall_clock(now)))
    bands = [days.between(lo * DAY_MICROS, hi * DAY_MICROS) for _, lo, hi in LIFESPAN_BANDS]
    bands.append(days > OVER_A_YEAR[1] * DAY_MICROS)
    return [F.count_if(unsub_before(as_of) & band).alias(f"_b{i}") for i, band in enumerate(bands)]


def lifespan_distribution(subscribers: DataFrame, as_of=DEFAULT_AS_OF, now=None, counts: DataFrame | None = None) -> DataFrame:
    """Subscribers by fractional days on the list (to churn, else to now) in five bands.

    counts: the lifespan_counts of the base as one row, if they are known already.
    """
    if counts is None:
        counts = in_base(subscribers, as_of).agg(*lifespan_counts(as_of, now))
    labels = [b[0] for b in LIFESPAN_BANDS] + [OVER_A_YEAR[0]]
    rows = F.array(*[F.struct(F.lit(lbl).alias("bucket"), F.col(f"_b{i}").alias("cnt"))
                     for i, lbl in enumerate(labels)])
    return counts.select(F.inline(rows))


def survival_counts(as_of=DEFAULT_AS_OF) -> list[Column]:
    """What survival_curve counts among the subscribers in the base: all, and those alive at every milestone."""
    current, gone = unsub_before(as_date(as_of)), _micros("joined_at", "churned_at")
    return [F.count_if(current).alias("total"), *[
        F.count_if(current & (gone.isNull() | (gone > days * DAY_MICROS))).alias(f"_a{m}") for m, days in SURVIVAL_MILESTONES]]


def survival_curve(subscribers: DataFrame, as_of=DEFAULT_AS_OF, counts: DataFrame | None = None) -> DataFrame:
    """Share of subscribers still listed at each day milestone (fractional days).

    counts: the survival_counts of the base as one row, if they are known already.
    """
    if counts is None:
        counts = in_base(subscribers, as_of).agg(*survival_counts(as_of))
    # An empty population reports a total of 1 so rates stay defined.
    counts = counts.withColumn("total", F.when(F.col("total") == 0, F.lit(1).cast("bigint"))
                               .otherwise(F.col("total")))
    return (_explode_milestones(counts, [])
            .withColumn("rate", _rate()).orderBy("month"))


# ---------------------------------------------------------------- by channel and cohort

def _attributed_current(attributed: DataFrame, as_of: dt.date) -> DataFrame:
    return attributed.filter(F.col("in_base") & unsub_before(as_of))


WHOLE_DAYS_GONE = "datediff(to_date(churned_at), effective_date)"


def _whole_days_gone() -> Column:
    return F.expr(WHOLE_DAYS_GONE)


def survival_by_source(attributed: DataFrame, as_of=DEFAULT_AS_OF, min_size: int = 100) -> DataFrame:
    """Survival curve per acquisition channel with at least min_size attributed rows."""
    as_of = as_date(as_of)
    counts = (_milestone_counts(_attributed_current(attributed, as_of), ["source_label"], WHOLE_DAYS_GONE)
              .filter(F.col("total") >= min_size))
    return (_explode_milestones(counts, ["source_label"])
            .withColumn("rate", _rate()).orderBy("source_label", "month"))


def survival_by_cohort(attributed: DataFrame, as_of=DEFAULT_AS_OF, min_size: int = 50) -> DataFrame:
    """Survival per effective join month and channel; milestones masked until matured."""
    as_of = as_date(as_of)
    pop = (_attributed_current(attributed, as_of).filter(F.col("state").isin(RETAINED_STATES))
           .withColumn("cohort_month", month_start("effective_date")))
    counts = (_milestone_counts(pop, ["cohort_month", "source_label"], WHOLE_DAYS_GONE)
              .filter(F.col("total") >= min_size))
    curves = _explode_milestones(counts, ["cohort_month", "source_label"])
    mature = (F.col("month") == 0) | (F.date_add("cohort_month", F.col("days")) <= F.lit(as_of))
    return (curves.withColumn("alive", F.when(mature, F.col("alive")))
            .withColumn("rate", F.when(mature, _rate()))
            .orderBy(F.desc("cohort_month"), "source_label", "month"))


def survival_cohort_totals(by_cohort: DataFrame) -> DataFrame:
    """All-channel curve per cohort month, summing only the groups that passed the size minimum."""
    return (by_cohort.groupBy("cohort_month", "month", "days").agg(
        F.sum("total").cast("bigint").alias("total"), F.sum("alive").cast("bigint").alias("alive"))
        .select("cohort_month", F.lit(ALL_CHANNELS).alias("source_label"), "month", "days",
                "total", "alive",
                F.when(F.col("alive").isNotNull(), _rate()).alias("rate"))
        .orderBy(F.desc("cohort_month"), "month"))


# ---------------------------------------------------------------- churn by month

def monthly_churn(subscribers: DataFrame, campaigns: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Churned subscribers per month beside that month's standard sends and their counters."""
    as_of = as_date(as_of)
    churn = (subscribers.filter((F.col("state") == "Unsubscribed")
                                & (F.to_date("date_unsubscribed") < F.lit(as_of)))
             .groupBy(month_start(F.to_date("date_unsubscribed")).alias("month"))
             .agg(F.count(F.lit(1)).alias("churned")))
    sends = (campaigns_flagged(campaigns, "is_standard", as_of)
             .groupBy(month_start("sent_date").alias("month")).agg(
                 F.coalesce(F.sum("recipients"), F.lit(0)).alias("total_sent"),
                 F.count(F.lit(1)).alias("campaigns"),
                 F.coalesce(F.sum("unsubs"), F.lit(0)).alias("campaign_unsubs"),
                 F.coalesce(F.sum("complaints"), F.lit(0)).alias("campaign_complaints")))
    both = churn.join(sends, "month", "full")

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    out = both.select("month", z("churned"), z("total_sent"), z("campaigns"), z("campaign_unsubs"),
                      z("campaign_complaints"))
    return out.select(
        "*",
        *[round_div(f"{c} * 100", "total_sent", 4, when_zero=None).alias(name)
          for c, name in [("churned", "churn_pct"), ("campaign_unsubs", "campaign_unsub_pct"),
                          ("campaign_complaints", "campaign_complaint_pct")]]).orderBy("month")


def _click_keys(click_totals: DataFrame) -> DataFrame:
    return (click_totals.filter(~is_blank("email_address"))
            .groupBy(email_key("email_address").alias("email_key"))
            .agg(F.sum("unique_clicks").alias("key_clicks")))


def _retained(attributed: DataFrame) -> DataFrame:
    return attributed.filter(F.col("in_base") & F.col("state").isin(RETAINED_STATES))


def retention_by_source(attributed: DataFrame, click_totals: DataFrame, as_of=DEFAULT_AS_OF,
                        min_size: int = 100, limit: int = 15) -> DataFrame:
    """Per channel: size, active, early churn, lifespan and lifetime click engagement.

    Click totals are reduced to one row per e-mail key before the join.
    """
    rows = _retained(attributed).join(
        _click_keys(click_totals).withColumn("_matched", F.lit(True)), "email_key", "left")
    life = _whole_days_gone()
    unsub = F.col("state") == "Unsubscribed"
    agg = (rows.groupBy("source_label").agg(
        F.count(F.lit(1)).alias("subscribers"),
        F.count_if(F.col("is_send_to")).alias("active_now"),
        F.count_if(unsub).alias("churned"),
        F.count_if(unsub & (life <= 15)).alias("unsub_15d"),
        F.count_if(unsub & (life <= 30)).alias("unsub_30d"),
        F.sum(life).alias("_life_sum"), F.count(life).alias("_life_n"),
        F.percentile(life, 0.5).alias("_life_median"),
        F.coalesce(F.sum("key_clicks"), F.lit(0)).cast("bigint").alias("total_unique_clicks"),
        F.count("_matched").alias("clickers"))
        .filter(F.col("subscribers") >= min_size))
    top = agg.orderBy(F.desc("subscribers"), F.asc("source_label")).limit(limit)
    return top.select(
        "source_label", "subscribers", "active_now", "churned", "unsub_15d", "unsub_30d",
        _rate("unsub_15d", "subscribers").alias("unsub_15d_rate"),
        _rate("unsub_30d", "subscribers").alias("unsub_30d_rate"),
        round_div("_life_sum", "_life_n", 1).alias("avg_lifespan_days"),
        F.coalesce(F.round("_life_median", 1), F.lit(0.0)).alias("median_lifespan_days"),
        "total_unique_clicks", "clickers",
        _rate("clickers", "subscribers").alias("clicker_rate"),
        round_div("total_unique_clicks", "clickers", 1).alias("avg_clicks_per_clicker"),
    ).orderBy(F.desc("subscribers"), F.asc("source_label"))


def lifespan_median_approx(attributed: DataFrame, as_of=DEFAULT_AS_OF, min_size: int = 100,
                           accuracy: int = 10_000) -> DataFrame:
    """Approximate median lifespan per channel with a mergeable quantile sketch.

    percentile_approx keeps a fixed-size summary per group, so memory does not
    grow with the number of churned subscribers; its rank error is at most
    1/accuracy of the group.
    """
    life = _whole_days_gone()
    agg = (_retained(attributed).groupBy("source_label").agg(
        F.count(F.lit(1)).alias("_n"), F.count(life).alias("churned"),
        F.percentile_approx(life, 0.5, accuracy).alias("_median"))
        .filter(F.col("_n") >= min_size))
    return agg.select("source_label", "churned", F.col("_median").cast("double").alias("median_approx")) \
        .orderBy("source_label")


# ---------------------------------------------------------------- join-month cohorts

def cohort_heatmap(subscribers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Percent of each join-month cohort still subscribed at eight milestones, masked until mature."""
    as_of = as_date(as_of)
    pop = in_base(subscribers, as_of).select(
        month_start(F.to_date("joined_at")).alias("cohort"), F.to_date("joined_at").alias("_joined"),
        F.to_date("churned_at").alias("_unsub"))
    alive = [F.count_if(F.col("_unsub").isNull() | (F.col("_unsub") > F.date_add("_joined", days)))
             .alias(f"_{name}") for name, days in HEATMAP_MILESTONES]
    agg = pop.groupBy("cohort").agg(F.count(F.lit(1)).alias("size"), *alive)
    age = F.datediff(F.lit(as_of), F.col("cohort"))
    return agg.select("cohort", "size", *[
        F.when(age >= days, pct(f"_{name}", "size", 1)).alias(name) for name, days in HEATMAP_MILESTONES
    ]).orderBy("cohort")


def cohort_table(subscribers: DataFrame, campaigns: DataFrame, as_of=DEFAULT_AS_OF,
                 since=dt.date(2025, 1, 1), min_size: int = 20) -> DataFrame:
    """Join-month cohorts since a date: size, still listed, send-to, churned and sends that month."""
    as_of, since = as_date(as_of), as_date(since)
    state = F.col("state")
    cohorts = (in_base(subscribers, as_of).filter(F.to_date("joined_at") >= F.lit(since))
               .groupBy(month_start(F.to_date("joined_at")).alias("cohort_month")).agg(
                   F.count(F.lit(1)).alias("size"),
                   F.count_if(F.coalesce(state.isin("Active", "Bounced"), F.lit(False))).alias("still_listed"),
                   F.count_if(F.col("is_send_to")).alias("active_now"),
                   F.count_if(F.coalesce(state == "Unsubscribed", F.lit(False))).alias("churned"))
               .filter(F.col("size") >= min_size))
    sends = (campaigns_flagged(campaigns, "is_standard", as_of)
             .groupBy(month_start("sent_date").alias("cohort_month"))
             .agg(F.count(F.lit(1)).alias("campaigns_sent")))
    return (cohorts.join(sends, "cohort_month", "left").select(
        "cohort_month", F.date_format("cohort_month", LABEL_MONTH).alias("label"), "size",
        "still_listed", "active_now", "churned",
        _rate("active_now", "size").alias("active_pct"), _rate("churned", "size").alias("churn_rate_pct"),
        F.coalesce("campaigns_sent", F.lit(0)).cast("bigint").alias("campaigns_sent"))
        .orderBy("cohort_month"))


def cohort_kpis(heatmap: DataFrame, min_size: int = 20) -> DataFrame:
    """Cohort count and the best, worst and mean rounded 90-day retention of mature cohorts."""
    eligible = F.col("m3").isNotNull() & (F.col("size") >= min_size)
    # Larger days-to-the-far-future means an earlier cohort: ties go to the earliest.
    earliest_first = F.datediff(F.lit(dt.date(9999, 12, 31)), F.col("cohort"))
    agg = heatmap.agg(
        F.count(F.lit(1)).alias("total_cohorts"),
        F.max(F.when(eligible, F.struct(F.col("m3").alias("m3"), earliest_first.alias("k"),
                                        F.col("cohort").alias("cohort")))).alias("_best"),
        F.min(F.when(eligible, F.struct(F.col("m3").alias("m3"), F.col("cohort").alias("cohort"))))
        .alias("_worst"),
        F.sum(F.when(eligible, F.col("m3").cast("decimal(10,1)"))).alias("_m3_sum"),
        F.count(F.when(eligible, F.lit(1))).alias("_m3_n"))
    return agg.select(
        "total_cohorts", F.col("_best.cohort").alias("best_cohort"), F.col("_best.m3").alias("best_m3"),
        F.col("_worst.cohort").alias("worst_cohort"), F.col("_worst.m3").alias("worst_m3"),
        round_div("_m3_sum", "_m3_n", 1, num_scale=1, when_zero=None).alias("avg_90d"))
