"""Audience reports: headline counts, engagement, list growth, clickers and acquisition quality."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listlens.functions.keys import email_key, is_blank
from listlens.functions.numeric import pct, round_div
from listlens.functions.periods import month_start, monday, py_add_months
from listlens.operators.attribution import attribute_sources
from listlens.operators.prepare import clean_clicks, in_base
from listlens.settings import DEFAULT_AS_OF, as_date


def _count_if(cond) -> F.Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def overview_counts() -> list[F.Column]:
    """What subscriber_overview counts among the subscribers in the base."""
    state = F.col("state")
    return [
        F.count(F.lit(1)).alias("total_all_states"),
        _count_if(state == "Active").alias("total_subscribers"),
        _count_if(state == "Unsubscribed").alias("unsubscribed_count"),
        _count_if(state == "Bounced").alias("bounced_count"),
        _count_if(state == "Deleted").alias("deleted_count"),
        _count_if(F.col("has_taken_longevity_quiz")).alias("quiz_takers"),
        _count_if(F.col("took_fitness_quiz") == "1").alias("fitness_quiz_takers"),
        _count_if(F.col("took_menu_quiz") == "1").alias("menu_quiz_takers"),
    ]


def subscriber_overview(subscribers: DataFrame, as_of=DEFAULT_AS_OF, counts: DataFrame | None = None) -> DataFrame:
    """Rows in base, per-state counts, quiz takers, active rate and quiz-taker share.

    counts: the overview_counts of the base as one row, if they are known already.
    """
    if counts is None:
        counts = in_base(subscribers, as_of).agg(*overview_counts())
    return counts.withColumns({
        "active_rate": pct("total_subscribers", "total_all_states"),
        "quiz_takers_pct": pct("quiz_takers", "total_subscribers"),
    })


def engagement_counts() -> list[F.Column]:
    """What engagement_mix counts among the subscribers in the base."""
    active, seg = F.col("state") == "Active", F.col("engagement_segment")
    return [
        _count_if(active).alias("active"),
        _count_if(active & F.col("is_send_to")).alias("send_to"),
        _count_if(active & (seg == "Zombies")).alias("zombies"),
        _count_if(active & (seg == "Ghosts")).alias("ghosts"),
        _count_if(active & (seg == "Dormant")).alias("dormant"),
    ]


def engagement_mix(subscribers: DataFrame, as_of=DEFAULT_AS_OF, counts: DataFrame | None = None) -> DataFrame:
    """The Active base split into send-to, zombies, ghosts, dormant and other (NULL segment).

    counts: the engagement_counts of the base as one row, if they are known already.
    """
    if counts is None:
        counts = in_base(subscribers, as_of).agg(*engagement_counts())
    return counts.select(
        "active", "send_to", "zombies", "ghosts", "dormant",
        (F.col("zombies") + F.col("ghosts") + F.col("dormant")).alias("disengaged_total"),
        F.greatest(F.col("active") - F.col("send_to") - F.col("zombies") - F.col("ghosts")
                   - F.col("dormant"), F.lit(0).cast("bigint")).alias("other"),
        pct("send_to", "active").alias("send_to_rate"),
    )


def state_distribution(subscribers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """In-base rows per stored state label; NULL or empty reported as 'Unknown'."""
    label = F.coalesce(F.nullif(F.col("state"), F.lit("")), F.lit("Unknown"))
    return (in_base(subscribers, as_of).groupBy(label.alias("state"))
            .agg(F.count(F.lit(1)).alias("cnt"))
            .orderBy(F.desc("cnt"), F.asc("state")))


# ---------------------------------------------------------------- growth

GROWTH_WINDOWS = {"day": 120, "week": 364, "month": 36}


def growth_series(growth_history: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Joins, leaves and latest list level per day, ISO week and month.

    One scan: every snapshot is tagged with the (grain, bucket) pairs whose
    window it falls in, then a single aggregate computes all three grains.
    """
    as_of = as_date(as_of)
    d = F.col("snapshot_date")
    starts = {
        "day": as_of - dt.timedelta(days=GROWTH_WINDOWS["day"]),
        "week": as_of - dt.timedelta(days=GROWTH_WINDOWS["week"]),
        "month": py_add_months(as_of, -GROWTH_WINDOWS["month"]),
    }
    tags = F.array(
        F.struct(F.lit("day").alias("grain"), d.alias("bucket"), (d >= F.lit(starts["day"])).alias("ok")),
        F.struct(F.lit("week").alias("grain"), monday(d).alias("bucket"),
                 (d >= F.lit(starts["week"])).alias("ok")),
        F.struct(F.lit("month").alias("grain"), month_start(d).alias("bucket"),
                 (d >= F.lit(starts["month"])).alias("ok")),
    )
    tagged = (growth_history
              .filter((d <= F.lit(as_of)) & (d >= F.lit(min(starts.values()))))
              .select("*", F.inline(tags))
              .filter("ok"))
    return (tagged.groupBy("grain", "bucket").agg(
        F.sum(F.coalesce("gained", F.lit(0))).alias("new_subs"),
        F.sum(F.coalesce("lost", F.lit(0))).alias("unsubs"),
        F.max(F.struct(d.alias("d"), F.col("total_active").alias("level"))).alias("latest"))
        .select("grain", "bucket", "new_subs", "unsubs",
                F.coalesce(F.col("latest.level"), F.lit(0)).cast("bigint").alias("active_count")))


def growth_net_change(series: DataFrame, last_n: int = 12) -> DataFrame:
    """The last N buckets of each grain with net = joins - leaves."""
    w = Window.partitionBy("grain").orderBy(F.desc("bucket"))
    return (series.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") <= last_n)
            .select("grain", "bucket", "new_subs", "unsubs",
                    (F.col("new_subs") - F.col("unsubs")).alias("net")))


# ---------------------------------------------------------------- clickers

def clicker_buckets(click_totals: DataFrame) -> DataFrame:
    """Lifetime clickers by number of unique clicks (0, negative and NULL in no bucket)."""
    u = F.col("unique_clicks")
    return click_totals.agg(
        F.count(F.lit(1)).alias("total_clickers"),
        _count_if(u == 1).alias("bucket_1"),
        _count_if(u.between(2, 5)).alias("bucket_2_5"),
        _count_if(u.between(6, 10)).alias("bucket_6_10"),
        _count_if(u.between(11, 20)).alias("bucket_11_20"),
        _count_if(u > 20).alias("bucket_20_plus"),
    )


def repeat_clickers(click_events: DataFrame, as_of=DEFAULT_AS_OF, windows=(7, 30),
                    min_clicks: int = 2) -> DataFrame:
    """People with at least min_clicks clicks on or after as_of - N days, per window N.

    One pass: clicks are counted per e-mail key for every window at once
    (partial aggregation runs before the shuffle, which also absorbs hot keys).
    """
    as_of = as_date(as_of)
    clicks = clean_clicks(click_events, as_of, since_days=max(windows))
    per_key = clicks.groupBy("email_key").agg(*[
        F.count_if(F.col("click_date") >= F.lit(as_of - dt.timedelta(days=w))).alias(f"n{w}")
        for w in windows])
    counts = per_key.agg(*[F.count_if(F.col(f"n{w}") >= min_clicks).alias(f"r{w}") for w in windows])
    rows = F.array(*[F.struct(F.lit(w).cast("int").alias("window_days"), F.col(f"r{w}").alias("repeaters"))
                     for w in windows])
    return counts.select(F.inline(rows))


# ---------------------------------------------------------------- acquisition quality

QUALITY_WINDOWS = (30, 60, 90)


def clicks_per_key(click_events: DataFrame, as_of=DEFAULT_AS_OF, windows=QUALITY_WINDOWS) -> DataFrame:
    """Click counts per e-mail key, all time and for each trailing window, in one aggregate."""
    as_of = as_date(as_of)
    return clean_clicks(click_events, as_of).groupBy("email_key").agg(
        F.count(F.lit(1)).alias("clicks_all"),
        *[F.count_if(F.col("click_date") >= F.lit(as_of - dt.timedelta(days=w))).alias(f"clicks_{w}")
          for w in windows])


def acquisition_quality(attributed: DataFrame, click_events: DataFrame, as_of=DEFAULT_AS_OF,
                        limit: int = 12) -> DataFrame:
    """Per channel and window: subscribers, clickers, clicks and early churn, top `limit` by size.

    Clicks are reduced to one row per e-mail key before the join, so the join
    shuffles at most one row per clicker however many clicks a key has.  All windows
    are counted in one aggregate per channel and unfolded after it.
    """
    as_of = as_date(as_of)
    rows = (attributed.filter(F.col("in_base") & ~is_blank("email"))
            .join(clicks_per_key(click_events, as_of), "email_key", "left")
            .withColumn("_life", F.expr(
                "if(state = 'Unsubscribed', datediff(to_date(date_unsubscribed), effective_date), null)")))
    counts, windows = [], []
    for w in ("all", *QUALITY_WINDOWS):
        inside = "true" if w == "all" else f"effective_date >= date'{as_of - dt.timedelta(days=w)}'"
        measures = {
            "subscribers": f"count_if({inside})",
            "clickers": f"count_if({inside} and clicks_{w} > 0)",
            "clicks": f"coalesce(sum(if({inside}, clicks_{w}, 0)), 0)",
            **{f"churned_{n}d": f"count_if({inside} and _life <= {n})" for n in QUALITY_WINDOWS}}
        counts += [F.expr(count).alias(f"{name}_in_{w}") for name, count in measures.items()]
        fields = ", ".join(f"'{name}', {name}_in_{w}" for name in measures)
        windows.append(f"named_struct('window', '{w}', {fields})")
    agg = (rows.groupBy("source_label").agg(*counts)
           .selectExpr("source_label", f"inline(array({', '.join(windows)}))").filter("subscribers > 0"))
    ranked = agg.withColumn("_rn", F.row_number().over(
        Window.partitionBy("window").orderBy(F.desc("subscribers"), F.asc("source_label"))))
    return (ranked.filter(F.col("_rn") <= limit).select(
        "window", "source_label", "subscribers", "clickers", "clicks",
        round_div("clicks", "subscribers", 2).alias("avg_clicks_per_subscriber"),
        pct("clickers", "subscribers").alias("clicker_rate"),
        "churned_30d", "churned_60d", "churned_90d",
        *[pct(f"churned_{n}d", "subscribers").alias(f"churn_{n}d_rate") for n in QUALITY_WINDOWS]))


def source_click_performance(attributed: DataFrame, click_totals: DataFrame, limit: int = 12) -> DataFrame:
    """Per channel: distinct clicker addresses, lifetime unique and total clicks, clicks per clicker."""
    totals = click_totals.withColumn("email_key", email_key("email_address"))
    joined = totals.join(attributed.select("email_key", "source_label"), "email_key", "inner")
    agg = joined.groupBy("source_label").agg(
        F.countDistinct("email_address").alias("clickers"),
        F.coalesce(F.sum("unique_clicks"), F.lit(0)).cast("bigint").alias("unique_clicks"),
        F.coalesce(F.sum("non_unique_clicks"), F.lit(0)).cast("bigint").alias("total_clicks"))
    return (agg.orderBy(F.desc("unique_clicks"), F.asc("source_label")).limit(limit)
            .select("source_label", "clickers", "unique_clicks", "total_clicks",
                    round_div("unique_clicks", "clickers", 1).alias("avg_per_clicker")))


def source_share(quality: DataFrame) -> DataFrame:
    """Each channel's share of its window's subscribers and the leading channel."""
    per_window = Window.partitionBy("window")
    lead = Window.partitionBy("window").orderBy(F.desc("subscribers"), F.asc("source_label"))
    return (quality.select("window", "source_label", "subscribers")
            .withColumn("window_total", F.sum("subscribers").over(per_window).cast("bigint"))
            .withColumn("share_pct", pct("subscribers", "window_total"))
            .withColumn("is_top", F.row_number().over(lead) == 1))


def channel_click_trend(clicks: DataFrame, attributed: DataFrame) -> DataFrame:
    """Clicks and clickers per acquisition channel and ISO week, of people in the base.

    A person belongs to each of their channels once, however many sign-up records they
    have.  Clicks are counted per person and week before the join, so a busy mailbox is
    one row.
    """
    channels = attributed.filter("in_base").select("email_key", "source_label").distinct()
    weekly = clicks.groupBy("email_key", monday("click_date").alias("week_start")).agg(F.count(F.lit(1)).alias("n"))
    return (weekly.join(channels, "email_key").groupBy("source_label", "week_start")
            .agg(F.sum("n").alias("clicks"), F.count(F.lit(1)).alias("clickers"))
            .orderBy("source_label", "week_start"))


def quiz_takers_by_channel(subscribers: DataFrame, acquisitions: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of each acquisition channel's in-base subscribers who took each quiz.

    A subscriber counts once for each of their channels, however many sign-up records
    they have.  Equal subscriber rows are attributed together and each counted.
    """
    quizzes = {"quiz_takers": "has_taken_longevity_quiz", "fitness_quiz_takers": "took_fitness_quiz = '1'",
               "menu_quiz_takers": "took_menu_quiz = '1'"}
    rows = subscribers.groupBy(*subscribers.columns).agg(F.count(F.lit(1)).alias("rows"))
    rows = rows.withColumn("row_id", F.xxhash64(*subscribers.columns)).withColumns(
        {f"_{name}": F.expr(f"if({taken}, rows, 0)") for name, taken in quizzes.items()})
    counted = ["rows", *(f"_{name}" for name in quizzes)]
    once = (attribute_sources(rows, acquisitions, as_of, keep=("row_id", *counted)).filter("in_base")
            .select("source_label", "email", "row_id", *counted).distinct())
    totals = once.groupBy("source_label").agg(
        F.sum("rows").alias("subscribers"), *(F.sum(f"_{name}").alias(name) for name in quizzes))
    return totals.select("*", *(pct(name, "subscribers", 1).alias(f"{name}_pct") for name in quizzes)).orderBy("source_label")
