"""Weekly digest: nine ISO weeks of list flows and mass sends, channel mix and top stories.

The digest has its own definitions: unsubscribes count every state, the list
level is the week's largest snapshot, and only mass sends count.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listlens.functions.numeric import pct, round_div
from listlens.functions.periods import LABEL_DAY_SHORT, date_spine, label, monday, py_monday
from listlens.operators.prepare import campaigns_flagged
from listlens.settings import DEFAULT_AS_OF, as_date

DIGEST_WEEKS = 9
DIGEST_TYPES = ["editorial", "sponsor", "immersion"]
TILE_METRICS = ["net_change", "churn_pct_of_sends", "campaigns_sent", "avg_open_rate", "avg_click_rate"]


def weekly_digest(subscribers: DataFrame, campaigns: DataFrame, growth_history: DataFrame,
                  as_of=DEFAULT_AS_OF, weeks: int = DIGEST_WEEKS) -> DataFrame:
    """Per ISO week: joins, unsubscribes, mass sends, mean rates, churn per send, list level."""
    as_of = as_date(as_of)
    last = py_monday(as_of)
    first = last - dt.timedelta(weeks=weeks - 1)
    spine = date_spine(subscribers.sparkSession,
                       [first + dt.timedelta(weeks=i) for i in range(weeks)], "week_start")

    def in_window(d: Column) -> Column:
        return (d >= F.lit(first)) & (d < F.lit(as_of))

    # One scan of subscribers tags each row with its join week and unsubscribe week.
    joined = F.to_date(F.coalesce("date_subscribed", "date_joined"))
    left = F.to_date("date_unsubscribed")
    tags = F.array(
        F.struct(F.lit("join").alias("kind"), F.when(in_window(joined), monday(joined)).alias("week_start")),
        F.struct(F.lit("unsub").alias("kind"), F.when(in_window(left), monday(left)).alias("week_start")))
    flows = (subscribers.filter(in_window(joined) | in_window(left))
             .select(F.inline(tags)).filter(F.col("week_start").isNotNull())
             .groupBy("week_start").agg(F.count_if(F.col("kind") == "join").alias("new_subs"),
                                        F.count_if(F.col("kind") == "unsub").alias("unsubs")))
    sends = (campaigns_flagged(campaigns, "is_mass", as_of).filter(F.col("sent_date") >= F.lit(first))
             .groupBy(monday("sent_date").alias("week_start")).agg(
                 F.count(F.lit(1)).alias("campaigns_sent"),
                 F.coalesce(F.sum("recipients"), F.lit(0)).alias("total_sent"),
                 F.sum("open_rate").alias("_so"), F.count("open_rate").alias("_no"),
                 F.sum("click_rate").alias("_sc"), F.count("click_rate").alias("_nc")))
    d = F.col("snapshot_date")
    level = (growth_history.filter((d >= F.lit(first)) & (d <= F.lit(as_of)))
             .groupBy(monday(d).alias("week_start")).agg(F.max("total_active").alias("active_eow")))

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    return (spine.join(flows, "week_start", "left").join(sends, "week_start", "left")
            .join(level, "week_start", "left")
            .select("week_start", label("week_start", LABEL_DAY_SHORT).alias("label"),
                    z("new_subs"), z("unsubs"), z("campaigns_sent"), z("total_sent"),
                    round_div("_so", "_no", 2, num_scale=6, when_zero=None).alias("avg_open_rate"),
                    round_div("_sc", "_nc", 2, num_scale=6, when_zero=None).alias("avg_click_rate"),
                    round_div("coalesce(unsubs, 0) * 100", "coalesce(total_sent, 0)", 4,
                              when_zero=None).alias("churn_pct_of_sends"),
                    F.col("active_eow").cast("bigint").alias("active_eow"),
                    (F.col("week_start") == F.lit(last)).alias("is_current"))
            .orderBy("week_start"))


def top_sources_by_week(attributed: DataFrame, as_of=DEFAULT_AS_OF, weeks: int = 2) -> DataFrame:
    """New attributed rows per digest channel in each of the last complete weeks, by join date."""
    as_of = as_date(as_of)
    end = py_monday(as_of)
    start = end - dt.timedelta(weeks=weeks)
    joined = F.to_date("joined_at")
    return (attributed.filter((joined >= F.lit(start)) & (joined < F.lit(end)))
            .groupBy(monday(joined).alias("week_start"), F.col("digest_label").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("subs"))
            .orderBy(F.desc("week_start"), F.desc("subs"), F.asc("bucket")))


def digest_top_articles(placements: DataFrame, as_of=DEFAULT_AS_OF, limit: int = 200) -> DataFrame:
    """Last complete week's most-clicked editorial, sponsor and immersion placements, ranked by type."""
    as_of = as_date(as_of)
    end = py_monday(as_of)
    start = end - dt.timedelta(days=7)
    kind = F.lower(F.trim("type"))
    grouped = (placements.filter((F.col("issue_date") >= F.lit(start)) & (F.col("issue_date") < F.lit(end))
                                 & kind.isin(DIGEST_TYPES))
               .groupBy(kind.alias("type"), "article_title", "url", "issue_name", "issue_date")
               .agg(F.sum("unique_clicks").alias("unique_clicks"),
                    F.sum("non_unique_clicks").alias("total_clicks")))
    order = [F.desc_nulls_last("unique_clicks"), F.asc_nulls_last("type"),
             F.asc_nulls_last("article_title"), F.asc_nulls_last("url")]
    top = grouped.orderBy(*order).limit(limit)
    return (top.select(
        "type", F.row_number().over(Window.partitionBy("type").orderBy(*order)).cast("int").alias("rank"),
        F.coalesce("article_title", F.lit("")).alias("title"), F.coalesce("url", F.lit("")).alias("url"),
        F.coalesce("issue_name", F.lit("")).alias("issue_name"), "issue_date",
        F.col("unique_clicks").cast("bigint").alias("unique_clicks"),
        F.col("total_clicks").cast("bigint").alias("total_clicks"))
        .orderBy("type", "rank"))


def digest_tiles(digest: DataFrame) -> DataFrame:
    """Last complete week against the one before, as absolute differences."""
    done = digest.filter(~F.col("is_current")).withColumn(
        "_rn", F.row_number().over(Window.orderBy(F.desc("week_start"))))
    values = {
        "net_change": (F.col("new_subs") - F.col("unsubs")).cast("decimal(20,4)"),
        "churn_pct_of_sends": F.col("churn_pct_of_sends").cast("decimal(20,4)"),
        "campaigns_sent": F.col("campaigns_sent").cast("decimal(20,4)"),
        "avg_open_rate": F.col("avg_open_rate").cast("decimal(20,4)"),
        "avg_click_rate": F.col("avg_click_rate").cast("decimal(20,4)"),
    }
    agg = done.filter(F.col("_rn") <= 2).agg(*[
        F.struct(F.max(F.when(F.col("_rn") == 1, v)).alias("cur"),
                 F.max(F.when(F.col("_rn") == 2, v)).alias("prev")).alias(m)
        for m, v in values.items()])
    rows = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"{m}.cur").cast("double").alias("current"),
                              F.col(f"{m}.prev").cast("double").alias("previous"),
                              (F.col(f"{m}.cur") - F.col(f"{m}.prev")).cast("double").alias("delta"))
                     for m in TILE_METRICS])
    return agg.select(F.inline(rows))


def digest_source_mix(sources: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Each channel's share of the last complete week's new subscribers, and the leader."""
    as_of = as_date(as_of)
    week = py_monday(as_of) - dt.timedelta(days=7)
    rows = sources.filter(F.col("week_start") == F.lit(week))
    total = F.sum("subs").over(Window.partitionBy("week_start"))
    lead = Window.partitionBy("week_start").orderBy(F.desc("subs"), F.asc("bucket"))
    return (rows.select("bucket", "subs", pct("subs", total, 1).alias("share_pct"),
                        (F.row_number().over(lead) == 1).alias("is_top"))
            .orderBy(F.desc("subs"), F.asc("bucket")))


def weekly_source_mix(attributed: DataFrame, as_of=DEFAULT_AS_OF, weeks: int = 8) -> DataFrame:
    """Each digest channel's share of new subscribers in each of the last complete ISO weeks.

    The trend view of the digest's channel mix: rows by join week (as in the
    digest), share of that week's subscribers, and the week's leading channel.  A
    subscriber with several sign-up records counts once, under the earliest one.
    """
    once = (attributed.groupBy("email", "joined_at")
            .agg(F.min(F.struct("effective_date", "digest_label")).alias("r"))
            .select("joined_at", F.col("r.digest_label").alias("digest_label")))
    per_week = top_sources_by_week(once, as_of, weeks)
    total = F.sum("subs").over(Window.partitionBy("week_start"))
    lead = Window.partitionBy("week_start").orderBy(F.desc("subs"), F.asc("bucket"))
    return (per_week.select("week_start", "bucket", "subs", total.cast("bigint").alias("week_total"),
                            pct("subs", total, 1).alias("share_pct"),
                            (F.row_number().over(lead) == 1).alias("is_top"))
            .orderBy(F.desc("week_start"), F.desc("subs"), F.asc("bucket")))
