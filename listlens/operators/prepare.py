"""Preparation: derived lifecycle fields, qualifying sends, clean clicks and keyed content.

Each function takes raw DataFrames and returns a DataFrame with added or
filtered columns; nothing is collected.  Later reports build on these.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listlens.functions.keys import email_key, is_blank, stripped, url_key
from listlens.settings import (
    DEFAULT_AS_OF,
    LAUNCH_DELAY_DAYS,
    MASS_SEND_RECIPIENTS,
    MIN_CAMPAIGN_RECIPIENTS,
    PUBLISHER_TZ,
    SPOTLIGHT_PHRASE,
    as_date,
)

DISENGAGED_SEGMENTS = ["Ghosts", "Zombies", "Dormant"]
ACCEPTED_SIGNUP_STATUSES = ["added", "resubscribed"]
EXCLUDED_PLACEMENT_TYPES = ("games", "waitlist")


# ---------------------------------------------------------------- subscribers

def with_lifecycle(subscribers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Add email_key, joined_at, in_base, is_send_to and churned_at to every subscriber row.

    joined_at is the latest (re)subscription, else the first join.  in_base: joined
    before as_of.  is_send_to: state exactly 'Active' and a segment that is not one
    of the disengaged ones (a NULL segment is not send-to, any other label is).
    churned_at: the unsubscribe time, only for rows whose state is 'Unsubscribed'.
    """
    as_of = as_date(as_of)
    disengaged = ", ".join(f"'{s}'" for s in DISENGAGED_SEGMENTS)
    return subscribers.withColumns({
        "email_key": email_key("email"),
        "joined_at": F.expr("coalesce(date_subscribed, date_joined)"),
        "in_base": F.expr(f"coalesce(to_date(coalesce(date_subscribed, date_joined)) < DATE'{as_of}', false)"),
        "is_send_to": F.expr(f"coalesce(state = 'Active' AND engagement_segment NOT IN ({disengaged}), false)"),
        "churned_at": F.expr("CASE WHEN state = 'Unsubscribed' THEN date_unsubscribed END"),
    })


def subscriber_lifecycle(subscribers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return with_lifecycle(subscribers, as_of).select(
        "email", "email_key", "state", "engagement_segment", "joined_at",
        "in_base", "is_send_to", "churned_at")


def in_base(subscribers: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    return with_lifecycle(subscribers, as_of).filter("in_base")


def unsub_before(as_of: dt.date) -> Column:
    """True unless the row's unsubscribe date (any state) falls on or after as_of."""
    return F.coalesce(F.to_date("date_unsubscribed") < F.lit(as_of), F.lit(True))


# ---------------------------------------------------------------- campaigns

def qualifying_campaigns(campaigns: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Dated sends with the standard, launched, mass and any-date profile flags."""
    as_of = as_date(as_of)
    launched_by = as_of - dt.timedelta(days=LAUNCH_DELAY_DAYS)
    big = f"recipients > {MIN_CAMPAIGN_RECIPIENTS}"
    return (campaigns.filter(F.col("sent_at").isNotNull())
            .withColumns({"sent_date": F.expr("to_date(sent_at)"),
                          "isodow": F.expr("CAST(weekday(to_date(sent_at)) + 1 AS INT)")})
            .withColumns({
                "is_standard": F.expr(f"coalesce(sent_date < DATE'{as_of}' AND {big}, false)"),
                "is_launched": F.expr(f"coalesce(sent_date <= DATE'{launched_by}' AND {big}, false)"),
                "is_mass": F.expr(f"coalesce(sent_date < DATE'{as_of}' AND recipients >= {MASS_SEND_RECIPIENTS}, false)"),
                "is_any_date": F.expr(f"coalesce({big}, false)"),
            }))


def campaigns_flagged(campaigns: DataFrame, flag: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """All columns of the sends that carry one profile flag."""
    return qualifying_campaigns(campaigns, as_of).filter(F.col(flag))


def non_spotlight_campaigns(campaigns: DataFrame, phrase: str = SPOTLIGHT_PHRASE) -> DataFrame:
    """Drop sends whose name contains the Sunday-feature phrase, ignoring case (NULL names stay)."""
    return campaigns.filter(
        ~F.lower(F.coalesce(F.col("name"), F.lit(""))).contains(phrase.lower()))


def in_scope_campaigns(campaigns: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Standard sends without the Sunday feature: the population of the rate reports."""
    return non_spotlight_campaigns(campaigns_flagged(campaigns, "is_standard", as_of))


# ---------------------------------------------------------------- clicks

def clean_clicks(click_events: DataFrame, as_of=DEFAULT_AS_OF, since_days: int | None = None) -> DataFrame:
    """Click events with a time and a non-blank e-mail, keyed by normalised e-mail and day.

    since_days bounds the click date from below (as_of minus N, inclusive); there is
    no upper bound.  Repeated rows stay repeated.
    """
    out = (click_events
           .filter(F.col("clicked_at").isNotNull() & ~is_blank("email"))
           .withColumns({"email_key": email_key("email"), "click_date": F.to_date("clicked_at")}))
    if since_days is not None:
        out = out.filter(F.col("click_date") >= F.lit(as_date(as_of) - dt.timedelta(days=since_days)))
    return out.select("email", "email_key", "issue_name", "clicked_at", "click_date")


def flag_sunday_clicks(click_events: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Mark clicks whose issue is not the name of a campaign sent on a Sunday.

    Follows SQL NOT IN: a NULL issue is never 'not Sunday', and a NULL name among
    the Sunday sends makes every row false.  The Sunday names are the distinct
    names of one weekday's sends, a set bounded by the send calendar; Spark
    broadcasts it when its measured size allows and shuffles otherwise.
    """
    sunday = campaigns.filter(F.dayofweek("sent_at") == 1)
    names = (sunday.filter(F.col("name").isNotNull())
             .select(F.col("name").alias("_sunday_name")).distinct())
    has_null_name = sunday.select(
        F.coalesce(F.max(F.col("name").isNull()), F.lit(False))).scalar()
    joined = click_events.join(names, click_events["issue_name"] == names["_sunday_name"], "left")
    not_sunday = (F.when(F.col("issue_name").isNull() | has_null_name, F.lit(False))
                  .otherwise(F.col("_sunday_name").isNull()))
    return joined.select("email", "issue_name", "clicked_at", not_sunday.alias("not_sunday"))


# ---------------------------------------------------------------- sign-ups

def acquisition_records(acquisitions: DataFrame, tz: str = PUBLISHER_TZ) -> DataFrame:
    """Accepted sign-up records with the e-mail key and the local sign-up date."""
    return (acquisitions
            .filter(F.col("acquisition_status").isin(ACCEPTED_SIGNUP_STATUSES))
            .select(
                email_key("email").alias("email_key"),
                F.col("acquisition_utm_source").alias("utm_source"),
                F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(tz), F.col("acquisition_date")))
                .alias("acquired_on")))


# ---------------------------------------------------------------- content

def keyed_placements(placements: DataFrame, exclude=EXCLUDED_PLACEMENT_TYPES) -> DataFrame:
    """Placements without the excluded types (lower-cased, untrimmed; NULL kept), plus url_key."""
    keep = F.col("type").isNull() | ~F.lower("type").isin(list(exclude))
    return placements.filter(keep).withColumn("url_key", url_key("url"))


def latest_articles(articles: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """One current version per URL key among articles published before as_of (or undated).

    The version with the latest modified_date wins (NULLs last, then smallest
    post_id).  This is a grouped max over a struct, so Spark combines map-side
    and shuffles one row per key and partition instead of sorting all versions.
    """
    as_of = as_date(as_of)
    candidates = articles.filter(
        F.col("published_date").isNull() | (F.to_date("published_date") < F.lit(as_of)))
    pick = F.max(F.struct(
        F.col("modified_date").isNotNull().alias("has_modified"),
        F.col("modified_date").alias("modified"),
        (-F.col("post_id")).alias("neg_post_id"),
        F.col("post_id").alias("post_id"),
        F.col("categories").alias("categories"),
        F.col("tags").alias("tags"),
        F.col("written_by").alias("written_by"),
    )).alias("v")

    def cleaned(c: str, default: str) -> Column:
        t = stripped(F.col(f"v.{c}"))
        return F.when(t.isNull() | (t == ""), F.lit(default)).otherwise(t).alias(c)

    return (candidates.groupBy(url_key("article_url").alias("url_key")).agg(pick)
            .select("url_key", F.col("v.post_id").alias("post_id"),
                    cleaned("categories", "Uncategorized"), cleaned("tags", ""),
                    cleaned("written_by", "Unknown")))


# ---------------------------------------------------------------- sponsorship

def clean_sponsor_lines(sponsor_lines: DataFrame) -> DataFrame:
    """Lines with an amount and a type; decimal amount and a single sponsor name.

    An amount that is not a plain decimal (digits with an optional sign and point) fails the job.
    The sponsor is the first element of the JSON array when it is a string,
    else the raw JSON text ('[]', '[null]', a bare string with its quotes),
    else 'Unknown' for NULL.
    """
    amount = stripped("line_amount")
    plain = F.when(amount.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)$"), amount).otherwise(
        F.raise_error(F.concat(F.lit("not a plain decimal amount: "), amount)))
    parsed = F.try_parse_json("sponsor_name")
    first = F.try_variant_get(parsed, "$[0]", "variant")
    first_text = F.when(F.schema_of_variant(first) == "STRING",
                        F.try_variant_get(parsed, "$[0]", "string"))
    return (sponsor_lines
            .filter(F.col("line_amount").isNotNull() & (F.col("line_amount") != "")
                    & ~is_blank("sponsor_type"))
            .select(
                "record_id",
                plain.cast("decimal(18,4)").alias("amount"),
                "sponsor_type",
                F.coalesce(first_text, F.col("sponsor_name"), F.lit("Unknown")).alias("sponsor"),
                "issue_date"))
