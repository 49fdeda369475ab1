"""Acquisition-channel attribution of subscribers.

Each subscriber row is left-joined to its accepted sign-up records on the
normalised e-mail.  A person with two records becomes two attributed rows (the
sign-up form can record an add and a resubscribe); reports that count people
use the subscriber table, reports by channel use this one.

The channel is the first that is known of: the sign-up record's source; 'Meta'
for paid-social url variables from the Meta start date on; the subscriber's
sub_source; its source; 'Organic'.  Taboola is trusted only on the sign-up
record.  The digest variant instead keeps a Taboola label at the lower levels
as its raw text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listlens.functions.channels import (
    DEFAULT_CHANNEL,
    RECORD_ONLY_CHANNEL,
    canonical_channel,
)
from listlens.operators.prepare import acquisition_records, with_lifecycle
from listlens.settings import DEFAULT_AS_OF, META_URL_ATTRIBUTION_START, PUBLISHER_TZ, as_date

ATTRIBUTED_COLUMNS = [
    "email", "email_key", "state", "joined_at", "in_base", "is_send_to", "churned_at",
    "date_unsubscribed", "source_label", "digest_label", "effective_date",
]


def canonicalize_sources(subscribers: DataFrame, acquisitions: DataFrame) -> DataFrame:
    """Every distinct raw source text in the data with its canonical channel label."""
    raw = (subscribers.select(F.col("source").alias("raw"))
           .unionByName(subscribers.select(F.col("sub_source").alias("raw")))
           .unionByName(acquisitions.select(F.col("acquisition_utm_source").alias("raw")))
           .filter(F.col("raw").isNotNull())
           .distinct())
    return raw.select("raw", canonical_channel("raw").alias("label"))


def attribute_sources(subscribers: DataFrame, acquisitions: DataFrame,
                      as_of=DEFAULT_AS_OF, tz: str = PUBLISHER_TZ, keep: tuple[str, ...] = ()) -> DataFrame:
    """Subscriber lifecycle rows with source_label, digest_label and effective_date.

    keep: further columns of subscribers to carry along.
    """
    as_of = as_date(as_of)
    people = with_lifecycle(subscribers, as_of)
    records = acquisition_records(acquisitions, tz)
    rows = people.join(records, "email_key", "left")

    record_level = canonical_channel("utm_source")
    url_source = F.lower(F.trim(F.regexp_extract("url_variables", r"utm_source=([^,&]*)", 1)))
    meta_level = F.when(
        (url_source == "meta") & (F.to_date("joined_at") >= F.lit(META_URL_ATTRIBUTION_START)),
        F.lit("Meta"))
    sub_level = canonical_channel("sub_source")
    src_level = canonical_channel("source")

    def trusted(level):
        return F.when(level != RECORD_ONLY_CHANNEL, level)

    def kept_raw(level, raw):
        return F.when(level == RECORD_ONLY_CHANNEL, F.trim(raw)).otherwise(level)

    return rows.select(
        "email", "email_key", "state", "joined_at", "in_base", "is_send_to", "churned_at",
        "date_unsubscribed",
        F.coalesce(record_level, meta_level, trusted(sub_level), trusted(src_level),
                   F.lit(DEFAULT_CHANNEL)).alias("source_label"),
        F.coalesce(record_level, meta_level, kept_raw(sub_level, F.col("sub_source")),
                   kept_raw(src_level, F.col("source")), F.lit(DEFAULT_CHANNEL)).alias("digest_label"),
        F.coalesce(F.col("acquired_on"), F.to_date("joined_at")).alias("effective_date"),
        *keep,
    )
