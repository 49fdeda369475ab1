"""One profile for each person on the list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listlens.functions.keys import email_key
from listlens.operators.attribution import attribute_sources
from listlens.operators.prepare import ACCEPTED_SIGNUP_STATUSES, clean_clicks
from listlens.settings import DEFAULT_AS_OF


def subscriber_profiles(subscribers: DataFrame, acquisitions: DataFrame, clicks: DataFrame, quiz_responses: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Merge a person's address spellings, sign-ups, channels, clicks and quiz answers.

    A row for each non-blank e-mail key of the list. Its state, join time and send-to flag
    are those of the spelling that joined last. Each table is reduced to one row a person
    before the joins, so none multiplies another's counts; repeated deliveries of sign-ups
    and answers count once, repeated click rows each.
    """
    rows = attribute_sources(subscribers, acquisitions, as_of).where("email_key <> ''")
    # Rows of the list come once for each sign-up record, hence the distinct spellings. Of
    # equal join times the smallest e-mail wins; NULL is the oldest.
    people = rows.groupBy("email_key").agg(
        F.expr("min_by(struct(state, joined_at, is_send_to), struct(joined_at is null, timestampdiff(MICROSECOND, joined_at, timestamp_ntz'9999-01-01'), email))").alias("latest"),
        F.count_distinct("email").alias("spellings"), F.sort_array(F.collect_set("source_label")).alias("source_labels"))
    signups = (
        acquisitions.where(F.col("acquisition_status").isin(ACCEPTED_SIGNUP_STATUSES)).groupBy(email_key("email").alias("email_key"))
        .agg(F.count_distinct("dynamo_id").alias("signups")))
    clicked = clean_clicks(clicks, as_of).groupBy("email_key").agg(F.count("*").alias("clicks"), F.max("clicked_at").alias("last_clicked_at"))
    answers = quiz_responses.groupBy(email_key("email").alias("email_key")).agg(
        F.count_distinct("response_id").alias("quizzes"), F.max("submitted_at").alias("last_quiz_at"))
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return (
        people.join(signups, "email_key", "left").join(clicked, "email_key", "left").join(answers, "email_key", "left")
        .select("email_key", "latest.*", "spellings", "source_labels", count("signups"), count("clicks"), "last_clicked_at", count("quizzes"), "last_quiz_at"))
