"""Declared schemas of the ten raw extracts.

Every table is read with these schemas rather than inferred ones, so a renamed
column or a changed type fails the read instead of silently shifting a report.
Wall-clock times are TIMESTAMP_NTZ; acquisitions' times are UTC wall-clock.
"""

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*cols) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in cols])


S, TS, L = StringType(), TimestampNTZType(), LongType()

SUBSCRIBERS = _schema(
    ("email", S), ("state", S), ("engagement_segment", S),
    ("date_subscribed", TS), ("date_joined", TS), ("date_unsubscribed", TS),
    ("source", S), ("sub_source", S), ("url_variables", S),
    ("took_fitness_quiz", S), ("took_menu_quiz", S),
    ("has_taken_longevity_quiz", BooleanType()),
)

ACQUISITIONS = _schema(
    ("email", S), ("acquisition_date", TS), ("acquisition_utm_source", S),
    ("acquisition_status", S), ("brand", S), ("dynamo_id", S), ("message", S),
    ("acquisition_sub_level", S), ("acquisition_sub_source", S),
    ("acquisition_o_event", S), ("ingested_at", TS),
)

GROWTH_HISTORY = _schema(
    ("snapshot_date", DateType()), ("gained", L), ("lost", L), ("total_active", L),
)

CAMPAIGNS = _schema(
    ("name", S), ("subject", S), ("sent_at", TS), ("recipients", L),
    ("total_opens", L), ("unique_opens", L), ("clicks", L), ("unsubs", L),
    ("bounced", L), ("complaints", L),
    ("open_rate", DecimalType(12, 6)), ("click_rate", DecimalType(12, 6)),
    ("url", S),
)

CLICK_EVENTS = _schema(
    ("email", S), ("issue_name", S), ("clicked_at", TS), ("link_url", S),
)

CLICK_TOTALS = _schema(
    ("email_address", S), ("unique_clicks", L), ("non_unique_clicks", L),
)

PLACEMENTS = _schema(
    ("article_title", S), ("url", S), ("issue_name", S), ("issue_date", DateType()),
    ("type", S), ("story_position", IntegerType()), ("position_category", S),
    ("unique_clicks", L), ("non_unique_clicks", L),
)

ARTICLES = _schema(
    ("post_id", L), ("article_url", S), ("categories", S), ("tags", S),
    ("written_by", S), ("published_date", TS), ("modified_date", TS),
)

QUIZ_RESPONSES = _schema(
    ("response_id", L), ("email", S), ("submitted_at", TS), ("age", IntegerType()),
    ("gender", S), ("exercise_freq", S), ("exercise_freq_male", S),
    ("exercise_freq_female", S), ("sleep_hours", S), ("education_level", S),
    ("marital_status", S), ("is_obese", S), ("longevity_score", DoubleType()),
)

SPONSOR_LINES = _schema(
    ("record_id", S), ("line_amount", S), ("sponsor_type", S),
    ("sponsor_name", S), ("issue_date", S),
)

TABLE_SCHEMAS = {
    "subscribers": SUBSCRIBERS,
    "acquisitions": ACQUISITIONS,
    "growth_history": GROWTH_HISTORY,
    "campaigns": CAMPAIGNS,
    "click_events": CLICK_EVENTS,
    "click_totals": CLICK_TOTALS,
    "placements": PLACEMENTS,
    "articles": ARTICLES,
    "quiz_responses": QUIZ_RESPONSES,
    "sponsor_lines": SPONSOR_LINES,
}
