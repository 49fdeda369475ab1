"""Period comparison: week over week, weekday views, trends and gap-filled click series.

The week-over-week family is anchored on the ISO week of the latest launched
send.  That anchor is a scalar subquery (one aggregate evaluated once), so the
plan never collects it to Python.  The calendar series are anchored on the
as-of date: a small spine of days, weeks or months is left-joined to the
aggregate so empty buckets report zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from listlens.functions.numeric import pct, round_div
from listlens.functions.periods import (
    LABEL_DAY_SHORT,
    LABEL_FULL_DAY,
    LABEL_MONTH,
    LABEL_WEEKDAY_DAY,
    date_spine,
    label,
    month_start,
    monday,
    py_add_months,
    py_monday,
    wall_clock,
)
from listlens.operators.prepare import campaigns_flagged
from listlens.settings import DEFAULT_AS_OF, as_date

COUNT_METRICS = ["campaigns", "recipients", "unique_opens", "clicks", "unsubs"]
METRICS = COUNT_METRICS + ["bounced", "avg_open_rate", "avg_click_rate", "best_open_rate", "best_click_rate"]
RATE = "decimal(12,6)"


def _launched(campaigns: DataFrame, as_of) -> DataFrame:
    return campaigns_flagged(campaigns, "is_launched", as_of)


def anchor_monday(launched: DataFrame) -> Column:
    """Monday of the latest launched send's week (NULL with no launched send)."""
    return launched.select(monday(F.max("sent_date"))).scalar()


def _measures(period: Column) -> list[Column]:
    """Conditional aggregates of the ten measures for sends where `period` holds."""
    def s(c: str) -> Column:
        return F.sum(F.when(period, F.coalesce(F.col(c), F.lit(0))))

    def rate(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast(RATE)

    return [
        F.count_if(period).alias("campaigns"), s("recipients").alias("recipients"),
        s("unique_opens").alias("unique_opens"), s("clicks").alias("clicks"),
        s("unsubs").alias("unsubs"), s("bounced").alias("bounced"),
        F.sum(F.when(period, rate("open_rate"))).alias("_so"),
        F.sum(F.when(period, rate("click_rate"))).alias("_sc"),
        F.max(F.when(period, rate("open_rate"))).alias("best_open_rate"),
        F.max(F.when(period, rate("click_rate"))).alias("best_click_rate"),
    ]


def _metric_rows(wide: DataFrame, keys: list[str]) -> DataFrame:
    """Unpivot cur_/prev_ measure columns into one row per metric with deltas."""
    both = F.col("cur_campaigns").isNotNull() & F.col("prev_campaigns").isNotNull()
    rows = []
    for m in METRICS:
        cur, prev = F.col(f"cur_{m}"), F.col(f"prev_{m}")
        if m in COUNT_METRICS:
            delta = F.when(both, (cur - prev).cast("double"))
            change = F.when(both, pct(f"cur_{m} - prev_{m}", f"prev_{m}", 1, when_zero=None))
        elif m in ("avg_open_rate", "avg_click_rate"):
            delta = F.when(both, (cur - prev).cast("double"))
            change = F.lit(None).cast("double")
        else:
            delta = change = F.lit(None).cast("double")
        rows.append(F.struct(F.lit(m).alias("metric"), cur.cast("double").alias("current"),
                             prev.cast("double").alias("previous"), delta.alias("delta"),
                             change.alias("pct_change")))
    return wide.select(*keys, F.inline(F.array(*rows)))


def _with_anchor(campaigns: DataFrame, as_of) -> DataFrame:
    """Launched sends with the anchor Monday attached once, as a column."""
    launched = _launched(campaigns, as_of)
    return launched.withColumn("_anchor", anchor_monday(launched))


def _two_weeks(launched: DataFrame) -> tuple[DataFrame, Column, Column]:
    wk = monday("sent_date")
    cur, prev = wk == F.col("_anchor"), wk == F.date_sub(F.col("_anchor"), 7)
    return launched.filter(cur | prev), cur, prev


def week_over_week(campaigns: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Ten measures for the anchor week against the calendar week before."""
    rows, cur, prev = _two_weeks(_with_anchor(campaigns, as_of))
    agg = rows.agg(F.struct(*_measures(cur)).alias("cur"), F.struct(*_measures(prev)).alias("prev"),
                   F.count(F.lit(1)).alias("_n"))
    # No launched send in either week (or none at all): no rows.
    wide = agg.filter(F.col("_n") > 0).select(*_week_sides())
    order = F.array_position(F.array(*[F.lit(m) for m in METRICS]), F.col("metric"))
    return _metric_rows(wide, []).orderBy(order)


def _side_columns(src: str) -> dict[str, Column]:
    has = F.col(f"{src}.campaigns") > 0

    def v(c: Column) -> Column:
        return F.when(has, c)

    return {
        "campaigns": v(F.col(f"{src}.campaigns")),
        **{c: v(F.col(f"{src}.{c}").cast("bigint"))
           for c in ["recipients", "unique_opens", "clicks", "unsubs", "bounced"]},
        "avg_open_rate": v(round_div(f"{src}._so", f"{src}.campaigns", 2, num_scale=6,
                                     result_type="decimal(12,2)")),
        "avg_click_rate": v(round_div(f"{src}._sc", f"{src}.campaigns", 2, num_scale=6,
                                      result_type="decimal(12,2)")),
        "best_open_rate": v(F.round(f"{src}.best_open_rate", 2)),
        "best_click_rate": v(F.round(f"{src}.best_click_rate", 2)),
    }


def _week_sides() -> list[Column]:
    """cur_* and prev_* measure columns, each side's expressions built once."""
    out = []
    for side in ("cur", "prev"):
        cols = _side_columns(side)
        out += [cols[m].alias(f"{side}_{m}") for m in METRICS]
    return out


def weekday_comparison(campaigns: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Week-over-week measures per weekday of the anchor week against a week earlier."""
    spark = campaigns.sparkSession
    launched = _with_anchor(campaigns, as_of)
    rows, cur, prev = _two_weeks(launched)
    per_day = rows.groupBy("isodow").agg(F.struct(*_measures(cur)).alias("cur"),
                                         F.struct(*_measures(prev)).alias("prev"))
    anchor = anchor_monday(_launched(campaigns, as_of))
    days = (spark.range(1, 8).select(F.col("id").cast("int").alias("isodow"), anchor.alias("_anchor"))
            .filter(F.col("_anchor").isNotNull()))
    wide = days.join(per_day, "isodow", "left").select(
        "isodow", "_anchor", *_week_sides())
    current_date = F.date_add("_anchor", F.col("isodow") - 1)
    order = F.array_position(F.array(*[F.lit(m) for m in METRICS]), F.col("metric"))
    return (_metric_rows(wide, ["isodow", "_anchor"])
            .select("isodow", F.date_format(current_date, "EEEE").alias("weekday"),
                    current_date.alias("current_date"), F.date_sub(current_date, 7).alias("previous_date"),
                    "metric", "current", "previous", "delta", "pct_change")
            .orderBy("isodow", order))


def week_campaign_detail(campaigns: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Launched sends of the anchor and previous weeks, one row each."""
    rows, cur, _ = _two_weeks(_with_anchor(campaigns, as_of))

    def z(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)

    def r(c: str) -> Column:
        return F.round(F.coalesce(F.col(c), F.lit(0).cast(RATE)), 2).cast("double").alias(c)

    return (rows
            .select(F.when(cur, F.lit("current")).otherwise(F.lit("previous")).alias("period"),
                    F.coalesce("name", F.lit("")).alias("name"),
                    F.coalesce("subject", F.lit("")).alias("subject"), "sent_date",
                    F.date_format("sent_date", "EEEE").alias("weekday"),
                    z("recipients"), z("unique_opens"), z("clicks"), z("unsubs"),
                    r("open_rate"), r("click_rate"), F.coalesce("url", F.lit("")).alias("url"),
                    "sent_at")
            .orderBy("sent_at", "name").drop("sent_at"))


def weekly_trend(campaigns: DataFrame, as_of=DEFAULT_AS_OF, weeks: int = 12) -> DataFrame:
    """ISO weeks ending with the anchor week: sends, mean rates, recipients and clicks."""
    spark = campaigns.sparkSession
    launched = _launched(campaigns, as_of)
    anchor = anchor_monday(launched)
    spine = (spark.range(weeks)
             .select(F.date_sub(anchor, ((F.lit(weeks - 1) - F.col("id")) * 7).cast("int")).alias("week_start"))
             .filter(F.col("week_start").isNotNull()))
    per_week = (launched.withColumn("week_start", monday("sent_date")).groupBy("week_start").agg(
        F.count(F.lit(1)).alias("campaigns"),
        F.sum(F.coalesce(F.col("open_rate"), F.lit(0)).cast(RATE)).alias("_so"),
        F.sum(F.coalesce(F.col("click_rate"), F.lit(0)).cast(RATE)).alias("_sc"),
        F.sum(F.coalesce("recipients", F.lit(0))).alias("recipients"),
        F.sum(F.coalesce("clicks", F.lit(0))).alias("clicks")))
    return (spine.join(per_week, "week_start", "left").select(
        "week_start", label("week_start", LABEL_DAY_SHORT).alias("label"),
        F.coalesce("campaigns", F.lit(0)).cast("bigint").alias("campaigns"),
        round_div("_so", "campaigns", 2, num_scale=6, when_zero=None).alias("avg_open_rate"),
        round_div("_sc", "campaigns", 2, num_scale=6, when_zero=None).alias("avg_click_rate"),
        F.coalesce("recipients", F.lit(0)).cast("bigint").alias("recipients"),
        F.coalesce("clicks", F.lit(0)).cast("bigint").alias("clicks"))
        .orderBy("week_start"))


# ---------------------------------------------------------------- campaign click series

def _campaign_series(spine: DataFrame, key: str, sends: DataFrame, bucket: Column,
                     fmt: str, current: Column) -> DataFrame:
    agg = (sends.withColumn(key, bucket).groupBy(key).agg(
        F.sum(F.coalesce("clicks", F.lit(0))).alias("clicks"),
        F.sum(F.coalesce("unique_opens", F.lit(0))).alias("unique_opens"),
        F.count(F.lit(1)).alias("campaigns")))
    return (spine.join(agg, key, "left").select(
        key, label(key, fmt).alias("label"),
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ["clicks", "unique_opens", "campaigns"]],
        current.alias("is_current"))
        .orderBy(key))


def campaign_clicks_weekly(campaigns: DataFrame, as_of=DEFAULT_AS_OF, weeks: int = 8) -> DataFrame:
    """Standard sends' clicks, opens and count per ISO week, gaps filled."""
    as_of = as_date(as_of)
    last = py_monday(as_of)
    first = last - dt.timedelta(weeks=weeks - 1)
    spine = date_spine(campaigns.sparkSession, [first + dt.timedelta(weeks=i) for i in range(weeks)],
                       "week_start")
    sends = campaigns_flagged(campaigns, "is_standard", as_of).filter(F.col("sent_date") >= F.lit(first))
    return _campaign_series(spine, "week_start", sends, monday("sent_date"), LABEL_DAY_SHORT,
                            F.col("week_start") == F.lit(last))


def campaign_clicks_monthly(campaigns: DataFrame, as_of=DEFAULT_AS_OF, months: int = 6) -> DataFrame:
    """Standard sends' clicks, opens and count per month, gaps filled."""
    as_of = as_date(as_of)
    last = as_of.replace(day=1)
    firsts = [py_add_months(last, -k) for k in range(months - 1, -1, -1)]
    spine = date_spine(campaigns.sparkSession, firsts, "month_start")
    sends = campaigns_flagged(campaigns, "is_standard", as_of).filter(F.col("sent_date") >= F.lit(firsts[0]))
    return _campaign_series(spine, "month_start", sends, month_start("sent_date"), LABEL_MONTH,
                            F.col("month_start") == F.lit(last))


def _days_series(campaigns: DataFrame, as_of: dt.date, days: list[dt.date], fmt: str) -> DataFrame:
    spine = date_spine(campaigns.sparkSession, days, "day")
    sends = campaigns_flagged(campaigns, "is_any_date", as_of).filter(F.col("sent_date").isin(days))
    return _campaign_series(spine, "day", sends, F.col("sent_date"), fmt, F.col("day") == F.lit(as_of))


def campaign_clicks_same_weekday(campaigns: DataFrame, as_of=DEFAULT_AS_OF, n: int = 5) -> DataFrame:
    """Any-date sends' clicks on as_of and the same weekday in the n - 1 weeks before."""
    as_of = as_date(as_of)
    days = [as_of - dt.timedelta(days=7 * k) for k in range(n - 1, -1, -1)]
    return _days_series(campaigns, as_of, days, LABEL_WEEKDAY_DAY)


def campaign_clicks_same_dom(campaigns: DataFrame, as_of=DEFAULT_AS_OF, n: int = 4) -> DataFrame:
    """Any-date sends' clicks on as_of's day of month in n months, clamped to month end."""
    as_of = as_date(as_of)
    days = [py_add_months(as_of, -k) for k in range(n - 1, -1, -1)]
    return _days_series(campaigns, as_of, days, LABEL_FULL_DAY)


# ---------------------------------------------------------------- raw click series

def daily_click_counts(flagged: DataFrame, first_day: dt.date, as_of: dt.date) -> DataFrame:
    """Click events per day from first_day through as_of's midnight, with and without Sunday sends."""
    ts = F.col("clicked_at")
    upper = dt.datetime.combine(as_of, dt.time())
    lower = dt.datetime.combine(first_day, dt.time())
    return (flagged.filter(ts.isNotNull() & (ts >= wall_clock(lower)) & (ts <= wall_clock(upper)))
            .groupBy(F.to_date(ts).alias("day"))
            .agg(F.count(F.lit(1)).alias("clicks"), F.count_if(F.col("not_sunday")).alias("clicks_no_ss")))


def _raw_series(spine: DataFrame, key: str, daily: DataFrame, bucket: Column, fmt: str,
                current: Column, extra: list[Column] | None = None) -> DataFrame:
    agg = (daily.withColumn(key, bucket).groupBy(key)
           .agg(F.sum("clicks").alias("clicks"), F.sum("clicks_no_ss").alias("clicks_no_ss")))
    return (spine.join(agg, key, "left").select(
        key, *(extra or []), label(key, fmt).alias("label"),
        F.coalesce("clicks", F.lit(0)).cast("bigint").alias("clicks"),
        F.coalesce("clicks_no_ss", F.lit(0)).cast("bigint").alias("clicks_no_ss"),
        current.alias("is_current"))
        .orderBy(key))


def raw_clicks_same_weekday(flagged: DataFrame, as_of=DEFAULT_AS_OF, n: int = 5,
                            daily: DataFrame | None = None) -> DataFrame:
    as_of = as_date(as_of)
    days = [as_of - dt.timedelta(days=7 * k) for k in range(n - 1, -1, -1)]
    daily = daily if daily is not None else daily_click_counts(flagged, days[0], as_of)
    spine = date_spine(flagged.sparkSession, days, "day")
    return _raw_series(spine, "day", daily.filter(F.col("day").isin(days)), F.col("day"),
                       LABEL_WEEKDAY_DAY, F.col("day") == F.lit(as_of))


def raw_clicks_by_weekday(flagged: DataFrame, as_of=DEFAULT_AS_OF, n: int = 5,
                          daily: DataFrame | None = None) -> DataFrame:
    as_of = as_date(as_of)
    first = as_of - dt.timedelta(days=7 * n - 1)
    daily = daily if daily is not None else daily_click_counts(flagged, first, as_of)
    spine = date_spine(flagged.sparkSession, [first + dt.timedelta(days=i) for i in range(7 * n)], "day")
    return _raw_series(spine, "day", daily.filter(F.col("day") >= F.lit(first)), F.col("day"),
                       LABEL_WEEKDAY_DAY, F.col("day") == F.lit(as_of),
                       extra=[F.date_format("day", "EEE").alias("dow")])


def raw_clicks_weekly(flagged: DataFrame, as_of=DEFAULT_AS_OF, weeks: int = 12,
                      daily: DataFrame | None = None) -> DataFrame:
    as_of = as_date(as_of)
    last = py_monday(as_of)
    first = last - dt.timedelta(weeks=weeks - 1)
    daily = daily if daily is not None else daily_click_counts(flagged, first, as_of)
    spine = date_spine(flagged.sparkSession, [first + dt.timedelta(weeks=i) for i in range(weeks)],
                       "week_start")
    return _raw_series(spine, "week_start", daily.filter(F.col("day") >= F.lit(first)), monday("day"),
                       LABEL_DAY_SHORT, F.col("week_start") == F.lit(last))


def raw_clicks_monthly(flagged: DataFrame, as_of=DEFAULT_AS_OF, months: int = 6,
                       daily: DataFrame | None = None) -> DataFrame:
    as_of = as_date(as_of)
    last = as_of.replace(day=1)
    firsts = [py_add_months(last, -k) for k in range(months - 1, -1, -1)]
    daily = daily if daily is not None else daily_click_counts(flagged, firsts[0], as_of)
    spine = date_spine(flagged.sparkSession, firsts, "month_start")
    return _raw_series(spine, "month_start", daily.filter(F.col("day") >= F.lit(firsts[0])),
                       month_start("day"), LABEL_MONTH, F.col("month_start") == F.lit(last))


# ---------------------------------------------------------------- deltas

def completed_period_delta(series: DataFrame, bucket: str, measure: str = "clicks") -> DataFrame:
    """Change between the last two completed (not current) buckets of a series."""
    done = series.filter(~F.col("is_current"))
    ranked = done.withColumn("_rn", F.row_number().over(Window.orderBy(F.desc(bucket))))
    agg = ranked.filter(F.col("_rn") <= 2).agg(
        F.max(F.when(F.col("_rn") == 1, F.col(bucket))).alias("last_bucket"),
        F.max(F.when(F.col("_rn") == 2, F.col(bucket))).alias("prior_bucket"),
        F.max(F.when(F.col("_rn") == 1, F.col(measure))).cast("bigint").alias("last_value"),
        F.max(F.when(F.col("_rn") == 2, F.col(measure))).cast("bigint").alias("prior_value"),
        F.count(F.lit(1)).alias("_n"))
    return agg.filter(F.col("_n") == 2).select(
        "last_bucket", "prior_bucket", "last_value", "prior_value",
        (F.col("last_value") - F.col("prior_value")).alias("delta"),
        pct("last_value - prior_value", "prior_value", 1, when_zero=None).alias("pct_change"))


def open_rate_delta(campaigns: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Audit: mean open rate of the two latest weeks that had launched sends, and the difference."""
    weekly = (_launched(campaigns, as_of).filter(F.col("open_rate").isNotNull())
              .groupBy(monday("sent_date").alias("week")).agg((F.sum("open_rate").cast("double") / F.count("open_rate")).alias("avg")))
    ranked = weekly.withColumn("_rn", F.row_number().over(Window.orderBy(F.desc("week"))))
    agg = ranked.filter(F.col("_rn") <= 2).agg(
        F.max(F.when(F.col("_rn") == 1, F.col("week"))).alias("latest_week"),
        F.max(F.when(F.col("_rn") == 2, F.col("week"))).alias("earlier_week"),
        F.max(F.when(F.col("_rn") == 1, F.col("avg"))).alias("_l"),
        F.max(F.when(F.col("_rn") == 2, F.col("avg"))).alias("_e"))
    return agg.filter(F.col("latest_week").isNotNull()).select(
        "latest_week", "earlier_week", F.col("_l").cast("double").alias("latest_avg"),
        F.col("_e").cast("double").alias("earlier_avg"),
        (F.col("_l") - F.col("_e")).cast("double").alias("delta"))
