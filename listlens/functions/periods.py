"""Calendar buckets, gap-free spines and English display labels.

Spines are generated inside Spark from the as-of date (a handful of rows) and
left-joined to aggregates, so empty days, weeks and months report zero.
"""

from __future__ import annotations

import datetime as dt
from calendar import monthrange

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

LABEL_DAY_SHORT = "MMM dd"          # 'May 18'
LABEL_MONTH = "MMM yyyy"            # 'Dec 2025'
LABEL_WEEKDAY_DAY = "EEE MMM dd"    # 'Fri May 22'
LABEL_FULL_DAY = "MMM dd, yyyy"     # 'Feb 22, 2026'


def monday(d) -> Column:
    """ISO week start (Monday) of a date column."""
    return F.trunc(F.col(d) if isinstance(d, str) else d, "week")


def month_start(d) -> Column:
    return F.trunc(F.col(d) if isinstance(d, str) else d, "month")


def isodow(d) -> Column:
    """ISO weekday, 1 = Monday .. 7 = Sunday."""
    return F.weekday(F.col(d) if isinstance(d, str) else d) + 1


def py_monday(d: dt.date) -> dt.date:
    return d - dt.timedelta(days=d.weekday())


def py_add_months(d: dt.date, months: int) -> dt.date:
    """Same day of month, clamped to the month's last day."""
    y, m0 = divmod(d.month - 1 + months, 12)
    y, m = d.year + y, m0 + 1
    return dt.date(y, m, min(d.day, monthrange(y, m)[1]))


def date_spine(spark: SparkSession, dates: list[dt.date], name: str) -> DataFrame:
    """One row per given date, built in Spark from an index range."""
    if not dates:
        raise ValueError("empty spine")
    base = dates[0]
    offsets = [(d - base).days for d in dates]
    idx = F.array(*[F.lit(o) for o in offsets])
    return (spark.range(1)
            .select(F.explode(idx).alias("_o"))
            .select(F.date_add(F.lit(base), F.col("_o")).alias(name)))


def wall_clock(value: dt.datetime) -> Column:
    """A wall-clock timestamp literal (timestamp_ntz), independent of any time zone setting."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def label(col, pattern: str) -> Column:
    return F.date_format(F.col(col) if isinstance(col, str) else col, pattern)
