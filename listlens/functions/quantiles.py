"""Exact interpolated median of a large integer column, without one task holding all values.

Spark's exact `percentile` merges one map of distinct values into a single task,
which fails once a group has billions of distinct values.  Here the median is
found by refining a histogram: count values per coarse bucket, locate the
buckets that hold the two middle ranks from cumulative counts, then count only
those buckets' values per finer bucket, and so on down to single values.  Every
step is a partial-then-final aggregate over at most `buckets per level` keys,
and the located buckets are one- or two-row tables joined back to the values.
The result is exactly the interpolated (continuous) median.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bucket widths, coarsest first; the last must be 1 (single values).
MICROSECOND_LEVELS = (86_400_000_000, 1_000_000, 1)


def _cumulate(hist: DataFrame, keys: list[str]) -> DataFrame:
    """Add the rank range [_from, _upto) that each bucket covers within its parent bucket."""
    w = Window.partitionBy(*keys[:-1]).orderBy(keys[-1]).rowsBetween(Window.unboundedPreceding, 0)
    return hist.withColumn("_upto", F.sum("_n").over(w)).withColumn("_from", F.col("_upto") - F.col("_n"))


def _first_level(hist: DataFrame, key: str) -> DataFrame:
    """Buckets holding the two middle ranks of all values, from the coarsest histogram alone."""
    cum = _cumulate(hist, [key]).withColumn(
        "_cnt", F.sum("_n").over(Window.partitionBy(F.lit(1))))
    middle = F.array(
        F.struct(F.lit(0).alias("_t"), F.floor((F.col("_cnt") - 1) / 2).cast("long").alias("_r")),
        F.struct(F.lit(1).alias("_t"), F.ceil((F.col("_cnt") - 1) / 2).cast("long").alias("_r")))
    return (cum.select(key, "_from", "_upto", F.inline(middle))
            .filter((F.col("_r") >= F.col("_from")) & (F.col("_r") < F.col("_upto")))
            .select("_t", key, (F.col("_r") - F.col("_from")).alias("_r")))


def _next_level(hist: DataFrame, keys: list[str], targets: DataFrame) -> DataFrame:
    """Within each located parent bucket, the child bucket holding the target rank."""
    cum = _cumulate(hist, keys)
    return (targets.join(cum, keys[:-1], "inner")
            .filter((F.col("_r") >= F.col("_from")) & (F.col("_r") < F.col("_upto")))
            .select("_t", *keys, (F.col("_r") - F.col("_from")).alias("_r")))


def exact_median(values: DataFrame, column: str, levels=MICROSECOND_LEVELS) -> Column:
    """The interpolated median of an integer column as a scalar-subquery Column (NULL when empty)."""
    bucketed = values.select(F.col(column).cast("long").alias("_v")).filter(F.col("_v").isNotNull())
    keys: list[str] = []
    targets = None
    for i, width in enumerate(levels):
        key = f"_b{i}"
        bucketed = bucketed.withColumn(key, F.floor(F.col("_v") / F.lit(width)).cast("long"))
        keys.append(key)
        if targets is not None:
            # Only values in the (at most two) buckets located so far are counted further.
            bucketed = bucketed.join(targets.select(*keys[:-1]).distinct(), keys[:-1], "left_semi")
        hist = bucketed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
        targets = _first_level(hist, key) if targets is None else _next_level(hist, keys, targets)
    middle = targets.select((F.col(keys[-1]) * F.lit(levels[-1])).alias("_m"))
    return middle.select(F.avg("_m")).scalar()
