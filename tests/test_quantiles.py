"""The distributed exact median equals a brute-force median of the same values."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from listlens.functions.quantiles import exact_median


@pytest.mark.parametrize("n", [1, 2, 3, 10, 1001, 4000])
def test_exact_median_matches_sorting(spark, n):
    rng = random.Random(n)
    day = 86_400_000_000
    values = [rng.randint(-3 * day, 400 * day) for _ in range(n)]
    values += values[: n // 3]  # repeated values
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v long")
    got = spark.range(1).select(exact_median(df, "v").alias("m")).first().m
    ordered = sorted(values)
    k = len(ordered)
    assert got == (ordered[(k - 1) // 2] + ordered[k // 2]) / 2


def test_exact_median_of_nothing_is_null(spark):
    df = spark.createDataFrame([(None,)], "v long").filter(F.col("v").isNotNull())
    assert spark.range(1).select(exact_median(df, "v").alias("m")).first().m is None
