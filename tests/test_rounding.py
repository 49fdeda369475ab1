"""Exact half-away-from-zero rounding agrees with Python's decimal arithmetic on many random ratios."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from listlens.functions.numeric import pct, round_div

pairs = st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(0, 10**9)), min_size=1, max_size=300)


def _expected(n: int, d: int, scale: int, num_scale: int = 0):
    if d == 0:
        return None
    q = (Decimal(n) / Decimal(10 ** num_scale)) / (Decimal(d) / Decimal(10 ** num_scale))
    return float(q.quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP))


@settings(max_examples=5, deadline=None)
@given(pairs, st.integers(0, 4))
def test_round_div_matches_decimal(spark, rows, scale):
    df = spark.createDataFrame(rows, "n long, d long")
    got = df.select("n", "d", round_div("n", "d", scale, when_zero=None).alias("r"),
                    round_div(F.col("n"), F.col("d"), scale, when_zero=None).alias("c")).collect()
    for r in got:
        assert r.r == _expected(r.n, r.d, scale), (r.n, r.d, scale)
        assert r.c == r.r


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 10**7), st.integers(0, 10**7)), min_size=1, max_size=300))
def test_percentages_match_decimal(spark, rows):
    df = spark.createDataFrame(rows, "n long, d long")
    for r in df.select("n", "d", pct("n", "d", 1).alias("p")).collect():
        want = 0.0 if r.d == 0 else _expected(100 * r.n, r.d, 1)
        assert r.p == want, (r.n, r.d)


def test_rate_means_with_decimal_inputs(spark):
    # Sums of six-decimal rates over counts, rounded to two decimals, including exact halves.
    rows = [(Decimal("100.005000"), 2), (Decimal("0.015000"), 1), (Decimal("-0.015000"), 1),
            (Decimal("33.335000"), 1), (Decimal("1.000001"), 3)]
    df = spark.createDataFrame(rows, "s decimal(22,6), n long")
    got = [r.m for r in df.select(round_div("s", "n", 2, num_scale=6).alias("m")).collect()]
    want = [float((s / n).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)) for s, n in rows]
    assert got == want
