"""Exact ratios rounded half away from zero.

Ratios are computed on exact decimals so the result does not depend on
binary floating point or on the order of a distributed sum:
round(n / d, s) = sign(n) * ((2*|n|*10^s + d) div (2*d)) / 10^s for d > 0,
where div is Spark's exact integral division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT = "decimal(38,0)"


def col_of(x) -> Column:
    if isinstance(x, Column):
        return x
    if isinstance(x, str):
        return F.expr(x)
    return F.lit(x)


def _sql_text(x) -> str | None:
    """SQL text of a column name or number; None for a Column expression."""
    if isinstance(x, str):
        return x
    if isinstance(x, (int, float)) and not isinstance(x, bool):
        return repr(x)
    return None


def round_div(num, den, scale: int, *, num_scale: int = 0, when_zero=0.0,
              result_type: str = "double") -> Column:
    """round(num / den, scale), half away from zero, computed exactly.

    num and den are column names, SQL expressions or Columns; they may carry up
    to num_scale decimals (rates, money).  den must be non-negative, and the
    rounded result times 10^scale must fit in a long (true of every ratio
    reported here).  Gives when_zero (a value, or None for NULL) when den is 0
    or NULL.  Text inputs become one parsed SQL expression, which is much
    cheaper to build than a tree of Column calls.
    """
    kind = f"decimal(38,{num_scale})"
    num_sql, den_sql = _sql_text(num), _sql_text(den)
    if num_sql is not None and den_sql is not None:
        n, d = f"CAST(({num_sql}) AS {kind})", f"CAST(({den_sql}) AS {kind})"
        q = f"((abs({n}) * {2 * 10 ** scale} + {d}) div ({d} * 2))"
        signed = f"(CASE WHEN {n} < 0 THEN -{q} ELSE {q} END)"
        if result_type == "double":
            value = f"{signed} / {float(10 ** scale)}"
        else:
            value = f"CAST({signed} AS decimal(38,0)) / {10 ** scale}"
        zero = "NULL" if when_zero is None else repr(when_zero)
        return F.expr(f"CASE WHEN {d} IS NULL OR {d} = 0 THEN CAST({zero} AS {result_type}) "
                      f"ELSE CAST({value} AS {result_type}) END")
    n, d = col_of(num).cast(kind), col_of(den).cast(kind)
    q = F.call_function("div", F.abs(n) * F.lit(2 * 10 ** scale) + d, d * F.lit(2))
    signed = F.when(n < 0, -q).otherwise(q)
    if result_type == "double":
        value = signed / F.lit(float(10 ** scale))
    else:
        value = (signed.cast(_INT) / F.lit(10 ** scale)).cast(result_type)
    return F.when(d.isNull() | (d == 0), F.lit(when_zero).cast(result_type)).otherwise(value)


def pct(num, den, scale: int = 1, *, when_zero=0.0) -> Column:
    """100 * num / den rounded half away from zero to `scale` decimals (num an integer)."""
    num_sql = _sql_text(num)
    if num_sql is not None and _sql_text(den) is not None:
        return round_div(f"CAST(({num_sql}) AS decimal(38,0)) * 100", den, scale, when_zero=when_zero)
    return round_div(col_of(num).cast(_INT) * F.lit(100), den, scale, when_zero=when_zero)


def mean_rate(total, count, scale: int = 2, *, when_zero=None) -> Column:
    """Plain mean of decimal(12,6) percentages from their sum and count."""
    return round_div(total, count, scale, num_scale=6, when_zero=when_zero)
