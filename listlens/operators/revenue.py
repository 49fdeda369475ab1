"""Sponsorship revenue: totals, monthly amounts, top sponsors and sponsor types.

Amounts are exact decimals; means and shares are rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from listlens.functions.keys import is_blank
from listlens.functions.numeric import round_div
from listlens.functions.periods import LABEL_MONTH
from listlens.settings import DEFAULT_AS_OF, as_date

MONEY = "decimal(18,4)"


def revenue_kpis(clean_lines: DataFrame) -> DataFrame:
    """Deals and the total, mean and largest line amount."""
    agg = clean_lines.agg(F.count(F.lit(1)).alias("deals"), F.sum("amount").alias("_total"),
                          F.max("amount").alias("_max"))
    zero = F.lit(0).cast(MONEY)
    return agg.select(
        "deals",
        F.coalesce(F.col("_total").cast(MONEY), zero).alias("total_amount"),
        round_div(F.coalesce("_total", zero), "deals", 4, num_scale=4, when_zero=0,
                  result_type=MONEY).alias("avg_amount"),
        F.coalesce(F.col("_max").cast(MONEY), zero).alias("max_amount"))


def revenue_monthly(clean_lines: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Amount and deals per issue month; the current and later months are flagged in progress."""
    as_of = as_date(as_of)
    dated = clean_lines.filter(~is_blank("issue_date")).withColumn(
        "month", F.trunc(F.to_date(F.trim("issue_date"), "yyyy-MM-dd"), "month"))
    return (dated.groupBy("month").agg(F.sum("amount").cast(MONEY).alias("line_amount"),
                                       F.count(F.lit(1)).alias("deals"))
            .select("month", F.date_format("month", LABEL_MONTH).alias("label"), "line_amount", "deals",
                    (F.col("month") >= F.lit(as_of.replace(day=1))).alias("in_progress"))
            .orderBy("month"))


def _sponsor_totals(clean_lines: DataFrame) -> DataFrame:
    return clean_lines.groupBy("sponsor").agg(F.count(F.lit(1)).alias("deals"),
                                              F.sum("amount").cast(MONEY).alias("line_amount"))


def top_sponsors(clean_lines: DataFrame, n: int = 10) -> DataFrame:
    """Sponsors with the largest total amount; display name cut after grouping."""
    order = [F.desc("line_amount"), F.asc("sponsor")]
    top = _sponsor_totals(clean_lines).orderBy(*order).limit(n)
    biggest = F.max("line_amount").over(Window.partitionBy(F.lit(1)))
    bar = F.when(biggest == 0, F.lit(0)).otherwise(
        round_div(F.col("line_amount") * 100, biggest, 0, num_scale=4))
    return (top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                       "sponsor", F.substring("sponsor", 1, 35).alias("name"), "deals", "line_amount",
                       bar.cast("int").alias("bar_width"))
            .orderBy("rank"))


def sponsor_share(clean_lines: DataFrame, n: int = 10) -> DataFrame:
    """Top sponsors with amount per deal and share of all sponsorship revenue."""
    total = clean_lines.select(F.coalesce(F.sum("amount"), F.lit(0))).scalar()
    top = top_sponsors(clean_lines, n)
    share = F.when(total == 0, F.lit(0.0)).otherwise(
        round_div(F.col("line_amount") * 100, total, 1, num_scale=4))
    return top.select("sponsor", "deals", "line_amount",
                      round_div("line_amount", "deals", 2, num_scale=4).alias("avg_per_deal"),
                      share.alias("share_pct"))


def sponsor_type_distribution(sponsor_lines: DataFrame) -> DataFrame:
    """Lines per trimmed, non-blank sponsor type, counting lines without an amount."""
    return (sponsor_lines.filter(~is_blank("sponsor_type"))
            .groupBy(F.trim("sponsor_type").alias("label")).agg(F.count(F.lit(1)).alias("cnt"))
            .orderBy(F.desc("cnt"), F.asc("label")))
