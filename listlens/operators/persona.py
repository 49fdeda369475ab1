"""Audience persona from the health quiz: completion, age bands and answer distributions.

Distributions count responses as they are (no de-duplication) and sort by
count, largest first, ties by label.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from listlens.functions.numeric import round_div
from listlens.operators.audience import subscriber_overview
from listlens.settings import DEFAULT_AS_OF

# Age bands: label and inclusive lower bound (the first band also takes anything lower).
AGE_BANDS = [("Under 35", None), ("35–44", 35), ("45–54", 45), ("55–64", 55), ("65–74", 65), ("75+", 75)]
OBESE_ANSWERS = ["1", "true", "yes", "y"]
NOT_OBESE_ANSWERS = ["0", "false", "no", "n"]


def _or_unknown(c: Column) -> Column:
    return F.coalesce(F.nullif(c, F.lit("")), F.lit("Unknown"))


def _distribution(quiz: DataFrame, label: Column, n: int | None = None) -> DataFrame:
    out = (quiz.groupBy(label.alias("label")).agg(F.count(F.lit(1)).alias("cnt"))
           .orderBy(F.desc("cnt"), F.asc("label")))
    return out.limit(n) if n is not None else out


def quiz_kpis(quiz: DataFrame, subscribers: DataFrame, as_of=DEFAULT_AS_OF, counts: DataFrame | None = None) -> DataFrame:
    """Completed responses, their mean age, and the subscriber list's quiz-taker counts.

    counts: as for subscriber_overview.
    """
    done = quiz.filter(F.col("longevity_score").isNotNull()).agg(
        F.count(F.lit(1)).alias("completed"),
        F.sum("age").alias("_age_sum"), F.count("age").alias("_age_n"))
    takers = subscriber_overview(subscribers, as_of, counts).select(F.struct(
        "quiz_takers", "fitness_quiz_takers", "menu_quiz_takers")).scalar()
    return done.select(
        "completed", round_div("_age_sum", "_age_n", 1).alias("avg_age"),
        *[takers.getField(c).alias(c) for c in ("quiz_takers", "fitness_quiz_takers", "menu_quiz_takers")])


def age_distribution(quiz: DataFrame) -> DataFrame:
    """Responses per age band, in age order."""
    age = F.col("age")
    band = F.when(age < AGE_BANDS[1][1], F.lit(AGE_BANDS[0][0]))
    for (lbl, lo), (_, hi) in zip(AGE_BANDS[1:-1], AGE_BANDS[2:]):
        band = band.when(age < hi, F.lit(lbl))
    band = band.otherwise(F.lit(AGE_BANDS[-1][0]))
    return (quiz.filter(age.isNotNull())
            .groupBy(band.alias("label")).agg(F.count(F.lit(1)).alias("cnt"), F.min("age").alias("_lo"))
            .orderBy("_lo").drop("_lo"))


def gender_distribution(quiz: DataFrame) -> DataFrame:
    return _distribution(quiz, _or_unknown(F.col("gender")))


def exercise_distribution(quiz: DataFrame, n: int = 8) -> DataFrame:
    """Merged general, male and female exercise answers: the first given one."""
    answer = F.coalesce(*[F.nullif(F.col(c), F.lit(""))
                          for c in ("exercise_freq", "exercise_freq_male", "exercise_freq_female")],
                        F.lit("Unknown"))
    return _distribution(quiz, answer, n)


def sleep_distribution(quiz: DataFrame) -> DataFrame:
    return _distribution(quiz, _or_unknown(F.col("sleep_hours")))


def education_distribution(quiz: DataFrame, n: int = 12) -> DataFrame:
    return _distribution(quiz, _or_unknown(F.col("education_level")), n)


def marital_distribution(quiz: DataFrame, n: int = 12) -> DataFrame:
    return _distribution(quiz, _or_unknown(F.col("marital_status")), n)


def obesity_distribution(quiz: DataFrame) -> DataFrame:
    """Yes/no spellings normalised to 'Obese' / 'Not Obese'; other answers kept as given."""
    v = F.col("is_obese")
    label = (F.when(v.isNull(), F.lit("Unknown"))
             .when(F.lower(v).isin(OBESE_ANSWERS), F.lit("Obese"))
             .when(F.lower(v).isin(NOT_OBESE_ANSWERS), F.lit("Not Obese"))
             .otherwise(v))
    return _distribution(quiz, label)
