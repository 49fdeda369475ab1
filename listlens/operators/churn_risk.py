"""The risk that a subscriber leaves within the next days, learned from those who left before."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listlens.operators.prepare import clean_clicks, with_lifecycle
from listlens.settings import DEFAULT_AS_OF, as_date
from listlens.sources.storage import run_folder

#: A model learns from so many periods before its score date.
PERIODS = 6
#: Clicks of so many days before a date count as recent.
RECENT_DAYS = 90
FEATURES = ["tenure", "recent_clicks", "silence"]


def _states(subscribers: DataFrame, clicks: DataFrame, dates: list[dt.date], days: int) -> DataFrame:
    """Each subscriber at each date: on the list, what was known before it, and whether they left in the days after.

    tenure: time since joining; recent_clicks; silence: time since the last click, or since
    joining. All on a logarithmic scale, as what happens early tells most.
    """
    clean = clean_clicks(clicks)
    known = clean.groupBy("email_key").agg(F.array(*[
        F.struct(F.lit(d).alias("date"), F.max(F.when(F.col("click_date") < F.lit(d), F.col("click_date"))).alias("last_click"),
                 F.count_if((F.col("click_date") < F.lit(d)) & (F.col("click_date") >= F.lit(d - dt.timedelta(days=RECENT_DAYS)))).alias("n")) for d in dates]).alias("clicks"))
    people = with_lifecycle(subscribers).select(
        "email", "email_key", "state", F.to_date("joined_at").alias("joined"), F.to_date("churned_at").alias("left_on"), "joined_at",
        F.explode(F.array(*[F.lit(d) for d in dates])).alias("date")).where("joined < date and (left_on is null or left_on >= date)")
    return people.join(known, "email_key", "left").withColumn("own", F.expr("filter(clicks, c -> c.date = date)[0]")).select(
        "date", "email", F.expr("coalesce(state = 'Active', false) or left_on is not null").alias("listed"),
        F.expr(f"coalesce(left_on < date_add(date, {days}), false)").alias("leaves"),
        F.expr("ln(1 + timestampdiff(SECOND, joined_at, cast(date as timestamp_ntz)) / 86400D)").alias("tenure"),
        F.expr("ln(1D + coalesce(own.n, 0))").alias("recent_clicks"),
        F.expr("ln(1D + datediff(date, greatest(joined, own.last_click)))").alias("silence"))


def churn_risk(subscribers: DataFrame, clicks: DataFrame, as_of=DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Everyone on the list at as_of, and at `days` before it as a back-test, with their risk of leaving within `days`.

    Returns score_date, email, has_left (NULL at as_of, as the future isn't known) and risk.
    A logistic regression for each score date learns from who left in the PERIODS periods
    before that date, so it sees nothing later. Of people whose state has no date (bounced,
    deleted) it isn't known when they went, so they count as having stayed.
    """
    as_of = as_date(as_of)
    dates = [as_of - dt.timedelta(days=days * i) for i in range(PERIODS + 2)]
    path = run_folder(subscribers.sparkSession, "subscriber-states")
    VectorAssembler(inputCols=FEATURES, outputCol="features").transform(_states(subscribers, clicks, dates, days)).write.parquet(path)
    states = subscribers.sparkSession.read.parquet(path)
    # One who left and one who stayed, both of next to no weight, so that there is always something to learn from.
    prior = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        subscribers.sparkSession.sql("select 0D as tenure, 0D as recent_clicks, 0D as silence, explode(array(0D, 1D)) as label, 1e-3D as weight"))

    def scored(date: dt.date) -> DataFrame:
        past = states.where((F.col("date") < F.lit(date)) & (F.col("date") >= F.lit(date - dt.timedelta(days=days * PERIODS))))
        examples = past.select("features", F.col("leaves").cast("double").alias("label"), F.lit(1.0).alias("weight")).unionByName(prior.select("features", "label", "weight"))
        model = LogisticRegression(weightCol="weight", regParam=1e-4, maxIter=50).fit(examples)
        return model.transform(states.where((F.col("date") == F.lit(date)) & F.col("listed"))).select(
            F.col("date").alias("score_date"), "email", F.when(F.lit(date < as_of), F.col("leaves")).alias("has_left"), vector_to_array("probability")[1].alias("risk"))

    return scored(dates[0]).unionByName(scored(dates[1]))
