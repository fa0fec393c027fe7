"""How likely each active listener is to stop listening."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HORIZON = dt.timedelta(days=90)
# How many earlier dates, one horizon apart, the model learns from.
PAST_DATES = 8
REGULARIZATION = 0.05
FEATURES = ["silence", "silence_in_gaps", "tenure", "active_days", "trend", "recent_days"]


def listener_days(plays: DataFrame) -> DataFrame:
    """(listener_id, first_at, last_at) per listener and UTC day with a play: all that the model looks at."""
    return (plays.groupBy("listener_id", F.to_date("played_at").alias("day"))
            .agg(F.min("played_at").alias("first_at"), F.max("played_at").alias("last_at")))


def habits_at(days: DataFrame, dates: list[dt.datetime]) -> DataFrame:
    """The habits of every listener active in the horizon before each date, from plays before it.

    ``dates`` must be midnights. ``stopped`` tells whether ``days`` has no play in the horizon after the date.
    Counts and times are logarithms; ``silence_in_gaps`` sets the time since the last play against the listener's usual pause.
    """
    at = F.explode(F.array(*[F.lit(d).cast("timestamp") for d in dates]))
    day_length = 86_400e6

    def age(column: str):
        return (F.unix_micros("at") - F.unix_micros(column)) / day_length

    horizon = HORIZON.days
    before, recent = F.col("last_age") > 0, F.col("last_age").between(0, horizon) & (F.col("last_age") > 0)
    seen = days.select("*", at.alias("at")).select("listener_id", "at", age("first_at").alias("first_age"), age("last_at").alias("last_age"))
    habits = seen.where(F.col("first_age") > -horizon).groupBy("listener_id", "at").agg(
        F.min(F.when(before, F.col("last_age"))).alias("quiet"), F.max("first_age").alias("known"),
        F.count_if(before).alias("days"), F.count_if(recent).alias("days_90"), F.count_if(recent & (F.col("last_age") <= horizon / 3)).alias("days_30"),
        (F.count_if(F.col("last_age") <= 0) == 0).alias("stopped"))
    pause = (F.col("known") - F.col("quiet")) / F.col("days")
    return habits.where("days_90 > 0").select(
        "listener_id", "at", "stopped", F.log1p("quiet").alias("silence"), F.log((F.col("quiet") + 1) / (pause + 1)).alias("silence_in_gaps"),
        F.log1p("known").alias("tenure"), F.log1p("days").alias("active_days"),
        (F.col("days_30") / F.col("days_90")).alias("trend"), F.log1p("days_90").alias("recent_days"))


def churn_risk(plays: DataFrame, date: dt.datetime) -> DataFrame:
    """(listener_id, risk): how likely each listener active before ``date`` is to stop within the horizon after it.

    A logistic regression learns from earlier dates, for which ``plays`` tells who stopped. ``date`` is a
    midnight, and ``plays`` holds what was known then. While the past has only
    one outcome, or none, every listener has the same risk: the share that stopped, with one of each outcome added.
    """
    days = listener_days(plays.where(F.col("played_at") < F.lit(date).cast("timestamp")))
    past = habits_at(days, [date - k * HORIZON for k in range(1, PAST_DATES + 1)])
    now = habits_at(days, [date])
    stopped, total = past.agg(F.count_if("stopped"), F.count(F.lit(1))).first()
    if stopped in (0, total):
        return now.select("listener_id", F.lit((stopped + 1) / (total + 2)).alias("risk"))
    vectors = VectorAssembler(inputCols=FEATURES, outputCol="features")
    model = (LogisticRegression(regParam=REGULARIZATION, labelCol="label")
             .fit(vectors.transform(past.withColumn("label", F.col("stopped").cast("double")))))
    return model.transform(vectors.transform(now)).select("listener_id", vector_to_array("probability")[1].alias("risk"))


def listener_churn(known: DataFrame, plays: DataFrame, date: dt.datetime) -> DataFrame:
    """The risk of every active listener as judged at ``date``, and whether they did stop.

    ``known`` holds the plays known at ``date``; ``plays`` all plays known since, which only ``stopped`` is read from.
    """
    start, end = (F.lit(d).cast("timestamp") for d in (date, date + HORIZON))
    stayed = plays.where((F.col("played_at") >= start) & (F.col("played_at") < end)).select("listener_id").distinct()
    return (churn_risk(known, date).join(stayed.withColumn("stayed", F.lit(True)), "listener_id", "left")
            .select("listener_id", "risk", F.col("stayed").isNull().alias("stopped")))
