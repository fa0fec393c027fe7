"""Listening sessions: runs of plays without a long gap."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstats.functions.time import MS_PER_MINUTE

SESSION_GAP = dt.timedelta(minutes=30)


def _is_long(earlier: Column, later: Column, gap: dt.timedelta) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier) >= gap // dt.timedelta(microseconds=1)


def plays_in_sessions(plays: DataFrame, columns: Sequence[str], gap: dt.timedelta = SESSION_GAP) -> DataFrame:
    """Each play's listener, ``played_at`` and ``columns``, with the start of its session as ``started_at``.

    A play ``gap`` or more after the previous one starts a new session. Plays are first split within each listener's UTC days, so that a heavy
    listener's history is sorted in many tasks. A second pass over one row per
    listener and day joins the sessions that run past midnight.
    """
    in_day = Window.partitionBy("listener_id", "day").orderBy("played_at")
    previous = F.lag("played_at").over(in_day)
    starts = F.when(previous.isNull() | _is_long(previous, F.col("played_at"), gap), F.col("played_at"))
    parts = (plays.select("listener_id", "played_at", *columns, F.to_date("played_at").alias("day"))
             .withColumn("start", starts)
             .withColumn("part", F.max("start").over(in_day)).drop("start"))

    by_day = Window.partitionBy("listener_id").orderBy("day")
    days = parts.groupBy("listener_id", "day").agg(
        F.min("played_at").alias("first"), F.max("played_at").alias("last"), F.max("part").alias("last_part"))
    days = days.withColumn("goes_on", F.coalesce(~_is_long(F.lag("last").over(by_day), F.col("first"), gap), F.lit(False)))
    opened = F.when(~F.col("goes_on") | (F.col("last_part") > F.col("first")), F.col("last_part"))
    carried = (days.withColumn("opened", opened)
               .withColumn("session", F.max("opened").over(by_day.rowsBetween(Window.unboundedPreceding, -1)))
               .where("goes_on").select("listener_id", "day", F.col("first").alias("part"), "session"))

    return parts.join(carried, ["listener_id", "day", "part"], "left").select(
        "listener_id", "played_at", *columns, F.coalesce("session", "part").alias("started_at"))


def listener_sessions(plays: DataFrame, gap: dt.timedelta = SESSION_GAP) -> DataFrame:
    """One row per session, with its plays, distinct tracks and minutes."""
    return (plays_in_sessions(plays, ["track_id", "duration_ms"], gap).groupBy("listener_id", "started_at")
            .agg(F.max("played_at").alias("ended_at"), F.count(F.lit(1)).alias("play_count"),
                 F.countDistinct("track_id").alias("distinct_track_count"),
                 (F.sum("duration_ms") / MS_PER_MINUTE).alias("total_minutes")))
