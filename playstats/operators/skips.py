"""Plays that were cut short, told from when the listener's previous play ended."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstats.functions.time import MS_PER_MINUTE

MICROS_PER_MS = 1000


def with_previous_play(plays: DataFrame) -> DataFrame:
    """Add ``previous_at``, when the same listener's play before this one ended (null for the first).

    Plays are put in order within each UTC day, and only one row per day is put in order
    over a listener's whole history, so a heavy listener is spread over many tasks.
    """
    day = F.to_date("played_at").alias("day")
    days = plays.groupBy("listener_id", day).agg(F.max("played_at").alias("last"))
    by_day = Window.partitionBy("listener_id").orderBy("day")
    earlier_days = days.select("listener_id", "day", F.lag("last").over(by_day).alias("before_today"))
    in_day = Window.partitionBy("listener_id", "day").orderBy("played_at")
    return (plays.select("*", day).withColumn("today", F.lag("played_at").over(in_day))
            .join(earlier_days, ["listener_id", "day"])
            .withColumn("previous_at", F.coalesce("today", "before_today")).drop("day", "today", "before_today"))


def track_skip_rates(plays: DataFrame) -> DataFrame:
    """Per track id: how many plays were cut short, and the minutes counted and really heard.

    ``played_at`` is when a play ended, so it can't have lasted longer than the time since
    the play before. A play is skipped if that time is shorter than the track. First
    plays and tracks without a length above 0 can't be judged; they only
    help to name the track, which is done by its latest play.
    """
    ordered = with_previous_play(plays.select("listener_id", "played_at", "track_id", "track_name", "duration_ms"))
    length = F.col("duration_ms").cast("bigint") * MICROS_PER_MS
    since = F.unix_micros("played_at") - F.unix_micros("previous_at")
    judged = F.col("previous_at").isNotNull() & (F.col("duration_ms") > 0)
    # Of plays that ended together, the smallest listener_id's comes last in this order.
    latest = F.struct("played_at", F.bitwise_not("listener_id"))
    totals = (ordered.where(F.col("track_id").isNotNull())
              .select("track_id", "track_name", latest.alias("latest"), F.when(judged, length).alias("length"), F.when(judged, since).alias("since"))
              .groupBy("track_id").agg(
                  F.max_by("track_name", "latest").alias("track_name"), F.count("length").alias("judged_plays"),
                  F.count_if(F.col("since") < F.col("length")).alias("skipped_plays"),
                  F.sum("length").alias("counted"), F.sum(F.least("length", "since")).alias("heard"))
              .where("judged_plays > 0"))
    minute = MS_PER_MINUTE * MICROS_PER_MS
    return totals.select("track_id", "track_name", "judged_plays", "skipped_plays", (F.col("skipped_plays") / F.col("judged_plays")).alias("skip_rate"),
                         (F.col("counted") / minute).alias("counted_minutes"), (F.col("heard") / minute).alias("heard_minutes"))
