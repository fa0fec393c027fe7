"""Reports on how listeners' habits develop: the year in review, and retention by cohort."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstats.functions.time import MS_PER_MINUTE
from playstats.operators.attribution import primary_artist_plays
from playstats.plans import marts

YEAR = ["listener_id", "year"]


def longest_streaks(plays: DataFrame) -> DataFrame:
    """(listener_id, year, longest_streak_days): the most consecutive UTC days with a play.

    A run of days ends with the year. All its days are equally far ahead of their
    own number within the year's days of listening, which is what tells runs apart.
    """
    days = plays.select("listener_id", F.to_date("played_at").alias("day")).distinct().withColumn("year", F.year("day"))
    number = F.row_number().over(Window.partitionBy(*YEAR).orderBy("day"))
    runs = days.withColumn("run", F.date_sub("day", number)).groupBy(*YEAR, "run").agg(F.count(F.lit(1)).alias("days"))
    return runs.groupBy(*YEAR).agg(F.max("days").cast("int").alias("longest_streak_days"))


def artist_variety(plays: DataFrame) -> DataFrame:
    """(listener_id, year, distinct_artist_count, new_artist_count): artists played, and those not played in an earlier year."""
    artists = (primary_artist_plays(plays).groupBy("listener_id", "artist_name")
               .agg(F.collect_set(F.year("played_at")).alias("years")))
    by_year = artists.select("listener_id", F.array_min("years").alias("first_year"), F.explode("years").alias("year"))
    return by_year.groupBy(*YEAR).agg(F.count(F.lit(1)).alias("distinct_artist_count"),
                                      F.count_if(F.col("year") == F.col("first_year")).alias("new_artist_count"))


def _favourites(chart: DataFrame, **columns: str) -> DataFrame:
    """The first place of every yearly chart, with the given columns under new names."""
    return chart.where("period_type = 'year' and rank = 1").select(
        "listener_id", F.year("period_start").alias("year"), *[F.col(old).alias(new) for new, old in columns.items()])


def yearly_recap(plays: DataFrame, artists: DataFrame) -> DataFrame:
    """Per listener and UTC year: plays, minutes, variety, longest daily streak, and favourites.

    ``plays`` is read by several branches, so it should be a stored table.
    """
    totals = plays.groupBy("listener_id", F.year("played_at").alias("year")).agg(
        F.count(F.lit(1)).alias("play_count"), (F.sum("duration_ms") / MS_PER_MINUTE).alias("total_minutes"),
        F.count_distinct("track_id").alias("distinct_track_count"))
    parts = [artist_variety(plays), longest_streaks(plays),
             _favourites(marts.ranked_tracks_calendar(plays, n=1), top_track_id="track_id", top_track_name="track_name"),
             _favourites(marts.top_artists_calendar(plays, artists, n=1), top_artist="artist_names"),
             _favourites(marts.top_genres_calendar(plays, artists, n=1), top_genre="genre")]
    for part in parts:
        totals = totals.join(part, YEAR, "left")
    return totals.na.fill(0, ["distinct_artist_count", "new_artist_count"]).select(
        *YEAR, "play_count", "total_minutes", "distinct_track_count", "distinct_artist_count", "new_artist_count",
        "longest_streak_days", "top_track_id", "top_track_name", "top_artist", "top_genre")


def listener_retention(plays: DataFrame) -> DataFrame:
    """Per month of first play and each later month, how many of those listeners are active.

    Plays shrink to one row per listener and month before anything is joined;
    from then on there is at most one row for any two months.
    """
    month = F.trunc(F.to_date("played_at"), "month")
    active = plays.select("listener_id", month.alias("activity_month")).distinct()
    first = Window.partitionBy("listener_id")
    counts = (active.withColumn("cohort_month", F.min("activity_month").over(first))
              .groupBy("cohort_month", "activity_month").agg(F.count(F.lit(1)).alias("active_listeners")))
    last = plays.agg(F.trunc(F.to_date(F.max("played_at")), "month").alias("last_month"))
    cohorts = counts.where("cohort_month = activity_month").select("cohort_month", F.col("active_listeners").alias("cohort_size"))
    months = F.explode(F.sequence("cohort_month", "last_month", F.expr("INTERVAL 1 MONTH")))
    grid = cohorts.crossJoin(F.broadcast(last)).select("cohort_month", "cohort_size", months.alias("activity_month"))
    filled = grid.join(counts, ["cohort_month", "activity_month"], "left").na.fill(0, ["active_listeners"])
    return filled.select("cohort_month", "activity_month",
                         F.months_between("activity_month", "cohort_month").cast("int").alias("months_since"),
                         "cohort_size", "active_listeners", (F.col("active_listeners") / F.col("cohort_size")).alias("retention"))
