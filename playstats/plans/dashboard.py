"""Dashboard reads: what each card fetches, shaped per listener.

Each read keeps ``listener_id`` in every key and ordering partition and
numbers its rows with ``position`` where order is the point.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstats.functions.text import capitalise_words, initial
from playstats.functions.time import round_half_up

BY = ["listener_id"]


def _numbered(df: DataFrame, order, name: str = "position") -> DataFrame:
    w = Window.partitionBy(*BY).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def recent_page(recent: DataFrame, limit: int = 50, page: int = 0, size: int = 10) -> DataFrame:
    """One page of a listener's recent plays; missing artists read 'Unknown'."""
    first, last = page * size + 1, min(page * size + size, limit)
    numbered = _numbered(recent, [F.col("played_at").desc()], "_n")
    return (numbered.where((F.col("_n") >= first) & (F.col("_n") <= last))
            .select(*BY, (F.col("_n") - page * size).alias("position"), "played_at", "track_name",
                    F.coalesce("artist_names", F.lit("Unknown")).alias("artist_names"),
                    "album_name", "album_cover_url", "duration_minutes"))


# Columns the track cards show.
TRACK_CARD = ["track_id", "track_name", "artist_names", "album_cover_url", "play_count", "total_minutes"]
TRACK_LIST = ["track_id", "track_name", "play_count"]


def rolling_leaderboard(board: DataFrame, window_key: str = "30d", n: int = 5,
                        columns: list[str] | None = None) -> DataFrame:
    """One window of a rolling chart (tracks, artists or genres), top ``n`` in rank order.

    ``columns`` picks the chart columns to show after the rank (the track
    card's by default).
    """
    shown = TRACK_CARD if columns is None else columns
    return (board.where((F.col("window_key") == window_key) & (F.col("rank") <= n))
            .select(*BY, "rank", *shown))


def calendar_leaderboard(board: DataFrame, period_type: str = "month", limit: int = 50,
                         columns: list[str] | None = None) -> DataFrame:
    """A calendar chart newest period first, then rank; the limit spans periods."""
    shown = TRACK_LIST if columns is None else columns
    rows = board.where(F.col("period_type") == period_type)
    numbered = _numbered(rows, [F.col("period_start").desc(), F.col("rank").asc()])
    return (numbered.where(F.col("position") <= limit)
            .select(*BY, "position", "period_start", "period_label", "rank", *shown))


def totals_for_window(totals: DataFrame, window_key: str | None = None) -> DataFrame:
    """A listener's window totals in binary key order (all_time last)."""
    rows = totals if window_key is None else totals.where(F.col("window_key") == window_key)
    numbered = _numbered(rows, [F.col("window_key").asc()])
    return numbered.select(*BY, "position", "window_key", "play_count", "distinct_track_count",
                           "distinct_artist_count", "total_minutes")


def all_time_kpis(totals: DataFrame, listeners: DataFrame) -> DataFrame:
    """Minutes (rounded half up), plays and distinct artists of all time; 0 when unknown."""
    all_time = totals.where(F.col("window_key") == "all_time")
    joined = listeners.join(all_time, BY, "left")
    return joined.select(
        *BY,
        F.coalesce(round_half_up(F.col("total_minutes")).cast("bigint"), F.lit(0)).alias("total_minutes"),
        F.coalesce(F.col("play_count"), F.lit(0)).cast("bigint").alias("total_songs"),
        F.coalesce(F.col("distinct_artist_count"), F.lit(0)).cast("bigint").alias("total_artists"))


def daily_totals_range(daily: DataFrame, from_date: dt.date | None = None) -> DataFrame:
    """Daily rows from ``from_date`` (inclusive), oldest first."""
    rows = daily if from_date is None else daily.where(F.col("play_date") >= F.lit(from_date))
    numbered = _numbered(rows, [F.col("play_date").asc()])
    return numbered.select(*BY, "position", "play_date", "play_count", "total_minutes")


def daily_minutes_series(daily: DataFrame, today: dt.date, days: int = 90) -> DataFrame:
    """Gap-free minutes per day for ``days`` days ending at max(today, last play date).

    Today is moved to the end of the series, so future-dated rows put it out of
    date order and a today before the range adds one row. Minutes are rounded
    half up to two decimals; days without a row are 0.
    """
    today_col = F.lit(today).cast("date")
    ends = daily.groupBy(*BY).agg(F.max("play_date").alias("last_date"))
    end = F.greatest(today_col, F.col("last_date"))
    span = F.sequence(F.date_sub(end, days - 1), end)
    dates = F.concat(F.filter(span, lambda d: d != today_col), F.array(today_col))
    spine = ends.select(*BY, F.posexplode(dates).alias("pos", "play_date"))
    minutes = daily.select(*BY, "play_date", "total_minutes")
    joined = spine.join(minutes, [*BY, "play_date"], "left")
    return joined.select(*BY, (F.col("pos") + 1).alias("position"), "play_date",
                         F.coalesce(round_half_up(F.col("total_minutes"), 2), F.lit(0.0)).alias("minutes"))


def today_minutes(daily: DataFrame, listeners: DataFrame, today: dt.date) -> DataFrame:
    """Today's rounded minutes: 0 on a quiet day, NULL for a listener with no data."""
    per = daily.groupBy(*BY).agg(
        F.max(F.when(F.col("play_date") == F.lit(today).cast("date"),
                     round_half_up(F.col("total_minutes"), 2))).alias("today"),
        F.lit(True).alias("has_rows"))
    joined = listeners.join(per, BY, "left")
    return joined.select(*BY, F.when(F.col("has_rows"), F.coalesce("today", F.lit(0.0)))
                         .alias("minutes"))


def leaderboard_labels(board: DataFrame, window_key: str = "all_time") -> DataFrame:
    """Genre card labels: capitalised words and an initial, with fallbacks."""
    rows = board.where(F.col("window_key") == window_key)
    genre = F.col("genre")
    empty = F.coalesce(genre, F.lit("")) == ""
    return rows.select(*BY, "rank", "genre",
                       F.when(empty, F.lit("Unknown")).otherwise(capitalise_words(genre)).alias("label"),
                       F.when(empty, F.lit("?")).otherwise(initial(genre)).alias("initial"),
                       "play_count")
