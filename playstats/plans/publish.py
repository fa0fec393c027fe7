"""Publishing marts and dashboard reads as views with descriptions."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstats.plans import dashboard, marts, quality
from playstats.session import materialize

# Table descriptions of the nine marts.
MART_DESCRIPTIONS = {
    "recent_tracks": "Each listener's 50 most recent plays with their day and minutes.",
    "daily_listening_totals": "Per listener and UTC day: plays, distinct tracks and time listened.",
    "listening_totals_windows": "Per listener and trailing window: plays, distinct tracks and "
                                "artists, time listened, first and last play.",
    "top_tracks_rolling": "Per listener and trailing window: the 50 most played tracks.",
    "top_tracks_calendar": "Per listener, month and year: the 50 most played tracks.",
    "top_artists_rolling": "Per listener and trailing window: the 50 most played primary artists.",
    "top_artists_calendar": "Per listener, month and year: the 50 most played primary artists.",
    "top_genres_rolling": "Per listener and trailing window: the 50 most played primary genres.",
    "top_genres_calendar": "Per listener, month and year: the 50 most played primary genres.",
}

# Column descriptions, shared by every view that has the column.
COLUMN_DESCRIPTIONS = {
    "listener_id": "Account whose feed the plays come from.",
    "played_at": "End of the play (UTC).",
    "played_at_date": "Midnight UTC of the play's day.",
    "track_id": "Track identifier.",
    "track_name": "Track title as delivered.",
    "artist_names": "Credited artist names, alphabetical, joined by ', ' (one name in artist charts).",
    "album_name": "Album title.",
    "album_cover_url": "URL of the tallest album image.",
    "duration_ms": "Track length in milliseconds.",
    "duration_minutes": "Track length in minutes.",
    "explicit": "Whether the track is marked explicit.",
    "context_uri": "Playlist, album or artist the play started from.",
    "ingested_at": "Collection time of the response the play came from.",
    "play_date": "UTC date of the plays.",
    "play_count": "Number of plays.",
    "distinct_track_count": "Number of distinct track ids.",
    "distinct_artist_count": "Number of distinct primary artists.",
    "total_minutes": "Summed track length in minutes.",
    "total_hours": "Summed track length in hours.",
    "total_days": "Summed track length in days.",
    "total_duration_ms": "Summed track length in milliseconds.",
    "first_played_at": "Earliest play in the window.",
    "last_played_at": "Latest play in the group.",
    "window_key": "Trailing window: 7d, 30d, 90d, 180d, 365d or all_time.",
    "window_label": "Display label of the window.",
    "period_type": "month or year.",
    "period_start": "First instant of the period (UTC).",
    "period_label": "yyyy-MM or yyyy.",
    "rank": "Chart position, from 1.",
    "image_url": "URL of the artist's largest image.",
    "genre": "Primary genre as stored.",
}


def _sql_text(text: str) -> str:
    return text.replace("\\", "\\\\").replace("'", "\\'")


def _view_columns(df: DataFrame) -> str:
    known = {name: COLUMN_DESCRIPTIONS.get(name, "") for name in df.columns}
    return ", ".join(f"`{name}`" + (f" COMMENT '{_sql_text(text)}'" if text else "") for name, text in known.items())


def publish_views(spark: SparkSession, tables: dict[str, DataFrame], root: str,
                  database: str, descriptions: dict[str, str]) -> DataFrame:
    """Publish each table as a view in ``database``, with its own and its columns' descriptions.

    The rows are written to a new folder under ``root`` first, and then the view is
    switched to it, so readers see either the old version or the new one.
    Old versions stay, for readers still at work on them. Returns one row per table with its row count.
    """
    db_path = _sql_text(os.path.join(root, f"_{database}.db"))
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{db_path}'")
    out = []
    for name, df in tables.items():
        path = os.path.join(root, name, f"version-{uuid.uuid4().hex[:12]}")
        df.write.parquet(path)
        full = f"`{database}`.`{name}`"
        spark.sql(f"CREATE OR REPLACE VIEW {full} ({_view_columns(df)}) COMMENT '{_sql_text(descriptions.get(name, name))}' "
                  f"AS SELECT * FROM parquet.`{path}`")
        out.append((name, f"{database}.{name}", spark.table(full).count(), descriptions.get(name, "")))
    return spark.createDataFrame(out, "table STRING, qualified_name STRING, row_count BIGINT, "
                                      "description STRING")


def build_marts(plays: DataFrame, artists: DataFrame, share: bool = True) -> dict[str, DataFrame]:
    """The nine marts over a play table and the artist dimension.

    The artist and genre charts share their measures per artist, which are computed once and
    stored in the scratch folder. With ``share=False`` no such copy is left there.
    """
    by_window = materialize(marts.artists_by_window(plays), "artists-by-window") if share else None
    by_period = materialize(marts.artists_by_period(plays), "artists-by-period") if share else None
    return {
        "recent_tracks": marts.recent_tracks(plays),
        "daily_listening_totals": marts.daily_listening_totals(plays),
        "listening_totals_windows": marts.listening_totals_windows(plays),
        "top_tracks_rolling": marts.top_tracks_rolling(plays),
        "top_tracks_calendar": marts.top_tracks_calendar(plays),
        "top_artists_rolling": marts.top_artists_rolling(plays, artists, measures=by_window),
        "top_artists_calendar": marts.top_artists_calendar(plays, artists, measures=by_period),
        "top_genres_rolling": marts.top_genres_rolling(plays, artists, measures=by_window),
        "top_genres_calendar": marts.top_genres_calendar(plays, artists, measures=by_period),
    }


def refresh_marts(plays: DataFrame, artists: DataFrame, root: str, database: str) -> DataFrame:
    """Publish the nine marts, then run the column assertions on what was published.

    The outcome of every assertion is published beside them as ``mart_checks``.
    Returns the published tables, each with its row count and ``failed_checks``.
    """
    spark = plays.sparkSession
    summary = publish_views(spark, build_marts(plays, artists), root, database, MART_DESCRIPTIONS)
    published = {r["table"]: spark.table(r["qualified_name"]) for r in summary.collect()}
    checks = quality.column_assertions({"play_history_build": plays, **published})
    publish_views(spark, {"mart_checks": checks}, root, database,
                   {"mart_checks": "Column assertions on the published marts, with their failures"})
    failed = (spark.table(f"`{database}`.`mart_checks`").groupBy(F.col("model").alias("table"))
              .agg(F.count_if(~F.col("passed")).alias("failed_checks")))
    return summary.join(failed, "table", "left").na.fill(0, ["failed_checks"])


def dashboard_reads(published: dict[str, DataFrame], listeners: DataFrame,
                    today: dt.date, from_date: dt.date, days: int = 90) -> dict[str, DataFrame]:
    """Every card's read for every listener, from published marts."""
    return {
        "recent_page": dashboard.recent_page(published["recent_tracks"]),
        "top_tracks_card": dashboard.rolling_leaderboard(published["top_tracks_rolling"], "30d", 5),
        "top_artists_card": dashboard.rolling_leaderboard(
            published["top_artists_rolling"], "30d", 5, ["artist_names", "image_url", "play_count"]),
        "top_genres_card": dashboard.leaderboard_labels(
            dashboard.rolling_leaderboard(published["top_genres_rolling"], "all_time", 5,
                                          ["window_key", "genre", "play_count"])),
        "monthly_tracks": dashboard.calendar_leaderboard(published["top_tracks_calendar"]),
        "window_totals": dashboard.totals_for_window(published["listening_totals_windows"]),
        "kpis": dashboard.all_time_kpis(published["listening_totals_windows"], listeners),
        "daily_totals": dashboard.daily_totals_range(published["daily_listening_totals"], from_date),
        "daily_minutes_chart": dashboard.daily_minutes_series(
            published["daily_listening_totals"], today, days),
        "today_minutes": dashboard.today_minutes(published["daily_listening_totals"], listeners, today),
    }
