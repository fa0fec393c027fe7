"""Spark queries against the DuckDB reference SQL on the shared tables."""

import os

import pytest

import playstats.queries as q
from playstats.reference_sql import reference_sql
from tests.compare import diff, duck_rows, spark_rows

QUERIES = {
    "play_history_build": q.play_history,
    "rejected_feed_items": q.rejected_feed_items,
    "feed_items": q.feed_items,
    "snapshot_parse_status": q.snapshot_parse_status,
    "latest_cursor": q.latest_cursor,
    "daily_listening_totals": q.daily_listening_totals,
    "listening_totals_windows": q.listening_totals_windows,
    "top_tracks_rolling": q.top_tracks_rolling,
    "top_artists_rolling": q.top_artists_rolling,
    "top_genres_calendar": q.top_genres_calendar,
    "global_daily_totals": q.global_daily_totals,
    "recent_tracks": q.recent_tracks,
    "track_play_measures": q.track_play_measures,
    "rank_top_n": q.top_tracks_all_time,
    "latest_track_metadata": q.latest_track_metadata,
    "primary_artist_plays": q.primary_artists,
    "primary_genre_plays": q.primary_genres,
    "trailing_window_plays": q.trailing_window_plays,
    "calendar_period_plays": q.calendar_period_plays,
    "top_tracks_calendar": q.top_tracks_calendar,
    "top_artists_calendar": q.top_artists_calendar,
    "top_genres_rolling": q.top_genres_rolling,
    "global_top_tracks_calendar": q.global_top_tracks_calendar,
    "global_top_artists_rolling": q.global_top_artists_rolling,
    "play_null_report": q.play_null_report,
    "history_artists": q.history_artists,
    "lead_artist_ids": q.lead_artist_ids,
    "duplicate_landings": q.duplicate_landings,
    "reconcile_plays": q.reconcile_plays,
    "rolling_leaderboard": q.rolling_leaderboard,
    "calendar_leaderboard": q.calendar_leaderboard,
    "totals_for_window": q.totals_for_window,
    "daily_totals_range": q.daily_totals_range,
    "recent_page": q.recent_page,
    "all_time_kpis": q.all_time_kpis,
    "today_minutes": q.today_minutes,
    "daily_minutes_series": q.daily_minutes_series,
    "duplicate_play_keys": q.duplicate_play_keys,
    "source_freshness": q.source_freshness,
    "warehouse_validation": q.warehouse_validation,
    "album_cover_urls": q.album_cover_urls,
    "track_artist_names": q.track_artist_names,
    "plays_after_cursor": q.plays_after_cursor,
    "feed_snapshot_ingest": q.feed_snapshot_ingest,
    "parse_artist_responses": q.artist_catalogue,
    "new_artist_ids": q.new_artist_ids,
    "unresolved_artist_ids": q.unresolved_artist_ids,
    "artist_enrichment_on_ingest": q.artist_enrichment_on_ingest,
    "upsert_artists": q.upsert_artists_job,
    "backfill_plan": q.backfill_plan,
    "backfill_summary": q.backfill_summary,
    "artist_metadata_backfill": q.artist_metadata_backfill,
    "artists_missing_metadata": q.artists_missing_metadata,
    "listener_sessions": q.listener_sessions,
    "similar_artists": q.similar_artists,
    "artist_recommendations": q.artist_recommendations,
    "yearly_recap": q.yearly_recap,
    "feed_gaps": q.feed_gaps,
    "listener_retention": q.listener_retention,
}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_reference_sql(spark, data_dir, scale, name):
    folder = os.path.join(data_dir, scale)
    df = QUERIES[name](spark, folder)
    got = spark_rows(df, df.columns)
    want = duck_rows(folder, reference_sql()[name], df.columns)
    only_spark, only_duck = diff(got, want)
    assert not only_spark and not only_duck, (only_spark, only_duck)
