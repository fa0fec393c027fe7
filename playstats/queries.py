"""Named queries over a folder of landed tables.

Each function takes a session and the folder holding ``feed_snapshots``,
``artist_responses`` and ``artists`` (one Parquet table each), and returns a
DataFrame. Fixed dates (``NOW``, ``TODAY`` ...) are the reporting parameters
these reports are run with; the operators underneath take them as arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstats.operators import affinity, artist_dim, completeness, genre_repair, items as item_ops, sessions, skips, windows
from playstats.operators.attribution import primary_artist_plays, primary_genre_plays
from playstats.operators.measures import track_play_measures as track_measures
from playstats.operators.plays import keep_winners, play_candidates
from playstats.operators.plays import play_history_build as build_plays
from playstats.operators.plays import plays_after_cursor as after_cursor
from playstats.plans import churn, dashboard, engagement, erasure, jobs, mart_sync as syncing, marts, publish, quality, scheduled
from playstats.schemas import ARTIST_COLUMNS, PLAY_COLUMNS, STORED_SNAPSHOT_COLUMNS
from playstats.session import fresh_dir, materialize, use_utc
from playstats.sources import play_store
from playstats.sources import feed
from playstats.sources.artist_lookups import parse_artist_responses as parse_lookups
from playstats.sources.tables import LandedTables

UTC = dt.timezone.utc
NOW = dt.datetime(2026, 7, 1, tzinfo=UTC)
TODAY = dt.date(2026, 6, 15)
FROM_DATE = dt.date(2026, 1, 1)
CHART_DAYS = 90
SECOND_RUN_FROM = dt.datetime(2026, 1, 1, tzinfo=UTC)


def _tables(spark: SparkSession, folder: str) -> LandedTables:
    use_utc(spark)
    return LandedTables(spark, folder)


def _plays(spark: SparkSession, folder: str) -> DataFrame:
    """The play table built lazily, for queries that read it once."""
    return build_plays(_tables(spark, folder).feed_snapshots)


def _shared_plays(spark: SparkSession, folder: str) -> DataFrame:
    """The play table written once, for queries whose plans read it several times."""
    return materialize(build_plays(_tables(spark, folder).feed_snapshots), "plays")


def _listeners(t: LandedTables) -> DataFrame:
    return t.feed_snapshots.select("listener_id").distinct()


# --- ingest and staging -------------------------------------------------------

def snapshot_parse_status(spark, folder):
    return feed.snapshot_parse_status(_tables(spark, folder).feed_snapshots)


def duplicate_landings(spark, folder):
    return feed.duplicate_landings(_tables(spark, folder).feed_snapshots)


def stored_snapshots(spark, folder):
    return feed.storable_snapshots(_tables(spark, folder).feed_snapshots)


def latest_cursor(spark, folder):
    return feed.latest_cursor(_tables(spark, folder).feed_snapshots)


def feed_items(spark, folder):
    return item_ops.feed_items(_tables(spark, folder).feed_snapshots)


def rejected_feed_items(spark, folder):
    return item_ops.rejected_feed_items(_tables(spark, folder).feed_snapshots)


def track_artist_names(spark, folder):
    return item_ops.track_artist_names(_tables(spark, folder).feed_snapshots)


def album_cover_urls(spark, folder):
    return item_ops.album_cover_urls(_tables(spark, folder).feed_snapshots)


def play_history(spark, folder):
    return _plays(spark, folder)


def plays_after_cursor(spark, folder):
    t = _tables(spark, folder)
    return after_cursor(build_plays(t.feed_snapshots), feed.latest_cursor(t.feed_snapshots))


# --- artist dimension ---------------------------------------------------------

def artist_catalogue(spark, folder):
    return parse_lookups(_tables(spark, folder).artist_responses)


def lead_artist_ids(spark, folder):
    t = _tables(spark, folder)
    return artist_dim.lead_artist_ids(t.feed_snapshots)


def new_artist_ids(spark, folder):
    t = _tables(spark, folder)
    return artist_dim.new_artist_ids(artist_dim.lead_artist_ids(t.feed_snapshots), t.artists)


def unresolved_artist_ids(spark, folder):
    t = _tables(spark, folder)
    new_ids = artist_dim.new_artist_ids(artist_dim.lead_artist_ids(t.feed_snapshots), t.artists)
    return artist_dim.unresolved_artist_ids(new_ids, parse_lookups(t.artist_responses))


def upsert_artists(spark, folder):
    t = _tables(spark, folder)
    updates = parse_lookups(t.artist_responses)
    return artist_dim.upsert_artists(t.artists, updates, NOW)


def artist_enrichment(spark, folder):
    t = _tables(spark, folder)
    table, _ = artist_dim.enrich_new_artists(t.feed_snapshots, t.artists,
                                             parse_lookups(t.artist_responses), NOW)
    return table


def history_artists(spark, folder):
    return artist_dim.history_artists(_tables(spark, folder).feed_snapshots)


def artists_missing_metadata(spark, folder):
    return artist_dim.artists_missing_metadata(_tables(spark, folder).artists)


def backfill_plan(spark, folder):
    t = _tables(spark, folder)
    return artist_dim.backfill_plan(artist_dim.history_artists(t.feed_snapshots), t.artists)


def backfill_summary(spark, folder):
    t = _tables(spark, folder)
    plan = artist_dim.backfill_plan(artist_dim.history_artists(t.feed_snapshots), t.artists)
    return artist_dim.backfill_summary(plan, parse_lookups(t.artist_responses))


def artist_backfill(spark, folder):
    t = _tables(spark, folder)
    plan = artist_dim.backfill_plan(artist_dim.history_artists(t.feed_snapshots), t.artists)
    return artist_dim.apply_backfill(plan, parse_lookups(t.artist_responses), t.artists, NOW)


def artist_dimension_drift(spark, folder):
    t = _tables(spark, folder)
    return artist_dim.dimension_drift(t.artists, parse_lookups(t.artist_responses))


# --- shared analytic operators -----------------------------------------------

def primary_artists(spark, folder):
    return primary_artist_plays(_plays(spark, folder)).select(
        "listener_id", "played_at", "artist_name", "duration_ms")


def primary_genres(spark, folder):
    t = _tables(spark, folder)
    return primary_genre_plays(build_plays(t.feed_snapshots), t.artists)


def latest_track_metadata(spark, folder):
    return marts.latest_track_metadata_mart(_plays(spark, folder))


def trailing_window_plays(spark, folder):
    return windows.trailing_window_plays(_shared_plays(spark, folder))


def calendar_period_plays(spark, folder):
    return windows.calendar_period_plays(_plays(spark, folder))


def track_play_measures(spark, folder):
    return track_measures(_plays(spark, folder))


def top_tracks_all_time(spark, folder):
    return marts.top_tracks_all_time(track_measures(_plays(spark, folder)), n=10)


# --- marts --------------------------------------------------------------------

def recent_tracks(spark, folder):
    return marts.recent_tracks(_plays(spark, folder))


def daily_listening_totals(spark, folder):
    return marts.daily_listening_totals(_plays(spark, folder))


def listening_totals_windows(spark, folder):
    return marts.listening_totals_windows(_shared_plays(spark, folder))


def approx_listening_totals_windows(spark, folder):
    return marts.approx_listening_totals_windows(_shared_plays(spark, folder))


def top_tracks_rolling(spark, folder):
    return marts.top_tracks_rolling(_shared_plays(spark, folder))


def top_tracks_calendar(spark, folder):
    return marts.top_tracks_calendar(_shared_plays(spark, folder))


def top_artists_rolling(spark, folder):
    t = _tables(spark, folder)
    return marts.top_artists_rolling(materialize(build_plays(t.feed_snapshots), "plays"), t.artists)


def top_artists_calendar(spark, folder):
    t = _tables(spark, folder)
    return marts.top_artists_calendar(materialize(build_plays(t.feed_snapshots), "plays"), t.artists)


def top_genres_rolling(spark, folder):
    t = _tables(spark, folder)
    return marts.top_genres_rolling(materialize(build_plays(t.feed_snapshots), "plays"), t.artists)


def top_genres_calendar(spark, folder):
    t = _tables(spark, folder)
    return marts.top_genres_calendar(materialize(build_plays(t.feed_snapshots), "plays"), t.artists)


def global_top_tracks_calendar(spark, folder):
    return marts.global_top_tracks_calendar(_shared_plays(spark, folder))


def global_top_artists_rolling(spark, folder):
    t = _tables(spark, folder)
    return marts.global_top_artists_rolling(materialize(build_plays(t.feed_snapshots), "plays"), t.artists)


def global_daily_totals(spark, folder):
    return marts.global_daily_totals(_plays(spark, folder))


def approx_global_daily_distinct(spark, folder):
    return marts.approx_global_daily_distinct(_plays(spark, folder))


def listener_sessions(spark, folder):
    return sessions.listener_sessions(_shared_plays(spark, folder))


def similar_artists(spark, folder):
    """Per artist, the artists most often heard in the same sessions."""
    return affinity.similar_artists(_shared_plays(spark, folder))


def artist_recommendations(spark, folder):
    """Per listener, artists they have never played that go with those they play."""
    plays = _shared_plays(spark, folder)
    return affinity.artist_recommendations(plays, affinity.similar_artists(plays))


def yearly_recap(spark, folder):
    """Each listener's year in review."""
    return engagement.yearly_recap(_shared_plays(spark, folder), _tables(spark, folder).artists)


def listener_retention(spark, folder):
    """How many listeners of each cohort are still active in later months."""
    return engagement.listener_retention(_shared_plays(spark, folder))


def track_skip_rates(spark, folder):
    """Per track, how often it is cut short."""
    return skips.track_skip_rates(_shared_plays(spark, folder))


def artist_genre_repair(spark, folder):
    """A genre for every played artist that has none."""
    t = _tables(spark, folder)
    plays = materialize(build_plays(t.feed_snapshots), "plays")
    return genre_repair.artist_genre_repair(plays, t.artists, parse_lookups(t.artist_responses), affinity.similar_artists(plays))


def listener_churn(spark, folder):
    """Who was likely to stop listening at the start of 2026, and who did."""
    t = _tables(spark, folder)
    known = t.feed_snapshots.where(F.col("collected_at") < F.lit(SECOND_RUN_FROM).cast("timestamp"))
    return churn.listener_churn(materialize(build_plays(known), "known-plays"), build_plays(t.feed_snapshots), SECOND_RUN_FROM)


# --- dashboard ----------------------------------------------------------------

def recent_page(spark, folder):
    return dashboard.recent_page(marts.recent_tracks(_plays(spark, folder)))


def rolling_leaderboard(spark, folder):
    return dashboard.rolling_leaderboard(marts.top_tracks_rolling(_shared_plays(spark, folder)))


def calendar_leaderboard(spark, folder):
    return dashboard.calendar_leaderboard(marts.top_tracks_calendar(_shared_plays(spark, folder)))


def totals_for_window(spark, folder):
    return dashboard.totals_for_window(marts.listening_totals_windows(_shared_plays(spark, folder)))


def all_time_kpis(spark, folder):
    t = _tables(spark, folder)
    totals = marts.listening_totals_windows(materialize(build_plays(t.feed_snapshots), "plays"))
    return dashboard.all_time_kpis(totals, _listeners(t))


def daily_totals_range(spark, folder):
    daily = marts.daily_listening_totals(_plays(spark, folder))
    return dashboard.daily_totals_range(daily, FROM_DATE)


def daily_minutes_series(spark, folder):
    daily = marts.daily_listening_totals(_shared_plays(spark, folder))
    return dashboard.daily_minutes_series(daily, TODAY, CHART_DAYS)


def today_minutes(spark, folder):
    t = _tables(spark, folder)
    daily = marts.daily_listening_totals(build_plays(t.feed_snapshots))
    return dashboard.today_minutes(daily, _listeners(t), TODAY)


def leaderboard_labels(spark, folder):
    t = _tables(spark, folder)
    board = marts.top_genres_rolling(materialize(build_plays(t.feed_snapshots), "plays"), t.artists)
    return dashboard.leaderboard_labels(board)


# --- quality ------------------------------------------------------------------

def play_null_report(spark, folder):
    return quality.play_null_report(_plays(spark, folder))


def duplicate_play_keys(spark, folder):
    return quality.duplicate_keys(_plays(spark, folder), ["listener_id", "played_at"])


def source_freshness(spark, folder):
    stored = feed.storable_snapshots(_tables(spark, folder).feed_snapshots, distinct=False)
    return quality.source_freshness(stored, NOW)


def reconcile_plays(spark, folder):
    t = _tables(spark, folder)
    return quality.reconcile_plays(item_ops.explode_items(t.feed_snapshots),
                                   build_plays(t.feed_snapshots))


def warehouse_validation(spark, folder):
    t = _tables(spark, folder)
    return quality.warehouse_validation(item_ops.explode_items(t.feed_snapshots),
                                        build_plays(t.feed_snapshots))


def warehouse_tests(spark, folder):
    t = _tables(spark, folder)
    plays = materialize(build_plays(t.feed_snapshots), "plays")
    return quality.column_assertions({"play_history_build": plays, **publish.build_marts(plays, t.artists)})


def plays_lost_to_late_landing(spark, folder):
    """Plays that hourly loads miss because their response landed too late."""
    return completeness.plays_lost_to_late_landing(_tables(spark, folder).feed_snapshots)


def feed_gaps(spark, folder):
    """Polls that did not reach back to the plays already known."""
    return completeness.feed_gaps(_tables(spark, folder).feed_snapshots)


# --- jobs that write tables (each into a fresh folder under the scratch root) --

def feed_snapshot_ingest(spark, folder):
    t = _tables(spark, folder)
    root = fresh_dir(spark, "snapshot-ingest")
    jobs.ingest_snapshots(t.feed_snapshots, f"{root}/snapshots", f"{root}/quarantine")
    return jobs.read_stored_snapshots(spark, f"{root}/snapshots").select(*STORED_SNAPSHOT_COLUMNS)


def play_history_build(spark, folder):
    t = _tables(spark, folder)
    root = fresh_dir(spark, "play-build")
    jobs.build_play_table(t.feed_snapshots, f"{root}/plays", f"{root}/rejects")
    return play_store.read_plays(spark, f"{root}/plays").select(*PLAY_COLUMNS)


def upsert_artists_job(spark, folder):
    t = _tables(spark, folder)
    root = fresh_dir(spark, "artist-upsert")
    jobs.upsert_artist_lookups(t.artists, parse_lookups(t.artist_responses), NOW, f"{root}/artists")
    return spark.read.parquet(f"{root}/artists").select(*ARTIST_COLUMNS)


def artist_enrichment_on_ingest(spark, folder):
    t = _tables(spark, folder)
    root = fresh_dir(spark, "artist-enrichment")
    stored = feed.storable_snapshots(t.feed_snapshots, distinct=False)
    jobs.enrich_artists(stored, t.artists, parse_lookups(t.artist_responses), NOW,
                        f"{root}/artists", f"{root}/unresolved")
    return spark.read.parquet(f"{root}/artists").select(*ARTIST_COLUMNS)


def artist_metadata_backfill(spark, folder):
    t = _tables(spark, folder)
    root = fresh_dir(spark, "artist-backfill")
    jobs.backfill_artists(t.feed_snapshots, t.artists, parse_lookups(t.artist_responses), NOW,
                          f"{root}/artists", f"{root}/plan", f"{root}/summary")
    return spark.read.parquet(f"{root}/artists").select(*ARTIST_COLUMNS)


def _written_plays(spark, t: LandedTables, root: str) -> DataFrame:
    """Build and write the play table, then read it back (cuts the lineage)."""
    jobs.build_play_table(t.feed_snapshots, f"{root}/plays", f"{root}/rejects")
    return play_store.read_plays(spark, f"{root}/plays").select(*PLAY_COLUMNS)


def mart_refresh(spark, folder):
    t = _tables(spark, folder)
    root = fresh_dir(spark, "mart-refresh")
    plays = _written_plays(spark, t, root)
    return publish.refresh_marts(plays, t.artists, f"{root}/marts", "analytics")


def dashboard_refresh(spark, folder):
    t = _tables(spark, folder)
    root = fresh_dir(spark, "dashboard-refresh")
    plays = _written_plays(spark, t, root)
    summary = publish.refresh_marts(plays, t.artists, f"{root}/marts", "analytics")
    published = {r["table"]: spark.table(r["qualified_name"]) for r in summary.collect()}
    reads = publish.dashboard_reads(published, _listeners(t), TODAY, FROM_DATE, CHART_DAYS)
    return publish.publish_views(spark, reads, f"{root}/reads", "dashboard",
                                  {name: f"Dashboard read: {name}" for name in reads})


def scheduled_run(spark, folder):
    """The recurring run, once over all responses collected before 2026 and once over those since."""
    t = _tables(spark, folder)
    root = fresh_dir(spark, "scheduled-run")
    scheduled.create_store(t.artists, root)
    since = F.col("collected_at") >= F.lit(SECOND_RUN_FROM).cast("timestamp")
    first, second = (scheduled.run(t.feed_snapshots.where(received), parse_lookups(t.artist_responses), root, "analytics", NOW)
                     for received in (~since, since))
    columns = ["run", "table_name", "row_count", "failed_assertions"]
    return first.withColumn("run", F.lit(1)).select(columns).union(second.withColumn("run", F.lit(2)).select(columns))


def mart_sync(spark, folder):
    """Bring a copy of the marts from the start of 2026 up to date, and count what changed."""
    t = _tables(spark, folder)
    root = fresh_dir(spark, "mart-sync")
    candidates = materialize(play_candidates(t.feed_snapshots), "play-candidates")
    known = candidates.where(F.col("ingested_at") < F.lit(SECOND_RUN_FROM).cast("timestamp"))
    before, after = (publish.build_marts(materialize(keep_winners(c).select(*PLAY_COLUMNS), "plays"), t.artists) for c in (known, candidates))
    publish.publish_views(spark, before, root, "website", publish.MART_DESCRIPTIONS)
    return syncing.sync_marts(after, root, "website")


def listener_erasure(spark, folder):
    """Erase every tenth listener id from a full store, and count each table's rows before and after."""
    t = _tables(spark, folder)
    root = fresh_dir(spark, "listener-erasure")
    scheduled.load(t.feed_snapshots, root)
    erasure.publish_reports(t.artists, root, "reports")
    before = {name: table.count() for name, table in erasure.tables(spark, root, "reports").items()}
    erasure.erase_listeners(_listeners(t).where("listener_id % 10 = 0"), t.artists, root, "reports", marts_current=True)
    after = erasure.tables(spark, root, "reports")
    return spark.createDataFrame([(name, n, after[name].count()) for name, n in before.items()],
                                 "table_name STRING, rows_before BIGINT, rows_after BIGINT")
