"""Mart, dashboard and check rules on small made-up play tables."""

import datetime as dt

from pyspark.sql import functions as F

from playstats.functions.time import round_half_up
from playstats.operators.ordering import number_rows
from playstats.plans import dashboard, marts, quality
from playstats.plans.publish import build_marts
from playstats.schemas import PLAY_COLUMNS
from tests.builders import artists, ts

PLAY_DDL = ("listener_id BIGINT, played_at TIMESTAMP, track_id STRING, track_name STRING, "
            "artist_names STRING, album_name STRING, album_cover_url STRING, duration_ms INT, "
            "explicit BOOLEAN, context_uri STRING, ingested_at TIMESTAMP")


def plays(spark, rows, listener=1):
    """rows: (played_at text, track_id, track_name, artist_names, duration_ms)."""
    data = [(listener, ts(r[0]), r[1], r[2], r[3], "Album", f"{r[1]}.jpg", r[4], False, None,
             ts(r[0])) for r in rows]
    return spark.createDataFrame(data, PLAY_DDL).select(*PLAY_COLUMNS)


# The small history the chart rules are checked on (one listener).
HISTORY = [
    ("2024-01-01T10:00:00", "t1", "One (Live)", "Zed", 120000),
    ("2024-01-25T09:59:59.999", "t1", "One", "Zed", 120000),
    ("2024-01-25T10:00:00", "t2", "Two", "Amy, Zed", 180000),
    ("2024-02-01T09:00:00", "t1", "One", "Zed", 120000),
    ("2024-02-01T10:00:00", "t3", "Three", "Rex, The Band", 60000),
]
DIMENSION = [("a1", "Zed", "z.jpg", ["rock", "pop"], 70), ("a2", "Amy", None, ["jazz"], 50),
             ("a3", "Rex, The Band", "r.jpg", ["rap"], 60)]


def test_daily_totals(spark):
    got = {r.play_date: (r.play_count, r.distinct_track_count, r.total_minutes)
           for r in marts.daily_listening_totals(plays(spark, HISTORY)).collect()}
    assert got == {dt.date(2024, 1, 1): (1, 1, 2.0), dt.date(2024, 1, 25): (2, 2, 5.0),
                   dt.date(2024, 2, 1): (2, 2, 3.0)}


def test_window_totals_inclusive_lower_bound(spark):
    got = {r.window_key: (r.play_count, r.distinct_track_count, r.distinct_artist_count, r.total_minutes)
           for r in marts.listening_totals_windows(plays(spark, HISTORY)).collect()}
    # the 7-day window starts exactly at 2024-01-25T10:00:00 (the anchor minus 7 days)
    assert got["7d"] == (3, 3, 3, 6.0)
    assert got["30d"] == (4, 3, 3, 8.0)
    for key in ("90d", "180d", "365d", "all_time"):
        assert got[key] == (5, 3, 3, 10.0)


def test_top_tracks_group_by_name_and_take_latest_metadata(spark):
    board = marts.top_tracks_rolling(plays(spark, HISTORY)).where("window_key = 'all_time'")
    got = [(r.rank, r.track_id, r.track_name, r.play_count) for r in board.orderBy("rank").collect()]
    assert got == [(1, "t1", "One", 2), (2, "t2", "Two", 1), (3, "t1", "One (Live)", 1),
                   (4, "t3", "Three", 1)]


def test_null_duration_group_ranks_first_on_equal_counts(spark):
    rows = [("2024-01-01T10:00:00", "t1", "A", "Zed", 100000),
            ("2024-01-01T11:00:00", "t2", "B", "Zed", None)]
    board = marts.top_tracks_rolling(plays(spark, rows)).where("window_key = 'all_time'")
    assert [r.track_id for r in board.orderBy("rank").collect()] == ["t2", "t1"]


def test_ties_keep_the_smallest_ids(spark):
    rows = [("2024-01-01T10:%02d:00" % i, "t%02d" % i, "Same", "Zed", 1000) for i in range(55)]
    board = marts.top_tracks_rolling(plays(spark, rows)).where("window_key = 'all_time'")
    kept = sorted(r.track_id for r in board.collect())
    assert kept == ["t%02d" % i for i in range(50)]


def test_artist_and_genre_charts(spark):
    p, d = plays(spark, HISTORY), artists(spark, DIMENSION)
    art = {r.artist_names: (r.play_count, r.image_url)
           for r in marts.top_artists_rolling(p, d).where("window_key = 'all_time'").collect()}
    assert art == {"Zed": (3, "z.jpg"), "Amy": (1, None), "Rex": (1, None)}
    gen = {r.genre: r.play_count
           for r in marts.top_genres_rolling(p, d).where("window_key = 'all_time'").collect()}
    assert gen == {"rock": 3, "jazz": 1}
    months = {(r.period_label, r.artist_names): r.play_count
              for r in marts.top_artists_calendar(p, d).where("period_type = 'month'").collect()}
    assert months == {("2024-02", "Zed"): 1, ("2024-02", "Rex"): 1, ("2024-01", "Zed"): 2,
                      ("2024-01", "Amy"): 1}


def test_namesakes_give_one_row_each(spark):
    dim = artists(spark, DIMENSION + [("a9", " Zed", "z2.jpg", ["metal"], 10)])
    p = plays(spark, HISTORY)
    rows = marts.top_artists_rolling(p, dim).where("window_key = 'all_time' and artist_names = 'Zed'")
    assert sorted(r.image_url for r in rows.collect()) == ["z.jpg", "z2.jpg"]
    gen = {r.genre: r.play_count for r in marts.top_genres_rolling(p, dim)
           .where("window_key = 'all_time'").collect()}
    assert gen == {"rock": 3, "metal": 3, "jazz": 1}


def test_months_add_up_to_years(spark):
    board = marts.top_tracks_calendar(plays(spark, HISTORY))
    rows = board.collect()
    by_year = sum(r.play_count for r in rows if r.period_type == "year")
    by_month = sum(r.play_count for r in rows if r.period_type == "month")
    assert by_year == by_month == 5


def test_daily_minutes_series_puts_today_last(spark):
    daily = marts.daily_listening_totals(plays(spark, HISTORY))
    series = dashboard.daily_minutes_series(daily, dt.date(2024, 2, 2), 7).orderBy("position").collect()
    assert [r.play_date for r in series][0] == dt.date(2024, 1, 27)
    assert series[-1].play_date == dt.date(2024, 2, 2)
    assert {r.play_date: r.minutes for r in series}[dt.date(2024, 2, 1)] == 3.0
    future = dashboard.daily_minutes_series(daily, dt.date(2024, 1, 30), 7).orderBy("position").collect()
    assert future[-1].play_date == dt.date(2024, 1, 30) and len(future) == 7
    assert future[-2].play_date == dt.date(2024, 2, 1)


def test_half_up_rounding_follows_binary_doubles(spark):
    # 1.005 * 100 is just below 100.5 in binary; 2.675 * 100 rounds to exactly 267.5
    df = spark.createDataFrame([(1.005,), (2.675,), (0.125,)], "x DOUBLE")
    got = [r[0] for r in df.select(round_half_up(F.col("x"), 2)).collect()]
    assert got == [1.0, 2.68, 0.13]


def test_today_minutes_null_versus_zero(spark):
    daily = marts.daily_listening_totals(plays(spark, HISTORY))
    listeners = spark.createDataFrame([(1,), (2,)], "listener_id BIGINT")
    got = {r.listener_id: r.minutes for r in dashboard.today_minutes(daily, listeners, dt.date(2024, 3, 1)).collect()}
    assert got == {1: 0.0, 2: None}


def test_genre_labels(spark):
    board = spark.createDataFrame([(1, "all_time", 1, "uk  r&B", 3), (1, "all_time", 2, "", 2),
                                   (1, "all_time", 3, None, 1), (1, "all_time", 4, " lo-fi beats", 1),
                                   (1, "all_time", 5, "ßoul élan", 1)],
                                  "listener_id BIGINT, window_key STRING, rank BIGINT, genre STRING, play_count BIGINT")
    got = {r.rank: (r.label, r.initial) for r in dashboard.leaderboard_labels(board).collect()}
    assert got == {1: ("Uk R&B", "U"), 2: ("Unknown", "?"), 3: ("Unknown", "?"),
                   4: ("Lo-fi Beats", " "), 5: ("ßoul Élan", "ß")}


def test_freshness_thresholds(spark):
    now = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)
    stored = spark.createDataFrame(
        [(1, now - dt.timedelta(hours=3)), (2, now - dt.timedelta(hours=3, seconds=1)),
         (3, now - dt.timedelta(hours=6, seconds=1))], "listener_id BIGINT, collected_at TIMESTAMP")
    got = {r.listener_id: r.status for r in quality.source_freshness(stored, now).collect()}
    assert got == {1: "pass", 2: "warn", 3: "error"}


def test_assertions_report_failures(spark):
    p = plays(spark, HISTORY + [("2024-03-01T00:00:00", None, "Local", None, None)])
    checks = {(r.model, r.test, r.column_name): r.failures
              for r in quality.column_assertions({"play_history_build": p, **build_marts(p, artists(spark, DIMENSION))}).collect()}
    assert len(checks) == 32
    assert checks[("play_history_build", "not_null", "track_id")] == 1
    assert checks[("recent_tracks", "not_null", "track_id")] == 1
    assert sum(checks.values()) == 2


def test_number_rows_matches_a_sorted_list(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k"), F.col("id"))
    numbered = number_rows(df, [F.col("k").desc(), F.col("id").asc()])
    got = sorted((r.position, r.k) for r in numbered.collect())
    want = list(enumerate(sorted((r.k for r in df.collect()), reverse=True), start=1))
    assert got == want


def test_artist_and_genre_charts_share_their_measures(spark):
    charts = build_marts(plays(spark, [("2024-01-01T10:00:00", "t1", "One", "Zed", 1000)]), artists(spark, [("a1", "Zed", "i", ["rock"], 5)]))
    for kind in ("rolling", "calendar"):
        measures = [set(charts[f"top_{what}_{kind}"].inputFiles()) for what in ("artists", "genres")]
        assert measures[0] and measures[0] == measures[1]
