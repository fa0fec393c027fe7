"""Listening sessions, dimension drift, and how payload text and durations are judged."""

import datetime as dt

import pytest

from playstats.operators.artist_dim import dimension_drift
from playstats.operators.items import rejected_feed_items
from playstats.operators.plays import play_history_build
from playstats.operators.sessions import listener_sessions
from playstats.plans import publish
from playstats.sources.feed import snapshot_parse_status
from tests.builders import artists, feed, item, payload, track, ts

PLAYS = "listener_id BIGINT, played_at TIMESTAMP, track_id STRING, duration_ms INT"


def test_sessions_split_at_thirty_minutes_and_cross_midnight(spark):
    plays = spark.createDataFrame([
        (1, ts("2024-01-01T23:00:00"), "a", 60000),
        (1, ts("2024-01-01T23:30:00"), "a", 60000),      # exactly 30 minutes: a new session
        (1, ts("2024-01-01T23:59:59"), "b", None),
        (1, ts("2024-01-02T00:10:00"), "a", 120000),     # goes on past midnight
        (1, ts("2024-01-02T09:00:00"), None, None),
        (2, ts("2024-01-02T00:10:00"), "a", 30000)], PLAYS)
    got = {(r.listener_id, r.started_at): tuple(r)[2:] for r in listener_sessions(plays).collect()}
    at = lambda text: dt.datetime.fromisoformat(text)
    assert got == {
        (1, at("2024-01-01T23:00:00")): (at("2024-01-01T23:00:00"), 1, 1, 1.0),
        (1, at("2024-01-01T23:30:00")): (at("2024-01-02T00:10:00"), 3, 2, 3.0),
        (1, at("2024-01-02T09:00:00")): (at("2024-01-02T09:00:00"), 1, 0, None),
        (2, at("2024-01-02T00:10:00")): (at("2024-01-02T00:10:00"), 1, 1, 0.5)}


def test_a_session_may_last_for_days(spark):
    start = ts("2024-01-01T22:00:00")
    plays = spark.createDataFrame([(1, start + dt.timedelta(minutes=20 * i), "a", 1) for i in range(200)], PLAYS)
    (only,) = listener_sessions(plays).collect()
    assert (only.started_at, only.play_count) == (start.replace(tzinfo=None), 200)


def test_drift_lists_rows_that_differ_from_the_latest_lookup(spark):
    stored = artists(spark, [("same", "A", "i", [], 5), ("name", "B", "i", [], 5),
                             ("image", "C", None, [], 5), ("unknown", "D", "i", [], 5)])
    latest = spark.createDataFrame(
        [("same", "A", "i", 5, ts("2024-01-01T00:00:00")), ("name", "B ", "i", None, ts("2024-01-01T00:00:00")),
         ("image", "C", "i", 5, ts("2024-01-01T00:00:00"))],
        "artist_id STRING, artist_name STRING, image_url STRING, popularity INT, fetched_at TIMESTAMP")
    got = {r.artist_id: (r.name_differs, r.popularity_differs, r.image_differs)
           for r in dimension_drift(stored, latest).collect()}
    assert got == {"name": (True, True, False), "image": (False, False, True)}


@pytest.mark.parametrize("text, status", [
    ('{"items": []}', "empty"), (' {"items": []}\n', "empty"), ("[1, 2]", "error"), ("3", "error"),
    ('{"items": null}', "error"), ("", "invalid"), ("{'items': []}", "invalid"),
    ('{"items": []} more', "invalid"), ('{"items": []}{"items": []}', "invalid"),
    ('{"items": []},{"items": []}', "invalid"), ('{"items": []}}', "invalid"), ('{"items": [NaN]}', "invalid"),
    ('{"items": [],}', "invalid"), ('{"items": []},"a":1', "invalid"), ('{"items": [', "invalid")])
def test_payload_text_is_valid_only_as_one_whole_json_value(spark, text, status):
    (row,) = snapshot_parse_status(feed(spark, [(1, 7, "2024-01-01T00:00:00", text)])).collect()
    assert row.status == status


def test_only_text_durations_can_be_rejected(spark):
    durations = [180000, 180000.0, 1.5, "90", "", None, True, "x", "1.5"]
    items = [item(f"2024-01-01T10:00:0{i}Z", track(duration=d)) for i, d in enumerate(durations)]
    snapshots = feed(spark, [(1, 7, "2024-01-01T11:00:00", payload(items))])
    plays = play_history_build(snapshots).orderBy("played_at").collect()
    assert [p.duration_ms for p in plays] == [180000, 180000, 1, 90, None, None, None]
    assert sorted(r.position for r in rejected_feed_items(snapshots).collect()) == [7, 8]


def test_refresh_reports_a_bad_mart(spark, tmp_path):
    lost = item("2024-01-01T10:00:00Z", {**track(), "id": None})
    plays = play_history_build(feed(spark, [(1, 7, "2024-01-01T11:00:00", payload([lost]))]))
    summary = publish.refresh_marts(plays, artists(spark, [("a1", "Zed", "i", [], 5)]), str(tmp_path), "checked")
    failed = {r.table: r.failed_checks for r in summary.collect()}
    assert len(failed) == 9 and failed["recent_tracks"] == 1 and failed["daily_listening_totals"] == 0
