"""Rules of the play-table build, on made-up feed responses."""

import datetime as dt

from playstats.operators.items import album_cover_urls, rejected_feed_items, track_artist_names
from playstats.operators.plays import play_history_build
from tests.builders import feed, item, payload, track, ts


def _plays(spark, rows):
    return {(r.listener_id, r.played_at): r for r in play_history_build(feed(spark, rows)).collect()}


def test_latest_snapshot_wins_and_spellings_of_one_instant_collapse(spark):
    rows = [
        (1, 7, "2024-01-01T11:00:00", payload([item("2024-01-01T10:00:00.000Z", track(name="One"))])),
        (2, 7, "2024-02-01T11:00:00", payload([item("2024-01-01T10:00:00Z", track(name="One (Live)")),
                                                item("2024-01-01T10:00:00.000+00:00", track(name="Dup"))])),
    ]
    plays = _plays(spark, rows)
    assert len(plays) == 1
    only = next(iter(plays.values()))
    assert only.track_name == "One (Live)"          # newest snapshot, earliest position
    assert only.ingested_at == ts("2024-02-01T11:00:00").replace(tzinfo=None)


def test_equal_collection_time_breaks_on_larger_snapshot_id(spark):
    rows = [
        (5, 7, "2024-01-01T11:00:00", payload([item("2024-01-01T10:00:00Z", track(name="from5"))])),
        (9, 7, "2024-01-01T11:00:00", payload([item("2024-01-01T10:00:00Z", track(name="from9"))])),
    ]
    assert [p.track_name for p in _plays(spark, rows).values()] == ["from9"]


def test_listeners_playing_at_the_same_instant_stay_apart(spark):
    rows = [(1, 7, "2024-01-01T11:00:00", payload([item("2024-01-01T10:00:00Z")])),
            (2, 8, "2024-01-01T11:00:00", payload([item("2024-01-01T10:00:00Z")]))]
    assert len(_plays(spark, rows)) == 2


def test_repeated_landings_count_once(spark):
    p = payload([item("2024-01-01T10:00:00Z")])
    rows = [(1, 7, "2024-01-01T11:00:00", p), (1, 7, "2024-01-01T11:00:00", p)]
    assert len(_plays(spark, rows)) == 1


def test_typed_columns(spark):
    null_track = {"played_at": "2024-01-01T10:10:00Z", "track": None, "context": None}
    rows = [(1, 7, "2024-01-01T11:00:00", payload([
        item("2024-01-01T10:00:00Z", track(duration="123", explicit="true")),
        item("2024-01-01T10:05:00Z", track(duration="", explicit="maybe")),
        null_track,
    ]))]
    by_time = {p.played_at.minute: p for p in _plays(spark, rows).values()}
    assert by_time[0].duration_ms == 123 and by_time[0].explicit is True
    assert by_time[5].duration_ms is None and by_time[5].explicit is None
    assert by_time[10].track_id is None and by_time[10].artist_names is None
    assert by_time[10].context_uri is None


def test_rejected_items_have_reasons(spark):
    rows = [(1, 7, "2024-01-01T11:00:00", payload([
        item(None), item("2025-02-24T906:36:04.790Z"), item("2024-01-01 10:00:00"),
        item("2024-01-01T10:00:00Z", track(duration="x")), item("2024-01-01T10:01:00Z")]))]
    rejected = {r.position: r.reason for r in rejected_feed_items(feed(spark, rows)).collect()}
    assert rejected == {0: "missing_played_at", 1: "bad_played_at", 2: "bad_played_at",
                        3: "bad_duration"}
    assert len(_plays(spark, rows)) == 1


def test_invalid_json_yields_nothing(spark):
    good = payload([item("2024-01-01T10:00:00Z")])
    rows = [(1, 7, "2024-01-01T11:00:00", good[:-20]), (2, 7, "2024-01-01T11:00:00", '{"error": 1}')]
    assert play_history_build(feed(spark, rows)).count() == 0


def test_artist_names_sorted_binary_with_repeats_and_nulls(spark):
    # made-up names; composed and decomposed accents sort apart in binary order
    names = (("a1", "Zed"), None, ("a2", None), ("a3", "amy"), ("a4", "Amy"), ("a1", "Zed"),
             ("a5", "Émile"), ("a6", "Émile"))
    rows = [(1, 7, "2024-01-01T11:00:00", payload([item("2024-01-01T10:00:00Z", track(artists=names)),
                                                    item("2024-01-01T10:01:00Z", track(artists=()))]))]
    got = {r.position: r.artist_names for r in track_artist_names(feed(spark, rows)).collect()}
    assert got[0] == "Amy, Émile, Zed, Zed, amy, Émile"
    assert got[1] is None


def test_album_cover_is_tallest_first_listed_missing_heights_last(spark):
    imgs = [{"url": "n.jpg", "height": None}, {"url": "a.jpg", "height": 640},
            {"url": "b.jpg", "height": 640}, {"url": "c.jpg", "height": 300}]
    rows = [(1, 7, "2024-01-01T11:00:00", payload([
        item("2024-01-01T10:00:00Z", track(images=imgs)),
        item("2024-01-01T10:01:00Z", track(images=[])),
        item("2024-01-01T10:02:00Z", track(images=[{"url": "only-null.jpg", "height": None}]))]))]
    got = {r.position: r.album_cover_url for r in album_cover_urls(feed(spark, rows)).collect()}
    assert got == {0: "a.jpg", 1: None, 2: "only-null.jpg"}


def test_calendar_boundary_microseconds(spark):
    rows = [(1, 7, "2025-01-02T00:00:00", payload([item("2024-12-31T23:59:59.999Z"),
                                                    item("2025-01-01T00:00:00.000Z")]))]
    dates = sorted(p.played_at for p in _plays(spark, rows).values())
    assert dates[0].date() == dt.date(2024, 12, 31) and dates[1].date() == dt.date(2025, 1, 1)
