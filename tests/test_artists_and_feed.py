"""Artist dimension upkeep and feed-level reports on made-up rows."""

import datetime as dt
import json

from playstats.operators import artist_dim
from playstats.sources.artist_lookups import parse_artist_responses
from playstats.sources.feed import duplicate_landings, latest_cursor, snapshot_parse_status
from tests.builders import artists, feed, item, payload, track, ts

NOW = dt.datetime(2026, 7, 1, tzinfo=dt.timezone.utc)


def responses(spark, rows):
    return spark.createDataFrame([(r[0], ts(r[1]), json.dumps({"artists": r[2]})) for r in rows],
                                 "response_id BIGINT, fetched_at TIMESTAMP, body STRING")


def entry(aid, name, images=(), genres=None, popularity=50):
    out = {"id": aid, "name": name, "images": list(images), "popularity": popularity,
           "external_urls": {"web": f"https://open.example.org/artist/{aid}"}}
    if genres is not None:
        out["genres"] = genres
    return out


def test_catalogue_latest_lookup_wins_and_nulls_are_skipped(spark):
    rs = responses(spark, [
        (1, "2024-01-01T00:00:00", [None, entry("a1", "Zed", [{"url": "n", "height": None},
                                                               {"url": "z", "height": 0}], ["rock"])]),
        (2, "2024-02-01T00:00:00", [entry("a1", "Zed", [], None, 80), {"id": None, "name": "x"}]),
    ])
    got = {r.artist_id: r for r in parse_artist_responses(rs).collect()}
    assert set(got) == {"a1"}
    assert got["a1"].popularity == 80 and got["a1"].genres == [] and got["a1"].image_url is None
    first = parse_artist_responses(rs.where("response_id = 1")).collect()[0]
    assert first.image_url == "n"          # a missing height counts as 0; the first of equals wins


def test_upsert_overwrites_with_nulls_and_keeps_first_seen(spark):
    dim = artists(spark, [("a1", "Zed", "z.jpg", ["rock"], 70, "2024-05-01T00:00:00"),
                          ("a2", "Amy", None, ["jazz"], 50)])
    updates = spark.createDataFrame([("a1", "Zed", None, None, ["rock"], 71), ("a3", "New", None, None, [], None)],
                                    "artist_id STRING, artist_name STRING, image_url STRING, "
                                    "profile_url STRING, genres ARRAY<STRING>, popularity INT")
    got = {r.artist_id: r for r in artist_dim.upsert_artists(dim, updates, NOW).collect()}
    assert got["a1"].image_url is None and got["a1"].popularity == 71
    assert got["a1"].first_seen_at == ts("2024-05-01T00:00:00").replace(tzinfo=None)
    assert got["a1"].updated_at == NOW.replace(tzinfo=None)
    assert got["a2"].updated_at == ts("2024-01-01T00:00:00").replace(tzinfo=None)
    assert got["a3"].first_seen_at == NOW.replace(tzinfo=None)


def test_lead_ids_plan_and_summary(spark):
    snaps = feed(spark, [(1, 7, "2024-01-01T11:00:00", payload([
        item("2024-01-01T10:00:00Z", track(artists=(("a1", "Zed"), ("a2", "Amy")))),
        item("2024-01-01T10:01:00Z", track(artists=(("a3", "Rex"),))),
        item("2024-01-01T10:02:00Z", track(artists=(("a3", "Rex "),))),
        item("2024-01-01T10:03:00Z", track(artists=(None, ("a4", "Lou")))),
        item("2024-01-01T10:04:00Z", track(artists=(("", "Nobody"),)))]))])
    assert sorted(r.artist_id for r in artist_dim.lead_artist_ids(snaps).collect()) == ["a1", "a3"]
    dim = artists(spark, [("a1", "Zed", None, ["rock"], 70), ("a2", "Amy", None, [], 50)])
    plan = artist_dim.backfill_plan(artist_dim.history_artists(snaps), dim)
    assert sorted((r.artist_name, r.artist_id, r.status) for r in plan.collect()) == [
        ("Nobody", "", "NEW"), ("Rex", "a3", "NEW"), ("Rex ", "a3", "NEW"), ("Zed", "a1", "UPDATE")]
    catalogue = spark.createDataFrame([("a3",), ("a1",)], "artist_id STRING")
    summary = artist_dim.backfill_summary(plan, catalogue).collect()[0]
    assert (summary.added, summary.updated, summary.unresolved) == (1, 1, 1)


def test_missing_metadata_is_not_an_empty_genre_list(spark):
    dim = artists(spark, [("a1", "Zed", "z.jpg", [], 70), ("a2", "Amy", "a.jpg", None, 50)])
    got = [r.artist_id for r in dim.where(artist_dim.missing_metadata(dim)).collect()]
    assert got == ["a2"]


def test_latest_cursor_is_the_newest_not_the_largest(spark):
    rows = [(1, 7, "2024-01-01T11:00:00", payload([item("2024-01-01T10:00:00Z")], after="900")),
            (2, 7, "2024-01-02T11:00:00", payload([item("2024-01-02T10:00:00Z")], after="100")),
            (3, 7, "2024-01-03T11:00:00", payload([item("2024-01-03T10:00:00Z")], after=None)),
            (4, 8, "2024-01-01T11:00:00", payload([item("2024-01-01T10:00:00Z")], after="abc")),
            (5, 8, "2023-01-01T11:00:00", payload([item("2023-01-01T10:00:00Z")], after="5")),
            (6, 9, "2024-01-01T11:00:00", "{not json")]
    got = {r.listener_id: r.after_ms for r in latest_cursor(feed(spark, rows)).collect()}
    assert got == {7: 100, 8: None, 9: None}


def test_parse_status_and_duplicate_landings(spark):
    ok = payload([item("2024-01-01T10:00:00Z"), item("2024-01-01T10:00:00Z")])
    rows = [(1, 7, "2024-01-01T11:00:00", ok, "2024-01-01T11:00:01.9"),
            (1, 7, "2024-01-01T11:00:00", ok, "2024-01-01T11:00:01.9"),
            (2, 7, "2024-01-01T11:00:00", '{"items": [], "cursors": null}'),
            (3, 7, "2024-01-01T11:00:00", '{"error": {"status": 502}}'),
            (4, 7, "2024-01-01T11:00:00", ok[:30]),
            (5, 7, "2024-01-01T11:00:00", ok), (5, 7, "2024-01-01T11:00:00", ok + " ")]
    df = feed(spark, rows)
    got = {r.id: (r.status, r.item_count, r.lag_seconds) for r in snapshot_parse_status(df).collect()}
    assert got[1] == ("ok", 2, 1) and got[2] == ("empty", 0, 0)
    assert got[3][:2] == ("error", None) and got[4][:2] == ("invalid", None)
    dups = {r.id: (r.copies, r.identical) for r in duplicate_landings(df).collect()}
    assert dups == {1: (2, True), 5: (2, False)}


def test_plays_after_cursor_with_and_without_limit(spark):
    from playstats.operators.plays import play_history_build, plays_after_cursor
    rows = [(1, 7, "2024-01-01T11:00:00", payload([item("2024-01-01T10:0%d:00Z" % i) for i in range(5)],
                                                   after=str(int(ts("2024-01-01T10:01:00").timestamp() * 1000)))),
            (2, 8, "2024-01-01T11:00:00", payload([item("2024-01-01T10:00:00Z")], after=None))]
    snaps = feed(spark, rows)
    plays = play_history_build(snaps)
    got = sorted((r.listener_id, r.played_at.minute) for r in plays_after_cursor(plays, latest_cursor(snaps)).collect())
    assert got == [(7, 2), (7, 3), (7, 4), (8, 0)]
    newest = plays_after_cursor(plays, latest_cursor(snaps), limit=2).collect()
    assert sorted((r.listener_id, r.played_at.minute) for r in newest) == [(7, 3), (7, 4), (8, 0)]
