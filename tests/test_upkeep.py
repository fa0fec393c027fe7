"""Skips, genre repair, churn, mart copies and erasure. All feed responses are made up."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from playstats.operators.affinity import similar_artists
from playstats.operators.genre_repair import artist_genre_repair
from playstats.operators.plays import play_history_build
from playstats.operators.skips import track_skip_rates
from playstats.plans import churn, erasure, mart_sync, publish, scheduled
from playstats.session import fresh_dir
from tests.builders import artists, feed, item, payload, track, ts
from tests.compare import spark_rows

PLAYS = ("listener_id BIGINT, played_at TIMESTAMP, track_id STRING, track_name STRING, artist_names STRING, duration_ms INT")


def test_skip_rates_match_a_plain_loop(spark):
    rng = random.Random(1)
    times = sorted({(rng.randrange(3), ts("2024-01-01T22:00:00") + dt.timedelta(seconds=60 * rng.randrange(400))) for _ in range(300)})
    plays = [(who, at, rng.choice(["a", "b", "c", None]), f"n{rng.randrange(3)}", None, rng.choice([60_000, 180_000, 0, None])) for who, at in times]
    want, names, previous = defaultdict(lambda: [0, 0, 0.0, 0.0]), {}, {}
    for who, at, track_id, name, _, length in plays:
        since = (at - previous[who]).total_seconds() * 1000 if who in previous else None
        previous[who] = at
        names[track_id] = max(names.get(track_id, (at, -who, name)), (at, -who, name))
        if track_id and since and length:
            row = want[track_id]
            row[0] += 1
            row[1] += since < length
            row[2] += length / 60_000
            row[3] += min(length, since) / 60_000
    found = {r.track_id: r for r in track_skip_rates(spark.createDataFrame(plays, PLAYS)).collect()}
    assert found.keys() == want.keys() == {"a", "b", "c"}
    for track_id, (judged, skipped, counted, heard) in want.items():
        r = found[track_id]
        assert (r.track_name, r.judged_plays, r.skipped_plays) == (names[track_id][2], judged, skipped)
        assert (r.skip_rate, r.counted_minutes, r.heard_minutes) == pytest.approx((skipped / judged, counted, heard))


def test_a_track_that_can_not_be_judged_has_no_skip_rate(spark):
    plays = [(1, ts("2024-01-01T10:00:00"), "first", "x", None, 1000), (1, ts("2024-01-01T10:00:01"), "whole", "y", None, 1000)]
    assert [(r.track_id, r.skipped_plays) for r in track_skip_rates(spark.createDataFrame(plays, PLAYS)).collect()] == [("whole", 0)]


def test_genres_come_from_lookups_first_and_then_from_neighbours(spark):
    start = ts("2024-01-01T00:00:00")
    sessions = [["Known", "Missing", "Other", "Looked up"]] * 3 + [["Other", "Missing"]] * 2 + [["Alone"]]
    plays = [(1, start + dt.timedelta(days=d, minutes=i), "t", "t", name, 1000) for d, names in enumerate(sessions) for i, name in enumerate(names)]
    known = artists(spark, [("1", " Known ", None, ["rock"], 1), ("2", "Other", None, ["pop", "folk"], 1), ("3", "Other", None, ["jazz"], 1),
                            ("4", "Missing", None, [], 1), ("5", "Looked up", None, [None, "x"], 1)])
    lookups = spark.createDataFrame(
        [("5", "Looked up", ["old"], start), ("8", "Looked up ", ["b"], start + dt.timedelta(1)), ("7", "Looked up", ["a"], start + dt.timedelta(1)),
         ("9", "Looked up", [], start + dt.timedelta(2))], "artist_id STRING, artist_name STRING, genres ARRAY<STRING>, fetched_at TIMESTAMP")
    table = spark.createDataFrame(plays, PLAYS)
    found = {tuple(r) for r in artist_genre_repair(table, known, lookups, similar_artists(table)).collect()}
    assert found == {("Missing", 5, "jazz", "neighbours"), ("Looked up", 3, "a", "lookup"), ("Alone", 1, None, None)}


def habitual_plays(rng, date):
    """Daily listeners, a quarter of whom fade out over some weeks before they stop for good."""
    plays = []
    for who in range(300):
        end = date + dt.timedelta(days=200)
        if who % 4 == 0:
            end = date - dt.timedelta(days=rng.randrange(-80, 700))
        day = date - dt.timedelta(days=rng.randrange(300, 900))
        while day < end:
            plays.append((who, day, "t", "t", "a", 1000))
            day += dt.timedelta(days=rng.choice([1, 3, 6]) * (4 if who % 4 == 0 and end - day < dt.timedelta(60) else 1))
    return plays


def test_churn_risk_tells_stopping_listeners_from_known_plays_alone(spark):
    date = ts("2024-01-01T00:00:00")
    plays = habitual_plays(random.Random(2), date)
    table = spark.createDataFrame(plays, PLAYS)
    rows = churn.listener_churn(table, table, date).collect()
    active = {who for who, at, *_ in plays if date - churn.HORIZON <= at < date}
    stayed = {who for who, at, *_ in plays if date <= at < date + churn.HORIZON}
    assert {r.listener_id: r.stopped for r in rows} == {who: who not in stayed for who in active}
    stopped, others = ([r.risk for r in rows if r.stopped == kind] for kind in (True, False))
    assert len(stopped) > 5 and all(0 <= r.risk <= 1 for r in rows)
    assert sum((a > b) + (a == b) / 2 for a in stopped for b in others) > 0.8 * len(stopped) * len(others)
    later = churn.churn_risk(table.where(F.col("played_at") < date), date)
    assert {r.listener_id: r.risk for r in later.collect()} == pytest.approx({r.listener_id: r.risk for r in rows})


def test_churn_risk_without_a_past_is_the_same_for_all(spark):
    plays = spark.createDataFrame([(who, ts("2023-12-30T00:00:00"), "t", "t", "a", 1) for who in range(3)], PLAYS)
    assert [r.risk for r in churn.churn_risk(plays, ts("2024-01-01T00:00:00")).collect()] == [0.5] * 3
    assert churn.churn_risk(plays.limit(0), ts("2024-01-01T00:00:00")).count() == 0


@pytest.fixture(scope="module")
def landed(spark):
    rng = random.Random(3)
    rows = []
    for i in range(40):
        day = f"2024-0{i // 10 + 1}-{i % 10 + 1:02}"
        items = [item(f"{day}T0{rng.randrange(10)}:00:00Z", track(f"t{rng.randrange(9)}", artists=[("a", f"Band {rng.randrange(4)}")])) for _ in range(5)]
        rows.append((i, i % 4, f"{day}T12:00:00", payload([*items, item("never")])))
    rows += [(100 + who, who, "2024-04-20T12:00:00", "{") for who in range(4)]
    return feed(spark, rows)


@pytest.fixture(scope="module")
def known(spark):
    return artists(spark, [(str(i), f"Band {i}", "i", ["rock"], 5) for i in range(3)])


def test_a_synced_copy_equals_the_marts_and_needs_no_second_sync(spark, landed, known):
    root = fresh_dir(spark, "sync-test")
    before, after = (publish.build_marts(play_history_build(rows), known) for rows in (landed.where("id < 30 or id = 39"), landed.where("id <> 39")))
    old = {name: Counter(tuple(r[k] for k in mart_sync.MART_KEYS[name]) for r in mart.collect()) for name, mart in before.items()}
    publish.publish_views(spark, before, root, "synced", {})
    report = {r.mart: r for r in mart_sync.sync_marts(after, root, "synced").collect()}
    for name, mart in after.items():
        assert spark_rows(spark.table(f"synced.{name}"), mart.columns) == spark_rows(mart, mart.columns), name
        new = {tuple(r[k] for k in mart_sync.MART_KEYS[name]) for r in mart.collect()}
        r = report[name]
        assert (r.inserted, r.deleted, r.updated + r.unchanged) == (len(new - old[name].keys()), len(old[name].keys() - new), len(new & old[name].keys()))
    assert report["daily_listening_totals"].inserted and report["daily_listening_totals"].deleted and report["listening_totals_windows"].updated
    again = mart_sync.sync_marts({"top_tracks_rolling": after["top_tracks_rolling"]}, root, "synced").collect()
    assert [(r.inserted, r.updated, r.deleted) for r in again] == [(0, 0, 0)]


def test_null_equals_only_null_in_a_sync(spark):
    def rows(*values):
        return spark.createDataFrame(list(enumerate(values)), "k INT, v STRING")

    changed = mart_sync.changed_rows(rows(None, None, "a", "a", "gone"), rows(None, "x", None, "A"), ["k"])
    assert sorted(map(tuple, changed.collect())) == [("deleted", 4, None), ("updated", 1, "x"), ("updated", 2, None), ("updated", 3, "A")]


def every_stored_listener(spark, root):
    """The listeners in any Parquet file of the store, whatever table or version it belongs to."""
    rows = spark.read.option("recursiveFileLookup", True).schema("listener_id BIGINT").parquet(root)
    rows = rows.where(~F.input_file_name().contains(f"/{erasure.REQUESTS}/"))
    return {r.listener_id for r in rows.distinct().collect()} - {None}


@pytest.mark.parametrize("marts_current", [False, True])
def test_erased_listeners_leave_no_row_and_do_not_come_back(spark, landed, known, marts_current):
    stores = [fresh_dir(spark, "erasure-test") for _ in range(2)]
    gone = F.col("listener_id").isin(0, 3)
    for root, rows, database in zip(stores, (landed, landed.where(~gone)), ("erased", "never_there"), strict=True):
        scheduled.load(rows, root)
        erasure.publish_reports(known, root, database)
    assert every_stored_listener(spark, stores[0]) == {0, 1, 2, 3}
    requests = landed.where(gone).select("listener_id")
    erasure.erase_listeners(requests, known, stores[0], "erased", marts_current)
    assert every_stored_listener(spark, stores[0]) == {1, 2}
    scheduled.load(landed, stores[0])
    expected = erasure.tables(spark, stores[1], "never_there")
    found = erasure.tables(spark, stores[0], "erased")
    assert len(found) == 15
    for name, table in found.items():
        assert spark_rows(table, table.columns) == spark_rows(expected[name], table.columns), name
    assert every_stored_listener(spark, stores[0]) == {1, 2}
