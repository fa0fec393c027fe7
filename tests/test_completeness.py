"""Plays lost to late landing or between polls. All feed responses are made up."""

import datetime as dt
import json
import random

from playstats.operators.completeness import feed_gaps, plays_lost_to_late_landing
from playstats.operators.plays import play_history_build
from tests.builders import feed, item, payload, track, ts


def hourly_loads(responses):
    """Replay the loads one by one; returns the keys of the play table in the end."""
    table, done, hour = {}, set(), ts("2024-01-01T00:00:00")
    while len(done) < len(responses):
        hour += dt.timedelta(hours=1)
        mark = max(table.values(), default=ts("1970-01-01T00:00:00"))
        for i, (_, listener, collected, plays, landed) in enumerate(responses):
            if i not in done and ts(landed) <= hour:
                done.add(i)
                if ts(collected) > mark:
                    for played in plays:
                        table[listener, played] = max(ts(collected), table.get((listener, played), ts(collected)))
    return set(table)


def test_lost_plays_match_a_replay_of_every_load(spark):
    rng = random.Random(4)
    responses = []
    for i in range(150):
        collected = ts("2024-01-01T00:00:00") + dt.timedelta(minutes=rng.randrange(60 * 48))
        landed = collected + dt.timedelta(minutes=rng.choice([0, 0, 5, 60, 300]))
        plays = [(collected - dt.timedelta(minutes=10 * k)).replace(minute=0).isoformat()[:19] + "Z" for k in range(rng.randrange(4))]
        responses.append((i, rng.randrange(3), collected.isoformat()[:19], sorted(set(plays)), landed.isoformat()[:19]))
    snapshots = feed(spark, [(i, who, collected, payload([item(p) for p in plays]), landed)
                             for i, who, collected, plays, landed in responses + responses[:20]])
    kept = hourly_loads(responses)
    everything = {(r.listener_id, r.played_at.isoformat() + "Z"): tuple(r) for r in
                  play_history_build(snapshots).select("listener_id", "played_at", "track_id", "track_name", "ingested_at").collect()}
    lost = {(r.listener_id, r.played_at.isoformat() + "Z"): tuple(r) for r in plays_lost_to_late_landing(snapshots).collect()}
    assert lost == {key: row for key, row in everything.items() if key not in kept}
    assert lost and kept


def test_a_response_that_lands_on_the_hour_belongs_to_that_load(spark):
    late = (2, 7, "2024-01-01T09:30:00", payload([item("2024-01-01T09:00:00Z")]))
    newer = (1, 7, "2024-01-01T09:50:00", payload([item("2024-01-01T09:40:00Z")]), "2024-01-01T10:00:00")
    assert plays_lost_to_late_landing(feed(spark, [newer, (*late, "2024-01-01T10:00:00")])).count() == 0
    (lost,) = plays_lost_to_late_landing(feed(spark, [newer, (*late, "2024-01-01T10:00:01")])).collect()
    assert lost.played_at == dt.datetime(2024, 1, 1, 9)


def response(plays, limit):
    return json.dumps({"items": [item(p, track(duration="x")) for p in plays], "limit": limit})


def test_gaps_lie_before_full_responses_that_reach_back_too_short(spark):
    day = "2024-01-0{}T{}:00:00".format
    found = feed_gaps(feed(spark, [
        (1, 7, day(1, 10), response([day(1, "09") + "Z"], 1)),                             # nothing to compare with
        (2, 7, day(1, 12), response([day(1, 11) + "Z", day(1, "09") + "Z"], 2)),           # reaches back
        (3, 7, day(1, 14), response([day(1, 13) + "Z", None, "soon"], 3)),                 # a gap of two hours
        (3, 7, day(1, 14), response([day(1, 13) + "Z", None, "soon"], 3)),                 # landed twice
        (4, 7, day(1, 16), response([day(1, 15) + "Z"], 2)),                               # not full
        (5, 7, day(1, 18), response([day(1, 17) + "Z"], "1")),                             # no number
        (6, 7, day(1, 18), "{"),
        (7, 7, day(2, 10), response([day(1, 12) + "Z"], 1)),                               # older plays again
        (8, 7, day(3, 10), response([day(3, "09") + "Z", day(3, "08") + "Z"], 1.5)),       # a gap over two days
        (9, 8, day(3, 10), response([day(3, "09") + "Z"], 1))])).collect()
    assert {r.snapshot_id: (r.item_count, r.last_known_played_at.isoformat(), r.first_new_played_at.isoformat(), r.gap_minutes) for r in found} == {
        3: (3, day(1, 11), day(1, 13), 120.0), 8: (2, day(1, 17), day(3, "08"), 39 * 60.0)}
