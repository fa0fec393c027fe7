"""Artists heard together, and recommendations, against brute force. All plays are made up."""

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from playstats.operators.affinity import artist_recommendations, similar_artists
from tests.builders import ts

PLAYS = "listener_id BIGINT, played_at TIMESTAMP, artist_names STRING"


def made_up_plays(seed, listeners=12, sessions=25):
    """(listener, start of the session, instant, artist or None)."""
    rng = random.Random(seed)
    names = [f"Band {i}" for i in range(30)]
    for listener in range(listeners):
        for s in range(sessions if listener else 4 * sessions):
            start = ts("2024-01-01T00:00:00") + dt.timedelta(hours=6 * s)
            for i in range(rng.randrange(1, 9)):
                name = rng.choice(names[listener // 4 * 5:][:rng.choice([6, 12])] + [None])
                yield listener, start, start + dt.timedelta(minutes=4 * i), name


def brute_force_similar(plays):
    held = defaultdict(set)
    for listener, start, _, name in plays:
        if name:
            held[listener, start].add(name)
    sessions = Counter(a for names in held.values() for a in names)
    shared = Counter(pair for names in held.values() for pair in permutations(names, 2))
    similar = defaultdict(list)
    for (a, b), n in shared.items():
        if n >= 3:
            similar[a].append((-n / (sessions[a] + sessions[b] - n), -n, b))
    return {a: [(b, -n, -share, rank + 1) for rank, (share, n, b) in enumerate(sorted(others)[:20])] for a, others in similar.items()}


@pytest.mark.parametrize("paired_artists", [256, 2])
def test_similar_artists_match_all_pairs(spark, paired_artists):
    rows = list(made_up_plays(1))
    plays = spark.createDataFrame([(who, at, name) for who, _, at, name in rows], PLAYS)
    found = defaultdict(list)
    for r in similar_artists(plays, paired_artists=paired_artists).orderBy("artist_name", "rank").collect():
        found[r.artist_name].append((r.similar_artist, r.shared_sessions, r.similarity, r["rank"]))
    assert found == brute_force_similar(rows) and max(map(len, found.values())) == 20


def test_recommendations_are_scored_by_plays_and_never_known(spark):
    rows = list(made_up_plays(2))
    plays = spark.createDataFrame([(who, at, name) for who, _, at, name in rows], PLAYS)
    similar, scores, known = brute_force_similar(rows), defaultdict(Counter), defaultdict(set)
    for listener, _, _, name in rows:
        known[listener].add(name)
        scores[listener].update(b for b, *_ in similar.get(name, []))
    want = {(who, rank + 1, name, -n) for who, counted in scores.items()
            for rank, (n, name) in enumerate(sorted((-n, name) for name, n in counted.items() if name not in known[who])[:20])}
    assert {tuple(r) for r in artist_recommendations(plays, similar_artists(plays)).collect()} == want and want


def test_no_similar_artists(spark):
    plays = spark.createDataFrame([(1, ts("2024-01-01T00:00:00"), "A")], PLAYS)
    assert similar_artists(plays).count() == 0
    assert artist_recommendations(plays.limit(0), similar_artists(plays.limit(0))).count() == 0
