"""Small made-up feed responses and dimension rows for unit tests."""

from __future__ import annotations

import datetime as dt
import json

from playstats import schemas

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def track(tid="t1", name="One", duration=120000, artists=(("a1", "Zed"),), images=None,
          explicit=False, **extra):
    body = {"id": tid, "name": name, "duration_ms": duration, "explicit": explicit,
            "artists": [None if a is None else {"id": a[0], "name": a[1]} for a in artists],
            "album": {"name": "Album", "images": images if images is not None else
                      [{"url": "s.jpg", "height": 64}, {"url": "l.jpg", "height": 640}]}}
    body.update(extra)
    return body


def item(played_at, trk=None, context="playlist:1"):
    out = {"track": track() if trk is None else trk, "context": {"uri": context}}
    if played_at is not None:
        out["played_at"] = played_at
    return out


def payload(items, after="1704103200000"):
    return json.dumps({"items": items, "next": None,
                       "cursors": None if after is None else {"after": after}, "limit": 50})


def feed(spark, rows):
    """rows: (id, listener_id, collected_at text, payload text[, landed_at text])."""
    data = []
    for r in rows:
        landed = r[4] if len(r) > 4 else r[2]
        data.append((r[0], r[1], ts(r[2]), ts(landed), r[3]))
    return spark.createDataFrame(data, schemas.FEED_SNAPSHOTS)


def artists(spark, rows):
    """rows: (artist_id, artist_name, image_url, genres, popularity[, first_seen text])."""
    data = []
    for r in rows:
        first = ts(r[5]) if len(r) > 5 else ts("2024-01-01T00:00:00")
        data.append((r[0], r[1], r[2], None, r[3], r[4], first, first, first))
    return spark.createDataFrame(data, schemas.ARTISTS)
