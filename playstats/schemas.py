"""Schemas of the landed, stored and published tables.

JSON leaves whose type varies in the feed (numbers given as text, booleans as
text, heights as null) are read as strings and cast afterwards, so that a
wrong-typed value never silently nulls its neighbours. Durations are variants,
because the number 1.5 is a duration and the text "1.5" is not.
"""

from __future__ import annotations

CORRUPT = "_corrupt"

# One landed "recently played" response: the parts the jobs read.
FEED_PAYLOAD = (
    "items ARRAY<STRUCT<"
    "played_at: STRING, "
    "track: STRUCT<id: STRING, name: STRING, duration_ms: VARIANT, explicit: STRING, "
    "artists: ARRAY<STRUCT<id: STRING, name: STRING>>, "
    "album: STRUCT<name: STRING, images: ARRAY<STRUCT<url: STRING, height: STRING>>>>, "
    "context: STRUCT<uri: STRING>>>"
)

# Only the cursor block of a response.
FEED_CURSOR = "cursors STRUCT<after: STRING>"

# One landed artist lookup response.
ARTIST_BODY = (
    "artists ARRAY<STRUCT<"
    "id: STRING, name: STRING, genres: ARRAY<STRING>, popularity: STRING, "
    "images: ARRAY<STRUCT<url: STRING, height: STRING>>, "
    "external_urls: STRUCT<web: STRING>>>"
)

FEED_SNAPSHOTS = ("id BIGINT, listener_id BIGINT, collected_at TIMESTAMP, "
                  "landed_at TIMESTAMP, payload STRING")
ARTIST_RESPONSES = "response_id BIGINT, fetched_at TIMESTAMP, body STRING"
ARTISTS = ("artist_id STRING, artist_name STRING, image_url STRING, profile_url STRING, "
           "genres ARRAY<STRING>, popularity INT, first_seen_at TIMESTAMP, "
           "last_updated_at TIMESTAMP, updated_at TIMESTAMP")

ARTIST_COLUMNS = ["artist_id", "artist_name", "image_url", "profile_url", "genres",
                  "popularity", "first_seen_at", "last_updated_at", "updated_at"]

STORED_SNAPSHOT_COLUMNS = ["id", "listener_id", "collected_at", "payload"]

# The play table: one row per (listener_id, played_at).
PLAY_COLUMNS = ["listener_id", "played_at", "track_id", "track_name", "artist_names",
                "album_name", "album_cover_url", "duration_ms", "explicit", "context_uri",
                "ingested_at"]

# Lineage kept beside the play columns in the stored table, so that a later
# upsert can apply the same winner rule as a full build.
PLAY_LINEAGE = ["snapshot_id", "item_position"]
