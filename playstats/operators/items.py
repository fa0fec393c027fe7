"""Feed items: one row per element of a response's ``items`` array."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstats.functions.images import tallest_image_url
from playstats.functions.text import sorted_artist_names
from playstats.functions.time import parse_instant
from playstats.sources.feed import INTEGER_TEXT, valid_items, with_payload

REASON_MISSING_PLAYED_AT = "missing_played_at"
REASON_BAD_PLAYED_AT = "bad_played_at"
REASON_BAD_DURATION = "bad_duration"


def explode_items(snapshots: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """(snapshot_id, listener_id, collected_at, position, item) per item, and the columns in ``keep``.

    Invalid JSON and empty, null or absent ``items`` give no rows; an item
    repeated inside one response gives one row per occurrence. Landed copies
    of a response are NOT removed here: callers that need each response once
    remove them on narrow columns after projecting. Copies are identical, so
    a plain ``distinct`` on the projected columns does it with a hash
    aggregate.
    """
    parsed = with_payload(snapshots)
    items = valid_items(F.col("doc"), F.col("valid_json"))
    return parsed.select(F.col("id").alias("snapshot_id"), "listener_id", "collected_at", *keep,
                         F.posexplode(items).alias("position", "item"))


def typed_items(items: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed play columns of every item, plus the reason it would be rejected, and the columns in ``keep``.

    ``reason`` is NULL for an accepted item, otherwise the first of
    missing_played_at, bad_played_at, bad_duration that applies. Only text can be
    a bad duration; a number with decimals is cut to whole milliseconds.
    """
    item, track = F.col("item"), F.col("item.track")
    played_at_text = item["played_at"]
    played_at = parse_instant(played_at_text)
    duration_kind = F.schema_of_variant(track["duration_ms"])
    duration_text = F.try_variant_get(track["duration_ms"], "$", "string")
    integer_duration = duration_text.rlike(INTEGER_TEXT)
    is_text = duration_kind == "STRING"
    is_number = ~duration_kind.isin("STRING", "BOOLEAN", "VOID") & duration_text.try_cast("double").isNotNull()
    explicit_text = track["explicit"]
    reason = (F.when(played_at_text.isNull(), F.lit(REASON_MISSING_PLAYED_AT))
              .when(played_at.isNull(), F.lit(REASON_BAD_PLAYED_AT))
              .when(is_text & (duration_text != "") & ~integer_duration, F.lit(REASON_BAD_DURATION)))
    return items.select(
        "snapshot_id", "listener_id", "collected_at", "position", *keep,
        played_at_text.alias("played_at_text"),
        played_at.alias("played_at"),
        track["id"].alias("track_id"),
        track["name"].alias("track_name"),
        sorted_artist_names(track["artists"]).alias("artist_names"),
        track["album"]["name"].alias("album_name"),
        tallest_image_url(track["album"]["images"]).alias("album_cover_url"),
        F.when(is_text & integer_duration, duration_text.try_cast("int"))
         .when(is_number, F.try_variant_get(track["duration_ms"], "$", "int")).alias("duration_ms"),
        F.when(explicit_text.isin("true", "false"), explicit_text == "true").alias("explicit"),
        item["context"]["uri"].alias("context_uri"),
        reason.alias("reason"))


def feed_items(snapshots: DataFrame) -> DataFrame:
    """Items of each distinct response: position, raw played_at text, track id."""
    items = explode_items(snapshots)
    return (items.select("snapshot_id", "listener_id", "collected_at", "position",
                         F.col("item.played_at").alias("played_at_text"),
                         F.col("item.track.id").alias("track_id"),
                         F.col("item.context.uri").alias("context_uri"))
            .distinct())


def track_artist_names(snapshots: DataFrame) -> DataFrame:
    """Per item, the credited names in binary order joined by ', '."""
    items = explode_items(snapshots)
    return (items.select("snapshot_id", "position",
                         sorted_artist_names(F.col("item.track.artists")).alias("artist_names"))
            .distinct())


def album_cover_urls(snapshots: DataFrame) -> DataFrame:
    """Per item, the URL of the tallest album image (missing heights last)."""
    items = explode_items(snapshots)
    return (items.select("snapshot_id", "position",
                         tallest_image_url(F.col("item.track.album.images")).alias("album_cover_url"))
            .distinct())


def rejected_feed_items(snapshots: DataFrame) -> DataFrame:
    """Items the play build refuses, with the reason (a quarantine report)."""
    typed = typed_items(explode_items(snapshots))
    return (typed.where(F.col("reason").isNotNull())
            .select("snapshot_id", "listener_id", "position", "reason", "played_at_text")
            .distinct())
