"""The artist dimension: lead ids, lookups, upserts and the metadata backfill."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstats.operators.ordering import number_rows
from playstats.schemas import ARTIST_COLUMNS
from playstats.sources.feed import valid_items, with_payload
from playstats.sources.artist_lookups import CATALOGUE_COLUMNS

METADATA_COLUMNS = ["artist_name", "image_url", "profile_url", "genres", "popularity"]
STATUS_NEW = "NEW"
STATUS_UPDATE = "UPDATE"

_FIRST_ARTIST_SHAPE = ("items ARRAY<STRUCT<track: STRUCT<artists: "
                       "ARRAY<STRUCT<id: STRING, name: STRING>>>>>")


def first_listed_artists(snapshots: DataFrame) -> DataFrame:
    """(lead_id, lead_name) of the first listed artist of every item of valid payloads."""
    parsed = with_payload(snapshots, _FIRST_ARTIST_SHAPE)
    first = F.get(F.col("item.track.artists"), 0)
    items = valid_items(F.col("doc"), F.col("valid_json"))
    return (parsed.select(F.explode(items).alias("item"))
            .select(first["id"].alias("lead_id"), first["name"].alias("lead_name")))


def lead_artist_ids(stored_snapshots: DataFrame) -> DataFrame:
    """Distinct non-empty ids of each item's first listed artist."""
    firsts = first_listed_artists(stored_snapshots)
    return (firsts.where(F.coalesce(F.col("lead_id"), F.lit("")) != "")
            .select(F.col("lead_id").alias("artist_id")).distinct())


def new_artist_ids(lead_ids: DataFrame, artists: DataFrame) -> DataFrame:
    """Lead ids the dimension lacks (incomplete rows count as present)."""
    return lead_ids.join(artists.select("artist_id"), "artist_id", "left_anti")


def unresolved_artist_ids(ids: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Ids no landed lookup resolves."""
    return ids.join(catalogue.select("artist_id"), "artist_id", "left_anti")


def resolve_artists(ids: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Catalogue rows for the given ids; unresolved ids are left out."""
    return catalogue.join(ids.select("artist_id").distinct(), "artist_id", "left_semi")


def stamp(ts: dt.datetime | Column | None) -> Column:
    """A timestamp literal for ``now`` (the current time when None)."""
    if ts is None:
        return F.current_timestamp()
    if isinstance(ts, Column):
        return ts
    return F.lit(ts).cast("timestamp")


def new_artist_rows(updates: DataFrame, now) -> DataFrame:
    """Dimension rows for resolved lookups, all three stamps set to ``now``."""
    now_col = stamp(now)
    return updates.select("artist_id", *METADATA_COLUMNS,
                          now_col.alias("first_seen_at"), now_col.alias("last_updated_at"),
                          now_col.alias("updated_at"))


def upsert_artists(artists: DataFrame, updates: DataFrame, now) -> DataFrame:
    """Insert or overwrite by id.

    An update overwrites every metadata column even with NULL (a dropped image
    becomes NULL), keeps ``first_seen_at`` and sets both update stamps to
    ``now``; rows without an update are returned unchanged.
    """
    now_col = stamp(now)
    u = updates.select("artist_id", *[F.col(c).alias(f"u_{c}") for c in METADATA_COLUMNS],
                       F.lit(True).alias("has_update"))
    joined = artists.join(u, "artist_id", "full_outer")
    has = F.coalesce(F.col("has_update"), F.lit(False))
    cols = [F.col("artist_id")]
    cols += [F.when(has, F.col(f"u_{c}")).otherwise(F.col(c)).alias(c) for c in METADATA_COLUMNS]
    cols += [F.when(has, F.coalesce(F.col("first_seen_at"), now_col))
              .otherwise(F.col("first_seen_at")).alias("first_seen_at"),
             F.when(has, now_col).otherwise(F.col("last_updated_at")).alias("last_updated_at"),
             F.when(has, now_col).otherwise(F.col("updated_at")).alias("updated_at")]
    return joined.select(*cols)


def enrich_new_artists(stored_snapshots: DataFrame, artists: DataFrame,
                       catalogue: DataFrame, now) -> tuple[DataFrame, DataFrame]:
    """Add rows for new lead artists; known artists are never refreshed here.

    Returns (the whole dimension afterwards, the new ids left unresolved).
    """
    new_ids = new_artist_ids(lead_artist_ids(stored_snapshots), artists)
    added = new_artist_rows(resolve_artists(new_ids, catalogue), now)
    table = artists.select(*ARTIST_COLUMNS).unionByName(added.select(*ARTIST_COLUMNS))
    return table, unresolved_artist_ids(new_ids, catalogue)


def history_artists(snapshots: DataFrame) -> DataFrame:
    """Distinct (artist_name, artist_id) pairs of first-listed artists, both non-null."""
    firsts = first_listed_artists(snapshots)
    return (firsts.where(F.col("lead_id").isNotNull() & F.col("lead_name").isNotNull())
            .select(F.col("lead_name").alias("artist_name"), F.col("lead_id").alias("artist_id"))
            .distinct())


def missing_metadata(artists: DataFrame) -> Column:
    """Unknown image, genres or popularity (an empty genre list is known)."""
    return (F.col("image_url").isNull() | F.col("genres").isNull()
            | F.col("popularity").isNull())


def backfill_plan(pairs: DataFrame, artists: DataFrame) -> DataFrame:
    """Pairs whose id is absent from (NEW) or incomplete in (UPDATE) the dimension."""
    dim = artists.select("artist_id", missing_metadata(artists).alias("incomplete"),
                         F.lit(True).alias("present"))
    joined = pairs.join(dim, "artist_id", "left")
    status = (F.when(F.col("present").isNull(), F.lit(STATUS_NEW))
              .when(F.col("incomplete"), F.lit(STATUS_UPDATE)))
    return (joined.select("artist_name", "artist_id", status.alias("status"))
            .where(F.col("status").isNotNull()))


def backfill_summary(plan: DataFrame, catalogue: DataFrame) -> DataFrame:
    """One row: distinct ids added, updated and left unresolved."""
    ids = plan.select("artist_id", "status").distinct()
    known = catalogue.select("artist_id", F.lit(True).alias("resolved"))
    flagged = ids.join(known, "artist_id", "left")
    resolved = F.coalesce(F.col("resolved"), F.lit(False))
    return flagged.agg(
        F.count_if(resolved & (F.col("status") == STATUS_NEW)).alias("added"),
        F.count_if(resolved & (F.col("status") == STATUS_UPDATE)).alias("updated"),
        F.count_if(~resolved).alias("unresolved"))


def apply_backfill(plan: DataFrame, catalogue: DataFrame, artists: DataFrame, now) -> DataFrame:
    """Upsert the resolvable planned ids into the dimension."""
    updates = resolve_artists(plan, catalogue).select("artist_id", *METADATA_COLUMNS)
    return upsert_artists(artists.select(*ARTIST_COLUMNS), updates, now)


def artists_missing_metadata(artists: DataFrame) -> DataFrame:
    """Incomplete rows, numbered from 1 newest ``first_seen_at`` first, then by id.

    The numbering is global but distributed (range partitions plus offsets),
    so a large dimension is never pulled into one task.
    """
    rows = artists.where(missing_metadata(artists)).select("artist_id", "artist_name",
                                                            "first_seen_at")
    return number_rows(rows, [F.col("first_seen_at").desc_nulls_last(), F.col("artist_id").asc()])


def catalogue_columns(catalogue: DataFrame) -> DataFrame:
    return catalogue.select(*CATALOGUE_COLUMNS)


def dimension_by_name(artists: DataFrame) -> DataFrame:
    """Dimension rows keyed by trimmed name, for matching primary artists."""
    return artists.select(F.btrim(F.col("artist_name"), F.lit(" ")).alias("name_key"),
                          "artist_id", "image_url", "genres")


def dimension_drift(artists: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Dimension rows whose name, popularity or image differs from the latest lookup.

    Values are compared exactly as stored; null equals null only. Ids never
    looked up, and differences in other columns, do not count.
    """
    compared = {"name": "artist_name", "popularity": "popularity", "image": "image_url"}
    shown = {"name": "name", "popularity": "popularity", "image": "image_url"}
    old, new = artists.alias("old"), catalogue.alias("new")
    columns = []
    for what, column in compared.items():
        stored, latest = F.col(f"old.{column}"), F.col(f"new.{column}")
        columns += [stored.alias(f"stored_{shown[what]}"), latest.alias(f"latest_{shown[what]}"),
                    (~stored.eqNullSafe(latest)).alias(f"{what}_differs")]
    return (old.join(new, F.col("old.artist_id") == F.col("new.artist_id"))
            .select("old.artist_id", *columns, "new.fetched_at")
            .where("name_differs or popularity_differs or image_differs"))
