"""Landed artist lookup responses, flattened into a metadata catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstats import schemas
from playstats.functions.images import tallest_image_url
from playstats.functions.json import parse_json

CATALOGUE_COLUMNS = ["artist_id", "artist_name", "image_url", "profile_url", "genres",
                     "popularity", "fetched_at"]


def artist_entries(responses: DataFrame) -> DataFrame:
    """One row per non-null entry with a non-empty id, with its response position."""
    parsed = responses.select("response_id", "fetched_at",
                              parse_json(F.col("body"), schemas.ARTIST_BODY).alias("doc"))
    entries = parsed.select("response_id", "fetched_at",
                            F.posexplode("doc.artists").alias("entry_pos", "a"))
    return entries.where(F.col("a").isNotNull() & (F.coalesce(F.col("a.id"), F.lit("")) != ""))


def parse_artist_responses(responses: DataFrame) -> DataFrame:
    """The current metadata row per artist id.

    When an id was looked up more than once, the latest ``fetched_at`` wins,
    then the larger response id, then the later position. Image: the tallest,
    a missing height counting as 0. Absent genres read as ``[]``.
    """
    entries = artist_entries(responses)
    row = F.struct(
        F.col("a.name").alias("artist_name"),
        tallest_image_url(F.col("a.images"), null_height=0).alias("image_url"),
        F.col("a.external_urls.web").alias("profile_url"),
        F.coalesce(F.col("a.genres"), F.array().cast("array<string>")).alias("genres"),
        F.col("a.popularity").try_cast("int").alias("popularity"),
        F.col("fetched_at"))
    order = F.struct("fetched_at", "response_id", "entry_pos")
    latest = (entries.groupBy(F.col("a.id").alias("artist_id"))
              .agg(F.max_by(row, order).alias("r")))
    return latest.select("artist_id", "r.*")
