"""Genres for played artists that have none."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstats.operators.attribution import genre_dimension, primary_artist_plays


def artists_without_genre(plays: DataFrame, genres: DataFrame) -> DataFrame:
    """(artist_name, play_count) of the primary artists that ``genres`` does not name."""
    played = primary_artist_plays(plays).groupBy("artist_name").agg(F.count(F.lit(1)).alias("play_count"))
    return played.join(genres, played["artist_name"] == genres["name_key"], "left_anti")


def looked_up_genres(catalogue: DataFrame) -> DataFrame:
    """(artist_name, looked_up): the first genre in the latest lookup that has one; the smallest id decides ties."""
    newest = F.struct(-F.unix_micros("fetched_at"), F.col("artist_id"))
    return (catalogue.select(F.btrim("artist_name", F.lit(" ")).alias("artist_name"), F.get("genres", F.lit(0)).alias("genre"), newest.alias("newest"))
            .where("genre is not null").groupBy("artist_name").agg(F.min_by("genre", "newest").alias("looked_up")))


def neighbours_genres(similar: DataFrame, genres: DataFrame) -> DataFrame:
    """(artist_name, voted): the genre that most of an artist's similar artists have.

    Each similar artist gives every genre of its own as many votes as the two share
    sessions. Of genres with equal votes, the first in binary order wins.
    """
    votes = (similar.join(genres, similar["similar_artist"] == genres["name_key"])
             .groupBy("artist_name", "genre").agg(F.sum("shared_sessions").alias("votes")))
    return votes.groupBy("artist_name").agg(F.min_by("genre", F.struct(-F.col("votes"), F.col("genre"))).alias("voted"))


def artist_genre_repair(plays: DataFrame, artists: DataFrame, catalogue: DataFrame, similar: DataFrame) -> DataFrame:
    """Per played artist without a genre: one to use, and whether a lookup or its neighbours gave it.

    ``catalogue`` holds the parsed artist lookups and ``similar`` the artists heard in the same
    sessions. Genres found here never vote themselves, so the result does not depend
    on any order. Both columns are null where neither source knows better.
    """
    genres = genre_dimension(artists).where("genre is not null").select("name_key", "genre").distinct()
    source = F.when(F.col("looked_up").isNotNull(), "lookup").when(F.col("voted").isNotNull(), "neighbours")
    return (artists_without_genre(plays, genres)
            .join(looked_up_genres(catalogue), "artist_name", "left")
            .join(neighbours_genres(similar, genres), "artist_name", "left")
            .select("artist_name", "play_count", F.coalesce("looked_up", "voted").alias("genre"), source.alias("source")))
