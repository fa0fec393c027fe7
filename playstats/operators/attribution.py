"""Crediting plays to a primary artist and a primary genre."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstats.functions.text import primary_artist
from playstats.operators.artist_dim import dimension_by_name


def primary_artist_plays(plays: DataFrame) -> DataFrame:
    """Plays with their primary artist (alphabetically first credit, trimmed).

    Plays without artist names are dropped. Extra play columns are kept so that
    charts can use them.
    """
    return (plays.withColumn("artist_name", primary_artist(F.col("artist_names")))
            .where(F.col("artist_name").isNotNull()))


def genre_dimension(artists: DataFrame) -> DataFrame:
    """(name_key, artist_id, genre): the first genre of every dimension row that has one."""
    dim = dimension_by_name(artists)
    return (dim.where(F.size("genres") > 0)
            .select("name_key", "artist_id", F.get(F.col("genres"), 0).alias("genre")))


def primary_genre_plays(plays: DataFrame, artists: DataFrame) -> DataFrame:
    """One row per (play, namesake dimension row with a genre).

    Plays whose primary artist matches no dimension row with a genre drop out;
    a name shared by several rows credits the play once per row.
    """
    credited = primary_artist_plays(plays)
    genres = genre_dimension(artists)
    return (credited.join(genres, credited.artist_name == genres.name_key)
            .select("listener_id", "played_at", "artist_id", "genre", "duration_ms"))
