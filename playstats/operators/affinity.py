"""Which artists are heard together, and what to recommend from it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstats.operators.attribution import primary_artist_plays
from playstats.operators.measures import rank_top_n
from playstats.operators.sessions import plays_in_sessions
from playstats.session import materialize

MIN_SHARED = 3
NEIGHBOURS = 20
RECOMMENDATIONS = 20
# A longer session is dealt over several tasks before its artists are paired.
PAIRED_ARTISTS = 256

SESSION = ["listener_id", "started_at"]


def session_artists(plays: DataFrame) -> DataFrame:
    """(listener_id, started_at, artist_name): each primary artist of each session, once.

    Sessions are those of all plays, also of plays without an artist.
    """
    return (primary_artist_plays(plays_in_sessions(plays, ["artist_names"]))
            .select(*SESSION, "artist_name").distinct())


def shared_sessions(members: DataFrame, paired_artists: int = PAIRED_ARTISTS) -> DataFrame:
    """(a, b, shared_sessions) for every two artists a < b that some session holds.

    ``members`` has one row (listener_id, started_at, artist) per artist of a session.
    The artists of a long session are split into blocks, each of which meets all
    of the session's artists in a task of its own.
    """
    sizes = members.groupBy(*SESSION).agg(F.ceil(F.count(F.lit(1)) / paired_artists).alias("blocks"))
    sized = members.join(sizes, SESSION)
    block = F.pmod(F.xxhash64("artist"), F.col("blocks"))
    left = sized.select(*SESSION, block.alias("block"), F.col("artist").alias("a"))
    every_block = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    right = sized.select(*SESSION, every_block.alias("block"), F.col("artist").alias("b"))
    return (left.join(right, [*SESSION, "block"]).where("a < b")
            .groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared_sessions")))


def similar_artists(plays: DataFrame, min_shared: int = MIN_SHARED, n: int = NEIGHBOURS,
                    paired_artists: int = PAIRED_ARTISTS) -> DataFrame:
    """Per artist, the ``n`` artists most often heard in the same sessions.

    ``similarity`` is the share of the sessions with either artist that hold both.
    Artists in fewer than ``min_shared`` sessions can't share as many, so they are dropped
    before any pair is made, and the rest go by number instead of name.
    """
    members = materialize(session_artists(plays), "session-artists")
    artists = members.groupBy("artist_name").agg(F.count(F.lit(1)).alias("sessions")).where(F.col("sessions") >= min_shared)
    artists = materialize(artists.withColumn("artist", F.monotonically_increasing_id()), "counted-artists")
    numbered = members.join(artists, "artist_name").select(*SESSION, "artist")
    pairs = shared_sessions(numbered, paired_artists).where(F.col("shared_sessions") >= min_shared)
    both_ways = F.explode(F.array(F.struct(F.col("a").alias("artist"), F.col("b").alias("other")),
                                  F.struct(F.col("b").alias("artist"), F.col("a").alias("other"))))
    links = pairs.select("shared_sessions", both_ways.alias("link")).select("shared_sessions", "link.*")
    others = artists.select(F.col("artist").alias("other"), F.col("artist_name").alias("similar_artist"),
                            F.col("sessions").alias("other_sessions"))
    either = F.col("sessions") + F.col("other_sessions") - F.col("shared_sessions")
    scored = (links.join(others, "other").join(artists, "artist")
              .select("artist_name", "similar_artist", "shared_sessions", (F.col("shared_sessions") / either).alias("similarity")))
    order = [F.desc("similarity"), F.desc("shared_sessions"), F.asc("similar_artist")]
    return rank_top_n(scored, ["artist_name"], order, n)


def artist_recommendations(plays: DataFrame, similar: DataFrame, n: int = RECOMMENDATIONS) -> DataFrame:
    """Per listener, ``n`` artists never played that are similar to those played.

    A candidate's score is the number of the listener's plays whose artist lists
    it in ``similar``. Plays are counted per listener and artist first, so each
    artist's list of similar ones is joined to counts and not to plays.
    """
    played = primary_artist_plays(plays).groupBy("listener_id", "artist_name").agg(F.count(F.lit(1)).alias("play_count"))
    played = materialize(played, "played-artists")
    candidates = (played.join(similar.select("artist_name", "similar_artist"), "artist_name")
                  .groupBy("listener_id", F.col("similar_artist").alias("artist_name"))
                  .agg(F.sum("play_count").alias("score")))
    unheard = candidates.join(played, ["listener_id", "artist_name"], "left_anti")
    ranked = rank_top_n(unheard, ["listener_id"], [F.desc("score"), F.asc("artist_name")], n)
    return ranked.select("listener_id", "rank", "artist_name", "score")
