"""The analytic marts over the play table and the artist dimension.

Every per-listener mart includes ``listener_id`` in its keys, anchors, groups
and rank partitions. Trailing windows are computed with one conditional
aggregation per entity (not by copying plays into every window), calendar
years are rolled up from month aggregates, and artist/genre lookups join the
dimension only after plays are aggregated per artist name.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstats.functions.text import primary_artist
from playstats.functions.time import MS_PER_MINUTE, duration_units
from playstats.operators.artist_dim import dimension_by_name
from playstats.operators.attribution import genre_dimension, primary_artist_plays
from playstats.operators.measures import (chart_order, latest_track_metadata, period_measures,
                                          rank_top_n, reaggregate_windowed, stack_windows,
                                          windowed_measures)
from playstats.operators.windows import WINDOWS, in_window, with_anchor
from playstats.schemas import PLAY_COLUMNS

BY = ["listener_id"]
TOP_N = 50
PERIOD = ["period_type", "period_start", "period_label"]
WINDOW = ["window_key", "window_label"]
TIME = ["total_minutes", "total_hours", "total_days"]


def _units(df: DataFrame) -> DataFrame:
    return df.select("*", *duration_units(F.col("total_duration_ms")))


def recent_tracks(plays: DataFrame, n: int = TOP_N) -> DataFrame:
    """Each listener's ``n`` latest plays with their UTC day and minutes."""
    latest = rank_top_n(plays, BY, [F.col("played_at").desc()], n, name="_recent")
    return latest.select(*PLAY_COLUMNS,
                         F.date_trunc("day", "played_at").alias("played_at_date"),
                         (F.col("duration_ms") / MS_PER_MINUTE).alias("duration_minutes"))


def daily_listening_totals(plays: DataFrame, by: Sequence[str] = BY) -> DataFrame:
    """Per (listener, UTC date): plays, distinct tracks and time listened."""
    daily = plays.groupBy(*by, F.to_date("played_at").alias("play_date")).agg(
        F.count(F.lit(1)).alias("play_count"),
        F.count_distinct("track_id").alias("distinct_track_count"),
        F.sum(F.col("duration_ms").cast("bigint")).alias("total_duration_ms"))
    return _units(daily).select(*by, "play_date", "play_count", "distinct_track_count", *TIME,
                                "total_duration_ms")


def _window_counts(df: DataFrame, keys: Sequence[str], prefix: str, name: str) -> DataFrame:
    """Stack ``<prefix><i>`` columns into (keys, window_key, name)."""
    entries = F.array(*[F.struct(F.lit(k).alias("window_key"), F.col(f"{prefix}{i}").alias(name))
                        for i, (k, _, _) in enumerate(WINDOWS)])
    return df.select(*keys, F.explode(entries).alias("e")).select(*keys, "e.*")


def _distinct_in_windows(anchored: DataFrame, entity: str, prefix: str, name: str) -> DataFrame:
    """Exact distinct ``entity`` count per listener and window.

    An entity is in a window exactly when its latest play is, so one
    aggregate finds each entity's latest play and a second counts them.
    """
    latest = (anchored.where(F.col(entity).isNotNull())
              .groupBy(*BY, "anchor", entity).agg(F.max("played_at").alias("last")))
    counts = latest.groupBy(*BY).agg(*[
        F.count_if(in_window(F.col("last"), F.col("anchor"), days)).alias(f"{prefix}{i}")
        for i, (_, _, days) in enumerate(WINDOWS)])
    return _window_counts(counts, BY, prefix, name)


def _with_primary_artist(plays: DataFrame) -> DataFrame:
    return plays.withColumn("primary_artist", primary_artist(F.col("artist_names")))


def listening_totals_windows(plays: DataFrame) -> DataFrame:
    """Per listener and trailing window: plays, distinct tracks and primary artists, time."""
    anchored = with_anchor(_with_primary_artist(plays), BY)
    totals = stack_windows(windowed_measures(anchored, BY), BY)
    tracks = _distinct_in_windows(anchored, "track_id", "t", "distinct_track_count")
    artists = _distinct_in_windows(anchored, "primary_artist", "a", "distinct_artist_count")
    joined = (totals.join(tracks, [*BY, "window_key"], "left")
              .join(artists, [*BY, "window_key"], "left"))
    return _units(joined).select(
        *BY, *WINDOW, "play_count",
        F.coalesce("distinct_track_count", F.lit(0)).cast("bigint").alias("distinct_track_count"),
        F.coalesce("distinct_artist_count", F.lit(0)).cast("bigint").alias("distinct_artist_count"),
        *TIME, "first_played_at", "last_played_at")


def narrowest_window(played_at, anchor):
    """Index in WINDOWS of the narrowest trailing window holding the play."""
    tag = F.lit(len(WINDOWS) - 1)
    for i in reversed(range(len(WINDOWS) - 1)):
        tag = F.when(in_window(played_at, anchor, WINDOWS[i][2]), F.lit(i)).otherwise(tag)
    return tag


def approx_listening_totals_windows(plays: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """As :func:`listening_totals_windows`, with HLL sketch distinct counts.

    Windows nest, so each play is tagged with its narrowest window, the plays
    are aggregated per (listener, tag) into counts and mergeable HLL sketches,
    and each tag row is then unioned into every window that contains it. No
    per-entity aggregation is needed, which is what makes it cheap for many
    listeners; ``lg_config_k=14`` keeps the relative error near 0.8%.
    """
    anchored = with_anchor(_with_primary_artist(plays), BY)
    tagged = anchored.withColumn("tag", narrowest_window(F.col("played_at"), F.col("anchor")))
    per_tag = tagged.groupBy(*BY, "tag").agg(
        F.count(F.lit(1)).alias("play_count"),
        F.sum(F.col("duration_ms").cast("bigint")).alias("total_duration_ms"),
        F.min("played_at").alias("first_played_at"), F.max("played_at").alias("last_played_at"),
        F.hll_sketch_agg("track_id", lg_config_k).alias("tracks"),
        F.hll_sketch_agg("primary_artist", lg_config_k).alias("artists"))
    keys = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(k).alias("window_key"),
                              F.lit(label).alias("window_label"))
                     for i, (k, label, _) in enumerate(WINDOWS)])
    spread_up = per_tag.select("*", F.explode(F.filter(keys, lambda w: w["i"] >= F.col("tag"))).alias("w"))
    windows = spread_up.groupBy(*BY, "w.window_key", "w.window_label").agg(
        F.sum("play_count").alias("play_count"),
        F.sum("total_duration_ms").alias("total_duration_ms"),
        F.min("first_played_at").alias("first_played_at"),
        F.max("last_played_at").alias("last_played_at"),
        F.hll_sketch_estimate(F.hll_union_agg("tracks")).alias("distinct_track_count"),
        F.hll_sketch_estimate(F.hll_union_agg("artists")).alias("distinct_artist_count"))
    return _units(windows).select(
        *BY, *WINDOW, F.col("play_count").cast("bigint").alias("play_count"),
        F.least("distinct_track_count", "play_count").cast("bigint").alias("distinct_track_count"),
        F.least("distinct_artist_count", "play_count").cast("bigint").alias("distinct_artist_count"),
        *TIME, "first_played_at", "last_played_at")


def _attach_track_metadata(ranked: DataFrame, plays: DataFrame) -> DataFrame:
    """Artists and cover from each ranked track's latest play overall.

    Joined after ranking, so only the kept rows meet the metadata.
    """
    meta = latest_track_metadata(plays, BY).select(*BY, "track_id", "artist_names",
                                                   "album_cover_url")
    return ranked.join(meta, [*BY, "track_id"], "left")


def top_tracks_rolling(plays: DataFrame, n: int = TOP_N) -> DataFrame:
    """Per listener and trailing window, the ``n`` most played (track_id, track_name)."""
    base = plays.where(F.col("track_id").isNotNull())
    anchored = with_anchor(base, BY)
    keys = [*BY, "track_id", "track_name"]
    stacked = stack_windows(windowed_measures(anchored, keys), keys)
    ranked = rank_top_n(stacked, [*BY, "window_key"], chart_order("track_name", "track_id"), n)
    out = _units(_attach_track_metadata(ranked, base))
    return out.select(*BY, *WINDOW, "track_id", "track_name", "artist_names", "album_cover_url",
                      "play_count", *TIME, "last_played_at", "rank")


def ranked_tracks_calendar(plays: DataFrame, n: int = TOP_N) -> DataFrame:
    """The chart of :func:`top_tracks_calendar` without artists and covers."""
    periods = period_measures(plays.where(F.col("track_id").isNotNull()), BY, ["track_id", "track_name"])
    return rank_top_n(periods, [*BY, "period_type", "period_start"], chart_order("track_name", "track_id"), n)


def top_tracks_calendar(plays: DataFrame, n: int = TOP_N) -> DataFrame:
    """Per listener, month and year, the ``n`` most played (track_id, track_name)."""
    base = plays.where(F.col("track_id").isNotNull())
    out = _units(_attach_track_metadata(ranked_tracks_calendar(plays, n), base))
    return out.select(*BY, *PERIOD, "track_id", "track_name", "artist_names", "album_cover_url",
                      "play_count", *TIME, "last_played_at", "rank")


def _join_artist_images(agg: DataFrame, artists: DataFrame) -> DataFrame:
    """Each namesake dimension row gives its own row; no match keeps one NULL row."""
    dim = dimension_by_name(artists).select("name_key", "artist_id", "image_url")
    return (agg.join(dim, agg.artist_name == dim.name_key, "left")
            .drop("name_key").withColumnRenamed("artist_name", "artist_names"))


def artists_by_window(plays: DataFrame) -> DataFrame:
    """Per listener and primary artist, the measures of every trailing window."""
    return windowed_measures(with_anchor(primary_artist_plays(plays), BY), [*BY, "artist_name"])


def artists_by_period(plays: DataFrame) -> DataFrame:
    """Per listener, month or year and primary artist, the play measures."""
    return period_measures(primary_artist_plays(plays), BY, ["artist_name"])


def top_artists_rolling(plays: DataFrame, artists: DataFrame, n: int = TOP_N, measures: DataFrame | None = None) -> DataFrame:
    """Per listener and trailing window, the ``n`` most played primary artists.

    ``measures`` is the outcome of :func:`artists_by_window`, where it is already known.
    """
    joined = _join_artist_images(artists_by_window(plays) if measures is None else measures, artists)
    stacked = stack_windows(joined, BY, extra=["artist_names", "image_url", "artist_id"])
    ranked = rank_top_n(stacked, [*BY, "window_key"], chart_order("artist_names", "artist_id"), n)
    return _units(ranked).select(*BY, *WINDOW, "artist_names", "image_url", "play_count", *TIME,
                                 "last_played_at", "rank")


def top_artists_calendar(plays: DataFrame, artists: DataFrame, n: int = TOP_N, measures: DataFrame | None = None) -> DataFrame:
    """Per listener, month and year, the ``n`` most played primary artists.

    ``measures`` is the outcome of :func:`artists_by_period`, where it is already known.
    """
    joined = _join_artist_images(artists_by_period(plays) if measures is None else measures, artists)
    ranked = rank_top_n(joined, [*BY, "period_type", "period_start"],
                        chart_order("artist_names", "artist_id"), n)
    return _units(ranked).select(*BY, *PERIOD, "artist_names", "image_url", "play_count", *TIME,
                                 "last_played_at", "rank")


def top_genres_rolling(plays: DataFrame, artists: DataFrame, n: int = TOP_N, measures: DataFrame | None = None) -> DataFrame:
    """Per listener and trailing window, the ``n`` most played primary genres.

    The anchor comes from all plays with a primary artist, before plays
    without a genre drop out. Plays are aggregated per artist name first; the
    genre join multiplies those few rows by their namesakes, not the plays.
    ``measures`` is the outcome of :func:`artists_by_window`, where it is already known.
    """
    per_artist = artists_by_window(plays) if measures is None else measures
    genres = genre_dimension(artists)
    credited = per_artist.join(genres, per_artist.artist_name == genres.name_key)
    per_genre = reaggregate_windowed(credited, [*BY, "genre"])
    stacked = stack_windows(per_genre, [*BY, "genre"])
    ranked = rank_top_n(stacked, [*BY, "window_key"], chart_order("genre"), n)
    return _units(ranked).select(*BY, *WINDOW, "genre", "play_count", *TIME, "last_played_at",
                                 "rank")


def top_genres_calendar(plays: DataFrame, artists: DataFrame, n: int = TOP_N, measures: DataFrame | None = None) -> DataFrame:
    """Per listener, month and year, the ``n`` most played primary genres.

    ``measures`` is the outcome of :func:`artists_by_period`, where it is already known.
    """
    periods = artists_by_period(plays) if measures is None else measures
    genres = genre_dimension(artists)
    credited = periods.join(genres, periods.artist_name == genres.name_key)
    per_genre = credited.groupBy(*BY, *PERIOD, "genre").agg(
        F.sum("play_count").alias("play_count"),
        F.sum("total_duration_ms").alias("total_duration_ms"),
        F.max("last_played_at").alias("last_played_at"))
    ranked = rank_top_n(per_genre, [*BY, "period_type", "period_start"], chart_order("genre"), n)
    return _units(ranked).select(*BY, *PERIOD, "genre", "play_count", *TIME, "last_played_at",
                                 "rank")


def global_top_tracks_calendar(plays: DataFrame, n: int = TOP_N) -> DataFrame:
    """Service-wide month and year track charts over all listeners' plays.

    Per-listener period aggregates are combined, so the distinct listener
    count of a chart row is the number of per-listener rows behind it.
    """
    base = plays.where(F.col("track_id").isNotNull())
    keys = ["track_id", "track_name"]
    per_listener = period_measures(base, BY, keys)
    pooled = per_listener.groupBy(*PERIOD, *keys).agg(
        F.sum("play_count").alias("play_count"),
        F.sum("total_duration_ms").alias("total_duration_ms"),
        F.max("last_played_at").alias("last_played_at"),
        F.count(F.lit(1)).alias("listeners"))
    ranked = rank_top_n(pooled, ["period_type", "period_start"], chart_order("track_name", "track_id"), n)
    latest = F.max_by(F.col("artist_names"), F.struct(F.col("played_at"), -F.col("listener_id")))
    meta = base.groupBy("track_id").agg(latest.alias("artist_names"))
    out = _units(ranked.join(meta, "track_id", "left"))
    return out.select(*PERIOD, "rank", "track_id", "track_name", "artist_names", "play_count",
                      "listeners", *TIME, "last_played_at")


def global_top_artists_rolling(plays: DataFrame, artists: DataFrame, n: int = TOP_N) -> DataFrame:
    """Service-wide trailing-window artist charts, anchored at the latest play anywhere."""
    anchored = with_anchor(primary_artist_plays(plays), [])
    per_listener = windowed_measures(anchored, [*BY, "artist_name"])
    pooled_cols = []
    for i in range(len(WINDOWS)):
        pooled_cols += [F.sum(f"c{i}").cast("bigint").alias(f"c{i}"), F.sum(f"d{i}").alias(f"d{i}"),
                        F.max(f"l{i}").alias(f"l{i}"), F.min(f"f{i}").alias(f"f{i}"),
                        F.count_if(F.col(f"c{i}") > 0).alias(f"n{i}")]
    pooled = per_listener.groupBy("artist_name").agg(*pooled_cols)
    joined = _join_artist_images(pooled, artists)
    entries = F.array(*[F.struct(F.lit(k).alias("window_key"), F.lit(label).alias("window_label"),
                                 F.col(f"c{i}").alias("play_count"),
                                 F.col(f"d{i}").cast("bigint").alias("total_duration_ms"),
                                 F.col(f"l{i}").alias("last_played_at"),
                                 F.col(f"n{i}").alias("listeners"))
                        for i, (k, label, _) in enumerate(WINDOWS)])
    stacked = (joined.select("artist_names", "image_url", "artist_id", F.explode(entries).alias("w"))
               .select("artist_names", "image_url", "artist_id", "w.*")
               .where(F.col("play_count") > 0))
    ranked = rank_top_n(stacked, ["window_key"], chart_order("artist_names", "artist_id"), n)
    return _units(ranked).select(*WINDOW, "rank", "artist_names", "image_url", "play_count",
                                 "listeners", *TIME, "last_played_at")


def global_daily_totals(plays: DataFrame) -> DataFrame:
    """Service-wide totals per UTC day."""
    daily = plays.groupBy(F.to_date("played_at").alias("play_date")).agg(
        F.count(F.lit(1)).alias("play_count"),
        F.count_distinct("listener_id").alias("active_listeners"),
        F.count_distinct("track_id").alias("distinct_track_count"),
        F.sum(F.col("duration_ms").cast("bigint")).alias("total_duration_ms"))
    return daily.select("play_date", "play_count", "active_listeners", "distinct_track_count",
                        "total_duration_ms",
                        (F.col("total_duration_ms") / MS_PER_MINUTE).alias("total_minutes"))


def approx_global_daily_distinct(plays: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC day: exact plays, HyperLogLog++ listener and track counts."""
    daily = plays.groupBy(F.to_date("played_at").alias("play_date")).agg(
        F.count(F.lit(1)).alias("play_count"),
        F.approx_count_distinct("listener_id", rsd).alias("active_listeners"),
        F.approx_count_distinct("track_id", rsd).alias("distinct_track_count"))
    return daily.select("play_date", "play_count",
                        F.least("active_listeners", "play_count").cast("bigint").alias("active_listeners"),
                        F.least("distinct_track_count", "play_count").cast("bigint")
                        .alias("distinct_track_count"))


def latest_track_metadata_mart(plays: DataFrame) -> DataFrame:
    """Per listener and track id: the name, artists and cover of its latest play."""
    return latest_track_metadata(plays, BY)


def top_tracks_all_time(measures: DataFrame, n: int = 10) -> DataFrame:
    """Each listener's top ``n`` tracks of all time by the charts' ranking rule."""
    ranked = rank_top_n(measures, BY, chart_order("track_name", "track_id"), n)
    return ranked.select(*BY, "rank", "track_id", "track_name", "play_count", "total_duration_ms")

