"""Play measures per group, per trailing window and per calendar period, and ranking.

Measures are ``play_count``, ``total_duration_ms`` (sum of known durations,
NULL when none is known) and ``last_played_at``; minutes, hours and days are
derived from the summed milliseconds. All of them re-aggregate, which the
window and period plans below rely on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstats.functions.time import duration_units
from playstats.operators.windows import WINDOWS, in_window, month_start, period_label, year_start


def play_measures(plays: DataFrame, keys: Sequence[str]) -> DataFrame:
    """play_count, total_duration_ms, last_played_at per ``keys``."""
    return plays.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("play_count"),
        F.sum(F.col("duration_ms").cast("bigint")).alias("total_duration_ms"),
        F.max("played_at").alias("last_played_at"))


def with_time_units(df: DataFrame) -> DataFrame:
    """Add total_minutes, total_hours, total_days from total_duration_ms."""
    return df.select("*", *duration_units(F.col("total_duration_ms")))


def windowed_columns(played_at: Column, anchor: Column, duration: Column,
                     count_weight: Column | None = None) -> list[Column]:
    """Conditional aggregates per window: ``c<i>``, ``d<i>``, ``l<i>``, ``f<i>``.

    One aggregation computes every window at once, instead of copying each play
    into every window it belongs to before grouping.
    """
    out = []
    for i, (_, _, days) in enumerate(WINDOWS):
        inside = in_window(played_at, anchor, days)
        weight = F.lit(1) if count_weight is None else count_weight
        out += [F.sum(F.when(inside, weight).otherwise(0)).cast("bigint").alias(f"c{i}"),
                F.sum(F.when(inside, duration)).alias(f"d{i}"),
                F.max(F.when(inside, played_at)).alias(f"l{i}"),
                F.min(F.when(inside, played_at)).alias(f"f{i}")]
    return out


def reaggregate_windowed(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Combine ``c/d/l/f<i>`` columns of several rows into one per ``keys``."""
    out = []
    for i in range(len(WINDOWS)):
        out += [F.sum(f"c{i}").cast("bigint").alias(f"c{i}"), F.sum(f"d{i}").alias(f"d{i}"),
                F.max(f"l{i}").alias(f"l{i}"), F.min(f"f{i}").alias(f"f{i}")]
    return df.groupBy(*keys).agg(*out)


def stack_windows(df: DataFrame, keys: Sequence[str], extra: Sequence[str] = ()) -> DataFrame:
    """Turn ``c/d/l/f<i>`` columns into one row per non-empty window.

    Output: keys, extra, window_key, window_label, play_count,
    total_duration_ms, last_played_at, first_played_at.
    """
    entries = F.array(*[
        F.struct(F.lit(k).alias("window_key"), F.lit(label).alias("window_label"),
                 F.col(f"c{i}").alias("play_count"),
                 F.col(f"d{i}").cast("bigint").alias("total_duration_ms"),
                 F.col(f"l{i}").alias("last_played_at"),
                 F.col(f"f{i}").alias("first_played_at"))
        for i, (k, label, _) in enumerate(WINDOWS)])
    return (df.select(*keys, *extra, F.explode(entries).alias("w"))
            .where(F.col("w.play_count") > 0)
            .select(*keys, *extra, "w.*"))


def windowed_measures(plays: DataFrame, keys: Sequence[str], anchor: str = "anchor",
                      extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """Per ``keys``, the conditional window aggregates over anchored plays."""
    cols = windowed_columns(F.col("played_at"), F.col(anchor),
                            F.col("duration_ms").cast("bigint"))
    return plays.groupBy(*keys).agg(*cols, *extra_aggs)


def period_measures(plays: DataFrame, by: Sequence[str], keys: Sequence[str],
                    extra_aggs: Sequence[Column] = (),
                    rollup_extra: Sequence[Column] = ()) -> DataFrame:
    """Per (by, period, keys): month rows, and year rows rolled up from months.

    Plays are aggregated once by month; years re-aggregate the month rows, so
    the plays are read and shuffled once for both period types.
    """
    months = (plays.withColumn("period_start", month_start(F.col("played_at")))
              .groupBy(*by, "period_start", *keys)
              .agg(F.count(F.lit(1)).alias("play_count"),
                   F.sum(F.col("duration_ms").cast("bigint")).alias("total_duration_ms"),
                   F.max("played_at").alias("last_played_at"), *extra_aggs))
    years = (months.withColumn("period_start", year_start(F.col("period_start")))
             .groupBy(*by, "period_start", *keys)
             .agg(F.sum("play_count").alias("play_count"),
                  F.sum("total_duration_ms").alias("total_duration_ms"),
                  F.max("last_played_at").alias("last_played_at"), *rollup_extra))
    extra_names = [c for c in months.columns
                   if c not in {*by, "period_start", *keys, "play_count",
                                "total_duration_ms", "last_played_at"}]
    month_rows = months.select(*by, F.lit("month").alias("period_type"), "period_start",
                               period_label("month", F.col("period_start")).alias("period_label"),
                               *keys, "play_count", "total_duration_ms", "last_played_at",
                               *extra_names)
    year_rows = years.select(*by, F.lit("year").alias("period_type"), "period_start",
                             period_label("year", F.col("period_start")).alias("period_label"),
                             *keys, "play_count", "total_duration_ms", "last_played_at",
                             *extra_names)
    return month_rows.unionByName(year_rows)


def chart_order(name_col: str, id_col: str | None = None) -> list[Column]:
    """The charts' ranking rule.

    Play count descending, summed duration descending with NULL first, the
    display name ascending in binary order, then the id ascending (NULL last).
    """
    order = [F.col("play_count").desc(), F.col("total_duration_ms").desc_nulls_first(),
             F.col(name_col).asc_nulls_last()]
    if id_col:
        order.append(F.col(id_col).asc_nulls_last())
    return order


def rank_top_n(df: DataFrame, partition: Sequence[str], order: Sequence[Column],
               n: int = 50, name: str = "rank") -> DataFrame:
    """Number rows from 1 per partition and keep ``rank <= n``.

    The literal filter directly on row_number lets Spark insert a partial
    WindowGroupLimit before the shuffle, so each map task sends at most ``n``
    rows per partition key.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return (df.withColumn(name, F.row_number().over(w))
            .where(F.col(name) <= n)
            .withColumn(name, F.col(name).cast("bigint")))


def latest_track_metadata(plays: DataFrame, by: Sequence[str] = ("listener_id",)) -> DataFrame:
    """Per (by, track_id): name, artists and cover of the track's latest play."""
    latest = F.max_by(F.struct("track_name", "artist_names", "album_cover_url", "played_at"),
                      F.col("played_at"))
    return (plays.where(F.col("track_id").isNotNull())
            .groupBy(*by, "track_id").agg(latest.alias("m"))
            .select(*by, "track_id", "m.track_name", "m.artist_names", "m.album_cover_url",
                    F.col("m.played_at").alias("last_played_at")))


def track_play_measures(plays: DataFrame, by: Sequence[str] = ("listener_id",)) -> DataFrame:
    """All-time measures per (by, track_id, track_name)."""
    measures = play_measures(plays.where(F.col("track_id").isNotNull()),
                             [*by, "track_id", "track_name"])
    return with_time_units(measures).select(
        *by, "track_id", "track_name", "play_count", "total_duration_ms",
        "total_minutes", "total_hours", "total_days", "last_played_at")
