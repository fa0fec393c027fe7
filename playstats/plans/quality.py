"""Data-quality checks: the column assertions, freshness and reconciliation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstats.functions.time import parse_instant
from playstats.operators.windows import PERIOD_TYPES, WINDOW_KEYS

BY = ["listener_id"]

WARN_AFTER = dt.timedelta(hours=3)
ERROR_AFTER = dt.timedelta(hours=6)


def play_null_report(plays: DataFrame) -> DataFrame:
    """Per listener: plays, and plays missing track id, duration, artists or cover."""
    return plays.groupBy(*BY).agg(
        F.count(F.lit(1)).alias("play_rows"),
        F.count_if(F.col("track_id").isNull()).alias("null_track_id"),
        F.count_if(F.col("duration_ms").isNull()).alias("null_duration_ms"),
        F.count_if(F.col("artist_names").isNull()).alias("null_artist_names"),
        F.count_if(F.col("album_cover_url").isNull()).alias("null_album_cover_url"))


def duplicate_keys(df: DataFrame, key: list[str], name: str = "occurrences") -> DataFrame:
    """Key values that occur more than once (NULL keys ignored)."""
    present = df
    for k in key:
        present = present.where(F.col(k).isNotNull())
    return present.groupBy(*key).agg(F.count(F.lit(1)).alias(name)).where(F.col(name) > 1)


def source_freshness(stored: DataFrame, now: dt.datetime,
                     warn_after: dt.timedelta = WARN_AFTER,
                     error_after: dt.timedelta = ERROR_AFTER) -> DataFrame:
    """Per listener: age of the newest stored response, graded pass/warn/error."""
    newest = stored.groupBy(*BY).agg(F.max("collected_at").alias("max_loaded_at"))
    now_us = F.unix_micros(F.lit(now).cast("timestamp"))
    age = (now_us - F.unix_micros("max_loaded_at")) / F.lit(1_000_000.0)
    status = (F.when(age > error_after.total_seconds(), F.lit("error"))
              .when(age > warn_after.total_seconds(), F.lit("warn"))
              .otherwise(F.lit("pass")))
    return newest.select(*BY, "max_loaded_at", age.alias("age_seconds"), status.alias("status"))


def raw_played_at(items: DataFrame) -> DataFrame:
    """(listener_id, raw_played_at) for every item whose played_at parses."""
    return items.select(*BY, parse_instant(F.col("item.played_at")).alias("raw_played_at"))


def reconcile_plays(items: DataFrame, plays: DataFrame) -> DataFrame:
    """One row: play rows, and the latest play instant in raw items and in plays."""
    raw = raw_played_at(items).agg(F.max("raw_played_at").alias("latest_raw_played_at"))
    fact = plays.agg(F.count(F.lit(1)).alias("plays_row_count"),
                     F.max("played_at").alias("latest_fact_played_at"))
    return fact.crossJoin(raw).select("plays_row_count", "latest_raw_played_at",
                                      "latest_fact_played_at")


def warehouse_validation(items: DataFrame, plays: DataFrame) -> DataFrame:
    """Per listener with raw items: play rows and latest instants on both sides."""
    raw = raw_played_at(items).groupBy(*BY).agg(F.max("raw_played_at").alias("latest_raw_played_at"))
    fact = plays.groupBy(*BY).agg(F.count(F.lit(1)).alias("play_rows"),
                                  F.max("played_at").alias("latest_fact_played_at"))
    joined = raw.join(fact, BY, "left")
    return joined.select(
        *BY, F.coalesce("play_rows", F.lit(0)).cast("bigint").alias("play_rows"),
        "latest_raw_played_at", "latest_fact_played_at",
        F.coalesce(F.col("latest_raw_played_at") == F.col("latest_fact_played_at"),
                   F.lit(False)).alias("in_sync"))


def check_columns(df: DataFrame, not_null: list[str] = (),
                  accepted: dict[str, list[str]] | None = None) -> DataFrame:
    """Failures per column rule, in one pass over ``df``.

    ``not_null`` counts NULLs; ``accepted`` counts values outside the allowed
    set (NULL passes, as in the warehouse tests). Returns (test, column_name,
    failures) rows.
    """
    checks = [("not_null", c, F.count_if(F.col(c).isNull())) for c in not_null]
    for c, values in (accepted or {}).items():
        checks.append(("accepted_values", c, F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(*values))))
    counts = df.agg(*[expr.cast("bigint").alias(f"_{i}") for i, (_, _, expr) in enumerate(checks)])
    rows = F.array(*[F.struct(F.lit(t).alias("test"), F.lit(c).alias("column_name"),
                              F.col(f"_{i}").alias("failures"))
                     for i, (t, c, _) in enumerate(checks)])
    return counts.select(F.explode(rows).alias("r")).select("r.*")


def _not_null(model: str, columns: list[str]):
    return [(model, "not_null", c, F.count_if(F.col(c).isNull())) for c in columns]


def _accepted(model: str, column: str, values: list[str]):
    bad = F.col(column).isNotNull() & ~F.col(column).isin(*values)
    return [(model, "accepted_values", column, F.count_if(bad))]


def column_assertions(models: dict[str, DataFrame]) -> DataFrame:
    """Run the 32 column assertions; one row per assertion with its failures.

    Each model is scanned once: its assertions are aggregates of one pass, and
    the unique test is one grouped count.
    """
    plan = {
        "play_history_build": _not_null("play_history_build", ["played_at", "track_id"]),
        "recent_tracks": _not_null("recent_tracks", ["played_at", "track_id"]),
        "top_tracks_calendar": _not_null("top_tracks_calendar",
                                         ["period_type", "period_start", "track_id", "play_count", "rank"])
        + _accepted("top_tracks_calendar", "period_type", PERIOD_TYPES),
        "top_artists_calendar": _not_null("top_artists_calendar",
                                          ["period_type", "period_start", "artist_names", "play_count", "rank"])
        + _accepted("top_artists_calendar", "period_type", PERIOD_TYPES),
        "top_tracks_rolling": _not_null("top_tracks_rolling", ["window_key", "track_id", "play_count", "rank"])
        + _accepted("top_tracks_rolling", "window_key", WINDOW_KEYS),
        "top_artists_rolling": _not_null("top_artists_rolling",
                                         ["window_key", "artist_names", "play_count", "rank"])
        + _accepted("top_artists_rolling", "window_key", WINDOW_KEYS),
        "daily_listening_totals": _not_null("daily_listening_totals", ["play_date", "play_count"]),
        "listening_totals_windows": _not_null("listening_totals_windows", ["window_key", "play_count"])
        + _accepted("listening_totals_windows", "window_key", WINDOW_KEYS),
    }
    parts = []
    for model, checks in plan.items():
        counts = models[model].agg(*[expr.cast("bigint").alias(f"_{i}") for i, (*_, expr) in enumerate(checks)])
        rows = F.array(*[F.struct(F.lit(m).alias("model"), F.lit(t).alias("test"),
                                  F.lit(c).alias("column_name"), F.col(f"_{i}").alias("failures"))
                         for i, (m, t, c, _) in enumerate(checks)])
        parts.append(counts.select(F.explode(rows).alias("r")).select("r.*"))
    dupes = duplicate_keys(models["recent_tracks"], ["listener_id", "played_at"])
    parts.append(dupes.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit("recent_tracks").alias("model"), F.lit("unique").alias("test"),
        F.lit("listener_id, played_at").alias("column_name"), "failures"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)
