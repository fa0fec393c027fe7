"""Keeping a copy of the marts up to date by handing over only the rows that changed."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstats.plans import publish
from playstats.session import materialize

# What identifies a row of each mart.
MART_KEYS = {
    "recent_tracks": ["listener_id", "played_at"],
    "daily_listening_totals": ["listener_id", "play_date"],
    "listening_totals_windows": ["listener_id", "window_key"],
    "top_tracks_rolling": ["listener_id", "window_key", "rank"],
    "top_tracks_calendar": ["listener_id", "period_type", "period_start", "rank"],
    "top_artists_rolling": ["listener_id", "window_key", "rank"],
    "top_artists_calendar": ["listener_id", "period_type", "period_start", "rank"],
    "top_genres_rolling": ["listener_id", "window_key", "rank"],
    "top_genres_calendar": ["listener_id", "period_type", "period_start", "rank"],
}
INSERTED, UPDATED, DELETED = "inserted", "updated", "deleted"
REPORT = "mart STRING, inserted BIGINT, updated BIGINT, deleted BIGINT, unchanged BIGINT"


def changed_rows(copy: DataFrame, current: DataFrame, key: list[str]) -> DataFrame:
    """The rows that turn ``copy`` into ``current``, each with its ``change``.

    Inserted and updated rows are whole; a deleted one has only its key. Null equals null.
    """
    old = copy.select(*[F.col(k).alias(f"old_{k}") for k in key], F.struct(*current.columns).alias("old"))
    new = current.select(*key, F.struct(*current.columns).alias("new"))
    both = old.join(new, [F.col(f"old_{k}") == F.col(k) for k in key], "full_outer")
    change = (F.when(F.col("old").isNull(), INSERTED).when(F.col("new").isNull(), DELETED)
              .when(~F.col("old").eqNullSafe(F.col("new")), UPDATED))
    row = [F.coalesce(k, f"old_{k}").alias(k) if k in key else F.col("new")[k].alias(k) for k in current.columns]
    return both.select(change.alias("change"), *row).where("change is not null")


def with_changes(copy: DataFrame, changes: DataFrame, key: list[str]) -> DataFrame:
    """``copy`` after the changes. Applying them a second time makes no difference."""
    kept = copy.join(changes.select(*key), key, "left_anti").select(*copy.columns)
    return kept.unionByName(changes.where(F.col("change") != DELETED).drop("change"))


def sync_marts(marts: dict[str, DataFrame], root: str, database: str) -> DataFrame:
    """Bring the copies of ``marts``, published in ``database``, up to date.

    Each mart's changes are written to a folder of their own under ``root``, with one subfolder
    per kind of change, and are then applied to the copy. Readers see
    the old copy until the new one is complete, and a sync that failed is
    simply repeated. Returns one row per mart with the number of rows of each kind.
    """
    report = []
    for name, mart in marts.items():
        spark, key = mart.sparkSession, MART_KEYS[name]
        current, copy = materialize(mart, name), spark.table(f"`{database}`.`{name}`")
        path = os.path.join(root, "changes", name, f"sync-{uuid.uuid4().hex[:12]}")
        changed = changed_rows(copy, current, key)
        changed.write.partitionBy("change").parquet(path)
        changes = spark.read.schema(changed.schema).parquet(path)
        n = {r["change"]: r["count"] for r in changes.groupBy("change").count().collect()}
        if n:
            publish.publish_views(spark, {name: with_changes(copy, changes, key)}, root, database, publish.MART_DESCRIPTIONS)
        counts = [n.get(kind, 0) for kind in (INSERTED, UPDATED, DELETED)]
        report.append((name, *counts, current.count() - counts[0] - counts[1]))
    return spark.createDataFrame(report, REPORT)
