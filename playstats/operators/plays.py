"""The play table: build, high-water mark and upsert."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstats.operators.items import explode_items, typed_items
from playstats.operators.spread import join_by_listener
from playstats.schemas import PLAY_COLUMNS, PLAY_LINEAGE

PLAY_KEY = ["listener_id", "played_at"]
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def winner_order():
    """Which candidate row wins a play key: newest snapshot, then earliest item."""
    return [F.col("ingested_at").desc(), F.col("snapshot_id").desc(),
            F.col("item_position").asc()]


def keep_winners(candidates: DataFrame) -> DataFrame:
    """One row per play key, chosen by :func:`winner_order`.

    Planned as a row_number filter, which Spark turns into a partial
    WindowGroupLimit before the shuffle, so re-delivered copies of a play are
    dropped map-side. The key includes the play instant, so a heavy listener
    does not make one partition hot.
    """
    w = Window.partitionBy(*PLAY_KEY).orderBy(*winner_order())
    return (candidates.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def play_candidates(snapshots: DataFrame) -> DataFrame:
    """Accepted items as play rows with their lineage (snapshot id, position)."""
    typed = typed_items(explode_items(snapshots))
    return (typed.where(F.col("reason").isNull())
            .withColumn("ingested_at", F.col("collected_at"))
            .withColumnRenamed("position", "item_position")
            .select(*PLAY_COLUMNS, *PLAY_LINEAGE))


def play_table(snapshots: DataFrame) -> DataFrame:
    """Deduplicated plays with lineage columns, as the stored table keeps them."""
    return keep_winners(play_candidates(snapshots))


def play_history_build(snapshots: DataFrame) -> DataFrame:
    """Full build: one typed row per (listener_id, played_at).

    Repeated landings collapse because their candidates tie on every ordering
    column; invalid JSON and rejected items contribute nothing.
    """
    return play_table(snapshots).select(*PLAY_COLUMNS)


def high_water_mark(plays: DataFrame) -> DataFrame:
    """One row: the largest ``ingested_at``, or 1970-01-01 when there is none."""
    return plays.agg(F.coalesce(F.max("ingested_at"),
                                F.lit(EPOCH).cast("timestamp")).alias("mark"))


def high_water_mark_micros(plays: DataFrame) -> int:
    """The high-water mark as epoch microseconds (one scalar, fetched once)."""
    return high_water_mark(plays).select(F.unix_micros("mark")).first()[0]


def snapshots_since(snapshots: DataFrame, plays: DataFrame) -> DataFrame:
    """Snapshots collected strictly after the play table's high-water mark.

    The mark is applied as a literal, so the filter reaches the Parquet scan
    and, on a snapshot table partitioned by ``collected_date``, prunes every
    partition before the mark's day.
    """
    mark = F.timestamp_micros(F.lit(high_water_mark_micros(plays)))
    cond = F.col("collected_at") > mark
    if "collected_date" in snapshots.columns:
        cond = cond & (F.col("collected_date") >= F.to_date(mark))
    return snapshots.where(cond)


def plays_after_cursor(plays: DataFrame, cursors: DataFrame, limit: int | None = None) -> DataFrame:
    """Plays strictly after each listener's cursor (epoch ms); no cursor means all.

    ``cursors`` has one row per listener (``listener_id, after_ms``). With a
    ``limit``, each listener keeps its newest ``limit`` plays, as one poll of
    the feed would return them.
    """
    joined = join_by_listener(plays, cursors.select("listener_id", "after_ms"), how="left")
    after = F.timestamp_millis(F.col("after_ms"))
    newer = joined.where(F.col("after_ms").isNull() | (F.col("played_at") > after)).drop("after_ms")
    if limit is None:
        return newer
    w = Window.partitionBy("listener_id").orderBy(F.col("played_at").desc())
    return newer.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= limit).drop("_n")


def merge_plays(stored: DataFrame, batch: DataFrame, batch_wins: bool = True) -> DataFrame:
    """Upsert ``batch`` into ``stored`` on the play key.

    ``batch_wins=True`` replaces every stored row whose key the batch holds.
    ``batch_wins=False`` applies the build's winner rule to both sides instead
    (needed when batches may arrive out of order).
    """
    if batch_wins:
        kept = stored.join(batch.select(*PLAY_KEY), PLAY_KEY, "left_anti")
        return kept.unionByName(batch)
    return keep_winners(stored.unionByName(batch))
