"""Batch jobs that write tables: ingest, play-table loads, artist upkeep, publishing.

Every job is idempotent: running it again over the same input leaves the
written tables as they were, so a failed run can simply be retried.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstats import schemas
from playstats.operators import artist_dim
from playstats.operators.items import explode_items, typed_items
from playstats.operators.plays import keep_winners, snapshots_since
from playstats.schemas import PLAY_COLUMNS, PLAY_LINEAGE
from playstats.sources import fs, play_store
from playstats.sources.feed import ITEM_COUNT_SHAPE, snapshot_status, with_payload

SNAPSHOT_PARTITION = "collected_date"
STORED_SNAPSHOT_DDL = ("id BIGINT, listener_id BIGINT, collected_at TIMESTAMP, payload STRING, "
                       "collected_date DATE")
QUARANTINE_DDL = ("id BIGINT, listener_id BIGINT, collected_at TIMESTAMP, landed_at TIMESTAMP, "
                  "payload STRING")
REJECT_DDL = ("snapshot_id BIGINT, listener_id BIGINT, position INT, reason STRING, "
              "played_at_text STRING")


def append_new(df: DataFrame, path: str, key: list[str], ddl: str,
                partition_by: str | None = None) -> None:
    """Append rows whose key the table at ``path`` does not hold yet.

    Copies of a row share its partition, so only the partitions of the new rows are searched.
    Each partition's new rows are brought together before they are written; otherwise
    every task would add a small file to every partition.
    """
    spark = df.sparkSession
    existing = fs.read_parquet_or_none(spark, path, ddl)
    if existing is not None:
        if partition_by:
            touched = [row[0] for row in df.select(partition_by).distinct().collect()]
            existing = existing.where(F.col(partition_by).isin(touched))
        df = df.join(existing.select(*key), key, "left_anti")
    if partition_by:
        df.hint("rebalance", partition_by).write.mode("append").partitionBy(partition_by).parquet(path)
    else:
        df.write.mode("append").parquet(path)


def ingest_snapshots(landed: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Store landed feed responses; returns a one-row summary.

    Valid responses with at least one item are appended once per id (landed
    copies and ids already stored are skipped); invalid JSON is appended to the
    quarantine with its id; empty and error documents are counted and dropped.
    The snapshot table is partitioned by collection date so that incremental
    loads prune to the days they need.
    """
    parsed = with_payload(landed, ITEM_COUNT_SHAPE)
    classified = (parsed.select("id", "listener_id", "collected_at", "landed_at", "payload",
                                snapshot_status(F.col("doc"), F.col("valid_json")).alias("status"))
                  .persist(StorageLevel.DISK_ONLY))
    keep = (classified.where(F.col("status") == "ok").dropDuplicates(["id"])
            .select(*schemas.STORED_SNAPSHOT_COLUMNS,
                    F.to_date("collected_at").alias(SNAPSHOT_PARTITION)))
    append_new(keep, table_path, ["id"], STORED_SNAPSHOT_DDL, SNAPSHOT_PARTITION)
    bad = (classified.where(F.col("status") == "invalid").dropDuplicates(["id"])
           .select("id", "listener_id", "collected_at", "landed_at", "payload"))
    append_new(bad, quarantine_path, ["id"], QUARANTINE_DDL)
    summary = (classified.select("id", "status").distinct().groupBy()
               .agg(*[F.count_if(F.col("status") == s).alias(s) for s in
                      ("ok", "empty", "error", "invalid")]))
    result = summary.select(F.col("ok").alias("responses_ok"),
                            F.col("empty").alias("skipped_empty"),
                            F.col("error").alias("skipped_error"),
                            F.col("invalid").alias("quarantined_invalid")).collect()
    classified.unpersist()
    return landed.sparkSession.createDataFrame(result)


def read_stored_snapshots(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(STORED_SNAPSHOT_DDL).parquet(path)


def typed_feed_items(snapshots: DataFrame) -> DataFrame:
    return typed_items(explode_items(snapshots))


def rejected_rows(typed: DataFrame) -> DataFrame:
    return (typed.where(F.col("reason").isNotNull())
            .select("snapshot_id", "listener_id", "position", "reason", "played_at_text")
            .distinct())


def candidate_rows(typed: DataFrame) -> DataFrame:
    return (typed.where(F.col("reason").isNull())
            .withColumn("ingested_at", F.col("collected_at"))
            .withColumnRenamed("position", "item_position")
            .select(*PLAY_COLUMNS, *PLAY_LINEAGE))


def build_play_table(snapshots: DataFrame, table_path: str, rejects_path: str,
                     granularity: str = play_store.MONTH) -> None:
    """Full build: write the play table and quarantine rejected items.

    Items are parsed once (kept on disk) and feed both outputs; landed copies
    of a response collapse in the deduplication.
    """
    typed = typed_feed_items(snapshots).persist(StorageLevel.DISK_ONLY)
    play_store.write_plays(keep_winners(candidate_rows(typed)), table_path, granularity)
    rejected_rows(typed).write.mode("overwrite").parquet(rejects_path)
    typed.unpersist()


def load_play_increment(snapshots: DataFrame, table_path: str, rejects_path: str) -> int:
    """Fold snapshots newer than the stored high-water mark into the play table.

    The mark is read from the stored table; older snapshots are never read
    again. Batch rows replace stored rows with the same key. Returns the number
    of partitions rewritten (0 on a rerun).
    """
    spark = snapshots.sparkSession
    play_store.recover_pending(spark, table_path)
    stored = play_store.read_plays(spark, table_path)
    batch_snaps = snapshots_since(snapshots, stored)
    typed = typed_feed_items(batch_snaps).persist(StorageLevel.DISK_ONLY)
    batch = keep_winners(candidate_rows(typed))
    append_new(rejected_rows(typed), rejects_path, ["snapshot_id", "position"], REJECT_DDL)
    touched = play_store.upsert_plays(spark, table_path, batch, batch_wins=True)
    parts = touched.count()
    touched.unpersist()
    typed.unpersist()
    return parts


def fold_plays(batch: DataFrame, table_path: str, rejects_path: str,
               granularity: str = play_store.DAY) -> DataFrame:
    """Merge a batch of newly landed responses into the play table.

    Returns the play-table partitions the batch touched (kept on disk; the
    caller unpersists them). ``granularity`` is the layout of a new table; an
    existing one keeps its own. Per play key the larger ``ingested_at`` wins, then
    the larger snapshot id, then the earlier item: the build's own rule, applied
    across stored and new rows, so late or re-delivered responses and replays
    converge to the full build.
    """
    spark = batch.sparkSession
    typed = typed_feed_items(batch).persist(StorageLevel.DISK_ONLY)
    append_new(rejected_rows(typed), rejects_path, ["snapshot_id", "position"], REJECT_DDL)
    touched = play_store.upsert_plays(spark, table_path, candidate_rows(typed), batch_wins=False, granularity=granularity)
    touched.count()
    typed.unpersist()
    return touched


def add_new_artists(batch: DataFrame, artists_path: str, catalogue: DataFrame, now: dt.datetime | None = None) -> None:
    """Append dimension rows for the lead artists of newly landed responses that the table lacks.

    An artist whose lookup comes later is added when next played, or by the backfill.
    """
    current = batch.sparkSession.read.schema(schemas.ARTISTS).parquet(artists_path)
    leads = artist_dim.lead_artist_ids(batch)
    new_ids = artist_dim.new_artist_ids(leads, current)
    added = artist_dim.new_artist_rows(artist_dim.resolve_artists(new_ids, catalogue), now)
    added.select(*schemas.ARTIST_COLUMNS).write.mode("append").parquet(artists_path)


def write_artist_table(df: DataFrame, path: str) -> None:
    """Write a dimension version to a new path (the dimension is small)."""
    df.select(*schemas.ARTIST_COLUMNS).write.mode("overwrite").parquet(path)


def enrich_artists(stored_snapshots: DataFrame, artists: DataFrame, catalogue: DataFrame,
                   now: dt.datetime, out_path: str, unresolved_path: str) -> None:
    """Ingest enrichment: add rows for new lead artists, list the unresolved ids."""
    table, unresolved = artist_dim.enrich_new_artists(stored_snapshots, artists, catalogue, now)
    write_artist_table(table, out_path)
    unresolved.write.mode("overwrite").parquet(unresolved_path)


def backfill_artists(snapshots: DataFrame, artists: DataFrame, catalogue: DataFrame,
                     now: dt.datetime, out_path: str, plan_path: str,
                     summary_path: str) -> None:
    """Metadata backfill: write the dry-run plan, apply it, write the summary."""
    plan = artist_dim.backfill_plan(artist_dim.history_artists(snapshots), artists)
    plan.write.mode("overwrite").parquet(plan_path)
    plan = snapshots.sparkSession.read.parquet(plan_path)
    write_artist_table(artist_dim.apply_backfill(plan, catalogue, artists, now), out_path)
    artist_dim.backfill_summary(plan, catalogue).write.mode("overwrite").parquet(summary_path)


def upsert_artist_lookups(artists: DataFrame, catalogue: DataFrame, now: dt.datetime,
                          out_path: str) -> None:
    """Apply every resolved lookup to the dimension and write the new version."""
    updates = catalogue.select("artist_id", *artist_dim.METADATA_COLUMNS)
    write_artist_table(artist_dim.upsert_artists(artists, updates, now), out_path)
