"""The stored play table: Parquet partitioned by play day or month, upserted in place.

The table is partitioned by month (``play_month``, the month's first day) unless
the caller asks for UTC days (``play_date``), which suit a table with a million
plays a day or more: an hourly upsert then rewrites only today's partition and
the few days its late or re-delivered plays fall on. The layout of an existing
table is read back from the table itself, so later writes keep it.

Plain Parquet has no transactions, so an upsert is done in two steps: the
merged rows of the touched partitions are first written to a staging folder
(complete when it holds the marker ``_READY``), then copied over the table with dynamic
partition overwrite, which replaces only those partitions. A staging folder
that is complete but not marked ``_PUBLISHED`` belongs to an interrupted run;
the next run publishes it before doing anything else, so a crash at any point
loses nothing and a retry converges to the same table. A full build first marks
such copies as void, since they belong to the table that it replaces.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playstats.operators.plays import keep_winners, merge_plays
from playstats.schemas import PLAY_COLUMNS, PLAY_LINEAGE
from playstats.sources import fs

DAY, MONTH = "day", "month"
PARTITION_COLUMNS = {DAY: "play_date", MONTH: "play_month"}
# Rows per written file; a large partition is split into several files.
MAX_RECORDS_PER_FILE = 5_000_000
READY, PUBLISHED = "_READY", "_PUBLISHED"

PLAY_ROW_DDL = ("listener_id BIGINT, played_at TIMESTAMP, track_id STRING, track_name STRING, "
                "artist_names STRING, album_name STRING, album_cover_url STRING, "
                "duration_ms INT, explicit BOOLEAN, context_uri STRING, ingested_at TIMESTAMP, "
                "snapshot_id BIGINT, item_position INT")


def partition_column(granularity: str) -> str:
    return PARTITION_COLUMNS[granularity]


def partition_value(played_at: Column, granularity: str) -> Column:
    """The partition a play belongs to (a DATE: the day, or the month's first day)."""
    day = F.to_date(played_at)
    return day if granularity == DAY else F.trunc(day, "month")


def table_granularity(spark: SparkSession, path: str) -> str | None:
    """The layout of an existing table, from its partition folders (None if empty)."""
    for sub in fs.list_dirs(spark, path):
        name = os.path.basename(sub.rstrip("/"))
        for granularity, column in PARTITION_COLUMNS.items():
            if name.startswith(column + "="):
                return granularity
    return None


def with_partition(plays: DataFrame, granularity: str) -> DataFrame:
    return plays.withColumn(partition_column(granularity),
                            partition_value(F.col("played_at"), granularity))


def stored_columns(df: DataFrame, granularity: str) -> DataFrame:
    return df.select(*PLAY_COLUMNS, *PLAY_LINEAGE, partition_column(granularity))


def read_plays(spark: SparkSession, path: str) -> DataFrame:
    """The stored play table with its lineage and partition columns."""
    granularity = table_granularity(spark, path) or MONTH
    ddl = f"{PLAY_ROW_DDL}, {partition_column(granularity)} DATE"
    return spark.read.schema(ddl).parquet(path)


def _writer(df: DataFrame, granularity: str):
    """Bring each partition's rows together; adaptive execution splits large partitions over tasks."""
    column = partition_column(granularity)
    return (df.hint("rebalance", column).write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
            .partitionBy(column))


def write_plays(plays: DataFrame, path: str, granularity: str = MONTH) -> None:
    """Replace the whole table (a full build), whatever partitions it had."""
    spark = plays.sparkSession
    for staged in _pending(spark, path):
        fs.touch(spark, f"{staged}/{PUBLISHED}")
    (_writer(stored_columns(with_partition(plays, granularity), granularity), granularity)
     .mode("overwrite").option("partitionOverwriteMode", "static").parquet(path))


def _staging_root(table_path: str) -> str:
    return table_path.rstrip("/") + "__staging"


def _publish(spark: SparkSession, staged: str, table_path: str) -> None:
    granularity = table_granularity(spark, staged)
    if granularity is None:
        return
    # The staged files already hold one partition each, so they are copied without another shuffle.
    (read_plays(spark, staged).write.option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
     .partitionBy(partition_column(granularity)).mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(table_path))


def _pending(spark: SparkSession, table_path: str) -> list[str]:
    """Staged copies that are complete but not published."""
    return [staged for staged in fs.list_dirs(spark, _staging_root(table_path))
            if fs.exists(spark, f"{staged}/{READY}") and not fs.exists(spark, f"{staged}/{PUBLISHED}")]


def recover_pending(spark: SparkSession, table_path: str) -> int:
    """Publish staged upserts left complete by an interrupted run; returns how many."""
    pending = _pending(spark, table_path)
    for staged in pending:
        _publish(spark, staged, table_path)
        fs.touch(spark, f"{staged}/{PUBLISHED}")
    return len(pending)


def upsert_plays(spark: SparkSession, table_path: str, batch: DataFrame, batch_wins: bool,
                 granularity: str = DAY) -> DataFrame:
    """Merge ``batch`` (play rows with lineage) into the stored table.

    With ``batch_wins`` the batch holds one row per play key. Without it, the batch may
    hold every candidate: the winner rule is applied once, to stored and new rows together.
    Only the partitions the batch touches are read and rewritten: their values,
    at most one per day or month, are put into the scan's filter. An existing
    table keeps its layout; ``granularity`` applies to a new one. Returns the
    touched partition values (one row each, kept on disk).
    """
    recover_pending(spark, table_path)
    granularity = table_granularity(spark, table_path) or granularity
    column = partition_column(granularity)
    batch = stored_columns(with_partition(batch, granularity), granularity)
    touched = batch.select(column).distinct().persist()
    merged = batch.drop(column)
    if fs.exists(spark, table_path) and table_granularity(spark, table_path):
        stored = read_plays(spark, table_path)
        affected = stored.where(F.col(column).isin([row[0] for row in touched.collect()])).drop(column)
        merged = merge_plays(affected, merged, batch_wins=batch_wins)
    elif not batch_wins:
        # Nothing to protect yet, and a batch repeated after a failure converges to the same rows.
        (_writer(stored_columns(with_partition(keep_winners(merged), granularity), granularity), granularity)
         .mode("append").parquet(table_path))
        return touched
    staged = os.path.join(_staging_root(table_path), f"run-{uuid.uuid4().hex}")
    (_writer(stored_columns(with_partition(merged, granularity), granularity), granularity)
     .mode("overwrite").parquet(staged))
    fs.touch(spark, f"{staged}/{READY}")
    _publish(spark, staged, table_path)
    fs.delete_own(spark, staged)
    return touched
