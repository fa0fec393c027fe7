"""Streaming ingest of landed feed responses and the play-table fold."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from playstats import schemas
from playstats.plans import jobs, marts
from playstats.sources import play_store

DAILY_TOTALS_COLUMNS = ["listener_id", "play_date", "play_count", "distinct_track_count",
                        "total_minutes", "total_hours", "total_days", "total_duration_ms"]


def read_landed_stream(spark: SparkSession, landing_dir: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed feed responses as a stream of Parquet files."""
    reader = spark.readStream.schema(schemas.FEED_SNAPSHOTS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(landing_dir)


def _start(stream: DataFrame, fold: Callable[[DataFrame, int], None], checkpoint: str,
           name: str, available_now: bool) -> StreamingQuery:
    writer = (stream.writeStream.queryName(name).foreachBatch(fold)
              .option("checkpointLocation", checkpoint))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def stream_snapshot_ingest(stream: DataFrame, table_path: str, quarantine_path: str,
                           checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Store each landed response once as it arrives; quarantine invalid payloads."""
    def fold(batch: DataFrame, batch_id: int) -> None:
        jobs.ingest_snapshots(batch, table_path, quarantine_path)
    return _start(stream, fold, checkpoint, "snapshot_ingest", available_now)


def stream_plays(stream: DataFrame, table_path: str, rejects_path: str, checkpoint: str,
                 available_now: bool = True, granularity: str = play_store.DAY) -> StreamingQuery:
    """Fold landed responses into the play table with a restartable upsert."""
    def fold(batch: DataFrame, batch_id: int) -> None:
        jobs.fold_plays(batch, table_path, rejects_path, granularity).unpersist()
    return _start(stream, fold, checkpoint, "play_fold", available_now)


def stream_daily_totals(stream: DataFrame, table_path: str, rejects_path: str,
                        totals_path: str, checkpoint: str, available_now: bool = True,
                        granularity: str = play_store.DAY) -> StreamingQuery:
    """Keep per-listener daily totals current as responses arrive.

    Each batch is folded into the play table first; then the partitions it
    touched are recomputed from the play table and replace the same
    partitions of the totals table, which shares the play table's layout. A re-delivered play is one row of the play table, so it never counts
    twice, and a replaced play counts with its newest values.
    """
    def fold(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        touched = jobs.fold_plays(batch, table_path, rejects_path, granularity)
        layout = play_store.table_granularity(spark, table_path)
        column = play_store.partition_column(layout)
        plays = play_store.read_plays(spark, table_path).join(touched, column, "left_semi")
        daily = marts.daily_listening_totals(plays.drop(column))
        if column != "play_date":
            daily = daily.withColumn(column, play_store.partition_value(F.col("play_date"), layout))
        (daily.hint("rebalance", column).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(totals_path))
        touched.unpersist()
    return _start(stream, fold, checkpoint, "daily_totals", available_now)


def read_daily_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    return (spark.read.parquet(totals_path)
            .withColumn("play_date", F.col("play_date").cast("date"))
            .select(*DAILY_TOTALS_COLUMNS))


def stream_artist_enrichment(stream: DataFrame, artists_path: str, catalogue: DataFrame,
                             checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Add dimension rows for new lead artists as responses arrive.

    Lead ids of each batch are checked against the dimension as it stands, so
    an id is added once, at its first appearance; a replayed batch finds its
    ids present and adds nothing. New rows are stamped with the batch time.
    """
    def fold(batch: DataFrame, batch_id: int) -> None:
        jobs.add_new_artists(batch, artists_path, catalogue)
    return _start(stream, fold, checkpoint, "artist_enrichment", available_now)


def await_done(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish, raising its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


