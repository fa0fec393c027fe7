"""Erasing listeners on request, from every stored table and from the charts their plays went into.

It works on a store as :mod:`playstats.plans.scheduled` keeps it. Parquet files can't lose
single rows, so each table is written anew without them: first to a folder
beside it, which is marked once complete, and from there over the table. An erasure that
was interrupted is repeated before anything else is loaded; it then finishes
the copies it finds first, so that no table stays incomplete.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstats.plans import jobs, marts, publish
from playstats.schemas import PLAY_COLUMNS
from playstats.sources import fs, play_store

REQUESTS, REQUESTS_DDL = "erased_listeners", "listener_id BIGINT"

SERVICE_REPORTS = {
    "global_daily_totals": "Service-wide totals per UTC day.",
    "global_top_tracks_calendar": "Per month and year: the 50 most played tracks of the whole service.",
    "global_top_artists_rolling": "Per trailing window: the 50 most played primary artists of the whole service.",
}


def without_erased(rows: DataFrame, root: str) -> DataFrame:
    """``rows`` without those of listeners erased from the store at ``root``."""
    erased = fs.read_parquet_or_none(rows.sparkSession, f"{root}/{REQUESTS}", REQUESTS_DDL)
    return rows if erased is None else rows.join(erased, "listener_id", "left_anti").select(*rows.columns)


def publish_reports(artists: DataFrame, root: str, database: str, listener_marts: dict[str, DataFrame] | None = None) -> None:
    """Publish the marts and the service-wide charts from the store's plays.

    ``listener_marts`` are the nine marts, where their rows are already known.
    """
    plays = play_store.read_plays(artists.sparkSession, f"{root}/track_history").select(*PLAY_COLUMNS)
    known = publish.build_marts(plays, artists, share=False) if listener_marts is None else listener_marts
    service = {"global_daily_totals": marts.global_daily_totals(plays),
               "global_top_tracks_calendar": marts.global_top_tracks_calendar(plays),
               "global_top_artists_rolling": marts.global_top_artists_rolling(plays, artists)}
    publish.publish_views(artists.sparkSession, {**known, **service}, f"{root}/marts", database,
                          {**publish.MART_DESCRIPTIONS, **SERVICE_REPORTS})


def tables(spark: SparkSession, root: str, database: str) -> dict[str, DataFrame]:
    """Every table and report that holds listeners' data."""
    stored = {"raw_history": jobs.read_stored_snapshots(spark, f"{root}/raw_history"),
              "track_history": play_store.read_plays(spark, f"{root}/track_history"),
              "rejected_feed_items": spark.read.schema(jobs.REJECT_DDL).parquet(f"{root}/rejects")}
    return stored | {name: spark.table(f"`{database}`.`{name}`") for name in [*publish.MART_DESCRIPTIONS, *SERVICE_REPORTS]}


def _emptied(spark: SparkSession, path: str, schema) -> None:
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(path)


def _rewrite(root: str, name: str, read: Callable[[str], DataFrame], write: Callable[[DataFrame, str], None]) -> None:
    """Write a stored table anew without the erased listeners."""
    path, kept = f"{root}/{name}", f"{root}/{name}__kept"
    spark = SparkSession.active()

    def finish() -> None:
        rows = read(kept)
        write(rows, path)
        _emptied(spark, kept, rows.schema)

    if fs.exists(spark, f"{kept}/{play_store.READY}"):
        finish()
    without_erased(read(path), root).write.mode("overwrite").parquet(kept)
    fs.touch(spark, f"{kept}/{play_store.READY}")
    finish()


def _written(partition: str | None = None) -> Callable[[DataFrame, str], None]:
    def write(rows: DataFrame, path: str) -> None:
        if partition:
            rows = rows.hint("rebalance", partition)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*[partition] if partition else []).parquet(path)
    return write


def erase_listeners(requests: DataFrame, artists: DataFrame, root: str, database: str, marts_current: bool = False) -> None:
    """Erase the listeners in ``requests`` as if they had never been there.

    The requests are stored first, so later loads leave these listeners out even if they are
    delivered again. Then every table is rewritten, their unreadable responses included, the reports
    are published anew, and the earlier versions of all reports in the store are emptied, also for
    readers still at work on them. Reports of the recurring run that are not
    published here stay empty until its next run.

    A listener's rows in the nine marts come from that listener's plays alone. So if the marts were published from the
    store's present plays and from ``artists``, as ``marts_current`` says, they are
    published anew without the erased rows; otherwise they are computed again. The service-wide charts always are.
    """
    spark = requests.sparkSession
    listeners = requests.select(F.col("listener_id").cast("bigint")).where("listener_id is not null").distinct()
    without_erased(listeners, root).write.mode("append").parquet(f"{root}/{REQUESTS}")

    plays = f"{root}/track_history"
    play_store.recover_pending(spark, plays)
    for left_over in fs.list_dirs(spark, f"{plays}__staging"):
        _emptied(spark, left_over, play_store.PLAY_ROW_DDL)
    layout = play_store.table_granularity(spark, plays) or play_store.MONTH
    play_rows = f"{play_store.PLAY_ROW_DDL}, {play_store.partition_column(layout)} DATE"
    _rewrite(root, "raw_history", lambda path: jobs.read_stored_snapshots(spark, path), _written(jobs.SNAPSHOT_PARTITION))
    _rewrite(root, "quarantine", spark.read.schema(jobs.QUARANTINE_DDL).parquet, _written())
    _rewrite(root, "rejects", spark.read.schema(jobs.REJECT_DDL).parquet, _written())
    _rewrite(root, "track_history", spark.read.schema(play_rows).parquet, lambda rows, path: play_store.write_plays(rows, path, layout))

    earlier = [(report.rstrip("/").rsplit("/", 1)[-1], version)
               for report in fs.list_dirs(spark, f"{root}/marts") for version in fs.list_dirs(spark, report)]
    kept = {name: without_erased(spark.table(f"`{database}`.`{name}`"), root) for name in publish.MART_DESCRIPTIONS} if marts_current else None
    publish_reports(artists, root, database, kept)
    for name, version in earlier:
        view = f"`{database}`.`{name}`"
        _emptied(spark, version, spark.table(view).schema if spark.catalog.tableExists(view) else REQUESTS_DDL)
