"""The recurring run, from newly landed responses to tested marts.

A store is a folder with the tables ``raw_history``, ``track_history``, ``artists``
and their by-products. Every step leaves a table as it is when it meets the same rows
again, so a run that failed half-way is simply repeated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstats.plans import erasure, jobs, publish, quality
from playstats.schemas import ARTISTS, PLAY_COLUMNS
from playstats.sources import play_store

REPORT = "table_name STRING, row_count BIGINT, failed_assertions BIGINT"


def create_store(artists: DataFrame, root: str) -> None:
    """Start a store with the artists known so far."""
    jobs.write_artist_table(artists, f"{root}/artists")


def load(landed: DataFrame, root: str) -> None:
    """Store new responses and merge their plays into the history; erased listeners' are left out."""
    landed = erasure.without_erased(landed, root)
    jobs.ingest_snapshots(landed, f"{root}/raw_history", f"{root}/quarantine")
    jobs.fold_plays(landed, f"{root}/track_history", f"{root}/rejects", play_store.MONTH).unpersist()


def run(landed: DataFrame, catalogue: DataFrame, root: str, database: str, now: dt.datetime) -> DataFrame:
    """Take in the responses landed since the last run and bring every table up to date.

    New responses are stored, their new lead artists looked up in ``catalogue``, and their plays
    merged into the history; older responses are not read again, and those of erased listeners are left out. The marts are then
    published as views in ``database``, with ``mart_checks``, the outcome of every
    assertion on them, and ``source_freshness`` as of ``now``. Returns how many
    rows each table holds and how many of its assertions fail.
    """
    spark = landed.sparkSession
    landed = erasure.without_erased(landed, root)
    load(landed, root)
    jobs.add_new_artists(landed, f"{root}/artists", catalogue, now)

    stored = jobs.read_stored_snapshots(spark, f"{root}/raw_history")
    artists = spark.read.schema(ARTISTS).parquet(f"{root}/artists")
    plays = play_store.read_plays(spark, f"{root}/track_history").select(*PLAY_COLUMNS)
    marts = publish.refresh_marts(plays, artists, f"{root}/marts", database)
    publish.publish_views(spark, {"source_freshness": quality.source_freshness(stored, now)}, f"{root}/marts", database,
                          {"source_freshness": "Per listener: age of the newest stored response, graded pass, warn or error"})

    failed = {r["model"]: r["n"] for r in spark.table(f"`{database}`.`mart_checks`").where(~F.col("passed"))
              .groupBy("model").agg(F.count(F.lit(1)).alias("n")).collect()}
    report = [("raw_history", stored.count(), 0), ("artists", artists.count(), 0),
              ("track_history", plays.count(), failed.get("play_history_build", 0))]
    report += [(r["table"], r["row_count"], r["failed_checks"]) for r in marts.collect()]
    return spark.createDataFrame(report, REPORT)
