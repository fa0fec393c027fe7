"""Reading the three landed tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from playstats import schemas


def read_table(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Scan a Parquet table with an explicit schema (never inferred)."""
    return spark.read.schema(ddl).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Redistribute a scan that yields fewer splits than the session can run at once.

    A table written as a few large, unsplittable row groups would otherwise be
    parsed by a handful of tasks. Large inputs already have many splits and are
    returned unchanged, so no shuffle is added where the scan is parallel.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= parallelism:
        return df
    return df.repartition(parallelism)


class LandedTables:
    """The feed responses, artist lookups and stored artist dimension in one folder.

    Each table is ``<folder>/<name>.parquet``; reads are lazy, so only the
    columns a query uses are scanned.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, name: str) -> str:
        return os.path.join(self.folder, f"{name}.parquet")

    @property
    def feed_snapshots(self) -> DataFrame:
        return spread(read_table(self.spark, self.path("feed_snapshots"), schemas.FEED_SNAPSHOTS))

    @property
    def artist_responses(self) -> DataFrame:
        return read_table(self.spark, self.path("artist_responses"), schemas.ARTIST_RESPONSES)

    @property
    def artists(self) -> DataFrame:
        return read_table(self.spark, self.path("artists"), schemas.ARTISTS)
