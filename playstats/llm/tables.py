"""Reading tables and storing intermediate ones in the shared scratch folder."""

from __future__ import annotations

from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playstats.session import fresh_dir
from playstats.sources.fs import delete_own

CLEAN_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
TEXTS_PER_BATCH = 1_000
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


@contextmanager
def shuffles_removed(spark: SparkSession):
    """Within the block, a finished write gives back the disk its shuffles took."""
    before = spark.conf.get(CLEAN_SHUFFLES, "false")
    spark.conf.set(CLEAN_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEAN_SHUFFLES, before)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and return the table read back.

    This cuts the lineage at a copy that outlives any executor. From here on, the
    session hands at most 1,000 rows at a time to Python: documents are long,
    and Spark's usual 10,000 would fill the workers' memory.
    """
    spark = df.sparkSession
    spark.conf.set(BATCH_ROWS, TEXTS_PER_BATCH)
    path = fresh_dir(spark, name)
    with shuffles_removed(spark):
        df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def numbered(df: DataFrame) -> tuple[DataFrame, str]:
    """Give every row a number of its own; returns the table, stored, and the new column's name.

    For tables whose own ids may be null or occur more than once.
    """
    name = "row"
    while name in df.columns:
        name += "_"
    return stored(df.withColumn(name, F.monotonically_increasing_id()), "numbered"), name


def discard(table: DataFrame) -> None:
    """Delete a table that :func:`stored` wrote, once nothing reads it any more."""
    delete_own(table.sparkSession, _folders.pop(table))
