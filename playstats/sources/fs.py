"""Small file-system helpers that work for any Hadoop-supported path.

They go through the session's Hadoop FileSystem, so the same code handles
local folders, HDFS and object stores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Sub-folders of ``path`` (empty when it does not exist), sorted by name."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().toString()) for s in fs.listStatus(p) if s.isDirectory())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file."""
    fs, p = _fs_and_path(spark, path)
    fs.create(p, True).close()


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (never a caller's path)."""
    fs, p = _fs_and_path(spark, path)
    fs.delete(p, True)


def read_parquet_or_none(spark: SparkSession, path: str, ddl: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    if not exists(spark, path):
        return None
    return spark.read.schema(ddl).parquet(path)
