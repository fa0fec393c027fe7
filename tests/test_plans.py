"""Physical-plan properties of the marts: no Python, bounded top-n, partitioned windows."""

import os
import re

import pytest

import playstats.queries as q

TOP_N = ["top_tracks_rolling", "top_tracks_calendar", "top_artists_rolling", "top_artists_calendar",
         "top_genres_rolling", "top_genres_calendar", "global_top_tracks_calendar",
         "global_top_artists_rolling", "recent_tracks"]
OTHERS = ["play_history", "daily_listening_totals", "listening_totals_windows", "warehouse_tests",
          "latest_cursor", "snapshot_parse_status", "daily_minutes_series"]


def _plan(spark, name, data_dir):
    df = getattr(q, name)(spark, os.path.join(data_dir, "sf0.001"))
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", TOP_N + OTHERS)
def test_no_python_in_plans(spark, data_dir, name):
    plan = _plan(spark, name, data_dir)
    assert not re.search(r"PythonUDF|BatchEvalPython|ArrowEvalPython|MapInPandas|FlatMapGroupsInPandas", plan)


@pytest.mark.parametrize("name", TOP_N)
def test_top_n_is_limited_before_the_shuffle(spark, data_dir, name):
    plan = _plan(spark, name, data_dir)
    assert "WindowGroupLimit" in plan and "Partial" in plan


def unpartitioned_windows(plan: str) -> list[str]:
    """Window specs whose first entry is a sort key, i.e. that have no partition keys."""
    specs = re.findall(r"windowspecdefinition\(([^,)]*)", plan)
    return [s for s in specs if re.search(r" (ASC|DESC) NULLS (FIRST|LAST)$", s.strip())]


def test_unpartitioned_window_is_detected(spark):
    from pyspark.sql import Window, functions as F
    df = spark.range(10).withColumn("r", F.row_number().over(Window.orderBy("id")))
    df.collect()
    assert unpartitioned_windows(df._jdf.queryExecution().executedPlan().toString())


@pytest.mark.parametrize("name", TOP_N + OTHERS)
def test_every_window_is_partitioned(spark, data_dir, name):
    """A window without partition keys would pull all rows into one task."""
    plan = _plan(spark, name, data_dir)
    assert "windowspecdefinition" not in plan or not unpartitioned_windows(plan)


def test_a_heavy_listener_is_spread_over_tasks(spark, data_dir):
    """With facts too large to broadcast, plays are joined and counted by more than their listener."""
    before = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")}
    for key in before:
        spark.conf.set(key, "-1")
    try:
        plans = [_plan(spark, name, data_dir) for name in ("top_tracks_rolling", "plays_after_cursor")]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    for plan in plans:
        assert re.search(r"hashpartitioning\(listener_id#\d+L?, _share#\d+", plan)
    assert re.search(r"hashpartitioning\(listener_id#\d+L?, track_id#\d+, track_name#\d+", plans[0])


def test_dimension_scan_reads_only_the_columns_used(spark, data_dir):
    plan = _plan(spark, "top_artists_rolling", data_dir)
    scans = [line for line in plan.splitlines()
             if "FileScan parquet" in line and "artists.parquet" in line]
    assert scans
    for line in scans:
        read = re.search(r"ReadSchema: struct<([^>]*)>", line)
        if read:
            assert sorted(c.split(":")[0] for c in read.group(1).split(",")) == \
                ["artist_id", "artist_name", "image_url"]
        else:
            columns = re.search(r"FileScan parquet \[([^\]]*)\]", line).group(1)
            assert sorted(c.split("#")[0] for c in columns.split(",")) == \
                ["artist_id", "artist_name", "image_url"]
