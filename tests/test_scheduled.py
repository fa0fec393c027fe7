"""The recurring run: every table as a full build would have it, whatever came in when. All responses are made up."""

import random

import pytest
from pyspark.sql import functions as F

from playstats.operators.plays import play_history_build
from playstats.plans import publish, scheduled
from playstats.schemas import PLAY_COLUMNS
from playstats.session import fresh_dir
from playstats.sources import play_store
from tests.builders import artists, feed, item, payload, track, ts
from tests.compare import spark_rows

NOW = ts("2024-05-01T00:00:00")
CATALOGUE = ("artist_id STRING, artist_name STRING, image_url STRING, profile_url STRING, genres ARRAY<STRING>, popularity INT, "
             "fetched_at TIMESTAMP")


@pytest.fixture(scope="module")
def landed(spark):
    rng = random.Random(6)
    rows = []
    for i in range(60):
        day = f"2024-0{i // 15 + 1}-{i % 15 + 1:02}"
        credits = [rng.randrange(4) for _ in range(5)]
        items = [item(f"{day}T0{rng.randrange(10)}:00:00Z", track(f"t{rng.randrange(9)}", artists=[(f"a{a}", f"Band {a}")])) for a in credits]
        rows.append((i, i % 3, f"{day}T12:00:00", payload(items)))
    rows += [(100, 1, "2024-04-20T12:00:00", "{"), (101, 1, "2024-04-20T12:00:00", '{"items": []}'), rows[3]]
    return feed(spark, rows)


def test_every_table_equals_a_full_build_after_each_run(spark, landed):
    known = artists(spark, [("a0", "Band 0", "i", ["rock"], 5)])
    catalogue = spark.createDataFrame([(f"a{i}", f"Band {i}", "i", None, ["pop"], 5, NOW) for i in (1, 2)], CATALOGUE)
    root = fresh_dir(spark, "scheduled-test")
    scheduled.create_store(known, root)
    late = F.col("id") % 4 == 0          # lands in the second run, whenever it was collected
    first = scheduled.run(landed.where(~late), catalogue, root, "hourly", NOW)
    assert {r.table_name: r.row_count for r in first.collect()}["raw_history"] == 45

    reports = [scheduled.run(landed.where(late), catalogue, root, "hourly", NOW).collect() for _ in range(2)]
    assert reports[0] == reports[1] and len(reports[0]) == 12
    counts = {r.table_name: r.row_count for r in reports[0]}
    plays = play_history_build(landed)
    assert spark_rows(play_store.read_plays(spark, f"{root}/track_history"), PLAY_COLUMNS) == spark_rows(plays, PLAY_COLUMNS)
    assert (counts["raw_history"], counts["artists"], counts["track_history"]) == (60, 3, plays.count())
    for name, mart in publish.build_marts(plays, spark.read.parquet(f"{root}/artists")).items():
        assert spark_rows(spark.table(f"hourly.{name}"), mart.columns) == spark_rows(mart, mart.columns), name
        assert counts[name] == mart.count()
    assert spark.table("hourly.source_freshness").count() == 3


def test_failed_assertions_are_reported_by_table(spark):
    root = fresh_dir(spark, "scheduled-test")
    scheduled.create_store(artists(spark, [("a1", "Zed", "i", [], 5)]), root)
    lost = feed(spark, [(1, 7, "2024-01-01T11:00:00", payload([item("2024-01-01T10:00:00Z", {**track(), "id": None})]))])
    report = {r.table_name: r.failed_assertions for r in scheduled.run(lost, spark.createDataFrame([], CATALOGUE), root, "failing", NOW).collect()}
    assert report.pop("track_history") == report.pop("recent_tracks") == 1 and not any(report.values())


def test_a_view_shows_its_old_rows_until_the_new_ones_are_written(spark, tmp_path):
    old = spark.range(3).select(F.col("id").alias("play_count"))
    publish.publish_views(spark, {"chart": old}, str(tmp_path), "switched", {"chart": "It's a chart"})
    reader = spark.table("switched.chart")
    with pytest.raises(Exception, match="stop"):
        publish.publish_views(spark, {"chart": old.select(F.raise_error(F.lit("stop")).alias("play_count"))}, str(tmp_path), "switched", {})
    assert spark.table("switched.chart").count() == 3
    publish.publish_views(spark, {"chart": old.limit(1)}, str(tmp_path), "switched", {"chart": "It's a chart"})
    assert spark.table("switched.chart").count() == 1 and reader.count() == 3
    described = {r.col_name: r for r in spark.sql("DESCRIBE TABLE EXTENDED switched.chart").collect()}
    assert described["play_count"].comment == "Number of plays." and described["Comment"].data_type == "It's a chart"
    assert described["Type"].data_type == "VIEW"
