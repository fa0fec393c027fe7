"""Write jobs: idempotent reruns, quarantine, staged upserts and recovery."""

import os

import pytest
from pyspark.sql import functions as F

import playstats.queries as q
from playstats.plans import jobs
from playstats.schemas import PLAY_COLUMNS
from playstats.session import fresh_dir
from playstats.sources import play_store
from playstats.sources.tables import LandedTables
from tests.builders import feed, item, payload
from tests.compare import spark_rows


def test_ingest_rerun_adds_nothing_and_quarantines_invalid(spark):
    good = payload([item("2024-01-01T10:00:00Z")])
    rows = [(1, 7, "2024-01-01T11:00:00", good), (1, 7, "2024-01-01T11:00:00", good),
            (2, 7, "2024-01-01T12:00:00", '{"items": []}'),
            (3, 7, "2024-01-01T13:00:00", '{"error": {"status": 503}}'),
            (4, 7, "2024-01-01T14:00:00", good[:25])]
    root = fresh_dir(spark, "ingest-test")
    summary = jobs.ingest_snapshots(feed(spark, rows), f"{root}/s", f"{root}/q").collect()[0]
    assert (summary.responses_ok, summary.skipped_empty, summary.skipped_error,
            summary.quarantined_invalid) == (1, 1, 1, 1)
    jobs.ingest_snapshots(feed(spark, rows), f"{root}/s", f"{root}/q")
    stored = jobs.read_stored_snapshots(spark, f"{root}/s")
    assert [r.id for r in stored.collect()] == [1]
    assert stored.collect()[0].payload == good
    assert [r.id for r in spark.read.parquet(f"{root}/q").collect()] == [4]


def test_incremental_rerun_changes_nothing(spark, data_dir):
    snaps = LandedTables(spark, os.path.join(data_dir, "odd")).feed_snapshots
    root = fresh_dir(spark, "increment-test")
    table, rejects = f"{root}/plays", f"{root}/rejects"
    jobs.build_play_table(snaps.where(F.col("collected_at") < "2025-06-01"), table, rejects)
    assert jobs.load_play_increment(snaps, table, rejects) > 0
    before = spark_rows(play_store.read_plays(spark, table), PLAY_COLUMNS)
    assert jobs.load_play_increment(snaps, table, rejects) == 0
    after = spark_rows(play_store.read_plays(spark, table), PLAY_COLUMNS)
    assert before == after
    full = q.play_history(spark, os.path.join(data_dir, "odd"))
    assert after == spark_rows(full, PLAY_COLUMNS)


@pytest.fixture(params=["dynamic", "static"])
def overwrite_mode(spark, request):
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", request.param)
    yield
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)


def _snapshots(spark, days):
    return feed(spark, [(d, 7, f"2024-0{d}-01T11:00:00", payload([item(f"2024-0{d}-01T10:00:00Z")])) for d in days])


def _months(spark, table):
    return sorted(r.played_at.month for r in play_store.read_plays(spark, table).collect())


def test_full_build_replaces_the_table(spark, overwrite_mode):
    root = fresh_dir(spark, "rebuild-test")
    jobs.build_play_table(_snapshots(spark, [1, 2, 3]), f"{root}/plays", f"{root}/rejects")
    jobs.build_play_table(_snapshots(spark, [2]), f"{root}/plays", f"{root}/rejects")
    assert _months(spark, f"{root}/plays") == [2]


@pytest.mark.parametrize("published_first", [False, True])
def test_interrupted_upsert_is_finished_by_the_next_run(spark, overwrite_mode, monkeypatch, published_first):
    root = fresh_dir(spark, "recover-test")
    table, rejects = f"{root}/plays", f"{root}/rejects"
    jobs.build_play_table(_snapshots(spark, [1]), table, rejects)
    publish = play_store._publish

    def interrupted(spark, staged, path):
        if published_first:
            publish(spark, staged, path)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(play_store, "_publish", interrupted)
        jobs.load_play_increment(_snapshots(spark, [1, 2, 3]), table, rejects)
    jobs.load_play_increment(_snapshots(spark, [1, 2, 3, 4]), table, rejects)
    assert _months(spark, table) == [1, 2, 3, 4]


def test_full_build_voids_an_interrupted_upsert(spark, overwrite_mode, monkeypatch):
    root = fresh_dir(spark, "void-test")
    table, rejects = f"{root}/plays", f"{root}/rejects"
    jobs.build_play_table(_snapshots(spark, [1]), table, rejects)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(play_store, "_publish", lambda *_: 1 / 0)
        jobs.load_play_increment(_snapshots(spark, [1, 2]), table, rejects)
    jobs.build_play_table(_snapshots(spark, [1, 3]), table, rejects)
    assert play_store.recover_pending(spark, table) == 0
    assert _months(spark, table) == [1, 3]


def test_mart_refresh_publishes_described_tables(spark, data_dir):
    summary = {r.table: r for r in q.mart_refresh(spark, os.path.join(data_dir, "sf0.001")).collect()}
    assert len(summary) == 9
    table = spark.sql("DESCRIBE TABLE EXTENDED analytics.top_tracks_rolling").collect()
    comments = {r.col_name: r.comment for r in table}
    assert comments["play_count"] == "Number of plays."
    assert any(r.col_name == "Comment" for r in table)


def test_new_responses_add_one_file_to_each_day(spark):
    root = fresh_dir(spark, "files-test")
    plays = payload([item("2024-01-01T10:00:00Z")])
    rows = feed(spark, [(i, 7, f"2024-01-0{i % 3 + 1}T11:00:00", plays) for i in range(60)]).repartition(8)
    jobs.ingest_snapshots(rows, f"{root}/s", f"{root}/q")
    stored = jobs.read_stored_snapshots(spark, f"{root}/s")
    assert stored.count() == 60 and len(stored.inputFiles()) == 3


def test_first_batch_goes_straight_into_the_play_table(spark):
    root = fresh_dir(spark, "first-batch-test")
    jobs.fold_plays(_snapshots(spark, [1, 2]), f"{root}/plays", f"{root}/rejects", play_store.MONTH).unpersist()
    assert _months(spark, f"{root}/plays") == [1, 2]
    assert not os.path.exists(f"{root}/plays__staging")
