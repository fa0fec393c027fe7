"""Streaming fold on made-up responses: arrival order and replays do not matter."""

from playstats.operators.plays import play_history_build
from playstats.schemas import PLAY_COLUMNS
from playstats.session import fresh_dir
from playstats.sources import play_store
from playstats.streaming import feed as streams
from tests.builders import feed, item, payload, track
from tests.compare import spark_rows

ROWS = [
    (1, 7, "2024-01-01T11:00:00", payload([item("2024-01-01T10:00:00Z", track(name="old"))])),
    (2, 7, "2024-01-02T11:00:00", payload([item("2024-01-01T10:00:00.000Z", track(name="new")),
                                            item("2024-01-02T09:00:00Z", track(tid="t2"))])),
    (3, 8, "2024-01-02T11:00:00", payload([item("2024-01-02T09:00:00Z", track(tid="t3"))])),
    (3, 8, "2024-01-02T11:00:00", payload([item("2024-01-02T09:00:00Z", track(tid="t3"))])),
    (4, 8, "2024-01-03T11:00:00", '{"items": [], "cursors": null}'),
]


def _run(spark, landing, table, checkpoint):
    stream = streams.read_landed_stream(spark, landing, max_files_per_trigger=1)
    streams.await_done(streams.stream_plays(stream, table, f"{table}-rejects", checkpoint,
                                            granularity=play_store.MONTH))


def test_out_of_order_files_and_replays_equal_the_full_build(spark):
    root = fresh_dir(spark, "stream-test")
    landing, table = f"{root}/landing", f"{root}/plays"
    # newest responses land first, one file each
    for row in reversed(ROWS):
        feed(spark, [row]).coalesce(1).write.mode("append").parquet(landing)
    _run(spark, landing, table, f"{root}/cp1")
    want = spark_rows(play_history_build(feed(spark, ROWS)), PLAY_COLUMNS)
    got = spark_rows(play_store.read_plays(spark, table), PLAY_COLUMNS)
    assert got == want
    assert {r.track_name for r in play_store.read_plays(spark, table).collect()} >= {"new"}
    # a second stream over the same files (a full replay) changes nothing
    _run(spark, landing, table, f"{root}/cp2")
    assert spark_rows(play_store.read_plays(spark, table), PLAY_COLUMNS) == want
