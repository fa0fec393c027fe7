"""The year in review and retention by cohort, on cases worked out by hand. All plays are made up."""

import datetime as dt

from playstats.plans.engagement import listener_retention, yearly_recap
from tests.builders import artists, ts

PLAYS = ("listener_id BIGINT, played_at TIMESTAMP, track_id STRING, track_name STRING, artist_names STRING, duration_ms INT, "
         "album_cover_url STRING")


def plays(spark, rows):
    return spark.createDataFrame([(who, ts(f"{at}T12:00:00"), track, track and track.upper(), names, ms, None)
                                  for who, at, track, names, ms in rows], PLAYS)


def test_yearly_recap(spark):
    found = yearly_recap(plays(spark, [
        (1, "2023-12-30", "a", "Zed", 60000), (1, "2023-12-31", "a", "Zed", 60000),
        (1, "2024-01-01", "a", "Abe, Zed", None), (1, "2024-01-02", "b", "Zed", 120000),    # the streak starts anew
        (1, "2024-01-04", "b", "Zed", 30000), (1, "2024-01-05", None, None, None), (1, "2024-01-06", "a", "Cid", 30000),
        (2, "2024-05-01", None, None, None)]), artists(spark, [("1", " Zed ", "i", ["rock"], 5)])).collect()
    assert {tuple(r)[:2]: tuple(r)[2:] for r in found} == {
        (1, 2023): (2, 2.0, 1, 1, 1, 2, "a", "A", "Zed", "rock"),
        (1, 2024): (5, 3.0, 2, 3, 2, 3, "b", "B", "Zed", "rock"),
        (2, 2024): (1, None, 0, 0, 0, 1, None, None, None, None)}


def test_retention_covers_every_month_to_the_last_play(spark):
    found = listener_retention(plays(spark, [
        (1, "2023-11-05", "a", "Z", 1), (1, "2023-11-06", "a", "Z", 1), (1, "2024-02-01", "a", "Z", 1),
        (2, "2023-11-30", "a", "Z", 1), (3, "2024-01-31", "a", "Z", 1)])).collect()
    month = lambda text: dt.date.fromisoformat(text + "-01")
    assert sorted(map(tuple, found)) == [
        (month("2023-11"), month("2023-11"), 0, 2, 2, 1.0), (month("2023-11"), month("2023-12"), 1, 2, 0, 0.0),
        (month("2023-11"), month("2024-01"), 2, 2, 0, 0.0), (month("2023-11"), month("2024-02"), 3, 2, 1, 0.5),
        (month("2024-01"), month("2024-01"), 0, 1, 1, 1.0), (month("2024-01"), month("2024-02"), 1, 1, 0, 0.0)]
