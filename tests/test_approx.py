"""Approximate distinct counts stay within the stated tolerance of the exact ones."""

import os

import pytest

import playstats.queries as q


def _within(approx, exact):
    if exact < 40:
        return abs(approx - exact) <= 2
    return abs(approx - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_approx_window_totals(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    exact = {(r.listener_id, r.window_key): r for r in q.listening_totals_windows(spark, folder).collect()}
    approx = {(r.listener_id, r.window_key): r
              for r in q.approx_listening_totals_windows(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for key, e in exact.items():
        a = approx[key]
        assert (a.play_count, a.total_minutes, a.first_played_at, a.last_played_at) == \
            (e.play_count, e.total_minutes, e.first_played_at, e.last_played_at)
        for col in ("distinct_track_count", "distinct_artist_count"):
            assert _within(a[col], e[col]), (key, col, a[col], e[col])
            assert a[col] <= a.play_count and (e[col] != 0 or a[col] == 0)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_approx_global_daily(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    exact = {r.play_date: r for r in q.global_daily_totals(spark, folder).collect()}
    approx = {r.play_date: r for r in q.approx_global_daily_distinct(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for day, e in exact.items():
        a = approx[day]
        assert a.play_count == e.play_count
        assert _within(a.active_listeners, e.active_listeners)
        assert _within(a.distinct_track_count, e.distinct_track_count)
