"""Trailing windows and calendar periods.

Trailing windows end at an anchor (the latest play of the listener, or of the
whole service) and reach back a number of 24-hour days, inclusive; 'all_time'
holds everything. Calendar periods are the UTC month and the UTC year.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstats.operators.spread import join_by_listener

# The window catalogue: key, label and length in days (None = all time).
WINDOWS: list[tuple[str, str, int | None]] = [
    ("7d", "Past 7 days", 7),
    ("30d", "Past 30 days", 30),
    ("90d", "Past 90 days", 90),
    ("180d", "Past 180 days", 180),
    ("365d", "Past 365 days", 365),
    ("all_time", "All time", None),
]
WINDOW_KEYS = [key for key, _, _ in WINDOWS]
PERIOD_TYPES = ["month", "year"]


def window_cutoff(anchor: Column, days: int | None) -> Column | None:
    """anchor minus ``days`` days of 24 hours; None for all time."""
    if days is None:
        return None
    return anchor - F.make_dt_interval(F.lit(days))


def in_window(played_at: Column, anchor: Column, days: int | None) -> Column:
    """True when a play falls in the window of ``days`` ending at ``anchor``."""
    cutoff = window_cutoff(anchor, days)
    return F.lit(True) if cutoff is None else played_at >= cutoff


def with_anchor(plays: DataFrame, by: Sequence[str], name: str = "anchor") -> DataFrame:
    """Attach the latest ``played_at`` per ``by`` group (the whole frame if empty).

    Per-listener anchors are a one-row-per-listener aggregate: adaptive execution
    broadcasts it while it is small; beyond that, each listener's plays are joined
    in shares, so a heavy listener is spread over tasks. A service-wide anchor is
    one row, broadcast outright.
    """
    if not by:
        anchor = plays.agg(F.max("played_at").alias(name))
        return plays.crossJoin(F.broadcast(anchor))
    anchors = plays.groupBy(*by).agg(F.max("played_at").alias(name))
    return join_by_listener(plays, anchors, by)


def trailing_window_plays(plays: DataFrame, by: Sequence[str] = ("listener_id",)) -> DataFrame:
    """One row per (play, window) the play belongs to."""
    anchored = with_anchor(plays, by)
    tags = F.array(*[F.struct(F.lit(k).alias("window_key"), F.lit(label).alias("window_label"),
                              in_window(F.col("played_at"), F.col("anchor"), days).alias("inside"))
                     for k, label, days in WINDOWS])
    return (anchored.select(*by, "played_at", F.explode(tags).alias("w"))
            .where("w.inside")
            .select(*by, "played_at", "w.window_key", "w.window_label"))


def month_start(ts: Column) -> Column:
    return F.date_trunc("month", ts)


def year_start(ts: Column) -> Column:
    return F.date_trunc("year", ts)


def period_label(period_type: str, start: Column) -> Column:
    return F.date_format(start, "yyyy-MM" if period_type == "month" else "yyyy")


def calendar_period_plays(plays: DataFrame, by: Sequence[str] = ("listener_id",)) -> DataFrame:
    """Two rows per play: its UTC month and its UTC year."""
    periods = F.array(
        F.struct(F.lit("month").alias("period_type"), month_start(F.col("played_at")).alias("period_start")),
        F.struct(F.lit("year").alias("period_type"), year_start(F.col("played_at")).alias("period_start")))
    exploded = plays.select(*by, "played_at", F.explode(periods).alias("p"))
    return exploded.select(
        *by, "played_at", "p.period_type", "p.period_start",
        F.when(F.col("p.period_type") == "month", period_label("month", F.col("p.period_start")))
         .otherwise(period_label("year", F.col("p.period_start"))).alias("period_label"))
