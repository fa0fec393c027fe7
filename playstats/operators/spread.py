"""Joining plays to facts about their listener without gathering a listener's plays."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARES = 32


def join_by_listener(plays: DataFrame, facts: DataFrame, by: Sequence[str] = ("listener_id",), how: str = "inner") -> DataFrame:
    """Join ``facts``, one row per ``by`` group, to ``plays``.

    A heavy listener's plays are dealt into shares by ``played_at``, and each share
    meets its own copy of the facts. Where the facts are too large to broadcast,
    the join is thus spread over tasks, and so is the aggregation after it.
    """
    copies = facts.select("*", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("_share"))
    share = F.pmod(F.hash("played_at"), F.lit(SHARES))
    return plays.withColumn("_share", share).join(copies, [*by, "_share"], how).drop("_share")
