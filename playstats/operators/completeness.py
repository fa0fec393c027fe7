"""Plays that the history lacks: lost to late landing, or between two polls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstats.functions.time import parse_instant
from playstats.operators.items import explode_items, typed_items
from playstats.operators.plays import EPOCH, PLAY_KEY, winner_order
from playstats.session import materialize
from playstats.sources.feed import valid_items, with_payload

MICROS_PER_MINUTE = 60_000_000
_POLL_SHAPE = "items ARRAY<STRUCT<played_at: STRING>>, limit VARIANT"


def load_hour(landed_at: Column) -> Column:
    """The first full hour at or after an instant: the run that first sees what landed then."""
    hour = F.date_trunc("hour", landed_at)
    return F.when(hour == landed_at, hour).otherwise(hour + F.expr("INTERVAL 1 HOUR"))


def marks_before_loads(items: DataFrame) -> DataFrame:
    """(load_at, mark): the high-water mark that each hourly load finds.

    A load reads what was collected after the mark and then moves the mark to the
    latest of it. A response it skips lies below the mark and could not have moved it. So
    the mark is the running maximum of each hour's latest collection time, and
    only one row per hour is put in order.
    """
    hours = items.groupBy("load_at").agg(F.max("ingested_at").alias("latest"))
    earlier = Window.orderBy("load_at").rowsBetween(Window.unboundedPreceding, -1)
    return hours.select("load_at", F.coalesce(F.max("latest").over(earlier), F.lit(EPOCH).cast("timestamp")).alias("mark"))


def plays_lost_to_late_landing(snapshots: DataFrame) -> DataFrame:
    """Plays that hourly incremental loads never pick up, as a full build would have them.

    A load at each full hour considers the responses landed since the one
    before and reads those collected after the play table's high-water mark.
    A play is lost if every response that delivers it is skipped.
    """
    typed = typed_items(explode_items(snapshots, keep=["landed_at"]), keep=["landed_at"]).where(F.col("reason").isNull())
    items = materialize(typed.select(
        *PLAY_KEY, "track_id", "track_name", F.col("collected_at").alias("ingested_at"), "snapshot_id",
        F.col("position").alias("item_position"), load_hour(F.col("landed_at")).alias("load_at")), "landed-items")
    marked = items.join(marks_before_loads(items), "load_at")
    copies = Window.partitionBy(*PLAY_KEY)
    judged = (marked.withColumn("was_read", F.max(F.col("ingested_at") > F.col("mark")).over(copies))
              .withColumn("order", F.row_number().over(copies.orderBy(*winner_order()))))
    return judged.where("order = 1 and not was_read").select(*PLAY_KEY, "track_id", "track_name", "ingested_at")


def polls(snapshots: DataFrame) -> DataFrame:
    """One row per response: its item count, whether it was full, and its earliest and latest play.

    Every ``played_at`` that parses counts. A response is full if it has at least
    as many items as the number in its ``limit``. Malformed ones have no items.
    """
    parsed = with_payload(snapshots, _POLL_SHAPE)
    items, limit = valid_items(F.col("doc"), F.col("valid_json")), F.col("doc.limit")
    kind = F.schema_of_variant(limit)
    number = F.when(~kind.isin("STRING", "BOOLEAN", "VOID"), F.try_variant_get(limit, "$", "double"))
    played = F.transform(items, lambda item: parse_instant(item["played_at"]))
    return (parsed.select(F.col("id").alias("snapshot_id"), "listener_id", "collected_at", F.size(items).alias("item_count"),
                          F.coalesce(F.size(items) >= number, F.lit(False)).alias("is_full"),
                          F.array_min(played).alias("first_played_at"), F.array_max(played).alias("last_played_at"))
            .distinct())


def feed_gaps(snapshots: DataFrame) -> DataFrame:
    """Full responses that do not reach back to the plays known before them.

    ``last_known_played_at`` is the latest play in any earlier response of the
    listener. It is found within each day first and then carried from day to day, so that
    a heavy listener's responses are put in order by many tasks.
    """
    found = materialize(polls(snapshots).withColumn("day", F.to_date("collected_at")), "polls")
    earlier_today = (Window.partitionBy("listener_id", "day").orderBy("collected_at", "snapshot_id")
                     .rowsBetween(Window.unboundedPreceding, -1))
    earlier_days = Window.partitionBy("listener_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = (found.groupBy("listener_id", "day").agg(F.max("last_played_at").alias("latest"))
            .select("listener_id", "day", F.max("latest").over(earlier_days).alias("before_today")))
    known = F.greatest("before_today", "today")
    gap = F.unix_micros("first_played_at") - F.unix_micros("last_known_played_at")
    return (found.withColumn("today", F.max("last_played_at").over(earlier_today)).join(days, ["listener_id", "day"])
            .withColumn("last_known_played_at", known)
            .where(F.col("is_full") & (F.col("first_played_at") > F.col("last_known_played_at")))
            .select("snapshot_id", "listener_id", "collected_at", "item_count", "last_known_played_at",
                    F.col("first_played_at").alias("first_new_played_at"), (gap / MICROS_PER_MINUTE).alias("gap_minutes")))
