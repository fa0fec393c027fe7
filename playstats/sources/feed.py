"""Landed feed responses: parsing, validation and snapshot-level reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstats import schemas
from playstats.functions.json import is_valid_json, parse_sealed

INTEGER_TEXT = r"^-?\d+$"

# A minimal item shape: enough to count elements without materialising them.
ITEM_COUNT_SHAPE = "items ARRAY<STRUCT<played_at: STRING>>"


def with_payload(snapshots: DataFrame, shape: str = schemas.FEED_PAYLOAD) -> DataFrame:
    """Add ``doc`` (the parsed payload) and ``valid_json``."""
    parsed = snapshots.withColumn("sealed", parse_sealed(F.col("payload"), shape))
    return (parsed.withColumns({"doc": F.get(F.col("sealed.document"), F.lit(0)),
                                "valid_json": is_valid_json(F.col("sealed"), F.col("payload"))})
            .drop("sealed"))


def valid_items(doc: Column, valid_json: Column) -> Column:
    """The items array of a well-formed payload, NULL otherwise.

    Exploding this (rather than filtering on validity first) keeps the parse
    in one projection: a filter on the parsed document would be pushed below
    that projection and parse every payload again.
    """
    return F.when(valid_json, doc["items"])


def snapshot_status(doc: Column, valid_json: Column) -> Column:
    """'invalid', 'error' (no items array), 'empty' (items = []) or 'ok'."""
    items = doc["items"]
    return (F.when(~valid_json, F.lit("invalid"))
            .when(items.isNull(), F.lit("error"))
            .when(F.size(items) == 0, F.lit("empty"))
            .otherwise(F.lit("ok")))


def snapshot_parse_status(snapshots: DataFrame) -> DataFrame:
    """One row per landed response id with its parse status and item count.

    The payload is parsed before copies are removed, so only the narrow result
    columns are shuffled, never the payload text. Landed copies of a response
    are identical, so a plain ``distinct`` (a hash aggregate) removes them.
    """
    parsed = with_payload(snapshots, ITEM_COUNT_SHAPE)
    status = snapshot_status(F.col("doc"), F.col("valid_json"))
    lag_us = F.unix_micros("landed_at") - F.unix_micros("collected_at")
    return (parsed.select(
                "id", "listener_id", "collected_at",
                status.alias("status"),
                F.when(status.isin("ok", "empty"), F.size("doc.items")).alias("item_count"),
                F.floor(lag_us / F.lit(1_000_000.0)).cast("bigint").alias("lag_seconds"))
            .distinct())


def storable_snapshots(snapshots: DataFrame, distinct: bool = True) -> DataFrame:
    """Responses worth storing: valid JSON with at least one item.

    ``distinct=False`` skips removing landed copies, for callers whose result
    does not change with them (maxima, distinct ids), saving a payload shuffle.
    """
    parsed = with_payload(snapshots, ITEM_COUNT_SHAPE)
    keep = parsed.valid_json & (F.size(parsed["doc.items"]) > 0)
    stored = parsed.where(keep).select(*schemas.STORED_SNAPSHOT_COLUMNS)
    return stored.dropDuplicates(["id"]) if distinct else stored


def latest_cursor(snapshots: DataFrame) -> DataFrame:
    """Per listener, ``cursors.after`` of the newest response that carries one.

    The newest is the latest ``collected_at``, then the largest id; it is not
    the largest cursor. Text that is not an integer gives NULL, with no
    fallback to an older cursor. One aggregate: partial results per partition
    keep the heavy listeners cheap.
    """
    parsed = with_payload(snapshots, schemas.FEED_CURSOR)
    after = parsed["doc.cursors.after"]
    candidate = parsed.valid_json & after.isNotNull()
    rank_key = F.when(candidate, F.struct("collected_at", "id"))
    chosen = F.max_by(after, rank_key)
    return (parsed.groupBy("listener_id")
            .agg(chosen.alias("after_text"))
            .select("listener_id",
                    F.when(F.col("after_text").rlike(INTEGER_TEXT),
                           F.col("after_text").try_cast("bigint")).alias("after_ms")))


def duplicate_landings(snapshots: DataFrame) -> DataFrame:
    """Ids landed more than once, with the copy count and whether all copies agree.

    Rows are compared through a 128-bit fingerprint (two independent 64-bit
    hashes of every column), so the aggregate keeps fixed-size buffers instead
    of payload text.
    """
    cols = ["id", "listener_id", "collected_at", "landed_at", "payload"]
    h1 = F.xxhash64(*cols)
    h2 = F.xxhash64(F.lit("second-seed"), *cols)
    return (snapshots.groupBy("id")
            .agg(F.count(F.lit(1)).alias("copies"),
                 ((F.min(h1) == F.max(h1)) & (F.min(h2) == F.max(h2))).alias("identical"))
            .where(F.col("copies") > 1))
