"""Shuffle a corpus into shards in two passes.

Pass one scatters the records by seeded hashes into buckets small enough for
one task's memory. Pass two puts each bucket into random order (Spark's
``shuffle`` is a Fisher-Yates shuffle) and writes it. A record's shard depends
only on its id and the number of shards: each shard draws a number for the id
and the highest draw wins, so one more shard takes records only into itself. Its
bucket depends on the whole record, and copies of one record are numbered where
they would fill a bucket, so an id of any frequency spreads over its shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstats.llm.tables import shuffles_removed, stored

RECORD_OVERHEAD = 16
COPIES_AT_ONCE = 1_000


def _draw(key: Column, shard: int, seed: int) -> Column:
    return F.struct(F.xxhash64(key, F.lit(shard), F.lit(seed)).alias("draw"), F.lit(shard).alias("shard"))


def _numbered(records: DataFrame, size: Column, most_bytes: int) -> DataFrame:
    """Add ``copy``: 0, or a number for each of the equal records that exceed ``most_bytes`` together."""
    own_print = F.xxhash64("record")
    many = stored(records.groupBy(own_print.alias("print")).agg(F.count("*").alias("n"), F.sum(size).alias("bytes"))
                  .where((F.col("n") > 1) & (F.col("bytes") > most_bytes)).select("print"), "repeated-records")
    if many.isEmpty():
        return records.withColumn("copy", F.lit(0).cast("long"))
    repeated = own_print == F.col("print")
    last = F.col("count") - 1
    copies = (records.join(F.broadcast(many), repeated, "left_semi").groupBy("record").count()
              .select("record", "count", F.explode(F.sequence(F.lit(0).cast("long"), last, F.lit(COPIES_AT_ONCE).cast("long"))).alias("first"))
              .repartition(own_print, "first")
              .select("record", F.explode(F.sequence("first", F.least(F.col("first") + COPIES_AT_ONCE - 1, last))).alias("copy")))
    return records.join(F.broadcast(many), repeated, "left_anti").withColumn("copy", F.lit(0).cast("long")).unionAll(copies)


def shuffled_shards(docs: DataFrame, shards: int = 40, bucket_bytes: int = 16 << 20, seed: int = 17,
                    key: str = "doc_id", text: str = "text") -> DataFrame:
    """Deal all records to ``shards`` shards in random order.

    Returns ``shard``, ``slot`` (the place in the shard, gapless from 0),
    ``grown_shard`` (the shard if there were one more), ``size`` (UTF-8 bytes
    of the text plus 16) and ``record``, a struct of all input columns, so no
    column name can clash. A null text counts as empty; records with a null key
    share one shard; repeated rows are kept. Columns of map type, which cannot
    be ordered, are not supported. An empty table gives an empty result.
    """
    best = F.greatest(*[_draw(F.col("record")[key], s, seed) for s in range(shards)])
    extra = _draw(F.col("record")[key], shards, seed)
    records = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("record"))
    size = F.octet_length(F.coalesce(F.col("record")[text], F.lit(""))).cast("long") + RECORD_OVERHEAD
    held = dict(records.groupBy(best["shard"]).agg(F.sum(size)).collect())
    buckets = [1 + held.get(s, 0) // bucket_bytes for s in range(shards)]
    in_shard = F.get(F.array(*map(F.lit, buckets)), F.col("best.shard"))
    dealt = (_numbered(records, size, bucket_bytes // 4).withColumn("best", best)
             .select("record", "copy", F.col("best.shard").alias("shard"), F.greatest("best", extra)["shard"].alias("grown_shard"),
                     F.pmod(F.xxhash64("record", "copy", F.lit(seed + 1)), in_shard).alias("bucket")))
    earlier = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    first_slots = (dealt.groupBy("shard", "bucket").count()
                   .select("shard", "bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("first_slot")))
    # Ordering by hash before the shuffle makes a repeated task give the same order.
    order = F.xxhash64("record", "copy", F.lit(seed + 2))
    return (dealt.repartition(sum(buckets), "shard", "bucket")
            .groupBy("shard", "bucket")
            .agg(F.sort_array(F.collect_list(F.struct(order.alias("order"), "grown_shard", "record"))).alias("rows"))
            .join(first_slots, ["shard", "bucket"])
            .select("shard", "first_slot", F.posexplode(F.shuffle("rows", seed)).alias("place", "row"))
            .select("shard", (F.col("first_slot") + F.col("place")).alias("slot"), F.col("row.grown_shard").alias("grown_shard"),
                    F.col("row.record").alias("record"))
            .withColumn("size", size))


def write_shards(docs: DataFrame, path: str, **options) -> DataFrame:
    """Write :func:`shuffled_shards` as one folder per shard under ``path`` and read it back."""
    shards = shuffled_shards(docs, **options)
    with shuffles_removed(docs.sparkSession):
        shards.write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(shards.schema).parquet(path)
