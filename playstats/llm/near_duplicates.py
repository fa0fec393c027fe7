"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has a bit set where more than half of its shingle
hashes have it set. To find fingerprints at most ``max_bits`` apart, each one
emits every variant within half that distance: two such fingerprints meet at a
variant halfway between them. Few fingerprints can lie that close to one
variant, so no group grows with the corpus.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstats.llm.graph import components
from playstats.llm.tables import stored

SEED = 42


def simhash(text: str | None, shingle_words: int) -> int:
    """The signed 64-bit fingerprint of one text; 0 if it has no words.

    Words are split at ASCII white space, A-Z in lower case. A text shorter
    than a shingle is one shingle.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bits = np.unpackbits(hashes.astype(">u8").view(np.uint8)).reshape(-1, 64)
    majority = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(majority).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every document, nulls as empty texts."""
    def run(batches):
        for batch in batches:
            values = [simhash(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(values, pa.int64())], ["doc_id", "fingerprint"])

    rows = docs.select(docs[key].cast("long").alias("doc_id"), docs[text].cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, fingerprint long")


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all fingerprints at most ``max_bits`` apart.

    ``prints`` has distinct values in ``fingerprint``. All that meet at a variant
    are within ``max_bits`` of each other, so each links to the smallest only.
    """
    if max_bits % 2:
        raise ValueError("max_bits must be even: a variant lies halfway between two fingerprints")
    masks = [sum(1 << b for b in c) for k in range(max_bits // 2 + 1) for c in combinations(range(64), k)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    variants = prints.select("fingerprint", F.explode(F.array(*[F.col("fingerprint").bitwiseXOR(F.lit(m)) for m in signed])).alias("variant"))
    met = variants.groupBy("variant").agg(F.array_sort(F.collect_list("fingerprint")).alias("near")).where(F.size("near") > 1)
    pairs = met.select(F.explode(F.slice("near", 2, 1 << 20)).alias("a"), F.col("near")[0].alias("b")).distinct()
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                          key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document with its group: ``doc_id``, ``fingerprint``, ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_bits``
    bits, and ``component_id`` is the smallest id reachable over links. Texts
    without words share the fingerprint 0. Rows that repeat an id are returned
    as often as they occur; a null id is never chosen over another id; an empty
    table gives an empty result. Extra columns are ignored.
    """
    prints = stored(fingerprints(docs, shingle_words, key, text), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = components(near_links(distinct.select("fingerprint"), max_bits))
    placed = (distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
              .select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")))
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = placed.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
