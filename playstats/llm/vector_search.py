"""Exact nearest vectors by inner product, on a bit-sliced index.

The vectors' components are whole numbers, and the index stores one bitmap per
component and binary digit: bit r tells the digit of vector r. For a query, the
bitmaps are added up, as digits are on paper, to the bitmaps of all scores at
once. The best vectors are then picked from the scores' highest digit down; ties
at the last place are settled by id.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstats.llm.tables import stored

BLOCK_ROWS = 32_768
QUERY_BATCH = 256
# So many tasks share the queries to each block.
SHARES = 8


def build_index(vectors: np.ndarray) -> tuple[int, np.ndarray]:
    """The smallest component, and slices ``[component, digit, word]`` of what exceeds it."""
    low = int(vectors.min(initial=0))
    above = (vectors - low).astype(np.uint64)
    digits = max(int(above.max(initial=0)).bit_length(), 1)
    padded = np.zeros((vectors.shape[1], digits, -(-len(vectors) // 64) * 64), np.uint8)
    for d in range(digits):
        padded[:, d, :len(vectors)] = ((above >> np.uint64(d)) & np.uint64(1)).T
    return low, np.packbits(padded, axis=2, bitorder="little").view(np.uint64)


def _add(total: list[np.ndarray], value: np.ndarray, shift: int) -> None:
    """Add a bit-sliced number, shifted to the left, to a bit-sliced total."""
    carry = None
    for d in range(shift, len(total)):
        a = total[d]
        b = value[d - shift] if d - shift < len(value) else None
        if b is None:
            if carry is None:
                return
            total[d], carry = a ^ carry, a & carry
        elif carry is None:
            total[d], carry = a ^ b, a & b
        else:
            half = a ^ b
            total[d], carry = half ^ carry, (a & b) | (half & carry)


def scores(slices: np.ndarray, low: int, query: np.ndarray) -> tuple[list[np.ndarray], int]:
    """Bit slices of a non-negative number per vector, and what to add for its score.

    For a negative weight w the digits are inverted: w * x = |w| * (top - x) - |w| * top.
    """
    top = (1 << slices.shape[1]) - 1
    size = int(np.abs(query).sum()) * top
    total = [np.zeros(slices.shape[2], np.uint64) for _ in range(max(size.bit_length(), 1))]
    inverted = ~slices
    for c in np.flatnonzero(query):
        weight, value = abs(int(query[c])), slices[c] if query[c] > 0 else inverted[c]
        for shift in range(weight.bit_length()):
            if weight >> shift & 1:
                _add(total, value, shift)
    return total, low * int(query.sum()) + top * int(query[query < 0].sum())


def _count(bits: np.ndarray) -> int:
    return int(np.bitwise_count(bits).sum())


def _rows(bits: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bits.view(np.uint8), bitorder="little"))


def best_rows(total: list[np.ndarray], allowed: np.ndarray, k: int) -> np.ndarray:
    """The rows of the ``k`` highest numbers among the allowed ones, earlier rows first in ties."""
    sure, tied = np.zeros_like(allowed), allowed
    need = min(k, _count(allowed))
    for digit in reversed(total):
        higher = tied & digit
        n = _count(higher)
        if n >= need:
            tied = higher
        else:
            sure, tied, need = sure | higher, tied & ~digit, need - n
    return np.concatenate([_rows(sure), _rows(tied)[:need]])


def _numbers(total: list[np.ndarray], rows: np.ndarray) -> np.ndarray:
    word, bit = rows >> 6, (rows & 63).astype(np.uint64)
    return sum(((digit[word] >> bit) & np.uint64(1)).astype(np.int64) << d for d, digit in enumerate(total))


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Rows of equal width, shorter ones filled with zeros."""
    sizes = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), width), np.int64)
    out[np.repeat(np.arange(len(lists)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = lists.flatten().to_numpy()
    return out


def _blocks(rows: DataFrame, block_rows: int, width: int, indexed: bool) -> tuple[DataFrame, int]:
    """Gather rows into blocks of about ``block_rows``, each one row of binary columns."""
    blocks = 1 + rows.count() // block_rows

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by([("id", "ascending"), ("row", "ascending")])
        ids, values = table["id"].to_numpy(), _matrix(table["vector"].combine_chunks(), width)
        low, data = build_index(values) if indexed else (0, values)
        return pa.table({"block": table["block"][:1], "low": [low], "ids": [ids.tobytes()],
                         "rows": [table["row"].to_numpy().tobytes()], "data": [data.tobytes()]})

    dealt = rows.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)))
    return dealt.groupBy("block").applyInArrow(run, "block long, low long, ids binary, rows binary, data binary"), blocks


def _searched(pairs: DataFrame, width: int, k: int) -> DataFrame:
    def run(batches):
        for batch in batches:
            for pair in range(len(batch)):
                low, data, queries = (batch.column(c)[pair].as_py() for c in ("low", "data", "queries"))
                ids, rows, query_ids, query_rows = (np.frombuffer(batch.column(c)[pair].as_py(), np.int64)
                                                    for c in ("ids", "rows", "query_ids", "query_rows"))
                slices = np.frombuffer(data, np.uint64).reshape(width, -1, -(-len(ids) // 64))
                everyone = np.packbits(np.arange(slices.shape[2] * 64) < len(ids), bitorder="little").view(np.uint64)
                found = []
                for query_id, query_row, query in zip(query_ids, query_rows, np.frombuffer(queries, np.int64).reshape(-1, width), strict=True):
                    allowed = everyone.copy()
                    for own in np.flatnonzero(rows == query_row):
                        allowed[own >> 6] &= ~(np.uint64(1) << np.uint64(own & 63))
                    total, offset = scores(slices, low, query)
                    best = best_rows(total, allowed, k)
                    found.append((np.full(len(best), query_row), np.full(len(best), query_id), ids[best], _numbers(total, best) + offset))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)],
                                                 ["query_row", "query_id", "vec_id", "score"])

    return pairs.mapInArrow(run, "query_row long, query_id long, vec_id long, score long")


def top_vectors(vectors: DataFrame, is_query: str, k: int = 20, scale: int = 64,
                key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query.

    Queries are the rows for which the SQL condition ``is_query`` on the column
    ``id`` holds; every other row is a candidate. Components x count as
    floor(scale * x). Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller id, and a query has fewer rows if there
    are fewer candidates. Rows that share an id are candidates of their own, also
    for each other, and each that is a query gets its own ranks. An empty table
    gives an empty result; extra columns are ignored. Rows with a null id, a null vector or a null or
    non-finite component take no part, and shorter vectors are filled up with
    zeros. Scores must fit 62 bits.
    """
    component = vectors[vector].cast("array<double>")
    usable = F.coalesce(F.forall(component, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))
    rows = stored(vectors.where(usable & vectors[key].isNotNull()).select(
        F.monotonically_increasing_id().alias("row"), vectors[key].cast("long").alias("id"), F.transform(component, lambda x: F.floor(x * scale)).alias("vector")), "vectors")
    width = max(rows.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    index, blocks = _blocks(rows, BLOCK_ROWS, width, indexed=True)
    queries, _ = _blocks(rows.where(is_query), QUERY_BATCH, width, indexed=False)
    asked = queries.select(
        F.col("ids").alias("query_ids"), F.col("rows").alias("query_rows"), F.col("data").alias("queries"), (F.col("block") % SHARES).alias("share"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"))
    shared = stored(index, "vector-index").withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SHARES - 1).cast("long"))))
    found = _searched(asked.join(shared, ["block", "share"]), width, k)
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
