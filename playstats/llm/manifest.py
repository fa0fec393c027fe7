"""A Merkle manifest of a dataset: one digest for all of it, and a proof for each record.

The records of each tree (all those in one language, say) are its leaves, in the
order of their keys. Every two neighbouring nodes have a parent, and so do the
trees' roots in turn, up to a single root. Builders work on aligned runs of
leaves and append nodes to their part of the log in the order in which these are
completed, children before parents. The place of any node in the log then
follows from the sizes of the subtrees before it, so a proof finds the siblings
on its way to the root without any pointers.
"""

from __future__ import annotations

from functools import cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstats.llm.tables import stored

LEVELS = 8
RUN = 1 << LEVELS
STEPS = T.ArrayType(T.StructType().add("left", "boolean").add("digest", "string"))
ARROW_STEP = pa.struct([("left", pa.bool_()), ("digest", pa.string())])
PARTITION_BITS = 33


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def record_digest(values: list[Column]) -> Column:
    """SHA-256 over each value's UTF-8 length, a colon and the value; ``-`` stands for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def log_place(level: int, place: int, leaves: int) -> int:
    """Where the log has node ``place`` of a level, in a tree of so many leaves.

    A leaf i comes after i leaves and the i - popcount(i) nodes that these
    complete; a node comes after its last leaf and one node for each level between.
    """
    last = min((place + 1) << level, leaves) - 1
    return 2 * last - last.bit_count() + level


def grown_log(leaves: list[str], levels: int) -> list[str]:
    """The digests of all nodes over ``leaves``, in the order of their completion."""
    log = []
    for i, node in enumerate(leaves):
        log.append(node)
        for level in range(levels):
            if (i + 1) % (2 << level) and i + 1 < len(leaves):
                break
            place = i >> level
            node = digest((log[log_place(level, place - 1, len(leaves))] if place % 2 else "") + node)
            log.append(node)
    return log


@cache
def sibling_places(leaves: int, levels: int) -> list[list[tuple[bool, int | None]]]:
    """For each leaf and level: whether the sibling stands to the left, and its place in the log."""
    def sibling(place: int, level: int) -> tuple[bool, int | None]:
        other = place ^ 1
        return other < place, log_place(level, other, leaves) if other << level < leaves else None

    return [[sibling(leaf >> level, level) for level in range(levels)] for leaf in range(leaves)]


def _levels(nodes: int) -> int:
    """How many levels a run has: all that fit, or as many as a smaller tree needs."""
    return min(LEVELS, (nodes - 1).bit_length())


def _placed(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Number the rows of each ``name`` from 0 in ``order``, as ``place``, without a sort in one task.

    Also adds their count ``n`` and ``tree``, a number that grows with ``name``.
    """
    order = [F.asc_nulls_first("name"), *order]
    sorted_rows = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("at", F.monotonically_increasing_id()), "manifest-leaves")
    part = F.shiftright("at", PARTITION_BITS)
    all_parts = Window.partitionBy("name")
    runs = sorted_rows.groupBy("name", part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    runs = runs.select(
        F.col("name").alias("run_name"), "part", "first", F.min("first").over(all_parts).alias("tree"), F.sum("rows").over(all_parts).alias("n"),
        F.coalesce(F.sum("rows").over(all_parts.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    same_run = F.col("name").eqNullSafe(F.col("run_name")) & (part == F.col("part"))
    return sorted_rows.join(runs, same_run).select("tree", (F.col("at") - F.col("first") + F.col("before")).alias("place"), "n", "digest", "record")


def _built(nodes: DataFrame) -> DataFrame:
    """Build the subtree over each run of nodes; one row holds its part of the log."""
    schema = (T.StructType().add("tree", "long").add("run", "long").add("n", "long").add("log", T.ArrayType(T.StringType()))
              .add("records", T.ArrayType(nodes.schema["record"].dataType)))

    def build(run: pa.Table) -> pa.Table:
        run = run.sort_by("place").combine_chunks()
        n = run["n"][0].as_py()
        records = run["record"].combine_chunks()
        return pa.table({"tree": run["tree"][:1], "run": run["run"][:1], "n": run["n"][:1],
                         "log": pa.array([grown_log(run["digest"].to_pylist(), _levels(n))]),
                         "records": pa.ListArray.from_arrays(pa.array([0, len(run)], pa.int32()), records)})

    dealt = nodes.withColumn("run", F.shiftright("place", LEVELS))
    return stored(dealt.groupBy("tree", "run").applyInArrow(build, schema), "manifest-log")


def _grown(leaves: DataFrame) -> list[DataFrame]:
    """The log of all trees: runs of leaves first, then runs of their roots, until each tree has one root."""
    logs, nodes = [], leaves
    largest = leaves.agg(F.max("n")).first()[0] or 0
    while True:
        logs.append(_built(nodes))
        largest = -(-largest // RUN)
        if largest <= 1:
            return logs
        nodes = logs[-1].select("tree", F.col("run").alias("place"), F.ceil(F.col("n") / RUN).alias("n"),
                                F.element_at("log", -1).alias("digest"), F.struct("run").alias("record"))


def _roots(logs: list[DataFrame]) -> DataFrame:
    return logs[-1].select("tree", F.element_at("log", -1).alias("digest"))


def _proven(logs: list[DataFrame], above: DataFrame) -> DataFrame:
    """Extract every leaf's proof, from the top of the trees down.

    ``above`` has for each tree its ``subroot``, the ``root`` over all trees and
    the ``proof`` that leads from one to the other.
    """
    def extract(batches):
        for batch in batches:
            for i in range(len(batch)):
                tree, run, n, log, root, subroot, upper = (batch.column(c)[i].as_py() for c in ("tree", "run", "n", "log", "root", "subroot", "proof"))
                size = min(RUN, n - run * RUN)
                upper_left, upper_digests = [s["left"] for s in upper], [s["digest"] for s in upper]
                left, digests, bounds, leaves = [], [], [0], []
                for own, places in enumerate(sibling_places(size, _levels(n))):
                    left += [side for side, _ in places] + upper_left
                    digests += [None if place is None else log[place] for _, place in places] + upper_digests
                    bounds.append(len(left))
                    leaves.append(log[log_place(0, own, size)])
                steps = pa.StructArray.from_arrays([pa.array(left, pa.bool_()), pa.array(digests, pa.string())], fields=list(ARROW_STEP))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([tree] * size, pa.int64()), pa.array(range(run * RUN, run * RUN + size), pa.int64()), batch.column("records")[i].values,
                     pa.array(leaves), pa.array([subroot] * size, pa.string()), pa.array([root] * size, pa.string()),
                     pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), steps)],
                    ["tree", "place", "record", "leaf", "subroot", "root", "proof"])

    above = above.withColumn("place", F.lit(0).cast("long"))
    for log in reversed(logs):
        known = above.select(F.col("tree").alias("of_tree"), F.col("place").alias("of_run"), "subroot", "root", "proof")
        schema = (T.StructType().add("tree", "long").add("place", "long").add("record", log.schema["records"].dataType.elementType)
                  .add("leaf", "string").add("subroot", "string").add("root", "string").add("proof", STEPS))
        above = log.join(known, (log["tree"] == known["of_tree"]) & (log["run"] == known["of_run"])).mapInArrow(extract, schema)
    return above


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest and its siblings lead to; a node without a sibling is hashed alone."""
    def parent(node: Column, step: Column) -> Column:
        return F.sha2(F.when(step["left"], F.concat(step["digest"], node)).otherwise(F.concat(node, F.coalesce(step["digest"], F.lit("")))), 256)

    return F.aggregate(proof, leaf, parent)


def prove(rows: DataFrame, leaf: Column, tree: str, key: str) -> DataFrame:
    """A proof for every row: ``record``, ``leaf``, ``subroot``, ``root`` and ``proof``.

    ``leaf`` is the row's digest. Rows with the same value in ``tree`` form one
    tree, ordered by ``key``; its root is ``subroot``, and ``root`` covers all
    trees in the order of their names. A step of the proof names the sibling's
    ``digest``, null where there is none, and whether it stands to the ``left``.
    ``record`` has all columns of the row. A null tree comes first and a null key
    last, rows that repeat a key follow one another by digest, and an empty table
    gives an empty result.
    """
    leaves = rows.select(rows[tree].cast("string").alias("name"), rows[key].alias("key"), leaf.alias("digest"),
                         F.struct(*[rows[c] for c in rows.columns]).alias("record"))
    logs = _grown(_placed(leaves, [F.asc_nulls_last("key"), F.asc("digest")]))
    trees = _roots(logs).select(F.lit("").alias("name"), F.col("tree").alias("key"), "digest", F.struct("tree").alias("record"))
    top = _grown(_placed(trees, [F.asc("key")]))
    none = F.array().cast(STEPS)
    roots = _proven(top, _roots(top).select("tree", F.lit("").alias("subroot"), F.col("digest").alias("root"), none.alias("proof")))
    above = roots.select("record.tree", F.col("leaf").alias("subroot"), "root", "proof")
    return _proven(logs, above).select("record", "leaf", "subroot", "root", "proof")


def audit(rows: DataFrame, columns: list[str], received: dict[str, str], tree: str, key: str) -> DataFrame:
    """Check a received copy of each record against the manifest of the originals.

    A record is made up of ``columns``; ``received`` names, for columns that the
    copy may have changed, the column that holds its value. Returns the key,
    ``leaf``, ``subroot`` and ``root`` of the original, ``proof``,
    ``folded_root``, which the copy leads to, and ``verified``, which tells whether
    that is the root. Values may be null; other columns are ignored.
    """
    leaf, copy = (record_digest([rows[names.get(c, c)] for c in columns]) for names in ({}, received))
    marked = rows.select(rows[key].alias("key"), rows[tree].alias("tree"), leaf.alias("original"), copy.alias("copy"))
    proven = prove(marked, marked["original"], "tree", "key")
    result = proven.select(F.col("record.key").alias(key), "leaf", "subroot", "root", "proof",
                           folded(F.col("record.copy"), F.col("proof")).alias("folded_root"))
    return result.withColumn("verified", F.col("folded_root") == F.col("root"))
