"""Near-duplicate vectors: an exact join on distance, cell by cell.

Vectors of unit length whose cosine is at least c lie within a radius
r = sqrt(2 - 2c) of each other. Some vectors of each label serve as pivots, and
each vector is at home in the cell of its nearest one. By the triangle
inequality, a vector's distance from the border between two cells changes by no
more than the way to its neighbour, so vectors within r of a border are copied
to the cell behind it. Each cell then holds all neighbours of the vectors at
home there, and cells are searched independently. Large ones are split
into blocks that are compared two at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playstats.llm.graph import components
from playstats.llm.tables import stored

CELL_VECTORS = 2_048
BLOCK_VECTORS = 4_096
MAX_PIVOTS = 4_096
ROUNDING = 1e-9


def units(vectors: pa.Array) -> np.ndarray:
    """Lists of one length as rows of length 1, whatever their scale."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def cells_of(rows: np.ndarray, pivots: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``row``, ``cell`` and ``home`` for every cell that a row belongs to or lies near."""
    cosines = rows @ pivots.T
    home = cosines.argmax(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))
    behind = cosines.max(axis=1, keepdims=True) - cosines <= (radius + ROUNDING) * apart[home] + ROUNDING
    row, cell = np.nonzero(behind)
    return row, cell, cell == home[row]


def _roots(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that it can reach."""
    root = np.full(len(linked), -1)
    for first in range(len(linked)):
        reached = np.array([first]) if root[first] < 0 else np.zeros(0, int)
        while len(reached):
            root[reached] = first
            reached = np.flatnonzero(linked[reached].any(axis=0) & (root < 0))
    return root


def _usable(vector: Column) -> Column:
    """Whether a vector has a direction: numbers throughout, and not all zero."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _classes(rows: DataFrame) -> DataFrame:
    """One row for all copies of a vector with the same label, numbered as ``node``."""
    usable = rows.where(_usable(F.col("vector")) & F.col("label").isNotNull())
    classes = usable.groupBy("label", F.size("vector").alias("width"), "print_a", "print_b").agg(
        F.first("vector").alias("vector"), F.count("*").alias("copies"), F.min("id").alias("first_id"))
    return stored(classes.withColumn("node", F.monotonically_increasing_id()), "vector-classes")


def _pivots(classes: DataFrame, cell_vectors: int) -> tuple[DataFrame, dict[int, np.ndarray]]:
    """Spaces (a label and a length) that need several cells, and the pivots of each.

    There is one pivot for each ``cell_vectors`` vectors or more, and at most
    about ``MAX_PIVOTS`` in all, so the driver can hold them. They are picked by hash.
    """
    target = max(cell_vectors, classes.count() // MAX_PIVOTS)
    sizes = classes.groupBy("label", "width").agg(F.count("*").alias("n")).where(F.col("n") > target)
    large = stored(sizes.coalesce(1).withColumn("space", F.monotonically_increasing_id()), "vector-spaces")
    wanted = F.ceil(F.col("n") / target)
    share = F.pmod("print_a", F.lit(1 << 30)) / (1 << 30)
    some = classes.join(F.broadcast(large), ["label", "width"]).where(share * F.col("n") < 2 * wanted + 20)
    by_hash = Window.partitionBy("space").orderBy("print_a", "node")
    chosen = some.withColumn("order", F.row_number().over(by_hash)).where(F.col("order") <= wanted).select("space", "vector").toArrow()
    pivots = {space: units(chosen.filter(pc.equal(chosen["space"], space))["vector"].combine_chunks())
              for space in chosen["space"].unique().to_pylist()}
    return large.select("label", "width", "space"), pivots


def _dealt(classes: DataFrame, radius: float, cell_vectors: int) -> DataFrame:
    """Every vector once for each cell that it belongs to or lies near."""
    large, pivots = _pivots(classes, cell_vectors)
    shared = classes.sparkSession.sparkContext.broadcast(pivots)

    def deal(batches):
        for batch in batches:
            spaces = batch.column(0).to_numpy(zero_copy_only=False)
            for space, centres in shared.value.items():
                at = np.flatnonzero(spaces == space)
                if len(at):
                    row, cell, home = cells_of(units(batch.column(2).take(pa.array(at))), centres, radius)
                    yield pa.RecordBatch.from_arrays([batch.column(1).take(pa.array(at[row])), pa.array(cell), pa.array(home)], ["node", "cell", "home"])

    spaced = classes.join(F.broadcast(large), ["label", "width"], "left")
    cells = spaced.where("space is not null").select("space", "node", "vector").mapInArrow(deal, "node long, cell long, home boolean")
    columns = ["label", "width", "cell", "home", "node", "copies", "vector"]
    alone = spaced.where("space is null").select("*", F.lit(0).cast("long").alias("cell"), F.lit(True).alias("home"))
    return stored(alone.select(columns).unionAll(classes.join(cells, "node").select(columns)), "vector-cells")


def _compared(members: DataFrame, min_cosine: float, block_vectors: int) -> DataFrame:
    """Neighbours counted for vectors at home, and the smallest node that each is seen to reach.

    Vectors of a large cell are dealt to blocks, and each pair of blocks is one group.
    """
    cell = ["label", "width", "cell"]
    blocks = members.groupBy(cell).agg(F.ceil(F.count("*") / block_vectors).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                        lambda other: F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high")))
    dealt = (members.join(blocks, cell).select(*cell, "home", "node", "copies", "vector", own.alias("block"), F.explode(pairs).alias("pair"))
             .select("*", "pair.low", "pair.high").drop("pair"))

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        rows, copies, node = units(group["vector"].combine_chunks()), group["copies"].to_numpy(), group["node"].to_numpy()
        block = group["block"].to_numpy()
        linked = np.empty((len(rows), len(rows)), bool)
        for i in range(0, len(rows), 256):
            linked[i:i + 256] = rows[i:i + 256] @ rows.T >= min_cosine
        np.fill_diagonal(linked, True)
        first = np.array([np.iinfo(np.int64).max] * len(rows))
        root = _roots(linked)
        np.minimum.at(first, root, node)
        if group["low"][0].as_py() != group["high"][0].as_py():
            linked &= block[:, None] != block
        neighbours = np.array([copies[row].sum() for row in linked]) * group["home"].to_numpy(zero_copy_only=False)
        return pa.table({"node": node, "neighbours": neighbours.astype(np.int64), "reached": first[root]})

    return stored(dealt.groupBy(*cell, "low", "high").applyInArrow(compare, "node long, neighbours long, reached long"), "vector-links")


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.98, key: str = "vec_id", vector: str = "embedding",
                           label: str = "label", cell_vectors: int = CELL_VECTORS, block_vectors: int = BLOCK_VECTORS) -> DataFrame:
    """Every vector with its number of near-duplicates and the group that they form.

    Two vectors are linked if their labels are equal and their cosine is at least
    ``min_cosine``. Returns ``vec_id``, ``n_links``, ``component_id``, the smallest
    id reachable over links, and ``kept``, true for the vector with that id.
    Vectors that are null, empty or zero or hold a null or non-finite
    component, and those with a null label, are linked with nothing; nor are vectors
    of different length. Repeated rows count as vectors of their own, a null id is
    never chosen over another id, an empty table gives an empty result, and extra
    columns are ignored.
    """
    radius = float(np.sqrt(2 - 2 * min_cosine))
    numbers = vectors[vector].cast("array<double>")
    rows = vectors.select(vectors[key].cast("long").alias("id"), vectors[label].alias("label"), numbers.alias("vector"),
                          F.xxhash64(numbers).alias("print_a"), F.xxhash64(F.lit(1), numbers).alias("print_b"))
    classes = _classes(rows)
    found = _compared(_dealt(classes, radius, cell_vectors), min_cosine, block_vectors)
    counts = found.groupBy("node").agg(F.sum("neighbours").alias("neighbours"))
    roots = components(found.select(F.col("node").alias("a"), F.col("reached").alias("b"))).withColumnRenamed("node", "linked")
    placed = (classes.join(counts, "node").join(roots, F.col("node") == F.col("linked"), "left")
              .select("label", "width", "print_a", "print_b", "first_id", "neighbours", F.coalesce("root", "node").alias("root")))
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("smallest"))
    groups = placed.join(smallest, "root").select("label", "width", "print_a", "print_b", "neighbours", "smallest")
    narrow = rows.select("id", F.when(_usable(F.col("vector")), F.col("label")).alias("label"), F.size("vector").alias("width"), "print_a", "print_b")
    joined = narrow.join(groups, ["label", "width", "print_a", "print_b"], "left")
    return (joined.select(F.col("id").alias("vec_id"), F.coalesce(F.col("neighbours") - 1, F.lit(0)).cast("long").alias("n_links"),
                          F.coalesce("smallest", "id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
