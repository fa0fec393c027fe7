"""Remove passages that an earlier document already has.

Every run of 13 words is an edge of a De Bruijn graph. Edges that occur in
several documents are counted; where all occurrences of one edge go on to the
same next edge, the two belong to one path, which is then handled as a whole: a
path is joined to the documents by its first edge only, and its digest is
checked against the words found there.

To keep unrepeated text out of the graph, each run is first represented by the
smallest hash among the shorter runs inside it. Equal runs share that anchor, so
a run whose anchor occurs in one document only cannot repeat.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from playstats.llm.tables import discard, stored
from playstats.llm.words import EXACT, Words, in_slices, odd_weights, places_within, rolling, words_of

SPAN = 13
ANCHOR_WORDS = 6
EDGE, ANCHOR = odd_weights(SPAN, 1), odd_weights(ANCHOR_WORDS, 2)
LAST = (1 << 63) - 1


def _anchors(words: Words, places: np.ndarray) -> np.ndarray:
    lowest = rolling(words.hashes, ANCHOR)
    width, have = SPAN - ANCHOR_WORDS + 1, 1
    while have < width:
        step = min(have, width - have)
        lowest = np.minimum(lowest[:-step], lowest[step:]) if len(lowest) > step else lowest[:0]
        have += step
    return lowest[places]


def _lists(values: np.ndarray, row: np.ndarray, rows: int) -> pa.Array:
    """One list per row, from values in row order."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(rows + 1)), pa.int32()), pa.array(values))


def _anchor_lists(docs: DataFrame) -> DataFrame:
    def run(batches):
        for batch in batches:
            row = 0
            for part in in_slices(batch.column(1)):
                words = words_of(part, EXACT)
                places = places_within(words, SPAN)
                doc, anchors = np.searchsorted(words.offsets, places, "right") - 1, _anchors(words, places)
                new = np.ones(len(anchors), bool)
                new[1:] = (anchors[1:] != anchors[:-1]) | (doc[1:] != doc[:-1])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(part)), _lists(anchors[new].view(np.int64), doc[new], len(part))], ["doc_id", "anchors"])
                row += len(part)

    return docs.mapInArrow(run, "doc_id long, anchors array<long>")


def _edge_lists(suspects: DataFrame) -> DataFrame:
    """The edges of each document whose anchors repeat, with their places."""
    def run(batches):
        for batch in batches:
            row = 0
            for part in in_slices(batch.column(1)):
                known = batch.column(2).slice(row, len(part)).flatten().to_numpy().view(np.uint64)
                words = words_of(part, EXACT)
                places = places_within(words, SPAN)
                places = places[np.isin(_anchors(words, places), known)]
                doc = np.searchsorted(words.offsets, places, "right") - 1
                edges = rolling(words.hashes, EDGE)[places].view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(row, len(part)), _lists(edges, doc, len(part)),
                    _lists((places - words.offsets[doc]).astype(np.int32), doc, len(part))], ["doc_id", "edges", "places"])
                row += len(part)

    return suspects.mapInArrow(run, "doc_id long, edges array<long>, places array<int>")


def repeated_edges(docs: DataFrame) -> DataFrame:
    """A stored table ``edge``, ``doc_id``, ``place`` of runs of 13 words that may occur in several documents.

    ``docs`` has ``doc_id`` and ``text`` and no null id.
    """
    anchor_lists = stored(_anchor_lists(docs), "anchors")
    anchors = anchor_lists.select("doc_id", F.explode("anchors").alias("anchor"))
    shared = (anchors.groupBy("anchor").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
              .where("first < last").select("anchor"))
    lists = stored(anchors.join(shared, "anchor").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors")), "shared-anchors")
    discard(anchor_lists)
    edges = _edge_lists(docs.join(lists, "doc_id").select("doc_id", "text", "anchors"))
    flat = stored(edges.select("doc_id", F.explode(F.arrays_zip("edges", "places")).alias("e")).select(
        F.col("e.edges").alias("edge"), "doc_id", F.col("e.places").alias("place")), "edges")
    discard(lists)
    return flat


def compacted_paths(edges: DataFrame) -> DataFrame:
    """Join edges that always follow one another to paths.

    Returns per path its first ``edge``, the number of edges ``n_edges``, a
    ``digest`` of them and its source: ``source_id``, the smallest document
    that has it, and ``source_place``. Two edges follow one another everywhere
    if the sums of their occurrences' hashes agree once one is moved by a word.
    """
    here, after = (F.sum(F.shiftright(F.xxhash64("doc_id", F.col("place") + k), 20)) for k in (0, 1))
    repeated = (edges.groupBy("edge")
                .agg(F.min(F.struct("doc_id", "place")).alias("source"), F.max("doc_id").alias("last"),
                     here.alias("here"), after.alias("after"))
                .where("source.doc_id < last").select("edge", "source.*", "here", "after"))
    by_source = Window.partitionBy("doc_id").orderBy("place")
    follows = (F.lag("place").over(by_source) == F.col("place") - 1) & (F.lag("after").over(by_source) == F.col("here"))
    starts = repeated.withColumn("starts", F.when(follows, 0).otherwise(1))
    numbered = starts.withColumn("path", F.sum("starts").over(by_source))
    return numbered.groupBy("doc_id", "path").agg(
        F.min_by("edge", "place").alias("edge"), F.count("*").cast("int").alias("n_edges"), F.bit_xor("edge").alias("digest"),
        F.min("place").alias("source_place")).withColumnRenamed("doc_id", "source_id").drop("path")


def _kept(rows: DataFrame) -> DataFrame:
    def run(batches):
        for batch in batches:
            row, out = 0, []
            for part in in_slices(batch.column(2)):
                words = words_of(part, EXACT)
                spans = batch.column(3).slice(row, len(part))
                digests = np.concatenate([np.zeros(1, np.uint64), np.bitwise_xor.accumulate(rolling(words.hashes, EDGE))])
                for i, text in enumerate(part):
                    first, last = words.offsets[i], words.offsets[i + 1]
                    if spans[i].is_valid:
                        change = np.zeros(last - first + 1, np.int64)
                        place, n, digest = (np.asarray(f) for f in spans[i].values.flatten())
                        here = place + n + SPAN - 1 <= last - first     # other spans come from a text that shares this one's id
                        place, n, digest = place[here], n[here], digest[here]
                        right = digests[first + place + n] ^ digests[first + place] == digest.view(np.uint64)
                        np.add.at(change, place[right], 1)
                        np.add.at(change, (place + n + SPAN - 1)[right], -1)
                        keep = np.cumsum(change)[:-1] == 0
                    else:
                        keep = np.ones(last - first, bool)
                    kept = (text.as_py() or "").encode().split()
                    if not keep.all():
                        kept = [w for w, k in zip(kept, keep.tolist(), strict=True) if k]
                    out.append((last - first, int((~keep).sum()), b" ".join(kept).decode()))
                row += len(part)
            n_words, n_removed, texts = zip(*out, strict=True) if out else ([], [], [])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(texts, pa.string())],
                                             ["doc_id", "n_words", "n_removed", "kept"])

    return rows.mapInArrow(run, "doc_id long, n_words long, n_removed long, kept string")


def without_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document without the words that an earlier one has in the same run of 13 or more.

    Earlier means a smaller id; what is repeated is judged on the texts as given.
    Words are split at ASCII white space and compared as they are. Returns
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words left, joined
    by single spaces. A null text has no words, a null id comes after all
    others, rows that repeat an id do not repeat one another, and extra columns
    are ignored.
    """
    rows = docs.select(docs[key].cast("long").alias("own_id"), F.coalesce(docs[key].cast("long"), F.lit(LAST)).alias("doc_id"),
                       docs[text].cast("string").alias("text"))
    edges = repeated_edges(rows.select("doc_id", "text"))
    paths = stored(compacted_paths(edges), "paths")
    spans = edges.join(paths, "edge").where("doc_id > source_id")
    found = stored(spans.groupBy("doc_id").agg(F.collect_set(F.struct("place", "n_edges", "digest")).alias("spans")), "spans")
    discard(edges)
    return _kept(rows.join(found, "doc_id", "left").select("own_id", "doc_id", "text", "spans"))
