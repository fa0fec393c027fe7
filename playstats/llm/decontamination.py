"""Find passages of test sets in a corpus, a few changed words notwithstanding.

Both sides are hashed under spaced seeds: masks that look at some of the words
in a short stretch and ignore the others. Where a hash of the corpus meets one
of a test item, the two texts are laid side by side and the agreeing stretch
around the hit is measured.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstats.llm.membership import bitmap_of, may_hold
from playstats.llm.tables import numbered, stored
from playstats.llm.words import LETTERS_AND_DIGITS, in_slices, odd_weights, windows, words_of

# Whichever fifth of a passage's words is changed, one of these masks (1: the word
# counts) still fits somewhere between the changes. Passages of 13 to 25 words show
# it, as longer ones can be cut into such.
SEEDS = ("11101011", "1100110011", "11010000000111")
MIN_WORDS = 13
# One differing word must be made up for by this many equal ones.
MISMATCH_COST = 4
CONTEXT = 64


def _masks() -> list[list[int]]:
    return [[w if c == "1" else 0 for w, c in zip(odd_weights(len(seed), k + 1), seed, strict=True)]
            for k, seed in enumerate(SEEDS)]


def _item_rows(items: DataFrame, key: str, text: str) -> DataFrame:
    """Per item its word hashes, and the hash and place of every seed."""
    def run(batches):
        for batch in batches:
            words = words_of(batch.column(1), LETTERS_AND_DIGITS)
            found = [windows(words, mask) for mask in _masks()]
            hashes, places = (np.concatenate([f[i] for f in found]) for i in (0, 1))
            row = np.searchsorted(words.offsets, places, "right") - 1
            order = np.argsort(row, kind="stable")
            bounds = pa.array(np.searchsorted(row[order], np.arange(len(batch) + 1)), pa.int32())
            local = places - words.offsets[row]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.ListArray.from_arrays(pa.array(words.offsets, pa.int32()), words.hashes.view(np.int64)),
                pa.ListArray.from_arrays(bounds, hashes[order].view(np.int64)),
                pa.ListArray.from_arrays(bounds, local[order].astype(np.int32))], ["item_id", "item_words", "seeds", "places"])

    rows = items.select(items[key].cast("long").alias("item_id"), items[text].cast("string").alias("text"))
    return rows.mapInArrow(run, "item_id long, item_words array<long>, seeds array<long>, places array<int>")


def _passages(docs: DataFrame, bitmap, key: str, text: str) -> DataFrame:
    """Stretches of documents around runs of seeds that the test items may hold."""
    masks = _masks()
    reach = max(map(len, SEEDS)) + CONTEXT

    def run(batches):
        for batch in batches:
            for row, part in _parts(batch):
                words = words_of(part, LETTERS_AND_DIGITS)
                found = [windows(words, mask) for mask in masks]
                hits = [may_hold(bitmap.value, hashes) for hashes, _ in found]
                hashes = np.concatenate([h[hit] for (h, _), hit in zip(found, hits, strict=True)])
                places = np.concatenate([p[hit] for (_, p), hit in zip(found, hits, strict=True)])
                if not len(places):
                    continue
                order = np.argsort(places, kind="stable")
                hashes, places = hashes[order], places[order]
                doc = np.searchsorted(words.offsets, places, "right") - 1
                first = np.flatnonzero(np.concatenate([[True], (np.diff(places) > CONTEXT) | (np.diff(doc) > 0)]))
                last = np.append(first[1:], len(places)) - 1
                low = np.maximum(places[first] - CONTEXT, words.offsets[doc[first]])
                high = np.minimum(places[last] + reach, words.offsets[doc[first] + 1])
                bounds = pa.array(np.append(first, len(places)), pa.int32())
                lengths = high - low
                take = np.repeat(low - np.concatenate([[0], np.cumsum(lengths)[:-1]]), lengths) + np.arange(lengths.sum())
                spans = pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(doc[first] + row)), pa.array(low - words.offsets[doc[first]]),
                    pa.ListArray.from_arrays(spans, words.hashes[take].view(np.int64)),
                    pa.ListArray.from_arrays(bounds, hashes.view(np.int64)),
                    pa.ListArray.from_arrays(bounds, (places - np.repeat(low, np.diff(np.append(first, len(places))))).astype(np.int32)),
                ], ["doc_id", "start", "doc_words", "seeds", "places"])

    def _parts(batch):
        row = 0
        for part in in_slices(batch.column(1)):
            yield row, part
            row += len(part)

    rows = docs.select(docs[key].cast("long").alias("doc_id"), docs[text].cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, start long, doc_words array<long>, seeds array<long>, places array<int>")


def agreeing_stretch(doc: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int]:
    """The best agreeing stretch when item word 0 stands at doc word ``shift``.

    Of all stretches of at least 13 words in which at least four in five are
    equal, the one with the most equal words after the cost of the others.
    Returns its first item word, its length and how many of its words are equal.
    """
    low, high = max(0, -shift), min(len(item), len(doc) - shift)
    if high - low < MIN_WORDS:
        return 0, 0, 0
    equal = doc[low + shift:high + shift] == item[low:high]
    total = np.concatenate([[0], np.cumsum(np.where(equal, 1, -MISMATCH_COST))])
    gain = total[MIN_WORDS:] - np.minimum.accumulate(total[:-MIN_WORDS])
    last = int(np.argmax(gain))
    if gain[last] < 0:
        return 0, 0, 0
    start, end = int(np.argmin(total[:last + 1])), last + MIN_WORDS
    return low + start, end - start, int(equal[start:end].sum())


def _verified(pairs: DataFrame) -> DataFrame:
    def run(batches):
        for batch in batches:
            doc_id, start, item_id, shift = (batch.column(k).to_pylist() for k in ("doc_id", "start", "item_id", "shift"))
            docs, items = batch.column("doc_words"), batch.column("item_words")
            found = []
            for i in range(len(batch)):
                first, n, equal = agreeing_stretch(docs[i].values.to_numpy(), items[i].values.to_numpy(), shift[i])
                if n:
                    found.append((doc_id[i], item_id[i], start[i] + shift[i] + first, first, n, equal))
            names = ["doc_id", "item_id", "doc_word", "item_word", "n_words", "n_equal"]
            yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in range(6)], names)

    return pairs.mapInArrow(run, "doc_id long, item_id long, doc_word long, item_word long, n_words long, n_equal long")


def contaminated(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text",
                 item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """Which documents hold a passage of which test item, one row per such pair.

    A passage is at least 13 words long and at least four in five of them agree,
    case and punctuation aside. Returns ``doc_id``, ``item_id``, the place of the
    best such passage in each (``doc_word``, ``item_word``), its length and the
    number of equal words. Items under 13 words are too short to tell from
    chance and find nothing. Null texts count as empty, repeated rows give one
    pair, and so do all rows without an id, whose ``doc_id`` is null. Texts may be
    of any length; extra columns are ignored.
    """
    tests = stored(_item_rows(items, item_key, item_text), "test-items")
    seeds = tests.select("item_id", F.explode(F.arrays_zip("seeds", "places")).alias("s")).select(
        "item_id", F.col("s.seeds").alias("seed"), F.col("s.places").alias("item_place"))
    # Ids may be null or shared by several texts, so passages have numbers of their own.
    passages, passage = numbered(_passages(docs, bitmap_of(seeds, "seed"), key, text))
    hits = passages.select(passage, F.explode(F.arrays_zip("seeds", "places")).alias("s")).select(
        passage, F.col("s.seeds").alias("seed"), F.col("s.places").alias("doc_place"))
    pairs = (hits.join(seeds, "seed").select(passage, "item_id", (F.col("doc_place") - F.col("item_place")).alias("shift"))
             .distinct())
    sides = (pairs.join(passages.select(passage, "doc_id", "start", "doc_words"), passage)
             .join(tests.select("item_id", "item_words").distinct(), "item_id"))
    best = _verified(sides).groupBy("doc_id", "item_id").agg(
        F.max(F.struct("n_words", "n_equal", "doc_word", "item_word")).alias("best"))
    return best.select("doc_id", "item_id", "best.doc_word", "best.item_word", "best.n_words", "best.n_equal")


def without_leaks(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """The documents that hold no passage of any test item, with all their columns.

    Every row is judged on its own text, whatever its id.
    """
    rows, row = numbered(docs)
    leaks = contaminated(rows, items, **options | {"key": row}).select(F.col("doc_id").alias("leaked")).distinct()
    return rows.join(leaks, rows[row] == leaks["leaked"], "left_anti").drop(row)
