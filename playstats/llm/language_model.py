"""Score texts with a Katz backoff model of word pairs.

Pair counts are discounted by Good-Turing, and what that frees is spread over
the words never seen after the same word, in proportion to how common they are.
The 2**20 most common words, at most, have numbers of their own; the rest share
one, and its probability is divided among them by their counts. All that belongs
to single words therefore fits arrays of fixed size, while the pairs stay in
tables: only the most common ones, again of fixed number, are looked up in
memory, so that no frequent pair burdens a join.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstats.llm.tables import stored
from playstats.llm.words import FOLDED, in_slices, words_of

ID_BITS = 20
RARE = 0
END = np.uint64(1)
ADDED = 0.1
DISCOUNTED = 5
SUMMED_KEYS = 6_000_000


def _with_ends(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The word hashes of all texts, each followed by an end, and the texts' bounds."""
    words = words_of(texts, FOLDED)
    return np.insert(words.hashes, words.offsets[1:], END), words.offsets + np.arange(len(words.offsets))


class Counts(NamedTuple):
    """Counts above a threshold, sorted by key."""

    keys: np.ndarray
    counts: np.ndarray

    def of(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each key's place in the table, and whether it is there."""
        order = np.argsort(keys)  # in order, the search stays within the processor's cache
        place = np.empty(len(keys), np.int64)
        place[order] = np.minimum(np.searchsorted(self.keys, keys[order]), max(len(self.keys) - 1, 0))
        return place, self.keys[place] == keys if len(self.keys) else np.zeros(len(keys), bool)


def most_common(table: DataFrame, key: str, most: int) -> tuple[Counts, int]:
    """The highest counts, at most ``most`` of them, and the least count among them.

    Counts that tie are taken or left together.
    """
    levels = table.groupBy("n").count().where("n > 1").orderBy(F.desc("n"))
    held, least = 0, 1 << 62
    for n, keys in levels.toLocalIterator():
        if held + keys > most:
            break
        held, least = held + keys, n
    rows = table.where(F.col("n") >= least).select(key, "n").toArrow()
    keys = rows[key].to_numpy()
    order = np.argsort(keys)
    return Counts(keys[order], rows["n"].to_numpy()[order]), least


def _counted(texts: DataFrame, keys_of, key: str) -> DataFrame:
    """Sum up the keys of all texts; some millions at a time are summed up before they are sent."""
    def summed(parts: list[np.ndarray]) -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(parts), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(n)], [key, "n"])

    def run(batches):
        parts, held = [], 0
        for batch in batches:
            for part in in_slices(batch.column(0)):
                parts.append(keys_of(part))
                held += len(parts[-1])
                if held >= SUMMED_KEYS:
                    yield summed(parts)
                    parts, held = [], 0
        if parts:
            yield summed(parts)

    return texts.mapInArrow(run, f"{key} long, n long")


class Model(NamedTuple):
    """What belongs to single words, by number: 0 is all rare words together.

    ``sure`` is the logarithm of what a word's successors share, over the sum of
    their discounted counts, and ``backoff`` the weight of words not seen after it.
    """

    words: Counts
    log_single: np.ndarray
    log_sure: np.ndarray
    log_backoff: np.ndarray
    discounts: np.ndarray
    tokens: int
    types: int
    rare_mass: float
    least_word: int

    def pairs(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each token's word hash, the pair it ends as one number, and the texts' bounds."""
        hashes, offsets = _with_ends(texts)
        numbers = self.numbers(hashes)
        before = np.concatenate([self.numbers(np.array([END])), numbers[:-1]])
        return hashes, before << ID_BITS | numbers, offsets

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        place, known = self.words.of(hashes.view(np.int64))
        return np.where(known, place + 1, RARE)

    def log_seen(self, pair: np.ndarray, n: np.ndarray) -> np.ndarray:
        """What a pair seen ``n`` times has above the backoff probability, as a logarithm."""
        before, word = pair >> ID_BITS, pair & ((1 << ID_BITS) - 1)
        return self.log_sure[before] + np.log10(self.discounts[np.minimum(n, DISCOUNTED + 1)] * n) - self.log_backoff[before] - self.log_single[word]


def discounts(counts_of_counts: dict[int, int]) -> np.ndarray:
    """Katz's Good-Turing discount for counts up to 5, and 1 for the last place and beyond.

    Where too few counts are there to give a factor between 0 and 1, it is 0.9.
    """
    n = [counts_of_counts.get(r, 0) for r in range(DISCOUNTED + 2)]
    out = np.ones(DISCOUNTED + 2)
    rest = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1] if n[1] else 1.0
    for r in range(1, DISCOUNTED + 1):
        factor = ((r + 1) * n[r + 1] / (r * n[r]) - rest) / (1 - rest) if n[r] and rest != 1 else 0.0
        out[r] = factor if 0 < factor < 1 else 0.9
    return out


def fit(texts: DataFrame, vocabulary: int = (1 << ID_BITS) - 1) -> tuple[Model, DataFrame, DataFrame]:
    """Count the words and word pairs of ``texts`` (one column, ``text``).

    Returns the model of single words, and the tables of word counts (``word``,
    ``n``) and pair counts (``pair``, ``n``).
    """
    words = stored(_counted(texts, lambda t: _with_ends(t)[0], "word").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    common, least = most_common(words, "word", vocabulary)
    tokens, types = (int(x or 0) for x in words.agg(F.sum("n"), F.count("*")).first())
    whole = tokens + ADDED * (types + 1)
    rare_mass = whole - float((common.counts + ADDED).sum())
    single = np.concatenate([[rare_mass], common.counts + ADDED]) / whole
    blank = np.zeros(len(single))
    model = Model(common, np.log10(single), blank, blank, np.ones(DISCOUNTED + 2), tokens, types, rare_mass, least)
    # Eight partitions share the successors of each word, however many it has.
    before, share = F.shiftright("pair", ID_BITS), F.col("pair").bitwiseAND(F.lit(7))
    pairs = stored(_counted(texts, lambda t: model.pairs(t)[1], "pair").repartition(before, share)
                   .groupBy(before.alias("before"), share.alias("share"), "pair").agg(F.sum("n").alias("n")).select("pair", "n"), "pair-counts")
    factor = discounts(dict(pairs.where(F.col("n") <= DISCOUNTED + 1).groupBy("n").count().collect()))

    def by_first_word(batches):
        sums = np.zeros((3, len(single)))
        for batch in batches:
            pair, n = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            first = pair >> ID_BITS
            for total, value in zip(sums, (n, factor[np.minimum(n, DISCOUNTED + 1)] * n, single[pair & ((1 << ID_BITS) - 1)]), strict=True):
                total += np.bincount(first, value, len(single))
        some = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_arrays([pa.array(some), *(pa.array(s[some]) for s in sums)], ["word", "n", "kept", "seen"])

    sums = (pairs.mapInArrow(by_first_word, "word long, n double, kept double, seen double")
            .groupBy("word").agg(*[F.sum(c).alias(c) for c in ("n", "kept", "seen")]).toArrow())
    at = sums["word"].to_numpy()
    n, kept, seen = (np.zeros(len(single)) for _ in range(3))
    n[at], kept[at], seen[at] = (sums[c].to_numpy() for c in ("n", "kept", "seen"))
    unseen = np.clip(1 - seen, 0, 1)
    some_unseen = unseen > 1e-9
    # A word whose successors are all frequent still leaves something for others.
    freed = np.where(some_unseen, np.where(n > 0, np.maximum(1 - kept / np.maximum(n, 1), 1 / (n + 1)), 1.0), 0.0)
    sure = np.log10(np.maximum(1 - freed, 1e-300) / np.maximum(kept, 1e-300))
    backoff = np.where(some_unseen, np.log10(np.maximum(freed, 1e-300) / np.maximum(unseen, 1e-300)), 0.0)
    return model._replace(log_sure=sure, log_backoff=backoff, discounts=factor), words, pairs


def _summed(events: DataFrame) -> DataFrame:
    return events.groupBy("print").agg(*[F.sum(c).alias(c) for c in events.columns if c != "print"])


def score_texts(docs: DataFrame, in_training: Column, key: str = "doc_id", text: str = "text", common_pairs: int = 1 << ID_BITS) -> DataFrame:
    """Fit the model to the rows for which ``in_training`` holds, and score all rows.

    Tokens are words split at ASCII white space, A-Z in lower case, and an end
    per text. Returns ``doc_id``, ``in_training``, ``n_tokens``, ``n_known``
    (tokens that the training texts have), ``train_tokens``, ``base_score`` (by
    word counts alone, 0.1 added to each) and ``score`` by the model, both
    log10 probabilities. A null text counts as empty, a null condition as false,
    repeated rows score alike, and extra columns are ignored.
    """
    rows = docs.select(docs[key].alias("doc_id"), F.coalesce(in_training, F.lit(False)).alias("in_training"),
                       F.coalesce(docs[text].cast("string"), F.lit("")).alias("text"))
    model, words, pairs = fit(rows.where("in_training").select("text"))
    frequent, least_pair = most_common(pairs, "pair", common_pairs)
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((model, frequent))
    whole = model.tokens + ADDED * (model.types + 1)

    def local(batches):
        """All that the arrays in memory tell, and the rare words and pairs left to look up."""
        for batch in batches:
            model, frequent = shared.value
            row = 0
            for part in in_slices(batch.column(1)):
                hashes, pair, offsets = model.pairs(part)
                word = pair & ((1 << ID_BITS) - 1)
                place, seen = frequent.of(pair)
                backed_off = model.log_backoff[pair >> ID_BITS] + model.log_single[word]
                owner = np.repeat(np.arange(len(part)), np.diff(offsets))
                trained = batch.column(2).slice(row, len(part)).to_numpy(zero_copy_only=False)[owner]
                # The training texts' pairs were all seen: once, until a table says more.
                n = np.where(seen, frequent.counts[place], 1) if len(frequent.keys) else np.ones(len(pair), np.int64)
                backed_off += np.where(seen | trained, model.log_seen(pair, n), 0)
                base = np.where(word != RARE, model.log_single[word], 0)
                sums = [np.bincount(owner, w, len(part)) for w in (np.ones(len(owner)), word != RARE, base, backed_off)]
                lists = []
                for values, wanted in ((hashes.view(np.int64), word == RARE), (pair, ~seen)):
                    bounds = np.concatenate([[0], np.cumsum(np.bincount(owner, wanted, len(part)))]).astype(np.int32)
                    lists.append(pa.ListArray.from_arrays(pa.array(bounds), pa.array(values[wanted])))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(part)), batch.column(2).slice(row, len(part)), *(pa.array(s.astype(np.int64)) for s in sums[:2]), *map(pa.array, sums[2:]), *lists],
                    ["print", "in_training", "n_tokens", "n_known", "base", "model", "rare_words", "rare_pairs"])
                row += len(part)

    def of_pairs(batches):
        for batch in batches:
            gain = shared.value[0].log_seen(batch.column(1).to_numpy(), batch.column(2).to_numpy())
            texts, owner = np.unique(batch.column(0).to_numpy(), return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(texts), pa.array(np.bincount(owner, gain, len(texts)))], ["print", "pair_gain"])

    own_print = F.xxhash64("text", "in_training")
    # Equal texts have equal scores: their sums are divided by the number of copies.
    scored = stored(rows.select(own_print.alias("print"), "text", "in_training").mapInArrow(local, "print long, in_training boolean, n_tokens long, n_known long, base double, model double, rare_words array<long>, rare_pairs array<long>"), "local-scores")
    copies = F.count("*").alias("copies")
    rare = (scored.select("print", F.explode("rare_words").alias("word"))
            .join(words.where(F.col("n") < model.least_word), "word", "left")
            .select("print", F.when(F.col("n") > 0, 1).otherwise(0).alias("rare_known"),
                    F.log10(F.coalesce("n", F.lit(0)) + ADDED).alias("rare_log"), F.lit(1).alias("n_rare")))
    rare_pairs = scored.select("print", "in_training", F.explode("rare_pairs").alias("pair"))
    counted = pairs.where(F.col("n") < least_pair)
    discounted = F.log10(F.element_at(F.array(*map(F.lit, model.discounts.tolist())), F.least("n", F.lit(DISCOUNTED + 1)).cast("int") + 1) * F.col("n"))
    more_than_once = (rare_pairs.where("in_training").join(counted.where("n > 1").hint("shuffle_hash"), "pair")
                      .select("print", (discounted - float(np.log10(model.discounts[1]))).alias("trained_gain")))
    held_out = (rare_pairs.where("not in_training").join(counted.hint("shuffle_hash"), "pair")
                .select("print", "pair", "n").mapInArrow(of_pairs, "print long, pair_gain double"))
    found = scored.groupBy("print").agg(copies, *[F.first(c).alias(c) for c in ("n_tokens", "n_known", "base", "model")])
    for sums in (rare, more_than_once, held_out):
        found = found.join(stored(_summed(sums), "looked-up"), "print", "left")
    part = {c: F.coalesce(F.col(c), F.lit(0)) / F.col("copies") for c in ("rare_known", "rare_log", "n_rare", "trained_gain", "pair_gain")}
    scores = found.select(
        "print", "n_tokens", (F.col("n_known") + F.round(part["rare_known"])).cast("long").alias("n_known"),
        (F.col("base") + part["rare_log"] - part["n_rare"] * float(np.log10(whole))).alias("base_score"),
        (F.col("model") + part["trained_gain"] + part["pair_gain"] + part["rare_log"] - part["n_rare"] * float(np.log10(max(model.rare_mass, 1e-300)))).alias("score"))
    return (rows.select("doc_id", "in_training", own_print.alias("print")).join(scores, "print")
            .select("doc_id", "in_training", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score"))
