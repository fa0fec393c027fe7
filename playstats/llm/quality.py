"""A quality classifier trained without hand-labelled text, or with only some.

Simple heuristic labellers vote on every document: fit, unfit, or no opinion.
Expectation-maximisation over the counts of all vote patterns estimates how
often each labeller is right; documents whose verdict is known anchor it, and
some of them teach one more labeller, which votes on all others. The resulting
posteriors are the labels on which a linear scorer over hashed words, word
beginnings and votes is trained.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstats.llm.tables import stored
from playstats.llm.words import LETTERS_AND_DIGITS, Words, bytes_of, in_slices, mixed, words_of

FEATURE_BITS = 18
PREFIX_BYTES = (4, 6)
MIN_RATIO, MIN_TEXTS, DECAY = 5.0, 4, 1e-6
SAMPLE_ROWS = 8_000
ABSTAIN, FIT, UNFIT = 0, 1, 2

# Expected shares of each labeller's votes (none, fit, unfit), as strong as a fifth
# of all documents. They say that false alarms are rare; without them, labellers
# that never agree on a document could be told apart only as two kinds of unfit.
PRIOR_IF_FIT, PRIOR_IF_UNFIT, PRIOR_WEIGHT = np.array([0.6, 0.395, 0.005]), np.array([0.7, 0.1, 0.2]), 0.2
# Labellers err together on some documents, which their single rates do not show. What
# the rates say of a vote pattern counts as much as this many known verdicts on it.
ESTIMATE_WEIGHT = 5

# Common English terms of abuse.
ABUSE = ["bastard", "clown", "cretin", "degenerate", "disgusting", "dumb", "filthy", "idiot", "idiotic", "imbecile",
         "loser", "moron", "moronic", "pathetic", "scum", "scumbag", "stupid", "subhuman", "trash", "vermin", "worthless"]


def _sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values, dtype=np.float64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def votes(texts: pa.Array, words: Words) -> np.ndarray:
    """One row per text, one column per labeller.

    ``words`` are the texts' runs of letters and digits. All labellers but the
    last look for one defect and have no opinion where they don't find it; the
    last one knows ordinary prose.
    """
    n = np.diff(words.offsets)
    bounds = bytes_of(texts)[1]

    def bytes_in(members: bytes) -> np.ndarray:
        table = np.zeros(256, bool)
        table[list(members)] = True
        return _sums(table[words.data], bounds)

    capitals = bytes_in(bytes(range(65, 91)))
    letters = capitals + bytes_in(bytes(range(97, 123)))
    symbols = bytes_in(b"#$%&*+<=>@\\^_`{}~") / np.maximum(np.diff(bounds), 1)
    shouts, bars, stops = bytes_in(b"!") / np.maximum(n, 1), bytes_in(b"|") / np.maximum(n, 1), bytes_in(b".?") > 0
    same = np.zeros(len(words.hashes), bool)
    same[1:] = words.hashes[1:] == words.hashes[:-1]
    repeats = _sums(same, words.offsets) / np.maximum(n, 1)
    abuse = np.sort(words_of(pa.array(ABUSE), LETTERS_AND_DIGITS).hashes)
    found = abuse[np.minimum(np.searchsorted(abuse, words.hashes), len(abuse) - 1)] == words.hashes
    insults = _sums(found, words.offsets)
    clean = (symbols < 0.02) & (shouts < 0.1) & (bars < 0.05) & (repeats < 0.1) & (insults < 1) & (capitals <= 0.3 * letters)
    defects = [symbols > 0.04, (capitals > 0.3 * letters) & (n >= 8), shouts > 0.2, bars > 0.1, (repeats > 0.2) & (n >= 8), insults >= 2]
    cast = [np.where(d, UNFIT, ABSTAIN) for d in defects] + [np.where(clean & stops & (n >= 8), FIT, ABSTAIN)]
    return np.stack(cast, axis=1).astype(np.int64)


N_LABELLERS = 7
# The votes of all labellers but the taught one are the rest of a pattern by this.
TAUGHT_DIGIT = 3 ** N_LABELLERS


def patterns(texts: pa.Array, taught: Scorer | None = None) -> np.ndarray:
    """The votes on each text as one number, a base-3 digit per labeller.

    The last digit is the vote of ``taught``, which has no opinion if not given.
    """
    digits = 3 ** np.arange(N_LABELLERS)
    found = np.concatenate([np.zeros(0, np.int64), *[votes(part, words_of(part, LETTERS_AND_DIGITS)) @ digits for part in in_slices(texts)]])
    return found if taught is None else found + TAUGHT_DIGIT * np.where(taught.unfit(texts) < 0.5, FIT, UNFIT)


def posteriors(pattern: np.ndarray, known: np.ndarray, count: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Expectation-maximisation; returns P(unfit) for every possible vote pattern.

    ``known`` is the true verdict of a group of documents (0 fit, 1 unfit) or -1.
    A document without a known verdict starts as unfit if any labeller found a defect.
    """
    labellers = N_LABELLERS + 1
    digits = np.arange(3 ** labellers)[:, None] // 3 ** np.arange(labellers) % 3
    lean = (digits == UNFIT).sum(1) * 4.0 - 2.0
    belief = 1 / (1 + np.exp(-lean))
    sure = known >= 0
    n_known, n_unfit = (np.bincount(pattern[sure], w[sure], len(digits)) for w in (count, count * known))
    for _ in range(rounds):
        unfit = np.where(known < 0, belief[pattern], known) * count
        fit = count - unfit
        odds = np.full(len(digits), np.log((unfit.sum() + 1) / (fit.sum() + 1)))
        for labeller in range(labellers):
            vote = digits[pattern, labeller]
            if_unfit, if_fit = (np.bincount(vote, w, 3) + PRIOR_WEIGHT * count.sum() * rates + 1 for w, rates in
                                ((unfit, PRIOR_IF_UNFIT), (fit, PRIOR_IF_FIT)))
            odds += np.log(if_unfit / if_unfit.sum() / (if_fit / if_fit.sum()))[digits[:, labeller]]
        belief = (ESTIMATE_WEIGHT / (1 + np.exp(-odds)) + n_unfit) / (ESTIMATE_WEIGHT + n_known)
    return belief


def _prefixes(words: Words, n: int) -> np.ndarray:
    """Hashes of the first ``n`` bytes of each word."""
    out = np.full(len(words.hashes), n, np.uint64)
    for j in range(n):
        at = np.minimum(words.starts + j, words.ends - 1)
        byte = np.where(words.starts + j < words.ends, LETTERS_AND_DIGITS[words.data[at]], 0)
        out = (out + byte) * np.uint64(0x9E3779B97F4A7C15)
    return mixed(out)


def features(words: Words, wanted: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed features of each text, as row numbers and feature numbers.

    A text has its words and their beginnings of several lengths. ``wanted``
    limits the result to features that are true there.
    """
    shift = np.uint64(64 - FEATURE_BITS)
    row = np.repeat(np.arange(len(words.offsets) - 1), np.diff(words.offsets))
    found = []
    for hashes in (words.hashes, *(_prefixes(words, n) for n in PREFIX_BYTES)):
        index = (hashes >> shift).astype(np.int64)
        keep = slice(None) if wanted is None else wanted[index]
        found.append(np.unique(row[keep] << FEATURE_BITS | index[keep]))
    pairs = np.unique(np.concatenate(found))
    return pairs >> FEATURE_BITS, pairs & ((1 << FEATURE_BITS) - 1)


class Scorer(NamedTuple):
    """A linear model: weights of hashed features, of the votes, and a bias."""

    weights: np.ndarray
    vote_weights: np.ndarray
    bias: float

    def unfit(self, texts: pa.Array) -> np.ndarray:
        """The probability that each text is unfit for training."""
        return np.concatenate([np.zeros(0), *map(self._unfit, in_slices(texts))])

    def _unfit(self, texts: pa.Array) -> np.ndarray:
        words = words_of(texts, LETTERS_AND_DIGITS)
        row, index = features(words, self.weights != 0)
        score = np.bincount(row, self.weights[index], len(texts)) + self.bias
        score += self.vote_weights[np.arange(N_LABELLERS), votes(texts, words)].sum(1)
        return 1 / (1 + np.exp(-np.clip(score, -50, 50)))


def train(texts: pa.Array, unfit: np.ndarray, rounds: int = 300, rate: float = 0.2) -> Scorer:
    """Logistic regression on soft labels, by full-batch adaptive gradients.

    Only features that are much more frequent in unfit texts get a weight.
    """
    rows, indexes, casts, before = [np.zeros(0, np.int32)], [np.zeros(0, np.int32)], [np.zeros((0, N_LABELLERS), np.int64)], 0
    for part in in_slices(texts):
        words = words_of(part, LETTERS_AND_DIGITS)
        row, index = features(words)
        rows.append((row + before).astype(np.int32))
        indexes.append(index.astype(np.int32))
        casts.append(votes(part, words))
        before += len(part)
    row, index, cast = np.concatenate(rows), np.concatenate(indexes), np.concatenate(casts)
    del rows, indexes
    in_unfit, in_all = np.bincount(index, unfit[row], 1 << FEATURE_BITS), np.bincount(index, minlength=1 << FEATURE_BITS)
    share_unfit = (in_unfit + 0.5) / (unfit.sum() + 1)
    share_fit = (in_all - in_unfit + 2) / (len(unfit) - unfit.sum() + 1)
    telling = (share_unfit > MIN_RATIO * share_fit) & (in_unfit >= MIN_TEXTS)
    row, index = row[telling[index]], index[telling[index]]
    sizes = [1 << FEATURE_BITS, 3 * N_LABELLERS, 1]
    vote_index = cast + 3 * np.arange(N_LABELLERS)
    weights = [np.zeros(k) for k in sizes]
    squares = [np.full(k, 1e-8) for k in sizes]
    for _ in range(rounds):
        score = np.bincount(row, weights[0][index], len(unfit)) + weights[1][vote_index].sum(1) + weights[2]
        error = (1 / (1 + np.exp(-np.clip(score, -50, 50))) - unfit) / max(len(unfit), 1)
        slopes = [np.bincount(index, error[row], sizes[0]), np.bincount(vote_index.ravel(), np.repeat(error, N_LABELLERS), sizes[1]),
                  error.sum(keepdims=True)]
        for w, q, slope in zip(weights, squares, slopes, strict=True):
            slope = slope + DECAY * w
            q += slope ** 2
            w -= rate * slope / np.sqrt(q)
    return Scorer(weights[0].astype(np.float32), weights[1].reshape(N_LABELLERS, 3), float(weights[2][0]))


def _drawn(share: float, draw: int) -> Column:
    """True for about this share of all ids, others in each draw."""
    return F.pmod(F.xxhash64("doc_id", F.lit(draw)), F.lit(1_000_000)) < int(share * 1_000_000)


def _gathered(rows: DataFrame, chosen: DataFrame) -> tuple[pa.Array, pa.Table]:
    """The texts of the chosen documents, and what is known of each."""
    sample = rows.join(F.broadcast(chosen), "doc_id").drop("doc_id").toArrow().combine_chunks()
    return sample["text"].combine_chunks() if len(sample) else pa.array([], pa.string()), sample


def fit_scorer(docs: DataFrame, labels: DataFrame | None = None, sample_rows: int = SAMPLE_ROWS,
               key: str = "doc_id", text: str = "text") -> Scorer:
    """Train a scorer for ``docs``.

    Vote patterns are counted over all documents. ``labels`` (``doc_id``,
    ``quality`` 0 or 1, ``toxic`` 0 or 1) may give known verdicts for some; low
    quality or toxic text is unfit, and a missing value counts as no objection.
    Up to half of these documents teach a labeller, which has no vote on them.
    At most about ``sample_rows`` documents, chosen by a hash of their ids, are
    gathered for that, and as many of all documents to fit the scorer to their
    posteriors. Null texts count as empty; an empty table gives a scorer that
    rejects nothing.
    """
    rows = docs.select(docs[key].alias("doc_id"), docs[text].cast("string").alias("text"))
    taught, teaches = None, F.lit(False)
    if labels is None:
        known = rows.select("doc_id").limit(0).withColumn("known", F.lit(0))
    else:
        bad = (F.coalesce(labels["quality"], F.lit(1)) == 0) | (F.coalesce(labels["toxic"], F.lit(0)) == 1)
        known = labels.groupBy(labels[key].alias("doc_id")).agg(F.max(bad.cast("int")).alias("known"))
        teaches = _drawn(min(sample_rows / max(known.count(), 1), 0.5), 1)
        texts, lessons = _gathered(rows, known.where(teaches))
        taught = train(texts, lessons["known"].to_numpy().astype(np.float64)) if len(texts) else None
    voted = stored(rows.select("doc_id", F.arrow_udf(lambda t: pa.array(patterns(t, taught)), "long")("text").alias("pattern"))
                   .join(known, "doc_id", "left").withColumn("known", F.coalesce("known", F.lit(-1)))
                   .withColumn("pattern", F.when((F.col("known") >= 0) & teaches, F.col("pattern") % TAUGHT_DIGIT).otherwise(F.col("pattern"))), "votes")
    counts = np.array(voted.groupBy("pattern", "known").count().collect(), dtype=np.int64).reshape(-1, 3)
    belief = posteriors(counts[:, 0], counts[:, 1], counts[:, 2])
    texts, sample = _gathered(rows, voted.where(_drawn(sample_rows / max(int(counts[:, 2].sum()), 1), 2)))
    pattern, verdict = sample["pattern"].to_numpy(), sample["known"].to_numpy()
    return train(texts, np.where(verdict < 0, belief[pattern], verdict).astype(np.float64))


def unfit_probability(scorer: Scorer, text: Column) -> Column:
    """How likely each text is unfit, as a column."""
    return F.arrow_udf(lambda t: pa.array(scorer.unfit(t)), "double")(text)


def score_documents(docs: DataFrame, labels: DataFrame | None = None, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """``doc_id``, ``unfit`` (a probability) and ``keep`` (below one half) for every document."""
    scorer = fit_scorer(docs, labels, key=key, text=text, **options)
    return (docs.select(docs[key].alias("doc_id"), unfit_probability(scorer, docs[text].cast("string")).alias("unfit"))
            .withColumn("keep", F.col("unfit") < 0.5))


def keep_fit(docs: DataFrame, labels: DataFrame | None = None, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents that the classifier doesn't reject, with all their columns."""
    scorer = fit_scorer(docs, labels, key=key, text=text, **options)
    return docs.where(unfit_probability(scorer, docs[text].cast("string")) < 0.5)
