"""Find licence notices with ordered signature rules, in built-in Spark functions only.

A cheap keyword test decides which texts are looked at. A detection inside
another's span gives way to it if that one has the higher priority, or the same
priority and a longer span. Every detection contains a keyword, and so does
whatever contains the detection: it is enough to compare the matches around each
keyword, however long the text is.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playstats.llm.license_rules import KEYWORD_IN_TEXT, KEYWORD_PAIRS, KEYWORDS, MAX_WORDS, signatures

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD_ANY_CASE = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Stands for the space before the keyword that a stretch of words is about.
HERE = "\n"

# Phrases whose every place is counted, with the label each stands for.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def _let(value: Column, body) -> Column:
    """``body(value)``, with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def _phrase_places(words: Column, phrase: str) -> Column:
    """The places, from 0, at which the phrase's words stand one after another."""
    parts = phrase.split(" ")

    def here(i: Column) -> Column:
        return reduce(lambda a, b: a & b, [F.coalesce(F.get(words, i + k) == part, F.lit(False)) for k, part in enumerate(parts)])

    return F.filter(F.sequence(F.lit(0), F.size(words) - 1), here)


def _any_space(pattern: str) -> str:
    return pattern.replace(" ", r"\s")


def _detections(stretch: Column) -> Column:
    """The detections around a stretch's keyword that no other one outranks."""
    def table(rules) -> Column:
        return F.array(*[F.struct(
            F.lit(r.label).alias("label"), F.lit(r.priority).alias("priority"), F.lit(r.confidence).alias("confidence"),
            F.lit(rf"(?=[^\n]*\n){_any_space(r.pattern)}(?![^\n]*\n)").alias("pattern")) for r in rules])

    likely = F.array(*[F.when(stretch.rlike(_any_space(s.needs)), table(s.rules)) for s in signatures()])
    hits = F.filter(F.transform(F.flatten(F.filter(likely, lambda rules: rules.isNotNull())), lambda r: F.struct(
        r["label"].alias("label"), r["priority"].alias("priority"), r["confidence"].alias("confidence"),
        F.regexp_instr(stretch, r["pattern"]).alias("start"),
        F.length(F.regexp_substr(stretch, r["pattern"])).alias("length"))), lambda d: d["start"] > 0)

    def outranked(d: Column, all_hits: Column) -> Column:
        return F.exists(all_hits, lambda e: (e["start"] <= d["start"])
                        & (e["start"] + e["length"] >= d["start"] + d["length"])
                        & ((e["priority"] > d["priority"])
                           | ((e["priority"] == d["priority"]) & (e["length"] > d["length"]))))

    return _let(hits, lambda h: F.filter(h, lambda d: ~outranked(d, h)))


def _found(text: Column) -> Column:
    words = F.split(F.trim(F.regexp_replace(F.translate(text, UPPER, LOWER), SEPARATORS, " ")), " ")

    def report(w: Column) -> Column:
        phrases = F.array(*[F.struct(F.lit(label).alias("label"), _phrase_places(w, phrase).alias("places"))
                            for phrase, label in PHRASES.items()])
        sites = F.filter(F.sequence(F.lit(0), F.size(w) - 1), lambda i: reduce(
            lambda a, b: a | b, [(F.get(w, i) == first) & F.coalesce(F.get(w, i + 1).startswith(second), F.lit(False))
                                 for first, second in KEYWORD_PAIRS], F.get(w, i).isin(*KEYWORDS)))
        stretches = F.array_distinct(F.transform(sites, lambda i: F.concat(
            F.array_join(F.concat(F.array(F.lit("")), F.slice(w, F.greatest(i - MAX_WORDS, F.lit(0)) + 1, F.least(i, F.lit(MAX_WORDS)))), " "),
            F.lit(HERE), F.array_join(F.slice(w, i + 1, MAX_WORDS), " "), F.lit(" "))))
        return F.struct(
            F.filter(phrases, lambda p: F.size(p["places"]) > 0).alias("phrases"),
            F.flatten(F.transform(stretches, _detections)).alias("detections"))

    return _let(words, report)


def license_notices(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with the licences its text names.

    Words are runs of ASCII letters and digits and of all other non-ASCII
    characters, A-Z in lower case. Returns ``doc_id``, ``n_words``, ``n_base``
    (places of the fixed phrases), ``first_word`` and ``last_word`` (the first
    and last of those places, else null), ``base_labels`` and ``labels``
    (distinct, sorted, joined by commas) and ``score``, the surest detection's
    confidence or 0. A null text counts as empty; repeated rows are reported
    each; extra columns are ignored; an empty table gives an empty result.
    """
    rows = docs.select(docs[key].alias("doc_id"), F.coalesce(docs[text].cast("string"), F.lit("")).alias("text"))
    scanned = rows.select(
        "doc_id", F.regexp_count("text", F.lit(WORD_ANY_CASE)).cast("long").alias("n_words"),
        F.when(F.col("text").rlike(KEYWORD_IN_TEXT), _found(F.col("text"))).alias("found"))
    places = F.flatten(F.col("found.phrases.places"))
    base = F.coalesce(F.array_distinct(F.col("found.phrases.label")), F.array().cast("array<string>"))
    named = F.coalesce(F.array_distinct(F.col("found.detections.label")), F.array().cast("array<string>"))
    return scanned.select(
        "doc_id", "n_words", F.coalesce(F.size(places), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"), F.array_max(places).cast("long").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, named)), ",").alias("labels"),
        F.greatest(F.coalesce(F.array_max(F.col("found.detections.confidence")), F.lit(0.0)),
                   F.when(F.size(base) > 0, F.lit(0.8)).otherwise(F.lit(0.0))).alias("score"))
