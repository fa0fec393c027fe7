"""Find and remove personal data, and the words that would give it away.

Patterns find the protected entities themselves: e-mail and network addresses,
card and phone numbers, and secrets assigned in configuration or code. Words
that stand near an entity in several different passages, and seldom anywhere
else in the corpus, disclose it even after it is gone. How strongly is estimated
from corpus counts: the share of texts with the word that have it next to the
entity. Words above the threshold are removed from every text.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playstats.llm.membership import bitmap_of, may_hold
from playstats.llm.tables import stored
from playstats.llm.words import LETTERS_AND_DIGITS, in_slices, words_of

KINDS = ["email", "ip", "card", "phone", "secret", "term"]
N_BASE = 4

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SECRET_NAMES = "(?:token|secret|password|passwd|api[_-]?key|access[_-]?key)"
SECRET = re.compile(rf"(?i)\b{SECRET_NAMES}\b[ \t]*[=:][ \t]*[\"']?([A-Za-z0-9+/_.-]{{16,}})")
MAY_HOLD_ENTITY = f"[0-9@]|(?i){SECRET_NAMES}"

SPANS = T.ArrayType(T.StructType([T.StructField(name, T.IntegerType()) for name in ("kind", "start", "end")]))
CONTEXTS = T.ArrayType(T.StructType([T.StructField(name, T.StringType()) for name in ("entity", "context")]))
CONTEXT_CHARS = 60
MIN_CONTEXTS = 3
DISCLOSURE = 0.5


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def _emails(text: str):
    done = 0
    for found in DOMAIN.finditer(text):
        start = at = found.start()
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at:
            done = found.end()
            yield start, done


def find_entities(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of every entity, by kind and then by place."""
    found = [(0, *span) for span in _emails(text)]
    found += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for kind, pattern, low, high in ((2, CARD, 13, 19), (3, PHONE, 9, 15)):
        for m in pattern.finditer(text):
            digits = "".join(filter(str.isdigit, m[0]))
            if low <= len(digits) <= high and (kind == 3 or _luhn(digits)):
                found.append((kind, *m.span()))
    return found + [(4, *m.span(1)) for m in SECRET.finditer(text)]


def _span_array(spans: list[list[tuple[int, int, int]]]) -> pa.Array:
    flat = np.array([s for row in spans for s in row], np.int32).reshape(-1, 3)
    bounds = np.concatenate([[0], np.cumsum([len(row) for row in spans])])
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()),
                                    pa.StructArray.from_arrays([pa.array(flat[:, k]) for k in range(3)], ["kind", "start", "end"]))


@F.arrow_udf(CONTEXTS)
def _contexts(texts: pa.Array) -> pa.Array:
    """Each entity with the whole words around it."""
    rows = []
    for text in texts.to_pylist():
        row = []
        for _, a, b in find_entities(text) if text else []:
            before = text[max(a - CONTEXT_CHARS, 0):a].split(" ", a > CONTEXT_CHARS)[-1]
            after = text[b:b + CONTEXT_CHARS].rsplit(" ", b + CONTEXT_CHARS < len(text))[0]
            row.append({"entity": text[a:b].lower(), "context": f"{before} {after}"})
        rows.append(row)
    return pa.array(rows, pa.list_(pa.struct([("entity", pa.string()), ("context", pa.string())])))


@F.arrow_udf(T.ArrayType(T.LongType()))
def _terms(texts: pa.Array) -> pa.Array:
    words = words_of(texts, LETTERS_AND_DIGITS)
    return pa.ListArray.from_arrays(pa.array(words.offsets, pa.int32()), words.hashes.view(np.int64))


def _hits(texts: pa.Array, bitmap: np.ndarray):
    """For runs of texts, the words that may be among the terms of ``bitmap``: each one once per text, with the text's place."""
    row = 0
    for part in in_slices(texts):
        words = words_of(part, LETTERS_AND_DIGITS)
        hit = np.flatnonzero(may_hold(bitmap, words.hashes))
        pairs = np.unique(np.stack([np.searchsorted(words.offsets, hit, "right") - 1 + row, words.hashes[hit].view(np.int64)]), axis=1)
        yield pairs[0], pairs[1]
        row += len(part)


def _texts_with(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """In how many texts each term occurs, copies included; counted within each task first."""
    bitmap = bitmap_of(terms, "term")

    def run(batches):
        known, totals = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            found = [known, *(term for _, term in _hits(batch.column(0), bitmap.value))]
            counts = np.ones(sum(map(len, found)), np.int64)
            counts[:len(known)] = totals
            known, place = np.unique(np.concatenate(found), return_inverse=True)
            totals = np.bincount(place, counts, len(known)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(known), pa.array(totals)], ["term", "n"])

    found = docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n_texts"))
    return found.join(terms, "term")


def disclosing_terms(docs: DataFrame) -> DataFrame:
    """``term``: the words (as hashes) that give an entity away.

    A word must stand near the entity in at least three different passages, so
    copies of one document prove nothing, and in at least half of the texts that have it.
    """
    near = (docs.select(F.explode(_contexts(_suspect(F.col("text")))).alias("c"))
            .groupBy("c.entity", "c.context").agg(F.count("*").alias("copies")))
    pairs = (near.select("entity", "copies", F.explode(F.array_distinct(_terms("context"))).alias("term"))
             .groupBy("entity", "term").agg(F.count("*").alias("contexts"), F.sum("copies").alias("n_near")).where(F.col("contexts") >= MIN_CONTEXTS))
    terms = stored(pairs.groupBy("term").agg(F.max("n_near").alias("n_near")), "near-terms")
    if terms.isEmpty():
        return terms.select("term")
    disclosing = _texts_with(docs, terms).where(F.col("n_near") >= DISCLOSURE * F.col("n_texts")).select("term")
    return stored(disclosing, "disclosing-terms")


def _texts_to_clear(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """``print``, ``terms``: the disclosing terms of every text that has any, by the text's hash."""
    bitmap = bitmap_of(terms, "term")

    def run(batches):
        for batch in batches:
            for row, term in _hits(batch.column(0), bitmap.value):
                yield pa.RecordBatch.from_arrays([batch.column(1).take(pa.array(row)), pa.array(term)], ["print", "term"])

    found = docs.select("text", F.xxhash64("text")).mapInArrow(run, "print long, term long")
    return stored(found.join(terms, "term").groupBy("print").agg(F.collect_set("term").alias("terms")), "disclosing-texts")


def _all_spans(text: str | None, wanted: list[int] | None) -> list[tuple[int, int, int]]:
    """Every entity, and the given words outside of them."""
    spans = find_entities(text) if text else []
    if text and wanted:
        entities = list(spans)
        words = words_of(pa.array([text]), LETTERS_AND_DIGITS)
        place = np.concatenate([[0], np.cumsum((words.data & 0xC0) != 0x80)])
        for i in np.flatnonzero(np.isin(words.hashes.view(np.int64), wanted)):
            a, b = int(place[words.starts[i]]), int(place[words.ends[i]])
            if not any(a < end and start < b for _, start, end in entities):
                spans.append((5, a, b))
    return spans


@F.arrow_udf(SPANS)
def _spans(texts: pa.Array, terms: pa.Array) -> pa.Array:
    return _span_array([_all_spans(text.as_py(), row) for text, row in zip(texts, terms.to_pylist(), strict=True)])


def _suspect(text: Column, *others: Column) -> Column:
    """The text if it may hold an entity or if one of ``others`` holds, else null: nothing has to be looked for."""
    wanted = text.rlike(MAY_HOLD_ENTITY)
    for other in others:
        wanted = wanted | other
    return F.when(wanted, text)


def _scanned(docs: DataFrame, text: str) -> DataFrame:
    """Each row whole in ``record``, with the disclosing ``terms`` in its text, and ``text`` itself where there is something to find.

    Texts are not stored in between: to look for entities again takes less.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("record"),
                       F.coalesce(docs[text].cast("string"), F.lit("")).alias("text"))
    terms = disclosing_terms(rows.select("text"))
    if terms.isEmpty():
        return rows.select("record", _suspect(F.col("text")).alias("text"), F.lit(None).cast("array<long>").alias("terms"))
    to_clear = _texts_to_clear(rows, terms)
    return (rows.join(to_clear, F.xxhash64("text") == F.col("print"), "left")
            .select("record", _suspect(F.col("text"), F.col("terms").isNotNull()).alias("text"), "terms"))


def _joined(spans: Column) -> Column:
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")


def personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All spans found in each document, in code points with the end exclusive.

    Returns ``doc_id``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``,
    ``base_spans`` (those four kinds) and ``spans`` (also secrets and disclosing
    terms, in whatever text they stand), both as ``kind:start:end`` joined by commas, by kind and then place.
    Null texts count as empty, repeated rows are reported each, extra columns
    are ignored, and an empty table gives an empty result.
    """
    rows = _scanned(docs.select(docs[key].alias("doc_id"), docs[text].alias("text")), "text").select(
        "record.doc_id", _spans("text", "terms").alias("spans"))
    kinds = F.transform("spans", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{KINDS[k]}") for k in range(N_BASE)]
    return rows.select("doc_id", *counts, _joined(F.filter("spans", lambda s: s["kind"] < N_BASE)).alias("base_spans"),
                       _joined(F.col("spans")).alias("spans"))


@F.arrow_udf(T.StringType())
def _redacted(texts: pa.Array, terms: pa.Array) -> pa.Array:
    """The texts with each span replaced; null where there is none."""
    out = []
    for value, wanted in zip(texts, terms.to_pylist(), strict=True):
        text, parts, done = value.as_py(), [], 0
        for a, b, kind in sorted((a, b, kind) for kind, a, b in _all_spans(text, wanted)):
            if a >= done:
                parts += [text[done:a], f"[{KINDS[kind].upper()}]"]
            done = max(done, b)
        out.append("".join([*parts, text[done:]]) if parts else None)
    return pa.array(out, pa.string())


def sanitised(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with every span replaced by its kind, such as ``[EMAIL]``.

    All columns are kept, and texts without personal data stay as they are.
    """
    new = F.coalesce(_redacted("text", "terms"), F.col("record")[text])
    return _scanned(docs, text).select(*[new.alias(c) if c == text else F.col("record")[c].alias(c) for c in docs.columns])
