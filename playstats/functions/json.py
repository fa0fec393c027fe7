"""Parsing landed JSON documents."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F

from playstats.schemas import CORRUPT

# Drawn anew by every process, so that no landed text can hold it.
SEAL = uuid4().hex

_PERMISSIVE = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT}
_STRICT = {**_PERMISSIVE, "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json(text: Column, ddl: str) -> Column:
    """``from_json`` that keeps what parses."""
    return F.from_json(text, ddl, _PERMISSIVE)


def parse_sealed(text: Column, ddl: str) -> Column:
    """Parse ``text`` as the one element of ``document``, with a seal after it.

    The JSON parser stops at the end of the first value and ignores what
    follows. The seal is only reached when nothing follows, so one parse both
    reads the document and tells whether all of the text belongs to it.
    """
    sealed = F.concat(F.lit('{"document":['), text, F.lit(f'],"seal":"{SEAL}"}}'))
    return F.from_json(sealed, f"document ARRAY<STRUCT<{ddl}>>, seal STRING, {CORRUPT} STRING", _STRICT)


def is_valid_json(parsed: Column, text: Column) -> Column:
    """True when ``text``, parsed by :func:`parse_sealed`, is one well-formed JSON value.

    A document that raised a complaint may still be valid JSON of an unexpected
    shape, so only those few rows are parsed a second time, as plain JSON. A
    null text is no malformed text: it gives true.
    """
    whole = (parsed["seal"] == SEAL) & (F.size(parsed["document"]) == 1)
    plain = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{SEAL}"]')))
    return (F.when(text.isNull(), F.lit(True))
            .when(parsed[CORRUPT].isNull(), F.coalesce(whole, F.lit(False)))
            .otherwise(F.coalesce(F.try_variant_get(plain, "$[1]", "string") == SEAL, F.lit(False))))
