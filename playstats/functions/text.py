"""Name and label rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ARTIST_SEPARATOR = ", "


def sorted_artist_names(artists: Column) -> Column:
    """Credited names sorted in binary (code point) order, joined by ', '.

    Null entries and entries without a name are skipped; repeated names stay.
    No name at all gives NULL. Text is kept exactly as delivered.
    """
    names = F.transform(F.filter(artists, lambda a: a.isNotNull() & a["name"].isNotNull()),
                        lambda a: a["name"])
    return F.when(F.size(names) > 0, F.array_join(F.array_sort(names), ARTIST_SEPARATOR))


def trim_spaces(text: Column) -> Column:
    """Remove U+0020 spaces only from both ends (not tabs or other blanks)."""
    return F.btrim(text, F.lit(" "))


def primary_artist(artist_names: Column) -> Column:
    """The text before the first comma, spaces trimmed; NULL for null or ''.

    ``artist_names`` is sorted by name, so this is the alphabetically first
    credit; a name that itself contains a comma is cut at it.
    """
    return F.when(F.coalesce(artist_names, F.lit("")) != "",
                  trim_spaces(F.split_part(artist_names, F.lit(","), F.lit(1))))


def upper_first(text: Column) -> Column:
    """Upper-case the first character with simple (one-to-one) case mapping.

    ``upper`` applies full case mapping, which can expand a character ('ß'
    becomes 'SS'); such characters have no single-character upper case and
    stay as they are.
    """
    first = F.substring(text, 1, 1)
    up = F.upper(first)
    return F.when(F.length(up) == 1, up).otherwise(first)


def capitalise_words(text: Column) -> Column:
    """Split on single spaces, drop empty pieces, upper-case each first letter.

    The rest of each word is left alone (unlike ``initcap``), and the pieces are
    joined by one space: 'uk  r&B' gives 'Uk R&B'.
    """
    pieces = F.filter(F.split(text, " "), lambda p: p != "")
    words = F.transform(pieces, lambda p: F.concat(upper_first(p), F.substr(p, F.lit(2))))
    return F.array_join(words, " ")


def initial(text: Column) -> Column:
    """First character upper-cased, even a space; NULL for null or ''."""
    return F.when(F.coalesce(text, F.lit("")) != "", upper_first(text))
