"""Text cleaning that handles Unicode whitespace, unlike Spark's `trim`."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# Unicode letters, digits and the underscore, for use inside a regex character class.
WORD_CHARACTERS = r"\p{L}\p{N}_"


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def or_default(text: Column, default: Column | str) -> Column:
    """Replace null or empty text with `default`."""
    return F.coalesce(F.nullif(text, F.lit("")), F.lit(default))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column | str) -> Column:
    """Return true if the text is null, empty or whitespace-only."""
    return or_empty(strip(text)) == ""


def fold(text: Column | str) -> Column:
    """Normalize a name for comparison: lowercase, trim and collapse whitespace. Accents are preserved."""
    return F.lower(F.trim(F.regexp_replace(text, r"(?U)\s+", " ")))


def words(text: Column | str) -> Column:
    """Split text on whitespace into an array of words."""
    return F.regexp_extract_all(or_empty(text), F.lit(r"(?U)\S+"), 0)


def match_text(text: Column | str) -> Column:
    """Normalize a unit name for fuzzy matching: lowercase, replace punctuation with spaces and trim."""
    return F.trim(
        F.lower(F.regexp_replace(or_empty(text), f"[^{WORD_CHARACTERS}]", " "))
    )


def parse_list_items(text: Column | str) -> Column:
    """Split a ';'-separated list into normalized, non-empty items, preserving order."""
    return F.array_remove(F.transform(F.split(or_empty(text), ";"), fold), "")
