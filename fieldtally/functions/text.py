"""Normalization of manually entered names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with Unicode's White_Space property; `trim` alone removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def has_text(text: Column | str) -> Column:
    """Return true unless the text is null, empty or whitespace-only."""
    return F.coalesce(strip(text) != "", F.lit(False))


def normalize_name(name: Column | str) -> Column:
    """Strip and lowercase a name for comparison, leaving it otherwise unchanged."""
    return F.lower(strip(name))


def split_names(names: Column | str) -> Column:
    """Split a comma-separated list into normalized, non-empty names."""
    return F.array_remove(F.transform(F.split(names, ","), normalize_name), "")


def add_prefix(prefix: str, text: Column | str) -> Column:
    """Prepend a literal prefix to the text; return null if the text is null."""
    return F.concat(F.lit(prefix), text)
