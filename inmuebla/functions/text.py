"""Column expressions for the text clean-up shared by all jobs (JVM-side built-ins only)."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from inmuebla import config


def fold_accents(c: Column) -> Column:
    """Map á é í ó ú ñ ü (either case) to the plain letter, keeping case."""
    return F.translate(c, config.ACCENTED, config.PLAIN)


def upper_folded(c: Column) -> Column:
    """Upper-case and fold accents: the form under which place names are compared."""
    return fold_accents(F.upper(c))


def plain_lower(text: str) -> str:
    """Lower case without accents of any kind."""
    return "".join(c for c in unicodedata.normalize("NFD", text.lower()) if not unicodedata.combining(c))


#: Lower-case Latin letters with accents, and the plain letters under them.
_MARKED = {c: plain_lower(c) for c in map(chr, range(0xE0, 0x250)) if c.islower() and plain_lower(c) != c}


def without_accents(c: Column) -> Column:
    """:func:`plain_lower` for Latin text, also where accents are characters of their own."""
    return F.translate(F.regexp_replace(F.lower(c), r"\p{M}+", ""), "".join(_MARKED), "".join(_MARKED.values()))


def slug(c: Column) -> Column:
    """Lower case, accents folded, runs of white space turned into '-'."""
    return F.regexp_replace(fold_accents(F.lower(F.trim(c))), r"\s+", "-")




def _try_double(c: Column) -> Column:
    return c.try_cast("double")




def digits_and_dot(c: Column) -> Column:
    """Digits and '.' of the text read as a double (null if none or unreadable)."""
    return _try_double(F.nullif(F.regexp_replace(c, r"[^0-9.]", ""), F.lit("")))


def decimal_comma(c: Column) -> Column:
    """Read text written with a decimal comma (e.g. '2450000,00') as a double."""
    return _try_double(F.nullif(F.trim(F.translate(c, ",", ".")), F.lit("")))




def path_segment(url: Column, n: int) -> Column:
    """The n-th (1-based) path segment of an absolute URL, null if absent."""
    path = F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://[^/]*(/[^?#]*)?", 1)
    parts = F.split(F.regexp_replace(path, "^/", ""), "/")
    seg = F.try_element_at(parts, F.lit(n))
    return F.when(seg != "", seg)


def url_origin(url: Column) -> Column:
    """Scheme and host of an absolute URL, e.g. 'https://host.example'."""
    return F.regexp_extract(url, r"^([a-zA-Z][a-zA-Z0-9+.-]*://[^/?#]*)", 1)
