"""Comment text cleaning and length measures as JVM-side column expressions.

The cleaning rule: NULL becomes the empty string, every line feed becomes one space, and the
characters Python's ``str.strip()`` treats as white space are removed from both ends. Inner
carriage returns, tabs, repeated spaces and case are kept. Spark's ``trim`` only removes spaces,
so the full character set is passed to ``btrim``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters stripped from both ends of a text: U+0009-U+000D, U+001C-U+0020, U+0085, U+00A0,
# U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a Java regex character class body.
WHITESPACE_CLASS = (
    r"\t\n\x0B\f\r\x1C-\x20\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove the white-space set from both ends; NULL stays NULL."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def clean_text(c: Column | str) -> Column:
    """The stored form of a comment text: never NULL, no line feed, no outer white space."""
    return strip_ws(F.replace(F.coalesce(_col(c), F.lit("")), F.lit("\n"), F.lit(" ")))


def char_length(c: Column | str) -> Column:
    """Number of Unicode code points."""
    return F.char_length(_col(c)).cast("bigint")


def word_count(c: Column | str) -> Column:
    """Number of maximal runs of characters outside the white-space set."""
    return F.regexp_count(_col(c), F.lit(f"[^{WHITESPACE_CLASS}]+")).cast("bigint")
