"""Column expressions for splitting, case folding and format checks.

All of these are built-in Spark expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: White space removed by trimming: space, tab, carriage return, line feed.
WHITESPACE = " \t\r\n"

#: A well-formed medical record number: 'M' then one or more ASCII digits.
#: ``\z`` anchors at the very end, so a trailing newline does not pass.
MRN_PATTERN = r"^M[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def literal_regex(sep: str) -> str:
    """A Java regex matching ``sep`` literally (Spark's split takes a regex)."""
    if "\\E" in sep:
        raise ValueError("separator may not contain \\E")
    return "\\Q" + sep + "\\E"


def split_literal(c, sep: str) -> Column:
    """Split on every occurrence of ``sep``, keeping empty pieces.

    ``n`` separators give ``n + 1`` pieces and the empty string gives one
    empty piece. Nothing is trimmed.
    """
    return F.split(_col(c), literal_regex(sep), -1)


def lower_simple(c) -> Column:
    """Lowercase with a one-to-one mapping per code point.

    Spark's ``lower`` follows full Unicode case mapping, which turns a dotted
    capital I into two code points and a word-final capital sigma into the
    final form. Mapping those two first gives the simple per-code-point
    result: dotted capital I becomes 'i' and capital sigma becomes 'σ'.
    """
    return F.lower(F.translate(_col(c), "İΣ", "iσ"))


def trim_ws(c) -> Column:
    """Remove leading and trailing space, tab, carriage return and line feed."""
    return F.trim(_col(c), F.lit(WHITESPACE))


def is_blank(c) -> Column:
    """True for the empty string or white space only; null stays null."""
    return trim_ws(c) == F.lit("")


def is_mrn(c) -> Column:
    """True when the value is 'M' followed by ASCII digits and nothing else."""
    return _col(c).rlike(MRN_PATTERN)


def strip_one_trailing_cr(c) -> Column:
    """Drop a single carriage return at the end of a line, if present."""
    return F.regexp_replace(_col(c), "\r\\z", "")


def count_occurrences(c, sep: str) -> Column:
    """Number of non-overlapping occurrences of ``sep`` in the value."""
    return F.size(split_literal(c, sep)) - 1


def any_not_null(*cols) -> Column:
    """True when at least one of the columns is not null."""
    cond = None
    for c in cols:
        term = _col(c).isNotNull()
        cond = term if cond is None else (cond | term)
    return cond
