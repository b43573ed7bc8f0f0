"""Turning tab-separated lines into comma tokens and vocabularies.

The steps compose with ``DataFrame.transform``:

1. :func:`drop_empty_lines` skips lines equal to ``""`` (white space stays).
2. :func:`explode_columns` splits each line on tab and emits one row per
   requested zero-based column.
3. :func:`explode_delimited` splits each cell on comma, keeping empty pieces.
4. :func:`distinct_tokens` deduplicates exactly, code point for code point.
5. :func:`regex_exclude` drops tokens matched anywhere by a blocklist regex.

Lines too short for the requested columns either fail the job
(``on_short='raise'``) or are skipped (``on_short='skip'``); the skipped
ones are reported by :func:`short_lines`. Blocklist entries are Java
regular expressions applied one at a time, so an inline flag in one pattern
cannot affect another.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import IllegalArgumentException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termcoder.functions.text import split_literal

TAB = "\t"


def _check_columns(columns: Sequence[int]) -> list[int]:
    cols = [int(c) for c in columns]
    if not cols:
        raise ValueError("at least one column is required")
    if any(c < 0 for c in cols):
        raise ValueError(f"column indexes must be zero or positive: {cols}")
    return cols


def _check_patterns(patterns: Sequence[str]) -> list[str]:
    """Validate blocklist patterns, which are Java's, before any data is read."""
    pats = list(patterns)
    jvm = SparkSession.active()._jvm
    for p in pats:
        try:
            jvm.java.util.regex.Pattern.compile(p)
        except IllegalArgumentException as exc:
            raise ValueError(f"bad blocklist pattern {p!r}: {exc}") from exc
    return pats


def drop_empty_lines(lines: DataFrame, col: str = "value") -> DataFrame:
    """Drop lines equal to the empty string; lines of white space stay."""
    return lines.where(F.col(col) != "")


def with_cell_count(lines: DataFrame, col: str = "value", sep: str = TAB) -> DataFrame:
    """Add ``n_cells``: the number of ``sep``-separated cells of each line."""
    return lines.withColumn("n_cells", F.size(split_literal(col, sep)).cast("int"))


def short_lines(lines: DataFrame, columns: Sequence[int], col: str = "value",
                sep: str = TAB) -> DataFrame:
    """Non-empty lines with too few cells for ``columns``: ``value, n_cells``."""
    need = max(_check_columns(columns)) + 1
    counted = with_cell_count(drop_empty_lines(lines, col), col, sep)
    return counted.where(F.col("n_cells") < need).select(F.col(col).alias("value"), "n_cells")


def explode_columns(lines: DataFrame, columns: Sequence[int], col: str = "value",
                    sep: str = TAB, on_short: str = "raise",
                    keep: Sequence[str] = ()) -> DataFrame:
    """One row per (line, requested column): ``column_index``, ``cell``.

    Empty lines are skipped first. A line with fewer cells than the largest
    requested column fails the job with ``on_short='raise'`` and is left
    out with ``on_short='skip'``.
    """
    cols = _check_columns(columns)
    if on_short not in ("raise", "skip"):
        raise ValueError("on_short must be 'raise' or 'skip'")
    need = max(cols) + 1
    cells = split_literal(col, sep)
    base = drop_empty_lines(lines, col).select(*[F.col(k) for k in keep], cells.alias("_cells"))
    too_short = F.size("_cells") < need
    if on_short == "skip":
        base = base.where(~too_short)
    else:
        base = base.where(F.when(too_short, F.raise_error(
            F.concat(F.lit(f"line has fewer than {need} cells: "),
                     F.array_join("_cells", sep)))).otherwise(F.lit(True)))
    picked = F.array(*[F.struct(F.lit(i).cast("int").alias("column_index"),
                                F.get("_cells", i).alias("cell")) for i in cols])
    return base.select(*[F.col(k) for k in keep], F.inline(picked))


def explode_delimited(df: DataFrame, col: str = "cell", sep: str = ",",
                      out: str = "token", keep: Sequence[str] = ()) -> DataFrame:
    """One row per ``sep``-separated piece of ``col``, empty pieces included."""
    return df.select(*[F.col(k) for k in keep], F.explode(split_literal(col, sep)).alias(out))


def distinct_tokens(df: DataFrame, col: str = "token") -> DataFrame:
    """Exact, case-sensitive deduplication of ``col``."""
    return df.select(col).distinct()


def regex_exclude(df: DataFrame, patterns: Sequence[str], col: str = "token",
                  out: str = "name") -> DataFrame:
    """Drop values matched anywhere by any pattern; rename the rest to ``out``.

    With no patterns every value is kept.
    """
    kept = df
    for p in _check_patterns(patterns):
        kept = kept.where(~F.col(col).rlike(p))
    return kept.select(F.col(col).alias(out))


def first_blocking_pattern(df: DataFrame, patterns: Sequence[str], col: str = "token") -> DataFrame:
    """Values matched by some pattern, with the first pattern that matches."""
    pats = _check_patterns(patterns)
    if not pats:
        return df.select(F.col(col).alias("token"), F.lit(None).cast("string").alias("pattern")).limit(0)
    first = F.lit(None).cast("string")
    for p in reversed(pats):
        first = F.when(F.col(col).rlike(p), F.lit(p)).otherwise(first)
    return (df.select(F.col(col).alias("token"), first.alias("pattern"))
            .where(F.col("pattern").isNotNull()))


def comma_tokens(lines: DataFrame, columns: Sequence[int], on_short: str = "raise",
                 col: str = "value") -> DataFrame:
    """Every comma piece of the requested cells, one row each: ``token``."""
    cells = explode_columns(lines, columns, col=col, on_short=on_short)
    return explode_delimited(cells, "cell", ",", "token")


def tokenize_columns(lines: DataFrame, columns: Sequence[int], on_short: str = "raise",
                     col: str = "value") -> DataFrame:
    """Distinct comma tokens of the requested columns: ``token``."""
    return distinct_tokens(comma_tokens(lines, columns, on_short, col))
