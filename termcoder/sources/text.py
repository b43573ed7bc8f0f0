"""Plain text lines in and out.

Text is read raw, one row per line in a ``value`` column, with no quoting
and no header handling. A line that ends in a carriage return keeps it
unless ``line_sep`` is set. Written text is a folder of part files; a null
value cannot be written and a value containing CR or LF would not read back
as one line, so :func:`split_writable_lines` separates those first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, line_sep: str | None = None) -> DataFrame:
    """Read a text file or folder as ``value STRING``, one row per line."""
    reader = spark.read
    if line_sep is not None:
        reader = reader.option("lineSep", line_sep)
    return reader.text(path)


def split_writable_lines(df: DataFrame, column: str = "value") -> tuple[DataFrame, DataFrame]:
    """Split rows into those that can be written as single lines and the rest.

    Returns ``(writable, rejected)``. Rejected rows are null values and values
    containing a carriage return or line feed; they carry a ``reason``.
    """
    c = F.col(column)
    bad = c.isNull() | c.contains("\r") | c.contains("\n")
    writable = df.where(~bad).select(c.alias("value"))
    rejected = df.where(bad).select(
        c.alias("value"),
        F.when(c.isNull(), F.lit("null")).otherwise(F.lit("line_break")).alias("reason"),
    )
    return writable, rejected


def write_lines(df: DataFrame, path: str, column: str = "value", mode: str = "errorifexists",
                line_sep: str | None = None) -> None:
    """Write one text line per row of ``column`` into the folder ``path``."""
    writer = df.select(F.col(column).alias("value")).write.mode(mode)
    if line_sep is not None:
        writer = writer.option("lineSep", line_sep)
    writer.text(path)
