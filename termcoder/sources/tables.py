"""Reading tables and text files by name, with explicit column projection.

A scan names the columns it needs. Spark prunes the rest at the Parquet
reader (``ReadSchema``) and pushes the not-null predicate into the scan
(``PushedFilters``). A requested column that the table lacks is an error,
never a column of nulls.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from termcoder.functions.text import any_not_null


class MissingColumnError(ValueError):
    """A requested column is not present in the source."""


def table_path(data_dir: str, name: str) -> str:
    """Location of a named Parquet table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, fmt: str = "parquet") -> DataFrame:
    """Open a table by catalog name or by path.

    A source containing '/' or ':' is a path read with ``fmt``; otherwise it
    is a catalog table name.
    """
    if "/" in source or ":" in source:
        return spark.read.format(fmt).load(source)
    return spark.table(source)


def select_columns(df: DataFrame, columns: Sequence[str] | Mapping[str, str]) -> DataFrame:
    """Keep only the named columns, renaming them when a mapping is given.

    ``columns`` is a list of names, or a mapping of source name to output
    name. Raises :class:`MissingColumnError` if any source column is absent.
    """
    mapping = dict(columns) if isinstance(columns, Mapping) else {c: c for c in columns}
    present = set(df.columns)
    missing = [c for c in mapping if c not in present]
    if missing:
        raise MissingColumnError(f"missing columns: {missing}; table has {df.columns}")
    return df.select(*[F.col(src).alias(dst) for src, dst in mapping.items()])


def drop_all_null_rows(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep a row when at least one of ``columns`` (default: all) is non-null.

    NaN counts as a value, unlike ``na.drop('all')``.
    """
    cols = list(columns) if columns else df.columns
    return df.where(any_not_null(*cols))


def scan_records(spark: SparkSession, source: str, columns, fmt: str = "parquet") -> DataFrame:
    """Read only ``columns`` from a table and drop rows where all are null.

    This is the record scan used by the coding jobs: projection by name,
    failure on a missing column, and the any-not-null filter pushed into the
    reader.
    """
    try:
        df = read_table(spark, source, fmt)
    except AnalysisException as exc:
        raise FileNotFoundError(f"cannot read {source}: {exc}") from exc
    projected = select_columns(df, columns)
    return drop_all_null_rows(projected)
