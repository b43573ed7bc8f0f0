"""Table checks that return the offending rows instead of a yes or no.

* :func:`table_diff` compares two tables as bags: rows in ``actual`` beyond
  their count in ``expected`` are 'unexpected', and the reverse 'missing'.
* :func:`compare_tables` does the same for large stored tables that hardly differ.
* :func:`check_rows` returns rows for which a predicate is false or null.
* :func:`count_violations` counts such rows while they are written, in the same pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def table_diff(actual: DataFrame, expected: DataFrame, side_col: str = "side") -> DataFrame:
    """Bag difference both ways, tagged 'unexpected' and 'missing'.

    A row occurring a times in ``actual`` and b times in ``expected`` appears
    max(a - b, 0) times as unexpected and max(b - a, 0) times as missing.
    Equal bags give no rows.
    """
    cols = actual.columns
    balance, copies = (_unused(cols, name) for name in ("_balance", "_copies"))
    both = actual.withColumn(balance, F.lit(1)).unionByName(expected.select(*cols).withColumn(balance, F.lit(-1)))
    surplus = both.groupBy(*cols).agg(F.sum(balance).alias(balance)).where(F.col(balance) != 0)
    side = F.when(F.col(balance) > 0, "unexpected").otherwise("missing")
    return surplus.withColumn(copies, F.explode(F.sequence(F.lit(1), F.abs(F.col(balance))))).select(
        side.alias(side_col), *cols)


def _unused(taken: Sequence[str], name: str) -> str:
    while name in taken:
        name += "_"
    return name


def compare_tables(actual: DataFrame, expected: DataFrame, side_col: str = "side", buckets: int = 4096) -> DataFrame:
    """:func:`table_diff` for stored tables: only buckets whose checksums differ are shuffled.

    Rows fall into ``buckets`` by their hash. A first pass sums up each bucket where
    the rows lie (their number, and two independent sums of hashes), so equal
    buckets send one row for each task. Both tables are read again for the others.
    """
    cols = actual.columns
    bucket = F.pmod(F.xxhash64(*cols), F.lit(buckets))

    def sums(df: DataFrame, sign: int) -> DataFrame:
        hashes = (F.lit(1), F.xxhash64(F.lit(1), *cols), F.xxhash64(F.lit(2), *cols))
        return df.groupBy(bucket.alias("bucket")).agg(
            *((F.sum(h.cast("decimal(20,0)")) * sign).alias(f"sum{i}") for i, h in enumerate(hashes)))

    totals = sums(actual, 1).unionByName(sums(expected.select(*cols), -1)).groupBy("bucket").agg(
        *(F.sum(f"sum{i}").alias(f"sum{i}") for i in range(3)))
    differing = [row.bucket for row in totals.where("sum0 != 0 or sum1 != 0 or sum2 != 0").select("bucket").collect()]
    return table_diff(actual.where(bucket.isin(differing)), expected.select(*cols).where(bucket.isin(differing)), side_col)


def check_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows violating ``predicate``; an unknown (null) result is a violation."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def count_violations(df: DataFrame, rules: Mapping[str, Column]) -> tuple[DataFrame, Observation]:
    """``df`` unchanged, and what its next write or other action will have counted.

    After that action, ``Observation.get`` has ``rows`` and, for each rule, the rows for
    which it was false or null. Nothing is read or computed twice.
    """
    seen = Observation()
    counts = [F.count_if(~F.coalesce(rule, F.lit(False))).alias(name) for name, rule in rules.items()]
    return df.observe(seen, F.count(F.lit(1)).alias("rows"), *counts), seen
