"""Small helpers shared by the operators: table readers, free column names, running totals."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termcoder.sources.tables import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Table ``name`` (Parquet) of the folder ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it (case ignored)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def in_written_order(df: DataFrame) -> DataFrame:
    """The rows of ``df``, read from Parquet files of one write, in the order in which they were written.

    A scan deals files out by size. Here ranges of the written order go to
    partitions in turn, each sorted. Nothing may lie between the scan and this
    function that hides the files' metadata, such as a join.
    """
    part, file, row = (free_name(df, c) for c in ("_part", "_file", "_row"))
    name = F.col("_metadata.file_name")
    # by number: with more than 100,000 files, names no longer sort like the partitions they came from
    return (df.select("*", F.regexp_extract(name, r"^part-(\d+)", 1).try_cast("bigint").alias(part), name.alias(file),
                      F.col("_metadata.row_index").alias(row))
            .repartitionByRange(part, file, row).sortWithinPartitions(part, file, row).drop(part, file, row))


def let(value: Column, body) -> Column:
    """``body(value)``, with ``value`` evaluated once for each row."""
    return F.element_at(F.transform(F.array(value), body), 1)


#: Rows that one task numbers at a time in :func:`running_totals`.
ROWS_PER_CHUNK = 200_000


def running_totals(df: DataFrame, group: str, order: str, size: str,
                   rank_name: str, before_name: str,
                   rows_per_chunk: int = ROWS_PER_CHUNK) -> DataFrame:
    """Add each row's rank in its group (from 0) and the total ``size`` of the rows before it.

    Rows of a group stand in the order of ``xxhash64(order), order``, a fixed
    shuffle; ``order`` must be unique in its group and ``size`` not null. A
    group is cut into chunks by that hash, so that even one that holds most
    rows is spread over many tasks: each chunk is numbered by itself and then
    moved by what the chunks before it hold. The table of chunks has about
    one row for every ``rows_per_chunk`` rows.
    """
    chunks = max(1, math.ceil(df.count() / rows_per_chunk))
    h, chunk, first, start, n, total = (free_name(df, c) for c in (
        "_hash", "_chunk", "_first", "_start", "_n", "_total"))
    rows = (df.withColumn(h, F.xxhash64(order))
            # floor division of the hash: chunks follow the order of the hash
            .withColumn(chunk, F.floor((F.col(h).cast("double") / 2.0 ** 64 + 0.5) * chunks)
                        .cast("int")))
    per_chunk = rows.groupBy(group, chunk).agg(F.count(F.lit(1)).alias(n), F.sum(size).alias(total))
    earlier = Window.partitionBy(group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_chunk.select(F.col(group).alias("_g"), F.col(chunk).alias("_c"),
                               F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(first),
                               F.coalesce(F.sum(total).over(earlier), F.lit(0)).alias(start))
    inside = Window.partitionBy(group, chunk).orderBy(h, order)
    numbered = (rows.withColumn(rank_name, F.row_number().over(inside).cast("bigint") - 1)
                .withColumn(before_name, F.sum(size).over(
                    inside.rowsBetween(Window.unboundedPreceding, 0)) - F.col(size)))
    return (numbered.join(offsets, numbered[group].eqNullSafe(F.col("_g"))
                          & (numbered[chunk] == F.col("_c")))
            .withColumn(rank_name, F.col(rank_name) + F.col(first))
            .withColumn(before_name, F.col(before_name) + F.col(start))
            .drop(h, chunk, "_g", "_c", first, start))
