"""Join helpers that broadcast only a side whose size has been measured.

A broadcast copies one side to every executor, so it is safe only when that
side is known to be small. :func:`broadcast_if_small` measures rows and
bytes of the candidate side with one aggregate (cheap for a dictionary-sized
table) and broadcasts it only under both limits. Above them the join stays a
shuffle join, where adaptive execution splits skewed partitions of the large
side at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

#: Default limits for a broadcast side: rows and total string/binary bytes.
#: A full-size term dictionary (a few hundred thousand rows of short text)
#: is well under both; a side that grows with the patient data is not.
MAX_BROADCAST_ROWS = 5_000_000
MAX_BROADCAST_BYTES = 128 * 1024 * 1024


def measure(df: DataFrame) -> tuple[int, int]:
    """Row count and an estimate of the bytes the rows occupy.

    Strings and binaries count by their length, arrays, maps and structs by
    the length of their JSON text, every other column as eight bytes, plus a
    small per-row overhead.
    """
    sizes = []
    for field in df.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, (StringType, BinaryType)):
            sizes.append(F.coalesce(F.octet_length(c), F.lit(0)))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            sizes.append(F.coalesce(F.octet_length(F.to_json(c)), F.lit(0)))
        else:
            sizes.append(F.lit(8))
    row_bytes = sizes[0] if sizes else F.lit(0)
    for s in sizes[1:]:
        row_bytes = row_bytes + s
    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.coalesce(F.sum(row_bytes + F.lit(16)), F.lit(0)).alias("b")).first()
    return int(row["n"]), int(row["b"])


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS,
                       max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Return ``df`` marked for broadcast if it fits both limits, else ``df``."""
    rows, size = measure(df)
    if rows <= max_rows and size <= max_bytes:
        return F.broadcast(df)
    return df
