"""Shards of equal bytes by histogram sort.

Rows are ordered by a hash of their group and then of their key. The bounds
between shards are found by counting the exact bytes below trial keys and
placing finer trials around each target until it is met, so one exchange puts
every row in its final shard and no sample decides how even the shards are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termcoder.llm.tables import free_name, read_table, running_totals
from termcoder.session import materialize

#: Bits of the key that one pass refines: 2 ** DIGIT trial keys around each bound.
DIGIT = 16
#: A bound may miss its target by this share of a shard.
TOLERANCE = 0.001
SPAN = 1 << 64
HALF = 1 << 63


def _digits(group_hash: str, row_hash: str) -> list:
    """The 128-bit place (group hash, row hash) of a row as digits, the highest first."""
    return [F.shiftrightunsigned(F.col(c).bitwiseXOR(F.lit(-HALF)), 64 - DIGIT * (i + 1))
            .bitwiseAND(F.lit((1 << DIGIT) - 1).cast("bigint"))
            for c in (group_hash, row_hash) for i in range(64 // DIGIT)]


def _from(key: int, group_hash: str, row_hash: str) -> Column:
    """True for rows whose place is ``key`` or higher."""
    group, row = divmod(key, SPAN)
    if group == SPAN:
        return F.lit(False)
    g, r = F.col(group_hash), F.col(row_hash)
    return (g > F.lit(group - HALF)) | ((g == F.lit(group - HALF)) & (r >= F.lit(row - HALF)))


def find_splitters(rows: DataFrame, group_hash: str, row_hash: str, size: str, shards: int,
                   tolerance: float = TOLERANCE) -> list[int]:
    """The ``shards - 1`` keys between shards, as 128-bit numbers.

    Each pass counts the exact bytes below trial keys: at first below every
    value of the highest digit, then only within the values that hold a bound
    still missing its target by more than ``tolerance``. A pass sends at most
    ``2 ** DIGIT`` sums for each open bound to Spark's driver.
    """
    total = rows.agg(F.sum(size)).first()[0] or 0
    names = [f"d{i}" for i in range(128 // DIGIT)]
    digits = rows.select(*(d.alias(n) for d, n in zip(_digits(group_hash, row_hash), names)),
                         F.col(size).alias("size"))
    # by bound: the digits settled so far and the bytes below them
    open_bounds = {i: ((), 0) for i in range(shards - 1)}
    found = {}
    for level in range(len(names)):
        inside = F.lit(not level)
        for prefix in {p for p, _ in open_bounds.values()} if level else ():
            same = F.lit(True)
            for name, digit in zip(names, prefix):
                same &= F.col(name) == digit
            inside |= same
        sums: dict = {}
        for *prefix, digit, n in digits.where(inside).groupBy(*names[:level + 1]).agg(F.sum("size")).collect():
            sums.setdefault(tuple(prefix), []).append((digit, n))
        for i, (prefix, below) in list(open_bounds.items()):
            target = total * (i + 1) / shards
            for digit, n in sorted(sums.get(prefix, [])):
                if below + n >= target or digit == (1 << DIGIT) - 1:
                    break
                below += n
            else:
                digit, n = 0, 0
            after = target - below > below + n - target
            miss = min(abs(target - below), abs(below + n - target))
            if miss <= tolerance * total / shards or level == len(names) - 1:
                key = 0
                for d in (*prefix, digit):
                    key = key << DIGIT | d
                found[i] = (key + after) << 128 - DIGIT * (level + 1)
                del open_bounds[i]
            else:
                open_bounds[i] = ((*prefix, digit), below)
        if not open_bounds:
            break
    return sorted(found.values())


def shard_by_bytes(rows: DataFrame, key: str, size: str, group: str, shards: int = 8,
                   tolerance: float = TOLERANCE) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (place in the shard, from 0 without gaps).

    The sums of ``size`` differ between shards by about ``tolerance`` at most,
    or by one row if that is larger. Rows with equal ``group`` stay in one shard
    unless a bound within tolerance has to cut them. ``key`` must be unique and
    ``size`` not null. Other columns are passed on.
    """
    g, r = free_name(rows, "_group_hash"), free_name(rows, "_row_hash")
    placed = materialize(rows.withColumns({g: F.xxhash64(group), r: F.xxhash64(key)}), "shard_rows")
    splitters = find_splitters(placed, g, r, size, shards, tolerance)
    shard = sum((_from(k, g, r).cast("int") for k in splitters), F.lit(0))
    before = free_name(placed, "_before")
    return running_totals(placed.withColumn("shard", shard), "shard", key, size, "slot", before).drop(g, r, before)


def shard_documents_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document of the folder, in eight shards of equal bytes."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
    return shard_by_bytes(docs, "doc_id", "size", "text_hash").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
