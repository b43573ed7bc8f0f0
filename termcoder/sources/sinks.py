"""Table sinks: append, per-run snapshots, partition replacement, atomic swap
and keyed merge.

Path-based tables are folders, Parquet unless a format is given; names without
'/' or ':' are catalog tables. Every writer leaves either the old or the new state visible:

* :func:`write_snapshot` creates ``<base>_<run_ts>`` and fails, without
  writing, if it exists.
* :func:`append_table` creates the table if absent and appends otherwise.
* :func:`replace_partitions` overwrites only the partitions present in the
  new rows (dynamic partition overwrite), leaving the others intact.
* :func:`replace_atomically` writes a new version folder and then repoints a
  catalog view at it, so readers never see a half-written table.
* :func:`merge_by_key` keeps one row per key in a hash-bucketed table and
  rewrites only the buckets a batch touches.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Rows of the first batch for each bucket of a new merge table, and the bounds of their number:
#: few enough folders for a catalog, and enough for a table that starts small.
ROWS_PER_BUCKET, FEWEST_BUCKETS, MOST_BUCKETS = 20_000, 64, 10_000
#: Files in a partition, on average, above which a rewrite puts them together.
MOST_FILES = 8


class TableExistsError(RuntimeError):
    """The snapshot table of this run already exists."""


def _is_path(target: str) -> bool:
    return "/" in target or ":" in target


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def table_exists(spark: SparkSession, target: str) -> bool:
    """Whether a catalog table or a path-based table exists."""
    if _is_path(target):
        return _path_exists(spark, target)
    return spark.catalog.tableExists(target)


def has_rows_to_read(spark: SparkSession, target: str) -> bool:
    """Whether ``target`` is a table with data files; an empty first batch leaves a folder without any."""
    if not _is_path(target):
        return spark.catalog.tableExists(target)
    if not _path_exists(spark, target):
        return False
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(path, True)
    while files.hasNext():
        name = files.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def read_back(spark: SparkSession, target: str, fmt: str = "parquet") -> DataFrame:
    """Open a table written by one of these sinks; ``fmt`` is the format of a path."""
    return spark.read.format(fmt).load(target) if _is_path(target) else spark.table(target)


def snapshot_name(base: str, run_ts: int | None = None) -> str:
    """``<base>_<run_ts>``; ``run_ts`` defaults to the current Unix second."""
    if not base:
        raise ValueError("snapshot base name is required")
    ts = int(time.time()) if run_ts is None else int(run_ts)
    return f"{base}_{ts}"


def write_snapshot(df: DataFrame, base: str, run_ts: int | None = None, fmt: str = "parquet") -> str:
    """Write ``df`` to a new table ``<base>_<run_ts>`` and return its name.

    Fails with :class:`TableExistsError`, before any job runs, if the table
    exists; Spark's ``errorifexists`` mode guards the race after that check.
    """
    target = snapshot_name(base, run_ts)
    if table_exists(df.sparkSession, target):
        raise TableExistsError(f"snapshot {target} already exists")
    writer = df.write.mode("errorifexists").format(fmt)
    if _is_path(target):
        writer.save(target)
    else:
        writer.saveAsTable(target)
    return target


def append_table(df: DataFrame, target: str, partition_by: Sequence[str] = (), fmt: str = "parquet") -> str:
    """Append rows to ``target``, creating it if absent."""
    writer = df.write.mode("append").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if _is_path(target):
        writer.save(target)
    else:
        writer.saveAsTable(target)
    return target


def replace_partitions(df: DataFrame, target: str, partition_by: Sequence[str],
                       cluster: bool = False) -> str:
    """Overwrite exactly the partitions that ``df`` has rows for.

    Uses dynamic partition overwrite, so partitions absent from ``df`` are
    left as they were. Columns are matched by name. With ``cluster=True`` rows
    are first grouped by the partition columns, so a partition has few files;
    adaptive execution still splits a partition that is too large for one task.
    """
    spark = df.sparkSession
    if cluster:
        df = df.hint("rebalance", *partition_by)
    # An option of this write: a session setting could change under another write.
    if not _is_path(target) and spark.catalog.tableExists(target):
        (df.select(*spark.table(target).columns).write.option("partitionOverwriteMode", "dynamic")
         .insertInto(target, overwrite=True))
        return target
    writer = (df.write.mode("overwrite").format("parquet").option("partitionOverwriteMode", "dynamic")
              .partitionBy(*partition_by))
    if _is_path(target):
        writer.save(target)
    else:
        writer.saveAsTable(target)
    return target


def rewrite_partitions(df: DataFrame, target: str, partition_by: Sequence[str], kept: DataFrame | None = None) -> str:
    """:func:`replace_partitions` for rows that are read from ``target`` itself.

    Spark swaps partitions in after the last task, so the old rows can be read until
    then. ``kept`` has further rows of the same partitions, unchanged ones: they are
    copied without a shuffle, unless the table's partitions have many files by now.
    """
    if kept is None:
        return replace_partitions(df, target, partition_by, cluster=True)
    files = read_back(df.sparkSession, target).inputFiles()
    if len(files) > MOST_FILES * len({name.rsplit("/", 1)[0] for name in files}):
        return replace_partitions(df.unionByName(kept.select(*df.columns)), target, partition_by, cluster=True)
    return replace_partitions(df.hint("rebalance", *partition_by).unionByName(kept.select(*df.columns)), target, partition_by)


def replace_atomically(df: DataFrame, root: str, view_name: str) -> str:
    """Publish ``df`` as the new content of ``view_name`` in one step.

    The rows go to a fresh version folder under ``root``; only after that
    write has committed is the catalog view repointed to it. Readers of the
    view see the previous version or the new one, never a partial table.
    Returns the version folder.
    """
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?", view_name):
        raise ValueError(f"not a view name: {view_name!r}")
    if "`" in root:
        raise ValueError("root may not contain a backtick")
    version = f"{root.rstrip('/')}/{view_name}/v_{int(time.time() * 1000)}_{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(version)
    df.sparkSession.sql(
        f"CREATE OR REPLACE VIEW {view_name} AS SELECT * FROM parquet.`{version}`")
    return version


def bucket_of(key_cols: Sequence[str], buckets: int) -> Column:
    """Stable bucket of a key, for bucketed merge tables: ``<number>_of_<buckets>``.

    The number of buckets is part of the value, so a table says how it was cut.
    """
    return F.concat(F.pmod(F.xxhash64(*[F.col(c) for c in key_cols]), F.lit(buckets)).cast("string"),
                    F.lit(f"_of_{buckets}"))


def buckets_for(target: str, batch: DataFrame, buckets: int | None = None) -> int:
    """The number of buckets as given, or that of the table, or for a new table one that suits its first batch.

    A merge rewrites whole buckets, so a large table needs many: a batch of a few
    hundred keys then rewrites a few percent of it at most.
    """
    if buckets:
        return buckets
    spark = batch.sparkSession
    stored = read_back(spark, target).select("_bucket").first() if has_rows_to_read(spark, target) else None
    if stored:
        return int(str(stored[0]).rsplit("_", 1)[1])
    return min(MOST_BUCKETS, max(FEWEST_BUCKETS, -(-batch.count() // ROWS_PER_BUCKET)))


def read_touched(target: str, batch: DataFrame, buckets: int) -> DataFrame:
    """Rows of the merge table ``target`` in the buckets that ``batch`` has (both in ``_bucket``).

    The buckets, at most ``buckets`` short names, are listed in the filter, so
    other partitions are not even opened. Fails if the table has another number
    of buckets, where old rows of a key would be missed.
    """
    current = read_back(batch.sparkSession, target)
    stored = current.select("_bucket").first()
    if stored and not str(stored[0]).endswith(f"_of_{buckets}"):
        raise ValueError(f"{target} is cut into other buckets than {buckets}: {stored[0]}")
    touched = [row[0] for row in batch.select("_bucket").distinct().collect()]
    return current.where(F.col("_bucket").isin(touched))


def merge_by_key(batch: DataFrame, target: str, key_cols: Sequence[str],
                 combine, buckets: int | None = None) -> str:
    """Merge a batch into a table keyed by ``key_cols``, one row per key.

    ``combine(rows)`` reduces a DataFrame holding old and new rows of the
    touched keys to one row per key; it must be idempotent and independent
    of row order (for example a ``max`` over a version struct), so replaying
    a batch changes nothing. The table is partitioned by a hash bucket of
    the key and only the buckets present in the batch are rewritten, so the
    cost of a merge follows the batch, not the table; :func:`buckets_for` says
    how many there are.
    """
    spark = batch.sparkSession
    buckets = buckets_for(target, batch, buckets)
    new = batch.withColumn("_bucket", bucket_of(key_cols, buckets))
    exists = has_rows_to_read(spark, target)
    if exists:
        old = read_touched(target, new, buckets)
        rows = old.unionByName(new.select(*old.columns))
    else:
        rows = new
    merged = combine(rows.drop("_bucket")).withColumn("_bucket", bucket_of(key_cols, buckets))
    return (rewrite_partitions(merged, target, ["_bucket"]) if exists
            else replace_partitions(merged, target, ["_bucket"], cluster=True))
