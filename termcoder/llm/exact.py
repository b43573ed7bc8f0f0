"""Exact duplicates of whole texts, whatever share of the rows one text holds.

Texts are compared by their SHA-256 digest. A Misra-Gries sketch finds digests
that may be frequent; those that an exact count confirms are sent to every task,
which settles their copies where they lie. All other digests are rare enough for
one ordinary shuffle. Only built-in functions are used, and after the first scan
only ids and digests move.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termcoder.llm.tables import read_table
from termcoder.session import materialize

#: Digests that a sketch keeps at least, and at most (the limit of Spark's sketches).
TRACKED, MOST_TRACKED = 10_000, 1_000_000
#: Tasks that merge the sketches of all scan tasks, before one merges theirs.
SKETCH_MERGERS = 32


def tracked_digests(spark: SparkSession) -> int:
    """Digests to track so that a group the sketch misses is no larger than a shuffle task's fair share.

    A sketch of n digests finds every digest that more than 7 / n of the rows have.
    """
    return min(MOST_TRACKED, max(TRACKED, 7 * int(spark.conf.get("spark.sql.shuffle.partitions"))))


def frequent_groups(rows: DataFrame, tracked: int) -> DataFrame:
    """``digest, top, n`` of the digests that are frequent in ``rows`` (``id, digest``).

    ``top`` is the largest id and ``n`` the exact number of rows. There are
    at most ``tracked`` of them: the sketch proposes no more.
    """
    sketches = rows.groupBy((F.spark_partition_id() % SKETCH_MERGERS).alias("merger")).agg(
        F.expr(f"approx_top_k_accumulate(digest, {tracked})").alias("sketch"))
    # grouped, since sketches can't be merged where there are none
    proposed = sketches.groupBy(F.lit(1)).agg(F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {tracked}), {tracked})").alias("found")).select(
        F.explode("found.item").alias("digest"))
    return rows.join(F.broadcast(proposed), "digest").groupBy("digest").agg(
        F.max("id").alias("top"), F.count(F.lit(1)).alias("n")).where("n > 1")


def exact_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                     tracked: int | None = None) -> DataFrame:
    """One row for each row of ``docs``: which row of its group of equal texts stays.

    Columns: ``key``; ``keep_id`` (the largest key of the group); ``group_size``;
    ``kept`` (true for one row of each group); ``text_sha256`` (of the UTF-8
    bytes). Texts are equal if all their characters are; a null text equals an
    empty one. Of rows that repeat a key and a text, one can be kept. A row without
    a key is kept only if no row of its group has one, and then ``keep_id`` is null.
    """
    digest = F.sha2(F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary"), 256)
    rows = materialize(docs.select(F.col(key).alias("id"), digest.alias("digest")), "digests")
    frequent = materialize(frequent_groups(rows, tracked or tracked_digests(docs.sparkSession)), "frequent_digests")
    rows = rows.join(F.broadcast(frequent), "digest", "left")
    # a copy of a frequent text needs no shuffle, except for the one that stays
    beaten = F.col("top").isNotNull() & F.coalesce(F.col("id") < F.col("top"), F.lit(True))
    removed = rows.where(beaten).select("id", F.col("top").alias("keep_id"), F.col("n").alias("group_size"),
                                        F.lit(False).alias("kept"), "digest")
    group = Window.partitionBy("digest")
    rest = rows.where(~beaten).select(
        "id", F.max("id").over(group).alias("keep_id"),
        F.coalesce("n", F.count(F.lit(1)).over(group)).alias("group_size"),
        (F.row_number().over(group.orderBy(F.col("id").desc_nulls_last())) == 1).alias("kept"), "digest")
    return removed.unionByName(rest).select(
        F.col("id").alias(key), "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def document_duplicates_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the folder with the document that stays of those with its text."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
