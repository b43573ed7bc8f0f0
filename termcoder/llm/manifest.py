"""Merkle manifest of a dataset: one root digest that vouches for every row.

The rows of each group form a tree whose nodes cover up to 16 neighbours, and
the groups' roots form another one on top. Each node is labelled with the
interval of leaf ranks that it covers, so its parent is the node one level up
that contains its interval, and its siblings cover the rest of the parent's.
A row's siblings on the way up are its proof: with them anyone can recompute the
root from the row alone.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termcoder.llm.tables import read_table
from termcoder.operators.joins import broadcast_if_small
from termcoder.session import materialize

#: Neighbours that one node covers.
FANOUT = 16
#: Columns of the documents table that a leaf vouches for.
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of the values, each with its length in bytes before it, or ``-`` if null."""
    parts = []
    for value in values:
        value = value.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def with_ranks(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``rank`` (from 0, in ``order`` within ``tree``) and ``n`` (leaves of the tree).

    Ranges of the sorted rows go to different tasks, which number their own
    rows; a table with a row for each range and tree then says how many came before.
    """
    place = F.monotonically_increasing_id()  # the number of the partition, then that of the row in it
    rows = materialize(
        leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
        .select("*", F.shiftright(place, 33).alias("part"), place.bitwiseAND((1 << 33) - 1).alias("row")), "leaves")
    ranges = rows.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("size"))
    tree = Window.partitionBy("tree")
    before = F.sum("size").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    ranges = ranges.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                           F.sum("size").over(tree).alias("n"))
    return (rows.join(broadcast_if_small(ranges), ["tree", "part"])
            .withColumn("rank", F.col("row") + F.col("shift")).drop("part", "row", "shift"))


def build_levels(leaves: DataFrame, fanout: int, payload: Sequence[str] = ()) -> list[DataFrame]:
    """All nodes above ``leaves`` (``tree, n, rank, digest``), lowest level first.

    A node has ``tree, n``, its interval ``lo`` to ``hi`` (excluded), ``digest`` and its
    ``children`` (``lo, hi, digest``; those of the lowest level also ``payload``). A tree
    ends at the level where one node is left; a lone leaf has a node with its own digest.
    """
    nodes = leaves.select("tree", "n", F.col("rank").alias("lo"), (F.col("rank") + 1).alias("hi"), "digest", *payload)
    fields, levels, width = ["lo", "hi", "digest", *payload], [], 1
    largest = leaves.agg(F.max("n")).first()[0] or 0
    while width == 1 or width < largest:
        width *= fanout
        run = nodes.groupBy("tree", "n", F.floor(F.col("lo") / width).alias("bucket")).agg(
            F.array_sort(F.collect_list(F.struct(*fields))).alias("children"))
        digests = F.array_join("children.digest", "")
        levels.append(materialize(run.select(
            "tree", "n", "children", F.col("children")[0]["lo"].alias("lo"), F.element_at("children", -1)["hi"].alias("hi"),
            F.when(F.col("n") > 1, F.sha2(digests.cast("binary"), 256)).otherwise(digests).alias("digest")), "tree_level"))
        nodes = levels[-1].where(F.col("n") > width).select("tree", "n", "lo", "hi", "digest")
        fields = fields[:3]
    return levels


def ends_at(level: int, fanout: int) -> Column:
    """Whether a tree of ``n`` leaves has its root at this level of :func:`build_levels`."""
    width = fanout ** (level + 1)
    return (F.col("n") <= width) & (F.lit(level == 0) | (F.col("n") > width // fanout))


def attach_paths(levels: list[DataFrame], tops: DataFrame, fanout: int, carry: Sequence[str] = ()) -> DataFrame:
    """One row for each leaf: ``leaf`` (a child of :func:`build_levels`), ``path`` and ``carry``.

    ``path`` lists the siblings level by level, each time the joined digests ``left``
    and ``right`` of the node itself. ``tops`` has, for each ``tree``, the
    ``path`` above its root and the columns ``carry``, which all its leaves get.
    """
    above = None
    for level in reversed(range(len(levels))):
        width = fanout ** (level + 1)
        roots = levels[level].where(ends_at(level, fanout)).select("tree", "lo", "hi").join(tops, "tree")
        parents = roots if above is None else above.unionByName(roots)
        parents = parents.select("tree", F.col("lo").alias("from"), F.col("hi").alias("to"), "path", *carry,
                                 F.floor(F.col("lo") / width).alias("bucket"))
        nodes = levels[level].withColumn("bucket", F.floor(F.col("lo") / width)).join(parents, ["tree", "bucket"]).where(
            (F.col("from") <= F.col("lo")) & (F.col("hi") <= F.col("to")))
        node = F.col("node")
        outside = [F.array_join(F.transform(F.filter("children", test), lambda c: c["digest"]), "").alias(side)
                   for side, test in (("left", lambda c: c["hi"] <= node["lo"]), ("right", lambda c: c["lo"] >= node["hi"]))]
        above = nodes.select("tree", "n", "children", "path", *carry, F.explode("children").alias("node")).select(
            "tree", "node.lo", "node.hi", "node", *carry,
            F.when(F.col("n") > 1, F.concat(F.array(F.struct(*outside)), "path")).otherwise(F.col("path")).alias("path"))
        if level:
            above = above.drop("node")
    return above.select(F.col("node").alias("leaf"), "path", *carry)


def merkle_manifest(docs: DataFrame, key: str = "doc_id", group: str = "source", fields: Sequence[str] = FIELDS,
                    received: dict[str, str] | None = None, fanout: int = FANOUT) -> DataFrame:
    """Digest, proof and verification of every row of ``docs``.

    Columns: ``key``; ``leaf`` (digest of ``fields``); ``subroot`` (of the row's group);
    ``root``; ``proof_sha256`` (of all sibling digests, from the leaf up); ``folded_root``
    (recomputed from the row as received and its siblings); ``verified``; ``path`` (the
    siblings ``left`` and ``right`` of the node at each level). ``received`` maps fields to
    columns with their values as they arrived from elsewhere; without it the
    rows themselves are folded. Rows of a group stand in the order of ``key``, then of their
    digest; nulls come first. An empty table has no root and gives no rows.
    """
    received = received or {}
    # the range partitioner reads its input twice, so texts are hashed before it
    hashed = materialize(docs.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"), F.col(key).alias("id"),
        leaf_digest([F.col(f) for f in fields]).alias("digest"),
        leaf_digest([F.col(received.get(f, f)) for f in fields]).alias("arrived")), "leaf_digests")
    levels = build_levels(with_ranks(hashed, ["id", "digest"]), fanout, ["id", "arrived"])
    subroots = reduce(DataFrame.unionByName, (nodes.where(ends_at(i, fanout)).select("tree", "digest")
                                              for i, nodes in enumerate(levels)))
    groups = subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest")
    top = build_levels(with_ranks(groups, ["name"]), fanout, ["name"])
    start = top[-1].select("tree", F.col("digest").alias("root"), F.lit(None).cast(
        "array<struct<left:string,right:string>>").alias("path")).withColumn("path", F.coalesce("path", F.array()))
    tops = attach_paths(top, start, fanout, ["root"]).select(
        F.col("leaf.name").alias("tree"), F.col("leaf.digest").alias("subroot"), "root", "path")
    rows = attach_paths(levels, materialize(tops, "group_paths"), fanout, ["subroot", "root"])
    proof = F.array_join(F.transform("path", lambda s: F.concat(s["left"], s["right"])), "")
    folded = F.aggregate("path", F.col("leaf.arrived"),
                         lambda digest, s: F.sha2(F.concat(s["left"], digest, s["right"]).cast("binary"), 256))
    return rows.select(
        F.col("leaf.id").alias(key), F.col("leaf.digest").alias("leaf"), "subroot", "root",
        F.sha2(proof.cast("binary"), 256).alias("proof_sha256"), folded.alias("folded_root"), "path").select(
        key, "leaf", "subroot", "root", "proof_sha256", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"), "path")


def document_manifest_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest and proof of every document of the folder."""
    return merkle_manifest(read_table(spark, data_dir, "documents"))
