"""Prefix trie of conversations, some of which are stored as forks of others.

A fork starts with the first turns of its base. Its text is never put together:
every stored conversation is fingerprinted once, turn by turn, and the
fingerprint of a rebuilt prefix is the product of its base's head and its own
turns. Conversations with equal products share a node. Each prefix keeps a
reference to the stored turn that ends it, the digest of that turn, and a node
whose members end in different turns fails the job.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from termcoder.llm.tables import read_table
from termcoder.session import materialize

#: Fingerprints are numbers below this prime. A sequence followed by a turn has the
#: fingerprint ``sequence * BASE + turn``; the empty sequence has 0.
PRIME = 2 ** 127 - 1
BASE = 0x5DEECE66D5DEECE66D5DEECE66D % PRIME
#: Ids are joined in chunks of at most ``2 ** CHUNK_BITS`` for the list of ids that end at a node.
CHUNK_BITS = 12


def _number(data: bytes | None) -> int:
    return int.from_bytes(data or b"", "big")


def _bytes(number: int) -> bytes:
    return (number % PRIME).to_bytes(16, "big")


def with_products(turns: DataFrame) -> DataFrame:
    """``conv, pos`` (from 1), ``digest, chars`` and ``product`` (fingerprint of the turns up to this one).

    ``turns`` has ``conv, place, role, text, digest, chars``. Each task reads its
    conversations in order and holds one turn at a time.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, pos, product = None, 0, 0
        for batch in batches:
            convs, digests = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            places, products = [], []
            for conv, digest in zip(convs, digests):
                if conv != last:
                    last, pos, product = conv, 0, 0
                pos, product = pos + 1, (product * BASE + _number(digest)) % PRIME
                places.append(pos)
                products.append(_bytes(product))
            yield pa.record_batch([*batch.columns, pa.array(places, pa.int64()), pa.array(products, pa.binary())],
                                  names=["conv", "digest", "chars", "pos", "product"])

    ordered = turns.repartition("conv").sortWithinPartitions("conv", F.col("place").asc_nulls_first(), "role", "text")
    return ordered.select("conv", "digest", "chars").mapInArrow(
        run, "conv bigint, digest binary, chars bigint, pos bigint, product binary")


@F.pandas_udf(BinaryType())
def continued(head: pd.Series, skipped: pd.Series, own: pd.Series, steps: pd.Series) -> pd.Series:
    """Product of ``head`` and the ``steps`` turns that take a conversation from ``skipped`` to ``own``."""
    power = {n: pow(BASE, int(n), PRIME) for n in steps.unique()}
    return pd.Series([_bytes(_number(o) + (_number(h) - _number(s)) * power[n])
                      for h, s, o, n in zip(head, skipped, own, steps)])


@F.pandas_udf(BinaryType())
def without_last(product: pd.Series, digest: pd.Series) -> pd.Series:
    """The product of a sequence without its last turn."""
    inverse = pow(BASE, -1, PRIME)
    return pd.Series([_bytes((_number(p) - _number(d)) * inverse) for p, d in zip(product, digest)])


def rebuilt_prefixes(stored: DataFrame, forks: DataFrame) -> DataFrame:
    """``conv, depth, node, digest, chars`` for every non-empty prefix of every rebuilt conversation.

    ``stored`` comes from :func:`with_products`, ``forks`` has ``conv, base, head``.
    """
    heads = forks.join(stored.withColumnRenamed("conv", "base"), "base").where("pos <= head").select(
        "conv", F.col("pos").alias("depth"), F.col("product").alias("node"), "digest", "chars")
    taken = heads.groupBy("conv").agg(F.max("depth").alias("taken"), F.max_by("node", "depth").alias("head_product"))
    skipped = forks.join(stored, "conv").where("pos = head").select("conv", F.col("product").alias("skipped"))
    links = forks.select("conv", "head").join(taken, "conv", "left").join(skipped, "conv", "left")
    own = stored.join(links, "conv", "left").where("head is null or pos > head")
    steps = F.col("pos") - F.coalesce("head", F.lit(0))
    own = own.select("conv", (F.coalesce("taken", F.lit(0)) + steps).alias("depth"),
                     continued("head_product", "skipped", "product", steps).alias("node"), "digest", "chars")
    return heads.unionByName(own)


def ids_digests(members: DataFrame) -> DataFrame:
    """``node, ids_sha256``: SHA-256 of each node's ``conv`` ids, ascending, joined by commas.

    Ids are joined in chunks by many tasks; the digest then reads one chunk at a time.
    """
    chunks = members.groupBy("node", F.shiftright("conv", CHUNK_BITS).alias("chunk")).agg(
        F.array_join(F.array_sort(F.collect_set("conv")).cast("array<string>"), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for at, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if digest is not None and at == node:
                    digest.update(b"," + ids.encode())
                    continue
                if digest is not None:
                    done.append((node, digest.hexdigest()))
                node, digest = at, hashlib.sha256(ids.encode())
            yield pa.record_batch([pa.array([n for n, _ in done], pa.binary()), pa.array([d for _, d in done], pa.string())],
                                  names=["node", "ids_sha256"])
        if digest is not None:
            yield pa.record_batch([pa.array([node], pa.binary()), pa.array([digest.hexdigest()])],
                                  names=["node", "ids_sha256"])

    return chunks.repartition("node").sortWithinPartitions("node", "chunk").select("node", "ids").mapInArrow(
        run, "node binary, ids_sha256 string")


def prefix_trie(turns: DataFrame, forks: DataFrame | None = None, conv: str = "conv_id", turn: str = "turn",
                role: str = "role", text: str = "text") -> DataFrame:
    """One row for each distinct beginning (``role`` and ``text`` of the first turns) of the conversations.

    ``forks`` (``conv, base, head``, one row for a conversation at most) says that a
    conversation starts with the first ``head`` turns of ``base``, as stored there, in
    place of its own first ``head`` turns. Ids are integers; rows without one are left out.

    Columns: ``conv_id`` (smallest id of the conversations that start so); ``depth``;
    ``parent_conv_id``; ``n_convs``; ``n_children``; ``n_leaves`` and ``saved_tokens`` (over
    the subtree: nodes without children, and characters of last turns that need not be
    stored again); ``ends_sha256`` (of the ids that end here, joined by commas); ``node``
    and ``turn_sha256`` (of the last turn). The root has depth 0 and no text. Turns stand in
    the order of ``turn`` (null first), then role and text; a null role or text is
    empty. Without conversations there are no rows.
    """
    role_text = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text)]
    stored = turns.where(F.col(conv).isNotNull()).select(
        F.col(conv).cast("bigint").alias("conv"), F.col(turn).alias("place"), role_text[0].alias("role"),
        role_text[1].alias("text"))
    digest = F.sha2(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text").cast("binary"), 256)
    stored = materialize(with_products(stored.select(
        "*", F.unhex(digest).alias("digest"), F.char_length("text").cast("bigint").alias("chars"))), "turn_products")
    forks = forks if forks is not None else stored.select("conv", F.lit(None).cast("bigint").alias("base"),
                                                          F.lit(0).alias("head")).limit(0)
    prefixes = materialize(rebuilt_prefixes(stored, forks), "prefixes")

    # a conversation represents the nodes where its id is the smallest: all those from some depth on
    nodes = prefixes.groupBy("node").agg(
        F.min("conv").alias("conv"), F.min("depth").alias("depth"), F.max("depth").alias("deepest"),
        F.count(F.lit(1)).alias("n_convs"), F.max("chars").alias("chars"), F.min("digest").alias("digest"),
        F.max("digest").alias("other"))
    differ = (F.col("digest") != F.col("other")) | (F.col("depth") != F.col("deepest"))
    nodes = nodes.where(F.when(differ, F.raise_error(F.lit("different beginnings have one fingerprint: change BASE")))
                        .otherwise(F.lit(True)))
    nodes = materialize(nodes.select(
        "node", "conv", "depth", "n_convs", "digest", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved"),
        without_last("node", "digest").alias("parent")), "trie_nodes")
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    below = Window.partitionBy("conv").orderBy(F.desc("depth"))
    nodes = materialize(
        nodes.join(children, "node", "left")
        .withColumn("n_children", F.coalesce("n_children", F.lit(0)))
        .withColumn("own_leaves", F.sum(F.when(F.col("n_children") == 0, 1).otherwise(0)).over(below))
        .withColumn("own_saved", F.sum("saved").over(below)), "trie_branches")

    # the nodes that a conversation represents count for every node above them
    branches = nodes.groupBy("conv").agg(F.min("depth").alias("from"), F.max("own_leaves").alias("leaves"),
                                         F.max("own_saved").alias("saved"))
    hanging = prefixes.join(branches, "conv").where(F.col("depth") < F.col("from")).groupBy("node").agg(
        F.sum("leaves").alias("leaves"), F.sum("saved").alias("more_saved"))
    last = prefixes.groupBy("conv").agg(F.max_by("node", "depth").alias("node"))
    root = F.lit(_bytes(0))
    convs = stored.select("conv").distinct().join(last, "conv", "left").withColumn("node", F.coalesce("node", root))
    ends = ids_digests(convs)

    top = convs.select("conv", *(F.lit(0).alias(c) for c in ("saved", "child", "leaf"))).unionByName(nodes.select(
        F.lit(None).cast("bigint").alias("conv"), "saved", (F.col("depth") == 1).cast("int").alias("child"),
        (F.col("n_children") == 0).cast("int").alias("leaf"))).agg(
        F.min("conv").alias("conv"), F.count("conv").alias("n_convs"), F.sum("saved").alias("saved"),
        F.sum("child").alias("n_children"), F.greatest(F.sum("leaf"), F.lit(1)).alias("leaves")).where("n_convs > 0")
    rows = nodes.join(hanging, "node", "left").select(
        "node", "conv", "depth", "n_convs", "n_children", "parent",
        (F.col("own_leaves") + F.coalesce("leaves", F.lit(0))).alias("n_leaves"),
        (F.col("own_saved") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"), "digest")
    rows = rows.unionByName(top.select(
        root.alias("node"), "conv", F.lit(0).cast("bigint").alias("depth"), "n_convs", "n_children",
        F.lit(None).cast("binary").alias("parent"), F.col("leaves").alias("n_leaves"),
        F.col("saved").alias("saved_tokens"), F.lit(None).cast("binary").alias("digest")))
    rows = materialize(rows.join(ends, "node", "left"), "trie")
    parents = rows.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv").alias("parent_conv_id"))
    return rows.join(parents, "parent", "left").select(
        F.col("conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ids_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"), "node",
        F.hex("digest").alias("turn_sha256"))


def conversation_trie_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct beginning of the folder's conversations, as they are stored."""
    return prefix_trie(read_table(spark, data_dir, "conversations"))
