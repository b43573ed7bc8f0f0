"""Connected components of a large graph, as rounds of grouped minimums."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termcoder.session import materialize


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, root`` for every node of ``edges``; the root is the component's smallest node.

    Each round links every node to the smallest node next to it, first over
    its larger neighbours and then over its smaller ones, so trees flatten to
    stars in about log(n) rounds. A node with very many neighbours stays cheap:
    its minimum is a partial aggregate, and its edges are joined back by a
    shuffle join that adaptive execution can split. Edges are written to the
    shared checkpoint folder after each round. Rows with a null end and loops
    are ignored.
    """
    links = materialize(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v")))
                        .distinct(), "links")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        # larger neighbours of each node move to its smallest neighbour
        large = (links.select(F.col("v").alias("u"), F.col("u").alias("w")).join(least, "u")
                 .select(F.col("w").alias("u"), F.col("m").alias("v")))
        # each node and its smaller neighbours move to the smallest of them
        low = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .where("u != v").unionByName(low.select("u", F.col("m").alias("v"))))
        links = materialize(small.distinct(), "links")
        # the smallest neighbours only ever fall, so equal sums mean equal links
        now = links.agg(F.count(F.lit(1)), F.sum(F.col("v").cast("decimal(38,0)")),
                        F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return (links.select(F.col("u").alias("node"), F.col("v").alias("root"))
            .unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()))
