"""Synonym clusters: dictionary terms linked through shared concepts.

The dictionary is a bipartite graph of lowercased terms and concept ids,
with one edge per row. Connected components are found by min-label
propagation over the edge list: every term starts labelled by itself, each
concept takes the smallest label of its terms, and each term the smallest
label of its concepts and itself. Each round is two grouped minimums, which
run as partial aggregates, so a concept with very many terms is no hot
spot. Rounds repeat until no label changes; each round's labels are
written to the shared checkpoint folder so the plan does not grow with
the number of rounds. At convergence a term's label is the smallest term of
its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termcoder.operators.matching import key_dictionary
from termcoder.plans import inputs
from termcoder.session import materialize


def component_labels(edges: DataFrame, node: str = "term", via: str = "concept_id") -> DataFrame:
    """``node, label``: the smallest ``node`` value connected to each node."""
    e = materialize(edges.select(node, via).distinct(), "graph_edges")
    labels = materialize(e.select(node).distinct().withColumn("label", F.col(node)), "graph_labels")
    while True:
        via_min = e.join(labels, node).groupBy(via).agg(F.min("label").alias("_vl"))
        proposed = e.join(via_min, via).groupBy(node).agg(F.min("_vl").alias("_nl"))
        new = materialize(labels.join(proposed, node, "left")
                          .select(node, F.least("label", F.coalesce("_nl", "label")).alias("label")),
                          "graph_labels")
        changed = new.join(labels.withColumnRenamed("label", "_old"), node).where(
            F.col("label") != F.col("_old")).limit(1).count()
        labels = new
        if changed == 0:
            return labels


def synonym_clusters(dictionary: DataFrame) -> DataFrame:
    """``term, cluster, cluster_size`` for each distinct lowercased term."""
    labels = component_labels(key_dictionary(dictionary))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select("term", F.col("label").alias("cluster"),
                                              F.col("cluster_size").cast("bigint"))


def synonym_clusters_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lowercased dictionary term with its concept-linked cluster and its size."""
    return synonym_clusters(inputs.dictionary(spark, data_dir))


# -- reference SQL (DuckDB) for tests -----------------------------------------

#: Transitive closure over terms sharing a concept; fine for test-sized tables.
CLUSTERS_SQL = """WITH RECURSIVE e AS (
  SELECT DISTINCT lower(term) AS t, concept_id AS c FROM term_dictionary
  WHERE term IS NOT NULL AND concept_id IS NOT NULL),
tt AS (SELECT DISTINCT a.t AS x, b.t AS y FROM e a JOIN e b ON a.c = b.c),
reach(x, y) AS (SELECT x, y FROM tt UNION SELECT r.x, tt.y FROM reach r JOIN tt ON r.y = tt.x)
SELECT x AS term, min(y) AS cluster, count(DISTINCT y) AS cluster_size FROM reach GROUP BY x"""
