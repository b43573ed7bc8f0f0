"""Approximate reports and per-concept samples in bounded memory.

* distinct patients per concept: HyperLogLog++ (``approx_count_distinct``),
  whose register merge is order-free, so estimates do not depend on
  partitioning;
* heavy-hitter terms: a frequent-items sketch (``approx_top_k``) merged
  across partitions, plus the exact piece total in the same pass;
* list-length quantiles: Greenwald-Khanna (``percentile_approx``), which
  returns values that occur in the data;
* review samples: a seeded hash orders each concept's coded rows and the
  first twenty are kept. The ``row_number() <= k`` filter is planned with a
  partial per-partition limit before the shuffle, so a concept held by a
  third of all rows sends at most k rows per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termcoder.functions.text import split_literal
from termcoder.operators.matching import explode_terms
from termcoder.plans import inputs

#: Relative standard deviation of the distinct-count sketch (4096 registers).
DISTINCT_RSD = 0.02
#: Share of all pieces from which a term must be reported.
HEAVY_SHARE = 0.01
#: Share below which a term must not be reported; the cut sits in between.
LIGHT_SHARE = 0.005
#: Items tracked by the frequent-items sketch; its error is about
#: 3.5 / (tracked items) of the total, well under 0.001.
TRACKED_ITEMS = 16384
QUANTILES = (0.5, 0.9, 0.99, 0.999)
#: Rank accuracy of the quantile sketch: error at most 1 / accuracy of n.
QUANTILE_ACCURACY = 10000
SAMPLE_PER_CONCEPT = 20
SAMPLE_SEED = 42


def approx_distinct_patients_per_concept_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct patients per coded concept (HyperLogLog++, about 2% error)."""
    coded = explode_terms(inputs.patients(spark, data_dir)).join(inputs.keyed_dictionary(spark, data_dir), "term")
    return coded.groupBy("concept_id").agg(
        F.approx_count_distinct("mrn", DISTINCT_RSD).cast("double").alias("patients_estimate"))


def heavy_hitters(terms: DataFrame, share: float = HEAVY_SHARE, light: float = LIGHT_SHARE,
                  tracked: int = TRACKED_ITEMS) -> DataFrame:
    """Terms with an estimated share of at least the midpoint of the two shares.

    One aggregate returns the exact total and the merged sketch; at most
    ``1 / midpoint`` items can pass, which bounds the returned list.
    """
    cut = (share + light) / 2
    k = int(1 / light) + 1
    agg = terms.agg(F.count(F.lit(1)).alias("n"),
                    F.expr(f"approx_top_k(term, {k}, {tracked})").alias("top"))
    items = agg.select("n", F.explode("top").alias("t"))
    return (items.where(F.col("t.count") >= F.col("n") * F.lit(cut))
            .select(F.col("t.item").alias("term"), F.col("t.count").cast("double").alias("est_pieces")))


def approx_heavy_hitter_terms_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms making up at least one percent of all pieces, with sketch estimates."""
    return heavy_hitters(explode_terms(inputs.patients(spark, data_dir)))


def approx_list_length_quantiles_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th to 99.9th percentiles of pieces per allergy entry."""
    p = inputs.patients(spark, data_dir).where(F.col("mrn").isNotNull() & F.col("allergies").isNotNull())
    lengths = p.select(F.size(split_literal("allergies", ",")).alias("n"))
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    est = lengths.agg(F.percentile_approx("n", qs, QUANTILE_ACCURACY).alias("v"))
    pairs = est.select(F.explode(F.arrays_zip(qs.alias("q"), F.col("v").alias("e"))).alias("z"))
    return pairs.select(F.col("z.q").cast("double").alias("quantile"),
                        F.col("z.e").cast("bigint").alias("pieces_estimate"))


def sample_per_concept(coded: DataFrame, k: int = SAMPLE_PER_CONCEPT, seed: int = SAMPLE_SEED,
                       identity: tuple = (), group: str = "concept_id") -> DataFrame:
    """Up to ``k`` rows per concept (or other ``group``), chosen by a seeded hash of ``identity``.

    The same input and seed always give the same rows; a row never appears
    more often than it occurs.
    """
    key = F.xxhash64(F.lit(seed), *[F.col(c) for c in identity])
    w = Window.partitionBy(group).orderBy(key, *[F.col(c) for c in identity])
    ranked = coded.withColumn("_r", F.row_number().over(w))
    return ranked.where(F.col("_r") <= k).drop("_r")


def sample_coded_rows_per_concept_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to twenty coded rows per concept, the same rows on every run, for review."""
    patients = inputs.patients(spark, data_dir, ("record_id", "mrn", "allergies"))
    terms = explode_terms(patients, keep=("record_id",), with_position=True)
    keyed = inputs.keyed_dictionary(spark, data_dir)
    identity = ("mrn", "record_id", "piece_pos", "term")
    # a concept's first rows are among the first of its terms; a drug class is a term of very many concepts
    first = sample_per_concept(terms.join(keyed, "term", "left_semi"), identity=identity, group="term")
    sample = sample_per_concept(first.join(keyed, "term"), identity=identity)
    return sample.select("concept_id", "mrn")
