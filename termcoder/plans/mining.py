"""Concepts coded together: co-occurring pairs, frequent sets and rules.

Each distinct record's concept set is built once (:func:`concept_sets`).
Frequent itemsets of size 1 to 3 are then found level by level (Apriori):

1. count single concepts and keep those with the minimum support;
2. cut each record's set down to frequent concepts where it lies and count the
   pairs; keep the frequent ones;
3. count the triples of a record whose three pairs are all frequent.

The support is a share of all sets, so the lists of frequent concepts and pairs
do not grow with the number of records and can be sent to every task. Sets are
never taken apart and regrouped: each level reads them once and shuffles only
partial counts. Rules come from joining
itemsets with the counts of their antecedents.

A drug class is a term of very many concepts, most of which have no other. Concepts
with the same terms are always coded together, so one stands for all of them
(:func:`~termcoder.operators.matching.concept_groups`) until the counts are known (:func:`choose_members`).
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termcoder.operators.joins import broadcast_if_small
from termcoder.operators.matching import concept_groups, explode_terms, key_dictionary
from termcoder.plans import inputs
from termcoder.session import materialize

#: Minimum support: this share of the non-empty concept sets, and at least 2.
SUPPORT_SHARE = 0.001
MIN_SUPPORT_FLOOR = 2
MIN_CONFIDENCE = 0.3
PAIR_MIN_ENTRIES = 2
#: Triples that a task counts before it hands on their partial counts.
TRIPLES_HELD = 500_000
#: Sets of partners that a task keeps before it forms their triples.
PARTNERS_HELD = 100_000


def concept_sets(patients: DataFrame, keyed: DataFrame) -> DataFrame:
    """``record_id, items``: each distinct record's sorted, non-empty concept set."""
    coded = explode_terms(patients, keep=("record_id",)).join(keyed, "term")
    return coded.groupBy("record_id").agg(F.sort_array(F.collect_set("concept_id")).alias("items"))


def _pairs_of(sets: DataFrame, *keep: str) -> DataFrame:
    """``a, b`` and ``keep`` for all pairs of a sorted set's ``items`` with a before b."""
    first = sets.select("items", *keep, F.posexplode("items").alias("_at", "a"))
    return first.select("a", F.explode(F.slice("items", F.col("_at") + 2, F.size("items"))).alias("b"), *keep)


def min_support(n_sets: int, share: float = SUPPORT_SHARE, floor: int = MIN_SUPPORT_FLOOR) -> int:
    """Minimum itemset count: ``share`` of the sets rounded up, and at least ``floor``."""
    return max(floor, math.ceil(share * n_sets))


def cooccurring_pairs(sets: DataFrame, min_entries: int = PAIR_MIN_ENTRIES) -> DataFrame:
    """``concept_a, concept_b, entries`` for pairs in at least ``min_entries`` sets."""
    singles = sets.select(F.explode("items").alias("item")).groupBy("item").agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_entries)
    kept = _restrict(sets, singles.select("item"))
    return _pairs_of(kept).groupBy(F.col("a").alias("concept_a"), F.col("b").alias("concept_b")).agg(
        F.count(F.lit(1)).alias("entries")).where(F.col("entries") >= min_entries)


def _restrict(sets: DataFrame, allowed: DataFrame) -> DataFrame:
    """Each set cut down to ``allowed`` items (sets left with < 2 items drop)."""
    exploded = sets.select("record_id", F.explode("items").alias("item"))
    kept = exploded.join(broadcast_if_small(allowed), "item", "left_semi")
    regrouped = kept.groupBy("record_id").agg(F.sort_array(F.collect_list("item")).alias("items"))
    return regrouped.where(F.size("items") >= 2)


def _triples(sets: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Partial counts (``items, entries``) of the triples in ``sets`` whose three pairs are all in ``pairs``.

    Most sets repeat what a first item is paired with, so this is counted first.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        later, partners = defaultdict(frozenset), Counter()
        for a, b in pairs:
            later[a] |= {b}

        def batch_of(counts: Counter) -> pa.RecordBatch:
            return pa.record_batch([pa.array([list(t) for t in counts], pa.list_(pa.string())),
                                    pa.array(counts.values(), pa.int64())], names=["items", "entries"])

        def counted() -> Iterator[pa.RecordBatch]:
            counts = Counter()
            for (a, after), n in partners.items():
                for b in after:
                    for c in after & later.get(b, frozenset()):
                        counts[a, b, c] += n
                if len(counts) > TRIPLES_HELD:
                    yield batch_of(counts)
                    counts.clear()
            yield batch_of(counts)

        for batch in batches:
            for items, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for a in items:
                    after = later[a].intersection(items) if a in later else ()
                    if len(after) > 1:
                        partners[a, after] += n
                if len(partners) > PARTNERS_HELD:
                    yield from counted()
                    partners.clear()
        yield from counted()

    return sets.select("items", "entries").mapInArrow(run, "items array<string>, entries bigint")


def frequent_itemsets(sets: DataFrame, min_count: int) -> DataFrame:
    """``items, size, entries`` for itemsets of 1 to 3 concepts.

    Frequent concepts and pairs are collected: with a support of one in a thousand
    sets, there are at most a thousand times as many as an average set has.
    """
    singles = sets.select(F.explode("items").alias("item")).groupBy("item").agg(
        F.count(F.lit(1)).alias("entries")).where(F.col("entries") >= min_count).collect()
    spark = sets.sparkSession
    l1 = spark.createDataFrame([([r.item], r.entries) for r in singles], "items array<string>, entries bigint")
    frequent = F.filter("items", lambda item: item.isin([r.item for r in singles]))
    # without their rare concepts many sets are equal
    kept = materialize(sets.select(frequent.alias("items")).where(F.size("items") >= 2).groupBy("items").agg(
        F.count(F.lit(1)).alias("entries")), "itemsets_kept")
    # a small table, but each of its rows makes many pairs
    kept = kept.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")))
    l2 = materialize(_pairs_of(kept, "entries").groupBy("a", "b").agg(F.sum("entries").alias("entries"))
                     .where(F.col("entries") >= min_count).select(F.array("a", "b").alias("items"), "entries"), "itemsets_pairs")
    l3 = (_triples(kept, [tuple(r["items"]) for r in l2.select("items").collect()])
          .groupBy("items").agg(F.sum("entries").alias("entries")).where(F.col("entries") >= min_count))
    out = l1.unionByName(l2).unionByName(l3)
    return out.select("items", F.size("items").cast("int").alias("size"),
                      F.col("entries").cast("bigint").alias("entries"))


def with_repeats(itemsets: DataFrame) -> DataFrame:
    """``itemsets`` of groups, and those of up to 3 places in which a group stands more than once."""
    a, b = F.get("items", 0), F.get("items", 1)
    more = (F.when(F.col("size") == 1, F.array(F.array(a), F.array(a, a), F.array(a, a, a)))
            .when(F.col("size") == 2, F.array(F.array(a, b), F.array(a, a, b), F.array(a, b, b)))
            .otherwise(F.array("items")))
    return itemsets.select(F.explode(more).alias("items"), "entries").withColumn("size", F.size("items").cast("int"))


def choose_members(rows: DataFrame, items: str, groups: DataFrame) -> DataFrame:
    """``rows`` once for each set of different concepts that has one from the group of each of its ``items``.

    ``items`` names up to 3 groups, equal ones side by side, and becomes the sorted concepts.
    """
    members = broadcast_if_small(groups.select(F.col("leader").alias("_leader"), F.col("concept_id").alias("_member")))
    rows = rows.withColumn("_chosen", F.array().cast("array<string>"))
    for place in range(3):
        group, before = F.get(items, place), F.get(items, place - 1) if place else F.lit(None)
        new = group.isNull() | before.isNull() | (group != before) | (F.col("_member") > F.try_element_at("_chosen", F.lit(-1)))
        rows = rows.join(members, group == F.col("_leader"), "left").where(new).withColumn(
            "_chosen", F.when(group.isNull(), F.col("_chosen")).otherwise(F.array_append("_chosen", F.col("_member")))
        ).drop("_leader", "_member")
        if not place:
            # few rows so far, but a large group makes very many of each
            rows = rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return rows.withColumn(items, F.sort_array("_chosen")).drop("_chosen")


def pairs_of_members(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """``concept_a, concept_b, entries`` of ``pairs`` of groups, once for each two concepts that they stand for."""
    a, b = (broadcast_if_small(groups.select(F.col("leader").alias(f"concept_{x}"), F.col("concept_id").alias(x))) for x in "ab")
    # few pairs have large groups, but those make very many rows
    spread = pairs.join(a, "concept_a").repartition(int(pairs.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return spread.join(b, "concept_b").where("concept_a != concept_b or a < b").select(
        F.least("a", "b").alias("concept_a"), F.greatest("a", "b").alias("concept_b"), "entries")


def association_rules(itemsets: DataFrame, n_sets: int,
                      min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Rules ``antecedent → consequent`` from frequent itemsets of groups, also between concepts of one group."""
    multi = with_repeats(itemsets).where(F.col("size") >= 2)
    rules = multi.select("items", "entries", F.explode(F.array_distinct("items")).alias("consequent"))
    at = F.array_position("items", F.col("consequent")).cast("int")
    rules = rules.withColumn("antecedent", F.filter("items", lambda _, i: i != at - 1))
    ante = itemsets.select(F.col("items").alias("_groups"), F.col("entries").alias("_ante"))
    single = itemsets.where(F.col("size") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("entries").alias("_cons"))
    joined = rules.withColumn("_groups", F.array_distinct("antecedent")).join(ante, "_groups").join(single, "consequent")
    conf = F.col("entries") / F.col("_ante")
    out = joined.select("antecedent", "consequent", "entries", conf.cast("double").alias("confidence"),
                        (conf / (F.col("_cons") / F.lit(float(n_sets)))).cast("double").alias("lift"))
    return out.where(F.col("confidence") >= min_confidence)


def _sets_from_dir(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """The concept sets of the folder's records, with one concept for each group, and the groups."""
    groups = materialize(concept_groups(key_dictionary(inputs.dictionary(spark, data_dir)).distinct()), "concept_groups")
    leaders = groups.where("concept_id = leader").select(F.explode("terms").alias("term"), "concept_id")
    patients = inputs.patients(spark, data_dir, ("record_id", "mrn", "allergies"))
    return materialize(concept_sets(patients, broadcast_if_small(leaders)), "concept_sets"), groups


def concept_cooccurrence_pairs_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concept pairs coded together in at least two distinct entries."""
    sets, groups = _sets_from_dir(spark, data_dir)
    alone = sets.select(F.explode("items").alias("concept_a")).groupBy("concept_a").agg(
        F.count(F.lit(1)).alias("entries")).where(F.col("entries") >= PAIR_MIN_ENTRIES).withColumn("concept_b", F.col("concept_a"))
    return pairs_of_members(cooccurring_pairs(sets).unionByName(alone), groups)


def frequent_concept_sets_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concept sets of size 1 to 3 coded together in at least 0.1% of entries."""
    sets, groups = _sets_from_dir(spark, data_dir)
    itemsets = frequent_itemsets(sets, min_support(sets.count()))
    return choose_members(with_repeats(itemsets), "items", groups).select("items", "size", "entries")


def concept_association_rules_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules between frequent concepts with confidence at least 0.3, and their lift."""
    sets, groups = _sets_from_dir(spark, data_dir)
    n = sets.count()
    itemsets = materialize(frequent_itemsets(sets, min_support(n)), "itemsets")
    rules = choose_members(association_rules(itemsets, n), "antecedent", groups)
    members = broadcast_if_small(groups.select(F.col("leader").alias("consequent"), "concept_id"))
    return rules.join(members, "consequent").where(~F.array_contains("antecedent", F.col("concept_id"))).select(
        "antecedent", F.col("concept_id").alias("consequent"), "entries", "confidence", "lift")


# -- reference SQL (DuckDB) for tests -----------------------------------------

_SETS_SQL = """WITH k AS (SELECT lower(term) AS term, concept_id FROM term_dictionary
                 WHERE term IS NOT NULL AND concept_id IS NOT NULL),
p AS (SELECT record_id, lower(unnest(string_split(allergies, ','))) AS term FROM uncoded_allergies
      WHERE mrn IS NOT NULL AND allergies IS NOT NULL),
rc AS (SELECT DISTINCT record_id, concept_id FROM p JOIN k USING (term)),
s AS (SELECT count(DISTINCT record_id) AS n FROM rc),
ms AS (SELECT greatest(2, CAST(ceil(0.001 * n) AS BIGINT)) AS m FROM s)"""

COOCCURRENCE_SQL = f"""{_SETS_SQL}
SELECT a.concept_id AS concept_a, b.concept_id AS concept_b, count(*) AS entries
FROM rc a JOIN rc b ON a.record_id = b.record_id AND a.concept_id < b.concept_id
GROUP BY 1, 2 HAVING count(*) >= 2"""

_LEVELS_CTE = """l1 AS (SELECT [concept_id] AS items, count(*) AS entries FROM rc GROUP BY concept_id),
l2 AS (SELECT [a.concept_id, b.concept_id] AS items, count(*) AS entries
       FROM rc a JOIN rc b ON a.record_id = b.record_id AND a.concept_id < b.concept_id GROUP BY 1),
l3 AS (SELECT [a.concept_id, b.concept_id, c.concept_id] AS items, count(*) AS entries
       FROM rc a JOIN rc b ON a.record_id = b.record_id AND a.concept_id < b.concept_id
       JOIN rc c ON b.record_id = c.record_id AND b.concept_id < c.concept_id GROUP BY 1),
al AS (SELECT * FROM l1 UNION ALL SELECT * FROM l2 UNION ALL SELECT * FROM l3),
f AS (SELECT items, len(items) AS size, entries FROM al, ms WHERE entries >= ms.m)"""

FREQUENT_SETS_SQL = f"""{_SETS_SQL},
{_LEVELS_CTE}
SELECT items, CAST(size AS INTEGER) AS size, entries FROM f"""

RULES_SQL = f"""{_SETS_SQL},
{_LEVELS_CTE},
r AS (SELECT items, entries, unnest(items) AS consequent FROM f WHERE size >= 2)
SELECT list_filter(r.items, lambda x: x <> r.consequent) AS antecedent, r.consequent, r.entries,
       r.entries / a.entries AS confidence,
       (r.entries / a.entries) / (c.entries / (SELECT n FROM s)) AS lift
FROM r JOIN f a ON a.items = list_filter(r.items, lambda x: x <> r.consequent)
JOIN f c ON c.items = [r.consequent]
WHERE r.entries / a.entries >= 0.3"""
