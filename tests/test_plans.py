"""Physical plans: pushdown, pruning, broadcast of the measured dictionary,
partial aggregation and no Python evaluation in the coding path."""

import os
from termcoder.plans import approx, coding, fuzzy, items
from termcoder.sources.tables import scan_records, table_path


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def frames(spark, data_dir):
    p = scan_records(spark, table_path(data_dir, "uncoded_allergies"), ["mrn", "allergies"])
    d = scan_records(spark, table_path(data_dir, "term_dictionary"), ["term", "concept_id"])
    return p, d


def test_coding_scan_is_pruned_pushed_and_broadcast(spark, small_dir):
    p, d = frames(spark, small_dir)
    plan = plan_of(coding.code_allergies(p, d))
    assert "ReadSchema: struct<mrn:string,allergies:string>" in plan
    assert "PushedFilters: [Or(IsNotNull(mrn),IsNotNull(allergies))" in plan
    assert "BroadcastHashJoin" in plan
    assert "Python" not in plan


def test_first_match_reduces_before_shuffle(spark, small_dir):
    p, d = frames(spark, small_dir)
    plan = plan_of(coding.code_allergies(p, d, match="first"))
    assert "partial_min(mrn" in plan and "partial_min(concept_id" in plan


def test_sample_limits_each_partition_before_shuffle(spark, small_dir):
    plan = plan_of(approx.sample_coded_rows_per_concept_from_dir(spark, small_dir))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_hot_term_is_split_when_dictionary_is_not_broadcast(spark):
    """A term holding a third of all pieces: with broadcasting ruled out, the
    shuffle join's hot partition is split across tasks by adaptive execution."""
    from pyspark.sql import functions as F

    from termcoder.operators.joins import broadcast_if_small
    from termcoder.operators.matching import all_matches_join

    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "64",
    }
    old = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        n = 30000
        terms = spark.range(n).select(
            F.when(F.col("id") % 3 == 0, F.lit("penicillin"))
            .otherwise(F.concat(F.lit("t"), (F.col("id") % 997).cast("string"))).alias("term"),
            F.concat(F.lit("M"), F.col("id").cast("string")).alias("mrn")).repartition(16)
        keyed = spark.range(997).select(F.concat(F.lit("t"), F.col("id").cast("string")).alias("term"),
                                        F.col("id").cast("string").alias("concept_id")).union(
            spark.createDataFrame([("penicillin", "P1")], "term string, concept_id string"))
        side = broadcast_if_small(keyed, max_rows=0)
        joined = all_matches_join(terms, side)
        assert len(joined.collect()) == n
        plan = plan_of(joined)
        assert "BroadcastHashJoin" not in plan
        assert "SortMergeJoin(skew=true)" in plan
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_measure_counts_nested_columns(spark):
    from termcoder.operators.joins import broadcast_if_small, measure

    df = spark.createDataFrame([(["a" * 100, "b" * 100],), (None,)], "items array<string>")
    rows, size = measure(df)
    assert rows == 2 and size >= 200
    def hinted(frame):
        return "strategy=broadcast" in frame._jdf.queryExecution().analyzed().toString()

    assert not hinted(broadcast_if_small(df, max_bytes=100))
    assert hinted(broadcast_if_small(df, max_bytes=10_000))


def test_spelling_keys_are_never_broadcast(spark):
    """A term has up to hundreds of keys, so even a table small enough for automatic broadcasts has too many."""
    terms = spark.range(100).selectExpr("concat('term', id) as term")
    pairs = fuzzy.candidate_pairs(terms, terms.withColumnRenamed("term", "dict_term"))
    assert pairs.where("term = dict_term").count() == 100
    assert "Broadcast" not in plan_of(pairs)


def test_large_dictionary_is_not_broadcast_to_code_items(spark, monkeypatch):
    monkeypatch.setattr(items, "MAX_BROADCAST_BYTES", 0)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        dictionary = spark.range(100).selectExpr("concat('drug', id) as term", "string(id) as concept_id")
        patients = spark.createDataFrame([(1, "M1", "drug7,Drug8 (rash),drrug99,xyz")],
                                         "record_id bigint, mrn string, allergies string")
        lines = spark.createDataFrame([], "value string")
        coded = items.code_items(patients, dictionary, lines)
        assert "Broadcast" not in plan_of(coded)
        assert sorted((r.position, r.method, *r.concept_ids) for r in coded.collect()) == [
            (1, "exact", "7"), (2, "cleaned", "8"), (3, "nearest", "99"), (4, "none")]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
