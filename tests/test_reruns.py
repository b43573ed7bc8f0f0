"""Reruns and incremental runs: nothing is lost, repeated or left over."""

import os

import pytest
from pyspark.sql import functions as F

from termcoder.operators.tokens import regex_exclude
from termcoder.plans import coding
from termcoder.session import checkpoint_root
from termcoder.sources import sinks
from termcoder.sources.sinks import merge_by_key, read_back, replace_partitions, rewrite_partitions

DICTIONARY = [("aspirin", "1"), ("codeine", "2")]
ENTRIES = "record_id bigint, mrn string, allergies string, entered_at string, loaded_at string"


@pytest.fixture()
def dictionary(spark):
    return spark.createDataFrame(DICTIONARY, "term string, concept_id string")


def _entries(spark, rows):
    return spark.createDataFrame(rows, ENTRIES).withColumns(
        {c: F.col(c).cast("timestamp") for c in ("entered_at", "loaded_at")})


def test_incremental_coding_takes_equal_and_older_load_times(spark, dictionary, tmp_dir):
    source, target = os.path.join(tmp_dir, "entries"), os.path.join(tmp_dir, "coded")
    at = "2019-05-01 10:00:00"
    _entries(spark, [(1, "a", "aspirin", at, at), (2, "b", "unknown", at, at)]).write.parquet(source)
    coding.code_new_arrivals(spark, source, dictionary, target)
    # one row with the time of those already coded, one that was loaded before them
    _entries(spark, [(3, "c", "codeine", at, at), (4, "d", "aspirin", at, "2019-04-01 00:00:00")]).write.mode(
        "append").parquet(source)
    for _ in range(2):
        coding.code_new_arrivals(spark, source, dictionary, target)
        rows = coding.read_incremental(spark, target).select("mrn", "concept_id").collect()
        assert sorted(tuple(r) for r in rows) == [("a", "1"), ("c", "2"), ("d", "1")]


@pytest.mark.parametrize("catalog", [False, True])
def test_rerun_replaces_exactly_its_dates(spark, dictionary, tmp_dir, catalog):
    target = "coded_by_date_test" if catalog else os.path.join(tmp_dir, "coded")
    if catalog:
        spark.sql("DROP TABLE IF EXISTS coded_by_date_test")

    def code(rows, dates=()):
        coded = coding.code_by_entry_date(_entries(spark, rows), dictionary)
        coding.write_by_entry_date(coded, target, dates)
        return sorted((str(r[0]), *r[1:]) for r in coding.read_by_entry_date(spark, target).collect())

    days = [f"2019-05-0{d} 10:00:00" for d in (1, 2, 3)]
    code([(i, f"m{i}", "aspirin", day, day) for i, day in enumerate(days)])
    # the second date codes something else, the third one nothing any more
    got = code([(1, "m1", "codeine", days[1], days[1]), (2, "m2", "none", days[2], days[2])],
               dates=["2019-05-02", "2019-05-03"])
    assert got == [("2019-05-01", "m0", "1"), ("2019-05-02", "m1", "2")]
    if catalog:
        spark.sql("DROP TABLE coded_by_date_test")


def test_partition_replacement_ignores_the_session_mode(spark, tmp_dir):
    target = "replace_mode_test"
    spark.sql(f"DROP TABLE IF EXISTS {target}")
    mode = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    try:
        replace_partitions(spark.createDataFrame([("1", "a"), ("2", "b")], "d string, v string"), target, ["d"])
        replace_partitions(spark.createDataFrame([("2", "c")], "d string, v string"), target, ["d"])
        assert sorted((r.d, r.v) for r in spark.table(target).collect()) == [("1", "a"), ("2", "c")]
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", mode)
        spark.sql(f"DROP TABLE IF EXISTS {target}")


def _largest(rows):
    return rows.groupBy("k").agg(F.max("v").alias("v"))


def test_merge_after_an_empty_batch_reads_only_touched_buckets(spark, tmp_dir):
    target = os.path.join(tmp_dir, "merged")
    rows = spark.createDataFrame([(f"k{i}", i) for i in range(50)], "k string, v int")
    merge_by_key(rows.limit(0), target, ["k"], _largest, buckets=16)
    merge_by_key(rows, target, ["k"], _largest, buckets=16)
    merge_by_key(spark.createDataFrame([("k1", 99)], "k string, v int"), target, ["k"], _largest, buckets=16)
    got = {r.k: r.v for r in read_back(spark, target).collect()}
    assert got == {f"k{i}": i for i in range(50)} | {"k1": 99}
    with pytest.raises(ValueError, match="other buckets"):
        merge_by_key(rows, target, ["k"], _largest, buckets=8)


def test_a_small_batch_rewrites_a_small_part_of_a_large_table(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(sinks, "ROWS_PER_BUCKET", 2)
    target, work = os.path.join(tmp_dir, "merged"), os.path.join(checkpoint_root(spark).removeprefix("file:"), "work")

    def files():
        return {os.path.join(folder, name) for folder, _, names in os.walk(target)
                for name in names if name.endswith(".parquet")}

    merge_by_key(spark.range(200).selectExpr("'k' || id as k", "int(id) as v"), target, ["k"], _largest)
    before, copies = files(), set(os.listdir(work)) if os.path.isdir(work) else set()
    assert len(before) > 70
    merge_by_key(spark.createDataFrame([("k1", 999), ("k2", 0)], "k string, v int"), target, ["k"], _largest)
    assert len(before - files()) <= 2
    assert set(os.listdir(work)) == copies  # staged rows are deleted
    got = {r.k: r.v for r in read_back(spark, target).collect()}
    assert got == {f"k{i}": i for i in range(200)} | {"k1": 999}


def test_records_with_other_column_names(spark, tmp_dir):
    p, d = os.path.join(tmp_dir, "p"), os.path.join(tmp_dir, "d")
    spark.createDataFrame([("a", "aspirin")], "MRN string, allergies string").write.orc(p)
    spark.createDataFrame(DICTIONARY, "Term string, ConceptID string").write.orc(d)
    out = coding.code_records(spark, p, d, os.path.join(tmp_dir, "out"), 1, fmt="orc",
                              patient_columns={"MRN": "mrn", "allergies": "allergies"},
                              dictionary_columns={"Term": "term", "ConceptID": "concept_id"})
    assert [tuple(r) for r in read_back(spark, out).collect()] == [("a", "1")]


def test_patterns_are_java_patterns(spark):
    names = spark.createDataFrame([("é",), ("1",)], "token string")
    assert [r.name for r in regex_exclude(names, [r"\p{L}"]).collect()] == ["1"]
    with pytest.raises(ValueError):
        regex_exclude(names, ["(?P<x>a)"])


def test_unchanged_rows_are_copied_beside_new_ones(spark, tmp_dir):
    """With few files in a partition as they lie, with many put together."""
    target = tmp_dir + "/table"
    table = spark.range(40).selectExpr("id", "string(id % 2) as part")
    table.repartition(4).write.partitionBy("part").parquet(target)
    for start in range(0, 12, 2):
        current = read_back(spark, target)
        new = current.where(F.col("id") == start).withColumn("id", F.col("id") + 100)
        rewrite_partitions(new, target, ["part"], kept=current.where((F.col("part") == "0") & (F.col("id") != start)))
    ids = sorted(r.id for r in read_back(spark, target).collect())
    assert ids == sorted([n for n in range(40) if n not in range(0, 12, 2)] + [100 + n for n in range(0, 12, 2)])
