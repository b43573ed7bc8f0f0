"""Table checks and sinks: bag differences, predicates, snapshots, merges, text."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from termcoder.operators.checks import check_rows, table_diff
from termcoder.sources.sinks import (TableExistsError, append_table, merge_by_key, read_back,
                                     replace_atomically, replace_partitions, write_snapshot)
from termcoder.sources.tables import MissingColumnError, drop_all_null_rows, select_columns
from termcoder.sources.text import read_lines, split_writable_lines, write_lines


def test_table_diff_both_ways(spark):
    actual = spark.createDataFrame([("foo",), ("foo",)], "name string")
    expected = spark.createDataFrame([("foo",), ("bar",)], "name string")
    got = Counter(tuple(r) for r in table_diff(actual, expected).collect())
    assert got == Counter({("unexpected", "foo"): 1, ("missing", "bar"): 1})
    assert table_diff(actual, actual).count() == 0


def test_check_rows_treats_null_as_violation(spark):
    df = spark.createDataFrame([("Third Servant",), ("Fool",), (None,)], "line string")
    got = sorted((r[0] or "") for r in check_rows(df, F.col("line").contains("Servant")).collect())
    assert got == ["", "Fool"]


def test_drop_all_null_rows_uses_or(spark):
    df = spark.createDataFrame([(False, None, None), (None, "", None), (None, None, 0),
                                (None, None, None)], "foo boolean, bar string, baz bigint")
    assert drop_all_null_rows(df).count() == 3


def test_missing_column_is_an_error(spark):
    df = spark.createDataFrame([("a",)], "mrn string")
    with pytest.raises(MissingColumnError):
        select_columns(df, ["mrn", "allergies"])


# Record ids and codes in these tests are made up.
def test_snapshot_collision_fails_without_writing(spark, tmp_dir):
    df = spark.createDataFrame([("M1", "C1")], "mrn string, concept_id string")
    base = os.path.join(tmp_dir, "coded")
    name = write_snapshot(df, base, 1700000000)
    assert name.endswith("coded_1700000000")
    with pytest.raises(TableExistsError):
        write_snapshot(df.union(df), base, 1700000000)
    assert read_back(spark, name).count() == 1


def test_append_creates_then_appends(spark, tmp_dir):
    df = spark.createDataFrame([("foo",)], "name string")
    target = os.path.join(tmp_dir, "t")
    append_table(df, target)
    append_table(df, target)
    assert read_back(spark, target).count() == 2


def test_replace_partitions_keeps_other_partitions(spark, tmp_dir):
    target = os.path.join(tmp_dir, "p")
    first = spark.createDataFrame([("2020-01-01", "a"), ("2020-01-02", "b")], "d string, v string")
    replace_partitions(first, target, ["d"])
    second = spark.createDataFrame([("2020-01-02", "c")], "d string, v string")
    replace_partitions(second, target, ["d"])
    got = sorted((str(r["d"]), r["v"]) for r in read_back(spark, target).collect())
    assert got == [("2020-01-01", "a"), ("2020-01-02", "c")]


def test_replace_atomically_swaps_view(spark, tmp_dir):
    replace_atomically(spark.range(3), tmp_dir, "swap_test")
    assert spark.table("swap_test").count() == 3
    replace_atomically(spark.range(5), tmp_dir, "swap_test")
    assert spark.table("swap_test").count() == 5
    with pytest.raises(ValueError):
        replace_atomically(spark.range(1), tmp_dir, "x; DROP VIEW swap_test")


def _latest(rows):
    best = rows.groupBy("k").agg(F.max(F.struct("ts", "v")).alias("w"))
    return best.select("k", "w.ts", "w.v")


def test_merge_by_key_is_idempotent_and_order_free(spark, tmp_dir):
    a = spark.createDataFrame([("x", 1, "a1"), ("y", 5, "b5")], "k string, ts int, v string")
    b = spark.createDataFrame([("x", 3, "a3"), ("y", 2, "b2"), ("z", 1, "c1")], "k string, ts int, v string")
    t1, t2 = os.path.join(tmp_dir, "m1"), os.path.join(tmp_dir, "m2")
    for batch in (a, b, b):
        merge_by_key(batch, t1, ["k"], _latest, buckets=4)
    for batch in (b, a):
        merge_by_key(batch, t2, ["k"], _latest, buckets=4)
    one = sorted(tuple(r) for r in read_back(spark, t1).select("k", "ts", "v").collect())
    two = sorted(tuple(r) for r in read_back(spark, t2).select("k", "ts", "v").collect())
    assert one == two == [("x", 3, "a3"), ("y", 5, "b5"), ("z", 1, "c1")]


def test_text_round_trip_and_rejects(spark, tmp_dir):
    df = spark.createDataFrame([("foo",), ("bar",), ("",), ("a\rb",), (None,)], "name string")
    ok, bad = split_writable_lines(df, "name")
    path = os.path.join(tmp_dir, "lines")
    write_lines(ok, path)
    assert sorted(r[0] for r in read_lines(spark, path).collect()) == ["", "bar", "foo"]
    assert sorted(r["reason"] for r in bad.collect()) == ["line_break", "null"]


def test_scan_by_catalog_name_with_renames(spark):
    from termcoder.sources.tables import scan_records

    df = spark.createDataFrame([("M1", "a", 1), (None, None, 2)], "MRN string, allergy_text string, n int")
    df.createOrReplaceTempView("scan_source_test")
    got = scan_records(spark, "scan_source_test", {"MRN": "mrn", "allergy_text": "allergies"})
    assert got.columns == ["mrn", "allergies"]
    assert [tuple(r) for r in got.collect()] == [("M1", "a")]
