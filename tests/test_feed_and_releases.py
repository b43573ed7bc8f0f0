"""Feed coding in any format, appended vocabularies, releases and table checks.

Patients, drugs and codes are made up for the tests.
"""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from termcoder.operators.checks import compare_tables, count_violations, table_diff
from termcoder.plans.feed import code_allergy_feed
from termcoder.plans.lexicon import append_new_names, expanded_dictionary
from termcoder.plans.releases import (code_as_of_entry, fill_coded_table, read_coded_table, release_at,
                                      update_coded_table)
from termcoder.sources.sinks import TableExistsError, read_back, table_exists
from termcoder.sources.tables import MissingColumnError

LINES = ["M1|Aspirin,codeine", "M2|aspirin,\r", "MRN|ALLERGIES", "", "M3", "M1|Aspirin,codeine", "x|aspirin"]


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.mark.parametrize("source, output", [("json", "orc"), ("parquet", "json")])
def test_feed_is_coded_in_the_formats_of_the_tables(spark, tmp_dir, source, output):
    spark.createDataFrame([(x,) for x in LINES], "line string").write.format(source).save(tmp_dir + "/feed")
    spark.createDataFrame([("ASPIRIN", "1"), ("Aspirin", "2"), (None, "3")], "Term string, ConceptID string").write.format(
        source).save(tmp_dir + "/dictionary")
    run = dict(feed_source=tmp_dir + "/feed", dictionary_source=tmp_dir + "/dictionary", output_base=tmp_dir + "/coded",
               quarantine=tmp_dir + "/bad", run_ts=7, dictionary_columns=("Term", "ConceptID"), line_column="line",
               feed_format=source, dictionary_format=source, output_format=output)
    with pytest.raises(MissingColumnError):
        code_allergy_feed(spark, **run | {"dictionary_columns": ("Term", "Code")})
    assert not table_exists(spark, tmp_dir + "/bad")
    target = code_allergy_feed(spark, **run)
    assert target == tmp_dir + "/coded_7"
    assert rows(read_back(spark, target, output).select("MRN", "ConceptID")) == Counter(
        {("M1", "1"): 2, ("M1", "2"): 2, ("M2", "1"): 1, ("M2", "2"): 1})
    with pytest.raises(TableExistsError):
        code_allergy_feed(spark, **run)
    assert rows(read_back(spark, tmp_dir + "/bad", output).select("value", "reason")) == Counter(
        {("MRN|ALLERGIES", "bad_mrn"): 1, ("", "blank"): 1, ("M3", "separator"): 1, ("x|aspirin", "bad_mrn"): 1})


def lexicon(spark, *drugs):
    return spark.createDataFrame([(f"1\t{drug}\t77\tA,a\t\tx_y",) for drug in drugs] + [("short\tline",)], "value string")


def test_a_release_in_pieces_appends_each_name_once(spark, tmp_dir):
    target, bad = tmp_dir + "/names", tmp_dir + "/bad"
    assert rows(append_new_names(lexicon(spark, "one", "two"), target, bad)) == Counter([("one",), ("two",), ("A",), ("a",), ("",)])
    assert rows(append_new_names(lexicon(spark, "two", "three"), target, bad)) == Counter([("three",)])
    assert append_new_names(lexicon(spark, "three", "one"), target, bad).count() == 0
    assert max(rows(read_back(spark, target)).values()) == 1 and read_back(spark, target).count() == 6


def test_known_terms_keep_their_concepts(spark):
    known = spark.createDataFrame([("A", "5"), ("ONE", "6")], "term string, concept_id string")
    assert rows(expanded_dictionary(known, lexicon(spark, "One", "Two"))) == Counter(
        [("a", "5", "dictionary"), ("one", "6", "dictionary"), ("two", "77", "lexicon")])
    with pytest.raises(Exception, match="fewer than 6 cells"):
        expanded_dictionary(known, lexicon(spark, "One"), on_short="raise").collect()


VERSIONS = [("Aspirin", "1", True, "2019-01-01"), ("aspirin", "2", True, "2019-01-01"), ("aspirin", "2", False, "2019-03-01"),
            ("asa", "2", True, "2019-02-01"), ("codeine", "3", False, "2019-01-01"), ("codeine", "3", True, "2019-03-01"),
            ("opium", "4", True, "2019-01-01"), ("opium", "4", False, "2019-03-01")]


@pytest.fixture()
def versions(spark):
    return spark.createDataFrame(VERSIONS, "term string, concept_id string, active boolean, day string").select(
        "term", "concept_id", "active", F.col("day").cast("timestamp").alias("updated_at"))


def test_entries_are_coded_with_the_dictionary_of_their_day(spark, versions):
    entries = [(1, "M1", "aspirin,codeine,opium", d) for d in ("2018-12-31",)] + [
        (2, "M1", "aspirin,codeine,opium", "2019-01-01"), (3, "M1", "aspirin,codeine,opium", "2019-02-28 23:59:59"),
        (4, "M1", "aspirin,codeine,opium", "2019-03-01"), (4, "M1", "aspirin,codeine,opium", "2019-03-01"), (5, "M1", "asa", None)]
    patients = spark.createDataFrame(entries, "record_id int, mrn string, allergies string, day string").withColumn(
        "entered_at", F.col("day").cast("timestamp"))
    assert rows(code_as_of_entry(patients, versions).select("record_id", "concept_id")) == Counter(
        [(2, "1"), (2, "2"), (2, "4"), (3, "1"), (3, "2"), (3, "4"), (4, "1"), (4, "3")])


def test_recoding_touches_only_what_a_release_changes(spark, versions, tmp_dir):
    patients = spark.createDataFrame([(1, "M1", "aspirin,asa"), (2, "M2", "aspirin"), (3, "M3", "codeine,opium"), (3, "M3", "codeine,opium")],
                                     "record_id int, mrn string, allergies string")
    old, new = (release_at(versions, d) for d in ("2019-02-15T00:00:00Z", "2019-03-15T00:00:00Z"))
    target = fill_coded_table(patients, old, "2019-02-15T00:00:00Z", tmp_dir + "/coded", buckets=16)

    def codes():
        return rows(read_coded_table(spark, target).select("record_id", "concept_id", F.month("coded_under")))

    assert codes() == Counter([(1, "1", 2), (1, "2", 2), (2, "1", 2), (2, "2", 2), (3, "4", 2)])
    for _ in range(2):  # the second update changes nothing
        update_coded_table(patients, old, new, "2019-03-15T00:00:00Z", target, buckets=16)
        assert codes() == Counter([(1, "1", 2), (1, "2", 2), (2, "1", 2), (3, "3", 3)])


def test_concepts_with_the_same_terms_share_a_partition(spark, tmp_dir):
    patients = spark.createDataFrame([(1, "M1", "statin,egg")], "record_id int, mrn string, allergies string")
    release = spark.createDataFrame([("statin", str(n)) for n in range(20)] + [("egg", "e")], "term string, concept_id string")
    target = fill_coded_table(patients, release, "2019-02-15T00:00:00Z", tmp_dir + "/coded")
    statins = spark.read.parquet(target).where("concept_id != 'e'")
    assert statins.count() == 20 and statins.select("_bucket").distinct().count() == 1


def test_tables_are_compared_by_buckets(spark):
    a = spark.range(5000).select((F.col("id") % 1700).alias("_balance"), F.when(F.col("id") % 3 == 0, "x").alias("side_b"))
    b = a.where("_balance != 17").unionByName(a.limit(1)).unionByName(spark.sql("select 99999L as _balance, null as side_b"))
    want = rows(a.exceptAll(b).select(F.lit("unexpected"), "*").union(b.exceptAll(a).select(F.lit("missing"), "*")))
    assert sum(want.values()) == 5 and rows(table_diff(a, b)) == rows(compare_tables(a, b)) == want
    assert compare_tables(a, a.repartition(3)).isEmpty()


def test_violations_are_counted_while_writing(spark, tmp_dir):
    df = spark.createDataFrame([(1,), (-1,), (None,)], "n int")
    checked, seen = count_violations(df, {"positive": F.col("n") > 0, "known": F.col("n").isNotNull()})
    checked.write.parquet(tmp_dir + "/out")
    assert seen.get == {"rows": 3, "positive": 2, "known": 1} and rows(spark.read.parquet(tmp_dir + "/out")) == rows(df)
