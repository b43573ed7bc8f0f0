"""Drug classes: one term of very many concepts must not multiply the rows that are shuffled.

All drugs, codes and patients are made up for the tests.
"""

import re
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from termcoder.operators import checks
from termcoder.plans import approx, coding, mining, reports

TERMS = [("statin", f"S{i}") for i in range(9)] + [("sim", "S1"), ("ator", "S2"), ("iron", "I1"), ("iron", "I2"), ("zinc", "Z")]
LISTS = ["statin", "statin,iron", "Statin,sim,zinc", "sim,ator", "iron,zinc,statin", "zinc", "ator,iron", "none", "iron,iron"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("classes"))
    spark.createDataFrame(TERMS, "term string, concept_id string").write.parquet(f"{path}/term_dictionary.parquet")
    rows = spark.createDataFrame([(i, f"M{i % 4}", text) for i, text in enumerate(LISTS)],
                                 "record_id bigint, mrn string, allergies string")
    rows.withColumn("entered_at", F.timestamp_seconds("record_id")).write.parquet(f"{path}/uncoded_allergies.parquet")
    return path


def concept_sets():
    return [s for text in LISTS if (s := {c for t, c in TERMS if t in text.lower().split(",")})]


def test_itemsets_pairs_and_rules_hold_every_concept_of_a_class(spark, folder):
    sets = concept_sets()
    counts = Counter(c for s in sets for n in (1, 2, 3) for c in combinations(sorted(s), n))
    want = {c: n for c, n in counts.items() if n >= 2}
    got = mining.frequent_concept_sets_from_dir(spark, folder).collect()
    assert len(got) == len(want) and {tuple(r["items"]): r["entries"] for r in got} == want
    pairs = mining.concept_cooccurrence_pairs_from_dir(spark, folder).collect()
    assert sorted(map(tuple, pairs)) == sorted((*c, n) for c, n in want.items() if len(c) == 2)
    rules = {}
    for items, n in want.items():
        for c in items if len(items) > 1 else ():
            antecedent = tuple(x for x in items if x != c)
            if n / want[antecedent] >= 0.3:
                rules[antecedent, c] = (n, n / want[antecedent], n / want[antecedent] / (want[c,] / len(sets)))
    got = mining.concept_association_rules_from_dir(spark, folder).collect()
    assert len(got) == len(rules)
    for r in got:
        assert tuple(r)[2:] == pytest.approx(rules[tuple(r["antecedent"]), r["consequent"]])


def test_one_concept_stands_for_those_with_the_same_terms(spark, folder):
    sets, _ = mining._sets_from_dir(spark, folder)
    assert sets.where("record_id = 0").first()["items"] == ["S0", "S1", "S2"]


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_samples_are_cut_for_each_term_before_coding(spark, folder):
    sample = approx.sample_coded_rows_per_concept_from_dir(spark, folder)
    assert sample.count() == sum(text.lower().split(",").count(t) for text in LISTS for t, _ in TERMS)
    assert "WindowGroupLimit [term" in plan_of(sample)


def test_pieces_are_counted_before_coding(spark, folder):
    found = reports.patients_with_concept_from_dir(spark, folder)
    assert {r["mrn"] for r in found.collect()} == {
        f"M{i % 4}" for i, text in enumerate(LISTS) if {"statin", "sim"} & set(text.lower().split(","))}
    assert not re.search(r"keys=\[mrn#\d+, concept_id", plan_of(found))


def test_trimming_codes_patients_only_with_what_differs(spark, monkeypatch):
    compared = []

    def table_diff(actual, expected):
        compared.append((actual.count(), expected.count()))
        return checks.table_diff(actual, expected)

    monkeypatch.setattr(coding, "table_diff", table_diff)
    # M1 loses a code for " iron" and gains the same for "zinc ", so nothing changes
    patients = spark.createDataFrame([("M1", " iron,zinc "), ("M2", "statin"), ("M2", "statin, Statin")],
                                     "mrn string, allergies string")
    dictionary = spark.createDataFrame([*TERMS, (" iron", "Z"), ("iron ", "I1")], "term string, concept_id string")
    want = Counter({("missing", "M1", "I1"): 2, ("missing", "M1", "I2"): 1, ("missing", "M1", "Z"): 1})
    want.update(("missing", "M2", f"S{i}") for i in range(9))
    assert Counter(map(tuple, coding.trimming_changes(patients, dictionary).collect())) == want
    assert sum(compared[-1]) < 20


def test_pairs_are_counted_as_rows_of_two_columns(spark):
    sets = spark.createDataFrame([(1, list("abc")), (2, list("abd")), (3, list("b"))], "record_id bigint, items array<string>")
    pairs = mining.cooccurring_pairs(sets, 1)
    assert sorted(map(tuple, pairs.collect())) == [("a", "b", 2), ("a", "c", 1), ("a", "d", 1), ("b", "c", 1), ("b", "d", 1)]
    # arrays as keys are built and compared far more slowly
    assert not re.search(r"HashAggregate\(keys=\[p#", plan_of(pairs))


def test_pairs_of_frequent_concepts_use_every_task(spark, monkeypatch):
    tasks = []

    def pairs_of(sets, *keep, real=mining._pairs_of):
        tasks.append(sets.rdd.getNumPartitions())
        return real(sets, *keep)

    monkeypatch.setattr(mining, "_pairs_of", pairs_of)
    sets = spark.createDataFrame([(i, list("abc")) for i in range(4)], "record_id bigint, items array<string>")
    assert mining.frequent_itemsets(sets, 2).count() == 7
    assert tasks == [int(spark.conf.get("spark.sql.shuffle.partitions"))]


def entries(spark, *lists):
    """One patient's lists of allergies, a day apart."""
    return spark.createDataFrame([(i, "M1", text, "ehr") for i, text in enumerate(lists)],
                                 "record_id bigint, mrn string, allergies string, source_system string").withColumns(
        {"entered_at": F.timestamp_seconds(F.col("record_id") * 86400), "loaded_at": F.timestamp_seconds(F.col("record_id") * 86400)})


@pytest.fixture(scope="module")
def keyed(spark):
    return spark.createDataFrame(TERMS, "term string, concept_id string")
