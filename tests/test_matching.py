"""Splitting, lowercasing and the three ways of matching terms to a dictionary."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from termcoder.functions.text import lower_simple
from termcoder.operators.matching import (all_matches_join, cogroup_by_key, explode_terms,
                                          first_match_join, key_dictionary)
from termcoder.plans.coding import code_allergies

# Patient rows and dictionary entries below are made up for the test.
DICTIONARY = [("PENICILLIN", "C1"), ("Aspirin", "C2"), ("codeine", "C3"), ("Codeine", "C4"),
              ("ibuprofen", "C5"), ("tylenol", "C6"), ("acetaminophen", "C6"), ("warfarin", "C7")]
PATIENTS = [("M0000001", "Penicillin,Aspirin"), ("M0000002", "penicillin"),
            ("M0000003", "codeine, aspirin"), ("M0000004", "ibuprofen,ibuprofen,"),
            ("M0000005", "asprin"), ("M0000006", ""), ("M0000007", "Tylenol,acetaminophen"),
            ("M0000008", None), (None, "warfarin"), (None, None)]


@pytest.fixture()
def frames(spark):
    p = spark.createDataFrame(PATIENTS, "mrn string, allergies string")
    d = spark.createDataFrame(DICTIONARY, "term string, concept_id string")
    return p, d


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_explode_keeps_empty_and_untrimmed_pieces(frames):
    p, _ = frames
    terms = explode_terms(p)
    assert terms.count() == 12
    got = rows(terms.where(F.col("mrn").isin("M0000003", "M0000004", "M0000006")))
    assert got == Counter({("codeine", "M0000003"): 1, (" aspirin", "M0000003"): 1,
                           ("ibuprofen", "M0000004"): 2, ("", "M0000004"): 1, ("", "M0000006"): 1})


def test_cogroup_groups_and_empty_sides(frames):
    p, d = frames
    groups = cogroup_by_key(explode_terms(p), key_dictionary(d))
    assert groups.count() == 10
    by_term = {r["term"]: (r["mrns"], r["concept_ids"]) for r in groups.collect()}
    assert by_term["penicillin"] == (["M0000001", "M0000002"], ["C1"])
    assert by_term["codeine"] == (["M0000003"], ["C3", "C4"])
    assert by_term["asprin"] == (["M0000005"], [])
    assert by_term["warfarin"] == ([], ["C7"])


def test_first_match_is_one_row_per_shared_term(frames):
    p, d = frames
    first = first_match_join(explode_terms(p), key_dictionary(d))
    assert first.count() == 6
    assert rows(first.select("mrn", "concept_id")) == Counter({
        ("M0000001", "C1"): 1, ("M0000001", "C2"): 1, ("M0000003", "C3"): 1,
        ("M0000004", "C5"): 1, ("M0000007", "C6"): 2})


def test_all_matches_multiplies_repeats_and_synonyms(frames):
    p, d = frames
    coded = code_allergies(p, d)
    assert rows(coded) == Counter({
        ("M0000001", "C1"): 1, ("M0000001", "C2"): 1, ("M0000002", "C1"): 1,
        ("M0000003", "C3"): 1, ("M0000003", "C4"): 1, ("M0000004", "C5"): 2,
        ("M0000007", "C6"): 2})


def test_first_match_is_sub_bag_of_all_matches(frames):
    p, d = frames
    first = rows(code_allergies(p, d, match="first").select("mrn", "concept_id"))
    every = rows(code_allergies(p, d))
    assert not (first - every)


def test_trimmed_coding_recovers_padded_pieces(frames):
    p, d = frames
    coded = rows(code_allergies(p, d, trim=True))
    assert coded[("M0000003", "C2")] == 1
    assert ("M0000006", "C1") not in coded


def test_lowercasing_is_one_code_point_per_code_point(spark):
    df = spark.createDataFrame([("İ ΟΔΟΣ É",), ("AΣ",)], "t string")
    got = [r[0] for r in df.select(lower_simple("t")).collect()]
    assert got == ["i οδοσ é", "aσ"]


def test_key_dictionary_does_not_deduplicate(spark):
    d = spark.createDataFrame([("A", "1"), ("a", "1"), ("a", None), (None, "2"), (" a,b ", "3")],
                              "term string, concept_id string")
    assert rows(key_dictionary(d)) == Counter({("a", "1"): 2, (" a,b ", "3"): 1})


def test_all_matches_join_on_keyed_frames(frames):
    p, d = frames
    joined = all_matches_join(explode_terms(p), key_dictionary(d))
    assert joined.count() == 9
