"""Coding of every item against a plain search, and the research extract.

Patients, drugs and codes in hand-written rows are made up for the tests.
"""

import hashlib
import hmac
import os
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from termcoder.plans import inputs
from termcoder.plans.items import code_every_allergy_item_from_dir, code_items
from termcoder.plans.lexicon import lexicon_variant_map

BLANKS = " \t\r\n"


def lower(text):
    return "".join({"İ": "i", "Σ": "σ"}.get(c, c.lower()) for c in text)


def distance(a, b, limit=2):
    if abs(len(a) - len(b)) > limit:
        return limit + 1
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        if min(new) > limit:
            return limit + 1
        row = new
    return row[-1]


def searched_items(patients, dictionary, variants):
    """Method and concepts of each item, found by trying every term."""
    exact, trimmed, drugs = defaultdict(set), defaultdict(set), defaultdict(set)
    for term, concept in dictionary:
        if term is not None and concept is not None:
            exact[lower(term)].add(concept)
            trimmed[lower(term).strip(BLANKS)].add(concept)
    trimmed.pop("", None)
    for variant, drug in variants:
        drugs[variant.strip(BLANKS)] |= trimmed.get(drug.strip(BLANKS), set())
    seen = {}

    def code(piece):
        if piece in exact:
            return "exact", exact[piece]
        text = piece.strip(BLANKS)
        if text.endswith(")") and "(" in text:
            text = text[:text.rindex("(")].strip(BLANKS)
        if text in trimmed:
            return "cleaned", trimmed[text]
        if text and drugs.get(text):
            return "lexicon", drugs[text]
        if len(text) >= 4:
            near = sorted((d, t) for t in trimmed if (d := distance(text, t)) <= 2)
            if near and (len(near) == 1 or near[0][0] < near[1][0]):
                return "nearest", trimmed[near[0][1]]
        return "none", set()

    out = Counter()
    for record, mrn, allergies in set(patients):
        if mrn is not None and allergies is not None:
            for position, piece in enumerate(lower(allergies).split(","), 1):
                if piece not in seen:
                    seen[piece] = code(piece)
                method, concepts = seen[piece]
                out[record, mrn, position, method, tuple(sorted(concepts))] += 1
    return out


def rows(df):
    return Counter(tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in df.collect())


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_items_equal_a_search_through_all_terms(spark, data_root, name):
    folder = os.path.join(data_root, name)
    if not os.path.isdir(folder):
        pytest.skip(f"{name} is not among the test data")
    patients = inputs.patients(spark, folder, ("record_id", "mrn", "allergies")).collect()
    variants = lexicon_variant_map(inputs.lexicon(spark, folder)).collect()
    want = searched_items([tuple(r) for r in patients], inputs.dictionary(spark, folder).collect(), variants)
    got = rows(code_every_allergy_item_from_dir(spark, folder))
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])


def test_items_take_the_first_method_that_finds_terms(spark):
    patients = [(1, "M1", "Aspirin, aspirin (rash),asprin,ASA ,codeinne,(x),,cod) (,abcx"), (2, None, "aspirin"), (3, "M2", None)]
    dictionary = [("aspirin", "2"), ("ASPIRIN", "1"), ("codeine ", "3"), ("abca", "4"), ("abcb", "5"), (None, "6"), (" ", "7")]
    lines = [("1\taspirin\t\tasprin\tasa\t",)]
    args = (spark.createDataFrame(patients, "record_id bigint, mrn string, allergies string"),
            spark.createDataFrame(dictionary, "term string, concept_id string"), spark.createDataFrame(lines, "value string"))
    got = {r.position: (r.method, r.concept_ids) for r in code_items(*args).collect()}
    both = ["1", "2"]
    assert got == {1: ("exact", both), 2: ("cleaned", both), 3: ("lexicon", both), 4: ("lexicon", both), 5: ("nearest", ["3"]),
                   6: ("none", []), 7: ("none", []), 8: ("none", []), 9: ("none", [])}
    assert code_items(args[0].limit(0), *args[1:]).count() == 0
    assert {r.method for r in code_items(args[0], args[1].limit(0), args[2]).collect()} == {"none"}
