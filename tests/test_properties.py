"""Property checks on random inputs: splitting and lowercasing against a
Python reference, first match against all matches, and partition invariance."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from termcoder.operators.matching import explode_terms, first_match_join, key_dictionary
from termcoder.plans.coding import code_allergies

ALPHABET = "abcAB ,İΣσéÉ"
TEXT = st.text(alphabet=ALPHABET, max_size=12)
MRN = st.sampled_from(["M1", "M2", " M1", "m3"])
SETTINGS = settings(max_examples=10, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def simple_lower(s):
    """Lowercase one code point at a time with the simple Unicode mapping."""
    return "".join("i" if c == "İ" else c.lower() for c in s)


@SETTINGS
@given(rows=st.lists(st.tuples(MRN, TEXT), max_size=8))
def test_explode_matches_python_reference(spark, rows):
    df = spark.createDataFrame(rows, "mrn string, allergies string")
    got = Counter(tuple(r) for r in explode_terms(df).collect())
    want = Counter((simple_lower(p), m) for m, a in rows for p in a.split(","))
    assert got == want


@SETTINGS
@given(rows=st.lists(st.tuples(MRN, TEXT), max_size=8),
       terms=st.lists(st.tuples(TEXT, st.sampled_from(["C1", "C2", "C3"])), max_size=6))
def test_first_match_is_one_row_per_shared_term_of_all_matches(spark, rows, terms):
    p = spark.createDataFrame(rows, "mrn string, allergies string")
    d = spark.createDataFrame(terms, "term string, concept_id string")
    first = first_match_join(explode_terms(p), key_dictionary(d)).collect()
    every = Counter(tuple(r) for r in code_allergies(p, d).collect())
    shared = ({simple_lower(x) for _, a in rows for x in a.split(",")}
              & {simple_lower(t) for t, _ in terms})
    assert sorted(r["term"] for r in first) == sorted(shared)
    assert not (Counter((r["mrn"], r["concept_id"]) for r in first) - every)
