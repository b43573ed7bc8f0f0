"""Mentions in running text, pages of postings and windows over blocks, against plain Python.

All notes, terms and codes are made up for the tests.
"""

import random
import re
from collections import defaultdict

import pytest
from termcoder.operators.mentions import TermIndex, find_mentions, longest_only
from termcoder.plans.notes import annotate_notes, index_words


def part_of_word(char):
    return ord(char) > 127 or char.isalnum()


def plain_mentions(text, terms):
    spans = [(i, i + len(t)) for t in set(terms) if t for i in range(len(text) - len(t) + 1)
             if text.startswith(t, i) and not (i and part_of_word(text[i - 1]))
             and not (i + len(t) < len(text) and part_of_word(text[i + len(t)]))]
    return sorted(s for s in spans if not any(o != s and o[0] <= s[0] and s[1] <= o[1] for o in spans))


def test_mentions_match_trying_every_place():
    rng = random.Random(5)
    for _ in range(400):
        terms = ["".join(rng.choice("ab é-+( ") for _ in range(rng.randint(1, 7))).strip() for _ in range(12)]
        text = "".join(rng.choice("aab é-+(,") for _ in range(rng.randint(0, 60)))
        assert list(longest_only(TermIndex(terms).find(text))) == plain_mentions(text, terms), (text, terms)


NOTE = "Rash after Sulfa drugs; banana ok. ANA-positive, penicillin g benzathine, penicillin\tG. " * 3000 + "É codéine ana"
TERMS = [("sulfa", "1"), ("Sulfa drugs", "2"), ("drugs; banana", "3"), ("ana", "4"), ("ANA", "5"), (" Penicillin G ", "6"),
         ("penicillin g benzathine", "7"), ("codéine", "8"), ("code", "9"), ("", "10"), (" ", "11"), (None, "12"), ("x", None)]


@pytest.mark.parametrize("terms_per_pass", [2, 500_000])
def test_long_notes_are_annotated(spark, terms_per_pass, monkeypatch):
    monkeypatch.setattr(find_mentions, "__defaults__", ((), terms_per_pass))
    rows = [(1, "M1", NOTE), (1, "M1", NOTE), (2, None, "ana"), (3, "M3", None), (4, "M4", ""), (5, "bad", "İ,ana,banana,(ANA)")]
    found = annotate_notes(spark.createDataFrame(rows, "record_id bigint, mrn string, allergies string"),
                           spark.createDataFrame(TERMS, "term string, concept_id string")).collect()
    concepts = defaultdict(set)
    for term, concept in TERMS:
        if term and term.strip() and concept:
            concepts[term.strip().lower()].add(concept)
    want = set()
    for record, mrn, text in {r for r in rows if r[1] and r[2]}:
        text = text.replace("İ", "i").lower()
        spans = [hit.span() for term in concepts for hit in re.finditer(re.escape(term), text)]
        spans = [(a, b) for a, b in spans if not (a and part_of_word(text[a - 1])) and not part_of_word(text[b:b + 1] or " ")]
        want |= {(record, mrn, a + 1, text[a:b], c) for a, b in longest_only(spans) for c in concepts[text[a:b]]}
    assert len(found) == len(want) and {tuple(r) for r in found} == want


def test_word_index_has_every_entry_in_full_pages(spark):
    rng = random.Random(6)
    rows = [(i, " ".join(["Aspirin", rng.choice(["é-x", "b,C", "(c)"])] * 2)) for i in rng.sample(range(-5000, 5000), 700)]
    rows += rows[:50] + [(9999, None), (9998, "")]
    index = index_words(spark.createDataFrame(rows, "record_id bigint, allergies string"), page_size=64).collect()
    want = defaultdict(set)
    for record, text in rows:
        for word in re.findall(r"[^\x00-/:-@\[-`{-\x7f]+", (text or "").lower()):
            want[word].add(record)
    assert {(r.word, r.page): (r.record_ids, r.entries) for r in index} == {
        (w, at // 64 + 1): (sorted(ids)[at:at + 64], len(ids)) for w, ids in want.items() for at in range(0, len(ids), 64)}
