"""Queries without exact SQL: sketches within their bounds, clusters and fuzzy
matches against brute force."""

import math
import os
import random
from collections import Counter, defaultdict

import duckdb
import pytest

from termcoder.plans import approx, fuzzy, graph

PIECES_SQL = """SELECT lower(unnest(string_split(allergies, ','))) AS term, mrn, record_id
FROM uncoded_allergies WHERE mrn IS NOT NULL AND allergies IS NOT NULL"""


def duck(data_dir):
    con = duckdb.connect()
    for t in ["uncoded_allergies", "term_dictionary"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    return con


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def mid_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{request.param} not present")
    return path


def test_distinct_patients_estimate_within_bound(spark, mid_dir):
    exact = dict(duck(mid_dir).sql(f"""WITH p AS ({PIECES_SQL}),
        k AS (SELECT lower(term) AS term, concept_id FROM term_dictionary
              WHERE term IS NOT NULL AND concept_id IS NOT NULL)
        SELECT concept_id, count(DISTINCT mrn) FROM p JOIN k USING (term) GROUP BY 1""").fetchall())
    got = {r[0]: r[1] for r in approx.approx_distinct_patients_per_concept_from_dir(spark, mid_dir).collect()}
    assert set(got) == set(exact)
    for c, n in exact.items():
        assert abs(got[c] - n) <= max(0.1 * n, 2), (c, n, got[c])


def test_heavy_hitters_within_bounds(spark, mid_dir):
    counts = Counter(dict(duck(mid_dir).sql(f"SELECT term, count(*) FROM ({PIECES_SQL}) p GROUP BY 1").fetchall()))
    n = sum(counts.values())
    got = {r[0]: r[1] for r in approx.approx_heavy_hitter_terms_from_dir(spark, mid_dir).collect()}
    for t, f in counts.items():
        if f >= 0.01 * n:
            assert t in got
        if f < 0.005 * n:
            assert t not in got
    for t, est in got.items():
        assert abs(est - counts[t]) <= 0.001 * n


def test_quantiles_occur_and_rank_near(spark, mid_dir):
    lengths = sorted(r[0] for r in duck(mid_dir).sql(
        "SELECT len(string_split(allergies, ',')) FROM uncoded_allergies "
        "WHERE mrn IS NOT NULL AND allergies IS NOT NULL").fetchall())
    n = len(lengths)
    for q, v in approx.approx_list_length_quantiles_from_dir(spark, mid_dir).collect():
        assert v in lengths
        below = sum(1 for x in lengths if x < v)
        upto = sum(1 for x in lengths if x <= v)
        assert below - 0.001 * n <= q * n <= upto + 0.001 * n


def test_sample_is_sub_bag_with_min_twenty(spark, small_dir):
    coded = Counter(duck(small_dir).sql(f"""WITH p AS ({PIECES_SQL}),
        k AS (SELECT lower(term) AS term, concept_id FROM term_dictionary
              WHERE term IS NOT NULL AND concept_id IS NOT NULL)
        SELECT concept_id, mrn FROM p JOIN k USING (term)""").fetchall())
    first = Counter(tuple(r) for r in approx.sample_coded_rows_per_concept_from_dir(spark, small_dir).collect())
    again = Counter(tuple(r) for r in approx.sample_coded_rows_per_concept_from_dir(spark, small_dir).collect())
    assert first == again
    assert not (first - coded)
    per = Counter()
    for (c, _), k in coded.items():
        per[c] += k
    got_per = Counter()
    for (c, _), k in first.items():
        got_per[c] += k
    assert got_per == Counter({c: min(k, 20) for c, k in per.items()})


def test_synonym_clusters_match_union_find(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.01")
    rows = duck(data_dir).sql("""SELECT lower(term), concept_id FROM term_dictionary
                                 WHERE term IS NOT NULL AND concept_id IS NOT NULL""").fetchall()
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for t, c in rows:
        a, b = find(("t", t)), find(("c", c))
        if a != b:
            parent[a] = b
    members = defaultdict(set)
    for t, _ in rows:
        members[find(("t", t))].add(t)
    want = {}
    for terms in members.values():
        for t in terms:
            want[t] = (min(terms), len(terms))
    got = {r[0]: (r[1], r[2]) for r in graph.synonym_clusters_from_dir(spark, data_dir).collect()}
    assert got == want


def levenshtein(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_fuzzy_matches_equal_brute_force(spark, small_dir):
    con = duck(small_dir)
    keyed = con.sql("""SELECT lower(term), concept_id FROM term_dictionary
                       WHERE term IS NOT NULL AND concept_id IS NOT NULL""").fetchall()
    known = {t for t, _ in keyed}
    pieces = {r[0] for r in con.sql(f"SELECT DISTINCT term FROM ({PIECES_SQL}) p").fetchall()}
    want = set()
    for u in pieces:
        if u in known or len(u) < 4:
            continue
        dists = {t: levenshtein(u, t) for t in known if abs(len(t) - len(u)) <= 2}
        best = min(dists.values(), default=math.inf)
        if best <= 2:
            for t, c in keyed:
                if dists.get(t) == best:
                    want.add((u, t, c, best))
    got = {tuple(r) for r in fuzzy.fuzzy_match_unmatched_terms_from_dir(spark, small_dir).collect()}
    assert got == want


@pytest.mark.parametrize("k", [1, 2])
def test_candidates_hold_all_near_terms_and_few_others(spark, k):
    rng = random.Random(k)
    terms = sorted({"".join(rng.choices("abcdefgé😀", k=rng.randint(1, 12))) for _ in range(400)} | {"abab", "aaaa", "aaaaaaaa"})
    # near spellings, made up here: one or two letters of a term lost, added or replaced
    asked = {t[:i] + rng.choice(["", "x", "ab"]) + t[i + 1:] for t in terms for i in (0, len(t) // 2, len(t) - 1)}
    asked = sorted(t for t in asked if len(t) >= 4)
    got = {tuple(r) for r in fuzzy.candidate_pairs(
        spark.createDataFrame([(t,) for t in asked], "term string"),
        spark.createDataFrame([(t,) for t in terms], "dict_term string"), k).collect()}
    near = {(a, b) for a in asked for b in terms if abs(len(a) - len(b)) <= k and levenshtein(a, b) <= k}
    assert near <= got
    short = [(a, b) for a, b in got if len(a) <= 5]
    assert len(short) <= 0.15 * sum(len(a) <= 5 for a in asked) * len(terms)


def test_review_queue_combines_its_parts(spark, small_dir):
    from termcoder.plans import inputs, lexicon, reports

    queue = fuzzy.unmatched_term_review_queue_from_dir(spark, small_dir).collect()
    um = {r["term"]: (r["pieces"], r["patients"])
          for r in reports.unmatched_allergy_terms_from_dir(spark, small_dir).collect()}
    assert {r["term"]: (r["pieces"], r["patients"]) for r in queue} == um
    near = {}
    for r in fuzzy.fuzzy_match_unmatched_terms_from_dir(spark, small_dir).collect():
        near.setdefault(r["term"], set()).add((r["distance"], r["dict_term"], r["concept_id"]))
    variants = {}
    for r in lexicon.lexicon_variant_map(inputs.lexicon(spark, small_dir)).collect():
        variants.setdefault(r["variant"], set()).add(r["drug_name"])
    for r in queue:
        assert {tuple(s) for s in r["suggestions"]} == near.get(r["term"], set())
        assert set(r["lexicon_drugs"]) == variants.get(r["term"], set())
    patients = [r["patients"] for r in queue]
    assert patients == sorted(patients, reverse=True)


def test_misspelling_evaluation_equals_brute_force(spark):
    # Made-up drugs and misspellings, short ones and ties among them.
    known = ["codeine", "codeina", "iron", "ir", "morphine", "heparin", "σalt"]
    lines = [("morphine", "morfine,morphin,codeine,,xxxx"), ("codeine", "codeinn,codein,CODEN"), ("iron", "irn,i,iroon"),
             ("heparin", "hepzzrin,heparin"), ("unknown", "unknwn"), ("ΣALT", "σlt")]
    dictionary = spark.createDataFrame([(t.upper(), "C1") for t in known] + [(None, "C2"), ("morfine", None)],
                                       "term string, concept_id string")
    lexicon = spark.createDataFrame([(f"{i}\t{d}\t\t{m}\t\t",) for i, (d, m) in enumerate(lines)]
                                    + [("short\tline",), (None,)], "value string")
    want = {}
    for drug, cell in lines:
        for m in {x.lower() for x in cell.split(",")} - {""} - set(known):
            if drug.lower() not in known:
                continue
            distances = {t: levenshtein(m, t) for t in known}
            best = min(distances.values())
            nearest = [t for t in known if distances[t] == best]
            for k in (1, 2):
                row = want.setdefault((k, len(m)), [0, 0, 0])
                row[0] += 1
                row[1] += best <= k
                row[2] += best <= k and nearest == [drug.lower()]
    got = {(r["max_distance"], r["length"]): r for r in fuzzy.evaluate_misspellings(lexicon, dictionary).collect()}
    assert {k: [r["pairs"], r["suggested"], r["correct"]] for k, r in got.items()} == want
    for r in got.values():
        assert r["precision"] == (r["correct"] / r["suggested"] if r["suggested"] else None)
        assert r["recall"] == r["correct"] / r["pairs"]
