"""Exact duplicates, the dataset manifest and the conversation trie against plain Python.

All texts, turns and ids here are made up for the tests.
"""

import hashlib
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from termcoder.llm import exact, manifest, prefixes


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


# -- exact duplicates ---------------------------------------------------------

def duplicates(rows):
    groups = defaultdict(list)
    for key, text in rows:
        groups[text or ""].append(key)
    return {(k, max(keys), len(keys), k == max(keys), sha(t)) for t, keys in groups.items() for k in keys}


@pytest.mark.parametrize("tracked", [10, 10_000])
def test_duplicates_match_grouping(spark, tracked):
    rng = random.Random(1)
    texts = ["", None, " ", "é", "é", "A", "a", "\n", "x" * 300_000]
    rows = [(i, "everywhere" if i % 3 == 0 else rng.choice(texts + [f"text {rng.randrange(400)}"] * 9)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(7).withColumn("top", F.lit(1)).withColumn(
        "digest", F.lit("clash"))
    found = exact.exact_duplicates(docs, tracked=tracked).collect()
    assert len(found) == len(rows) and {tuple(r) for r in found} == duplicates(rows)


def test_frequent_digests_are_found(spark):
    rows = spark.range(40_000).select("id", F.when(F.col("id") % 4 == 0, "hot").otherwise(F.col("id").cast("string")).alias("digest"))
    assert [tuple(r) for r in exact.frequent_groups(rows, 1000).collect()] == [("hot", 39_996, 10_000)]


def test_repeated_rows_and_missing_ids(spark):
    rows = [(1, "a"), (5, "a"), (5, "a"), (None, "a"), (None, "b"), (None, "b")]
    found = exact.exact_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in found) == Counter(
        [(1, 5, 4, False), (5, 5, 4, True), (5, 5, 4, False), (None, 5, 4, False), (None, None, 2, True), (None, None, 2, False)])
    assert exact.exact_duplicates(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0


# -- manifest -----------------------------------------------------------------

def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def fold_up(nodes, fanout):
    """Root of a list of digests, and the siblings (left, right) of each on the way up."""
    paths, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, at in enumerate(places):
            first = at // fanout * fanout
            paths[i].append(("".join(nodes[first:at]), "".join(nodes[at + 1:first + fanout])))
        nodes = [sha("".join(nodes[i:i + fanout])) for i in range(0, len(nodes), fanout)]
        places = [at // fanout for at in places]
    return nodes[0], paths


def plain_manifest(rows, fanout, received):
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: fold_up([leaf(r) for r in sorted(groups[g])], fanout) for g in names}
    root, tops = fold_up([trees[g][0] for g in names], fanout)
    out = {}
    for g, top in zip(names, tops):
        for row, path in zip(sorted(groups[g]), trees[g][1]):
            digest = leaf((*row[:4], received(row)))
            for left, right in path + top:
                digest = sha(left + digest + right)
            out[row[0]] = (leaf(row), trees[g][0], root, sha("".join(a + b for a, b in path + top)), digest, digest == root)
    return out


@pytest.mark.parametrize("fanout", [2, 16])
def test_manifest_matches_a_plain_tree(spark, fanout):
    rng = random.Random(2)
    sizes = {None: 1, "": 2, "b": 17, "B": 16, "é": 33, "hot": 300} | {f"s{i}": 1 for i in range(14)}
    ids = iter(rng.sample(range(-1000, 100_000), sum(sizes.values())))
    rows = [(next(ids), g, rng.choice(["en", None]), rng.choice([None, 5]), rng.choice([None, "", "Aé", "b\n", "C" * 5000]))
            for g, n in sizes.items() for _ in range(n)]
    docs = spark.createDataFrame(rows, "doc_id bigint, source string, lang string, n_chars bigint, text string")
    docs = docs.repartition(5).withColumn("tree", F.lit("clash")).withColumn("arrived", F.lower("text"))
    found = manifest.merkle_manifest(docs, received={"text": "arrived"}, fanout=fanout).drop("path").collect()
    assert len(found) == len(rows)
    assert {r[0]: tuple(r[1:]) for r in found} == plain_manifest(rows, fanout, lambda r: r[4] and r[4].lower())
    assert {r.verified for r in found} == {True, False}


def test_manifest_of_one_row_and_of_none(spark):
    schema = "doc_id bigint, source string, lang string, n_chars bigint, text string"
    only, = manifest.merkle_manifest(spark.createDataFrame([(1, "a", "en", 1, "x")], schema)).collect()
    assert only.leaf == only.subroot == only.root == only.folded_root == leaf((1, "a", "en", 1, "x"))
    assert only.path == [] and only.proof_sha256 == sha("") and only.verified
    assert manifest.merkle_manifest(spark.createDataFrame([], schema)).count() == 0


# -- conversation trie --------------------------------------------------------

def plain_trie(turns, forks):
    stored = defaultdict(list)
    for conv, turn, role, text in turns:
        stored[conv].append((turn is not None, turn or 0, role or "", text or ""))
    stored = {c: [t[2:] for t in sorted(rows)] for c, rows in stored.items()}
    rebuilt = {c: stored.get(forks[c][0], [])[:forks[c][1]] + rows[forks[c][1]:] if c in forks else rows
               for c, rows in stored.items()}
    members = defaultdict(list)
    for c, rows in rebuilt.items():
        for d in range(len(rows) + 1):
            members[tuple(rows[:d])].append(c)
    out = {}
    for node, convs in members.items():
        subtree = [n for n in members if n[:len(node)] == node]
        inner = {n[:-1] for n in members if n}
        ends = sorted(c for c in convs if len(rebuilt[c]) == len(node))
        out[min(convs), len(node)] = (
            min(members[node[:-1]]) if node else None, len(convs), sum(len(n) == len(node) + 1 for n in subtree),
            sum(n not in inner for n in subtree), sum((len(members[n]) - 1) * len(n[-1][1]) for n in subtree if n),
            sha(",".join(map(str, ends))))
    return out


def trie(spark, turns, forks):
    turns = spark.createDataFrame(turns, "conv_id bigint, turn bigint, role string, text string").withColumn("node", F.lit(1))
    forks = spark.createDataFrame([(c, b, h) for c, (b, h) in forks.items()], "conv bigint, base bigint, head bigint")
    rows = prefixes.prefix_trie(turns.repartition(6), forks).drop("node", "turn_sha256").collect()
    found = {(r.conv_id, r.depth): tuple(r[2:]) for r in rows}
    assert len(found) == len(rows)
    return found


def test_trie_matches_rebuilt_conversations(spark):
    rng = random.Random(3)
    turns = [(c, rng.choice([None, t, t]), rng.choice(["user", "assistant", None]), rng.choice(["hi", "ho", "", None, "é" * 9]))
             for c in range(120) for t in range(rng.choice([1, 2, 3, 7]))]
    turns += [(c, t, "user", f"same {t}") for c in range(5000, 5060) for t in range(3)] + turns[:20]
    turns += [(7000, t, "user", "long") for t in range(300)]
    forks = {c: (c - c % 10 if c % 7 else 999_999, c % 6) for c in range(100)}
    assert trie(spark, turns, forks) == plain_trie(turns, forks)
    assert trie(spark, turns, {}) == plain_trie(turns, {})


def test_trie_of_turnless_forks_and_of_nothing(spark):
    turns, forks = [(1, 0, "user", "a"), (2, 0, "user", "b")], {1: (77, 3), 2: (77, 1)}
    assert trie(spark, turns, forks) == {(1, 0): (None, 2, 0, 1, 0, sha("1,2"))} == plain_trie(turns, forks)
    assert trie(spark, [], {}) == {}
    assert trie(spark, [(None, 0, "user", "a")], {}) == {}


def test_trie_fails_if_fingerprints_collide(spark, monkeypatch):
    monkeypatch.setattr(prefixes, "_bytes", lambda number: (number % 7).to_bytes(16, "big"))
    turns = [(c, 0, "user", f"text {c}") for c in range(40)]
    with pytest.raises(Exception, match="one fingerprint"):
        trie(spark, turns, {})
