"""Quality rules, near-duplicates and repeated passages against brute force, on rows made up here."""

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F

from termcoder.llm.quality import keep_quality, measure_quality
from termcoder.llm.repeats import remove_repeated_passages, repeated_passages
from termcoder.llm.components import connected_components
from termcoder.llm.simhash import drop_near_duplicates, fingerprint, links, near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Clashing names: columns that the operators use themselves.
SCHEMA = "doc_id bigint, text string, n_chars bigint, quality string, fingerprint int, _words int, copied int"


def made_up(seed, n, stop="the of and to in"):
    rng = random.Random(seed)
    return " ".join(rng.choice(stop.split()) if rng.random() < 0.3 else
                    "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    shared = made_up("shared", 60)
    long = made_up("long", 3000)
    return [None, "", " \n\t ", "short text", made_up(1, 200), made_up(1, 200), made_up(1, 199) + " changed",
            f"{made_up(2, 80)} {shared}\n{made_up(3, 70)}", f"{shared} {made_up(4, 90)}", f"é {made_up(5, 30)}  {shared}",
            made_up(6, 20) + " " + (made_up(7, 9) + "\n") * 5, "word " * 400, "a#b $$ %% " * 40, long, long + " end",
            made_up(8, 49), made_up(8, 50), made_up(8, 51)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, len(t or ""), "q", 1, 2, 3) for i, t in enumerate(texts)], SCHEMA)


def test_quality_counts_match_brute_force(docs, texts):
    got = {r.doc_id: r.q for r in measure_quality(docs, out="q").collect()}
    for i, text in enumerate(texts):
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(8)} \
            if len(words) < 500 else set()
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words,
                got[i].base_failed) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                                        len(lines) - len(set(lines)), len(repeated), failed), i
        assert not (failed and got[i].kept)


def test_clean_texts_stay_and_junk_goes(docs):
    kept = keep_quality(docs)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert {4, 5, 6, 7, 8, 9, 13, 14} <= ids
    assert not ids & {0, 1, 2, 3, 11, 12}


def test_stop_words_judge_only_their_own_languages(spark):
    text = made_up(9, 100, stop="się nie jest oraz")
    rows = spark.createDataFrame([(0, text, "pl"), (1, text, "en"), (2, text, "de-AT"), (3, text, None),
                                  (4, "word " * 100, "pl")], "doc_id int, text string, lang string")
    assert {r.doc_id for r in keep_quality(rows, lang="lang").collect()} == {0, 3}


def test_near_duplicate_groups_match_brute_force(docs, texts):
    prints = [fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates(docs).orderBy("doc_id").collect()
    assert [r.component_id for r in got] == group
    assert [r.fingerprint % 2 ** 64 for r in got] == prints
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(group))


@pytest.mark.parametrize("max_distance, entry_size", [(0, 64), (1, 64), (1, 2), (2, 64), (2, 5), (2, 1)])
def test_links_connect_what_brute_force_connects(spark, max_distance, entry_size):
    rng = random.Random(7)
    prints = {0, 2 ** 64 - 1, 2 ** 63, 1 << 31, 1 << 32}
    for size in (1, 3, 40, 150):
        prints.add(code := rng.getrandbits(64))
        for _ in range(size):
            code ^= sum(1 << n for n in rng.sample(range(64), rng.randint(1, 3)))
            prints.add(code)
    signed = {p: p - (p >> 63 << 64) for p in prints}
    root = {p: p for p in prints}

    def top(p):
        while root[p] != p:
            p = root[p]
        return p

    for a, b in itertools.combinations(prints, 2):
        if (a ^ b).bit_count() <= max_distance:
            root[top(a)] = top(b)
    groups = {}
    for p in prints:
        groups.setdefault(top(p), set()).add(signed[p])
    frame = spark.createDataFrame([(p,) for p in signed.values()], "fingerprint bigint")
    got = {}
    for r in connected_components(links(frame, max_distance, entry_size)).collect():
        got.setdefault(r.root, set()).add(r.node)
    assert sorted(map(sorted, got.values())) == sorted(sorted(g) for g in groups.values() if len(g) > 1)


def test_repeated_passages_match_brute_force(docs, texts):
    words = [list(WORD.finditer(t or "")) for t in texts]
    owners = {}
    for i, found in enumerate(words):
        for k in range(len(found) - 49):
            owners.setdefault(tuple(m.group() for m in found[k:k + 50]), []).append((i, k))
    expected = {}
    for places in owners.values():
        first = min(i for i, _ in places)
        for i, k in places if len({i for i, _ in places}) > 1 else ():
            expected.setdefault((i, i > first), set()).update(range(k, k + 50))
    got = {}
    for r in repeated_passages(docs).collect():
        got.setdefault((r.doc_id, r.copied), set()).update(range(r.from_word, r.to_word))
        assert texts[r.doc_id][r.from_char:r.to_char].split() == [
            m.group() for m in words[r.doc_id][r.from_word:r.to_word]]
    assert got == expected

    left = {r.doc_id: r for r in remove_repeated_passages(docs).collect()}
    for i, found in enumerate(words):
        cut = expected.get((i, True), set())
        own = [m.group() for k, m in enumerate(found) if k not in cut]
        assert (i not in left) == bool(cut and not own)
        if i in left:
            assert (left[i].text or "").split() == own and left[i].n_chars == len(left[i].text or "")


def test_empty_tables(spark):
    none = spark.createDataFrame([], SCHEMA)
    for result in (keep_quality(none), near_duplicates(none), drop_near_duplicates(none), repeated_passages(none),
                   remove_repeated_passages(none)):
        assert result.count() == 0


def test_many_copies_and_one_bit_neighbours_form_one_group(spark):
    rows = spark.range(500).select(F.col("id").alias("doc_id"), F.lit("one text many times over").alias("text"))
    assert {r.component_id for r in near_duplicates(rows).collect()} == {0}
