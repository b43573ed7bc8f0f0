"""Suggest dictionary terms for uncoded allergy terms within a small edit distance.

Comparing every uncoded term with every dictionary term is quadratic. The
candidates here come from an exact blocking rule instead (partition-based
filtering): split an uncoded term of length m into ``k + 1`` consecutive
segments. If its edit distance to a dictionary term is at most ``k``, at
most ``k`` segments are touched by edits, so one segment appears unchanged
in the dictionary term. If it is shifted by d positions, the edits before
it number at least |d| and those after it at least |(l - m) - d|, so only
shifts with |d| + |l - m - d| <= k are possible. Each uncoded term emits
``k + 1`` (length, segment number, text) keys, and each dictionary term of
length l emits, for every length m within ``k`` of l, the substrings at
those segment positions under the possible shifts. Pairs
that share a key are candidates; every pair within distance ``k`` is among
them, and Spark's ``levenshtein`` (over code points, with a threshold)
verifies each. The key join is an equi-join, so no pair of unrelated terms
is ever formed.

Short terms would have segments of one or two letters, which much of the
dictionary shares. They are found by deletion instead: two terms within
distance ``k`` become equal when each loses at most ``k`` of its letters, so
the keys are all strings that are left after such losses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termcoder.functions.text import lower_simple, split_literal
from termcoder.operators.matching import key_dictionary
from termcoder.plans import inputs
from termcoder.plans.lexicon import lexicon_variant_map
from termcoder.plans.reports import unmatched_terms
from termcoder.session import materialize

MAX_DISTANCE = 2
MIN_TERM_LENGTH = 4


def _segment(m: Column, i: Column, k: int) -> tuple[Column, Column]:
    """Start (0-based) and length of segment ``i`` of ``k + 1`` for length ``m``."""
    parts = k + 1
    base = F.floor(m / parts).cast("int")
    rem = (m % parts).cast("int")
    short = F.lit(parts) - rem  # the first `short` segments have length `base`
    length = base + F.when(i >= short, 1).otherwise(0)
    start = i * base + F.greatest(i - short, F.lit(0))
    return start, length


def _after_deletions(term: Column, k: int) -> Column:
    """All distinct strings left of ``term`` after the loss of up to ``k`` code points."""
    def lose_one(text: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.greatest(F.length(text), F.lit(1))),
                           lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))

    found = left = F.array(term)
    for _ in range(k):
        left = F.array_distinct(F.flatten(F.transform(left, lose_one)))
        found = F.concat(found, left)
    return F.array_distinct(found)


def candidate_pairs(queries: DataFrame, targets: DataFrame, k: int = MAX_DISTANCE,
                    min_length: int = MIN_TERM_LENGTH) -> DataFrame:
    """Distinct ``(term, dict_term)`` pairs that may lie within distance ``k``.

    ``queries`` has ``term`` (each at least ``min_length`` code points) and
    ``targets`` has ``dict_term``.
    """
    segs = F.sequence(F.lit(0), F.lit(k))
    long_from = max(min_length, 3 * (k + 1))  # from here on, every segment has three letters or more

    def segment_key(i: Column) -> Column:
        start, length = _segment(F.length("term"), i, k)
        return F.struct(F.length("term").alias("m"), i.alias("i"), F.substring("term", start + 1, length).alias("key"))

    def deletion_key(text: Column) -> Column:
        return F.struct(F.lit(0).alias("m"), F.lit(0).alias("i"), text.alias("key"))

    q = queries.select("term", F.inline(
        F.when(F.length("term") < long_from, F.transform(_after_deletions(F.col("term"), k), deletion_key))
        .otherwise(F.transform(segs, segment_key))))

    targets = targets.select("dict_term", F.length("dict_term").alias("l")).where(F.col("l") >= min_length - k)
    short = targets.where(F.col("l") < long_from + k).select("dict_term", F.inline(
        F.transform(_after_deletions(F.col("dict_term"), k), deletion_key)))
    t = targets.where(F.col("l") >= long_from - k).select(
        "dict_term", "l", F.explode(F.sequence(F.greatest(F.col("l") - k, F.lit(long_from)), F.col("l") + k)).alias("m"))
    t = t.select("dict_term", "l", "m", F.explode(segs).alias("i"))
    t_start, t_len = _segment(F.col("m"), F.col("i"), k)
    t = t.select("dict_term", "l", "m", "i", t_start.alias("_s"), t_len.alias("_n"),
                 F.explode(F.sequence(F.lit(-k), F.lit(k))).alias("_d"))
    pos = F.col("_s") + F.col("_d")
    # An untouched segment shifted by d needs |d| edits before it and
    # |(l - m) - d| after it, and there are at most k edits in all.
    shift_ok = F.abs("_d") + F.abs(F.col("l") - F.col("m") - F.col("_d")) <= k
    t = (t.where(shift_ok & (pos >= 0) & (pos + F.col("_n") <= F.col("l")))
         .select("dict_term", "m", "i", F.substring("dict_term", pos + 1, F.col("_n")).alias("key"))
         .distinct())
    # a small table of terms has very many keys, so neither side is sent to every task
    return q.hint("merge").join(t.unionByName(short), ["m", "i", "key"]).select("term", "dict_term").distinct()


def nearest_terms(queries: DataFrame, targets: DataFrame, k: int = MAX_DISTANCE,
                  min_length: int = MIN_TERM_LENGTH) -> DataFrame:
    """``term, dict_term, distance`` for each query's nearest targets within ``k``."""
    pairs = candidate_pairs(queries, targets, k, min_length)
    scored = pairs.withColumn("distance", F.levenshtein("term", "dict_term", k)).where(
        (F.col("distance") >= 0) & (F.col("distance") <= k))
    # One term's candidates are few (bounded by the dictionary's near
    # spellings), so a per-term window picks the nearest in the same pass.
    nearest = F.min("distance").over(Window.partitionBy("term"))
    return (scored.withColumn("_best", nearest).where(F.col("distance") == F.col("_best"))
            .select("term", "dict_term", F.col("distance").cast("int")))


def fuzzy_matches(patients: DataFrame, dictionary: DataFrame, k: int = MAX_DISTANCE,
                  uncoded: DataFrame | None = None) -> DataFrame:
    """``term, dict_term, concept_id, distance`` for uncoded terms.

    ``uncoded`` may pass terms already known to be uncoded (a ``term``
    column), saving a second pass over the patient rows.
    """
    keyed = key_dictionary(dictionary)
    known = keyed.select("term").distinct()
    if uncoded is None:
        uncoded = unmatched_terms(patients, known)
    uncoded = uncoded.select("term").where(F.length("term") >= MIN_TERM_LENGTH)
    near = nearest_terms(uncoded, known.withColumnRenamed("term", "dict_term"), k)
    codes = keyed.select(F.col("term").alias("dict_term"), "concept_id").distinct()
    return near.join(codes, "dict_term").select("term", "dict_term", "concept_id", "distance")


def fuzzy_match_unmatched_terms_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest dictionary terms within edit distance 2 for uncoded terms."""
    return fuzzy_matches(inputs.patients(spark, data_dir), inputs.dictionary(spark, data_dir))


def evaluate_misspellings(lines: DataFrame, dictionary: DataFrame, k: int = MAX_DISTANCE) -> DataFrame:
    """How often the nearest dictionary term is the drug that a lexicon misspelling means.

    One row for each distance limit from 1 to ``k`` and length of misspelling:
    ``max_distance, length, pairs, suggested, correct, precision, recall``. A tie
    for the nearest term isn't correct. Only pairs of an uncoded misspelling and
    a drug of the dictionary count.
    """
    known = materialize(key_dictionary(dictionary).select(F.col("term").alias("dict_term")).distinct(), "known_terms")
    cells = split_literal("value", "\t")
    pairs = (lines.where(F.size(cells) >= 6)
             .select(F.explode(split_literal(F.get(cells, 3), ",")).alias("term"), F.get(cells, 1).alias("drug"))
             .select(lower_simple("term").alias("term"), lower_simple("drug").alias("drug")).where("term != ''").distinct()
             .join(known, F.col("drug") == F.col("dict_term"), "left_semi")
             .join(known, F.col("term") == F.col("dict_term"), "left_anti"))
    pairs = materialize(pairs, "misspelling_pairs")
    near = nearest_terms(pairs.select("term").distinct(), known, k, min_length=1).groupBy("term").agg(
        F.min("distance").alias("distance"), F.min("dict_term").alias("nearest"), F.count(F.lit(1)).alias("ties"))
    judged = pairs.join(near, "term", "left").withColumn(
        "max_distance", F.explode(F.sequence(F.lit(1), F.lit(k))))
    within = F.coalesce(F.col("distance") <= F.col("max_distance"), F.lit(False))
    right = within & (F.col("ties") == 1) & (F.col("nearest") == F.col("drug"))
    counts = judged.groupBy("max_distance", F.length("term").alias("length")).agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(within).alias("suggested"), F.count_if(right).alias("correct"))
    return counts.withColumns({"precision": F.try_divide("correct", "suggested"),
                               "recall": F.col("correct") / F.col("pairs")})


def evaluate_misspelling_matching_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision and recall of nearest-term matching on the lexicon's misspellings."""
    return evaluate_misspellings(inputs.lexicon(spark, data_dir), inputs.dictionary(spark, data_dir))


def review_queue(patients: DataFrame, dictionary: DataFrame, lines: DataFrame) -> DataFrame:
    """Uncoded terms for terminology curation, most patients first.

    ``term, pieces, patients, suggestions, lexicon_drugs``: each term no
    dictionary term matches, its nearest dictionary terms within edit
    distance 2 (``distance, dict_term, concept_id``, nearest first) and the
    lexicon drug names it is a known variant of. Every list is bounded by
    the dictionary or the lexicon, not by the patient data.
    """
    keyed = key_dictionary(dictionary)
    known = keyed.select("term").distinct()
    uncoded = materialize(unmatched_terms(patients, known), "uncoded_terms")
    near = fuzzy_matches(patients, dictionary, uncoded=uncoded)
    suggestions = near.groupBy("term").agg(F.sort_array(F.collect_list(
        F.struct("distance", "dict_term", "concept_id"))).alias("suggestions"))
    drugs = (lexicon_variant_map(lines).groupBy(F.col("variant").alias("term"))
             .agg(F.sort_array(F.collect_list("drug_name")).alias("lexicon_drugs")))
    empty_s = F.array().cast("array<struct<distance:int,dict_term:string,concept_id:string>>")
    empty_d = F.array().cast("array<string>")
    return (uncoded.join(suggestions, "term", "left").join(drugs, "term", "left")
            .select("term", "pieces", "patients",
                    F.coalesce("suggestions", empty_s).alias("suggestions"),
                    F.coalesce("lexicon_drugs", empty_d).alias("lexicon_drugs"))
            .orderBy(F.col("patients").desc(), F.col("pieces").desc(), "term"))


def unmatched_term_review_queue_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curation work list over the data folder's tables."""
    return review_queue(inputs.patients(spark, data_dir), inputs.dictionary(spark, data_dir),
                        inputs.lexicon(spark, data_dir))
