"""Coding every item of every allergy list by the most reliable method that works.

Most items equal a dictionary term. Only what is left goes on, once for each
distinct text: to a comparison without blanks and reactions, to the lexicon's
misspellings and brands, and last to the nearest spelling. Items that none of
these can code stay in the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termcoder.functions.text import trim_ws
from termcoder.operators.joins import broadcast_if_small
from termcoder.operators.matching import explode_terms, key_dictionary
from termcoder.plans import inputs
from termcoder.plans.coding import DEFAULT_RUN_TS
from termcoder.plans.fuzzy import MAX_DISTANCE, MIN_TERM_LENGTH, nearest_terms
from termcoder.plans.lexicon import lexicon_variant_map
from termcoder.session import materialize, work_path
from termcoder.sources.sinks import read_back, write_snapshot

#: Terms and their lists of concepts are sent to every task up to this size. In memory they
#: take several times as much.
MAX_BROADCAST_BYTES = 32 * 1024 * 1024


def substance(piece: str) -> Column:
    """The trimmed piece, without what it has from its last parenthesis on if it ends with one."""
    text = trim_ws(piece)
    before = F.left(text, F.length(text) - F.length(F.substring_index(text, "(", -1)) - 1)
    return F.when(text.endswith(")") & text.contains("("), trim_ws(before)).otherwise(text)


def _concepts(rows: DataFrame, key: str) -> DataFrame:
    """``key, concept_ids``: the distinct concepts of each key, sorted."""
    return rows.groupBy(key).agg(F.sort_array(F.collect_set("concept_id")).alias("concept_ids"))


def code_substances(substances: DataFrame, keyed: DataFrame, variants: DataFrame) -> DataFrame:
    """``substance, method, concept_ids`` for those of the distinct ``substances`` that can be coded.

    ``keyed`` has trimmed terms, ``variants`` comes from
    :func:`termcoder.plans.lexicon.lexicon_variant_map`. A substance with
    several nearest terms has none.
    """
    known = materialize(_concepts(keyed, "term"), "term_concepts")
    drugs = variants.select(trim_ws("variant").alias("substance"), trim_ws("drug_name").alias("term"))
    by_variant = _concepts(drugs.join(known, "term").select("substance", F.explode("concept_ids").alias("concept_id")),
                           "substance")
    found = materialize(
        substances.where("substance != ''")
        .join(known.select(F.col("term").alias("substance"), F.col("concept_ids").alias("cleaned")), "substance", "left")
        .join(by_variant.withColumnRenamed("concept_ids", "lexicon"), "substance", "left")
        .select("substance", F.when(F.col("cleaned").isNotNull(), "cleaned").when(
            F.col("lexicon").isNotNull(), "lexicon").alias("method"), F.coalesce("cleaned", "lexicon").alias("concept_ids")),
        "coded_substances")
    rest = found.where("method is null").select(F.col("substance").alias("term")).where(F.length("term") >= MIN_TERM_LENGTH)
    near = (nearest_terms(rest, known.select(F.col("term").alias("dict_term")), MAX_DISTANCE)
            .groupBy("term").agg(F.min("dict_term").alias("nearest"), F.count(F.lit(1)).alias("ties")).where("ties = 1"))
    nearest = near.select(F.col("term").alias("substance"), F.col("nearest").alias("term")).join(known, "term").select(
        "substance", F.lit("nearest").alias("method"), "concept_ids")
    return found.where("method is not null").unionByName(nearest)


def code_items(patients: DataFrame, dictionary: DataFrame, lines: DataFrame) -> DataFrame:
    """``record_id, mrn, position, method, concept_ids`` for every comma piece, counted from 1.

    ``method`` is ``exact``, ``cleaned``, ``lexicon``, ``nearest`` or ``none``, the
    first that finds terms. Copies of an entry count once; entries with a null
    ``mrn`` or list have no items.
    """
    exact = broadcast_if_small(_concepts(key_dictionary(dictionary), "term"), max_bytes=MAX_BROADCAST_BYTES)
    entries = patients.select("record_id", "mrn", "allergies").distinct()
    pieces = explode_terms(entries, keep=("record_id",), with_position=True).join(exact, "term", "left").select(
        "record_id", "mrn", (F.col("piece_pos") + 1).alias("position"), "concept_ids",
        F.when(F.col("concept_ids").isNull(), substance("term")).alias("substance"))
    pieces = materialize(pieces, "allergy_items")
    coded = code_substances(pieces.where("substance is not null").select("substance").distinct(),
                            key_dictionary(dictionary, trim=True), lexicon_variant_map(lines))
    coded = broadcast_if_small(materialize(coded, "item_codes").withColumnRenamed("concept_ids", "found"),
                               max_bytes=MAX_BROADCAST_BYTES)
    return pieces.join(coded, "substance", "left").select(
        "record_id", "mrn", "position",
        F.when(F.col("concept_ids").isNotNull(), "exact").otherwise(F.coalesce("method", F.lit("none"))).alias("method"),
        F.coalesce("concept_ids", "found", F.array().cast("array<string>")).alias("concept_ids"))


def code_every_allergy_item_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item of the folder's allergy lists with its codes, written to a new snapshot table and read back."""
    items = code_items(inputs.patients(spark, data_dir, ("record_id", "mrn", "allergies")),
                       inputs.dictionary(spark, data_dir), inputs.lexicon(spark, data_dir))
    return read_back(spark, write_snapshot(items, work_path(spark, "coded_items"), DEFAULT_RUN_TS))
