"""Splitting free-text lists into terms and matching them to a dictionary.

The building blocks of coding:

* :func:`explode_terms` splits each record's list on a separator and emits
  one lowercased term per piece, with the record's id.
* :func:`key_dictionary` keys dictionary rows by their lowercased term.
* :func:`all_matches_join` emits every (id, code) pair whose terms are equal.
* :func:`first_match_join` emits one (id, code) per term found on both
  sides, reducing each side to one value per term before the join.
* :func:`cogroup_by_key` lists every id and every code per term.
* :func:`stand_ins` lets one code stand for all that have the same terms, until
  :func:`every_member` or :func:`every_listed_member` lists them.

Splitting is literal: every separator splits, empty pieces count and
nothing is trimmed unless ``trim=True``. Lowercasing maps one code point to
one code point (see :func:`termcoder.functions.text.lower_simple`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from termcoder.functions.text import lower_simple, split_literal, trim_ws
from termcoder.operators.joins import broadcast_if_small
from termcoder.session import materialize


def explode_terms(records: DataFrame, id_col: str = "mrn", list_col: str = "allergies",
                  sep: str = ",", trim: bool = False, keep: Sequence[str] = (),
                  term_col: str = "term", with_position: bool = False) -> DataFrame:
    """One row per piece of each record's list: ``term``, ``id_col`` and ``keep``.

    Records with a null id or a null list are dropped. With ``trim=True``
    pieces lose surrounding white space and pieces left empty are dropped.
    With ``with_position=True`` a zero-based ``piece_pos`` is added.
    """
    base = records.where(F.col(id_col).isNotNull() & F.col(list_col).isNotNull())
    cols = [F.col(id_col)] + [F.col(c) for c in keep]
    pieces = split_literal(list_col, sep)
    if with_position:
        exploded = base.select(*cols, F.posexplode(pieces).alias("piece_pos", "_piece"))
    else:
        exploded = base.select(*cols, F.explode(pieces).alias("_piece"))
    if trim:
        exploded = exploded.withColumn("_piece", trim_ws("_piece")).where(F.col("_piece") != "")
    out = [lower_simple("_piece").alias(term_col), F.col(id_col)] + [F.col(c) for c in keep]
    if with_position:
        out.append(F.col("piece_pos"))
    return exploded.select(*out)


def key_dictionary(dictionary: DataFrame, term_col: str = "term", code_col: str = "concept_id",
                   trim: bool = False, keep: Sequence[str] = ()) -> DataFrame:
    """Dictionary rows keyed by lowercased term: ``term``, ``code_col`` and ``keep``.

    Rows with a null term or code are dropped; nothing is split or
    deduplicated. With ``trim=True`` terms lose surrounding white space and
    terms left empty are dropped.
    """
    base = dictionary.where(F.col(term_col).isNotNull() & F.col(code_col).isNotNull())
    term = F.col(term_col)
    if trim:
        base = base.withColumn("_t", trim_ws(term_col)).where(F.col("_t") != "")
        term = F.col("_t")
    return base.select(lower_simple(term).alias("term"), F.col(code_col),
                       *[F.col(c) for c in keep])


def dictionary_terms(keyed: DataFrame) -> DataFrame:
    """Distinct lowercased terms of a keyed dictionary, as ``term``."""
    return keyed.select("term").distinct()


def all_matches_join(terms: DataFrame, keyed: DataFrame) -> DataFrame:
    """Every pair of a term row and a dictionary row with the same term.

    Repeated rows on either side multiply. Columns are those of both sides,
    with ``term`` once. The dictionary side should already be passed through
    :func:`termcoder.operators.joins.broadcast_if_small` when it may be small.
    """
    return terms.join(keyed, "term", "inner")


def first_match_join(terms: DataFrame, keyed: DataFrame, id_col: str = "mrn",
                     code_col: str = "concept_id") -> DataFrame:
    """One ``(term, id, code)`` row per term present on both sides.

    Each side is first reduced to its smallest id or code per term. The
    reduction runs partially before the shuffle, so a term held by a third
    of all rows still sends one value per map task.
    """
    left = terms.groupBy("term").agg(F.min(id_col).alias(id_col))
    right = keyed.groupBy("term").agg(F.min(code_col).alias(code_col))
    return left.join(right, "term", "inner").select("term", id_col, code_col)


def concept_groups(keyed: DataFrame) -> DataFrame:
    """``terms, concept_id, leader``: concepts with the same terms, led by the smallest of them."""
    terms = keyed.groupBy("concept_id").agg(F.sort_array(F.collect_list("term")).alias("terms"))
    return terms.select("terms", "concept_id", F.min("concept_id").over(Window.partitionBy("terms")).alias("leader"))


def stand_ins(keyed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``keyed`` with one concept for all that have the same terms, and ``concept_id, members`` of those that lead others.

    A drug class is a term of very many concepts, most of which have no other. They are
    always coded together, so a piece has to be shuffled with only one of them. A
    term that a concept has more than once stays so; pass distinct rows if that
    doesn't matter.
    """
    groups = materialize(concept_groups(keyed), "concept_groups")
    leaders = groups.where("concept_id = leader").select(F.explode("terms").alias("term"), "concept_id")
    members = groups.groupBy("leader").agg(F.sort_array(F.collect_list("concept_id")).alias("members")).where(
        F.size("members") > 1).withColumnRenamed("leader", "concept_id")
    return broadcast_if_small(leaders), broadcast_if_small(members)


def every_member(rows: DataFrame, members: DataFrame) -> DataFrame:
    """``rows`` once for each concept that their ``concept_id`` stands for; null stays null."""
    concepts = F.explode(F.coalesce("members", F.array("concept_id"))).alias("concept_id")
    return rows.join(members, "concept_id", "left").select(*(concepts if c == "concept_id" else c for c in rows.columns))


def every_listed_member(rows: DataFrame, key: Sequence[str], lists: Sequence[str], members: DataFrame) -> DataFrame:
    """``key`` and ``lists`` of ``rows``: arrays of concepts, which become all those that they stand for, sorted.

    ``rows`` that are already grouped by ``key`` are not shuffled again.
    """
    def tagged(name: str) -> Column:
        return F.transform(name, lambda c: F.struct(F.lit(name).alias("list"), c.alias("concept_id")))

    each = rows.select(*key, F.explode_outer(F.concat(*map(tagged, lists))).alias("_code")).select(*key, "_code.*").join(members, "concept_id", "left")
    concepts = F.coalesce("members", F.array("concept_id"))
    return each.groupBy(*key).agg(*(F.sort_array(F.flatten(F.collect_list(F.when(F.col("list") == name, concepts)))).alias(name)
                                    for name in lists))


def _sorted_with_repeats(df: DataFrame, value_col: str, out_col: str) -> DataFrame:
    """Per term, all values sorted, with duplicates kept.

    Values are first counted per (term, value), so each distinct value
    travels once through the shuffle with its multiplicity.
    """
    counted = df.groupBy("term", value_col).agg(F.count(F.lit(1)).alias("_n"))
    grouped = counted.groupBy("term").agg(
        F.sort_array(F.collect_list(F.struct(F.col(value_col).alias("v"), F.col("_n").alias("n"))))
        .alias("_vs"))
    expanded = F.flatten(F.transform("_vs", lambda x: F.array_repeat(x["v"], x["n"].cast("int"))))
    return grouped.select("term", expanded.alias(out_col))


def cogroup_by_key(terms: DataFrame, keyed: DataFrame, id_col: str = "mrn",
                   code_col: str = "concept_id", ids_col: str = "mrns",
                   codes_col: str = "concept_ids") -> DataFrame:
    """One row per term found on either side, with both sides' values.

    ``ids_col`` and ``codes_col`` hold every value of that side for the
    term, duplicates kept, sorted ascending; a side without the term gives
    an empty array. The arrays grow with the data for a hot term, so the
    coding jobs never go through this operator; it is a reporting view.
    """
    left = _sorted_with_repeats(terms.select("term", id_col), id_col, ids_col)
    right = _sorted_with_repeats(keyed.select("term", code_col), code_col, codes_col)
    empty = F.array().cast("array<string>")
    return (left.join(right, "term", "full_outer")
            .select("term",
                    F.coalesce(F.col(ids_col), empty).alias(ids_col),
                    F.coalesce(F.col(codes_col), empty).alias(codes_col)))
