"""Reports over coded and uncoded allergy terms.

Most reports need, per term, how many pieces and which patients carry it.
:func:`term_patient_counts` computes that once as ``(term, mrn, n)``: the
count runs as a partial aggregate before the shuffle, so a drug or a
placeholder MRN that holds a third of all rows leaves each map task as one
row per distinct (term, mrn). Joins with the dictionary then see the
reduced rows, and the dictionary side is broadcast only after its size has
been measured.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termcoder.functions.text import split_literal, trim_ws
from termcoder.functions.time import utc_date, utc_month
from termcoder.operators.joins import broadcast_if_small
from termcoder.operators.matching import (cogroup_by_key, every_listed_member, every_member, explode_terms,
                                          key_dictionary, stand_ins)
from termcoder.operators.ordering import top_k
from termcoder.plans import inputs
from termcoder.plans.coding import PIECES_CTE
from termcoder.sources.tables import drop_all_null_rows, select_columns, table_path

TOP_CONCEPTS_K = 20
TOP_UNMATCHED_K = 50


# -- shared building blocks -------------------------------------------------

def term_patient_counts(patients: DataFrame) -> DataFrame:
    """``term, mrn, n``: how many pieces of each patient carry each term."""
    return explode_terms(patients).groupBy("term", "mrn").agg(F.count(F.lit(1)).alias("n"))


def flag_known(df: DataFrame, known: DataFrame, flag: str = "matched") -> DataFrame:
    """Add a boolean ``flag``: whether ``term`` is among ``known``'s terms."""
    marked = known.select("term").withColumn(flag, F.lit(True))
    return (df.join(marked, "term", "left")
            .withColumn(flag, F.coalesce(F.col(flag), F.lit(False))))


def coded_counts(patients: DataFrame, keyed: DataFrame, keep: tuple = ()) -> DataFrame:
    """``mrn, concept_id, n`` (plus ``keep``): how many matches each patient has of each concept.

    The dictionary is joined first, so pieces that match nothing are never shuffled.
    """
    return (explode_terms(patients, keep=keep).join(keyed, "term").groupBy("mrn", "concept_id", *keep)
            .agg(F.count(F.lit(1)).alias("n")))


# -- term level ---------------------------------------------------------------

def explode_allergy_terms_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """One lowercased term per piece of each patient list."""
    return explode_terms(inputs.patients(spark, data_dir))


def normalize_dictionary_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary rows keyed by lowercased term."""
    return key_dictionary(inputs.dictionary(spark, data_dir))


def cogroup_terms_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per term, every patient mrn and every concept code listing it."""
    return cogroup_by_key(explode_terms(inputs.patients(spark, data_dir)),
                          key_dictionary(inputs.dictionary(spark, data_dir)))


def scan_patient_records_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only ``mrn, allergies``, dropping rows where both are null."""
    df = select_columns(spark.read.parquet(table_path(data_dir, inputs.PATIENTS)),
                        ["mrn", "allergies"])
    return drop_all_null_rows(df)


def term_frequency(patients: DataFrame, known: DataFrame) -> DataFrame:
    """``term, pieces, patients, matched`` for every distinct lowercased piece."""
    per_term = term_patient_counts(patients).groupBy("term").agg(
        F.sum("n").alias("pieces"), F.count(F.lit(1)).alias("patients"))
    return flag_known(per_term, known).select(
        "term", F.col("pieces").cast("bigint").alias("pieces"),
        F.col("patients").cast("bigint").alias("patients"), "matched")


def allergy_term_frequency_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces, patients and dictionary coverage of every distinct term."""
    return term_frequency(inputs.patients(spark, data_dir), inputs.known_terms(spark, data_dir))


def unmatched_terms(patients: DataFrame, known: DataFrame) -> DataFrame:
    """``term, pieces, patients`` for pieces equal to no dictionary term."""
    counts = term_patient_counts(patients).join(known.select("term"), "term", "left_anti")
    return counts.groupBy("term").agg(F.sum("n").cast("bigint").alias("pieces"),
                                      F.count(F.lit(1)).cast("bigint").alias("patients"))


def unmatched_allergy_terms_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms no dictionary term matches, with pieces and patients."""
    return unmatched_terms(inputs.patients(spark, data_dir), inputs.known_terms(spark, data_dir))


def top_unmatched_terms_from_dir(spark: SparkSession, data_dir: str,
                                 k: int = TOP_UNMATCHED_K) -> DataFrame:
    """The fifty most frequent uncoded terms, ranked."""
    um = unmatched_allergy_terms_from_dir(spark, data_dir)
    return top_k(um, k, [F.col("pieces").desc(), F.col("term").asc()]).select("rank", "term", "pieces")


def whitespace_only_misses_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces that miss only because of surrounding white space."""
    known = inputs.known_terms(spark, data_dir)
    per_term = explode_terms(inputs.patients(spark, data_dir)).groupBy("term").agg(
        F.count(F.lit(1)).alias("pieces"))
    misses = per_term.join(known, "term", "left_anti").withColumn("trimmed_term", trim_ws("term"))
    candidates = misses.where(F.col("trimmed_term") != "")
    hits = candidates.join(known.withColumnRenamed("term", "trimmed_term"), "trimmed_term", "left_semi")
    return hits.select("term", "trimmed_term", F.col("pieces").cast("bigint").alias("pieces"))


# -- concept level ------------------------------------------------------------

def concept_patient_counts_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coded rows and distinct patients per concept."""
    leaders, members = stand_ins(key_dictionary(inputs.dictionary(spark, data_dir)))
    coded = coded_counts(inputs.patients(spark, data_dir), leaders)
    counts = coded.groupBy("concept_id").agg(F.sum("n").cast("bigint").alias("coded_rows"),
                                             F.count(F.lit(1)).alias("patients"))
    return every_member(counts, members)


def top_concepts_by_patients_from_dir(spark: SparkSession, data_dir: str,
                                      k: int = TOP_CONCEPTS_K) -> DataFrame:
    """The twenty concepts carried by the most patients, ranked."""
    counts = concept_patient_counts_from_dir(spark, data_dir)
    return top_k(counts, k, [F.col("patients").desc(), F.col("concept_id").asc()]).select(
        "rank", "concept_id", "patients")


def distinct_patient_concepts_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each coded (mrn, concept_id) pair once."""
    leaders, members = stand_ins(key_dictionary(inputs.dictionary(spark, data_dir)).distinct())
    coded = explode_terms(inputs.patients(spark, data_dir)).join(leaders, "term")
    return every_member(coded.select("mrn", "concept_id").distinct(), members)


def patient_concept_profiles_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patient's distinct concepts, sorted; one patient's set is bounded
    by the number of concepts, not by the number of rows."""
    leaders, members = stand_ins(key_dictionary(inputs.dictionary(spark, data_dir)).distinct())
    coded = explode_terms(inputs.patients(spark, data_dir)).join(leaders, "term")
    sets = coded.groupBy("mrn").agg(F.collect_set("concept_id").alias("concept_ids"))
    prof = every_listed_member(sets, ["mrn"], ["concept_ids"], members)
    return prof.select("mrn", "concept_ids", F.size("concept_ids").cast("int").alias("n_concepts"))


def patient_coding_coverage_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per patient, coded and uncoded pieces and the coded share."""
    pieces = flag_known(explode_terms(inputs.patients(spark, data_dir)), inputs.known_terms(spark, data_dir))
    per = pieces.groupBy("mrn").agg(
        F.count(F.lit(1)).alias("pieces"), F.count(F.when(F.col("matched"), F.lit(1))).alias("matched_pieces"))
    return per.select("mrn", "pieces", "matched_pieces",
                      (F.col("pieces") - F.col("matched_pieces")).alias("unmatched_pieces"),
                      (F.col("matched_pieces") / F.col("pieces")).cast("double").alias("coverage"))


def coding_match_summary_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: patient rows, pieces, matched pieces, distinct and matched
    terms, coded rows and the match rate."""
    patients = inputs.patients(spark, data_dir)
    keyed = key_dictionary(inputs.dictionary(spark, data_dir))
    per_term_concepts = broadcast_if_small(keyed.groupBy("term").agg(
        F.count(F.lit(1)).alias("_rows")))
    # Every row has at least one piece, so counting first pieces counts rows.
    per_term = explode_terms(patients, with_position=True).groupBy("term").agg(
        F.count(F.lit(1)).alias("_pieces"),
        F.count(F.when(F.col("piece_pos") == 0, F.lit(1))).alias("_rows_first"))
    joined = per_term.join(per_term_concepts, "term", "left")
    out = joined.agg(
        F.sum("_rows_first").alias("patient_rows"),
        F.sum("_pieces").alias("pieces"),
        F.sum(F.when(F.col("_rows").isNotNull(), F.col("_pieces")).otherwise(0)).alias("matched_pieces"),
        F.count(F.lit(1)).alias("distinct_terms"),
        F.count("_rows").alias("matched_terms"),
        F.sum(F.coalesce(F.col("_pieces") * F.col("_rows"), F.lit(0))).alias("coded_rows"))
    return out.select(
        F.coalesce("patient_rows", F.lit(0)).cast("bigint").alias("patient_rows"),
        F.coalesce("pieces", F.lit(0)).cast("bigint").alias("pieces"),
        F.coalesce("matched_pieces", F.lit(0)).cast("bigint").alias("matched_pieces"),
        F.col("distinct_terms").cast("bigint"), F.col("matched_terms").cast("bigint"),
        F.coalesce("coded_rows", F.lit(0)).cast("bigint").alias("coded_rows"),
        (F.col("matched_pieces") / F.col("pieces")).cast("double").alias("match_rate"))


def coded_rows_by_vocabulary_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coded rows and patients per source vocabulary of the matched terms."""
    keyed = inputs.keyed_dictionary(spark, data_dir, keep=("vocabulary",))
    coded = explode_terms(inputs.patients(spark, data_dir)).join(keyed, "term").groupBy("vocabulary", "mrn").agg(
        F.count(F.lit(1)).alias("n"))
    return coded.groupBy("vocabulary").agg(F.sum("n").cast("bigint").alias("coded_rows"),
                                           F.countDistinct("mrn").alias("patients"))


def source_system_match_rates_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of pieces coded per sending system."""
    patients = inputs.patients(spark, data_dir, ("mrn", "allergies", "source_system"))
    counted = explode_terms(patients, keep=("source_system",)).groupBy("source_system", "term").agg(
        F.count(F.lit(1)).alias("n"))
    flagged = flag_known(counted, inputs.known_terms(spark, data_dir))
    per = flagged.groupBy("source_system").agg(
        F.sum("n").cast("bigint").alias("pieces"),
        F.sum(F.when(F.col("matched"), F.col("n")).otherwise(0)).cast("bigint").alias("matched_pieces"))
    return per.withColumn("match_rate", (F.col("matched_pieces") / F.col("pieces")).cast("double"))


def allergy_list_length_histogram_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of entries per count of comma-separated pieces."""
    p = inputs.patients(spark, data_dir).where(F.col("mrn").isNotNull() & F.col("allergies").isNotNull())
    return p.groupBy(F.size(split_literal("allergies", ",")).cast("int").alias("n_pieces")).agg(
        F.count(F.lit(1)).alias("entries"))


# -- dictionary level ---------------------------------------------------------

def ambiguous_dictionary_terms_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercased terms mapped to two or more concepts."""
    keyed = key_dictionary(inputs.dictionary(spark, data_dir))
    grouped = keyed.select("term", "concept_id").distinct().groupBy("term").agg(
        F.sort_array(F.collect_list("concept_id")).alias("concept_ids"))
    return (grouped.where(F.size("concept_ids") >= 2)
            .select("term", "concept_ids", F.size("concept_ids").cast("int").alias("n_concepts")))


def concept_synonyms_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct spelling of each concept, sorted."""
    d = inputs.dictionary(spark, data_dir).where(
        F.col("term").isNotNull() & F.col("concept_id").isNotNull())
    grouped = d.select("concept_id", "term").distinct().groupBy("concept_id").agg(
        F.sort_array(F.collect_list("term")).alias("terms"))
    return grouped.select("concept_id", "terms", F.size("terms").cast("int").alias("n_terms"))


# -- time level ---------------------------------------------------------------

def record_concepts(patients: DataFrame, keyed: DataFrame, keep: tuple = ()) -> DataFrame:
    """Distinct ``record_id, concept_id`` (plus ``keep``) over distinct records.

    Exact copies of a record collapse because the output is distinct.
    """
    terms = explode_terms(patients, keep=("record_id", *keep))
    return terms.join(keyed, "term").select("record_id", *keep, "concept_id").distinct()


def monthly_concept_trend_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries coded to each concept per UTC month, with a running total."""
    patients = inputs.patients(spark, data_dir, ("record_id", "mrn", "allergies", "entered_at"))
    patients = patients.where(F.col("entered_at").isNotNull()).withColumn(
        "month", utc_month("entered_at"))
    pairs = record_concepts(patients, inputs.keyed_dictionary(spark, data_dir), keep=("month",))
    monthly = pairs.groupBy("month", "concept_id").agg(F.count(F.lit(1)).alias("entries"))
    w = Window.partitionBy("concept_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.withColumn("running_entries", F.sum("entries").over(w).cast("bigint"))


def daily_entry_counts_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries, patients and late arrivals per UTC entry date and source system."""
    p = inputs.patients(spark, data_dir,
                        ("record_id", "mrn", "source_system", "entered_at", "loaded_at"))
    p = p.where(F.col("entered_at").isNotNull()).dropDuplicates(["record_id"])
    delay_us = F.unix_micros("loaded_at") - F.unix_micros("entered_at")
    p = p.select(utc_date("entered_at").alias("entry_date"), "source_system", "record_id", "mrn",
                 (delay_us > F.lit(48 * 3600 * 1_000_000)).alias("_late"))
    return p.groupBy("entry_date", "source_system").agg(
        F.count(F.lit(1)).alias("entries"), F.countDistinct("mrn").alias("patients"),
        F.count(F.when(F.col("_late"), F.lit(1))).alias("late_entries"))


def hot_concept(coded_rows: DataFrame) -> DataFrame:
    """One-row frame: the concept with the most coded rows (smallest id on ties)."""
    counts = coded_rows.groupBy("concept_id").agg(F.sum("n").alias("_c"))
    return counts.orderBy(F.col("_c").desc(), F.col("concept_id").asc()).limit(1).select("concept_id")


def patients_with_concept(patients: DataFrame, keyed: DataFrame, concept) -> DataFrame:
    """Patients coded with ``concept`` and the first time it was recorded.

    ``concept`` is a concept id, or a one-row frame with ``concept_id``.
    """
    wanted = keyed.where(F.col("concept_id") == F.lit(concept)) if isinstance(concept, str) else \
        keyed.join(F.broadcast(concept.limit(1)), "concept_id")
    terms = explode_terms(patients, keep=("entered_at",))
    hits = terms.join(broadcast_if_small(wanted.select("term").distinct()), "term", "left_semi")
    return hits.groupBy("mrn").agg(F.min("entered_at").alias("first_entered_at"))


def patients_with_concept_from_dir(spark: SparkSession, data_dir: str,
                                   concept: str | None = None) -> DataFrame:
    """Patients with ``concept``; by default the concept with the most coded rows."""
    patients = inputs.patients(spark, data_dir, ("mrn", "allergies", "entered_at"))
    keyed = inputs.keyed_dictionary(spark, data_dir)
    if concept is None:
        # pieces are counted before they are coded: a drug class is a term of very many concepts
        pieces = explode_terms(patients).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
        concept = hot_concept(pieces.join(keyed, "term"))
    return patients_with_concept(patients, keyed, concept)


# -- reference SQL (DuckDB) for tests -----------------------------------------

EXPLODE_TERMS_SQL = f"""WITH {PIECES_CTE} SELECT term, mrn FROM pieces"""

NORMALIZE_DICTIONARY_SQL = f"""WITH {PIECES_CTE} SELECT term, concept_id FROM keyed"""

COGROUP_SQL = f"""WITH {PIECES_CTE},
l AS (SELECT term, list_sort(list(mrn)) AS mrns FROM pieces GROUP BY term),
r AS (SELECT term, list_sort(list(concept_id)) AS concept_ids FROM keyed GROUP BY term)
SELECT coalesce(l.term, r.term) AS term,
       coalesce(l.mrns, CAST([] AS VARCHAR[])) AS mrns,
       coalesce(r.concept_ids, CAST([] AS VARCHAR[])) AS concept_ids
FROM l FULL OUTER JOIN r ON l.term = r.term"""

SCAN_RECORDS_SQL = """SELECT mrn, allergies FROM uncoded_allergies
WHERE mrn IS NOT NULL OR allergies IS NOT NULL"""

TERM_FREQUENCY_SQL = f"""WITH {PIECES_CTE}
SELECT term, count(*) AS pieces, count(DISTINCT mrn) AS patients,
       term IN (SELECT term FROM keyed) AS matched
FROM pieces GROUP BY term"""

UNMATCHED_TERMS_SQL = f"""WITH {PIECES_CTE}
SELECT term, count(*) AS pieces, count(DISTINCT mrn) AS patients
FROM pieces WHERE term NOT IN (SELECT term FROM keyed) GROUP BY term"""

TOP_UNMATCHED_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY pieces DESC, term) AS INTEGER) AS rank,
       term, pieces FROM ({UNMATCHED_TERMS_SQL}) u ORDER BY pieces DESC, term LIMIT 50"""

WHITESPACE_MISSES_SQL = f"""WITH {PIECES_CTE}
SELECT term, trim(term, ' \t\r\n') AS trimmed_term, count(*) AS pieces FROM pieces
WHERE term NOT IN (SELECT term FROM keyed) AND trim(term, ' \t\r\n') <> ''
  AND trim(term, ' \t\r\n') IN (SELECT term FROM keyed)
GROUP BY term"""

CONCEPT_PATIENT_COUNTS_SQL = f"""WITH {PIECES_CTE}
SELECT concept_id, count(*) AS coded_rows, count(DISTINCT mrn) AS patients
FROM pieces JOIN keyed USING (term) GROUP BY concept_id"""

TOP_CONCEPTS_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY patients DESC, concept_id) AS INTEGER) AS rank,
       concept_id, patients FROM ({CONCEPT_PATIENT_COUNTS_SQL}) c
ORDER BY patients DESC, concept_id LIMIT 20"""

DISTINCT_PATIENT_CONCEPTS_SQL = f"""WITH {PIECES_CTE}
SELECT DISTINCT mrn, concept_id FROM pieces JOIN keyed USING (term)"""

PATIENT_PROFILES_SQL = f"""SELECT mrn, list_sort(list(concept_id)) AS concept_ids,
       CAST(count(*) AS INTEGER) AS n_concepts
FROM ({DISTINCT_PATIENT_CONCEPTS_SQL}) d GROUP BY mrn"""

PATIENT_COVERAGE_SQL = f"""WITH {PIECES_CTE},
f AS (SELECT mrn, term IN (SELECT term FROM keyed) AS m FROM pieces)
SELECT mrn, count(*) AS pieces, count(*) FILTER (WHERE m) AS matched_pieces,
       count(*) FILTER (WHERE NOT m) AS unmatched_pieces,
       CAST(count(*) FILTER (WHERE m) AS DOUBLE) / count(*) AS coverage
FROM f GROUP BY mrn"""

MATCH_SUMMARY_SQL = f"""WITH {PIECES_CTE},
kt AS (SELECT term, count(*) AS n FROM keyed GROUP BY term),
pt AS (SELECT term, count(*) AS pieces FROM pieces GROUP BY term),
j AS (SELECT pt.term, pt.pieces, kt.n FROM pt LEFT JOIN kt USING (term))
SELECT (SELECT count(*) FROM uncoded_allergies WHERE mrn IS NOT NULL AND allergies IS NOT NULL) AS patient_rows,
       CAST(sum(pieces) AS BIGINT) AS pieces,
       CAST(coalesce(sum(pieces) FILTER (WHERE n IS NOT NULL), 0) AS BIGINT) AS matched_pieces,
       count(*) AS distinct_terms, count(n) AS matched_terms,
       CAST(coalesce(sum(pieces * n), 0) AS BIGINT) AS coded_rows,
       CAST(coalesce(sum(pieces) FILTER (WHERE n IS NOT NULL), 0) AS DOUBLE) / sum(pieces) AS match_rate
FROM j"""

BY_VOCABULARY_SQL = f"""WITH {PIECES_CTE}
SELECT vocabulary, count(*) AS coded_rows, count(DISTINCT mrn) AS patients
FROM pieces JOIN keyed USING (term) GROUP BY vocabulary"""

SOURCE_RATES_SQL = """WITH p AS (
  SELECT source_system, lower(piece) AS term
  FROM (SELECT source_system, unnest(string_split(allergies, ',')) AS piece FROM uncoded_allergies
        WHERE mrn IS NOT NULL AND allergies IS NOT NULL) s),
k AS (SELECT DISTINCT lower(term) AS term FROM term_dictionary
      WHERE term IS NOT NULL AND concept_id IS NOT NULL)
SELECT source_system, count(*) AS pieces,
       count(*) FILTER (WHERE term IN (SELECT term FROM k)) AS matched_pieces,
       CAST(count(*) FILTER (WHERE term IN (SELECT term FROM k)) AS DOUBLE) / count(*) AS match_rate
FROM p GROUP BY source_system"""

LENGTH_HISTOGRAM_SQL = """SELECT CAST(len(string_split(allergies, ',')) AS INTEGER) AS n_pieces,
       count(*) AS entries
FROM uncoded_allergies WHERE mrn IS NOT NULL AND allergies IS NOT NULL GROUP BY 1"""

AMBIGUOUS_TERMS_SQL = """SELECT lower(term) AS term, list_sort(list(DISTINCT concept_id)) AS concept_ids,
       CAST(count(DISTINCT concept_id) AS INTEGER) AS n_concepts
FROM term_dictionary WHERE term IS NOT NULL AND concept_id IS NOT NULL
GROUP BY lower(term) HAVING count(DISTINCT concept_id) >= 2"""

CONCEPT_SYNONYMS_SQL = """SELECT concept_id, list_sort(list(DISTINCT term)) AS terms,
       CAST(count(DISTINCT term) AS INTEGER) AS n_terms
FROM term_dictionary WHERE term IS NOT NULL AND concept_id IS NOT NULL GROUP BY concept_id"""

MONTHLY_TREND_SQL = f"""WITH {PIECES_CTE},
e AS (SELECT DISTINCT CAST(date_trunc('month', entered_at AT TIME ZONE 'UTC') AS DATE) AS month,
             concept_id, record_id
      FROM pieces JOIN keyed USING (term) WHERE entered_at IS NOT NULL),
m AS (SELECT month, concept_id, count(*) AS entries FROM e GROUP BY month, concept_id)
SELECT month, concept_id, entries,
       CAST(sum(entries) OVER (PARTITION BY concept_id ORDER BY month) AS BIGINT) AS running_entries
FROM m"""

DAILY_COUNTS_SQL = """WITH r AS (SELECT DISTINCT record_id, mrn, source_system, entered_at, loaded_at
                    FROM uncoded_allergies WHERE entered_at IS NOT NULL)
SELECT CAST(entered_at AT TIME ZONE 'UTC' AS DATE) AS entry_date, source_system,
       count(DISTINCT record_id) AS entries, count(DISTINCT mrn) AS patients,
       count(DISTINCT record_id) FILTER (WHERE epoch_us(loaded_at) - epoch_us(entered_at) > 172800000000)
         AS late_entries
FROM r GROUP BY 1, 2"""

PATIENTS_WITH_CONCEPT_SQL = f"""WITH {PIECES_CTE},
c AS (SELECT concept_id FROM pieces JOIN keyed USING (term)
      GROUP BY concept_id ORDER BY count(*) DESC, concept_id LIMIT 1)
SELECT mrn, min(entered_at) AS first_entered_at
FROM pieces JOIN keyed USING (term) WHERE concept_id = (SELECT concept_id FROM c)
GROUP BY mrn"""
