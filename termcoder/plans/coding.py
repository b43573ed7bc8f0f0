"""Coding jobs: free-text allergy lists to (mrn, concept_id) records.

The core plan is scan → split and lowercase → match → write:

* patient rows are read by column name with the any-not-null filter pushed
  into the scan, then rows with a null mrn or list are dropped;
* each list is split on every comma into lowercased pieces;
* pieces are matched to lowercased dictionary terms by equality. The
  dictionary side is broadcast when its measured size allows, so the large
  patient side is never shuffled and a drug held by a third of all pieces
  costs nothing extra; otherwise the join shuffles on term and adaptive
  execution splits the hot partitions;
* the result goes to a new per-run snapshot table ``<base>_<run_ts>``.

``match='all'`` emits every match. ``match='first'`` emits one (mrn,
concept_id) per shared term, as a co-group that reads a single value from
each side does; the smallest mrn and code are taken, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termcoder.functions.time import utc_date
from termcoder.operators.checks import table_diff
from termcoder.operators.joins import broadcast_if_small
from termcoder.operators.matching import (all_matches_join, every_member, explode_terms, first_match_join,
                                          key_dictionary, stand_ins)
from termcoder.plans import inputs
from termcoder.plans.lexicon import lexicon_variant_map
from termcoder.plans.quality import active_dictionary
from termcoder.session import materialize, work_path
from termcoder.sources.sinks import (append_table, has_rows_to_read, read_back, replace_partitions,
                                     write_snapshot)
from termcoder.sources.tables import scan_records, table_path

#: Fixed run timestamp used when a job is run from a data folder.
DEFAULT_RUN_TS = 1700000000


def code_allergies(patients: DataFrame, dictionary: DataFrame, match: str = "all",
                   trim: bool = False, keep: tuple = ()) -> DataFrame:
    """Code patient lists against a dictionary.

    ``patients`` needs ``mrn, allergies`` (plus ``keep``); ``dictionary``
    needs ``term, concept_id``. With ``match='all'`` the result has one row
    per (patient row, piece, dictionary row) match: ``mrn, concept_id`` and
    ``keep``. With ``match='first'`` it has one row per shared term:
    ``term, mrn, concept_id``.
    """
    if match not in ("all", "first"):
        raise ValueError("match must be 'all' or 'first'")
    terms = explode_terms(patients, trim=trim, keep=keep)
    keyed = key_dictionary(dictionary, trim=trim)
    if match == "first":
        return first_match_join(terms, keyed)
    matched = all_matches_join(terms, broadcast_if_small(keyed))
    return matched.select("mrn", "concept_id", *keep)


def code_records(spark: SparkSession, patients_source: str, dictionary_source: str,
                 output_base: str, run_ts: int | None, match: str = "all", trim: bool = False,
                 patient_columns=("mrn", "allergies"), dictionary_columns=("term", "concept_id"),
                 fmt: str = "parquet") -> str:
    """Run the coding job from stored tables to a new snapshot table.

    Reads only ``mrn, allergies`` and ``term, concept_id`` by name (a missing
    column fails); for tables with other names, ``patient_columns`` and
    ``dictionary_columns`` map them, for example ``{"MRN": "mrn", "allergies":
    "allergies"}``, and ``fmt`` is the format of tables given as paths. Codes them and writes ``mrn, concept_id`` to
    ``<output_base>_<run_ts>``, failing without writing if it exists.
    Returns the written table's name.
    """
    for name, value in (("patients_source", patients_source),
                        ("dictionary_source", dictionary_source),
                        ("output_base", output_base), ("run_ts", run_ts)):
        if value is None or value == "":
            raise ValueError(f"{name} is required")
    patients = scan_records(spark, patients_source, patient_columns, fmt)
    dictionary = scan_records(spark, dictionary_source, dictionary_columns, fmt)
    coded = code_allergies(patients, dictionary, match=match, trim=trim)
    return write_snapshot(coded.select("mrn", "concept_id"), output_base, run_ts)


def code_allergies_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """All matches of the data folder's tables, written and read back."""
    target = code_records(spark, table_path(data_dir, inputs.PATIENTS),
                          table_path(data_dir, inputs.DICTIONARY),
                          work_path(spark, "coded_patients"), DEFAULT_RUN_TS)
    return read_back(spark, target)


def code_allergies_first_match_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """One (term, mrn, concept_id) per shared term; (mrn, concept_id) is written."""
    patients = scan_records(spark, table_path(data_dir, inputs.PATIENTS), ["mrn", "allergies"])
    dictionary = scan_records(spark, table_path(data_dir, inputs.DICTIONARY), ["term", "concept_id"])
    first = materialize(code_allergies(patients, dictionary, match="first"), "first_matches")
    write_snapshot(first.select("mrn", "concept_id"), work_path(spark, "coded_first"), DEFAULT_RUN_TS)
    return first


def all_matches_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (mrn, concept_id) match, as a DataFrame without writing it."""
    return code_allergies(inputs.patients(spark, data_dir), inputs.dictionary(spark, data_dir))


def code_records_first_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coding job in first-match mode, from stored tables to a snapshot."""
    target = code_records(spark, table_path(data_dir, inputs.PATIENTS),
                          table_path(data_dir, inputs.DICTIONARY),
                          work_path(spark, "coded_patients_first"), DEFAULT_RUN_TS, match="first")
    return read_back(spark, target)


def code_allergies_active_dictionary_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """All matches against the term-concept pairs whose latest version is active.

    The versioned dictionary is first reduced to its current pairs (one
    aggregate per pair), then coding runs as usual, so retired mappings no
    longer produce codes.
    """
    versions = inputs.dictionary(spark, data_dir, ("term", "concept_id", "active", "updated_at"))
    current = active_dictionary(versions).select("term", "concept_id")
    return code_allergies(inputs.patients(spark, data_dir), current)


def trimmed_code_allergies_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """All matches after trimming white space from pieces and terms."""
    return code_allergies(inputs.patients(spark, data_dir), inputs.dictionary(spark, data_dir),
                          trim=True)


def diff_trimmed_vs_literal_coding_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes lost ('unexpected') and gained ('missing') when trimming is on."""
    return trimming_changes(inputs.patients(spark, data_dir), inputs.dictionary(spark, data_dir))


def trimming_changes(patients: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``side, mrn, concept_id``: the bag difference of literal and trimmed coding.

    Both codings are compared once for each distinct piece. Patients are only coded
    with what differs, since all else cancels out, and with one concept for all that
    differ in the same pieces.
    """
    pieces = explode_terms(patients)
    texts = materialize(pieces.select("term").distinct().select(F.col("term").alias("mrn"), F.col("term").alias("allergies")),
                        "distinct_pieces")
    changed = materialize(table_diff(code_allergies(texts, dictionary), code_allergies(texts, dictionary, trim=True))
                          .withColumnRenamed("mrn", "term"), "changed_pieces")
    leaders, members = stand_ins(changed.select(F.struct("side", "term").alias("term"), "concept_id"))
    lost, gained = (pieces.join(leaders.select("term.*", "concept_id").where(F.col("side") == side), "term").select("mrn", "concept_id")
                    for side in ("unexpected", "missing"))
    return every_member(table_diff(lost, gained), members)


def code_by_entry_date(patients: DataFrame, dictionary: DataFrame) -> DataFrame:
    """All matches with the UTC ``entry_date`` of the patient row (null if unknown)."""
    coded = code_allergies(patients, dictionary, keep=("entered_at",))
    return coded.select(utc_date("entered_at").alias("entry_date"), "mrn", "concept_id")


def write_by_entry_date(coded: DataFrame, target: str, dates: Sequence[str] = ()) -> str:
    """Write coded rows partitioned by entry date, replacing only those dates.

    ``dates`` lists the dates of a rerun. One that codes nothing any more still
    has its old rows replaced, by a marker row without mrn and concept, which
    :func:`read_by_entry_date` leaves out.
    """
    if dates:
        spark = coded.sparkSession
        markers = spark.createDataFrame([(d,) for d in dates], "entry_date string").select(
            F.col("entry_date").cast("date"), *(F.lit(None).cast(coded.schema[c].dataType).alias(c)
                                                for c in ("mrn", "concept_id")))
        coded = coded.unionByName(markers)
    return replace_partitions(coded, target, ["entry_date"], cluster=True)


def read_by_entry_date(spark: SparkSession, target: str) -> DataFrame:
    """``entry_date, mrn, concept_id`` of a table of :func:`write_by_entry_date`."""
    return read_back(spark, target).where("concept_id is not null").select("entry_date", "mrn", "concept_id")


def code_allergies_by_entry_date_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """All matches written partitioned by UTC entry date; a rerun replaces only its dates."""
    patients = inputs.patients(spark, data_dir, ("mrn", "allergies", "entered_at"))
    coded = code_by_entry_date(patients, inputs.dictionary(spark, data_dir))
    return read_by_entry_date(spark, write_by_entry_date(coded, work_path(spark, "coded_by_date")))


def code_new_arrivals(spark: SparkSession, patients_source: str, dictionary: DataFrame,
                      target: str, until: str | None = None) -> str:
    """Code the entries that the target has not seen yet and append them.

    The target holds ``load_date, loaded_at, record_id, mrn, concept_id``,
    partitioned by UTC ``load_date``. Every coded entry also leaves one marker row
    without mrn and concept, written in the same job as its codes, so the table
    itself says which entries are done, even those that match nothing. An
    entry is new if its ``record_id`` has no marker, whenever it was loaded, so rows
    that arrive late or share a time with coded ones are not missed. Only ids of
    the old rows are read. ``until`` leaves later arrivals for another run.
    Read the codes with :func:`read_incremental`.
    """
    patients = scan_records(spark, patients_source, ["record_id", "mrn", "allergies", "loaded_at"])
    if until is not None:
        patients = patients.where(F.col("loaded_at") < F.lit(until).cast("timestamp"))
    if has_rows_to_read(spark, target):
        done = read_back(spark, target).where("concept_id is null").select("record_id")
        patients = patients.join(done, "record_id", "left_anti")
    # read once for the codes and once for the markers
    patients = materialize(patients, "new_arrivals")
    coded = code_allergies(patients, dictionary, keep=("loaded_at", "record_id"))
    nothing = F.lit(None).cast("string")
    markers = patients.select("record_id", "loaded_at").distinct().withColumns({"mrn": nothing, "concept_id": nothing})
    out = coded.unionByName(markers).select(
        utc_date("loaded_at").alias("load_date"), "loaded_at", "record_id", "mrn", "concept_id")
    return append_table(out.hint("rebalance", "load_date"), target, partition_by=["load_date"])


def read_incremental(spark: SparkSession, target: str) -> DataFrame:
    """``load_date, mrn, concept_id`` coded so far by :func:`code_new_arrivals`."""
    return read_back(spark, target).where("concept_id is not null").select("load_date", "mrn", "concept_id")


def code_allergies_incremental_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two incremental runs (arrivals before 2020, then the rest) into one table."""
    target = work_path(spark, "coded_incremental")
    source = table_path(data_dir, inputs.PATIENTS)
    dictionary = inputs.dictionary(spark, data_dir)
    code_new_arrivals(spark, source, dictionary, target, until="2020-01-01")
    code_new_arrivals(spark, source, dictionary, target)
    return read_incremental(spark, target)


def code_with_lexicon(patients: DataFrame, dictionary: DataFrame, variants: DataFrame) -> DataFrame:
    """Direct matches, plus matches through lexicon variants for the rest.

    A piece equal to some dictionary term gives its matches with via
    'dictionary'. Any other piece equal to a lexicon variant gives one row
    per (drug name of the variant, dictionary row of that drug name) with
    via 'lexicon'. ``variants`` has ``variant, drug_name``.
    """
    terms = explode_terms(patients)
    keyed = broadcast_if_small(key_dictionary(dictionary))
    known = broadcast_if_small(keyed.select("term").distinct().withColumn("_known", F.lit(True)))
    flagged = terms.join(known, "term", "left")
    direct = (flagged.where(F.col("_known").isNotNull()).drop("_known")
              .join(keyed, "term").select("mrn", "concept_id", F.lit("dictionary").alias("via")))
    misses = flagged.where(F.col("_known").isNull()).drop("_known")
    via_map = broadcast_if_small(
        variants.join(keyed.withColumnRenamed("term", "drug_name"), "drug_name")
        .select(F.col("variant").alias("term"), "concept_id"))
    through = misses.join(via_map, "term").select("mrn", "concept_id", F.lit("lexicon").alias("via"))
    return direct.unionByName(through)


def code_allergies_with_lexicon_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Direct matches plus matches through lexicon variants, written as a snapshot."""
    coded = code_with_lexicon(inputs.patients(spark, data_dir), inputs.dictionary(spark, data_dir),
                              lexicon_variant_map(inputs.lexicon(spark, data_dir)))
    target = write_snapshot(coded, work_path(spark, "coded_with_lexicon"), DEFAULT_RUN_TS)
    return read_back(spark, target)


# -- reference SQL (DuckDB) for tests -----------------------------------------

#: Lowercased pieces of patient rows with non-null mrn and list.
PIECES_CTE = """pieces AS (
  SELECT lower(piece) AS term, mrn, record_id, entered_at
  FROM (SELECT mrn, record_id, entered_at, unnest(string_split(allergies, ',')) AS piece
        FROM uncoded_allergies WHERE mrn IS NOT NULL AND allergies IS NOT NULL) s),
keyed AS (
  SELECT lower(term) AS term, concept_id, vocabulary FROM term_dictionary
  WHERE term IS NOT NULL AND concept_id IS NOT NULL)"""

ALL_MATCHES_SQL = f"""WITH {PIECES_CTE}
SELECT mrn, concept_id FROM pieces JOIN keyed USING (term)"""

TRIMMED_MATCHES_SQL = """WITH p AS (
  SELECT lower(trim(piece, ' \t\r\n')) AS term, mrn
  FROM (SELECT mrn, unnest(string_split(allergies, ',')) AS piece
        FROM uncoded_allergies WHERE mrn IS NOT NULL AND allergies IS NOT NULL) s
  WHERE trim(piece, ' \t\r\n') <> ''),
k AS (SELECT lower(trim(term, ' \t\r\n')) AS term, concept_id FROM term_dictionary
      WHERE term IS NOT NULL AND concept_id IS NOT NULL AND trim(term, ' \t\r\n') <> '')
SELECT mrn, concept_id FROM p JOIN k USING (term)"""

MATCHES_BY_ENTRY_DATE_SQL = f"""WITH {PIECES_CTE}
SELECT CAST(entered_at AT TIME ZONE 'UTC' AS DATE) AS entry_date, mrn, concept_id
FROM pieces JOIN keyed USING (term)"""

TRIM_DIFF_SQL = f"""WITH a AS ({ALL_MATCHES_SQL}), b AS ({TRIMMED_MATCHES_SQL})
SELECT 'unexpected' AS side, * FROM (SELECT * FROM a EXCEPT ALL SELECT * FROM b)
UNION ALL
SELECT 'missing' AS side, * FROM (SELECT * FROM b EXCEPT ALL SELECT * FROM a)"""

FIRST_MATCH_SQL = f"""WITH {PIECES_CTE}
SELECT term, mrn, concept_id
FROM (SELECT term, min(mrn) AS mrn FROM pieces GROUP BY term)
JOIN (SELECT term, min(concept_id) AS concept_id FROM keyed GROUP BY term) USING (term)"""

FIRST_MATCH_RECORDS_SQL = f"""SELECT mrn, concept_id FROM ({FIRST_MATCH_SQL}) f"""

WITH_LEXICON_SQL = f"""WITH {PIECES_CTE},
v AS (SELECT DISTINCT lower(v) AS variant, lower(c[2]) AS drug_name
      FROM (SELECT c, unnest(string_split(c[i + 1], ',')) AS v
            FROM (SELECT string_split(regexp_replace(value, '\\r$', ''), chr(9)) AS c
                  FROM lexicon_lines WHERE value <> '') l,
                 (SELECT unnest([3, 4, 5]) AS i) idx
            WHERE len(c) >= 6) x
      WHERE lower(v) <> '' AND lower(c[2]) <> '' AND lower(v) <> lower(c[2]))
SELECT mrn, concept_id, 'dictionary' AS via FROM pieces JOIN keyed USING (term)
UNION ALL
SELECT p.mrn, k.concept_id, 'lexicon' AS via
FROM pieces p JOIN v ON p.term = v.variant JOIN keyed k ON k.term = v.drug_name
WHERE p.term NOT IN (SELECT term FROM keyed)"""

ACTIVE_MATCHES_SQL = f"""WITH {PIECES_CTE},
d AS (SELECT * FROM term_dictionary WHERE term IS NOT NULL AND concept_id IS NOT NULL),
l AS (SELECT term, concept_id, max(updated_at) AS u FROM d GROUP BY term, concept_id),
cur AS (SELECT lower(l.term) AS term, l.concept_id FROM l
        WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.term = l.term AND d.concept_id = l.concept_id
                          AND d.updated_at = l.u AND NOT d.active))
SELECT mrn, concept_id FROM pieces JOIN cur USING (term)"""

INCREMENTAL_SQL = """WITH p AS (
  SELECT mrn, loaded_at, lower(unnest(string_split(allergies, ','))) AS term FROM uncoded_allergies
  WHERE mrn IS NOT NULL AND allergies IS NOT NULL),
k AS (SELECT lower(term) AS term, concept_id FROM term_dictionary
      WHERE term IS NOT NULL AND concept_id IS NOT NULL)
SELECT CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS load_date, mrn, concept_id
FROM p JOIN k USING (term)"""
