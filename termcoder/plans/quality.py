"""Data-quality checks, quarantines and the current-dictionary refresh.

Checks return the offending rows with a reason rather than failing a job,
so a run can write clean rows and a quarantine side by side. Reasons are
evaluated in a fixed order and each row gets the first one that fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termcoder.functions.text import is_blank, is_mrn, trim_ws
from termcoder.operators.checks import check_rows
from termcoder.plans import inputs
from termcoder.session import materialize, work_path
from termcoder.sources.sinks import append_table, replace_atomically
from termcoder.sources.tables import table_path

PATIENT_COLUMNS = ("record_id", "mrn", "allergies", "source_system", "entered_at", "loaded_at")
DICTIONARY_COLUMNS = ("term", "concept_id", "vocabulary", "term_type", "active", "updated_at")
#: Delay after which an entry counts as late: 48 hours, in microseconds.
LATE_AFTER_MICROS = 48 * 3600 * 1_000_000


def first_failure(checks: list[tuple[str, Column]]) -> Column:
    """Name of the first check whose condition is true, else null."""
    reason = F.lit(None).cast("string")
    for name, cond in reversed(checks):
        reason = F.when(F.coalesce(cond, F.lit(False)), F.lit(name)).otherwise(reason)
    return reason


def patient_record_reason() -> Column:
    """First failing check of a patient row, in the documented order."""
    return first_failure([
        ("null_mrn", F.col("mrn").isNull()),
        ("bad_mrn", ~is_mrn("mrn")),
        ("null_allergies", F.col("allergies").isNull()),
        ("blank_allergies", is_blank("allergies")),
        ("null_entered_at", F.col("entered_at").isNull()),
    ])


def split_patient_records(patients: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)``; quarantine rows carry all columns plus ``reason``."""
    tagged = patients.withColumn("reason", patient_record_reason())
    clean = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.where(F.col("reason").isNotNull())
    return clean, quarantine


def validate_patient_records_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean and quarantined rows; return ``record_id, reason`` of failures."""
    patients = inputs.patients(spark, data_dir, PATIENT_COLUMNS)
    clean, quarantine = split_patient_records(patients)
    out = work_path(spark, "patient_records")
    append_table(clean, out + "_clean")
    append_table(quarantine, out + "_quarantine")
    return spark.read.parquet(out + "_quarantine").select("record_id", "reason")


def check_mrn_format_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patient rows whose MRN is not 'M' and digits; a null MRN fails too."""
    patients = inputs.patients(spark, data_dir, ("record_id", "mrn"))
    return check_rows(patients, is_mrn("mrn"))


def duplicate_patient_records_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record ids delivered more than once, with their number of copies."""
    ids = inputs.patients(spark, data_dir, ("record_id",))
    return (ids.groupBy("record_id").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2))


def conflicting_patient_records_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries sharing mrn and entry time whose lists differ (null is a value)."""
    p = inputs.patients(spark, data_dir, ("record_id", "mrn", "allergies", "entered_at"))
    p = p.where(F.col("mrn").isNotNull() & F.col("entered_at").isNotNull())
    grouped = p.groupBy("mrn", "entered_at").agg(
        (F.countDistinct("allergies")
         + F.max(F.col("allergies").isNull().cast("int"))).alias("n_versions"),
        F.sort_array(F.collect_set("record_id")).alias("record_ids"))
    return grouped.where(F.col("n_versions") >= 2).select(
        "mrn", "entered_at", F.col("n_versions").cast("bigint"), "record_ids")


def delay_micros(later: str, earlier: str) -> Column:
    """Microseconds from ``earlier`` to ``later``."""
    return F.unix_micros(later) - F.unix_micros(earlier)


def late_arriving_records_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct entries that arrived more than 48 hours after entry."""
    p = inputs.patients(spark, data_dir, ("record_id", "mrn", "entered_at", "loaded_at"))
    late = p.where(F.col("entered_at").isNotNull()
                   & (delay_micros("loaded_at", "entered_at") > F.lit(LATE_AFTER_MICROS)))
    return late.dropDuplicates(["record_id"]).select(
        "record_id", "mrn", "entered_at", "loaded_at",
        (delay_micros("loaded_at", "entered_at") / F.lit(3600 * 1_000_000)).alias("delay_hours"))


def validate_dictionary(dictionary: DataFrame) -> DataFrame:
    """``term, concept_id, problem, rows`` for each problem found.

    Problems: null_term, null_concept (term present), padded_term and
    exact_repeat (second and later copies of a row over all columns).
    """
    cols = list(dictionary.columns)
    copies = dictionary.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    problems = F.array(
        F.when(F.col("term").isNull(), F.struct(F.lit("null_term").alias("p"), F.col("_copies").alias("n"))),
        F.when(F.col("concept_id").isNull() & F.col("term").isNotNull(),
               F.struct(F.lit("null_concept").alias("p"), F.col("_copies").alias("n"))),
        F.when(F.col("term") != trim_ws("term"),
               F.struct(F.lit("padded_term").alias("p"), F.col("_copies").alias("n"))),
        F.when(F.col("_copies") > 1,
               F.struct(F.lit("exact_repeat").alias("p"), (F.col("_copies") - 1).alias("n"))),
    )
    found = copies.select("term", "concept_id", F.explode(F.array_compact(problems)).alias("_x"))
    return found.groupBy("term", "concept_id", F.col("_x.p").alias("problem")).agg(
        F.sum("_x.n").cast("bigint").alias("rows"))


def validate_dictionary_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary problems counted per term, concept and problem."""
    return validate_dictionary(inputs.dictionary(spark, data_dir, DICTIONARY_COLUMNS))


def active_dictionary(dictionary: DataFrame) -> DataFrame:
    """Pairs whose latest version is active: ``term, concept_id, updated_at``.

    For each exact (term, concept_id), the rows with the greatest
    ``updated_at`` decide; any inactive one among them makes the pair
    inactive. Computed as one aggregate per pair, so no pair's history is
    sorted.
    """
    d = dictionary.where(F.col("term").isNotNull() & F.col("concept_id").isNotNull())
    # max over (updated_at, not active): the latest version, inactive first on ties.
    latest = d.groupBy("term", "concept_id").agg(
        F.max(F.struct(F.col("updated_at").alias("u"), (~F.col("active")).alias("off"))).alias("_l"))
    return latest.where(~F.col("_l.off")).select("term", "concept_id",
                                                 F.col("_l.u").alias("updated_at"))


def refresh_active_dictionary_from_dir(spark: SparkSession, data_dir: str,
                                       view_name: str = "current_dictionary") -> DataFrame:
    """Publish the active dictionary as a new version behind ``view_name``."""
    d = inputs.dictionary(spark, data_dir, ("term", "concept_id", "active", "updated_at"))
    replace_atomically(active_dictionary(d), work_path(spark, "dictionary"), view_name)
    return spark.table(view_name)



def with_repaired_mrn(patients: DataFrame) -> DataFrame:
    """Add ``repaired_mrn``: without white space around it and with a capital M, if that is well formed.

    Well-formed numbers stay as they are, others that can't be repaired are null.
    """
    trimmed = trim_ws("mrn")
    capital = F.when(trimmed.startswith("m"), F.concat(F.lit("M"), F.substr(trimmed, F.lit(2)))).otherwise(trimmed)
    return patients.withColumn("repaired_mrn", F.when(is_mrn(capital), capital))


def mistyped_mrns(patients: DataFrame) -> DataFrame:
    """``record_id, mrn, repaired_mrn, known_entries`` for every entry whose MRN is not well formed.

    ``known_entries`` counts the entries that the repaired number has as it stands.
    """
    broken = with_repaired_mrn(patients.select("record_id", "mrn").where(~F.coalesce(is_mrn("mrn"), F.lit(False)))).distinct()
    wanted = broken.where("repaired_mrn is not null").select(F.col("repaired_mrn").alias("mrn")).distinct()
    known = (patients.select("mrn", "record_id").join(wanted, "mrn", "left_semi").distinct()
             .groupBy(F.col("mrn").alias("repaired_mrn")).agg(F.count(F.lit(1)).alias("known_entries")))
    return broken.join(known, "repaired_mrn", "left").select(
        "record_id", "mrn", "repaired_mrn", F.coalesce("known_entries", F.lit(0)).alias("known_entries"))


def repair_patient_mrns_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mistyped MRNs of the folder; all entries are written with repaired ones, hopeless ones for review."""
    patients, out = spark.read.parquet(table_path(data_dir, inputs.PATIENTS)), work_path(spark, "repaired_patients")
    append_table(with_repaired_mrn(patients).withColumn("mrn", F.coalesce("repaired_mrn", "mrn")).drop("repaired_mrn"), out)
    found = materialize(mistyped_mrns(patients), "mistyped_mrns")
    append_table(found.where("repaired_mrn is null"), out + "_review")
    return found


# -- reference SQL (DuckDB) for tests -----------------------------------------

CHECK_MRN_SQL = """SELECT record_id, mrn FROM uncoded_allergies
WHERE NOT coalesce(regexp_full_match(mrn, 'M[0-9]+'), false)"""

PATIENT_REASONS_SQL = """SELECT record_id, CASE
    WHEN mrn IS NULL THEN 'null_mrn'
    WHEN NOT regexp_full_match(mrn, 'M[0-9]+') THEN 'bad_mrn'
    WHEN allergies IS NULL THEN 'null_allergies'
    WHEN trim(allergies, ' \t\r\n') = '' THEN 'blank_allergies'
    WHEN entered_at IS NULL THEN 'null_entered_at' END AS reason
FROM uncoded_allergies WHERE reason IS NOT NULL"""

DUPLICATE_RECORDS_SQL = """SELECT record_id, count(*) AS copies FROM uncoded_allergies
GROUP BY record_id HAVING count(*) >= 2"""

CONFLICTING_RECORDS_SQL = """SELECT mrn, entered_at,
       count(DISTINCT allergies) + max(CASE WHEN allergies IS NULL THEN 1 ELSE 0 END) AS n_versions,
       list_sort(list(DISTINCT record_id)) AS record_ids
FROM uncoded_allergies WHERE mrn IS NOT NULL AND entered_at IS NOT NULL
GROUP BY mrn, entered_at
HAVING count(DISTINCT allergies) + max(CASE WHEN allergies IS NULL THEN 1 ELSE 0 END) >= 2"""

LATE_RECORDS_SQL = """SELECT DISTINCT record_id, mrn, entered_at, loaded_at,
       (epoch_us(loaded_at) - epoch_us(entered_at)) / 3600000000.0 AS delay_hours
FROM uncoded_allergies
WHERE entered_at IS NOT NULL AND epoch_us(loaded_at) - epoch_us(entered_at) > 172800000000"""

VALIDATE_DICTIONARY_SQL = """WITH c AS (
  SELECT term, concept_id, vocabulary, term_type, active, updated_at, count(*) AS n
  FROM term_dictionary GROUP BY ALL),
p AS (
  SELECT term, concept_id, 'null_term' AS problem, n FROM c WHERE term IS NULL
  UNION ALL SELECT term, concept_id, 'null_concept', n FROM c WHERE concept_id IS NULL AND term IS NOT NULL
  UNION ALL SELECT term, concept_id, 'padded_term', n FROM c WHERE term <> trim(term, ' \t\r\n')
  UNION ALL SELECT term, concept_id, 'exact_repeat', n - 1 FROM c WHERE n > 1)
SELECT term, concept_id, problem, CAST(sum(n) AS BIGINT) AS rows FROM p GROUP BY ALL"""

ACTIVE_DICTIONARY_SQL = """WITH d AS (SELECT * FROM term_dictionary WHERE term IS NOT NULL AND concept_id IS NOT NULL),
l AS (SELECT term, concept_id, max(updated_at) AS updated_at FROM d GROUP BY term, concept_id)
SELECT l.term, l.concept_id, l.updated_at FROM l
WHERE NOT EXISTS (SELECT 1 FROM d WHERE d.term = l.term AND d.concept_id = l.concept_id
                  AND d.updated_at = l.updated_at AND NOT d.active)"""

REPAIRED_MRNS_SQL = """WITH b AS (SELECT DISTINCT record_id, mrn, trim(mrn, ' \t\r\n') AS t FROM uncoded_allergies
  WHERE NOT coalesce(regexp_full_match(mrn, 'M[0-9]+'), false)),
r AS (SELECT record_id, mrn, CASE WHEN regexp_full_match(t, '[mM][0-9]+') THEN 'M' || t[2:] END AS repaired_mrn FROM b)
SELECT r.*, (SELECT count(DISTINCT record_id) FROM uncoded_allergies u WHERE u.mrn = r.repaired_mrn) AS known_entries
FROM r"""
