"""Run the streaming jobs over a data folder until all input has been read.

Each run uses ``Trigger.availableNow``: the query processes every file
present at start (in as many micro-batches as its rate limits allow) and
stops. The sinks are then read back as ordinary tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from termcoder.plans import inputs
from termcoder.session import work_path
from termcoder.sources.tables import table_path
from termcoder.streaming import jobs


def _finish(*queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception():
            raise RuntimeError(f"streaming query {q.name} failed: {q.exception()}")


def stream_code_allergies_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code the patient table as a stream and read the sink back."""
    out = work_path(spark, "stream_coded")
    q = jobs.start_code_allergies(spark, table_path(data_dir, inputs.PATIENTS),
                                  inputs.dictionary(spark, data_dir), out, out + "_checkpoint")
    _finish(q)
    return spark.read.parquet(out).select("record_id", "mrn", "concept_id")


def stream_dedup_records_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the patient table as a stream and read the sink back."""
    out = work_path(spark, "stream_dedup")
    q = jobs.start_dedup_records(spark, table_path(data_dir, inputs.PATIENTS), out, out + "_checkpoint")
    _finish(q)
    return spark.read.parquet(out).select(*jobs.PATIENT_SCHEMA.fieldNames())


def stream_first_seen_patient_concepts_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-seen alerts over the patient table as a stream."""
    out = work_path(spark, "stream_alerts")
    q = jobs.start_first_seen_alerts(spark, table_path(data_dir, inputs.PATIENTS),
                                     inputs.dictionary(spark, data_dir), out, out + "_checkpoint")
    _finish(q)
    return spark.read.parquet(out).select("mrn", "concept_id", "first_loaded_at", "record_id")


def stream_hourly_term_counts_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly counts after the whole table has arrived: those of closed hours and of hours still open."""
    out = work_path(spark, "stream_hourly")
    _finish(*jobs.start_hourly_term_counts(spark, table_path(data_dir, inputs.PATIENTS), out, out + "_late",
                                           out + "_checkpoint"))
    return jobs.hourly_counts(spark, out, out + "_checkpoint").all()


def stream_load_allergy_feed_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed as a stream and read the accepted records back."""
    out = work_path(spark, "stream_feed")
    a, r = jobs.start_feed_loader(spark, table_path(data_dir, inputs.FEED), out + "_records",
                                  out + "_quarantine", out + "_checkpoint")
    _finish(a, r)
    return spark.read.parquet(out + "_records").select("mrn", "allergies")


# -- reference SQL (DuckDB) for tests: results after all input has arrived ----

STREAM_CODED_SQL = """WITH p AS (
  SELECT record_id, mrn, lower(unnest(string_split(allergies, ','))) AS term FROM uncoded_allergies
  WHERE mrn IS NOT NULL AND allergies IS NOT NULL),
k AS (SELECT lower(term) AS term, concept_id FROM term_dictionary
      WHERE term IS NOT NULL AND concept_id IS NOT NULL)
SELECT record_id, mrn, concept_id FROM p JOIN k USING (term)"""

STREAM_DEDUP_SQL = """SELECT DISTINCT record_id, mrn, allergies, source_system, entered_at, loaded_at
FROM uncoded_allergies"""

STREAM_FIRST_SEEN_SQL = """WITH p AS (
  SELECT record_id, mrn, loaded_at, lower(unnest(string_split(allergies, ','))) AS term
  FROM uncoded_allergies WHERE mrn IS NOT NULL AND allergies IS NOT NULL),
k AS (SELECT lower(term) AS term, concept_id FROM term_dictionary
      WHERE term IS NOT NULL AND concept_id IS NOT NULL),
c AS (SELECT mrn, concept_id, loaded_at, record_id FROM p JOIN k USING (term))
SELECT mrn, concept_id, min(loaded_at) AS first_loaded_at,
       min(record_id) FILTER (WHERE loaded_at = (SELECT min(c2.loaded_at) FROM c c2
                                                 WHERE c2.mrn = c.mrn AND c2.concept_id = c.concept_id))
         AS record_id
FROM c GROUP BY mrn, concept_id"""

STREAM_HOURLY_SQL = """WITH r AS (
  SELECT DISTINCT record_id, allergies, entered_at FROM uncoded_allergies
  WHERE mrn IS NOT NULL AND allergies IS NOT NULL AND entered_at IS NOT NULL
    AND epoch_us(loaded_at) - epoch_us(entered_at) <= 172800000000),
p AS (SELECT date_trunc('hour', entered_at) AS window_start,
             lower(unnest(string_split(allergies, ','))) AS term FROM r)
SELECT window_start, term, count(*) AS pieces FROM p GROUP BY 1, 2"""
