"""Dictionary upkeep: what a release changes, codes as of a date, and how the code schemes map to each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termcoder.operators.joins import broadcast_if_small
from termcoder.operators.matching import every_member, explode_terms, key_dictionary, stand_ins
from termcoder.plans import inputs
from termcoder.plans.quality import active_dictionary
from termcoder.session import materialize, work_path
from termcoder.sources.sinks import (MOST_FILES, bucket_of, read_back, read_touched, replace_partitions,
                                     rewrite_partitions)

#: The two releases that are compared by default, by the time up to which they go.
OLD_RELEASE = "2019-07-01T00:00:00Z"
NEW_RELEASE = "2020-01-01T00:00:00Z"

#: Partitions of a coded table, by groups of concepts.
CONCEPT_BUCKETS = 256


def release_at(dictionary: DataFrame, instant: str) -> DataFrame:
    """Distinct lowercased ``term, concept_id`` in force at ``instant``."""
    known = dictionary.where(F.col("updated_at") <= F.lit(instant).cast("timestamp"))
    return key_dictionary(active_dictionary(known)).distinct()


def mapping_intervals(dictionary: DataFrame) -> DataFrame:
    """When each mapping was in force: lowercased ``term``, ``concept_id``, ``valid_from`` and ``valid_to`` (excluded).

    Of versions issued at one instant all must be active. The last interval has no end.
    """
    versions = dictionary.where("term is not null and concept_id is not null").groupBy(
        "term", "concept_id", "updated_at").agg(F.bool_and("active").alias("active"))
    later = F.lead("updated_at").over(Window.partitionBy("term", "concept_id").orderBy("updated_at"))
    return key_dictionary(versions.withColumns({"valid_from": F.col("updated_at"), "valid_to": later}).where("active"),
                          keep=("valid_from", "valid_to"))


def code_as_of_entry(patients: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``record_id, mrn, entered_at, concept_id`` by the mappings in force when each entry was made.

    Copies of an entry and synonyms count once. Entries without a time have no codes.
    """
    intervals = broadcast_if_small(mapping_intervals(dictionary))
    pieces = explode_terms(patients.where("entered_at is not null"), keep=("record_id", "entered_at"))
    in_force = (F.col("valid_from") <= F.col("entered_at")) & (
        F.col("valid_to").isNull() | (F.col("entered_at") < F.col("valid_to")))
    return pieces.join(intervals, "term").where(in_force).select("record_id", "mrn", "entered_at", "concept_id").distinct()


def code_allergies_as_of_entry_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder's entries, each coded with the dictionary of its day."""
    return code_as_of_entry(inputs.patients(spark, data_dir, ("record_id", "mrn", "allergies", "entered_at")),
                            inputs.dictionary(spark, data_dir, ("term", "concept_id", "active", "updated_at")))


def changed_pairs(old: DataFrame, new: DataFrame) -> DataFrame:
    """``term, concept_id, sides`` of the concepts whose terms differ; sides is 1 (old), 2 (new) or 3 (both)."""
    pairs = (old.withColumn("side", F.lit(1)).unionByName(new.withColumn("side", F.lit(2)))
             .groupBy("term", "concept_id").agg(F.sum("side").alias("sides")))
    return pairs.join(pairs.where("sides < 3").select("concept_id").distinct(), "concept_id", "left_semi")


def fill_coded_table(patients: DataFrame, release: DataFrame, instant: str, target: str,
                     buckets: int = CONCEPT_BUCKETS) -> str:
    """Code all entries under one release into a table that :func:`update_coded_table` can bring up to others.

    Concepts with the same terms share a partition, so an entry is shuffled once for all of them.
    """
    leaders, members = stand_ins(release)
    # the shuffle that finds repeated codes also groups them by partition, in a few parts since some drugs are very common
    codes = explode_terms(patients, keep=("record_id",)).join(leaders, "term").select(
        "record_id", "mrn", "concept_id", bucket_of(["concept_id"], buckets).alias("_bucket"),
        F.pmod(F.xxhash64("record_id"), F.lit(MOST_FILES)).alias("_part")).repartition("_bucket", "_part").distinct()
    rows = every_member(codes.drop("_part"), members).withColumn("coded_under", F.lit(instant).cast("timestamp"))
    return replace_partitions(rows, target, ["_bucket"])


def update_coded_table(patients: DataFrame, old: DataFrame, new: DataFrame, instant: str, target: str,
                       buckets: int = CONCEPT_BUCKETS) -> str:
    """Bring ``target`` from the release ``old`` to ``new``, issued at ``instant``.

    Entries are only matched with terms of concepts that the release changes, and
    only partitions with such concepts are rewritten, where rows of others are copied.
    Codes that both releases give stay as they are, so a second update changes nothing.
    """
    spark = patients.sparkSession
    pairs = materialize(changed_pairs(old, new), "changed_pairs")
    if pairs.isEmpty():
        return target
    leaders, members = stand_ins(pairs.select(F.struct("term", "sides").alias("term"), "concept_id"))
    keyed = leaders.select("term.term", "term.sides", "concept_id")
    changes = materialize(
        explode_terms(patients, keep=("record_id",)).join(keyed, "term")
        .groupBy("record_id", "mrn", "concept_id").agg(F.bit_or("sides").alias("sides")).where("sides < 3")
        .withColumn("_bucket", bucket_of(["concept_id"], buckets)), "code_changes")
    concepts = broadcast_if_small(pairs.select("concept_id").distinct())
    touched = materialize(read_back(spark, target).join(concepts, "concept_id", "left_semi").select("_bucket").union(
        changes.where("sides = 2").select("_bucket")).distinct(), "touched_partitions")
    current = read_touched(target, touched, buckets).where("concept_id is not null")
    held = current.join(concepts, "concept_id", "left_semi")
    changed = every_member(changes, members).withColumnRenamed("_bucket", "_new_bucket")
    rows = held.unionByName(changed, allowMissingColumns=True).groupBy("record_id", "mrn", "concept_id").agg(
        F.max("coded_under").alias("coded_under"), F.coalesce(F.max("_bucket"), F.max("_new_bucket")).alias("_bucket"),
        F.max("sides").alias("sides")).where("sides is null or sides = 2").drop("sides").withColumn(
        "coded_under", F.coalesce("coded_under", F.lit(instant).cast("timestamp")))
    # a row without a code replaces a partition whose codes are all retired
    return rewrite_partitions(rows.unionByName(touched, allowMissingColumns=True), target, ["_bucket"],
                              kept=current.join(concepts, "concept_id", "left_anti"))


def read_coded_table(spark: SparkSession, target: str) -> DataFrame:
    """``record_id, mrn, concept_id, coded_under`` of a table of :func:`fill_coded_table`."""
    return read_back(spark, target).where("concept_id is not null").select(
        "record_id", "mrn", "concept_id", "coded_under")


def recode_for_dictionary_release_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder's entries coded as of mid-2019, then brought up to the release of 2020."""
    versions = inputs.dictionary(spark, data_dir, ("term", "concept_id", "active", "updated_at"))
    patients = inputs.patients(spark, data_dir, ("record_id", "mrn", "allergies"))
    old, new = release_at(versions, OLD_RELEASE), release_at(versions, NEW_RELEASE)
    target = fill_coded_table(patients, old, OLD_RELEASE, work_path(spark, "coded_entries"))
    return read_coded_table(spark, update_coded_table(patients, old, new, NEW_RELEASE, target))


def release_impact(patients: DataFrame, old: DataFrame, new: DataFrame) -> DataFrame:
    """``mrn, concept_id, change``: coded allergies that only one release gives.

    ``change`` is ``gained`` for the new release and ``lost`` for the old one.
    Patient rows are read once, and only matched with concepts whose terms
    differ between the releases.
    """
    keyed = broadcast_if_small(changed_pairs(old, new))
    held = explode_terms(patients).join(keyed, "term").groupBy("mrn", "concept_id").agg(
        F.bit_or("sides").alias("sides"))
    return held.where("sides < 3").select(
        "mrn", "concept_id", F.when(F.col("sides") == 2, "gained").otherwise("lost").alias("change"))


def dictionary_release_impact_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coded allergies that patients gain or lose from mid-2019 to the start of 2020."""
    versions = inputs.dictionary(spark, data_dir, ("term", "concept_id", "active", "updated_at"))
    return release_impact(inputs.patients(spark, data_dir),
                          release_at(versions, OLD_RELEASE), release_at(versions, NEW_RELEASE))


def vocabulary_crosswalk(dictionary: DataFrame) -> DataFrame:
    """``rxnorm_id, snomed_id, shared_terms, one_to_one`` for concepts that share a term."""
    keyed = key_dictionary(dictionary, keep=("vocabulary",)).distinct()
    rxnorm, snomed = (keyed.where(F.col("vocabulary") == name).select("term", F.col("concept_id").alias(out))
                      for name, out in (("RXNORM", "rxnorm_id"), ("SNOMED", "snomed_id")))
    links = rxnorm.join(snomed, "term").groupBy("rxnorm_id", "snomed_id").agg(
        F.count(F.lit(1)).alias("shared_terms"))
    partners = [F.count(F.lit(1)).over(Window.partitionBy(c)) for c in ("rxnorm_id", "snomed_id")]
    return links.withColumn("one_to_one", (partners[0] == 1) & (partners[1] == 1))


def vocabulary_crosswalk_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """RxNorm and SNOMED concepts of the dictionary that share a term."""
    return vocabulary_crosswalk(inputs.dictionary(spark, data_dir, ("term", "concept_id", "vocabulary")))


# -- reference SQL (DuckDB) for tests -----------------------------------------

_HELD_SQL = """SELECT DISTINCT mrn, concept_id FROM (
  SELECT mrn, lower(unnest(string_split(allergies, ','))) AS term FROM uncoded_allergies
  WHERE mrn IS NOT NULL AND allergies IS NOT NULL) p
JOIN (SELECT lower(term) AS term, concept_id FROM (
        SELECT *, rank() OVER (PARTITION BY term, concept_id ORDER BY updated_at DESC) AS age
        FROM term_dictionary WHERE term IS NOT NULL AND concept_id IS NOT NULL
          AND updated_at <= TIMESTAMPTZ '{}') v
      WHERE age = 1 GROUP BY v.term, concept_id HAVING bool_and(active)) k USING (term)"""

RELEASE_IMPACT_SQL = f"""WITH o AS ({_HELD_SQL.format('2019-07-01 00:00:00+00')}),
n AS ({_HELD_SQL.format('2020-01-01 00:00:00+00')})
SELECT *, 'gained' AS change FROM (SELECT * FROM n EXCEPT SELECT * FROM o)
UNION ALL SELECT *, 'lost' FROM (SELECT * FROM o EXCEPT SELECT * FROM n)"""

CROSSWALK_SQL = """WITH k AS (SELECT DISTINCT lower(term) AS term, concept_id, vocabulary FROM term_dictionary
  WHERE term IS NOT NULL AND concept_id IS NOT NULL),
x AS (SELECT r.concept_id AS rxnorm_id, s.concept_id AS snomed_id, count(*) AS shared_terms
      FROM k r JOIN k s USING (term) WHERE r.vocabulary = 'RXNORM' AND s.vocabulary = 'SNOMED' GROUP BY ALL)
SELECT x.*, (SELECT count(*) FROM x y WHERE y.rxnorm_id = x.rxnorm_id OR y.snomed_id = x.snomed_id) = 1 AS one_to_one
FROM x"""

AS_OF_ENTRY_SQL = """WITH p AS (
  SELECT DISTINCT record_id, mrn, entered_at, lower(unnest(string_split(allergies, ','))) AS term FROM uncoded_allergies
  WHERE mrn IS NOT NULL AND allergies IS NOT NULL AND entered_at IS NOT NULL),
d AS (SELECT term, concept_id, updated_at, bool_and(active) AS active FROM term_dictionary
      WHERE term IS NOT NULL AND concept_id IS NOT NULL GROUP BY ALL),
m AS (SELECT p.*, d.concept_id, arg_max(d.active, d.updated_at) AS active FROM p JOIN d ON lower(d.term) = p.term
      AND d.updated_at <= p.entered_at GROUP BY p.record_id, p.mrn, p.entered_at, p.term, d.term, d.concept_id)
SELECT DISTINCT record_id, mrn, entered_at, concept_id FROM m WHERE active"""

_CODED_SQL = _HELD_SQL.replace("DISTINCT mrn", "DISTINCT record_id, mrn").replace("SELECT mrn", "SELECT record_id, mrn")

RECODED_SQL = f"""WITH o AS ({_CODED_SQL.format('2019-07-01 00:00:00+00')}),
n AS ({_CODED_SQL.format('2020-01-01 00:00:00+00')})
SELECT n.*, CASE WHEN o.record_id IS NULL THEN TIMESTAMPTZ '2020-01-01 00:00:00+00'
                 ELSE TIMESTAMPTZ '2019-07-01 00:00:00+00' END AS coded_under
FROM n LEFT JOIN o USING (record_id, concept_id)"""
