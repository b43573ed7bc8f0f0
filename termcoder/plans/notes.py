"""Allergies in running text: mentions of dictionary terms, and an index of all words.

Lists are coded piece by piece, which finds nothing in a note of several
thousand words. These jobs search the text itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termcoder.functions.text import lower_simple
from termcoder.operators.joins import broadcast_if_small
from termcoder.operators.matching import key_dictionary
from termcoder.operators.mentions import WORD_PATTERN, find_mentions
from termcoder.operators.ordering import pages_by_key
from termcoder.plans import inputs
from termcoder.session import work_path
from termcoder.sources.sinks import append_table, read_back

#: Entries that one page of the word index lists.
PAGE_SIZE = 1000


def annotate_notes(patients: DataFrame, dictionary: DataFrame) -> DataFrame:
    """``record_id, mrn, start, term, concept_id`` for every dictionary term mentioned in an entry.

    Entries are searched in full, wherever commas stand. ``start`` counts code points
    from 1. Terms are trimmed and lowercased; copies of an entry count once.
    """
    keyed = key_dictionary(dictionary, trim=True).distinct()
    entries = patients.where("mrn is not null and allergies is not null").select(
        "record_id", "mrn", lower_simple("allergies").alias("text"))
    mentions = find_mentions(entries, keyed.select("term"), "text", keep=("record_id", "mrn")).distinct()
    return mentions.join(broadcast_if_small(keyed), "term").select("record_id", "mrn", "start", "term", "concept_id")


def annotate_allergy_notes_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every dictionary term mentioned anywhere in the folder's allergy entries."""
    return annotate_notes(inputs.patients(spark, data_dir, ("record_id", "mrn", "allergies")),
                          inputs.dictionary(spark, data_dir))


def index_words(entries: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """``word, page, record_ids, entries``: the entries that have each word, in pages.

    Words are lowercased; ASCII characters other than letters and digits separate them.
    """
    words = F.array_distinct(F.regexp_extract_all(lower_simple("allergies"), F.lit(f"({WORD_PATTERN})")))
    postings = entries.where("allergies is not null").select(F.explode(words).alias("word"), "record_id").distinct()
    return pages_by_key(postings, "word", "record_id", page_size, values_col="record_ids", total_col="entries")


def write_word_index(index: DataFrame, target: str) -> str:
    """Append the index to ``target``, sorted by word in each file, so a search opens few row groups."""
    return append_table(index.repartitionByRange("word", "page").sortWithinPartitions("word", "page"), target)


def index_allergy_words_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """The word index of the folder's allergy entries, written as a table and read back."""
    index = index_words(inputs.patients(spark, data_dir, ("record_id", "allergies")))
    return read_back(spark, write_word_index(index, work_path(spark, "word_index")))


# -- reference SQL (DuckDB) for tests -----------------------------------------

WORD_INDEX_SQL = r"""WITH w AS (
  SELECT DISTINCT unnest(regexp_extract_all(lower(allergies), '[^\x00-/:-@\[-`{-\x7f]+')) AS word, record_id
  FROM uncoded_allergies WHERE allergies IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY word ORDER BY record_id) - 1 AS i,
             count(*) OVER (PARTITION BY word) AS entries FROM w)
SELECT word, CAST(i // 1000 + 1 AS INTEGER) AS page, list(record_id ORDER BY record_id) AS record_ids, entries
FROM n GROUP BY word, i // 1000, entries"""
