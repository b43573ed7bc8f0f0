"""Readers for the project's tables inside a data folder.

Each reader names exactly the columns its callers need, so Parquet scans
stay narrow. Table names:

* ``uncoded_allergies``: record_id, mrn, allergies, source_system,
  entered_at, loaded_at. One row per allergy list as entered in a chart.
* ``term_dictionary``: term, concept_id, vocabulary, term_type, active,
  updated_at. Drug terms mapped to concept codes.
* ``lexicon_lines``: value. A tab-separated drug lexicon, one line per row.
* ``allergy_feed``: value. A ``<mrn>|<allergies>`` feed, one line per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from termcoder.operators.joins import broadcast_if_small
from termcoder.operators.matching import key_dictionary
from termcoder.sources.tables import select_columns, table_path

PATIENTS = "uncoded_allergies"
DICTIONARY = "term_dictionary"
LEXICON = "lexicon_lines"
FEED = "allergy_feed"

#: Lexicon columns used for the vocabulary (zero-based): drug name,
#: misspellings, street names, brand names.
LEXICON_COLUMNS = (1, 3, 4, 5)
#: Tokens containing either of these are left out of the vocabulary.
LEXICON_BLOCKLIST = ("_", "-")


def read(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str]) -> DataFrame:
    """Read ``columns`` of table ``name`` in ``data_dir``; a missing column fails."""
    return select_columns(spark.read.parquet(table_path(data_dir, name)), list(columns))


def patients(spark: SparkSession, data_dir: str,
             columns: Sequence[str] = ("mrn", "allergies")) -> DataFrame:
    """Patient rows: the named columns of ``uncoded_allergies``."""
    return read(spark, data_dir, PATIENTS, columns)


def dictionary(spark: SparkSession, data_dir: str,
               columns: Sequence[str] = ("term", "concept_id")) -> DataFrame:
    """Dictionary rows: the named columns of ``term_dictionary``."""
    return read(spark, data_dir, DICTIONARY, columns)


def keyed_dictionary(spark: SparkSession, data_dir: str, trim: bool = False,
                     keep: Sequence[str] = ()) -> DataFrame:
    """Lowercased (term, concept_id) rows, broadcast when measured small."""
    keyed = key_dictionary(dictionary(spark, data_dir, ("term", "concept_id", *keep)),
                           trim=trim, keep=keep)
    return broadcast_if_small(keyed)


def known_terms(spark: SparkSession, data_dir: str, trim: bool = False) -> DataFrame:
    """Distinct lowercased dictionary terms, broadcast when measured small."""
    keyed = key_dictionary(dictionary(spark, data_dir), trim=trim)
    return broadcast_if_small(keyed.select("term").distinct())


def lexicon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon lines: ``value`` of ``lexicon_lines``."""
    return read(spark, data_dir, LEXICON, ["value"])


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines: ``value`` of ``allergy_feed``."""
    return read(spark, data_dir, FEED, ["value"])
