"""Loading a pipe-delimited allergy feed into patient records.

Each feed line is meant as ``<mrn>|<allergies>``. One trailing carriage
return is removed, then checks run in order and a line gets the first
failing one as its reason:

1. ``blank``: empty or white space only;
2. ``separator``: not exactly one '|';
3. ``bad_mrn``: the part before '|' is not 'M' followed by ASCII digits;
4. ``empty_allergies``: nothing after the '|'.

Accepted lines become ``(mrn, allergies)`` exactly as written; rejected
lines keep the original text and the reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termcoder.functions.text import count_occurrences, is_blank, is_mrn, strip_one_trailing_cr
from termcoder.operators.joins import broadcast_if_small
from termcoder.operators.matching import all_matches_join, explode_terms, key_dictionary
from termcoder.plans import inputs
from termcoder.plans.quality import first_failure
from termcoder.session import work_path
from termcoder.sources.sinks import (TableExistsError, append_table, read_back, snapshot_name, table_exists,
                                     write_snapshot)
from termcoder.sources.tables import read_table, scan_records, select_columns
from termcoder.sources.text import read_lines

SEPARATOR = "|"


def feed_reason(line: Column) -> Column:
    """First failing check of a stripped feed line, or null if it parses."""
    mrn = F.substring_index(line, SEPARATOR, 1)
    rest = F.substring_index(line, SEPARATOR, -1)
    return first_failure([
        ("blank", is_blank(line)),
        ("separator", count_occurrences(line, SEPARATOR) != 1),
        ("bad_mrn", ~is_mrn(mrn)),
        ("empty_allergies", rest == ""),
    ])


def parse_feed(lines: DataFrame, col: str = "value") -> tuple[DataFrame, DataFrame]:
    """``(accepted, rejected)``: ``mrn, allergies`` and ``value, reason``."""
    stripped = strip_one_trailing_cr(col)
    tagged = lines.select(F.col(col).alias("value"), stripped.alias("_line")).withColumn(
        "reason", feed_reason(F.col("_line")))
    accepted = tagged.where(F.col("reason").isNull()).select(
        F.substring_index("_line", SEPARATOR, 1).alias("mrn"),
        F.substring_index("_line", SEPARATOR, -1).alias("allergies"))
    rejected = tagged.where(F.col("reason").isNotNull()).select("value", "reason")
    return accepted, rejected


def load_allergy_feed(spark: SparkSession, feed_path: str, records_table: str,
                      quarantine_table: str, fmt: str = "text") -> str:
    """Read raw feed lines, append accepted records and quarantined lines.

    ``fmt='text'`` reads a text file or folder as raw lines (no quoting, no
    header handling); any other format must hold the lines in ``value``.
    """
    if fmt == "text":
        lines = read_lines(spark, feed_path)
    else:
        lines = spark.read.format(fmt).load(feed_path).select("value")
    accepted, rejected = parse_feed(lines)
    append_table(rejected, quarantine_table)
    return append_table(accepted, records_table)


def load_allergy_feed_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted feed records appended to a records table, rejects to a quarantine."""
    accepted, rejected = parse_feed(inputs.feed(spark, data_dir))
    out = work_path(spark, "feed")
    append_table(rejected, out + "_quarantine")
    append_table(accepted, out + "_records")
    return read_back(spark, out + "_records")


def code_allergy_feed(spark: SparkSession, feed_source: str, dictionary_source: str, output_base: str,
                      quarantine: str, run_ts: int | None = None, feed_columns: Sequence[str] = ("MRN", "allergies"),
                      dictionary_columns: Sequence[str] = ("term", "concept_id"), line_column: str = "value",
                      feed_format: str = "parquet", dictionary_format: str = "parquet",
                      output_format: str = "parquet") -> str:
    """Raw feed lines to a new table of codes, in one run.

    ``feed_columns`` name the record number and the list of the parsed records,
    ``dictionary_columns`` the term and the code; the result has the record number and
    the code under those names. Sources are catalog tables, or paths of the given
    formats; a table without a named column fails before anything is written. Lines that
    do not parse go to ``quarantine`` with the reason. The matches go to
    ``<output_base>_<run_ts>``, which must not exist. Returns its name.
    """
    (id_name, list_name), (term_name, code_name) = feed_columns, dictionary_columns
    target = snapshot_name(output_base, run_ts)
    if table_exists(spark, target):
        raise TableExistsError(f"snapshot {target} already exists")
    lines = select_columns(read_table(spark, feed_source, feed_format), {line_column: "value"})
    keyed = key_dictionary(scan_records(spark, dictionary_source, [term_name, code_name], dictionary_format),
                           term_name, code_name)
    accepted, rejected = parse_feed(lines)
    append_table(rejected, quarantine, fmt=output_format)
    terms = explode_terms(accepted.toDF(id_name, list_name), id_name, list_name)
    coded = all_matches_join(terms, broadcast_if_small(keyed)).select(id_name, code_name)
    return write_snapshot(coded, output_base, int(target.rsplit("_", 1)[1]), output_format)


def feed_rejected_lines_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed line that fails to parse, with the first failing check."""
    return parse_feed(inputs.feed(spark, data_dir))[1]


# -- reference SQL (DuckDB) for tests -----------------------------------------

_FEED_REASON = """CASE
    WHEN trim(l, ' \t\r\n') = '' THEN 'blank'
    WHEN len(l) - len(replace(l, '|', '')) <> 1 THEN 'separator'
    WHEN NOT regexp_full_match(split_part(l, '|', 1), 'M[0-9]+') THEN 'bad_mrn'
    WHEN split_part(l, '|', 2) = '' THEN 'empty_allergies' END"""

FEED_ACCEPTED_SQL = f"""SELECT split_part(l, '|', 1) AS mrn, split_part(l, '|', 2) AS allergies
FROM (SELECT regexp_replace(value, '\\r$', '') AS l FROM allergy_feed) f
WHERE ({_FEED_REASON}) IS NULL"""

FEED_REJECTED_SQL = f"""SELECT value, {_FEED_REASON} AS reason
FROM (SELECT value, regexp_replace(value, '\\r$', '') AS l FROM allergy_feed) f
WHERE reason IS NOT NULL"""
