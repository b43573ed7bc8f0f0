"""Lexicon jobs: a tab-separated drug lexicon to a clean vocabulary.

The vocabulary plan is read lines → skip empty lines → split on tab → pick
columns → split on comma → distinct → drop blocklisted tokens → append to a
table. The only shuffle is the distinct, which Spark runs as a partial
aggregate before the exchange. Lines too short for the chosen columns are
quarantined instead of failing the job.

Lexicon lines hold, by zero-based cell: 0 entry id, 1 drug name, 2 concept
code, 3 misspellings, 4 street names, 5 brand names, 6 notes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termcoder.functions.text import lower_simple, split_literal, strip_one_trailing_cr
from termcoder.operators.joins import broadcast_if_small
from termcoder.operators.matching import key_dictionary
from termcoder.operators.ordering import seeded_shuffle, sliding_lists, top_k
from termcoder.operators.tokens import (TAB, comma_tokens, distinct_tokens, drop_empty_lines,
                                        explode_columns, explode_delimited, first_blocking_pattern, regex_exclude,
                                        short_lines, tokenize_columns)
from termcoder.plans import inputs
from termcoder.session import materialize, work_path
from termcoder.sources.sinks import append_table, has_rows_to_read, read_back
from termcoder.sources.text import read_lines, split_writable_lines, write_lines

COLUMNS = inputs.LEXICON_COLUMNS
BLOCKLIST = inputs.LEXICON_BLOCKLIST
#: Seed of the reproducible vocabulary shuffle.
SHUFFLE_SEED = 42


def vocabulary(lines: DataFrame, columns: Sequence[int] = COLUMNS,
               blocklist: Sequence[str] = BLOCKLIST, on_short: str = "skip") -> DataFrame:
    """Distinct comma tokens of ``columns`` minus blocklisted ones: ``name``."""
    return regex_exclude(tokenize_columns(lines, columns, on_short=on_short), blocklist)


def build_lexicon(spark: SparkSession, input_path: str, output: str,
                  columns: Sequence[int] = COLUMNS, blocklist: Sequence[str] = BLOCKLIST,
                  quarantine: str | None = None) -> str:
    """Text lexicon file to vocabulary table.

    Reads raw lines (no quoting or header handling), appends the vocabulary
    to ``output`` (created if absent) and, when ``quarantine`` is given,
    appends the lines too short for ``columns`` there; without it, a short line
    fails the job, so no line is lost silently. Returns ``output``.
    """
    lines = read_lines(spark, input_path)
    if quarantine:
        append_table(short_lines(lines, columns), quarantine)
    return append_table(vocabulary(
        lines, columns, blocklist, on_short="skip" if quarantine else "raise"), output)


def append_new_names(lines: DataFrame, target: str, quarantine: str, columns: Sequence[int] = COLUMNS,
                     blocklist: Sequence[str] = BLOCKLIST) -> DataFrame:
    """Append the names of a lexicon release that the vocabulary ``target`` lacks; returns them.

    Names are compared exactly. The vocabulary (column ``name``) is only scanned: the
    release travels to it while it is small enough. Lines too short for ``columns`` go
    to ``quarantine``. A release that comes again, or in pieces, adds no name twice.
    """
    spark = lines.sparkSession
    append_table(short_lines(lines, columns), quarantine)
    names = materialize(vocabulary(lines, columns, blocklist), "release_names")
    if has_rows_to_read(spark, target):
        held = read_back(spark, target).join(broadcast_if_small(names), "name", "left_semi").distinct()
        # written apart, since the append changes what a later read finds
        names = materialize(names.join(held, "name", "left_anti"), "new_names")
    append_table(names, target)
    return names


def expanded_dictionary(dictionary: DataFrame, lines: DataFrame, on_short: str = "skip") -> DataFrame:
    """Dictionary pairs and those of the lexicon's coded drugs: ``term, concept_id, source``.

    Lexicon terms are the names, misspellings, street names and brands of lines with a
    numeric code, unless blank, blocklisted or in the dictionary, whose terms keep
    exactly their concepts. With ``on_short='raise'`` a line with too few cells fails the job.
    """
    known = key_dictionary(dictionary).distinct()
    stripped = lines.select(strip_one_trailing_cr("value").alias("value"))
    cells = explode_columns(stripped.withColumn("concept_id", F.get(split_literal("value", TAB), 2)), COLUMNS,
                            on_short=on_short, keep=("concept_id",)).where(F.col("concept_id").rlike(r"^[0-9]+\z"))
    pieces = explode_delimited(cells, out="term", keep=("concept_id",)).where(F.trim("term") != "")
    for pattern in BLOCKLIST:
        pieces = pieces.where(~F.col("term").contains(pattern))
    added = pieces.select(lower_simple("term").alias("term"), "concept_id").distinct()
    added = added.join(broadcast_if_small(known.select("term").distinct()), "term", "left_anti")
    return known.withColumn("source", F.lit("dictionary")).unionByName(added.withColumn("source", F.lit("lexicon")))


def expand_dictionary_from_lexicon_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """The folder's dictionary with the lexicon's coded names, written as a dictionary table; short lines apart."""
    lines, out = inputs.lexicon(spark, data_dir), work_path(spark, "expanded_dictionary")
    append_table(short_lines(lines.select(strip_one_trailing_cr("value").alias("value")), COLUMNS), out + "_quarantine")
    return read_back(spark, append_table(expanded_dictionary(inputs.dictionary(spark, data_dir), lines), out))


def lexicon_variant_map(lines: DataFrame) -> DataFrame:
    """Lowercased (variant, drug_name) pairs from cells 3-5 and cell 1.

    A trailing carriage return is removed from the line first. Empty
    variants, empty drug names and variants equal to their drug name are
    dropped; pairs are distinct.
    """
    stripped = lines.select(strip_one_trailing_cr("value").alias("value"))
    cells = explode_columns(stripped.withColumn("_drug", F.get(split_literal("value", TAB), 1)),
                            (3, 4, 5), on_short="skip", keep=("_drug",))
    pairs = cells.select(F.explode(split_literal("cell", ",")).alias("_v"), "_drug")
    return (pairs.select(lower_simple("_v").alias("variant"), lower_simple("_drug").alias("drug_name"))
            .where((F.col("variant") != "") & (F.col("drug_name") != "")
                   & (F.col("variant") != F.col("drug_name")))
            .distinct())


def lexicon_cells_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells 1, 3, 4 and 5 of each usable lexicon line, one row per cell.

    Lines with too few cells are written to a rejected-lines table with
    their cell count, so they are reported rather than skipped silently.
    """
    lines = inputs.lexicon(spark, data_dir)
    append_table(short_lines(lines, COLUMNS), work_path(spark, "lexicon_rejected_lines"))
    return explode_columns(lines, COLUMNS, on_short="skip")


def lexicon_comma_tokens_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every comma piece of the chosen lexicon cells, repeats and empties kept."""
    return comma_tokens(inputs.lexicon(spark, data_dir), COLUMNS, on_short="skip")


def lexicon_distinct_tokens_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct comma tokens of the chosen lexicon cells, compared exactly."""
    return tokenize_columns(inputs.lexicon(spark, data_dir), COLUMNS, on_short="skip")


def lexicon_token_counts_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each raw lexicon token occurs before the blocklist."""
    tokens = comma_tokens(inputs.lexicon(spark, data_dir), COLUMNS, on_short="skip")
    return tokens.groupBy("token").agg(F.count(F.lit(1)).alias("occurrences"))


def validate_lexicon_lines_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty lexicon lines with fewer than six tab cells, with their cell count."""
    return short_lines(inputs.lexicon(spark, data_dir), COLUMNS)


def build_drug_lexicon_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary of the data folder's lexicon, appended to a new table."""
    out = work_path(spark, "drugs")
    lines = inputs.lexicon(spark, data_dir)
    append_table(short_lines(lines, COLUMNS), out + "_quarantine")
    append_table(vocabulary(lines), out)
    return read_back(spark, out)


def lexicon_text_round_trip_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lexicon as a plain text file and scan it back raw.

    Lines never contain a line feed, so with ``\\n`` as the separator on both
    sides every line, carriage returns included, comes back unchanged.
    """
    out = work_path(spark, "lexicon_text")
    write_lines(inputs.lexicon(spark, data_dir), out, line_sep="\n")
    return read_lines(spark, out, line_sep="\n")


def non_empty_lines_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon lines other than the empty string; white-space lines stay."""
    return drop_empty_lines(inputs.lexicon(spark, data_dir))


def vocabulary_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vocabulary names of the data folder's lexicon, without writing them."""
    return vocabulary(inputs.lexicon(spark, data_dir))


def blocked_lexicon_tokens_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tokens the blocklist removes, with the first pattern that matches."""
    tokens = tokenize_columns(inputs.lexicon(spark, data_dir), COLUMNS, on_short="skip")
    return first_blocking_pattern(tokens, BLOCKLIST)


def lexicon_variant_map_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercased misspelling, street-name and brand variants mapped to drug names."""
    return lexicon_variant_map(inputs.lexicon(spark, data_dir))


def vocabulary_case_variants_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vocabulary names that differ only by case, grouped by lowercased form."""
    names = vocabulary_from_dir(spark, data_dir)
    grouped = names.groupBy(lower_simple("name").alias("lower_name")).agg(
        F.sort_array(F.collect_list("name")).alias("names"))
    return (grouped.where(F.size("names") >= 2)
            .select("lower_name", "names", F.size("names").cast("int").alias("n_names")))


def lexicon_dictionary_coverage_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lowercased drug name: distinct lexicon lines and dictionary concepts."""
    lines = drop_empty_lines(inputs.lexicon(spark, data_dir)).distinct()
    cells = split_literal("value", TAB)
    named = (lines.where(F.size(cells) >= max(COLUMNS) + 1)
             .select(lower_simple(F.get(cells, 1)).alias("drug_name")))
    entries = named.groupBy("drug_name").agg(F.count(F.lit(1)).alias("entries"))
    keyed = key_dictionary(inputs.dictionary(spark, data_dir))
    concepts = broadcast_if_small(
        keyed.groupBy(F.col("term").alias("drug_name")).agg(
            F.countDistinct("concept_id").alias("concepts")))
    return (entries.join(concepts, "drug_name", "left")
            .select("drug_name", "entries",
                    F.coalesce("concepts", F.lit(0)).cast("bigint").alias("concepts")))


def export_vocabulary_text(names: DataFrame, path: str) -> DataFrame:
    """Write writable names as text lines into ``path``; return the rejected ones."""
    writable, rejected = split_writable_lines(names, "name")
    write_lines(writable, path)
    return rejected


def export_vocabulary_text_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the vocabulary as text lines and read the folder back."""
    out = work_path(spark, "vocabulary_text")
    rejected = export_vocabulary_text(vocabulary_from_dir(spark, data_dir), out)
    append_table(rejected, out + "_rejected")
    return read_lines(spark, out, line_sep="\n")


def shuffle_vocabulary_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded, partition-independent permutation of the vocabulary names."""
    return seeded_shuffle(vocabulary_from_dir(spark, data_dir), "name", SHUFFLE_SEED)


def sliding_term_windows_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comma lists of 1 to 5 consecutive shuffled vocabulary names."""
    return sliding_lists(shuffle_vocabulary_from_dir(spark, data_dir), "name", "pos")


def top_k_largest_names_from_dir(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k greatest vocabulary names in code-point order, ranked."""
    names = vocabulary_from_dir(spark, data_dir).where(F.col("name").isNotNull())
    return top_k(names, k, [F.col("name").desc()]).select("rank", "name")


# -- reference SQL (DuckDB) for tests -----------------------------------------

#: Cells 1, 3, 4 and 5 of non-empty lines with at least six tab cells.
CELLS_SQL = """SELECT CAST(i AS INTEGER) AS column_index, c[i + 1] AS cell
FROM (SELECT string_split(value, chr(9)) AS c FROM lexicon_lines WHERE value <> '') l,
     (SELECT unnest([1, 3, 4, 5]) AS i) idx
WHERE len(c) >= 6"""

COMMA_TOKENS_SQL = f"""SELECT unnest(string_split(cell, ',')) AS token FROM ({CELLS_SQL}) x"""

DISTINCT_TOKENS_SQL = f"""SELECT DISTINCT token FROM ({COMMA_TOKENS_SQL}) t"""

VOCABULARY_SQL = f"""SELECT token AS name FROM ({DISTINCT_TOKENS_SQL}) t
WHERE NOT contains(token, '_') AND NOT contains(token, '-')"""

TOKEN_COUNTS_SQL = f"""SELECT token, count(*) AS occurrences FROM ({COMMA_TOKENS_SQL}) t GROUP BY token"""

SHORT_LINES_SQL = """SELECT value, CAST(len(string_split(value, chr(9))) AS INTEGER) AS n_cells
FROM lexicon_lines WHERE value <> '' AND len(string_split(value, chr(9))) < 6"""

BLOCKED_TOKENS_SQL = f"""SELECT token, CASE WHEN contains(token, '_') THEN '_' ELSE '-' END AS pattern
FROM ({DISTINCT_TOKENS_SQL}) t WHERE contains(token, '_') OR contains(token, '-')"""

CASE_VARIANTS_SQL = f"""SELECT lower(name) AS lower_name, list_sort(list(name)) AS names,
       CAST(count(*) AS INTEGER) AS n_names
FROM ({VOCABULARY_SQL}) v GROUP BY lower(name) HAVING count(*) >= 2"""

VARIANT_MAP_SQL = """SELECT DISTINCT lower(v) AS variant, lower(c[2]) AS drug_name
FROM (SELECT c, unnest(string_split(c[i + 1], ',')) AS v
      FROM (SELECT string_split(regexp_replace(value, '\\r$', ''), chr(9)) AS c
            FROM lexicon_lines WHERE value <> '') l,
           (SELECT unnest([3, 4, 5]) AS i) idx
      WHERE len(c) >= 6) x
WHERE lower(v) <> '' AND lower(c[2]) <> '' AND lower(v) <> lower(c[2])"""

DICTIONARY_COVERAGE_SQL = """WITH l AS (
  SELECT lower(string_split(value, chr(9))[2]) AS drug_name
  FROM (SELECT DISTINCT value FROM lexicon_lines) d
  WHERE value <> '' AND len(string_split(value, chr(9))) >= 6),
k AS (SELECT lower(term) AS term, count(DISTINCT concept_id) AS concepts FROM term_dictionary
      WHERE term IS NOT NULL AND concept_id IS NOT NULL GROUP BY lower(term))
SELECT drug_name, count(*) AS entries, CAST(coalesce(max(k.concepts), 0) AS BIGINT) AS concepts
FROM l LEFT JOIN k ON l.drug_name = k.term GROUP BY drug_name"""

SHUFFLE_SQL = f"""SELECT name, CAST(row_number() OVER (ORDER BY md5('42:' || name), name) - 1 AS BIGINT) AS pos
FROM ({VOCABULARY_SQL}) v"""

SLIDING_SQL = f"""WITH s AS ({SHUFFLE_SQL}), n AS (SELECT count(*) AS n FROM s),
w AS (SELECT pos, list(name) OVER (ORDER BY pos ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS names FROM s)
SELECT CAST(sz AS INTEGER) AS size, pos AS start_pos, array_to_string(names[1:sz], ',') AS list
FROM w, (SELECT unnest([1, 2, 3, 4, 5]) AS sz) z, n WHERE pos + sz <= n.n"""

TOP_NAMES_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY name DESC) AS INTEGER) AS rank, name
FROM ({VOCABULARY_SQL}) v WHERE name IS NOT NULL ORDER BY name DESC LIMIT 10"""

VOCABULARY_TEXT_SQL = f"""SELECT name AS value FROM ({VOCABULARY_SQL}) v
WHERE NOT contains(name, chr(13)) AND NOT contains(name, chr(10))"""

LINES_SQL = """SELECT value FROM lexicon_lines"""

NON_EMPTY_LINES_SQL = """SELECT value FROM lexicon_lines WHERE value <> ''"""

EXPANDED_DICTIONARY_SQL = """WITH k AS (SELECT DISTINCT lower(term) AS term, concept_id FROM term_dictionary
  WHERE term IS NOT NULL AND concept_id IS NOT NULL),
x AS (SELECT DISTINCT lower(piece) AS term, c[3] AS concept_id
      FROM (SELECT c, unnest(string_split(c[i + 1], ',')) AS piece
            FROM (SELECT string_split(regexp_replace(value, '\\r$', ''), chr(9)) AS c FROM lexicon_lines WHERE value <> '') l,
                 (SELECT unnest([1, 3, 4, 5]) AS i) idx
            WHERE len(c) >= 6 AND regexp_full_match(c[3], '[0-9]+')) p
      WHERE trim(piece, ' ') <> '' AND NOT contains(piece, '_') AND NOT contains(piece, '-'))
SELECT *, 'dictionary' AS source FROM k
UNION ALL SELECT *, 'lexicon' FROM x WHERE term NOT IN (SELECT term FROM k)"""
