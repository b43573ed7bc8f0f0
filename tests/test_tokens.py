"""Lexicon lines to tokens and vocabularies."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import AnalysisException

from termcoder.operators.tokens import (comma_tokens, explode_columns, first_blocking_pattern,
                                        regex_exclude, short_lines, tokenize_columns)
from termcoder.plans.lexicon import lexicon_variant_map, vocabulary

# Lexicon lines made up for the test, including a header line and an empty line.
LINES = ["id\tdrug\tskip\tc3\tc4\tc5",
         "1\taspirin\tunused\tasprin,Aspirin\tbaby_aspirin\t-",
         "",
         "2\tcodeine\tunused\tcodine, codein\tco-codamol,aspirin\t"]
COLUMNS = (1, 3, 4, 5)


@pytest.fixture()
def lines(spark):
    return spark.createDataFrame([(v,) for v in LINES], "value string")


def test_cells_tokens_and_names(lines):
    assert explode_columns(lines, COLUMNS).count() == 12
    assert comma_tokens(lines, COLUMNS).count() == 15
    assert tokenize_columns(lines, COLUMNS).count() == 14
    names = sorted(r[0] for r in vocabulary(lines, COLUMNS, ("_", "-")).collect())
    assert names == ["", " codein", "Aspirin", "aspirin", "asprin", "c3", "c4", "c5",
                     "codeine", "codine", "drug"]


def test_short_line_fails_by_default(spark, lines):
    short = lines.unionByName(spark.createDataFrame([("3\tshort",)], "value string"))
    with pytest.raises((PySparkException, AnalysisException, Exception)):
        explode_columns(short, COLUMNS).collect()
    assert explode_columns(short, COLUMNS, on_short="skip").count() == 12
    assert [tuple(r) for r in short_lines(short, COLUMNS).collect()] == [("3\tshort", 2)]


def test_negative_column_is_rejected(lines):
    with pytest.raises(ValueError):
        explode_columns(lines, (1, -1))


def test_white_space_line_is_kept_and_short(spark):
    df = spark.createDataFrame([("  ",), ("",)], "value string")
    assert [tuple(r) for r in short_lines(df, COLUMNS).collect()] == [("  ", 1)]


def test_regex_exclude_without_patterns_keeps_all(spark):
    df = spark.createDataFrame([("a_b",), ("c",)], "token string")
    assert regex_exclude(df, []).count() == 2


def test_bad_pattern_fails_before_reading(spark):
    df = spark.createDataFrame([("a",)], "token string")
    with pytest.raises(ValueError):
        regex_exclude(df, ["("])


def test_first_blocking_pattern_order(spark):
    df = spark.createDataFrame([("a_b-c",), ("a-b",), ("ab",)], "token string")
    got = {tuple(r) for r in first_blocking_pattern(df, ["_", "-"]).collect()}
    assert got == {("a_b-c", "_"), ("a-b", "-")}


def test_variant_map_strips_cr_and_drops_self_maps(spark):
    df = spark.createDataFrame([("1\tAspirin\t\tasprin,aspirin\t\tBAYER\r",)], "value string")
    got = Counter(tuple(r) for r in lexicon_variant_map(df).collect())
    assert got == Counter({("asprin", "aspirin"): 1, ("bayer", "aspirin"): 1})
