"""Quality rules: a table of thresholds compiled into one projection.

Each rule names a measure of the text and the range in which it must lie.
The measures and the verdict are built from Spark's own expressions, so the
whole filter runs inside the scan's stage, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termcoder.llm.tables import free_name, let, read_table

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
#: Words in a window, a power of two; a window found twice marks its words as repeated.
WINDOW = 8

#: Languages of the stop words; texts in others have too few of them, however clean.
LANGUAGES = ("en", "de", "fr", "es")
#: Common function words of these languages.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "a", "is", "that", "it", "was", "for", "with", "as", "on", "are",
    "der", "die", "das", "und", "ist", "von", "den", "nicht", "mit", "ein", "eine", "zu", "für", "dem", "auf",
    "le", "la", "les", "de", "des", "et", "est", "un", "une", "que", "en", "dans", "pour", "du", "pas",
    "el", "los", "las", "y", "es", "por", "con", "del", "se", "como", "una", "no",
)


class Rule(NamedTuple):
    """A text passes if ``low <= measure <= high``; ``min_words`` spares shorter texts."""

    measure: str
    low: float | None = None
    high: float | None = None
    min_words: int = 0


#: The default threshold table. Measures are those of :func:`ratios`.
RULES = (
    Rule("mean_word_chars", 2, 15),
    Rule("symbols_per_word", None, 0.1),
    Rule("stop_word_ratio", 0.05, None, min_words=50),
    Rule("dup_line_ratio", None, 0.5),
    Rule("echo_ratio", None, 0.2),
)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window of ``WINDOW`` words found at least twice in ``words``."""
    def covered(hashes: Column) -> Column:
        at = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(s: Column) -> Column:
            same = F.zip_with(s, F.slice(s, 2, F.size(s)), lambda a, b: a["h"] == F.coalesce(b["h"], a["h"] + 1))
            twice = let(same, lambda x: F.zip_with(x, F.concat(F.array(F.lit(False)), x), lambda a, b: a | b))
            found = F.zip_with(s, twice, lambda a, t: F.when(t, a["i"]))
            return F.sort_array(F.filter(found, lambda i: i.isNotNull()))

        def spread(p: Column) -> Column:
            gaps = F.zip_with(p, F.slice(p, 2, F.size(p)),
                              lambda a, b: F.least(F.coalesce(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
            return F.aggregate(gaps, F.lit(0), lambda acc, g: acc + g)

        return let(let(at, repeated), spread)

    def count(hashes: Column) -> Column:
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered(hashes)).otherwise(0)

    # hashes of 1, 2, 4 and 8 words, each made of two of the one before
    def doubled(hashes: Column, width: int) -> Column:
        return let(hashes, lambda h: F.zip_with(h, F.slice(h, width + 1, F.size(h)), lambda a, b: F.xxhash64(a, b)))

    windows, width = F.transform(words, lambda w: F.xxhash64(w)), 1
    while width < WINDOW:
        windows, width = doubled(windows, width), 2 * width
    windows = F.slice(windows, 1, F.size(words) - (WINDOW - 1))
    return F.when(F.size(words) > WINDOW, let(windows, count)).otherwise(0)


def ratios(words: Column, counts: dict[str, Column], stop_words: Sequence[str]) -> dict[str, Column]:
    """The measures that a rule can name, from the words and the counts of a text."""
    n = F.greatest(counts["n_words"], F.lit(1))
    echoes = F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: a == b)
    return {
        "n_words": counts["n_words"],
        "mean_word_chars": counts["word_chars"] / n,
        "symbols_per_word": counts["n_symbols"] / n,
        "stop_word_ratio": F.size(F.filter(words, lambda w: w.isin(*stop_words))) / n,
        "dup_line_ratio": counts["n_dup_lines"] / F.greatest(counts["n_lines"], F.lit(1)),
        "repeated_word_ratio": counts["n_repeat_words"] / n,
        # share of words equal to the word before them
        "echo_ratio": F.size(F.filter(echoes, lambda e: e)) / n,
    }


def compile_rules(rules: Sequence[Rule], measures: dict[str, Column]) -> Column:
    """One boolean expression: true for a text that passes every rule; a null measure passes."""
    verdict = F.lit(True)
    for rule in rules:
        value = measures[rule.measure]
        passes = F.lit(True)
        if rule.low is not None:
            passes &= value >= rule.low
        if rule.high is not None:
            passes &= value <= rule.high
        verdict &= (measures["n_words"] < rule.min_words) | F.coalesce(passes, F.lit(True))
    # Always true, but not deterministic: a filter on the verdict then reads the finished
    # column, where the optimizer would otherwise copy every measure into the filter.
    return verdict & (F.monotonically_increasing_id() >= 0)


def measure_quality(docs: DataFrame, text: str = "text", out: str = "quality",
                    rules: Sequence[Rule] = RULES, min_words: int = 20,
                    max_repeated_percent: int = 30,
                    stop_words: Sequence[str] = STOP_WORDS, lang: str | None = None,
                    languages: Sequence[str] = LANGUAGES) -> DataFrame:
    """Add the struct column ``out`` with the counts of each text and whether it is kept.

    Fields: ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_lines`` (lines with a word), ``n_dup_lines`` (those equal to an earlier
    one), ``n_repeat_words`` (words in windows of 8 words that occur twice or
    more), ``base_failed`` (fewer than ``min_words`` words, or more than
    ``max_repeated_percent`` percent of them repeated) and ``kept`` (the rest of
    the rules hold too). A null text counts as an empty one and is not kept.
    ``lang`` names a column of language codes such as ``en`` or ``en-GB``: rules on
    stop words then spare texts in none of the ``languages`` that ``stop_words`` covers.
    Every other column is passed on; a column named ``out`` is replaced.
    """
    words, lines = free_name(docs, "_words"), free_name(docs, "_lines")
    plain = F.coalesce(F.col(text), F.lit(""))
    split = docs.withColumns({
        words: F.array_remove(F.split(plain, SPACE), ""),
        lines: F.filter(F.split(plain, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")),
    })
    w = F.col(words)
    counts = {
        "n_words": F.size(w),
        "word_chars": F.length(F.array_join(w, "")),
        "n_symbols": F.regexp_count(plain, F.lit(SYMBOLS)),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _repeated_words(w),
    }
    # columns of their own, not a struct: Catalyst would copy a struct's fields into every use
    names = {field: free_name(split, f"_{field}") for field in counts}
    counted = split.withColumns({names[f]: c.cast("bigint") for f, c in counts.items()})
    counts = {f: F.col(name) for f, name in names.items()}
    failed = ((counts["n_words"] < min_words)
              | (100 * counts["n_repeat_words"] > max_repeated_percent * counts["n_words"]))
    measures = ratios(w, counts, stop_words)
    if lang:
        code = F.lower(F.regexp_extract(F.col(lang), "^[A-Za-z]+", 0))
        measures["stop_word_ratio"] = F.when(code.isin(*languages), measures["stop_word_ratio"])
    verdict = compile_rules(rules, measures)
    return counted.withColumn(out, F.struct(
        *(c.alias(f) for f, c in counts.items()), failed.alias("base_failed"),
        (~failed & verdict).alias("kept"))).drop(words, lines, *names.values())


def keep_quality(docs: DataFrame, text: str = "text", lang: str | None = None) -> DataFrame:
    """The rows of ``docs`` whose text passes the default rules, with their columns as they are."""
    out = free_name(docs, "quality")
    return measure_quality(docs, text, out, lang=lang).where(F.col(out)["kept"]).drop(out)


def document_quality_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, base verdict and final verdict for every document of the folder."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return measure_quality(docs, lang="lang").select(
        "doc_id", *(F.col("quality")[f].alias(f) for f in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")))
