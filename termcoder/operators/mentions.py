"""Finding many terms anywhere in long texts.

Splitting on a separator finds nothing in running text. Here every word of a
text is looked up among the first words of all terms, and only the lengths that
such terms have are compared, so a text is read once however many terms there
are. Texts stay where they are: the terms travel, in parts of bounded size.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from termcoder.operators.joins import measure

#: A word is a longest stretch without ASCII blanks, punctuation and control characters.
WORD_PATTERN = r"[^\x00-/:-@\[-`{-\x7f]+"
_WORD = re.compile(WORD_PATTERN)
#: Terms and bytes of terms that one pass over the texts looks for.
TERMS_PER_PASS = 500_000
BYTES_PER_PASS = 64 * 1024 * 1024


class TermIndex:
    """Terms by their first word, with the lengths to compare where that word occurs."""

    def __init__(self, terms: Iterable[str]):
        self.terms = set(terms)
        shapes: dict[str, set[tuple[int, int]]] = defaultdict(set)
        #: Terms without any word, such as ``+``.
        self.wordless = []
        for term in self.terms:
            word = _WORD.search(term)
            if word:
                shapes[word.group()].add((word.start(), len(term)))
            elif term:
                self.wordless.append(term)
        self.shapes = dict(shapes)

    def find(self, text: str) -> Iterator[tuple[int, int]]:
        """``(start, end)`` of every mention; its neighbours are no part of a word."""
        def apart(start: int, end: int) -> bool:
            return not (start and _WORD.match(text, start - 1)) and not _WORD.match(text, end)

        for word in _WORD.finditer(text):
            for lead, length in self.shapes.get(word.group(), ()):
                start = word.start() - lead
                end = start + length
                if 0 <= start and end <= len(text) and text[start:end] in self.terms and apart(start, end):
                    yield start, end
        for term in self.wordless:
            start = text.find(term)
            while start >= 0:
                if apart(start, start + len(term)):
                    yield start, start + len(term)
                start = text.find(term, start + 1)


def longest_only(spans: Iterable[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """The spans that lie in no longer one, in order; partly overlapping spans stay."""
    reached = -1
    for start, end in sorted(set(spans), key=lambda s: (s[0], -s[1])):
        if end > reached:
            reached = end
            yield start, end


def find_mentions(texts: DataFrame, terms: DataFrame, text_col: str, keep: Sequence[str] = (),
                  terms_per_pass: int = TERMS_PER_PASS, *, nested: bool = False) -> DataFrame:
    """One row for each mention of a term: ``keep``, ``start`` (from 1, in code points) and ``term``.

    ``terms`` has one column of strings, compared exactly with the text. A mention's
    neighbours are missing or ASCII characters other than letters and digits. One
    that lies inside a longer mention is left out unless ``nested``. Null texts have none.
    ``terms`` is measured; more than ``terms_per_pass`` are looked for in several passes.
    """
    spark = texts.sparkSession
    terms = terms.toDF("term").where("term is not null").distinct()
    count, size = measure(terms)
    passes = max(1, math.ceil(count / terms_per_pass), math.ceil(size / BYTES_PER_PASS))
    rows = texts.where(F.col(text_col).isNotNull()).select(
        *keep, F.col(text_col).alias("_text"), F.array().cast("array<struct<start:int,term:string>>").alias("_found"))
    schema = rows.schema
    chosen_spans = (lambda spans: sorted(set(spans))) if nested else longest_only

    def search(part):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = TermIndex(part.value)
            for batch in batches:
                found = []
                for text, known in zip(batch.column("_text").to_pylist(), batch.column("_found").to_pylist()):
                    spans = [(m["start"] - 1, m["start"] - 1 + len(m["term"])) for m in known]
                    found.append([{"start": a + 1, "term": text[a:b]} for a, b in chosen_spans([*spans, *index.find(text)])])
                yield pa.record_batch([*batch.columns[:-1], pa.array(found, batch.schema.field("_found").type)],
                                      names=batch.schema.names)
        return run

    for i in range(passes):
        chosen = terms.where(F.pmod(F.xxhash64("term"), F.lit(passes)) == i)
        part = spark.sparkContext.broadcast([row.term for row in chosen.toLocalIterator()])
        rows = rows.mapInArrow(search(part), schema)
    return rows.select(*keep, F.inline("_found"))
