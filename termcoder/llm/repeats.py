"""Passages repeated across documents, found with a sparse suffix array.

Only suffixes that start at content-selected positions are kept: in every run
of ``SPREAD`` word positions, the one whose next ``ANCHOR`` words hash lowest.
Equal passages select equal positions, so any repeated passage of ``min_words``
words shares at least one. The suffixes are sorted and compared with their
neighbours; where neighbours agree, the match is extended to the left and
right over the windows of ``min_words`` words around the position.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from termcoder.llm.neighbours import sorted_neighbours
from termcoder.llm.tables import free_name, read_table
from termcoder.llm.words import Words, chunks
from termcoder.session import materialize

MIN_WORDS = 50


def _anchors(words: Words, min_words: int):
    """Per anchor: its hash, and the first and last window of ``min_words`` words that select it."""
    size = min_words // 2
    spread = min_words - size + 1
    windows = words.count - min_words + 1
    if windows <= 0:
        return (np.empty(0, np.uint64), *(np.empty(0, np.int64),) * 2)
    grams = words.hashes(np.arange(words.count - size + 1), size)
    # leftmost minimum of every `spread` grams, by doubling the stretch that is covered
    low, at, width = grams, np.arange(len(grams)), 1
    while width < spread:
        step = min(width, spread - width)
        left = low[:-step] <= low[step:]
        low, at = np.where(left, low[:-step], low[step:]), np.where(left, at[:-step], at[step:])
        width += step
    start = np.arange(windows)
    inside = words.doc[start] == words.doc[start + min_words - 1]
    start, at = start[inside], at[:windows][inside]
    if not len(start):
        return (np.empty(0, np.uint64), *(np.empty(0, np.int64),) * 2)
    new = np.flatnonzero(np.concatenate(([True], (at[1:] != at[:-1]) | (np.diff(words.doc[start]) != 0))))
    return grams[at[new]], start[new], start[np.concatenate((new[1:], [len(start)])) - 1]


def _suffixes(docs: DataFrame, min_words: int) -> DataFrame:
    """``gram, context, doc``: the selected suffixes, each once for a document."""
    def run(batches):
        for keys, words in chunks(batches):
            gram, first, last = _anchors(words, min_words)
            context = words.hashes(first, last + min_words - first)
            rows = np.unique(np.stack([words.doc[first].astype(np.uint64), gram, context]), axis=1)
            yield pa.record_batch([pa.array(rows[1].view(np.int64)), pa.array(rows[2].view(np.int64)),
                                   keys.take(pa.array(rows[0].astype(np.int64)))],
                                  names=["gram", "context", "doc"])

    return docs.mapInArrow(run, f"gram bigint, context bigint, doc {docs.schema['doc'].dataType.simpleString()}")


def _extend(docs: DataFrame, min_words: int) -> DataFrame:
    """Windows around the matched suffixes (column ``found``) of each document.

    A suffix whose whole context occurs in an earlier document is settled
    (``hash`` is null); of the others every window is returned to be compared,
    with ``shared`` true if a later document has the whole context.
    """
    kind = docs.schema["doc"].dataType.simpleString()
    names = ["doc", "hash", "shared", "from_word", "to_word", "from_char", "to_char"]

    def run(batches):
        for keys, words, found in chunks(batches, extra="found"):
            _, first, last = _anchors(words, min_words)
            context = words.hashes(first, last + min_words - first).view(np.int64)
            settled, tested, shared = np.zeros((3, len(first)), bool)
            bounds = np.searchsorted(words.doc[first], np.arange(len(found) + 1))
            for start, end, rows in zip(bounds, bounds[1:], found):
                contexts, copied, followed = (np.asarray(x) for x in rows.values.flatten())
                settled[start:end] = np.isin(context[start:end], contexts[copied])
                tested[start:end] = np.isin(context[start:end], contexts[~copied])
                shared[start:end] = np.isin(context[start:end], contexts[copied | followed])
            n = (last - first + 1)[tested]
            starts = np.repeat(first[tested], n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            begin = np.concatenate((first[settled], starts))
            end = np.concatenate((last[settled] + min_words, starts + min_words))
            hashes = np.concatenate((np.zeros(settled.sum(), np.uint64), words.hashes(starts, min_words)))
            blank = np.arange(len(begin)) < settled.sum()
            whole = np.concatenate((shared[settled], np.repeat(shared[tested], n)))
            base = words.first_word[words.doc[begin]]
            for at in range(0, len(begin), 50_000):
                part = slice(at, at + 50_000)
                b, e = begin[part], end[part]
                yield pa.record_batch([
                    keys.take(pa.array(words.doc[b])), pa.array(hashes[part].view(np.int64), mask=blank[part]), pa.array(whole[part]),
                    pa.array(b - base[part]), pa.array(e - base[part]),
                    pa.array(words.char(b, start=True)), pa.array(words.char(e - 1, start=False))], names=names)

    return docs.mapInArrow(run, f"doc {kind}, hash bigint, shared boolean, from_word bigint, "
                                "to_word bigint, from_char bigint, to_char bigint")


def repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text",
                      min_words: int = MIN_WORDS) -> DataFrame:
    """``key, copied, from_word, to_word, from_char, to_char`` for each repeated stretch of text.

    A stretch is the union of all windows of ``min_words`` words (split at ASCII
    white space, compared exactly) that also occur in another document.
    ``copied`` is true where a document with a smaller key has them, and false
    for the first occurrence. Ends are exclusive; characters are code points.
    Null and short texts have no stretches. ``key`` must be unique and not null.
    """
    rows = docs.select(F.col(key).alias("doc"), F.col(text).cast("string").alias("text"))
    found = sorted_neighbours(_suffixes(rows, min_words), ["gram", "context"], "doc")
    # one document of each distinct context has its windows compared, the others follow it
    by_doc = found.groupBy("doc").agg(F.collect_list(F.struct(
        "context", (F.col("before") == 2).alias("copied"), (F.col("after") == 2).alias("followed"))).alias("found"))
    windows = materialize(_extend(rows.join(by_doc, "doc"), min_words), "windows")
    open_windows = windows.where("hash is not null")
    matched = sorted_neighbours(open_windows.select("hash", "doc").distinct(), ["hash"], "doc").select(
        "hash", "doc", (F.col("before") == 1).alias("copied"))
    spans = (open_windows.join(matched, ["hash", "doc"], "left").where("shared or copied is not null")
             .withColumn("copied", F.coalesce("copied", F.lit(False)))
             .unionByName(windows.where("hash is null").withColumn("copied", F.lit(True))))
    order = Window.partitionBy("doc", "copied").orderBy("from_word", "to_word")
    reach = F.max("to_word").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return (spans.withColumn("new", F.coalesce(F.col("from_word") > reach, F.lit(True)).cast("int"))
            .withColumn("stretch", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc", "copied", "stretch")
            .agg(F.min("from_word").alias("from_word"), F.max("to_word").alias("to_word"),
                 F.min("from_char").alias("from_char"), F.max("to_char").alias("to_char"))
            .drop("stretch").withColumnRenamed("doc", key))


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text",
                             length: str | None = "n_chars", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the passages that an earlier document has.

    The first document with a passage keeps it. A document of which nothing is
    left goes. ``length``, if such a column exists, gets the new number of
    characters; other columns are passed on as they are.
    """
    k, cuts = free_name(docs, "_key"), free_name(docs, "_cuts")
    spans = (repeated_passages(docs, key, text, min_words).where("copied").groupBy(F.col(key).alias(k))
             .agg(F.sort_array(F.collect_list(F.struct("from_char", "to_char"))).alias(cuts)))
    # what lies between one cut's end and the next one's start
    marks = F.concat(F.array(F.struct(F.lit(0).cast("bigint").alias("from_char"), F.lit(0).cast("bigint").alias("to_char"))),
                     F.col(cuts))
    starts = F.concat(F.transform(F.col(cuts), lambda c: c["from_char"]), F.array(F.length(text).cast("bigint")))
    kept = F.zip_with(marks, starts, lambda mark, to: F.trim(F.substring(
        F.col(text), (mark["to_char"] + 1).cast("int"), (to - mark["to_char"]).cast("int"))))
    cut = F.when(F.col(cuts).isNull(), F.col(text)).otherwise(F.array_join(F.filter(kept, lambda x: x != ""), "\n"))
    out = docs.join(spans, docs[key] == spans[k], "left").withColumn(text, cut)
    out = out.where(F.col(cuts).isNull() | F.col(text).rlike(r"[^\x20\x09-\x0D]"))
    if length in docs.columns:
        kind = docs.schema[length].dataType
        out = out.withColumn(length, F.when(F.col(cuts).isNull(), F.col(length)).otherwise(F.length(text).cast(kind)))
    return out.select(*(out[c] for c in docs.columns))


def document_repeats_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of 50 words and more that documents of the folder share."""
    return repeated_passages(read_table(spark, data_dir, "documents"))
