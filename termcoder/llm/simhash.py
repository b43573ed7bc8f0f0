"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A 64-bit fingerprint is cut into segments, and a table lists the fingerprints by
the value of each. Two fingerprints within the allowed distance are close in at
least one segment, so the small Hamming ball around a segment's value leads to
all that can match; their whole distance is then verified. Near copies of one
document can crowd a table entry. Those are looked up by whole codes instead,
where at most 65 fingerprints meet, however many documents are copies.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termcoder.llm.components import connected_components
from termcoder.llm.tables import free_name, read_table
from termcoder.session import materialize

BITS = 64
SEGMENTS = 2
#: Fingerprints that one table entry may list.
ENTRY_SIZE = 64
#: Seed of the shingle hash.
SEED = 42
#: Shingles hashed at a time, which bounds the memory of a very long text.
BLOCK = 100_000


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of the lower-cased (A-Z) words of ``text``, as an unsigned 64-bit integer.

    A bit is set if more than half of the XXH64 hashes of all shingles have it.
    A text with fewer words than a shingle is hashed as one; one without words gives 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    starts, ends = starts[:n].tolist(), ends[-n:].tolist()
    set_bits = np.zeros(BITS, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, BLOCK):
        hashes = np.array([digest(line[s:e], SEED) for s, e in
                           zip(starts[at:at + BLOCK], ends[at:at + BLOCK])], dtype="<u8")
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(
                                      axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > n, bitorder="little").view("<u8")[0])


def add_fingerprints(docs: DataFrame, key: str, text: str, shingle_words: int = 3) -> DataFrame:
    """``key, fingerprint`` (signed 64-bit) for every row of ``docs``."""
    def run(batches):
        for batch in batches:
            prints = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(prints.view(np.int64))], names=[key, "fingerprint"])

    rows = docs.select(key, F.col(text).cast("string"))
    return rows.mapInArrow(run, f"`{key}` {rows.schema[0].dataType.simpleString()}, fingerprint bigint")


def _bit(n: int) -> Column:
    return F.lit(np.uint64(1 << n).astype(np.int64).item())


def _segment_values() -> list[Column]:
    """The value of each segment, with a mark above its bits that tells segments apart."""
    width = BITS // SEGMENTS
    return [F.shiftrightunsigned("fingerprint", s * width).bitwiseAND(F.lit((1 << width) - 1)) + F.lit(s << width)
            for s in range(SEGMENTS)]


def links(prints: DataFrame, max_distance: int = 2, entry_size: int = ENTRY_SIZE) -> DataFrame:
    """``a, b``: pairs that connect all of ``prints.fingerprint`` (distinct) within ``max_distance`` bits.

    Distances up to 2 are supported. Of two values that differ in a bit, only the one
    that has it looks for the other, which halves the balls. Fingerprints that meet an
    entry of more than ``entry_size`` are linked by :func:`_links_by_code`.
    """
    if not 0 <= max_distance <= 2:
        raise ValueError("max_distance must be 0, 1 or 2")
    values = _segment_values()
    balls = list(values)
    if max_distance >= SEGMENTS:
        balls += [F.when(v.bitwiseAND(_bit(n)) != 0, v.bitwiseXOR(_bit(n)))
                  for v in values for n in range(BITS // SEGMENTS)]
    table = prints.select(F.explode(F.array(*values)).alias("entry"), F.col("fingerprint").alias("b"))
    probes = prints.select(F.explode(F.array(*balls)).alias("entry"), F.col("fingerprint").alias("a")).where(
        "entry is not null")
    crowded = materialize(table.groupBy("entry").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") > entry_size).select("entry"), "crowded_entries")
    near = probes.join(table.join(crowded, "entry", "left_anti"), "entry").select("a", "b")
    near = near.where((F.col("a") != F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance))
    rest = materialize(probes.join(crowded, "entry", "left_semi").select(F.col("a").alias("fingerprint")).distinct(),
                       "crowded_prints")
    return near.unionByName(_links_by_code(rest, max_distance)).distinct()


def _links_by_code(prints: DataFrame, max_distance: int) -> DataFrame:
    """As :func:`links`, through all codes at distance 1 from a fingerprint.

    The fingerprints that meet at a code are linked to the smallest, not to each other.
    """
    own = F.col("fingerprint")
    table = prints.select("fingerprint", F.explode(F.array(own, *(own.bitwiseXOR(_bit(n)) for n in range(BITS)))).alias("entry"))
    if max_distance < 2:
        # at distance 1 the smaller fingerprint's own code is an entry of the other
        table = table.withColumn("exact", own == F.col("entry"))
        holder = table.where("exact").select("entry", own.alias("a"))
        pairs = table.where("not exact").select("entry", own.alias("b")).join(holder, "entry")
    else:
        met = table.groupBy("entry").agg(F.min("fingerprint").alias("a"), F.collect_set("fingerprint").alias("all"))
        pairs = met.where(F.size("all") > 1).select("a", F.explode("all").alias("b"))
    return pairs.select("a", "b").where("a != b").where(
        F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                    shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``key, fingerprint, component_id``: the near-duplicate group of every row.

    Texts are linked if their fingerprints differ in at most ``max_distance``
    bits; ``component_id`` is the smallest key that can be reached over such
    links. Null and empty texts have fingerprint 0 and are linked like any other.
    ``key`` must be unique and not null.
    """
    prints = materialize(add_fingerprints(docs, key, text, shingle_words), "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min(key).alias("first")), "distinct_prints")
    roots = connected_components(links(distinct, max_distance))
    grouped = distinct.join(roots, distinct["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    smallest = grouped.groupBy("root").agg(F.min("first").alias("component_id"))
    by_print = grouped.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(by_print, "fingerprint").select(key, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text",
                         shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest key."""
    kept = free_name(docs, "_kept")
    first = near_duplicates(docs, key, text, shingle_words, max_distance).where(
        F.col(key) == F.col("component_id")).select(F.col(key).alias(kept))
    return docs.join(first, docs[key] == first[kept], "left_semi")


def document_near_duplicates_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document of the folder."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates(docs).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
