"""Mixing sources to target weights by Pfair scheduling.

The documents of a source are cut into blocks of equal bytes. In an ideal mix,
all sources advance at once, each at the rate of its weight; when one has run
out, the others share its rate. A block may start when the ideal mix reaches its
first byte and is due when that has passed its last. Taking the released block
that is due first keeps every source less than one block from its share at any
point, however long the mix.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping, Sequence
from itertools import accumulate, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from termcoder.llm.tables import free_name, read_table, running_totals
from termcoder.session import materialize

#: Smallest size of a block, and the most blocks of that size or more that a mix is cut into.
BLOCK_BYTES, MOST_BLOCKS = 1 << 16, 1 << 24


def schedule(blocks: Sequence[int], weights: Sequence[float]) -> Iterator[tuple[int, int]]:
    """``(source, block)`` for every slot in turn; source ``i`` has ``blocks[i]`` blocks.

    Time is measured by the progress of the ideal mix: block ``n`` of a source
    with weight ``w`` lasts from ``n / w`` to ``(n + 1) / w``, whichever sources
    have run out by then. Memory grows with the number of sources only.
    """
    ends = sorted((n / w, w) for n, w in zip(blocks, weights))
    rates = list(accumulate(w for _, w in reversed(ends)))[::-1]  # of the sources that still last
    future, due = [(0.0, i) for i in range(len(blocks))], []
    used = [0] * len(blocks)
    time, reached, gone = 0.0, 0.0, 0  # the ideal mix is at ``time`` after ``reached`` slots
    for slot in range(1, sum(blocks) + 1):
        while gone < len(ends) - 1 and (step := (ends[gone][0] - time) * rates[gone]) <= slot - reached:
            time, reached, gone = ends[gone][0], reached + step, gone + 1
        # a block that starts exactly at the slot's end is not released, whatever the rounding
        until = (time + (slot - reached) / rates[gone]) * (1 - 1e-12)
        while future and (future[0][0] < until or not due):
            _, i = heapq.heappop(future)
            heapq.heappush(due, ((used[i] + 1) / weights[i], i))
        _, i = heapq.heappop(due)
        yield i, used[i]
        used[i] += 1
        if used[i] < blocks[i]:
            heapq.heappush(future, (used[i] / weights[i], i))


def temperature_weights(sizes: Mapping, exponent: float = 0.5) -> dict:
    """Weights in proportion to ``size ** exponent``: below 1, small sources count for more."""
    return {s: max(size, 1) ** exponent for s, size in sizes.items()}


def _slots(totals: DataFrame, weights: Mapping | None, block_bytes: int) -> DataFrame:
    """``_source, _block, slot`` for every block, from ``source, total``."""
    kind = totals.schema["source"].dataType
    source_type = to_arrow_type(kind)

    def run(batches):
        sizes = {s.as_py(): n.as_py() for batch in batches for s, n in zip(batch.column(0), batch.column(1))}
        if not sizes:
            return
        given = weights or temperature_weights(sizes)
        least = min(given.values())
        # a source of weight 0 comes when the others have run out
        last = 1e-12 * max(given.values()) or 1.0
        names = sorted(sizes, key=lambda s: (s is None, s))
        order = schedule([-(-sizes[s] // block_bytes) for s in names], [given.get(s, least) or last for s in names])
        sources, slot = pa.array(names, source_type), 0
        while part := list(islice(order, 1 << 16)):
            source, block = np.array(part, dtype=np.int64).T
            yield pa.record_batch([sources.take(pa.array(source)), pa.array(block),
                                   pa.array(np.arange(slot, slot + len(part)))], names=["_source", "_block", "slot"])
            slot += len(part)

    return totals.repartition(1).mapInArrow(run, f"_source {kind.simpleString()}, _block bigint, slot bigint")


def mix_sources(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
                weights: Mapping | None = None, block_bytes: int | None = None) -> DataFrame:
    """``key, source, size, block, slot, place`` for every row of ``docs``.

    Read in the order of ``slot`` and then ``place``, the rows follow the target
    ``weights`` (by default from :func:`temperature_weights`) to within a block
    and the overhang of one document, for as long as a source lasts; none is
    repeated or dropped. A null source is a source of its own; a source without a
    weight gets the smallest one given. ``key`` must be unique and not null. One
    task puts the blocks in order; it reads one row for each source. Its work is
    bounded, since blocks grow with the input: by default they have 64 KiB or a
    sixteen-millionth of all bytes, about 6 MB of 100 TB.
    """
    size = (F.coalesce(F.octet_length(F.col(text).cast("string")), F.lit(0)) + F.lit(1)).cast("bigint")
    rows = materialize(docs.select(F.col(key).alias("key"), F.col(source).alias("source"), size.alias("size")),
                       "mix_rows")
    if block_bytes is None:
        block_bytes = max(BLOCK_BYTES, -(-(rows.agg(F.sum("size")).first()[0] or 0) // MOST_BLOCKS))
    slots = _slots(rows.groupBy("source").agg(F.sum("size").alias("total")), weights, block_bytes)
    numbered = running_totals(rows, "source", "key", "size", "place", "before").withColumn(
        "block", F.floor(F.col("before") / block_bytes))
    return numbered.join(slots, F.col("source").eqNullSafe(F.col("_source")) & (F.col("block") == F.col("_block"))).select(
        F.col("key").alias(key), F.col("source").alias(source if source != key else "source"), "size", "block",
        "slot", "place")


def in_mixed_order(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text",
                   weights: Mapping | None = None) -> DataFrame:
    """All rows of ``docs`` with their columns as they are, sorted in the order of the mix."""
    k, slot, place = (free_name(docs, c) for c in ("_key", "_slot", "_place"))
    order = mix_sources(docs, key, source, text, weights).select(
        F.col(key).alias(k), F.col("slot").alias(slot), F.col("place").alias(place))
    return (docs.join(order, docs[key] == order[k]).repartitionByRange(slot, place)
            .sortWithinPartitions(slot, place).drop(k, slot, place))


def mix_documents_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document of the folder in a mix of its sources."""
    return mix_sources(read_table(spark, data_dir, "documents"))
