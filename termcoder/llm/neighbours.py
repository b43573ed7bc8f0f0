"""Sort rows by their keys over all partitions and compare each with its neighbours."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termcoder.session import materialize


def _shared(keys: list[np.ndarray], other: list[np.ndarray]) -> np.ndarray:
    """How many leading keys are equal, row by row."""
    same = np.ones(len(keys[0]), dtype=bool)
    count = np.zeros(len(same), dtype=np.int32)
    for a, b in zip(keys, other):
        same &= a == b
        count += same
    return count


def sorted_neighbours(rows: DataFrame, keys: list[str], owner: str) -> DataFrame:
    """Rows that share at least the first key with another, with ``before`` and ``after``.

    These count how many of ``keys`` (64-bit integers) a row shares with the
    previous and the next row in the order of ``keys`` and ``owner``. Rows must
    be distinct, so where all keys are equal the neighbour has another owner,
    the previous one a smaller. Ranges of the sorted rows go to different tasks,
    even those of one key; the few rows at the edges of ranges are compared
    in a second, small step.
    """
    order = [*keys, owner]
    ranges = materialize(rows.select(*order), "suffixes").repartitionByRange(*order).sortWithinPartitions(*order)

    def run(batches):
        held, left = None, None

        def compare(batch, left, right):
            values = [np.asarray(batch.column(i)) for i in range(len(keys))]
            n = batch.num_rows
            inner = _shared([v[1:] for v in values], [v[:-1] for v in values])
            edge = np.zeros(n, dtype=np.int32)
            before, after = np.zeros(n, np.int32), np.zeros(n, np.int32)
            before[1:], after[:-1] = inner, inner
            if left is None:
                edge[0] |= 1
            else:
                before[0] = _shared([v[:1] for v in values], [v[-1:] for v in left])[0]
            if right is None:
                edge[-1] |= 2
            else:
                after[-1] = _shared([v[-1:] for v in values], [v[:1] for v in right])[0]
            keep = pa.array(np.flatnonzero((before > 0) | (after > 0) | (edge > 0)))
            return pa.record_batch([*(c.take(keep) for c in batch.columns), *(
                pa.array(x).take(keep) for x in (before, after, edge))], names=[*order, "before", "after", "edge"])

        def key_values(batch):
            return [np.asarray(batch.column(i)) for i in range(len(keys))]

        for batch in batches:
            if batch.num_rows:
                if held is not None:
                    yield compare(held, left, key_values(batch))
                    left = key_values(held)
                held = batch
        if held is not None:
            yield compare(held, left, None)

    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in ranges.schema)
    marked = materialize(ranges.mapInArrow(run, f"{kinds}, before int, after int, edge int"), "neighbours")
    # at most two rows for each range: the last of one meets the first of the next
    along = Window.orderBy(*order)

    def beside(shift):
        count, same = F.lit(0), F.lit(True)
        for k in keys:
            same &= F.coalesce(shift(k).over(along) == F.col(k), F.lit(False))
            count += same.cast("int")
        return count

    edges = marked.where("edge > 0").withColumns({"_before": beside(F.lag), "_after": beside(F.lead)}).select(
        *order, F.when(F.col("edge").bitwiseAND(F.lit(1)) > 0, F.col("_before")).otherwise(F.col("before")).alias("before"),
        F.when(F.col("edge").bitwiseAND(F.lit(2)) > 0, F.col("_after")).otherwise(F.col("after")).alias("after"))
    return marked.where("edge = 0").drop("edge").unionByName(edges).where("before > 0 or after > 0")
