"""Training matrices: token ids packed best-fit-decreasing into rows of equal length.

Each sequence comes with the cumulative lengths of its segments and with
positions that start again at 0 for every segment, as attention kernels for
packed input expect them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termcoder.llm.tables import read_table
from termcoder.llm.tokens import encode, tokenizer_path

CAPACITY = 2048
PAD_ID = 0
#: Tokens packed together in one task; bounds its memory.
GROUP_TOKENS = 2 ** 21
#: Sequences filled less than this wait for the next group of documents.
FULL = 0.98


class CapacityTree:
    """Segment tree over room left (0 to ``capacity``): finds the open sequence that fits best."""

    def __init__(self, capacity: int):
        self.width = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.width)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _add(self, room: int, n: int) -> None:
        at = room + self.width
        while at:
            self.count[at] += n
            at >>= 1

    def put(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        self._add(room, 1)

    def take(self, need: int) -> tuple[int, int] | None:
        """Remove and return ``(room, sequence)`` with the least room of at least ``need``."""
        at = need + self.width
        while not self.count[at]:
            while at & 1:  # a right child: nothing further right below its parent
                at >>= 1
            if not at:
                return None
            at += 1
        while at < self.width:
            at = 2 * at if self.count[2 * at] else 2 * at + 1
        room = at - self.width
        self._add(room, -1)
        return room, self.open[room].pop()


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Indexes of ``lengths`` (each at most ``capacity``) by sequence, best-fit-decreasing."""
    tree, sequences = CapacityTree(capacity), []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room, to = tree.take(lengths[i]) or (capacity, len(sequences))
        if to == len(sequences):
            sequences.append([])
        sequences[to].append(i)
        tree.put(room - lengths[i], to)
    return sequences


def packed_sequences(docs: DataFrame, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY,
                     group_tokens: int = GROUP_TOKENS, tokenizer: str | None = None) -> DataFrame:
    """Pack all rows of ``docs``; one row for each sequence of ``capacity`` ids.

    Columns: ``sequence_id``; ``input_ids`` (padded with ``PAD_ID``);
    ``cu_seqlens`` (0, then the end of every segment); ``position_ids`` (from 0 in
    every segment and in the padding); ``segment_keys`` and ``segment_starts``
    (the document of each segment and its tokens before it). Longer documents
    are split into segments, so no token is lost; a null or empty text is one
    end-of-document token. Each task packs its own rows in groups of about
    ``group_tokens``, without a shuffle.
    """
    path = tokenizer_path(tokenizer)
    rows = docs.select(key, F.col(text).cast("string"))
    kind = rows.schema[0].dataType.simpleString()
    names = ["sequence_id", "input_ids", "cu_seqlens", "position_ids", "segment_keys", "segment_starts"]

    def matrix(sequences, first, key_type):
        for at in range(0, len(sequences), 128):
            part = sequences[at:at + 128]
            ids = np.full((len(part), capacity), PAD_ID, dtype=np.int32)
            positions, ends = np.zeros_like(ids), []
            for row, segments in enumerate(part):
                bounds = np.cumsum([0, *(len(x) for _, _, x in segments)])
                ids[row, :bounds[-1]] = np.concatenate([x for _, _, x in segments])
                begin = np.repeat([*bounds[:-1], bounds[-1]], np.diff([*bounds, capacity]))
                positions[row] = np.arange(capacity) - begin
                ends.append(bounds)
            offsets = pa.array(np.arange(len(part) + 1, dtype=np.int32) * capacity)
            yield pa.record_batch([
                pa.array(np.arange(first + at, first + at + len(part))),
                pa.ListArray.from_arrays(offsets, pa.array(ids.ravel())),
                pa.array(ends, pa.list_(pa.int32())),
                pa.ListArray.from_arrays(offsets, pa.array(positions.ravel())),
                pa.array([[k for k, _, _ in s] for s in part], pa.list_(key_type)),
                pa.array([[start for _, start, _ in s] for s in part], pa.list_(pa.int64()))], names=names)

    def run(batches):
        first, pool, tokens, key_type = TaskContext.get().partitionId() << 40, [], 0, None

        def pack(last: bool):
            sequences = [[pool[i] for i in s] for s in best_fit([len(x) for _, _, x in pool], capacity)]
            filled = [sum(len(x) for _, _, x in s) for s in sequences]
            done = [s for s, n in zip(sequences, filled) if last or n >= FULL * capacity]
            rest = [] if last else [x for s, n in zip(sequences, filled) if n < FULL * capacity for x in s]
            if 2 * sum(len(x) for _, _, x in rest) > group_tokens:  # too much to wait
                done, rest = sequences, []
            return done, rest

        for batch in batches:
            key_type = batch.column(0).type
            for k, t in zip(batch.column(0), batch.column(1)):
                ids = encode(t.as_py(), path)
                pool += [(k.as_py(), at, ids[at:at + capacity]) for at in range(0, len(ids), capacity)]
                tokens += len(ids)
                if tokens >= group_tokens:
                    done, pool = pack(last=False)
                    yield from matrix(done, first, key_type)
                    first, tokens = first + len(done), sum(len(x) for _, _, x in pool)
        if pool:
            yield from matrix(pack(last=True)[0], first, key_type)

    return rows.mapInArrow(run, "sequence_id bigint, input_ids array<int>, cu_seqlens array<int>, "
                                f"position_ids array<int>, segment_keys array<{kind}>, segment_starts array<bigint>")


def write_sequences(sequences: DataFrame, path: str) -> None:
    """Write packed sequences as Parquet; fails if ``path`` exists."""
    sequences.write.parquet(path)


def document_sequences_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the folder as packed rows of token ids with segment ends and positions."""
    return packed_sequences(read_table(spark, data_dir, "documents"))
