"""Cost-balanced packing of documents into sequences of a fixed length.

Training time of a sequence grows with its tokens and with the square of each
document in it. Documents are assigned in descending length to the sequence of
lowest estimated cost that has room. The sequences of a group have exactly the
capacity of its tokens, so a document is cut only where no room is left for
all of it, and no token of padding is needed.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termcoder.llm.tables import read_table
from termcoder.llm.tokens import encode, tokenizer_path

CAPACITY = 2048
#: Tokens packed together in one task; bounds its memory.
GROUP_TOKENS = 2 ** 21
#: Model width for the cost estimate: attention costs ``length / (6 * width)`` of the rest.
WIDTH = 2048


def capacities(tokens: int, capacity: int) -> list[int]:
    """Lengths of sequences that hold exactly ``tokens``: full ones, then powers of two."""
    full, rest = divmod(tokens, capacity)
    return [capacity] * full + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def assign(lengths: list[int], capacity: int = CAPACITY, width: int = WIDTH) -> list[tuple[int, int, int, int, int]]:
    """``(document, start, length, sequence, offset)`` for each piece of the documents.

    Every token lies in exactly one piece, and the pieces of a sequence follow
    each other without gaps.
    """
    room = np.array(capacities(sum(lengths), capacity), dtype=np.int64)
    size, cost = room.copy(), np.zeros(len(room))
    waiting = [(-n, doc, 0) for doc, n in enumerate(lengths) if n]
    heapq.heapify(waiting)
    pieces = []
    while waiting:
        n, doc, start = heapq.heappop(waiting)
        n = -n
        fits = room >= min(n, capacity)
        # without room for all of it, the document fills the largest gap and waits with the rest
        to = int(np.where(fits, cost, np.inf).argmin()) if fits.any() else int(room.argmax())
        take = min(n, int(room[to]))
        pieces.append((doc, start, take, to, int(size[to] - room[to])))
        room[to] -= take
        cost[to] += take + take * take / (6 * width)
        if take < n:
            heapq.heappush(waiting, (take - n, doc, start + take))
    return pieces


def pack_balanced(docs: DataFrame, key: str = "doc_id", text: str = "text", capacity: int = CAPACITY,
                  group_tokens: int = GROUP_TOKENS, width: int = WIDTH,
                  tokenizer: str | None = None) -> DataFrame:
    """Pack all rows of ``docs``; one row for each piece of a document.

    Columns: ``key``; ``start`` (the document's tokens before the piece);
    ``ids`` (the piece's token ids as little-endian unsigned 32-bit integers);
    ``doc_tokens``; ``sequence_id``; ``offset`` (place in the sequence). A
    null or empty text is one end-of-document token. Each task packs its own
    rows in groups of about ``group_tokens``, so nothing is shuffled; sequence
    ids are unique, not consecutive.
    """
    path = tokenizer_path(tokenizer)
    rows = docs.select(key, F.col(text).cast("string"))
    kind = rows.schema[0].dataType.simpleString()
    names = [key, "start", "ids", "doc_tokens", "sequence_id", "offset"]

    def pack(keys: list, ids: list[np.ndarray], first: int):
        pieces = sorted(assign([len(x) for x in ids], capacity, width), key=lambda p: (p[3], p[4]))
        for at in range(0, len(pieces), 4096):
            doc, start, length, sequence, offset = zip(*pieces[at:at + 4096])
            yield pa.record_batch([
                pa.array([keys[d] for d in doc], type=key_type[0]), pa.array(start, pa.int64()),
                pa.array([ids[d][s:s + n].tobytes() for d, s, n in zip(doc, start, length)], pa.binary()),
                pa.array([len(ids[d]) for d in doc], pa.int64()),
                pa.array([first + s for s in sequence], pa.int64()), pa.array(offset, pa.int64())], names=names)

    key_type: list = [None]

    def run(batches):
        first, keys, ids, tokens = TaskContext.get().partitionId() << 40, [], [], 0
        for batch in batches:
            key_type[0] = batch.column(0).type
            for k, t in zip(batch.column(0), batch.column(1)):
                keys.append(k.as_py())
                ids.append(encode(t.as_py(), path))
                tokens += len(ids[-1])
                if tokens >= group_tokens:
                    yield from pack(keys, ids, first)
                    first, keys, ids, tokens = first + len(capacities(tokens, capacity)), [], [], 0
        if keys:
            yield from pack(keys, ids, first)

    return rows.mapInArrow(run, f"`{key}` {kind}, start bigint, ids binary, doc_tokens bigint, "
                                "sequence_id bigint, offset bigint")


def pack_documents_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place and checksum of every piece of every packed document of the folder."""
    return pack_balanced(read_table(spark, data_dir, "documents")).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
