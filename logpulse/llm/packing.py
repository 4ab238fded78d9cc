"""Packing of tokenized documents into training sequences of a fixed length.

Documents become pieces of at most `capacity` tokens. Only the pieces' lengths are shuffled, into
tasks of about `open_bins` sequences each. There an online best-fit puts every piece, longest
first, into the open sequence with the least room that still holds it. Open sequences are found
through a bitset with one bit per amount of free space; their number is fixed, and when one more
is needed, the fullest closes first.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from logpulse.llm.common import saved
from logpulse.llm.tokens import TextEncoder
from logpulse.llm.wordhash import text_slices

CAPACITY = 2048
OPEN_BINS = 16384


class OpenBins:
    """At most `limit` open bins, looked up by free space."""

    def __init__(self, capacity: int, limit: int, first: int = 0):
        self.capacity, self.limit, self.next, self.count = capacity, limit, first, 0
        self.room = 0
        self.by_room: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _take(self, free: int) -> int:
        bins = self.by_room[free]
        found = bins.pop()
        if not bins:
            self.room &= ~(1 << free)
        self.count -= 1
        return found

    def put(self, length: int) -> tuple[int, int]:
        """(bin, offset in it) for a piece of 1 to capacity tokens."""
        fitting = self.room >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            place = self._take(free)
        else:
            if self.count >= self.limit:
                self._take((self.room & -self.room).bit_length() - 1)
            free, place, self.next = self.capacity, self.next, self.next + 1
        left = free - length
        if left:
            self.by_room[left].append(place)
            self.room |= 1 << left
            self.count += 1
        return place, self.capacity - free


def _pieces(vocabulary: str, end_id: int, capacity: int, id_type: pa.DataType):
    schema = pa.schema([("id", id_type), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.shared(vocabulary, byte_level=False)
        for batch in text_slices(batches):
            ids, offsets = encoder.encode_documents(batch.column("text"), end_id)
            sizes = np.diff(offsets)
            count = -(-sizes // capacity)
            owner = np.repeat(np.arange(len(sizes)), count)
            piece = np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)
            start = piece * capacity
            length = np.minimum(sizes[owner] - start, capacity)
            ends = memoryview(ids).cast("B")
            crc = [crc32(ends[4 * a : 4 * (a + n)]) for a, n in zip((offsets[owner] + start).tolist(), length.tolist())]
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(owner)),
                                              *(pa.array(x, f.type) for x, f in zip((piece, start, length, crc), list(schema)[1:]))], schema=schema)

    return cut


def _packer(capacity: int, open_bins: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = None
        for batch in batches:
            if not batch.num_rows:
                continue
            bins = bins or OpenBins(capacity, open_bins, first=batch.column("task")[0].as_py() << 32)
            places = [bins.put(n) for n in batch.column("length").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("id", "piece", "start", "length", "ids_crc32")),
                 pa.array([p for p, _ in places], pa.int64()), pa.array([o for _, o in places], pa.int64())],
                names=["id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])

    return pack


def pack_documents(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = 0,
                   capacity: int = CAPACITY, open_bins: int = OPEN_BINS) -> DataFrame:
    """Where every piece of every document lies: one row per piece.

    A document is its token ids and end_id; one longer than capacity is cut into pieces of that
    length, the last one shorter. Columns: the id, piece (from 0), start (ids of the document
    before it), length, ids_crc32, sequence_id, offset (from 0, without gaps). Null and empty texts
    are the end id alone. Repeated rows are packed once each; an empty table gives no rows.
    """
    kind = docs.schema[id_col].dataType
    columns = f"id {kind.simpleString()}, piece int, start long, length long, ids_crc32 long"
    pieces = saved(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
                   .mapInArrow(_pieces(vocabulary, end_id, capacity, to_arrow_type(kind)), columns))
    tokens = pieces.agg(F.sum("length")).first()[0] or 0
    tasks = 1 + int(tokens / (0.9 * capacity * open_bins))
    return (pieces.repartition(tasks, F.xxhash64("id", "piece", "ids_crc32"))
            .withColumn("task", F.spark_partition_id())
            .sortWithinPartitions(F.desc("length"), "id", "piece")
            .mapInArrow(_packer(capacity, open_bins), columns + ", sequence_id long, offset long")
            .withColumnRenamed("id", id_col))
