"""Token ids of a corpus as binary files with constant-time access by document key.

Each shard holds a range of keys in ascending order: `NAME.ids`, the raw little-endian ids of its
documents one after the other, in 16 bits if the vocabulary allows and else in 32, and `NAME.index`. The index is a minimal perfect
hash of the shard's keys: it maps each key to its own slot, and the slot holds a fingerprint, which
tells keys that are absent, and the place of the document's ids. `shards.json`, written last, lists
the shards with their key ranges and how many ids lie before each.
"""

from __future__ import annotations

import io
import json
import uuid
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from logpulse.llm.tokens import TextEncoder
from logpulse.llm.wordhash import MIX, mixed, text_slices

NO_KEY = -(1 << 63)
READ_IDS = 4_000_000


def file_system(folder: str) -> tuple[FileSystem, str]:
    """The store that a path or URI names, and the path in it."""
    if folder.startswith("file:/") and not folder.startswith("file://"):
        folder = folder.removeprefix("file:")
    return FileSystem.from_uri(folder)


class KeyIndex:
    """Maps n distinct 64-bit keys to slots 0 to n - 1 in constant time.

    Each level is a bit array in which every key hashes to one bit. Keys that are alone at their bit
    stay on that level, the others try the next one; a key's slot is the number of bits before its own.
    """

    def __init__(self, levels: list[np.ndarray], fingerprints: np.ndarray, values: np.ndarray):
        self.levels, self.fingerprints, self.values = levels, fingerprints, values
        sizes = [int(bits.sum()) for bits in levels]
        self.ranks = [np.cumsum(bits) - bits + before for bits, before in zip(levels, np.cumsum([0, *sizes]))]

    @staticmethod
    def _bit(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed(keys + np.uint64((level + 1) * int(MIX) % 2**64)) % np.uint64(size)).astype(np.int64)

    @classmethod
    def build(cls, keys: np.ndarray, values: np.ndarray) -> KeyIndex:
        levels, left = [], keys.astype(np.int64).view(np.uint64)
        while len(left):
            bit = cls._bit(left, len(levels), 2 * len(left) + 1)
            users = np.bincount(bit, minlength=2 * len(left) + 1)
            levels.append(users == 1)
            left = left[users[bit] > 1]
        index = cls(levels, np.zeros(len(keys), np.uint32), np.zeros((len(keys), 2), np.int64))
        slots = index.slots(keys)
        index.fingerprints[slots] = cls._fingerprint(keys)
        index.values[slots] = values
        return index

    @staticmethod
    def _fingerprint(keys: np.ndarray) -> np.ndarray:
        return (mixed(keys.astype(np.int64).view(np.uint64)) >> np.uint64(32)).astype(np.uint32)

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """The slot of every key; -1 or any slot for keys that were not given to build."""
        keys = keys.astype(np.int64).view(np.uint64)
        found = np.full(len(keys), -1, np.int64)
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks)):
            open_ = np.flatnonzero(found < 0)
            bit = self._bit(keys[open_], level, len(bits))
            hit = bits[bit]
            found[open_[hit]] = ranks[bit[hit]]
        return found

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(value rows, found) for every key; a key that is absent passes once in four billion times."""
        slots = self.slots(keys)
        if not len(self.fingerprints):
            return np.zeros((len(keys), 2), np.int64), np.zeros(len(keys), bool)
        return self.values[slots], (slots >= 0) & (self.fingerprints[slots] == self._fingerprint(keys))


def _index_bytes(keys: np.ndarray, sizes: np.ndarray) -> bytes:
    """The keys and sizes of all documents in order, then the index from key to (first document, documents)."""
    distinct, first, count = np.unique(keys, return_index=True, return_counts=True)
    index = KeyIndex.build(distinct, np.column_stack([first, count]))
    out = io.BytesIO()
    for array in (keys, sizes, index.fingerprints, index.values, np.array([len(bits) for bits in index.levels], np.int64),
                  *(np.packbits(bits) for bits in index.levels)):
        np.save(out, array)
    return out.getvalue()


def read_index(data: bytes) -> tuple[np.ndarray, np.ndarray, KeyIndex]:
    """(keys, offsets, index) of a shard; document i has the ids offsets[i] to offsets[i + 1]."""
    source = io.BytesIO(data)
    keys, sizes, fingerprints, values, lengths = (np.load(source) for _ in range(5))
    levels = [np.unpackbits(np.load(source), count=int(n)).astype(bool) for n in lengths]
    return keys, np.concatenate([[0], np.cumsum(sizes)]), KeyIndex(levels, fingerprints, values)


def _writer(vocabulary: str, folder: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, keys, sizes, out = TextEncoder.shared(vocabulary, byte_level=True), [], [], None
        store, path = file_system(folder)
        kind = "<u2" if max(end_id, encoder.tokenizer.get_vocab_size()) < 1 << 16 else "<u4"
        # A name of its own for each attempt: only the shards of attempts that counted are listed.
        order = TaskContext.get().partitionId()
        name = f"shard-{order:06d}-{uuid.uuid4().hex[:8]}"
        for batch in text_slices(batches):
            out = out or store.open_output_stream(f"{path}/{name}.ids")
            ids, offsets = encoder.encode_documents(batch.column("text"), end_id)
            out.write(memoryview(ids.astype(kind)).cast("B"))
            keys.append(batch.column("key").to_numpy())
            sizes.append(np.diff(offsets))
        if out:
            out.close()
            keys, sizes = np.concatenate(keys), np.concatenate(sizes)
            with store.open_output_stream(f"{path}/{name}.index") as index:
                index.write(_index_bytes(keys, sizes))
            yield pa.RecordBatch.from_pylist([{"place": order, "name": name, "first_key": int(keys[0]), "last_key": int(keys[-1]),
                                               "documents": len(keys), "ids": int(sizes.sum()), "kind": kind}])

    return write


def write_token_files(docs: DataFrame, vocabulary: str, folder: str, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write all documents' ids into folder, which must be new and in reach of every executor.

    Documents stand in ascending order of their integer key, each followed by end_id. Null and empty
    texts are end_id alone. Rows with the same key lie side by side under one index entry; null keys
    come first, under the key NO_KEY. An empty table gives a list of no shards.
    """
    store, path = file_system(folder)
    store.create_dir(path)
    shards = (docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(NO_KEY)).alias("key"), F.col(text_col).alias("text"))
              .repartitionByRange("key").sortWithinPartitions("key")
              .mapInArrow(_writer(vocabulary, folder, end_id), "place long, name string, first_key long, last_key long, documents long, ids long, kind string"))
    listed, before = [], 0
    for shard in sorted(shards.collect(), key=lambda s: s["place"]):
        listed.append(shard.asDict() | {"start": before})
        before += shard["ids"]
    with store.open_output_stream(f"{path}/shards.json") as out:
        out.write(json.dumps(listed).encode())


def _read(store: FileSystem, path: str) -> bytes:
    with store.open_input_file(path) as source:
        return source.read()


def _read_ids(source: pa.NativeFile, kind: str, start: int, end: int) -> np.ndarray:
    width = np.dtype(kind).itemsize
    return np.frombuffer(source.read_at(width * int(end - start), width * int(start)), kind).astype("<u4")


def list_shards(folder: str) -> list[dict]:
    store, path = file_system(folder)
    return json.loads(_read(store, f"{path}/shards.json"))


def find_ids(folder: str, key: int) -> list[np.ndarray]:
    """The ids of every document with this key, read from its place in one shard."""
    store, path = file_system(folder)
    found = []
    for shard in (s for s in list_shards(folder) if s["first_key"] <= key <= s["last_key"]):
        _, offsets, index = read_index(_read(store, f"{path}/{shard['name']}.index"))
        values, hit = index.find(np.array([key]))
        if hit[0]:
            first, count = values[0]
            with store.open_input_file(f"{path}/{shard['name']}.ids") as ids:
                found += [_read_ids(ids, shard["kind"], offsets[i], offsets[i + 1]) for i in range(first, first + count)]
    return found


def _reader(folder: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = file_system(folder)
        for name, before, kind in (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns))):
            keys, offsets, index = read_index(_read(store, f"{path}/{name}.index"))
            values, hit = index.find(keys)
            if not hit.all() or (np.arange(len(keys)) - values[:, 0] >= values[:, 1]).any():
                raise ValueError(f"the index of {name} does not match its documents")
            with store.open_input_file(f"{path}/{name}.ids") as source:
                at = 0
                while at < len(keys):
                    end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + READ_IDS, "right")) - 1)
                    ids = memoryview(_read_ids(source, kind, offsets[at], offsets[end])).cast("B")
                    cuts = (4 * (offsets[at : end + 1] - offsets[at])).tolist()
                    yield pa.RecordBatch.from_arrays([
                        pa.array(keys[at:end], mask=keys[at:end] == NO_KEY), pa.array(offsets[at:end] + before),
                        pa.array(np.diff(offsets[at : end + 1])), pa.array([crc32(ids[a:b]) for a, b in zip(cuts, cuts[1:])], pa.int64())],
                        names=["key", "start", "n_tokens", "ids_crc32"])
                    at = end

    return read


def describe_documents(spark: SparkSession, folder: str, id_col: str = "doc_id") -> DataFrame:
    """One row per document read back from the files: id_col, start (ids before it), n_tokens, ids_crc32."""
    shards = [(s["name"], s["start"], s["kind"]) for s in list_shards(folder)]
    return (spark.createDataFrame(shards, "name string, start long, kind string").repartition(max(1, len(shards)), "name")
            .mapInArrow(_reader(folder), "key long, start long, n_tokens long, ids_crc32 long").withColumnRenamed("key", id_col))
