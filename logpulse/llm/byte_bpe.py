"""Byte-level BPE by a file of ranked pieces, encoding and decoding.

Spark's higher-order functions encode the most frequent words of all texts, each once: a fold over the
word's byte array joins, step by step, the adjacent pair whose piece has the lowest rank, looked up in
a literal table. These words make up most of the texts, and their ids are broadcast. The fold takes
about 0.1 ms a word, so the many rare words are encoded by the tiktoken library, with the same ranks.
The words' ids are then strung together for each text. Decoding concatenates the pieces' bytes.
"""

from __future__ import annotations

import base64
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame

from logpulse.llm.common import add_frequent, most_frequent
from logpulse.llm.tokens import WORD, PartEncoder, number_parts, ragged
from logpulse.llm.wordhash import text_slices

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Most frequent words that the fold encodes; its time grows with the square of a word's length.
FOLDED = 20_000
FOLD_LETTERS = 16
SLICE_BYTES = 1 << 21


@lru_cache(2)
def load_ranks(path: str) -> dict[bytes, int]:
    """Piece bytes to rank; the rank is the token id."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}


def _halves(piece: bytes, ranks: dict[bytes, int]) -> list[bytes]:
    """The two parts that the merges below the piece's own rank leave of it."""
    parts = [piece[i : i + 1] for i in range(len(piece))]
    while len(parts) > 2:
        i = min(range(len(parts) - 1), key=lambda i: ranks.get(parts[i] + parts[i + 1], len(ranks)))
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return parts


@lru_cache(2)
def _pair_table(path: str) -> tuple[str, str, str, str]:
    """Ranks of all pairs of pieces that join, as comma-separated (byte ids, shift, left, joined).

    The pair (a, b) stands at shift[a] + b: left is a there, and joined is the new piece's id.
    """
    ranks = load_ranks(path)
    rows: dict[int, dict[int, int]] = {}
    for piece, rank in ranks.items():
        if len(piece) > 1:
            a, b = _halves(piece, ranks)
            rows.setdefault(ranks[a], {})[ranks[b]] = rank
    size = 6 * len(ranks)
    shift, left, joined = np.zeros(len(ranks), int), np.full(size, -1), np.zeros(size, int)
    tries = np.random.default_rng(0)
    for a, row in sorted(rows.items(), key=lambda x: -len(x[1])):
        columns = np.fromiter(row, int)
        at = 0
        while (left[at + columns] >= 0).any():
            at = int(tries.integers(size - len(ranks)))
        shift[a], left[at + columns], joined[at + columns] = at, a, list(row.values())
    return tuple(",".join(map(str, x)) for x in ([ranks[bytes([i])] for i in range(256)], shift, left, joined))


def encode_word(word: Column, path: str) -> Column:
    """Ids of one binary word: a fold over its bytes that joins the lowest-ranked pair in each step."""
    one, shift, left, joined = (F.split(F.lit(x), ",").cast("array<int>") for x in _pair_table(path))
    none = F.lit(None).cast("bigint")

    def rank_and_place(parts: Column, a: Column, i: Column) -> Column:
        at = F.array(F.get(shift, a) + F.get(parts, i + 1))
        return F.get(F.transform(at, lambda slot: F.when(F.get(left, slot) == a, F.get(joined, slot) * F.lit(65536).cast("bigint") + i)), 0)

    def join_lowest(parts: Column) -> Column:
        lowest = F.array_min(F.transform(parts, lambda a, i: rank_and_place(parts, a, i)))
        place = lambda x: x.bitwiseAND(65535).cast("int")
        return F.get(F.transform(F.array(lowest), lambda x: F.when(x.isNull(), F.concat(parts, F.array(F.lit(-1)))).otherwise(F.concat(
            F.slice(parts, F.lit(1), place(x)), F.array(F.shiftright(x, 16).cast("int")),
            F.slice(parts, place(x) + 3, F.size(parts))))), 0)

    # A last id of -1 marks a word that has nothing left to join.
    bytes_of = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.get(one, F.ascii(F.decode(F.substring(word, i, 1), "ISO-8859-1"))))
    joined_up = F.aggregate(F.sequence(F.lit(1), F.length(word)), bytes_of,
                            lambda parts, _: F.when(F.element_at(parts, -1) == -1, parts).otherwise(join_lowest(parts)))
    return F.filter(joined_up, lambda part: part >= 0)


def _frequent_words(size: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in text_slices(batches, SLICE_BYTES):
            numbers, _, parts = number_parts(batch.column("text"), byte_level=True)
            counts = np.bincount(numbers, minlength=len(parts)).tolist()
            words = [(part, n) for part, n in zip(parts, counts) if len(part) <= FOLD_LETTERS and WORD.fullmatch(part)]
            held = add_frequent(held, *zip(*words), size) if words else held
        yield pa.RecordBatch.from_pydict({"word": pa.array(held.keys(), pa.string()), "n": pa.array(held.values(), pa.int64())})

    return count


def folded_words(texts: DataFrame, ranks: str, size: int = FOLDED) -> dict[str, bytes]:
    """The most frequent words of the column text, at most size, with the ids that the fold gives them."""
    words = most_frequent(texts.mapInArrow(_frequent_words(size), "word string, n long"), size)
    if not words:
        return {}
    rows = texts.sparkSession.createDataFrame([(word,) for word in words], "word string").repartition("word")
    return {row.word: np.array(row.ids, "<u4").tobytes() for row in rows.select("word", encode_word(F.encode("word", "UTF-8"), ranks).alias("ids")).collect()}


def _encoder(path: str, shared):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import tiktoken

        one = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=load_ranks(path), special_tokens={}).encode_ordinary
        encoder = PartEncoder(lambda texts: map(one, texts), byte_level=True)
        encoder.fixed = shared.value
        for batch in text_slices(batches, SLICE_BYTES):
            ids, offsets = encoder.encode(batch.column("text"))
            data = memoryview(np.ascontiguousarray(ids)).cast("B")
            found = [bytes(data[4 * a : 4 * b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())] if len(ids) else [b""] * batch.num_rows
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], names=["id", "ids"])

    return encode


def encode_texts(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text", folded: int = FOLDED, decoded: bool = False) -> DataFrame:
    """Ids of every whole text by the rank file: columns id_col and ids, unsigned little-endian 32-bit binary.

    The fold encodes the `folded` most frequent words. Null and empty texts have no ids; repeated rows
    stay repeated, and an empty table gives no rows. With decoded, the ids are decoded in the same
    tasks, as by decode_texts.
    """
    kind = docs.schema[id_col].dataType
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    encode = _encoder(ranks, docs.sparkSession.sparkContext.broadcast(folded_words(texts.select("text"), ranks, folded)))
    columns = f"id {kind.simpleString()}, ids binary"
    if decoded:
        decode = _decoder(ranks)
        found = texts.mapInArrow(lambda batches: decode(encode(batches)), columns + ", bytes binary")
    else:
        found = texts.mapInArrow(encode, columns)
    return found.withColumnRenamed("id", id_col)


def _decoder(path: str):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = sorted(load_ranks(path).items(), key=lambda x: x[1])
        pool = np.frombuffer(b"".join(piece for piece, _ in pieces), np.uint8)
        sizes = np.fromiter((len(piece) for piece, _ in pieces), np.int64)
        starts = np.cumsum(sizes) - sizes
        for batch in batches:
            texts = []
            for ids in batch.column("ids"):
                ids = np.frombuffer(ids.as_buffer(), "<u4") if ids.is_valid else np.zeros(0, "<u4")
                texts.append(ragged(pool, starts[ids], sizes[ids]).tobytes())
            yield batch.append_column("bytes", pa.array(texts, pa.binary()))

    return decode


def decode_texts(encoded: DataFrame, ranks: str) -> DataFrame:
    """The rows of encode_texts with a binary column bytes, the concatenated pieces of the ids; null ids give none."""
    return encoded.mapInArrow(_decoder(ranks), encoded.schema.simpleString()[7:-1].replace(":", " ") + ", bytes binary")
