"""Importance resampling: documents drawn so that they resemble a set of target texts.

Features are the runs of 1 to `max_words` consecutive words of a text, hashed into buckets by the
CRC-32 of their bytes. A bucket's gain compares its share of the target's features with its share of
all documents' features; a document weighs as much as the gains of its features together. Adding
Gumbel noise, fixed by the document's id, and taking the highest scores draws without replacement
with probabilities that follow the weights.

The head of the vocabulary, which makes up most of a text, is found first and broadcast: the CRC
states of frequent words, from which longer runs go on, and the buckets of frequent pairs. Whatever is
not in it gets its CRC directly. Both give the same buckets, so totals and weights are exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyspark.sql.functions as F
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type

from logpulse.llm.common import add_frequent, most_frequent
from logpulse.llm.wordhash import text_bytes, text_slices
from logpulse.operators.sequences import in_total_order, number_placed

BUCKETS = 10_000
# Most frequent words, and pairs of them, in the broadcast head; longer words stay out of it.
HEAD = 20_000
HEAD_BYTES = 64
SLICE_BYTES = 1 << 21

# The byte that stands for each byte of a word, A-Z in lower case, and 0 for bytes between words.
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[65:91] += 32
_PLAIN[[*range(0, 48), *range(58, 65), *range(91, 97), *range(123, 128)]] = 0


@dataclass(frozen=True)
class Head:
    """Frequent words with their CRC states, and frequent pairs, as sorted numbers a * len(words) + b, with their CRCs."""

    words: pa.Array
    states: np.ndarray
    pairs: np.ndarray
    pair_states: np.ndarray


NO_HEAD = Head(pa.array([], pa.binary()), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))


def text_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """(words of all texts, index of the text that each word is from)."""
    data, offsets = text_bytes(texts)
    plain = _PLAIN[data]
    inside = np.zeros(len(plain) + 2, bool)
    inside[1:-1] = plain > 0
    starts = inside[1:-1] & ~inside[:-2]
    first = offsets[:-1][offsets[:-1] < len(plain)]
    starts[first] |= inside[1:-1][first]
    starts = np.flatnonzero(starts)
    kept = np.cumsum(inside[1:-1]) - inside[1:-1]
    ends = np.append(kept[starts], int(inside.sum())).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(plain[plain > 0])])
    return words, np.searchsorted(offsets, starts, "right") - 1


def run_states(words: pa.Array, owner: np.ndarray, max_words: int, head: Head) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2, ... max_words words: (CRC-32 of each run, joined by spaces, and the text it is from)."""
    coded = words.dictionary_encode()
    codes, distinct = coded.indices.to_numpy().astype(np.int64), coded.dictionary
    in_head = pc.index_in(distinct, value_set=head.words).fill_null(-1).to_numpy().astype(np.int64)
    spelled = distinct.to_pylist()
    states = np.fromiter((crc32(word) if at < 0 else head.states[at] for word, at in zip(spelled, in_head)), np.int64, len(spelled))
    runs = codes
    yield states[runs], owner
    for length in range(2, max_words + 1):
        whole = owner[length - 1 :] == owner[: len(owner) - length + 1]
        # Runs are numbered anew at every length: the shorter run and the word after it.
        pair = runs[: len(whole)] * len(spelled) + codes[length - 1 :]
        longer, runs = np.unique(pair, return_inverse=True)
        before, last = np.divmod(longer, len(spelled))
        known = np.full(len(longer), -1)
        if length == 2 and len(head.pairs):
            a, b = in_head[before], in_head[last]
            number = np.where((a >= 0) & (b >= 0), a * len(head.words) + b, -1)
            at = np.minimum(np.searchsorted(head.pairs, number), len(head.pairs) - 1)
            known = np.where(head.pairs[at] == number, head.pair_states[at], -1)
        states = np.fromiter((crc32(b" " + spelled[w], int(states[p])) if k < 0 else k for p, w, k in zip(before, last, known)), np.int64, len(longer))
        yield states[runs][whole], owner[: len(whole)][whole]


def _frequent(size: int, pairs: bool):
    """Words (or pairs) of a task that may be frequent, with counts too low by at most rows / size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in text_slices(batches, SLICE_BYTES):
            words, owner = text_words(batch.column("text"))
            if pairs and len(words) > 1:
                both = pc.binary_join_element_wise(words[:-1], words[1:], pa.scalar(b" ", pa.binary()))
                words = both.filter(pa.array(owner[1:] == owner[:-1]))
            counts = pc.value_counts(words.filter(pc.less_equal(pc.binary_length(words), 2 * HEAD_BYTES if pairs else HEAD_BYTES)))
            held = add_frequent(held, counts.field(0).to_pylist(), counts.field(1).to_pylist(), size)
        yield pa.RecordBatch.from_pydict({"feature": pa.array(held.keys(), pa.binary()), "n": pa.array(held.values(), pa.int64())})

    return count


def vocabulary_head(texts: DataFrame, max_words: int = 1, size: int = HEAD) -> Head:
    """The frequent words, and with max_words over 1 pairs, of the column text: at most size of each."""

    def most(pairs: bool) -> list[bytes]:
        return [bytes(feature) for feature in most_frequent(texts.mapInArrow(_frequent(size, pairs), "feature binary, n long"), size)]

    words = most(False)
    number = {word: i for i, word in enumerate(words)}
    pairs = {}
    for pair in most(True) if max_words > 1 else []:
        a, b = pair.split(b" ")
        if a in number and b in number:
            pairs[number[a] * len(words) + number[b]] = crc32(pair)
    return Head(pa.array(words, pa.binary()), np.array([crc32(word) for word in words], np.int64),
                np.array(sorted(pairs), np.int64), np.array([pairs[p] for p in sorted(pairs)], np.int64))


def bucket_totals(texts: DataFrame, head: Head = NO_HEAD, max_words: int = 1, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of the column text, repeats included, fall into each bucket."""
    shared = texts.sparkSession.sparkContext.broadcast(head)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in text_slices(batches, SLICE_BYTES):
            for states, _ in run_states(*text_words(batch.column("text")), max_words, shared.value):
                total += np.bincount(states % buckets, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(used, pa.int64()), "n": pa.array(total[used], pa.int64())})

    total = np.zeros(buckets, np.int64)
    for bucket, n in texts.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        total[bucket] = n
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the logarithm of how much likelier each bucket is in the target, rounded down; one is added to all counts."""
    size, all_source, all_target = len(source), float(source.sum()), float(target.sum())
    return np.array([math.floor(1000 * math.log((t + 1.0) * (all_source + size) / ((s + 1.0) * (all_target + size))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def _weights(gains: np.ndarray, max_words: int, shared, id_type: pa.DataType):
    schema = pa.schema([("id", id_type), ("n_words", pa.int64()), ("n_features", pa.int64()), ("weight", pa.int64())])

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, SLICE_BYTES):
            rows = batch.num_rows
            counts, weight = [], np.zeros(rows, np.int64)
            for states, owner in run_states(*text_words(batch.column("text")), max_words, shared.value):
                counts.append(np.bincount(owner, minlength=rows))
                weight += np.bincount(owner, gains[states % len(gains)], rows).astype(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), *(pa.array(c, pa.int64()) for c in (counts[0], sum(counts), weight))], schema=schema)

    return weigh


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, max_words: int = 1, buckets: int = BUCKETS,
             seed: int = 2024, head_size: int = HEAD, id_col: str = "doc_id", text_col: str = "text", target_col: str = "text") -> DataFrame:
    """One row per document: the id, n_words, n_features, weight, score and rank.

    Of the documents with at least min_words words, percent in a hundred (rounded down) are drawn; rank
    numbers them from 1, highest score first, ties by id, and is null for all others. Null and empty
    texts have no features and weight 0. Repeated rows are ranked one by one; an empty table gives no
    rows; with an empty target, rare words weigh most. Null ids draw as the empty text would.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    head = vocabulary_head(texts.select("text"), max_words, head_size)
    gains = bucket_gains(bucket_totals(texts.select("text"), head, max_words, buckets),
                         bucket_totals(target.select(F.col(target_col).alias("text")), head, max_words, buckets))
    kind = docs.schema[id_col].dataType
    shared = docs.sparkSession.sparkContext.broadcast(head)
    weighed = texts.mapInArrow(_weights(gains, max_words, shared, to_arrow_type(kind)), f"id {kind.simpleString()}, n_words long, n_features long, weight long")

    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform)))
    scored = weighed.withColumn("score", score).withColumns({"_short": F.col("n_words") < min_words, "_low": -F.col("score")})
    placed = in_total_order(scored, ["_short", "_low", "id"])
    drawn = placed.filter("not _short").count() * percent // 100
    ranked = number_placed(placed, [], "rank")
    return ranked.select(F.col("id").alias(id_col), "n_words", "n_features", "weight", "score",
                         F.when(~F.col("_short") & (F.col("rank") <= drawn), F.col("rank")).alias("rank"))
