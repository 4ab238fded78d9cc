"""Hashes of all words of a batch of texts at once, straight from Arrow's byte buffers.

A word is a run of bytes other than ASCII white space (0x20, 0x09 to 0x0D), with A-Z lower-cased.
On request runs of ASCII punctuation are words of their own.
Its 64-bit hash is a polynomial over random byte values, taken from one running sum over the
batch, so no Python object is made per word. Texts of any length are cut between words into
blocks, which bounds the memory used besides the result.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
SLICE_BYTES = 10_000_000
MIX = np.uint64(0x9E3779B97F4A7C15)
_STEP = 0x9E3779B97F4A7C15 | 1
# What a byte belongs to: 0 white space, 1 a word, 2 punctuation.
_PLAIN = np.ones(256, np.uint8)
_PLAIN[[9, 10, 11, 12, 13, 32]] = 0
_WITH_PUNCTUATION = _PLAIN.copy()
_WITH_PUNCTUATION[[i for i in range(33, 127) if not chr(i).isalnum()]] = 2
_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_VALUES[65:91] = _VALUES[97:123]


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps, dtype=np.uint64)


_UP = _powers(_STEP, BLOCK_BYTES)
_DOWN = _powers(pow(_STEP, -1, 1 << 64), BLOCK_BYTES)


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64 bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def text_slices(batches: Iterator[pa.RecordBatch], limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut between rows so that column `text` has about `limit` bytes in each, or one row."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(batch.schema.get_field_index("text")))
        at = 0
        while at < batch.num_rows:
            end = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
            yield batch.slice(at, end - at)
            at = end
    give_back_memory()


def text_portions(columns: Iterator[pa.Array], limit: int = 1 << 21) -> Iterator[pa.Array]:
    """The same texts in order, in arrays of about `limit` bytes, or of one text."""
    for portion in text_slices((pa.RecordBatch.from_arrays([column], names=["text"]) for column in columns), limit):
        yield portion.column(0)


def give_back_memory() -> None:
    """Return freed memory to the system: workers live on after a task, and what they hold adds up over a job."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of an Arrow text column; null texts count as empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, width)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data and offsets[-1] else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def _block_words(data: np.ndarray, breaks: np.ndarray, kinds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(start, hash) of every word of a block; no word crosses a position in breaks."""
    kind = kinds[data]
    new = np.ones(len(data) + 1, bool)
    np.not_equal(kind[1:], kind[:-1], out=new[1:-1])
    new[breaks] = True
    starts, ends = np.flatnonzero(new[:-1] & (kind > 0)), np.flatnonzero(new[1:] & (kind > 0))
    if not len(starts):
        return starts, np.zeros(0, np.uint64)
    up, down = (_UP, _DOWN) if len(data) <= BLOCK_BYTES else (_powers(_STEP, len(data)), _powers(pow(_STEP, -1, 1 << 64), len(data)))
    terms = _VALUES[data] * up[: len(data)]
    sums = np.cumsum(terms, dtype=np.uint64)
    return starts, mixed((sums[ends] - sums[starts] + terms[starts]) * down[starts])


def word_hashes(texts: pa.Array, punctuation: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of all words in order, offsets): text i has the words offsets[i] to offsets[i + 1]."""
    data, offsets = text_bytes(texts)
    starts, hashes, at = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], 0
    while at < len(data):
        end = min(at + BLOCK_BYTES, len(data))
        while end < len(data):
            gaps = np.flatnonzero(_PLAIN[data[at:end]] == 0)
            if len(gaps) and gaps[-1]:
                end = at + int(gaps[-1])
                break
            end = min(end + 16 * BLOCK_BYTES, len(data))
        breaks = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, end)] - at
        found, values = _block_words(data[at:end], breaks, _WITH_PUNCTUATION if punctuation else _PLAIN)
        starts.append(found + at)
        hashes.append(values)
        at = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(starts), offsets)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of size consecutive words; runs may cross from one text into the next."""
    count = max(0, len(hashes) - size + 1)
    total = np.zeros(count, np.uint64)
    for k in range(size):
        total = total * MIX + hashes[k : k + count]
    return mixed(total)
