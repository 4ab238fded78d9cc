"""Token ids of whole texts by the tokenizers library, a batch of texts at a time.

Texts are cut where tokens never join: around white space, and between ASCII letters and punctuation.
Arrow numbers the distinct parts of a batch, only parts not seen lately are encoded, and numpy strings
the parts' ids together. The result equals encoding every whole text by itself.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logpulse.llm.wordhash import text_bytes

# Two generations of so many parts are kept, about 50 MB a worker.
KEPT_PARTS = 128_000
# The library needs some hundred bytes a token while it encodes, so new parts go through it in portions.
PORTION = 10_000
# A word of Latin letters, with the space before it; such words are encoded together, with this sign between them.
WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
BETWEEN = "|"

# Kinds of bytes; all others, control characters and most of what is not ASCII, are never cut at.
OTHER, LETTER, SPACE, BREAK, APOSTROPHE, DIGIT, SIGN = range(7)
_KINDS = np.zeros(256, np.uint8)
_KINDS[33:127] = SIGN
_KINDS[[i for i in range(128) if chr(i).isalpha()]] = LETTER
_KINDS[48:58], _KINDS[39], _KINDS[32], _KINDS[9:14] = DIGIT, APOSTROPHE, SPACE, BREAK
# Whether texts are cut between two kinds. An apostrophe may begin an ending such as 's, so letters stay with it.
_CUTS = np.zeros((7, 7), bool)
_CUTS[LETTER, [SPACE, BREAK, APOSTROPHE, DIGIT, SIGN]] = True
_CUTS[[DIGIT, SIGN], LETTER] = True
for _kind in (APOSTROPHE, DIGIT, SIGN):
    _CUTS[_kind, [SPACE, BREAK]] = True


def ragged(values: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The slices values[start : start + length], one after the other."""
    before, total = np.cumsum(lengths) - lengths, int(lengths.sum())
    kind = np.int32 if max(total, len(values)) < 2**31 else np.int64
    at = np.repeat((starts - before).astype(kind), lengths)
    at += np.arange(total, dtype=kind)
    return values[at]


def split_at_spaces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """(parts between spaces, offsets): text i has the parts offsets[i] to offsets[i + 1], at least one."""
    lists = pc.split_pattern(texts, " ")
    offsets = lists.offsets.to_numpy().astype(np.int64)
    return lists.flatten(), offsets - offsets[0]


def number_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """(numbers, offsets, words): text i is the words numbers[offsets[i] : offsets[i + 1]] between spaces. Null counts as empty."""
    texts = texts.fill_null("")
    if not len(texts):
        return np.zeros(0, np.int64), np.zeros(1, np.int64), []
    numbered, offsets = split_at_spaces(texts)
    coded = numbered.dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), offsets, coded.dictionary.to_pylist()


def number_parts(texts: pa.Array, byte_level: bool) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """(numbers, offsets, parts): text i is the parts numbers[offsets[i] : offsets[i + 1]], in order.

    Tokens never join across parts. A byte-level vocabulary keeps white space and joins a word with the
    space before it; otherwise white space is left out. Null counts as empty.
    """
    data, offsets = text_bytes(texts)
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64), []
    kinds = _KINDS[data]
    # The letters from À to ÿ are two bytes, of which the first is C3; the signs × and ÷ lie among them.
    latin = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7))
    kinds[latin] = kinds[latin + 1] = LETTER
    cut = np.ones(len(data), bool)
    cut[1:] = _CUTS.ravel()[kinds[:-1] * np.uint8(7) + kinds[1:]]
    if byte_level:
        # A single line break ends before a word; in a longer run of white space the last one is a match of its own.
        breaks = np.flatnonzero((kinds[1:-1] == BREAK) & (kinds[2:] == LETTER) & cut[1:-1]) + 2
        cut[breaks] = True
    else:
        white = (kinds == SPACE) | (kinds == BREAK)
        cut[1:] |= white[:-1]
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(cut) if byte_level else np.flatnonzero(cut & ~white)
    ends = np.append(starts, len(data))
    if not byte_level:
        kept = np.cumsum(~white)
        ends = np.append(kept[starts] - 1, kept[-1])
        data = data[~white]
    parts = pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))])
    coded = parts.dictionary_encode()
    return coded.indices.to_numpy().astype(np.int64), np.searchsorted(starts, offsets), coded.dictionary.to_pylist()


class PartEncoder:
    """Encodes texts part by part with `encode_all`, which gives the ids of each of some texts, and keeps what it used lately.

    `fixed` may hold the ids of parts that are known beforehand.
    """

    def __init__(self, encode_all: Callable[[list[str]], Iterable[Sequence[int]]], byte_level: bool):
        self.encode_all = encode_all
        self.byte_level = byte_level
        self.ids: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.fixed: dict[str, bytes] = {}
        self.between = list(*encode_all([BETWEEN]))

    def part_ids(self, parts: list[str]) -> list[bytes]:
        """The ids of each part; what was used lately is kept."""
        if len(self.ids) > KEPT_PARTS:
            self.ids, self.older = {}, self.ids
        found = list(map(self.ids.get, parts))
        missing = [i for i, ids in enumerate(found) if ids is None]
        for i in missing:
            found[i] = self.fixed.get(parts[i]) or self.older.get(parts[i])
        new = [i for i in missing if found[i] is None]
        for at in range(0, len(new), PORTION):
            portion = new[at : at + PORTION]
            for i, ids in zip(portion, self._encode_new([parts[i] for i in portion])):
                found[i] = ids
        self.ids.update((parts[i], found[i]) for i in missing if len(parts[i]) < 64)
        return found

    def _encode_new(self, parts: list[str]) -> list[bytes]:
        """Words of letters are encoded as one text and told apart by the sign between them."""
        coded: list[bytes] = [b""] * len(parts)
        words = [i for i, part in enumerate(parts) if WORD.fullmatch(part)] if len(self.between) == 1 else []
        if words:
            ids = np.array(*self.encode_all([BETWEEN.join(parts[i] for i in words)]), "<u4")
            data, ends = ids.tobytes(), (4 * np.flatnonzero(ids == self.between[0])).tolist()
            for i, a, b in zip(words, [0, *(end + 4 for end in ends)], [*ends, len(data)], strict=True):
                coded[i] = data[a:b]
        done = set(words)
        rest = [i for i in range(len(parts)) if i not in done]
        for i, ids in zip(rest, self.encode_all([parts[i] for i in rest])):
            coded[i] = np.array(ids, "<u4").tobytes()
        return coded

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, offsets): text i has the ids offsets[i] to offsets[i + 1]."""
        numbers, offsets, parts = number_parts(texts, self.byte_level)
        return joined_ids(numbers, offsets, self.part_ids(parts))

    def encode_documents(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """As encode, with end_id after the ids of each text."""
        ids, offsets = self.encode(texts)
        return np.insert(ids, offsets[1:], end_id).astype("<u4", copy=False), offsets + np.arange(len(offsets))


class TextEncoder(PartEncoder):
    """Encodes texts with a tokenizer file; special tokens written in a text are ordinary text."""

    _shared: dict = {}

    def __init__(self, vocabulary: str, byte_level: bool):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(vocabulary)
        self.tokenizer.encode_special_tokens = True
        super().__init__(lambda texts: (found.ids for found in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)), byte_level)

    @classmethod
    def shared(cls, vocabulary: str, byte_level: bool) -> TextEncoder:
        """One encoder per worker process and vocabulary."""
        return cls._shared.get(vocabulary) or cls._shared.setdefault(vocabulary, cls(vocabulary, byte_level))


def joined_ids(numbers: np.ndarray, offsets: np.ndarray, ids: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of numbered parts strung together, and where each text's ids start."""
    lengths = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
    taken = lengths[numbers]
    pool = np.frombuffer(b"".join(ids), "<u4")
    return ragged(pool, (np.cumsum(lengths) - lengths)[numbers], taken), np.concatenate([[0], np.cumsum(taken)])[offsets]
