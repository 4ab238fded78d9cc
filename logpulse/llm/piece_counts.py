"""Word-piece token counts in linear time, without making the pieces.

Greedy longest-match tokenization takes the longest piece that starts a word, then the longest that
continues it, and so on. The automaton is a trie of the vocabulary in which every node also has a
failure link, to where matching goes on once the node can't be extended, and the number of tokens
that are finished on the way there. A word is then counted in one pass over its characters.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from logpulse.llm.tokens import number_words
from logpulse.llm.wordhash import text_slices

WORD_START = chr(0x2581)
KEPT_PARTS = 128_000


def sentencepiece_vocabulary(path: str) -> list[str]:
    """The ordinary pieces of a sentencepiece model; those that start a word begin with WORD_START."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return [model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


class PieceCounter:
    """Counts the tokens of a word by greedy longest match; a word that can't be matched is one unknown token."""

    def __init__(self, vocabulary: Iterable[str]):
        self.next: list[dict[str, int]] = [{}]
        final = [False]
        for piece in vocabulary:
            node = 0
            for char in piece:
                if char not in self.next[node]:
                    self.next[node][char] = len(self.next)
                    self.next.append({})
                    final.append(False)
                node = self.next[node][char]
            final[node] = bool(piece)
        # Where matching goes on after each node (-1: nowhere), and how many tokens end before that.
        self.fail, self.done = [-1] * len(self.next), [0] * len(self.next)
        todo = deque([0])
        while todo:
            parent = todo.popleft()
            for char, node in self.next[parent].items():
                if final[node]:
                    self.fail[node], self.done[node] = 0, 1
                else:
                    back, tokens = self._step(self.fail[parent], char, self.done[parent]) if self.fail[parent] >= 0 else (-1, 0)
                    self.fail[node], self.done[node] = back, tokens
                todo.append(node)

    def _step(self, node: int, char: str, tokens: int) -> tuple[int, int]:
        """The node after char, following failure links, and the tokens finished so far; node -1: no match."""
        while node >= 0 and char not in self.next[node]:
            tokens += self.done[node]
            node = self.fail[node]
        return (self.next[node][char], tokens) if node >= 0 else (-1, 0)

    def count(self, word: str) -> int:
        """Number of tokens, 0 if the word can't be matched."""
        node = tokens = 0
        for char in WORD_START + word:
            node, tokens = self._step(node, char, tokens)
            if node < 0:
                return 0
        while node > 0:
            tokens += self.done[node]
            node = self.fail[node]
        return tokens if node == 0 else 0


def _counter(vocabulary):
    held: dict = {}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(vocabulary.value)
        for batch in text_slices(batches):
            numbers, offsets, parts = number_words(batch.column("text"))
            if len(held) > KEPT_PARTS:
                held.clear()
            for part in parts:
                if part not in held:
                    found = [counter.count(word) for word in part.split()]
                    held[part] = len(found), sum(found) + found.count(0), found.count(0)
            totals = np.array([held[part] for part in parts], np.int64).reshape(-1, 3)[numbers]
            sums = np.vstack([np.zeros((1, 3), np.int64), np.cumsum(totals, axis=0)])
            counts = sums[offsets[1:]] - sums[offsets[:-1]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, counts.T.copy())], names=[*batch.schema.names[:-1], "n_words", "n_tokens", "n_unknown"])

    return count


def count_tokens(docs: DataFrame, vocabulary: list[str], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document: id_col, n_words, n_tokens, n_unknown.

    Words are separated by white space. A word with a character that no piece covers is one unknown
    token. Null and empty texts have no words; repeated rows stay repeated.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = rows.select("id").withColumns({name: F.lit(0).cast("long") for name in ("n_words", "n_tokens", "n_unknown")}).schema
    return rows.mapInArrow(_counter(shared), schema).withColumnRenamed("id", id_col)
