"""Language identification by multinomial naive Bayes over hashed character trigrams.

Trigram counts per language come from a bounded sample of labelled documents. Their logarithms, a
small matrix of features by languages, are broadcast, and whole texts are scored with numpy.

The most probable of the learned languages can still be a wrong one, so its mean log probability per
trigram of letters is also held against a bound, learned by scoring one half of the sample with the other.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from logpulse.llm.wordhash import text_portions, text_slices

FEATURES = 1 << 16
UNKNOWN = "und"
SLICE = 1 << 20
# Standard errors that a text's mean may lie below the bound: short texts say little.
ALLOWED_ERRORS = 3


class LanguageModel(NamedTuple):
    """Log probabilities of features by languages; per language the least mean of a text in it, and the deviation of one trigram."""

    languages: list[str]
    logs: np.ndarray
    least: np.ndarray
    deviation: np.ndarray


@lru_cache(1)
def _kinds() -> np.ndarray:
    """Per code point 2 for a letter, 1 for a space and 0 for others."""
    kinds = np.fromiter((2 * chr(code).isalpha() for code in range(0x110000)), np.uint8, 0x110000)
    kinds[32] = 1
    return kinds


def trigrams(text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(hashed character trigrams of a lower-cased text, which of them are letters with at most single spaces), a slice at a time."""
    for at in range(0, len(text), SLICE):
        codes = np.frombuffer(text[at : at + SLICE + 2].lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds = _kinds()[codes]
        joined = kinds[1:] * kinds[:-1] > 1
        yield ((codes[:-2] * np.uint32(0x9E3779B1) ^ codes[1:-1] * np.uint32(0x85EBCA77) ^ codes[2:] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)) >> np.uint32(16), joined[1:] & joined[:-1]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per language the trigrams of the first half, those of the second, and those of letters in the second."""
    counts: dict[str, np.ndarray] = {}
    for batch in text_slices(batches):
        for lang, half, text in zip(*(batch.column(name).to_pylist() for name in ("lang", "half", "text"))):
            held = counts.setdefault(lang, np.zeros((3, FEATURES), np.int64))
            for found, worded in trigrams(text or ""):
                held[half] += np.bincount(found, minlength=FEATURES)
                if half:
                    held[2] += np.bincount(found[worded], minlength=FEATURES)
    for lang, held in counts.items():
        yield pa.RecordBatch.from_pydict({"lang": pa.array([lang], pa.string()), "counts": pa.array([held.tobytes()], pa.binary())})


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    return np.log((counts + 0.5) / (counts + 0.5).sum(axis=0, keepdims=True))


def train_language(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", sample: int = 20_000) -> LanguageModel:
    """A model from at most about `sample` rows with a language, picked by a hash of their id."""
    known = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).filter("lang is not null")
    share = min(1.0, sample / max(1, known.count()))
    rows = known.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000)).select("lang", F.pmod(F.xxhash64("id"), F.lit(2)).cast("int").alias("half"), "text")
    totals: dict[str, np.ndarray] = {}
    for row in rows.repartition(8).mapInArrow(_count, "lang string, counts binary").toLocalIterator():
        totals[row.lang] = totals.get(row.lang, 0) + np.frombuffer(row.counts, np.int64)
    languages = sorted(totals)
    first, second, worded = np.array([totals[lang] for lang in languages], np.int64).reshape(len(languages), 3, FEATURES).transpose(1, 2, 0)
    logs, halved = _log_probabilities(first + second), _log_probabilities(first)
    shares = worded / np.maximum(1, worded.sum(axis=0))
    own = (shares * halved).sum(axis=0)
    deviation = np.sqrt((shares * (halved - own) ** 2).sum(axis=0))
    # Halfway between texts of the language and trigrams drawn at random; without texts in both halves there is no bound.
    least = np.where(first.any(axis=0) & worded.any(axis=0), (own + logs.mean(axis=0)) / 2, -np.inf)
    return LanguageModel(languages, logs.astype(np.float32), least, deviation)


def _scorer(model):
    def predict(text: str | None) -> tuple[str, float, bool]:
        languages, logs, least, deviation = model.value
        if not text or not languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, False
        total, of_letters, length, count = np.zeros(len(languages)), np.zeros(len(languages)), 0, 0
        for found, worded in trigrams(text):
            rows = logs[found]
            total += rows.sum(axis=0, dtype=np.float64)
            of_letters += rows.sum(axis=0, dtype=np.float64, where=worded[:, None])
            length += len(found)
            count += int(worded.sum())
        odds = np.exp(total - total.max())
        best = int(odds.argmax())
        if not count:
            # Single letters or a word of two between other characters: these count as well.
            of_letters, count = total, length
        fits = count > 0 and of_letters[best] / count >= least[best] - ALLOWED_ERRORS * deviation[best] / count**0.5
        return languages[best], float(odds.max() / odds.sum()), bool(fits)

    @F.arrow_udf("lang_pred string, score double, fits boolean")
    def identify(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_portions(columns):
            found = [predict(text) for text in texts.to_pylist()]
            yield pa.StructArray.from_arrays([pa.array([row[i] for row in found], kind) for i, kind in enumerate((pa.string(), pa.float64(), pa.bool_()))],
                                             names=["lang_pred", "score", "fits"])

    return identify


def identify_language(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Every row as struct `row` with lang_pred, its probability among the learned languages as score, and fits.

    fits tells whether the text reads like lang_pred at all; texts in other languages or of random letters do
    not. Texts that are null or have no letter, and all texts if no language was learned, get `und`, 0 and false.
    """
    identify = _scorer(docs.sparkSession.sparkContext.broadcast(tuple(model)))
    return docs.select(F.struct("*").alias("row"), identify(F.col(text_col)).alias("found")).select("row", "found.*")
