"""Quality scores by logistic regression over hashed word n-grams.

Texts become single words and word pairs, punctuation runs included, hashed into a fixed number of
features. The weights are learned with follow-the-regularised-leader updates on a bounded sample of
labelled documents, in a few shards whose weights are averaged. A score is one sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from logpulse.llm.wordhash import MIX, mixed, text_portions, text_slices, word_hashes

FEATURE_BITS = 18
SHARDS = 4
SCALE = 8.0
REPEATED, BIAS = 1, 0


def text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(features, offsets): text i has the features offsets[i] to offsets[i + 1].

    A word that follows itself counts as one common feature, whatever the word.
    """
    words, ends = word_hashes(texts, punctuation=True)
    pairs = mixed(words[:-1] * MIX + words[1:])
    hashed = np.zeros((len(words), 2), np.int64)
    hashed[:, 0] = words >> np.uint64(64 - FEATURE_BITS)
    hashed[:-1, 1] = np.where(words[:-1] == words[1:], REPEATED, pairs >> np.uint64(64 - FEATURE_BITS))
    last = ends[1:][ends[1:] > ends[:-1]] - 1
    hashed[last, 1] = BIAS
    return hashed.reshape(-1), 2 * ends


def _logistic(x):
    return 1 / (1 + np.exp(-np.clip(x, -35, 35)))


class FollowTheLeader:
    """Weights of a logistic regression with per-feature learning rates and L1 and L2 penalties."""

    def __init__(self, features: int, rate: float = 0.5, l1: float = 0.05, l2: float = 0.1):
        self.rate, self.l1, self.l2 = rate, l1, l2
        self.lead, self.squares = np.zeros(features), np.zeros(features)

    def weights(self, at=slice(None)) -> np.ndarray:
        lead = self.lead[at]
        pull = np.sign(lead) * self.l1 - lead
        return np.where(np.abs(lead) > self.l1, pull / ((1 + np.sqrt(self.squares[at])) / self.rate + self.l2), 0.0)

    def learn(self, at: np.ndarray, values: np.ndarray, label: float) -> None:
        """One update with an example's distinct features."""
        weights = self.weights(at)
        slope = (_logistic(weights @ values) - label) * values
        squares = self.squares[at]
        self.lead[at] += slope - (np.sqrt(squares + slope**2) - np.sqrt(squares)) / self.rate * weights
        self.squares[at] = squares + slope**2


def _example(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at, counts = np.unique(features, return_counts=True)
    values = SCALE * counts / max(1, len(features))
    if not len(at) or at[0] != BIAS:
        at, values = np.insert(at, 0, BIAS), np.insert(values, 0, 0.0)
    values[0] = 1.0
    return at, values


def _train(epochs: int):
    def train(shard: pa.Table) -> pa.Table:
        examples = []
        for batch in text_slices(iter(shard.sort_by("id").combine_chunks().to_batches())):
            features, ends = text_features(batch.column("text"))
            examples += [(*_example(features[a:b]), label) for a, b, label in zip(ends, ends[1:], batch.column("label").to_pylist())]
        model, order = FollowTheLeader(1 << FEATURE_BITS), np.random.default_rng(0)
        for _ in range(epochs):
            for i in order.permutation(len(examples)):
                model.learn(*examples[i])
        return pa.table({"weights": [model.weights().astype(np.float32).tobytes()]})

    return train


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality",
                  sample: int = 8_000, epochs: int = 2) -> np.ndarray:
    """Weights learned from at most about `sample` labelled documents, picked by a hash of their id.

    Rows without a label of 0 or 1 are ignored; without any label every weight is 0 and every score 0.5.
    """
    rows = labels.filter(F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    share = min(1.0, sample / max(1, rows.count()))
    rows = rows.filter(F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < int(share * 1_000_000))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # The shard is a column, so that neither the model nor what is collected depends on the number of partitions.
    trained = (texts.join(F.broadcast(rows), "id").withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(SHARDS))).repartition(SHARDS, "shard")
               .groupBy("shard").applyInArrow(_train(epochs), "weights binary").collect())
    return np.mean([np.frombuffer(row.weights, np.float32) for row in trained] or [np.zeros(1 << FEATURE_BITS, np.float32)], axis=0)


def _scorer(weights):
    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_portions(columns):
            features, ends = text_features(texts)
            known = weights.value[features] * (features != BIAS)
            sums = np.concatenate([[0.0], np.cumsum(known, dtype=np.float64)])
            dots = SCALE * (sums[ends[1:]] - sums[ends[:-1]]) / np.maximum(1, np.diff(ends)) + weights.value[BIAS]
            yield pa.array(_logistic(dots))

    return score


def score_quality(docs: DataFrame, weights: np.ndarray, text_col: str = "text") -> DataFrame:
    """Every row as struct `row` with its score from 0 to 1, higher for better texts; null counts as empty.

    Only the texts go to Python, and only the scores come back.
    """
    score = _scorer(docs.sparkSession.sparkContext.broadcast(weights))
    return docs.select(F.struct("*").alias("row"), score(F.col(text_col)).alias("score"))
