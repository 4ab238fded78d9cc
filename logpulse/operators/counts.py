"""Request counts per micro-batch and key, and their running totals.

The raw topic was landed by a stream, each row tagged with the micro-batch
(``batch_id``) that read it, so a batch's counts and the running totals the
streaming job publishes can be recomputed exactly in batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = ["tz", "status"]


def batch_counts(valid: DataFrame) -> DataFrame:
    """Valid requests per (batch_id, tz, status); a partial aggregate runs before the shuffle."""
    return valid.groupBy("batch_id", *KEY).agg(F.count(F.lit(1)).alias("n"))


def running_totals(counts: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Running total per key over batches, one row per (batch, key) present in ``counts``.

    ``counts`` has one row per (batch_id, key) with its batch count ``n``.
    The window holds one row per batch a key occurs in, so its size grows
    with the number of batches, never with the number of requests.
    """
    key = key or KEY
    w = (Window.partitionBy(*key).orderBy("batch_id")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return counts.select("batch_id", *key, F.sum("n").over(w).cast("bigint").alias("total"))


def key_totals(valid: DataFrame, key: list[str] | None = None) -> DataFrame:
    """Valid requests per key over the whole input."""
    key = key or KEY
    return valid.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
