"""Top-k selection.

Ranks are assigned with ``row_number`` over a window and cut with a filter
on the rank, which Spark turns into a ``WindowGroupLimit``: each task keeps
only its own best k rows per group before the shuffle, so a group with a
huge number of candidates never lands whole on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: Sequence[Column], by: Sequence[str] = (),
          rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows per group of ``by`` in ``order``, numbered 1..k in ``rank_col``.

    ``order`` must be a total order within a group for the result to be
    deterministic; callers end it with a unique tie-breaker.
    """
    w = Window.partitionBy(*by).orderBy(*order) if by else Window.orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w).cast("bigint"))
    return ranked.where(F.col(rank_col) <= k)
