"""Finding repeated values without shuffling every value.

Repeats are rare, so a first aggregate runs over a 64-bit hash of the
compared columns, which is small and partially aggregated on each task.
Only rows whose hash occurs more than once are then compared exactly on
the real values, so hash collisions can never produce a wrong answer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rows_with_repeats(df: DataFrame, by: Sequence[str], compared: Sequence[str],
                      place: str | None = None) -> DataFrame:
    """Rows of ``df`` whose (``by``, ``compared``) values may occur more than once.

    Every truly repeated row is returned; a few rows that only share a hash
    may be too, and callers confirm with an exact grouping on the result.
    With ``place``, values repeat only where that column differs, so copies
    of one record need not be removed first.
    """
    h = F.xxhash64(*[F.col(c) for c in compared])
    hashed = df.withColumn("_h", h)
    often = F.min(place) < F.max(place) if place else F.count(F.lit(1)) > 1
    repeated = hashed.groupBy(*by, "_h").agg(often.alias("_often")).where("_often").drop("_often")
    return hashed.join(repeated, on=[*by, "_h"], how="left_semi").drop("_h")
