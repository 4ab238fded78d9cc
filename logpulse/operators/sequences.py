"""Order-dependent operators that stay parallel when one group is huge.

A window partitioned only by a group key puts the whole group on one task.
A single log file, client host or topic partition may hold a large share of
all rows, so these operators split every group into chunks of its ordering
column (a range of byte offsets, topic offsets or seconds) and work in two
levels:

1. the per-row window runs within (group, chunk), a bounded amount of data;
2. a small summary with one row per (group, chunk) carries what a chunk
   needs from the chunks before it (a count, a maximum, the last row); a
   window over these summaries is cheap, as their number grows with the
   span of the ordering column, not with the row count;
3. a join on (group, chunk) brings that carry back.

Summaries other than row counts are aggregated from the window output of step 1 (each
summary reads a window column, so Catalyst cannot prune the window away
and re-plan the summary from the raw input).  That output is already
partitioned by (group, chunk), so the input is read and shuffled once (the
second reader reuses the first one's shuffle) and only the small summary
side is shuffled for the join.

The chunk column must be non-decreasing along the order within a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logpulse.session import shared_folder

CHUNK = "_chunk"


def _with_chunk(df: DataFrame, chunk: Column | str) -> tuple[DataFrame, str, list[str]]:
    """The frame with its chunk column, that column's name, and what to drop afterwards.

    ``chunk`` is an expression, or the name of a chunk column already in
    ``df``; reusing one column across several operators lets Spark keep
    the (group, chunk) partitioning from one to the next.
    """
    if isinstance(chunk, str):
        return df, chunk, []
    return df.withColumn(CHUNK, chunk), CHUNK, [CHUNK]


def row_numbers(df: DataFrame, by: Sequence[str], order: Sequence[str], chunk: Column | str,
                out: str = "row_no") -> DataFrame:
    """Number rows from 1 within each group of ``by`` in ``order``, without gaps.

    Rows with a column that is not deterministic, such as lines placed by
    ``monotonically_increasing_id``, are read and shuffled once: Spark does
    not repeat a common table expression that could come out differently.
    """
    d, ck, extra = _with_chunk(df, chunk)
    group, key, place = (", ".join(f"`{c}`" for c in columns) for columns in (by, [*by, ck], order))
    return d.sparkSession.sql(f"""
        WITH dealt AS (SELECT * FROM {{rows}} DISTRIBUTE BY {key}),
        sizes AS (SELECT {key}, count(*) AS _n FROM dealt GROUP BY {key}),
        bases AS (SELECT {key}, coalesce(sum(_n) OVER (
            PARTITION BY {group} ORDER BY `{ck}` ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS _base FROM sizes)
        SELECT * EXCEPT (_base), _base + row_number() OVER (PARTITION BY {key} ORDER BY {place}) AS `{out}`
        FROM dealt JOIN bases USING ({key})""", rows=d).drop(*extra)


def prior_max(df: DataFrame, by: Sequence[str], order: Sequence[str], chunk: Column | str, value: str,
              out: str = "prior_max") -> DataFrame:
    """Largest ``value`` among the rows before each row of its group (null for the first)."""
    d, ck, extra = _with_chunk(df, chunk)
    w = Window.partitionBy(*by, ck).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("_local", F.max(value).over(w))
    maxes = d.groupBy(*by, ck).agg(F.max(F.greatest("_local", value)).alias("_m"))
    before = maxes.select(*by, ck, F.max("_m").over(
        Window.partitionBy(*by).orderBy(ck).rowsBetween(Window.unboundedPreceding, -1)).alias("_base"))
    joined = d.join(before, on=[*by, ck], how="inner")
    return joined.withColumn(out, F.greatest("_local", "_base")).drop("_local", "_base", *extra)


def previous_row(df: DataFrame, by: Sequence[str], order: Sequence[str], chunk: Column | str,
                 carry: Sequence[str], prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c`` for each ``c`` in ``carry``: its value on the previous row of the group.

    The previous row of a chunk's first row is the last row of the nearest
    earlier chunk of the same group that has rows.
    """
    d, ck, extra = _with_chunk(df, chunk)
    w = Window.partitionBy(*by, ck).orderBy(*order)
    d = d.select("*", F.row_number().over(w).alias("_rn"),
                 *[F.lag(c).over(w).alias(prefix + c) for c in carry])
    last = d.groupBy(*by, ck).agg(F.max_by(F.struct(*carry), "_rn").alias("_last"))
    before = last.select(*by, ck, F.lag("_last").over(Window.partitionBy(*by).orderBy(ck)).alias("_before"))
    joined = d.join(before, on=[*by, ck], how="inner")
    for c in carry:
        joined = joined.withColumn(prefix + c, F.when(F.col("_rn") == 1, F.col("_before").getField(c))
                                   .otherwise(F.col(prefix + c)))
    return joined.drop("_rn", "_before", *extra)


def running_sum(df: DataFrame, by: Sequence[str], order: Sequence[str], chunk: Column | str, value: str,
                out: str = "running") -> DataFrame:
    """Sum of ``value`` over each row and all rows before it in its group."""
    d, ck, extra = _with_chunk(df, chunk)
    w = Window.partitionBy(*by, ck).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = d.withColumn("_local", F.sum(value).over(w))
    sums = d.groupBy(*by, ck).agg(F.max_by("_local", F.struct(*order)).alias("_s"))
    before = sums.select(*by, ck, F.coalesce(F.sum("_s").over(
        Window.partitionBy(*by).orderBy(ck).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_base"))
    joined = d.join(before, on=[*by, ck], how="inner")
    return joined.withColumn(out, F.col("_base") + F.col("_local")).drop("_local", "_base", *extra)


# Rows of summaries up to which they are sent to every task.
SMALL = 1_000_000


def in_total_order(df: DataFrame, order: Sequence[str], keep: Sequence[str] | None = None) -> DataFrame:
    """The rows dealt over tasks by ranges of ``order`` and sorted, with their place in it as ``_at``.

    Ranges are even however the rows spread over groups.  The result is
    kept in the shared checkpoint folder, so places stay as they are when an
    executor is lost.  ``_at`` rises along the order, but with gaps.
    ``keep`` names the columns to keep when not all are needed further on.
    """
    shared_folder(df.sparkSession)
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return placed.select(*(keep or df.columns), F.monotonically_increasing_id().alias("_at")).checkpoint()


def number_placed(placed: DataFrame, by: Sequence[str], out: str = "row_no") -> DataFrame:
    """Number the rows of ``in_total_order`` from 1 within each group, without gaps.

    ``by`` names the first columns of the order, or none to number all rows.
    """
    task = F.shiftright("_at", 33)
    spans = placed.groupBy(*by, task.alias("_task")).agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*by).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = spans.select(*[F.col(c).alias(f"_by_{c}") for c in by], "_task", "_first",
                          F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before")).checkpoint()
    same = task == F.col("_task")
    for c in by:
        same = same & F.col(c).eqNullSafe(F.col(f"_by_{c}"))
    joined = placed.join(F.broadcast(starts) if starts.count() <= SMALL else starts, same)
    numbered = joined.withColumn(out, F.col("_before") + F.col("_at") - F.col("_first") + 1)
    return numbered.drop("_at", "_task", "_first", "_before", *[f"_by_{c}" for c in by])
