"""Running totals and the changelog messages that publish them.

These are plain DataFrame operators shared by the streaming analysis, which
applies them to each micro-batch, and by the batch jobs that recompute the
same messages from a landed raw topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logpulse.functions.parsing import zone_status_label
from logpulse.operators.counts import running_totals
from logpulse.operators.messages import COUNTS_TYPE, TOP_TYPE, render_list
from logpulse.operators.ranking import top_k


def batch_totals(counts: DataFrame, previous: DataFrame) -> DataFrame:
    """Running totals per (batch_id, tz, status) for the keys of each batch.

    ``counts`` holds the valid requests ``n`` of each (batch_id, tz, status);
    ``previous`` the totals before the first of these batches.
    """
    before = previous.withColumnRenamed("total", "before")
    after = F.coalesce(F.col("before"), F.lit(0)) + F.col("total")
    return running_totals(counts).join(before, ["tz", "status"], "left").select(
        "batch_id", "tz", "status", after.cast("bigint").alias("total"))


def batch_messages(totals: DataFrame, top_n: int = 5, negative_zones_only: bool = False) -> DataFrame:
    """The changelog messages (``batch_id``, ``message_type``, ``value``) of each batch's totals.

    ``negative_zones_only`` keeps offsets starting with ``+`` out of the top
    list (the compatibility mode of ``top_503_reference_mode``).
    """
    label = zone_status_label(F.col("tz"), F.col("status"))
    counts = totals.groupBy("batch_id").agg(
        F.array_sort(F.collect_list(F.struct("tz", "status", label.alias("label"), "total"))).alias("e"))
    counts = counts.select("batch_id", F.lit(COUNTS_TYPE).alias("message_type"), render_list(F.col("e")).alias("value"))
    t503 = totals.where(F.col("status") == 503)
    if negative_zones_only:
        t503 = t503.where(F.col("tz").startswith("-"))
    ranked = top_k(t503, top_n, [F.col("total").desc(), F.col("tz")], by=["batch_id"])
    top = ranked.groupBy("batch_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", label.alias("label"), "total"))).alias("e"))
    top = top.select("batch_id", F.lit(TOP_TYPE).alias("message_type"), render_list(F.col("e")).alias("value"))
    return counts.unionByName(top)


def added_totals(totals: DataFrame, counts: DataFrame, key: list[str], sign: int = 1) -> DataFrame:
    """The totals per key with the counts ``n`` added (or taken away, with ``sign=-1``)."""
    changes = counts.select(*key, (F.col("n") * sign).alias("total"))
    return totals.select(*key, "total").unionByName(changes).groupBy(*key).agg(F.sum("total").alias("total"))


def published_messages(totals: DataFrame, message_type: str, negative_zones_only: bool = False) -> DataFrame:
    """The messages of one type that the analysis sends for the given running totals."""
    return batch_messages(totals, negative_zones_only=negative_zones_only).where(
        F.col("message_type") == message_type)
