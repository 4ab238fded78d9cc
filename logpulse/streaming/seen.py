"""Counting every record of a stream once, in whatever order and how often it arrives.

Offsets that were counted are kept as bitmaps, one bit a record and one row per topic partition and
run of 32,768 offsets. Each micro-batch adds its own bitmaps and counts and reads back only the
runs it touches, so nothing expires and no late record is dropped. A retried micro-batch ignores
what its first attempt wrote and replaces it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.streaming.state import MergedState

RUN = ["topic", "partition", "run"]
SEEN_SCHEMA = "topic string, partition int, run bigint, bits binary"


class RecordCounts:
    """Counts ``n`` per key; ``key`` declares the key's columns, such as ``tz string, status int``.

    Merged rows are kept in the order of the key's first column, so a filter on it reads few of them.
    """

    def __init__(self, spark: SparkSession, state_dir: str, key: str):
        self.key = [column.split()[0] for column in key.split(",")]
        self.counts = MergedState(spark, f"{state_dir}/counts", f"{key}, n bigint", lambda counts: self.summed(counts).sort(self.key[0]))
        self.seen = MergedState(spark, f"{state_dir}/seen", SEEN_SCHEMA,
                                lambda bits: bits.groupBy(*RUN).agg(F.bitmap_or_agg("bits").alias("bits")).sort("run"))

    def summed(self, counts: DataFrame) -> DataFrame:
        """One row per key."""
        return counts.groupBy(*self.key).agg(F.sum("n").alias("n"))

    def _unseen(self, records: DataFrame, epoch: int) -> DataFrame:
        """The records (with ``run`` and ``bit``) that no micro-batch before ``epoch`` marked."""
        if epoch == 0:
            return records
        low, high = records.agg(F.min("run"), F.max("run")).first()
        seen = (self.seen.after(epoch - 1).where(F.col("run").between(F.lit(low), F.lit(high)))
                .groupBy(*RUN).agg(F.bitmap_or_agg("bits").alias("bits")))
        byte = F.conv(F.hex(F.substring("bits", (F.col("bit") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("bigint")
        marked = F.getbit(byte, (F.col("bit") % 8).cast("int"))
        return records.join(seen, RUN, "left").where(F.coalesce(marked, F.lit(0)) == 0)

    def add(self, valid: DataFrame, epoch: int) -> DataFrame:
        """Count the rows of ``valid`` (one per record) not counted before, and return these counts."""
        at = F.col("offset") + 1
        records = valid.withColumns({"run": F.bitmap_bucket_number(at), "bit": F.bitmap_bit_position(at)}).persist()
        try:
            new = self._unseen(records, epoch)
            self.counts.add(new.groupBy(*self.key).agg(F.count(F.lit(1)).alias("n")), epoch)
            self.seen.add(records.groupBy(*RUN).agg(F.bitmap_construct_agg("bit").alias("bits")), epoch)
        finally:
            records.unpersist()
        return self.counts.part(epoch)

    def after(self, epoch: int) -> DataFrame:
        """All counts up to micro-batch ``epoch``; several rows may share a key."""
        return self.counts.after(epoch)
