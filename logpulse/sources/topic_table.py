"""A table that stands for a message topic, for use without Kafka servers.

Records have Kafka's columns: topic, partition, offset, key, value,
timestamp and headers.  Every write adds one folder of records and then a
small file with the end offset of each partition.  Readers see only writes
whose end offsets exist, so they never meet half a write, and a write that
is tried again after its end offsets were written adds nothing.  One job at
a time writes a table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from logpulse.session import path_exists

HEADERS = "array<struct<key:string,value:binary>>"
RECORDS = f"topic string, partition int, offset bigint, key binary, value string, timestamp timestamp, headers {HEADERS}"
ENDS = "partition int, end_offset bigint"


def header(name: str, value: Column) -> Column:
    """A record header with a text value."""
    return F.struct(F.lit(name).alias("key"), value.cast("string").cast("binary").alias("value"))


def header_value(name: str) -> Column:
    """Text of a record's first header of that name, or null."""
    named = F.filter("headers", lambda h: h["key"] == name)
    return F.get(named, F.lit(0))["value"].cast("string")


class TopicTable:
    """The topic stored in ``folder``; writes are numbered from 0 in order, without gaps."""

    def __init__(self, spark: SparkSession, folder: str, topic: str, partitions: int = 8):
        self.spark = spark
        self.folder = folder
        self.topic = topic
        self.partitions = partitions

    def _ends_path(self, write_id: int) -> str:
        return f"{self.folder}/ends/write_id={write_id}"

    def _end_offsets(self, write_id: int) -> dict[int, int]:
        if write_id < 0:
            return {}
        ends = self.spark.read.schema(ENDS).parquet(self._ends_path(write_id))
        return {r.partition: r.end_offset for r in ends.collect()}

    def append(self, records: DataFrame, write_id: int, by: list[str], order: list[str], headers: Column | None = None) -> None:
        """Add ``records`` (``key``, ``value`` and what the other arguments use) as write ``write_id``.

        Rows that agree in the columns ``by`` go to one partition, in the
        order of the columns ``order``; together they must tell rows apart,
        so that a repeated write gives every record the same offset.
        ``headers`` are made from a record's columns once it is in place, so
        that they need not be shuffled and sorted.
        """
        if path_exists(self.spark, f"{self._ends_path(write_id)}/_SUCCESS"):
            return
        before = self._end_offsets(write_id - 1)
        placed = records.repartition(self.partitions, *by).sortWithinPartitions(*order)
        # One task writes one partition, so a row's place in its task is its distance from the partition's end.
        place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
        starts = F.create_map(*[c for p, end in before.items() for c in (F.lit(p), F.lit(end).cast("bigint"))])
        start = F.coalesce(starts[F.spark_partition_id()], F.lit(0)) if before else F.lit(0)
        placed.select(F.lit(self.topic).alias("topic"), F.spark_partition_id().alias("partition"),
                      (start + place).cast("bigint").alias("offset"), F.col("key").cast("binary").alias("key"), "value",
                      F.current_timestamp().alias("timestamp"),
                      (F.array() if headers is None else headers).cast(HEADERS).alias("headers")
                      ).write.mode("overwrite").parquet(f"{self.folder}/records/write_id={write_id}")
        ends = self.written(write_id).groupBy("partition").agg((F.max("offset") + 1).alias("end_offset")).collect()
        merged = before | {r.partition: r.end_offset for r in ends}
        self.spark.createDataFrame(list(merged.items()), ENDS).coalesce(1).write.mode(
            "overwrite").parquet(self._ends_path(write_id))

    def written(self, write_id: int) -> DataFrame:
        """The records of one write."""
        return self.spark.read.schema(RECORDS).parquet(f"{self.folder}/records/write_id={write_id}")

    def _records_of_writes(self, first: int, last: int) -> DataFrame:
        written = self.spark.read.schema(f"{RECORDS}, write_id bigint").parquet(f"{self.folder}/records")
        return written.where(F.col("write_id").between(F.lit(first), F.lit(last))).drop("write_id")

    def records(self) -> DataFrame:
        """All records of finished writes."""
        if not path_exists(self.spark, f"{self.folder}/ends"):
            return self.spark.createDataFrame([], RECORDS)
        last = self._finished(self.spark.read).agg(F.max("write_id")).first()[0]
        return self._records_of_writes(0, -1 if last is None else last)

    def _finished(self, reader: DataFrameReader | DataStreamReader) -> DataFrame:
        return reader.schema(f"{ENDS}, write_id bigint").parquet(f"{self.folder}/ends")

    def new_writes(self) -> DataFrame:
        """A stream of finished writes; ``following`` turns its micro-batches into records."""
        return self._finished(self.spark.readStream)

    def following(self, handler: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function for ``new_writes`` that hands each micro-batch's records to ``handler``."""
        def handle(micro: DataFrame, epoch: int) -> None:
            first, last = micro.agg(F.min("write_id"), F.max("write_id")).first()
            handler(self._records_of_writes(0 if first is None else first, -1 if last is None else last), epoch)

        return handle
