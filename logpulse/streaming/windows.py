"""Minute counts of requests and 503 responses, as a stream.

A record is left out when it reached the topic more than the lateness
allowance after the time in its line.  Arrival times do not decrease inside
a topic partition, so a window can no longer change once the latest arrival
of every partition is that allowance past its end; it is written then.  The
times written in lines close nothing, however far ahead they are.  When a
bounded input ends, the windows still open are written too.

A partition that first appears later can still bring records of a written
window.  They count: the window is written again, and its last row holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse import schemas
from logpulse.functions.timeparse import utc_minute
from logpulse.operators.requests import raw_topic, valid_rows
from logpulse.plans import timeline
from logpulse.session import new_subfolder
from logpulse.sources.tables import RAW_LOG_RECORDS, table_glob
from logpulse.streaming.common import epoch_path, run_until_caught_up, table_stream, write_epoch
from logpulse.streaming.seen import RecordCounts
from logpulse.streaming.state import Snapshots

MAX_LATENESS_SECONDS = 2 * 3600
MINUTE = 60_000_000
# Before any record has arrived, no window is closed.
OPEN = -(2**63) + 1

class MinuteWindows:
    """The counts as a ``foreachBatch`` handler; finished windows go to ``out_dir``, one folder per micro-batch."""

    def __init__(self, spark: SparkSession, state_dir: str, out_dir: str, max_lateness_seconds: int = MAX_LATENESS_SECONDS):
        self.out_dir = out_dir
        self.lateness = int(max_lateness_seconds) * 1_000_000
        self.arrivals = Snapshots(spark, f"{state_dir}/arrivals", "topic string, partition int, latest bigint")
        self.counts = RecordCounts(spark, state_dir, "window_start timestamp, tz string, status int")

    def __call__(self, micro: DataFrame, epoch: int) -> None:
        valid = valid_rows(micro, "tz", "status", "timestamp", "log_time")
        kept = valid.where(F.unix_micros("timestamp") - F.unix_micros("log_time") <= F.lit(self.lateness))
        new = self.counts.add(kept.withColumn("window_start", utc_minute(F.col("log_time"))), epoch)

        arrived = raw_topic(micro).select("topic", "partition", F.unix_micros("timestamp").alias("latest"))
        self.arrivals.write(self.arrivals.read(epoch - 1).unionByName(arrived).groupBy("topic", "partition").agg(
            F.max("latest").alias("latest")), epoch)

        closed_before, closed = self._closed(epoch - 1), self._closed(epoch)
        first = new.agg(F.min(F.unix_micros("window_start"))).first()[0]
        changed = new.select("tz", "window_start").distinct().withColumn("changed", F.lit(True))
        # No window before the earliest changed one is written unless it closes now.
        windows = self._windows(epoch, closed_before if first is None else min(first, closed_before)).where(F.col("end") <= F.lit(closed))
        windows = windows.join(changed, ["tz", "window_start"], "left").where((F.col("end") > F.lit(closed_before)) | F.col("changed"))
        write_epoch(windows.drop("end", "changed"), self.out_dir, epoch)

    def _closed(self, epoch: int) -> int:
        """Windows that end up to here, in microseconds, were final after micro-batch ``epoch``."""
        first = self.arrivals.read(epoch).agg(F.min("latest")).first()[0]
        return OPEN if first is None else first - self.lateness

    def _windows(self, epoch: int, since: int) -> DataFrame:
        """The windows that end after ``since``, or start then, as counted up to micro-batch ``epoch``."""
        counts = self.counts.after(epoch)
        if since > OPEN:
            counts = counts.where(F.col("window_start") >= F.timestamp_micros(F.lit(since - MINUTE)))
        windows = counts.groupBy("tz", "window_start").agg(
            F.sum("n").alias("requests"), F.sum(F.when(F.col("status") == 503, F.col("n")).otherwise(0)).alias("n_503"))
        return windows.select("tz", "window_start", (F.col("window_start") + F.expr("INTERVAL 1 MINUTE")).alias("window_end"),
                              "requests", "n_503", (F.unix_micros("window_start") + MINUTE).alias("end"))

    def close_rest(self) -> None:
        """Write the windows still open, as no more records follow."""
        last = self.arrivals.last()
        closed = self._closed(last)
        rest = self._windows(last, closed).where(F.col("end") > F.lit(closed)).drop("end")
        rest.write.mode("append").parquet(epoch_path(self.out_dir, max(last, 0)))


def current_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The row that holds for each window: the last one written."""
    last = F.max_by(F.struct("window_end", "requests", "n_503"), "epoch").alias("last")
    return spark.read.parquet(out_dir).groupBy("tz", "window_start").agg(last).select("tz", "window_start", "last.*")


def write_minute_windows(spark: SparkSession, data_dir: str, out_dir: str, checkpoint: str,
                         max_files_per_trigger: int | None = None) -> None:
    """Stream the landed raw topic and write each minute window to ``out_dir`` once it is final.

    Starting again with the same folders goes on with the files that came since.
    """
    records = table_stream(spark, table_glob(data_dir, RAW_LOG_RECORDS), schemas.RAW_LOG_RECORDS,
                           max_files_per_trigger=max_files_per_trigger)
    handler = MinuteWindows(spark, f"{checkpoint}/windows", out_dir)
    run_until_caught_up(records, checkpoint, handler)
    handler.close_rest()


def minute_503_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and 503s per offset and minute of log time, each window written once it is final."""
    run = new_subfolder(spark, "minute-windows")
    write_minute_windows(spark, data_dir, f"{run}/windows", f"{run}/checkpoint")
    return current_windows(spark, f"{run}/windows")


MINUTE_503_COUNTS_SQL = timeline.MINUTE_503_COUNTS_SQL
