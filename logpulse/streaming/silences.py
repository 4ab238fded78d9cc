"""UTC offsets that go quiet: no valid line for longer than a limit.

The state holds each offset's stretches of arrivals, in which no pause is
longer than the limit.  New arrivals join or extend stretches in whatever
order they come, so the silences between them depend neither on how records
are grouped into micro-batches nor on restarts.  There are no more stretches
than silences, however many lines arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpulse import schemas
from logpulse.functions.timeparse import utc_minute
from logpulse.operators.requests import raw_topic, with_parsed
from logpulse.plans.sqlparts import RECORDS_CTE
from logpulse.session import new_subfolder
from logpulse.sources.tables import RAW_LOG_RECORDS, table_glob
from logpulse.streaming.common import run_until_caught_up, table_stream
from logpulse.streaming.state import Snapshots


class SilenceWatch:
    """``foreachBatch`` handler that keeps a table of silences, open ones included, as of each micro-batch."""

    def __init__(self, spark: SparkSession, folder: str, max_quiet_minutes: int = 60):
        self.limit = max_quiet_minutes * 60 * 1_000_000
        # The stretches of all records, valid or not, have no offset; their end is the latest arrival.
        self.stretches = Snapshots(spark, f"{folder}/stretches", "tz string, start timestamp, stop timestamp")
        self.table = Snapshots(spark, f"{folder}/silences", "tz string, quiet_since timestamp, back_at timestamp, quiet_seconds double")

    def __call__(self, micro: DataFrame, epoch: int) -> None:
        arrived = with_parsed(raw_topic(micro)).groupBy("tz", utc_minute(F.col("timestamp"))).agg(
            F.min("timestamp").alias("start"), F.max("timestamp").alias("stop")).select("tz", "start", "stop")
        rows = self.stretches.read(epoch - 1).unionByName(arrived)
        by_start = Window.partitionBy("tz").orderBy("start")
        pause = F.unix_micros("start") - F.unix_micros(F.max("stop").over(by_start.rowsBetween(Window.unboundedPreceding, -1)))
        rows = rows.withColumn("new", F.coalesce((pause > self.limit).cast("int"), F.lit(1)))
        rows = rows.withColumn("no", F.sum("new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
        self.stretches.write(rows.groupBy("tz", "no").agg(F.min("start").alias("start"), F.max("stop").alias("stop")).drop("no"), epoch)
        self.table.write(self._silences(self.stretches.read(epoch)), epoch)

    def _silences(self, stretches: DataFrame) -> DataFrame:
        latest = stretches.agg(F.max("stop")).first()[0]
        back = F.lead("start").over(Window.partitionBy("tz").orderBy("start"))
        quiet = stretches.where("tz is not null").select("tz", F.col("stop").alias("quiet_since"), back.alias("back_at"))
        length = F.unix_micros(F.coalesce("back_at", F.lit(latest))) - F.unix_micros("quiet_since")
        return quiet.withColumn("quiet_seconds", length / F.lit(1e6)).where(length > self.limit)


def zone_silences(spark: SparkSession, data_dir: str, max_quiet_minutes: int = 60) -> DataFrame:
    """Every silence of an offset longer than the limit, after streaming the whole landed raw topic."""
    run = new_subfolder(spark, "silences")
    watch = SilenceWatch(spark, f"{run}/state", max_quiet_minutes)
    run_until_caught_up(table_stream(spark, table_glob(data_dir, RAW_LOG_RECORDS), schemas.RAW_LOG_RECORDS), f"{run}/checkpoint", watch)
    return watch.table.read(watch.table.last())


ZONE_SILENCES_SQL = f"""WITH {RECORDS_CTE},
a AS (SELECT tz, "timestamp" AS quiet_since, lead("timestamp") OVER (PARTITION BY tz ORDER BY "timestamp") AS back_at FROM valid),
q AS (SELECT *, (epoch_us(coalesce(back_at, (SELECT max("timestamp") FROM rec))) - epoch_us(quiet_since)) / 1e6 AS quiet_seconds FROM a)
SELECT * FROM q WHERE quiet_seconds > 3600"""
