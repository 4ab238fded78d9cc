"""Landing the raw topic into a table, each record exactly once.

Every micro-batch drops its own copies, then anti-joins against the keys
already landed on the same arrival days (the table is partitioned by
arrival day and copies share their arrival time, so only those partitions
are read), and appends the rest.  A replayed or retried micro-batch
therefore adds nothing twice, and a restart resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse import schemas
from logpulse.functions.timeparse import utc_day
from logpulse.operators.requests import DEFAULT_RAW_TOPIC, RECORD_KEY, distinct_records, topic_matches
from logpulse.session import new_subfolder
from logpulse.sources.tables import RAW_LOG_RECORDS, table_glob
from logpulse.streaming.common import run_until_caught_up, table_stream

LANDED_COLUMNS = ["topic", "partition", "offset", "key", "value", "timestamp"]


def _landed(spark: SparkSession, table: str) -> DataFrame | None:
    try:
        return spark.read.parquet(table)
    except AnalysisException:
        return None


class Landing:
    """``foreachBatch`` handler appending the new records of a micro-batch to ``table``."""

    def __init__(self, spark: SparkSession, table: str, pattern: str = DEFAULT_RAW_TOPIC):
        self.spark = spark
        self.table = table
        self.pattern = pattern

    def __call__(self, micro: DataFrame, epoch: int) -> None:
        recs = distinct_records(micro.where(topic_matches(self.pattern)).select(*LANDED_COLUMNS))
        recs = recs.withColumn("arrival_day", utc_day(F.col("timestamp"))).persist()
        try:
            existing = _landed(self.spark, self.table)
            if existing is not None:
                # Copies share their arrival time, so only landed rows of the same
                # arrival days (partition pruning) and time range (row-group
                # statistics) can match; the micro-batch's span is one small row.
                span = recs.agg(F.collect_set("arrival_day").alias("days"), F.min("timestamp").alias("lo"),
                                F.max("timestamp").alias("hi")).first()
                keys = existing.where(F.col("arrival_day").isin(span.days)
                                      & F.col("timestamp").between(span.lo, span.hi)).select(*RECORD_KEY)
                recs_new = recs.join(keys, RECORD_KEY, "left_anti")
            else:
                recs_new = recs
            recs_new.write.mode("append").partitionBy("arrival_day").parquet(self.table)
        finally:
            recs.unpersist()


def land_raw_topic(spark: SparkSession, records: DataFrame, table: str, checkpoint: str,
                   pattern: str = DEFAULT_RAW_TOPIC) -> None:
    """Land a stream of raw topic records into ``table`` until caught up."""
    run_until_caught_up(records, checkpoint, Landing(spark, table, pattern))


def raw_topic_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the raw access-log topic from the landed raw table, as a stream, into a fresh table."""
    run = new_subfolder(spark, "raw-topic-landing")
    stream = table_stream(spark, table_glob(data_dir, RAW_LOG_RECORDS), schemas.RAW_LOG_RECORDS)
    land_raw_topic(spark, stream, f"{run}/table", f"{run}/checkpoint")
    return spark.read.parquet(f"{run}/table").select(*LANDED_COLUMNS)


RAW_TOPIC_LANDING_SQL = """
SELECT DISTINCT topic, "partition", "offset", key, value, "timestamp"
FROM raw_log_records WHERE lower(topic) = 'raw_access_logs'"""
