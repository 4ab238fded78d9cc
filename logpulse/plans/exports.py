"""Logs written for readers outside: one sorted log per day, and a log without personal data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.functions.parsing import ascii_lower, resource
from logpulse.functions.timeparse import log_time, utc_day, utc_hour
from logpulse.operators.requests import RECORD_KEY, valid_rows
from logpulse.operators.sequences import in_total_order, number_placed
from logpulse.plans.quality import resent_lines
from logpulse.plans.sqlparts import RECORDS_CTE, TIMED_CTE, log_time_sql, lower_ascii, utc_date, utc_trunc
from logpulse.session import new_subfolder
from logpulse.sources.tables import raw_log_records


def write_chronological_logs(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    """Write one access log per UTC day of log time below ``folder``, and return its numbered lines.

    Lines stand in time order, without those that were sent again.  A day's
    log is the folder ``day=...``: text files that follow each other in the
    order of their names, so that a day may be larger than one task.
    """
    lines = valid_rows(raw_log_records(spark, data_dir), "value", "log_time").where(F.col("log_time").isNotNull())
    first = lines.join(resent_lines(spark, data_dir).select(*RECORD_KEY), RECORD_KEY, "left_anti")
    order = ["day", "log_time", *RECORD_KEY]
    placed = in_total_order(first.withColumn("day", utc_day(F.col("log_time"))), order)
    placed.sortWithinPartitions("day", "_at").select("day", "value").write.partitionBy("day").text(folder)
    return number_placed(placed, ["day"], "line_no").select("day", "line_no", "log_time", F.col("value").alias("line"))


def chronological_log_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the raw topic as one access log per UTC day, in time order and without lines sent again."""
    return write_chronological_logs(spark, data_dir, new_subfolder(spark, "chronological-logs"))


CHRONOLOGICAL_LOG_EXPORT_SQL = f"""WITH {TIMED_CTE},
f AS (SELECT topic, "partition", "offset",
        min("offset") OVER (PARTITION BY topic, "partition", key, value) AS first_offset
      FROM rec WHERE key IS NOT NULL AND value IS NOT NULL),
kept AS (SELECT *, {utc_date('log_time')} AS day FROM timed_ok
         ANTI JOIN (SELECT * FROM f WHERE "offset" > first_offset) USING (topic, "partition", "offset"))
SELECT day, row_number() OVER (PARTITION BY day ORDER BY log_time, topic, "partition", "offset") AS line_no, log_time,
  value AS line
FROM kept"""


def shareable_request_log(spark: SparkSession, data_dir: str, secret: str = "example-secret", min_hosts: int = 5) -> DataFrame:
    """Valid requests without personal data: hosts as keyed pseudonyms, whole hours, no user names.

    A resource that fewer than ``min_hosts`` hosts requested could give one
    of them away and is null.  Keep ``secret`` to yourself: who knows it can
    test which pseudonym a host has.
    """
    v = valid_rows(raw_log_records(spark, data_dir), "hour", "tz", "host_id", "method", "resource", "status", "bytes", derived={
        "hour": utc_hour(log_time(F.col("time_text"), F.col("tz"))), "resource": resource(F.col("path")),
        "host_id": F.sha2(F.concat(F.lit(secret), ascii_lower(F.col("host"))), 256)})
    seen = v.select("resource", "host_id").distinct().groupBy("resource").agg(F.count(F.lit(1)).alias("hosts"))
    common = seen.where(F.col("hosts") >= min_hosts).select(F.col("resource").alias("common"))
    return v.join(common, F.col("resource") == F.col("common"), "left").select(
        "hour", "tz", "host_id", "method", F.col("common").alias("resource"), "status", "bytes")


SHAREABLE_REQUEST_LOG_SQL = f"""WITH {RECORDS_CTE},
v AS (SELECT {utc_trunc('hour', log_time_sql())} AS hour, tz, sha256('example-secret' || {lower_ascii('host')}) AS host_id,
        method, split_part(path, '?', 1) AS resource, status, bytes FROM valid),
common AS (SELECT resource FROM v GROUP BY resource HAVING count(DISTINCT host_id) >= 5)
SELECT hour, tz, host_id, method, common.resource AS resource, status, bytes
FROM v LEFT JOIN common ON v.resource = common.resource"""
