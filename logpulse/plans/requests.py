"""Jobs that turn raw topic records into typed requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.functions.timeparse import lag_seconds, log_time
from logpulse.operators import requests as R
from logpulse.plans.sqlparts import RECORDS_CTE, TIMED_CTE, log_time_sql
from logpulse.sources.tables import raw_log_records
from logpulse.sources.topics import decode_raw_records

PARSED_COLUMNS = "topic, \"partition\", \"offset\", host, ident, auth_user, time_text, tz, method, path, protocol, status, bytes"


def raw_topic_scan(spark: SparkSession, data_dir: str, pattern: str = R.DEFAULT_RAW_TOPIC) -> DataFrame:
    """Every record of the raw topics whose whole name matches ``pattern`` ignoring case.

    The key is decoded as a 4-byte big-endian line number (null when absent
    or of another length) and the value is the line, unchanged.
    """
    raw = raw_log_records(spark, data_dir).where(R.topic_matches(pattern))
    decoded = decode_raw_records(raw).select(*R.RECORD_KEY, "seq", "line", "timestamp")
    return R.distinct_records(decoded)


# A 4-byte big-endian signed integer, from its eight hexadecimal digits.
_SEQ_EXPR = """CASE WHEN octet_length(key) = 4 THEN
  CAST(('0x' || hex(key))::UBIGINT AS BIGINT) - CASE WHEN get_bit(key::BIT, 0) = 1 THEN 4294967296 ELSE 0 END
END"""

RAW_TOPIC_SCAN_SQL = f"""
SELECT DISTINCT topic, "partition", "offset", {_SEQ_EXPR} AS seq, value AS line, "timestamp"
FROM raw_log_records WHERE regexp_matches(topic, '^(?i:raw_access_logs)$')"""


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per raw record: the parsed fields and whether the line matched the format."""
    return R.parse_access_log(raw_log_records(spark, data_dir))


PARSE_ACCESS_LOG_SQL = f"""WITH {RECORDS_CTE}
SELECT {PARSED_COLUMNS}, is_valid FROM req"""


def valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The records whose line parsed, without the validity flag."""
    return R.valid_requests(raw_log_records(spark, data_dir))


VALID_REQUESTS_SQL = f"""WITH {RECORDS_CTE}
SELECT {PARSED_COLUMNS} FROM valid"""


def zone_status_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid request's (tz, status) key and its changelog label such as ``-0400+503``."""
    return R.zone_status_pairs(raw_log_records(spark, data_dir))


ZONE_STATUS_PAIRS_SQL = f"""WITH {RECORDS_CTE}
SELECT topic, "partition", "offset", tz, status, tz || '+' || CAST(status AS VARCHAR) AS label FROM valid"""


def request_time_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid request's UTC log time and its arrival lag in seconds."""
    return R.request_time_utc(raw_log_records(spark, data_dir))


REQUEST_TIME_UTC_SQL = f"""WITH {RECORDS_CTE}
SELECT topic, "partition", "offset", time_text, tz, lt AS log_time,
  (epoch_us("timestamp") - epoch_us(lt)) / 1e6 AS lag_seconds
FROM (SELECT *, {log_time_sql()} AS lt FROM valid)"""


def late_lines(spark: SparkSession, data_dir: str, max_lag_seconds: float = 3600) -> DataFrame:
    """Valid requests that reached the topic more than ``max_lag_seconds`` after their log time."""
    v = R.valid_rows(raw_log_records(spark, data_dir), "tz", "log_time", "timestamp")
    lag = lag_seconds(F.col("timestamp"), F.col("log_time"))
    return v.select(*R.RECORD_KEY, "tz", "log_time", "timestamp", lag.alias("lag_seconds")).where(
        F.col("lag_seconds") > max_lag_seconds)


LATE_LINES_SQL = f"""WITH {TIMED_CTE}
SELECT * FROM (SELECT topic, "partition", "offset", tz, log_time, "timestamp",
  (epoch_us("timestamp") - epoch_us(log_time)) / 1e6 AS lag_seconds FROM timed_ok)
WHERE lag_seconds > 3600"""


def arrival_lag_by_zone(spark: SparkSession, data_dir: str, late_after: float = 3600) -> DataFrame:
    """Per offset: lines with a log time, how many arrived late, the largest and mean lag."""
    v = R.valid_rows(raw_log_records(spark, data_dir), "tz", "lag",
                     derived={"lag": lag_seconds(F.col("timestamp"),
                                                   log_time(F.col("time_text"), F.col("tz")))})
    v = v.where(F.col("lag").isNotNull())
    return v.groupBy("tz").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("lag") > late_after, 1)).alias("late_lines"),
        F.max("lag").alias("max_lag_seconds"),
        F.avg("lag").alias("mean_lag_seconds"),
    )


ARRIVAL_LAG_BY_ZONE_SQL = f"""WITH {TIMED_CTE},
l AS (SELECT tz, (epoch_us("timestamp") - epoch_us(log_time)) / 1e6 AS lag FROM timed_ok)
SELECT tz, count(*) AS lines, count(*) FILTER (WHERE lag > 3600) AS late_lines,
  max(lag) AS max_lag_seconds, avg(lag) AS mean_lag_seconds
FROM l GROUP BY tz"""
