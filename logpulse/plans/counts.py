"""Jobs that count raw-topic requests per UTC offset and HTTP status.

These are the batch forms of the streaming analysis: per-batch counts,
running totals as the stream publishes them, and the 503 rankings.  Each
job reads the landed raw topic, parses every line once in the map stage,
removes landed copies on a narrow projection and aggregates with a partial
aggregate before its shuffle, so a hot offset costs one pre-aggregated row
per task rather than a skewed partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.functions.parsing import ascii_upper
from logpulse.functions.timeparse import log_time, utc_hour
from logpulse.operators import counts as C
from logpulse.operators.changelog import published_messages
from logpulse.operators.ranking import top_k
from logpulse.operators.requests import valid_rows
from logpulse.plans.sqlparts import RECORDS_CTE, TIMED_CTE, upper_ascii, utc_trunc
from logpulse.sources.tables import raw_log_records


def _valid(spark: SparkSession, data_dir: str, *cols: str, **kw) -> DataFrame:
    return valid_rows(raw_log_records(spark, data_dir), *cols, **kw)


# --------------------------------------------------------------------------
# Per-batch counts and running totals
# --------------------------------------------------------------------------

def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests per micro-batch, UTC offset and HTTP status."""
    return C.batch_counts(_valid(spark, data_dir, "batch_id", "tz", "status"))


BATCH_COUNTS_SQL = f"""WITH {RECORDS_CTE}
SELECT batch_id, tz, status, count(*) AS n FROM valid GROUP BY ALL"""


def counts_503(spark: SparkSession, data_dir: str, status: int = 503) -> DataFrame:
    """Per-batch counts of one status, like a HAVING clause on the batch counts.

    The status test is written after the aggregate; Catalyst pushes it below
    the aggregate, so only rows of that status are shuffled.
    """
    return batch_counts(spark, data_dir).where(F.col("status") == status)


COUNTS_503_SQL = f"""WITH {RECORDS_CTE}
SELECT batch_id, tz, status, count(*) AS n FROM valid WHERE status = 503 GROUP BY ALL"""


def running_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running total per (tz, status), emitted for the keys seen in each micro-batch."""
    return C.running_totals(batch_counts(spark, data_dir))


RUNNING_COUNTS_SQL = f"""WITH {RECORDS_CTE},
bc AS (SELECT batch_id, tz, status, count(*) AS n FROM valid GROUP BY ALL)
SELECT batch_id, tz, status,
  CAST(sum(n) OVER (PARTITION BY tz, status ORDER BY batch_id) AS BIGINT) AS total
FROM bc"""


def running_503_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running 503 total per offset, emitted for the offsets with a 503 in each batch.

    A filter on the key commutes with the running sum, so this is the 503
    slice of ``running_counts``; Catalyst pushes the filter to the scan side.
    """
    return running_counts(spark, data_dir).where(F.col("status") == 503)


RUNNING_503_COUNTS_SQL = f"""WITH {RECORDS_CTE},
bc AS (SELECT batch_id, tz, status, count(*) AS n FROM valid WHERE status = 503 GROUP BY ALL)
SELECT batch_id, tz, status,
  CAST(sum(n) OVER (PARTITION BY tz, status ORDER BY batch_id) AS BIGINT) AS total
FROM bc"""


def _top_503_batches(running: DataFrame, k: int) -> DataFrame:
    ranked = top_k(running, k, [F.col("total").desc(), F.col("tz")], by=["batch_id"])
    return ranked.select("batch_id", "rank", "tz", "total")


def top_503_per_batch(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per batch, up to k offsets with the highest running 503 total among those with a 503 in it."""
    return _top_503_batches(running_503_counts(spark, data_dir), k)


TOP_503_PER_BATCH_SQL = f"""WITH {RECORDS_CTE},
bc AS (SELECT batch_id, tz, count(*) AS n FROM valid WHERE status = 503 GROUP BY ALL),
rt AS (SELECT batch_id, tz, CAST(sum(n) OVER (PARTITION BY tz ORDER BY batch_id) AS BIGINT) AS total FROM bc),
rk AS (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY total DESC, tz) AS rank FROM rt)
SELECT batch_id, CAST(rank AS BIGINT) AS rank, tz, total FROM rk WHERE rank <= 5"""


def top_503_reference_mode(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Per-batch top 503 offsets where offsets starting with ``+`` never count as 503.

    A compatibility mode for consumers of messages published by labels
    split on plus signs, where a positive offset never reads as a 503.
    """
    running = running_503_counts(spark, data_dir).where(F.col("tz").startswith("-"))
    return _top_503_batches(running, k)


TOP_503_REFERENCE_MODE_SQL = f"""WITH {RECORDS_CTE},
bc AS (SELECT batch_id, tz, count(*) AS n FROM valid WHERE status = 503 AND tz LIKE '-%' GROUP BY ALL),
rt AS (SELECT batch_id, tz, CAST(sum(n) OVER (PARTITION BY tz ORDER BY batch_id) AS BIGINT) AS total FROM bc),
rk AS (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY total DESC, tz) AS rank FROM rt)
SELECT batch_id, CAST(rank AS BIGINT) AS rank, tz, total FROM rk WHERE rank <= 5"""


# --------------------------------------------------------------------------
# Whole-input totals and rankings
# --------------------------------------------------------------------------

def top_503_overall(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k offsets with the most 503 responses over the whole input."""
    v = _valid(spark, data_dir, "tz", "status").where(F.col("status") == 503)
    totals = v.groupBy("tz").agg(F.count(F.lit(1)).alias("total"))
    return top_k(totals, k, [F.col("total").desc(), F.col("tz")]).select("rank", "tz", "total")


TOP_503_OVERALL_SQL = f"""WITH {RECORDS_CTE},
t AS (SELECT tz, count(*) AS total FROM valid WHERE status = 503 GROUP BY tz)
SELECT CAST(row_number() OVER (ORDER BY total DESC, tz) AS BIGINT) AS rank, tz, total
FROM t ORDER BY total DESC, tz LIMIT 5"""


def zone_status_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests per (tz, status) over the whole raw topic."""
    return C.key_totals(_valid(spark, data_dir, "tz", "status"))


ZONE_STATUS_TOTALS_SQL = f"""WITH {RECORDS_CTE}
SELECT tz, status, count(*) AS n FROM valid GROUP BY ALL"""


def zone_status_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts per (tz, status), subtotals per tz and a grand total, with the grouping level.

    Requests are counted per full key first, and only these counts are copied for the subtotals.
    """
    v = zone_status_totals(spark, data_dir)
    level = (F.lit(2) - F.grouping("tz") - F.grouping("status")).cast("int")
    r = v.rollup("tz", "status").agg(level.alias("level"), F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
    return r.select("level", "tz", "status", "n")


ZONE_STATUS_ROLLUP_SQL = f"""WITH {RECORDS_CTE}
SELECT CAST(2 - grouping(tz) - grouping(status) AS INTEGER) AS level, tz, status, count(*) AS n
FROM valid GROUP BY ROLLUP (tz, status)"""


def status_class_by_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offset, valid requests by status class 1xx..5xx side by side, plus other and total."""
    v = _valid(spark, data_dir, "tz", "status")
    s = F.col("status")

    def n_in(lo: int) -> F.Column:
        return F.count(F.when((s >= lo) & (s <= lo + 99), 1)).alias(f"n_{lo // 100}xx")

    other = F.count(F.when((s < 100) | (s > 599), 1)).alias("n_other")
    return v.groupBy("tz").agg(*[n_in(lo) for lo in (100, 200, 300, 400, 500)], other,
                               F.count(F.lit(1)).alias("n_total"))


STATUS_CLASS_BY_ZONE_SQL = f"""WITH {RECORDS_CTE}
SELECT tz,
  count(*) FILTER (WHERE status BETWEEN 100 AND 199) AS n_1xx,
  count(*) FILTER (WHERE status BETWEEN 200 AND 299) AS n_2xx,
  count(*) FILTER (WHERE status BETWEEN 300 AND 399) AS n_3xx,
  count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS n_4xx,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS n_5xx,
  count(*) FILTER (WHERE status < 100 OR status > 599) AS n_other,
  count(*) AS n_total
FROM valid GROUP BY tz"""


def zone_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offset, the share of valid requests answered with 503 and with any 5xx."""
    v = _valid(spark, data_dir, "tz", "status")
    s = F.col("status")
    agg = v.groupBy("tz").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when((s >= 500) & (s <= 599), 1)).alias("server_errors"),
        F.count(F.when(s == 503, 1)).alias("n_503"),
    )
    return agg.select("*", (F.col("n_503") / F.col("requests")).alias("share_503"),
                      (F.col("server_errors") / F.col("requests")).alias("share_5xx"))


ZONE_ERROR_RATES_SQL = f"""WITH {RECORDS_CTE},
a AS (SELECT tz, count(*) AS requests,
        count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors,
        count(*) FILTER (WHERE status = 503) AS n_503
      FROM valid GROUP BY tz)
SELECT *, n_503 / requests AS share_503, server_errors / requests AS share_5xx FROM a"""


def zone_status_method_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts over every subset of (tz, status, method), with a grouping bitmask."""
    v = _valid(spark, data_dir, "tz", "status", "method_uc",
               derived={"method_uc": ascii_upper(F.col("method"))})
    full = v.groupBy("tz", "status", F.col("method_uc").alias("method")).agg(F.count(F.lit(1)).alias("n"))
    c = full.cube("tz", "status", "method").agg(F.grouping_id().cast("int").alias("grouping"), F.coalesce(F.sum("n"), F.lit(0)).alias("n"))
    return c.select("grouping", "tz", "status", "method", "n")


ZONE_STATUS_METHOD_CUBE_SQL = f"""WITH {RECORDS_CTE},
v AS (SELECT tz, status, {upper_ascii('method')} AS method FROM valid)
SELECT CAST(grouping(tz, status, method) AS INTEGER) AS grouping, tz, status, method, count(*) AS n
FROM v GROUP BY CUBE (tz, status, method)"""


def method_protocol_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests per upper-cased method and protocol."""
    v = _valid(spark, data_dir, "m", "p",
               derived={"m": ascii_upper(F.col("method")), "p": ascii_upper(F.col("protocol"))})
    return v.groupBy(F.col("m").alias("method"), F.col("p").alias("protocol")).agg(
        F.count(F.lit(1)).alias("n"))


METHOD_PROTOCOL_COUNTS_SQL = f"""WITH {RECORDS_CTE}
SELECT {upper_ascii('method')} AS method, {upper_ascii('protocol')} AS protocol, count(*) AS n
FROM valid GROUP BY ALL"""


def hourly_requests_utc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per UTC hour of the log's own time, per offset and status."""
    v = _valid(spark, data_dir, "hour", "tz", "status",
               derived={"hour": utc_hour(log_time(F.col("time_text"), F.col("tz")))})
    return v.where(F.col("hour").isNotNull()).groupBy("hour", "tz", "status").agg(
        F.count(F.lit(1)).alias("n"))


HOURLY_REQUESTS_UTC_SQL = f"""WITH {TIMED_CTE}
SELECT {utc_trunc('hour', 'log_time')} AS hour, tz, status, count(*) AS n FROM timed_ok GROUP BY ALL"""


# --------------------------------------------------------------------------
# Changelog messages, recomputed in batch
# --------------------------------------------------------------------------

def _messages(spark: SparkSession, data_dir: str, message_type: str) -> DataFrame:
    return published_messages(running_counts(spark, data_dir), message_type)


def counts_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every counts message the analysis sends: one per batch with valid lines, keys in order."""
    return _messages(spark, data_dir, "TimeZoneResponseCodeCounts")


def top_503_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every top-five message the analysis sends: one per batch with a 503, highest total first."""
    return _messages(spark, data_dir, "TopTimeZone503")


_ENTRY = "'(' || tz || '+' || CAST(status AS VARCHAR) || ',' || CAST(total AS VARCHAR) || ')'"

_RUNNING = f"""{RECORDS_CTE},
bc AS (SELECT batch_id, tz, status, count(*) AS n FROM valid GROUP BY ALL),
rt AS (SELECT batch_id, tz, status,
         CAST(sum(n) OVER (PARTITION BY tz, status ORDER BY batch_id) AS BIGINT) AS total FROM bc)"""

COUNTS_PUBLISH_SQL = f"""WITH {_RUNNING}
SELECT batch_id, 'TimeZoneResponseCodeCounts' AS message_type,
  '[' || string_agg({_ENTRY}, ', ' ORDER BY tz, status) || ']' AS value FROM rt GROUP BY batch_id"""

TOP_503_PUBLISH_SQL = f"""WITH {_RUNNING},
tk AS (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY total DESC, tz) AS rank FROM rt WHERE status = 503)
SELECT batch_id, 'TopTimeZone503' AS message_type,
  '[' || string_agg({_ENTRY}, ', ' ORDER BY rank) || ']' AS value FROM tk WHERE rank <= 5 GROUP BY batch_id"""
