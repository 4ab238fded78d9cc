"""Data-quality jobs over the landed raw topic: rejects, re-sends, keys and offsets."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpulse.operators.repeats import rows_with_repeats
from logpulse.operators.requests import RECORD_KEY, distinct_records, raw_topic, with_parsed
from logpulse.plans.sqlparts import NWS, RECORDS_CTE, WS
from logpulse.session import new_subfolder
from logpulse.sources.tables import raw_log_records
from logpulse.sources.topics import key_to_seq

# The line format cut into the parts a reject reason names, each a Java
# regular expression that continues the previous one.
PREFIX_PART = r"^\S+ \S+ \S+ "
TIME_PART = r"\[[\w:/]+\s[+\-]\d{4}\] "
REQUEST_PART = r'"\S+ \S+ \S+" '
STATUS_PART = r"\d{3} "
BYTES_PART = r"\d"

REASONS = ["null_value", "blank", "prefix", "time", "request", "status", "bytes", "bytes_overflow"]


def reject_reason(line: Column) -> Column:
    """Why a line fails the format: the first part at which matching from its start breaks.

    Only meaningful for lines that do not parse; a line with the full
    format whose size exceeds 2^63-1 gets ``bytes_overflow``.
    """
    p1 = PREFIX_PART
    p2 = p1 + TIME_PART
    p3 = p2 + REQUEST_PART
    p4 = p3 + STATUS_PART
    p5 = p4 + BYTES_PART
    return (F.when(line.isNull(), "null_value")
            .when(line.rlike(r"^\s*\z"), "blank")
            .when(~line.rlike(p1), "prefix")
            .when(~line.rlike(p2), "time")
            .when(~line.rlike(p3), "request")
            .when(~line.rlike(p4), "status")
            .when(~line.rlike(p5), "bytes")
            .otherwise("bytes_overflow"))


def quarantine(raw: DataFrame) -> DataFrame:
    """Distinct raw-topic records whose line fails the format, with the reason."""
    p = with_parsed(raw_topic(raw)).where(~F.col("is_valid"))
    q = p.select(*RECORD_KEY, "value", reject_reason(F.col("value")).alias("reason"))
    return distinct_records(q)


def invalid_line_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every raw record whose line fails the access-log format, with why, to a new table and read it."""
    table = new_subfolder(spark, "quarantine")
    quarantine(raw_log_records(spark, data_dir)).write.parquet(table)
    return spark.read.parquet(table)


_P1 = rf"^{NWS}+ {NWS}+ {NWS}+ "
_P2 = _P1 + rf"\[[\w:/]+{WS}[+\-]\d{{4}}\] "
_P3 = _P2 + rf'"{NWS}+ {NWS}+ {NWS}+" '
_P4 = _P3 + r"\d{3} "
_P5 = _P4 + r"\d"

_QUARANTINE = f"""{RECORDS_CTE},
quarantine AS (
  SELECT topic, "partition", "offset", value,
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN regexp_matches(value, '^{WS}*$') THEN 'blank'
         WHEN NOT regexp_matches(value, '{_P1}') THEN 'prefix'
         WHEN NOT regexp_matches(value, '{_P2}') THEN 'time'
         WHEN NOT regexp_matches(value, '{_P3}') THEN 'request'
         WHEN NOT regexp_matches(value, '{_P4}') THEN 'status'
         WHEN NOT regexp_matches(value, '{_P5}') THEN 'bytes'
         ELSE 'bytes_overflow' END AS reason
  FROM req WHERE NOT is_valid)"""

INVALID_LINE_QUARANTINE_SQL = f"WITH {_QUARANTINE} SELECT * FROM quarantine"


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records per reason, with their share of all distinct records."""
    raw = raw_log_records(spark, data_dir)
    q = quarantine(raw)
    total = distinct_records(raw_topic(raw).select(*RECORD_KEY)).agg(F.count(F.lit(1))).scalar()
    c = q.groupBy("reason").agg(F.count(F.lit(1)).alias("n"))
    return c.select("reason", "n", (F.col("n") / total).alias("share"))


REJECT_REASON_COUNTS_SQL = f"""WITH {_QUARANTINE}
SELECT reason, count(*) AS n, count(*) / (SELECT count(*) FROM rec) AS share FROM quarantine GROUP BY reason"""


def reject_samples(spark: SparkSession, data_dir: str, per_reason: int = 3) -> DataFrame:
    """Up to ``per_reason`` example records for every reject reason.

    The cut is a window limit, so each task keeps at most that many rows per
    reason before the shuffle.
    """
    q = invalid_line_quarantine(spark, data_dir)
    w = Window.partitionBy("reason").orderBy(*RECORD_KEY)
    s = q.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= per_reason)
    return s.select("reason", *RECORD_KEY, "value")


def resent_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose key and line already appeared at a smaller offset of the same partition."""
    raw = raw_log_records(spark, data_dir)
    rows = raw_topic(raw).where(F.col("key").isNotNull() & F.col("value").isNotNull()).select(*RECORD_KEY, "key", "value")
    # Landed copies are removed only among the few candidates, so other lines are never shuffled for it.
    cand = distinct_records(rows_with_repeats(rows, by=["topic", "partition"], compared=["key", "value"], place="offset"))
    # An aggregate and a join rather than a window: a line sent very many times
    # is then split across tasks (partial minimum, adaptive skew-join splitting).
    line = ["topic", "partition", "key", "value"]
    firsts = cand.groupBy(*line).agg(F.min("offset").alias("first_offset"))
    first = cand.join(firsts, line)
    return first.where(F.col("offset") > F.col("first_offset")).select(*RECORD_KEY, "first_offset")


RESENT_LINES_SQL = f"""WITH {RECORDS_CTE},
f AS (SELECT topic, "partition", "offset",
        min("offset") OVER (PARTITION BY topic, "partition", key, value) AS first_offset
      FROM rec WHERE key IS NOT NULL AND value IS NOT NULL)
SELECT * FROM f WHERE "offset" > first_offset"""


def partition_offset_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (topic, partition) of the landed table: rows, records, offset range, gaps and copies."""
    raw = raw_log_records(spark, data_dir)
    per_offset = raw.groupBy("topic", "partition", "offset").agg(F.count(F.lit(1)).alias("_copies"))
    agg = per_offset.groupBy("topic", "partition").agg(
        F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"))
    return agg.select("topic", "partition", "rows", "records", "min_offset", "max_offset",
                      (F.col("max_offset") - F.col("min_offset") + 1 - F.col("records")).alias("missing_offsets"),
                      (F.col("rows") - F.col("records")).alias("duplicate_rows"))


PARTITION_OFFSET_REPORT_SQL = """
WITH a AS (SELECT topic, "partition", count(*) AS rows, count(DISTINCT "offset") AS records,
             min("offset") AS min_offset, max("offset") AS max_offset
           FROM raw_log_records GROUP BY topic, "partition")
SELECT *, max_offset - min_offset + 1 - records AS missing_offsets, rows - records AS duplicate_rows FROM a"""


def key_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and key kind (null, 4-byte line number, other length): records and line-number range."""
    raw = raw_log_records(spark, data_dir)
    kind = (F.when(F.col("key").isNull(), "null_key")
            .when(F.octet_length("key") == 4, "four_bytes").otherwise("other_length"))
    recs = distinct_records(raw.select(*RECORD_KEY, kind.alias("key_kind"), key_to_seq(F.col("key")).alias("seq")))
    return recs.groupBy("topic", "key_kind").agg(F.count(F.lit(1)).alias("records"),
                                                 F.min("seq").alias("min_seq"), F.max("seq").alias("max_seq"))


KEY_INTEGRITY_REPORT_SQL = """
WITH r AS (SELECT DISTINCT * FROM raw_log_records),
k AS (SELECT topic,
        CASE WHEN key IS NULL THEN 'null_key' WHEN octet_length(key) = 4 THEN 'four_bytes' ELSE 'other_length' END
          AS key_kind,
        CASE WHEN octet_length(key) = 4 THEN
          CAST(('0x' || hex(key))::UBIGINT AS BIGINT) - CASE WHEN get_bit(key::BIT, 0) = 1 THEN 4294967296 ELSE 0 END
        END AS seq
      FROM r)
SELECT topic, key_kind, count(*) AS records, min(seq) AS min_seq, max(seq) AS max_seq FROM k GROUP BY ALL"""


def batch_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch of the raw topic: records, valid and invalid ones, first and last arrival."""
    raw = raw_log_records(spark, data_dir)
    p = with_parsed(raw_topic(raw)).select(*RECORD_KEY, "batch_id", "timestamp", "is_valid")
    p = distinct_records(p)
    return p.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("records"), F.count(F.when(F.col("is_valid"), 1)).alias("valid"),
        F.count(F.when(~F.col("is_valid"), 1)).alias("invalid"),
        F.min("timestamp").alias("first_arrival"), F.max("timestamp").alias("last_arrival"))


BATCH_SIZE_PROFILE_SQL = f"""WITH {RECORDS_CTE}
SELECT batch_id, count(*) AS records, count(*) FILTER (WHERE is_valid) AS valid,
  count(*) FILTER (WHERE NOT is_valid) AS invalid, min("timestamp") AS first_arrival, max("timestamp") AS last_arrival
FROM req GROUP BY batch_id"""


# The line format with any request text and any size; the request ends at the first quote after which the rest fits.
LOOSE_PATTERN = r'(?s)^\S+ \S+ \S+ \[[\w:/]+\s([+\-]\d{4})\] ".*?" (\d{3}) (?:-|\d)'


def uncounted_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offset and status, answers that the totals count and those they miss because of the request or the size."""
    p = with_parsed(raw_topic(raw_log_records(spark, data_dir)))
    loose = [F.regexp_extract("value", LOOSE_PATTERN, i) for i in (1, 2)]
    p = distinct_records(p.select(*RECORD_KEY, "is_valid", F.when(F.col("is_valid"), F.col("tz")).otherwise(loose[0]).alias("tz"),
                                  F.when(F.col("is_valid"), F.col("status")).otherwise(loose[1].try_cast("int")).alias("status")))
    c = p.where(F.col("status").isNotNull()).groupBy("tz", "status").agg(
        F.count(F.when(F.col("is_valid"), 1)).alias("counted"), F.count(F.when(~F.col("is_valid"), 1)).alias("uncounted"))
    return c.withColumn("missing_share", F.col("uncounted") / (F.col("counted") + F.col("uncounted")))


UNCOUNTED_RESPONSES_SQL = rf"""WITH {RECORDS_CTE},
l AS (SELECT is_valid, tz, status,
        regexp_extract(value, '(?s)^{NWS}+ {NWS}+ {NWS}+ \[[\w:/]+{WS}([+\-]\d{{4}})\] ".*?" (\d{{3}}) (?:-|\d)', ['tz', 'status']) AS g FROM req),
r AS (SELECT is_valid, CASE WHEN is_valid THEN tz ELSE g.tz END AS tz, CASE WHEN is_valid THEN status ELSE TRY_CAST(g.status AS INTEGER) END AS status
      FROM l)
SELECT tz, status, count(*) FILTER (WHERE is_valid) AS counted, count(*) FILTER (WHERE NOT is_valid) AS uncounted,
  count(*) FILTER (WHERE NOT is_valid) / count(*) AS missing_share
FROM r WHERE status IS NOT NULL GROUP BY ALL"""


def names_host(line: Column, hosts: list[str]) -> Column:
    """Whether a line holds one of the hosts as a whole name, ignoring ASCII case."""
    if not hosts:
        return F.lit(False)
    name = "|".join(re.escape(host) for host in hosts)
    return F.coalesce(line.rlike(rf"(?i)(?<![a-z0-9.:-])(?:{name})(?![a-z0-9.:-])"), F.lit(False))


def client_erasure(spark: SparkSession, data_dir: str, hosts: tuple[str, ...] = ("spider-7.crawl.example.net",)) -> DataFrame:
    """Write the raw topic without the lines that name one of ``hosts``, every record and offset kept, and read it.

    The result lies in a new folder and can replace the stored table.  If a
    line in it still named a host the job would fail, so that nobody
    replaces the table by it.
    """
    table, named = new_subfolder(spark, "erased-topic"), names_host(F.col("value"), list(hosts))
    records = raw_log_records(spark, data_dir).select(*RECORD_KEY, "key", F.when(~named, F.col("value")).alias("value"), "timestamp", "batch_id", named.alias("erased"))
    distinct_records(records).write.parquet(table)
    written = spark.read.parquet(table)
    if not written.where(named).isEmpty():
        raise RuntimeError(f"{table} still names a host that was to be erased")
    return written


CLIENT_ERASURE_SQL = r"""
WITH r AS (SELECT DISTINCT *, coalesce(regexp_matches(value, '(?i)(^|[^a-z0-9.:-])spider-7\.crawl\.example\.net($|[^a-z0-9.:-])'), false) AS erased FROM raw_log_records)
SELECT topic, "partition", "offset", key, CASE WHEN NOT erased THEN value END AS value, "timestamp", batch_id, erased FROM r"""
