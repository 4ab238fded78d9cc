"""Jobs over access-log files, one row per line with its file and byte position.

A file may be very large, so nothing here puts a whole file on one task:
order-dependent figures (line numbers, the latest time seen so far, the
previous line) are computed in byte-offset chunks and stitched together
with a small per-chunk summary (see ``logpulse.operators.sequences``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.functions.timeparse import log_time
from logpulse.operators.repeats import rows_with_repeats
from logpulse.operators.requests import DEFAULT_RAW_TOPIC, with_log_time, with_parsed
from logpulse.operators.sequences import previous_row, prior_max, row_numbers
from logpulse.plans import counts
from logpulse.plans.sqlparts import RECORDS_CTE, log_time_sql, parse_sql
from logpulse.session import new_subfolder
from logpulse.sources.files import read_text_lines
from logpulse.sources.tables import log_file_lines
from logpulse.sources.topic_table import TopicTable, header, header_value
from logpulse.sources.topics import MAX_LINE_NUMBER, key_to_seq, seq_to_key_hex

# Bytes of a file per chunk in order-dependent jobs.
BYTE_CHUNK = 1 << 24

BLANK_PATTERN = r"^\s*\z"


def _chunk() -> Column:
    return F.floor(F.col("byte_offset") / BYTE_CHUNK)


def log_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every file, unchanged, with its UTF-8 length and whether it is blank."""
    lines = log_file_lines(spark, data_dir)
    return lines.select("file_name", "byte_offset", "line",
                        F.octet_length("line").cast("int").alias("line_bytes"),
                        F.col("line").rlike(BLANK_PATTERN).alias("is_blank"))


LOG_FILE_SCAN_SQL = r"""
SELECT file_name, byte_offset, line, CAST(octet_length(encode(line)) AS INTEGER) AS line_bytes,
  regexp_matches(line, '^[ \t\n\x0B\f\r]*$') AS is_blank
FROM log_file_lines"""


def numbered_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_no``: 1 plus the number of lines of the same file at smaller byte offsets."""
    return row_numbers(lines, by=["file_name"], order=["byte_offset"], chunk=_chunk(), out="line_no")


def log_line_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines numbered from 1 in file order, restarting in every file, before any validation."""
    return numbered_lines(log_file_lines(spark, data_dir)).select("file_name", "line_no", "byte_offset", "line")


LOG_LINE_NUMBERS_SQL = """
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY byte_offset) AS line_no, byte_offset, line
FROM log_file_lines"""


def records_from_numbered(numbered: DataFrame, topic: str = DEFAULT_RAW_TOPIC) -> DataFrame:
    """Numbered lines (``file_name``, ``line_no``, ``line``) as raw-topic records.

    The key is the line number as 8 hex digits of a 4-byte big-endian
    integer; a line number above 2^31-1 does not fit, and the job fails
    rather than truncate it.
    """
    key_hex = F.when(F.col("line_no") > MAX_LINE_NUMBER,
                     F.raise_error(F.concat(F.lit("line number does not fit a 4-byte key in "), F.col("file_name")))
                     ).otherwise(seq_to_key_hex(F.col("line_no")))
    return numbered.select(F.lit(topic).alias("topic"), "file_name", "line_no", key_hex.alias("key_hex"),
                           F.col("line").alias("value"))


def topic_records(lines: DataFrame, topic: str = DEFAULT_RAW_TOPIC) -> DataFrame:
    """Landed lines (``file_name``, ``byte_offset``, ``line``) as raw-topic records keyed by line number."""
    return records_from_numbered(numbered_lines(lines), topic)


def text_file_records(spark: SparkSession, paths: str | list[str], topic: str = DEFAULT_RAW_TOPIC) -> DataFrame:
    """Raw text log files as raw-topic records keyed by line number."""
    return records_from_numbered(read_text_lines(spark, paths), topic)


def publish_lines(records: DataFrame, table: TopicTable, write_id: int) -> None:
    """Write records (as from ``topic_records``) to a topic; a line keeps its file's name in a header.

    The key decides the partition, so a line that is sent again follows its
    first copy in the same one.
    """
    rows = records.select(F.unhex("key_hex").alias("key"), "value", "file_name", "line_no")
    table.append(rows, write_id, by=["key"], order=["file_name", "line_no"],
                 headers=F.array(header("file_name", F.col("file_name"))))


def published_lines(table: TopicTable) -> DataFrame:
    """Everything in the topic, as ``topic_records`` has it."""
    return table.records().select("topic", header_value("file_name").alias("file_name"), key_to_seq(F.col("key")).alias("line_no"),
                                  F.hex("key").alias("key_hex"), "value")


def file_to_topic_ingest(spark: SparkSession, data_dir: str, topic: str = DEFAULT_RAW_TOPIC) -> DataFrame:
    """Publish every line of every log file to a new raw topic, and return the records that it then holds."""
    lines = log_file_lines(spark, data_dir)
    table = TopicTable(spark, new_subfolder(spark, "raw-topic"), topic, partitions=max(8, lines.rdd.getNumPartitions()))
    publish_lines(topic_records(lines, topic), table, 0)
    return published_lines(table)


FILE_TO_TOPIC_INGEST_SQL = """
SELECT 'raw_access_logs' AS topic, file_name, line_no, upper(lpad(printf('%x', line_no), 8, '0')) AS key_hex,
  line AS value
FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY byte_offset) AS line_no FROM log_file_lines)"""


def raw_topic_publish(spark: SparkSession, data_dir: str, topic: str = DEFAULT_RAW_TOPIC) -> DataFrame:
    """Publish every line of every log file, and return topic, 4-byte key (as hex text) and value of each record."""
    r = file_to_topic_ingest(spark, data_dir, topic)
    return r.select("topic", F.col("key_hex").alias("key"), "value")


RAW_TOPIC_PUBLISH_SQL = """
SELECT 'raw_access_logs' AS topic, upper(lpad(printf('%x', line_no), 8, '0')) AS key, line AS value
FROM (SELECT *, row_number() OVER (PARTITION BY file_name ORDER BY byte_offset) AS line_no FROM log_file_lines)"""


def _parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_parsed(log_file_lines(spark, data_dir), "line")


def file_backfill_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid requests per (tz, status) over every line of every file."""
    v = _parsed_lines(spark, data_dir).where("is_valid")
    return v.groupBy("tz", "status").agg(F.count(F.lit(1)).alias("n"))


_FILE_REQ = f"freq AS ({parse_sql('log_file_lines', 'line')})"

FILE_BACKFILL_TOTALS_SQL = f"""WITH {_FILE_REQ}
SELECT tz, status, count(*) AS n FROM freq WHERE is_valid GROUP BY ALL"""


def file_line_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines, blank and invalid lines, longest line, CR LF endings, span of log times."""
    p = _parsed_lines(spark, data_dir).select(
        "file_name", "byte_offset", F.octet_length("line").alias("nbytes"),
        F.col("line").rlike(BLANK_PATTERN).alias("blank"), "is_valid",
        F.when(F.col("is_valid"), log_time(F.col("time_text"), F.col("tz"))).alias("log_time"))
    p = previous_row(p, by=["file_name"], order=["byte_offset"], chunk=_chunk(), carry=["byte_offset", "nbytes"])
    crlf = F.col("byte_offset") == F.col("prev_byte_offset") + F.col("prev_nbytes") + 2
    return p.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("blank"), 1)).alias("blank_lines"),
        F.count(F.when(~F.col("is_valid"), 1)).alias("invalid_lines"),
        F.max("nbytes").cast("int").alias("max_line_bytes"),
        F.coalesce(F.max(crlf), F.lit(False)).alias("crlf"),
        F.min("log_time").alias("first_log_time"),
        F.max("log_time").alias("last_log_time"))


FILE_LINE_STATS_SQL = f"""WITH {_FILE_REQ},
p AS (SELECT file_name, byte_offset, octet_length(encode(line)) AS nbytes,
        regexp_matches(line, '^[ \\t\\n\\x0B\\f\\r]*$') AS blank, is_valid,
        CASE WHEN is_valid THEN {log_time_sql()} END AS log_time FROM freq),
q AS (SELECT *, lag(byte_offset) OVER w AS pb, lag(nbytes) OVER w AS pn FROM p
      WINDOW w AS (PARTITION BY file_name ORDER BY byte_offset))
SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE blank) AS blank_lines,
  count(*) FILTER (WHERE NOT is_valid) AS invalid_lines, CAST(max(nbytes) AS INTEGER) AS max_line_bytes,
  coalesce(bool_or(byte_offset = pb + pn + 2), false) AS crlf,
  min(log_time) AS first_log_time, max(log_time) AS last_log_time
FROM q GROUP BY file_name"""


def out_of_order_lines(spark: SparkSession, data_dir: str, min_behind_seconds: float = 60) -> DataFrame:
    """Lines whose log time is over a minute behind the latest log time of earlier lines of the file."""
    p = with_log_time(_parsed_lines(spark, data_dir).where("is_valid"))
    p = p.select("file_name", "byte_offset", "log_time").where(F.col("log_time").isNotNull())
    p = prior_max(p, by=["file_name"], order=["byte_offset"], chunk=_chunk(), value="log_time")
    behind = (F.unix_micros("prior_max") - F.unix_micros("log_time")) / F.lit(1e6)
    return p.select("file_name", "byte_offset", "log_time", "prior_max", behind.alias("behind_seconds")).where(
        F.col("behind_seconds") > min_behind_seconds)


OUT_OF_ORDER_LINES_SQL = f"""WITH {_FILE_REQ},
p AS (SELECT file_name, byte_offset, {log_time_sql()} AS log_time FROM freq WHERE is_valid),
q AS (SELECT *, max(log_time) OVER (PARTITION BY file_name ORDER BY byte_offset
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max
      FROM p WHERE log_time IS NOT NULL)
SELECT file_name, byte_offset, log_time, prior_max, (epoch_us(prior_max) - epoch_us(log_time)) / 1e6 AS behind_seconds
FROM q WHERE (epoch_us(prior_max) - epoch_us(log_time)) / 1e6 > 60"""


def duplicate_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line texts occurring more than once in the same file, with copies and first byte offset."""
    lines = log_file_lines(spark, data_dir).select("file_name", "byte_offset", "line")
    candidates = rows_with_repeats(lines, by=["file_name"], compared=["line"])
    g = candidates.groupBy("file_name", "line").agg(F.count(F.lit(1)).alias("copies"),
                                                    F.min("byte_offset").alias("first_offset"))
    return g.where(F.col("copies") > 1)


DUPLICATE_FILE_LINES_SQL = """
SELECT file_name, line, count(*) AS copies, min(byte_offset) AS first_offset
FROM log_file_lines GROUP BY file_name, line HAVING count(*) > 1"""


def source_count_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (tz, status): valid requests in the files, in the raw topic, and the difference."""
    f = file_backfill_totals(spark, data_dir).withColumnRenamed("n", "file_n")
    t = counts.zone_status_totals(spark, data_dir).withColumnRenamed("n", "topic_n")
    j = f.join(t, on=["tz", "status"], how="full_outer")
    return j.select("tz", "status", F.coalesce("file_n", F.lit(0)).alias("file_n"),
                    F.coalesce("topic_n", F.lit(0)).alias("topic_n")).withColumn(
        "diff", F.col("topic_n") - F.col("file_n"))


SOURCE_COUNT_DIFF_SQL = f"""WITH {RECORDS_CTE}, {_FILE_REQ},
f AS (SELECT tz, status, count(*) AS file_n FROM freq WHERE is_valid GROUP BY ALL),
t AS (SELECT tz, status, count(*) AS topic_n FROM valid GROUP BY ALL)
SELECT coalesce(f.tz, t.tz) AS tz, coalesce(f.status, t.status) AS status,
  coalesce(file_n, 0) AS file_n, coalesce(topic_n, 0) AS topic_n, coalesce(topic_n, 0) - coalesce(file_n, 0) AS diff
FROM f FULL OUTER JOIN t ON f.tz = t.tz AND f.status = t.status"""
