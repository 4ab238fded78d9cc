"""Readers for the landed tables the jobs work on.

Every reader takes the folder holding the tables and reads Parquet, so
projections and filters reach the scan.  Each table is one Parquet file or
folder named after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_LOG_RECORDS = "raw_log_records"
LOG_FILE_LINES = "log_file_lines"
RESULT_RECORDS = "result_records"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_glob(data_dir: str, name: str) -> str:
    """A pattern that only the table's path matches: as a stream's source it may be a file or a folder."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def raw_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw topic as landed: topic, partition, offset, key, value, timestamp, batch_id."""
    return read_table(spark, data_dir, RAW_LOG_RECORDS)


def log_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access-log files as lines: file_name, byte_offset, line."""
    return read_table(spark, data_dir, LOG_FILE_LINES)


def result_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result topic as read by the consumer: topic, partition, offset, key, value, timestamp."""
    return read_table(spark, data_dir, RESULT_RECORDS)
