"""Declared schemas of the landed tables, so streams never infer them."""

from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

RAW_LOG_RECORDS = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("key", BinaryType()),
    StructField("value", StringType()),
    StructField("timestamp", TimestampType()),
    StructField("batch_id", LongType()),
])

LOG_FILE_LINES = StructType([
    StructField("file_name", StringType()),
    StructField("byte_offset", LongType()),
    StructField("line", StringType()),
])

RESULT_RECORDS = StructType([
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("key", StringType()),
    StructField("value", StringType()),
    StructField("timestamp", TimestampType()),
])
