"""Message-topic records: decoding, encoding and the Kafka connector.

A topic record has Spark's Kafka column layout (``key`` and ``value`` as
bytes or text, ``topic``, ``partition``, ``offset``, ``timestamp``).  The
column logic here works the same on a live topic read with the ``kafka``
format and on a topic landed as a table, so jobs can be tested on tables
and run against brokers unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_LINE_NUMBER = 2**31 - 1


def key_to_seq(key: Column) -> Column:
    """A 4-byte big-endian signed integer key as a long; null for a null key or another length."""
    unsigned = F.conv(F.hex(key), 16, 10).cast("bigint")
    signed = F.when(unsigned >= 2**31, unsigned - 2**32).otherwise(unsigned)
    return F.when(F.octet_length(key) == 4, signed)


def seq_to_key_hex(seq: Column) -> Column:
    """A line number as 8 upper-case hexadecimal digits, the 4-byte big-endian key it is sent with."""
    return F.lpad(F.hex(seq), 8, "0")


def seq_to_key(seq: Column) -> Column:
    """A line number as a 4-byte big-endian binary key."""
    return F.unhex(seq_to_key_hex(seq))


def decode_raw_records(records: DataFrame) -> DataFrame:
    """Add ``seq`` (the decoded line number) and ``line`` (the value as text)."""
    return records.withColumn("seq", key_to_seq(F.col("key"))).withColumn(
        "line", F.col("value").cast("string"))


def raw_records(kafka_df: DataFrame) -> DataFrame:
    """Kafka source rows in the landed raw-topic layout: binary key, text value."""
    return kafka_df.select("topic", "partition", "offset", "key", F.col("value").cast("string").alias("value"),
                           "timestamp")


def read_kafka(spark: SparkSession, bootstrap_servers: str, *, subscribe: str | None = None,
               subscribe_pattern: str | None = None, starting_offsets: str = "earliest",
               stream: bool = False, options: dict[str, str] | None = None) -> DataFrame:
    """Read topics from Kafka brokers (needs the spark-sql-kafka package on the classpath).

    ``subscribe_pattern`` is a Java regular expression; prefix it with
    ``(?i)`` to match topic names ignoring case.
    """
    reader = spark.readStream if stream else spark.read
    reader = reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    if subscribe_pattern is not None:
        reader = reader.option("subscribePattern", subscribe_pattern)
    else:
        reader = reader.option("subscribe", subscribe)
    reader = reader.option("startingOffsets", starting_offsets)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def write_kafka(df: DataFrame, bootstrap_servers: str, topic: str | None = None,
                options: dict[str, str] | None = None) -> None:
    """Write ``key``/``value`` (and optionally ``topic``) columns to Kafka brokers."""
    w = df.write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    if topic is not None:
        w = w.option("topic", topic)
    for k, v in (options or {}).items():
        w = w.option(k, v)
    w.save()
