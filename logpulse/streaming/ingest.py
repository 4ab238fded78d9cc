"""Publishing log files to the raw topic as they arrive in a folder.

Files arrive as landed line tables (``file_name``, ``byte_offset``,
``line``), one Parquet file per log file.  Spark's file source picks up each
new file once and never splits one file across micro-batches, so every
micro-batch numbers the lines of whole files.  A micro-batch is one write to
the topic table, which a retry does not repeat, and optionally goes to Kafka
too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logpulse import schemas
from logpulse.plans.files import FILE_TO_TOPIC_INGEST_SQL, publish_lines, topic_records
from logpulse.sources.topic_table import TopicTable
from logpulse.sources.topics import write_kafka
from logpulse.streaming.common import run_until_caught_up, table_stream


class FilePublisher:
    """``foreachBatch`` handler publishing newly arrived files to the raw topic."""

    def __init__(self, topic: TopicTable, kafka_servers: str | None = None):
        self.topic = topic
        self.kafka_servers = kafka_servers

    def __call__(self, lines: DataFrame, epoch: int) -> None:
        publish_lines(topic_records(lines, self.topic.topic), self.topic, epoch)
        if self.kafka_servers:
            write_kafka(self.topic.written(epoch).select("key", "value", "topic"), self.kafka_servers)


def watch_folder(spark: SparkSession, folder: str, topic: TopicTable, checkpoint: str,
                 max_files_per_trigger: int | None = None, kafka_servers: str | None = None) -> None:
    """Publish every file in ``folder`` not yet published under this checkpoint, then stop."""
    lines = table_stream(spark, folder, schemas.LOG_FILE_LINES, None, max_files_per_trigger)
    run_until_caught_up(lines, checkpoint, FilePublisher(topic, kafka_servers))


FILE_FOLDER_WATCH_INGEST_SQL = FILE_TO_TOPIC_INGEST_SQL
