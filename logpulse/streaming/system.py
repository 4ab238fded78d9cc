"""The whole system in one run: from a folder of text logs to current views.

At every interval the log files that are new in the folder are published to
the raw topic, their records counted as one batch, the messages published to
the result topic, and both result views brought up to date.  One checkpoint
covers all steps.  Each step is numbered by the micro-batch and can be
repeated without effect, so a run that is stopped anywhere goes on where it
was, and no line is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from logpulse.operators.requests import DEFAULT_RAW_TOPIC
from logpulse.plans.files import publish_lines, records_from_numbered
from logpulse.sources.files import number_text_lines, watch_text_files
from logpulse.sources.topic_table import TopicTable
from logpulse.streaming.analysis import LogAnalysis, result_topic
from logpulse.streaming.common import FILES_PER_TRIGGER, start_stream
from logpulse.streaming.views import ViewUpdater


class FileAnalysis:
    """``foreachBatch`` handler for text lines; topics, state and views lie in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str, partitions: int = 8):
        self.topic = TopicTable(spark, f"{folder}/raw-topic", DEFAULT_RAW_TOPIC, partitions)
        self.results = result_topic(spark, f"{folder}/result-topic")
        self.analysis = LogAnalysis(spark, f"{folder}/state", self.results, batch_col=None)
        self.views = ViewUpdater(spark, f"{folder}/views")

    def __call__(self, lines: DataFrame, epoch: int) -> None:
        publish_lines(records_from_numbered(number_text_lines(lines), self.topic.topic), self.topic, epoch)
        self.analysis(self.topic.written(epoch), epoch)
        self.views(self.results.written(epoch), epoch)


def analyse_folder(spark: SparkSession, logs: str, folder: str, interval: str | None = "300 milliseconds",
                   max_files_per_trigger: int = FILES_PER_TRIGGER) -> tuple[StreamingQuery, FileAnalysis]:
    """Analyse the log files in ``logs`` every ``interval`` until the query is stopped.

    Without an interval the run ends when all files are counted.  Starting
    again with the same ``folder`` resumes the run.
    """
    handler = FileAnalysis(spark, folder)
    return start_stream(watch_text_files(spark, logs, max_files_per_trigger), f"{folder}/checkpoint", handler, interval), handler
