"""The continuous log analysis: running totals per UTC offset and status, and the top 503 offsets.

Raw topic records stream in; every batch of the landing stream (its
``batch_id``) produces at most two changelog messages:

* ``TimeZoneResponseCodeCounts`` lists every (offset, status) of the batch
  with its running total over this and all earlier batches, ordered by
  offset then status, such as ``[(-0400+200,17), (-0400+503,2)]``;
* ``TopTimeZone503`` lists up to five of the batch's 503 keys with the
  highest running totals, highest first, ties by offset.

A batch without valid lines sends no counts message and a batch without a
503 sends no top message.  Records count once and in their own batch,
however late they arrive: when some belong to an earlier batch, the
messages from that batch on are sent again with the corrected totals, and
the last message of a batch and type holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logpulse import schemas
from logpulse.operators.changelog import added_totals, batch_messages, batch_totals
from logpulse.operators.counts import KEY
from logpulse.operators.messages import RESULT_TOPIC
from logpulse.operators.requests import DEFAULT_RAW_TOPIC, valid_rows
from logpulse.plans.sqlparts import RECORDS_CTE
from logpulse.session import new_subfolder
from logpulse.sources.tables import RAW_LOG_RECORDS, raw_log_records, table_glob
from logpulse.sources.topic_table import TopicTable, header, header_value
from logpulse.sources.topics import raw_records, read_kafka, write_kafka
from logpulse.streaming.common import run_until_caught_up, start_stream, table_stream
from logpulse.streaming.seen import RecordCounts
from logpulse.streaming.state import Snapshots

TOTALS_SCHEMA = "tz string, status int, total bigint"


class LogAnalysis:
    """The analysis as a ``foreachBatch`` handler that publishes its messages to ``results``.

    With ``batch_col=None`` (a live topic, whose records carry no landing
    batch) each micro-batch is one batch, numbered by its micro-batch id.
    Each message names its batch in the header ``batch_id``.  When
    ``kafka_servers`` is given, messages go to the result topic there too.
    """

    def __init__(self, spark: SparkSession, state_dir: str, results: TopicTable, batch_col: str | None = "batch_id",
                 kafka_servers: str | None = None, negative_zones_only: bool = False):
        self.results = results
        self.batch_col = batch_col
        self.kafka_servers = kafka_servers
        self.negative_zones_only = negative_zones_only
        self.counts = RecordCounts(spark, state_dir, "batch_id bigint, tz string, status int")
        self.totals = Snapshots(spark, f"{state_dir}/totals", TOTALS_SCHEMA)

    def __call__(self, micro: DataFrame, epoch: int) -> None:
        batch = F.col(self.batch_col) if self.batch_col else F.lit(epoch)
        new = self.counts.add(valid_rows(micro.withColumn("batch_id", batch.cast("bigint")), "batch_id", *KEY), epoch)
        self.totals.write(added_totals(self.totals.read(epoch - 1), new, KEY), epoch)

        # All counts of the batches from the earliest changed one on; none if nothing was new.
        first = new.agg(F.min("batch_id")).first()[0]
        changed = self.counts.summed(self.counts.after(epoch).where(F.col("batch_id") >= F.lit(first)))
        before = added_totals(self.totals.read(epoch), changed, KEY, sign=-1)
        messages = batch_messages(batch_totals(changed, before), negative_zones_only=self.negative_zones_only)
        self.results.append(messages.select(F.col("message_type").alias("key"), "value", "batch_id"), epoch, by=["key"],
                            order=["batch_id", "key"], headers=F.array(header("batch_id", F.col("batch_id"))))
        if self.kafka_servers:
            sent = self.results.written(epoch).orderBy("partition", "offset")
            write_kafka(sent.select("key", "value"), self.kafka_servers, self.results.topic)


def current_messages(results: TopicTable) -> DataFrame:
    """The message that holds for each batch and type: the last one sent."""
    sent = results.records().select(header_value("batch_id").cast("bigint").alias("batch_id"),
                                    F.col("key").cast("string").alias("message_type"), "value", "offset")
    return sent.groupBy("batch_id", "message_type").agg(F.max_by("value", "offset").alias("value"))


def result_topic(spark: SparkSession, folder: str) -> TopicTable:
    """The result topic in ``folder``: all messages of one type lie in one partition."""
    return TopicTable(spark, folder, RESULT_TOPIC, partitions=2)


def analyse_topic(spark: SparkSession, kafka_servers: str, folder: str, interval: str = "1 minute",
                  topic: str = DEFAULT_RAW_TOPIC) -> StreamingQuery:
    """Analyse a live topic every ``interval`` until the returned query is stopped.

    Messages go to the result topic.  Checkpoint, state and messages lie in
    ``folder``; starting again with the same folder resumes the run.
    """
    records = raw_records(read_kafka(spark, kafka_servers, subscribe_pattern=f"(?i){topic}", stream=True))
    handler = LogAnalysis(spark, f"{folder}/state", result_topic(spark, f"{folder}/results"), batch_col=None, kafka_servers=kafka_servers)
    return start_stream(records, f"{folder}/checkpoint", handler, interval)


def log_stream_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analysis over the landed raw topic as a stream and return the messages that hold at its end.

    Each call starts a fresh run with its checkpoint, state and result topic
    in a new folder below the session's shared checkpoint folder.
    """
    run = new_subfolder(spark, "log-stream-analysis")
    stream = table_stream(spark, table_glob(data_dir, RAW_LOG_RECORDS), schemas.RAW_LOG_RECORDS)
    results = result_topic(spark, f"{run}/results")
    run_until_caught_up(stream, f"{run}/checkpoint", LogAnalysis(spark, f"{run}/state", results))
    return current_messages(results)


_ENTRY = "'(' || tz || '+' || CAST(status AS VARCHAR) || ',' || CAST(total AS VARCHAR) || ')'"

LOG_STREAM_ANALYSIS_SQL = f"""WITH {RECORDS_CTE},
bc AS (SELECT batch_id, tz, status, count(*) AS n FROM valid GROUP BY ALL),
rt AS (SELECT batch_id, tz, status,
         CAST(sum(n) OVER (PARTITION BY tz, status ORDER BY batch_id) AS BIGINT) AS total FROM bc),
cm AS (SELECT batch_id, 'TimeZoneResponseCodeCounts' AS message_type,
         '[' || string_agg({_ENTRY}, ', ' ORDER BY tz, status) || ']' AS value FROM rt GROUP BY batch_id),
tk AS (SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY total DESC, tz) AS rank FROM rt WHERE status = 503),
tm AS (SELECT batch_id, 'TopTimeZone503' AS message_type,
         '[' || string_agg({_ENTRY}, ', ' ORDER BY rank) || ']' AS value FROM tk WHERE rank <= 5 GROUP BY batch_id)
SELECT * FROM cm UNION ALL SELECT * FROM tm"""


def continue_from_records(spark: SparkSession, data_dir: str, folder: str, restart_batch: int) -> TopicTable:
    """Count the batches from ``restart_batch`` on, after totals rebuilt from the stored records of all earlier ones.

    For a job whose checkpoint is lost.  No message is sent for the earlier
    batches.  Starting again with the same ``folder`` resumes this new run
    and does not rebuild.
    """
    analysis = LogAnalysis(spark, f"{folder}/state", result_topic(spark, f"{folder}/results"))
    if not analysis.totals.written(-1):
        earlier = raw_log_records(spark, data_dir).where(F.col("batch_id") < restart_batch)
        analysis.totals.write(valid_rows(earlier, *KEY).groupBy(*KEY).agg(F.count(F.lit(1)).alias("total")), -1)
    later = table_stream(spark, table_glob(data_dir, RAW_LOG_RECORDS), schemas.RAW_LOG_RECORDS).where(F.col("batch_id") >= restart_batch)
    run_until_caught_up(later, f"{folder}/checkpoint", analysis)
    return analysis.results


def restart_with_rebuilt_totals(spark: SparkSession, data_dir: str, restart_batch: int = 10080) -> DataFrame:
    """The messages of a counting job that restarts at ``restart_batch`` without its checkpoint."""
    return current_messages(continue_from_records(spark, data_dir, new_subfolder(spark, "rebuilt-analysis"), restart_batch))


RESTART_WITH_REBUILT_TOTALS_SQL = f"SELECT * FROM ({LOG_STREAM_ANALYSIS_SQL}) WHERE batch_id >= 10080"
