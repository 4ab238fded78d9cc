"""The consumer's views of the result topic, maintained as a restartable stream.

Each micro-batch unpacks its messages and merges the entries into keyed
snapshots: per key the entry latest in message order (timestamp, partition,
offset, then list position) wins, whatever order the micro-batches bring
messages in.  Replaying a message leaves the snapshots unchanged, since
the same entry wins again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logpulse import schemas
from logpulse.operators import messages as M
from logpulse.plans.results import RESULT_VIEWS_CONSUMER_SQL, UNPACKED_CTE
from logpulse.session import new_subfolder
from logpulse.sources.tables import RESULT_RECORDS, table_glob
from logpulse.streaming.common import run_until_caught_up, table_stream
from logpulse.streaming.state import Snapshots

COUNTS_STATE = "tz string, status int, total bigint, timestamp timestamp, partition int, offset bigint, entry_pos int"
BOARD_STATE = "tz string, total bigint, timestamp timestamp, partition int, offset bigint, entry_pos int"


def merge_latest(previous: DataFrame, updates: DataFrame, key: list[str], order: Column) -> DataFrame:
    """Per key, the row with the greatest ``order`` among the previous state and the updates."""
    both = previous.unionByName(updates.select(*previous.columns))
    cols = [c for c in previous.columns if c not in key]
    best = both.groupBy(*key).agg(F.max_by(F.struct(*cols), order).alias("_b"))
    return best.select(*key, "_b.*")


def _counts_order() -> Column:
    return F.struct("timestamp", "partition", "offset", "entry_pos")


def _board_order() -> Column:
    # The latest message wins; within one message the first entry counts.
    return F.struct("timestamp", "partition", "offset", (-F.col("entry_pos")).alias("p"))


def board_view(board: DataFrame) -> DataFrame:
    """Board rows numbered by message, newest first, then by list position."""
    w = Window.orderBy(F.col("timestamp").desc(), F.col("partition").desc(), F.col("offset").desc(),
                       F.col("entry_pos"))
    return board.select(F.row_number().over(w).cast("bigint").alias("position"), "tz", "total", "partition",
                        "offset")


class ViewUpdater:
    """``foreachBatch`` handler folding result messages into the counts and board snapshots."""

    def __init__(self, spark: SparkSession, state_dir: str, topic: str = M.RESULT_TOPIC):
        self.topic = topic
        self.counts_state = Snapshots(spark, f"{state_dir}/counts", COUNTS_STATE)
        self.board_state = Snapshots(spark, f"{state_dir}/board", BOARD_STATE)

    def __call__(self, micro: DataFrame, epoch: int) -> None:
        entries = M.unpack(M.route(micro, self.topic)).persist()
        try:
            counts = merge_latest(self.counts_state.read(epoch - 1), entries.where(F.col("message_type") == M.COUNTS_TYPE),
                                  ["tz", "status"], _counts_order())
            board = merge_latest(self.board_state.read(epoch - 1), entries.where(F.col("message_type") == M.TOP_TYPE), ["tz"],
                                 _board_order())
            self.counts_state.write(counts, epoch)
            self.board_state.write(board, epoch)
        finally:
            entries.unpersist()

    def views(self) -> DataFrame:
        """Both views after the last micro-batch as one keyed table."""
        c = self.counts().select(F.lit("counts").alias("view"), "tz", "status", "total", F.lit(None).cast("bigint").alias("position"))
        b = board_view(self.board_state.read(self.board_state.last())).select(
            F.lit("top_503").alias("view"), "tz", F.lit(503).alias("status"), "total", "position")
        return c.unionByName(b)

    def counts(self) -> DataFrame:
        """The current totals table, with each key's update time."""
        counts = self.counts_state.read(self.counts_state.last())
        return counts.select("tz", "status", "total", F.col("timestamp").alias("updated_at"))


def _run(spark: SparkSession, data_dir: str, name: str, max_files: int | None = None) -> ViewUpdater:
    run = new_subfolder(spark, name)
    stream = table_stream(spark, table_glob(data_dir, RESULT_RECORDS), schemas.RESULT_RECORDS,
                          max_files_per_trigger=max_files)
    handler = ViewUpdater(spark, f"{run}/state")
    run_until_caught_up(stream, f"{run}/checkpoint", handler)
    return handler


def result_views_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both consumer views after streaming the whole result topic."""
    return _run(spark, data_dir, "result-views").views()


def latest_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The keyed table of current totals after merging every counts message of the result topic."""
    return _run(spark, data_dir, "latest-counts").counts()


RESULT_VIEWS_STREAM_SQL = RESULT_VIEWS_CONSUMER_SQL

LATEST_COUNTS_UPSERT_SQL = f"""WITH {UNPACKED_CTE}
SELECT tz, status, arg_max(total, ("timestamp", "partition", "offset", entry_pos)) AS total,
  max("timestamp") AS updated_at
FROM unpacked WHERE message_type = 'TimeZoneResponseCodeCounts' GROUP BY tz, status"""
