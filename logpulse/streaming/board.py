"""A live board of the five UTC offsets with the most 503 responses.

Every micro-batch adds its new 503 responses to one running count per
offset, ranks those counts and writes the whole board.  A restart resumes
from the checkpoint and the last counts, and records are counted once
however late or often they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse import schemas
from logpulse.operators.changelog import added_totals
from logpulse.operators.ranking import top_k
from logpulse.operators.requests import valid_rows
from logpulse.plans.counts import TOP_503_OVERALL_SQL
from logpulse.session import new_subfolder
from logpulse.sources.tables import RAW_LOG_RECORDS, table_glob
from logpulse.streaming.common import run_until_caught_up, table_stream
from logpulse.streaming.seen import RecordCounts
from logpulse.streaming.state import Snapshots


class BoardWriter:
    """``foreachBatch`` handler for raw topic records, writing the top ``k`` after each micro-batch."""

    def __init__(self, spark: SparkSession, state_dir: str, board_dir: str, k: int = 5):
        self.k = k
        self.board = Snapshots(spark, board_dir, "rank bigint, tz string, total bigint")
        self.counts = RecordCounts(spark, state_dir, "tz string")
        self.totals = Snapshots(spark, f"{state_dir}/totals", "tz string, total bigint")

    def __call__(self, micro: DataFrame, epoch: int) -> None:
        failed = valid_rows(micro, "tz", "status").where(F.col("status") == 503)
        new = self.counts.add(failed, epoch)
        self.totals.write(added_totals(self.totals.read(epoch - 1), new, ["tz"]), epoch)
        totals = self.totals.read(epoch)
        board = top_k(totals, self.k, [F.col("total").desc(), F.col("tz")]).select("rank", "tz", "total")
        self.board.write(board, epoch)


def live_top_503_board(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The board after streaming the whole landed raw topic."""
    run = new_subfolder(spark, "live-top-503")
    stream = table_stream(spark, table_glob(data_dir, RAW_LOG_RECORDS), schemas.RAW_LOG_RECORDS)
    writer = BoardWriter(spark, f"{run}/state", f"{run}/board", k)
    run_until_caught_up(stream, f"{run}/checkpoint", writer)
    return writer.board.read(writer.board.last())


LIVE_TOP_503_BOARD_SQL = TOP_503_OVERALL_SQL
