"""Sources and run helpers shared by the streaming jobs.

Jobs that keep their own state do it inside ``foreachBatch`` (see
``logpulse.streaming.state``): the state after micro-batch N follows from
that of N-1 and the batch.  A retried micro-batch overwrites the same
folders, and a restarted query resumes from the checkpointed source offsets
and the last state, so no batch is lost or applied twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

# Bounds a micro-batch when a large table is streamed from its start.
FILES_PER_TRIGGER = 1000


def table_stream(spark: SparkSession, folder: str, schema: StructType, file_glob: str | None = None,
                 max_files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """Stream the Parquet files of a landed table, as they appear in ``folder``.

    ``table_glob`` gives a source for a table that may also be a single file.

    ``file_glob`` restricts the files picked up (such as one table's file
    among several in the folder).  Files are taken oldest first.
    """
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def epoch_path(base: str, epoch: int) -> str:
    return f"{base}/epoch={epoch}"


def write_epoch(df: DataFrame, base: str, epoch: int) -> None:
    """Write one micro-batch's output; a retry of the same batch replaces it."""
    df.write.mode("overwrite").parquet(epoch_path(base, epoch))


def start_stream(stream_df: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
                 interval: str | None = None) -> StreamingQuery:
    """Run ``handler`` on micro-batches: every ``interval`` until stopped, or without one until caught up."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (stream_df.writeStream.option("checkpointLocation", checkpoint)
            .foreachBatch(handler).trigger(**trigger).start())


def run_until_caught_up(stream_df: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None]) -> None:
    """Process everything available now through ``handler`` in micro-batches, then stop."""
    start_stream(stream_df, checkpoint, handler).awaitTermination()
