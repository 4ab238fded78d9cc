"""Reading access-log files as text, one row per line, numbered in file order.

Spark's text source splits on LF, CR and CR LF and keeps empty lines, but
gives no line positions.  A large file is read as several splits, and the
splits of one file need not land in partitions in file order, so each line
is tagged with its split's start offset (``_metadata.file_block_start``)
and an id that increases within the split; numbering then runs in
(file, split) chunks with ``operators.sequences.row_numbers``, never as one
window over a whole file.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logpulse.operators.sequences import row_numbers


def _placed(text: DataFrame) -> DataFrame:
    return text.select(F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("_block"),
                       F.col("value").alias("line"))


def number_text_lines(lines: DataFrame) -> DataFrame:
    """``file_name``, ``line_no`` from 1 per file and ``line`` of lines read here, in whole files."""
    raw = lines.withColumn("_pos", F.monotonically_increasing_id())
    numbered = row_numbers(raw, by=["file_name"], order=["_pos"], chunk="_block", out="line_no")
    return numbered.select("file_name", "line_no", "line")


def read_text_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Every line of the given log files: ``file_name``, ``line_no`` from 1 per file, ``line``."""
    return number_text_lines(_placed(spark.read.format("text").load([paths] if isinstance(paths, str) else list(paths))))


def watch_text_files(spark: SparkSession, folder: str, max_files_per_trigger: int) -> DataFrame:
    """A stream of the lines of log files that appear in ``folder`` or below it, each file whole and once.

    ``number_text_lines`` numbers the lines of a micro-batch.  Files must be
    moved into the folder when complete.
    """
    text = (spark.readStream.format("text").option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", str(max_files_per_trigger)).load(folder))
    return _placed(text)
