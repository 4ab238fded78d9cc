"""State that grows by one part per micro-batch, merged so that its files stay few.

Parts are merged like the digits of a number: ten single parts become one
part of ten micro-batches, ten of those one of a hundred, and so on.  Which
parts hold the state after a micro-batch follows from its number alone, so
a restart needs no list of them.  Micro-batch 1,000 reads and writes about
as many files as micro-batch 10.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from logpulse.session import folder_names, path_exists, remove_folder

BASE = 10


def live_parts(epoch: int, base: int = BASE) -> list[tuple[int, int]]:
    """(first, last) micro-batch of every part that holds the state after micro-batch ``epoch``."""
    parts, end, size = [], epoch + 1, 1
    while end:
        while end % (size * base):
            parts.append((end - size, end - 1))
            end -= size
        size *= base
    return parts[::-1]


class MergedState:
    """Rows kept below ``folder``; ``merge`` reduces the rows of several parts to those of one."""

    def __init__(self, spark: SparkSession, folder: str, schema: str, merge: Callable[[DataFrame], DataFrame], base: int = BASE):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.merge = merge
        self.base = base
        self.made: set[tuple[int, int]] = set()

    def _path(self, part: tuple[int, int]) -> str:
        return f"{self.folder}/{part[0]}-{part[1]}"

    def _read(self, parts: list[tuple[int, int]]) -> DataFrame:
        if not parts:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*map(self._path, parts))

    def _write(self, rows: DataFrame, part: tuple[int, int]) -> None:
        rows.write.mode("overwrite").parquet(self._path(part))
        self.made.add(part)

    def part(self, epoch: int) -> DataFrame:
        """What micro-batch ``epoch`` added, until the next one has begun."""
        return self._read([(epoch, epoch)])

    def after(self, epoch: int) -> DataFrame:
        """All rows added up to micro-batch ``epoch``; rows of different parts may share a key."""
        return self._read(live_parts(epoch, self.base))

    def add(self, rows: DataFrame, epoch: int) -> None:
        """Keep the rows of a micro-batch; one that is tried again replaces what it wrote before.

        Parts are removed once the micro-batch after the one that merged them
        begins, as only then no restart can need them.  What an earlier run
        left behind is not touched.
        """
        needed = {*live_parts(epoch - 1, self.base), (epoch, epoch)}
        for part in sorted(self.made - needed):
            remove_folder(self.spark, self._path(part))
            self.made.discard(part)
        self._write(rows, (epoch, epoch))
        size = self.base
        while (epoch + 1) % size == 0:
            step = size // self.base
            smaller = [(at, at + step - 1) for at in range(epoch + 1 - size, epoch + 1, step)]
            self._write(self.merge(self._read(smaller)), (epoch + 1 - size, epoch))
            size *= self.base


class Snapshots:
    """A small state written whole by every micro-batch; only what a restart may need is kept."""

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.made: set[int] = set()

    def read(self, epoch: int) -> DataFrame:
        """The state after micro-batch ``epoch``; before the first it is empty or what was written as -1."""
        if epoch < 0 and not self.written(epoch):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.folder}/{epoch}")

    def written(self, epoch: int) -> bool:
        return path_exists(self.spark, f"{self.folder}/{epoch}/_SUCCESS")

    def last(self) -> int:
        """The latest micro-batch that wrote the state, -1 before the first."""
        return max((int(name) for name in folder_names(self.spark, self.folder) if name.isdigit()), default=-1)

    def write(self, rows: DataFrame, epoch: int) -> None:
        for old in sorted(e for e in self.made if e < epoch - 1):
            remove_folder(self.spark, f"{self.folder}/{old}")
            self.made.discard(old)
        rows.coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/{epoch}")
        self.made.add(epoch)
