"""Small helpers that the corpus operators share."""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterable

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame

from logpulse.session import shared_folder


def saved(df: DataFrame) -> DataFrame:
    """The same rows, computed once and kept in the session's shared checkpoint folder."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in folder, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def remainder_of_id(id_col: str, buckets: int) -> Column:
    """crc32 of the id written as text, modulo buckets: a fixed split that no feature depends on."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % buckets


def small_or_shuffled(rows: DataFrame, limit: int = 2_000_000) -> DataFrame:
    """Narrow saved rows to join with: marked for broadcast only if there are at most `limit` of them."""
    return F.broadcast(rows) if rows.count() <= limit else rows


def without_ids(docs: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """The documents whose id is not in the column id of ids, all columns unchanged."""
    dropped = small_or_shuffled(saved(ids.select(F.col("id").alias("_dropped_id")).filter("_dropped_id is not null").distinct()))
    return docs.join(dropped, docs[id_col] == dropped["_dropped_id"], "left_anti")


def add_frequent(held: Counter, values: Iterable, counts: Iterable[int], size: int) -> Counter:
    """Misra-Gries summary: held with the counted values added, cut to `size` values once it has twice as many.

    Its counts are too low by at most a share of 1 / size of everything added.
    """
    held.update(dict(zip(values, counts)))
    if len(held) > 2 * size:
        cut = sorted(held.values(), reverse=True)[size]
        held = Counter({value: n - cut for value, n in held.items() if n > cut})
    return held


def most_frequent(counts: DataFrame, size: int) -> list:
    """The first column's values with the highest sums of column n, at most size of them, ties in order."""
    value = counts.columns[0]
    totals = counts.groupBy(value).agg(F.sum("n").alias("n")).sort(F.desc("n"), value).limit(size)
    # Saved first, so that tasks send their candidates to another task and not to the driver.
    return [row[0] for row in saved(totals).collect()]
