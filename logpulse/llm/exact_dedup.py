"""Exact de-duplication of texts that stays even when one text fills a large part of the corpus.

Texts are compared by the SHA-256 digest of their text with white-space runs made one space. A
Misra-Gries summary of every partition finds the digests that may be frequent; their exact counts
and smallest ids are few enough to broadcast, so copies of frequent texts are decided where they
are read. Only the remaining rows are shuffled by digest.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, Window

from logpulse.llm.common import saved

COUNTERS = 1000


def text_digest(text: Column) -> Column:
    """SHA-256 (binary) of the text with each run of ASCII white space as one space; null counts as empty."""
    plain = F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return F.unhex(F.sha2(plain.cast("binary"), 256))


def _summary(counters: int):
    """Per partition, at most `counters` values whose counts are too low by at most rows / (counters + 1)."""

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            counts = pc.value_counts(batch.column(0))
            held.update(dict(zip(counts.field(0).to_pylist(), counts.field(1).to_pylist())))
            if len(held) > counters:
                cut = sorted(held.values(), reverse=True)[counters]
                held = Counter({value: n - cut for value, n in held.items() if n > cut})
        yield pa.RecordBatch.from_pydict({"digest": pa.array(held.keys(), pa.binary()), "n": pa.array(held.values(), pa.int64())})

    return summarize


def frequent_digests(rows: DataFrame, counters: int = COUNTERS) -> DataFrame:
    """Digests in more than 2 / (counters + 1) of the rows, with exact group_size and keep_id.

    The summaries' counts add up to at most the number of rows and only digests above
    rows / (counters + 1) pass, so there are never more than `counters` of them.
    """
    total = rows.count()
    few = (rows.select("digest").mapInArrow(_summary(counters), "digest binary, n long")
           .groupBy("digest").agg(F.sum("n").alias("n")).filter(F.col("n") > total / (counters + 1)).select("digest"))
    return (rows.join(F.broadcast(few), "digest").groupBy("digest")
            .agg(F.count("*").alias("frequent_size"), F.min("id").alias("frequent_id"))
            .filter(F.col("frequent_size") > max(1, 2 * total / (counters + 1))))


def find_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", counters: int = COUNTERS) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the smallest id is kept; ids that are null come last, and of rows
    with the same text and id exactly one is kept. Null and empty texts are equal. An empty table
    gives no rows.
    """
    rows = saved(docs.select(F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest")))
    frequent = saved(frequent_digests(rows, counters))
    marked = rows.join(F.broadcast(frequent), "digest", "left")
    copy = F.col("frequent_size").isNotNull() & ~F.col("id").eqNullSafe(F.col("frequent_id"))
    same_text = Window.partitionBy("digest")
    shuffled = (marked.filter(~copy)
                .withColumn("place", F.row_number().over(same_text.orderBy(F.col("id").asc_nulls_last())))
                .withColumn("rows", F.count("*").over(same_text))
                .withColumn("first", F.min("id").over(same_text)))
    columns = lambda keep, size, kept: [F.col("id").alias(id_col), keep.alias("keep_id"), size.alias("group_size"),
                                        kept.alias("kept"), F.lower(F.hex("digest")).alias("text_sha256")]
    return (shuffled.select(*columns(F.col("first"), F.coalesce("frequent_size", "rows"), F.col("place") == 1))
            .unionAll(marked.filter(copy).select(*columns(F.col("frequent_id"), F.col("frequent_size"), F.lit(False)))))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", counters: int = COUNTERS) -> DataFrame:
    """The documents without later copies of a text, all columns unchanged.

    Which row stays is as in find_copies. Copies of frequent texts are dropped before the shuffle.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), text_digest(F.col(text_col)).alias("digest"))
    frequent = saved(frequent_digests(saved(rows.select("id", "digest")), counters))
    left = (rows.join(F.broadcast(frequent), "digest", "left")
            .filter(F.col("frequent_size").isNull() | F.col("id").eqNullSafe(F.col("frequent_id"))))
    order = Window.partitionBy("digest").orderBy(F.col("id").asc_nulls_last())
    return left.withColumn("place", F.row_number().over(order)).filter("place = 1").select("row.*")
