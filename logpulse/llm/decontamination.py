"""Removal of benchmark passages from training texts, with built-in Spark functions only.

A text's words are its runs of ASCII letters and digits and of non-ASCII characters, A-Z in lower
case. A window is `size` consecutive words of a benchmark item; a shorter item is one window. Every
occurrence of a window in a text is found.

An occurrence of a window of m words always covers a whole block of b = (m + 1) / 2 words, when the
text is cut into blocks of b words from its start. So the blocks' hashes are looked up in the broadcast
hash set of all runs of b words in the windows, and only around blocks that are found are the words
themselves compared with the windows.
"""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame, Window

from logpulse.functions.parsing import ascii_lower
from logpulse.llm.common import saved, small_or_shuffled
from logpulse.operators.requests import once_per_row

SIZE = 10
NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def plain_words(text: Column) -> Column:
    """The words in lower case, each followed by one space; null counts as empty."""
    return ascii_lower(F.ltrim(F.regexp_replace(F.concat(F.coalesce(text, F.lit("")), F.lit(" ")), NOT_WORD, " ")))


def blocks_of(words: Column, size: int) -> Column:
    """The words cut into blocks of size, the last one shorter."""
    return F.regexp_extract_all(words, F.lit(f"(?:[^ ]++ ){{1,{size}}}+"), F.lit(0))


def runs_of(words: Column, size: Column) -> Column:
    """All runs of size consecutive words of an array, each word followed by one space; none if it is shorter."""
    starts = F.when(F.size(words) >= size, F.sequence(F.lit(1), F.size(words) - size + 1)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda at: F.concat(F.array_join(F.slice(words, at, size), " "), F.lit(" ")))


def word_list(words: Column) -> Column:
    """The words of plain_words as an array."""
    return F.filter(F.split(words, " "), lambda word: word != "")


def benchmark_windows(benchmark: DataFrame, item_col: str, text_col: str, size: int) -> DataFrame:
    """(words, n_words, items): every distinct window with the sorted ids, as text, of the items that have it."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), word_list(plain_words(F.col(text_col))).alias("list")).filter("size(list) > 0")
    windows = items.select("item", F.least(F.size("list"), F.lit(size)).alias("n_words"), "list")
    windows = windows.select("item", "n_words", F.explode(runs_of(F.col("list"), F.col("n_words"))).alias("words"))
    return windows.groupBy("words", "n_words").agg(F.array_sort(F.collect_set("item")).alias("items"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
               item_text_col: str = "text", size: int = SIZE) -> DataFrame:
    """One row per document: the id, n_words, spans and items.

    spans holds, in order and without overlap, the runs (first, last) of words, from 0, that lie in an
    occurrence of a window; items holds the sorted ids, as text, of the benchmark items that such
    windows come from. Both are empty for clean documents. Null and empty texts have no words; null
    item ids don't appear in items, but their words count. Repeated rows give a row each, an empty
    table none, and an empty benchmark leaves every document clean.
    """
    windows = saved(benchmark_windows(benchmark, item_col, item_text_col, size))
    block = F.floor((F.col("n_words") + 1) / 2).cast("int")
    sizes = [r[0] for r in windows.select(block).distinct().sort(block).collect()]
    known = saved(windows.select("n_words", F.explode(runs_of(word_list(F.col("words")), block)).alias("run"))
                  .select(F.xxhash64("run").alias("known"), F.col("n_words").alias("length")).distinct())

    texts = once_per_row(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("_text")), "_words", plain_words(F.col("_text")))
    n_words = (F.length("_words") - F.length(F.replace("_words", F.lit(" "), F.lit("")))).cast("long")
    texts = texts.select(F.monotonically_increasing_id().alias("row"), "id", n_words.alias("n_words"), "_words")
    # The first element stands for the text itself, so that texts without a known block stay too.
    elements = [F.array(F.struct(F.lit(0).alias("block"), F.lit(0).alias("at"), *(F.lit(None).cast("string").alias(c) for c in ("before", "run", "after"))))]
    for size in sizes:
        texts = once_per_row(texts, f"_{size}", blocks_of(F.col("_words"), size))
        runs, count = F.col(f"_{size}"), F.size(f"_{size}")
        elements.append(F.arrays_zip(
            F.array_repeat(F.lit(size), count).alias("block"), F.slice(F.sequence(F.lit(0), count), F.lit(1), count).alias("at"),
            F.slice(F.concat(F.array(F.lit("")), runs), F.lit(1), count).alias("before"), runs.alias("run"),
            F.slice(F.concat(runs, F.array(F.lit(""))), F.lit(2), count).alias("after")))
    seen = texts.select("row", "id", "n_words", F.explode(F.concat(*elements)).alias("e")).select("row", "id", "n_words", "e.*")
    seen = saved(seen.join(small_or_shuffled(known), F.xxhash64("run") == F.col("known"), "left").filter("run is null or known is not null").drop("known"))

    # Around a known block, the runs of a window's length that cover it.
    lead = F.when(F.col("at") > 0, F.col("block")).otherwise(0)
    near = seen.filter("run is not null").select("row", "length", (F.col("at") * F.col("block") - lead).alias("from"), lead.alias("lead"), "block",
                                                 word_list(F.concat("before", "run", "after")).alias("near"))
    earliest = F.greatest(F.lit(0), F.col("lead") + F.col("block") - F.col("length"))
    latest = F.least(F.col("lead"), F.size("near") - F.col("length"))
    near = near.filter(earliest <= latest).select("*", F.explode(F.sequence(earliest, latest)).alias("skip"))
    run = F.concat(F.array_join(F.slice("near", F.col("skip") + 1, F.col("length")), " "), F.lit(" "))
    hits = near.select("row", (F.col("from") + F.col("skip")).alias("first"), (F.col("from") + F.col("skip") + F.col("length") - 1).alias("last"), run.alias("words"))
    hits = hits.join(small_or_shuffled(windows.select("words", "items")), "words")

    in_text = Window.partitionBy("row").orderBy("first", "last")
    reached = F.max("last").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    spans = hits.withColumn("new", F.coalesce((F.col("first") > reached).cast("int"), F.lit(1))).withColumn("span", F.sum("new").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
    spans = spans.groupBy("row", "span").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.flatten(F.collect_set("items")).alias("items"))
    leaks = spans.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("spans"),
                                     F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
    return seen.filter("run is null").select("row", "id", "n_words").join(leaks, "row", "left").select(
        F.col("id").alias(id_col), "n_words", F.coalesce("spans", F.array().cast("array<struct<first:int,last:int>>")).alias("spans"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def hit_words(spans: Column) -> Column:
    """Number of words in the spans of find_leaks."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, span: n + span["last"] - span["first"] + 1)


def remove_leaks(docs: DataFrame, benchmark: DataFrame, whole_documents: bool = False, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents without benchmark passages: texts lose the words of all spans, with the separators before them.

    With whole_documents, documents that hold any such passage are left out instead. Clean documents
    and all other columns stay unchanged. Takes the options of find_leaks.
    """
    key = F.struct(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text"))
    leaks = find_leaks(docs.select(key.alias("_leak"), F.col(text_col).alias("text")), benchmark, id_col="_leak", text_col="text", **options)
    leaks = small_or_shuffled(saved(leaks.filter("size(spans) > 0").select("_leak", F.col("spans").alias("_spans")).dropDuplicates(["_leak"])), limit=100_000)
    same = F.col("_leak.id").eqNullSafe(docs[id_col]) & (F.col("_leak.text") == F.xxhash64(docs[text_col]))
    if whole_documents:
        return docs.join(leaks, same, "left_anti")
    words = F.regexp_extract_all(text_col, F.lit(f"(?:{NOT_WORD})?+{WORD}"), F.lit(0))
    kept = F.filter(words, lambda _, at: ~F.exists("_spans", lambda span: at.between(span["first"], span["last"])))
    clean = F.concat(F.array_join(kept, ""), F.regexp_extract(text_col, f"(?:{NOT_WORD})?$", 0))
    return docs.join(leaks, same, "left").select(*(F.when(F.col("_spans").isNull(), docs[c]).otherwise(clean).alias(c) if c == text_col else docs[c] for c in docs.columns))
