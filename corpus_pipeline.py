"""From raw documents to packed training sequences.

Documents of low quality and without a recognised language go, then exact copies, then all but one of
each group of near-duplicates; what is left is packed into training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logpulse.llm.common import tokenizer_file
from logpulse.llm.exact_dedup import drop_copies
from logpulse.llm.language import identify_language, train_language
from logpulse.llm.ngram_join import drop_near_duplicates
from logpulse.llm.packing import pack_documents
from logpulse.llm.quality import score_quality, train_quality
from logpulse.session import new_subfolder
from logpulse.sources.tables import read_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the labelled ones make look more good than bad."""
    weights = train_quality(docs, read_table(spark, sf_dir, "labels"))
    return score_quality(docs, weights).filter("score >= 0.5").select("row.*")


def keep_known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that read like a learned language, told from the others with a probability of one half or more."""
    return identify_language(docs, train_language(docs)).filter("score >= 0.5 and fits").select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_language),
    ("exact copies", drop_exact_copies),
    ("near-duplicates", drop_similar),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each stage's result is written and read again by the next."""
    docs, folder = read_table(spark, sf_dir, "documents"), new_subfolder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
