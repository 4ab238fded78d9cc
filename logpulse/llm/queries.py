"""The corpus operators applied to whole tables: functions of (spark, data_dir)."""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession

from logpulse.llm.byte_bpe import encode_texts
from logpulse.llm.chat import canonical_turns, conversation_digests, format_turns
from logpulse.llm.common import remainder_of_id, tokenizer_file
from logpulse.llm.decontamination import find_leaks, hit_words
from logpulse.llm.embedding_links import link_vectors
from logpulse.llm.exact_dedup import find_copies
from logpulse.llm.language import identify_language, train_language
from logpulse.llm.ngram_join import near_duplicates
from logpulse.llm.packing import pack_documents
from logpulse.llm.piece_counts import count_tokens, sentencepiece_vocabulary
from logpulse.llm.quality import score_quality, train_quality
from logpulse.llm.resampling import resample
from logpulse.llm.token_files import describe_documents, write_token_files
from logpulse.session import new_subfolder
from logpulse.sources.tables import read_table

# Of the ids' crc32 modulo so many buckets, one remainder is held out from learning.
QUALITY_FOLDS, QUALITY_HELD_OUT = 3, 1
LANGUAGE_FOLDS, LANGUAGE_HELD_OUT = 4, 2


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and read them back: per conversation its turns, loss text and length."""
    return conversation_digests(format_turns(canonical_turns(conversations, "conv_id")))


def word_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words, word-piece tokens and unknown words of every document."""
    return count_tokens(read_table(spark, data_dir, "documents"), sentencepiece_vocabulary(tokenizer_file("piece_bpe_32k.model")))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the equal document that stays and the size of its group."""
    return find_copies(read_table(spark, data_dir, "documents"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in a training sequence of at most 2048 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def byte_bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document; per document the number of ids and digests of ids and decoded bytes."""
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    coded = encode_texts(read_table(spark, data_dir, "documents"), ranks, decoded=True)
    return coded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("bytes", 256).alias("decoded_sha256"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learned without the held-out third."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").filter(remainder_of_id("doc_id", QUALITY_FOLDS) != QUALITY_HELD_OUT)
    scored = score_quality(docs.select("doc_id", "text"), train_quality(docs, labels))
    return scored.select("row.doc_id", (remainder_of_id("row.doc_id", QUALITY_FOLDS) == QUALITY_HELD_OUT).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the component of near-duplicates it belongs to."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding with its number of near-duplicates and their component."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned without the held-out quarter."""
    docs = read_table(spark, data_dir, "documents")
    held_out = remainder_of_id("doc_id", LANGUAGE_FOLDS) == LANGUAGE_HELD_OUT
    found = identify_language(docs.select("doc_id", "text"), train_language(docs.filter(~held_out)))
    return found.select("row.doc_id", (remainder_of_id("row.doc_id", LANGUAGE_FOLDS) == LANGUAGE_HELD_OUT).alias("held_out"), "lang_pred", "score")


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every document's token ids to new files and describe what the files hold."""
    folder = new_subfolder(spark, "token-files")
    write_token_files(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), folder, end_id=2)
    return describe_documents(spark, folder)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its words that lie in benchmark passages, and the items that these come from."""
    leaks = find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    hit = hit_words(F.col("spans"))
    return leaks.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated"))


def target_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its weight for resembling the benchmark texts, and its rank if it is drawn."""
    drawn = resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
