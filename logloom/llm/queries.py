"""Named queries over a data folder: each takes (spark, data_dir), applies one
operator to the whole table it is meant for, and returns a DataFrame.

Tokenizer files are read from the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm import embedding_dedup, exact_dedup, language_id, language_model_scores, lexical_search, packing, phrases, piece_dropout, prefix_tokens, quality, simhash, toxicity
from logloom.llm.sampling import fold
from logloom.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def linked_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors whose cosine is 0.9 or more, by group."""
    return embedding_dedup.near_duplicates(read_table(spark, data_dir, "embeddings"), 0.9)


def varied_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """SentencePiece ids of every document under merge-dropout."""
    return piece_dropout.encode_documents(read_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents with equal texts, by group."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(fold("doc_id", 5) != 0).select("doc_id", F.col("toxic").alias("label"))
    scored = toxicity.score(docs.select("doc_id", "text"), toxicity.train(docs, labels), into="score")
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents in sequences of 1,024 tokens."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from four fifths of the labels."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(fold("doc_id", 5) != 0).select("doc_id", F.col("quality").alias("label"))
    scored = quality.score(docs.select("doc_id", "text"), quality.train(docs, labels), into="score")
    return scored.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    model = language_id.train(docs.where(fold("doc_id", 4) != 2))
    found = language_id.identify(docs.select("doc_id", "text"), model)
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "language.*")


def language_model_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the corpus's own n-grams predict each document."""
    return language_model_scores.score_documents(read_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents whose SimHash fingerprints differ in two bits or fewer, by
    group."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=3, radius=2)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether they are more than 1,024."""
    counted = prefix_tokens.prefix_tokens(read_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    n_tokens = prefix_tokens.tokens_of("prefix_tokens")
    return counted.select("doc_id", "n_bytes", n_tokens.alias("n_tokens"), (n_tokens > 1024).alias("over_limit"))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that rank highest for every benchmark item."""
    return lexical_search.ranked_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.collocations(read_table(spark, data_dir, "documents"), least=30, top=2000)
