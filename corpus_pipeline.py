"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.  ``sf_dir`` is
the data folder; its ``labels`` table teaches the quality classifier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm import exact_dedup, language_id, packing, quality, simhash
from logloom.llm.queries import tokenizer_file
from logloom.llm.stored import stored
from logloom.sources.tables import read_table

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents whose language can't be told: null texts and texts
    without a letter.  They are all it drops, also when no language is known
    to tell the others by."""
    docs = docs.select(*COLUMNS)
    model = language_id.train(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(docs, model, into="found")
    return found.where(F.col("found.lang_pred") != language_id.UNDETERMINED).select(*COLUMNS)


def keep_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are of good quality with a probability under 0.3."""
    docs = docs.select(*COLUMNS)
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality.score(docs, quality.train(docs, labels), into="found").where("found >= 0.3").select(*COLUMNS)


def _only(docs: DataFrame, kept: DataFrame, key: Column) -> DataFrame:
    """Rows of ``docs`` that ``kept`` (doc_id, key, copies) names by their id and
    by ``key`` of their text, so that ids may repeat.  Of rows that repeat both
    (``copies`` over 1), one."""
    kept = kept.select(F.col("doc_id").alias("kept_id"), F.col("key").alias("kept_key"), "copies")
    same = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (key == F.col("kept_key"))
    rows = docs.select(*COLUMNS).join(kept, same)
    repeated = rows.where("copies > 1").groupBy("kept_id", "kept_key").agg(F.min(F.struct(*COLUMNS)).alias("row"))
    return rows.where("copies = 1").select(*COLUMNS).unionByName(repeated.select("row.*"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the largest id of those with equal texts, also
    where ids repeat.  Null texts are equal to empty ones."""
    found = exact_dedup.exact_duplicates(docs).where("kept")
    kept = found.groupBy("doc_id", F.col("text_sha256").alias("key")).agg(F.count(F.lit(1)).alias("copies"))
    return _only(docs, kept, F.sha2(exact_dedup.folded("text").cast("binary"), 256))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of those that SimHash links; if
    several of them share that id, one."""
    found = simhash.near_duplicates(docs, shingle_words=3, radius=2)
    texts = found.groupBy("root", "doc_id", "text_hash").agg(F.count(F.lit(1)).alias("copies"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.col("text_hash").alias("key"), "copies"))
    return _only(docs, texts.groupBy("root").agg(first.alias("first")).select("first.*"), F.xxhash64("text"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs what is left into sequences of 1,024 tokens."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("language", identify_language),
    ("quality", keep_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
