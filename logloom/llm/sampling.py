"""Training and held-out rows, and bounded labelled samples for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Of longer texts, a sample takes passages that are this long together, which
#: bounds what it can weigh.
LONGEST_SAMPLE_TEXT = 50_000
#: Passages taken of a long text.
PASSAGES = 10


def fold(key: str | Column, folds: int) -> Column:
    """The row's fold: crc32 of the key's decimal text, modulo ``folds``."""
    key = F.col(key) if isinstance(key, str) else key
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def passages(text: str | Column) -> Column:
    """The text itself, or of a long one a passage from each tenth, at a place
    that the text's hash decides."""
    text = F.col(text) if isinstance(text, str) else text
    size = LONGEST_SAMPLE_TEXT // PASSAGES
    part = F.floor(F.length(text) / PASSAGES).cast("int")
    place = F.pmod(F.xxhash64(text), F.greatest(part - size, F.lit(0)) + 1).cast("int")
    taken = [F.substring(text, part * k + place + 1, F.lit(size)) for k in range(PASSAGES)]
    return F.when(F.length(text) <= LONGEST_SAMPLE_TEXT, text).otherwise(F.concat_ws(" ", *taken))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int) -> DataFrame:
    """Up to ``per_label`` texts of every label, as (label, text); of long
    texts, passages.

    ``labels`` is (doc_id, label); of the ids that have a text, those with the
    lowest hashes are picked, so the sample does not depend on partitioning.
    Of a label with many rows, only hashes low enough for about four times the
    sample are ranked, which keeps every label's group small.  Only the picked
    ids (a bounded number) are sent to the tasks that read the texts; rows that
    repeat an id give one text.
    """
    texts = docs.where("text != '' AND doc_id IS NOT NULL").select("doc_id", "text")
    known = labels.where("label IS NOT NULL").join(texts.select("doc_id"), "doc_id", "left_semi")
    known = known.select(F.col("doc_id").alias("picked_id"), "label")
    place = F.xxhash64("picked_id")
    near = F.lit(True)
    for row in known.groupBy("label").count().where(F.col("count") > 4 * per_label).collect():
        highest = int(2**64 * 4 * per_label / row["count"]) - 2**63
        near = near & ((F.col("label") != row["label"]) | (place <= highest))
    rank = F.row_number().over(Window.partitionBy("label").orderBy(place, "picked_id"))
    picked = known.where(near).distinct().withColumn("rank", rank).where(F.col("rank") <= per_label).select("picked_id", "label")
    found = texts.join(F.broadcast(picked), F.col("doc_id") == F.col("picked_id")).select("picked_id", "label", passages("text").alias("text"))
    return found.groupBy("picked_id", "label").agg(F.min("text").alias("text")).select("label", "text")
