"""Exact duplicates by deterministic block naming.

Texts are cut into fixed-size blocks.  Equal blocks get the same integer name
and different blocks different names, by sorting them.  Then adjacent pairs of
names are sorted and named in turn, level by level, until one name stands for
each whole text.  Texts are equal if and only if their names are: no hash
decides, so there are no false matches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.stored import stored

#: Bytes in a block.
BLOCK = 4096
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def folded(text: str) -> Column:
    """The text with A-Z in lower case, and nothing else; null becomes empty.
    (``lower`` is the same on ASCII texts, and faster.)"""
    whole = F.coalesce(F.col(text), F.lit(""))
    return F.when(F.octet_length(whole) == F.length(whole), F.lower(whole)).otherwise(F.translate(whole, UPPER, UPPER.lower()))


def block_digest(block: Column, attempt: int) -> Column:
    return F.xxhash64(block, F.lit(attempt))


def _blocks(data: Column, make: Callable[[Column], Column]) -> Column:
    """``make`` of every block of the binary column; empty data is one block."""
    starts = F.sequence(F.lit(0), F.floor((F.greatest(F.octet_length(data), F.lit(1)) - 1) / BLOCK).cast("int"))
    return F.transform(starts, lambda k: make(F.substring(data, k * BLOCK + 1, F.lit(BLOCK))))


def _named(keys: DataFrame) -> DataFrame:
    """The distinct (left, right) with an integer ``name`` each, in sorted
    order.  Stored, so that the names stay the same for every reader."""
    ordered = keys.select("left", "right").distinct().repartitionByRange("left", "right").sortWithinPartitions("left", "right")
    return stored(ordered.withColumn("name", F.monotonically_increasing_id()), "names")


def text_names(docs: DataFrame, text: str = "text", digest: Callable[[Column, int], Column] = block_digest) -> DataFrame:
    """(doc_id, text_sha256, level, name) for every row: two texts are equal
    but for the case of A-Z if and only if they share level and name.

    Blocks are sorted by a 64-bit digest, and the first and last block of each
    digest are compared.  Should two different blocks ever meet under one
    digest, all blocks are digested anew with the next ``attempt``.  From
    there on the small digests stand for the blocks, so texts move once.
    """
    data = docs.select("doc_id", folded(text).alias("data"))
    data = data.select("doc_id", F.col("data").cast("binary").alias("data"))
    attempt = 0
    while True:
        blocks = data.select(F.explode(_blocks(F.col("data"), lambda b: b)).alias("block"))
        sorted_blocks = blocks.groupBy(digest(F.col("block"), attempt).alias("digest")).agg(
            F.min("block").alias("first"), F.max("block").alias("last")
        )
        if sorted_blocks.where("first <> last").isEmpty():
            break
        attempt += 1
    rows = stored(
        data.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.sha2("data", 256).alias("text_sha256"),
            _blocks(F.col("data"), lambda b: digest(b, attempt)).alias("digests"),
        ),
        "blocks",
    )
    # Level 0 names blocks, each level above names pairs of the one below.
    longest = rows.agg(F.max(F.size("digests"))).first()[0] or 0
    spread = rows.select("row", F.size("digests").alias("parts"), F.posexplode("digests").alias("place", "left"))
    spread = spread.withColumn("right", F.lit(-1).cast("long"))
    finished, level = None, 0
    while True:
        names = _named(spread)
        current = spread.join(names, ["left", "right"]).select("row", "parts", "place", "name")
        last_level = 2**level >= longest
        current = current if last_level else stored(current, "named")
        whole = current.where(f"parts <= {2**level}").select("row", F.lit(level).alias("level"), "name")
        finished = whole if finished is None else finished.unionByName(whole)
        if last_level:
            return rows.join(finished, "row").select("doc_id", "text_sha256", "level", "name")
        level += 1
        half = F.col("place") % 2
        spread = (
            current.where(f"parts > {2 ** (level - 1)}")
            .groupBy("row", "parts", F.floor(F.col("place") / 2).alias("place"))
            .agg(
                F.max(F.when(half == 0, F.col("name"))).alias("left"),
                F.coalesce(F.max(F.when(half == 1, F.col("name"))), F.lit(-1)).alias("right"),
            )
        )


def exact_duplicates(docs: DataFrame, text: str = "text") -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row.

    Texts are equal when identical after lower-casing A-Z; null is an empty
    text.  The row with the largest doc_id stays.  Rows that repeat both id
    and text all count in ``group_size`` and are all marked alike; null ids
    are kept only where their group has no other.
    """
    names = stored(text_names(docs, text), "texts")
    groups = names.groupBy("level", "name").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return names.join(groups, ["level", "name"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
