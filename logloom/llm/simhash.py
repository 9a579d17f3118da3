"""SimHash near-duplicates by bit-sliced comparison.

A text's fingerprint has a bit for each of the 64 positions that are set in
over half of its shingles' hashes.  Two texts are near-duplicates when their
fingerprints differ in at most ``radius`` bits; groups are whatever such links
connect.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.components import component_roots, smallest_linked
from logloom.llm.stored import stored

#: Bytes of text split into words at a time.
BLOCK = 1 << 20
#: Fingerprints of a bucket that one task compares with as many others.
TILE = 512
#: Rows compared with each other at once.
ROWS = 1024


def word_blocks(text: str, overlap: int) -> Iterator[list[bytes]]:
    """Words of the text with A-Z in lower case, in lists of bounded size; each
    list begins with the last ``overlap`` words before it."""
    data, start, words = text.encode("utf-8", "replace").lower(), 0, []
    while start < len(data):
        end = start + BLOCK
        if end < len(data):
            space = data.rfind(b" ", start + 1, end)
            end = space if space > 0 else len(data)
        words = words[len(words) - overlap :] if len(words) > overlap else words
        words = words + data[start:end].split()
        yield words
        start = end


def fingerprint(text: str | None, size: int = 3) -> int:
    """64-bit SimHash over ``size``-word shingles, repeats included, as a
    signed number.  A text of fewer words is one shingle; without words it is
    zero."""
    digest, ones, total, words = xxhash.xxh64_digest, np.zeros(64, np.int64), 0, []
    for words in word_blocks(text or "", size - 1):
        hashes = b"".join([digest(b" ".join(s), 42) for s in zip(*(words[k:] for k in range(size)))])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        ones, total = ones + bits.sum(axis=0, dtype=np.int64), total + len(bits)
    if not total and words:
        ones, total = np.unpackbits(np.frombuffer(digest(b" ".join(words), 42), np.uint8)).astype(np.int64), 1
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, text_hash, fingerprint), all long, for every row of ``docs``.
    ``text_hash`` tells apart rows that repeat a doc_id with different texts."""

    @F.pandas_udf("long")
    def simhash(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), simhash("text").alias("fingerprint"))


def close_pairs(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions i < j of fingerprints at most ``radius`` bits apart.

    Bit planes lie vertically: word w of plane p holds bit p of 64
    fingerprints.  A row's differences to all others are added plane by plane
    into carry-save counters, 64 distances per word, and rows whose distances
    all exceed the radius are abandoned.
    """
    size, wide = len(prints), -(-len(prints) // 64) * 64
    bits = np.ascontiguousarray(np.unpackbits(prints.astype(">i8").view(np.uint8).reshape(size, 8), axis=1).T)
    planes = np.packbits(np.pad(bits, ((0, 0), (0, wide - size))), axis=1).view(np.uint64)
    # A pair counts once, so everything up to the diagonal starts as too far.
    far = np.packbits(np.pad(np.tri(size, dtype=bool), ((0, 0), (0, wide - size)), constant_values=True), axis=1).view(np.uint64)
    flips = np.where(bits > 0, ~np.uint64(0), np.uint64(0))
    limit = [bool((radius + 1) >> k & 1) for k in range((radius + 1).bit_length())]
    rows, counters = np.arange(size), [np.zeros_like(far) for _ in limit]
    for p in range(64):
        carry = planes[p] ^ flips[p, rows][:, None]
        for k, counter in enumerate(counters):
            counters[k], carry = counter ^ carry, counter & carry
        hit = counters[0] if limit[0] else ~counters[0]
        for counter, one in zip(counters[1:], limit[1:]):
            hit = hit & (counter if one else ~counter)
        far = far | hit
        if p % 8 == 7:
            alive = (far != ~np.uint64(0)).any(axis=1)
            if not alive.all():
                rows, far, counters = rows[alive], far[alive], [c[alive] for c in counters]
                if not len(rows):
                    break
    near = np.unpackbits(~far.view(np.uint8), axis=1).reshape(len(rows), wide) if len(rows) else np.zeros((0, wide), np.uint8)
    i, j = np.nonzero(near)
    return rows[i], j


def links(prints: DataFrame, radius: int = 2) -> DataFrame:
    """(a, b): links that connect the distinct ``fingerprint`` values wherever
    a chain of pairs at most ``radius`` bits apart does.

    The 64 bits are cut into ``radius + 2`` bands.  Close fingerprints agree
    in two bands at least, so only those that share a pair of bands meet.
    Buckets beyond ``TILE`` fingerprints are cut into parts, and each pair of
    parts is a task's work of its own.
    """
    edges = np.linspace(0, 64, radius + 3).astype(int)
    bands = [sum(1 << k for k in range(a, b)) for a, b in zip(edges, edges[1:])]
    masks = [a | b for a, b in combinations(bands, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keyed = prints.select("fingerprint", F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m)) for m in signed])).alias("band", "key"))
    sizes = keyed.groupBy("band", "key").count().where("count > 1")
    parts = sizes.select("band", "key", F.ceil(F.col("count") / TILE).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    tiles = (
        keyed.join(parts, ["band", "key"])
        .withColumn("part", part)
        .withColumn("other", others)
        .select("band", "key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "fingerprint")
    )
    place = ["band", "key", "low", "high"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Compares runs of whole tiles; any close pair is a link, whichever
        tiles it comes from."""

        def linked(rows: pd.DataFrame) -> pd.DataFrame:
            values = np.unique(rows["fingerprint"].to_numpy())
            root = smallest_linked(*close_pairs(values, radius), len(values))
            moved = root != np.arange(len(root))
            return pd.DataFrame({"a": values[root[moved]], "b": values[moved]})

        waiting = None
        for batch in batches:
            waiting = batch if waiting is None else pd.concat([waiting, batch], ignore_index=True)
            keys = waiting[place].to_numpy()
            starts = np.concatenate([[0], 1 + np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1))])
            done = 0
            for start in starts:
                if start - done >= ROWS:
                    yield linked(waiting[done:start])
                    done = start
            waiting = waiting[done:]
        if waiting is not None and len(waiting):
            yield linked(waiting)

    return tiles.repartition(*place).sortWithinPartitions(*place).mapInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id, text_hash, root) for every row of
    ``docs``.  Rows are linked if and only if they share ``root``.

    ``component_id`` is the smallest doc_id that links reach, the document's
    own included.  Equal fingerprints are links, and documents without words
    (null texts too) share fingerprint zero.  Null ids come back as they are
    and name a group only if it has no other id.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    roots = component_roots(links(distinct, radius))
    named = distinct.join(roots, distinct.fingerprint == roots.id, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    named = stored(named, "fingerprints")
    groups = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return prints.join(named.join(groups, "root").select("fingerprint", "component_id", "root"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id", "text_hash", "root"
    )
