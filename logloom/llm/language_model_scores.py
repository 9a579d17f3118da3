"""Stupid-backoff language-model scores against the corpus's own n-grams.

Documents are exploded into n-grams, counted in tables that are partitioned by
the n-gram's hash, joined to those counts and summed per document.  Rows of
these tables hold many n-grams each: a block of documents names every n-gram
once, in the order of the hashes, so that a partition's answer is a plain list
of counts in that order.  This moves far fewer bytes than a row for every word
would.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.stored import stored

#: What a word costs for each step down to a shorter n-gram.
BACKOFF = 0.4
#: Words in a block of documents, which a single longer text exceeds.
BLOCK = 500_000
#: N-grams, repeats included, that one partition of the counts is made for.
PARTITION = 4_000_000


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers in as few bytes each as the largest needs, its number
    first, then all highest bytes, which compress well, and so on."""
    width = max(1, (int(numbers.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + numbers.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - width :].T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    width = data[0]
    found = np.zeros(((len(data) - 1) // width, 8), np.uint8)
    found[:, 8 - width :] = np.frombuffer(data, np.uint8, offset=1).reshape(width, -1).T
    return found.view(">u8").ravel().astype(np.uint64)


def joined(before: np.ndarray, word: np.ndarray) -> np.ndarray:
    """64-bit hashes of the n-grams that ``word`` ends."""
    x = (before ^ (before >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + word
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def in_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (doc_id, words) gathered to blocks of about ``BLOCK`` words."""
    held, n_words = [], 0
    for batch in batches:
        sizes = batch.column("words").value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        ends = np.cumsum(sizes)
        cuts = [0, *(np.flatnonzero(np.diff(ends // BLOCK)) + 1), len(sizes)]
        for start, end in zip(cuts, cuts[1:]):
            if start == end:
                continue
            words = batch.column("words").slice(start, end - start).flatten().to_numpy().view(np.uint64)
            held.append((batch.column("doc_id").slice(start, end - start), sizes[start:end], words))
            n_words += len(words)
            if n_words >= BLOCK:
                yield block(held)
                held, n_words = [], 0
    if held:
        yield block(held)


def block(held: list[tuple[pa.Array, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """One row: the documents' ids and sizes, their different words, frequent
    ones first, and which of these stands at each place."""
    doc_ids, sizes, words = zip(*held)
    vocabulary, which, counts = np.unique(np.concatenate(words), return_inverse=True, return_counts=True)
    order = np.argsort(-counts)
    codes = np.argsort(order)[which]
    ids = pa.concat_arrays(doc_ids)
    row = {
        "doc_ids": pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
        "sizes": pa.array([packed(np.concatenate(sizes))]),
        "vocabulary": pa.array([packed(vocabulary[order])]),
        "codes": pa.array([packed(codes)]),
        "n_words": pa.array([len(codes)]),
    }
    return pa.RecordBatch.from_pydict(row)


class Grams:
    """The n-grams of up to ``order`` words in one block."""

    def __init__(self, row: dict[str, bytes], order: int):
        self.sizes = unpacked(row["sizes"]).astype(np.int64)
        words = unpacked(row["vocabulary"])[unpacked(row["codes"]).astype(np.int64)]
        place = np.arange(len(words)) - np.repeat(np.cumsum(self.sizes) - self.sizes, self.sizes)
        #: Where n-grams of one word, two words and so on end.
        self.ends, found, grams = [np.arange(len(words))], [words], words
        for n in range(2, order + 1):
            grams = np.concatenate([words[:1], joined(grams[:-1], words[1:])])
            self.ends.append(np.flatnonzero(place >= n - 1))
            found.append(grams[self.ends[-1]])
        self.all = np.concatenate(found)

    def values(self, seen: np.ndarray, total: int) -> np.ndarray:
        """Logarithm of every word's score, from how often each n-gram of
        ``all`` and each word at all was seen."""
        order = len(self.ends)
        by_length = np.split(seen.astype(np.float64), np.cumsum([len(e) for e in self.ends])[:-1])
        heads = by_length[0]
        values = np.log(np.where(heads > 1, heads - 1, 0.5) * BACKOFF ** (order - 1) / total)
        for n, (ends, counts) in enumerate(zip(self.ends[1:], by_length[1:]), 2):
            # An n-gram that occurs once is the very occurrence that scoring leaves out.
            known = counts > 1
            at = ends[known]
            values[at] = np.log((counts[known] - 1) / (heads[at - 1] - 1)) + (order - n) * math.log(BACKOFF)
            heads = np.zeros(len(values))
            heads[ends] = counts
        return values


def score_documents(docs: DataFrame, order: int = 2) -> DataFrame:
    """(doc_id, n_words, score) for every doc_id: the mean natural logarithm of
    its words' stupid-backoff scores under n-grams of up to ``order`` words.

    A word scores count(words before, word) / count(words before) for the
    longest n-gram known, times ``BACKOFF`` for every word that this is short of
    ``order``; the last resort is its share of all words.  Counts cover all
    documents but leave out the occurrence being scored; a word seen nowhere
    else counts as seen half a time.  N-grams are told apart by 64-bit hashes.

    Rows that repeat a doc_id are scored together, those without one too; null
    texts and texts without words have no words and a null score.  An empty
    table gives no rows, and other columns are ignored.  A text is read whole by
    one task, whose memory grows with the longest text.
    """
    words = F.filter(F.split(F.lower(F.coalesce("text", F.lit(""))), r"\s+"), lambda w: w != "")
    hashed = docs.select("doc_id", F.transform(words, lambda w: F.xxhash64(w)).alias("words"))
    layout = "doc_ids array<long>, sizes binary, vocabulary binary, codes binary, n_words long"
    blocks = stored(hashed.mapInArrow(in_blocks, layout).withColumn("block", F.monotonically_increasing_id()), "blocks")
    total = blocks.agg(F.sum("n_words")).first()[0] or 1
    bits = (total * order // PARTITION).bit_length()

    def by_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each block's different n-grams and how often it has them."""
        borders = np.array([k << (64 - bits) for k in range(1, 1 << bits)], np.uint64)
        for batch in batches:
            for at in range(len(batch)):
                row = batch.slice(at, 1).to_pylist()[0]
                grams, hits = np.unique(Grams(row, order).all, return_counts=True)
                cuts = [0, *np.searchsorted(grams, borders), len(grams)]
                parts = [(k, a, b) for k, (a, b) in enumerate(zip(cuts, cuts[1:])) if a < b]
                found = {
                    "part": pa.array([k for k, _, _ in parts], pa.int64()),
                    "block": pa.array([row["block"]] * len(parts), pa.int64()),
                    "grams": pa.array([packed(np.diff(grams[a:b], prepend=np.uint64(0))) for _, a, b in parts], pa.binary()),
                    "hits": pa.array([packed(hits[a:b]) for _, a, b in parts], pa.binary()),
                }
                yield pa.RecordBatch.from_pydict(found)

    def counted(part: pa.Table) -> pa.Table:
        """How often all blocks together have the n-grams that each one names."""
        grams = [np.cumsum(unpacked(g), dtype=np.uint64) for g in part.column("grams").to_pylist()]
        hits = np.concatenate([unpacked(h) for h in part.column("hits").to_pylist()])
        _, which = np.unique(np.concatenate(grams), return_inverse=True)
        seen = np.bincount(which, hits)[which].astype(np.uint64)
        answers = np.split(seen, np.cumsum([len(g) for g in grams])[:-1])
        return part.select(["part", "block"]).append_column("seen", pa.array([packed(a) for a in answers], pa.binary()))

    def summed(documents: pa.Table, answers: pa.Table) -> pa.Table:
        """What the words of each of a block's documents score together."""
        row = documents.to_pylist()[0]
        grams = Grams(row, order)
        _, which = np.unique(grams.all, return_inverse=True)
        lists = answers.sort_by("part").column("seen").to_pylist()
        seen = np.concatenate([unpacked(a) for a in lists])[which] if lists else which
        at = np.repeat(np.arange(len(grams.sizes)), grams.sizes)
        sums = np.bincount(at, grams.values(seen, total), len(grams.sizes)).astype(np.float64)
        return pa.table({"doc_id": pa.array(row["doc_ids"], pa.int64()), "n_words": grams.sizes, "total": sums})

    named = blocks.select("block", "sizes", "vocabulary", "codes").mapInArrow(by_partition, "part long, block long, grams binary, hits binary")
    answers = named.groupBy("part").applyInArrow(counted, "part long, block long, seen binary")
    scored = blocks.drop("n_words").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(summed, "doc_id long, n_words long, total double")
    n_words = F.sum("n_words")
    return scored.groupBy("doc_id").agg(n_words.alias("n_words"), F.when(n_words > 0, F.sum("total") / n_words).alias("score"))
