"""Phrases of up to four words that belong together, found in two passes.

The first pass looks for every n-gram that occurs often enough.  Batches of
texts count their n-grams by hash; the counts of one range of hashes meet in a
Misra-Gries summary, which holds more n-grams than could be frequent there, so
none of those is lost, however many others there are.  What the summaries keep
marks bits of a filter of bounded size.  The second pass counts the n-grams
that the filter lets through, as texts, exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.stored import stored

#: Words in the longest phrase.
LONGEST = 4
#: Bytes of text whose n-grams a task counts together.
BATCH = 2_000_000
#: Bytes of text for each range of hashes (as a power of two).
RANGE_BITS = 21
#: Bits of the filter at most (as a power of two).  With more frequent n-grams
#: than that it lets more of the others through, which costs time only.
FILTER_BITS = 30
#: Bits in one row of the filter (as a power of two), as in Spark's bitmaps.
ROW_BITS = 15
#: Groups in which each language's phrases are ranked first.
GROUPS = 64

BREAK = b"\n"
#: A-Z in lower case, a line feed for what ends a piece, a space between words.
FOLD = bytes(b + 32 if 65 <= b < 91 else 10 if b in b".,;:!?\n\v\f\r" else 32 if b == 9 else b for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    """Words in order, with ``BREAK`` between pieces and at the end."""
    folded = (text or "").encode("utf-8", "replace").translate(FOLD).replace(b"\n", b" \n ")
    return [*filter(None, folded.split(b" ")), BREAK]


def mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """A 64-bit hash of two."""
    x = (a ^ (a >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + b
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Batch:
    """The words of some texts in a row, as numbers."""

    def __init__(self, words: list[bytes], lengths: list[int], langs: list[str]) -> None:
        """``words`` of texts of these ``lengths`` and ``langs``."""
        self.codes, names = pd.factorize(np.array(words, dtype=object))
        self.codes, self.names = self.codes.astype(np.int32), names
        self.langs, self.lang_names = pd.factorize(np.array(langs, dtype=object))
        self.lang_at = np.repeat(self.langs.astype(np.int32), lengths)
        self.is_word = self.codes != self.codes[-1]
        self.word_hashes, self.lang_hashes = (pd.util.hash_array(x.astype(object), categorize=False) for x in (names, self.lang_names))

    def ngrams(self, wanted: Callable[[np.ndarray], np.ndarray]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """For phrases of one word, two and so on: (words, where one first ends,
        its hash, how often it occurs) of each that is ``wanted`` by its hash and
        has only wanted parts, in the order in which they first occur.  Phrases of
        different languages differ."""
        size = len(self.codes)
        before, hashed = self.lang_at.astype(np.int64), self.lang_hashes[self.lang_at]
        ends = np.flatnonzero(self.is_word)
        for n in range(1, LONGEST + 1):
            last = self.codes[ends]
            context = ends if n == 1 else ends - 1
            # Numbers are dealt in order, so an n-gram occurs first where the highest so far rises.
            which = pd.factorize(before[context] * size + last)[0]
            first, counts = np.flatnonzero(np.diff(np.maximum.accumulate(which), prepend=-1)), np.bincount(which)
            hashes = mixed(hashed[context[first]], self.word_hashes[last[first]])
            keep = wanted(hashes)
            yield n, ends[first[keep]], hashes[keep], counts[keep]
            before, hashed = np.full(size, -1, np.int64), np.zeros(size, np.uint64)
            kept = keep[which]
            before[ends[kept]], hashed[ends[kept]] = which[kept], hashes[which[kept]]
            ends = np.flatnonzero((before[1:] >= 0) & (before[:-1] >= 0)) + 1


def in_batches(rows: Iterator[pd.DataFrame]) -> Iterator[Batch]:
    words, lengths, langs, held = [], [], [], 0
    for batch in rows:
        for text, lang in zip(batch["text"], batch["lang"]):
            found = words_of(text)
            words += found
            lengths.append(len(found))
            langs.append(lang)
            held += len(text or "")
            if held >= BATCH:
                full = Batch(words, lengths, langs)
                words, lengths, langs, held = [], [], [], 0
                yield full
                del full
    if lengths:
        yield Batch(words, lengths, langs)


def packed(numbers: np.ndarray) -> bytes:
    """32-bit numbers, their highest bytes first, which compress well if small."""
    return numbers.astype(">u4").view(np.uint8).reshape(-1, 4).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(4, -1).T.copy().view(">u4").ravel().astype(np.int64)


def merged(summaries: list[tuple[np.ndarray, np.ndarray]], capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """One Misra-Gries summary (keys, counts) of several, and by how much each
    of its counts may have come out too low."""
    keys, which = np.unique(np.concatenate([k for k, _ in summaries]), return_inverse=True)
    counts = np.zeros(len(keys), np.int64)
    np.add.at(counts, which, np.concatenate([c for _, c in summaries]))
    if len(keys) <= capacity:
        return keys, counts, 0
    less = int(np.partition(counts, -capacity - 1)[-capacity - 1])
    return keys[counts > less], counts[counts > less] - less, less


def possibly_frequent(parts: Iterator[tuple[np.ndarray, np.ndarray]], mass: int, least: int) -> np.ndarray:
    """Keys that may occur ``least`` times in all: every one that does, and
    few others.  ``mass`` is the sum of all counts."""
    capacity = mass // least + 1
    summary, waiting, low = (np.zeros(0, np.int64), np.zeros(0, np.int64)), [], 0
    for part in parts:
        waiting.append(part)
        if sum(len(k) for k, _ in waiting) > capacity:
            *summary, less = merged([summary, *waiting], capacity)
            waiting, low = [], low + less
    keys, counts, less = merged([summary, *waiting], capacity)
    return keys[counts + low + less >= least]


def frequent_filter(docs: DataFrame, least: int) -> tuple[np.ndarray, int]:
    """A bitmap of the n-grams that occur ``least`` times or more, by the first
    bits of their hashes, and how many bits these are."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max(size.bit_length() - 2, ROW_BITS + 5), FILTER_BITS)
    range_bits = min(max((size >> RANGE_BITS).bit_length(), 6), bits)

    def counted(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_batches(rows):
            found = [(hashes, counts) for _, _, hashes, counts in batch.ngrams(lambda h: np.ones(len(h), bool))]
            hashes, counts = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(hashes)
            hashes, counts = hashes[order], counts[order]
            ranges = (hashes >> np.uint64(64 - range_bits)).astype(np.int64)
            keys = (hashes << np.uint64(range_bits) >> np.uint64(32)).astype(np.int64)
            cuts = [0, *np.flatnonzero(np.diff(ranges)) + 1, len(ranges)]
            made = [
                (ranges[a], packed(np.diff(keys[a:b], prepend=0)), packed(counts[a:b] - 1), int(counts[a:b].sum()))
                for a, b in zip(cuts, cuts[1:])
                if b > a
            ]
            yield pd.DataFrame(made, columns=["range", "keys", "counts", "mass"])

    def marked(rows: pd.DataFrame) -> pd.DataFrame:
        parts = ((np.cumsum(unpacked(k)), unpacked(c) + 1) for k, c in zip(rows["keys"], rows["counts"]))
        keys = possibly_frequent(parts, int(rows["mass"].sum()), least)
        places = (int(rows["range"].iloc[0]) << (bits - range_bits)) + (keys >> (32 - bits + range_bits))
        made = []
        for row in np.unique(places >> ROW_BITS):
            marks = np.zeros(1 << ROW_BITS, np.uint8)
            marks[places[places >> ROW_BITS == row] & ((1 << ROW_BITS) - 1)] = 1
            made.append((row, np.packbits(marks).tobytes()))
        return pd.DataFrame(made, columns=["row", "marks"])

    counts = docs.mapInPandas(counted, "range long, keys binary, counts binary, mass long")
    rows = counts.groupBy("range").applyInPandas(marked, "row long, marks binary")
    found = np.zeros((1 << (bits - ROW_BITS), 1 << (ROW_BITS - 3)), np.uint8)
    for row, marks in rows.groupBy("row").agg(F.bitmap_or_agg("marks")).toLocalIterator():
        found[row] = np.frombuffer(marks, np.uint8)
    return found.ravel(), bits


def phrase_counts(docs: DataFrame, least: int) -> DataFrame:
    """(lang, phrase, words, hits) of every phrase of one to ``LONGEST`` words
    that occurs ``least`` times or more in a language, and for each language a
    row with a null phrase that counts all its words."""
    found, bits = frequent_filter(docs, least)
    shared = docs.sparkSession.sparkContext.broadcast(found)

    def wanted(hashes: np.ndarray) -> np.ndarray:
        place = hashes >> np.uint64(64 - bits)
        return (shared.value[place >> np.uint64(3)] >> (7 - (place & np.uint64(7)).astype(np.uint8))) & 1 == 1

    def counted(rows: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in in_batches(rows):
            total = np.bincount(batch.lang_at[batch.is_word], minlength=len(batch.lang_names))
            yield pd.DataFrame({"lang": batch.lang_names, "phrase": None, "words": 0, "hits": total})
            for n, ends, _, hits in batch.ngrams(wanted):
                words = (batch.names[batch.codes[ends - k]] for k in reversed(range(n)))
                phrases = [b" ".join(phrase).decode() for phrase in zip(*words)]
                if phrases:
                    yield pd.DataFrame({"lang": batch.lang_names[batch.lang_at[ends]], "phrase": phrases, "words": n, "hits": hits})

    counts = docs.mapInPandas(counted, "lang string, phrase string, words int, hits long")
    counts = counts.groupBy("lang", "phrase", "words").agg(F.sum("hits").alias("hits"))
    return counts.where((F.col("hits") >= least) | F.col("phrase").isNull())


def part(start: int | str, length: int | str) -> Column:
    return F.expr(f"array_join(slice(split(phrase, ' '), {start}, {length}), ' ')")


def collocations(docs: DataFrame, least: int = 30, top: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): per language the ``top`` phrases
    of two to four words whose words occur together rather than apart.

    A phrase occurs ``a`` times, ``least`` at least.  Cut in two, its parts
    occur ``l`` and ``r`` times, and the score is 2,000,000 a / (l + r), rounded
    down; the cut with the lowest score counts, the first of equal ones.
    Phrases that a longer one contains at least four times in five are left
    out.  ``n`` counts all words of the language.  Equal scores rank by ``a``,
    then by the bytes of the phrase.

    Only A-Z is lower-cased.  Phrases do not cross punctuation or line ends.
    Null texts are empty, a null ``lang`` is 'und', and every row counts, also
    those that repeat others.  An empty table gives no rows; columns other than
    ``text`` and ``lang`` are not read.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    counts = stored(phrase_counts(docs, least), "phrases")
    phrases, totals = counts.where("words > 1"), counts.where("phrase IS NULL").select("lang", F.col("hits").alias("n"))

    inside = F.expr("flatten(transform(sequence(2, words - 1), k -> transform(sequence(1, words - k + 1), s -> struct(s AS start, k AS length))))")
    held = phrases.where("words > 2").select("lang", "phrase", "hits", F.explode(inside).alias("at"))
    held = held.select("lang", part("at.start", "at.length").alias("phrase"), F.col("hits").alias("longer"))
    held = held.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    alone = phrases.join(held, ["lang", "phrase"], "left").where("longer IS NULL OR 100 * longer < 80 * hits")

    cuts = alone.select("lang", "phrase", "words", F.col("hits").alias("a"), F.explode(F.expr("sequence(1, words - 1)")).alias("cut"))
    cuts = cuts.select("*", part(1, "cut").alias("first"), part("cut + 1", "words - cut").alias("rest"))
    for side, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("hits").alias(name)), ["lang", side])
    score = F.expr("(CAST(a AS DECIMAL(20, 0)) * 2000000) DIV (l + r)")
    lowest = F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest")
    best = cuts.groupBy("lang", "phrase", "a").agg(lowest).select("lang", "phrase", "a", "lowest.l", "lowest.r", "lowest.score")

    best = best.withColumn("group", F.pmod(F.xxhash64("phrase"), F.lit(GROUPS)))
    for keys in (["lang", "group"], ["lang"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.desc("a"), "phrase")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
