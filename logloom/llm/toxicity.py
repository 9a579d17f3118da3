"""Toxicity scores from two class-conditional Kneser-Ney bigram models.

One model is fitted on toxic texts, one on ordinary texts.  A text's score
compares its log-likelihood under both, normalised by its length, so repeating
a text does not change its score.  Each model backs off from bigrams to the class's own continuation
counts and from those to continuation counts shared by both classes, so an
expression too rare to tell the classes apart weighs nearly the same in both.
Words too rare to count by themselves count by their first letters, which joins
the inflected forms of an insult; scripts without spaces between words count
by characters.  Only what a word's ratio has beyond a margin speaks for a toxic
text: lesser ratios tell the languages and subjects of the two samples apart,
not their tone.  All other words lower the score by adding to the length.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.sampling import labelled_sample
from logloom.llm.unspaced import UNSPACED

#: A run of letters, or one character of a script without spaces.
WORD = re.compile(rf"[{UNSPACED}]|[^\W\d_{UNSPACED}]+")
#: Letters that rare words are joined by.
STEM = 4
#: What Kneser-Ney takes off every count and hands to backing off.
DISCOUNT = 0.75
#: Shared continuation counts stop here, so that what is frequent in one class
#: alone lends no likelihood to the other.
SHARED = 10
#: Words seen in fewer sample documents than this count by their stem.
COMMON = 12
#: Stems seen in fewer sample documents than this share one entry.
RARE = 4
#: Characters split into words at a time, so memory does not grow with a text.
BLOCK = 1 << 20


def word_blocks(text: str | None):
    """The text's lower-cased words, in lists of bounded size; a word is never
    cut unless it alone is longer than a block."""
    text, start = text or "", 0
    while start < len(text):
        end = start + BLOCK
        if end < len(text) and (space := text.rfind(" ", start + 1, end)) > 0:
            end = space
        yield WORD.findall(text[start:end].lower())
        start = end


@dataclass
class ToxicityModel:
    """Log-likelihood ratios (toxic over ordinary) of everything a bigram can
    be: ``bigrams`` for those seen in the sample, else ``backoff`` of the
first word plus ``single`` of the second."""

    words: dict[str, int]
    stems: dict[str, int]
    keys: np.ndarray
    bigrams: np.ndarray
    backoff: np.ndarray
    single: np.ndarray
    margin: float = 0.0
    slope: float = 1.0
    offset: float = 0.0

    def rows(self, words: list[str]) -> np.ndarray:
        """Number of every word's entry, or else of its stem's; 0 for neither."""
        word, stem = self.words.get, self.stems.get
        return np.fromiter((word(w) or stem(w[:STEM], 0) for w in words), np.int64, len(words))

    def ratio(self, text: str | None) -> float:
        """Mean over all words of the log-likelihood ratio beyond the margin;
        0 for texts without words."""
        total, count, last = 0.0, 0, 0
        for words in word_blocks(text):
            if not words:
                continue
            rows = self.rows(words)
            before = np.concatenate([[last], rows[:-1]])
            key = before * len(self.single) + rows
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            value = np.where(self.keys[at] == key, self.bigrams[at], self.backoff[before] + self.single[rows])
            total, count, last = total + float(np.maximum(value - self.margin, 0).sum()), count + len(words), int(rows[-1])
        return total / max(1, count)

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        logits = self.offset + self.slope * np.array([self.ratio(t) for t in texts], dtype=float)
        return 1 / (1 + np.exp(-np.clip(logits, -40, 40)))


def class_model(key: np.ndarray, size: int, shared: np.ndarray):
    """Kneser-Ney parts of one class from its bigram occurrences: bigrams that
    outlast the discount with their shares, the mass each first word leaves to
    backing off, and the backed-off probability of every word."""
    kinds, counts = np.unique(key, return_counts=True)
    first, second = kinds // size, kinds % size
    total = np.bincount(first, counts, size)
    left = np.where(total > 0, np.bincount(first, np.minimum(counts, DISCOUNT), size) / np.maximum(1, total), 1.0)
    heads = np.bincount(second, minlength=size)
    spare = np.minimum(heads, DISCOUNT).sum() / max(1, heads.sum()) if heads.sum() else 1.0
    single = np.maximum(heads - DISCOUNT, 0) / max(1, heads.sum()) + spare * shared
    often = counts > DISCOUNT
    return kinds[often], (counts[often] - DISCOUNT) / total[first[often]], left, single


def fit(texts: list[str], labels: list[int]) -> ToxicityModel:
    """Count on two thirds of the sample; on the rest, calibrate and pick the
    margin.  A sample without both labels gives 0.5 for every text."""
    words = [[w for block in word_blocks(t) for w in block] for t in texts]
    seen = Counter(w for text in words for w in set(text))
    known = {w: k for k, w in enumerate(sorted(w for w, n in seen.items() if n >= COMMON), 1)}
    joined = Counter(stem for text in words for stem in {w[:STEM] for w in text if w not in known})
    stems = {w: k for k, w in enumerate(sorted(w for w, n in joined.items() if n >= RARE), len(known) + 1)}
    size = len(known) + len(stems) + 1
    y = np.array(labels, dtype=int)
    model = ToxicityModel(known, stems, np.array([-1]), np.zeros(1), np.zeros(size), np.zeros(size))
    if len(set(labels)) < 2:
        model.slope = 0.0
        return model
    held = np.arange(len(y)) % 3 == 2
    keys = []
    for label in (0, 1):
        rows = [model.rows(t) for t, v, h in zip(words, y, held) if v == label and not h]
        keys.append(np.concatenate([np.concatenate([[0], r[:-1]]) * size + r for r in rows if len(r)] or [np.zeros(0, np.int64)]))
    both = np.minimum(SHARED, np.bincount(np.unique(np.concatenate(keys)) % size, minlength=size) + 1.0)
    ordinary, toxic = (class_model(k, size, both / both.sum()) for k in keys)
    kinds = np.union1d(ordinary[0], toxic[0])
    kinds = kinds if len(kinds) else np.zeros(1, np.int64)
    chances = []
    for found, share, left, single in (ordinary, toxic):
        chance = left[kinds // size] * single[kinds % size]
        chance[np.searchsorted(kinds, found)] += share
        chances.append(np.log(chance))
    # First words unknown to one class leave all their mass to backing off
    # there, which says nothing about what follows them.
    model.keys, model.bigrams = kinds, chances[1] - chances[0]
    model.backoff = np.log(toxic[2]) - np.log(ordinary[2])
    model.single = np.log(toxic[3]) - np.log(ordinary[3])
    checked = held if len(set(y[held])) == 2 else np.ones(len(y), bool)
    tried = []
    for model.margin in (2.0, 3.0):
        ratios = np.array([model.ratio(t) for t, h in zip(texts, checked) if h])
        tried.append((*calibrate(ratios, y[checked]), model.margin))
    _, model.slope, model.offset, model.margin = min(tried)
    return model


def calibrate(ratios: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Loss, slope and offset of a logistic regression on the length-normalised
    ratio, by Newton's method, both labels weighing the same."""
    spread = ratios.std() + 1e-9
    x = np.stack([ratios / spread, np.ones(len(y))], axis=1)
    share = np.where(y > 0, len(y) / 2 / (y > 0).sum(), len(y) / 2 / (y == 0).sum())
    w = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (share * (y - p)) - 0.01 * w
        bend = (x * (share * p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(2)
        w = w + np.linalg.solve(bend, slope)
    loss = float(share @ np.logaddexp(0, np.where(y > 0, -1, 1) * (x @ w)))
    return loss, float(w[0] / spread), float(w[1])


def train(docs: DataFrame, labels: DataFrame, per_label: int = 2500) -> ToxicityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, label 0/1);
    at most ``per_label`` texts of either label are used."""
    rows = sorted(labelled_sample(docs, labels, per_label).collect(), key=lambda r: (xxhash.xxh64_intdigest(r.text), r.text, r.label))
    return fit([r.text for r in rows], [int(r.label) for r in rows])


def score(docs: DataFrame, model: ToxicityModel, text: str = "text", into: str = "toxicity") -> DataFrame:
    """``docs`` with the double column ``into``: the probability that the text
    is toxic.  Null texts and texts without words are scored by the offset
    alone; rows are neither moved nor dropped, and an existing column named
    ``into`` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.probabilities(texts.tolist()))

    return docs.withColumn(into, probability(F.col(text)))
