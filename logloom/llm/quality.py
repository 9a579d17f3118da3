"""Quality classifier: random-indexing word vectors, pooled per document, and
a two-layer network with temperature-calibrated probabilities.

A word's vector is the sum of sparse random index vectors of the words beside
it in the training sample.  Words outside the vocabulary share the vector of
their shape (case, digits and punctuation at both ends).  A document is the
mean vector of its words, joined by the mean of their index vectors, the
length of that mean and the share of words that repeat the one before, which
both tell how repetitive the text is.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from itertools import islice
from operator import eq

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.sampling import labelled_sample
from logloom.llm.unspaced import UNSPACED

DIMENSIONS = 48
VOCABULARY = 20_000
#: Bytes by class: letters by case, digits, everything beyond ASCII as small
#: letters; punctuation stands for itself.
CLASSES = bytes(
    ord("A") if 65 <= b <= 90 else ord("a") if 97 <= b <= 122 or b >= 128 else ord("0") if 48 <= b <= 57 else b
    for b in range(256)
)
#: A character of a script without spaces between words.
CHARACTER = re.compile(f"[{UNSPACED}]")
#: Words looked up at a time, so that memory does not grow with a text.
BLOCK = 1 << 16


def split_words(text: str | None) -> list[bytes]:
    """What spaces separate; in scripts without them, every character."""
    text = text or ""
    if CHARACTER.search(text):
        text = CHARACTER.sub(r" \g<0> ", text)
    return text.encode("utf-8", "replace").split()


def shape(word: bytes) -> bytes:
    """Classes of the first two and last three bytes, marked as a shape."""
    classes = word.translate(CLASSES)
    return b"\0" + classes[:2] + classes[-3:]


def index_vector(term: bytes) -> np.ndarray:
    """Six entries of +1 or -1, placed by a hash of the term."""
    draws = np.random.default_rng(xxhash.xxh64_intdigest(term, 11))
    vector = np.zeros(DIMENSIONS, np.float32)
    vector[draws.choice(DIMENSIONS, 6, replace=False)] = draws.choice([-1.0, 1.0], 6)
    return vector


@dataclass
class QualityModel:
    terms: dict[bytes, int]
    vectors: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: float
    temperature: float
    prior: float
    centre: np.ndarray
    spread: np.ndarray

    def lookup(self, words: list[bytes]) -> np.ndarray:
        """Row of every word's vector; row 0 stands for unknown shapes."""
        get = self.terms.get
        return np.fromiter((k if (k := get(w)) is not None else get(shape(w), 0) for w in words), np.int64, len(words))

    def pooled(self, text: str | None) -> np.ndarray:
        """Mean of the words' vectors, length of the mean index vector, share
        of repeated words, and the logarithm of the number of words."""
        words = split_words(text)
        total = np.zeros(2 * DIMENSIONS, np.float64)
        for start in range(0, len(words), BLOCK):
            rows, counts = np.unique(self.lookup(words[start : start + BLOCK]), return_counts=True)
            total += counts @ self.vectors[rows]
        mean = total / max(1, len(words))
        repeats = sum(map(eq, words, islice(words, 1, None))) / max(1, len(words))
        return np.concatenate([mean, [np.linalg.norm(mean[DIMENSIONS:]), repeats, np.log1p(len(words))]])

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        x = (pooled - self.centre) / self.spread
        return np.tanh(x @ self.hidden + self.hidden_bias) @ self.out + self.out_bias

    def probabilities(self, texts: list[str | None]) -> np.ndarray:
        if not texts:
            return np.zeros(0)
        logits = self.logits(np.stack([self.pooled(t) for t in texts])) / self.temperature + self.prior
        return 1 / (1 + np.exp(-np.clip(logits, -40, 40)))


def word_vectors(texts: list[str]) -> tuple[dict[bytes, int], np.ndarray]:
    """Vocabulary by document frequency, and per term its context vector (from
    two neighbours on either side) beside its own index vector."""
    split = [split_words(t) for t in texts]
    seen = Counter()
    for words in split:
        seen.update({w for w in set(words)} | {shape(w) for w in set(words)})
    common = sorted((t for t, n in seen.items() if n >= 3), key=lambda t: (-seen[t], t))[:VOCABULARY]
    terms = {t: k for k, t in enumerate(common, 1)}
    own = np.stack([np.zeros(DIMENSIONS, np.float32), *map(index_vector, common)])
    # One long row of terms; two zeros keep the documents apart.
    rows = np.fromiter(
        (k if (k := terms.get(w)) is not None else terms.get(shape(w), 0) for words in split for w in (*words, b"", b"")),
        np.int64,
    )
    context = np.zeros_like(own)
    for step in (1, 2):
        for here, beside in ((rows[step:], rows[:-step]), (rows[:-step], rows[step:])):
            for d in range(DIMENSIONS):
                context[:, d] += np.bincount(here, own[beside, d], len(own))
    context /= np.maximum(1e-6, np.linalg.norm(context, axis=1, keepdims=True))
    return terms, np.hstack([context, own])


def fit_network(x: np.ndarray, y: np.ndarray, units: int = 24, steps: int = 600):
    """Two layers trained by Adam on the logistic loss, both labels weighing
    the same."""
    draws = np.random.default_rng(5)
    params = [draws.normal(0, x.shape[1] ** -0.5, (x.shape[1], units)), np.zeros(units), draws.normal(0, units**-0.5, units), np.zeros(1)]
    first, second = [np.zeros_like(p) for p in params], [np.zeros_like(p) for p in params]
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y == 0).sum()))
    for step in range(1, steps + 1):
        inner = np.tanh(x @ params[0] + params[1])
        pull = share * (1 / (1 + np.exp(-np.clip(inner @ params[2] + params[3], -40, 40))) - y)
        back = np.outer(pull, params[2]) * (1 - inner**2)
        slopes = [x.T @ back + 1e-4 * params[0], back.sum(0), inner.T @ pull + 1e-4 * params[2], np.array([pull.sum()])]
        for k, slope in enumerate(slopes):
            first[k] = 0.9 * first[k] + 0.1 * slope
            second[k] = 0.999 * second[k] + 0.001 * slope**2
            params[k] = params[k] - 0.01 * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.999**step)) + 1e-8)
    return params


def fit(texts: list[str], labels: list[int], share: float = 0.5) -> QualityModel:
    """Fit the network on four fifths of the sample and its temperature on the
    rest, where the logistic loss is least.  ``share`` is how common label 1
    is among all labelled documents; probabilities refer to it, whatever the
    sample's own shares.  A sample without both labels gives 0.5 for every
    text."""
    terms, vectors = word_vectors(texts) if texts else ({}, np.zeros((1, 2 * DIMENSIONS), np.float32))
    size = 2 * DIMENSIONS + 3
    model = QualityModel(terms, vectors, np.zeros((size, 1)), np.zeros(1), np.zeros(1), 0.0, 1.0, 0.0, np.zeros(size), np.ones(size))
    y = np.array(labels, dtype=float)
    if len(set(labels)) < 2:
        return model
    pooled = np.stack([model.pooled(t) for t in texts])
    model.centre, model.spread = pooled.mean(0), pooled.std(0) + 1e-3
    kept_out = np.arange(len(y)) % 5 == 4
    x = (pooled - model.centre) / model.spread
    model.hidden, model.hidden_bias, model.out, bias = fit_network(x[~kept_out], y[~kept_out])
    model.out_bias = float(bias[0])
    checked = kept_out if kept_out.any() else ~kept_out
    signed = np.where(y[checked] > 0, 1, -1) * model.logits(pooled[checked])
    model.temperature = min(np.geomspace(0.5, 20, 60), key=lambda t: np.logaddexp(0, -signed / t).mean())
    model.prior = float(np.log(share / (1 - share)))
    return model


def train(docs: DataFrame, labels: DataFrame, per_label: int = 1500) -> QualityModel:
    """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, label 0/1);
    at most ``per_label`` texts of either label are used."""
    rows = sorted(labelled_sample(docs, labels, per_label).collect(), key=lambda r: (xxhash.xxh64_intdigest(r.text), r.text, r.label))
    share = labels.agg(F.avg("label")).first()[0]
    return fit([r.text for r in rows], [int(r.label) for r in rows], share or 0.5)


def score(docs: DataFrame, model: QualityModel, text: str = "text", into: str = "quality_score") -> DataFrame:
    """``docs`` with the double column ``into``: the probability that the text
    is of good quality.  Null and empty texts are scored like a document
    without words; rows are neither moved nor dropped, and an existing column
    named ``into`` is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.probabilities(texts.tolist()))

    return docs.withColumn(into, probability(F.col(text)))
