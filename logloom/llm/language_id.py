"""Language identification by error-correcting output codes.

Every language gets a codeword.  One binary classifier per bit, over hashed
character n-grams, predicts that bit; a text gets the language whose codeword
costs least under the classifiers' logistic losses, weighted by how reliable
each bit proved on texts kept out of its fitting.  Texts whose best two
codewords cost nearly the same are flagged as ambiguous.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.sampling import labelled_sample

FEATURES = 4096
UNDETERMINED = "und"


def ngram_profile(text: str) -> np.ndarray:
    """Square roots of the shares of hashed byte 2- and 3-grams of the
    lower-cased text (a unit vector; zeros for texts under two bytes)."""
    codes = np.frombuffer(text.lower().encode("utf-8", "replace"), dtype=np.uint8).astype(np.uint32)
    pairs = codes[:-1] * np.uint32(2654435) + codes[1:] * np.uint32(40503)
    triples = pairs[:-1] * np.uint32(31) + codes[2:] * np.uint32(69069)
    counts = np.bincount((pairs >> 5) % FEATURES, minlength=FEATURES)
    counts = counts + np.bincount((triples >> 7) % FEATURES, minlength=FEATURES)
    return np.sqrt(counts / max(1, counts.sum())).astype(np.float32)


def codewords(languages: int) -> np.ndarray:
    """One row of +1/-1 bits per language: every way to split up to six
    languages in two, or random splits (fixed seed) for more."""
    if languages <= 6:
        rest = range(1, languages)
        splits = [set(s) for n in range(1, languages) for s in combinations(rest, n)]
        return np.array([[1 if k in s else -1 for s in splits] for k in range(languages)], dtype=np.float32)
    bits = 12 * int(np.ceil(np.log2(languages)))
    return np.random.default_rng(7).choice(np.array([-1, 1], dtype=np.float32), (languages, bits))


@dataclass
class LanguageModel:
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    trust: np.ndarray

    def costs(self, profiles: np.ndarray) -> np.ndarray:
        """Weighted logistic loss of every text (rows) under every codeword."""
        margins = profiles @ self.weights + self.bias
        wrong = np.logaddexp(0, margins) * self.trust
        right = np.logaddexp(0, -margins) * self.trust
        return right @ (self.codes.T > 0) + wrong @ (self.codes.T < 0)

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        out = pd.DataFrame({"lang_pred": UNDETERMINED, "score": 0.0, "ambiguous": False}, index=range(len(texts)))
        known = [i for i, t in enumerate(texts) if t and any(map(str.isalpha, t))] if self.languages else []
        for start in range(0, len(known), 512):
            rows = known[start : start + 512]
            costs = self.costs(np.stack([ngram_profile(texts[i]) for i in rows]))
            shares = np.exp(costs.min(axis=1, keepdims=True) - costs)
            shares /= shares.sum(axis=1, keepdims=True)
            best = shares.argmax(axis=1)
            out.loc[rows, "lang_pred"] = np.array(self.languages, dtype=object)[best]
            out.loc[rows, "score"] = shares.max(axis=1).astype(float)
            out.loc[rows, "ambiguous"] = shares.max(axis=1) < 0.6
        return out


def fit_bits(x: np.ndarray, y: np.ndarray, steps: int = 150) -> tuple[np.ndarray, np.ndarray]:
    """Logistic regressions for all columns of ``y`` (+1/-1) at once, each
    with both sides of its split weighing the same."""
    share = np.stack([np.where(y > 0, 0.5 / np.maximum(1, (y > 0).sum(0)), 0.5 / np.maximum(1, (y < 0).sum(0)))])[0]
    w, b = np.zeros((x.shape[1], y.shape[1]), np.float32), np.zeros(y.shape[1], np.float32)
    speed_w, speed_b = np.zeros_like(w), np.zeros_like(b)
    for _ in range(steps):
        pull = (share * y / (1 + np.exp(np.clip(y * (x @ w + b), -30, 30)))).astype(np.float32)
        speed_w = 0.9 * speed_w + x.T @ pull - 1e-5 * w
        speed_b = 0.9 * speed_b + pull.sum(0)
        w, b = w + 20 * speed_w, b + 2 * speed_b
    return w, b


def fit(labels: list[str], profiles: np.ndarray) -> LanguageModel:
    """Fit on four fifths of the sample and weigh each bit by its accuracy on
    the rest."""
    languages = sorted(set(labels))
    codes = codewords(len(languages)) if len(languages) > 1 else np.zeros((len(languages), 0), np.float32)
    y = codes[[languages.index(v) for v in labels]] if languages else np.zeros((0, 0), np.float32)
    if not y.size:
        empty = np.zeros(0, np.float32)
        return LanguageModel(languages, codes, np.zeros((FEATURES, 0), np.float32), empty, empty)
    kept_out = np.arange(len(labels)) % 5 == 4
    w, b = fit_bits(profiles[~kept_out], y[~kept_out])
    checked = kept_out if kept_out.any() else ~kept_out
    right = ((profiles[checked] @ w + b) * y[checked] > 0).mean(0)
    return LanguageModel(languages, codes, w, b, np.clip(2 * right - 1, 0.05, 1).astype(np.float32))


def train(docs: DataFrame, per_language: int = 500) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of ``docs``; at most ``per_language``
    texts of each language are used, and their n-gram profiles (8 KB each)
    are what reaches the driver.  ``und`` names no language, so texts marked
    with it count as unlabelled."""

    @F.pandas_udf("binary")
    def packed_profile(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: ngram_profile(t).astype(np.float16).tobytes())

    labels = docs.where(F.col("lang") != UNDETERMINED).select("doc_id", F.col("lang").alias("label"))
    sample = labelled_sample(docs, labels, per_language)
    rows = sample.select("label", packed_profile("text").alias("profile")).collect()
    rows.sort(key=lambda r: (bytes(r.profile), r.label))
    profiles = [np.frombuffer(r.profile, np.float16).astype(np.float32) for r in rows]
    return fit([r.label for r in rows], np.stack(profiles) if rows else np.zeros((0, FEATURES), np.float32))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text", into: str = "language") -> DataFrame:
    """``docs`` with the struct column ``into``: (lang_pred, score, ambiguous).

    Null texts and texts without a letter get ``und`` and score 0; so does
    every text when nothing was labelled.  Rows are neither moved nor dropped.
    An existing column named ``into`` is replaced.
    """

    @F.pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return model.predict(texts.tolist())

    return docs.withColumn(into, predict(F.col(text)))
