"""Phrase mining equals a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from logloom.llm import phrases
from logloom.llm.phrases import collocations, possibly_frequent
from tests.llm.rows import documents, odd_documents


def plain_count(rows, least, top):
    """rows: (lang, text) pairs."""
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for n in range(1, 5):
                counts.update((lang, *words[k : k + n]) for k in range(len(words) - n + 1))
    found = {k: a for k, a in counts.items() if a >= least and len(k) > 2}
    covered = Counter()
    for (lang, *words), a in found.items():
        for n in range(2, len(words)):
            for k in range(len(words) - n + 1):
                covered[lang, *words[k : k + n]] = max(covered[lang, *words[k : k + n]], a)
    scored = {}
    for (lang, *words), a in found.items():
        if 100 * covered[lang, *words] < 80 * a:
            cuts = [(counts[lang, *words[:k]], counts[lang, *words[k:]]) for k in range(1, len(words))]
            score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
            scored.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return {
        (lang, rank, phrase.decode(), -a, l, r, total[lang], -score)
        for lang, found in scored.items()
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:top], 1)
    }


def found_rows(docs, **limits):
    rows = [tuple(r) for r in collocations(docs, **limits).collect()]
    assert len(set(rows)) == len(rows)
    return set(rows)


def made_up(spark, seed, n):
    rnd = random.Random(seed)
    words = [f"{a}{b}" for a in "ABcdé\x1c" for b in "xyz9-"]
    phrase = [" ".join(rnd.choices(words, k=rnd.randint(2, 5))) for _ in range(12)]
    texts = [rnd.choice([" ", "  ", ", ", "\t", "\n"]).join(rnd.choices(words + phrase * 3, k=rnd.randint(0, 40))) for _ in range(n)]
    lang = F.when(F.col("doc_id") % 3 == 0, "de").when(F.col("doc_id") % 7 > 0, "en")
    return documents(spark, texts + texts[:20]).withColumn("lang", lang)


def test_equals_a_plain_count(spark, monkeypatch):
    docs = made_up(spark, 4, 150)
    rows = [(r.lang, r.text) for r in docs.collect()]
    for least, top in ((30, 2000), (7, 25)):
        want = plain_count(rows, least, top)
        assert len(want) > 20 and found_rows(docs, least=least, top=top) == want
    # Batches of a few texts, many ranges of hashes and a crowded filter change nothing.
    monkeypatch.setattr(phrases, "BATCH", 500)
    monkeypatch.setattr(phrases, "RANGE_BITS", 6)
    monkeypatch.setattr(phrases, "FILTER_BITS", phrases.ROW_BITS)
    assert found_rows(docs.repartition(4), least=7, top=25) == want


def test_ngrams_come_in_the_order_of_their_first_occurrence():
    rows = pd.DataFrame({"text": ["a b c a c", None, "a b, a b"], "lang": ["en", "en", "de"]})
    (batch,) = phrases.in_batches(iter([rows]))
    found = [
        (b" ".join(batch.names[batch.codes[end - n + 1 : end + 1]]).decode(), int(hits))
        for n, ends, _, counts in batch.ngrams(lambda hashes: np.ones(len(hashes), bool))
        for end, hits in zip(ends, counts)
        if n == 2
    ]
    assert found == [("a b", 1), ("b c", 1), ("c a", 1), ("a c", 1), ("a b", 2)]


def test_odd_rows(spark):
    docs = odd_documents(spark)
    want = plain_count([(r.lang, r.text) for r in docs.collect()], 30, 2000)
    assert want and found_rows(docs) == want
    assert found_rows(documents(spark, [])) == found_rows(documents(spark, [None, "", "a b"])) == set()


def test_summaries_lose_no_frequent_key():
    rnd = np.random.default_rng(6)
    keys = np.concatenate([np.repeat(np.arange(40), 30), np.repeat(99_999, 5000), rnd.integers(100, 60_000, 90_000)])
    rnd.shuffle(keys)
    parts = [np.unique(p, return_counts=True) for p in np.array_split(keys, 90)]
    found = possibly_frequent(iter(parts), len(keys), 30)
    assert {*range(40), 99_999} <= set(found) and len(found) < 4000
