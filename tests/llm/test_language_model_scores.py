import math
from collections import Counter

import pytest

from logloom.llm.language_model_scores import BACKOFF, score_documents
from tests.llm.rows import documents, odd_documents


def brute(texts):
    split = [(t or "").lower().split() for t in texts]
    words = Counter(w for t in split for w in t)
    pairs = Counter(p for t in split for p in zip(t, t[1:]))
    total, scores = sum(words.values()), []
    for t in split:
        values = []
        for before, word in zip([None, *t], t):
            if before is not None and pairs[before, word] > 1:
                values.append(math.log((pairs[before, word] - 1) / (words[before] - 1)))
            else:
                values.append(math.log(BACKOFF * ((words[word] - 1) or 0.5) / total))
        scores.append(sum(values) / len(values) if values else None)
    return scores


def test_scores_match_brute_force(spark):
    texts = ["a b a b c", "a b d", "", None, "e", "A B\nf a b", "b a b a"]
    got = {r.doc_id: r for r in score_documents(documents(spark, texts)).collect()}
    for k, want in enumerate(brute(texts), 1):
        assert got[k].score == want or abs(got[k].score - want) < 1e-9
        assert got[k].n_words == len((texts[k - 1] or "").split())


def brute_order(texts, order):
    split = [(t or "").lower().split() for t in texts]
    seen = Counter(tuple(t[k : k + n]) for t in split for n in range(1, order + 1) for k in range(len(t) - n + 1))
    total, scores = sum(map(len, split)), []
    for t in split:
        values = []
        for k in range(len(t)):
            grams = [(n, tuple(t[k - n + 1 : k + 1])) for n in range(min(order, k + 1), 1, -1)]
            known = [BACKOFF ** (order - n) * (seen[g] - 1) / (seen[g[:-1]] - 1) for n, g in grams if seen[g] > 1]
            values.append(math.log(known[0] if known else BACKOFF ** (order - 1) * ((seen[t[k],] - 1) or 0.5) / total))
        scores.append(sum(values) / len(values) if values else None)
    return scores


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_longer_word_order_counts(spark, order):
    texts = ["a b a b c", "a b d", "", None, "e", "A B\nf a b c", "b a b a", "c b a", "a b c b a"]
    got = {r.doc_id: r.score for r in score_documents(documents(spark, texts), order).collect()}
    for k, want in enumerate(brute_order(texts, order), 1):
        assert got[k] == want or abs(got[k] - want) < 1e-9


def test_odd_rows(spark):
    assert len(score_documents(odd_documents(spark)).collect()) == 12
    assert score_documents(documents(spark, [])).collect() == []
