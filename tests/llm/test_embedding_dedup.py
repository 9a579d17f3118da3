import math

import numpy as np

from logloom.llm import embedding_dedup
from logloom.llm.components import smallest_linked

SCHEMA = "vec_id long, embedding array<double>, kept string"


def test_bounds_hold_and_pairs_match_brute_force():
    draws = np.random.default_rng(1)
    unit = embedding_dedup.unit_vectors(list(draws.normal(size=(400, 16))))
    for threshold in (0.3, 0.6, 0.9):
        i, j = embedding_dedup.linked_pairs(unit[:150], unit[150:], threshold)
        assert set(zip(i, j)) == set(map(tuple, np.argwhere(unit[:150] @ unit[150:].T >= threshold)))
    near, error = embedding_dedup.rounded(unit)
    assert (np.linalg.norm(unit - near, axis=1) <= error[:, 0] + 1e-6).all()


def test_groups_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "TILE", 16)
    draws = np.random.default_rng(2)
    rows = draws.normal(size=(90, 8))
    rows[30:50] = rows[:20] + draws.normal(size=(20, 8)) * 0.15
    rows[50:60] = rows[5]
    rows[60:64] = rows[6] * 3
    odd = [None, [], [0.0] * 8, [1.0, None] + [0.0] * 6, [math.nan] * 8, [math.inf] + [1.0] * 7, [1.0, 2.0]]
    data = [(k, v.tolist(), "clash") for k, v in enumerate(rows)] + [(100 + k, v, "clash") for k, v in enumerate(odd)]
    got = {r.vec_id: r for r in embedding_dedup.near_duplicates(spark.createDataFrame(data, SCHEMA), 0.9).collect()}
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9 - 1e-12
    root = smallest_linked(*np.nonzero(close), len(rows))
    for k in range(len(rows)):
        assert (got[k].n_links, got[k].component_id, got[k].kept) == (close[k].sum() - 1, root[k], root[k] == k)
    assert all((got[k].n_links, got[k].component_id, got[k].kept) == (0, k, True) for k in range(100, 107))


def test_empty_table(spark):
    assert embedding_dedup.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
