import numpy as np
import pytest
import xxhash

from logloom.llm import simhash
from logloom.llm.components import component_roots, smallest_linked
from tests.llm.rows import LONG, documents, odd_documents


def brute_fingerprint(text, size=3):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k : k + size]) for k in range(len(words) - size + 1)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    value = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    return value - (1 << 64) if value >> 63 else value


def test_fingerprints_match_brute_force(monkeypatch):
    texts = ["", None, "a", "A b", "a b c d É\x0bé", "x y " * 40, "ab cd ef gh " * 9]
    assert [simhash.fingerprint(t) for t in texts] == [brute_fingerprint(t) for t in texts]
    monkeypatch.setattr(simhash, "BLOCK", 7)
    assert [simhash.fingerprint(t) for t in texts] == [brute_fingerprint(t) for t in texts]


@pytest.mark.parametrize("radius", [0, 1, 2, 4])
def test_close_pairs_match_brute_force(radius):
    draws = np.random.default_rng(radius)
    for size in (1, 2, 64, 65, 300):
        prints = draws.integers(-(2**63), 2**63 - 1, size)
        for k in range(0, size - 1, 2):
            for bit in draws.choice(63, draws.integers(0, 6), replace=False):
                prints[k + 1] = prints[k] ^ (1 << int(bit)) if bit % 2 else prints[k + 1]
        apart = np.bitwise_count((prints[:, None] ^ prints).view(np.uint64))
        want = np.argwhere(np.triu(apart <= radius, 1))
        assert sorted(zip(*simhash.close_pairs(prints, radius))) == sorted(map(tuple, want))


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(7, k) for k in range(8, 40)] + [(-5, -3), (3, 3)]
    got = component_roots(spark.createDataFrame(links, "a long, b long")).collect()
    groups = {}
    for r in got:
        groups.setdefault(r.root, set()).add(r.id)
    assert sorted(map(sorted, groups.values())) == [[-5, -3], list(range(7, 40)), list(range(100, 161))]


def test_groups_match_brute_force_when_buckets_are_split(spark, monkeypatch):
    monkeypatch.setattr(simhash, "TILE", 4)
    monkeypatch.setattr(simhash, "ROWS", 8)
    draws = np.random.default_rng(3)
    base = int(draws.integers(0, 2**62))
    prints = {base ^ (1 << int(a)) ^ (1 << int(b)) for a, b in draws.integers(0, 12, (60, 2))} | {int(v) for v in draws.integers(0, 2**62, 40)}
    prints = np.array(sorted(prints))
    links = simhash.links(spark.createDataFrame([(int(p),) for p in prints], "fingerprint long"), 2).collect()
    at = {int(p): k for k, p in enumerate(prints)}
    i, j = np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 2)
    got = smallest_linked(np.array([at[r.a] for r in links]), np.array([at[r.b] for r in links]), len(prints))
    assert got.tolist() == smallest_linked(i, j, len(prints)).tolist()


def test_odd_rows(spark):
    rows = simhash.near_duplicates(odd_documents(spark)).collect()
    assert len(rows) == 13
    by_id = {r.doc_id: r for r in rows}
    assert {by_id[k].component_id for k in (1, 2, 3)} == {1} and by_id[1].fingerprint == 0
    assert by_id[5].component_id == by_id[6].component_id == 5
    assert by_id[9].component_id == by_id[10].component_id == by_id[11].component_id == 9
    assert all(r.fingerprint == brute_fingerprint(t) for r, t in [(by_id[9], LONG), (by_id[7], "é É")])


def test_empty_table(spark):
    assert simhash.near_duplicates(documents(spark, [])).collect() == []
