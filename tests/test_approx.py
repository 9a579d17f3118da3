"""Sketch-based answers stay within their stated error bounds."""

from __future__ import annotations

from pyspark.sql import functions as F

from logloom.operators import approx as A
from logloom.operators import reports as R
from logloom.operators import search as S
from logloom.operators.parse import accepted_requests, ingested_requests


def test_distinct_ips_within_three_percent(spark, sf001_log):
    log = accepted_requests(sf001_log)
    exact = R.distinct_ip_count(log).first()[0]
    approx = A.approx_distinct_ips(log).first()[0]
    assert abs(approx - exact) <= 0.03 * exact
    # Made-up addresses: exact below a hundred distinct values.
    small = spark.createDataFrame([(f"10.1.1.{i % 90}",) for i in range(500)], "ip string")
    assert A.approx_distinct_ips(small).first()[0] == 90
    assert A.approx_distinct_ips(small.where("false")).first()[0] == 0


def test_large_distinct_count(spark):
    ips = spark.range(200_000).select(F.concat(F.lit("10."), F.col("id").cast("string")).alias("ip"))
    approx = A.approx_distinct_ips(ips).first()[0]
    assert abs(approx - 200_000) <= 0.03 * 200_000


def test_heavy_hitter_terms(spark):
    # Made-up search terms with a skewed distribution.
    terms = (
        [("hot",)] * 300 + [("warm",)] * 30 + [("edge",)] * 7 + [(f"t{i}",) for i in range(700)]
    )
    log = spark.createDataFrame(terms, "search_term string").repartition(5)
    got = {r[0]: r[1] for r in S.approx_top_search_terms(log, capacity=50).collect()}
    total = len(terms)
    exact = {"hot": 300, "warm": 30, "edge": 7}
    for term, hits in exact.items():
        if hits > 0.01 * total:
            assert term in got and abs(got[term] - hits) <= 0.001 * total + total / 51
    assert all(not t.startswith("t") for t in got)


def test_quantiles_rank_error(spark, sf001_log):
    requests = ingested_requests(sf001_log)
    per_ip = sorted(r[0] for r in requests.groupBy("ip").count().select("count").collect())
    n = len(per_ip)
    for q, value in A.approx_hits_per_ip_quantiles(requests).collect():
        lo = sum(1 for v in per_ip if v < value)
        hi = sum(1 for v in per_ip if v <= value)
        assert lo - 0.01 * n <= q * n <= hi + 0.01 * n


def test_sampled_share_error(spark, sf001_log):
    requests = ingested_requests(sf001_log)
    est = A.section_share(A.sampled_positions(requests, fraction=0.5, seed=3))
    exact = {r[0]: r[1] for r in requests.groupBy("section").count().collect()}
    total = sum(exact.values())
    n = est.agg(F.sum("sample_hits")).first()[0]
    for section, _, share in est.collect():
        p = exact[section] / total
        assert abs(share - p) <= 4 * (p * (1 - p) / n) ** 0.5 + 1e-9


def test_normalised_terms():
    # Made-up raw search terms.
    assert S.normalise_term("Hello+World") == "hello world"
    assert S.normalise_term("%E4%BA%91+data") == "云 data"
    assert S.normalise_term("%e4%ba%91") == "云"
    assert S.normalise_term("100%") == "100%"
    assert S.normalise_term("%FF") == "�"
    assert S.normalise_term("  A　B  ") == "a b"
    assert S.normalise_term("ＳＰＡＲＫ") == "spark"
    assert S.normalise_term("+") == ""


def test_normalised_terms_merge_spellings(spark):
    counts = spark.createDataFrame(
        [("Spark", 2), ("spark", 3), ("SPARK+", 1), ("%20", 4), ("hive", 1)], "search_term string, hits bigint"
    )
    got = sorted(tuple(r) for r in S.search_terms_normalized(counts).collect())
    assert got == [("hive", 1, 1), ("spark", 6, 3)]
