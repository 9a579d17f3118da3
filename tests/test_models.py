"""Quality bars of the learned views, and PageRank against a dense solver."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from logloom.operators.graph import pagerank
from logloom.operators.models import returning_visitor_forecast
from logloom.plans import queries as Q
from tests.oracle import sf_dir


def test_crawler_classifier_accuracy(spark):
    d = sf_dir("0.01")
    scored = Q.crawler_classifier(spark, d)
    labels = spark.read.parquet(f"{d}/ip_labels.parquet")
    joined = scored.join(labels, "ip")
    if joined.count() >= 50:
        acc = joined.agg(F.avg(((F.col("label") == "crawler") == F.col("is_crawler")).cast("double"))).first()[0]
        assert acc >= 0.85
    assert scored.where("ip = '198.18.7.21'").first()["is_crawler"]
    assert scored.count() == scored.select("ip").distinct().count()


def test_forecast_beats_last_week(spark):
    d = sf_dir("0.01")
    f = Q.hourly_traffic_forecast(spark, d).toPandas().sort_values("hour_start")
    series = Q.M.hourly_series(Q._timed(spark, d)).toPandas().set_index("hour_start")["actual"]
    naive = np.array([series.get(h - pd.Timedelta(hours=168), 0) for h in f.hour_start])
    assert len(f) == 168 and (f.forecast >= 0).all()
    assert np.mean(np.abs(f.forecast - f.actual)) <= np.mean(np.abs(naive - f.actual))


def test_pagerank_matches_dense_solution(spark):
    # A made-up graph with a dangling page and a self-loop.
    edges = [("a", "b", 3), ("a", "c", 1), ("b", "c", 2), ("c", "a", 1), ("c", "d", 1), ("b", "b", 1), ("e", "a", 2)]
    df = spark.createDataFrame(edges, "src string, dst string, weight bigint")
    got = {r[0]: r[1] for r in pagerank(df, tolerance=1e-13).collect()}
    nodes = sorted({s for s, _, _ in edges} | {t for _, t, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, t, w in edges:
        m[idx[t], idx[s]] += w
    out = m.sum(axis=0)
    for j in range(n):
        m[:, j] = m[:, j] / out[j] if out[j] else 1.0 / n
    a = 0.15 / n * np.ones((n, n)) + 0.85 * m
    vals, vecs = np.linalg.eig(a)
    v = np.real(vecs[:, np.argmax(np.real(vals))])
    v = v / v.sum()
    for node in nodes:
        assert abs(got[node] - v[idx[node]]) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_segments_and_anomalies_cover_every_ip_and_hour(spark):
    d = sf_dir("0.001")
    segs = Q.visitor_segments_kmeans(spark, d)
    assert segs.count() == Q.ingest_access_log(spark, d).select("ip").distinct().count()
    hours = Q.anomalous_traffic_hours(spark, d)
    assert hours.count() == hours.select("hour_start").distinct().count()


def test_crawler_classifier_with_one_labeled_class(spark):
    from logloom.operators.models import crawler_classifier
    from logloom.operators.parse import ingested_requests
    from logloom.sources.tables import read_access_log

    d = sf_dir("0.001")
    requests = ingested_requests(read_access_log(spark, d), "request_time", "status_code", "referrer", "agent")
    labels = spark.read.parquet(f"{d}/ip_labels.parquet").where("label = 'crawler'")
    scored = crawler_classifier(requests, labels)
    assert scored.count() == requests.select("ip").distinct().count()
    assert scored.where("crawler_score < 0 or crawler_score > 1").count() == 0


def test_anomalous_hours_match_brute_force(spark):
    import math

    d = sf_dir("0.001")
    got = Q.anomalous_traffic_hours(spark, d).toPandas().set_index("hour_start")
    series = Q.M.hourly_series(Q._timed(spark, d)).toPandas()
    series["hod"] = (series.hour_start + pd.Timedelta(hours=8)).dt.hour

    def lower_median(values):
        ordered = sorted(values)
        return ordered[max(math.ceil(0.5 * len(ordered)) - 1, 0)]

    for hod, group in series.groupby("hod"):
        expected = lower_median(group.actual)
        spread = lower_median([abs(a - expected) for a in group.actual]) * 1.4826
        for _, row in group.iterrows():
            z = (row.actual - expected) / max(spread, 1.0)
            assert abs(got.loc[row.hour_start, "robust_z"] - z) < 1e-9
            assert bool(got.loc[row.hour_start, "is_anomaly"]) == (abs(z) > 3.5)


def test_segments_cover_each_ip_once_with_valid_labels(spark):
    d = sf_dir("0.001")
    segs = Q.visitor_segments_kmeans(spark, d).toPandas()
    assert segs.ip.is_unique
    assert segs.segment.between(0, 5).all()
    from logloom.functions.tokens import SECTIONS

    allowed = {name for name, _ in SECTIONS} | {"none"}
    assert set(segs.top_section) <= allowed
    assert (segs.hits > 0).all()


def test_pagerank_with_links_over_several_tasks(spark, monkeypatch):
    monkeypatch.setattr("logloom.operators.graph.TASK_LINKS", 2)
    # Made-up pages that mostly lead to /out, which leads nowhere.
    edges = [("/a", "/b", 1), ("/b", "/c", 1), ("/c", "/a", 1), ("/a", "/out", 9), ("/b", "/out", 9), ("/d", "/a", 2)]
    got = {r[0]: r[1] for r in pagerank(spark.createDataFrame(edges, "src string, dst string, weight long")).collect()}
    sent = {page: sum(w for u, _, w in edges if u == page) for page in got}
    want = dict.fromkeys(got, 1 / 5)
    for _ in range(200):
        alike = 0.15 / 5 + 0.85 * want["/out"] / 5
        want = {v: alike + 0.85 * sum(want[u] * w / sent[u] for u, t, w in edges if t == v) for v in want}
    assert got.keys() == {"/a", "/b", "/c", "/d", "/out"}
    assert all(abs(got[page] - want[page]) < 1e-9 for page in want)


def test_pagerank_reports_that_it_has_not_converged(spark):
    import pytest

    from logloom.operators.graph import pagerank

    edges = spark.createDataFrame([("/a", "/b", 1), ("/b", "/c", 1), ("/c", "/a", 2), ("/a", "/c", 1)], "src string, dst string, weight long")
    with pytest.raises(RuntimeError, match="still changes"):
        pagerank(edges, max_iterations=2)


def test_regular_visitors_are_expected_back(spark):
    noon = dt.datetime(2024, 3, 1, 4, tzinfo=dt.timezone.utc)
    # Made-up visitors over 28 days: ten come daily, ten came once, one is new in the last week.
    visits = [(f"10.0.0.{k}", day) for k in range(10) for day in range(28)]
    visits += [(f"10.0.1.{k}", k) for k in range(10)] + [("10.0.2.1", 27)]
    rows = [(ip, noon + dt.timedelta(days=day)) for ip, day in visits]
    timed = spark.createDataFrame(rows, "ip string, request_time timestamp")
    got = {r.ip: r for r in returning_visitor_forecast(timed).collect()}
    assert set(got) == {ip for ip, _ in visits} - {"10.0.2.1"}
    for ip, row in got.items():
        assert row.returned == ip.startswith("10.0.0.")
        assert (row.return_probability > 0.5) == row.returned
    assert returning_visitor_forecast(timed.limit(0)).collect() == []
