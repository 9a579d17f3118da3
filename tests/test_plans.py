"""Physical plan properties: no Python on the hot path, partial
aggregation before the shuffle, and scans that read only what they need."""

from __future__ import annotations

import pytest
from logloom.operators import models as M
from logloom.operators import search as S
from logloom.operators import traffic as T
from logloom.plans import queries as Q
from tests.oracle import sf_dir

LINE_ONLY = [
    "forum_hits",
    "search_term_counts",
    "admin_hits_by_ip",
    "blog_hits_by_ip",
    "distinct_ips",
    "bounce_rate",
    "section_hits",
    "visitor_section_usage",
    "rejected_line_counts",
    "search_total",
]


def _plan(spark, name):
    df = getattr(Q, name)(spark, sf_dir("0.001"))
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LINE_ONLY)
def test_scan_reads_only_the_line(spark, name):
    plan = _plan(spark, name)
    assert "ReadSchema: struct<line:string>" in plan


@pytest.mark.parametrize("name", ["forum_hits", "admin_hits_by_ip", "daily_traffic", "user_agent_hits"])
def test_partial_aggregation_before_exchange(spark, name):
    plan = _plan(spark, name)
    assert "partial_" in plan and "Exchange hashpartitioning" in plan


def test_text_logs_to_report_text(spark, scratch_dir):
    # Made-up log lines: three visitors, one rejected line, one group page.
    tail = '- - [03/Mar/2024:16:03:11 +0800] "GET {} HTTP/1.1" 200 10 "-" "-"'
    hits = [("10.0.0.2", "/group.php"), ("10.0.0.10", "/"), ("10.0.0.2", "/"), ("10.0.0.3", "/"), ("nobody", "/")]
    for k, (ip, url) in enumerate(hits):
        with open(f"{scratch_dir}/part{k}.log", "w") as file:
            file.write(f"{ip} {tail.format(url)}\n")
    lines = {}
    for report, line_no, line in sorted(map(tuple, Q.suite_report_text(spark, scratch_dir).collect())):
        lines.setdefault(report, []).append(line)
        assert line_no == len(lines[report])
    assert lines["visitors"] == ["10.0.0.10", "10.0.0.2", "10.0.0.3", "总数:3"]
    assert lines["bounce"] == ["跳出IP为：", "10.0.0.10", "10.0.0.3", "跳出率:66.67%"]
    assert lines["group_index"] == ["10.0.0.2\t1"] and "group_page" not in lines


def test_top_terms_take_one_aggregate(spark):
    # Made-up searches.
    log = spark.createDataFrame([("a",)] * 9 + [("b",)], "search_term string")
    plan = S.approx_top_search_terms(log)._jdf.queryExecution().executedPlan().toString()
    assert "MapInPandas" not in plan and plan.count("Scan") == 1
    assert sorted(map(tuple, S.approx_top_search_terms(log).collect())) == [("a", 9), ("b", 1)]


def test_crawler_share_counts_every_section(spark):
    # Made-up addresses.
    requests = spark.createDataFrame([("x", "forum"), ("x", None), ("y", "forum"), ("y", "forum")], "ip string, section string")
    flags = spark.createDataFrame([("x", True), ("y", False)], "ip string, is_crawler boolean")
    got = {r.section: tuple(r)[1:] for r in M.crawler_section_share(requests, flags).collect()}
    assert got == {"forum": (3, 1, 1 / 3), None: (1, 1, 1.0)}


def test_retention_counts_weeks_without_visitors(spark):
    # Made-up visits in three weeks from Monday, 4 March 2024.
    visits = [("x", "2024-03-05"), ("x", "2024-03-19"), ("x", "2024-03-20"), ("y", "2024-03-10"), ("z", "2024-03-12")]
    timed = spark.createDataFrame(visits, "ip string, at string").selectExpr("ip", "timestamp(at) AS request_time")
    got = sorted((str(r[0]), *r[1:]) for r in T.visitor_retention_cohorts(timed).collect())
    assert got == [
        ("2024-03-04", 0, 2, 1.0), ("2024-03-04", 1, 0, 0.0), ("2024-03-04", 2, 1, 0.5),
        ("2024-03-11", 0, 1, 1.0), ("2024-03-11", 1, 0, 0.0),
    ]
