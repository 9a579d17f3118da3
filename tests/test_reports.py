"""The fourteen reports on a hand-checked log, empty input and invariants."""

from __future__ import annotations

from pyspark.sql import functions as F

from logloom.operators import reports as R
from logloom.operators.parse import accepted_requests, rejected_line_counts
from logloom.plans.jobs import report_suite
from tests.fixtures import GOLDEN, access_log, golden_log, line


def _rows(df, *order):
    return [tuple(r) for r in df.orderBy(*(order or df.columns)).collect()]


def test_golden_reports(spark):
    raw = golden_log(spark)
    log = accepted_requests(raw)
    assert _rows(rejected_line_counts(raw)) == [("bad_ip", 1)]
    assert _rows(R.distinct_ips(log)) == [("10.0.0.1",), ("10.0.0.10",), ("10.0.0.2",), ("10.0.0.3",), ("10.0.0.4",)]
    assert _rows(R.distinct_ip_count(log)) == [(5,)]
    assert _rows(R.bounce_ips(log)) == [("10.0.0.10",), ("10.0.0.4",)]
    assert _rows(R.bounce_rate(log)) == [(2, 5, 0.4)]
    assert _rows(R.search_term_counts(log)) == [("hive", 1), ("spark", 2)]
    assert _rows(R.search_total(log)) == [(3,)]
    assert _rows(R.forum_hits(log)) == [("10", 2), ("2", 1)]
    assert _rows(R.space_hits(log)) == [("61", 1)]
    for total in (R.space_total, R.wechat_total, R.picword_total, R.guide_total):
        assert _rows(total(log)) == [(1,)]
    assert _rows(R.admin_hits_by_ip(log)) == [("10.0.0.3", 2)]
    assert _rows(R.wechat_hits_by_ip(log)) == [("10.0.0.10", 1)]
    assert _rows(R.picword_hits_by_ip(log)) == [("10.0.0.1", 1)]
    for per_ip in (R.guide_hits_by_ip, R.ranklist_hits_by_ip, R.share_hits_by_ip):
        assert _rows(per_ip(log)) == [("10.0.0.2", 1)]
    assert _rows(R.blog_hits_by_ip(log)) == [("blog_index", "10.0.0.1", 1), ("blog_personal", "10.0.0.1", 1)]
    assert _rows(R.group_hits_by_ip(log)) == [("group_index", "10.0.0.1", 1), ("group_page", "10.0.0.2", 1)]
    assert _rows(R.broadcast_hits_by_ip(log)) == [
        ("broadcast_mine", "10.0.0.1", 1),
        ("broadcast_other", "10.0.0.2", 1),
    ]


def test_totals_are_wired_to_their_own_section(spark):
    # Line n of the golden log is repeated n times, so every total differs.
    lines = [line(ip, url) for n, (ip, url) in enumerate(GOLDEN, start=1) for _ in range(n)]
    log = accepted_requests(access_log(spark, lines))
    got = [_rows(t(log))[0][0] for t in (R.search_total, R.space_total, R.wechat_total, R.picword_total, R.guide_total)]
    assert got == [6, 7, 10, 11, 12]


def test_empty_input(spark):
    log = accepted_requests(access_log(spark, [line("300.1.1.1", "/forum-1-1.html")]))
    assert log.count() == 0
    assert R.forum_hits(log).count() == 0 and R.bounce_ips(log).count() == 0
    for total in (R.search_total, R.space_total, R.wechat_total, R.picword_total, R.guide_total):
        assert _rows(total(log)) == [(0,)]
    assert _rows(R.distinct_ip_count(log)) == [(0,)]
    assert _rows(R.bounce_rate(log)) == [(0, 0, None)]


def test_invariants_on_real_log(spark, sf001_log):
    log = accepted_requests(sf001_log)
    rejected = rejected_line_counts(sf001_log).agg(F.sum("n_lines")).first()[0]
    assert log.count() + rejected == sf001_log.count()
    assert R.search_term_counts(log).agg(F.sum("hits")).first()[0] == R.search_total(log).first()[0]
    assert R.space_hits(log).agg(F.sum("hits")).first()[0] == R.space_total(log).first()[0]
    assert R.bounce_ips(log).join(R.distinct_ips(log), "ip", "left_anti").count() == 0
    usage = R.visitor_section_usage(log)
    for name, per_ip in (("admin", R.admin_hits_by_ip), ("wechat", R.wechat_hits_by_ip), ("share", R.share_hits_by_ip)):
        assert _rows(usage.where(F.col("section") == name).drop("section")) == _rows(per_ip(log))
    sections = R.section_hits(log)
    assert sections.agg(F.sum("hits")).first()[0] == log.count()
    assert abs(sections.agg(F.sum("share")).first()[0] - 1.0) < 1e-9


def test_results_do_not_depend_on_partitioning(spark, sf001_log):
    one = accepted_requests(sf001_log.coalesce(1))
    many = accepted_requests(sf001_log.repartition(7))
    assert _rows(R.blog_hits_by_ip(one)) == _rows(R.blog_hits_by_ip(many))
    assert _rows(R.bounce_rate(one)) == _rows(R.bounce_rate(many))


def test_suite_equals_single_reports(spark, sf001_log):
    suite = report_suite(sf001_log.select("line"))
    log = accepted_requests(sf001_log)
    forum = suite.where(F.col("report") == "forum").select(F.col("key").alias("forum_id"), "hits")
    assert _rows(forum) == _rows(R.forum_hits(log))
    bounce = suite.where(F.col("report") == "bounce").select(F.col("key").alias("ip"))
    assert _rows(bounce) == _rows(R.bounce_ips(log))
    assert suite.where(F.col("key").isNull()).count() == 0


def test_report_aggregates_partially_before_the_shuffle(spark, sf001_log):
    plan = R.forum_hits(accepted_requests(sf001_log))._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan


def test_sort_report_orders_keys_by_bytes(spark):
    log = accepted_requests(golden_log(spark))
    assert [r[0] for r in R.sort_report(R.forum_hits(log), "forum_id").collect()] == ["10", "2"]


def test_numbered_report_counts_without_gaps(spark):
    # Made-up keys, spread over several partitions.
    rows = [(g, f"{k:03d}") for g in "ab" for k in range(40)] + [("c", "10"), ("c", "2"), ("c", "")]
    report = spark.createDataFrame(rows, "kind string, key string").repartition(6)
    got = R.numbered_report(report, "key", within=("kind",)).collect()
    assert sorted((r.kind, r.position, r.key) for r in got) == sorted(
        (g, place, key) for g in "abc" for place, key in enumerate(sorted(k for h, k in rows if h == g), 1)
    )
    whole = R.numbered_report(report, "kind", "key").collect()
    assert [r.position for r in sorted(whole, key=lambda r: (r.kind, r.key))] == list(range(1, 84))
    assert R.numbered_report(report.where("false"), "key").count() == 0
