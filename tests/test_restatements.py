"""Report numbers that late deliveries change."""

from __future__ import annotations

import datetime as dt

from logloom.plans import jobs as J
from logloom.plans import queries as Q
from tests.fixtures import line
from tests.oracle import assert_same, duck, sf_dir


def test_late_rows_change_numbers(spark):
    # Made-up deliveries of the file of 10:00, due until 12:00.
    rows = [
        ("10.0.0.1", "/forum-2-1.html", "web01/access-2024010110.log", 12),
        ("10.0.0.1", "/forum-2-1.html", "web01/access-2024010110.log", 13),
        ("10.0.0.2", "/admin.php", "web01/access-2024010110.log", 13),
        ("10.0.0.3", "/admin.php", "web01/access-2024010110.log", 11),
        ("10.0.0.3", "/admin.php", "web01/unnamed.log", 23),
        ("300.0.0.1", "/admin.php", "web01/access-2024010110.log", 13),
    ]
    at = lambda hour: dt.datetime(2024, 1, 1, hour, tzinfo=dt.timezone.utc)
    log = spark.createDataFrame(
        [(f, k, at(hour), line(ip, url)) for k, (ip, url, f, hour) in enumerate(rows, 1)],
        "log_file string, line_no bigint, arrived_at timestamp, line string",
    )
    assert set(map(tuple, J.report_restatements(log).collect())) == {
        ("visitors", "10.0.0.1", 1, 2),
        ("bounce", "10.0.0.1", 1, 0),
        ("forum", "2", 1, 2),
        ("visitors", "10.0.0.2", 0, 1),
        ("bounce", "10.0.0.2", 0, 1),
        ("admin", "10.0.0.2", 0, 1),
    }
    assert J.report_restatements(log.where("arrived_at IS NULL")).collect() == []


def test_a_whole_log_gives_what_sql_states(spark):
    found = Q.report_restatements(spark, sf_dir("0.01"))
    assert found.count() > 0
    assert_same(found, duck(sf_dir("0.01")), J.REPORT_RESTATEMENTS_SQL)
