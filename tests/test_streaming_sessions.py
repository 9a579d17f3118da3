"""Sessions handed on when they are over, and searches matched with threads,
from made-up requests and from a whole log, in several landings."""

from __future__ import annotations

import datetime as dt

import pytest

from logloom.streaming import closed_sessions as CS
from logloom.streaming import conversions as CV
from tests.oracle import assert_same, duck, sf_dir
from tests.test_streaming import _land_and_run

START = dt.datetime(2024, 3, 1, 10, 0, tzinfo=dt.timezone.utc)
SEARCH, THREAD = "/search.php?mod=forum&srchtxt=spark", "/thread-{}-1-1.html"


def log_of(spark, requests):
    """A made-up log of (ip, request minute, url, minute of arrival)."""
    rows = []
    for k, (ip, minute, url, arrived) in enumerate(requests, 1):
        at = START + dt.timedelta(minutes=minute)
        line = f'{ip} - - [{at:%d/%b/%Y:%H:%M:%S} +0000] "GET {url} HTTP/1.1" 200 512 "-" "Agent/1.0 (test)"'
        rows.append(("web01/access-2024030110.log", k, START + dt.timedelta(minutes=arrived), line))
    return spark.createDataFrame(rows, "log_file string, line_no bigint, arrived_at timestamp, line string")


def minutes(*times):
    return tuple((t.astimezone(dt.timezone.utc) - START).total_seconds() / 60 for t in times)


def test_sessions_are_emitted_once_when_they_are_over(spark, scratch_dir):
    log = log_of(spark, [
        ("10.0.0.1", 0, "/a", 10),
        ("10.0.0.1", 60, "/a", 70),
        ("10.0.0.1", 30, "/a", 100),  # joins the two requests before
        ("10.0.0.2", 5, "/a", 125),  # exactly two hours late, still in time
        ("10.0.0.3", 5, "/a", 126),  # too late
        ("10.0.0.1", 91, "/a", 130),  # a new session
        ("10.0.0.4", 200, "/a", 210),  # 150 minutes after 60, so that is not over yet
        ("10.0.0.4", 201, "/a", 211),
        ("10.0.0.5", 232, "/a", 241),  # exactly 150 minutes after 91
    ])
    out = _land_and_run(spark, log, scratch_dir, CS.stream_closed_sessions)
    found = {(r.ip, *minutes(r.session_start, r.session_end), r.hits) for r in CS.closed_sessions(spark, out).collect()}
    assert found == {("10.0.0.1", 0, 60, 3), ("10.0.0.2", 5, 5, 1)}
    assert [(r.ip, r.line_no) for r in CS.late_requests(spark, out).collect()] == [("10.0.0.3", 5)]


def test_searches_are_matched_with_the_next_thread_in_time(spark, scratch_dir):
    log = log_of(spark, [
        ("10.0.0.1", 0, SEARCH, 10),
        ("10.0.0.1", 5, THREAD.format(7), 11),  # exactly five minutes later
        ("10.0.0.1", 3, SEARCH, 12),  # the same thread serves this search
        ("10.0.0.2", 4, SEARCH, 13),
        ("10.0.0.2", 10, THREAD.format(8), 14),  # six minutes later
        ("10.0.0.3", 1, THREAD.format(9), 15),
        ("10.0.0.3", 2, SEARCH, 16),  # the thread came before
        ("10.0.0.1", 4, THREAD.format(6), 900),  # arrives late but comes first
    ])
    out = _land_and_run(spark, log, scratch_dir, CV.stream_search_conversions)
    found = {(r.line_no, r.search_term, r.thread_id, *minutes(r.searched_at, r.opened_at)) for r in CV.matched_searches(spark, out).collect()}
    assert found == {(1, "spark", "6", 0, 4), (3, "spark", "6", 3, 4)}


def test_stored_events_are_read_once_for_each_batch(spark, scratch_dir, monkeypatch):
    read, read_stored = spark.sparkContext.accumulator(0), CV.read_stored

    def counted(batches):
        for rows in batches:
            read.add(rows.num_rows)
            yield rows

    monkeypatch.setattr(CV, "read_stored", lambda *args: (found := read_stored(*args)).mapInArrow(counted, found.schema))
    log = log_of(spark, [
        ("10.0.0.1", 4, SEARCH, 10),
        ("10.0.0.1", 4, SEARCH, 20),
        ("10.0.0.1", 6, THREAD.format(7), 30),  # serves both searches of earlier landings
        ("10.0.0.2", 6, THREAD.format(8), 40),
    ])
    out = _land_and_run(spark, log, scratch_dir, CV.stream_search_conversions)
    assert {(r.line_no, r.thread_id) for r in CV.matched_searches(spark, out).collect()} == {(1, "7"), (2, "7")}
    stored = [r["count"] for r in spark.read.parquet(f"{out}/events").groupBy("batch").count().orderBy("batch").collect()]
    assert len(stored) > 1 and read.value == sum(sum(stored[:k]) for k in range(1, len(stored) + 1))


@pytest.mark.parametrize("start, read, columns, sql", [
    (CS.stream_closed_sessions, CS.closed_sessions, "ip session_start session_end hits", CS.CLOSED_SESSIONS_SQL),
    (CV.stream_search_conversions, CV.matched_searches, "log_file line_no ip search_term searched_at thread_id opened_at", CV.SEARCH_CONVERSIONS_SQL),
])
def test_a_whole_log_gives_what_sql_states(spark, sf001_log, scratch_dir, start, read, columns, sql):
    found = read(spark, _land_and_run(spark, sf001_log, scratch_dir, start))
    assert found.columns == columns.split()
    assert_same(found, duck(sf_dir("0.001")), sql)
