"""Every streaming job, run over three arrival-ordered landings with a stop
and restart after each, ends equal to its batch counterpart."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from logloom.operators import sessions as SS
from logloom.operators import traffic as T
from logloom.operators.parse import parse_access_log, timed_requests
from logloom.plans.ingest import arrival_cut_points
from logloom.streaming import jobs as S


def _land_and_run(spark, log, folder, start):
    landing, out, ck = (os.path.join(folder, p) for p in ("landing", "out", "ck"))
    bounds = [None] + arrival_cut_points(log, 3) + [None]
    for i, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:])):
        part = log
        if lo is not None:
            part = part.where(F.col("arrived_at") > F.lit(lo))
        if hi is not None:
            part = part.where(F.col("arrived_at") <= F.lit(hi))
        part.write.parquet(os.path.join(landing, f"arrival={i}"))
        start(S.read_arrivals(spark, landing + "/*"), out, ck).awaitTermination()
    return out


def _same(a, b):
    assert Counter(map(tuple, a.collect())) == Counter(map(tuple, b.select(*a.columns).collect()))


@pytest.fixture(scope="module")
def timed(spark, sf001_log):
    return T.with_time(timed_requests(sf001_log, "request_time"))


def test_section_hits_hourly(spark, sf001_log, scratch_dir, timed):
    out = _land_and_run(spark, sf001_log, scratch_dir, S.stream_section_hits_hourly)
    _same(S.section_hits_hourly(spark, out), T.hourly_section_hits(timed))


def test_unique_visitors_daily(spark, sf001_log, scratch_dir, timed):
    out = _land_and_run(spark, sf001_log, scratch_dir, S.stream_unique_visitors_daily)
    _same(S.unique_visitors_daily(spark, out), T.daily_traffic(timed))


def test_rejects_per_file(spark, sf001_log, scratch_dir):
    out = _land_and_run(spark, sf001_log, scratch_dir, S.stream_rejects_per_file)
    batch = (
        parse_access_log(sf001_log)
        .where(F.col("status") != "ok")
        .groupBy("log_file", "arrived_at", "status")
        .agg(F.count("*").alias("n_lines"))
    )
    _same(S.rejects_per_file(spark, out), batch)


def test_visitor_profiles(spark, sf001_log, scratch_dir, timed):
    out = _land_and_run(spark, sf001_log, scratch_dir, S.stream_visitor_profile_upsert)
    _same(S.visitor_profiles(spark, out), T.visitor_activity_span(timed))


def test_visitor_sessions(spark, sf001_log, scratch_dir, timed):
    out = _land_and_run(spark, sf001_log, scratch_dir, S.stream_visitor_sessions)
    _same(S.visitor_sessions_current(spark, out), SS.visitor_sessions(timed))


def test_top_search_terms_hourly(spark, sf001_log, scratch_dir, timed):
    out = _land_and_run(spark, sf001_log, scratch_dir, S.stream_top_search_terms_hourly)
    got = S.top_search_terms_hourly(spark, out)
    counts = timed.where(F.col("search_term").isNotNull()).groupBy("hour_start", "search_term").count()
    best = counts.groupBy("hour_start").agg(F.max("count").alias("top"))
    first = got.where(F.col("rank") == 1).join(best, "hour_start")
    assert first.where(F.col("hits") != F.col("top")).count() == 0
    assert got.groupBy("hour_start").count().where("count > 10").count() == 0


def test_admin_alerts_raised_once(spark, sf001_log, scratch_dir, timed):
    out = _land_and_run(spark, sf001_log, scratch_dir, S.stream_admin_burst_alerts)
    alerts = S.admin_burst_alerts(spark, out)
    windows = (
        timed.where(F.col("section") == "admin")
        .groupBy("ip", F.window("request_time", "10 minutes").getField("start").alias("window_start"))
        .agg(F.count("*").alias("admin_hits"))
        .where("admin_hits >= 20")
    )
    _same(alerts, windows)
    assert alerts.count() == alerts.select("ip", "window_start").distinct().count()


def test_admin_alert_counts_late_rows_once(spark, scratch_dir):
    # A made-up burst: 22 admin hits within ten minutes, then 3 more for the
    # same window arriving a day later in another file.
    import datetime as dt

    def row(f, n, arrived, minute):
        stamp = f"05/Mar/2024:10:{minute:02d}:00 +0000"
        text = f'10.7.7.7 - - [{stamp}] "GET /admin.php?x={n} HTTP/1.1" 200 1 "-" "made-up"'
        return (f, n, arrived, text)

    first = [row("web01/access-2024030510.log", n, dt.datetime(2024, 3, 5, 11, 5), n % 9) for n in range(1, 23)]
    late = [row("web02/access-2024030510.log", n, dt.datetime(2024, 3, 6, 11, 5), 1) for n in range(1, 4)]
    schema = "log_file string, line_no bigint, arrived_at timestamp, line string"
    landing, out, ck = (os.path.join(scratch_dir, p) for p in ("landing", "out", "ck"))
    for i, rows in enumerate((first, late)):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(landing, f"arrival={i}"))
        S.stream_admin_burst_alerts(S.read_arrivals(spark, landing + "/*"), out, ck).awaitTermination()
    got = [tuple(r) for r in S.admin_burst_alerts(spark, out).collect()]
    assert got == [("10.7.7.7", dt.datetime(2024, 3, 5, 10, 0), 25)]
    raised = S.raised_alerts(spark, out).rows().collect()
    assert len(raised) == 1 and raised[0]["hits_when_raised"] == 22


def test_session_store_keeps_sessions_and_not_their_requests(spark, scratch_dir):
    import datetime as dt

    from logloom.streaming.sessions import SessionStore

    noon = dt.datetime(2024, 3, 5, 12, tzinfo=dt.timezone.utc)
    store = SessionStore(spark, scratch_dir)
    # A made-up busy address: 50 requests in one minute, 3 an hour later, then a late one between.
    batches = [[(k, "admin") for k in range(50)], [(3600 + k, "share") for k in range(3)], [(1800, "admin")]]
    for batch, requests in enumerate(batches, 1):
        rows = [("10.0.0.1", f"file{batch}", k, noon + dt.timedelta(seconds=t), section) for k, (t, section) in enumerate(requests)]
        store.apply(spark.createDataFrame(rows, "ip string, log_file string, line_no long, request_time timestamp, section string"), batch)
    found = [(r.session_start.timestamp(), r.session_end.timestamp(), r.hits, r.sections) for r in store.current().collect()]
    assert found == [(noon.timestamp(), noon.timestamp() + 3602, 54, 2)]
    stored = spark.read.option("recursiveFileLookup", True).parquet(scratch_dir)
    assert stored.count() == 4  # a session for each batch, and that the second is gone


def test_session_store_works_out_a_batch_once(spark, scratch_dir):
    import datetime as dt

    from logloom.streaming.sessions import SessionStore

    noon = dt.datetime(2024, 3, 5, 12, tzinfo=dt.timezone.utc)
    schema = "ip string, log_file string, line_no long, request_time timestamp, section string"
    store, read = SessionStore(spark, scratch_dir), spark.sparkContext.accumulator(0)

    def counted(batches):
        for rows in batches:
            read.add(rows.num_rows)
            yield rows

    # Made-up requests of two days, then one that exactly reaches both sessions of the first
    # day, one without an address, and none at all.
    batches = [[("10.0.0.1", 0), ("10.0.0.1", 60), ("10.0.0.1", 1440), (None, 0)], [("10.0.0.1", 30), (None, 10)], []]
    for batch, requests in enumerate(batches, 1):
        rows = [(ip, f"file{batch}", k, noon + dt.timedelta(minutes=t), None) for k, (ip, t) in enumerate(requests)]
        store.apply(spark.createDataFrame(rows, schema).mapInArrow(counted, schema), batch)
    assert read.value == 6
    found = {(r.ip, (r.session_start.timestamp() - noon.timestamp()) / 60, (r.session_end.timestamp() - noon.timestamp()) / 60, r.hits) for r in store.current().collect()}
    assert found == {("10.0.0.1", 0, 60, 3), ("10.0.0.1", 1440, 1440, 1), (None, 0, 0, 1), (None, 10, 10, 1)}


def test_session_store_matches_full_recount_after_every_batch(spark, scratch_dir):
    # Made-up requests for a few addresses, delivered in shuffled batches so
    # late rows bridge, extend and split sessions already stored.
    import datetime as dt
    import random

    from logloom.streaming.sessions import SessionStore

    rnd = random.Random(11)
    base = dt.datetime(2024, 3, 5, 22, 0)
    rows = []
    for ip in ("10.1.0.1", "10.1.0.2", "10.1.0.3"):
        t = base
        for n in range(60):
            t += dt.timedelta(minutes=rnd.choice([3, 20, 30, 31, 50, 200]))
            rows.append((ip, "f", len(rows), t, rnd.choice([None, "admin", "guide"])))
    rnd.shuffle(rows)
    schema = "ip string, log_file string, line_no bigint, request_time timestamp, section string"
    store = SessionStore(spark, os.path.join(scratch_dir, "sessions"))
    seen = []
    for batch, start in enumerate(range(0, len(rows), 30), start=1):
        chunk = rows[start : start + 30]
        seen += chunk
        store.apply(spark.createDataFrame(chunk, schema), batch)
        want = SS.visitor_sessions(spark.createDataFrame(seen, schema))
        _same(store.current(), want)


JOBS = [
    (S.stream_section_hits_hourly, S.section_hits_hourly),
    (S.stream_unique_visitors_daily, S.unique_visitors_daily),
    (S.stream_rejects_per_file, S.rejects_per_file),
    (S.stream_top_search_terms_hourly, S.top_search_terms_hourly),
    (S.stream_visitor_profile_upsert, S.visitor_profiles),
    (S.stream_visitor_sessions, S.visitor_sessions_current),
    (S.stream_admin_burst_alerts, S.admin_burst_alerts),
]


@pytest.mark.parametrize("start, read", JOBS)
def test_first_batch_without_requests(spark, scratch_dir, start, read):
    # Made-up lines: a rejected one first, then a search in two differing
    # copies, of which the earlier arrival counts.
    import datetime as dt

    def line(ip, term):
        return f'{ip} - - [05/Mar/2024:10:00:00 +0000] "GET /search.php?mod=forum&srchtxt={term}&page=1 HTTP/1.1" 200 1 "-" "made-up"'

    when = dt.datetime(2024, 3, 5, 11)
    name = "web01/access-2024030510.log"
    first = [(name, 1, when, line("unknown", "x"))]
    second = [(name, 2, when + dt.timedelta(hours=2), line("10.0.0.2", "late")), (name, 2, when, line("10.0.0.1", "early"))]
    landing, out, ck = (os.path.join(scratch_dir, p) for p in ("landing", "out", "ck"))
    for i, rows in enumerate((first, second)):
        spark.createDataFrame(rows, S.ACCESS_LOG_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, f"arrival={i}"))
        start(S.read_arrivals(spark, landing + "/*"), out, ck).awaitTermination()
        found = [r.asDict() for r in read(spark, out).collect()]
        assert i or not found or read is S.rejects_per_file
    assert len(found) == (0 if read is S.admin_burst_alerts else 1)
    assert found == [] or found[0].get("ip", "10.0.0.1") == "10.0.0.1" and found[0].get("search_term", "early") == "early"
