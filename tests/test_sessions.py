"""Sessions built from short time buckets equal a brute-force sessioniser,
including sessions that cross hour boundaries, exact 30-minute gaps, ties
and an address active all day."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from logloom.operators.sessions import (
    peak_concurrent_sessions,
    search_follow_through,
    section_transitions,
    session_entry_sources,
    visitor_sessions,
)

SECTIONS = [None, "admin", "guide", "blog_index", "share"]
BASE = dt.datetime(2024, 3, 5, 0, 0)


def _rows():
    rnd = random.Random(5)
    rows, n = [], 0
    # A made-up busy address: a request every few minutes for a whole day.
    t = BASE
    while t < BASE + dt.timedelta(days=1):
        n += 1
        rows.append(("10.9.9.9", "f1", n, t, rnd.choice(SECTIONS)))
        t += dt.timedelta(minutes=rnd.choice([1, 7, 29, 30, 31]))
    for ip in range(40):
        t = BASE + dt.timedelta(minutes=rnd.randint(0, 3000))
        for _ in range(rnd.randint(1, 12)):
            n += 1
            rows.append((f"10.0.0.{ip}", f"f{rnd.randint(1, 3)}", n, t, rnd.choice(SECTIONS)))
            t += dt.timedelta(minutes=rnd.choice([0, 5, 30, 31, 45, 90]), seconds=rnd.choice([0, 0, 1]))
    return rows


def _brute(rows):
    sessions, transitions = Counter(), Counter()
    by_ip = {}
    for ip, lf, ln, t, sec in rows:
        by_ip.setdefault(ip, []).append((t, lf, ln, sec))
    for ip, items in by_ip.items():
        items.sort()
        cur = None
        prev = None
        for t, lf, ln, sec in items:
            if prev is None or t - prev[0] > dt.timedelta(minutes=30):
                if cur:
                    sessions[(ip, cur[0], cur[1], cur[2], len(cur[3]))] += 1
                cur = [t, t, 0, set()]
            else:
                transitions[(prev[1] or "none", sec or "none")] += 1
            cur[1] = t
            cur[2] += 1
            if sec:
                cur[3].add(sec)
            prev = (t, sec)
        sessions[(ip, cur[0], cur[1], cur[2], len(cur[3]))] += 1
    return sessions, transitions


def test_sessions_and_transitions_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(
        rows, "ip string, log_file string, line_no bigint, request_time timestamp, section string"
    )
    want_sessions, want_transitions = _brute(rows)
    got_sessions = Counter(tuple(r) for r in visitor_sessions(df).collect())
    assert got_sessions == want_sessions
    got_transitions = Counter({(r[0], r[1]): r[2] for r in section_transitions(df).collect()})
    assert got_transitions == want_transitions
    assert sum(got_transitions.values()) == len(rows) - sum(want_sessions.values())


def _visits(spark):
    """A made-up log: (ip, minutes after 15:00 UTC, url, search term, section, referrer)."""
    thread, search, other = "/thread-7-1-1.html", "/search.php?q=", "/x"
    rows = [
        ("10.0.0.1", 0, search, "a", None, "http://Ex.org/p"),
        ("10.0.0.1", 1, other, None, "guide", None),
        ("10.0.0.1", 29, thread, None, None, None),  # follows a, several buckets later
        ("10.0.0.1", 30, search, "b", None, None),
        ("10.0.0.1", 31, search, "a", None, None),  # b led nowhere
        ("10.0.0.1", 62, thread, None, "guide", None),  # another session: a led nowhere
        ("10.0.0.2", 31, search, "", None, "-"),
        ("10.0.0.2", 31, thread, None, None, "-"),  # same second, later line
        ("10.0.0.3", 50, other, None, None, "http://ex.org"),
        ("10.0.0.3", 70, other, None, None, None),  # past the site's midnight at 16:00 UTC
    ]
    start = dt.datetime(2024, 3, 5, 15, 0, tzinfo=dt.timezone.utc)
    rows = [(ip, "f", k, start + dt.timedelta(minutes=m), *more) for k, (ip, m, *more) in enumerate(rows)]
    names = "url string, search_term string, section string, referrer string"
    return spark.createDataFrame(rows, f"ip string, log_file string, line_no bigint, request_time timestamp, {names}")


def test_searches_that_lead_to_a_thread(spark):
    got = {tuple(r) for r in search_follow_through(_visits(spark)).collect()}
    assert got == {("a", 2, 1, 0.5), ("b", 1, 0, 0.0), ("", 1, 1, 1.0)}


def test_sessions_by_entry(spark):
    got = {tuple(r) for r in session_entry_sources(_visits(spark)).collect()}
    assert got == {("ex.org", None, 2, 0, 7), (None, "guide", 1, 1, 1), (None, None, 1, 0, 2)}


def test_most_sessions_open_at_once(spark):
    peaks = peak_concurrent_sessions(visitor_sessions(_visits(spark)))
    got = {(str(r.day), r.peak, r.at) for r in peaks.selectExpr("day", "peak", "unix_seconds(peak_at) % 86400 / 60 - 900 AS at").collect()}
    # At minute 31 the first session ends and the second is open.
    assert got == {("2024-03-05", 2, 31.0), ("2024-03-06", 2, 62.0)}
    assert peak_concurrent_sessions(visitor_sessions(_visits(spark).limit(0))).collect() == []
