"""Sessions that meet other addresses' bursts equal those of a plain search."""

from __future__ import annotations

import datetime as dt
import random

from logloom.operators.bursts import admin_bursts, sessions_during_bursts

START = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
TEN = dt.timedelta(minutes=10)


def test_equals_a_plain_search(spark):
    rnd = random.Random(4)
    sessions = []
    for k in range(300):
        begin = START + dt.timedelta(seconds=rnd.randint(-40, 400) * 150)
        sessions.append((f"10.0.0.{k % 9}", begin, begin + dt.timedelta(seconds=rnd.choice([0, 0, 599, 600, 5000, 90_000])), k + 1))
    sessions = list({s[:2]: s for s in sessions}.values())
    bursts = {(f"10.0.0.{rnd.randint(0, 12)}", START + TEN * rnd.randint(10, 60)) for _ in range(40)}
    want = set()
    for ip, begin, end, hits in sessions:
        met = sum(other != ip and end >= t and begin < t + TEN for other, t in bursts)
        want |= {(ip, begin, hits, met)} if met else set()
    # A made-up burst is 20 admin requests in its window; 19 are none.
    hits = [(ip, t + dt.timedelta(seconds=29 * k), "admin") for ip, t in bursts for k in range(20)]
    hits += [("10.0.0.50", START + TEN * 20 + dt.timedelta(seconds=k), "admin") for k in range(19)]
    timed = spark.createDataFrame(hits, "ip string, request_time timestamp, section string")
    table = spark.createDataFrame(sessions, "ip string, session_start timestamp, session_end timestamp, hits long")
    found = sessions_during_bursts(table, admin_bursts(timed)).collect()
    assert {(r.ip, r.session_start.replace(tzinfo=dt.timezone.utc), r.hits, r.bursts) for r in found} == want and len(found) == len(want) > 100
    assert sessions_during_bursts(table, admin_bursts(timed, min_hits=99)).count() == 0
