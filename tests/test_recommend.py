"""Recommended threads: never read before, as many as there are, within a
visitor's taste, and about as often read later as the most popular ones."""

from __future__ import annotations

from pyspark.sql import functions as F

from logloom.functions.fields import site_day_of, thread_id_of
from logloom.operators import recommend
from logloom.operators.parse import timed_requests
from logloom.operators.recommend import thread_recommendations, thread_views
from logloom.sources.tables import read_access_log
from tests.oracle import sf_dir


def by_ip(rows):
    found = {}
    for ip, rank, thread in sorted(rows):
        found.setdefault(ip, []).append(thread)
        assert rank == len(found[ip])
    return found


def test_as_often_read_later_as_popular_threads(spark):
    timed = timed_requests(read_access_log(spark, sf_dir("0.01")), fields=("ip", "url")).checkpoint()
    read = {}
    for ip, thread in thread_views(timed).collect():
        read.setdefault(ip, set()).add(thread)
    days = timed.select("ip", thread_id_of("url").alias("thread"), site_day_of("request_time").alias("day"))
    last = days.agg(F.max("day")).first()[0]
    later = {tuple(r) for r in days.where(F.datediff(F.lit(last), "day") < 7).select("ip", "thread").distinct().collect()}
    found = by_ip(thread_recommendations(thread_views(timed)).collect())

    readers = {}
    for threads in read.values():
        for t in threads:
            readers[t] = readers.get(t, 0) + 1
    popular = sorted(readers, key=lambda t: (-readers[t], t.encode()))
    hits = usual = 0
    assert found.keys() == read.keys()
    for ip, threads in read.items():
        assert len(found[ip]) == len(set(found[ip])) == min(10, len(readers) - len(threads))
        assert threads.isdisjoint(found[ip])
        hits += sum((ip, t) in later for t in found[ip])
        usual += sum((ip, t) in later for t in [t for t in popular if t not in threads][:10])
    assert usual >= 100 and hits >= 0.8 * usual


def test_tastes_heavy_readers_and_few_threads(spark, monkeypatch):
    # Made-up visitors read six of their side's twenty threads; one reads nearly all.
    views = [(f"{side}{v}", f"{side}-{(v * 7 + k * (1 + v % 3)) % 20}") for side in "ab" for v in range(150) for k in range(6)]
    views += [("all", f"{side}-{k}") for side in "ab" for k in range(18)]
    table = spark.createDataFrame(sorted(set(views)), "ip string, thread_id string")
    monkeypatch.setattr(recommend, "PAGE", 12)
    monkeypatch.setattr(recommend, "PRIOR", 5)
    monkeypatch.setattr(recommend, "GROUPS", 2)
    found = by_ip(thread_recommendations(table).collect())
    assert set(found["all"]) == {"a-18", "a-19", "b-18", "b-19"}
    near = [t[0] == ip[0] for ip, threads in found.items() if ip != "all" for t in threads]
    assert len(found) == 301 and sum(near) > 0.9 * len(near)
    assert thread_recommendations(table.limit(0)).count() == 0
