"""Fields read from the rest of a line.  Every line here is made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from logloom.functions.fields import (
    agent_of,
    bytes_of,
    file_hour_of,
    hour_start_of,
    referrer_host_of,
    referrer_of,
    request_time_of,
    site_day_of,
    status_code_of,
    thread_id_of,
)

LINE = '10.0.0.1 - - [04/Mar/2024:23:30:00 +0000] "GET /x HTTP/1.1" 404 1234 "http://BBS.Forum.example:80/a?b" "Bot 1.0"'


def _one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v"))).first()[0]


def test_request_time_and_site_day(spark):
    assert _one(spark, request_time_of, LINE) == dt.datetime(2024, 3, 4, 23, 30)
    # Half past eleven UTC on the 4th is the 5th in site time (UTC+8).
    assert _one(spark, lambda c: site_day_of(request_time_of(c)), LINE) == dt.date(2024, 3, 5)
    assert _one(spark, lambda c: hour_start_of(request_time_of(c)), LINE) == dt.datetime(2024, 3, 4, 23, 0)
    plus8 = "1.1.1.1 - - [05/Mar/2024:07:59:59 +0800] x"
    assert _one(spark, request_time_of, plus8) == dt.datetime(2024, 3, 4, 23, 59, 59)
    assert _one(spark, lambda c: site_day_of(request_time_of(c)), plus8) == dt.date(2024, 3, 5)
    two = "[bad] [01/Jan/2024:00:00:00 +0000] [02/Jan/2024:00:00:00 +0000]"
    assert _one(spark, request_time_of, two) == dt.datetime(2024, 1, 1)
    for bad in ("[31/Feb/2024:00:00:00 +0000]", "[04/mar/2024:00:00:00 +0000]", "no time", ""):
        assert _one(spark, request_time_of, bad) is None


def test_status_and_bytes(spark):
    assert _one(spark, status_code_of, LINE) == "404"
    assert _one(spark, bytes_of, LINE) == 1234
    dash = '1.1.1.1 - - [t z] "GET / HTTP/1.1" 200 - "-" "a"'
    assert _one(spark, bytes_of, dash) is None
    shifted = '1.1.1.1 - - [t z] "GET  / HTTP/1.1" 200 5 "-" "a"'
    assert _one(spark, status_code_of, shifted) is None


def test_referrer_host_and_agent(spark):
    assert _one(spark, referrer_of, LINE) == "http://BBS.Forum.example:80/a?b"
    assert _one(spark, lambda c: referrer_host_of(referrer_of(c)), LINE) == "bbs.forum.example"
    assert _one(spark, agent_of, LINE) == "Bot 1.0"
    assert _one(spark, referrer_of, '1.1.1.1 "a" "b') is None
    assert _one(spark, lambda c: referrer_host_of(referrer_of(c)), '1 "a" "-" "x"') is None
    assert _one(spark, agent_of, '1 "a" 2 "r" "agent') is None


def test_thread_ids_and_file_hour(spark):
    assert _one(spark, thread_id_of, "/thread-963-1-2.html") == "963"
    assert _one(spark, thread_id_of, "/forum.php?mod=viewthread&tid=77&extra=page") == "77"
    assert _one(spark, thread_id_of, "/forum.php?mod=viewthread&page=2") is None
    assert _one(spark, thread_id_of, "/forum-1-1.html") is None
    assert _one(spark, file_hour_of, "web07c/access-2024030514.log") == dt.datetime(2024, 3, 5, 14)
    assert _one(spark, file_hour_of, "web07c/error.log") is None
