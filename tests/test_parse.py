"""Tokenising, address validation, status and extracted fields."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from logloom.functions.tokens import piece
from logloom.operators.parse import accepted_requests, parse_access_log, rejected_line_counts
from tests.fixtures import access_log, line

ADDRESSES = [
    ("0.0.0.0", "ok"),
    ("255.255.255.255", "ok"),
    ("01.02.03.04", "ok"),
    ("001.2.3.4", "bad_ip"),
    ("256.1.1.1", "bad_ip"),
    ("1.2.3", "bad_ip"),
    ("1.2.3.4.5", "bad_ip"),
    ("::1", "bad_ip"),
    ("1.2.3.4,", "bad_ip"),
    ("1.2.3.4 ", "bad_ip"),
    ("1.2.3.4\n", "bad_ip"),
    ("-", "bad_ip"),
    ("unknown", "bad_ip"),
]

WHOLE_LINES = [
    ("", "bad_ip", None),
    (' 10.0.0.1 - - [t z] "GET /', "bad_ip", None),
    ("   ", "short_line", None),
    ("10.0.0.1 - - truncated", "short_line", None),
    ("10.0.0.1 a b c d e   ", "short_line", None),
    ('10.0.0.1  - - [t z] "GET /', "ok", '"GET'),
    ('10.0.0.1 - - [t z] "GET /x HTTP/1.1"\r', "ok", "/x"),
]

URLS = [
    ("/search.php?mod=forum&srchtxt=spark&x=1", "ok", "search_term", "spark"),
    ("/search.php?mod=forum&srchtxt=%E4%BA%91+data", "ok", "search_term", "%E4%BA%91+data"),
    ("/search.php?srchtxt=hive&mod=forum", "ok", "search_term", "forum"),
    ("/search.php?mod=forum&srchtxt=&page=1", "ok", "search_term", ""),
    ("/search.php?mod=forum&srchtxt=a=b", "ok", "search_term", "a"),
    ("/search.php?mod=forum&page=2", "ok", "search_term", None),
    ("/search.php?srchtxt=hive", "bad_url", None, None),
    ("/search.php?mod=forum&srchtxt=", "bad_url", None, None),
    ("/search.php?mod=forum&srchtxt=&", "bad_url", None, None),
    ("/forum-53-1.html", "ok", "forum_id", "53"),
    ("/forum-53.html", "ok", "forum_id", "53.html"),
    ("/forum--1.html", "ok", "forum_id", ""),
    ("/forum-", "bad_url", None, None),
    ("/space-uid-61.html", "ok", "space_uid", "61"),
    ("/space-uid-61?x=1", "ok", "space_uid", "61?x=1"),
    ("/space-uid-.html", "ok", "space_uid", ""),
    ("/space-username-a.html", "ok", "space_uid", None),
    ("/space-uid-", "bad_url", None, None),
    ("/space-uid-.", "bad_url", None, None),
    ("/plugin.php?idle=1", "ok", "section", "picword"),
    ("/admin.php.bak", "ok", "section", "admin"),
    ("/Admin.php", "ok", "section", None),
    ("/huxAwx-qr.html", "ok", "section", None),
    ("/home.php?mod=space&uid=5&do=blog", "ok", "section", None),
    ("/home.php?mod=follow&view=follower", "ok", "section", "broadcast_mine"),
    ("/home.php?mod=space&do=share&view=me", "ok", "section", None),
    ("/forum.php?view=hot&mod=guide", "ok", "section", None),
]


def _status(spark, lines):
    rows = parse_access_log(access_log(spark, lines)).orderBy("line_no").select("status").collect()
    return [r[0] for r in rows]


def test_addresses(spark):
    assert _status(spark, [line(ip, "/") for ip, _ in ADDRESSES]) == [s for _, s in ADDRESSES]


def test_whole_lines(spark):
    parsed = parse_access_log(access_log(spark, [t for t, _, _ in WHOLE_LINES])).orderBy("line_no")
    got = [(r["status"], r["url"] if r["status"] == "ok" else None) for r in parsed.collect()]
    assert got == [(s, u) for _, s, u in WHOLE_LINES]


@pytest.mark.parametrize("url,status,column,value", URLS)
def test_urls(spark, url, status, column, value):
    lines = access_log(spark, [line("10.0.0.1", url)])
    assert _status(spark, [line("10.0.0.1", url)]) == [status]
    if status == "ok" and column is not None:
        (row,) = accepted_requests(lines).collect()
        assert row[column] == value


def _java_piece(s, d, i):
    parts = s.split(d)
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    if s != "" and all(p == "" for p in parts):
        parts = []
    return parts[i] if i < len(parts) else None


def test_piece_matches_split_rule(spark):
    samples = ["", " ", "   ", "a", "a ", " a", "a b", "a  b", "a b  ", "a-b--", "-", "--", "a-", "-a", "x.y", ".", "a.b.c"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    for d in (" ", "-", "."):
        for i in range(4):
            got = [r[0] for r in df.select(piece("s", d, i)).collect()]
            assert got == [_java_piece(s, d, i) for s in samples], (d, i)


def test_every_row_gets_one_status(spark):
    lines = [line(ip, "/") for ip, _ in ADDRESSES] + [t for t, _, _ in WHOLE_LINES]
    df = access_log(spark, lines)
    accepted = accepted_requests(df).count()
    rejected = rejected_line_counts(df).agg(F.sum("n_lines")).first()[0]
    assert accepted + rejected == len(lines)


def test_parse_plan_has_no_python_and_reads_only_the_line(spark):
    df = access_log(spark, [line("10.0.0.1", "/forum-1-1.html")])
    path_plan = accepted_requests(df).groupBy("forum_id").count()
    text = path_plan._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    # The raw line is split once, below the generator; filters above it
    # only re-split the short URL.
    assert text.count("split(rtrim(line") == 1
