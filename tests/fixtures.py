"""Small access logs built by the tests.  All addresses, URLs and agents
here are made up for the tests."""

from __future__ import annotations

import datetime as dt

TEMPLATE = '{ip} - - [01/Jan/2024:00:00:00 +0000] "GET {url} HTTP/1.1" 200 512 "-" "Agent/1.0 (test)"'

ARRIVED = dt.datetime(2024, 1, 1, 1, 30)

# A 22-line log covering every report, with one invalid address.
GOLDEN = [
    ("10.0.0.1", "/search.php?mod=forum&srchtxt=spark&x=1"),
    ("10.0.0.2", "/search.php?mod=forum&srchtxt=spark"),
    ("10.0.0.2", "/search.php?mod=forum&srchtxt=hive"),
    ("10.0.0.1", "/forum-2-1.html"),
    ("10.0.0.1", "/forum-10-1.html"),
    ("10.0.0.2", "/forum-10-2.html"),
    ("10.0.0.1", "/space-uid-61.html"),
    ("10.0.0.3", "/admin.php"),
    ("10.0.0.3", "/admin.php"),
    ("10.0.0.10", "/hux_wx-qr.html"),
    ("10.0.0.1", "/plugin.php?id=gallery"),
    ("10.0.0.2", "/forum.php?mod=guide"),
    ("10.0.0.1", "/home.php?mod=space&do=blog"),
    ("10.0.0.1", "/blog-61-1.html"),
    ("10.0.0.2", "/misc.php?mod=ranklist"),
    ("10.0.0.2", "/home.php?mod=space&do=share&view=all"),
    ("10.0.0.1", "/group.php"),
    ("10.0.0.2", "/group-7-1.html"),
    ("10.0.0.1", "/home.php?mod=follow&view=follow"),
    ("10.0.0.2", "/home.php?mod=follow&view=other"),
    ("10.0.0.4", "/logo.png"),
    ("300.0.0.1", "/admin.php"),
]


def line(ip: str, url: str) -> str:
    return TEMPLATE.format(ip=ip, url=url)


def log_rows(lines: list[str], log_file: str = "web01/access-2024010100.log") -> list[tuple]:
    return [(log_file, i + 1, ARRIVED, text) for i, text in enumerate(lines)]


def access_log(spark, lines: list[str], log_file: str = "web01/access-2024010100.log"):
    return spark.createDataFrame(
        log_rows(lines, log_file), "log_file string, line_no bigint, arrived_at timestamp, line string"
    )


def golden_log(spark):
    return access_log(spark, [line(ip, url) for ip, url in GOLDEN])
