"""Expected rows, worked out by hand, of the queries over a small made-up log."""

from __future__ import annotations

import datetime as dt

import pytest

from logloom.plans import queries as Q
from tests.fixtures import line

UTC = dt.timezone.utc
FILE = "web01/access-2024030117.log"
ONE, TWO, FAR = "10.0.0.1", "10.0.0.2", "10.1.0.3"
FIRST, SECOND = dt.date(2024, 3, 1), dt.date(2024, 3, 2)


def at(hour, minute=0):
    return dt.datetime(2024, 3, 1, hour, minute, tzinfo=UTC)


# (line number, address, time in UTC, URL, status, bytes, referrer, agent); the
# site's day begins at 16:00 UTC.  Line 6 is missing.
REQUESTS = [
    (1, ONE, at(15), "/forum-2-1.html", 200, 100, "http://Ref.example/x", "A"),
    (2, ONE, at(15, 30), "/thread-7-1-1.html", 404, 50, "-", "A"),
    (3, ONE, at(16, 1), "/admin.php", 200, "-", "http://ref.example:80/", "B"),
    (4, TWO, at(15, 10), "/search.php?mod=forum&srchtxt=x", 200, 10, "-", "B"),
    (5, TWO, at(16, 10), "/forum-2-1.html", 200, 1, "-", "B"),
    (7, FAR, at(16, 20), "/admin.php", 200, 5, "-", "A"),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("hand-worked"))
    rows = [
        (FILE, n, at(19, 30), f'{ip} - - [{t:%d/%b/%Y:%H:%M:%S} +0000] "GET {url} HTTP/1.1" {status} {size} "{referrer}" "{agent}"')
        for n, ip, t, url, status, size, referrer, agent in REQUESTS
    ]
    rows.append((FILE, 1, at(20), rows[0][3]))
    tables = {
        "access_log": (rows, "log_file string, line_no bigint, arrived_at timestamp, line string"),
        "boards": ([(1, "Drinks", "group", None), (2, "Tea", "forum", 1)], "board_id bigint, name string, kind string, parent_id bigint"),
        "ip_labels": ([(FAR, "crawler")], "ip string, label string"),
    }
    for name, (values, schema) in tables.items():
        spark.createDataFrame(values, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_profiles_and_blogs_name_their_owner(spark, tmp_path):
    urls = [(ONE, "/space-uid-61.html"), (ONE, "/space-uid-61.html"), (TWO, "/space-uid-99.html"), (ONE, "/blog-61-1.html"), (TWO, "/blog-61-2.html")]
    log = spark.createDataFrame([(FILE, k, at(19), line(ip, url)) for k, (ip, url) in enumerate(urls, 1)], "log_file string, line_no bigint, arrived_at timestamp, line string")
    log.write.parquet(f"{tmp_path}/access_log.parquet")
    members = spark.createDataFrame([(61, " Ann ", "vip")], "uid bigint, username string, member_group string")
    members.write.parquet(f"{tmp_path}/members.parquet")
    profiles = Q.profile_hits_with_members(spark, str(tmp_path)).collect()
    assert set(map(tuple, profiles)) == {("61", 2, 61, " Ann ", "vip"), ("99", 1, None, None, None)}
    assert list(map(tuple, Q.personal_blog_owner_hits(spark, str(tmp_path)).collect())) == [("61", 2, 2, " Ann ")]
