"""Extreme values and other time zones."""

from __future__ import annotations

import datetime as dt

import pytest

from logloom.operators.models import crawler_features
from logloom.operators.traffic import bytes_by_section


def test_totals_beyond_a_long_are_null(spark):
    rows = [("admin", 10**18 - 1)] * 10 + [("guide", 10**18 - 1)] * 9 + [("share", None)]
    found = bytes_by_section(spark.createDataFrame(rows, "section string, bytes long")).collect()
    assert {tuple(r) for r in found} == {("admin", 10, 10, None), ("guide", 9, 9, 9 * 10**18 - 9), ("share", 1, 0, 0)}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_night_is_that_of_the_site(spark, zone):
    night = dt.datetime(2024, 3, 4, 19, tzinfo=dt.timezone.utc)  # 03:00 at the site
    rows = [("10.0.0.1", "/", night, "200", "-", "made-up agent", None)]
    requests = spark.createDataFrame(rows, "ip string, url string, request_time timestamp, status_code string, referrer string, agent string, section string")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        assert crawler_features(requests).first()["night_share"] == 1.0
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
