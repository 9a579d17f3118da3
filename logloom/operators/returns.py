"""How long new visitors stay away, counting those who are not back yet."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.fields import REQUEST_LINE_FIELDS_SQL, referrer_host_of, site_day_of
from logloom.functions.tokens import REQUESTS_SQL


def time_to_return(timed: DataFrame) -> DataFrame:
    """(host, days, at_risk, returned, still_away) by the host that referred a
    visitor's first request: how many visitors were away for at least so many
    days, how many of them came back after just that many, and the share
    expected to be still away then (a Kaplan-Meier estimate).

    A visitor who never came back counts for as long as the log goes on.  Each
    visitor is reduced to its first request and first two days before anything
    is counted per host.
    """
    visits = timed.select(
        "ip",
        site_day_of("request_time").alias("day"),
        F.struct("request_time", "log_file", "line_no", referrer_host_of("referrer").alias("host")).alias("request"),
    )
    days = visits.groupBy("ip", "day").agg(F.min("request").alias("request"))
    visitors = days.groupBy("ip").agg(F.min("request").alias("first"), F.array_sort(F.collect_set("day")).alias("days"))
    second = F.get("days", F.lit(1))
    last = F.broadcast(timed.agg(F.max(site_day_of("request_time")).alias("last")))
    away = visitors.join(last).select(
        "first.host", F.datediff(F.coalesce(second, "last"), F.get("days", F.lit(0))).cast("long").alias("days"), second.isNotNull().alias("back")
    )
    spans = away.groupBy("host", "days").agg(F.count(F.lit(1)).alias("visitors"), F.count_if("back").alias("returned"))
    longest_first = Window.partitionBy("host").orderBy(F.desc("days"))
    rows = spans.withColumn("at_risk", F.sum("visitors").over(longest_first)).where("returned > 0")
    still_away = F.product(1 - F.col("returned") / F.col("at_risk")).over(Window.partitionBy("host").orderBy("days"))
    return rows.select("host", "days", "at_risk", "returned", still_away.alias("still_away"))


# DuckDB: time_to_return over access_log.
TIME_TO_RETURN_SQL = (
    "WITH " + REQUESTS_SQL + "," + REQUEST_LINE_FIELDS_SQL + """,
visit_days AS (SELECT DISTINCT ip, day FROM timed),
numbered AS (SELECT ip, day, row_number() OVER (PARTITION BY ip ORDER BY day) AS n FROM visit_days),
entries AS (SELECT ip, host FROM timed QUALIFY row_number() OVER (PARTITION BY ip ORDER BY request_time, log_file, line_no) = 1),
away AS (
  SELECT host, b.day IS NOT NULL AS back, coalesce(b.day, (SELECT max(day) FROM timed)) - a.day AS days
  FROM entries JOIN numbered a ON a.ip = entries.ip AND a.n = 1 LEFT JOIN numbered b ON b.ip = a.ip AND b.n = 2
),
ends AS (SELECT host, days, count(*) AS returned FROM away WHERE back GROUP BY ALL),
counted AS (
  SELECT e.host, e.days, count(*) AS at_risk, any_value(e.returned) AS returned
  FROM ends e JOIN away a ON a.host IS NOT DISTINCT FROM e.host AND a.days >= e.days GROUP BY e.host, e.days
)
SELECT host, days, at_risk, returned,
  product(1 - returned / at_risk) OVER (PARTITION BY host ORDER BY days) AS still_away
FROM counted"""
)
