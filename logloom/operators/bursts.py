"""Visits that were under way while someone else hammered the admin page.

Bursts fill fixed ten-minute windows, so those that a session meets are the ones
up to its last window, minus those before its first, minus its own address's.
Both numbers come from running totals: a session stays one row however long it
is, and sessions and bursts are never paired.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.fields import REQUEST_LINE_FIELDS_SQL
from logloom.functions.tokens import REQUESTS_SQL
from logloom.operators.sessions import VISITOR_SESSIONS_SQL

WINDOW_MICROS = 600_000_000
MIN_HITS = 20


def _window_of(t: str) -> Column:
    return F.floor(F.unix_micros(t) / F.lit(WINDOW_MICROS))


def admin_bursts(timed: DataFrame, min_hits: int = MIN_HITS) -> DataFrame:
    """(ip, window) of every address and ten-minute window, by its number since
    1970, with at least ``min_hits`` admin requests."""
    hits = timed.where("section = 'admin'").groupBy("ip", _window_of("request_time").alias("window")).count()
    return hits.where(F.col("count") >= min_hits).select("ip", "window")


def sessions_during_bursts(sessions: DataFrame, bursts: DataFrame) -> DataFrame:
    """(ip, session_start, session_end, hits, bursts) of the sessions that meet
    a burst of another address, and how many they meet."""
    bursts = bursts.checkpoint()
    edges = bursts.agg(F.min("window").alias("first"), F.max("window").alias("last")).first()
    sessions = sessions.select("ip", "session_start", "session_end", "hits")
    if edges["first"] is None:
        return sessions.withColumn("bursts", F.lit(0).cast("long")).limit(0)
    # Bursts of all addresses up to each window: a row for each ten minutes
    # between the first burst and the last.
    calendar = bursts.sparkSession.range(edges["first"] - 1, edges["last"] + 1).withColumnRenamed("id", "window")
    counts = calendar.join(bursts.groupBy("window").count(), "window", "left")
    so_far = F.coalesce(F.sum("count").over(Window.orderBy("window")), F.lit(0))
    totals = counts.select("window", so_far.alias("total")).checkpoint()

    def within(window: Column) -> Column:
        return F.greatest(F.lit(edges["first"] - 1), F.least(F.lit(edges["last"]), window))

    near = sessions.withColumns({"before": within(_window_of("session_start") - 1), "until": within(_window_of("session_end"))})
    near = near.where("before < until")
    for edge in ("before", "until"):
        near = near.join(totals.select(F.col("window").alias(edge), F.col("total").alias(f"{edge}_total")), edge)
    near = near.withColumn("all", F.col("until_total") - F.col("before_total")).where(F.col("all") > 0)

    # The same for each address's own bursts, in one pass over its sessions.
    own = near.join(bursts.select("ip").distinct(), "ip", "left_semi")
    probes = F.explode(F.array(*[F.struct(F.col(edge).alias("window"), F.lit(sign).alias("sign")) for edge, sign in (("before", -1), ("until", 1))]))
    events = own.select("ip", "session_start", probes.alias("at")).select("ip", "session_start", "at.*", F.lit(0).alias("burst"))
    events = events.unionByName(bursts.withColumn("burst", F.lit(1)), allowMissingColumns=True)
    events = events.withColumn("own", F.sum("burst").over(Window.partitionBy("ip").orderBy("window")) * F.col("sign"))
    own = events.where("sign IS NOT NULL").groupBy("ip", "session_start").agg(F.sum("own").alias("own"))
    met = near.join(own, ["ip", "session_start"], "left").withColumn("bursts", F.col("all") - F.coalesce("own", F.lit(0)))
    return met.where("bursts > 0").select("ip", "session_start", "session_end", "hits", "bursts")


# DuckDB: sessions_during_bursts over access_log.
SESSIONS_DURING_BURSTS_SQL = (
    f"SELECT s.ip, s.session_start, s.session_end, s.hits, count(*) AS bursts FROM ({VISITOR_SESSIONS_SQL}) s JOIN ("
    f"WITH {REQUESTS_SQL},{REQUEST_LINE_FIELDS_SQL} SELECT ip, time_bucket(INTERVAL 10 MINUTE, request_time) AS t "
    f"FROM timed WHERE section = 'admin' GROUP BY 1, 2 HAVING count(*) >= {MIN_HITS}"
    ") b ON b.ip <> s.ip AND s.session_end >= b.t AND s.session_start < b.t + INTERVAL 10 MINUTE GROUP BY ALL"
)
