"""Visitor sessions: runs of one ip's requests with no gap over 30 minutes.

A plain window partitioned by ip would put every request of the busiest
address (a crawler making a tenth of all lines) into one task.  Sessions are
therefore built in two exact steps:

1. Requests are grouped by (ip, time bucket).  A bucket is no longer than the
   gap, so its requests all belong to one session.  It is reduced to its start,
   end, hits and what else a query needs, partly before the shuffle.
2. Buckets (a few hundred per ip and day at most) are windowed by ip in time
   order; a bucket starts a session when the previous one ended more than the
   gap before it.  Sessions are then plain hash aggregates.

Requests are ordered by request time, ties by log_file then line_no.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.fields import SITE_OFFSET_HOURS, referrer_host_of, site_day_of, thread_id_of
from logloom.functions.fields import REQUEST_LINE_FIELDS_SQL
from logloom.functions.tokens import REQUESTS_SQL
from logloom.functions.tokens import SECTIONS

SESSION_GAP_SECONDS = 30 * 60
BUCKET_SECONDS = 5 * 60
ORDER = ("t", "log_file", "line_no")
NO_SECTION = "none"
_SECTION_NAMES = [name for name, _ in SECTIONS]
_NONE_CODE = len(_SECTION_NAMES)


def _micros(c: str) -> Column:
    return F.unix_micros(F.col(c))


def _section_code(section: Column) -> Column:
    """Small int per section (NULL gets its own code), kept fixed-width so
    fragment aggregates stay in hash aggregation."""
    expr = F.when(section.isNull(), F.lit(_NONE_CODE))
    for i, name in enumerate(_SECTION_NAMES):
        expr = expr.when(section == name, F.lit(i))
    return expr.otherwise(F.lit(_NONE_CODE))


def _section_name(code: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in _SECTION_NAMES + [NO_SECTION]]), code + 1)


def _bucketed(timed: DataFrame, gap_seconds: int, **columns: Column) -> DataFrame:
    """(ip, bucket, t, log_file, line_no) of every request, and ``columns``."""
    width = min(BUCKET_SECONDS, gap_seconds) * 1_000_000
    bucket = F.floor(F.unix_micros("request_time") / F.lit(width)).alias("bucket")
    more = [column.alias(name) for name, column in columns.items()]
    return timed.select("ip", bucket, F.col("request_time").alias("t"), "log_file", "line_no", *more)


def _in_sessions(bucketed: DataFrame, gap_seconds: int, **aggregates: Column) -> DataFrame:
    """Per (ip, bucket): start, end, hits and ``aggregates``, whether it starts
    a session, and the start of its session."""
    more = [column.alias(name) for name, column in aggregates.items()]
    buckets = bucketed.groupBy("ip", "bucket").agg(
        F.min("t").alias("start"), F.max("t").alias("end"), F.count(F.lit(1)).alias("hits"), *more
    )
    by_ip = Window.partitionBy("ip").orderBy("bucket")
    prev_end = F.lag("end").over(by_ip)
    starts = prev_end.isNull() | (_micros("start") - F.unix_micros(prev_end) > F.lit(gap_seconds * 1_000_000))
    return buckets.withColumn("starts_session", starts).withColumn(
        "session_start",
        F.max(F.when(F.col("starts_session"), F.col("start"))).over(
            by_ip.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
    )


def visitor_sessions(timed: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS, section_set: bool = False) -> DataFrame:
    """(ip, session_start, session_end, hits, sections) per session, and with
    ``section_set`` which sections these are, a bit for each, so that sessions
    can be merged later."""
    bit = F.when(F.col("section").isNotNull(), F.call_function("shiftleft", F.lit(1), _section_code(F.col("section"))))
    bucketed = _bucketed(timed, gap_seconds, bit=F.coalesce(bit, F.lit(0)))
    return _in_sessions(bucketed, gap_seconds, mask=F.bit_or("bit")).groupBy("ip", "session_start").agg(
        F.max("end").alias("session_end"),
        F.sum("hits").cast("bigint").alias("hits"),
        F.bit_count(F.bit_or("mask")).cast("bigint").alias("sections"),
        *([F.bit_or("mask").alias("section_set")] if section_set else []),
    )


def session_steps(timed: DataFrame, step: Column, shorten: Callable[[str], Column], gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """(ip, session_start, steps) per session: its requests in order, each as
    the one character that ``step`` gives it, or left out where that is null.

    ``shorten`` takes the name of a column of such steps and drops what the
    caller does not need.  It is applied to every bucket and again to the whole
    session, so that an address that never pauses has a short row too.
    """

    def in_order(rows: str, field: str) -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(rows)), lambda row: row[field]), "")

    rows = _bucketed(timed, gap_seconds, step=step)
    rows = rows.withColumn("placed", F.when(F.col("step").isNotNull(), F.struct(*ORDER, "step")))
    buckets = _in_sessions(rows, gap_seconds, steps=in_order("placed", "step")).withColumn("steps", shorten("steps"))
    sessions = buckets.withColumn("part", F.struct("bucket", "steps")).groupBy("ip", "session_start").agg(in_order("part", "steps").alias("steps"))
    return sessions.withColumn("steps", shorten("steps"))


def session_bounce_rate(sessions: DataFrame) -> DataFrame:
    """Per site day of session start: sessions, single-request sessions, rate."""
    return (
        sessions.groupBy(site_day_of("session_start").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_if(F.col("hits") == 1).cast("bigint").alias("single_hit_sessions"),
        )
        .withColumn("rate", F.col("single_hit_sessions") / F.col("sessions"))
    )


def section_transitions(timed: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """(from_section, to_section, transitions) between consecutive requests
    of one session; a missing section is written 'none'.  Pairs inside a
    bucket come from the bucket's window, the others from consecutive buckets.
    Both read the same windowed rows."""
    in_bucket = Window.partitionBy("ip", "bucket").orderBy(*ORDER)
    rows = _bucketed(timed, gap_seconds, code=_section_code(F.col("section")))
    rows = rows.withColumns({"before": F.lag("code").over(in_bucket), "after": F.lead("code").over(in_bucket)})
    inner = rows.where("before IS NOT NULL").select(F.col("before").alias("a"), F.col("code").alias("b"))
    buckets = _in_sessions(
        rows,
        gap_seconds,
        first_code=F.max(F.when(F.col("before").isNull(), F.col("code"))),
        last_code=F.max(F.when(F.col("after").isNull(), F.col("code"))),
    )
    previous = F.lag("last_code").over(Window.partitionBy("ip").orderBy("bucket"))
    across = buckets.withColumn("a", previous).where(~F.col("starts_session")).select("a", F.col("first_code").alias("b"))
    pairs = inner.unionByName(across).groupBy("a", "b").agg(F.count(F.lit(1)).alias("transitions"))
    return pairs.select(
        _section_name(F.col("a")).alias("from_section"),
        _section_name(F.col("b")).alias("to_section"),
        "transitions",
    )


def session_entry_sources(timed: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """(host, entry_section, sessions, single_hit_sessions, hits): sessions by
    the referring host and the section of their first request."""
    rows = _bucketed(timed, gap_seconds, host=referrer_host_of("referrer"), entry_section=F.col("section"))
    buckets = _in_sessions(rows, gap_seconds, entry=F.min(F.struct(*ORDER, "host", "entry_section")))
    sessions = buckets.groupBy("ip", "session_start").agg(F.min("entry").alias("entry"), F.sum("hits").alias("hits"))
    return sessions.groupBy("entry.host", "entry.entry_section").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("hits") == 1).alias("single_hit_sessions"),
        F.sum("hits").alias("hits"),
    )


def search_follow_through(timed: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """(search_term, searches, followed, rate): a search is followed if its
    session opens a thread before it searches again.

    What comes next is mostly found inside the search's bucket.  Only the last
    search of a bucket may have to look at later buckets, by what each of them
    does first.
    """
    opens = F.when(F.col("search_term").isNotNull(), False).when(thread_id_of("url").isNotNull(), True)
    rows = _bucketed(timed, gap_seconds, term=F.col("search_term"), opens=opens)
    # Windows run backwards in time, so that "the last one so far" comes next.
    later = Window.partitionBy("ip", "bucket").orderBy(*[F.desc(c) for c in ORDER]).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("next", F.last("opens", ignorenulls=True).over(later))
    is_search = F.col("term").isNotNull()
    settled = rows.where(is_search & F.col("next").isNotNull()).select("term", F.col("next").alias("followed"))
    buckets = _in_sessions(
        rows,
        gap_seconds,
        open_search=F.max(F.when(is_search & F.col("next").isNull(), F.col("term"))),
        first=F.min(F.when(F.col("opens").isNotNull(), F.struct(*ORDER, "opens"))),
    )
    later = Window.partitionBy("ip").orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    does = F.when(F.col("first").isNotNull(), F.struct("session_start", "first.opens"))
    waiting = buckets.withColumn("next", F.last(does, ignorenulls=True).over(later)).where("open_search IS NOT NULL")
    followed = F.coalesce((F.col("next.session_start") == F.col("session_start")) & F.col("next.opens"), F.lit(False))
    searches = settled.unionByName(waiting.select(F.col("open_search").alias("term"), followed.alias("followed")))
    return searches.groupBy(F.col("term").alias("search_term")).agg(
        F.count(F.lit(1)).alias("searches"),
        F.count_if("followed").alias("followed"),
        (F.count_if("followed") / F.count(F.lit(1))).alias("rate"),
    )


def peak_concurrent_sessions(sessions: DataFrame) -> DataFrame:
    """(day, peak, peak_at): the most sessions open at one instant of each site
    day, and the first such instant.  Sessions are open from their first to
    their last request, both included, and count on every day they touch.

    Starts and ends are added up per instant before a day is put in order, and
    log times are whole seconds, so a day never has more than 86,400 rows.
    """
    day_start = F.timestamp_micros((F.unix_date("day") * F.lit(24) - F.lit(SITE_OFFSET_HOURS)) * F.lit(3_600_000_000))
    days = F.explode(F.sequence(site_day_of("session_start"), site_day_of("session_end"), F.expr("INTERVAL 1 DAY")))
    touched = sessions.select("session_start", "session_end", days.alias("day"))
    opened = touched.select("day", F.greatest("session_start", day_start).alias("t"), F.lit(1).alias("opened"), F.lit(0).alias("closed"))
    closed = touched.where(site_day_of("session_end") == F.col("day")).select(
        "day", F.col("session_end").alias("t"), F.lit(0).alias("opened"), F.lit(1).alias("closed")
    )
    instants = opened.unionByName(closed).groupBy("day", "t").agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    so_far = Window.partitionBy("day").orderBy("t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A session still counts at the instant it ends.
    count = F.sum("opened").over(so_far) - F.sum("closed").over(so_far) + F.col("closed")
    best = F.max(F.struct(F.col("open"), -_micros("t")))
    return instants.withColumn("open", count).groupBy("day").agg(best.alias("best")).select(
        "day", F.col("best.open").alias("peak"), F.timestamp_micros(-F.col("best.col2")).alias("peak_at")
    )


# --- DuckDB oracle SQL ------------------------------------------------------


_SESSIONISED = (
    "WITH "
    + REQUESTS_SQL
    + ","
    + REQUEST_LINE_FIELDS_SQL
    + """,
ordered AS (
  SELECT ip, request_time, coalesce(section, 'none') AS sec, section, host, search_term, thread_id,
         lag(request_time) OVER w AS prev_t, lag(coalesce(section, 'none')) OVER w AS prev_sec,
         log_file, line_no
  FROM timed WINDOW w AS (PARTITION BY ip ORDER BY request_time, log_file, line_no)
),
flagged AS (
  SELECT *, CASE WHEN prev_t IS NULL OR request_time - prev_t > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new_s
  FROM ordered
),
numbered AS (
  SELECT *, sum(new_s) OVER (PARTITION BY ip ORDER BY request_time, log_file, line_no
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid
  FROM flagged
),
sessions AS (
  SELECT ip, min(request_time) AS session_start, max(request_time) AS session_end,
         count(*) AS hits, count(DISTINCT section) AS sections
  FROM numbered GROUP BY ip, sid
)
"""
)

VISITOR_SESSIONS_SQL = _SESSIONISED + "SELECT * FROM sessions"
SESSION_BOUNCE_RATE_SQL = _SESSIONISED + (
    "SELECT CAST(timezone('UTC', session_start) + INTERVAL 8 HOUR AS DATE) AS day, count(*) AS sessions, "
    "CAST(count_if(hits = 1) AS BIGINT) AS single_hit_sessions, "
    "count_if(hits = 1) / count(*) AS rate FROM sessions GROUP BY 1"
)
SECTION_TRANSITIONS_SQL = _SESSIONISED + (
    "SELECT prev_sec AS from_section, sec AS to_section, count(*) AS transitions "
    "FROM numbered WHERE new_s = 0 GROUP BY 1, 2"
)
SESSION_ENTRY_SOURCES_SQL = _SESSIONISED + (
    ", visits AS (SELECT arg_min(struct_pack(h := host, s := section), (request_time, log_file, line_no)) AS entry, "
    "count(*) AS n FROM numbered GROUP BY ip, sid) "
    "SELECT entry.h AS host, entry.s AS entry_section, count(*) AS sessions, "
    "CAST(count_if(n = 1) AS BIGINT) AS single_hit_sessions, CAST(sum(n) AS BIGINT) AS hits FROM visits GROUP BY 1, 2"
)
SEARCH_FOLLOW_THROUGH_SQL = _SESSIONISED + (
    ", steps AS (SELECT search_term, lead(search_term IS NULL) OVER (PARTITION BY ip, sid "
    "ORDER BY request_time, log_file, line_no) AS followed FROM numbered WHERE search_term IS NOT NULL OR thread_id IS NOT NULL) "
    "SELECT search_term, count(*) AS searches, CAST(count_if(coalesce(followed, false)) AS BIGINT) AS followed, "
    "count_if(coalesce(followed, false)) / count(*) AS rate FROM steps WHERE search_term IS NOT NULL GROUP BY 1"
)
PEAK_CONCURRENT_SESSIONS_SQL = _SESSIONISED + (
    ", days AS (SELECT session_start, session_end, CAST(unnest(generate_series("
    "date_trunc('day', timezone('UTC', session_start) + INTERVAL 8 HOUR), "
    "date_trunc('day', timezone('UTC', session_end) + INTERVAL 8 HOUR), INTERVAL 1 DAY)) AS DATE) AS day FROM sessions), "
    "spans AS (SELECT day, greatest(session_start, timezone('UTC', day - INTERVAL 8 HOUR)) AS a, session_end AS b FROM days), "
    "open AS (SELECT s.day, s.a, count(*) AS n FROM (SELECT DISTINCT day, a FROM spans) s "
    "JOIN spans o ON o.day = s.day AND o.a <= s.a AND o.b >= s.a GROUP BY 1, 2) "
    "SELECT day, max(n) AS peak, arg_min(a, (-n, a)) AS peak_at FROM open GROUP BY day"
)
