"""Request-level traffic metrics over the ingested request table.

Inputs are ``ingested_requests`` frames (one row per kept (log_file,
line_no)) carrying the line fields each metric needs.  Per-visitor metrics
aggregate (ip, day) or (ip, hour) first, so the hot crawler address is
collapsed by map-side partial aggregation before any shuffle by ip.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.fields import hour_start_of, referrer_host_of, site_day_of, thread_id_of
from logloom.functions.fields import REQUEST_LINE_FIELDS_SQL
from logloom.functions.tokens import REQUESTS_SQL



def with_time(timed: DataFrame) -> DataFrame:
    """Add site ``day`` and ``hour_start`` to rows with ``request_time``."""
    return timed.withColumns(
        {"day": site_day_of("request_time"), "hour_start": hour_start_of("request_time")}
    )


def status_code_counts(requests: DataFrame) -> DataFrame:
    return requests.groupBy("status_code").agg(F.count("*").alias("hits"))


def bytes_by_section(requests: DataFrame) -> DataFrame:
    """(section, hits, sized, total_bytes); a total too large for a long is
    null, which takes sizes that no response has."""
    total = F.sum(F.col("bytes").cast("decimal(20, 0)"))
    return requests.groupBy("section").agg(
        F.count("*").alias("hits"),
        F.count("bytes").alias("sized"),
        F.coalesce(total, F.lit(0)).try_cast("bigint").alias("total_bytes"),
    )


def referrer_hosts(requests: DataFrame) -> DataFrame:
    host = referrer_host_of("referrer").alias("host")
    return requests.groupBy(host).agg(F.count("*").alias("hits"))


def user_agent_hits(requests: DataFrame) -> DataFrame:
    return requests.groupBy("agent").agg(
        F.count("*").alias("hits"), F.count_distinct("ip").alias("distinct_ips")
    )


def broken_links_report(requests: DataFrame) -> DataFrame:
    missing = requests.where(F.col("status_code") == "404")
    return missing.groupBy("url").agg(
        F.count("*").alias("hits"), F.count_distinct("referrer").alias("distinct_referrers")
    )


def ip_prefix_hits(requests: DataFrame) -> DataFrame:
    """Hits and distinct addresses per /24 prefix (the ip up to its last '.')."""
    prefix = F.substring_index("ip", ".", 3).alias("prefix")
    return requests.groupBy(prefix).agg(
        F.count("*").alias("hits"), F.count_distinct("ip").alias("distinct_ips")
    )


def heavy_hitter_ips(requests: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Ips with at least ``min_share`` of all requests.  The total is a scalar
    subquery over the per-ip counts (whose shuffle it shares), not a join or
    a single-partition window."""
    per_ip = requests.groupBy("ip").agg(F.count("*").alias("hits"))
    total = per_ip.agg(F.sum("hits")).scalar()
    return per_ip.where(F.col("hits") >= F.lit(min_share) * total).withColumn(
        "share", F.col("hits") / total
    )


def admin_probe_ips(requests: DataFrame) -> DataFrame:
    """Admin-page visitors with their total activity, in one aggregate."""
    is_admin = F.col("section") == "admin"
    per_ip = requests.groupBy("ip").agg(
        F.count_if(is_admin).cast("bigint").alias("admin_hits"), F.count("*").alias("total_hits")
    )
    return per_ip.where(F.col("admin_hits") > 0).withColumn(
        "admin_only", F.col("admin_hits") == F.col("total_hits")
    )


def thread_popularity(requests: DataFrame) -> DataFrame:
    tid = thread_id_of("url").alias("thread_id")
    return (
        requests.select(tid, "ip")
        .where(F.col("thread_id").isNotNull())
        .groupBy("thread_id")
        .agg(F.count("*").alias("hits"), F.count_distinct("ip").alias("distinct_ips"))
    )


# Query parameter that carries the words typed into an external search engine.
SEARCH_REFERRER_PATTERN = r"[?&]q=([^&#]*)"
SITE_HOST = "bbs.forum.example"


def referrer_search_terms(requests: DataFrame, site_host: str = SITE_HOST) -> DataFrame:
    """(host, term, hits, distinct_ips): raw ``q`` values of referrers from
    other hosts, i.e. what visitors searched for elsewhere before arriving."""
    host = referrer_host_of("referrer")
    term = F.regexp_extract("referrer", SEARCH_REFERRER_PATTERN, 1)
    external = requests.where(
        host.isNotNull() & (host != site_host) & F.col("referrer").rlike(SEARCH_REFERRER_PATTERN)
    )
    return external.groupBy(host.alias("host"), term.alias("term")).agg(
        F.count("*").alias("hits"), F.count_distinct("ip").alias("distinct_ips")
    )


def status_code_by_section(requests: DataFrame) -> DataFrame:
    """(section, status_code, hits): response codes per site area, NULLs kept."""
    return requests.groupBy("section", "status_code").agg(F.count("*").alias("hits"))


# --- time-based ---------------------------------------------------------------


def _ip_days(timed: DataFrame) -> DataFrame:
    """(day, ip, hits): the per-visitor daily tally every daily metric uses."""
    return with_time(timed).groupBy("day", "ip").agg(F.count("*").alias("hits"))


def daily_traffic(timed: DataFrame) -> DataFrame:
    """Per site day: hits, distinct_ips and one-request visitors."""
    return _ip_days(timed).groupBy("day").agg(
        F.sum("hits").cast("bigint").alias("hits"),
        F.count("*").alias("distinct_ips"),
        F.count_if(F.col("hits") == 1).cast("bigint").alias("bounced_ips"),
    )


def daily_search_volume(timed: DataFrame) -> DataFrame:
    """Per site day: searches, distinct raw terms and distinct searching ips."""
    searches = with_time(timed).where(F.col("search_term").isNotNull())
    return searches.groupBy("day").agg(
        F.count("*").alias("searches"),
        F.count_distinct("search_term").alias("distinct_terms"),
        F.count_distinct("ip").alias("searching_ips"),
    )


def hourly_section_hits(timed: DataFrame) -> DataFrame:
    return with_time(timed).groupBy("hour_start", "section").agg(F.count("*").alias("hits"))


def board_daily_hits(timed: DataFrame) -> DataFrame:
    rows = with_time(timed).where(F.col("forum_id").isNotNull())
    return rows.groupBy("day", "forum_id").agg(F.count("*").alias("hits"))


def visitor_activity_span(timed: DataFrame) -> DataFrame:
    """Per ip: first and last request instant, timed requests, active days.
    Aggregated per (ip, day) first, then per ip."""
    per_day = with_time(timed).groupBy("ip", "day").agg(
        F.min("request_time").alias("first_seen"),
        F.max("request_time").alias("last_seen"),
        F.count("*").alias("hits"),
    )
    return per_day.groupBy("ip").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("hits").cast("bigint").alias("hits"),
        F.count("*").alias("active_days"),
    )


def new_visitors_per_day(timed: DataFrame) -> DataFrame:
    """Per site day: ips seen for the first time, and returning ips.  The
    window runs over distinct (ip, day) pairs, at most one per day per ip."""
    ip_days = _ip_days(timed).select("ip", "day")
    first = ip_days.withColumn("first_day", F.min("day").over(Window.partitionBy("ip")))
    return first.groupBy("day").agg(
        F.count_if(F.col("day") == F.col("first_day")).cast("bigint").alias("new_ips"),
        F.count_if(F.col("day") > F.col("first_day")).cast("bigint").alias("returning_ips"),
    )


def visitor_retention_cohorts(timed: DataFrame) -> DataFrame:
    """(cohort_week, weeks_later, visitors, retention): of the ips first seen in
    a week (Monday to Sunday), those that came in each week up to the last.

    An ip's weeks are reduced to a set before anything is counted per cohort;
    weeks without visitors come from the calendar.
    """
    weeks = _ip_days(timed).select("ip", F.trunc("day", "week").alias("week"))
    per_ip = weeks.groupBy("ip").agg(F.min("week").alias("cohort_week"), F.collect_set("week").alias("weeks"))
    seen = per_ip.select("cohort_week", F.explode("weeks").alias("week"))
    counts = seen.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("visitors")).checkpoint(eager=True)
    cohorts = counts.where(F.col("week") == F.col("cohort_week")).select("cohort_week", F.col("visitors").alias("size"))
    every_week = F.sequence(F.col("cohort_week"), counts.agg(F.max("week")).scalar(), F.expr("INTERVAL 7 DAYS"))
    calendar = cohorts.select("cohort_week", "size", F.explode(every_week).alias("week"))
    visitors = F.coalesce("visitors", F.lit(0))
    return calendar.join(counts, ["cohort_week", "week"], "left").select(
        "cohort_week",
        (F.date_diff("week", "cohort_week") / 7).cast("bigint").alias("weeks_later"),
        visitors.alias("visitors"),
        (visitors / F.col("size")).alias("retention"),
    )


def section_day_cube(timed: DataFrame) -> DataFrame:
    """Hits by (day, section) with every subtotal.  The cube expands the
    small (day, section) tally, never the request rows."""
    base = with_time(timed).groupBy("day", "section").agg(F.count("*").alias("hits"))
    cubed = base.cube("day", "section").agg(
        F.sum("hits").cast("bigint").alias("hits"),
        F.grouping("day").alias("g_day"),
        F.grouping("section").alias("g_section"),
    )
    return cubed.select(
        "day",
        "section",
        (F.col("g_day") == 1).alias("all_days"),
        (F.col("g_section") == 1).alias("all_sections"),
        "hits",
    )


def labeled_traffic_share(requests: DataFrame, ip_labels: DataFrame) -> DataFrame:
    """Traffic by reviewed label.  Requests are reduced to one row per ip
    before the join, so the join sees distinct ips, not requests; the share
    is a window over the (at most three) label rows."""
    per_ip = requests.groupBy("ip").agg(F.count("*").alias("hits"))
    labels = ip_labels.select("ip", "label")
    joined = per_ip.join(labels, "ip", "left")
    per_label = joined.groupBy("label").agg(
        F.sum("hits").cast("bigint").alias("hits"), F.count("*").alias("distinct_ips")
    )
    return per_label.withColumn("share", F.col("hits") / F.sum("hits").over(Window.partitionBy()))


# --- DuckDB oracle SQL ------------------------------------------------------


_W = "WITH " + REQUESTS_SQL + "," + REQUEST_LINE_FIELDS_SQL

STATUS_CODE_COUNTS_SQL = _W + "SELECT status_code, count(*) AS hits FROM reqt GROUP BY status_code"
BYTES_BY_SECTION_SQL = _W + (
    "SELECT section, count(*) AS hits, count(bytes) AS sized, "
    "CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes FROM reqt GROUP BY section"
)
REFERRER_HOSTS_SQL = _W + "SELECT host, count(*) AS hits FROM reqt GROUP BY host"
USER_AGENT_HITS_SQL = _W + (
    "SELECT agent, count(*) AS hits, count(DISTINCT ip) AS distinct_ips FROM reqt GROUP BY agent"
)
BROKEN_LINKS_REPORT_SQL = _W + (
    "SELECT url, count(*) AS hits, count(DISTINCT referrer) AS distinct_referrers "
    "FROM reqt WHERE status_code = '404' GROUP BY url"
)
IP_PREFIX_HITS_SQL = _W + (
    "SELECT regexp_extract(ip, '^(.*)[.][^.]*$', 1) AS prefix, count(*) AS hits, "
    "count(DISTINCT ip) AS distinct_ips FROM reqt GROUP BY prefix"
)
HEAVY_HITTER_IPS_SQL = _W + (
    "SELECT ip, count(*) AS hits, count(*) / (SELECT count(*) FROM reqt) AS share FROM reqt "
    "GROUP BY ip HAVING count(*) >= 0.01 * (SELECT count(*) FROM reqt)"
)
ADMIN_PROBE_IPS_SQL = _W + (
    "SELECT ip, CAST(count_if(section = 'admin') AS BIGINT) AS admin_hits, count(*) AS total_hits, "
    "count_if(section = 'admin') = count(*) AS admin_only FROM reqt GROUP BY ip "
    "HAVING count_if(section = 'admin') > 0"
)
THREAD_POPULARITY_SQL = _W + (
    "SELECT thread_id, count(*) AS hits, count(DISTINCT ip) AS distinct_ips FROM reqt "
    "WHERE thread_id IS NOT NULL GROUP BY thread_id"
)
DAILY_TRAFFIC_SQL = _W + (
    "SELECT day, CAST(sum(n) AS BIGINT) AS hits, count(*) AS distinct_ips, "
    "CAST(count_if(n = 1) AS BIGINT) AS bounced_ips "
    "FROM (SELECT day, ip, count(*) AS n FROM timed GROUP BY day, ip) GROUP BY day"
)
HOURLY_SECTION_HITS_SQL = _W + (
    "SELECT hour_start, section, count(*) AS hits FROM timed GROUP BY hour_start, section"
)
BOARD_DAILY_HITS_SQL = _W + (
    "SELECT day, forum_id, count(*) AS hits FROM timed WHERE forum_id IS NOT NULL GROUP BY day, forum_id"
)
VISITOR_ACTIVITY_SPAN_SQL = _W + (
    "SELECT ip, min(request_time) AS first_seen, max(request_time) AS last_seen, count(*) AS hits, "
    "count(DISTINCT day) AS active_days FROM timed GROUP BY ip"
)
NEW_VISITORS_PER_DAY_SQL = _W + (
    "SELECT day, CAST(count_if(day = first_day) AS BIGINT) AS new_ips, "
    "CAST(count_if(day > first_day) AS BIGINT) AS returning_ips FROM ("
    "SELECT DISTINCT ip, day, min(day) OVER (PARTITION BY ip) AS first_day FROM timed) GROUP BY day"
)
SECTION_DAY_CUBE_SQL = _W + (
    "SELECT day, section, grouping(day) = 1 AS all_days, grouping(section) = 1 AS all_sections, "
    "count(*) AS hits FROM timed GROUP BY CUBE (day, section)"
)
LABELED_TRAFFIC_SHARE_SQL = _W + (
    "SELECT l.label, count(*) AS hits, count(DISTINCT r.ip) AS distinct_ips, "
    "count(*) / (SELECT count(*) FROM reqt) AS share "
    "FROM reqt r LEFT JOIN ip_labels l ON r.ip = l.ip GROUP BY l.label"
)
REFERRER_SEARCH_TERMS_SQL = _W + (
    "SELECT host, regexp_extract(referrer, '[?&]q=([^&#]*)', 1) AS term, count(*) AS hits, "
    "count(DISTINCT ip) AS distinct_ips FROM reqt WHERE host IS NOT NULL AND host <> 'bbs.forum.example' "
    "AND regexp_matches(referrer, '[?&]q=([^&#]*)') GROUP BY 1, 2"
)
STATUS_CODE_BY_SECTION_SQL = _W + (
    "SELECT section, status_code, count(*) AS hits FROM reqt GROUP BY section, status_code"
)
DAILY_SEARCH_VOLUME_SQL = _W + (
    "SELECT day, count(*) AS searches, count(DISTINCT search_term) AS distinct_terms, "
    "count(DISTINCT ip) AS searching_ips FROM timed WHERE search_term IS NOT NULL GROUP BY day"
)
