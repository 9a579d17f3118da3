"""The fourteen classic access-log reports as DataFrame operators.

Each takes ``log``, the accepted requests of ``accepted_requests`` (every
delivered row counts, repeats included), and returns the report's rows.  All
counts are exact ``bigint``.  Keyed reports are plain hash aggregates with a
map-side partial count, so a hot key (one crawler address making a tenth of
all lines) is collapsed inside each task before the shuffle and never
concentrates raw rows in one reducer.  Totals are global aggregates, which
return exactly one row even on empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.tokens import PARSED_LINES_SQL


def count_by(log: DataFrame, *keys: str, where=None) -> DataFrame:
    """``hits`` per distinct key tuple, over rows where ``where`` holds and
    every key is non-NULL."""
    rows = log if where is None else log.where(where)
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("hits"))


def total_of(log: DataFrame, where) -> DataFrame:
    """One row, ``total_hits``: the number of rows where ``where`` holds."""
    return log.agg(F.count_if(where).cast("bigint").alias("total_hits"))


def _section_is(name: str):
    return F.col("section") == F.lit(name)


# --- visitors and bounces -------------------------------------------------


def distinct_ips(log: DataFrame) -> DataFrame:
    """Each visitor ip once."""
    return log.select("ip").distinct()


def distinct_ip_count(log: DataFrame) -> DataFrame:
    """One row, ``total_ips``: distinct ip strings."""
    return log.agg(F.count_distinct("ip").alias("total_ips"))


def hits_per_ip(log: DataFrame) -> DataFrame:
    return count_by(log, "ip")


def bounce_ips(log: DataFrame) -> DataFrame:
    """Ips with exactly one accepted line over the whole input."""
    return hits_per_ip(log).where(F.col("hits") == 1).select("ip")


def bounce_rate(log: DataFrame) -> DataFrame:
    """One row: bounced_ips, total_ips, rate (NULL when there are no ips)."""
    per_ip = hits_per_ip(log)
    return per_ip.agg(
        F.count_if(F.col("hits") == 1).cast("bigint").alias("bounced_ips"),
        F.count(F.lit(1)).alias("total_ips"),
    ).withColumn("rate", F.try_divide(F.col("bounced_ips").cast("double"), F.col("total_ips")))


# --- keyed counts ----------------------------------------------------------


def search_term_counts(log: DataFrame) -> DataFrame:
    return count_by(log, "search_term")


def search_total(log: DataFrame) -> DataFrame:
    return total_of(log, F.col("search_term").isNotNull())


def forum_hits(log: DataFrame) -> DataFrame:
    return count_by(log, "forum_id")


def space_hits(log: DataFrame) -> DataFrame:
    return count_by(log, "space_uid")


def space_total(log: DataFrame) -> DataFrame:
    return total_of(log, F.col("space_uid").isNotNull())


def section_hits_by_ip(log: DataFrame, section: str) -> DataFrame:
    """(ip, hits) for one section."""
    return count_by(log, "ip", where=_section_is(section))


def section_total(log: DataFrame, section: str) -> DataFrame:
    return total_of(log, _section_is(section))


def admin_hits_by_ip(log: DataFrame) -> DataFrame:
    return section_hits_by_ip(log, "admin")


def wechat_hits_by_ip(log: DataFrame) -> DataFrame:
    return section_hits_by_ip(log, "wechat")


def wechat_total(log: DataFrame) -> DataFrame:
    return section_total(log, "wechat")


def picword_hits_by_ip(log: DataFrame) -> DataFrame:
    return section_hits_by_ip(log, "picword")


def picword_total(log: DataFrame) -> DataFrame:
    return section_total(log, "picword")


def guide_hits_by_ip(log: DataFrame) -> DataFrame:
    return section_hits_by_ip(log, "guide")


def guide_total(log: DataFrame) -> DataFrame:
    return section_total(log, "guide")


def ranklist_hits_by_ip(log: DataFrame) -> DataFrame:
    return section_hits_by_ip(log, "ranklist")


def share_hits_by_ip(log: DataFrame) -> DataFrame:
    return section_hits_by_ip(log, "share")


def sections_hits_by_ip(log: DataFrame, *sections: str) -> DataFrame:
    """(section, ip, hits) for several sections in one aggregate."""
    return count_by(log, "section", "ip", where=F.col("section").isin(*sections))


BLOG_SECTIONS = ("blog_index", "blog_personal")
GROUP_SECTIONS = ("group_index", "group_page")
BROADCAST_SECTIONS = ("broadcast_mine", "broadcast_other")


def blog_hits_by_ip(log: DataFrame) -> DataFrame:
    return sections_hits_by_ip(log, *BLOG_SECTIONS)


def group_hits_by_ip(log: DataFrame) -> DataFrame:
    return sections_hits_by_ip(log, *GROUP_SECTIONS)


def broadcast_hits_by_ip(log: DataFrame) -> DataFrame:
    return sections_hits_by_ip(log, *BROADCAST_SECTIONS)


def visitor_section_usage(log: DataFrame) -> DataFrame:
    """(section, ip, hits) for every classified section at once."""
    return count_by(log, "section", "ip")


def section_hits(log: DataFrame) -> DataFrame:
    """Per section, NULL (unclassified) included: hits, distinct_ips and
    share of all accepted lines.  The grand total is a window over the
    few section rows, not a second pass over the log."""
    per = log.groupBy("section").agg(
        F.count(F.lit(1)).alias("hits"), F.count_distinct("ip").alias("distinct_ips")
    )
    everything = Window.partitionBy()
    return per.withColumn("share", F.col("hits") / F.sum("hits").over(everything))


def sort_report(report: DataFrame, *keys: str) -> DataFrame:
    """A report ordered by its keys' bytes ('10' before '2')."""
    return report.orderBy(*keys)


def numbered_report(report: DataFrame, *keys: str, within: tuple[str, ...] = (), into: str = "position") -> DataFrame:
    """``report`` with each row's place in the order of ``sort_report``, from 1
    without gaps, counted anew for every value of ``within``.

    Rows stay in the sorted partitions: only the number of rows before each
    partition is worked out from one count per partition.
    """
    rows = sort_report(report, *within, *keys).withColumn("place", F.monotonically_increasing_id()).checkpoint(eager=True)
    rows = rows.withColumn("run", F.shiftright("place", 33))
    runs = rows.groupBy(*within, "run").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size"))
    earlier = Window.partitionBy(*within).orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    shifts = runs.withColumn("shift", F.coalesce(F.sum("size").over(earlier), F.lit(0)) + 1 - F.col("first"))
    placed = rows.join(shifts.select(*within, "run", "shift"), [*within, "run"])
    return placed.withColumn(into, F.col("place") + F.col("shift")).select(into, *report.columns)


# --- DuckDB oracle SQL ------------------------------------------------------

_W = "WITH " + PARSED_LINES_SQL


def _count_sql(key: str, where: str = "TRUE") -> str:
    return _W + f"SELECT {key}, count(*) AS hits FROM accepted WHERE {key} IS NOT NULL AND {where} GROUP BY {key}"


def _total_sql(cond: str) -> str:
    return _W + f"SELECT CAST(count_if({cond}) AS BIGINT) AS total_hits FROM accepted"


def _section_ip_sql(section: str) -> str:
    return _count_sql("ip", f"section = '{section}'")


def _sections_ip_sql(*sections: str) -> str:
    names = ", ".join(f"'{s}'" for s in sections)
    return _W + (
        "SELECT section, ip, count(*) AS hits FROM accepted "
        f"WHERE section IN ({names}) GROUP BY section, ip"
    )


# Distinct visitor ips.
DISTINCT_IPS_SQL = _W + "SELECT DISTINCT ip FROM accepted"
# Number of distinct visitor ips.
DISTINCT_IP_COUNT_SQL = _W + "SELECT count(DISTINCT ip) AS total_ips FROM accepted"
# Ips with exactly one accepted line.
BOUNCE_IPS_SQL = _W + "SELECT ip FROM accepted GROUP BY ip HAVING count(*) = 1"
# Bounced ips, distinct ips and their ratio.
BOUNCE_RATE_SQL = _W + (
    "SELECT CAST(count_if(n = 1) AS BIGINT) AS bounced_ips, count(*) AS total_ips, "
    "CAST(count_if(n = 1) AS DOUBLE) / nullif(count(*), 0) AS rate "
    "FROM (SELECT ip, count(*) AS n FROM accepted GROUP BY ip)"
)
SEARCH_TERM_COUNTS_SQL = _count_sql("search_term")
SEARCH_TOTAL_SQL = _total_sql("search_term IS NOT NULL")
FORUM_HITS_SQL = _count_sql("forum_id")
SPACE_HITS_SQL = _count_sql("space_uid")
SPACE_TOTAL_SQL = _total_sql("space_uid IS NOT NULL")
ADMIN_HITS_BY_IP_SQL = _section_ip_sql("admin")
WECHAT_HITS_BY_IP_SQL = _section_ip_sql("wechat")
WECHAT_TOTAL_SQL = _total_sql("section = 'wechat'")
PICWORD_HITS_BY_IP_SQL = _section_ip_sql("picword")
PICWORD_TOTAL_SQL = _total_sql("section = 'picword'")
GUIDE_HITS_BY_IP_SQL = _section_ip_sql("guide")
GUIDE_TOTAL_SQL = _total_sql("section = 'guide'")
RANKLIST_HITS_BY_IP_SQL = _section_ip_sql("ranklist")
SHARE_HITS_BY_IP_SQL = _section_ip_sql("share")
BLOG_HITS_BY_IP_SQL = _sections_ip_sql(*BLOG_SECTIONS)
GROUP_HITS_BY_IP_SQL = _sections_ip_sql(*GROUP_SECTIONS)
BROADCAST_HITS_BY_IP_SQL = _sections_ip_sql(*BROADCAST_SECTIONS)
# Per-ip hits of every classified section.
VISITOR_SECTION_USAGE_SQL = _W + (
    "SELECT section, ip, count(*) AS hits FROM accepted WHERE section IS NOT NULL GROUP BY section, ip"
)
# Hits, distinct ips and share per section, unclassified included.
SECTION_HITS_SQL = _W + (
    "SELECT section, count(*) AS hits, count(DISTINCT ip) AS distinct_ips, "
    "count(*) / sum(count(*)) OVER () AS share FROM accepted GROUP BY section"
)
