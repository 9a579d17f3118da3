"""The whole report jobs: raw log in, sorted text reports out.

Every job reads the log once.  Each accepted line is fanned out into the
(report, key) pairs it contributes to, rejected lines into ('rejected',
status); one hash aggregate with map-side partial counts then produces every
report row and the rejection counters together.  That small aggregated
table is checkpointed to the cluster's checkpoint folder, and each text
report is written from it, never from the raw log again.

Reports and their layout (labels are the fixed report texts):

==========  =====================================================  ===========
report      key                                                    extra lines
==========  =====================================================  ===========
visitors    each accepted ip                                       footer 总数:<n>
bounce      ips with exactly one accepted line                     header, rate footer
search      raw search term                                        total line
forum       board id text                                          none
space       profile uid text                                       total line
<section>   ip, for the twelve site sections                       see SECTION_LABELS
==========  =====================================================  ===========
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.fields import file_hour_of
from logloom.functions.tokens import PARSED_LINES_SQL, SECTIONS
from logloom.operators.parse import STATUS_OK, _with_request_fields, parse_access_log
from logloom.sources.reports import (
    percent_text,
    write_count_report,
    write_list_report,
    write_split_report,
)
from logloom.sources.scratch import path_exists
from logloom.sources.tables import read_lines

# Report texts, exactly as every report has always printed them.
VISITORS_FOOTER = "总数:"
BOUNCE_HEADER = "跳出IP为："
BOUNCE_FOOTER = "跳出率:"
SEARCH_TOTAL_LABEL = "总搜索量为:"
SPACE_TOTAL_LABEL = "空间总点击量："
WECHAT_TOTAL_LABEL = "微信总浏览量："
PICWORD_TOTAL_LABEL = "图文区总浏览量："
# The reading-guide report reuses the picture-and-text label.
GUIDE_TOTAL_LABEL = PICWORD_TOTAL_LABEL

SECTION_LABELS = {
    "wechat": WECHAT_TOTAL_LABEL,
    "picword": PICWORD_TOTAL_LABEL,
    "guide": GUIDE_TOTAL_LABEL,
}

KEYED_REPORTS = {"search": "search_term", "forum": "forum_id", "space": "space_uid"}
SECTION_NAMES = tuple(name for name, _ in SECTIONS)
REJECTED = "rejected"
# Report writes submitted at once by the suite.
REPORT_WRITERS = 4


@dataclass(frozen=True)
class Job:
    """One text report: which (report, key) rows it needs and how it is laid out."""

    name: str
    reports: tuple[str, ...]
    layout: str  # 'list', 'bounce', 'count' or 'split'
    label: str | None = None


JOBS: dict[str, Job] = {
    "visitors": Job("visitors", ("visitors",), "list", VISITORS_FOOTER),
    "bounce": Job("bounce", ("visitors",), "bounce"),
    "search": Job("search", ("search",), "count", SEARCH_TOTAL_LABEL),
    "forum": Job("forum", ("forum",), "count"),
    "space": Job("space", ("space",), "count", SPACE_TOTAL_LABEL),
    "admin": Job("admin", ("admin",), "count"),
    "wechat": Job("wechat", ("wechat",), "count", WECHAT_TOTAL_LABEL),
    "picword": Job("picword", ("picword",), "count", PICWORD_TOTAL_LABEL),
    "guide": Job("guide", ("guide",), "count", GUIDE_TOTAL_LABEL),
    "ranklist": Job("ranklist", ("ranklist",), "count"),
    "share": Job("share", ("share",), "count"),
    "blog": Job("blog", ("blog_index", "blog_personal"), "split"),
    "group": Job("group", ("group_index", "group_page"), "split"),
    "broadcast": Job("broadcast", ("broadcast_mine", "broadcast_other"), "split"),
}


def _pair(report, key) -> F.Column:
    return F.struct(report.alias("report"), key.alias("key"))


def report_pairs(parsed: DataFrame, reports: tuple[str, ...], *carried: str) -> DataFrame:
    """(report, key) for every contribution of every parsed line: one pair per
    wanted report an accepted line belongs to, and ('rejected', status) for
    each rejected line.  The line's ``carried`` columns come along."""
    ok = F.col("status") == STATUS_OK
    wanted = set(reports)
    candidates = [F.when(~ok, _pair(F.lit(REJECTED), F.col("status")))]
    if "visitors" in wanted:
        candidates.append(F.when(ok, _pair(F.lit("visitors"), F.col("ip"))))
    for report, column in KEYED_REPORTS.items():
        if report in wanted:
            candidates.append(F.when(ok & F.col(column).isNotNull(), _pair(F.lit(report), F.col(column))))
    sections = [s for s in SECTION_NAMES if s in wanted]
    if sections:
        in_wanted = F.col("section").isin(*sections)
        candidates.append(F.when(ok & in_wanted, _pair(F.col("section"), F.col("ip"))))
    pairs = F.filter(F.array(*candidates), lambda p: p.isNotNull())
    return _with_request_fields(parsed).select(*carried, F.inline(pairs))


def tally(lines: DataFrame, reports: tuple[str, ...]) -> DataFrame:
    """(report, key, hits) for the wanted reports, plus ('rejected', status, n)."""
    parsed = parse_access_log(lines)
    return report_pairs(parsed, reports).groupBy("report", "key").agg(F.count(F.lit(1)).alias("hits"))


def with_bounces(tallied: DataFrame) -> DataFrame:
    """Add ('bounce', ip, 1) for every visitor with exactly one accepted line."""
    bounces = tallied.where((F.col("report") == "visitors") & (F.col("hits") == 1)).select(
        F.lit("bounce").alias("report"), "key", "hits"
    )
    return tallied.unionByName(bounces)


SUITE_REPORTS = ("visitors", "search", "forum", "space") + SECTION_NAMES


def report_suite(lines: DataFrame) -> DataFrame:
    """All report rows of the fourteen jobs from one pass: (report, key, hits)."""
    tallied = tally(lines, SUITE_REPORTS)
    return with_bounces(tallied.where(F.col("report") != REJECTED))


def report_restatements(access_log: DataFrame, grace_minutes: int = 60) -> DataFrame:
    """(report, key, published_hits, final_hits) where the fourteen reports give
    another number once late files and copies are in than from the rows that
    arrived within ``grace_minutes`` after their file's hour.

    Numbers are 0 where a report has no such key.  Rows of files whose name
    tells no hour are never late.  Both numbers come from one pass."""
    due = F.unix_micros(file_hour_of("log_file")) + (60 + grace_minutes) * 60_000_000
    in_time = F.coalesce(F.unix_micros("arrived_at") <= due, F.lit(True))
    parsed = parse_access_log(access_log.select("line", in_time.alias("in_time")))
    pairs = report_pairs(parsed, SUITE_REPORTS, "in_time").where(F.col("report") != REJECTED)
    hits = pairs.groupBy("report", "key").agg(
        F.count_if("in_time").cast("bigint").alias("published_hits"), F.count(F.lit(1)).alias("final_hits")
    )
    changed = hits.where("published_hits <> final_hits")
    once = [(F.col(c) == 1).cast("bigint").alias(c) for c in ("published_hits", "final_hits")]
    bounces = changed.where(F.col("report") == "visitors").select(F.lit("bounce").alias("report"), "key", *once)
    return changed.unionByName(bounces.where("published_hits <> final_hits"))


def report_frame(tallied: DataFrame, job: str) -> DataFrame:
    """The rows of one job's report, with the job's own column names, from
    an aggregated (report, key, hits) table."""
    spec = JOBS[job]
    rows = _rows(tallied, *spec.reports)
    if job == "visitors":
        return rows.select(F.col("key").alias("ip"))
    if job == "bounce":
        return rows.agg(
            F.count_if(F.col("hits") == 1).cast("bigint").alias("bounced_ips"),
            F.count(F.lit(1)).alias("total_ips"),
        ).withColumn("rate", F.try_divide(F.col("bounced_ips").cast("double"), F.col("total_ips")))
    if spec.layout == "split":
        return rows.select(F.col("report").alias("section"), F.col("key").alias("ip"), "hits")
    key = KEYED_REPORTS.get(job, "ip")
    return rows.select(F.col("key").alias(key), "hits")


# --- writing ---------------------------------------------------------------


def _rows(tallied: DataFrame, *reports: str) -> DataFrame:
    return tallied.where(F.col("report").isin(*reports))


def write_job(tallied: DataFrame, job: Job, path: str, mode: str = "errorifexists") -> None:
    """Write one job's text report from an aggregated (report, key, hits) table."""
    if job.layout == "list":
        rows = _rows(tallied, "visitors").select(F.col("key").alias("ip"))
        footer = rows.agg(F.concat(F.lit(job.label), F.count(F.lit(1)).cast("string")).alias("f"))
        write_list_report(rows, path, "ip", footer=footer, mode=mode)
    elif job.layout == "bounce":
        per_ip = _rows(tallied, "visitors")
        rows = per_ip.where(F.col("hits") == 1).select(F.col("key").alias("ip"))
        rate = F.try_divide(F.count_if(F.col("hits") == 1).cast("double"), F.count(F.lit(1)))
        footer = per_ip.agg(F.concat(F.lit(BOUNCE_FOOTER), percent_text(rate)).alias("f"))
        write_list_report(rows, path, "ip", header=BOUNCE_HEADER, footer=footer, mode=mode)
    elif job.layout == "count":
        rows = _rows(tallied, *job.reports)
        write_count_report(rows, path, "key", total_label=job.label, mode=mode)
    elif job.layout == "split":
        rows = _rows(tallied, *job.reports).select(F.col("report").alias("section"), F.col("key").alias("ip"), "hits")
        write_split_report(rows, path, "section", "ip", mode=mode, variants=job.reports)
    else:
        raise ValueError(f"unknown layout {job.layout!r}")


def _materialise(df: DataFrame) -> DataFrame:
    """Cut lineage by writing ``df`` to the session's checkpoint folder, so
    that later writes read the small aggregate instead of recomputing it,
    and a lost executor does not send the job back to the raw log."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return df.checkpoint(eager=True)


def _run(lines: DataFrame, jobs: list[Job], out_dir: str, single: bool, mode: str) -> tuple[DataFrame, DataFrame]:
    wanted = tuple(sorted({r for j in jobs for r in j.reports}))
    paths = [out_dir if single else f"{out_dir.rstrip('/')}/{job.name}" for job in jobs]
    taken = [path for path in paths if path_exists(lines.sparkSession, path)]
    if taken and mode == "errorifexists":
        raise FileExistsError(f"nothing was written, since there is output already: {', '.join(taken)}")
    tallied = _materialise(tally(lines, wanted))
    rejected = _rows(tallied, REJECTED).select(F.col("key").alias("status"), F.col("hits").alias("n_lines"))
    if len(jobs) == 1:
        write_job(tallied, jobs[0], paths[0], mode)
    else:
        # The reports are independent reads of the small checkpointed tally;
        # submitting them together lets the scheduler run them side by side.
        with ThreadPoolExecutor(max_workers=REPORT_WRITERS) as pool:
            for done in [pool.submit(write_job, tallied, job, path, mode) for job, path in zip(jobs, paths)]:
                done.result()
    return tallied.where(F.col("report") != REJECTED), rejected


def run_report_job(
    spark: SparkSession, name: str, data_dir: str, out_path: str, mode: str = "errorifexists"
) -> tuple[DataFrame, DataFrame]:
    """Run one report job over the log lines in ``data_dir`` (a table folder or
    a folder of text files) and write its text report to ``out_path``.  Returns (report rows, rejected-line counts)."""
    lines = read_lines(spark, data_dir)
    return _run(lines, [JOBS[name]], out_path, True, mode)


def run_report_suite(
    spark: SparkSession, data_dir: str, out_dir: str, mode: str = "errorifexists"
) -> tuple[DataFrame, DataFrame]:
    """Write all fourteen text reports under ``out_dir/<job>/`` from one read
    of the log.  Returns (long result, rejected-line counts)."""
    lines = read_lines(spark, data_dir)
    tallied, rejected = _run(lines, list(JOBS.values()), out_dir, False, mode)
    return with_bounces(tallied), rejected


def output_paths(out_dir: str) -> list[str]:
    """Folders that ``run_report_suite`` writes under ``out_dir``, one per
    output."""
    return [
        f"{out_dir}/{job.name}/section={variant}" if job.layout == "split" else f"{out_dir}/{job.name}"
        for job in JOBS.values()
        for variant in (job.reports if job.layout == "split" else (job.name,))
    ]


# DuckDB: the long result of the report suite.
REPORT_SUITE_SQL = (
    "WITH "
    + PARSED_LINES_SQL
    + """,
pairs AS (
  SELECT 'visitors' AS report, ip AS key FROM accepted
  UNION ALL SELECT 'search', search_term FROM accepted WHERE search_term IS NOT NULL
  UNION ALL SELECT 'forum', forum_id FROM accepted WHERE forum_id IS NOT NULL
  UNION ALL SELECT 'space', space_uid FROM accepted WHERE space_uid IS NOT NULL
  UNION ALL SELECT section, ip FROM accepted WHERE section IS NOT NULL
),
counted AS (SELECT report, key, count(*) AS hits FROM pairs GROUP BY report, key)
SELECT * FROM counted
UNION ALL SELECT 'bounce', key, hits FROM counted WHERE report = 'visitors' AND hits = 1
"""
)

# DuckDB: the same reports over the rows that were in time and over all rows.
REPORT_RESTATEMENTS_SQL = (
    "WITH "
    + PARSED_LINES_SQL
    + """,
timely AS (
  SELECT *, coalesce(epoch_us(arrived_at) <= epoch_us(
    try_strptime(regexp_extract(log_file, 'access-([0-9]{10})[.]log', 1) || ' +0000', '%Y%m%d%H %z')) + 7200000000, true) AS ok
  FROM accepted
),
pairs AS (
  SELECT 'visitors' AS report, ip AS key, ok FROM timely
  UNION ALL SELECT 'search', search_term, ok FROM timely WHERE search_term IS NOT NULL
  UNION ALL SELECT 'forum', forum_id, ok FROM timely WHERE forum_id IS NOT NULL
  UNION ALL SELECT 'space', space_uid, ok FROM timely WHERE space_uid IS NOT NULL
  UNION ALL SELECT section, ip, ok FROM timely WHERE section IS NOT NULL
),
counted AS (SELECT report, key, count_if(ok) AS published_hits, count(*) AS final_hits FROM pairs GROUP BY report, key)
SELECT * FROM (
  SELECT * FROM counted
  UNION ALL SELECT 'bounce', key, CAST(published_hits = 1 AS BIGINT), CAST(final_hits = 1 AS BIGINT) FROM counted WHERE report = 'visitors'
) WHERE published_hits <> final_hits
"""
)
