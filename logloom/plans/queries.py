"""Named queries over a data folder: each takes (spark, data_dir) and
returns a DataFrame, reading the tables it needs from ``data_dir``.

These are the entry points a scheduler or notebook calls; the logic lives
in ``logloom.operators`` and ``logloom.plans``.  Nothing here collects data
to the driver.  Queries that are whole jobs (the text reports, exports and
incremental ingestion) write their output to a fresh folder under the
session's checkpoint folder and return the rows they produced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators import approx as A
from logloom.operators import bursts as B
from logloom.operators import catalog as C
from logloom.operators import graph as G
from logloom.operators import models as M
from logloom.operators import overlap as O
from logloom.operators import parse as P
from logloom.operators import paths as PA
from logloom.operators import recommend as RE
from logloom.operators import reports as R
from logloom.operators import returns as RT
from logloom.operators import search as S
from logloom.operators import sessions as SS
from logloom.operators import shifts as SH
from logloom.operators import templates as TE
from logloom.operators import traffic as T
from logloom.plans import ingest as I
from logloom.plans import jobs as J
from logloom.sources.reports import read_report_lines
from logloom.sources.tables import read_access_log, read_table


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted requests, every delivered row counted."""
    return P.accepted_requests(read_access_log(spark, data_dir))


# --- parsing ---------------------------------------------------------------


def parse_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    parsed = P.parse_access_log(read_access_log(spark, data_dir))
    return parsed.select("log_file", "line_no", "line", "ip", "url", "status")


def rejected_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.rejected_line_counts(read_access_log(spark, data_dir))


def ingest_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the batch ingestion into a fresh folder (request table and
    quarantine) and returns the request table as written."""
    out = I.fresh_folder(spark, "ingest")
    written = I.run_batch_ingest(spark, read_access_log(spark, data_dir), out)
    return written.where("kind = 'requests'").select(*P.REQUEST_TABLE_COLUMNS)


# --- parse steps, one column at a time -----------------------------------------


def _valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.filter_valid_requests(P.parse_access_log(read_access_log(spark, data_dir)))


def filter_valid_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return _valid(spark, data_dir).select("log_file", "line_no", "ip", "url")


def extract_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = P.extract_search_terms(_valid(spark, data_dir))
    return rows.where(rows.search_term.isNotNull()).select("log_file", "line_no", "search_term")


def extract_forum_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = P.extract_forum_ids(_valid(spark, data_dir))
    return rows.where(rows.forum_id.isNotNull()).select("log_file", "line_no", "forum_id")


def extract_space_uids(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = P.extract_space_uids(_valid(spark, data_dir))
    return rows.where(rows.space_uid.isNotNull()).select("log_file", "line_no", "space_uid")


def classify_sections(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = P.classify_sections(_valid(spark, data_dir))
    return rows.where(rows.section.isNotNull()).select("log_file", "line_no", "section")


# --- the classic reports -----------------------------------------------------
#
# Each report query runs the whole job: one read of the log, rejected lines
# counted, the text report written to a fresh folder under the checkpoint
# folder, and the report rows returned from the job's checkpointed tally.


def _report_job(spark: SparkSession, data_dir: str, job: str) -> DataFrame:
    tallied, _ = J.run_report_job(spark, job, data_dir, I.fresh_folder(spark, f"report-{job}"))
    return J.report_frame(tallied, job)


def visitor_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_job(spark, data_dir, "visitors")


def bounce_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_job(spark, data_dir, "bounce")


def search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_job(spark, data_dir, "search")


def forum_board_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_job(spark, data_dir, "forum")


def space_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_job(spark, data_dir, "space")


def admin_access_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_job(spark, data_dir, "admin")


def wechat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_job(spark, data_dir, "wechat")


def picword_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_job(spark, data_dir, "picword")


def guide_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_job(spark, data_dir, "guide")


def ranklist_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_job(spark, data_dir, "ranklist")


def share_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_job(spark, data_dir, "share")


def blog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_job(spark, data_dir, "blog")


def group_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_job(spark, data_dir, "group")


def broadcast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return _report_job(spark, data_dir, "broadcast")


def report_suite_single_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """All fourteen reports written from one read; returns the long result."""
    long, _ = J.run_report_suite(spark, data_dir, I.fresh_folder(spark, "report-suite"))
    return long


def report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbers of the fourteen reports that late deliveries changed."""
    return J.report_restatements(read_access_log(spark, data_dir))


def _written_lines(spark: SparkSession, *paths: str) -> DataFrame:
    return R.numbered_report(read_report_lines(spark, *paths), "file", "block", "row", within=("report",), into="line_no")


def visitor_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visitor report's lines as written, footer included."""
    out = I.fresh_folder(spark, "report-visitors")
    J.run_report_job(spark, "visitors", data_dir, out)
    return _written_lines(spark, out).select("line_no", "line")


def suite_report_text(spark: SparkSession, log_dir: str) -> DataFrame:
    """Writes all fourteen reports and returns every line of every output."""
    out = I.fresh_folder(spark, "report-suite")
    J.run_report_suite(spark, log_dir, out)
    return _written_lines(spark, *J.output_paths(out)).select("report", "line_no", "line")


def sort_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The board report with each board's place in the report's order."""
    return R.numbered_report(forum_hits(spark, data_dir), "forum_id")


# --- report rows as plain DataFrame plans (no files written) -----------------


def distinct_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.distinct_ips(_log(spark, data_dir))


def bounce_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.bounce_rate(_log(spark, data_dir))


def search_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.search_term_counts(_log(spark, data_dir))


def forum_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.forum_hits(_log(spark, data_dir))


def space_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.space_hits(_log(spark, data_dir))


def admin_hits_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.admin_hits_by_ip(_log(spark, data_dir))


def wechat_hits_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.wechat_hits_by_ip(_log(spark, data_dir))


def picword_hits_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.picword_hits_by_ip(_log(spark, data_dir))


def guide_hits_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.guide_hits_by_ip(_log(spark, data_dir))


def ranklist_hits_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.ranklist_hits_by_ip(_log(spark, data_dir))


def share_hits_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.share_hits_by_ip(_log(spark, data_dir))


def blog_hits_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.blog_hits_by_ip(_log(spark, data_dir))


def group_hits_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.group_hits_by_ip(_log(spark, data_dir))


def broadcast_hits_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.broadcast_hits_by_ip(_log(spark, data_dir))


def distinct_ip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.distinct_ip_count(_log(spark, data_dir))


def bounce_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.bounce_ips(_log(spark, data_dir))


def search_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.search_total(_log(spark, data_dir))


def space_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.space_total(_log(spark, data_dir))


def wechat_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.wechat_total(_log(spark, data_dir))


def picword_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.picword_total(_log(spark, data_dir))


def guide_total(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.guide_total(_log(spark, data_dir))


def section_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.section_hits(_log(spark, data_dir))


def visitor_section_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.visitor_section_usage(_log(spark, data_dir))


# --- request-table metrics (one row per kept (log_file, line_no)) ----------


#
# Each query names the fields it reads, so only those are shuffled when
# repeated lines are dropped.


def _split_names(names: tuple[str, ...]) -> tuple[tuple[str, ...], list[str]]:
    fields = tuple(n for n in names if n in P.REQUEST_FIELDS)
    return fields, [n for n in names if n not in fields]


def _requests(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    fields, extra = _split_names(names)
    return P.ingested_requests(read_access_log(spark, data_dir), *extra, fields=fields)


def _timed(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    fields, extra = _split_names(names)
    return P.timed_requests(read_access_log(spark, data_dir), *extra, fields=fields)


def status_code_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.status_code_counts(_requests(spark, data_dir, "status_code"))


def bytes_by_section(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.bytes_by_section(_requests(spark, data_dir, "section", "bytes"))


def referrer_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.referrer_hosts(_requests(spark, data_dir, "referrer"))


def user_agent_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.user_agent_hits(_requests(spark, data_dir, "ip", "agent"))


def broken_links_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.broken_links_report(_requests(spark, data_dir, "url", "status_code", "referrer"))


def ip_prefix_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.ip_prefix_hits(_requests(spark, data_dir, "ip"))


def heavy_hitter_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.heavy_hitter_ips(_requests(spark, data_dir, "ip"))


def admin_probe_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.admin_probe_ips(_requests(spark, data_dir, "ip", "section"))


def thread_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.thread_popularity(_requests(spark, data_dir, "ip", "url"))


def labeled_traffic_share(spark: SparkSession, data_dir: str) -> DataFrame:
    labels = read_table(spark, data_dir, "ip_labels")
    return T.labeled_traffic_share(_requests(spark, data_dir, "ip"), labels)


def referrer_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.referrer_search_terms(_requests(spark, data_dir, "ip", "referrer"))


def status_code_by_section(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.status_code_by_section(_requests(spark, data_dir, "section", "status_code"))


def daily_search_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.daily_search_volume(_timed(spark, data_dir, "ip", "search_term"))


def daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.daily_traffic(_timed(spark, data_dir, "ip"))


def hourly_section_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.hourly_section_hits(_timed(spark, data_dir, "section"))


def board_daily_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.board_daily_hits(_timed(spark, data_dir, "forum_id"))


def visitor_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.visitor_activity_span(_timed(spark, data_dir, "ip"))


def new_visitors_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.new_visitors_per_day(_timed(spark, data_dir, "ip"))


def visitor_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.visitor_retention_cohorts(_timed(spark, data_dir, "ip"))


def section_day_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.section_day_cube(_timed(spark, data_dir, "ip", "section"))


def session_entry_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return SS.session_entry_sources(_timed(spark, data_dir, "ip", "section", "referrer"))


def search_follow_through(spark: SparkSession, data_dir: str) -> DataFrame:
    return SS.search_follow_through(_timed(spark, data_dir, "ip", "url", "search_term"))


def peak_concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return SS.peak_concurrent_sessions(visitor_sessions(spark, data_dir))


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return SS.visitor_sessions(_timed(spark, data_dir, "ip", "section"))


def session_bounce_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return SS.session_bounce_rate(SS.visitor_sessions(_timed(spark, data_dir, "ip", "section")))


def section_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    return SS.section_transitions(_timed(spark, data_dir, "ip", "section"))


# --- catalog enrichments -----------------------------------------------------


def forum_boards_named(spark: SparkSession, data_dir: str) -> DataFrame:
    boards = read_table(spark, data_dir, "boards")
    return C.forum_boards_named(R.forum_hits(_log(spark, data_dir)), boards)


def board_category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    boards = read_table(spark, data_dir, "boards")
    return C.board_category_rollup(R.forum_hits(_log(spark, data_dir)), boards)


def profile_hits_with_members(spark: SparkSession, data_dir: str) -> DataFrame:
    members = read_table(spark, data_dir, "members")
    return C.profile_hits_with_members(R.space_hits(_log(spark, data_dir)), members)


def personal_blog_owner_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    members = read_table(spark, data_dir, "members")
    return C.personal_blog_owner_hits(_log(spark, data_dir), members)


# --- search terms ---------------------------------------------------------------


def search_term_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.search_term_visitors(_log(spark, data_dir))


def top_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.top_search_terms(R.search_term_counts(_log(spark, data_dir)))


def search_terms_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.search_terms_normalized(R.search_term_counts(_log(spark, data_dir)))


def approx_top_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.approx_top_search_terms(_log(spark, data_dir))


# --- approximate answers ------------------------------------------------------------


def approx_distinct_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_distinct_ips(_log(spark, data_dir))


def approx_daily_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_daily_unique_visitors(_timed(spark, data_dir, "ip"))


def approx_hits_per_ip_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_hits_per_ip_quantiles(_requests(spark, data_dir, "ip"))


def approx_bytes_quantiles_by_section(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.approx_bytes_quantiles_by_section(_requests(spark, data_dir, "section", "bytes"))


def sampled_section_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples line positions, so all copies of a line are in or out together
    and only the sample is parsed and shuffled."""
    sample = A.sampled_positions(read_access_log(spark, data_dir))
    return A.section_share(P.ingested_requests(sample, fields=("section",)))


# --- ingestion ------------------------------------------------------------------------

INCREMENTAL_BATCHES = 4


def partitioned_request_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports to a fresh folder under the checkpoint folder; returns the
    per-day row counts read back from the written files."""
    requests = _requests(spark, data_dir, "ip", "url", "search_term", "forum_id", "space_uid", "section", "request_time")
    return I.export_requests_by_day(requests, I.fresh_folder(spark, "requests-by-day"))


def pseudonymized_request_export(spark: SparkSession, data_dir: str, key: bytes) -> DataFrame:
    """Exports to a fresh folder under the checkpoint folder, with visitors
    named by pseudonyms under ``key``; returns the written rows."""
    requests = _requests(spark, data_dir, "ip", "url", "section", "request_time")
    return I.export_pseudonymized(requests, I.fresh_folder(spark, "pseudonymized-requests"), key)


def incremental_ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingests the log in arrival-ordered batches into a fresh folder and
    returns the stored request table."""
    log = read_access_log(spark, data_dir)
    cuts = I.arrival_cut_points(log, INCREMENTAL_BATCHES)
    return I.ingest_incrementally(spark, log, I.fresh_folder(spark, "incremental-ingest"), cuts)


def upsert_daily_section_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintains the (day, section) summary over arrival-ordered batches in a
    fresh folder and returns the final summary."""
    log = read_access_log(spark, data_dir)
    job = I.DailySectionSummary(spark, I.fresh_folder(spark, "daily-section-summary"))
    for cut in I.arrival_cut_points(log, INCREMENTAL_BATCHES):
        job.run(log, upto=cut)
    job.run(log)
    return job.summary()


# --- models and graphs ---------------------------------------------------------------


def crawler_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = _requests(spark, data_dir, "ip", "url", "section", "request_time", "status_code", "referrer", "agent")
    return M.crawler_classifier(requests, read_table(spark, data_dir, "ip_labels"))


def crawler_section_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per site section, the hits of addresses that the crawler classifier
    flags."""
    return M.crawler_section_share(_requests(spark, data_dir, "ip", "section"), crawler_classifier(spark, data_dir))


def hourly_traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.hourly_traffic_forecast(_timed(spark, data_dir))


def returning_visitor_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.returning_visitor_forecast(_timed(spark, data_dir, "ip"))


def anomalous_traffic_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.anomalous_traffic_hours(_timed(spark, data_dir))


def visitor_segments_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.visitor_segments_kmeans(_requests(spark, data_dir, "ip", "section"))


def internal_link_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.pagerank(G.internal_link_edges(_requests(spark, data_dir, "url", "referrer")))


# --- what visitors read, where they go, and what pages there are -----------------------


def thread_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten unread threads for every visitor, learnt from all but the last week."""
    return RE.thread_recommendations(RE.thread_views(_timed(spark, data_dir, "ip", "url")))


def frequent_section_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    fields = ("ip", "url", "search_term", "forum_id", "space_uid", "section")
    return PA.frequent_section_paths(_timed(spark, data_dir, *fields))


def url_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    return TE.url_templates(_requests(spark, data_dir, "url"))


def board_visitor_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stores the daily summaries in a fresh folder and answers each week
    (by its Monday) from there."""
    out = I.fresh_folder(spark, "board-visitors")
    summaries = O.daily_board_visitors(_timed(spark, data_dir, "ip", "forum_id"), read_table(spark, data_dir, "boards"))
    summaries.write.partitionBy("day").parquet(out)
    stored = spark.read.schema("board_id long, visitors binary, day date").parquet(out)
    return O.board_visitor_overlap(stored, F.trunc("day", "week")).withColumnRenamed("period", "week")


def time_to_return(spark: SparkSession, data_dir: str) -> DataFrame:
    return RT.time_to_return(_timed(spark, data_dir, "ip", "referrer"))


def board_traffic_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return SH.board_traffic_shifts(board_daily_hits(spark, data_dir))


def search_term_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    return SH.search_term_bursts(S.daily_term_searches(_timed(spark, data_dir, "search_term")))


def sessions_during_admin_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    timed = _timed(spark, data_dir, "ip", "section")
    return B.sessions_during_bursts(SS.visitor_sessions(timed), B.admin_bursts(timed))
