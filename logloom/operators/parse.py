"""From raw lines to the request table.

``parse_access_log`` tokenises every line and gives it a parse status;
``accepted_requests`` keeps the valid ones with their extracted ids and site
section; ``ingested_requests`` additionally drops redelivered copies, keeping
one row per (log_file, line_no), the earliest arrival.

The line is split once per row: the two tokens every job reads (ip, url)
come from one bounded split and are produced by a generator, which also
stops the optimizer from copying the split into the status filter above it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.fields import (
    agent_of,
    bytes_of,
    referrer_of,
    request_time_of,
    status_code_of,
)
from logloom.functions.tokens import (
    REQUESTS_SQL,
    PARSED_LINES_SQL,
    forum_id_of,
    parse_status,
    search_term_of,
    section_of,
    space_uid_of,
)

STATUS_OK = "ok"

# Columns added for every accepted request, in order.
REQUEST_FIELDS = ("ip", "url", "search_term", "forum_id", "space_uid", "section")

# The request table: one row per kept (log_file, line_no) with status ok.
REQUEST_TABLE_COLUMNS = ("log_file", "line_no", "arrived_at") + REQUEST_FIELDS

# Optional fields read from the rest of the line; requested by name so that
# only what a query needs travels through the de-duplication shuffle.
LINE_FIELDS: dict[str, callable] = {
    "request_time": request_time_of,
    "status_code": status_code_of,
    "bytes": bytes_of,
    "referrer": referrer_of,
    "agent": agent_of,
}


def _tokens(df: DataFrame, line: str, with_codes: bool = False) -> DataFrame:
    """Add ip (token 0) and url (token 6), splitting each line once.

    One split, bounded at eight pieces, feeds both tokens: the pieces before
    the bound are exactly those of a full split once trailing spaces are
    trimmed.  Token 0 of an empty line is '' and of an all-space line NULL.
    ``with_codes`` bounds the split at eleven pieces and also keeps tokens
    8 and 9 (status code and bytes) as ``_tok8`` and ``_tok9``.
    """
    raw = F.col(line)
    bound = 11 if with_codes else 8
    split_once = df.select("*", F.split(F.rtrim(raw, F.lit(" ")), " ", bound).alias("_tokens"))
    first = F.get(F.col("_tokens"), 0)
    ip = (
        F.when(raw == "", F.lit(""))
        .when((F.size("_tokens") == 1) & (first == ""), F.lit(None).cast("string"))
        .otherwise(first)
    )
    fields = [ip.alias("ip"), F.get(F.col("_tokens"), 6).alias("url")]
    if with_codes:
        fields += [F.get(F.col("_tokens"), 8).alias("_tok8"), F.get(F.col("_tokens"), 9).alias("_tok9")]
    return split_once.select(*df.columns, F.inline(F.array(F.struct(*fields))))


def parse_access_log(lines: DataFrame, line: str = "line", with_codes: bool = False) -> DataFrame:
    """Every input row, plus ip (token 0), url (token 6) and status
    ('ok', 'bad_ip', 'short_line' or 'bad_url')."""
    return _tokens(lines, line, with_codes).withColumn("status", parse_status("ip", "url"))


def _with_request_fields(parsed: DataFrame) -> DataFrame:
    url = F.col("url")
    return parsed.withColumns(
        {
            "search_term": search_term_of(url),
            "forum_id": forum_id_of(url),
            "space_uid": space_uid_of(url),
            "section": section_of(url),
        }
    )


def filter_valid_requests(parsed: DataFrame) -> DataFrame:
    """Rows of ``parse_access_log`` whose status is ok."""
    return parsed.where(F.col("status") == STATUS_OK)


def extract_search_terms(df: DataFrame) -> DataFrame:
    """Add ``search_term`` from ``url`` (NULL for non-search URLs)."""
    return df.withColumn("search_term", search_term_of("url"))


def extract_forum_ids(df: DataFrame) -> DataFrame:
    """Add ``forum_id`` from ``url`` (NULL for non-board URLs)."""
    return df.withColumn("forum_id", forum_id_of("url"))


def extract_space_uids(df: DataFrame) -> DataFrame:
    """Add ``space_uid`` from ``url`` (NULL for non-profile URLs)."""
    return df.withColumn("space_uid", space_uid_of("url"))


def classify_sections(df: DataFrame, rules=None) -> DataFrame:
    """Add ``section``: the name of the prefix rule ``url`` matches."""
    return df.withColumn("section", section_of("url") if rules is None else section_of("url", rules))


def accepted_requests(lines: DataFrame, line: str = "line") -> DataFrame:
    """Accepted lines (status ok) with ip, url, search_term, forum_id,
    space_uid and section.  Every delivered row counts, repeats included."""
    parsed = parse_access_log(lines, line)
    return _with_request_fields(parsed.where(F.col("status") == STATUS_OK)).drop("status")


def rejected_line_counts(lines: DataFrame, line: str = "line") -> DataFrame:
    """(status, n_lines) for each rejection reason that occurs."""
    parsed = parse_access_log(lines, line)
    return (
        parsed.where(F.col("status") != STATUS_OK)
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("n_lines"))
    )


def _line_fields(parsed: DataFrame, extra: tuple[str, ...], line: str) -> tuple[DataFrame, list[Column]]:
    """Columns for the requested line fields, sharing splits: status code
    and bytes come from the parser's own token split, referrer and agent
    from one split of the line at its quotes."""
    unknown = [n for n in extra if n not in LINE_FIELDS]
    if unknown:
        raise ValueError(f"unknown line fields {unknown}; known: {sorted(LINE_FIELDS)}")
    if "referrer" in extra or "agent" in extra:
        parsed = parsed.withColumn("_quotes", F.split(F.col(line), '"', 7))
    quotes = F.col("_quotes")
    made = {
        "request_time": lambda: request_time_of(line),
        "status_code": lambda: F.when(F.col("_tok8").rlike(r"\A[0-9]{3}\z"), F.col("_tok8")),
        "bytes": lambda: F.when(F.col("_tok9").rlike(r"\A[0-9]{1,18}\z"), F.col("_tok9").cast("bigint")),
        "referrer": lambda: F.when(F.size(quotes) >= 5, F.get(quotes, 3)),
        "agent": lambda: F.when(F.size(quotes) >= 7, F.get(quotes, 5)),
    }
    return parsed, [made[n]().alias(n) for n in extra]


def kept_lines(
    access_log: DataFrame, *extra: str, fields: tuple[str, ...] = REQUEST_FIELDS, keep_line: bool = False
) -> DataFrame:
    """One row per (log_file, line_no): the copy with the earliest arrival,
    parsed, with its status.  ``extra`` names fields of ``LINE_FIELDS``;
    ``fields`` are the request fields to keep.

    The line is parsed before the shuffle and only the named fields are
    shuffled; ``keep_line`` also carries the raw text of rejected rows
    (for a quarantine), and NULL for accepted ones.
    Copies with equal (log_file, line_no, arrived_at) are identical rows,
    so the minimum over (arrived_at, fields...) picks the earliest copy.
    """
    with_codes = "status_code" in extra or "bytes" in extra
    parsed = _with_request_fields(parse_access_log(access_log, with_codes=with_codes))
    parsed, extra_cols = _line_fields(parsed, tuple(extra), "line")
    payload = ["arrived_at", "status", *fields]
    cols = [F.col(c) for c in payload] + extra_cols
    if keep_line:
        cols.append(F.when(F.col("status") != STATUS_OK, F.col("line")).alias("line"))
    first = (
        parsed.select("log_file", "line_no", F.struct(*cols).alias("row"))
        .groupBy("log_file", "line_no")
        .agg(F.min("row").alias("row"))
    )
    return first.select("log_file", "line_no", "row.*")


def ingested_requests(access_log: DataFrame, *extra: str, fields: tuple[str, ...] = REQUEST_FIELDS) -> DataFrame:
    """The request table: kept copies with status ok, with ``fields`` and the
    ``extra`` line fields.  Callers that name only what they read keep the
    de-duplication shuffle small."""
    kept = kept_lines(access_log, *extra, fields=fields)
    return kept.where(F.col("status") == STATUS_OK).select("log_file", "line_no", "arrived_at", *fields, *extra)


def timed_requests(access_log: DataFrame, *extra: str, fields: tuple[str, ...] = REQUEST_FIELDS) -> DataFrame:
    """Ingested requests that carry a readable request time."""
    extra = ("request_time",) + tuple(e for e in extra if e != "request_time")
    return ingested_requests(access_log, *extra, fields=fields).where(F.col("request_time").isNotNull())


# DuckDB: parse_access_log over access_log.
PARSE_ACCESS_LOG_SQL = (
    "WITH " + PARSED_LINES_SQL + "SELECT log_file, line_no, line, ip, url, status FROM parsed"
)

# DuckDB: rejected lines by reason.
REJECTED_LINE_COUNTS_SQL = (
    "WITH "
    + PARSED_LINES_SQL
    + "SELECT status, count(*) AS n_lines FROM parsed WHERE status <> 'ok' GROUP BY status"
)

# DuckDB: the request table of the batch ingestion.
INGEST_ACCESS_LOG_SQL = (
    "WITH "
    + REQUESTS_SQL
    + "SELECT log_file, line_no, arrived_at, ip, url, search_term, forum_id, space_uid, section "
    "FROM requests"
)

_STEP = "WITH " + PARSED_LINES_SQL

# DuckDB: accepted lines with their two tokens.
FILTER_VALID_REQUESTS_SQL = _STEP + "SELECT log_file, line_no, ip, url FROM accepted"
# DuckDB: accepted lines with a search term.
EXTRACT_SEARCH_TERMS_SQL = _STEP + (
    "SELECT log_file, line_no, search_term FROM accepted WHERE search_term IS NOT NULL"
)
# DuckDB: accepted lines with a board id.
EXTRACT_FORUM_IDS_SQL = _STEP + "SELECT log_file, line_no, forum_id FROM accepted WHERE forum_id IS NOT NULL"
# DuckDB: accepted lines with a profile uid.
EXTRACT_SPACE_UIDS_SQL = _STEP + "SELECT log_file, line_no, space_uid FROM accepted WHERE space_uid IS NOT NULL"
# DuckDB: accepted lines with a section.
CLASSIFY_SECTIONS_SQL = _STEP + "SELECT log_file, line_no, section FROM accepted WHERE section IS NOT NULL"
