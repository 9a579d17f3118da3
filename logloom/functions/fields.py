"""Fields read from the rest of a log line: time, status code, bytes,
referrer, user agent, thread id, and the hour named in a log file's name.

Times are computed from epoch microseconds, never through the session time
zone, so the site day and hour do not depend on where the job runs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from logloom.functions.tokens import _col, piece

# English month abbreviations as they appear in Combined Log Format times.
MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")

# [DD/Mon/YYYY:HH:MM:SS +HHMM] anywhere in the line; the first match counts.
TIME_PATTERN = (
    r"\[([0-9]{2}/(?:" + "|".join(MONTHS) + r")/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\]"
)
TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

# The site runs on UTC+8; site days and hours are taken there.
SITE_OFFSET_HOURS = 8

_MICROS_PER_HOUR = 3_600_000_000
_MICROS_PER_DAY = 24 * _MICROS_PER_HOUR


def request_time_of(line: Column | str) -> Column:
    """Instant of the first bracketed Combined Log Format time, or NULL."""
    stamp = F.regexp_extract(_col(line), TIME_PATTERN, 1)
    return F.try_to_timestamp(stamp, F.lit(TIME_FORMAT))


def site_day_of(ts: Column | str, offset_hours: int = SITE_OFFSET_HOURS) -> Column:
    """Calendar date of an instant at the site's fixed UTC offset."""
    micros = F.unix_micros(_col(ts)) + F.lit(offset_hours * _MICROS_PER_HOUR)
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def hour_start_of(ts: Column | str) -> Column:
    """Instant truncated to the whole hour (site offsets are whole hours)."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(F.floor(micros / F.lit(_MICROS_PER_HOUR)) * F.lit(_MICROS_PER_HOUR))


def status_code_of(line: Column | str) -> Column:
    """Token 8 when it is exactly three ASCII digits, else NULL."""
    tok = piece(line, " ", 8)
    return F.when(tok.rlike(r"\A[0-9]{3}\z"), tok)


def bytes_of(line: Column | str) -> Column:
    """Token 9 as a whole number when it is 1 to 18 ASCII digits, else NULL."""
    tok = piece(line, " ", 9)
    return F.when(tok.rlike(r"\A[0-9]{1,18}\z"), tok.cast("bigint"))


def _between_quotes(line: Column | str, n: int) -> Column:
    """Text between quote ``n`` and ``n + 1`` (1-based), NULL if absent."""
    parts = F.split(_col(line), '"', n + 2)
    return F.when(F.size(parts) >= n + 2, F.get(parts, n))


def referrer_of(line: Column | str) -> Column:
    """Text between the third and fourth '"' of the line."""
    return _between_quotes(line, 3)


def agent_of(line: Column | str) -> Column:
    """Text between the fifth and sixth '"' of the line, untrimmed."""
    return _between_quotes(line, 5)


_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def referrer_host_of(referrer: Column | str) -> Column:
    """Host of a referrer with '://': up to '/', ':', '?' or '#', ASCII lower-cased."""
    ref = _col(referrer)
    host = F.regexp_extract(ref, r"://([^/:?#]*)", 1)
    return F.when(ref.contains("://"), F.translate(host, _UPPER, _UPPER.lower()))


THREAD_PREFIX = "/thread-"
VIEWTHREAD_PREFIX = "/forum.php?mod=viewthread"


def thread_id_of(url: Column | str) -> Column:
    """Thread id from '/thread-<tid>-...' or '/forum.php?mod=viewthread...tid=<tid>'."""
    url = _col(url)
    at = F.instr(url, "tid=")
    from_query = F.substring_index(F.substring(url, at + F.lit(4), F.lit(1 << 30)), "&", 1)
    return (
        F.when(url.startswith(THREAD_PREFIX), piece(url, "-", 1))
        .when(url.startswith(VIEWTHREAD_PREFIX) & (at > 0), from_query)
    )


FILE_HOUR_PATTERN = r"access-([0-9]{10})\.log"


def file_hour_of(log_file: Column | str) -> Column:
    """UTC start of the hour YYYYMMDDHH named between 'access-' and '.log'."""
    digits = F.regexp_extract(_col(log_file), FILE_HOUR_PATTERN, 1)
    ok = digits != ""
    return F.when(
        ok,
        F.try_make_timestamp(
            F.substring(digits, 1, 4).cast("int"),
            F.substring(digits, 5, 2).cast("int"),
            F.substring(digits, 7, 2).cast("int"),
            F.substring(digits, 9, 2).cast("int"),
            F.lit(0),
            F.lit(0),
            F.lit("UTC"),
        ),
    )


def _sql_time_pattern() -> str:
    return TIME_PATTERN.replace("'", "''")


# DuckDB: line fields of the kept requests (needs REQUESTS_SQL before it).
REQUEST_LINE_FIELDS_SQL = f"""
req AS (
  SELECT *,
    CASE WHEN starts_with(url, '/thread-') THEN (CASE WHEN rtrim(url, '-') = '' THEN NULL
              ELSE string_split(rtrim(url, '-'), '-')[2] END)
         WHEN starts_with(url, '/forum.php?mod=viewthread') AND contains(url, 'tid=')
         THEN split_part(substr(url, instr(url, 'tid=') + 4), '&', 1) END AS thread_id,
    try_strptime(regexp_extract(line, '{_sql_time_pattern()}', 1), '%d/%b/%Y:%H:%M:%S %z') AS request_time,
    CASE WHEN regexp_full_match(string_split(rtrim(line, ' '), ' ')[9], '[0-9]{{3}}')
         THEN string_split(rtrim(line, ' '), ' ')[9] END AS status_code,
    CASE WHEN regexp_full_match(string_split(rtrim(line, ' '), ' ')[10], '[0-9]{{1,18}}')
         THEN CAST(string_split(rtrim(line, ' '), ' ')[10] AS BIGINT) END AS bytes,
    CASE WHEN len(string_split(line, '"')) >= 5 THEN string_split(line, '"')[4] END AS referrer,
    CASE WHEN len(string_split(line, '"')) >= 7 THEN string_split(line, '"')[6] END AS agent
  FROM requests
),
reqt AS (
  SELECT *, CAST(timezone('UTC', request_time) + INTERVAL 8 HOUR AS DATE) AS day,
         date_trunc('hour', timezone('UTC', request_time)) AS hour_start,
         CASE WHEN contains(referrer, '://') THEN translate(regexp_extract(referrer, '://([^/:?#]*)', 1),
              'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END AS host
  FROM req
),
timed AS (SELECT * FROM reqt WHERE request_time IS NOT NULL)
"""
