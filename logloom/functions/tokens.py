"""Tokenising and validating raw access-log lines.

A line is read by one fixed rule: split on every single space (U+0020),
trailing empty pieces dropped, token 0 is the client address and token 6
the request target.  Nothing is trimmed or decoded.

Everything here returns a Spark ``Column`` built from JVM-side functions, so
the parse runs inside whole-stage codegen with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One address octet: one or two digits (leading zero allowed), or 100-255.
_OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"
# A whole token of four dotted octets; \A and \z anchor the full string.
IP_PATTERN = rf"\A{_OCTET}([.]{_OCTET}){{3}}\z"

# Site sections by literal, case-sensitive URL prefix (no end boundary).
# No prefix is a prefix of another, so at most one section matches a URL.
SECTIONS: tuple[tuple[str, str], ...] = (
    ("admin", "/admin.php"),
    ("wechat", "/hux_wx-qr.html"),
    ("picword", "/plugin.php?id"),
    ("guide", "/forum.php?mod=guide"),
    ("blog_index", "/home.php?mod=space&do=blog"),
    ("blog_personal", "/blog-"),
    ("ranklist", "/misc.php?mod=ranklist"),
    ("share", "/home.php?mod=space&do=share&view=all"),
    ("group_index", "/group.php"),
    ("group_page", "/group-"),
    ("broadcast_mine", "/home.php?mod=follow&view=follow"),
    ("broadcast_other", "/home.php?mod=follow&view=other"),
)

SEARCH_PREFIX = "/search.php"
SEARCH_MARKER = "srchtxt"
FORUM_PREFIX = "/forum-"
SPACE_PREFIX = "/space-uid-"

# Characters that are regex metacharacters when used as a split delimiter.
_REGEX_META = set(".$|()[]{}^?*+\\")


def _delimiter_regex(d: str) -> str:
    if len(d) != 1:
        raise ValueError(f"piece() splits on one character, got {d!r}")
    return "\\" + d if d in _REGEX_META else d


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def piece(s: Column | str, d: str, i: int) -> Column:
    """Element ``i`` (0-based) of ``s`` split at every ``d``, trailing empty
    elements dropped; NULL when there is no such element.

    An empty string has one empty element; a non-empty string made only of
    ``d`` has none.  The split is bounded at ``i + 2`` pieces so long tails
    (user agents) are not cut into pieces nobody reads.
    """
    s = _col(s)
    trimmed = F.rtrim(s, F.lit(d))
    got = F.get(F.split(trimmed, _delimiter_regex(d), i + 2), i)
    if i == 0:
        return F.when(s == "", F.lit("")).when(trimmed == "", F.lit(None)).otherwise(got)
    return got


def is_valid_ip(ip: Column | str) -> Column:
    """True when the whole token is a dotted IPv4 address under the octet rule."""
    return _col(ip).rlike(IP_PATTERN)


def search_term_of(url: Column | str) -> Column:
    """Raw search term: the text after the second '=' up to the next '&',
    for URLs under /search.php that mention srchtxt; positional, undecoded."""
    url = _col(url)
    guard = url.startswith(SEARCH_PREFIX) & url.contains(SEARCH_MARKER)
    return F.when(guard, piece(piece(url, "=", 2), "&", 0))


def forum_id_of(url: Column | str) -> Column:
    """Board id: the text between the first and second '-' of /forum- URLs."""
    url = _col(url)
    return F.when(url.startswith(FORUM_PREFIX), piece(url, "-", 1))


def space_uid_of(url: Column | str) -> Column:
    """Profile uid: third '-' piece up to its first '.', for /space-uid- URLs."""
    url = _col(url)
    return F.when(url.startswith(SPACE_PREFIX), piece(piece(url, "-", 2), ".", 0))


def section_of(url: Column | str, rules: tuple[tuple[str, str], ...] = SECTIONS) -> Column:
    """Name of the section whose prefix the URL starts with, else NULL."""
    url = _col(url)
    expr = None
    for name, prefix in rules:
        cond = url.startswith(prefix)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(None).cast("string"))


def parse_status(ip: Column | str, url: Column | str) -> Column:
    """Parse outcome of one line, first rule wins:
    short_line (no token 0), bad_ip, short_line (no token 6), bad_url
    (a search, board or profile URL whose id piece is missing), else ok."""
    ip, url = _col(ip), _col(url)
    bad_url = (
        (url.startswith(SEARCH_PREFIX) & url.contains(SEARCH_MARKER) & search_term_of(url).isNull())
        | (url.startswith(FORUM_PREFIX) & forum_id_of(url).isNull())
        | (url.startswith(SPACE_PREFIX) & space_uid_of(url).isNull())
    )
    return (
        F.when(ip.isNull(), F.lit("short_line"))
        .when(~is_valid_ip(ip), F.lit("bad_ip"))
        .when(url.isNull(), F.lit("short_line"))
        .when(bad_url, F.lit("bad_url"))
        .otherwise(F.lit("ok"))
    )


def sql_piece(s: str, d: str, i: int) -> str:
    """The same ``piece`` rule as DuckDB SQL text, for oracle queries."""
    lit = "'" + d.replace("'", "''") + "'"
    body = f"string_split(rtrim({s}, {lit}), {lit})[{i + 1}]"
    if i == 0:
        return f"(CASE WHEN {s} = '' THEN '' WHEN rtrim({s}, {lit}) = '' THEN NULL ELSE {body} END)"
    return f"(CASE WHEN rtrim({s}, {lit}) = '' THEN NULL ELSE {body} END)"


def _sql_section(url: str) -> str:
    arms = " ".join(f"WHEN starts_with({url}, '{p}') THEN '{n}'" for n, p in SECTIONS)
    return f"(CASE {arms} ELSE NULL END)"


_SQL_OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"

# DuckDB: every access_log row with its tokens, extracted ids and section.
PARSED_LINES_SQL = f"""
parsed_tokens AS (
  SELECT log_file, line_no, arrived_at, line,
         {sql_piece('line', ' ', 0)} AS ip,
         {sql_piece('line', ' ', 6)} AS url
  FROM access_log
),
parsed_fields AS (
  SELECT *,
    CASE WHEN starts_with(url, '/search.php') AND contains(url, 'srchtxt')
         THEN {sql_piece(sql_piece('url', '=', 2), '&', 0)} END AS search_term,
    CASE WHEN starts_with(url, '/forum-') THEN {sql_piece('url', '-', 1)} END AS forum_id,
    CASE WHEN starts_with(url, '/space-uid-')
         THEN {sql_piece(sql_piece('url', '-', 2), '.', 0)} END AS space_uid,
    {_sql_section('url')} AS section
  FROM parsed_tokens
),
parsed AS (
  SELECT *,
    CASE WHEN ip IS NULL THEN 'short_line'
         WHEN NOT regexp_full_match(ip, '{_SQL_OCTET}([.]{_SQL_OCTET}){{3}}') THEN 'bad_ip'
         WHEN url IS NULL THEN 'short_line'
         WHEN (starts_with(url, '/search.php') AND contains(url, 'srchtxt') AND search_term IS NULL)
           OR (starts_with(url, '/forum-') AND forum_id IS NULL)
           OR (starts_with(url, '/space-uid-') AND space_uid IS NULL) THEN 'bad_url'
         ELSE 'ok' END AS status
  FROM parsed_fields
),
accepted AS (SELECT * FROM parsed WHERE status = 'ok')
"""

# DuckDB: accepted requests, one per (log_file, line_no), earliest copy kept.
REQUESTS_SQL = (
    PARSED_LINES_SQL
    + """,
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY log_file, line_no
                                 ORDER BY arrived_at, line) AS copy_rank
    FROM parsed) WHERE copy_rank = 1
),
requests AS (SELECT * FROM kept WHERE status = 'ok')
"""
)
