"""Column expressions shared by every job: tokenising, validation, extraction."""

from logloom.functions.tokens import (
    IP_PATTERN,
    SECTIONS,
    forum_id_of,
    is_valid_ip,
    parse_status,
    piece,
    search_term_of,
    section_of,
    space_uid_of,
)
from logloom.functions.fields import (
    agent_of,
    bytes_of,
    file_hour_of,
    hour_start_of,
    referrer_host_of,
    referrer_of,
    request_time_of,
    site_day_of,
    status_code_of,
    thread_id_of,
)

__all__ = [
    "IP_PATTERN",
    "SECTIONS",
    "agent_of",
    "bytes_of",
    "file_hour_of",
    "forum_id_of",
    "hour_start_of",
    "is_valid_ip",
    "parse_status",
    "piece",
    "referrer_host_of",
    "referrer_of",
    "request_time_of",
    "search_term_of",
    "section_of",
    "site_day_of",
    "space_uid_of",
    "status_code_of",
    "thread_id_of",
]
