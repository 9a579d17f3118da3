"""Reading the access log and its side tables, and writing text reports."""

from logloom.sources.tables import read_access_log, read_log_lines, read_table
from logloom.sources.reports import write_count_report, write_list_report, write_split_report

__all__ = [
    "read_access_log",
    "read_log_lines",
    "read_table",
    "write_count_report",
    "write_list_report",
    "write_split_report",
]
