"""Readers for the raw log and the catalog tables.

``data_dir`` is any folder Spark can reach (local, HDFS, object store) that
holds one Parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.sources.scratch import path_exists


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One catalog or log table; columns are pruned and filters pushed down
    by the Parquet scan once the query is planned."""
    return spark.read.parquet(table_path(data_dir, name))


def read_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivered log rows: (log_file, line_no, arrived_at, line)."""
    return read_table(spark, data_dir, "access_log")


def read_log_lines(spark: SparkSession, path: str) -> DataFrame:
    """Plain-text log files (any Hadoop-readable codec) as one row per line.

    Files whose names start with '_' or '.' are skipped by the file source.
    Lines end at LF, CR or CRLF.  Invalid UTF-8 is replaced by U+FFFD, as a
    Java string decoder would.
    """
    return spark.read.text(path).select(F.make_valid_utf8("value").alias("line"))


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log's lines: of the ``access_log`` table if the folder has one, else
    of the text files in the folder."""
    if path_exists(spark, table_path(data_dir, "access_log")):
        return read_access_log(spark, data_dir).select("line")
    return read_log_lines(spark, data_dir)
