"""Search-term analytics: visitors per term, top terms, normalised terms
and a bounded-memory heavy-hitter summary."""

from __future__ import annotations

import sys
import unicodedata
from urllib.parse import unquote_to_bytes

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from logloom.functions.fields import site_day_of
from logloom.functions.tokens import PARSED_LINES_SQL


def search_term_visitors(log: DataFrame) -> DataFrame:
    rows = log.where(F.col("search_term").isNotNull())
    return rows.groupBy("search_term").agg(
        F.count("*").alias("hits"), F.count_distinct("ip").alias("distinct_ips")
    )


def top_search_terms(term_counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most searched terms, ties by term bytes, ranked 1..k.
    ``orderBy().limit()`` plans as a per-partition top-k merged once."""
    top = term_counts.orderBy(F.col("hits").desc(), F.col("search_term")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("hits").desc(), F.col("search_term")))
    return top.select(rank.alias("rank"), "search_term", "hits")


def normalise_term(raw: str) -> str:
    """'+' to space, %XX to bytes, UTF-8 with U+FFFD for bad bytes, NFKC,
    full lower case, white space runs to one space, trimmed."""
    decoded = unquote_to_bytes(raw.replace("+", " ")).decode("utf-8", errors="replace")
    folded = unicodedata.normalize("NFKC", decoded).lower()
    return " ".join(folded.split())


def _normalise_series(raw: pd.Series) -> pd.Series:
    return raw.map(normalise_term)


def daily_term_searches(timed: DataFrame) -> DataFrame:
    """(term, day, hits): searches per normalised term and site day."""
    normalise = F.pandas_udf(_normalise_series, StringType())
    raw = timed.where("search_term IS NOT NULL").groupBy("search_term", site_day_of("request_time").alias("day"))
    counts = raw.agg(F.count(F.lit(1)).alias("hits")).withColumn("term", normalise("search_term"))
    return counts.where(F.col("term") != "").groupBy("term", "day").agg(F.sum("hits").alias("hits"))


def search_terms_normalized(term_counts: DataFrame) -> DataFrame:
    """(term, hits, raw_variants) per normalised term.  The Python step runs
    once per distinct raw term, after the counting aggregate."""
    normalise = F.pandas_udf(_normalise_series, StringType())
    normed = term_counts.withColumn("term", normalise("search_term"))
    return (
        normed.where(F.col("term") != "")
        .groupBy("term")
        .agg(F.sum("hits").cast("bigint").alias("hits"), F.count("*").alias("raw_variants"))
    )


def approx_top_search_terms(log: DataFrame, capacity: int = 10_000, report_share: float = 0.0075) -> DataFrame:
    """Heavy hitters among raw search terms in one pass with bounded memory.

    One aggregate counts all searches and keeps a frequent-items sketch of
    ``capacity`` terms, whose counts err by at most 3.5 / capacity of all
    searches (0.035% by default).  Terms whose estimate exceeds
    ``report_share`` of all are reported: every term over 1% is, no term at or
    under 0.5% is.
    """
    most = min(capacity, int(2 / report_share))  # more terms cannot exceed the share
    summary = log.where(F.col("search_term").isNotNull()).agg(
        F.count(F.lit(1)).alias("searches"), F.expr(f"approx_top_k(search_term, {most}, {capacity})").alias("top")
    )
    terms = summary.select("searches", F.explode("top").alias("term"))
    return terms.where(F.col("term.count") > F.lit(report_share) * F.col("searches")).select(
        F.col("term.item").alias("search_term"), F.col("term.count").alias("est_hits")
    )


# The Python helpers above run inside Spark tasks; shipping this module's
# functions by value means executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# --- DuckDB oracle SQL ------------------------------------------------------

_TERMS = "WITH " + PARSED_LINES_SQL + ", terms AS (SELECT search_term, ip FROM accepted WHERE search_term IS NOT NULL)\n"

SEARCH_TERM_VISITORS_SQL = _TERMS + (
    "SELECT search_term, count(*) AS hits, count(DISTINCT ip) AS distinct_ips FROM terms GROUP BY search_term"
)
TOP_SEARCH_TERMS_SQL = _TERMS + (
    "SELECT CAST(row_number() OVER (ORDER BY hits DESC, search_term) AS INTEGER) AS rank, search_term, hits "
    "FROM (SELECT search_term, count(*) AS hits FROM terms GROUP BY search_term) "
    "ORDER BY hits DESC, search_term LIMIT 20"
)
