"""How many visitors boards share, from small daily summaries.

A summary is a theta sketch of the addresses that opened a board on a site day:
of bounded size however many there are, and exact while they are few.  Those of
any days can be united, and those of two boards intersected, so a question
about a range of dates never reads the log again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.functions.fields import site_day_of

#: Addresses in a summary (as a power of two).  The number of shared visitors
#: is off by 0.8 % of all visitors of the two boards, as a standard deviation.
SKETCH_BITS = 14


def daily_board_visitors(timed: DataFrame, boards: DataFrame) -> DataFrame:
    """(board_id, day, visitors): a summary for every board of the catalog and
    site day with requests.  Store it partitioned by day."""
    known = boards.select("board_id", F.col("board_id").cast("string").alias("forum_id"))
    visits = timed.where("forum_id IS NOT NULL").select("ip", "forum_id", site_day_of("request_time").alias("day"))
    # One row per visitor first: a crawler's many requests are one address.
    return (
        visits.distinct()
        .join(known, "forum_id")
        .groupBy("board_id", "day")
        .agg(F.theta_sketch_agg("ip", SKETCH_BITS).alias("visitors"))
    )


def board_visitor_overlap(summaries: DataFrame, period: Column) -> DataFrame:
    """(period, board_a, board_b, common_ips) for every two boards that both
    have visitors in a period.  ``period`` is computed from ``day``; rows for
    which it is null are left out.  The pairs are those of the catalog's
    boards, however many visitors there are."""
    united = summaries.select("board_id", "visitors", period.alias("period")).where("period IS NOT NULL")
    united = united.groupBy("period", "board_id").agg(F.theta_union_agg("visitors", SKETCH_BITS).alias("visitors"))
    a = united.select("period", F.col("board_id").alias("board_a"), F.col("visitors").alias("visitors_a"))
    b = united.select("period", F.col("board_id").alias("board_b"), F.col("visitors").alias("visitors_b"))
    common = F.theta_sketch_estimate(F.theta_intersection("visitors_a", "visitors_b"))
    return a.join(b, "period").where("board_a < board_b").select("period", "board_a", "board_b", common.alias("common_ips"))
