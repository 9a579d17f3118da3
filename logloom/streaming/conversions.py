"""Searches and the thread that the visitor opens within five minutes, matched
while both arrive, in any order and however late.

Time is cut into stretches as long as the wait.  A search is answered by the
next thread of its own stretch or else by the first thread of the following
one, so every stretch of a visitor hands only one row to its neighbour, and
searches are never paired with all threads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.functions.fields import REQUEST_LINE_FIELDS_SQL, thread_id_of
from logloom.functions.tokens import REQUESTS_SQL
from logloom.plans.ingest import _overwrite_partitions, read_stored
from logloom.streaming.jobs import BatchTable, _tally_new

WAIT_SECONDS = 5 * 60
EVENT = "ip string, stretch bigint, request_time timestamp, log_file string, line_no bigint, search_term string, thread_id string"
CONVERSION = "log_file string, line_no bigint, ip string, search_term string, searched_at timestamp, thread_id string, opened_at timestamp"


def search_events(requests: DataFrame, wait_seconds: int = WAIT_SECONDS) -> DataFrame:
    """The searches and opened threads among timed requests."""
    stretch = F.floor(F.unix_micros("request_time") / (wait_seconds * 1_000_000)).alias("stretch")
    found = requests.select("ip", stretch, "request_time", "log_file", "line_no", "search_term", thread_id_of("url").alias("thread_id"))
    return found.where("search_term IS NOT NULL OR thread_id IS NOT NULL")


def search_conversions(events: DataFrame, wait_seconds: int = WAIT_SECONDS) -> DataFrame:
    """One row per search that is followed by a thread in time: the search's
    position, visitor, term and time, and the first such thread and its time."""
    place = F.struct("request_time", "log_file", "line_no", "thread_id")
    opened = F.when(F.col("thread_id").isNotNull(), place)
    first = events.where("thread_id IS NOT NULL").groupBy("ip", "stretch").agg(F.min(place).alias("opened"))
    handed = first.select("ip", (F.col("stretch") - 1).alias("stretch"), "opened.request_time", "opened.log_file", "opened.line_no", "opened")
    rows = events.withColumn("opened", opened).unionByName(handed, allowMissingColumns=True)
    order = Window.partitionBy("ip", "stretch").orderBy("request_time", "log_file", "line_no")
    following = F.first("opened", ignorenulls=True).over(order.rowsBetween(1, Window.unboundedFollowing))
    matched = rows.withColumn("next", following).where("search_term IS NOT NULL AND next IS NOT NULL")
    waited = F.unix_micros("next.request_time") - F.unix_micros("request_time")
    return matched.where(waited <= wait_seconds * 1_000_000).select(
        "log_file", "line_no", "ip", "search_term", F.col("request_time").alias("searched_at"),
        "next.thread_id", F.col("next.request_time").alias("opened_at"),
    )


def _conversions(spark: SparkSession, root: str) -> BatchTable:
    return BatchTable(spark, f"{root}/conversions", CONVERSION)


def stream_search_conversions(stream: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """After every micro-batch, match anew the searches near its searches and
    threads.  Events are stored by day, and a batch reads only the days that
    its own events can reach, once; its own events are kept until it is done."""
    spark = stream.sparkSession
    path, found = f"{root}/events", _conversions(spark, root)
    day = F.floor(F.col("stretch") * WAIT_SECONDS / 86400).cast("int")

    def tally(new: DataFrame, batch: int) -> None:
        fresh = search_events(new).withColumns({"day": day, "batch": F.lit(batch)}).persist()
        _overwrite_partitions(fresh, path, "day", "batch")
        days = {d + k for (d,) in fresh.select("day").distinct().collect() for k in (-1, 0, 1)}
        # A new thread matters to the stretch before it, a new search needs the one after it.
        near = fresh.select("ip", F.explode(F.array(*(F.col("stretch") + k for k in (-1, 0, 1)))).alias("stretch"))
        stored = read_stored(spark, path, f"{EVENT}, day int, batch int").where((F.col("batch") < batch) & F.col("day").isin(*days))
        stored = stored.join(near, ["ip", "stretch"], "left_semi").persist()
        events = fresh.where("ip IS NOT NULL").unionByName(stored)
        found.write(search_conversions(events.drop("day", "batch")), batch)
        stored.unpersist()
        fresh.unpersist()

    return _tally_new(stream, root, checkpoint, tally, trigger)


def matched_searches(spark: SparkSession, root: str) -> DataFrame:
    """Every search that converted so far.  A thread that arrived late but came
    earlier replaces the one that a search was matched with before, which a
    later batch always tells."""
    newest = F.max_by(F.struct("ip", "search_term", "searched_at", "thread_id", "opened_at"), "batch")
    return _conversions(spark, root).rows().groupBy("log_file", "line_no").agg(newest.alias("row")).select("log_file", "line_no", "row.*")


# DuckDB: the first thread request of the visitor after every search, in time.
SEARCH_CONVERSIONS_SQL = f"""
WITH {REQUESTS_SQL}, {REQUEST_LINE_FIELDS_SQL}
SELECT log_file, line_no, ip, search_term, request_time AS searched_at, following.t AS thread_id, following.at AS opened_at
FROM (
  SELECT *, first_value(CASE WHEN thread_id IS NOT NULL THEN {{'t': thread_id, 'at': request_time}} END IGNORE NULLS) OVER (
    PARTITION BY ip ORDER BY request_time, log_file, line_no ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS following
  FROM timed
)
WHERE search_term IS NOT NULL AND epoch_us(following.at) - epoch_us(request_time) <= 300000000
"""
