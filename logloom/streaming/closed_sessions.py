"""Visitor sessions handed on once, as soon as they are over.

Requests that arrive within a set time belong to sessions; later ones are
listed apart.  Once a row has arrived so late that no request in time could
still join a session, that session is final.  Only unfinished sessions are
kept from batch to batch, as one row each, so state does not grow with the
history, and the outcome does not depend on how arrivals are cut into batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.functions.fields import REQUEST_LINE_FIELDS_SQL
from logloom.functions.tokens import REQUESTS_SQL
from logloom.operators.sessions import BUCKET_SECONDS, SESSION_GAP_SECONDS
from logloom.plans.ingest import IncrementalIngest, _overwrite_partitions, read_stored
from logloom.streaming.jobs import BatchTable, _start

#: How long after its request a line may arrive to count for a session.
LATE_SECONDS = 2 * 3600
SESSION = "ip string, session_start timestamp, session_end timestamp, hits bigint"


def merged_sessions(parts: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions made of ``parts`` (ip, session_start, session_end, hits), none
    of which has a pause longer than the gap inside."""
    by_ip = Window.partitionBy("ip").orderBy("session_start", "session_end")
    reached = F.max("session_end").over(by_ip.rowsBetween(Window.unboundedPreceding, -1))
    pause = F.unix_micros("session_start") - F.unix_micros(reached)
    begins = F.when(reached.isNull() | (pause > gap_seconds * 1_000_000), F.col("session_start"))
    numbered = parts.select("*", begins.alias("begins"))
    first = F.last("begins", ignorenulls=True).over(by_ip.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = numbered.select("ip", first.alias("first"), "session_end", "hits").groupBy("ip", "first")
    found = joined.agg(F.max("session_end").alias("session_end"), F.sum("hits").alias("hits"))
    return found.withColumnRenamed("first", "session_start")


def _closed(spark: SparkSession, root: str) -> BatchTable:
    return BatchTable(spark, f"{root}/closed", SESSION)


def _late(spark: SparkSession, root: str) -> BatchTable:
    return BatchTable(spark, f"{root}/late", "log_file string, line_no bigint, arrived_at timestamp, ip string, request_time timestamp")


def stream_closed_sessions(
    stream: DataFrame, root: str, checkpoint: str, trigger: dict | None = None, late_seconds: int = LATE_SECONDS
) -> StreamingQuery:
    """After every micro-batch, append the sessions that are over to one table
    and the requests that came too late for theirs to another.

    Rows must arrive in the order of ``arrived_at``, those of one time together.
    The unfinished sessions of this batch and the one before are stored side by
    side, so a batch that is repeated after a stop finds what it started from."""
    spark = stream.sparkSession
    closed, late = _closed(spark, root), _late(spark, root)
    waits = (late_seconds + SESSION_GAP_SECONDS) * 1_000_000

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        store = IncrementalIngest(spark, f"{root}/store", extra=("request_time",))
        batch = batch_id + 1
        rows = batch_df.persist()
        store.write_rows(rows, batch)
        arrived = rows.agg(F.max("arrived_at")).first()[0] or store.progress()[1]

        new = store.batch_requests(batch).where(F.col("request_time").isNotNull())
        delay = F.unix_micros("arrived_at") - F.unix_micros("request_time")
        too_late = delay > late_seconds * 1_000_000
        late.write(new.where(too_late).select("log_file", "line_no", "arrived_at", "ip", "request_time"), batch)

        bucket = F.floor(F.unix_micros("request_time") / (BUCKET_SECONDS * 1_000_000))
        ends = F.min("request_time").alias("session_start"), F.max("request_time").alias("session_end")
        parts = new.where(~too_late).groupBy("ip", bucket.alias("bucket")).agg(*ends, F.count(F.lit(1)).alias("hits")).drop("bucket")
        waiting = read_stored(spark, f"{root}/open", f"{SESSION}, over boolean, batch int, slot int")
        before = waiting.where((F.col("slot") == (batch - 1) % 2) & (F.col("batch") == batch - 1) & ~F.col("over"))
        over = F.unix_micros("session_end") + waits < F.unix_micros(F.lit(arrived).cast("timestamp"))
        sessions = merged_sessions(parts.unionByName(before.select(*parts.columns))).withColumn("over", F.coalesce(over, F.lit(False)))
        _overwrite_partitions(sessions.withColumns({"batch": F.lit(batch), "slot": F.lit(batch % 2)}), f"{root}/open", "slot")
        now = read_stored(spark, f"{root}/open", waiting.schema).where((F.col("slot") == batch % 2) & (F.col("batch") == batch))
        closed.write(now.where("over").select("ip", "session_start", "session_end", "hits"), batch)
        store.commit(batch, arrived)
        rows.unpersist()

    return _start(stream, checkpoint, handle, trigger=trigger)


def closed_sessions(spark: SparkSession, root: str) -> DataFrame:
    """(ip, session_start, session_end, hits) of every session that is over."""
    return _closed(spark, root).rows().drop("batch")


def late_requests(spark: SparkSession, root: str) -> DataFrame:
    """(log_file, line_no, arrived_at, ip, request_time) of every request that
    arrived too late for its session."""
    return _late(spark, root).rows().drop("batch")


# DuckDB: sessions of the requests that arrived within two hours, if a row
# arrived more than two and a half hours after their end.
CLOSED_SESSIONS_SQL = f"""
WITH {REQUESTS_SQL}, {REQUEST_LINE_FIELDS_SQL},
intime AS (
  SELECT ip, request_time FROM timed WHERE epoch_us(arrived_at) - epoch_us(request_time) <= 7200000000
),
steps AS (
  SELECT *, coalesce(epoch_us(request_time) - epoch_us(lag(request_time) OVER by_ip) > 1800000000, true) AS begins
  FROM intime WINDOW by_ip AS (PARTITION BY ip ORDER BY request_time)
),
numbered AS (
  SELECT *, count_if(begins) OVER (PARTITION BY ip ORDER BY request_time ROWS UNBOUNDED PRECEDING) AS n FROM steps
)
SELECT ip, min(request_time) AS session_start, max(request_time) AS session_end, count(*) AS hits
FROM numbered GROUP BY ip, n
HAVING epoch_us(max(request_time)) + 9000000000 < (SELECT epoch_us(max(arrived_at)) FROM access_log)
"""
