"""Structured Streaming jobs over arriving access-log rows.

The input is a stream of raw log rows (log_file, line_no, arrived_at, line),
for example Parquet files landing in a folder as log copies arrive.  Every
job keeps its state in a Spark checkpoint folder and writes results through
``foreachBatch`` into tables partitioned by micro-batch number, replacing
that batch's partition.  A micro-batch replayed after a stop therefore
overwrites its own earlier attempt: no loss and no duplicates.

Late files (days late) must still be counted, so nothing is dropped by a
watermark and no streaming state is kept.  A job stores each batch's new
positions once, by the same rule as the batch ingestion (the earliest copy of
a line counts), tallies only those, and appends the tally to its result
table.  Readers add up the tallies of a key.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.functions.fields import hour_start_of, site_day_of
from logloom.operators.parse import STATUS_OK, parse_access_log
from logloom.plans.ingest import IncrementalIngest, _overwrite_partitions, read_stored
from logloom.streaming.sessions import SessionStore

ACCESS_LOG_SCHEMA = "log_file string, line_no bigint, arrived_at timestamp, line string"
POSITION = ["log_file", "line_no"]


def read_arrivals(spark: SparkSession, path: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream of raw log rows from Parquet files landing under ``path``."""
    reader = spark.readStream.schema(ACCESS_LOG_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(path)


@dataclass(frozen=True)
class BatchTable:
    """A result table written one micro-batch partition at a time."""

    spark: SparkSession
    path: str
    schema: str

    def write(self, df: DataFrame, batch: int) -> None:
        _overwrite_partitions(df.withColumn("batch", F.lit(batch)), self.path, "batch")

    def rows(self, below: int | None = None) -> DataFrame:
        """Rows of all batches, or of those numbered below ``below``."""
        df = read_stored(self.spark, self.path, f"{self.schema}, batch int")
        return df if below is None else df.where(F.col("batch") < below)

    def total(self, *keys: str) -> DataFrame:
        """``hits`` added up over all batches."""
        return self.rows().groupBy(*keys).agg(F.sum("hits").alias("hits"))


def _start(
    df: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, int], None],
    mode: str = "append",
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handler)
    if name:
        writer = writer.queryName(name)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def _tally_new(
    stream: DataFrame, root: str, checkpoint: str, tally: Callable[[DataFrame, int], None], trigger: dict | None
) -> StreamingQuery:
    """Store each micro-batch's new positions under ``root/store`` and call
    ``tally`` with its new timed requests and its number."""
    spark = stream.sparkSession

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        store = IncrementalIngest(spark, f"{root}/store", extra=("request_time",))
        batch = batch_id + 1
        rows = batch_df.persist()
        store.write_rows(rows, batch)
        new = store.batch_requests(batch).where(F.col("request_time").isNotNull()).drop("batch")
        tally(new.withColumns({"day": site_day_of("request_time"), "hour_start": hour_start_of("request_time")}), batch)
        store.commit(batch, rows.agg(F.max("arrived_at")).first()[0])
        rows.unpersist()

    return _start(stream, checkpoint, handle, trigger=trigger)


def _count_new(stream, root, checkpoint, table: BatchTable, keys: list[str], where: str, trigger) -> StreamingQuery:
    """Append the new requests per key to ``table`` after every micro-batch."""

    def tally(new: DataFrame, batch: int) -> None:
        table.write(new.where(where).groupBy(*keys).agg(F.count("*").alias("hits")), batch)

    return _tally_new(stream, root, checkpoint, tally, trigger)


# --- ingestion -----------------------------------------------------------------------


def stream_ingest(stream: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append each micro-batch's new positions to ``root/requests`` and its
    rejected lines to ``root/quarantine``; a position already stored is
    ignored whenever it arrives again."""
    spark = stream.sparkSession

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        job = IncrementalIngest(spark, root)
        batch = batch_id + 1
        rows = batch_df.persist()
        job.write_rows(rows, batch)
        job.commit(batch, rows.agg(F.max("arrived_at")).first()[0])
        rows.unpersist()

    return _start(stream, checkpoint, handle, trigger=trigger)


def ingested(spark: SparkSession, root: str) -> DataFrame:
    return IncrementalIngest(spark, root).requests()


# --- aggregates ----------------------------------------------------------------------


def _section_hits(spark: SparkSession, root: str) -> BatchTable:
    return BatchTable(spark, f"{root}/hits", "hour_start timestamp, section string, hits bigint")


def stream_section_hits_hourly(
    stream: DataFrame, root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    table = _section_hits(stream.sparkSession, root)
    return _count_new(stream, root, checkpoint, table, ["hour_start", "section"], "true", trigger)


def section_hits_hourly(spark: SparkSession, root: str) -> DataFrame:
    return _section_hits(spark, root).total("hour_start", "section")


def _visitor_days(spark: SparkSession, root: str) -> BatchTable:
    return BatchTable(spark, f"{root}/cells", "day date, ip string, hits bigint")


def stream_unique_visitors_daily(
    stream: DataFrame, root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Hits per (day, ip); distinct ips are counted exactly when the per-day
    result is read."""
    return _count_new(stream, root, checkpoint, _visitor_days(stream.sparkSession, root), ["day", "ip"], "true", trigger)


def unique_visitors_daily(spark: SparkSession, root: str) -> DataFrame:
    cells = _visitor_days(spark, root).total("day", "ip")
    return cells.groupBy("day").agg(F.count("*").alias("distinct_ips"), F.sum("hits").alias("hits"))


def _rejects(spark: SparkSession, root: str) -> BatchTable:
    return BatchTable(spark, f"{root}/rejects", "log_file string, arrived_at timestamp, status string, hits bigint")


def stream_rejects_per_file(
    stream: DataFrame, root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Rejected rows per arriving file copy (log_file, arrived_at) and status,
    copies included."""
    table = _rejects(stream.sparkSession, root)

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        rejected = parse_access_log(batch_df).where(F.col("status") != STATUS_OK)
        table.write(rejected.groupBy("log_file", "arrived_at", "status").agg(F.count("*").alias("hits")), batch_id)

    return _start(stream, checkpoint, handle, trigger=trigger)


def rejects_per_file(spark: SparkSession, root: str) -> DataFrame:
    return _rejects(spark, root).total("log_file", "arrived_at", "status").withColumnRenamed("hits", "n_lines")


def _term_hits(spark: SparkSession, root: str) -> BatchTable:
    return BatchTable(spark, f"{root}/terms", "hour_start timestamp, search_term string, hits bigint")


def stream_top_search_terms_hourly(
    stream: DataFrame, root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    table = _term_hits(stream.sparkSession, root)
    return _count_new(stream, root, checkpoint, table, ["hour_start", "search_term"], "search_term IS NOT NULL", trigger)


def top_search_terms_hourly(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    counts = _term_hits(spark, root).total("hour_start", "search_term")
    order = Window.partitionBy("hour_start").orderBy(F.col("hits").desc(), F.col("search_term"))
    ranked = counts.withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("hour_start", "rank", "search_term", "hits")


# --- per-visitor upserts -----------------------------------------------------------------


def _profile_parts(spark: SparkSession, root: str) -> BatchTable:
    return BatchTable(spark, f"{root}/profiles", "ip string, day date, first_seen timestamp, last_seen timestamp, hits bigint")


def stream_visitor_profile_upsert(
    stream: DataFrame, root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Each micro-batch adds what it knows of the visitors it touched; parts
    are merged when profiles are read, so a batch costs what it brings."""
    table = _profile_parts(stream.sparkSession, root)

    def tally(new: DataFrame, batch: int) -> None:
        seen = F.min("request_time").alias("first_seen"), F.max("request_time").alias("last_seen")
        table.write(new.groupBy("ip", "day").agg(*seen, F.count("*").alias("hits")), batch)

    return _tally_new(stream, root, checkpoint, tally, trigger)


def visitor_profiles(spark: SparkSession, root: str) -> DataFrame:
    return _profile_parts(spark, root).rows().groupBy("ip").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("hits").alias("hits"),
        F.count_distinct("day").alias("active_days"),
    )


def stream_visitor_sessions(
    stream: DataFrame, root: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Stores each micro-batch's new positions, then folds its timed
    requests into the session table (see ``logloom.streaming.sessions``):
    a batch's own sessions are merged with the stored ones, so a late row
    that bridges sessions is reflected exactly and a busy address
    does not make every batch re-read its whole history."""
    spark = stream.sparkSession

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        store = IncrementalIngest(spark, f"{root}/store", extra=("request_time",))
        batch = batch_id + 1
        rows = batch_df.persist()
        store.write_rows(rows, batch)
        upto = rows.agg(F.max("arrived_at")).first()[0]
        rows.unpersist()
        new = store.batch_requests(batch).where(F.col("request_time").isNotNull())
        SessionStore(spark, f"{root}/sessions").apply(new, batch)
        store.commit(batch, upto)

    return _start(stream, checkpoint, handle, trigger=trigger)


def visitor_sessions_current(spark: SparkSession, root: str) -> DataFrame:
    """The live sessions after every batch so far."""
    return SessionStore(spark, f"{root}/sessions").current()


ALERT_WINDOW = "10 minutes"
ALERT_MIN_HITS = 20


def _admin_hits(spark: SparkSession, root: str) -> BatchTable:
    return BatchTable(spark, f"{root}/counts", "ip string, window_start timestamp, hits bigint")


def raised_alerts(spark: SparkSession, root: str) -> BatchTable:
    return BatchTable(spark, f"{root}/alerts", "ip string, window_start timestamp, hits_when_raised bigint")


def stream_admin_burst_alerts(
    stream: DataFrame, root: str, checkpoint: str, trigger: dict | None = None, min_hits: int = ALERT_MIN_HITS
) -> StreamingQuery:
    """Admin hits per (ip, ten-minute window); an alert is appended to
    ``root/alerts`` the first time a window reaches ``min_hits``."""
    spark = stream.sparkSession
    counts, alerts = _admin_hits(spark, root), raised_alerts(spark, root)
    key = ["ip", "window_start"]

    def tally(new: DataFrame, batch: int) -> None:
        window = F.window("request_time", ALERT_WINDOW).getField("start").alias("window_start")
        counts.write(new.where(F.col("section") == "admin").groupBy("ip", window).agg(F.count("*").alias("hits")), batch)
        touched = counts.rows().where(F.col("batch") == batch).select(*key)
        so_far = counts.rows(below=batch + 1).join(touched, key, "left_semi").groupBy(*key).agg(F.sum("hits").alias("hits_when_raised"))
        hot = so_far.where(F.col("hits_when_raised") >= min_hits)
        alerts.write(hot.join(alerts.rows(below=batch), key, "left_anti"), batch)

    return _tally_new(stream, root, checkpoint, tally, trigger)


def admin_burst_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Raised alerts with the window's current admin hit count."""
    raised = raised_alerts(spark, root).rows().select("ip", "window_start")
    hits = _admin_hits(spark, root).total("ip", "window_start")
    return raised.join(hits, ["ip", "window_start"]).select("ip", "window_start", F.col("hits").alias("admin_hits"))
