"""Exact visitor sessions maintained batch by batch, late rows included.

New requests never split a session; they start one, extend one or join several.
So each batch

1. builds the sessions of its own new requests, once;
2. merges them with the stored sessions of the same ips wherever the two come
   within the session gap of each other, reading only stored sessions from the
   time that the batch can reach;
3. writes the sessions that changed, plus a tombstone for every stored session
   that became part of an earlier one.

Only sessions are merged, never single requests, so an address that makes a
tenth of all requests is a short list here.  A stored session keeps the set of
its sections, so that merged sessions count each section once.  The current
sessions are the newest record of every (ip, session_start) that is not a
tombstone.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.operators.sessions import SESSION_GAP_SECONDS, visitor_sessions
from logloom.plans.ingest import _overwrite_partitions, read_stored

SESSIONS_SCHEMA = (
    "ip string, session_start timestamp, session_end timestamp, hits bigint, sections bigint, section_set int, deleted boolean, batch int"
)
SESSION_COLUMNS = ("ip", "session_start", "session_end", "hits", "sections")


@dataclass
class SessionStore:
    """The session table under ``root``."""

    spark: SparkSession
    root: str
    gap_seconds: int = SESSION_GAP_SECONDS

    @property
    def sessions_path(self) -> str:
        return f"{self.root}/sessions"

    def _live(self, below: int | None = None, ips: DataFrame | None = None, open_within: tuple[Column, Column] | None = None) -> DataFrame:
        rows = read_stored(self.spark, self.sessions_path, SESSIONS_SCHEMA)
        if below is not None:
            rows = rows.where(F.col("batch") < below)
        if open_within is not None:
            # Sessions only grow, so a newer record is never left out before an older one.
            since, until = open_within
            rows = rows.where(F.col("deleted") | ((F.col("session_end") >= since) & (F.col("session_start") <= until)))
        if ips is not None:
            rows = rows.join(ips, "ip", "left_semi")
        newest = [F.max_by(c, "batch").alias(c) for c in ("session_end", "hits", "sections", "section_set", "deleted")]
        return rows.groupBy("ip", "session_start").agg(*newest).where(~F.col("deleted")).drop("deleted")

    def current(self, below: int | None = None, ips: DataFrame | None = None) -> DataFrame:
        """Live sessions written by batches numbered below ``below``, of the
        ips in ``ips`` when given."""
        return self._live(below, ips).select(*SESSION_COLUMNS)

    def apply(self, new_rows: DataFrame, batch: int) -> None:
        """Fold one batch of new timed requests (ip, log_file, line_no,
        request_time, section; each position once) into the sessions."""
        gap = self.gap_seconds * 1_000_000
        fresh = visitor_sessions(new_rows, self.gap_seconds, section_set=True).persist()
        first, last = fresh.agg(F.unix_micros(F.min("session_start")), F.unix_micros(F.max("session_end"))).first()
        reached = tuple(F.timestamp_micros(F.lit(t).cast("bigint") + by) for t, by in ((first, -gap), (last, gap)))
        stored = self._live(below=batch, ips=fresh.select("ip").distinct(), open_within=reached)
        parts = fresh.withColumn("stored", F.lit(False)).unionByName(stored.withColumn("stored", F.lit(True)))

        by_ip = Window.partitionBy("ip").orderBy("session_start", "session_end")
        reach = F.max(F.unix_micros("session_end")).over(by_ip.rowsBetween(Window.unboundedPreceding, -1))
        apart = reach.isNull() | (F.unix_micros("session_start") - reach > F.lit(gap))
        merged_start = F.max(F.when(F.col("apart"), F.col("session_start"))).over(
            by_ip.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        parts = parts.withColumn("apart", apart).withColumn("merged_start", merged_start)

        # A stored session that became part of an earlier one also counts under
        # its own start, which gives its tombstone.
        absorbed = F.col("stored") & (F.col("session_start") > F.col("merged_start"))
        starts = F.when(absorbed, F.array("merged_start", "session_start")).otherwise(F.array("merged_start"))
        out = (
            parts.withColumn("start", F.explode(starts))
            .groupBy("ip", F.col("start").alias("session_start"))
            .agg(
                F.max("session_end").alias("session_end"),
                F.sum("hits").alias("hits"),
                F.bit_or("section_set").alias("section_set"),
                F.bool_or(F.col("start") > F.col("merged_start")).alias("deleted"),
                F.bool_and("stored").alias("unchanged"),
            )
            .where(F.col("deleted") | ~F.col("unchanged"))
            .withColumn("sections", F.bit_count("section_set").cast("bigint"))
            .drop("unchanged")
        )
        _overwrite_partitions(out.withColumn("batch", F.lit(batch)), self.sessions_path, "batch")
        fresh.unpersist()
