"""Ingestion jobs: raw log rows in, the request table and a quarantine out.

* ``run_batch_ingest`` rebuilds both tables from the whole log; a rerun
  asked to overwrite replaces them.
* ``export_requests_by_day`` writes the request table partitioned by site
  day; a rerun asked to overwrite replaces the days it touches and leaves
  the others alone.
* ``IncrementalIngest`` processes arrivals in batches by ``arrived_at``.
  Each run takes only rows after the recorded progress, keeps one row per
  (log_file, line_no) (the earliest arrival; later copies of a stored
  position are ignored), and records progress after its data is written.
  Every batch writes its own partition with overwrite, so a run stopped
  between writing and recording progress is simply redone: the only files
  replaced are that batch's own, inside the job's own store.
* ``DailySectionSummary`` keeps a (day, section) summary current after
  every incremental batch by recounting only the days that batch touched.

Paths are folders any Spark file system can reach.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.fields import REQUEST_LINE_FIELDS_SQL, site_day_of
from logloom.functions.tokens import REQUESTS_SQL
from logloom.sources.scratch import checkpoint_folder, fresh_folder, path_exists
from logloom.operators.parse import LINE_FIELDS, REQUEST_TABLE_COLUMNS, STATUS_OK, kept_lines

QUARANTINE_COLUMNS = ("log_file", "line_no", "arrived_at", "line", "status")


def _kept_with_rejects(access_log: DataFrame, *extra: str) -> DataFrame:
    """Kept rows with the raw line only where the line was rejected, so the
    de-duplication shuffle carries text for the few quarantined rows only."""
    return kept_lines(access_log, *extra, keep_line=True)


def run_batch_ingest(
    spark: SparkSession,
    access_log: DataFrame,
    path: str,
    extra: tuple[str, ...] = tuple(LINE_FIELDS),
    mode: str = "errorifexists",
) -> DataFrame:
    """Write the request table to ``path``/kind=requests and rejected lines to
    ``path``/kind=quarantine in one pass; return both as written, with their
    ``kind`` and ``status``.  By default an existing table is an error; a rerun
    that should replace the earlier tables passes ``mode="overwrite"``, so
    the tables are replaced, never appended to.

    The request table also carries the ``extra`` line fields (request time,
    status code, bytes, referrer, agent by default), so the traffic metrics
    can run from it without parsing or de-duplicating the raw log again.  The
    number of kept lines by status is stored too, see ``ingest_status_counts``."""
    kind = F.when(F.col("status") == STATUS_OK, "requests").otherwise("quarantine")
    kept = _kept_with_rejects(access_log, *extra).withColumn("kind", kind)
    kept.write.mode(mode).partitionBy("kind").parquet(path)
    written = spark.read.schema(kept.schema).parquet(path)
    written.groupBy("status").agg(F.count(F.lit(1)).alias("n_lines")).write.mode(mode).parquet(_status_counts_path(path))
    return written


def _status_counts_path(path: str) -> str:
    """Readers of the tables skip names that start with an underscore."""
    return f"{path.rstrip('/')}/_status_counts"


def ingest_status_counts(spark: SparkSession, path: str) -> DataFrame:
    """(status, n_lines) of the kept lines of the batch ingestion at ``path``."""
    return spark.read.schema("status string, n_lines long").parquet(_status_counts_path(path))


PSEUDONYMIZED_COLUMNS = ("log_file", "line_no", "requested_at", "visitor", "url", "section")


def pseudonym_of(ip: str, key: bytes) -> Column:
    """HMAC-SHA256 of a column under ``key``, as hex digits."""
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(k ^ pad for k in key)) for pad in (0x36, 0x5C))
    digest = F.unhex(F.sha2(F.concat(inner, F.col(ip).cast("binary")), 256))
    return F.sha2(F.concat(outer, digest), 256)


def export_pseudonymized(requests_with_time: DataFrame, path: str, key: bytes, mode: str = "errorifexists") -> DataFrame:
    """Write requests for readers outside the site's staff, the visitor's
    address replaced by a pseudonym; return the export as written.

    Without ``key`` nobody can tell an address from its pseudonym; with the
    same key later exports use the same pseudonyms.  The key is not written,
    but Spark's own event logs may show it as part of the plan.  With
    ``mode="overwrite"`` a rerun replaces the export."""
    if not key:
        raise ValueError("pseudonyms need a secret key")
    rows = requests_with_time.withColumns({"requested_at": F.col("request_time"), "visitor": pseudonym_of("ip", key)})
    rows = rows.select(*PSEUDONYMIZED_COLUMNS)
    rows.write.mode(mode).parquet(path)
    return requests_with_time.sparkSession.read.schema(rows.schema).parquet(path)


def export_requests_by_day(requests_with_time: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write requests as Parquet partitioned by site ``day`` (NULL for
    untimed requests); return (day, requests) read back from the written
    table.  By default an existing export is an error; with
    ``mode="overwrite"`` a rerun replaces exactly the days it writes and
    leaves the other days in place, never duplicating a day."""
    rows = requests_with_time.withColumn("day", site_day_of("request_time"))
    # Days are gathered, but a large one is split over several tasks.
    writer = rows.hint("rebalance", "day").write.mode(mode)
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("day").parquet(path)
    written = requests_with_time.sparkSession.read.schema(rows.schema).parquet(path)
    return written.groupBy("day").agg(F.count("*").alias("requests"))


# --- incremental ingestion ------------------------------------------------------


def read_stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``, without rows if nothing was written yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _overwrite_partitions(df: DataFrame, path: str, *by: str) -> None:
    """Replace exactly the partitions present in ``df``; idempotent."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*by)
        .parquet(path)
    )


# The UTC day named in a log file's name (access-YYYYMMDDHH.log); copies of a
# position always share it, so stored positions can be looked up by day.
FILE_DAY_PATTERN = r"access-([0-9]{8})[0-9]{2}[.]log"
NO_FILE_DAY = "none"

COLUMN_TYPES = {
    "line_no": "bigint",
    "arrived_at": "timestamp",
    "request_time": "timestamp",
    "bytes": "bigint",
    "batch": "int",
}


def _schema(*columns: str) -> str:
    return ", ".join(f"{c} {COLUMN_TYPES.get(c, 'string')}" for c in columns)


def file_day_of(log_file: str = "log_file") -> F.Column:
    day = F.regexp_extract(F.col(log_file), FILE_DAY_PATTERN, 1)
    return F.when(day == "", F.lit(NO_FILE_DAY)).otherwise(day)


@dataclass
class IncrementalIngest:
    """Arrival-ordered ingestion into ``root``.

    Kept positions go to ``root/positions``, one dataset partitioned by
    (kind, file_day, batch): kind ``request`` holds the request table rows,
    kind ``quarantine`` the rejected lines with their text.  Each batch is
    written once, in one job, replacing exactly its own partitions; its
    progress goes to ``root/progress`` afterwards.  Every attempt at a batch
    is announced in ``root/attempts`` and gets a number of its own, and
    readers take only numbers that progress was recorded for, so what a
    stopped run left behind is never seen.  ``extra`` names line
    fields (see ``LINE_FIELDS``) stored with the request rows.

    A batch only needs the stored positions of the file days it touches:
    the handful of days is collected and used as a partition filter, so
    the look-up reads those days, not the whole history."""

    spark: SparkSession
    root: str
    extra: tuple[str, ...] = ()

    @property
    def positions_path(self) -> str:
        return f"{self.root}/positions"

    @property
    def progress_path(self) -> str:
        return f"{self.root}/progress"

    @property
    def attempts_path(self) -> str:
        return f"{self.root}/attempts"

    def committed(self) -> DataFrame:
        """(upto, batch) of every batch whose progress was recorded."""
        return read_stored(self.spark, self.progress_path, "upto timestamp, batch int")

    def progress(self) -> tuple[int, object]:
        """(last committed batch number, arrived_at covered so far)."""
        row = self.committed().agg(F.max("upto").alias("upto"), F.max("batch").alias("batch")).first()
        return (row["batch"] or 0), row["upto"]

    def next_batch(self) -> int:
        """Announce a new attempt and return its number, never used before."""
        attempts = read_stored(self.spark, self.attempts_path, "started boolean, batch int")
        batch = max(attempts.agg(F.max("batch")).first()[0] or 0, self.progress()[0]) + 1
        _overwrite_partitions(self.spark.createDataFrame([(True, batch)], "started boolean, batch int"), self.attempts_path, "batch")
        return batch

    def _stored(self) -> DataFrame:
        columns = [*QUARANTINE_COLUMNS, *(c for c in REQUEST_TABLE_COLUMNS + tuple(self.extra) if c not in QUARANTINE_COLUMNS)]
        return read_stored(self.spark, self.positions_path, _schema(*columns, "kind", "file_day", "batch"))

    def _positions(self) -> DataFrame:
        return self._stored().join(self.committed().select("batch"), "batch", "left_semi")

    def _stored_keys(self, batch: int, days: list[str]) -> DataFrame:
        """Positions stored by other batches in files of the given file days."""
        stored = self._positions().where(F.col("batch") != batch)
        return stored.where(F.col("file_day").isin(days)).select("log_file", "line_no")

    def write_rows(self, rows: DataFrame, batch: int) -> None:
        """Store ``rows`` (raw log rows) as batch ``batch``: keep the earliest
        copy per position, drop positions stored by earlier batches, and
        replace this batch's partitions in one write."""
        days = [r[0] for r in rows.select(file_day_of().alias("d")).distinct().collect()]
        kept = _kept_with_rejects(rows, *self.extra)
        kept = kept.join(self._stored_keys(batch, days), ["log_file", "line_no"], "left_anti")
        kind = F.when(F.col("status") == STATUS_OK, F.lit("request")).otherwise(F.lit("quarantine"))
        out = kept.select(
            *QUARANTINE_COLUMNS,
            *[c for c in REQUEST_TABLE_COLUMNS + tuple(self.extra) if c not in QUARANTINE_COLUMNS],
            kind.alias("kind"),
            file_day_of().alias("file_day"),
            F.lit(batch).alias("batch"),
        )
        _overwrite_partitions(out, self.positions_path, "kind", "file_day", "batch")

    def write_batch(self, access_log: DataFrame, upto=None) -> tuple[int, object]:
        """Write the next batch's data (not its progress).  Returns (batch
        number, arrival time it covers up to)."""
        batch, since = self.next_batch(), self.progress()[1]
        rows = access_log
        if since is not None:
            rows = rows.where(F.col("arrived_at") > F.lit(since))
        if upto is not None:
            rows = rows.where(F.col("arrived_at") <= F.lit(upto))
        self.write_rows(rows, batch)
        if upto is None:
            upto = rows.agg(F.max("arrived_at")).first()[0] or since
        return batch, upto

    def commit(self, batch: int, upto) -> None:
        """Record durably that ``batch`` covers arrivals up to ``upto``."""
        marker = self.spark.createDataFrame([(batch, upto)], "batch int, upto timestamp")
        _overwrite_partitions(marker, self.progress_path, "batch")

    def run(self, access_log: DataFrame, upto=None) -> int:
        """Process rows that arrived after the recorded progress and no later
        than ``upto`` (everything when None).  Returns the batch number."""
        batch, covered = self.write_batch(access_log, upto)
        self.commit(batch, covered)
        return batch

    def batch_requests(self, batch: int) -> DataFrame:
        """Request rows (with ``extra`` fields) of one batch, committed or not."""
        return self._stored().where((F.col("batch") == batch) & (F.col("kind") == "request"))

    def requests(self) -> DataFrame:
        """The stored request table (committed batches only)."""
        return self._positions().where(F.col("kind") == "request").select(*REQUEST_TABLE_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Rejected lines of committed batches, each position once."""
        return self._positions().where(F.col("kind") == "quarantine").select(*QUARANTINE_COLUMNS)


def arrival_cut_points(access_log: DataFrame, n_batches: int) -> list:
    """``n_batches - 1`` arrival times splitting the log into batches of
    roughly equal size (approximate quantiles: a handful of values)."""
    if n_batches <= 1:
        return []
    micros = access_log.select(F.unix_micros("arrived_at").alias("m"))
    cuts = micros.approxQuantile("m", [i / n_batches for i in range(1, n_batches)], 0.001)
    spark = access_log.sparkSession
    uniq = sorted({int(c) for c in cuts})
    if not uniq:
        return []
    stamps = spark.createDataFrame([(c,) for c in uniq], "m long").select(F.timestamp_micros("m"))
    return [r[0] for r in stamps.collect()]


def ingest_incrementally(spark: SparkSession, access_log: DataFrame, root: str, cuts: list) -> DataFrame:
    """Run one incremental batch per cut point and a final one for the rest;
    return the stored request table."""
    job = IncrementalIngest(spark, root)
    for cut in cuts:
        job.run(access_log, upto=cut)
    job.run(access_log)
    return job.requests()


# --- daily section summary ------------------------------------------------------------


@dataclass
class DailySectionSummary:
    """(day, section, hits, distinct_ips) over every row ingested so far.

    Each batch adds its new requests' (day, section, ip) tallies to a
    ``cells`` table partitioned by (day, batch), then recounts only the
    days that batch touched (a handful of dates, used as a partition
    filter) into the ``summary`` table.  The ingest progress is committed
    last, and of each day the newest committed recount counts.
    """

    spark: SparkSession
    root: str

    @property
    def ingest(self) -> IncrementalIngest:
        return IncrementalIngest(self.spark, f"{self.root}/ingest", extra=("request_time",))

    @property
    def cells_path(self) -> str:
        return f"{self.root}/cells"

    @property
    def summary_path(self) -> str:
        return f"{self.root}/summary"

    def run(self, access_log: DataFrame, upto=None) -> int:
        ingest = self.ingest
        batch, covered = ingest.write_batch(access_log, upto)
        fresh = ingest.batch_requests(batch).where(F.col("request_time").isNotNull())
        cells = fresh.groupBy(site_day_of("request_time").alias("day"), "section", "ip").agg(
            F.count("*").alias("hits")
        )
        _overwrite_partitions(cells.withColumn("batch", F.lit(batch)), self.cells_path, "day", "batch")
        touched = [r[0] for r in cells.select("day").distinct().collect()]
        if touched:
            counted = ingest.committed().select("batch").unionByName(self.spark.createDataFrame([(batch,)], "batch int"))
            cells_schema = "section string, ip string, hits bigint, day date, batch int"
            stored = read_stored(self.spark, self.cells_path, cells_schema).where(F.col("day").isin(touched))
            stored = stored.join(counted, "batch", "left_semi")
            recount = (
                stored.groupBy("day", "section", "ip")
                .agg(F.sum("hits").alias("hits"))
                .groupBy("day", "section")
                .agg(F.sum("hits").cast("bigint").alias("hits"), F.count("*").alias("distinct_ips"))
            )
            _overwrite_partitions(recount.withColumn("batch", F.lit(batch)), self.summary_path, "batch")
        ingest.commit(batch, covered)
        return batch

    def summary(self) -> DataFrame:
        recounts = read_stored(self.spark, self.summary_path, "day date, section string, hits bigint, distinct_ips bigint, batch int")
        recounts = recounts.join(self.ingest.committed().select("batch"), "batch", "left_semi")
        newest = recounts.groupBy("day").agg(F.max("batch").alias("batch"))
        return recounts.join(newest, ["day", "batch"]).select("day", "section", "hits", "distinct_ips")


# --- DuckDB oracle SQL ------------------------------------------------------

# Rows per site day of the request table (NULL for untimed requests).
PARTITIONED_REQUEST_EXPORT_SQL = (
    "WITH " + REQUESTS_SQL + "," + REQUEST_LINE_FIELDS_SQL + "SELECT day, count(*) AS requests FROM reqt GROUP BY day"
)
# Site day by section summary over all timed requests.
UPSERT_DAILY_SECTION_SUMMARY_SQL = (
    "WITH "
    + REQUESTS_SQL
    + ","
    + REQUEST_LINE_FIELDS_SQL
    + "SELECT day, section, count(*) AS hits, count(DISTINCT ip) AS distinct_ips FROM timed GROUP BY day, section"
)
