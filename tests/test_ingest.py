"""Batch, incremental and streaming ingestion agree, survive stops and
never duplicate a position."""

from __future__ import annotations

import hmac
import os
from collections import Counter

import pytest

from pyspark.sql import functions as F

from logloom.operators.parse import REQUEST_TABLE_COLUMNS, ingested_requests
from logloom.plans.ingest import (
    DailySectionSummary,
    IncrementalIngest,
    arrival_cut_points,
    export_pseudonymized,
    export_requests_by_day,
    pseudonym_of,
    ingest_status_counts,
    run_batch_ingest,
)
from logloom.streaming import jobs as S


def _rows(df):
    return Counter(tuple(r) for r in df.select(*REQUEST_TABLE_COLUMNS).collect())


def test_batch_ingest_writes_table_and_quarantine(spark, sf001_log, scratch_dir):
    path = os.path.join(scratch_dir, "t")
    counts = {r[0]: r[1] for r in run_batch_ingest(spark, sf001_log, path).groupBy("status").count().collect()}
    with pytest.raises(Exception):
        run_batch_ingest(spark, sf001_log, path)
    assert dict(map(tuple, ingest_status_counts(spark, path).collect())) == counts
    run_batch_ingest(spark, sf001_log, path, mode="overwrite")
    stored = spark.read.parquet(f"{path}/kind=requests")
    assert stored.count() == counts["ok"]
    assert _rows(stored) == _rows(ingested_requests(sf001_log))
    q = spark.read.parquet(f"{path}/kind=quarantine")
    assert q.count() == sum(v for k, v in counts.items() if k != "ok")
    assert q.where(F.col("line").isNull()).count() == 0
    assert run_batch_ingest(spark, sf001_log.limit(0), os.path.join(scratch_dir, "none")).count() == 0


def test_pseudonyms_follow_the_address_and_the_key(spark, scratch_dir):
    key, ips = b"made-up key", ["10.05.3.7", "10.5.3.7", "10.5.3.7"]
    rows = [("f", k, ip, "/x", None, None) for k, ip in enumerate(ips)]
    names = "log_file string, line_no long, ip string, url string, section string, request_time timestamp"
    requests, path = spark.createDataFrame(rows, names), os.path.join(scratch_dir, "export")
    for mode in ("errorifexists", "overwrite"):
        got = [r.visitor for r in export_pseudonymized(requests, path, key, mode).orderBy("line_no").collect()]
        assert got == [hmac.new(key, ip.encode(), "sha256").hexdigest() for ip in ips]
    long_key = key * 9
    visitor = requests.select(pseudonym_of("ip", long_key)).first()[0]
    assert visitor == hmac.new(long_key, ips[0].encode(), "sha256").hexdigest()
    with pytest.raises(ValueError):
        export_pseudonymized(requests, path, b"")


def test_incremental_resume_after_a_stop(spark, sf001_log, scratch_dir):
    root = os.path.join(scratch_dir, "inc")
    cuts = arrival_cut_points(sf001_log, 5)
    job = IncrementalIngest(spark, root)
    job.run(sf001_log, upto=cuts[0])
    # A run that wrote its data but stopped before recording progress.
    job.write_batch(sf001_log, upto=cuts[2])
    for cut in cuts[1:]:
        job.run(sf001_log, upto=cut)
    job.run(sf001_log)
    job.run(sf001_log)
    assert _rows(job.requests()) == _rows(ingested_requests(sf001_log))
    keys = job.quarantine().groupBy("log_file", "line_no").count()
    assert keys.where("count > 1").count() == 0


def test_daily_summary_after_every_batch(spark, sf001_log, scratch_dir):
    from logloom.operators.parse import timed_requests
    from logloom.operators.traffic import with_time

    job = DailySectionSummary(spark, os.path.join(scratch_dir, "sum"))
    for cut in arrival_cut_points(sf001_log, 3) + [None]:
        job.run(sf001_log, upto=cut)
        so_far = sf001_log if cut is None else sf001_log.where(F.col("arrived_at") <= F.lit(cut))
        recount = with_time(timed_requests(so_far)).groupBy("day", "section").agg(
            F.count("*").alias("hits"), F.count_distinct("ip").alias("distinct_ips")
        )
        assert Counter(map(tuple, job.summary().collect())) == Counter(map(tuple, recount.collect()))


def test_partitioned_export_replaces_partitions(spark, sf001_log, scratch_dir):
    from logloom.operators.parse import ingested_requests as req

    path = os.path.join(scratch_dir, "by_day")
    rows = req(sf001_log, "request_time")
    first = Counter(map(tuple, export_requests_by_day(rows, path).collect()))
    second = Counter(map(tuple, export_requests_by_day(rows, path, mode="overwrite").collect()))
    assert first == second
    assert sum(n for (_, n), c in first.items()) == rows.count()


def test_stream_ingest_restarts_without_loss_or_duplicates(spark, sf001_log, scratch_dir):
    landing, out, ck = (os.path.join(scratch_dir, p) for p in ("landing", "out", "ck"))
    cuts = arrival_cut_points(sf001_log, 3)
    bounds = [None] + cuts + [None]
    for i, (lo, hi) in enumerate(zip(bounds[:-1], bounds[1:])):
        part = sf001_log
        if lo is not None:
            part = part.where(F.col("arrived_at") > F.lit(lo))
        if hi is not None:
            part = part.where(F.col("arrived_at") <= F.lit(hi))
        part.write.parquet(os.path.join(landing, f"arrival={i}"))
        S.stream_ingest(S.read_arrivals(spark, landing + "/*"), out, ck).awaitTermination()
    S.stream_ingest(S.read_arrivals(spark, landing + "/*"), out, ck).awaitTermination()
    assert _rows(S.ingested(spark, out)) == _rows(ingested_requests(sf001_log))


def test_metrics_read_the_written_request_table(spark, sf001_log, scratch_dir):
    from logloom.operators import traffic as T
    from logloom.operators.parse import timed_requests

    table = os.path.join(scratch_dir, "t", "kind=requests")
    run_batch_ingest(spark, sf001_log, os.path.join(scratch_dir, "t"))
    stored = spark.read.parquet(table).where(F.col("request_time").isNotNull())
    from_table = Counter(map(tuple, T.daily_traffic(stored).collect()))
    from_log = Counter(map(tuple, T.daily_traffic(timed_requests(sf001_log)).collect()))
    assert from_table == from_log
    codes_table = Counter(map(tuple, T.status_code_counts(spark.read.parquet(table)).collect()))
    codes_log = Counter(map(tuple, T.status_code_counts(ingested_requests(sf001_log, "status_code")).collect()))
    assert codes_table == codes_log


def test_a_stopped_run_leaves_no_trace_when_the_next_cut_is_earlier(spark, sf001_log, scratch_dir):
    from logloom.operators.parse import timed_requests
    from logloom.operators.traffic import with_time

    early, late = arrival_cut_points(sf001_log, 3)
    job = DailySectionSummary(spark, os.path.join(scratch_dir, "sum"))
    commit, IncrementalIngest.commit = IncrementalIngest.commit, lambda *_: None
    try:
        job.run(sf001_log, upto=late)  # stops before its progress is recorded
    finally:
        IncrementalIngest.commit = commit
    assert job.summary().isEmpty() and job.ingest.requests().isEmpty()
    job.run(sf001_log, upto=early)
    so_far = sf001_log.where(F.col("arrived_at") <= F.lit(early))
    assert _rows(job.ingest.requests()) == _rows(ingested_requests(so_far))
    recount = with_time(timed_requests(so_far)).groupBy("day", "section").agg(
        F.count("*").alias("hits"), F.count_distinct("ip").alias("distinct_ips")
    )
    assert Counter(map(tuple, job.summary().collect())) == Counter(map(tuple, recount.collect()))


def test_an_empty_log_gives_empty_tables(spark, sf001_log, scratch_dir):
    nothing = sf001_log.limit(0)
    job = DailySectionSummary(spark, os.path.join(scratch_dir, "sum"))
    job.run(nothing)
    assert job.summary().isEmpty() and job.ingest.requests().isEmpty()
    days = export_requests_by_day(ingested_requests(nothing, "request_time"), os.path.join(scratch_dir, "days"))
    assert days.isEmpty()
