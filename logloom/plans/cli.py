"""Command line for the batch jobs, for use with spark-submit:

    spark-submit -m logloom.plans.cli report search  --data DIR --out PATH
    spark-submit -m logloom.plans.cli suite          --data DIR --out DIR
    spark-submit -m logloom.plans.cli ingest         --data DIR --out DIR
    spark-submit -m logloom.plans.cli query NAME     --data DIR --out PATH

``--data`` is a folder with ``access_log.parquet`` (and the catalog tables
for the queries that join them).  The session's master, memory and
``spark.checkpoint.dir`` come from the cluster configuration.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from logloom.plans import ingest as I
from logloom.plans import jobs as J
from logloom.plans import queries as Q
from logloom.sources.tables import read_access_log


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="logloom")
    sub = parser.add_subparsers(dest="command", required=True)
    report = sub.add_parser("report", help="one text report job")
    report.add_argument("job", choices=sorted(J.JOBS))
    suite = sub.add_parser("suite", help="all fourteen text reports from one read")
    ingest = sub.add_parser("ingest", help="request table and quarantine")
    query = sub.add_parser("query", help="any named query, written as Parquet")
    query.add_argument("name")
    for p in (report, suite, ingest, query):
        p.add_argument("--data", required=True)
        p.add_argument("--out", required=True)
    ingest.add_argument("--replace", action="store_true", help="replace tables of an earlier run")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"logloom-{args.command}").getOrCreate()
    if args.command == "report":
        _, rejected = J.run_report_job(spark, args.job, args.data, args.out)
        rejected.show(truncate=False)
    elif args.command == "suite":
        _, rejected = J.run_report_suite(spark, args.data, args.out)
        rejected.show(truncate=False)
    elif args.command == "ingest":
        mode = "overwrite" if args.replace else "errorifexists"
        I.run_batch_ingest(spark, read_access_log(spark, args.data), args.out, mode=mode)
        I.ingest_status_counts(spark, args.out).show(truncate=False)
    else:
        getattr(Q, args.name)(spark, args.data).write.mode("errorifexists").parquet(args.out)


if __name__ == "__main__":
    main()
