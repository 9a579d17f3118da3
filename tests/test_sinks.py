"""Text reports written by the report jobs, and reading raw text logs."""

from __future__ import annotations

import glob
import gzip
import os

import pytest
from pyspark.sql import functions as F

from logloom.plans.jobs import JOBS, run_report_job, run_report_suite
from logloom.sources.tables import read_log_lines
from tests.fixtures import golden_log


def _read_text(path: str) -> str:
    parts = sorted(glob.glob(os.path.join(path, "part-*")))
    return "".join(open(p, encoding="utf-8").read() for p in parts)


@pytest.fixture()
def golden_dir(spark, scratch_dir):
    data = os.path.join(scratch_dir, "data")
    golden_log(spark).write.parquet(os.path.join(data, "access_log.parquet"))
    return data


def test_search_report_text(spark, golden_dir, scratch_dir):
    out = os.path.join(scratch_dir, "search")
    rows, rejected = run_report_job(spark, "search", golden_dir, out)
    assert _read_text(out) == "hive\t1\nspark\t2\n总搜索量为:\t3\n"
    assert [tuple(r) for r in rejected.collect()] == [("bad_ip", 1)]


def test_bounce_and_visitor_report_text(spark, golden_dir, scratch_dir):
    out = os.path.join(scratch_dir, "bounce")
    run_report_job(spark, "bounce", golden_dir, out)
    assert _read_text(out) == "跳出IP为：\n10.0.0.10\n10.0.0.4\n跳出率:40.00%\n"
    out = os.path.join(scratch_dir, "visitors")
    run_report_job(spark, "visitors", golden_dir, out)
    assert _read_text(out) == "10.0.0.1\n10.0.0.10\n10.0.0.2\n10.0.0.3\n10.0.0.4\n总数:5\n"


def test_forum_report_sorts_keys_by_bytes(spark, golden_dir, scratch_dir):
    out = os.path.join(scratch_dir, "forum")
    run_report_job(spark, "forum", golden_dir, out)
    assert _read_text(out) == "10\t2\n2\t1\n"


def test_split_report_writes_each_variant(spark, golden_dir, scratch_dir):
    out = os.path.join(scratch_dir, "blog")
    run_report_job(spark, "blog", golden_dir, out)
    assert _read_text(os.path.join(out, "section=blog_index")) == "10.0.0.1\t1\n"
    assert _read_text(os.path.join(out, "section=blog_personal")) == "10.0.0.1\t1\n"
    out = os.path.join(scratch_dir, "group")
    run_report_job(spark, "group", golden_dir, out)
    assert _read_text(os.path.join(out, "section=group_page")) == "10.0.0.2\t1\n"


def test_guide_report_uses_the_picture_area_label(spark, golden_dir, scratch_dir):
    out = os.path.join(scratch_dir, "guide")
    run_report_job(spark, "guide", golden_dir, out)
    assert _read_text(out) == "10.0.0.2\t1\n图文区总浏览量：\t1\n"


def test_existing_output_fails(spark, golden_dir, scratch_dir):
    out = os.path.join(scratch_dir, "forum")
    run_report_job(spark, "forum", golden_dir, out)
    with pytest.raises(Exception):
        run_report_job(spark, "forum", golden_dir, out)


def test_suite_writes_all_fourteen_reports(spark, golden_dir, scratch_dir):
    out = os.path.join(scratch_dir, "suite")
    long, rejected = run_report_suite(spark, golden_dir, out)
    assert sorted(os.listdir(out)) == sorted(JOBS)
    assert _read_text(os.path.join(out, "wechat")) == "10.0.0.10\t1\n微信总浏览量：\t1\n"
    assert _read_text(os.path.join(out, "space")) == "61\t1\n空间总点击量：\t1\n"
    assert _read_text(os.path.join(out, "admin")) == "10.0.0.3\t2\n"
    assert long.where(F.col("report") == "bounce").count() == 2
    assert rejected.count() == 1


def test_empty_report_totals_and_rate(spark, scratch_dir):
    from tests.fixtures import access_log, line

    data = os.path.join(scratch_dir, "data")
    access_log(spark, [line("999.1.1.1", "/search.php?srchtxt=a&x=1")]).write.parquet(
        os.path.join(data, "access_log.parquet")
    )
    run_report_job(spark, "search", data, os.path.join(scratch_dir, "s"))
    assert _read_text(os.path.join(scratch_dir, "s")) == "总搜索量为:\t0\n"
    run_report_job(spark, "bounce", data, os.path.join(scratch_dir, "b"))
    assert _read_text(os.path.join(scratch_dir, "b")) == "跳出IP为：\n跳出率:n/a\n"


def test_read_log_lines(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "raw")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.log"), "wb") as f:
        f.write(b"a\r\n\nb\rc\n")
    with gzip.open(os.path.join(folder, "b.log.gz"), "wb") as f:
        f.write(b"zipped\n")
    with open(os.path.join(folder, "_skipped"), "wb") as f:
        f.write(b"no\n")
    with open(os.path.join(folder, ".hidden"), "wb") as f:
        f.write(b"no\n")
    with open(os.path.join(folder, "c.log"), "wb") as f:
        f.write(b"\xff\xfe\n")
    got = sorted(r[0] for r in read_log_lines(spark, folder).collect())
    assert got == sorted(["a", "", "b", "c", "zipped", "��"])


def test_command_line_report(spark, golden_dir, scratch_dir):
    from logloom.plans.cli import main

    out = os.path.join(scratch_dir, "cli-forum")
    main(["report", "forum", "--data", golden_dir, "--out", out])
    assert _read_text(out) == "10\t2\n2\t1\n"


def test_large_report_is_ordered_across_part_files(spark, scratch_dir):
    from logloom.sources.reports import write_count_report

    # Made-up keys in scrambled order, spread over several partitions.
    rows = [(f"k{(i * 7919) % 5000}", i % 13 + 1) for i in range(5000)]
    counts = spark.createDataFrame(rows, "key string, hits bigint").repartition(7)
    out = os.path.join(scratch_dir, "big")
    # Keep the sort's partitions apart so the report spans several files.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        write_count_report(counts, out, "key", total_label="total:")
    finally:
        spark.conf.set(key, before)
    text = _read_text(out).splitlines()
    assert len(glob.glob(os.path.join(out, "part-*"))) > 1
    keys = [line.split("\t")[0] for line in text[:-1]]
    assert keys == sorted(keys, key=lambda k: k.encode())
    assert text[-1] == "total:\t" + str(sum(h for _, h in rows))


def test_command_line_ingest_replaces_only_when_asked(spark, golden_dir, scratch_dir):
    from logloom.plans.cli import main

    out = os.path.join(scratch_dir, "cli-ingest")
    main(["ingest", "--data", golden_dir, "--out", out])
    with pytest.raises(Exception):
        main(["ingest", "--data", golden_dir, "--out", out])
    main(["ingest", "--data", golden_dir, "--out", out, "--replace"])
    assert spark.read.parquet(os.path.join(out, "kind=requests")).count() == 21
    assert spark.read.parquet(os.path.join(out, "kind=quarantine")).count() == 1


def test_text_logs_to_reports_with_every_variant(spark, scratch_dir):
    # A made-up log folder whose only accepted line is a group index page.
    from logloom.plans.jobs import JOBS, run_report_suite

    line = '10.0.0.1 - - [05/Mar/2024:10:00:00 +0000] "GET /group.php HTTP/1.1" 200 1 "-" "made-up"'
    logs, out = os.path.join(scratch_dir, "logs"), os.path.join(scratch_dir, "reports")
    spark.createDataFrame([(line,), ("",)], "value string").write.text(logs)
    os.makedirs(os.path.join(out, "forum"))
    with pytest.raises(FileExistsError):
        run_report_suite(spark, logs, out)
    assert os.listdir(out) == ["forum"]
    out = os.path.join(scratch_dir, "more")
    run_report_suite(spark, logs, out)
    assert sorted(os.listdir(out)) == sorted(JOBS)
    variants = {n for n in os.listdir(os.path.join(out, "group")) if n.startswith("section=")}
    assert variants == {"section=group_index", "section=group_page"}
    assert [r[0] for r in spark.read.text(os.path.join(out, "group", "section=group_index")).collect()] == ["10.0.0.1\t1"]
