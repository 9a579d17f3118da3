"""Text report sinks.

Reports are plain UTF-8 text, one record per line, written by Spark's text
writer so that a large report is spread over ordered part files instead of
being funnelled through one task.  Order is requested explicitly with a
``part`` column (0 header, 1 body, 2 footer) followed by the key, so that
the footer comes last whatever the key bytes are.  Keys sort by their UTF-8
bytes ('10' before '2').  Read a report's part files in name order.

The default save mode is ``errorifexists``: a job never overwrites a report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.sources.scratch import path_exists

HEADER, BODY, FOOTER = 0, 1, 2


def _text(df: DataFrame, path: str, mode: str) -> None:
    df.write.mode(mode).text(path)


def _ordered(frames: list[DataFrame], *keys: str) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.orderBy("part", *keys)


def _hits_line(key: Column | str, hits: Column | str) -> Column:
    return F.concat_ws("\t", F.col(key) if isinstance(key, str) else key, F.col(hits).cast("string"))


def write_count_report(
    counts: DataFrame,
    path: str,
    key: str,
    hits: str = "hits",
    total_label: str | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write ``key<TAB>hits`` lines in key byte order; with ``total_label``,
    a last line ``label<TAB>total`` where total is the sum of ``hits``
    (0 when the report is empty)."""
    body = counts.select(
        F.lit(BODY).alias("part"), F.col(key).alias("k"), _hits_line(key, hits).alias("value")
    )
    frames = [body]
    if total_label is not None:
        total = counts.agg(F.coalesce(F.sum(hits), F.lit(0)).alias("t"))
        frames.append(
            total.select(
                F.lit(FOOTER).alias("part"),
                F.lit(None).cast("string").alias("k"),
                F.concat_ws("\t", F.lit(total_label), F.col("t").cast("string")).alias("value"),
            )
        )
    _text(_ordered(frames, "k").select("value"), path, mode)


def write_list_report(
    values: DataFrame,
    path: str,
    column: str,
    header: str | None = None,
    footer: DataFrame | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write one value per line in byte order, between an optional fixed
    header line and an optional one-row, one-column ``footer`` DataFrame."""
    frames = [values.select(F.lit(BODY).alias("part"), F.col(column).alias("k"), F.col(column).alias("value"))]
    if header is not None:
        frames.append(
            values.sparkSession.range(1).select(
                F.lit(HEADER).alias("part"), F.lit(None).cast("string").alias("k"), F.lit(header).alias("value")
            )
        )
    if footer is not None:
        (name,) = footer.columns
        frames.append(
            footer.select(F.lit(FOOTER).alias("part"), F.lit(None).cast("string").alias("k"), F.col(name).alias("value"))
        )
    _text(_ordered(frames, "k").select("value"), path, mode)


def write_split_report(
    counts: DataFrame,
    path: str,
    variant: str = "section",
    key: str = "ip",
    hits: str = "hits",
    mode: str = "errorifexists",
    variants: tuple[str, ...] = (),
) -> None:
    """Write ``key<TAB>hits`` lines of every variant to ``path/<variant>=<name>/``
    in one pass, each variant in key byte order.  Those of ``variants`` that
    have no rows get an output without lines."""
    lines = counts.select(F.col(variant), F.col(key).alias("k"), _hits_line(key, hits).alias("value"))
    (
        lines.orderBy(variant, "k")
        .select(variant, "value")
        .write.mode(mode)
        .partitionBy(variant)
        .text(path)
    )
    spark = counts.sparkSession
    for name in variants:
        if not path_exists(spark, f"{path}/{variant}={name}"):
            _text(spark.createDataFrame([], "value string"), f"{path}/{variant}={name}", mode)


def percent_text(rate: Column | str) -> Column:
    """A ratio as a percentage with two half-even decimals, 'n/a' for NULL."""
    r = F.col(rate) if isinstance(rate, str) else rate
    return F.coalesce(F.concat(F.format_number(r * 100, 2), F.lit("%")), F.lit("n/a"))


def read_report_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """The lines of written reports with what orders them: (report, file,
    block, row, line).  ``report`` is the last name of the report's path, after
    any ``=``; ``row`` rises within a block of a file."""
    rows = spark.read.text(list(paths), lineSep="\n")
    file = F.col("_metadata.file_path")
    return rows.select(
        F.regexp_extract(file, "([^/=]+)/[^/]*$", 1).alias("report"),
        file.alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").alias("line"),
    )
