"""Approximate answers with stated error and bounded memory.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``), which are
exact for small inputs and merge across tasks.  Quantiles use Spark's
``percentile_approx`` sketch.  Sampling keeps rows independently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.operators.traffic import with_time


# 2^16 registers: relative standard error about 0.4%, so 3% is over seven
# standard errors; small inputs are counted exactly in the sketch's list mode.
HLL_LG_K = 16
# Rank error of percentile_approx is about 1 / accuracy of the row count.
QUANTILE_ACCURACY = 10_000

IP_QUANTILES = (0.5, 0.9, 0.99, 0.999)
BYTES_QUANTILES = (0.5, 0.95, 0.99)


def _approx_ips(col: str = "ip"):
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, HLL_LG_K))


def approx_distinct_ips(log: DataFrame) -> DataFrame:
    """One row, ``approx_ips``; 0 on empty input."""
    return log.agg(F.coalesce(_approx_ips(), F.lit(0)).cast("bigint").alias("approx_ips"))


def approx_daily_unique_visitors(timed: DataFrame) -> DataFrame:
    return with_time(timed).groupBy("day").agg(
        _approx_ips().cast("bigint").alias("approx_ips"), F.count("*").alias("hits")
    )


def approx_hits_per_ip_quantiles(requests: DataFrame, qs=IP_QUANTILES) -> DataFrame:
    """(q, value): quantiles of the per-ip request counts."""
    per_ip = requests.groupBy("ip").agg(F.count("*").alias("hits"))
    values = per_ip.agg(F.percentile_approx("hits", list(qs), QUANTILE_ACCURACY).alias("v"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("value"))
    return values.select(F.inline(pairs)).select("q", F.col("value").cast("bigint").alias("value"))


def approx_bytes_quantiles_by_section(requests: DataFrame, qs=BYTES_QUANTILES) -> DataFrame:
    """(section, q, value) for sized requests, NULL section included."""
    sized = requests.where(F.col("bytes").isNotNull())
    per_section = sized.groupBy("section").agg(
        F.percentile_approx("bytes", list(qs), QUANTILE_ACCURACY).alias("v")
    )
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("value"))
    return per_section.select("section", F.inline(pairs)).select(
        "section", "q", F.col("value").cast("bigint").alias("value")
    )


def sampled_positions(log: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """The rows whose line position falls in a sample drawn by a keyed hash."""
    draw = F.pmod(F.xxhash64("log_file", "line_no", F.lit(seed)), F.lit(1_000_000))
    return log.where(draw < int(fraction * 1_000_000))


def section_share(sample: DataFrame) -> DataFrame:
    """Per section seen in a sample of requests: sample_hits and est_share.
    The standard error of a share p is sqrt(p (1 - p) / n) for n sampled rows."""
    per = sample.groupBy("section").agg(F.count("*").alias("sample_hits"))
    everything = Window.partitionBy()
    return per.withColumn("est_share", F.col("sample_hits") / F.sum("sample_hits").over(everything))
