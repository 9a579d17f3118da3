"""Intermediate tables written once to the cluster's checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logloom.sources.scratch import fresh_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it
    back: cuts lineage, survives lost executors, and later readers prune
    columns."""
    path = fresh_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
