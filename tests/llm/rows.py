"""Made-up documents with the odd rows every operator must cope with."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LONG = "one two three four five six seven " * 6000
ODD_TEXTS = [None, "", " \n ", "!!! 123", "Word", "word", "é É", "x" * 9000, LONG, LONG.upper(), LONG + "end"]


def documents(spark: SparkSession, texts: list[str | None], first_id: int = 1) -> DataFrame:
    rows = [(first_id + k, t, "en", "made-up", len(t or "")) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Odd texts, one repeated row, one row without id, language and source,
    and further columns named like results."""
    from pyspark.sql import functions as F

    rows = documents(spark, ODD_TEXTS)
    more = spark.createDataFrame([(5, "Word", "en", "made-up", 4), (None, "no id", None, None, None)], SCHEMA)
    clashing = ("score", "name", "level", "ids", "row", "fingerprint", "component_id", "found", "copy", "kept", "language", "label")
    return rows.unionByName(more).withColumns({c: F.lit("clash") for c in clashing})
