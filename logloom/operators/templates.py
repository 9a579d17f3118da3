"""Page types found in URLs by their variable parts.

URLs are cut into words and separators and taken as paths of a tree, which
grows from the root.  Where many different words follow the same beginning,
they are one variable part, '*'; where few do, each stays.  URLs that have the
same template so far and the same rest go on as one row, so most rows are gone
after a few steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEPARATOR = r"[/?&=.:-]"
WORD = r"[^/?&=.:-]+"
DIGITS = r"(?<![^/?&=.:-])[0-9]+(?![^/?&=.:-])"
VARIABLE = "*"


def url_templates(requests: DataFrame, rare_percent: int = 1, variable_percent: int = 10) -> DataFrame:
    """(template, hits, urls) of all requests' ``url``.

    Words of digits alone are variable.  Any other word that follows a beginning
    in under ``rare_percent`` of its requests is rare; if rare words make up
    more than ``variable_percent``, all words after that beginning are variable.
    """
    urls = requests.groupBy("url").agg(F.count(F.lit(1)).alias("hits"))
    growing = urls.select(F.lit("").alias("template"), F.col("url").alias("rest"), "hits", F.lit(1).cast("long").alias("urls"))
    finished = None
    while True:
        growing = growing.groupBy("template", "rest").agg(F.sum("hits").alias("hits"), F.sum("urls").alias("urls")).checkpoint()
        done = growing.where("rest = ''").select("template", "hits", "urls")
        finished = done if finished is None else finished.unionByName(done)
        open_ends = growing.where("rest <> ''").withColumn("word", F.regexp_extract("rest", f"^{WORD}", 0))
        if open_ends.isEmpty():
            return finished.groupBy("template").agg(F.sum("hits").alias("hits"), F.sum("urls").alias("urls"))
        growing = _grown(open_ends, rare_percent, variable_percent)


def _grown(open_ends: DataFrame, rare_percent: int, variable_percent: int) -> DataFrame:
    """``open_ends`` with the next word and separator moved to the template, or
    all that is left where a beginning has only one rest."""
    numeric = F.col("word").rlike(r"\A[0-9]+\z")
    words = open_ends.groupBy("template", F.when(numeric, "").otherwise(F.col("word")).alias("word"))
    words = words.agg(F.sum("hits").alias("hits"), F.count(F.lit(1)).alias("rests"))
    groups = words.groupBy("template").agg(F.sum("hits").alias("total"), F.sum("rests").alias("rests"))
    rare = (F.col("word") != "") & (F.col("hits") * 100 < F.col("total") * rare_percent)
    rare_hits = F.sum(F.when(rare, F.col("hits")).otherwise(0))
    groups = words.drop("rests").join(groups, "template").groupBy("template").agg(
        (rare_hits * 100 > F.max("total") * variable_percent).alias("varies"), (F.max("rests") == 1).alias("single")
    )
    word = F.when(F.col("word") == "", "").when(F.col("varies") | numeric, VARIABLE).otherwise(F.col("word"))
    separator = F.substring("rest", F.length("word") + 1, F.lit(1))
    all_left = F.regexp_replace("rest", DIGITS, VARIABLE)
    return open_ends.join(groups, "template").select(
        F.concat("template", F.when(F.col("single"), all_left).otherwise(F.concat(word, separator))).alias("template"),
        F.when(F.col("single"), "").otherwise(F.substring("rest", F.length("word") + 2, F.length("rest"))).alias("rest"),
        "hits",
        "urls",
    )
