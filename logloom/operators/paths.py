"""Ways that visitors commonly take through the site's areas.

A session is a string with one letter per request.  Letters that no short path
needs are dropped first, which leaves few and short strings, shared by many
sessions.  Paths then grow area by area: a string that contains a path goes on
with what follows the path's first occurrence, and only common paths go on.
"""

from __future__ import annotations

import sys
from functools import partial

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from logloom.functions.fields import thread_id_of
from logloom.functions.tokens import SECTIONS
from logloom.operators.sessions import session_steps

# The functions below travel to the executors by value, so the package need not
# be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

AREAS = (*(name for name, _ in SECTIONS), "search", "forum", "space", "thread")
LETTERS = [chr(65 + k) for k in range(len(AREAS))]


def shortened(steps: str, longest: int) -> str:
    """``steps`` without those that no path of ``longest`` steps or fewer needs:
    both contain the same such paths.

    A step's depth from the left is the length of the shortest path whose first
    occurrence ends there, and likewise from the right.  If both together are
    longer than a path with that step can be, every path finds it elsewhere.
    """
    if len(steps) <= 1 <= longest:
        return steps

    def depth(step: str, low: dict[str, int]) -> int:
        """``low`` has the least depth since each letter was last met."""
        return 1 + low.get(step, 0)

    def met(step: str, found: int, low: dict[str, int]) -> None:
        for other in low:
            low[other] = min(low[other], found)
        low[step] = found

    low: dict[str, int] = {}
    left = []
    for step in steps:
        left.append(depth(step, low))
        met(step, left[-1], low)
    low, kept = {}, []
    for step, before in zip(reversed(steps), reversed(left)):
        after = depth(step, low)
        if before + after <= longest + 1:
            kept.append(step)
            met(step, after, low)
    return "".join(reversed(kept))


def _shorten(steps: str, longest: int) -> Column:
    def all_shortened(rows: pd.Series) -> pd.Series:
        return rows.map(partial(shortened, longest=longest))

    return pandas_udf(all_shortened, "string")(steps)


def _letters(steps: str) -> Column:
    return F.regexp_extract_all(steps, F.lit("."), F.lit(0))


def area_of_request() -> Column:
    """The letter of a request's area: its section, or what it shows."""
    found = F.lit(None).cast("string")
    shown = (F.col("search_term"), F.col("forum_id"), F.col("space_uid"), thread_id_of("url"))
    for column, letter in zip(reversed(shown), reversed(LETTERS)):
        found = F.when(column.isNotNull(), letter).otherwise(found)
    for (name, _), letter in zip(SECTIONS, LETTERS):
        found = F.when(F.col("section") == name, letter).otherwise(found)
    return found


def frequent_section_paths(timed: DataFrame, longest: int = 5, per_mille: float = 1.0) -> DataFrame:
    """(path, sessions): every path of up to ``longest`` areas, joined by '>',
    that at least ``per_mille`` of a thousand sessions contain, and how many do.
    Other areas may lie between a path's steps."""
    sessions = session_steps(timed, area_of_request(), partial(_shorten, longest=longest))
    grown = sessions.groupBy(F.lit("").alias("path"), F.col("steps").alias("rest")).agg(F.count(F.lit(1)).alias("sessions")).checkpoint()
    least = (grown.agg(F.sum("sessions")).first()[0] or 0) * per_mille / 1000
    found = None
    for left in range(longest - 1, -1, -1):
        steps = grown.where("rest <> ''").withColumn("step", F.explode(F.array_distinct(_letters("rest"))))
        after = F.substring("rest", F.instr(F.col("rest"), F.col("step")) + 1, F.length("rest"))
        steps = steps.select(F.concat("path", "step").alias("path"), after.alias("rest"), "sessions")
        merged = steps.groupBy("path", "rest").agg(F.sum("sessions").alias("sessions"))
        merged = merged.withColumn("rest", _shorten("rest", left)).groupBy("path", "rest").agg(F.sum("sessions").alias("sessions")).checkpoint()
        common = merged.groupBy("path").agg(F.sum("sessions").alias("sessions")).where(F.col("sessions") >= least)
        found = common if found is None else found.unionByName(common)
        grown = merged.join(common.select("path"), "path", "left_semi")
    names = F.array(*map(F.lit, AREAS))
    named = F.transform(_letters("path"), lambda letter: F.element_at(names, F.ascii(letter) - 64))
    return found.select(F.array_join(named, ">").alias("path"), "sessions")
