"""Near-duplicate embeddings by int8 tile products with exact error bounds.

Unit vectors are rounded to int8.  The product of two rounded vectors differs
from their cosine by no more than their rounding errors allow, so a pair whose
product stays below the threshold by that bound cannot be a link.  Only the
remaining pairs are computed in double precision.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.components import component_roots, smallest_linked
from logloom.llm.stored import stored

#: Vectors in one part; a task compares two parts.
PART = 8192
#: Parts there are at least, so that small tables use several tasks as well.
LEAST_PARTS = 6
#: Rows and columns multiplied at once.
TILE = 2048


def unit_vectors(vectors: list[np.ndarray]) -> np.ndarray:
    """The vectors in double precision, scaled to length one."""
    rows = np.stack(vectors).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def rounded(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Int8 codes times each row's scale, and the length of each row's
    rounding error.  (They are held as float32, which numpy multiplies
    fastest.)"""
    scale = np.abs(unit).max(axis=1, keepdims=True) / 127
    near = np.rint(unit / scale).astype(np.int8) * scale
    return near.astype(np.float32), np.linalg.norm(unit - near, axis=1, keepdims=True).astype(np.float32)


def linked_pairs(left: np.ndarray, right: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions (i, j) of unit vectors whose cosine is at least ``threshold``.

    With x = x' + e and y = y' + f, x' and y' being rounded, the cosine is
    x'y' + x'f + ey <= x'y' + (1 + |e|)|f| + |e|.  Two more columns add these
    bounds to the product itself, so one multiplication gives the highest
    possible cosine of every pair.
    """
    (x, e), (y, f) = rounded(left), rounded(right)
    highest = np.hstack([x, 1 + e, e]) @ np.hstack([y, f, np.ones_like(f)]).T
    i, j = np.nonzero(highest >= np.float32(threshold - 1e-4))  # 1e-4: float32 arithmetic
    if 8 * len(i) > highest.size:
        return np.nonzero(left @ right.T >= threshold)
    near = np.zeros(len(i), bool)
    for k in range(0, len(i), 1 << 16):
        near[k : k + (1 << 16)] = (left[i[k : k + (1 << 16)]] * right[j[k : k + (1 << 16)]]).sum(axis=1) >= threshold
    return i[near], j[near]


def compare_parts(left: np.ndarray, right: np.ndarray | None, copies: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """For the rows of ``left`` followed by those of ``right``: how many
    vectors each is linked with, and the first row links connect it to.  With
    ``right`` None, the rows of ``left`` are compared with each other."""
    rows = left if right is None else np.vstack([left, right])
    linked, root = np.zeros(len(rows), np.int64), np.arange(len(rows))
    first = 0 if right is None else len(left)
    for a in range(0, len(left), TILE):
        for b in range(a if right is None else first, len(rows), TILE):
            i, j = linked_pairs(rows[a : min(a + TILE, len(left))], rows[b : b + TILE], threshold)
            i, j = i + a, j + b
            if right is None:
                i, j = i[i < j], j[i < j]
            linked += np.bincount(i, copies[j], len(rows)).astype(np.int64) + np.bincount(j, copies[i], len(rows)).astype(np.int64)
            root = smallest_linked(np.concatenate([i, np.arange(len(rows))]), np.concatenate([j, root]), len(rows)) if len(i) else root
    return linked, root


def near_duplicates(vectors: DataFrame, threshold: float = 0.9) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors``
    (vec_id, embedding).

    Identical vectors are compared as one.  A task compares two parts of the
    distinct vectors and returns a count and one connection per vector, never
    the pairs.  Vectors that are null, empty, zero or hold null or non-finite
    components link with nothing, nor do vectors of different lengths.
    ``component_id`` is the smallest vec_id that links reach; that row is kept.
    """
    usable = F.expr(
        "coalesce(forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity')) AND exists(embedding, x -> x <> 0), false)"
    )
    found = (
        vectors.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    )
    distinct = stored(found.withColumn("class", F.monotonically_increasing_id()), "vectors")
    parts = max(LEAST_PARTS, -(-distinct.count() // PART))
    placed = distinct.select("class", "copies", "embedding", F.size("embedding").alias("width"), F.pmod(F.xxhash64("class"), F.lit(parts)).alias("part"))
    meeting = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)).cast("array<long>")))
    meeting = meeting.withColumn("low", F.least("part", "other")).withColumn("high", F.greatest("part", "other")).drop("other")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        same = rows["low"].iloc[0] == rows["high"].iloc[0]
        rows = rows.sort_values(["part", "class"], ignore_index=True)
        unit, split = unit_vectors(rows["embedding"].tolist()), int((rows["part"] == rows["low"]).sum())
        linked, root = compare_parts(unit[:split], None if same else unit[split:], rows["copies"].to_numpy(), threshold)
        classes = rows["class"].to_numpy()
        return pd.DataFrame({"class": classes, "linked": linked, "root": classes[root]})[linked > 0]

    compared = stored(meeting.groupBy("width", "low", "high").applyInPandas(compare, "class long, linked long, root long"), "compared")
    counts = compared.groupBy("class").agg(F.sum("linked").alias("linked"))
    roots = component_roots(compared.select(F.col("class").alias("a"), F.col("root").alias("b")))
    classes = (
        distinct.join(counts, "class", "left")
        .join(roots, F.col("class") == roots.id, "left")
        .select("embedding", "first_id", F.coalesce("root", "class").alias("root"), (F.coalesce("linked", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    classes = stored(classes, "vectors")
    groups = classes.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = classes.join(groups, "root").select("embedding", "n_links", "component_id")
    out = vectors.select("vec_id", "embedding").join(named, "embedding", "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )
