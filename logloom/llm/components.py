"""Connected components of links between long ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.stored import stored

#: Odd 62-bit constant that spreads the bits of the round number.
SPREAD = 0x1E3779B97F4A7C15


def smallest_linked(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """For positions 0..size-1 linked pairwise by ``a`` and ``b``: the smallest
    position each is connected to."""
    root = np.arange(size)
    while len(a):
        high, low = np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
        np.minimum.at(root, high, low)
        while (up := root[root]).tolist() != root.tolist():
            root = up
        apart = root[a] != root[b]
        a, b = a[apart], b[apart]
    return root


def component_roots(links: DataFrame) -> DataFrame:
    """(id, root) for every id in ``links`` (a, b); ids have the same root if
    and only if links connect them.

    Every round points each id at its lowest neighbour in an order that
    changes from round to round, then replaces ids by what they point at.  At
    least about half of the linked ids vanish in a round whatever the shape of
    the graph, so long chains take a logarithmic number of rounds.  Minima are
    taken before rows move, and no id's links meet in one task.
    """
    edges = stored(links.where("a <> b").select("a", "b").distinct(), "links")
    roots = None
    turn = 0
    while True:
        order = F.lit((turn * SPREAD + 1) & (2**62 - 1))
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = F.least(F.min(F.col("b").bitwiseXOR(order)), F.col("a").bitwiseXOR(order))
        up = stored(both.groupBy("a").agg(lowest.alias("up")).select("a", F.col("up").bitwiseXOR(order).alias("up")), "roots")
        roots = (
            up.select(F.col("a").alias("id"), F.col("up").alias("root"))
            if roots is None
            else roots.join(up, roots.root == up.a, "left").select("id", F.coalesce("up", "root").alias("root"))
        )
        left, right = up.select(F.col("a"), F.col("up").alias("ua")), up.select(F.col("a").alias("b"), F.col("up").alias("ub"))
        merged = edges.join(left, "a").join(right, "b").where("ua <> ub")
        edges = stored(merged.select(F.least("ua", "ub").alias("a"), F.greatest("ua", "ub").alias("b")).distinct(), "links")
        if edges.isEmpty():
            return roots
        turn += 1
