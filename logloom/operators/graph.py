"""PageRank over the site's own link graph, as revealed by internal
referrers: a request for page v whose referrer is page u of the forum's
own host is a weighted edge u -> v.

Pages are numbered, and their links dealt over tasks once, as arrays; a step of the
iteration is one shuffle of what flows along them.  Pages without links onward pass nothing on but an equal share for every page, as the
jump to a random page does, so they are left out until the others have settled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.functions.fields import referrer_host_of
from logloom.sources.scratch import fresh_folder

SITE_HOST = "bbs.forum.example"
DAMPING = 0.85
#: Links that one task follows in a step.
TASK_LINKS = 500_000
#: Steps between two looks at how much the ranks still change.
STEPS = 10


def internal_link_edges(requests: DataFrame, host: str = SITE_HOST) -> DataFrame:
    """(src, dst, weight): referrer path -> requested url, for referrers on ``host``."""
    ref = F.col("referrer")
    h = referrer_host_of(ref)
    after_host = F.instr(ref, "://") + F.lit(3) + F.length(h)
    src = F.substring(ref, after_host, F.lit(1 << 30))
    internal = requests.where(h == host).select(src.alias("src"), F.col("url").alias("dst"))
    return internal.groupBy("src", "dst").agg(F.count("*").alias("weight"))


def _dealt(links: RDD, tasks: int) -> RDD:
    """One element for each task, from (source, target, share) rows: the sorted
    ids of its sources, and for every task that their links lead to (task, targets,
    and per link the places of its source and target, and its share).  A row with a
    negative target only names a source."""

    def parts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for some in batched(rows, 100_000):
            source, target, share = map(np.array, zip(*some))
            for task in np.unique(source % tasks):
                mine = source % tasks == task
                yield int(task), (source[mine], target[mine], share[mine])

    def joined(rows: Iterator[tuple]) -> Iterator[tuple]:
        columns = list(zip(*(arrays for _, arrays in rows))) or [[np.zeros(0, np.int64)]] * 3
        source, target, share = map(np.concatenate, columns)
        ids, place = np.unique(source, return_inverse=True)
        ways = []
        for task in np.unique(target[target >= 0] % tasks):
            there = (target >= 0) & (target % tasks == task)
            ends, end = np.unique(target[there], return_inverse=True)
            ways.append((int(task), ends, place[there], end, share[there]))
        yield ids, ways

    return links.mapPartitions(parts).partitionBy(tasks, int).mapPartitions(joined)


def _settled(ids: np.ndarray, flows: Iterable[tuple]) -> np.ndarray:
    """1 for every page, and what flows to it."""
    ranks = np.ones(len(ids))
    for ends, amounts in flows:
        ranks[np.searchsorted(ids, ends)] += amounts
    return ranks


def pagerank(
    edges: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 1e-10,
    max_iterations: int = 300,
) -> DataFrame:
    """(page, rank) for every node of a weighted edge list (src, dst, weight).

    r = (1 - d)/N + d (sum over u->v of r(u) w(u,v)/W(u) + dangling mass / N),
    iterated until the L1 change is below ``tolerance``; it is an error if
    ``max_iterations`` do not get there.

    What every page gets alike (the jumps, and the ranks of pages without links
    onward) only scales the result.  So the iteration solves
    x = 1 + d (sum over u->v of x(u) w(u,v)/W(u)) for the pages with links
    onward, gives the others theirs in a last step, and divides by the sum.

    Links are dealt by their source once and kept in memory (spilling to disk).  From
    x = 1 on no value ever falls, so the growth of their sum is the L1 change; it is
    looked at after every ``STEPS`` steps.  What flows is then written to the
    checkpoint folder: lineage stays short, and a lost executor costs at most
    those steps.
    """
    spark = edges.sparkSession
    run = fresh_folder(spark, "pagerank")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("overwrite").parquet(f"{run}/{name}")
        return spark.read.schema(df.schema).parquet(f"{run}/{name}")

    edges = written(edges, "edges")
    ends = edges.select(F.col("src").alias("page"), "weight").unionByName(
        edges.select(F.col("dst").alias("page"), F.lit(None).alias("weight"))
    )
    weights = ends.groupBy("page").agg(F.sum("weight").alias("w_out"))
    pages = written(weights.withColumn("id", F.monotonically_increasing_id()), "pages")
    if pages.isEmpty():
        return pages.select("page", F.lit(0.0).alias("rank"))
    sources = pages.select(F.col("page").alias("src"), F.col("id").alias("source"), "w_out")
    targets = pages.select(F.col("page").alias("dst"), F.col("id").alias("target"), F.col("w_out").isNotNull().alias("onward"))
    share = F.lit(damping) * F.col("weight") / F.col("w_out")
    links = edges.join(sources, "src").join(targets, "dst").select("source", "target", share.alias("share"), "onward")
    links = written(links, "links")

    tasks = 1 + links.count() // TASK_LINKS
    passing = pages.where(F.col("w_out").isNotNull()).select("id", F.lit(-1).cast("long"), F.lit(0.0))
    inner = _dealt(links.where("onward").drop("onward").union(passing).rdd, tasks).persist(StorageLevel.MEMORY_AND_DISK)

    def sent(state: tuple) -> Iterator[tuple]:
        (ids, ways), flows = state
        ranks = _settled(ids, flows)
        for task, ends, place, end, share in ways:
            yield task, (ends, np.bincount(end, ranks[place] * share, len(ends)))

    def ranked(state: tuple) -> tuple:
        (ids, _), flows = state
        return ids, _settled(ids, flows)

    states, total, done, change = inner.map(lambda links: (links, [])), 0.0, 0, None
    while done < max_iterations and (change is None or change >= tolerance):
        steps = min(STEPS, max_iterations - done)
        for _ in range(steps):
            flows = states.flatMap(sent).partitionBy(tasks, int).mapPartitions(lambda rows: [[flow for _, flow in rows]])
            states = inner.zip(flows)
        flows.checkpoint()
        before, total = total, states.map(lambda state: float(ranked(state)[1].sum())).sum()
        change, done = abs(total - before) / total, done + steps
    if change is None or change >= tolerance:
        raise RuntimeError(f"PageRank still changes by {change} after {max_iterations} iterations; tolerance is {tolerance}")
    ranks = states.map(ranked).flatMap(lambda block: zip(*(column.tolist() for column in block)))
    ranks = spark.createDataFrame(ranks, "source long, rank double")
    flow = ranks.join(links, "source").select(F.col("target").alias("id"), (F.col("rank") * F.col("share")).alias("rank"))
    ranks = written(flow.union(pages.select("id", F.lit(1.0))).groupBy("id").agg(F.sum("rank").alias("rank")), "ranks")
    inner.unpersist()
    total = ranks.agg(F.sum("rank")).first()[0]
    return pages.join(ranks, "id").select("page", (F.col("rank") / F.lit(total)).alias("rank"))
