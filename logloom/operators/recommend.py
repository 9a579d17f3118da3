"""Threads that a visitor has not read yet but may like.

What visitors read places them in a space of latent factors, and visitors near
each other there form a taste group.  A group ranks all threads by how many of
its members read them, leaning towards what everyone reads while the group has
little to say.  A visitor who has read ``v`` threads finds ten others among the
first ``v + 10`` of the group's ranking, so only that many are looked up: the
work grows with what was read, never with visitors times threads.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.fields import site_day_of, thread_id_of

FACTORS = 8
GROUPS = 16
#: Visitors whose reading everywhere counts as much as the group's own.
PRIOR = 200
#: Threads in one stored page of a ranking.  First pages are at most
#: ``GROUPS`` rows, small enough for every task.
PAGE = 100
SEED = 7


def thread_views(timed: DataFrame, held_out_days: int = 7) -> DataFrame:
    """(ip, thread_id), once each, of all but the last days of the log."""
    days = timed.select("ip", thread_id_of("url").alias("thread_id"), site_day_of("request_time").alias("day"))
    last = days.agg(F.max("day").alias("last"))
    known = days.where("thread_id IS NOT NULL").join(F.broadcast(last), F.expr(f"day <= date_sub(last, {held_out_days})"))
    return known.select("ip", "thread_id").distinct()


def _number(key: str) -> Column:
    """A whole number as the factor model takes them.  Should two keys share
    one, they share their factors, and nothing else."""
    return F.pmod(F.xxhash64(key), F.lit(2**31 - 1)).cast("int")


def taste_groups(views: DataFrame) -> DataFrame:
    """(ip, taste): the group of every visitor in ``views``."""
    numbered = views.select(_number("ip").alias("visitor"), _number("thread_id").alias("thread"), F.lit(1.0).alias("read"))
    model = ALS(rank=FACTORS, maxIter=5, implicitPrefs=True, userCol="visitor", itemCol="thread", ratingCol="read", seed=SEED).fit(numbered)
    length = F.sqrt(F.aggregate("features", F.lit(0.0), lambda total, x: total + x * x)) + F.lit(1e-12)
    placed = model.userFactors.select("id", array_to_vector(F.transform("features", lambda x: x / length)).alias("features"))
    placed = placed.checkpoint()
    groups = KMeans(k=GROUPS, seed=SEED, predictionCol="taste").fit(placed).transform(placed).select("id", "taste")
    return views.select("ip").distinct().withColumn("id", _number("ip")).join(groups, "id").select("ip", "taste")


def ranked_pages(views: DataFrame, tastes: DataFrame) -> DataFrame:
    """(taste, page, threads): each group's ranking of all threads, best first,
    in pages of ``PAGE``."""
    own = views.join(tastes, "ip").groupBy("taste", "thread_id").agg(F.count(F.lit(1)).alias("own"))
    everyone = own.groupBy("thread_id").agg(F.sum("own").alias("readers"))
    visitors = F.broadcast(tastes.agg(F.count(F.lit(1)).alias("visitors")))
    everywhere = everyone.join(visitors).withColumn("taste", F.explode(F.sequence(F.lit(0), F.lit(GROUPS - 1))))
    liked = everywhere.join(own, ["taste", "thread_id"], "left")
    score = F.coalesce("own", F.lit(0)) + PRIOR * F.col("readers") / F.col("visitors")
    # Sorted across tasks; a thread's place is that within its task plus the
    # threads of earlier ones, so no task sees a whole ranking.
    order = [F.col("taste"), F.desc("score"), F.col("thread_id")]
    rows = liked.select("taste", "thread_id", score.alias("score")).repartitionByRange(*order)
    rows = rows.withColumn("task", F.spark_partition_id()).checkpoint()
    tasks = rows.groupBy("taste", "task").agg(F.count(F.lit(1)).alias("size"))
    earlier = F.sum("size").over(Window.partitionBy("taste").orderBy("task")) - F.col("size")
    within = F.row_number().over(Window.partitionBy("taste", "task").orderBy(F.desc("score"), "thread_id"))
    placed = rows.withColumn("within", within).join(tasks.select("taste", "task", earlier.alias("earlier")), ["taste", "task"])
    place = F.col("earlier") + F.col("within") - 1
    pages = placed.select("taste", F.floor(place / PAGE).alias("page"), F.struct(place.alias("place"), "thread_id").alias("row"))
    return pages.groupBy("taste", "page").agg(F.array_sort(F.collect_list("row")).alias("rows")).select(
        "taste", "page", F.col("rows.thread_id").alias("threads")
    )


def thread_recommendations(views: DataFrame, top: int = 10) -> DataFrame:
    """(ip, rank, thread_id): ``top`` threads for every visitor in ``views``
    (ip, thread_id) that it has not read, or all of them if there are fewer."""
    views = views.checkpoint()
    if views.isEmpty():
        return views.select("ip", F.lit(0).cast("long").alias("rank"), "thread_id")
    tastes = taste_groups(views).checkpoint()
    pages = ranked_pages(views, tastes).checkpoint()
    visitors = views.groupBy("ip").agg((F.count(F.lit(1)) + top).alias("needed")).join(tastes, "ip")
    visitors = visitors.withColumn("page", F.explode(F.expr(f"sequence(0, (needed - 1) DIV {PAGE})")))
    first = visitors.where("page = 0").join(F.broadcast(pages.where("page = 0")), ["taste", "page"])
    found = first.unionByName(visitors.where("page > 0").join(pages.where("page > 0"), ["taste", "page"]))
    near = F.slice("threads", F.lit(1), F.least(F.lit(PAGE), F.col("needed") - F.col("page") * PAGE).cast("int"))
    near = found.select("ip", "page", F.posexplode(near).alias("place", "thread_id"))
    unread = near.join(views, ["ip", "thread_id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("ip").orderBy("page", "place"))
    return unread.withColumn("rank", rank).where(F.col("rank") <= top).select("ip", F.col("rank").cast("long").alias("rank"), "thread_id")
