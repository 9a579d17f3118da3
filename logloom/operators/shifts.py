"""Days on which demand changed: lasting shifts of boards, bursts of searches.

A board or term is a row with one number per day, so each is judged on its own,
whichever task it is in.  Only the calendar, with each day's total, is given to
every task.
"""

from __future__ import annotations

import datetime as dt
import math
import sys
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The functions below travel to the executors by value, so the package need not
# be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: What a further period of a board costs, times the logarithm of the days.
CUT_COST = 3.0


def steady_periods(hits: np.ndarray, totals: np.ndarray) -> list[tuple[int, int]]:
    """The days cut into periods (start, end) of steady share: the likeliest
    ones when every cut has its cost.  Of equal choices, the one with fewest
    cuts, then with the earliest."""
    n = len(hits)
    some, all_ = np.concatenate([[0], np.cumsum(hits)]), np.concatenate([[0], np.cumsum(totals)])
    best, cuts = np.zeros(n + 1), [()]
    for end in range(1, n + 1):
        inside, total = some[end] - some[:end], all_[end] - all_[:end]
        cost = -inside * np.log(np.where(inside > 0, inside, total) / total)
        cost += best[:end] + CUT_COST * math.log(n) * (np.arange(end) > 0)
        near = np.flatnonzero(cost <= cost.min() + 1e-9 * (1 + abs(cost.min())))
        choice = min((cuts[s] + (s,) * (s > 0) for s in map(int, near)), key=lambda c: (len(c), c))
        best[end] = cost[choice[-1] if choice else 0]
        cuts.append(choice)
    edges = [0, *cuts[n], n]
    return list(zip(edges, edges[1:]))


def bursts(hits: np.ndarray, totals: np.ndarray) -> list[tuple[int, int, float]]:
    """Runs of days (start, end, weight) on which twice the usual share explains
    the hits better, by more than it costs to begin a run.  Of equal choices,
    the one with fewest such days."""
    share = hits.sum() / totals.sum()
    if share >= 0.5:
        return []
    gains = hits * math.log(2) + (totals - hits) * math.log((1 - 2 * share) / (1 - share))
    start = math.log(len(hits))
    # What is gained so far, minus the burst days, and the runs, after a usual
    # day and after a burst day.
    usual, burst = (0.0, 0, ()), (-math.inf, 0, ())
    for day, gain in enumerate(gains.tolist()):
        begun = (usual[0] - start, usual[1], (*usual[2], (day, day)))
        longer = max(begun, burst, key=lambda x: x[:2])
        *earlier, (first, _) = longer[2]
        usual = max(usual, burst, key=lambda x: x[:2])
        burst = (longer[0] + gain, longer[1] - 1, (*earlier, (first, day)))
    return [(a, b + 1, float(gains[a : b + 1].sum())) for a, b in max(usual, burst, key=lambda x: x[:2])[2]]


def _each(daily: DataFrame, key: str, found: Callable, least: Callable[[int], float], columns: str) -> DataFrame:
    """(key, first day, last day, hits, number) of all that ``found`` gives for
    each key of ``daily`` (key, day, hits) with more hits than ``least`` of the
    number of days."""
    daily = daily.select(key, "day", "hits").checkpoint()
    calendar = daily.groupBy("day").agg(F.sum("hits").alias("total")).orderBy("day").collect()
    days, totals = [r.day for r in calendar], np.array([r.total for r in calendar], np.int64)
    place = {day: k for k, day in enumerate(days)}

    def judged(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows: list[tuple[str, dt.date, dt.date, int, float]] = []
            for name, when, often in zip(batch[key], batch["days"], batch["hits"]):
                hits = np.zeros(len(days), np.int64)
                hits[[place[day] for day in when]] = often
                for start, end, number in found(hits, totals):
                    rows.append((name, days[start], days[end - 1], int(hits[start:end].sum()), number))
            if rows:
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in columns.split(", ")])

    by_key = daily.groupBy(key).agg(F.collect_list("day").alias("days"), F.collect_list("hits").alias("hits"), F.sum("hits").alias("all"))
    return by_key.where(F.col("all") > least(len(days))).drop("all").mapInPandas(judged, columns)


def board_traffic_shifts(daily_hits: DataFrame) -> DataFrame:
    """(forum_id, from_day, to_day, hits, share): the periods in which a board's
    share of all board traffic was steady.  They cover all days that
    ``daily_hits`` (forum_id, day, hits) has."""

    def periods(hits: np.ndarray, totals: np.ndarray) -> list[tuple[int, int, float]]:
        return [(a, b, float(hits[a:b].sum() / totals[a:b].sum())) for a, b in steady_periods(hits, totals)]

    return _each(daily_hits, "forum_id", periods, lambda n: 0, "forum_id string, from_day date, to_day date, hits long, share double")


def search_term_bursts(daily_searches: DataFrame) -> DataFrame:
    """(term, burst_start, burst_end, searches, weight) of every burst of a term
    in ``daily_searches`` (term, day, hits)."""
    # A burst gains at most log 2 for each search, and costs log n.
    columns = "term string, burst_start date, burst_end date, searches long, weight double"
    return _each(daily_searches, "term", bursts, lambda n: 0.999 * math.log2(max(n, 1)), columns)
