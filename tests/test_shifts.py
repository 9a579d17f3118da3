"""Lasting shifts and bursts equal the best of all possible choices."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations, product

import numpy as np

from logloom.operators.returns import time_to_return
from logloom.operators.shifts import board_traffic_shifts, bursts, search_term_bursts, steady_periods

DAY = dt.date(2024, 3, 4)


def test_periods_are_the_cheapest_of_all():
    rnd = random.Random(1)
    for _ in range(150):
        n = rnd.randint(1, 7)
        totals = np.array([rnd.randint(20, 60) for _ in range(n)])
        hits = np.array([rnd.choice([0, 1, 15]) for _ in range(n)])

        def cost(cuts):
            edges = [0, *cuts, n]
            parts = [(hits[a:b].sum(), totals[a:b].sum()) for a, b in zip(edges, edges[1:])]
            return sum(-s * math.log(s / e) for s, e in parts if s) + len(cuts) * 3 * math.log(n)

        choices = [c for k in range(n) for c in combinations(range(1, n), k)]
        best = min(choices, key=lambda c: (round(cost(c), 7), len(c), c))
        assert steady_periods(hits, totals) == list(zip([0, *best], [*best, n]))


def test_bursts_are_the_cheapest_of_all():
    rnd = random.Random(2)
    some = 0
    for _ in range(150):
        n = rnd.randint(1, 8)
        totals = np.array([rnd.randint(40, 90) for _ in range(n)])
        hits = np.array([rnd.choice([0, 1, 2, 30]) for _ in range(n)])
        p = hits.sum() / totals.sum()
        if not 0 < p < 0.5:
            continue

        def cost(state):
            spent = sum(-r * math.log(q) - (d - r) * math.log(1 - q) for r, d, q in zip(hits, totals, [p * (1 + s) for s in state]))
            return spent + sum(s > before for before, s in zip((0, *state), state)) * math.log(n)

        best = min(product((0, 1), repeat=n), key=lambda s: (round(cost(s), 7), sum(s)))
        found = bursts(hits, totals)
        assert [int(any(a <= k < b for a, b, _ in found)) for k in range(n)] == list(best)
        some += len(found)
    assert some > 30


def test_a_step_and_a_burst_are_found_to_the_day(spark):
    # Made-up boards: one steady, one that doubles on day 12, and the rest of the traffic.
    rows = [("steady", k, 100) for k in range(28)] + [("step", k, 60 if k < 12 else 120) for k in range(28)] + [("rest", k, 2000) for k in range(28)]
    rows += [("late", 27, 1)]
    daily = spark.createDataFrame([(b, DAY + dt.timedelta(days=k), n) for b, k, n in rows], "forum_id string, day date, hits long")
    found = {}
    for r in board_traffic_shifts(daily).orderBy("from_day").collect():
        found.setdefault(r.forum_id, []).append(((r.from_day - DAY).days, (r.to_day - DAY).days, r.hits))
    assert found["steady"] == [(0, 27, 2800)] and found["step"] == [(0, 11, 720), (12, 27, 1920)] and found["late"] == [(0, 27, 1)]
    terms = [("term", k, 50 if k in (5, 6, 7, 20) else 3) for k in range(28)] + [("other", k, 900) for k in range(28)]
    daily = spark.createDataFrame([(t, DAY + dt.timedelta(days=k), n) for t, k, n in terms], "term string, day date, hits long")
    found = [(r.term, (r.burst_start - DAY).days, (r.burst_end - DAY).days, r.searches) for r in search_term_bursts(daily).collect()]
    assert sorted(found) == [("term", 5, 7, 150), ("term", 20, 20, 50)]
    assert board_traffic_shifts(daily.limit(0).withColumnRenamed("term", "forum_id")).count() == 0


def test_return_curve_by_hand(spark):
    # Made-up visitors and the days of the log on which they came; the log ends on day 6.
    came = {"a": [0, 1], "b": [0, 1, 2], "c": [0, 3], "d": [0], "e": [5], "f": [6], "g": [4, 6]}
    rows = [(ip, "f", k, dt.datetime(2024, 3, 4 + day, 3), "http://x.example/") for ip, days in came.items() for k, day in enumerate(days)]
    timed = spark.createDataFrame(rows, "ip string, log_file string, line_no long, request_time timestamp, referrer string")
    # Away for 1, 1, 3 and 2 days; d watched for 6, e for 1 and f for none.
    want = [("x.example", 1, 6, 2), ("x.example", 2, 3, 1), ("x.example", 3, 2, 1)]
    found = time_to_return(timed).orderBy("days").collect()
    assert [tuple(r)[:4] for r in found] == want
    assert np.allclose([r.still_away for r in found], [4 / 6, 4 / 6 * 2 / 3, 4 / 6 * 2 / 3 / 2])
