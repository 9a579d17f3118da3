"""Section paths equal those that a plain search of every session finds."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from logloom.operators.paths import AREAS, frequent_section_paths, shortened


def contained(steps, longest):
    """Every path of a session's steps, by trying each continuation."""
    found, ends = set(), {(): 0}
    for _ in range(longest):
        ends = {(*p, a): steps.index(a, end) + 1 for p, end in ends.items() for a in set(steps[end:])}
        found |= set(ends)
    return found


def test_short_strings_contain_the_same_paths():
    rnd = random.Random(2)
    for _ in range(1500):
        longest, steps = rnd.randint(1, 5), "".join(rnd.choices("ABCDE"[: rnd.randint(1, 5)], k=rnd.randint(0, 30)))
        assert contained(steps, longest) == contained(shortened(steps, longest), longest)
    assert len(shortened("".join(rnd.choices("ABCDEFGHIJKLMNOP", k=20_000)), 5)) < 200


def test_equals_a_plain_search(spark):
    rnd = random.Random(8)
    urls = {"/thread-1-1-1.html": "thread", "/": None, "/x": None}
    rows, sessions = [], []
    for ip in range(60):
        # A made-up visitor; the first never pauses for long.
        t = dt.datetime(2024, 3, 5)
        for _ in range(1 if ip == 0 else rnd.randint(1, 5)):
            steps = []
            for _ in range(400 if ip == 0 else rnd.randint(1, 12)):
                kind = rnd.choice(["admin", "guide", "search", "forum", "space", *urls])
                fields = {"section": None, "search_term": None, "forum_id": None, "space_uid": None}
                column = {"search": "search_term", "forum": "forum_id", "space": "space_uid"}.get(kind, "section")
                if kind not in urls:
                    fields[column] = kind
                rows.append((f"10.0.0.{ip}", "f", len(rows), t, kind if kind in urls else "/", *fields.values()))
                steps.append(urls.get(kind, kind))
                t += dt.timedelta(seconds=rnd.choice([0, 10, 400, 1800]))
            sessions.append([s for s in steps if s])
            t += dt.timedelta(hours=2)
    schema = "ip string, log_file string, line_no long, request_time timestamp, url string, section string, search_term string, forum_id string, space_uid string"
    found = frequent_section_paths(spark.createDataFrame(rows, schema), longest=4, per_mille=60).collect()
    counts = Counter(p for steps in sessions for p in contained(steps, 4))
    want = {">".join(p): n for p, n in counts.items() if n * 1000 >= 60 * len(sessions)}
    assert {s for p in want for s in p.split(">")} == {"admin", "guide", "search", "forum", "space", "thread"} <= set(AREAS)
    assert dict(map(tuple, found)) == want and len(found) == len(want) > 100
