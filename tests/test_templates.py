"""URL templates equal those of a plain walk, one piece at a time."""

from __future__ import annotations

import random
import re
from collections import Counter

from logloom.operators.templates import url_templates


def plain_walk(urls):
    pieces = {u: re.findall(r"[/?&=.:-]|[^/?&=.:-]+", u) for u in set(urls)}
    hits, so_far, step = Counter(urls), dict.fromkeys(urls, ""), 0
    while any(len(p) > step for p in pieces.values()):
        groups = {}
        for u, p in pieces.items():
            if len(p) > step:
                groups.setdefault(so_far[u], []).append(u)
        for start, members in groups.items():
            total, words = sum(hits[u] for u in members), Counter()
            for u in members:
                piece = pieces[u][step]
                if not re.fullmatch(r"[/?&=.:-]|[0-9]+", piece):
                    words[piece] += hits[u]
            varies = 100 * sum(n for n in words.values() if 100 * n < total) > 10 * total
            for u in members:
                piece = pieces[u][step]
                variable = re.fullmatch("[0-9]+", piece) or (varies and not re.fullmatch(r"[/?&=.:-]", piece))
                so_far[u] = start + ("*" if variable else piece)
        step += 1
    found = {}
    for u, template in so_far.items():
        n, k = found.get(template, (0, 0))
        found[template] = n + hits[u], k + 1
    return {(t, *n) for t, n in found.items()}


def found_rows(spark, urls):
    rows = [tuple(r) for r in url_templates(spark.createDataFrame([(u,) for u in urls], "url string")).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_equals_a_plain_walk(spark):
    rnd = random.Random(5)
    names = [f"n{k}" for k in range(300)]
    urls = []
    for _ in range(2500):
        a, n = rnd.choice(names), rnd.randint(1, 400)
        urls.append(rnd.choice([f"/thread-{n}-1.html", f"/user/{a}", f"/user/{a}/posts?page={n}", "/", "/search.php?q=" + a, f"/{n}", f"/find:{a}--x", "*"]))
    urls += [f"/rare{k}.html" for k in range(30)] + ["/long-" + "a-1-" * 60 + "end", "", "1", "/thread-１-1.html"]
    want = plain_walk(urls)
    assert found_rows(spark, urls) == want
    assert {"/thread-*-*.html", "/user/*", "/search.php?q=*", "/rare7.html"} <= {t for t, _, _ in want}
    assert found_rows(spark, []) == set()
