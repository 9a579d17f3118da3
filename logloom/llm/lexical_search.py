"""Ranked search of many queries at once, sharing what they have in common.

Every query's score of a document is a sum over its terms, and queries share
terms.  So terms that always occur together in the queries form one node, nodes
that several queries share are joined pair by pair into larger ones, and each
query becomes a sum of few nodes of that graph.  A document's partial score is
worked out once per node, however many queries build on it.

Scores are integers and do not depend on how rows are spread.  A term's weight
falls with the number of documents that hold it; what its occurrences add
levels off, the sooner the shorter the document.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from heapq import nsmallest

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.stored import stored

#: Characters of query texts whose terms are searched for together.
BLOCK = 4_000_000
#: A node is tried for joining with so many that follow it in a query.
NEAR = 50
#: Partial scores that a task holds at once.
CELLS = 4_000_000
#: Groups of tasks whose best documents are ranked first, each on its own.
GROUPS = 64

#: What separates terms becomes a space, A-Z lower case.
FOLD = bytes(b + 32 if 65 <= b < 91 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    """Terms in order: runs of ASCII letters, digits and anything beyond ASCII."""
    return (text or "").encode("utf-8", "replace").translate(FOLD).split()


class SharedSums:
    """How queries, given as sets of terms, are summed from shared parts.

    ``leaf`` has the node of every term, ``joins`` the two nodes that each
    further node adds up, and ``parts`` the nodes of every query.
    """

    def __init__(self, queries: list[set]) -> None:
        holders = defaultdict(list)
        for k, terms in enumerate(queries):
            for term in terms:
                holders[term].append(k)
        order = sorted(holders, key=lambda t: (-len(holders[t]), holders[t], t))
        nodes: dict[tuple, int] = {}
        self.leaf = {t: nodes.setdefault(tuple(holders[t]), len(nodes)) for t in order}
        self.leaves, self.joins = len(nodes), []
        self.parts = [sorted({self.leaf[t] for t in terms}) for terms in queries]
        while found := self.shared_pairs():
            joined = {}
            for pair in found:
                joined[pair[0]] = pair[1], self.leaves + len(self.joins)
                self.joins.append(pair)
            self.parts = [self.with_joined(part, joined) for part in self.parts]

    def shared_pairs(self) -> list[tuple[int, int]]:
        """Pairs of nodes that several queries hold, the commonest first; none
        has a node of another."""
        counts = Counter((a, b) for part in self.parts for k, a in enumerate(part) for b in part[k + 1 : k + 1 + NEAR])
        found, taken = [], set()
        for count, a, b in sorted((-n, *pair) for pair, n in counts.items() if n > 1):
            if a not in taken and b not in taken:
                found.append((a, b))
                taken |= {a, b}
        return found

    @staticmethod
    def with_joined(part: list[int], joined: dict[int, tuple[int, int]]) -> list[int]:
        held = set(part)
        for a in part:
            if a in joined and joined[a][0] in held:
                held -= {a, joined[a][0]}
                held.add(joined[a][1])
        return sorted(held)


def matches(docs: DataFrame, terms: dict[bytes, int]) -> DataFrame:
    """(doc_id, length, terms, counts) of every text that has a term at all:
    how many, and which of ``terms`` occur how often."""

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].astype("Int64"), batch["text"]):
                if words := terms_of(text):
                    counts = Counter(filter(terms.__contains__, words))
                    rows.append((doc_id, len(words), [terms[w] for w in counts], list(counts.values())))
            yield pd.DataFrame(rows, columns=["doc_id", "length", "terms", "counts"]).astype({"doc_id": "Int64"})

    return docs.select("doc_id", "text").mapInPandas(found, "doc_id long, length long, terms array<int>, counts array<long>")


def best_in_task(matched: DataFrame, item_ids: list, sums: SharedSums, weights: np.ndarray, level: tuple[int, int], top: int) -> DataFrame:
    """(item_id, doc_id, score): each query's ``top`` documents of every task.
    ``level`` has the number of documents and of their terms."""
    leaf = np.array([sums.leaf[t] for t in range(len(sums.leaf))], np.int64)
    n_nodes, (n_docs, n_terms) = sums.leaves + len(sums.joins), level

    def partial_scores(rows: pd.DataFrame) -> np.ndarray:
        """The score of every node in every document."""
        held = rows["terms"].map(len).to_numpy()
        at = np.repeat(np.arange(len(rows)), held)
        terms = np.concatenate(rows["terms"].to_list()).astype(np.int64)
        often = np.concatenate(rows["counts"].to_list()).astype(np.int64)
        damping = 10 + 90 * rows["length"].to_numpy(np.int64) * n_docs // n_terms
        found = np.zeros((n_nodes, len(rows)), np.int64)
        np.add.at(found, (leaf[terms], at), weights[terms] * (1_000_000_000 * often // (1000 * often + 8 * damping[at])))
        for k, (a, b) in enumerate(sums.joins, sums.leaves):
            np.add(found[a], found[b], out=found[k])
        return found

    def ranked(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: list[list] = [[] for _ in item_ids]
        step = max(1, CELLS // n_nodes)
        for batch in batches:
            for start in range(0, len(batch), step):
                rows = batch.iloc[start : start + step]
                ids, partial = rows["doc_id"].astype("Int64").to_list(), partial_scores(rows)
                for k, part in enumerate(sums.parts):
                    scores = partial[part].sum(0)
                    least = -best[k][-1][0] if len(best[k]) == top else 1
                    if len(scores) > top:
                        least = max(least, np.partition(scores, -top)[-top])
                    near = np.flatnonzero(scores >= max(least, 1))
                    new = [(-int(scores[d]), ids[d] is pd.NA, 0 if ids[d] is pd.NA else ids[d]) for d in near]
                    best[k] = nsmallest(top, best[k] + new)
        found = [(item, None if no_id else doc_id, -minus) for item, rows in zip(item_ids, best) for minus, no_id, doc_id in rows]
        yield pd.DataFrame(found, columns=["item_id", "doc_id", "score"]).astype({"item_id": "Int64", "doc_id": "Int64"})

    return matched.where(F.size("terms") > 0).mapInPandas(ranked, "item_id long, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, top: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``top`` documents (doc_id, text) with
    the highest scores above 0 for every query of ``items`` (item_id, text).

    Equal scores rank by ascending doc_id, rows without one last.  Rows that
    repeat a doc_id are documents of their own; rows that repeat an item_id
    (or have none) make one query of all their terms.  Null texts have no
    terms, and items without terms, like items on an empty table, no rows.
    Further columns are not read.

    Queries are taken in blocks of bounded size, whose terms every task gets.
    For each block the texts are read once; from there on only occurrences of
    its terms are stored, counted and scored.  Tasks return ``top`` documents
    per query, so no document moves.
    """
    spark = docs.sparkSession
    queries = items.select("item_id", "text")
    blocks = 1 + (queries.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK
    best = spark.createDataFrame([], "item_id long, doc_id long, score long, tasks int")
    for block in range(blocks):
        wanted = defaultdict(set)
        for row in queries.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            wanted[row["item_id"]].update(terms_of(row["text"]))
        terms = {t: k for k, t in enumerate(sorted(set().union(*wanted.values())))}
        if not terms:
            continue
        matched = stored(matches(docs, terms), "matches")
        n_docs, n_terms = matched.agg(F.count(F.lit(1)), F.sum("length")).first()
        if not n_docs:
            break
        weights = np.zeros(len(terms), np.int64)
        for term, held in matched.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held + 1)))
        sums = SharedSums([{terms[t] for t in found} for found in wanted.values()])
        found = best_in_task(matched, list(wanted), sums, weights, (n_docs, n_terms), top)
        best = best.unionByName(found.withColumn("tasks", F.spark_partition_id() % GROUPS))
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    for keys in (["item_id", "tasks"], ["item_id"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= top)
    return best.select("item_id", "rank", "doc_id", "score")
