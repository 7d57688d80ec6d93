"""Ranked lexical search: exact inner products with the help of ball trees over sparse vectors.

A document is a vector over the terms of the query items, and an item's score for it is an inner product of whole
numbers. Each task arranges its documents in ball trees. A ball's centre and radius bound the score of every
document in it, so a search walks the most promising balls first and leaves out those that cannot reach the best
ten so far. Bounds are rounded up, and documents are scored in whole numbers, so the result is exact. Tasks hand on
their best ten of each item; Spark ranks those.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesflow.llm.item_words import item_blocks, words_of
from salesflow.llm.staging import map_rows, staged

BEST = 10
#: Documents in one tree, and in one of its leaves.
TREE_DOCS, LEAF_DOCS = 2048, 64
#: Words of items searched at once; bounds the width of the vectors.
BLOCK_WORDS = 8000
#: Added to bounds for rounding in single precision.
ROUNDING = 1e-3
NO_ID = 2 ** 63 - 1


class BallTree:
    """Rows of a matrix in nested balls: ``nodes`` are (centre, radius, rows, children)."""

    def __init__(self, matrix: np.ndarray):
        self.matrix = matrix
        self.nodes: list[tuple] = []
        self.root = self.add(np.arange(len(matrix)))

    def add(self, rows: np.ndarray) -> int:
        own = self.matrix[rows]
        centre = own.mean(axis=0)
        away = np.sqrt(((own - centre) ** 2).sum(axis=1, dtype=np.float64))
        children = ()
        if len(rows) > LEAF_DOCS and away.max() > 0:
            # Rows go to the side of the far point that they lie nearer to, half of them each.
            one = own[away.argmax()]
            other = own[((own - one) ** 2).sum(axis=1).argmax()]
            order = np.argsort(own @ (one - other), kind="stable")
            children = tuple(self.add(rows[half]) for half in np.array_split(order, 2))
        self.nodes.append((centre, float(away.max()), rows, children))
        return len(self.nodes) - 1

    def search(self, terms: np.ndarray, weights: np.ndarray, ids: np.ndarray, best: list[tuple]) -> None:
        """Add the rows with the highest scores to ``best``, a heap of (score, -id) with at most ``BEST`` entries."""
        norm = float(np.sqrt((weights ** 2).sum()))

        def bound(node: int) -> float:
            centre, radius = self.nodes[node][:2]
            return (float(centre[terms] @ weights) + norm * radius) * (1 + ROUNDING) + 1

        queue = [(-bound(self.root), self.root)]
        while queue:
            limit, node = heapq.heappop(queue)
            if len(best) == BEST and -limit < best[0][0]:
                return
            rows, children = self.nodes[node][2:]
            for child in children:
                heapq.heappush(queue, (-bound(child), child))
            if not children:
                # Whole numbers below 2^53 stay exact in double precision.
                scores = self.matrix[np.ix_(rows, terms)].astype(np.float64) @ weights
                least = best[0][0] if len(best) == BEST else 1
                for i in np.flatnonzero(scores >= least).tolist():
                    entry = (int(scores[i]), -int(ids[rows[i]]))
                    if len(best) < BEST:
                        heapq.heappush(best, entry)
                    elif entry > best[0]:
                        heapq.heapreplace(best, entry)


def search_block(docs: DataFrame, block: list[tuple], first: int) -> DataFrame:
    """Best documents of each item of a block, as (query, item_id, doc_id, score) with some to spare."""
    terms = {word: i for i, word in enumerate(sorted({word for _, words in block for word in words}))}

    def vectors(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            counts = Counter(words_of(text))
            known = [(terms[word], counts[word]) for word in counts.keys() & terms.keys()]
            yield doc_id, counts.total(), [t for t, _ in known], [n for _, n in known]

    stored = staged(map_rows(docs.select("doc_id", "text"), vectors, "doc_id long, n long, terms array<int>, counts array<int>"),
                    "term-vectors")
    found = stored.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    n_docs, length = int(found[0]), int(found[1])
    holders = {r["term"]: r["n"] for r in stored.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).collect()}
    weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders.get(t, 0) + 1))) for t in range(len(terms))]
    queries = []
    for item_id, words in block:
        own = Counter(terms[word] for word in words)
        queries.append((np.array(list(own), np.int64), np.array([weight[t] * n for t, n in own.items()], np.float64)))

    def search(rows: Iterator[tuple]) -> Iterator[tuple]:
        best: list[list[tuple]] = [[] for _ in queries]
        rows = ((NO_ID if doc_id is None else doc_id, *rest) for doc_id, *rest in rows)
        while part := list(islice(rows, TREE_DOCS)):
            matrix = np.zeros((len(part), len(terms)), np.float32)
            for i, (_, n, own, counts) in enumerate(part):
                size = 25 + 75 * n * n_docs // length
                # At most a million, which single precision holds exactly.
                matrix[i, own] = [1_000_000_000 * tf // (1000 * tf + 8 * size) for tf in counts]
            ids, tree = np.array([row[0] for row in part], np.int64), BallTree(matrix)
            for (own, weights), heap in zip(queries, best):
                if len(own):
                    tree.search(own, weights, ids, heap)
        for i, heap in enumerate(best):
            yield from ((first + i, None if -doc_id == NO_ID else -doc_id, score) for score, doc_id in heap)

    useful = stored.filter(F.size("terms") > 0)
    return map_rows(useful, search, "query long, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """``(item_id, rank, doc_id, score)``: the ten best rows of ``docs(doc_id, text)`` for each of ``items(item_id, text)``.

    Scores weigh rare terms more and long documents less; only scores above 0 count, and equal ones go to the
    smaller doc_id, null last. Texts that are null have no terms. Every row of either table counts, repeated or not.
    """
    results, names = None, []
    for block in item_blocks(items, block_words):
        found = staged(search_block(docs, block, len(names)), "found-documents")
        names += [item_id for item_id, _ in block]
        results = found if results is None else results.union(found)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = results.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= BEST)
    # The query numbers follow the order of the items, of which only the ids are held.
    ids = docs.sparkSession.createDataFrame(list(enumerate(names)), "query long, item_id long")
    return ranked.join(ids, "query").select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")
