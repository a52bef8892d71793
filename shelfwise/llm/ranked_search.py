"""Ranked lexical search with an exact sparse ball tree.

A document is a sparse vector with one value per term of the queries, and its
score for a query is the inner product with the query's term weights.  Each task
arranges its documents in trees of balls.  A ball's centre and radius bound the
score of everything in it, so balls are opened best first until none can reach
the best documents found; bounds are rounded up, and scores are exact integers.

Defined results: a NULL text has no terms; items that share an item_id are one item
with all their terms; items without terms or matches return nothing; documents
without a doc_id count in the statistics but are not ranked, and rows that repeat
a doc_id are documents of their own; extra columns are ignored.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

#: Items searched in one pass over the documents, which bounds what tasks are sent.
_ITEMS = 1000
#: Documents in a tree and at most in a leaf.
_TREE, _LEAF = 4096, 32
#: Letters and digits stay, A-Z in lower case; other ASCII characters separate terms.
_FOLDED = bytes(ord(chr(c).lower()) if c > 127 or chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))


def terms(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, with repeats."""
    return text.translate(_FOLDED).split()


def _counted(batches: Iterator[pd.DataFrame], vocabulary: dict[bytes, int]) -> Iterator[pd.DataFrame]:
    """Per document: how many terms it has, and how often those of the queries."""
    for batch in batches:
        found = [Counter(terms(text)) for text in batch["text"]]
        known = [sorted((vocabulary[t], t) for t in counts.keys() & vocabulary.keys()) for counts in found]
        yield pd.DataFrame(
            {
                "doc_id": batch["doc_id"],
                "named": batch["named"],
                "n": [counts.total() for counts in found],
                "terms": [[i for i, _ in some] for some in known],
                "counts": [[counts[t] for _, t in some] for counts, some in zip(found, known, strict=True)],
            }
        )


class BallTree:
    """Balls around rows of a sparse matrix, given by the rows' ends, the columns
    and the values of their entries.  Node 0 is the root; a node's children are
    neighbours, and leaves have none."""

    def __init__(self, ends: np.ndarray, columns: np.ndarray, values: np.ndarray, width: int):
        self.starts, self.ends, self.columns, self.values = np.append(0, ends[:-1]), ends, columns, values
        square = np.add.reduceat(values.astype(float) ** 2, self.starts)
        self.members, self.children = [np.arange(len(ends))], {}
        centres, radii = [], []
        node = 0
        while node < len(self.members):
            rows = self.members[node]
            at, first = self._entries(rows)
            cols, vals = columns[at], values[at].astype(float)
            centre = np.bincount(cols, vals, width) / len(rows)
            # Distances from the centre, from the farthest row a, and from b, farthest from a.
            apart = lambda point: square[rows] + point @ point - 2 * np.add.reduceat(vals * point[cols], first)
            distance = apart(centre)
            centres.append(centre)
            radii.append(math.sqrt(max(0.0, distance.max())))
            if len(rows) > _LEAF:
                from_a = apart(self._dense(rows[distance.argmax()], width))
                from_b = apart(self._dense(rows[from_a.argmax()], width))
                order = np.argsort(from_a - from_b, kind="stable")
                self.children[node] = len(self.members)
                self.members += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
            node += 1
        self.centres, self.radii = np.array(centres), np.array(radii)

    def _entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where the entries of these rows lie, and where each row's begin there."""
        sizes = self.ends[rows] - self.starts[rows]
        first = np.cumsum(sizes) - sizes
        return np.arange(sizes.sum()) + np.repeat(self.starts[rows] - first, sizes), first

    def _dense(self, row: int, width: int) -> np.ndarray:
        part = slice(self.starts[row], self.ends[row])
        return np.bincount(self.columns[part], self.values[part], width)

    def search(self, query: np.ndarray, best: list[tuple[int, int]], names: np.ndarray, k: int) -> None:
        """Put rows with a positive score into the heap ``best`` of at most k pairs
        (score, minus name), if they beat those in it."""
        used = np.flatnonzero(query)
        weights = query[used].astype(float)
        bounds = self.centres[:, used] @ weights + math.sqrt(weights @ weights) * self.radii
        # Far more than floating-point errors can take away.
        bounds = bounds * (1 + 1e-9) + np.abs(self.centres).max() * 1e-6 + 1
        balls = [(-bounds[0], 0)]
        while balls:
            bound, node = heapq.heappop(balls)
            if len(best) == k and -bound < best[0][0]:
                return
            if node in self.children:
                for child in (self.children[node], self.children[node] + 1):
                    heapq.heappush(balls, (-bounds[child], child))
                continue
            rows = self.members[node]
            at, first = self._entries(rows)
            scores = np.add.reduceat(query[self.columns[at]] * self.values[at], first)
            for i in np.flatnonzero(scores >= (best[0][0] if len(best) == k else 1)):
                found = (int(scores[i]), -int(names[rows[i]]))
                if len(best) < k:
                    heapq.heappush(best, found)
                else:
                    heapq.heappushpop(best, found)


def _searched(
    batches: Iterator[pd.DataFrame], queries: np.ndarray, documents: int, occurrences: int, k: int
) -> Iterator[pd.DataFrame]:
    """A task's best documents for each query."""
    best: list[list[tuple[int, int]]] = [[] for _ in queries]
    for batch in batches:
        for begin in range(0, len(batch), _TREE):
            some = batch.iloc[begin : begin + _TREE]
            sizes = some["terms"].map(len).to_numpy()
            tf = np.concatenate(some["counts"].to_numpy()).astype(np.int64)
            length = 50 + 50 * some["n"].to_numpy() * documents // occurrences
            values = 1_000_000_000 * tf // (1000 * tf + 20 * np.repeat(length, sizes))
            tree = BallTree(np.cumsum(sizes), np.concatenate(some["terms"].to_numpy()), values, queries.shape[1])
            for query, heap in zip(queries, best, strict=True):
                if query.any():
                    tree.search(query, heap, some["doc_id"].to_numpy(), k)
    rows = [(i, -name, score) for i, heap in enumerate(best) for score, name in heap]
    yield pd.DataFrame(rows, columns=["item", "doc_id", "score"])


def _best_documents(documents: DataFrame, items: list[Row], k: int) -> DataFrame:
    """The k best documents for each of at most ``_ITEMS`` items, as numbered there."""
    wanted = [set(terms(item["text"].encode("utf-8", "replace"))) for item in items]
    vocabulary = {t: i for i, t in enumerate(sorted(set().union(*wanted)))}
    texts = documents.select(
        F.coalesce(F.col("doc_id"), F.lit(0)).cast("long").alias("doc_id"),
        F.col("doc_id").isNotNull().alias("named"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    counted = texts.mapInPandas(
        lambda batches: _counted(batches, vocabulary),
        "doc_id long, named boolean, n long, terms array<int>, counts array<long>",
    ).checkpoint()
    total = counted.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("occurrences")).first()
    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weights = np.zeros(len(vocabulary), np.int64)
    for term, df in holding:
        weights[term] = math.floor(1000 * math.log((2 * total.documents + 2) / (2 * df + 1)))
    queries = np.zeros((len(items), len(vocabulary)), np.int64)
    for query, mine in zip(queries, wanted, strict=True):
        of = [vocabulary[t] for t in mine]
        query[of] = weights[of]
    return counted.where("named and size(terms) > 0").mapInPandas(
        lambda batches: _searched(batches, queries, total.documents, total.occurrences, k),
        "item int, doc_id long, score long",
    )


def ranked_documents(documents: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """Per item its k best documents: item_id, rank, doc_id, score.

    Items are read and searched in groups of a thousand, each with one pass over
    the documents."""
    spark = documents.sparkSession
    texts = items.groupBy("item_id").agg(F.concat_ws(" ", F.collect_list("text")).alias("text"))
    rows, found = texts.toLocalIterator(), []
    names = items.select(F.lit(0).alias("item"), "item_id").schema
    while some := list(islice(rows, _ITEMS)):
        numbered = spark.createDataFrame([(i, item["item_id"]) for i, item in enumerate(some)], names)
        found.append(_best_documents(documents, some, k).join(F.broadcast(numbered), "item").drop("item"))
    if not found:
        found = [items.limit(0).select(F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"), "item_id")]
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
