"""Compression of vectors to short codes by cover-tree k-means.

Vectors are scaled to integers and cut into parts; each part position has a
codebook, and a vector's code names the nearest entry for each part.  Codebooks are
refined in rounds of Lloyd's method.  Each task keeps its vectors in blocks with a
cover tree per part: if one entry is nearest to a node's centre by more than twice
the node's radius, the triangle inequality gives it the whole subtree, whose sum is
known from cumulative sums.  Other nodes are opened, down to exact comparisons.

Defined results: vectors that are NULL or hold NULL or non-finite components are left
out, and so are those of another length than the vector with the smallest vec_id;
rows that repeat a vec_id are vectors of their own; extra columns are ignored.
Components too large for exact sums of squares stop the job with an error.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.joining import join_side

PARTS, ENTRIES, ROUNDS, SCALE = 4, 256, 4, 1024
#: Vectors in a block, points in a leaf at most, and how much smaller the balls of
#: a node's children are than its own.
_BLOCK, _LEAF, _SHRINK = 2048, 16, 1.3


def _squares(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances of all points from all others; exact for integers."""
    return (points**2).sum(axis=1)[:, None] - 2 * points @ others.T + (others**2).sum(axis=1)


def cover_tree(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The points' order in the tree, and its nodes: (begin, end, centre, radius,
    first child, last child + 1), of which the first three count in that order.

    A node's children have centres of its own points, farther from each other than
    the child balls' radius, which together cover all its points."""
    order = np.arange(len(points))
    nodes = [[0, len(points), 0, 0.0, 0, 0]]
    for node in nodes:
        begin, end = node[:2]
        mine = order[begin:end]
        near = ((points[mine] - points[mine[0]]) ** 2).sum(axis=1)
        node[2], node[3] = begin, np.sqrt(near.max())
        if len(mine) <= _LEAF or node[3] == 0:
            continue
        child, n, reach = np.zeros(len(mine), np.int64), 1, (node[3] / _SHRINK) ** 2
        while near.max() > reach:
            apart = ((points[mine] - points[mine[near.argmax()]]) ** 2).sum(axis=1)
            child[apart < near] = n
            near, n = np.minimum(near, apart), n + 1
        # Each child begins with its centre, the point that lies nearest to it.
        order[begin:end] = mine[np.lexsort((near, child))]
        ends = begin + np.cumsum(np.bincount(child, minlength=n))
        node[4:] = len(nodes), len(nodes) + n
        nodes += [[a, b, a, 0.0, 0, 0] for a, b in zip([begin, *ends[:-1]], ends, strict=True)]
    return order, np.array(nodes, float)


def nearest_entries(points: np.ndarray, nodes: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Assign points in tree order to their nearest entries, of equals the first:
    the entry of each point, and the entries' counts and sums of points."""
    begin, end, centre, first, last = nodes[:, [0, 1, 2, 4, 5]].astype(np.int64).T
    running = np.vstack([np.zeros_like(points[:1]), np.cumsum(points, axis=0)])
    entry = np.empty(len(points), np.int64)
    counts, sums = np.zeros(len(book), np.int64), np.zeros(book.shape)

    def spread(begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        sizes = ends - begins
        return np.arange(sizes.sum()) + np.repeat(begins - np.cumsum(sizes) + sizes, sizes)

    def give(begins: np.ndarray, ends: np.ndarray, to: np.ndarray) -> None:
        entry[spread(begins, ends)] = np.repeat(to, ends - begins)
        np.add.at(counts, to, ends - begins)
        np.add.at(sums, to, running[ends] - running[begins])

    open_nodes = np.zeros(1, np.int64)
    while len(open_nodes):
        squares = _squares(points[centre[open_nodes]], book)
        best = squares.argmin(axis=1)
        distance = np.sqrt(squares)
        least = distance[np.arange(len(best)), best]
        distance[np.arange(len(best)), best] = np.inf
        radius = nodes[open_nodes, 3]
        # The margin is far above rounding errors; a node of equal points needs none.
        sure = (radius == 0) | (distance.min(axis=1) > (least + 2 * radius) * (1 + 1e-9) + 1e-6)
        give(begin[open_nodes[sure]], end[open_nodes[sure]], best[sure])
        unsure = open_nodes[~sure]
        leaves = unsure[first[unsure] == last[unsure]]
        alone = spread(begin[leaves], end[leaves])
        give(alone, alone + 1, _squares(points[alone], book).argmin(axis=1))
        open_nodes = spread(first[unsure], last[unsure])
    return entry, counts, sums


def _scaled(vectors: pd.Series) -> np.ndarray:
    return np.floor(np.stack(vectors.to_numpy()).astype(float) * SCALE)


def _blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Vectors in blocks, each with the trees of its parts."""
    for batch in batches:
        for begin in range(0, len(batch), _BLOCK):
            some = batch.iloc[begin : begin + _BLOCK]
            whole = _scaled(some["vector"])
            if 4 * (whole**2).sum(axis=1).max() >= 2**53 / len(whole):
                raise ValueError("vector components are too large for exact sums")
            parts = [np.ascontiguousarray(part) for part in np.split(whole, PARTS, axis=1)]
            trees = [cover_tree(part) for part in parts]
            yield pd.DataFrame(
                {
                    "ids": [some["vec_id"].tolist()],
                    "labels": [some["label"].tolist()],
                    "points": [[part[order].astype(np.int32).tobytes() for part, (order, _) in zip(parts, trees, strict=True)]],
                    "orders": [[order.astype(np.int32).tobytes() for order, _ in trees]],
                    "nodes": [[nodes.tobytes() for _, nodes in trees]],
                }
            )


_BLOCK_COLUMNS = "ids array<string>, labels array<string>, points array<binary>, orders array<binary>, nodes array<binary>"


def _assigned(block, books: np.ndarray) -> Iterator[tuple]:
    """Per part of a block: its points and what ``nearest_entries`` tells of them."""
    for raw, nodes, book in zip(block.points, block.nodes, books, strict=True):
        points = np.frombuffer(raw, np.int32).reshape(-1, book.shape[1]).astype(float)
        yield points, *nearest_entries(points, np.frombuffer(nodes).reshape(-1, 6), book)


def _summed(books: np.ndarray) -> Callable:
    """A task's points per part and entry: their number and sum."""

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts, totals = np.zeros(books.shape[:2], np.int64), np.zeros(books.shape, np.int64)
        for batch in batches:
            for block in batch.itertuples():
                for part, (_, _, n, total) in enumerate(_assigned(block, books)):
                    counts[part] += n
                    totals[part] += total.astype(np.int64)
        part, entry = np.nonzero(counts)
        if len(part):
            yield pd.DataFrame({"part": part, "entry": entry, "n": counts[part, entry], "total": list(totals[part, entry])})

    return sums


def _coded(books: np.ndarray) -> Callable:
    """Each vector's code and its squared distance from what the code stands for."""

    def codes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for block in batch.itertuples():
                entries = np.empty((len(block.ids), PARTS), np.uint8)
                error = np.zeros(len(block.ids), np.int64)
                for part, (points, entry, _, _) in enumerate(_assigned(block, books)):
                    order = np.frombuffer(block.orders[part], np.int32)
                    entries[order, part] = entry
                    error[order] += ((points - books[part][entry]) ** 2).sum(axis=1).astype(np.int64)
                code = [row.tobytes().hex() for row in entries]
                yield pd.DataFrame({"vec_id": block.ids, "label": block.labels, "code": code, "error": error})

    return codes


def vector_codes(embeddings: DataFrame) -> DataFrame:
    """Per vector: vec_id, code (two hex digits a part), error (squared distance
    of the scaled vector from its code's entries), label_error (summed over equal
    labels), and the codebooks' checksum.

    Codebooks start from the vectors with the smallest vec_ids.  The driver only
    holds them and, each round, their sums."""
    vector = F.col("embedding")
    sound = embeddings.where(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))).select(
        "vec_id", vector.alias("vector"), F.col("label").cast("string").alias("label")
    )
    start = sound.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(ENTRIES).select("vector").toPandas()["vector"]
    width = len(start[0]) if len(start) else PARTS
    if width % PARTS or not width:
        raise ValueError(f"vectors of {width} components can't be cut into {PARTS} equal parts")
    first = _scaled(start[start.map(len) == width]) if len(start) else np.zeros((1, width))
    books = np.stack(np.split(first, PARTS, axis=1))
    blocks = (
        sound.where(F.size("vector") == width)
        .withColumn("vec_id", F.col("vec_id").cast("string"))
        .mapInPandas(_blocks, _BLOCK_COLUMNS)
        .checkpoint()
    )
    columns = [F.sum(F.get("total", F.lit(i))).alias(f"s{i}") for i in range(width // PARTS)]
    for _ in range(ROUNDS):
        sums = blocks.mapInPandas(_summed(books), "part int, entry int, n long, total array<long>")
        books = books.copy()
        for part, entry, n, *total in sums.groupBy("part", "entry").agg(F.sum("n"), *columns).collect():
            books[part, entry] = [x // n for x in total]
    written = ",".join(str(int(x)) for x in books.ravel())
    coded = blocks.mapInPandas(_coded(books), "vec_id string, label string, code string, error long").checkpoint()
    labels = join_side(coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of"))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("vec_id").cast(embeddings.schema["vec_id"].dataType).alias("vec_id"),
        "code",
        "error",
        "label_error",
        F.lit(hashlib.sha256(written.encode()).hexdigest()).alias("codebooks_sha256"),
    )
