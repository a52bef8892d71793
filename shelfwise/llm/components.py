"""Connected components of an undirected graph given by its edges."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _smallest(links: DataFrame) -> DataFrame:
    """Per end a of ``links``, the smallest of a and its neighbours b.

    Grouping by a hash as well makes the join that follows shuffle anew, so that
    adaptive execution can split the rows of a node with many links."""
    grouped = links.groupBy("a", F.xxhash64("a").alias("hash"))
    return grouped.agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("smallest"))


def stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The links of one partition, replaced by links to the smallest node that
    they reach within it."""
    links = [batch[["a", "b"]].to_numpy(np.int64) for batch in batches]
    if not links:
        return
    nodes, ends = np.unique(np.concatenate(links).ravel(), return_inverse=True)
    ends = ends.reshape(-1, 2)
    root = np.arange(len(nodes))
    while True:
        low, high = np.sort(root[ends], axis=1).T
        apart = low != high
        if not apart.any():
            break
        np.minimum.at(root, high[apart], low[apart])
        while (root[root] != root).any():
            root = root[root]
    other = root != np.arange(len(nodes))
    yield pd.DataFrame({"a": nodes[other], "b": nodes[root[other]]})


def connected_components(edges: DataFrame, piece: int = 1_000_000) -> DataFrame:
    """The smallest node reachable from each node that has an edge.

    ``edges`` has the columns a and b.  Result: node, component; the smallest
    node of a component is included.

    Tasks first join what is connected within pieces of about ``piece`` links,
    which ends the search if one piece holds them all.  Else larger neighbours,
    then all neighbours not larger, are linked to the smallest one in turn until
    every component is a star; a node with many edges is shared between tasks, and
    each step is checkpointed."""
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            break
        before = state
        pieces = state[0] // piece + 1
        links = links.coalesce(pieces).mapInPandas(stars, "a long, b long").checkpoint()
        if pieces == 1:
            break
        both = links.union(links.select("b", "a"))
        links = both.join(_smallest(both), "a").where("b > a").select(F.col("b").alias("a"), F.col("smallest").alias("b")).distinct()
        ends = F.explode(F.array("a", "b")).alias("end")
        links = links.join(_smallest(links), "a").select(ends, "smallest").where("end <> smallest")
        links = links.select(F.col("end").alias("a"), F.col("smallest").alias("b")).distinct().checkpoint()
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
