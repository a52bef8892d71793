"""Near-duplicate vectors by lattice hashing.

Several tables project the unit vectors to eight dimensions and decode them to
points of the lattice E8.  A vector lies in the cell of its nearest point and
probes the neighbouring cells that it is closest to.  Vectors that meet in a
cell are compared by cosine in double precision.

The lattice follows from the number of vectors, so that cells stay small.

Equal vectors are one vector with a weight, and a crowded cell is split into
blocks that are compared pairwise, so no task holds more than two blocks.  Links
are counted where they are found; no list of all pairs is made.

Defined results: a vector that is NULL, zero, or has NULL or non-finite
components is linked with nothing; so are vectors of different lengths; rows
that repeat a vec_id are vectors of their own; extra columns are ignored.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components, stars
from shelfwise.llm.joining import join_side

#: Cells probed in each table besides a vector's own, and the share of the pairs
#: right at the threshold that has to meet in a cell.
_PROBES, _RECALL = 4, 0.999
_BLOCK = 512


def _shortest_vectors() -> np.ndarray:
    """The 240 neighbours of the origin in E8."""
    pairs = [(i, j, a, b) for i, j in itertools.combinations(range(8), 2) for a in (-1, 1) for b in (-1, 1)]
    whole = np.zeros((len(pairs), 8))
    for row, (i, j, a, b) in zip(whole, pairs, strict=True):
        row[[i, j]] = a, b
    halves = np.array([s for s in itertools.product((-0.5, 0.5), repeat=8) if sum(x < 0 for x in s) % 2 == 0])
    return np.vstack([whole, halves])


_NEIGHBOURS = _shortest_vectors()


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest integer points with an even sum."""
    point = np.rint(x)
    odd = np.flatnonzero(point.sum(axis=1) % 2)
    error = x[odd] - point[odd]
    worst = np.abs(error).argmax(axis=1)
    point[odd, worst] += np.where(error[np.arange(len(odd)), worst] >= 0, 1, -1)
    return point


def nearest_lattice_points(x: np.ndarray) -> np.ndarray:
    """Decode rows of eight numbers to E8: integer points with an even sum, and
    the same points shifted by one half."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    nearer = np.square(x - whole).sum(axis=1) <= np.square(x - half).sum(axis=1)
    return np.where(nearer[:, None], whole, half)


def _table_cells(x: np.ndarray, table: int) -> np.ndarray:
    """Numbers of the cells of one table for rows of projected vectors, each
    several times eight numbers: a vector's own cell, then those probed, which
    move one of its lattice points.  Lower tables have smaller numbers."""
    x = x.reshape(len(x), -1, 8)
    own = nearest_lattice_points(x.reshape(-1, 8)).reshape(x.shape)
    factors = np.random.default_rng(table).integers(-(2**63), 2**63 - 1, x.shape[1:])
    number = ((2 * own).astype(np.int64) * factors).sum(axis=(1, 2))
    moves = (factors @ (2 * _NEIGHBOURS.T).astype(np.int64)).ravel()
    nearest = np.argpartition(-((x - own) @ _NEIGHBOURS.T).reshape(len(x), -1), _PROBES, axis=1)[:, :_PROBES]
    numbers = np.concatenate([number[:, None], number[:, None] + moves[nearest]], axis=1)
    return (numbers & ((1 << 54) - 1)) + (table << 54)


def _meet(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Per row, the smallest number that is in both, else the largest integer."""
    return np.where((a[:, :, None] == b[:, None, :]).any(axis=2), a, np.iinfo(np.int64).max).min(axis=1)


@dataclass(frozen=True)
class Lattice:
    """How vectors are hashed: the number of tables, the lattice points that make
    a cell of each, and their scale for coordinates that vary by 1."""

    tables: int
    points: int
    scale: float

    @classmethod
    def for_vectors(cls, n: int, cosine: float) -> "Lattice":
        """The fewest tables in which pairs at the threshold meet, with cells so
        small that about one of ``n`` unrelated vectors lies in each.  More vectors
        make more tables, not fuller cells."""
        n = 4 ** math.ceil(math.log(max(n, 4096), 4))
        found = []
        for points in (1, 2, 3, 4):
            scale = math.sqrt(4 * math.pi) / n ** (1 / (8 * points))
            x, other = np.random.default_rng(points).standard_normal((2, 4000, 8 * points))
            y = cosine * x + math.sqrt(1 - cosine**2) * other
            met = (_meet(_table_cells(x / scale, 0), _table_cells(y / scale, 0)) < np.iinfo(np.int64).max).mean()
            missed = min(max(1 - met, 1e-9), 1 - 1e-9)
            found.append(cls(math.ceil(math.log(1 - _RECALL) / math.log(missed)), points, scale))
        return min(found, key=lambda lattice: lattice.tables)

    def cells(self, unit: np.ndarray, table: int) -> np.ndarray:
        """Per unit vector the cells of one table: its own, then those probed."""
        random = np.random.default_rng([table, unit.shape[1]])
        return _table_cells(unit @ random.standard_normal((unit.shape[1], 8 * self.points)) / self.scale, table)


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(float)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _hashed(batches: Iterator[pd.DataFrame], lattice: Lattice) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, same in batch.groupby(batch["vector"].map(len)):
            unit = _unit(same["vector"])
            cells = np.concatenate([lattice.cells(unit, table) for table in range(lattice.tables)], axis=1)
            yield pd.DataFrame({"id": same["id"], "cell": list(cells)})


def _linked(blocks: pd.DataFrame, cosine: float, lattice: Lattice) -> pd.DataFrame:
    """The similar vectors within each block: per vector a row (id, id, weight of
    those linked with it), then links (a, b, 0) that connect them.

    A pair counts only in the first cell that both vectors have, and there only in
    the block of their two parts.  Blocks of equal size are compared together,
    since most hold only a few vectors."""
    found = [pd.DataFrame({"a": [], "b": [], "n": []}, dtype=np.int64)]
    blocks = blocks.sort_values("block")
    for dimensions, same in blocks.groupby(blocks["vector"].map(len)):
        ids, cell, part, other, weight = (same[c].to_numpy() for c in ("id", "cell", "part", "other", "weight"))
        unit = _unit(same["vector"])
        _, starts, sizes = np.unique(same["block"].to_numpy(), return_index=True, return_counts=True)
        for size in np.unique(sizes[sizes > 1]):
            members = starts[sizes == size][:, None] + np.arange(size)
            at_once = max(1, 1_000_000 // (size * max(size, dimensions)))
            for first in range(0, len(members), at_once):
                some = members[first : first + at_once]
                block, a, b = np.nonzero(np.triu(unit[some] @ unit[some].transpose(0, 2, 1) >= cosine, 1))
                a, b = some[block, a], some[block, b]
                counts = (part[a] == other[b]) & (part[b] == other[a])
                a, b = a[counts], b[counts]
                for table in range(int(cell[a].max() >> 54) + 1 if len(a) else 0):
                    # Pairs that met in an earlier table are gone, so few are hashed again.
                    still = np.flatnonzero(cell[a] >> 54 >= table)
                    if not len(still):
                        break
                    rows, ends = np.unique(np.r_[a[still], b[still]], return_inverse=True)
                    first_met = _meet(*lattice.cells(unit[rows], table)[ends.reshape(2, -1)])
                    earlier = still[first_met < cell[a[still]]]
                    a, b = np.delete(a, earlier), np.delete(b, earlier)
                if len(a):
                    ends = pd.DataFrame({"a": ids[np.r_[a, b]], "n": weight[np.r_[b, a]]}).groupby("a", as_index=False).sum()
                    links = pd.DataFrame({"a": ids[a], "b": ids[b]})
                    found += [ends.assign(b=ends["a"]), *(star.assign(n=0) for star in stars(iter([links])))]
    return pd.concat(found)[["a", "b", "n"]]


def similar_vectors(distinct: DataFrame, cosine: float) -> DataFrame:
    """What the different vectors (id, vector, weight) are linked with, as rows of
    a, b and n: n sums, over the rows of a, the weight of all vectors that have at
    least this cosine with a, and the pairs a, b connect what is linked."""
    lattice = Lattice.for_vectors(distinct.count(), cosine)
    hashed = distinct.select("id", "vector").mapInPandas(lambda rows: _hashed(rows, lattice), "id long, cell array<long>")
    members = hashed.select("id", F.explode("cell").alias("cell")).checkpoint()
    # Of cells with equal members the first is left; it is the one that counts pairs.
    sizes = (
        members.groupBy("cell")
        .agg(F.count("*").alias("size"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("members"))
        .where("size > 1")
        .groupBy("size", "members")
        .agg(F.min("cell").alias("cell"))
    )
    members = members.join(join_side(sizes.select("cell", "size")), "cell")
    parts = F.ceil(F.col("size") / _BLOCK)
    part = F.pmod(F.xxhash64("id"), parts)
    other = F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("other")
    members = members.select("cell", "id", part.alias("part"), other)
    block = F.xxhash64("cell", F.least("part", "other"), F.greatest("part", "other"))
    # Small blocks share a group of about a thousand, since each group has a cost.
    n = members.count()
    return (
        members.withColumn("block", block)
        .join(distinct, "id")
        .groupBy(F.pmod("block", F.lit(n // 5000 + 1)).alias("group"))
        .applyInPandas(lambda blocks: _linked(blocks, cosine, lattice), "a long, b long, n long")
        .checkpoint()
    )


def vector_links(embeddings: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Per vector: vec_id, n_links (other vectors at least this similar),
    component_id (the smallest vec_id that links reach) and kept."""
    vector = F.col("embedding")
    sound = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = embeddings.select("vec_id", F.when(sound, vector).alias("vector"))
    # Minus zero is zero.
    rows = rows.withColumn("id", F.when(F.col("vector").isNotNull(), F.xxhash64(F.transform("vector", lambda x: x + 0.0))))
    distinct = (
        rows.where("id is not null")
        .groupBy("id")
        .agg(F.first("vector").alias("vector"), F.count("*").alias("weight"), F.min("vec_id").alias("smallest"))
        .checkpoint()
    )
    links = similar_vectors(distinct.select("id", "vector", "weight"), cosine)
    weights = distinct.select("id", "weight", "smallest")
    others = links.groupBy(F.col("a").alias("id")).agg(F.sum("n").alias("others"))
    groups = connected_components(links).select(F.col("node").alias("id"), F.col("component").alias("group"))
    groups = weights.join(groups, "id", "left").withColumn("group", F.coalesce("group", "id")).checkpoint()
    smallest = groups.groupBy("group").agg(F.min("smallest").alias("component_id"))
    known = groups.join(join_side(smallest), "group").join(others, "id", "left")
    known = known.select("id", "component_id", (F.col("weight") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    return (
        rows.select("vec_id", "id")
        .join(join_side(known), "id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )
