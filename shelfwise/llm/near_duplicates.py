"""Near-duplicate documents by a chosen-path set similarity join.

A document is its set of word shingles.  In each of several independent trees
the documents branch by selected minwise shingles: those that agree stay in one
node, and documents of high similarity agree nearly always.  The members of a
small node are compared with each other: first on their minwise shingles, then
those that agree on most of them on their full sets.  A first round compares
large nodes in blocks that share a few pivots.  Where this leaves members
unconnected, those with too many shingles of their own to be similar to any other
are taken out of the large nodes.  If few others are left, they are compared with all
members of the node, block by block; if many are, the node branches further first.

Only connections are sought, not pairs: once documents are known to belong
together, nodes that hold nothing else are skipped, so a large group of copies
costs about as many comparisons as it has members.

Defined results: text without words, empty or NULL has an empty set and is
linked with nothing; fewer words than a shingle form one shingle; rows that
repeat a doc_id are documents of their own that share the answer; extra columns
are ignored or, by ``drop_near_duplicates``, kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.joining import join_side, with_marked_keys

#: Minwise values per document; the first ones are the roots of the trees.
_MINWISE = 40
#: Trees in all, and those of a first round, which finds most links, so that the
#: rest has to look only at nodes that are not connected yet.
_TREES, _FIRST_TREES = 8, 2
#: Children of a node at each branching, branchings of every node, and further
#: ones, with one child each, of nodes that stay large.  A pair at the threshold of
#: 0.85 ends in no common node with probability 0.17**8, or 0.26**8 in large nodes,
#: one at 0.80 with 0.24**8 or 0.39**8.
_BRANCHES, _LEVELS, _MORE_LEVELS = 2, 2, 3
#: Members of a node that are compared in one piece, and pivots of larger ones.
_BLOCK = 256
_PIVOTS = 8

_ODD = np.random.default_rng(7).integers(1, 2**63, (2, _MINWISE), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_set(text: str | None, words: int = 5) -> np.ndarray:
    """The distinct shingles of a text as sorted 64-bit hashes."""
    # Bytes lower-case and split at ASCII characters only.
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in (text or "").encode("utf-8", "replace").lower().split()], np.uint64)
    n = max(min(len(hashes), 1), len(hashes) - words + 1)
    total = np.zeros(n, np.uint64)
    for i in range(min(words, len(hashes))):
        total = (total ^ hashes[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
    return np.unique(total)


def _described(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc_id, key, text in zip(batch["doc_id"], batch["key"], batch["text"], strict=True):
            shingles = shingle_set(text)
            n = len(shingles)
            if n:
                set_id = xxhash.xxh3_64_intdigest(shingles.tobytes())
                least = [((shingles[i : i + 4096, None] ^ _ODD[0]) * _ODD[1]).min(axis=0) for i in range(0, n, 4096)]
                minwise = (np.min(least, axis=0) >> np.uint64(33)).astype(np.int32)
                rows.append((doc_id, key, n, np.int64(np.uint64(set_id)), minwise))
            else:
                rows.append((doc_id, key, 0, None, None))
        frame = pd.DataFrame(rows, columns=["doc_id", "key", "n_shingles", "set_id", "minwise"])
        yield frame.astype({"doc_id": "Int64", "set_id": "Int64"})


def _likely(blocks: pd.DataFrame, percent: int) -> pd.DataFrame:
    """The rows (block, set_id, component) that agree with one of another component
    on so many minwise shingles that they may be similar: on at least five
    standard deviations less than sets at the threshold do on average.  Blocks of
    equal size are compared together, since most hold only a few rows."""
    blocks = blocks.drop_duplicates(["block", "set_id"]).sort_values("block")
    minwise, component = np.stack(blocks["minwise"].to_numpy()), blocks["component"].to_numpy()
    share = percent / 100
    enough = _MINWISE * share - 5 * (_MINWISE * share * (1 - share)) ** 0.5
    _, starts, sizes = np.unique(blocks["block"].to_numpy(), return_index=True, return_counts=True)
    likely = np.zeros(len(blocks), bool)
    for size in np.unique(sizes[sizes > 1]):
        members = starts[sizes == size][:, None] + np.arange(size)
        at_once = max(1, 2_000_000 // size**2)
        for first in range(0, len(members), at_once):
            some = members[first : first + at_once]
            agree = np.zeros((len(some), size, size), np.uint8)
            for values in minwise[some].transpose(2, 0, 1):
                agree += values[:, :, None] == values[:, None, :]
            apart = component[some][:, :, None] != component[some][:, None, :]
            likely[some] = ((agree >= enough) & apart).any(axis=2)
    return blocks.loc[likely, ["block", "set_id", "component"]]


def _spanning_links(block: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Compare all sets of a block; link what is similar to the first of its
    group, once for each component known before that this connects."""
    sets = [np.frombuffer(s, "<u8") for s in block["shingles"]]
    ids, sizes = block["set_id"].to_numpy(), np.array([len(s) for s in sets])
    g = len(sets)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(g), sizes)
    # Shingles of one set only add nothing to an intersection.
    shared = np.flatnonzero(count > 1)
    number = np.full(len(count), -1)
    number[shared] = np.arange(len(shared))
    column = number[column]
    row, column = row[column >= 0], column[column >= 0]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((g, g))
    width = max(64, 1_000_000 // g)
    for first in range(0, len(shared), width):
        lo, hi = np.searchsorted(column, [first, first + width])
        member = np.zeros((g, min(width, len(shared) - first)), np.float32)
        member[row[lo:hi], column[lo:hi] - first] = 1
        common += member @ member.T
    linked = 100 * common >= percent * (sizes[:, None] + sizes[None, :] - common)
    component = np.arange(g)
    for i in range(g):
        if component[i] == i:
            reached, new = linked[i].copy(), linked[i]
            while new.any():
                new = linked[new].any(axis=0) & ~reached
                reached |= new
            component[reached] = i
    known = block["component"].to_numpy()
    links = pd.DataFrame({"a": ids, "b": ids[component], "from": known, "to": known[component]})
    return links[links["from"] != links["to"]].drop_duplicates(["from", "to"])[["a", "b"]]


def _open_nodes(rows: DataFrame, components: DataFrame | None) -> DataFrame:
    """Of the rows (node, set_id, n_shingles), those in nodes that hold more than
    one component, with component, size and the fewest shingles of a member.  Of
    nodes with equal members, as one group of copies has in every tree, one is left."""
    if components is None:
        rows = rows.withColumn("component", F.col("set_id"))
    else:
        rows = rows.join(components, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    rows = rows.checkpoint()
    nodes = (
        rows.groupBy("node")
        .agg(
            F.count("*").alias("size"),
            F.sum(F.xxhash64("set_id").cast("decimal(38,0)")).alias("members"),
            F.min("component").alias("low"),
            F.max("component").alias("high"),
            F.min("n_shingles").alias("fewest"),
        )
        .where("low <> high")
        .groupBy("size", "members")
        .agg(F.min(F.struct("node", "fewest")).alias("first"))
        .select("first.*", "size")
    )
    return rows.join(join_side(nodes), "node").checkpoint()


def _branched(rows: DataFrame, branches: int = _BRANCHES) -> DataFrame:
    """The rows (set_id, n_shingles, minwise, node) in the children of their nodes, which
    further minwise shingles choose."""
    at = lambda j: F.pmod(F.xxhash64("node", j), F.lit(_MINWISE)).cast("int")
    chosen = F.explode(F.transform(F.sequence(F.lit(1), F.lit(branches)), at)).alias("at")
    rows = rows.select("set_id", "n_shingles", "minwise", "node", chosen)
    return rows.select("set_id", "n_shingles", "minwise", F.xxhash64("node", "at", F.col("minwise")[F.col("at")]).alias("node"))


def _with_pivots(rows: DataFrame) -> DataFrame:
    """Blocks of each node's members.  The blocks of a large node share its
    pivots, members drawn by their hash."""
    parts = F.ceil(F.col("size") / _BLOCK)
    own = F.array(F.pmod(F.xxhash64("set_id"), parts))
    drawn = (parts > 1) & (F.pmod(F.xxhash64("set_id", F.lit(1)), F.col("size")) < _PIVOTS)
    part = F.explode(F.when(drawn, F.sequence(F.lit(0).cast("long"), parts - 1)).otherwise(own)).alias("part")
    return rows.select("node", "set_id", "component", part).select(F.xxhash64("node", "part").alias("block"), "set_id", "component")


def _with_largest(rows: DataFrame) -> DataFrame:
    """Of the rows (node, set_id, component), those in nodes that hold more than one
    component, with size, the largest component as main and its members as n."""
    counts = rows.groupBy("node", "component").agg(F.count("*").alias("n"))
    nodes = counts.groupBy("node").agg(F.sum("n").alias("size"), F.max(F.struct("n", F.col("component").alias("main"))).alias("largest"))
    nodes = nodes.where("largest.n < size").select("node", "size", "largest.*")
    return rows.select("node", "set_id", "component").join(join_side(nodes), "node").checkpoint()


def _all_with_unconnected(rows: DataFrame) -> DataFrame:
    """Blocks in which every member outside of its node's largest component
    meets every member of the node."""
    half = _BLOCK // 2
    other_parts, all_parts = F.ceil((F.col("size") - F.col("n")) / half), F.ceil(F.col("size") / half)
    every = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), parts - 1))
    part_of = lambda parts: F.pmod(F.xxhash64("set_id"), parts)
    others = rows.where("component <> main").select("node", "set_id", "component", part_of(other_parts).alias("i"), every(all_parts).alias("j"))
    members = rows.select("node", "set_id", "component", every(other_parts).alias("i"), part_of(all_parts).alias("j"))
    return others.union(members).select(F.xxhash64("node", "i", "j").alias("block"), "set_id", "component")


def _compared(blocks: DataFrame, sets: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The links (a, b) that connect what is similar within each block of the
    rows (block, set_id, component), beyond the components known before.  Only
    documents in blocks send their full sets."""

    def full_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for begin in range(0, len(batch), _BLOCK):
                some = batch.iloc[begin : begin + _BLOCK]
                shingles = [shingle_set(text).tobytes() for text in some["text"]]
                yield some[["blocks", "set_id", "component"]].assign(shingles=shingles)

    members = blocks.join(sets.select("set_id", "minwise"), "set_id").checkpoint()
    # Small blocks share a group, since each group has a cost.
    group = F.pmod("block", F.lit(members.count() // 5000 + 1)).alias("group")
    likely = members.groupBy(group).applyInPandas(
        lambda some: _likely(some, percent), "block long, set_id long, component long"
    )
    wanted = likely.groupBy("set_id", "component").agg(F.collect_set("block").alias("blocks"))
    wanted = wanted.join(sets.select("set_id", "key"), "set_id").checkpoint()
    return (
        with_marked_keys(texts, "key", wanted)
        .join(join_side(wanted, size=F.size("blocks")), "key")
        .select("set_id", "component", "blocks", "text")
        .mapInPandas(full_sets, "blocks array<long>, set_id long, component long, shingles binary")
        .select(F.explode("blocks").alias("block"), "set_id", "component", "shingles")
        .groupBy("block")
        .applyInPandas(lambda block: _spanning_links(block.drop_duplicates("set_id"), percent), "a long, b long")
        .checkpoint()
    )


def _without_lone(rows: DataFrame, sets: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The rows of open nodes without sets that are similar to no other one there.

    Similar sets share ``percent`` of 100 + ``percent`` parts of their added sizes at
    least.  What a set shares is at most its shingles that another set of the rows
    has too, and the other's size at least the fewest shingles in the node."""

    def shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for begin in range(0, len(batch), _BLOCK):
                some = batch.iloc[begin : begin + _BLOCK]
                yield some[["set_id"]].assign(shingles=[shingle_set(text).view(np.int64) for text in some["text"]])

    wanted = rows.select("set_id").distinct().join(sets.select("set_id", "key"), "set_id").checkpoint()
    own = (
        with_marked_keys(texts, "key", wanted)
        .join(join_side(wanted), "key")
        .select("set_id", "text")
        .mapInPandas(shingles, "set_id long, shingles array<long>")
        .select("set_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("set_id").alias("set_id"), F.max("set_id").alias("last"))
        .where("set_id = last")
        .groupBy("set_id")
        .agg(F.count("*").alias("own"))
    )
    shared = F.col("n_shingles") - F.coalesce("own", F.lit(0))
    enough = (100 + percent) * shared >= percent * (F.col("n_shingles") + F.col("fewest"))
    return rows.join(join_side(own), "set_id", "left").where(enough).select("node", "set_id", "component").checkpoint()


def _components(sets: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The component of each set that is linked with another."""

    def nodes(trees: int) -> DataFrame:
        roots = F.posexplode(F.slice("minwise", 1, trees)).alias("tree", "value")
        rows = sets.select("set_id", "n_shingles", "minwise", roots)
        rows = rows.select("set_id", "n_shingles", "minwise", F.xxhash64("tree", "value").alias("node"))
        for _ in range(_LEVELS):
            rows = _branched(rows)
        return rows.select("node", "set_id", "n_shingles")

    def components(links: DataFrame) -> DataFrame:
        return connected_components(links).select(F.col("node").alias("set_id"), "component")

    links = _compared(_with_pivots(_open_nodes(nodes(_FIRST_TREES), None)), sets, texts, percent)
    known = components(links)
    rows = _open_nodes(nodes(_TREES), known)
    blocks = _with_pivots(rows.where(F.col("size") <= _BLOCK))
    large = rows.where(F.col("size") > _BLOCK)
    if not large.isEmpty():
        rows = _with_largest(_without_lone(large, sets, texts, percent))
        # Each member of these meets the others in two blocks at most.
        few = F.col("size") - F.col("n") <= _BLOCK
        blocks = blocks.union(_all_with_unconnected(rows.where(few)))
        rows = rows.where(~few)
    for _ in range(_MORE_LEVELS):
        large = rows.where(F.col("size") > _BLOCK)
        if large.isEmpty():
            break
        # One row per set meets its minwise values, not one per node.
        members = large.groupBy("set_id").agg(F.collect_list("node").alias("nodes")).join(sets, "set_id")
        members = members.select("set_id", "n_shingles", "minwise", F.explode("nodes").alias("node"))
        children = _branched(members, 1).select("node", "set_id", "n_shingles")
        rows = _open_nodes(children, known)
        blocks = blocks.union(_with_pivots(rows.where(F.col("size") <= _BLOCK)))
    else:
        blocks = blocks.union(_all_with_unconnected(_with_largest(rows.where(F.col("size") > _BLOCK))))
    return components(links.union(_compared(blocks, sets, texts, percent)))


def near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """Per document: doc_id, n_shingles, component_id (the smallest doc_id that
    links reach) and kept (that document itself).  Documents are linked if they
    share at least ``percent`` of the union of their shingles."""
    texts = documents.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), "text")
    described = texts.mapInPandas(
        _described, "doc_id long, key long, n_shingles long, set_id long, minwise array<int>"
    ).checkpoint()
    sets = (
        described.where("n_shingles > 0")
        .groupBy("set_id")
        .agg(F.min("key").alias("key"), F.first("n_shingles").alias("n_shingles"), F.first("minwise").alias("minwise"))
        .checkpoint()
    )
    components = _components(sets, texts.select("key", "text"), percent)
    group = F.coalesce("component", "set_id")
    ids = described.join(components, "set_id", "left")
    ids = ids.select("doc_id", "n_shingles", group.alias("group")).checkpoint()
    smallest = join_side(ids.where("group is not null").groupBy("group").agg(F.min("doc_id").alias("smallest")))
    component = F.coalesce("smallest", "doc_id")
    return (
        ids.join(smallest, "group", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def drop_near_duplicates(documents: DataFrame, percent: int = 85) -> DataFrame:
    """``documents`` with one row left of each group of near-duplicates."""
    ids = near_duplicates(documents, percent).groupBy("doc_id")
    kept = ids.agg(F.max("kept").alias("kept"), (F.count("*") > 1).alias("repeated")).where("kept")
    kept = join_side(kept.select("doc_id", "repeated"), 1_000_000)

    def rows(some: DataFrame) -> DataFrame:
        same = F.col("rows.doc_id").eqNullSafe(F.col("kept.doc_id"))
        return documents.alias("rows").join(some.alias("kept"), same, "left_semi")

    if kept.where("repeated").isEmpty():
        return rows(kept)
    # Rows that repeat a document as a whole are copies that no link tells apart.
    # Only texts whose doc_id occurs again are sorted to find them.
    copies = rows(kept.where("repeated")).dropDuplicates(["doc_id", "text"])
    return rows(kept.where("not repeated")).union(copies)
