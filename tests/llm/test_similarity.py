"""Near-duplicates of documents and vectors against brute force, on small rows
made up for the tests."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelfwise.llm import embedding_neighbours, near_duplicates
from shelfwise.llm.components import connected_components
from shelfwise.llm.joining import join_side


def smallest_reachable(nodes, links):
    found = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            found[a] = found[b] = min(found[a], found[b])
    return found


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(200, 200), (7, 3)]
    edges = spark.createDataFrame(links, "a long, b long").repartition(6)
    expected = smallest_reachable({n for link in links[:-2] for n in link}, links[:-2])
    for piece in (1_000_000, 10, 1):
        assert {r.node: r.component for r in connected_components(edges, piece).collect()} == expected


def test_few_rows_with_long_arrays_are_not_broadcast(spark):
    rows = spark.createDataFrame([(1, list(range(50))), (2, [1])], "id long, blocks array<long>")
    plan = lambda side: side._jdf.queryExecution().analyzed().toString()
    assert "broadcast" in plan(join_side(rows, 51, F.size("blocks")))
    assert "broadcast" not in plan(join_side(rows, 50, F.size("blocks")))


def test_near_duplicates_match_brute_force(spark):
    random = np.random.default_rng(5)
    base = [f"w{i}" for i in random.integers(0, 10_000, 300)]
    texts = []
    for edits in (0, 0, 1, 2, 3, 4, 5, 6, 8, 12, 30):
        words = list(base)
        for at in random.integers(0, 300, edits):
            words[at] = f"n{random.integers(10**9)}"
        texts.append(" ".join(words))
    texts += ["A b", "a  B", "a b c", "", None, " \n", "x y z u v w", "X Y Z U V W"]
    sets = [set(near_duplicates.shingle_set(t).tolist()) for t in texts]
    links = [(a, b) for a, b in itertools.combinations(range(len(texts)), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and sets[b]]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(rows).collect()}
    expected = smallest_reachable(range(len(texts)), links)
    assert {i: r.component_id for i, r in got.items()} == expected
    assert [got[i].n_shingles for i in range(len(texts))] == [len(s) for s in sets]
    # Other columns stay, whatever their names.
    wide = rows.union(rows).selectExpr("*", "1 as kept_id", "2 as kept", "3 as component_id")
    kept = near_duplicates.drop_near_duplicates(wide)
    assert kept.columns == wide.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(expected.values()))


def test_comparisons_grow_with_a_group_of_near_copies_and_not_its_square(spark, monkeypatch):
    """Every other copy differs too much from all others to be linked."""
    monkeypatch.setattr(near_duplicates, "_BLOCK", 16)
    compared, compare = [], near_duplicates._compared
    monkeypatch.setattr(near_duplicates, "_compared", lambda blocks, *rest: compared.append(blocks.count()) or compare(blocks, *rest))
    totals = []
    for n in (100, 400):
        compared.clear()
        texts = []
        for i in range(n):
            words = [f"w{k}" for k in range(300)]
            for at in range(i % 37, 300, 30 if i % 2 else 300):
                words[at] = f"n{i}"
            texts.append(" ".join(words))
        rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
        got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(rows).collect()}
        assert got == {i: i if i % 2 else 0 for i in range(n)}
        totals.append(sum(compared))
    assert totals[1] < 6 * totals[0]


def test_pipeline_drops_copies_that_share_four_fifths(spark):
    words = [f"w{i}" for i in range(204)]
    copy = [*words[:50], "x", *words[51:100], "y", *words[101:150], "z", *words[151:], *"abcdefg"]
    a, b = (set(near_duplicates.shingle_set(" ".join(w)).tolist()) for w in (words, copy))
    assert 0.80 <= len(a & b) / len(a | b) < 0.85
    rows = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(copy))], "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.distinct_documents(spark, rows, "").collect()] == [1]
    assert near_duplicates.drop_near_duplicates(rows).count() == 2


def test_texts_are_only_sorted_where_a_doc_id_occurs_again(spark, capsys):
    once = spark.createDataFrame([(1, "a b"), (2, "c d"), (None, "e f")], "doc_id long, text string")
    more = spark.createDataFrame([(2, "c d"), (2, "g h"), (None, "e f"), (None, None)], "doc_id long, text string")
    for rows, sorts in ((once, False), (once.union(more), True)):
        kept = near_duplicates.drop_near_duplicates(rows)
        assert sorted(map(str, kept.collect())) == sorted(map(str, rows.distinct().collect()))
        capsys.readouterr()
        kept.explain()
        assert ("hashpartitioning(doc_id" in capsys.readouterr().out) == sorts


def test_cells_stay_small_as_vectors_are_added():
    random = np.random.default_rng(8)
    candidates = []
    for n in (4096, 65_536):
        lattice = embedding_neighbours.Lattice.for_vectors(n, 0.95)
        unit = random.standard_normal((n, 64))
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        cells = np.concatenate([lattice.cells(unit, table) for table in range(lattice.tables)], axis=1)
        _, sizes = np.unique(cells, return_counts=True)
        candidates.append((sizes * (sizes - 1)).sum() / n)
    # Sixteen times the vectors would be sixteen times the candidates in fixed cells.
    assert candidates[1] < 2 * candidates[0] < 400


@pytest.mark.parametrize("block", [512, 5])
def test_vector_links_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(embedding_neighbours, "_BLOCK", block)
    random = np.random.default_rng(6)
    centres = random.standard_normal((20, 64))
    vectors = [(c + random.standard_normal(64) * 0.12).tolist() for c in centres for _ in range(8)]
    vectors += [vectors[0], [0.0] * 64, None, [float("nan")] * 64, [None] * 64, [1.0, 2.0], [2.0, 4.0]]
    unit = np.array([v for v in vectors[:161]])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = [(a, b) for a, b in itertools.combinations(range(161), 2) if unit[a] @ unit[b] >= 0.95] + [(165, 166)]
    rows = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = {r.vec_id: (r.n_links, r.component_id) for r in embedding_neighbours.vector_links(rows).collect()}
    expected = smallest_reachable(range(len(vectors)), links)
    assert len(links) > 300
    assert got == {i: (sum(i in link for link in links), expected[i]) for i in range(len(vectors))}
