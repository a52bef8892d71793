"""Exact duplicates, ranked search and vector codes against plain computations,
on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shelfwise.llm import exact_duplicates, ranked_search, vector_codes


@pytest.mark.parametrize("gaps", [[], [0], [0, 0, 7], [2**53, 0, 1], list(range(500))])
def test_golomb_codes_round_trip(gaps):
    gaps = np.array(gaps, np.int64)
    k, coded = exact_duplicates.golomb_coded(gaps)
    assert exact_duplicates.golomb_decoded(k, coded, len(gaps)).tolist() == gaps.tolist()


def test_copies_are_grouped_by_their_bytes(spark):
    texts = ["a", "A", "a ", "a", None, "", "x" * 3_000_000, "é", "é", "x" * 3_000_000, "lone"] + ["hot"] * 300
    rows = [(i, t, 1, "x") for i, t in enumerate(texts)] + [(3, "a", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, hash int, owner string").repartition(7)
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[text or ""].append(i)
    expected = Counter(
        (i, max(same), len(same), i == max(same), hashlib.sha256(text.encode()).hexdigest())
        for text, same in groups.items() for i in same
    )
    assert Counter(tuple(r) for r in exact_duplicates.exact_duplicates(docs).collect()) == expected
    assert exact_duplicates.exact_duplicates(docs.limit(0)).count() == 0


def ranked(documents, items, k):
    """Every document scored for every item."""
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = lambda text: re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    counts = [(i, Counter(term.findall(lower(text)))) for i, text in documents]
    n_docs, n_terms = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    df = Counter(t for _, c in counts for t in c)
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 50 + 50 * c.total() * n_docs // n_terms
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
            score = sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(term.findall(lower(text))) if c[t])
            if score > 0 and i is not None:
                scores.append((-score, i))
        yield from ((item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1))


@pytest.mark.parametrize("items_at_once", [1000, 2])
def test_search_finds_the_best_documents(spark, monkeypatch, items_at_once):
    monkeypatch.setattr(ranked_search, "_ITEMS", items_at_once)
    random = np.random.default_rng(3)
    words = [f"w{i}" for i in range(60)] + ["Ünï", "ſ", "K", "x-y", "9"]
    text = lambda n: " ".join(random.choice(words, n, p=np.arange(len(words), 0, -1) / (len(words) * (len(words) + 1) / 2)))
    documents = [(i, text(random.integers(1, 60))) for i in range(700)]
    documents += [(1000 + i, "w59 w58") for i in range(9)] + [(2000, None), (2001, ""), (None, "w59"), (5, "w1 w2"), (3000, "w3 " * 50_000)]
    items = [(1, "w59 w58 w58"), (2, text(30)), (3, None), (4, "nowhere"), (5, "W3, ünï K k"), (6, "")]
    docs = spark.createDataFrame([(*d, 0) for d in documents], "doc_id long, text string, n int").repartition(3)
    found = ranked_search.ranked_documents(docs, spark.createDataFrame(items, "item_id long, text string"), 7)
    assert sorted(tuple(r) for r in found.collect()) == sorted(ranked(documents, items, 7))
    assert ranked_search.ranked_documents(docs.limit(0), spark.createDataFrame(items, "item_id long, text string")).count() == 0
    assert ranked_search.ranked_documents(docs, spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_balls_are_left_out_once_enough_is_found():
    """One query, and documents in two far groups: the other group is never scored."""
    values = np.full(2000, 10**6)
    columns = np.repeat([0, 1], 1000)
    tree = ranked_search.BallTree(np.arange(1, 2001), columns, values, 2)
    opened = []
    tree._entries = lambda rows, entries=tree._entries: (opened.append(len(rows)), entries(rows))[1]
    best = []
    tree.search(np.array([5, 0]), best, np.arange(2000), 3)
    assert {s for s, _ in best} == {5 * 10**6} and sum(opened) <= 1000


def plain_codes(rows):
    """The same codes by comparing every part with every entry."""
    kept = sorted((i, np.floor(np.array(v, float) * 1024).astype(int), label) for i, v, label in rows if v and all(x is not None and math.isfinite(x) for x in v))
    ids, vectors = [r[0] for r in kept], np.stack([r[1] for r in kept])
    parts = np.split(vectors, 4, axis=1)
    books = [part[:256].copy() for part in parts]
    nearest = lambda part, book: ((part[:, None] - book) ** 2).sum(axis=2).argmin(axis=1)
    for _ in range(4):
        for part, book in zip(parts, books, strict=True):
            entry = nearest(part, book)
            for e in set(entry):
                book[e] = part[entry == e].sum(axis=0) // (entry == e).sum()
    entries = [nearest(part, book) for part, book in zip(parts, books, strict=True)]
    error = sum(((part - book[e]) ** 2).sum(axis=1) for part, book, e in zip(parts, books, entries, strict=True))
    labels = defaultdict(int)
    for (_, _, label), e in zip(kept, error, strict=True):
        labels[label] += int(e)
    checksum = hashlib.sha256(",".join(str(x) for book in books for x in book.ravel()).encode()).hexdigest()
    for n, i in enumerate(ids):
        yield i, "".join(f"{e[n]:02x}" for e in entries), int(error[n]), labels[kept[n][2]], checksum


@pytest.mark.parametrize("spread", [0.02, 0.5])
def test_codes_equal_plain_k_means(spark, spread):
    random = np.random.default_rng(1)
    centres = random.normal(size=(12, 16))
    vectors = centres[random.integers(0, 12, 3000)] + spread * random.normal(size=(3000, 16))
    vectors[500:900] = vectors[500]
    rows = [(i, v.tolist(), None if i % 7 == 0 else i % 3) for i, v in enumerate(vectors.astype(np.float32).astype(float))]
    odd = [(5000, None, 1), (-1, [math.nan] * 16, 1), (-2, [None] + [0.0] * 15, 1), (5001, [math.inf] * 16, None)]
    schema = "vec_id long, embedding array<float>, label int"
    got = vector_codes.vector_codes(spark.createDataFrame(rows + odd, schema).repartition(3))
    assert sorted(tuple(r) for r in got.collect()) == sorted(plain_codes(rows + odd))


def test_few_or_no_vectors_have_codes(spark):
    schema = "vec_id long, embedding array<float>, label int"
    rows = [(i, [float(i % 2)] * 8, None) for i in range(5)]
    got = vector_codes.vector_codes(spark.createDataFrame(rows, schema))
    assert sorted(tuple(r) for r in got.collect()) == sorted(plain_codes(rows))
    assert vector_codes.vector_codes(spark.createDataFrame([], schema)).count() == 0


def test_cover_trees_cover_and_separate():
    points = np.random.default_rng(2).integers(-1000, 1000, (800, 4)).astype(float)
    order, nodes = vector_codes.cover_tree(points)
    assert sorted(order) == list(range(800))
    points = points[order]
    for begin, end, centre, radius, first, last in nodes:
        mine = points[int(begin) : int(end)]
        assert np.sqrt(((mine - points[int(centre)]) ** 2).sum(axis=1)).max() == pytest.approx(radius)
        children = nodes[int(first) : int(last)]
        if len(children):
            assert children[0][0] == begin and children[-1][1] == end and (children[:, 3] <= radius / 1.3 + 1e-9).all()
            centres = points[children[:, 2].astype(int)]
            apart = np.sqrt(((centres[:, None] - centres) ** 2).sum(axis=2)) + 1e9 * np.eye(len(centres))
            assert apart.min() > radius / 1.3
