"""Replayed replenishment, frequent product sets and demand shifts against plain
computations of the same."""

from __future__ import annotations

import datetime as dt
import itertools
import math
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest

from shelfwise.operators import patterns, replenishment
from tests.sources_builder import frame, qty
from tests.test_planning import AS_OF, days_before, sale


def replay(lead, point, daily, demand):
    """One key, one day at a time."""
    up = lambda x: round(x) if abs(x - round(x)) <= 1e-6 else math.ceil(x)
    lead, point = up(lead), up(point)
    target = up(point + 30 * daily)
    stock, coming, served, short, orders, closing = target, [], 0, 0, 0, 0
    for day, wanted in enumerate(demand):
        stock += sum(q for due, q in coming if due == day)
        coming = [(due, q) for due, q in coming if due > day]
        wanted = max(wanted, 0)
        served += min(stock, wanted)
        short += wanted > stock
        stock -= min(stock, wanted)
        missing = target - stock - sum(q for _, q in coming)
        if target - missing <= point:
            coming.append((day + lead + 1, missing))
            orders += 1
        closing += stock
    total = sum(max(d, 0) for d in demand)
    return total, served, served / total if total else None, short, orders, closing / len(demand)


def test_replayed_replenishment_equals_a_daily_loop(spark):
    random = np.random.default_rng(4)
    plans = [("P1", 3.2, 5.0000001, 1.5), ("P2", 0.0, 2.0, 0.4), ("P3", 200.0, 7.5, 2.0), ("P4", 2.0, 1.0, 0.1)]
    demand = {p: random.integers(-1, 4, 90) * random.integers(1, 3) for p, *_ in plans[:3]} | {"P4": np.zeros(90, int)}
    rows = [sale(p, days_before(90 - d), int(x)) for p, xs in demand.items() for d, x in enumerate(xs) if x]
    levels = spark.createDataFrame([(p, "B1", d, lead, r) for p, lead, r, d in plans], "product_code string, branch_code string, daily_demand double, lead_time_days double, reorder_point double")
    got = {r.product_code: tuple(r)[2:] for r in replenishment.replenishment_simulation(levels, frame(spark, "invoices", rows), AS_OF).collect()}
    for product, lead, point, daily in plans:
        assert got[product] == pytest.approx(replay(lead, point, daily, demand[product].tolist()))


def test_frequent_sets_equal_counting_all_subsets(spark):
    random = np.random.default_rng(6)
    rows, baskets = [], defaultdict(set)
    for number in range(60):
        items = {"P1"} | {f"P{i}" for i in random.integers(2, 9, 4)} if number % 3 else {"p1", "P2 "}
        for item in items:
            rows += [sale(item, AS_OF, 1) | {"invoice_number": f"I{number}"}] * 2
        baskets[number] = items
    rows += [sale("P2", AS_OF, -1) | {"invoice_number": f"I{n}"} for n in range(0, 60, 3)]
    rows += [sale(None, AS_OF, 1) | {"invoice_number": "X"}, sale("P1", AS_OF, 1)] * 9
    counts = Counter(s for b in baskets.values() for n in range(1, len(b) + 1) for s in itertools.combinations(sorted(b), n))
    share = lambda *items: Fraction(counts[items], len(baskets))
    expected = {s: (n, float(share(*s) / math.prod(share(i) for i in s))) for s, n in counts.items() if n >= 5 and len(s) > 1}
    got = {tuple(r["items"]): (r.invoices, r.lift) for r in patterns.bought_together(frame(spark, "invoices", rows)).collect()}
    assert got.keys() == expected.keys() and len(got) > 20
    for items, (n, lift) in expected.items():
        assert got[items] == (n, pytest.approx(lift))


def test_no_set_is_on_fewer_invoices_than_asked_for(spark):
    rows = [sale(item, AS_OF, 1) | {"invoice_number": f"I{n}"} for n in range(3) for item in ("P1", "P2")]
    invoices = frame(spark, "invoices", rows)
    assert patterns.bought_together(invoices, 4).count() == 0
    assert [tuple(r) for r in patterns.bought_together(invoices, 3).collect()] == [(["P1", "P2"], 3, 1.0)]


def test_more_invoices_are_gathered_by_more_tasks(spark, monkeypatch):
    tasks = []

    class Growth(patterns.FPGrowth):
        def fit(self, baskets):
            tasks.append(baskets.rdd.getNumPartitions())
            return super().fit(baskets)

    monkeypatch.setattr(patterns, "FPGrowth", Growth)
    monkeypatch.setattr(patterns, "_INVOICES_PER_TASK", 10)
    rows = [sale(item, AS_OF, 1) | {"invoice_number": f"I{n}"} for n in range(95) for item in ("P1", "P2")]
    assert [tuple(r) for r in patterns.bought_together(frame(spark, "invoices", rows)).collect()] == [(["P1", "P2"], 95, 1.0)]
    assert tasks == [10]


def plain_runs(x, first=0):
    """The same splits from means and distances in fractions."""
    n, splits = len(x), []
    for a in range(8, n - 7):
        parts = x[:a], x[a:]
        means = [Fraction(sum(p), len(p)) for p in parts]
        splits.append((sum((v - m) ** 2 for p, m in zip(parts, means, strict=True) for v in p), a, means))
    if splits:
        error, a, (before, after) = min(splits, key=lambda s: s[:2])
        if (before - after) ** 2 > 16 * error / (n - 2) * (Fraction(1, a) + Fraction(1, n - a)):
            return plain_runs(x[:a], first) + plain_runs(x[a:], first + a)
    return [(first, n)]


def test_steady_runs_equal_plain_splits():
    random = np.random.default_rng(8)
    found = set()
    for _ in range(60):
        levels = np.repeat(random.integers(0, 12, 4), 13)
        weeks = [int(x) for x in random.poisson(levels)]
        assert patterns.steady_runs(weeks) == plain_runs(weeks)
        found.add(len(plain_runs(weeks)))
    assert patterns.steady_runs([3] * 52) == [(0, 52)] and len(found) > 2


def test_level_shifts_of_a_product(spark):
    """Ten a week for half a year, then four; another product sold once."""
    rows = [sale("P1", days_before(364 - 7 * w), 10 if w < 26 else 4) for w in range(52)]
    rows += [sale("P2", days_before(1), 5.2), sale("P1", days_before(365), 999), sale("P1", AS_OF, 999)]
    got = sorted(tuple(r) for r in patterns.demand_level_shifts(frame(spark, "invoices", rows), AS_OF).collect())
    start = AS_OF - dt.timedelta(days=364)
    assert got == [
        ("P1", "B1", start, 26, 10.0), ("P1", "B1", start + dt.timedelta(days=182), 26, 4.0), ("P2", "B1", start, 52, 0.1),
    ]
    assert qty(5.2) / 52 == qty(0.1)
