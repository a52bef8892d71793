"""Approximate summaries, sampling, allocation, FIFO age, smoothing,
forecasting and clustering, each checked against an exact or brute-force
computation over the test tables."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pandas as pd
import pytest

from shelfwise.operators import approx
from shelfwise.plans import analysis_jobs as aj
from tests.conftest import data_dir, duck, rows_of_spark

TABLES = ["odd", "sf0.01"]


@pytest.mark.parametrize("tables", TABLES)
def test_distinct_products_within_five_percent(spark, tables):
    root = data_dir(tables)
    exact = dict(
        duck(root).execute("SELECT branch_code, COUNT(DISTINCT product_code) FROM invoices GROUP BY 1").fetchall()
    )
    got = {r[0]: r[1] for r in aj.approx_distinct_products_per_branch(spark, root).collect()}
    assert got.keys() == exact.keys()
    for branch, n in exact.items():
        assert abs(got[branch] - n) <= 0.05 * n, (branch, got[branch], n)


@pytest.mark.parametrize("tables", TABLES)
def test_quantiles_meet_rank_bounds(spark, tables):
    root = data_dir(tables)
    lines = duck(root).execute("SELECT branch_code, CAST(quantity_invoiced AS DOUBLE) AS q FROM invoices").df()
    result = aj.approx_daily_sales_quantiles(spark, root).toPandas()
    assert len(result) == lines["branch_code"].nunique(dropna=False)
    for _, row in result.iterrows():
        if row["branch_code"] is None:
            values = lines.loc[lines["branch_code"].isna(), "q"]
        else:
            values = lines.loc[lines["branch_code"] == row["branch_code"], "q"]
        n = len(values)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = row[col]
            assert (values < v).sum() <= (q + 0.01) * n
            assert (values <= v).sum() >= (q - 0.01) * n


@pytest.mark.parametrize("tables", TABLES)
def test_top_products_threshold_and_error(spark, tables):
    root = data_dir(tables)
    counts = dict(
        duck(root).execute(
            "SELECT product_code, COUNT(*) FROM invoices WHERE product_code IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    n = sum(counts.values())
    got = {r[0]: r[1] for r in aj.approx_top_products(spark, root).collect()}
    assert {p for p, c in counts.items() if c >= 0.01 * n} <= got.keys()
    assert all(counts[p] >= 0.009 * n for p in got)
    assert all(abs(got[p] - counts[p]) <= 0.001 * n for p in got)
    assert "P000000001" in got


@pytest.mark.parametrize("tables", TABLES)
def test_cycle_count_sample_is_repeatable_and_sized(spark, tables):
    root = data_dir(tables)
    quants = spark.read.parquet(f"{root}/stock_quants.parquet")
    first = aj.cycle_count_sample(spark, root, seed=11)
    again = approx.cycle_count_sample(quants.repartition(7), seed=11)
    rows = sorted(rows_of_spark(first))
    assert rows == sorted(rows_of_spark(again))
    ids = [r[0] for r in rows]
    assert len(ids) == len(set(ids))
    source = {r[0]: r for r in rows_of_spark(quants.selectExpr("id", "product_id", "location_id", "cast(quantity as double)"))}
    assert all(source[r[0]] == r for r in rows)
    n, f = quants.count(), 0.02
    assert abs(len(rows) - n * f) <= 4 * math.sqrt(n * f * (1 - f))
    assert sorted(rows_of_spark(aj.cycle_count_sample(spark, root, seed=12))) != rows


def _fifo_brute_force(root: str, as_of: dt.date) -> set[tuple]:
    con = duck(root)
    on_hand = con.execute(
        "SELECT product, branch, SUM(physical) FROM stock_snapshots WHERE branch IS NOT NULL "
        "GROUP BY 1, 2 HAVING SUM(physical) > 0"
    ).fetchall()
    receipts = con.execute(
        """SELECT p.default_code, b.code, m.id, m.date, m.qty_done FROM stock_moves m
           LEFT JOIN erp_products p ON p.system = 'B' AND p.id = m.product_id
           LEFT JOIN erp_locations l ON l.system = 'B' AND l.id = m.location_dest_id
           LEFT JOIN erp_branches b ON b.system = 'B' AND b.id = l.branch_id
           WHERE m.state = 'done' AND m.location_id = 8"""
    ).fetchall()
    by_key: dict = {}
    for product, branch, rid, date, qty in receipts:
        by_key.setdefault((product, branch), []).append((date, rid, qty))
    out = set()
    for product, branch, need in on_hand:
        rows = sorted(by_key.get((product, branch), []), key=lambda r: (r[0], r[1]), reverse=True)
        total, oldest, covered = Decimal(0), None, False
        for date, _, qty in rows:
            total += qty
            if total >= need:
                oldest, covered = date, True
                break
        if not covered and rows:
            oldest = min(r[0] for r in rows)
        age = (as_of - oldest.date()).days if oldest else None
        out.add((product, branch, round(float(need), 6), oldest.isoformat(sep=" ") if oldest else None, age, covered))
    return out


@pytest.mark.parametrize("tables", TABLES)
def test_fifo_stock_age_matches_brute_force(spark, tables):
    root = data_dir(tables)
    as_of = dt.date(2025, 9, 1)
    got = set(rows_of_spark(aj.fifo_stock_age(spark, root, as_of=as_of)))
    assert got == _fifo_brute_force(root, as_of)


def test_exponential_smoothing_matches_recursion(spark):
    root = data_dir("odd")
    as_of, alpha = dt.date(2025, 9, 1), 0.3
    daily = duck(root).execute(
        f"SELECT product_code, branch_code, invoice_date, CAST(SUM(quantity_invoiced) AS DOUBLE) FROM invoices "
        f"WHERE invoice_date IS NOT NULL AND invoice_date < DATE '{as_of}' GROUP BY 1, 2, 3"
    ).fetchall()
    series: dict = {}
    for p, b, d, x in daily:
        series.setdefault((p, b), {})[d] = x
    expected = {}
    for key, days in series.items():
        d, end = min(days), as_of - dt.timedelta(days=1)
        level, n = days[d], 1
        while d < end:
            d += dt.timedelta(days=1)
            level = alpha * days.get(d, 0.0) + (1 - alpha) * level
            n += 1
        expected[key] = (n, level)
    got = {(r[0], r[1]): (r[2], r[3]) for r in aj.exponential_smoothing_demand(spark, root, as_of=as_of).collect()}
    assert got.keys() == expected.keys()
    for key, (n, level) in expected.items():
        assert got[key][0] == n
        assert got[key][1] == pytest.approx(level, rel=1e-9, abs=1e-9)


@pytest.mark.parametrize("as_of", [dt.date(2025, 6, 1), dt.date(2025, 9, 1)])
def test_demand_forecast_beats_naive_on_held_out_weeks(spark, as_of):
    """Forecast four weeks from a past date and score each key's 28-day
    total against what was invoiced then.  Squared error is the measure a
    mean forecast targets (for intermittent demand absolute error favours
    forecasting zero); the forecast must beat zero and the recent means."""
    root = data_dir("sf0.01")
    fc = aj.demand_forecast(spark, root, as_of=as_of).toPandas()
    assert len(fc) == 28 * fc[["product_code", "branch_code"]].drop_duplicates().shape[0]
    assert (fc["forecast_quantity"] >= 0).all()
    con = duck(root)

    def totals(start: str, end: str, name: str, scale: float = 1.0) -> pd.DataFrame:
        return con.execute(
            f"""SELECT product_code, branch_code, CAST(SUM(quantity_invoiced) AS DOUBLE) * {scale} AS {name}
                FROM invoices WHERE invoice_date >= {start} AND invoice_date < {end}
                  AND product_code IS NOT NULL AND branch_code IS NOT NULL GROUP BY 1, 2"""
        ).df()

    day = f"DATE '{as_of}'"
    keys = ["product_code", "branch_code"]
    scored = (
        fc.groupby(keys, as_index=False)["forecast_quantity"].sum()
        .merge(totals(day, f"{day} + 28", "actual"), how="outer", on=keys)
        .merge(totals(f"{day} - 28", day, "mean28"), how="left", on=keys)
        .merge(totals(f"{day} - 90", day, "mean90", 28 / 90), how="left", on=keys)
        .fillna(0.0)
    )

    def mse(col):
        return ((scored[col] - scored["actual"]) ** 2).mean()

    assert mse("forecast_quantity") < ((scored["actual"]) ** 2).mean()
    assert mse("forecast_quantity") < mse("mean28")
    assert mse("forecast_quantity") < mse("mean90")


def test_slow_mover_clusters_are_named_by_rate(spark):
    root = data_dir("sf0.01")
    first = aj.slow_mover_clusters(spark, root).toPandas()
    again = aj.slow_mover_clusters(spark, root).toPandas()
    key = ["product_code", "branch_code"]
    assert not first.duplicated(key).any()
    merged = first.merge(again, on=key)
    assert (merged["movement_class_x"] == merged["movement_class_y"]).all()
    means = first.groupby("movement_class")["rate_60"].mean()
    order = [c for c in ("fast", "steady", "slow", "dormant") if c in means.index]
    assert list(means.loc[order]) == sorted(means.loc[order], reverse=True)
