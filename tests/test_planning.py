"""Planning jobs on small tables with results worked out by hand, and the
properties that a forecast of past weeks must have."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shelfwise.operators import forecast, quality, replenishment
from shelfwise.plans import mart, report_jobs, warehouse
from shelfwise.sources.readers import Sources
from tests.conftest import data_dir, rows_of_spark
from tests.sources_builder import day, frame, qty, sources, ts

AS_OF = day("2025-06-01")


def sale(product, on, quantity, branch="B1"):
    return {
        "product_code": product, "branch_code": branch, "invoice_date": on, "quantity_invoiced": qty(quantity),
        "line_id": 1, "source_system": "erp_a", "loaded_at": ts("2025-01-01"),
    }


def days_before(n):
    return AS_OF - dt.timedelta(days=n)


def test_new_product_is_forecast_near_its_rate_and_a_rare_one_is_not(spark):
    """One product sells 10 a day since two weeks, another sold once, and the
    table is two years old."""
    rows = [sale("P-NEW", days_before(n), 10) for n in range(1, 15)]
    rows += [sale("P-OLD", days_before(n), 1) for n in range(1, 700, 10)] + [sale("P-RARE", days_before(3), 5)]
    master = frame(spark, "product_master", [{"default_code": c, "product_category": "C"} for c in ("P-NEW", "P-OLD", "P-RARE")])
    got = forecast.demand_forecast(frame(spark, "invoices", rows), master, AS_OF, 7)
    weekly = dict(got.groupBy("product_code").agg(F.sum("forecast_quantity")).collect())
    assert weekly["P-NEW"] == pytest.approx(70, rel=0.05)
    assert weekly["P-OLD"] == pytest.approx(0.7, rel=0.1)
    assert weekly["P-RARE"] == 0


def test_backtest_uses_earlier_rows_only(spark):
    invoices = Sources.read(spark, data_dir("sf0.01"), ("invoices",)).invoices
    as_of, origin = day("2025-10-01"), day("2025-09-10")
    columns = ["origin", "product_code", "branch_code", "forecast"]

    def forecasts(rows):
        tested = forecast.demand_forecast_backtest(rows, as_of, 4).where(F.col("origin") <= F.lit(origin))
        return {tuple(r[:3]): r[3] for r in tested.select(*columns).collect()}

    changed = invoices.withColumn(
        "quantity_invoiced", F.when(F.col("invoice_date") < F.lit(origin), F.col("quantity_invoiced")).otherwise(F.lit(7)).cast("decimal(18,4)")
    )
    removed = invoices.where(F.col("invoice_date") < F.lit(origin))
    assert forecasts(invoices) == forecasts(changed) == forecasts(removed)


def test_backtest_holds_the_sums_of_one_key_at_a_time(spark, capsys):
    """Hash aggregation would hold those of all keys of a task."""
    forecast.demand_forecast_backtest(frame(spark, "invoices", [sale("P1", days_before(9), 1)]), AS_OF).explain()
    wide = [line for line in capsys.readouterr().out.splitlines() if "Aggregate" in line and "struct(invoice_date" in line]
    assert wide and all("SortAggregate" in line for line in wide)


@pytest.mark.parametrize("tables", ["odd", "sf0.001", "sf0.01"])
def test_backtest_rows_and_errors(spark, tables):
    src = Sources.read(spark, data_dir(tables), ("invoices", "product_master"))
    as_of = day("2025-12-31")
    got = forecast.demand_forecast_backtest(src.invoices, as_of).toPandas()
    sold = src.invoices.where("invoice_date is not null").toPandas()
    sold["quantity"] = sold["quantity_invoiced"].astype(float)
    keys = ["product_code", "branch_code"]
    for origin, rows in got.groupby("origin"):
        known = sold[sold["invoice_date"] < origin][keys].drop_duplicates()
        assert len(rows) == len(known) == len(rows[keys].drop_duplicates())
        week = sold[(sold["invoice_date"] >= origin) & (sold["invoice_date"] < origin + dt.timedelta(days=7))]
        week = week.merge(known, on=keys)
        assert rows["actual"].sum() == pytest.approx(week["quantity"].sum())
    assert got["origin"].nunique() == 8 and got["forecast"].notna().all()
    assert (got["forecast"] - got["actual"]).abs().sum() <= (got["baseline"] - got["actual"]).abs().sum()
    # The forecast itself, run at one of the origins, says the same for its first week.
    origin = as_of - dt.timedelta(days=21)
    daily = forecast.demand_forecast(src.invoices, src.product_master, origin, 7)
    weekly = {tuple(r[:2]): r[2] for r in daily.groupBy(*keys).agg(F.sum("forecast_quantity")).collect()}
    tested = got[(got["origin"] == origin) & got["product_code"].notna() & got["branch_code"].notna()]
    assert len(tested) == len(weekly)
    for row in tested.itertuples():
        assert row.forecast == pytest.approx(weekly[row.product_code, row.branch_code], abs=1e-9)


def stock(on, captured, sellable, physical=None, kind="branch", product="P1", branch="B1"):
    return {
        "snapshot_date": day(on), "product": product, "branch": branch, "site_kind": kind, "captured_at": ts(captured),
        "available_spot": None if sellable is None else qty(sellable), "physical": qty(sellable if physical is None else physical),
    }


def test_safety_stock_of_steady_demand_comes_from_lead_times_alone(spark):
    invoices = frame(spark, "invoices", [sale("P1", days_before(n), 2) for n in range(1, 91)])
    orders = [("O1", 4), ("O2", 8), ("O3", -5)]
    lines = [{"id": i, "order_name": o, "branch_id": 1, "date_order": ts("2025-03-10")} for i, (o, _) in enumerate(orders * 2)]
    receipts = [{"id": i, "origin": o, "state": "done", "date_done": ts("2025-03-10") + dt.timedelta(days=n)} for i, (o, n) in enumerate(orders)]
    branches = frame(spark, "erp_branches", [{"system": "A", "id": 1, "code": "B1"}])
    row = replenishment.stock_levels(
        invoices, frame(spark, "purchase_lines", lines), frame(spark, "pickings", receipts), branches, AS_OF, z=1.0
    ).first()
    deviation = (((4 - 4) ** 2 + (8 - 4) ** 2 + (0 - 4) ** 2) / 3) ** 0.5
    assert (row.daily_demand, row.lead_time_days) == (2, 4)
    assert row.safety_stock == pytest.approx(2 * deviation)
    assert row.reorder_point == pytest.approx(8 + 2 * deviation)


def test_a_feed_without_rows_is_stale_and_future_dates_do_not_freshen(spark):
    invoices = [
        sale("P1", days_before(9), 1), sale("P1", days_before(-30), 1), sale("P1", None, 1),
        sale("P1", days_before(2), 1) | {"source_system": "web"},
    ]
    got = quality.source_freshness(sources(spark, invoices=invoices), F.lit(AS_OF))
    found = {(r.table_name, r.feed): tuple(r[2:]) for r in got.collect()}
    assert found["invoices", "erp_a"] == (days_before(9), 9, True, 1, 1)
    assert found["invoices", "web"] == (days_before(2), 2, False, 0, 0)
    assert found["invoices", "legacy"] == found["pickings", "all"] == (None, None, True, 0, 0)
    assert len(found) == 9


@pytest.fixture
def names(spark):
    """Each source of a folder as a view in one of two schemas."""
    given = {}
    for source in warehouse.SourceNames.__dataclass_fields__:
        schema = "feeds" if source in ("invoices", "open_po") else "erp"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {schema}")
        part = {"centre_stock": "WHERE site_kind = 'dc'", "branch_stock": "WHERE site_kind <> 'dc'"}.get(source, "")
        file = "stock_snapshots" if part else source
        given[source] = f"{schema}.{source}"
        spark.sql(f"CREATE OR REPLACE VIEW {given[source]} AS SELECT * FROM parquet.`{data_dir('odd')}/{file}.parquet` {part}")
    return warehouse.SourceNames(**given)


def test_report_from_the_catalog_survives_a_failed_run(spark, names):
    table = "feeds.stored_report"
    stored = lambda: sorted(rows_of_spark(spark.table(table)), key=lambda r: r[-1])
    report = warehouse.catalog_inventory_mart(spark, names, table, day("2025-12-31"))
    expected = report_jobs.build_inventory_mart(spark, data_dir("odd"), day("2025-12-31"))
    assert report.columns == expected.columns
    before = stored()
    assert before == sorted(rows_of_spark(expected), key=lambda r: r[-1])
    wrong = warehouse.SourceNames(**{**vars(names), "open_po": "feeds.no_such_table"})
    with pytest.raises(LookupError, match="feeds.no_such_table"):
        warehouse.catalog_inventory_mart(spark, wrong, table)
    broken = mart.inventory_mart(warehouse.read_catalog(spark, names), AS_OF).withColumn("row_number", F.raise_error(F.lit("lost")).cast("long"))
    with pytest.raises(Exception, match="lost"):
        warehouse.replace_table(broken, table)
    assert stored() == before
    today = warehouse.catalog_inventory_mart(spark, names, table)
    assert stored() != before and today.agg(F.max("average_sale_180day_quantity")).first()[0] == 0
