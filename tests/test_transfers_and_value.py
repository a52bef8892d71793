"""Hand-computed cases of branch rebalancing, late transfers, stock
valuation, purchase price change, purchase order intervals, open purchase
aging and the stock age profile, and the jobs against their DuckDB
statements."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from shelfwise.plans import mart_reports as mr
from tests.sources_builder import day, qty, ts

AS_OF = dt.date(2024, 3, 10)  # the 60-day window is 2024-01-10 .. 2024-03-09


def snap(product, branch, available, kind="branch"):
    return {"product": product, "branch": branch, "site_kind": kind, "available_spot": qty(available)}


def sale(product, branch, quantity, on="2024-02-01", line=0):
    return {
        "product_code": product, "branch_code": branch, "invoice_date": day(on),
        "quantity_invoiced": qty(quantity), "line_id": line, "source_system": "A", "loaded_at": ts("2024-03-09 00:00"),
    }


def line(id_, product_id, price, state="purchase", on="2024-01-01 10:00"):
    return {
        "id": id_, "order_id": id_, "order_name": f"PO{id_}", "order_state": state,
        "date_order": ts(on) if on else None, "product_id": product_id, "product_qty": qty(1),
        "price_unit": qty(price) if price is not None else None,
    }


def test_stock_valuation_of_rows(spark):
    rows = spark.createDataFrame(
        [
            ("B1", "P1", "Tools", 10.0, dt.datetime(2024, 3, 1)),
            ("B1", "P2", "Tools", 4.0, None),                     # never sold: dead
            ("B1", "P3", "Tools", 2.0, dt.datetime(2023, 1, 1)),  # no cost known
            ("B1", "P4", "Tools", -3.0, None),                    # negative stock is not valued
            ("B2", "P1", "Tools", 0.0, None),
        ],
        "branch_code string, product_code string, product_category string, "
        "physical_stock_quantity double, last_sale_order_date timestamp_ntz",
    )
    costs = spark.createDataFrame([("P1", 2.5), ("P2", 0.125)], "product_code string, unit_cost double").selectExpr(
        "product_code", "CAST(unit_cost AS DECIMAL(18,4)) AS unit_cost"
    )
    got = {r.branch_code: r.asDict() for r in mr.stock_valuation_of(rows, costs, AS_OF).collect()}
    assert got["B1"] == {
        "branch_code": "B1", "product_category": "Tools", "products": 4, "stocked_products": 3,
        "unvalued_products": 1, "stock_value": 25.5, "dead_stock_value": 0.5, "dead_stock_share": 0.5 / 25.5,
    }
    assert got["B2"]["stock_value"] == 0.0 and got["B2"]["dead_stock_share"] is None


def test_turnover_counts_repeated_keys_once(spark):
    stock = spark.createDataFrame(
        [("P1", "B1", 6.0), ("P1", "B1", 4.0), ("P2", "B1", 5.0), ("M1", "B1", 9.0), ("P3", "B1", 9.0)],
        "product string, branch string, physical double",
    ).withColumn("physical", F.col("physical").cast("decimal(18,4)"))
    days = [("P1", 1, 20.0), ("P1", 90, 12.0), ("P1", 91, 50.0), ("P1", 0, 50.0), ("P2", 5, -2.0)]
    invoices = spark.createDataFrame(
        [(p, "B1", AS_OF - dt.timedelta(days=ago), q) for p, ago, q in days],
        "product_code string, branch_code string, invoice_date date, quantity_invoiced double",
    ).withColumn("quantity_invoiced", F.col("quantity_invoiced").cast("decimal(18,4)"))
    master = spark.createDataFrame(
        [("P1", "Tools"), ("P1", "Tools"), ("P1", None), ("P2", "Tools"), ("P3", None)],
        "default_code string, product_category string",
    )
    got = mr.inventory_turnover_of(stock, invoices, mr.product_categories(master), AS_OF).collect()
    assert [tuple(r) for r in got] == [("B1", "Tools", 2, 15.0, 30.0, 2.0, 45.0)]


def move(id_, on, quantity, dest=201, source=8, state="done"):
    return {
        "id": id_, "product_id": 1, "location_id": source, "location_dest_id": dest, "date": ts(on),
        "qty_done": qty(quantity), "state": state,
    }
