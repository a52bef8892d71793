"""Hand-computed cases of the report's rules, on small tables built here.

The report date is 2024-03-10.  Unless a case says otherwise it uses one
key, product P1 at branch B1, with a category."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest

from shelfwise.operators import demand, metrics, recency, stock
from shelfwise.plans import mart
from shelfwise.rules import Rules
from tests.sources_builder import day, frame, qty, sources, ts

AS_OF = dt.date(2024, 3, 10)

BRANCHES = [
    {"system": "A", "id": 1, "code": "B1"},
    {"system": "A", "id": 2, "code": None},
    {"system": "B", "id": 101, "code": "BX"},
    {"system": "B", "id": 102, "code": "BY"},
]
PRODUCTS = [
    {"system": "A", "id": 1, "default_code": "P1"},
    {"system": "A", "id": 2, "default_code": "M1"},
    {"system": "A", "id": 3, "default_code": "M2"},
    {"system": "B", "id": 1, "default_code": "P2"},
]
MASTER = [
    {"default_code": "P1", "product_name": '"Lamp" 4"', "product_category": "Tools", "sub_category": "Light"},
    {"default_code": "P2", "product_category": "Tools"},
    {"default_code": "M2", "product_category": "Misc"},
]


def loc(id_, usage="internal", branch_id=1, **flags):
    return {"system": "A", "id": id_, "branch_id": branch_id, "usage": usage, **flags}


def sales(rows):
    return [
        {"line_id": i, "source_system": "erp_a", "product_code": "P1", "branch_code": "B1",
         "invoice_date": day(d), "quantity_invoiced": qty(q), "loaded_at": ts(d + " 12:00:00")}
        for i, (d, q) in enumerate(rows)
    ]


SALES_ACROSS_WINDOWS = [("2024-03-10", 1000), ("2024-03-09", 7), ("2024-03-03", 14), ("2024-03-02", 21), ("2024-01-10", 18),
       ("2023-09-12", 120), ("2023-09-11", 500)]


def rates(spark, rows):
    r = demand.sales_velocity(frame(spark, "invoices", sales(rows)), AS_OF).collect()
    return r[0] if r else None


def test_trailing_rates(spark):
    r = rates(spark, SALES_ACROSS_WINDOWS)
    assert [r[f"avg_day_{n}"] for n in (7, 14, 30, 60, 90)] == pytest.approx([3, 3, 1.4, 1, 2 / 3])
    assert r["avg_day_180"] == pytest.approx(1.0)


def cover_row(spark, invoice_rows, physical=30, sellable=12):
    snap = [{"product": "P1", "branch": "B1", "site_kind": "branch", "available_spot": qty(sellable),
             "physical": qty(physical)}]
    src = sources(spark, stock_snapshots=snap, invoices=sales(invoice_rows), erp_branches=BRANCHES,
                  erp_products=PRODUCTS, product_master=MASTER)
    rows = mart.report_rows(src, AS_OF).collect()
    assert len(rows) == 1
    return rows[0]


def test_cover_at_positive_rate(spark):
    r = cover_row(spark, SALES_ACROSS_WINDOWS)
    assert (r.day_of_inventory, r.day_of_supply, r.day_of_supply_with_overflow) == pytest.approx((30, 12, 12))
    assert r.sale_condition == "sales"


def test_no_sales_gives_sentinel(spark):
    r = cover_row(spark, [])
    assert r.average_sale_60day_quantity == 0.0
    assert (r.day_of_inventory, r.day_of_supply, r.day_of_supply_with_overflow) == (None, None, 9999999.0)
    assert r.sale_condition == "no sales"


def test_net_returns_give_negative_cover(spark):
    r = cover_row(spark, [("2024-03-01", -60)])
    assert r.average_sale_60day_quantity == -1.0
    assert (r.day_of_inventory, r.day_of_supply, r.day_of_supply_with_overflow) == (-30.0, -12.0, -12.0)
    assert r.sale_condition == "no sales"


def test_cancelling_returns_give_exact_zero(spark):
    r = cover_row(spark, [("2024-03-01", 1), ("2024-03-02", 2), ("2024-03-03", 7), ("2024-03-04", -10)])
    assert r.average_sale_60day_quantity == 0.0
    assert r.day_of_supply_with_overflow == 9999999.0 and r.sale_condition == "no sales"


def located(spark, locations, quants):
    return stock.located_quants(
        frame(spark, "stock_quants", quants), frame(spark, "erp_locations", locations),
        frame(spark, "erp_products", PRODUCTS), frame(spark, "erp_branches", BRANCHES),
    )


def test_staging_precedence(spark):
    locations = [
        loc(10, usage="transit", is_staging_qc=True),
        loc(11, usage="transit", is_staging_adjustment=True),
        loc(12, usage="internal", is_staging_adjustment=True),
    ]
    quants = [{"id": i, "product_id": 1, "location_id": l, "quantity": qty(q)}
              for i, (l, q) in enumerate([(10, 5), (11, 7), (12, 11)])]
    lq = located(spark, locations, quants)
    assert stock.staging_stock(lq).collect()[0].staging_quantity == 16.0
    assert stock.staging_stock(lq, internal_only=True).collect()[0].staging_quantity == 11.0


def test_transit_flags_null_is_not_true(spark):
    locations = [loc(20, is_transit_so=True), loc(21, is_transit_to=True),
                 loc(22, is_transit_so=True, is_transit_to=True), loc(23)]
    quants = [{"id": i, "product_id": 1, "location_id": l, "quantity": qty(q)}
              for i, (l, q) in enumerate([(20, 3), (21, 4), (22, 2), (23, 100)])]
    assert stock.in_transit_stock(located(spark, locations, quants)).collect()[0].transit_quantity == 9.0


@pytest.mark.parametrize("late, expected", [("17:00", "2024-03-02 00:00:00"), ("16:59", "2024-03-01 00:00:00")])
def test_receipt_shift_crosses_midnight(spark, late, expected):
    lines = [{"id": 1, "order_id": 7, "order_name": "PO7", "order_state": "purchase", "product_id": 1,
              "branch_id": 1, "product_qty": qty(5)}]
    picks = [
        {"id": 1, "name": "IN/1", "origin": "PO7", "picking_type": "incoming", "state": "done",
         "date_done": ts("2024-02-01 09:00:00")},
        {"id": 2, "name": "IN/2", "origin": "PO7", "picking_type": "incoming", "state": "done",
         "date_done": ts(f"2024-03-01 {late}:00")},
        {"id": 3, "name": "IN/3", "origin": "PO7", "picking_type": "incoming", "state": "assigned",
         "date_done": None},
    ]
    a = recency.last_order_receipt(frame(spark, "purchase_lines", lines), frame(spark, "pickings", picks),
                                   frame(spark, "erp_products", PRODUCTS), frame(spark, "erp_branches", BRANCHES))
    empty = a.limit(0)
    merged = recency.last_purchase_date(a, empty).collect()
    assert str(merged[0].last_po_date) == expected


def test_missing_receipt_beats_system_b(spark):
    a = spark.createDataFrame([("P1", "B1", None)], "product_code string, branch_code string, last_po_date timestamp_ntz")
    b = spark.createDataFrame([("P1", "B1", ts("2024-02-20 10:00:00"))],
                              "product_code string, branch_code string, last_po_date timestamp_ntz")
    assert recency.last_purchase_date(a, b).collect()[0].last_po_date is None
    latest = recency.last_purchase_date(a, b, null_wins=False).collect()[0].last_po_date
    assert latest == ts("2024-02-20 10:00:00")


def transfer_frames(spark):
    lines = [
        {"id": 1, "transfer_order_id": 1, "status": "shipped", "eta": ts("2024-03-05 00:00:00"),
         "destination_branch_id": 1, "product_id": 1, "quantity": qty(1)},
        {"id": 2, "transfer_order_id": 2, "status": "received", "eta": ts("2024-03-04 00:00:00"),
         "destination_branch_id": 1, "product_id": 1, "quantity": qty(1)},
    ]
    return recency.transfer_arrivals(frame(spark, "transfer_lines", lines), frame(spark, "erp_products", PRODUCTS),
                                     frame(spark, "erp_branches", BRANCHES))


def test_transfer_date_and_stock_condition(spark):
    arrivals = transfer_frames(spark)
    assert recency.last_transfer_date(arrivals).collect()[0].last_to_date is None
    corrected = recency.last_transfer_date(arrivals, recency.ARRIVED_STATUSES).collect()[0].last_to_date
    assert corrected == ts("2024-03-04 00:00:00")
    base = spark.createDataFrame(
        [(ts("2024-02-01 00:00:00"), ts("2024-03-02 00:00:00"), None),
         (ts("2024-02-01 00:00:00"), ts("2024-03-02 00:00:00"), corrected)],
        "last_so_date timestamp_ntz, last_po_date timestamp_ntz, last_to_date timestamp_ntz",
    )
    assert [r.stock_condition for r in metrics.stock_condition(base).collect()] == ["old stock", "new stock"]


def test_lead_times(spark):
    df = spark.createDataFrame(
        [(ts("2024-03-02 00:00:00"), ts("2024-01-30 00:00:00")), (ts("2024-03-02 00:00:00"), None)],
        "last_po_date timestamp_ntz, last_so_date timestamp_ntz",
    )
    got = [(r.lead_time_so_po_in_day, r.lead_time_po_so_in_day) for r in metrics.lead_times(df).collect()]
    assert got == [(-28, "28"), (None, "no po")]
    elapsed = [(r.lead_time_so_po_in_day, r.lead_time_po_so_in_day) for r in metrics.lead_times(df, True).collect()]
    assert elapsed == [(32, "-32"), (None, "no po")]


def full_case(spark, **extra):
    base = dict(erp_branches=BRANCHES, erp_products=PRODUCTS, product_master=MASTER)
    base.update(extra)
    return sources(spark, **base)


def test_keys_in_both_views_repeat(spark):
    snap = [
        {"product": "P1", "branch": "B1", "site_kind": "dc", "available_spot": qty(10), "physical": qty(10)},
        {"product": "P1", "branch": "B1", "site_kind": "branch", "available_spot": qty(4), "physical": qty(4)},
    ]
    locations = [loc(20, is_transit_so=True)]
    quants = [{"id": 1, "product_id": 1, "location_id": 20, "quantity": qty(3)}]
    src = full_case(spark, stock_snapshots=snap, erp_locations=locations, stock_quants=quants)
    rows = mart.inventory_mart(src, AS_OF).collect()
    assert sorted((r.physical_stock_quantity, r.in_transit_quantity) for r in rows) == [(4.0, 3.0), (10.0, 3.0)]
    merged = mart.inventory_mart(src, AS_OF, Rules(merge_snapshots=True)).collect()
    assert [(r.physical_stock_quantity, r.in_transit_quantity) for r in merged] == [(14.0, 3.0)]
    doubled = full_case(spark, stock_snapshots=snap, erp_locations=locations, stock_quants=quants,
                        open_po=[{"product_code": "P1", "branch_code": "B1", "purchase_quantity_po": qty(1)}] * 2)
    assert mart.inventory_mart(doubled, AS_OF).count() == 4


def test_null_branch_row_is_zeros_and_last(spark):
    locations = [loc(20, branch_id=None, is_transit_so=True)]
    quants = [{"id": 1, "product_id": 1, "location_id": 20, "quantity": qty(8)}]
    snap = [{"product": "P1", "branch": "B1", "site_kind": "branch", "available_spot": qty(1), "physical": qty(1)}]
    src = full_case(spark, stock_snapshots=snap, erp_locations=locations, stock_quants=quants)
    rows = sorted(mart.inventory_mart(src, AS_OF).collect(), key=lambda r: r.row_number)
    assert [(r.branch_code, r.row_number) for r in rows] == [("B1", 1), (None, 2)]
    assert rows[1].in_transit_quantity == 0.0 and rows[1].physical_stock_quantity == 0.0


def test_staging_keys_need_the_stocked_prefix(spark):
    locations = [loc(30, is_staging_qc=True)]
    quants = [{"id": 1, "product_id": 2, "location_id": 30, "quantity": qty(2)},
              {"id": 2, "product_id": 3, "location_id": 30, "quantity": qty(6)}]
    snap = [{"product": "M2", "branch": "B1", "site_kind": "branch", "available_spot": qty(1), "physical": qty(1)}]
    src = full_case(spark, stock_snapshots=snap, erp_locations=locations, stock_quants=quants)
    rows = mart.inventory_mart(src, AS_OF).collect()
    assert [(r.product_code, r.staging_quantity) for r in rows] == [("M2", 6.0)]


def test_receipts_add_no_keys_and_numbers_have_no_gaps(spark):
    lines = [{"id": 1, "order_id": 7, "order_name": "PO7", "order_state": "purchase", "product_id": 1,
              "branch_id": 1, "product_qty": qty(5)}]
    snap = [
        {"product": "P1", "branch": "B2", "site_kind": "branch", "available_spot": qty(1), "physical": qty(1)},
        {"product": "P2", "branch": "B1", "site_kind": "branch", "available_spot": qty(1), "physical": qty(1)},
        {"product": "PZ", "branch": "B1", "site_kind": "branch", "available_spot": qty(1), "physical": qty(1)},
    ]
    master = MASTER + [{"default_code": "PN", "product_category": None}]
    inv = sales([("2024-03-01", 1)])
    inv[0]["product_code"] = "PN"
    src = full_case(spark, stock_snapshots=snap, purchase_lines=lines, product_master=master, invoices=inv)
    rows = mart.inventory_mart(src, AS_OF).collect()
    assert sorted((r.row_number, r.branch_code, r.product_code) for r in rows) == [(1, "B1", "P2"), (2, "B2", "P1")]


def test_system_b_moves_credit_opposite_branches(spark):
    locations = [{"system": "B", "id": 201, "branch_id": 101}, {"system": "B", "id": 202, "branch_id": 102}]
    moves = [
        {"id": 1, "product_id": 1, "location_id": 8, "location_dest_id": 201, "date": ts("2024-02-01 00:00:00"),
         "qty_done": qty(1), "state": "done"},
        {"id": 2, "product_id": 1, "location_id": 202, "location_dest_id": 9, "date": ts("2024-02-02 00:00:00"),
         "qty_done": qty(1), "state": "done"},
    ]
    args = (frame(spark, "stock_moves", moves), frame(spark, "erp_products", PRODUCTS),
            frame(spark, "erp_locations", locations), frame(spark, "erp_branches", BRANCHES))
    receipts = [(r.product_code, r.branch_code) for r in recency.last_move_receipt(*args).collect()]
    issues = [(r.product_code, r.branch_code) for r in recency.last_move_issue(*args).collect()]
    assert receipts == [("P2", "BX")] and issues == [("P2", "BY")]


def test_product_names_lose_only_double_quotes(spark):
    from shelfwise.operators.attributes import product_attributes

    names = [r.product_name for r in product_attributes(frame(spark, "product_master", MASTER)).collect()]
    assert names[0] == "Lamp 4" and names[1] is None


def test_report_is_the_same_under_any_partitioning(spark):
    snap = [{"product": f"P{i % 7}", "branch": f"B{i % 3}", "site_kind": "branch", "available_spot": qty(i),
             "physical": qty(i + 1)} for i in range(40)]
    inv = sales([("2024-03-0%d" % (1 + i % 9), i) for i in range(30)])
    master = [{"default_code": f"P{i}", "product_category": "C"} for i in range(7)]
    src = full_case(spark, stock_snapshots=snap, invoices=inv, product_master=master)
    once = sorted(mart.inventory_mart(src, AS_OF).collect())
    shuffled = replace(src, stock_snapshots=src.stock_snapshots.repartition(5),
                       invoices=src.invoices.repartition(3, "line_id"))
    assert sorted(mart.inventory_mart(shuffled, AS_OF).collect()) == once
    assert sorted(r.row_number for r in once) == list(range(1, len(once) + 1))
