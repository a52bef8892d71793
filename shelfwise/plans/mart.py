"""The per product and branch stock report.

``stock_position`` attaches every measure to each report key,
``stock_position_filled`` zero-fills the quantities and rates, and
``inventory_mart`` keeps categorised rows, adds lead times, labels and days
of cover, and numbers the rows.  The same functions with
``Rules.corrected()`` give the corrected report.

Plan shape: every measure is aggregated by the key ``(product_code,
branch_code)`` before it is joined, so the joins meet inputs that are
already hash-partitioned on the key.  Invoices, quants and moves, the largest
sources, are scanned and aggregated once each.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import K, midnight
from shelfwise.operators.attributes import product_attributes
from shelfwise.operators.demand import invoice_summary
from shelfwise.operators.metrics import days_of_cover, lead_times, report_row_number, sale_condition, stock_condition
from shelfwise.operators.recency import (
    last_order_receipt,
    last_transfer_date,
    latest_move_dates,
    latest_of,
    transfer_arrivals,
)
from shelfwise.operators.stock import (
    located_quants,
    open_purchase_quantity,
    quant_positions,
    stock_on_hand,
    stock_on_hand_merged,
)
from shelfwise.rules import Rules
from shelfwise.sources.readers import Sources

QUANTITIES = ["sales_stock", "physical_stock", "transit_quantity", "staging_quantity", "purchase_quantity_po"]


def rate_columns(rules: Rules) -> list[str]:
    return [f"avg_day_{n}" for n in rules.windows]


def position_columns(rules: Rules) -> list[str]:
    return [
        *K,
        *QUANTITIES,
        *rate_columns(rules),
        "product_category",
        "sub_category",
        "product_name",
        "last_po_date",
        "last_so_date",
        "last_to_date",
    ]


def keyed_measures(src: Sources, as_of: dt.date, rules: Rules, on_hand: DataFrame) -> DataFrame:
    """The report keys with the measures that have one row per key: sales
    rates, the latest invoice date, and transit and staging stock.

    The summaries of invoices and quants are stacked with the keys of the stock
    views and open orders and grouped once, so that each summary is used, and
    its source scanned, a single time.  Keys are those of
    ``product_branch_keys``.
    """
    summary = invoice_summary(src.invoices, as_of, rules.windows).withColumnRenamed("last_so_date", "last_invoice")
    located = located_quants(src.stock_quants, src.erp_locations, src.erp_products, src.erp_branches)
    staged = (F.col("staging_quants") > 0) & F.col("product_code").startswith(rules.prefix)
    quants = quant_positions(located, rules.staging_internal_only).withColumn("is_key", (F.col("transit_quants") > 0) | staged)
    is_key = F.lit(True).alias("is_key")
    parts = [
        summary.select("*", is_key, F.lit(True).alias("invoiced")),
        quants.select(*K, "is_key", "transit_quantity", "staging_quantity"),
        on_hand.select(*K, is_key),
        src.open_po.select(*K, is_key),
    ]
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    # One row per key holds each measure, so its maximum is the measure.
    measures = [*rate_columns(rules), "last_invoice", "invoiced", "transit_quantity", "staging_quantity"]
    keys = stacked.groupBy(*K).agg(F.max("is_key").alias("is_key"), *[F.max(c).alias(c) for c in measures]).where("is_key")
    # A key with a NULL code has no measures, as if each had been joined to it.
    coded = F.col("product_code").isNotNull() & F.col("branch_code").isNotNull()
    return keys.select(*K, *[F.when(coded, F.col(c)).alias(c) for c in measures])


def stock_position(src: Sources, as_of: dt.date, rules: Rules = Rules()) -> DataFrame:
    """Every measure on the report keys, before zero fill.

    NULL codes never match in the joins, and a key matching several rows
    of an input gets one row per combination, as the standard rules require.
    """
    on_hand = (stock_on_hand_merged if rules.merge_snapshots else stock_on_hand)(src.stock_snapshots)
    order_receipts = last_order_receipt(
        src.purchase_lines,
        src.pickings,
        src.erp_products,
        src.erp_branches,
        shift_hours=rules.receipt_shift_hours,
        prefix=rules.prefix,
    ).select(*K, F.lit(True).alias("ordered"), midnight("last_po_date").alias("order_receipt"))
    moves = latest_move_dates(
        src.stock_moves,
        src.erp_products,
        src.erp_locations,
        src.erp_branches,
        rules.vendor_location,
        rules.customer_location,
        rules.prefix,
    )
    arrivals = transfer_arrivals(src.transfer_lines, src.erp_products, src.erp_branches)
    joined = keyed_measures(src, as_of, rules, on_hand)
    for measure in (
        on_hand,
        open_purchase_quantity(src.open_po),
        order_receipts,
        moves,
        last_transfer_date(arrivals, rules.transfer_statuses),
    ):
        joined = joined.join(measure, K, "left")
    purchases = [(F.col("ordered"), F.col("order_receipt")), (F.col("received"), F.col("move_receipt"))]
    sales = [(F.col("invoiced"), midnight("last_invoice")), (F.col("issued"), F.col("move_issue"))]
    return (
        joined.join(product_attributes(src.product_master), "product_code", "left")
        .withColumns({
            "last_po_date": latest_of(purchases, rules.null_date_wins),
            "last_so_date": latest_of(sales, rules.null_date_wins),
        })
        .select(*position_columns(rules))
    )


def fill_missing_measures(position: DataFrame, rules: Rules = Rules()) -> DataFrame:
    """Set missing quantities and sales rates to 0; dates and text stay NULL."""
    zero = F.lit(0.0)
    return position.withColumns({c: F.coalesce(F.col(c), zero) for c in QUANTITIES + rate_columns(rules)})


def stock_position_filled(src: Sources, as_of: dt.date, rules: Rules = Rules()) -> DataFrame:
    return fill_missing_measures(stock_position(src, as_of, rules), rules)


def report_rows(src: Sources, as_of: dt.date, rules: Rules = Rules()) -> DataFrame:
    """Filled position of categorised keys with lead times, labels and cover,
    in the report's column names, before numbering."""
    filled = stock_position_filled(src, as_of, rules).where(F.col("product_category").isNotNull())
    w = rules.rate_window
    derived = days_of_cover(
        sale_condition(stock_condition(lead_times(filled, rules.elapsed_lead_time)), w), w, rules.overflow
    )
    return derived.select(
        F.col("branch_code").cast("string"),
        F.col("product_code").cast("string"),
        F.col("product_name").cast("string"),
        F.col("product_category").cast("string"),
        F.col("sub_category").cast("string").alias("product_sub_category"),
        F.col("physical_stock").alias("physical_stock_quantity"),
        F.col("sales_stock").alias("sale_stock_quantity"),
        "staging_quantity",
        F.col("transit_quantity").alias("in_transit_quantity"),
        F.col("purchase_quantity_po").alias("purhase_order_quantity"),
        *[F.col(f"avg_day_{n}").alias(f"average_sale_{n}day_quantity") for n in rules.windows],
        F.col("last_po_date").alias("last_purchase_order_date"),
        F.col("last_so_date").alias("last_sale_order_date"),
        F.col("last_to_date").alias("last_transfer_order_date"),
        "lead_time_so_po_in_day",
        "lead_time_po_so_in_day",
        "stock_condition",
        "sale_condition",
        "day_of_inventory",
        "day_of_supply",
        "day_of_supply_with_overflow",
    )


def inventory_mart(src: Sources, as_of: dt.date, rules: Rules = Rules()) -> DataFrame:
    """The whole report, numbered 1..n by branch, product and then every
    other column, NULLs last."""
    rows = report_rows(src, as_of, rules)
    return report_row_number(rows, tie_break=rows.columns)
