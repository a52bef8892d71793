"""Recency operators: last purchase receipt, last sale and last transfer
arrival per product and branch, from both ERP systems."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import K, latest_or_missing, midnight
from shelfwise.operators.lookups import (
    SYSTEM_A,
    SYSTEM_B,
    branches_of,
    location_branches,
    products_of,
)


def done_receipts(pickings: DataFrame) -> DataFrame:
    """Latest completion time per picking origin, over done pickings.

    Reducing pickings to one row per origin before they meet the order
    lines keeps the join one-to-one on the picking side.
    """
    return (
        pickings.where(F.col("state") == "done")
        .groupBy("origin")
        .agg(F.max("date_done").alias("date_done"))
    )


def last_order_receipt(
    purchase_lines: DataFrame,
    pickings: DataFrame,
    erp_products: DataFrame,
    erp_branches: DataFrame,
    shift_hours: int = 7,
    prefix: str = "P",
) -> DataFrame:
    """System A: latest done receipt of each key's purchase orders.

    A receipt is a done picking whose ``origin`` equals the order name
    exactly.  Times are shifted by ``shift_hours``.  Lines of products
    without the stocked prefix or without a branch are left out; a key whose
    orders were never received gets NULL.
    """
    lines = (
        purchase_lines.select("order_name", "product_id", "branch_id")
        .join(products_of(erp_products, SYSTEM_A), "product_id", "left")
        .join(branches_of(erp_branches, SYSTEM_A), "branch_id", "left")
        .where(F.col("product_code").startswith(prefix) & F.col("branch_code").isNotNull())
    )
    received = lines.join(
        done_receipts(pickings).withColumnRenamed("origin", "order_name"), "order_name", "left"
    )
    shifted = F.col("date_done") + F.expr(f"INTERVAL {int(shift_hours)} HOURS")
    return received.groupBy(*K).agg(F.max(shifted).alias("last_po_date"))


def _latest_move(
    stock_moves: DataFrame,
    erp_products: DataFrame,
    erp_locations: DataFrame,
    erp_branches: DataFrame,
    where: Column,
    branch_location: str,
    prefix: str,
    out: str,
) -> DataFrame:
    """Latest system B move per key, matching ``where``, credited to the
    branch of the location in column ``branch_location``.

    Moves are first reduced to their latest date per product id and
    location id, so only that summary meets the lookups.
    """
    reduced = (
        stock_moves.where(where)
        .groupBy("product_id", F.col(branch_location).alias("location_id"))
        .agg(F.max("date").alias(out))
    )
    return (
        reduced.join(products_of(erp_products, SYSTEM_B), "product_id", "left")
        .where(F.col("product_code").startswith(prefix))
        .join(location_branches(erp_locations, erp_branches, SYSTEM_B), "location_id", "left")
        .groupBy(*K)
        .agg(F.max(out).alias(out))
    )


def last_move_receipt(
    stock_moves: DataFrame,
    erp_products: DataFrame,
    erp_locations: DataFrame,
    erp_branches: DataFrame,
    vendor_location: int = 8,
    prefix: str = "P",
) -> DataFrame:
    """System B: latest move out of the vendor location, credited to the
    destination location's branch.  Any move state counts."""
    return _latest_move(
        stock_moves,
        erp_products,
        erp_locations,
        erp_branches,
        F.col("location_id") == vendor_location,
        "location_dest_id",
        prefix,
        "last_po_date",
    )


def last_move_issue(
    stock_moves: DataFrame,
    erp_products: DataFrame,
    erp_locations: DataFrame,
    erp_branches: DataFrame,
    customer_location: int = 9,
    prefix: str = "P",
) -> DataFrame:
    """System B: latest move into the customer location, credited to the
    source location's branch.  Any move state counts."""
    return _latest_move(
        stock_moves,
        erp_products,
        erp_locations,
        erp_branches,
        F.col("location_dest_id") == customer_location,
        "location_id",
        prefix,
        "last_so_date",
    )


def latest_move_dates(
    stock_moves: DataFrame,
    erp_products: DataFrame,
    erp_locations: DataFrame,
    erp_branches: DataFrame,
    vendor_location: int = 8,
    customer_location: int = 9,
    prefix: str = "P",
) -> DataFrame:
    """``last_move_receipt`` and ``last_move_issue`` from one pass over the moves.

    One row per key with either: the latest date of each kind, and whether the
    key has moves of that kind (``received``, ``issued``), since their dates may
    be missing.

    Each move becomes a receipt leg (credited to its destination) and/or an
    issue leg (credited to its source); the legs are reduced together to
    their latest date per kind, product id and location id, so the movement
    ledger is scanned and shuffled once for both results.
    """
    receipt = F.col("location_id") == vendor_location
    issue = F.col("location_dest_id") == customer_location
    legs = stock_moves.where(receipt | issue).select(
        "product_id",
        "date",
        F.explode(
            F.array_compact(
                F.array(
                    F.when(receipt, F.struct(F.lit("receipt").alias("kind"), F.col("location_dest_id").alias("loc"))),
                    F.when(issue, F.struct(F.lit("issue").alias("kind"), F.col("location_id").alias("loc"))),
                )
            )
        ).alias("leg"),
    )
    reduced = legs.groupBy("leg.kind", "product_id", F.col("leg.loc").alias("location_id")).agg(
        F.max("date").alias("_latest")
    )
    dated = lambda kind: F.max(F.when(F.col("kind") == kind, F.col("_latest")))
    present = lambda kind: F.bool_or(F.col("kind") == kind)
    return (
        reduced.join(products_of(erp_products, SYSTEM_B), "product_id", "left")
        .where(F.col("product_code").startswith(prefix))
        .join(location_branches(erp_locations, erp_branches, SYSTEM_B), "location_id", "left")
        .groupBy(*K)
        .agg(
            dated("receipt").alias("move_receipt"),
            present("receipt").alias("received"),
            dated("issue").alias("move_issue"),
            present("issue").alias("issued"),
        )
    )


def latest_of(candidates: list[tuple[Column, Column]], null_wins: bool) -> Column:
    """The latest of a row's candidate dates, each given with whether it is
    there at all; ``latest_across`` for candidates joined into one row."""
    latest = F.greatest(*[date.cast("timestamp_ntz") for _, date in candidates])
    if not null_wins:
        return latest
    missing = [there & date.isNull() for there, date in candidates]
    return F.when(~F.coalesce(reduce(lambda a, b: a | b, missing), F.lit(False)), latest)


def latest_across(candidates: list[DataFrame], out: str, null_wins: bool = True) -> DataFrame:
    """Merge per-key candidate dates from several sources.

    One row per key present in any candidate.  With ``null_wins`` a NULL
    candidate makes the key's date NULL; otherwise the latest known date
    wins.
    """
    stacked = candidates[0].select(*K, F.col(out).cast("timestamp_ntz").alias(out))
    for c in candidates[1:]:
        stacked = stacked.unionByName(c.select(*K, F.col(out).cast("timestamp_ntz").alias(out)))
    return stacked.groupBy(*K).agg(latest_or_missing(out, null_wins).alias(out))


def last_purchase_date(order_receipts: DataFrame, move_receipts: DataFrame, null_wins: bool = True) -> DataFrame:
    """Last purchase receipt per key across both systems.

    System A's shifted receipt time is cut to midnight; system B's move time
    is kept as it is.
    """
    a = order_receipts.select(*K, midnight("last_po_date").alias("last_po_date"))
    return latest_across([a, move_receipts], "last_po_date", null_wins)


def last_sale_date(invoice_dates: DataFrame, move_issues: DataFrame, null_wins: bool = True) -> DataFrame:
    """Last sale per key across invoices (at midnight) and system B deliveries."""
    a = invoice_dates.select(*K, midnight("last_so_date").alias("last_so_date"))
    return latest_across([a, move_issues], "last_so_date", null_wins)


# Transfer statuses whose ETA is kept as an arrival time.
ARRIVED_STATUSES = ("received", "done")


def transfer_arrivals(transfer_lines: DataFrame, erp_products: DataFrame, erp_branches: DataFrame) -> DataFrame:
    """Each transfer line with product, destination branch, status and the
    kept arrival time: the ETA when the status is received, done or NULL."""
    dest = branches_of(erp_branches, SYSTEM_A).withColumnRenamed("branch_id", "destination_branch_id")
    kept = F.when(~F.col("status").isin(*ARRIVED_STATUSES), F.lit(None)).otherwise(F.col("eta"))
    return (
        transfer_lines.select("product_id", "destination_branch_id", "status", "eta")
        .join(products_of(erp_products, SYSTEM_A), "product_id", "left")
        .join(dest, "destination_branch_id", "left")
        .select(*K, F.col("status").alias("transfer_status"), kept.cast("timestamp_ntz").alias("last_to_date"))
    )


def last_transfer_date(arrivals: DataFrame, statuses: tuple[str, ...] = ("shipped",)) -> DataFrame:
    """Latest kept arrival per key among lines with the given statuses.

    With the default ``('shipped',)`` the result is always NULL, because
    shipped lines never keep their ETA; ``('received', 'done')`` gives the
    latest real arrival.
    """
    return (
        arrivals.where(F.col("transfer_status").isin(*statuses))
        .groupBy(*K)
        .agg(F.max("last_to_date").alias("last_to_date"))
    )
