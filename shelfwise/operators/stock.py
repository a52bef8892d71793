"""Stock position operators: on hand, in transit, in staging and on order,
and the set of product and branch keys the report has rows for."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import K, as_double, exact_sum, is_true
from shelfwise.operators.lookups import SYSTEM_A, branches_of, locations_of, products_of
from shelfwise.sources.schemas import LOCATION_FLAGS, STAGING_FLAGS, TRANSIT_FLAGS


def stock_on_hand(stock_snapshots: DataFrame) -> DataFrame:
    """Stack the centre and branch stock views: one row per snapshot row.

    Nothing is merged, so a key listed by both views, or a repeated row,
    stays repeated.  ``sales_stock`` is the sellable (``available_spot``)
    quantity.
    """
    return stock_snapshots.select(
        F.col("product").alias("product_code"),
        F.col("branch").alias("branch_code"),
        as_double("available_spot").alias("sales_stock"),
        as_double("physical").alias("physical_stock"),
    )


def stock_on_hand_merged(stock_snapshots: DataFrame) -> DataFrame:
    """Stock per key with both views summed, so each key appears once."""
    return (
        stock_snapshots.groupBy(F.col("product").alias("product_code"), F.col("branch").alias("branch_code"))
        .agg(exact_sum("available_spot").alias("sales_stock"), exact_sum("physical").alias("physical_stock"))
    )


def located_quants(
    stock_quants: DataFrame, erp_locations: DataFrame, erp_products: DataFrame, erp_branches: DataFrame
) -> DataFrame:
    """Resolve each system A quant to product code, branch code, usage and flags.

    Unresolved ids give NULLs.  ``quantity`` stays an exact decimal so that
    sums over it are exact.
    """
    quants = stock_quants.select(F.col("id").alias("quant_id"), "product_id", "location_id", "quantity")
    return (
        quants.join(products_of(erp_products, SYSTEM_A), "product_id", "left")
        .join(locations_of(erp_locations, SYSTEM_A), "location_id", "left")
        .join(branches_of(erp_branches, SYSTEM_A), "branch_id", "left")
        .select("quant_id", "product_code", "branch_code", "quantity", "usage", *LOCATION_FLAGS)
    )


def in_transit_stock(located: DataFrame) -> DataFrame:
    """Quantity per key at locations flagged as transit (either flag true)."""
    in_transit = reduce(lambda a, b: a | b, [is_true(f) for f in TRANSIT_FLAGS])
    return located.where(in_transit).groupBy(*K).agg(exact_sum("quantity").alias("transit_quantity"))


def staging_condition(internal_only: bool = False):
    """Which quants count as staging stock.

    By default only the adjustment flag is guarded by ``usage = 'internal'``
    and any other staging flag counts at any location (the standard rule,
    from the precedence of AND over OR).  ``internal_only`` requires an
    internal location for every flag.
    """
    internal = F.col("usage") == "internal"
    if internal_only:
        any_flag = reduce(lambda a, b: a | b, [is_true(f) for f in STAGING_FLAGS])
        return internal & any_flag
    others = reduce(lambda a, b: a | b, [is_true(f) for f in STAGING_FLAGS if f != "is_staging_adjustment"])
    return (internal & is_true("is_staging_adjustment")) | others


def staging_stock(located: DataFrame, internal_only: bool = False) -> DataFrame:
    """Quantity per key in staging locations; a quant counts once."""
    return (
        located.where(staging_condition(internal_only))
        .groupBy(*K)
        .agg(exact_sum("quantity").alias("staging_quantity"))
    )


def quant_positions(located: DataFrame, internal_only: bool = False) -> DataFrame:
    """Transit and staging stock from one aggregation over the quants.

    The sums of ``in_transit_stock`` and ``staging_stock`` in one row per key,
    with how many quants make up each (``transit_quants``,
    ``staging_quants``), so the quants are scanned, joined and shuffled once.
    """
    transit = reduce(lambda a, b: a | b, [is_true(f) for f in TRANSIT_FLAGS])
    staging = staging_condition(internal_only)
    return located.where(transit | staging).groupBy(*K).agg(
        exact_sum(F.when(transit, F.col("quantity"))).alias("transit_quantity"),
        F.count(F.when(transit, 1)).alias("transit_quants"),
        exact_sum(F.when(staging, F.col("quantity"))).alias("staging_quantity"),
        F.count(F.when(staging, 1)).alias("staging_quants"),
    )


def open_purchase_quantity(open_po: DataFrame) -> DataFrame:
    """Quantity still on order, passed through row by row."""
    return open_po.select(*K, as_double("purchase_quantity_po").alias("purchase_quantity_po"))


def product_branch_keys(
    on_hand: DataFrame,
    transit: DataFrame,
    open_po: DataFrame,
    invoices: DataFrame,
    staging: DataFrame,
    prefix: str = "P",
) -> DataFrame:
    """Distinct keys of the report.

    Keys come from the stock views, transit groups, open orders and invoices
    of any date, and from staging groups of stocked products (code starting
    with ``prefix``).  NULL codes are values here.  One ``distinct`` after
    the union deduplicates everything in a single shuffle, with map-side
    partial aggregation.
    """
    parts = [
        on_hand.select(*K),
        transit.select(*K),
        open_po.select(*K),
        invoices.select(*K),
        staging.where(F.col("product_code").startswith(prefix)).select(*K),
    ]
    return reduce(DataFrame.unionByName, parts).distinct()


def negative_stock(located: DataFrame) -> DataFrame:
    """Keys holding negative quants, with how many and their sum."""
    return (
        located.where(F.col("quantity") < 0)
        .groupBy(*K)
        .agg(F.count(F.lit(1)).alias("negative_quants"), exact_sum("quantity").alias("negative_quantity"))
    )


def stock_reconciliation(merged_on_hand: DataFrame, located: DataFrame) -> DataFrame:
    """Snapshot physical stock against the sum of internal quants per key."""
    quants = (
        located.where(F.col("usage") == "internal")
        .groupBy(*K)
        .agg(exact_sum("quantity").alias("quant_quantity"))
    )
    snap = merged_on_hand.select(*K, F.col("physical_stock").alias("snapshot_physical"))
    # Keys are matched NULL-safely: a NULL code is a key of its own on both sides.
    joined = snap.alias("s").join(
        quants.alias("q"),
        (F.col("s.product_code").eqNullSafe(F.col("q.product_code")))
        & (F.col("s.branch_code").eqNullSafe(F.col("q.branch_code"))),
        "full",
    )
    return joined.select(
        F.coalesce(F.col("s.product_code"), F.col("q.product_code")).alias("product_code"),
        F.coalesce(F.col("s.branch_code"), F.col("q.branch_code")).alias("branch_code"),
        F.col("snapshot_physical"),
        F.col("quant_quantity"),
        (F.coalesce(F.col("snapshot_physical"), F.lit(0.0)) - F.coalesce(F.col("quant_quantity"), F.lit(0.0))).alias(
            "difference"
        ),
    )
