"""Per-system views of the shared ERP lookup tables.

``erp_products``, ``erp_locations`` and ``erp_branches`` hold both systems;
ids are unique only within a system, so every lookup first keeps one
system's rows.  Branches and locations are small fixed tables, while
products grow with the catalogue, so no broadcast is forced here: Spark's
size-checked broadcast threshold and adaptive execution pick the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.sources.schemas import LOCATION_FLAGS

SYSTEM_A = "A"
SYSTEM_B = "B"


def products_of(erp_products: DataFrame, system: str) -> DataFrame:
    """``id -> product_code`` for one system."""
    return erp_products.where(F.col("system") == system).select(
        F.col("id").alias("product_id"), F.col("default_code").alias("product_code")
    )


def branches_of(erp_branches: DataFrame, system: str) -> DataFrame:
    """``id -> branch_code`` for one system."""
    return erp_branches.where(F.col("system") == system).select(
        F.col("id").alias("branch_id"), F.col("code").alias("branch_code")
    )


def locations_of(erp_locations: DataFrame, system: str, with_flags: bool = True) -> DataFrame:
    """``id -> branch_id, usage, flags`` for one system."""
    cols = [F.col("id").alias("location_id"), "branch_id", "usage"]
    if with_flags:
        cols += list(LOCATION_FLAGS)
    return erp_locations.where(F.col("system") == system).select(*cols)


def location_branches(erp_locations: DataFrame, erp_branches: DataFrame, system: str) -> DataFrame:
    """``location_id -> branch_code`` for one system; NULL when the location
    has no branch or its branch is unknown."""
    return locations_of(erp_locations, system, with_flags=False).join(
        branches_of(erp_branches, system), "branch_id", "left"
    ).select("location_id", "branch_code")
