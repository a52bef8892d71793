"""Declared schemas of the report's twelve raw sources and of the two logs that
only some analyses read.

Ids are 64-bit integers, codes and states text, quantities decimal(18,4),
business dates dates, and event times timestamps without time zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

QTY = DecimalType(18, 4)
TS = TimestampNTZType()
TEXT = StringType()
ID = LongType()
FLAG = BooleanType()

# The twelve location flags, in the order the report lists them.
TRANSIT_FLAGS = ("is_transit_so", "is_transit_to")
STAGING_FLAGS = (
    "is_staging_adjustment",
    "is_staging_combine",
    "is_staging_fg",
    "is_staging_po",
    "is_staging_production",
    "is_staging_qc",
    "is_staging_return",
    "is_staging_rma",
    "is_staging_so",
    "is_staging_to",
)
LOCATION_FLAGS = TRANSIT_FLAGS + STAGING_FLAGS


def _struct(*fields: tuple[str, DataType]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, StructType] = {
    "erp_branches": _struct(
        ("system", TEXT), ("id", ID), ("code", TEXT), ("name", TEXT), ("active", FLAG)
    ),
    "erp_locations": _struct(
        ("system", TEXT),
        ("id", ID),
        ("branch_id", ID),
        ("complete_name", TEXT),
        ("usage", TEXT),
        *[(f, FLAG) for f in LOCATION_FLAGS],
    ),
    "erp_products": _struct(
        ("system", TEXT), ("id", ID), ("default_code", TEXT), ("active", FLAG), ("write_date", TS)
    ),
    "product_master": _struct(
        ("default_code", TEXT),
        ("product_name", TEXT),
        ("product_category", TEXT),
        ("sub_category", TEXT),
    ),
    "stock_snapshots": _struct(
        ("product", TEXT),
        ("branch", TEXT),
        ("site_kind", TEXT),
        ("available_spot", QTY),
        ("physical", QTY),
        ("refreshed_at", TS),
    ),
    "stock_quants": _struct(
        ("id", ID),
        ("product_id", ID),
        ("location_id", ID),
        ("quantity", QTY),
        ("in_date", TS),
        ("lot_name", TEXT),
    ),
    "purchase_lines": _struct(
        ("id", ID),
        ("order_id", ID),
        ("order_name", TEXT),
        ("order_state", TEXT),
        ("date_order", TS),
        ("product_id", ID),
        ("branch_id", ID),
        ("product_qty", QTY),
        ("qty_received", QTY),
        ("price_unit", QTY),
    ),
    "pickings": _struct(
        ("id", ID),
        ("name", TEXT),
        ("origin", TEXT),
        ("picking_type", TEXT),
        ("state", TEXT),
        ("date_done", TS),
    ),
    "transfer_lines": _struct(
        ("id", ID),
        ("transfer_order_id", ID),
        ("transfer_name", TEXT),
        ("status", TEXT),
        ("eta", TS),
        ("source_branch_id", ID),
        ("destination_branch_id", ID),
        ("product_id", ID),
        ("quantity", QTY),
        ("write_date", TS),
    ),
    "stock_moves": _struct(
        ("id", ID),
        ("product_id", ID),
        ("location_id", ID),
        ("location_dest_id", ID),
        ("date", TS),
        ("qty_done", QTY),
        ("state", TEXT),
        ("reference", TEXT),
    ),
    "open_po": _struct(
        ("product_code", TEXT), ("branch_code", TEXT), ("purchase_quantity_po", QTY)
    ),
    "invoices": _struct(
        ("line_id", ID),
        ("source_system", TEXT),
        ("invoice_number", TEXT),
        ("product_code", TEXT),
        ("branch_code", TEXT),
        ("invoice_date", DateType()),
        ("quantity_invoiced", QTY),
        ("loaded_at", TS),
    ),
}

SOURCE_NAMES = tuple(SCHEMAS)

LOG_SCHEMAS: dict[str, StructType] = {
    "transfer_status_log": _struct(
        ("id", ID), ("transfer_order_id", ID), ("status", TEXT), ("changed_at", TS)
    ),
    "stock_history": _struct(
        ("snapshot_date", DateType()),
        ("product", TEXT),
        ("branch", TEXT),
        ("site_kind", TEXT),
        ("available_spot", QTY),
        ("physical", QTY),
        ("captured_at", TS),
    ),
}

TABLE_SCHEMAS = SCHEMAS | LOG_SCHEMAS
