"""The report as a warehouse job: sources and result are named in the catalog."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans import mart
from shelfwise.rules import Rules
from shelfwise.sources.readers import Sources, check_schema
from shelfwise.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class SourceNames:
    """The schema-qualified name of each source table or view.  Stock comes as
    one view of the centres and one of the branches."""

    erp_branches: str
    erp_locations: str
    erp_products: str
    product_master: str
    centre_stock: str
    branch_stock: str
    stock_quants: str
    purchase_lines: str
    pickings: str
    transfer_lines: str
    stock_moves: str
    open_po: str
    invoices: str


def read_catalog(spark: SparkSession, names: SourceNames) -> Sources:
    """The report's sources, read by name.  Every name is looked up, and its
    columns checked, before anything is computed."""
    given = {f.name: getattr(names, f.name) for f in fields(names)}
    missing = [name for name in given.values() if not spark.catalog.tableExists(name)]
    if missing:
        raise LookupError("no such source table or view: " + ", ".join(missing))
    tables = {}
    for source, name in given.items():
        declared = SCHEMAS["stock_snapshots" if source in ("centre_stock", "branch_stock") else source]
        check_schema(name, spark.table(name).schema, declared)
        tables[source] = spark.table(name).select(*declared.fieldNames())
    stock = tables.pop("centre_stock").unionAll(tables.pop("branch_stock"))
    return Sources.from_tables(tables | {"stock_snapshots": stock})


def replace_table(df: DataFrame, table: str) -> DataFrame:
    """Store ``df`` as the catalog table ``table`` and return its rows by name.

    The rows are first written to a new folder of the table's database; then
    the table is pointed to it.  So readers see the old rows or the new ones, and
    a run that fails on its way changes nothing.  Earlier folders stay, to go
    back to or to delete once no reader is left.
    """
    spark = df.sparkSession
    database = table.rpartition(".")[0] or spark.catalog.currentDatabase()
    folder = f"{spark.catalog.getDatabase(database).locationUri}/{table.rpartition('.')[2]}-{uuid.uuid4().hex}"
    exists = spark.catalog.tableExists(table)
    if exists and spark.table(table).dtypes != df.dtypes:
        raise ValueError(f"table {table} has other columns than the rows to store in it")
    df.write.parquet(folder)
    if exists:
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(table)
    else:
        spark.catalog.createTable(table, path=folder, source="parquet", schema=df.schema)
    return spark.table(table)


def catalog_inventory_mart(
    spark: SparkSession, names: SourceNames, table: str, as_of: dt.date | None = None, rules: Rules = Rules()
) -> DataFrame:
    """Build the report from catalog tables and store it as ``table``.

    Without ``as_of`` it is the report of the current date in the session's time
    zone, never of a date taken from the data: with a stalled feed, the report
    shows that sales are missing.
    """
    day = as_of or spark.range(1).select(F.current_date()).first()[0]
    return replace_table(mart.inventory_mart(read_catalog(spark, names), day, rules), table)
