"""Typed readers for the raw sources.

Each source is one Parquet dataset ``<root>/<name>.parquet``.  A reader
checks every file's own schema against the declared one before it reads, so a
file whose columns cannot be read as declared stops the job with an error
that names the table; nothing is coerced or dropped silently.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfwise.sources.schemas import TABLE_SCHEMAS


class SchemaMismatch(ValueError):
    """A source file does not match its declared schema."""

    def __init__(self, table: str, problems: list[str]):
        self.table = table
        self.problems = problems
        super().__init__(f"source table {table!r} does not match its declared schema: " + "; ".join(problems))


def source_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(table: str, found: StructType, declared: StructType) -> None:
    """Raise ``SchemaMismatch`` when a declared column is missing or typed differently."""
    by_name = {f.name: f.dataType for f in found.fields}
    problems = []
    for f in declared.fields:
        if f.name not in by_name:
            problems.append(f"missing column {f.name}")
        elif by_name[f.name] != f.dataType:
            problems.append(
                f"column {f.name} is {by_name[f.name].simpleString()}, declared {f.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(table, problems)


def check_files(spark: SparkSession, table: str, path: str) -> None:
    """Check the schema of every file of a table, since Spark takes one file's
    for the whole dataset and fills what others lack with NULL.

    Executors read the footers; only schemas come back, a few at a time."""
    dataset = spark.read.parquet(path)
    check_schema(table, dataset.schema, TABLE_SCHEMAS[table])
    files = dataset.inputFiles()
    if len(files) > 1:
        with ThreadPoolExecutor(max_workers=8) as pool:
            for found in pool.map(lambda file: spark.read.parquet(file).schema, files):
                check_schema(table, found, TABLE_SCHEMAS[table])


def read_source(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw source with its declared schema."""
    path = source_path(root, name)
    check_files(spark, name, path)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)


@dataclass(frozen=True)
class Sources:
    """The twelve raw sources of the report, as DataFrames."""

    erp_branches: DataFrame
    erp_locations: DataFrame
    erp_products: DataFrame
    product_master: DataFrame
    stock_snapshots: DataFrame
    stock_quants: DataFrame
    purchase_lines: DataFrame
    pickings: DataFrame
    transfer_lines: DataFrame
    stock_moves: DataFrame
    open_po: DataFrame
    invoices: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str, names: tuple[str, ...] | None = None) -> "Sources":
        """Read the sources under ``root``; with ``names``, only those are checked
        and read, and the others are left as ``None``."""
        wanted = [f.name for f in fields(cls) if names is None or f.name in names]
        # Schema checks only read file footers; run them side by side.
        with ThreadPoolExecutor(max_workers=min(8, len(wanted) or 1)) as pool:
            frames = dict(zip(wanted, pool.map(lambda n: read_source(spark, root, n), wanted)))
        return cls(**{f.name: frames.get(f.name) for f in fields(cls)})

    @classmethod
    def from_tables(cls, tables: dict[str, DataFrame]) -> "Sources":
        return cls(**{f.name: tables.get(f.name) for f in fields(cls)})
