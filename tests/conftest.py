"""Shared fixtures: one local Spark session, the test tables, and a
DuckDB connection over the same Parquet files."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

from shelfwise.sources.schemas import TABLE_SCHEMAS

SCRATCH = tempfile.mkdtemp(prefix="shelfwise-tests-")


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("shelfwise-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.warehouse.dir", os.path.join(SCRATCH, "warehouse"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(os.path.join(SCRATCH, "checkpoints"))
    yield session


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with one view per raw source."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{source_dir}/{name}.parquet')")
    return con


def with_report(con: duckdb.DuckDBPyConnection, spark, source_dir: str) -> duckdb.DuckDBPyConnection:
    """Add the stored report as the view ``report``."""
    from shelfwise.plans.report_jobs import build_inventory_mart

    stored = tempfile.mkdtemp(prefix="report-", dir=SCRATCH)
    build_inventory_mart(spark, source_dir).write.mode("overwrite").parquet(stored)
    con.execute(f"CREATE VIEW report AS SELECT * FROM read_parquet('{stored}/*.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if hasattr(v, "to_pydatetime"):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat(sep=" ")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def assert_same_rows(spark_df, con, sql: str):
    """The Spark result and the SQL give the same bag of rows, with the
    same column names in the same order."""
    names, expected = rows_of_duck(con, sql)
    assert spark_df.columns == names
    got = rows_of_spark(spark_df)
    missing = Counter(expected) - Counter(got)
    extra = Counter(got) - Counter(expected)
    assert not missing and not extra, (
        f"{len(got)} rows vs {len(expected)} expected; "
        f"missing {list(missing.items())[:3]}; unexpected {list(extra.items())[:3]}"
    )
