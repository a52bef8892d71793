"""Loading, publishing and streaming jobs: final tables against DuckDB
statements, incremental arrival, restarts and replays."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from shelfwise.sources import load
from shelfwise.sources.readers import SchemaMismatch
from shelfwise.sources.readers import SchemaMismatch, read_source
from shelfwise.sources.schemas import SOURCE_NAMES
from shelfwise.streaming import jobs as sj
from shelfwise.streaming.sinks import read_upserted, upsert_sink
from tests.conftest import SCRATCH, assert_same_rows, data_dir, duck, rows_of_spark


def fresh(tag: str) -> str:
    return tempfile.mkdtemp(prefix=f"{tag}-", dir=SCRATCH)


def land_in_chunks(table_path: str, landing: str, chunks: int, sort_by: str) -> list[tuple[str, str]]:
    """Split a source table into files in arrival order (made up here only
    to feed the stream in several batches).  Files are written to a staging
    folder next to ``landing`` and moved in later, as a feed would."""
    table = pq.read_table(table_path)
    table = table.take(pc.sort_indices(table, sort_keys=[(sort_by, "ascending")]))
    size = -(-table.num_rows // chunks)
    staging = tempfile.mkdtemp(prefix="staging-", dir=SCRATCH)
    staged = []
    for i in range(chunks):
        name = f"chunk-{i:03d}.parquet"
        pq.write_table(table.slice(i * size, size), os.path.join(staging, name))
        staged.append((os.path.join(staging, name), os.path.join(landing, name)))
    return staged


def publish_file(staged: tuple[str, str]) -> None:
    os.rename(*staged)


def test_dedup_keeps_rows_that_arrive_newest_first(spark):
    root, landing, out = data_dir("odd"), fresh("landing"), fresh("out")
    staged = land_in_chunks(f"{root}/invoices.parquet", landing, 3, "loaded_at")
    for path in reversed(staged):
        publish_file(path)
        result = sj.streaming_invoice_dedup(spark, root, output_dir=out, feed_path=landing)
    assert_same_rows(result, duck(root), sj.STREAMING_INVOICE_DEDUP_SQL)


def test_a_file_without_a_declared_column_stops_the_read(spark):
    root = fresh("sources")
    rows = spark.read.parquet(f"{data_dir('odd')}/open_po.parquet")
    rows.write.parquet(f"{root}/open_po.parquet")
    rows.drop("purchase_quantity_po").write.mode("append").parquet(f"{root}/open_po.parquet")
    with pytest.raises(SchemaMismatch, match="open_po.*purchase_quantity_po"):
        read_source(spark, root, "open_po")


def test_upsert_sink_replay_applies_once(spark):
    out = fresh("sink")
    schema = "k string, v long"
    write = upsert_sink(out)
    write(spark.createDataFrame([("a", 1), ("b", 2)], schema), 0)
    write(spark.createDataFrame([("a", 5)], schema), 1)
    write(spark.createDataFrame([("a", 5)], schema), 1)  # the same batch replayed after a restart
    got = read_upserted(spark, out, spark.createDataFrame([], schema).schema, ["k"])
    assert sorted(rows_of_spark(got)) == [("a", 5), ("b", 2)]


def test_feed_ingest_splits_valid_and_quarantined(spark):
    root, out = data_dir("odd"), fresh("ingest")
    clean = load.invoice_feed_ingest(spark, root, output_dir=out)
    quarantine = spark.read.parquet(f"{out}/invoices_quarantine")
    total = spark.read.parquet(f"{root}/invoices.parquet").count()
    assert clean.count() + quarantine.count() == total
    reasons = {r[0] for r in quarantine.select("reject_reason").distinct().collect()}
    assert reasons <= {"product_code", "branch_code", "invoice_date"}
    first = quarantine.where(F.col("product_code").isNull()).select("reject_reason").distinct().collect()
    assert [r[0] for r in first] == ["product_code"]


def test_source_load_stops_on_schema_mismatch(spark):
    root = data_dir("odd")
    broken = fresh("broken-sources")
    for name in SOURCE_NAMES:
        if name != "open_po":
            shutil.copy(f"{root}/{name}.parquet", f"{broken}/{name}.parquet")
    # A made-up open_po file whose quantity was exported as text.
    spark.createDataFrame([("P1", "BR1", "12.5")], "product_code string, branch_code string, purchase_quantity_po string") \
        .coalesce(1).write.parquet(f"{broken}/open_po.parquet")
    with pytest.raises(SchemaMismatch, match="open_po"):
        load.source_load(spark, broken, output_dir=fresh("load-out"))
