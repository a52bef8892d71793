"""Incremental versions of the invoice and movement jobs.

Each job reads its source as a Structured Streaming file source (the
source table itself, or a folder where new files land), keeps its state in
a checkpoint under the output folder, processes what is available and
stops.  Running it again continues after the last committed batch, so a
restart neither loses nor repeats rows.  Aggregates keep no watermark where
late rows must still count, so their state holds one entry per group.
For large state, run with the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType, StructField, StructType, IntegerType

from shelfwise.functions import K
from shelfwise.operators.demand import window_rate
from shelfwise.plans.common import resolve_as_of
from shelfwise.rules import SALES_WINDOWS
from shelfwise.sources.load import stream_path
from shelfwise.sources.readers import Sources
from shelfwise.sources.schemas import SCHEMAS
from shelfwise.streaming.sinks import read_upserted, run_available, upsert_sink
from shelfwise.tables import output_root


def _stream(spark: SparkSession, source_dir: str, name: str, feed_path: str | None, max_files: int | None):
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(feed_path or stream_path(source_dir, name))


def _upsert_job(
    spark: SparkSession,
    aggregated: DataFrame,
    root: str,
    name: str,
    schema: StructType,
    keys: list[str],
) -> DataFrame:
    table = f"{root}/{name}"
    run_available(
        aggregated.writeStream.outputMode("update").foreachBatch(upsert_sink(table)),
        f"{root}/_checkpoints/{name}",
    )
    return read_upserted(spark, table, schema, keys)


def _schema(*fields) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


DAILY_SALES_SCHEMA = _schema(
    ("product_code", StringType()), ("branch_code", StringType()), ("invoice_date", DateType()), ("quantity", DoubleType())
)


def streaming_daily_sales(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    feed_path: str | None = None,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Net invoiced quantity per key and date, kept current as lines arrive.

    The state holds the exact decimal sum per group; each batch upserts the
    groups it changed.  No row is dropped for arriving late.
    """
    feed = _stream(spark, source_dir, "invoices", feed_path, max_files_per_batch)
    agg = feed.groupBy(*K, "invoice_date").agg(F.sum("quantity_invoiced").alias("_q"))
    out = agg.select(*K, "invoice_date", F.col("_q").cast("double").alias("quantity"))
    root = output_root(spark, output_dir, source_dir)
    return _upsert_job(spark, out, root, "streaming_daily_sales", DAILY_SALES_SCHEMA, K + ["invoice_date"])


def streaming_sales_velocity(
    spark: SparkSession,
    source_dir: str,
    as_of: dt.date | None = None,
    output_dir: str | None = None,
    feed_path: str | None = None,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Trailing-window average daily sales per key, maintained from the stream.

    The windows end the day before ``as_of``, which is fixed for the life
    of the checkpoint (by default the day after the latest invoice date in
    the source when the stream starts).
    """
    day = resolve_as_of(Sources.read(spark, source_dir, ("invoices",)).invoices, as_of)
    feed = _stream(spark, source_dir, "invoices", feed_path, max_files_per_batch)
    out = feed.groupBy(*K).agg(*[window_rate("quantity_invoiced", day, n) for n in SALES_WINDOWS])
    schema = _schema(*[(c, StringType()) for c in K], *[(f"avg_day_{n}", DoubleType()) for n in SALES_WINDOWS])
    root = output_root(spark, output_dir, source_dir)
    return _upsert_job(spark, out, root, f"streaming_sales_velocity_{day.isoformat()}", schema, K)


def streaming_last_sale_date(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    feed_path: str | None = None,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Latest invoice date per key; a late row with an older date never
    lowers it, because the state keeps the maximum."""
    feed = _stream(spark, source_dir, "invoices", feed_path, max_files_per_batch)
    out = feed.groupBy(*K).agg(F.max("invoice_date").alias("last_so_date"))
    schema = _schema(("product_code", StringType()), ("branch_code", StringType()), ("last_so_date", DateType()))
    root = output_root(spark, output_dir, source_dir)
    return _upsert_job(spark, out, root, "streaming_last_sale_date", schema, K)


def streaming_invoice_dedup(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    feed_path: str | None = None,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Each distinct invoice row exactly once, dropping exact repeats.

    Rows equal in every column (NULLs equal) are repeats, whenever and in
    whatever order they arrive.  A repeat shares ``loaded_at`` with its
    original, so the output is kept by load date and a batch is compared only
    with the dates it contains.  Each batch writes its own folder, which a
    replay after a restart rewrites.
    """
    feed = _stream(spark, source_dir, "invoices", feed_path, max_files_per_batch)
    root = output_root(spark, output_dir, source_dir)
    table = f"{root}/invoices_distinct"
    stored = StructType([*SCHEMAS["invoices"].fields, StructField("batch_id", LongType()), StructField("load_date", DateType())])

    def write_new(batch: DataFrame, batch_id: int) -> None:
        load_date = F.to_date("loaded_at")
        if batch_id:
            earlier = spark.read.schema(stored).parquet(table).where(F.col("batch_id") < batch_id)
            dates = batch.select(load_date.alias("load_date")).distinct()
            batch = batch.subtract(earlier.join(dates, "load_date", "left_semi").select(*batch.columns))
        rows = batch.distinct().withColumn("load_date", load_date)
        rows.write.mode("overwrite").partitionBy("load_date").parquet(f"{table}/batch_id={batch_id}")

    run_available(feed.writeStream.foreachBatch(write_new), f"{root}/_checkpoints/streaming_invoice_dedup")
    return spark.read.schema(stored).parquet(table).select(*SCHEMAS["invoices"].fieldNames())


MOVE_BALANCE_SCHEMA = _schema(("product_id", LongType()), ("location_id", LongType()), ("balance", DoubleType()))


def streaming_move_balance(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    feed_path: str | None = None,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Running balance per product and location from done system B moves:
    each move adds its quantity at the destination and subtracts it at the
    source.  Zero balances and virtual locations are kept."""
    moves = _stream(spark, source_dir, "stock_moves", feed_path, max_files_per_batch).where(F.col("state") == "done")
    legs = moves.select(
        "product_id",
        F.explode(
            F.array(
                F.struct(F.col("location_dest_id").alias("location_id"), F.col("qty_done").alias("delta")),
                F.struct(F.col("location_id").alias("location_id"), (-F.col("qty_done")).alias("delta")),
            )
        ).alias("leg"),
    ).select("product_id", "leg.location_id", "leg.delta")
    out = legs.groupBy("product_id", "location_id").agg(F.sum("delta").cast("double").alias("balance"))
    root = output_root(spark, output_dir, source_dir)
    return _upsert_job(spark, out, root, "streaming_move_balance", MOVE_BALANCE_SCHEMA, ["product_id", "location_id"])


LATE_SCHEMA = _schema(
    ("source_system", StringType()), ("arrival_date", DateType()), ("late_rows", LongType()),
    ("max_delay_days", IntegerType()),
)


def streaming_late_invoices(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    feed_path: str | None = None,
    max_files_per_batch: int | None = None,
    late_after_days: int = 7,
) -> DataFrame:
    """Invoice lines landing more than ``late_after_days`` after their
    invoice date, per feed and arrival day.

    The state holds one small entry per feed and arrival day, so no
    watermark is needed and no late row is dropped.
    """
    feed = _stream(spark, source_dir, "invoices", feed_path, max_files_per_batch)
    due = F.date_add(F.col("invoice_date"), late_after_days).cast("timestamp_ntz")
    late = feed.where(F.col("invoice_date").isNotNull() & (F.col("loaded_at") > due))
    out = late.groupBy("source_system", F.col("loaded_at").cast("date").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("late_rows"),
        F.max(F.datediff(F.col("loaded_at").cast("date"), F.col("invoice_date"))).cast("int").alias("max_delay_days"),
    )
    root = output_root(spark, output_dir, source_dir)
    return _upsert_job(spark, out, root, "streaming_late_invoices", LATE_SCHEMA, ["source_system", "arrival_date"])


# Once the whole feed has arrived, each stream's table equals a batch
# query; these DuckDB statements state it over the raw sources.
STREAMING_INVOICE_DEDUP_SQL = "SELECT DISTINCT * FROM invoices"

STREAMING_MOVE_BALANCE_SQL = """
SELECT product_id, location_id, CAST(SUM(delta) AS DOUBLE) AS balance FROM (
  SELECT product_id, location_dest_id AS location_id, qty_done AS delta FROM stock_moves WHERE state = 'done'
  UNION ALL
  SELECT product_id, location_id, -qty_done FROM stock_moves WHERE state = 'done') legs
GROUP BY product_id, location_id"""

STREAMING_LATE_INVOICES_SQL = """
SELECT source_system, CAST(loaded_at AS DATE) AS arrival_date, CAST(COUNT(*) AS BIGINT) AS late_rows,
       CAST(MAX(date_diff('day', invoice_date, CAST(loaded_at AS DATE))) AS INTEGER) AS max_delay_days
FROM invoices
WHERE invoice_date IS NOT NULL AND loaded_at > CAST(invoice_date + 7 AS TIMESTAMP)
GROUP BY 1, 2"""
