"""Loading jobs: typed copies of the raw sources, and the invoice feed
ingest with a quarantine for incomplete lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shelfwise.sources.readers import check_files, read_source, source_path
from shelfwise.tables import output_root
from shelfwise.sources.schemas import SCHEMAS, SOURCE_NAMES

LOAD_RESULT = StructType([StructField("table_name", StringType(), False), StructField("rows_loaded", LongType(), False)])


def stream_path(root: str, name: str) -> str:
    """A path the streaming file source accepts for ``<root>/<name>.parquet``,
    whether that is one file or a folder of files.  (The source needs a
    folder or a pattern, so the last letter of the name becomes a one-letter
    pattern.)"""
    return f"{root.rstrip('/')}/{name[:-1]}[{name[-1]}].parquet"


def source_load(spark: SparkSession, source_dir: str, output_dir: str | None = None) -> DataFrame:
    """Read every raw source with its declared schema and store it as a
    typed Parquet table ``<output_dir>/raw/<name>``, replacing earlier loads.

    A source whose columns do not match the declared schema stops the job
    with an error naming the table, before anything is written.  Returns
    one row per source with the number of rows stored.
    """
    root = output_root(spark, output_dir, source_dir)
    frames = {name: read_source(spark, source_dir, name) for name in SOURCE_NAMES}
    loaded = []
    for name, df in frames.items():
        target = f"{root}/raw/{name}"
        df.write.mode("overwrite").parquet(target)
        loaded.append((name, spark.read.parquet(target).count()))
    return spark.createDataFrame(loaded, LOAD_RESULT)


# Columns whose absence makes an invoice line unusable, in the order the
# quarantine reports the first missing one.
REQUIRED_INVOICE_COLUMNS = ("product_code", "branch_code", "invoice_date")


def reject_reason():
    """Name of the first missing required column, NULL for a valid line."""
    reason = F.lit(None).cast("string")
    for c in reversed(REQUIRED_INVOICE_COLUMNS):
        reason = F.when(F.col(c).isNull(), F.lit(c)).otherwise(reason)
    return reason


def split_invoice_batch(batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid lines, and the others with their ``reject_reason``."""
    tagged = batch.withColumn("reject_reason", reject_reason())
    valid = tagged.where(F.col("reject_reason").isNull()).drop("reject_reason")
    return valid, tagged.where(F.col("reject_reason").isNotNull())


def invoice_feed_ingest(
    spark: SparkSession, source_dir: str, output_dir: str | None = None, feed_path: str | None = None
) -> DataFrame:
    """Ingest invoice files into a clean table and a quarantine table.

    The feed (by default the ``invoices`` source, or any folder where feed
    files land) is read as a file stream with the declared schema, so each
    input file is processed once: the stream's checkpoint remembers which
    files were taken.  Every micro-batch writes its valid rows to
    ``invoices_clean`` and its incomplete rows, with ``reject_reason``, to
    ``invoices_quarantine``, each under a folder named by the batch id; a
    batch replayed after a stop overwrites its own folder, so nothing is
    added twice.  Returns the clean table.
    """
    root = output_root(spark, output_dir, source_dir)
    path = feed_path or stream_path(source_dir, "invoices")
    check_files(spark, "invoices", feed_path or source_path(source_dir, "invoices"))
    feed = spark.readStream.schema(SCHEMAS["invoices"]).parquet(path)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        valid, rejected = split_invoice_batch(batch)
        valid.write.mode("overwrite").parquet(f"{root}/invoices_clean/batch_id={batch_id}")
        rejected.write.mode("overwrite").parquet(f"{root}/invoices_quarantine/batch_id={batch_id}")

    query = (
        feed.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{root}/_checkpoints/invoice_feed_ingest")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_ingested(spark, f"{root}/invoices_clean")


def read_ingested(spark: SparkSession, path: str) -> DataFrame:
    """Rows of an ingest table, without its batch folders."""
    columns = [f.name for f in SCHEMAS["invoices"].fields]
    try:
        stored = StructType(SCHEMAS["invoices"].fields + [StructField("batch_id", LongType(), True)])
        return spark.read.schema(stored).parquet(path).select(*columns)
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], SCHEMAS["invoices"])
        raise


__all__ = ["invoice_feed_ingest", "source_load", "split_invoice_batch", "stream_path"]


# What the loading jobs return, as DuckDB statements over the raw sources.
SOURCE_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_loaded FROM {name}" for name in SOURCE_NAMES
)

INVOICE_FEED_INGEST_SQL = """
SELECT line_id, source_system, invoice_number, product_code, branch_code, invoice_date, quantity_invoiced, loaded_at
FROM invoices
WHERE product_code IS NOT NULL AND branch_code IS NOT NULL AND invoice_date IS NOT NULL"""
