"""Exactly-once table sinks for streaming aggregates.

``upsert_sink`` writes the groups changed by each micro-batch (update
output mode) into a folder named by the batch id.  A batch replayed after a
restart rewrites its own folder, so no change is applied twice, and the
current table is the latest version of each key across batch folders.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def upsert_sink(path: str):
    """A ``foreachBatch`` function storing each batch's changed groups."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def read_upserted(spark: SparkSession, path: str, schema: StructType, keys: list[str]) -> DataFrame:
    """Current rows of an upsert table: per key, the row of the latest batch."""
    stored = StructType(schema.fields + [StructField("batch_id", LongType(), True)])
    try:
        rows = spark.read.schema(stored).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err):
            return spark.createDataFrame([], schema)
        raise
    values = [f.name for f in schema.fields if f.name not in keys]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values]).select(*schema.fieldNames())


def run_available(stream_writer, checkpoint: str) -> None:
    """Process everything available now, then stop; progress is kept in
    ``checkpoint`` so the next run continues after the last committed batch."""
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
