"""Where jobs keep their tables, and how a table is replaced."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession


def output_root(spark: SparkSession, output_dir: str | None, source_dir: str | None = None) -> str:
    """Where jobs store their tables.

    ``output_dir`` when given; otherwise a folder in the session's
    warehouse directory named after the source folder, so that two source
    folders never share stored tables or stream checkpoints.
    """
    if output_dir:
        return output_dir.rstrip("/")
    base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/shelfwise"
    if source_dir is None:
        return base
    norm = source_dir.rstrip("/")
    tag = hashlib.sha1(norm.encode()).hexdigest()[:10]
    name = "".join(ch if ch.isalnum() or ch in "._-" else "_" for ch in os.path.basename(norm)) or "sources"
    return f"{base}/{name}-{tag}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give the session a checkpoint folder unless it has one: a folder beside
    its tables, which every executor can reach wherever they can."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints")


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the stored rows.

    With ``partition_by`` only the partitions present in ``df`` are replaced
    (dynamic partition overwrite); Spark stages the files and moves them in
    place at commit, so a stopped run leaves the previous partition intact
    and a rerun leaves exactly one copy.
    """
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    writer.save(path)
    return df.sparkSession.read.parquet(path)
