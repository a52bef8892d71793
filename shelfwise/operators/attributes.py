"""Product attributes from the commercial product master."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def product_attributes(product_master: DataFrame) -> DataFrame:
    """Name, category and sub-category by product code.

    Every double quote is removed from the name and nothing else changes.
    Repeated codes stay repeated.
    """
    return product_master.select(
        F.col("default_code").alias("product_code"),
        "product_category",
        "sub_category",
        F.replace(F.col("product_name").cast("string"), F.lit('"'), F.lit("")).alias("product_name"),
    )
