"""Reading the tables that the jobs of this package work on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` under the folder ``root``, which may be any location
    that Spark reads."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
