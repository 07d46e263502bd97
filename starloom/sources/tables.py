"""Reading the raw tables from a folder of Parquet datasets, one per table name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.session import prepare

# Raw inputs of the two star schemas.
TABLES = ("activity_log", "song_catalog", "arrivals", "demographics", "code_lists", "temperatures")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet dataset ``{root}/{name}.parquet``; column selection and filters reach the scan."""
    prepare(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
