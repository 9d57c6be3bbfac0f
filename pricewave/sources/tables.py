"""Reading the market tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricewave.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    """The Parquet path of a named table inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan one of the market tables (a Parquet file or folder) with its declared schema.

    Declaring the schema skips footer inference and lets Catalyst push filters
    and column pruning into the Parquet scan.
    """
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Scan a long or 31-day price table written by the collector."""
    return spark.read.schema(TABLE_SCHEMAS["price_history"]).parquet(path)
