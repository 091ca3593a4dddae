"""Batch readers for the stored tables, each with its declared schema.

Tables are Parquet locations. Reading with the declared schema (never
inferred) keeps types stable and lets Catalyst push filters and column
pruning into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickwise import schemas


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` inside a folder of Parquet tables."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """Raw topic records: key, value, topic, partition, offset, timestamp, timestampType."""
    return spark.read.schema(schemas.MESSAGE_SCHEMA).parquet(path)


def read_trades(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """The stored trades table; several locations form one table (base + appended runs)."""
    if isinstance(paths, str):
        paths = [paths]
    return spark.read.schema(schemas.STORED_TRADE_SCHEMA).parquet(*paths)


def read_metrics(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """The stored one-minute metrics table."""
    if isinstance(paths, str):
        paths = [paths]
    return spark.read.schema(schemas.STORED_METRICS_SCHEMA).parquet(*paths)


def read_commits(spark: SparkSession, path: str) -> DataFrame:
    """Committed consumer positions: one row per (group_id, topic, partition)."""
    return spark.read.schema(schemas.COMMITS_SCHEMA).parquet(path)


def trades_table(spark: SparkSession, base: str) -> DataFrame:
    return read_trades(spark, table_path(base, "trades"))


def messages_table(spark: SparkSession, base: str) -> DataFrame:
    return read_messages(spark, table_path(base, "trade_messages"))


def metrics_table(spark: SparkSession, base: str) -> DataFrame:
    return read_metrics(spark, table_path(base, "stock_metrics"))


def commits_table(spark: SparkSession, base: str) -> DataFrame:
    return read_commits(spark, table_path(base, "offset_commits"))
