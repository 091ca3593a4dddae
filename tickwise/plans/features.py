"""Feature jobs over every stored trade of every symbol (skew-safe row frames)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import features
from tickwise.sources import tables


def raw_features(spark: SparkSession, base: str) -> DataFrame:
    return features.with_features(tables.trades_table(spark, base))


def pct_change(spark: SparkSession, base: str) -> DataFrame:
    return raw_features(spark, base).select("trade_id", "symbol", "price_change", "volume_change")


def rolling_volatility(spark: SparkSession, base: str) -> DataFrame:
    return raw_features(spark, base).select("trade_id", "symbol", "price_volatility")


def moving_averages(spark: SparkSession, base: str) -> DataFrame:
    return raw_features(spark, base).select("trade_id", "symbol", "volume_ma", "price_ma_5", "price_ma_10")


def ma_ratios(spark: SparkSession, base: str) -> DataFrame:
    return raw_features(spark, base).select("trade_id", "symbol", "volume_ratio", "price_deviation_from_ma")


def anomaly_features(spark: SparkSession, base: str) -> DataFrame:
    return features.feature_table(raw_features(spark, base))
