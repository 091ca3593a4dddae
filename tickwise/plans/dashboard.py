"""Dashboard and batch report jobs over a folder of stored tables.

Each job takes the Spark session and the folder holding the tables and returns
a DataFrame; nothing is collected except single scalars used as literal
parameters (the reference time, the busiest symbol).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import positions, reports, windows
from tickwise.sources import tables


def scan_trades(spark: SparkSession, base: str) -> DataFrame:
    """The stored trades with their declared schema, unchanged."""
    return tables.trades_table(spark, base)


def recent_trades(spark: SparkSession, base: str, limit: int = 100) -> DataFrame:
    return reports.recent_trades(tables.trades_table(spark, base), limit)


def recent_anomalies(spark: SparkSession, base: str, limit: int = 100) -> DataFrame:
    """Labelled anomalies among the newest ``limit`` trades (limit first, then filter)."""
    return reports.labelled_only(recent_trades(spark, base, limit))


def report_columns(spark: SparkSession, base: str, limit: int = 100) -> DataFrame:
    return reports.report_columns(recent_trades(spark, base, limit))


def symbol_time_series(spark: SparkSession, base: str, symbol: str | None = None,
                       hours: float | None = None) -> DataFrame:
    trades = tables.trades_table(spark, base)
    symbol = symbol if symbol is not None else reports.busiest_symbol(trades)
    return reports.time_series(trades, symbol, hours)


def symbol_time_series_lookback(spark: SparkSession, base: str) -> DataFrame:
    return symbol_time_series(spark, base, hours=3)


def series_anomalies(spark: SparkSession, base: str) -> DataFrame:
    return reports.labelled_only(symbol_time_series(spark, base))


def lookback_filter(spark: SparkSession, base: str, hours: float | None = 6) -> DataFrame:
    return reports.lookback(tables.trades_table(spark, base), hours)


def symbol_summary(spark: SparkSession, base: str, hours: float | None = None) -> DataFrame:
    return reports.symbol_summary(reports.lookback(tables.trades_table(spark, base), hours))


def symbol_summary_lookback(spark: SparkSession, base: str) -> DataFrame:
    return symbol_summary(spark, base, hours=24)


def overall_metrics(spark: SparkSession, base: str, hours: float | None = None) -> DataFrame:
    return reports.overall_metrics(reports.lookback(tables.trades_table(spark, base), hours))


def overall_metrics_lookback(spark: SparkSession, base: str) -> DataFrame:
    return overall_metrics(spark, base, hours=1)


def volume_share(spark: SparkSession, base: str) -> DataFrame:
    return reports.volume_share(tables.trades_table(spark, base))


def distinct_symbols(spark: SparkSession, base: str) -> DataFrame:
    return reports.distinct_symbols(tables.trades_table(spark, base))


def trade_counts_total(spark: SparkSession, base: str) -> DataFrame:
    return reports.trade_count_total(tables.trades_table(spark, base))


def trade_counts_by_symbol(spark: SparkSession, base: str) -> DataFrame:
    return reports.trade_counts_by_symbol(tables.trades_table(spark, base))


def high_volume_alerts(spark: SparkSession, base: str) -> DataFrame:
    return reports.high_volume_alerts(tables.trades_table(spark, base))


def trade_value(spark: SparkSession, base: str) -> DataFrame:
    return reports.trade_value_check(tables.trades_table(spark, base))


def tumbling_metrics(spark: SparkSession, base: str, size: str = "60 seconds") -> DataFrame:
    return windows.window_metrics(tables.trades_table(spark, base), size)


def tumbling_metrics_hourly(spark: SparkSession, base: str) -> DataFrame:
    return tumbling_metrics(spark, base, "1 hour")


def tumbling_metrics_daily(spark: SparkSession, base: str) -> DataFrame:
    return tumbling_metrics(spark, base, "1 day")


def sliding_metrics(spark: SparkSession, base: str) -> DataFrame:
    return windows.window_metrics(tables.trades_table(spark, base), "5 minutes", "1 minute")


def window_totals(spark: SparkSession, base: str) -> DataFrame:
    return windows.window_totals(tumbling_metrics(spark, base))


def consumer_lag(spark: SparkSession, base: str) -> DataFrame:
    return positions.consumer_lag(tables.commits_table(spark, base), tables.messages_table(spark, base))
