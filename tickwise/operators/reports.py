"""Dashboard reports over the stored trades table.

Every report is a declarative plan: filters are literal predicates on the
scan (so Parquet row groups are skipped), top-N uses ``TakeOrderedAndProject``
instead of a global sort, and headline numbers are rolled up from per-symbol
partial aggregates so the exact distinct-symbol count needs no set of symbols
in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.functions.money import dollars, grouped

TRADE_COLUMNS = ["trade_id", "timestamp", "symbol", "price", "volume", "trade_type",
                 "total_value", "is_anomaly"]

HIGH_VOLUME_THRESHOLD = 50000
HIGH_VOLUME_REASON = "High Volume"


def per_symbol_sorted(df: DataFrame, *order: Column) -> DataFrame:
    """Sort a finished table with one row per symbol in a single task.

    The aggregate before it stays parallel; only its rows, bounded by the
    number of symbols, move to the sorting task.
    """
    return df.repartition(1).sortWithinPartitions(*order)


def _flag_count(flag: Column) -> Column:
    """1 for true, 0 for false or null, summed; null over no rows."""
    return F.sum(F.when(flag, 1).otherwise(0)).cast("long")


def ntz_literal(value: dt.datetime) -> Column:
    """A zone-less timestamp literal, independent of the session and host time zones."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def latest_time(trades: DataFrame) -> dt.datetime | None:
    """The largest trade timestamp (one scalar), the default reference time."""
    return trades.agg(F.max("timestamp")).first()[0]


def lookback(trades: DataFrame, hours: float | None, as_of: dt.datetime | None = None) -> DataFrame:
    """Trades strictly newer than ``as_of - hours``; no upper bound.

    ``hours`` of None or 0 keeps every trade. ``as_of`` defaults to the newest
    stored trade. The bound is a literal, so the comparison is pushed into the
    Parquet scan.
    """
    if not hours:
        return trades
    if as_of is None:
        as_of = latest_time(trades)
        if as_of is None:
            return trades
    horizon = as_of - dt.timedelta(hours=hours)
    return trades.where(F.col("timestamp") > ntz_literal(horizon))


def recent_trades(trades: DataFrame, limit: int = 100) -> DataFrame:
    """The newest ``limit`` trades, newest first, ties by trade_id descending."""
    return (trades.select(*TRADE_COLUMNS)
                  .orderBy(F.col("timestamp").desc(), F.col("trade_id").desc())
                  .limit(limit))


def labelled_only(df: DataFrame) -> DataFrame:
    """Rows whose planted label is true (null and false dropped)."""
    return df.where(F.col("is_anomaly") == F.lit(True))


def busiest_symbol(trades: DataFrame) -> str | None:
    """The symbol with most trades, ties broken by the smallest symbol."""
    row = (trades.groupBy("symbol").agg(F.count(F.lit(1)).alias("n"))
                 .orderBy(F.col("n").desc(), F.col("symbol").asc()).first())
    return None if row is None else row["symbol"]


def time_series(trades: DataFrame, symbol: str, hours: float | None = None,
                as_of: dt.datetime | None = None) -> DataFrame:
    """One symbol's trades oldest first: trade_id, timestamp, price, volume, label."""
    if hours and as_of is None:
        as_of = latest_time(trades)
    rows = lookback(trades.where(F.col("symbol") == F.lit(symbol)), hours, as_of)
    return (rows.select("trade_id", "timestamp", "price", "volume", "is_anomaly")
                .orderBy("timestamp", "trade_id"))


def symbol_partials(trades: DataFrame) -> DataFrame:
    """Per-symbol aggregates shared by the summary and the headline."""
    return (trades.groupBy("symbol")
                  .agg(F.count(F.lit(1)).alias("trade_count"),
                       F.sum("price").alias("price_sum"),
                       F.min("price").alias("min_price"),
                       F.max("price").alias("max_price"),
                       F.sum(F.col("volume").cast("long")).alias("total_volume"),
                       F.sum("total_value").alias("total_value"),
                       _flag_count(F.col("is_anomaly")).alias("anomaly_count"),
                       F.max("timestamp").alias("last_trade")))


def summary_from_partials(partials: DataFrame) -> DataFrame:
    out = (partials.select(
                "symbol", F.col("trade_count").cast("long").alias("trade_count"),
                (F.col("price_sum").cast("double") / F.col("trade_count")).alias("avg_price"),
                F.col("min_price").cast("decimal(10,2)").alias("min_price"),
                F.col("max_price").cast("decimal(10,2)").alias("max_price"),
                F.col("total_volume").cast("long").alias("total_volume"),
                F.col("total_value").cast("decimal(25,2)").alias("total_value"),
                F.col("anomaly_count").cast("long").alias("anomaly_count"),
                F.col("last_trade").cast("timestamp_ntz").alias("last_trade")))
    return per_symbol_sorted(out, F.col("total_value").desc(), F.col("symbol").asc())


def symbol_summary(trades: DataFrame) -> DataFrame:
    """Per symbol: count, unrounded mean, extremes, sums, labelled anomalies, last trade."""
    return summary_from_partials(symbol_partials(trades))


def overall_from_partials(partials: DataFrame) -> DataFrame:
    """One headline row rolled up from per-symbol partial aggregates."""
    return partials.agg(
        F.coalesce(F.sum("trade_count"), F.lit(0)).cast("long").alias("total_trades"),
        F.sum("total_volume").cast("long").alias("total_volume"),
        F.sum("total_value").cast("decimal(25,2)").alias("total_value"),
        (F.sum("price_sum").cast("double") / F.sum("trade_count")).alias("avg_price"),
        F.count(F.lit(1)).alias("active_symbols"),
        F.sum("anomaly_count").cast("long").alias("anomaly_count"),
        F.max("last_trade").cast("timestamp_ntz").alias("last_update"))


def overall_metrics(trades: DataFrame) -> DataFrame:
    """One row: totals, mean price, exact active symbols, labelled anomalies, latest time."""
    return overall_from_partials(symbol_partials(trades))


def volume_share(trades: DataFrame) -> DataFrame:
    """Each symbol's share of all traded volume (the pie chart's numbers)."""
    per_symbol = trades.groupBy("symbol").agg(F.sum(F.col("volume").cast("long")).alias("total_volume"))
    # One row per symbol here, so the grand total window is over a small table.
    total = F.sum("total_volume").over(Window.partitionBy())
    return per_symbol.select("symbol", "total_volume",
                             F.try_divide(F.col("total_volume").cast("double"), total.cast("double")).alias("share"))


def distinct_symbols(trades: DataFrame) -> DataFrame:
    """Distinct symbols, compared exactly, sorted by code point."""
    return per_symbol_sorted(trades.select("symbol").distinct(), F.col("symbol").asc())


def trade_count_total(trades: DataFrame) -> DataFrame:
    return trades.agg(F.count(F.lit(1)).alias("trade_count"))


def trade_counts_by_symbol(trades: DataFrame) -> DataFrame:
    counts = trades.groupBy("symbol").agg(F.count(F.lit(1)).alias("trade_count"))
    return per_symbol_sorted(counts, F.col("trade_count").desc(), F.col("symbol").asc())


def high_volume_alerts(trades: DataFrame, threshold: int = HIGH_VOLUME_THRESHOLD,
                       reason: str = HIGH_VOLUME_REASON, keep: list[str] | None = None) -> DataFrame:
    """One alert per trade with volume strictly above ``threshold``; stateless, so it streams."""
    keep = keep if keep is not None else ["trade_id"]
    return (trades.where(F.col("volume") > threshold)
                  .select(*keep, "timestamp", "symbol", "price", "volume", F.lit(reason).alias("reason")))


def trade_value_check(trades: DataFrame) -> DataFrame:
    """price * volume rounded to cents, compared with the value sent."""
    computed = (F.col("price") * F.col("volume")).try_cast("decimal(15,2)")
    return trades.select("trade_id", "total_value", computed.alias("computed_value"),
                         (~computed.eqNullSafe(F.col("total_value"))).alias("differs"))


def report_columns(recent: DataFrame) -> DataFrame:
    """Display text: dollar price, grouped volume, dollar value with grouping, yes/no label."""
    return recent.select(
        "trade_id",
        dollars(F.col("price")).alias("price_text"),
        grouped(F.col("volume"), 0).alias("volume_text"),
        F.concat(F.lit("$"), grouped(F.col("total_value"), 2)).alias("value_text"),
        F.when(F.col("is_anomaly") == F.lit(True), F.lit("⚠️ Yes")).otherwise(F.lit("No")).alias("anomaly_text"))


RECENT_TRADES_SQL = """
SELECT trade_id, "timestamp", symbol, price, volume, trade_type, total_value, is_anomaly
FROM trades ORDER BY "timestamp" DESC, trade_id DESC LIMIT {limit}
"""

SYMBOL_SUMMARY_SQL = """
SELECT symbol, count(*) AS trade_count,
       CAST(sum(price) AS DOUBLE) / count(*) AS avg_price,
       min(price) AS min_price, max(price) AS max_price,
       CAST(sum(volume) AS BIGINT) AS total_volume,
       CAST(sum(total_value) AS DECIMAL(25,2)) AS total_value,
       CAST(sum(CASE WHEN is_anomaly THEN 1 ELSE 0 END) AS BIGINT) AS anomaly_count,
       max("timestamp") AS last_trade
FROM trades {where}
GROUP BY symbol ORDER BY total_value DESC, symbol
"""

OVERALL_METRICS_SQL = """
SELECT count(*) AS total_trades, CAST(sum(volume) AS BIGINT) AS total_volume,
       CAST(sum(total_value) AS DECIMAL(25,2)) AS total_value,
       CAST(sum(price) AS DOUBLE) / count(*) AS avg_price,
       count(DISTINCT symbol) AS active_symbols,
       CAST(sum(CASE WHEN is_anomaly THEN 1 ELSE 0 END) AS BIGINT) AS anomaly_count,
       max("timestamp") AS last_update
FROM trades {where}
"""

LOOKBACK_WHERE = """WHERE "timestamp" > (SELECT max("timestamp") FROM trades) - INTERVAL '{hours} hours'"""

LOOKBACK_FILTER_SQL = """SELECT * FROM trades """ + LOOKBACK_WHERE

TIME_SERIES_SQL = """
WITH busiest AS (
  SELECT symbol FROM trades GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 1
)
SELECT trade_id, "timestamp", price, volume, is_anomaly FROM trades
WHERE symbol = (SELECT symbol FROM busiest) {extra}
ORDER BY "timestamp", trade_id
"""

VOLUME_SHARE_SQL = """
SELECT symbol, CAST(sum(volume) AS BIGINT) AS total_volume,
       CAST(sum(volume) AS DOUBLE) / NULLIF(CAST(sum(sum(volume)) OVER () AS DOUBLE), 0) AS share
FROM trades GROUP BY symbol
"""

DISTINCT_SYMBOLS_SQL = "SELECT DISTINCT symbol FROM trades ORDER BY symbol"

TRADE_COUNT_TOTAL_SQL = "SELECT count(*) AS trade_count FROM trades"

TRADE_COUNTS_BY_SYMBOL_SQL = """
SELECT symbol, count(*) AS trade_count FROM trades GROUP BY symbol ORDER BY trade_count DESC, symbol
"""

HIGH_VOLUME_ALERTS_SQL = """
SELECT trade_id, "timestamp", symbol, price, volume, 'High Volume' AS reason
FROM trades WHERE volume > 50000
"""

TRADE_VALUE_SQL = """
SELECT trade_id, total_value, CAST(price * volume AS DECIMAL(15,2)) AS computed_value,
       CAST(price * volume AS DECIMAL(15,2)) IS DISTINCT FROM total_value AS differs
FROM trades
"""

REPORT_COLUMNS_SQL = """
WITH r AS (
  SELECT * FROM trades ORDER BY "timestamp" DESC, trade_id DESC LIMIT 100
)
SELECT trade_id,
       '$' || CAST(price AS VARCHAR) AS price_text,
       format('{{:,}}', volume) AS volume_text,
       '$' || format('{{:,.2f}}', total_value) AS value_text,
       CASE WHEN is_anomaly THEN '⚠️ Yes' ELSE 'No' END AS anomaly_text
FROM r
"""
