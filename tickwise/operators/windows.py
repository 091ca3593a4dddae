"""Per-symbol trade metrics over event-time windows.

Windows are epoch-aligned ``[start, start + size)`` over zone-less times.
Aggregation is a hash aggregate with a map-side partial step, so only one
partial row per (window, symbol) and input partition crosses the shuffle; the
state per key is constant (sums, count, extremes), never the trades.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions.money import mean_price
from tickwise.schemas import METRICS_SCHEMA

METRIC_COLUMNS = [f.name for f in METRICS_SCHEMA.fields]


def partial_columns(price: Column = None, volume: Column = None, value: Column = None) -> list[Column]:
    """Aggregates from which the six measures are finished; combinable across batches."""
    price = F.col("price") if price is None else price
    volume = F.col("volume") if volume is None else volume
    value = F.col("total_value") if value is None else value
    return [
        F.sum(price).alias("price_sum"),
        F.count(F.lit(1)).alias("n"),
        F.min(price).alias("min_price"),
        F.max(price).alias("max_price"),
        F.sum(volume.cast("long")).alias("total_volume"),
        F.sum(value).alias("value_sum"),
    ]


def finish(partials: DataFrame) -> DataFrame:
    """Turn partial aggregates into the stored metric columns and types."""
    return partials.select(
        "window_start", "window_end", "symbol",
        mean_price(F.col("price_sum"), F.col("n")).alias("avg_price"),
        F.col("min_price").cast("decimal(10,2)").alias("min_price"),
        F.col("max_price").cast("decimal(10,2)").alias("max_price"),
        F.col("total_volume").cast("long").alias("total_volume"),
        F.col("n").cast("int").alias("trade_count"),
        F.col("value_sum").cast("decimal(20,2)").alias("total_value"),
    )


def window_bounds(ts: Column, size: str, slide: str | None = None) -> Column:
    """The ``window`` struct (start, end) of ``ts``; sliding when ``slide`` is given."""
    return F.window(ts, size, slide) if slide else F.window(ts, size)


def window_partials(trades: DataFrame, size: str = "60 seconds", slide: str | None = None,
                    ts_col: str = "timestamp") -> DataFrame:
    """Partial aggregates per (window_start, window_end, symbol)."""
    w = window_bounds(F.col(ts_col), size, slide)
    return (trades.groupBy(w.alias("w"), "symbol")
                  .agg(*partial_columns())
                  .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "symbol", "price_sum", "n", "min_price", "max_price", "total_volume", "value_sum"))


def window_metrics(trades: DataFrame, size: str = "60 seconds", slide: str | None = None,
                   ts_col: str = "timestamp") -> DataFrame:
    """The six measures per symbol and window; empty windows produce no row.

    ``size``/``slide`` are Spark interval strings: ``"60 seconds"`` tumbling by
    default, ``("5 minutes", "1 minute")`` for the sliding variant, ``"1 day"``
    for calendar days of the zone-less time.
    """
    return finish(window_partials(trades, size, slide, ts_col))


def metrics_by_start(trades: DataFrame, start_col: str, size_seconds: int = 60) -> DataFrame:
    """Measures grouped by a precomputed window start column (late-row policies)."""
    partials = (trades.groupBy(F.col(start_col).alias("window_start"), "symbol")
                      .agg(*partial_columns())
                      .withColumn("window_end", F.col("window_start") + F.make_dt_interval(secs=F.lit(size_seconds))))
    return finish(partials)


def window_totals(metrics: DataFrame) -> DataFrame:
    """Per window: trades across symbols and the number of symbols traded."""
    return (metrics.groupBy("window_start", "window_end")
                   .agg(F.sum("trade_count").cast("long").alias("trade_count"),
                        F.count(F.lit(1)).alias("symbol_count")))


def hourly_active_symbols(trades: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per one-hour window: exact trade count and an HLL++ estimate of distinct symbols.

    The estimate keeps a fixed-size sketch per window instead of the symbol set,
    so it also runs as a streaming aggregate with bounded state.
    """
    w = F.window("timestamp", "1 hour")
    return (trades.groupBy(w.alias("w"))
                  .agg(F.count(F.lit(1)).alias("exact_trades"),
                       F.approx_count_distinct("symbol", rsd).alias("approx_symbols"))
                  .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "exact_trades", F.col("approx_symbols").cast("long").alias("approx_symbols")))


TUMBLING_METRICS_SQL = """
WITH t AS (
  SELECT time_bucket(INTERVAL '{size} seconds', "timestamp", TIMESTAMP '1970-01-01') AS window_start,
         symbol, price, volume, total_value
  FROM trades
), g AS (
  SELECT window_start, symbol, CAST(sum(price * 100) AS HUGEINT) AS s, count(*) AS n,
         min(price) AS min_price, max(price) AS max_price,
         CAST(sum(volume) AS BIGINT) AS total_volume, sum(total_value) AS total_value
  FROM t GROUP BY window_start, symbol
)
SELECT window_start, window_start + INTERVAL '{size} seconds' AS window_end, symbol,
       CAST(CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(38,0)) / 100 AS DECIMAL(10,2)) AS avg_price,
       min_price, max_price, total_volume, CAST(n AS INTEGER) AS trade_count,
       CAST(total_value AS DECIMAL(20,2)) AS total_value
FROM g
"""

SLIDING_METRICS_SQL = """
WITH x AS (
  SELECT time_bucket(INTERVAL '60 seconds', "timestamp", TIMESTAMP '1970-01-01') - INTERVAL (k * 60) SECOND
           AS window_start, symbol, price, volume, total_value
  FROM trades, range(0, 5) AS r(k)
), g AS (
  SELECT window_start, symbol, CAST(sum(price * 100) AS HUGEINT) AS s, count(*) AS n,
         min(price) AS min_price, max(price) AS max_price,
         CAST(sum(volume) AS BIGINT) AS total_volume, sum(total_value) AS total_value
  FROM x GROUP BY window_start, symbol
)
SELECT window_start, window_start + INTERVAL '300 seconds' AS window_end, symbol,
       CAST(CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(38,0)) / 100 AS DECIMAL(10,2)) AS avg_price,
       min_price, max_price, total_volume, CAST(n AS INTEGER) AS trade_count,
       CAST(total_value AS DECIMAL(20,2)) AS total_value
FROM g
"""

WINDOW_TOTALS_SQL = """
SELECT time_bucket(INTERVAL '60 seconds', "timestamp", TIMESTAMP '1970-01-01') AS window_start,
       time_bucket(INTERVAL '60 seconds', "timestamp", TIMESTAMP '1970-01-01') + INTERVAL '60 seconds' AS window_end,
       count(*) AS trade_count, count(DISTINCT symbol) AS symbol_count
FROM trades GROUP BY 1, 2
"""
