"""The thirteen detector features, as row-based window columns per symbol.

Rows of each symbol are ordered by (timestamp, trade_id). Frames count rows,
include the current row and are shorter at the start of a symbol's history.
Divisions use ``try_divide`` so a zero divisor gives null; the model input
(``fill_undefined``) then turns null, NaN and infinity into 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from tickwise.functions.money import cents, from_cents
from tickwise.operators import rowframes
from tickwise.schemas import FEATURES

LOOKBACK = 9  # frames of 10 rows: the current one and up to 9 before it


def change(x: Column, w: WindowSpec) -> Column:
    """Relative change from the previous row: x / previous - 1 (null first or after a 0)."""
    return F.try_divide(x, F.lag(x).over(w)) - F.lit(1.0)


def feature_columns(w: WindowSpec) -> dict[str, Column]:
    """Feature expressions over a window ordered within one symbol."""
    price = F.col("price").cast("double")
    volume = F.col("volume").cast("double")
    last10 = w.rowsBetween(-9, 0)
    last5 = w.rowsBetween(-4, 0)
    volume_ma = F.avg(volume).over(last10)
    mean_price = lambda rows: from_cents(F.sum(cents(F.col("price"))).over(rows) / F.count("price").over(rows))
    price_ma_10 = mean_price(last10)
    return {
        "price_change": change(price, w),
        "price_volatility": F.stddev_samp(price).over(last10),
        "volume_change": change(volume, w),
        "volume_ma": volume_ma,
        "volume_ratio": F.try_divide(volume, volume_ma),
        "price_ma_5": mean_price(last5),
        "price_ma_10": price_ma_10,
        "price_deviation_from_ma": F.try_divide(price - price_ma_10, price_ma_10),
    }


def with_features(trades: DataFrame, chunk_rows: int = rowframes.DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Trades with the raw window features (nulls kept), skew-safe per symbol."""
    return rowframes.with_row_frames(trades, feature_columns, LOOKBACK, chunk_rows=chunk_rows)


def fill_undefined(x: Column) -> Column:
    """null, NaN and +/-infinity become 0."""
    d = x.cast("double")
    return F.when(d.isNull() | F.isnan(d) | (F.abs(d) == F.lit(float("inf"))), F.lit(0.0)).otherwise(d)


def feature_table(with_raw: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The thirteen model features in order, every undefined value replaced by 0."""
    keep = keep if keep is not None else ["trade_id", "symbol"]
    ts = F.col("timestamp")
    derived = {"hour": F.hour(ts), "minute": F.minute(ts)}
    cols = []
    for name in FEATURES:
        src = derived.get(name, F.col(name))
        cols.append(fill_undefined(src).alias(name))
    return with_raw.select(*keep, *cols)


FEATURES_SQL = """
WITH t AS (
  SELECT *, CAST(price AS DOUBLE) AS p, CAST(volume AS DOUBLE) AS v FROM {source}
), w AS (
  SELECT trade_id, symbol, "timestamp", p, v, CAST(total_value AS DOUBLE) AS tv,
    CASE WHEN lag(p) OVER o = 0 THEN NULL ELSE p / lag(p) OVER o - 1 END AS price_change,
    stddev_samp(p) OVER (o ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS price_volatility,
    CASE WHEN lag(v) OVER o = 0 THEN NULL ELSE v / lag(v) OVER o - 1 END AS volume_change,
    avg(v) OVER (o ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS volume_ma,
    CAST(sum(CAST(round(p * 100) AS BIGINT)) OVER (o ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS DOUBLE) / count(p) OVER (o ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) / 100 AS price_ma_5,
    CAST(sum(CAST(round(p * 100) AS BIGINT)) OVER (o ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS DOUBLE) / count(p) OVER (o ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) / 100 AS price_ma_10
  FROM t WINDOW o AS (PARTITION BY symbol ORDER BY "timestamp", trade_id)
)
SELECT trade_id, symbol, p AS price, v AS volume, tv AS total_value, price_change, price_volatility,
  volume_change, volume_ma, CASE WHEN volume_ma = 0 THEN NULL ELSE v / volume_ma END AS volume_ratio,
  CAST(hour("timestamp") AS DOUBLE) AS hour, CAST(minute("timestamp") AS DOUBLE) AS minute,
  price_ma_5, price_ma_10,
  CASE WHEN price_ma_10 = 0 THEN NULL ELSE (p - price_ma_10) / price_ma_10 END AS price_deviation_from_ma
FROM w
"""

PCT_CHANGE_SQL = "SELECT trade_id, symbol, price_change, volume_change FROM ({features})"
ROLLING_VOLATILITY_SQL = "SELECT trade_id, symbol, price_volatility FROM ({features})"
MOVING_AVERAGES_SQL = "SELECT trade_id, symbol, volume_ma, price_ma_5, price_ma_10 FROM ({features})"
MA_RATIOS_SQL = "SELECT trade_id, symbol, volume_ratio, price_deviation_from_ma FROM ({features})"

FILLED_FEATURES_SQL = """
SELECT trade_id, symbol, {cols} FROM ({features})
"""


def filled_features_sql(features_sql: str) -> str:
    cols = ", ".join(
        f"CASE WHEN {c} IS NULL OR isnan({c}) OR isinf({c}) THEN 0.0 ELSE {c} END AS {c}" for c in FEATURES)
    return FILLED_FEATURES_SQL.format(cols=cols, features=features_sql)
