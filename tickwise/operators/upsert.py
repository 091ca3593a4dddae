"""Merge freshly computed window metrics into a stored metrics table.

On a key conflict the six measures are replaced (never added) and the stored
``created_at`` is kept; keys not produced are left as they are. The merge is a
single full outer join on the key, so both sides are shuffled once by key.
Applying the same new rows twice yields the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.schemas import METRIC_KEYS, METRIC_MEASURES, STORED_METRICS_SCHEMA

STORED_COLUMNS = [f.name for f in STORED_METRICS_SCHEMA.fields]


def merge_metrics(stored: DataFrame, new: DataFrame, created_at: Column | None = None) -> DataFrame:
    """Stored metrics with ``new`` rows upserted on (window_start, window_end, symbol)."""
    created_at = F.localtimestamp() if created_at is None else created_at
    s = stored.select(*METRIC_KEYS, *[F.col(m).alias(f"_s_{m}") for m in METRIC_MEASURES],
                      F.col("created_at").alias("_s_created_at"), F.lit(True).alias("_s_present"))
    n = new.select(*METRIC_KEYS, *[F.col(m).alias(f"_n_{m}") for m in METRIC_MEASURES],
                   F.lit(True).alias("_n_present"))
    joined = s.join(n, METRIC_KEYS, "full_outer")
    fresh = F.col("_n_present").isNotNull()
    measures = [F.when(fresh, F.col(f"_n_{m}")).otherwise(F.col(f"_s_{m}")).alias(m) for m in METRIC_MEASURES]
    # Existing keys keep their stored created_at, even when it is null.
    kept = F.when(F.col("_s_present").isNotNull(), F.col("_s_created_at")).otherwise(created_at.cast("timestamp_ntz"))
    return joined.select(*METRIC_KEYS, *measures, kept.alias("created_at"))


def compare_metrics(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Key-by-key status of stored versus recomputed metrics, and the count difference."""
    s = stored.select(*METRIC_KEYS, *[F.col(m).alias(f"_s_{m}") for m in METRIC_MEASURES],
                      F.lit(True).alias("_s"))
    r = recomputed.select(*METRIC_KEYS, *[F.col(m).alias(f"_r_{m}") for m in METRIC_MEASURES],
                          F.lit(True).alias("_r"))
    j = s.join(r, METRIC_KEYS, "full_outer")
    same = F.lit(True)
    for m in METRIC_MEASURES:
        same = same & F.col(f"_s_{m}").eqNullSafe(F.col(f"_r_{m}"))
    both = F.col("_s").isNotNull() & F.col("_r").isNotNull()
    status = (F.when(both & same, "match").when(both, "differs")
               .when(F.col("_s").isNotNull(), "not_recomputed").otherwise("not_stored"))
    return j.select(*METRIC_KEYS, status.alias("status"),
                    (F.col("_r_trade_count") - F.col("_s_trade_count")).cast("int").alias("count_diff"))


def _recomputed_sql() -> str:
    from tickwise.operators.late import METRICS_BY_START_SQL
    from tickwise.operators.validate import VALID_TRADES_SQL

    rows = ("SELECT *, time_bucket(INTERVAL '60 seconds', \"timestamp\", TIMESTAMP '1970-01-01') AS own_start "
            "FROM (" + VALID_TRADES_SQL + ")")
    return METRICS_BY_START_SQL.format(rows=rows, start="own_start", where="")


METRICS_RECONCILIATION_SQL = """
WITH r AS (""" + _recomputed_sql() + """)
SELECT window_start, window_end, symbol,
  CASE WHEN s.symbol IS NOT NULL AND r.symbol IS NOT NULL
            AND s.avg_price IS NOT DISTINCT FROM r.avg_price AND s.min_price IS NOT DISTINCT FROM r.min_price
            AND s.max_price IS NOT DISTINCT FROM r.max_price AND s.total_volume IS NOT DISTINCT FROM r.total_volume
            AND s.trade_count IS NOT DISTINCT FROM r.trade_count AND s.total_value IS NOT DISTINCT FROM r.total_value
       THEN 'match'
       WHEN s.symbol IS NOT NULL AND r.symbol IS NOT NULL THEN 'differs'
       WHEN s.symbol IS NOT NULL THEN 'not_recomputed' ELSE 'not_stored' END AS status,
  CAST(r.trade_count - s.trade_count AS INTEGER) AS count_diff
FROM stock_metrics s FULL OUTER JOIN r USING (window_start, window_end, symbol)
"""
