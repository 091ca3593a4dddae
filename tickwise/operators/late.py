"""Late-row policies in arrival order: watermark drop and single-clock fold.

Both depend on a running maximum of event time in arrival order (message
timestamp, partition, offset). A global running maximum would put every row
in one task, so it is computed in two levels:

1. rows are cut into blocks that arrived one after another, of about ``block_rows``
   rows each however many arrive at once; a window per block gives the running
   maximum within the block;
2. one row per block gives each block the maximum over all earlier blocks,
   which is joined back.

Drop rule: a row is late when its window end is at or before the largest
event time among strictly earlier rows, minus the delay. Fold rule: a row is
counted in the window of the largest event time seen so far, itself included
(flooring is monotone, so that is the largest own window start so far).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators import windows
from tickwise.operators.ingest import ARRIVAL_ORDER
from tickwise.session import written

WATERMARK_DELAY_SECONDS = 5
WINDOW_SECONDS = 60
#: Rows that one task brings into arrival order.
BLOCK_ROWS = 1_000_000


def _floor(ts: Column, seconds: int) -> Column:
    return F.window(ts, f"{seconds} seconds").start


def with_running_max(valid: DataFrame, block_rows: int = BLOCK_ROWS, seed_max: Column | None = None) -> DataFrame:
    """Add ``prior_max`` (largest event time strictly earlier in arrival order) and
    ``seen_max`` (largest event time up to and including the row).

    ``valid`` is read more than once. ``seed_max`` is a carried maximum from earlier input
    (a stream's previous batches); null for a whole table.
    """
    blocks = 1 + valid.count() // block_rows
    if blocks == 1:
        blocked = valid.withColumn("_block", F.lit(0))
    else:
        # The bounds between blocks are sampled, so the rows are written with their block's number.
        blocked = written(valid.repartitionByRange(blocks, *ARRIVAL_ORDER).withColumn("_block", F.spark_partition_id()), "arrival-blocks")
    w = Window.partitionBy("_block").orderBy(*ARRIVAL_ORDER)
    in_block = (blocked
                .withColumn("_prior_in_block", F.max("timestamp").over(w.rowsBetween(Window.unboundedPreceding, -1)))
                .withColumn("_seen_in_block", F.max("timestamp").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    before = seed_max
    if blocks > 1:
        earlier = (blocked.groupBy("_block").agg(F.max("timestamp").alias("_block_max"))
                   .withColumn("_before", F.max("_block_max").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)))
                   .select("_block", "_before"))
        in_block = in_block.join(earlier, "_block", "left")
        before = F.col("_before") if seed_max is None else F.greatest(F.col("_before"), seed_max)
    latest = lambda inside: F.col(inside) if before is None else F.greatest(before, F.col(inside))
    return (in_block.withColumn("prior_max", latest("_prior_in_block")).withColumn("seen_max", latest("_seen_in_block"))
                    .drop("_block", "_prior_in_block", "_seen_in_block", "_before"))


def classify(valid: DataFrame, delay_seconds: int = WATERMARK_DELAY_SECONDS,
             window_seconds: int = WINDOW_SECONDS, block_rows: int = BLOCK_ROWS,
             seed_max: Column | None = None, slide_seconds: int | None = None) -> DataFrame:
    """Each valid row with its own window, ``dropped`` flag and folded ``effective_start``.

    A row is dropped when the last window that holds it has closed; with
    ``slide_seconds`` that is the last of its sliding windows.
    """
    rm = with_running_max(valid, block_rows, seed_max)
    own = _floor(F.col("timestamp"), window_seconds)
    last_start = _floor(F.col("timestamp"), slide_seconds) if slide_seconds else own
    own_end = last_start + F.make_dt_interval(secs=F.lit(window_seconds))
    watermark = F.col("prior_max") - F.make_dt_interval(secs=F.lit(delay_seconds))
    return (rm.withColumn("own_start", own)
              .withColumn("dropped", F.coalesce(own_end <= watermark, F.lit(False)))
              .withColumn("effective_start", _floor(F.col("seen_max"), window_seconds)))


def drop_metrics(classified: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Event-time window metrics of the rows the watermark keeps."""
    return windows.window_metrics(classified.where(~F.col("dropped")), f"{window_seconds} seconds")


def fold_metrics(classified: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Metrics where each row counts in the window open when it arrived."""
    return windows.metrics_by_start(classified, "effective_start", window_seconds)


def repaired_metrics(classified: DataFrame, window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Full metrics of the windows that lost late rows, those rows included, and how many each had lost."""
    lost = (classified.where("dropped").groupBy(F.col("own_start").alias("window_start"), "symbol")
                      .agg(F.count(F.lit(1)).alias("late_count")))
    return windows.window_metrics(classified, f"{window_seconds} seconds").join(lost, ["window_start", "symbol"]).select(
        "window_start", "window_end", "symbol", "avg_price", "min_price", "max_price", "total_volume", "trade_count",
        "total_value", "late_count")


def late_counts(classified: DataFrame) -> DataFrame:
    """Per source partition: valid rows, rows dropped, rows folded into a later window."""
    return (classified.groupBy("partition")
                      .agg(F.count(F.lit(1)).alias("valid_rows"),
                           F.sum(F.col("dropped").cast("long")).alias("dropped_rows"),
                           F.sum((F.col("effective_start") != F.col("own_start")).cast("long")).alias("folded_rows")))


def dropped_total(classified: DataFrame) -> DataFrame:
    """Number of rows dropped as late (one row)."""
    return classified.agg(F.sum(F.col("dropped").cast("long")).alias("dropped_rows"))


LATE_CLASSIFIED_SQL = """
WITH v AS ({valid}), r AS (
  SELECT *,
    max("timestamp") OVER (ORDER BY arrived_at, partition, "offset"
                           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max,
    max("timestamp") OVER (ORDER BY arrived_at, partition, "offset"
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seen_max
  FROM v
)
SELECT *, time_bucket(INTERVAL '60 seconds', "timestamp", TIMESTAMP '1970-01-01') AS own_start,
  coalesce(time_bucket(INTERVAL '60 seconds', "timestamp", TIMESTAMP '1970-01-01') + INTERVAL '60 seconds'
           <= prior_max - INTERVAL '5 seconds', false) AS dropped,
  time_bucket(INTERVAL '60 seconds', seen_max, TIMESTAMP '1970-01-01') AS effective_start
FROM r
"""

METRICS_BY_START_SQL = """
WITH c AS ({rows}), g AS (
  SELECT {start} AS window_start, symbol, CAST(sum(price * 100) AS HUGEINT) AS s, count(*) AS n,
         min(price) AS min_price, max(price) AS max_price,
         CAST(sum(volume) AS BIGINT) AS total_volume, sum(total_value) AS total_value
  FROM c {where} GROUP BY 1, 2
)
SELECT window_start, window_start + INTERVAL '60 seconds' AS window_end, symbol,
       CAST(CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(38,0)) / 100 AS DECIMAL(10,2)) AS avg_price,
       min_price, max_price, total_volume, CAST(n AS INTEGER) AS trade_count,
       CAST(total_value AS DECIMAL(20,2)) AS total_value
FROM g
"""

LATE_ROW_COUNTS_SQL = """
SELECT partition, count(*) AS valid_rows, CAST(sum(CAST(dropped AS INTEGER)) AS BIGINT) AS dropped_rows,
       CAST(sum(CAST(effective_start <> own_start AS INTEGER)) AS BIGINT) AS folded_rows
FROM ({classified}) GROUP BY partition
"""

REPAIRED_METRICS_SQL = """
SELECT m.*, late_count
FROM ({metrics}) m
JOIN (SELECT own_start AS window_start, symbol, count(*) AS late_count FROM ({classified}) WHERE dropped GROUP BY ALL)
USING (window_start, symbol)
"""
