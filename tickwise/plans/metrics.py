"""Window-metric jobs over the streamed trades, replayed from the message table.

Late-row policies follow arrival order (message timestamp, partition,
offset), which the message table records, so a replay reproduces exactly what
a stream would have decided row by row.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tickwise.operators import late
from tickwise.plans.ingest import validate_trades
from tickwise.session import checkpoint_root, job_dir, written
from tickwise.sources import tables
from tickwise.streaming.tables import MetricsTable

log = logging.getLogger(__name__)


def classified_trades(spark: SparkSession, base: str) -> DataFrame:
    return late.classify(written(validate_trades(spark, base), "valid-trades"))


def late_drop_metrics(spark: SparkSession, base: str) -> DataFrame:
    """Metrics without late rows; how many were dropped goes to the log."""
    checkpoint_root(spark)
    classified = classified_trades(spark, base).checkpoint()
    log.info("%d trades dropped as late", late.dropped_total(classified).first()[0] or 0)
    return late.drop_metrics(classified)


def late_fold_metrics(spark: SparkSession, base: str) -> DataFrame:
    return late.fold_metrics(classified_trades(spark, base))


def late_row_counts(spark: SparkSession, base: str) -> DataFrame:
    return late.late_counts(classified_trades(spark, base))


def repair_late_windows(spark: SparkSession, base: str, stored: MetricsTable | None = None) -> DataFrame:
    """Correct the stored metrics of windows that lost late trades; returns the corrected rows.

    Without ``stored``, a copy of the folder's metrics table is corrected. Running it again changes nothing more.
    """
    stored = stored or MetricsTable(spark, f"{job_dir(spark, 'late-repair')}/table", tables.table_path(base, "stock_metrics"))
    checkpoint_root(spark)
    repaired = late.repaired_metrics(classified_trades(spark, base).checkpoint()).checkpoint()
    stored.upsert(repaired.drop("late_count"))
    return repaired
