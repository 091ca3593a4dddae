"""The live detector: score every newly stored trade with its symbol's saved model, as it arrives.

The features of a trade look back over its symbol's nine preceding trades. So the job keeps
the last nine of every symbol between batches: at first those of the stored trades in time
order, from then on the new ones in arrival order. Verdicts, skipped symbols and that state
are written under the batch's number. A batch that is repeated after a failure starts from
the state before it and replaces its own output, so no trade is scored twice.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickwise.operators import detector, features, rowframes
from tickwise.operators.ingest import ARRIVAL_ORDER
from tickwise.session import set_aside, ship_package
from tickwise.streaming.tables import Snapshots, TradeStore, exists
from tickwise.streaming.versions import latest_id

log = logging.getLogger(__name__)

#: ``place`` counts back from 1, the symbol's newest trade.
HISTORY_SCHEMA = "symbol string, place int, price decimal(10,2), volume int"
VERDICT_SCHEMA = ("trade_id string, timestamp timestamp_ntz, symbol string, price decimal(10,2), volume int, score double, "
                  "pattern boolean, price_z double, volume_z double, price_flag boolean, volume_flag boolean")
SKIPPED_SCHEMA = "symbol string, skipped_trades bigint"


def newest(trades: DataFrame, *order: str) -> DataFrame:
    """Each symbol's last trades in ``order``, as many as the features look back on."""
    back = Window.partitionBy("symbol").orderBy(*[F.desc(c) for c in order])
    return (trades.withColumn("place", F.row_number().over(back)).where(F.col("place") <= features.LOOKBACK)
                  .select("symbol", "place", "price", "volume"))


def judge(new: DataFrame, history: DataFrame, models: DataFrame) -> DataFrame:
    """The verdicts on ``new`` trades of modelled symbols, given the trades (HISTORY_SCHEMA) before them.

    ``new`` has the trade fields and its arrival order. Symbols are compared exactly.
    """
    framed = rowframes.with_row_frames(_in_order(new, history), features.feature_columns, features.LOOKBACK,
                                       order=ARRIVAL_ORDER, time_col="arrived_at")
    judged = detector.zscores(detector.with_baseline(framed.where("not is_history"), models))
    # The model's features have the names of the fields that they come from.
    judged = judged.withColumns({"sent_price": F.col("price"), "sent_volume": F.col("volume")})
    keep = {"trade_id": "string", "timestamp": "timestamp_ntz", "symbol": "string", "sent_price": "decimal(10,2)", "sent_volume": "int",
            "price_z": "double", "volume_z": "double", "price_flag": "boolean", "volume_flag": "boolean"}
    scored = detector.score_features(features.feature_table(judged, list(keep)), models, new, keep)
    return scored.select("trade_id", "timestamp", "symbol", F.col("sent_price").alias("price"), F.col("sent_volume").alias("volume"),
                         "score", "pattern", "price_z", "volume_z", "price_flag", "volume_flag")


def _in_order(new: DataFrame, history: DataFrame) -> DataFrame:
    """New trades and those before them, which sort as if they had arrived in 1970."""
    before = history.select("symbol", "price", "volume", F.lit("1970-01-01").cast("timestamp_ntz").alias("arrived_at"),
                            F.lit(-1).alias("partition"), (-F.col("place")).cast("bigint").alias("offset"), F.lit(True).alias("is_history"))
    return new.withColumn("is_history", F.lit(False)).unionByName(before, allowMissingColumns=True)


class LiveDetector:
    """Scores the new trades of each ingest batch; give its ``process`` to the ingest job."""

    def __init__(self, spark: SparkSession, models: DataFrame, store: TradeStore, work_dir: str):
        self.spark = spark
        self.models = models
        self.store = store
        self.work_dir = work_dir.rstrip("/")
        self.snapshots = Snapshots(spark)
        ship_package(spark)

    def _history_before(self, batch_id: int) -> DataFrame:
        last = latest_id(self.spark, f"{self.work_dir}/history", before=batch_id)
        if last is None:
            return newest(self.store.read(before_batch=batch_id), *detector.BY_TIME)
        return self.spark.read.schema(HISTORY_SCHEMA).parquet(f"{self.work_dir}/history/{last}")

    def process(self, new: DataFrame, batch_id: int) -> None:
        """Score the trades that the batch stored (trade fields and arrival order)."""
        with set_aside(self._history_before(batch_id), f"{self.work_dir}/before") as history:
            judge(new, history, self.models).write.mode("overwrite").parquet(f"{self.work_dir}/verdicts/batch_id={batch_id}")
            skipped = (new.join(self.models.select("symbol"), "symbol", "left_anti")
                          .groupBy("symbol").agg(F.count(F.lit(1)).alias("skipped_trades")))
            skipped.write.mode("overwrite").parquet(f"{self.work_dir}/skipped/batch_id={batch_id}")
            path = f"{self.work_dir}/history/{batch_id}"
            newest(_in_order(new, history), *ARRIVAL_ORDER).write.mode("overwrite").parquet(path)
            self.snapshots.wrote(batch_id, path)
        without = self.spark.read.schema(SKIPPED_SCHEMA).parquet(f"{self.work_dir}/skipped/batch_id={batch_id}")
        symbols, trades = without.agg(F.count(F.lit(1)), F.sum("skipped_trades")).first()
        if symbols:
            log.info("batch %d: %d trades of %d symbols skipped, no model", batch_id, trades, symbols)

    def _read(self, name: str, schema: str) -> DataFrame:
        path = f"{self.work_dir}/{name}"
        rows = self.spark.read.schema(schema).parquet(path) if exists(self.spark, path) else self.spark.createDataFrame([], schema)
        return rows.drop("batch_id")

    def verdicts(self) -> DataFrame:
        """One row for each scored trade, flagged or not."""
        return self._read("verdicts", VERDICT_SCHEMA)

    def skipped(self) -> DataFrame:
        """The symbols without a model, and how many of their new trades went unscored."""
        return self._read("skipped", SKIPPED_SCHEMA).groupBy("symbol").agg(F.sum("skipped_trades").alias("skipped_trades"))
