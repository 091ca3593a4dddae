"""The ingest job: topic stream -> decode, validate, quarantine -> store each trade once.

Each micro-batch (``foreachBatch``) is decoded once into files of its own and then:

* rejected messages go to the quarantine folder of that batch;
* valid messages are reduced to the first arrival per new ``trade_id`` and
  anti-joined with everything stored before this batch, then appended;
* per-symbol summary partials of the appended rows are merged into the
  summary state, so the live dashboard summary and headline are kept
  current without rescanning the store;
* running counters of valid trades and labelled anomalies are advanced;
* the group's next positions are recorded, after all writes succeeded.

Every output of batch ``n`` is written to a folder named for ``n`` in
overwrite mode, and reads for batch ``n`` see only batches before it: a
batch replayed after a failure rewrites the same rows, never duplicates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import ingest, reports, validate
from tickwise.session import set_aside
from tickwise.streaming.tables import Snapshots, TradeStore
from tickwise.streaming.versions import latest_id

SUMMARY_SCHEMA = ("symbol string, trade_count bigint, price_sum decimal(38,2), min_price decimal(10,2), "
                  "max_price decimal(10,2), total_volume bigint, total_value decimal(38,2), "
                  "anomaly_count bigint, last_trade timestamp_ntz")


COUNTERS_SCHEMA = "trade_count bigint, anomaly_count bigint"


def combine_summary(partials: DataFrame) -> DataFrame:
    return (partials.groupBy("symbol")
                    .agg(F.sum("trade_count").cast("long").alias("trade_count"),
                         F.sum("price_sum").cast("decimal(38,2)").alias("price_sum"),
                         F.min("min_price").alias("min_price"), F.max("max_price").alias("max_price"),
                         F.sum("total_volume").cast("long").alias("total_volume"),
                         F.sum("total_value").cast("decimal(38,2)").alias("total_value"),
                         F.sum("anomaly_count").cast("long").alias("anomaly_count"),
                         F.max("last_trade").alias("last_trade")))


def _as_summary_partials(df: DataFrame) -> DataFrame:
    return reports.symbol_partials(df).select(
        "symbol", F.col("trade_count").cast("long").alias("trade_count"),
        F.col("price_sum").cast("decimal(38,2)").alias("price_sum"), "min_price", "max_price",
        F.col("total_volume").cast("long").alias("total_volume"),
        F.col("total_value").cast("decimal(38,2)").alias("total_value"), "anomaly_count", "last_trade")


class IngestJob:
    """Store-once ingest with quarantine and a live per-symbol summary."""

    def __init__(self, spark: SparkSession, store: TradeStore, work_dir: str, group_id: str = "trade-ingest",
                 on_new: Callable[[DataFrame, int], None] | None = None):
        """``on_new`` is called with each batch's newly stored trades, in arrival order columns too, and its id."""
        self.spark = spark
        self.store = store
        self.work_dir = work_dir.rstrip("/")
        self.group_id = group_id
        self.on_new = on_new
        self.snapshots = Snapshots(spark)

    def _summary_path(self, batch_id: int) -> str:
        return f"{self.work_dir}/summary/{batch_id}"

    def _summary_before(self, batch_id: int) -> DataFrame:
        prev = latest_id(self.spark, f"{self.work_dir}/summary", before=batch_id)
        if prev is not None:
            return self.spark.read.schema(SUMMARY_SCHEMA).parquet(self._summary_path(prev))
        # First batch: summarise what was stored before the job started.
        return _as_summary_partials(self.store.read(before_batch=batch_id))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """foreachBatch body."""
        decoded = validate.with_reason(batch, keep=["timestamp", "topic", "value"])
        # Only rejects are kept with their bodies.
        decoded = decoded.withColumn("_msg_value", F.when(F.col("reason").isNotNull(), F.col("_msg_value")))
        with set_aside(decoded, f"{self.work_dir}/decoded") as decoded:
            (decoded.where(F.col("reason").isNotNull())
                    .select("partition", "offset", F.col("_msg_value").alias("value"), "reason")
                    .write.mode("overwrite").parquet(f"{self.work_dir}/rejects/batch_id={batch_id}"))
            valid = (decoded.where(F.col("reason").isNull())
                            .select("partition", "offset", "trade_id", "timestamp", "symbol", "price", "volume",
                                    "trade_type", "total_value", "is_anomaly",
                                    F.col("_msg_timestamp").alias("arrived_at")))
            stored, rows = self.store.read(before_batch=batch_id), decoded.count()
            # A small batch goes to the store's rows; only a large one is dealt out by id together with them.
            rows = rows + stored.count() if rows > ingest.ROWS_PER_TASK else 0
            fresh = ingest.new_trades(valid, stored, small_input=True, keep=tuple(ingest.ARRIVAL_ORDER), rows=rows)
            if self.on_new is None:
                self.store.append(fresh, batch_id)
            else:
                with set_aside(fresh, f"{self.work_dir}/new") as fresh:
                    self.store.append(fresh, batch_id)
                    self.on_new(fresh, batch_id)
            new_rows = self.store.batch_rows(batch_id)
            summary = combine_summary(self._summary_before(batch_id).unionByName(_as_summary_partials(new_rows)))
            summary.write.mode("overwrite").parquet(self._summary_path(batch_id))
            self._count(valid, batch_id)
            self._commit(decoded.withColumnRenamed("_msg_topic", "topic"), batch_id)
            self.snapshots.wrote(batch_id, self._summary_path(batch_id), f"{self.work_dir}/counters/{batch_id}")

    def _count(self, valid: DataFrame, batch_id: int) -> None:
        """Running counters: valid trades (re-sent and already stored ones included) and
        labelled anomalies among them, carried from the previous batch's snapshot."""
        now = valid.agg(F.count(F.lit(1)).alias("trade_count"),
                        F.sum(F.when(F.col("is_anomaly") == F.lit(True), 1).otherwise(0)).cast("long")
                         .alias("anomaly_count"))
        prev = latest_id(self.spark, f"{self.work_dir}/counters", before=batch_id)
        if prev is not None:
            before = self.spark.read.schema(COUNTERS_SCHEMA).parquet(f"{self.work_dir}/counters/{prev}")
            now = before.unionByName(now).agg(F.sum("trade_count").cast("long").alias("trade_count"),
                                              F.sum("anomaly_count").cast("long").alias("anomaly_count"))
        out = now.select(F.coalesce("trade_count", F.lit(0)).cast("long").alias("trade_count"),
                         F.coalesce("anomaly_count", F.lit(0)).cast("long").alias("anomaly_count"))
        out.write.mode("overwrite").parquet(f"{self.work_dir}/counters/{batch_id}")

    def counters(self) -> DataFrame:
        """The latest running counters (one row)."""
        last = latest_id(self.spark, f"{self.work_dir}/counters")
        if last is None:
            return self.spark.createDataFrame([(0, 0)], COUNTERS_SCHEMA)
        return self.spark.read.schema(COUNTERS_SCHEMA).parquet(f"{self.work_dir}/counters/{last}")

    def _commit(self, batch: DataFrame, batch_id: int) -> None:
        """Record the group's next positions, only after the batch's writes succeeded.

        One row per (topic, partition) the batch read: the offset after the
        last message. A consumer restarted from these positions reads only
        what this job has not stored (``operators.positions``).
        """
        (batch.groupBy("topic", "partition")
              .agg((F.max("offset") + 1).alias("committed_offset"))
              .select(F.lit(self.group_id).alias("group_id"), "topic", "partition", "committed_offset",
                      F.localtimestamp().alias("committed_at"), F.lit(None).cast("string").alias("metadata"))
              .write.mode("overwrite").parquet(f"{self.work_dir}/commits/batch_id={batch_id}"))

    def commits(self) -> DataFrame:
        """Latest committed position per (group, topic, partition)."""
        from pyspark.sql import Window
        c = self.spark.read.parquet(f"{self.work_dir}/commits")
        w = Window.partitionBy("group_id", "topic", "partition").orderBy(F.col("batch_id").desc())
        return c.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "batch_id")

    def start(self, messages: DataFrame, checkpoint: str, trigger: dict | None = None):
        trigger = trigger or {"processingTime": "2 seconds"}
        return (messages.writeStream.foreachBatch(self.process)
                        .option("checkpointLocation", checkpoint).trigger(**trigger).start())

    def rejects(self) -> DataFrame:
        return self.spark.read.schema("partition int, offset bigint, value binary, reason string").parquet(
            f"{self.work_dir}/rejects")

    def summary_partials(self) -> DataFrame:
        """Latest summary state (the newest batch's snapshot)."""
        last = latest_id(self.spark, f"{self.work_dir}/summary")
        if last is None:
            return _as_summary_partials(self.store.read())
        return self.spark.read.schema(SUMMARY_SCHEMA).parquet(self._summary_path(last))

    def symbol_summary(self) -> DataFrame:
        return reports.summary_from_partials(self.summary_partials())

    def overall_metrics(self) -> DataFrame:
        return reports.overall_from_partials(self.summary_partials())


def _after_ingest_sql() -> str:
    from tickwise.operators.ingest import INGEST_IDEMPOTENT_SQL
    return ("SELECT trade_id, \"timestamp\", symbol, price, volume, trade_type, total_value, is_anomaly FROM trades "
            "UNION ALL SELECT trade_id, \"timestamp\", symbol, price, volume, trade_type, total_value, is_anomaly "
            "FROM (" + INGEST_IDEMPOTENT_SQL + ")")


STREAM_SYMBOL_SUMMARY_SQL = reports.SYMBOL_SUMMARY_SQL.format(where="").replace(
    "FROM trades", "FROM (" + _after_ingest_sql() + ")")
STREAM_OVERALL_METRICS_SQL = reports.OVERALL_METRICS_SQL.format(where="").replace(
    "FROM trades", "FROM (" + _after_ingest_sql() + ")")
