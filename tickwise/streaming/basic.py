"""Stateless and simply stateful stream jobs: raw copy, volume alerts, ingest counters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import reports, validate
from tickwise.sources.topic import PRODUCER_OPTIONS, alert_json, json_text, trade_json

ALERT_SCHEMA = ("partition int, offset bigint, timestamp timestamp_ntz, symbol string, price decimal(10,2), "
                "volume int, reason string")
RAW_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp"]


def start_raw_copy(messages: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Land raw records unchanged in a Parquet folder (exactly once via the file sink log)."""
    trigger = trigger or {"processingTime": "2 seconds"}
    return (messages.select(*RAW_COLUMNS).writeStream.format("parquet")
                    .option("path", out_dir).option("checkpointLocation", checkpoint)
                    .outputMode("append").trigger(**trigger).start())


def alerts(messages: DataFrame, threshold: int = reports.HIGH_VOLUME_THRESHOLD) -> DataFrame:
    """High-volume alerts of valid messages; keeps no state, so re-sent messages alert again."""
    return reports.high_volume_alerts(validate.valid_trades(messages), threshold,
                                      keep=["partition", "offset"])


def start_alerts(messages: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Write alerts as unkeyed JSON records (one per line), append only."""
    trigger = trigger or {"processingTime": "2 seconds"}
    a = alerts(messages)
    return (a.select(alert_json(a).alias("value")).writeStream.format("text")
             .option("path", out_dir).option("checkpointLocation", checkpoint)
             .outputMode("append").trigger(**trigger).start())


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(ALERT_SCHEMA).option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(out_dir)


def ingest_counters(messages: DataFrame) -> DataFrame:
    """Running counters over valid messages: accepted trades and labelled anomalies among them."""
    v = validate.valid_trades(messages)
    return v.agg(F.count(F.lit(1)).alias("trade_count"),
                 F.sum(F.when(F.col("is_anomaly") == F.lit(True), 1).otherwise(0)).cast("long").alias("anomaly_count"))


def start_counters(messages: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Keep the counters in checkpointed streaming state; each batch overwrites the one-row table."""
    trigger = trigger or {"processingTime": "2 seconds"}

    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(out_dir)

    return (ingest_counters(messages).writeStream.outputMode("complete").foreachBatch(write)
                                     .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def _valid_sql() -> str:
    return validate.VALID_TRADES_SQL


STREAM_SOURCE_SQL = 'SELECT key, value, topic, partition, "offset", "timestamp" FROM trade_messages'

VOLUME_ALERT_STREAM_SQL = """
SELECT partition, "offset", "timestamp", symbol, price, volume, 'High Volume' AS reason
FROM (""" + _valid_sql() + """) WHERE volume > 50000
"""

STREAM_INGEST_COUNTS_SQL = """
SELECT count(*) AS trade_count, CAST(coalesce(sum(CASE WHEN is_anomaly THEN 1 ELSE 0 END), 0) AS BIGINT) AS anomaly_count
FROM (""" + _valid_sql() + """)
"""


ACTIVE_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz, exact_trades bigint, approx_symbols bigint"


def start_active_symbols(messages: DataFrame, out_dir: str, checkpoint: str, rsd: float = 0.01, trigger: dict | None = None):
    """Live hourly counters: valid trades and approximate distinct symbols per event-time hour.

    A streaming aggregate in update mode: each hour keeps a count and a fixed-size
    HyperLogLog++ sketch as state. No hour is ever closed, so a trade counts in its
    own hour however late it comes. Every batch replaces the hours that it changed
    in ``out_dir`` (one Parquet folder per hour).
    """
    trigger = trigger or {"processingTime": "2 seconds"}
    hours = (validate.valid_trades(messages).groupBy(F.window("timestamp", "1 hour").alias("w"))
             .agg(F.count(F.lit(1)).alias("exact_trades"), F.approx_count_distinct("symbol", rsd).alias("approx_symbols"))
             .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "exact_trades", "approx_symbols"))

    def write(df: DataFrame, batch_id: int) -> None:
        (df.withColumn("hour", F.date_format("window_start", "yyyyMMddHH"))
           .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy("hour").parquet(out_dir))

    return (hours.writeStream.outputMode("update").foreachBatch(write)
                 .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def read_active_symbols(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.schema(ACTIVE_SCHEMA).parquet(out_dir).select("window_start", "window_end", "exact_trades", "approx_symbols")


TRADE_TOPIC, ALERT_TOPIC = "valid-trades", "anomaly-alerts"
OUTGOING_SCHEMA = "topic string, partition int, offset bigint, key binary, value binary"


def outgoing_messages(messages: DataFrame, threshold: int = reports.HIGH_VOLUME_THRESHOLD) -> DataFrame:
    """What is sent on for each valid message: the trade, keyed by symbol, and an unkeyed alert if its volume is high.

    ``partition`` and ``offset`` are those of the source message.
    """
    alert = F.struct("timestamp", "symbol", "price", "volume", F.lit(reports.HIGH_VOLUME_REASON).alias("reason"))

    def message(topic: str, key: Column, text: Column) -> Column:
        return F.struct(F.lit(topic).alias("topic"), key.alias("key"), F.encode(text, "UTF-8").alias("value"))

    sent = F.array(message(TRADE_TOPIC, F.encode("symbol", "UTF-8"), trade_json()),
                   F.when(F.col("volume") > threshold, message(ALERT_TOPIC, F.lit(None).cast("binary"), json_text(alert))))
    return (validate.valid_trades(messages).select("partition", "offset", F.explode(F.array_compact(sent)).alias("m"))
            .select("m.topic", "partition", "offset", "m.key", "m.value"))


def start_relay(messages: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None):
    """Send trades and alerts on to a folder, each message once."""
    trigger = trigger or {"processingTime": "2 seconds"}
    return (outgoing_messages(messages).writeStream.format("parquet").option("path", out_dir)
            .option("checkpointLocation", checkpoint).outputMode("append").trigger(**trigger).start())


def start_kafka_relay(messages: DataFrame, bootstrap: str, checkpoint: str, trigger: dict | None = None):
    """Send trades and alerts on to their Kafka topics (needs the Kafka connector on the classpath)."""
    trigger = trigger or {"processingTime": "2 seconds"}
    return (outgoing_messages(messages).select("topic", "key", "value").writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap).options(**PRODUCER_OPTIONS)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())
