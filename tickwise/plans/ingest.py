"""Batch forms of the ingest jobs: decode, validate, quarantine, store once.

The same operators run inside the streaming jobs (``tickwise.streaming``);
here they run over the whole replayable message table.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import ingest, positions, upsert, validate, windows
from tickwise.session import checkpoint_root, job_dir
from tickwise.sources import tables, topic
from tickwise.streaming.tables import MetricsTable, TradeStore


def decode_trades(spark: SparkSession, base: str) -> DataFrame:
    return validate.decode_messages(messages(spark, base)).drop("reason")


def messages(spark: SparkSession, base: str) -> DataFrame:
    return tables.messages_table(spark, base)


def validate_trades(spark: SparkSession, base: str) -> DataFrame:
    return validate.valid_trades(messages(spark, base))


def rejected_messages(spark: SparkSession, base: str) -> DataFrame:
    return validate.rejected_messages(messages(spark, base))


def reject_reason_counts(spark: SparkSession, base: str) -> DataFrame:
    return validate.reason_counts(rejected_messages(spark, base))


def ingest_idempotent(spark: SparkSession, base: str) -> DataFrame:
    stored = tables.trades_table(spark, base)
    return ingest.new_trades(validate_trades(spark, base), stored, rows=messages(spark, base).count() + stored.count())


def ingest_audit(spark: SparkSession, base: str) -> DataFrame:
    """Account for every message of the topic: which became trades, and why the others did not."""
    checkpoint_root(spark)
    decoded = validate.with_reason(messages(spark, base), keep=["timestamp"]).withColumnRenamed("_msg_timestamp", "arrived_at")
    return ingest.account(decoded.checkpoint(), tables.trades_table(spark, base))


def duplicate_trade_ids(spark: SparkSession, base: str) -> DataFrame:
    return ingest.duplicate_ids(validate_trades(spark, base), tables.trades_table(spark, base))


def ingest_resume_from_commits(spark: SparkSession, base: str, group_id: str = "trade-ingest") -> DataFrame:
    """The messages a restarted consumer reads; its new positions are committed once they are written."""
    work, commits = job_dir(spark, "resume"), tables.commits_table(spark, base)
    resumed = positions.resume_from_commits(tables.messages_table(spark, base), commits, group_id)
    resumed.write.parquet(f"{work}/messages")
    written = spark.read.schema(resumed.schema).parquet(f"{work}/messages")
    positions.next_commits(written, commits, group_id).write.parquet(f"{work}/commits")
    return written


def resume_ingest(log: DataFrame, commits: DataFrame, store: TradeStore, work: str, group_id: str = "trade-ingest") -> DataFrame:
    """One run of the ingest consumer from its committed positions to the end of ``log``; returns what each partition gave.

    Rejected messages go to ``work``/rejects and new trades to the store; only then are
    the positions written, to ``work``/positions. A run that ends before that is run again
    from the old positions and finds the trades that it had stored in the store.
    """
    spark = log.sparkSession
    checkpoint_root(spark)
    read = validate.with_reason(positions.resume_from_commits(log, commits, group_id), keep=["topic", "timestamp", "value"])
    read = read.withColumnsRenamed({"_msg_topic": "topic", "_msg_timestamp": "arrived_at", "_msg_value": "value"}).checkpoint()
    (read.where(F.col("reason").isNotNull()).select("partition", "offset", "value", "reason")
         .write.parquet(f"{work}/rejects"))
    stored = store.read()
    fresh = ingest.new_trades(read.where(F.col("reason").isNull()), stored, keep=("topic", "partition"),
                              rows=read.count() + stored.count()).checkpoint()
    store.append(fresh, store.next_batch())

    by_partition = ["topic", "partition"]
    counts = read.groupBy(*by_partition).agg(F.count(F.lit(1)).alias("read_messages"),
                                             F.count_if(F.col("reason").isNull()).alias("valid_messages"))
    stored = fresh.groupBy(*by_partition).agg(F.count(F.lit(1)).alias("stored_trades"))
    done = (positions.start_positions(log, commits, group_id).join(counts, by_partition, "left").join(stored, by_partition, "left")
            .select(*by_partition, "start_offset",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("read_messages", "valid_messages", "stored_trades")],
                    F.greatest("start_offset", "end_offset").alias("next_offset")))
    done.write.parquet(f"{work}/positions")
    return spark.read.schema(done.schema).parquet(f"{work}/positions")


def resume_ingest_run(spark: SparkSession, base: str) -> DataFrame:
    """Restart the ingest consumer where it stopped and store what has arrived since."""
    work = job_dir(spark, "resumed-ingest")
    store = TradeStore(spark, [tables.table_path(base, "trades")], f"{work}/appended")
    return resume_ingest(messages(spark, base), tables.commits_table(spark, base), store, work)


def streamed_metrics(spark: SparkSession, base: str) -> DataFrame:
    """One-minute metrics of the valid streamed trades by event time, repeats kept."""
    return windows.window_metrics(validate_trades(spark, base), "60 seconds")


def metrics_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Merge freshly computed one-minute metrics into a copy of the stored metrics table and return it."""
    stored = MetricsTable(spark, f"{job_dir(spark, 'metrics-upsert')}/table", tables.table_path(base, "stock_metrics"))
    stored.upsert(streamed_metrics(spark, base))
    return stored.read()


def concurrent_metrics_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Stored metrics after a writer that broke off, and after two that wrote at the same time.

    The symbols are shared between the two writers. The first one alone merges its rows but stops before
    they are published; then both merge and publish, each on its own thread.
    """
    checkpoint_root(spark)
    stored = MetricsTable(spark, f"{job_dir(spark, 'metrics-writers')}/table", tables.table_path(base, "stock_metrics"))
    new = streamed_metrics(spark, base).checkpoint()
    shares = [new.where(F.pmod(F.xxhash64("symbol"), F.lit(2)) == i) for i in (0, 1)]
    stored.prepare(shares[0])
    stopped = stored.read()
    with ThreadPoolExecutor(2) as writers:
        list(writers.map(lambda rows: MetricsTable(spark, stored.location).upsert(rows), shares))
    return stopped.select(F.lit("stopped").alias("moment"), "*").union(stored.read().select(F.lit("done"), "*"))


def metrics_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return upsert.compare_metrics(tables.metrics_table(spark, base), streamed_metrics(spark, base))


def approx_active_symbols(spark: SparkSession, base: str) -> DataFrame:
    return windows.hourly_active_symbols(validate_trades(spark, base))


def publish_trades(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Encode every stored trade as a keyed JSON message and publish it to a folder sink."""
    folder = folder or f"{job_dir(spark, 'publish')}/messages"
    return topic.publish_to_folder(topic.encode_trades(tables.trades_table(spark, base)), folder)
