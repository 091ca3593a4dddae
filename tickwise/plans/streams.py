"""Stream jobs run to completion over the message table of a folder of tables.

Each function starts the job with an ``availableNow`` trigger (drain what is
there, then stop), waits, and returns the job's resulting table. The live
forms use the same jobs with a processing-time trigger (every 2 s by default).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.plans.detector import load_models, train_all_models
from tickwise.session import job_dir
from tickwise.sources import tables
from tickwise.sources.topic import read_topic_stream
from tickwise.streaming import basic
from tickwise.streaming.detect import LiveDetector
from tickwise.streaming.ingest import IngestJob
from tickwise.streaming.tables import MetricsTable, TradeStore, exists
from tickwise.streaming.windows import WindowJob

log = logging.getLogger(__name__)

DRAIN = {"availableNow": True}


def message_stream(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The topic as a stream: the folder's message files, read with the declared schema."""
    # The bracket makes the path a pattern for exactly this name, which a stream reads whether
    # the table is one file or a folder of files.
    return read_topic_stream(spark, f"{base}/trade_messages.parque[t]", max_files_per_trigger=max_files_per_trigger)


def _wait(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_source(spark: SparkSession, base: str) -> DataFrame:
    work = job_dir(spark, "raw-copy")
    _wait(basic.start_raw_copy(message_stream(spark, base), f"{work}/out", f"{work}/checkpoint", DRAIN))
    return spark.read.schema(tables.schemas.MESSAGE_SCHEMA).parquet(f"{work}/out").select(*basic.RAW_COLUMNS)


def volume_alert_stream(spark: SparkSession, base: str) -> DataFrame:
    work = job_dir(spark, "alerts")
    _wait(basic.start_alerts(message_stream(spark, base), f"{work}/out", f"{work}/checkpoint", DRAIN))
    return basic.read_alerts(spark, f"{work}/out")


def relay_trades_and_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Valid trades and high-volume alerts as the messages that are sent on to their topics."""
    work = job_dir(spark, "relay")
    _wait(basic.start_relay(message_stream(spark, base), f"{work}/out", f"{work}/checkpoint", DRAIN))
    return spark.read.schema(basic.OUTGOING_SCHEMA).parquet(f"{work}/out")


def stream_approx_active_symbols(spark: SparkSession, base: str) -> DataFrame:
    """Trades and approximate distinct symbols of each hour, kept by a running stream."""
    work = job_dir(spark, "active-symbols")
    _wait(basic.start_active_symbols(message_stream(spark, base), f"{work}/out", f"{work}/checkpoint", trigger=DRAIN))
    return basic.read_active_symbols(spark, f"{work}/out")


def stream_ingest_counts(spark: SparkSession, base: str) -> DataFrame:
    work = job_dir(spark, "counters")
    _wait(basic.start_counters(message_stream(spark, base), f"{work}/out", f"{work}/checkpoint", DRAIN))
    if not exists(spark, f"{work}/out"):  # nothing has arrived yet
        return spark.range(1).select(F.lit(0).cast("bigint").alias("trade_count"), F.lit(0).cast("bigint").alias("anomaly_count"))
    return spark.read.schema("trade_count bigint, anomaly_count bigint").parquet(f"{work}/out")


def run_ingest(spark: SparkSession, base: str) -> IngestJob:
    work = job_dir(spark, "ingest")
    store = TradeStore(spark, [tables.table_path(base, "trades")], f"{work}/appended")
    job = IngestJob(spark, store, work)
    _wait(job.start(message_stream(spark, base), f"{work}/checkpoint", DRAIN))
    return job


def ingest_trades(spark: SparkSession, base: str) -> DataFrame:
    return run_ingest(spark, base).store.read()


def run_detector(spark: SparkSession, base: str, models_at: str) -> LiveDetector:
    """Ingest the topic and score each trade that is new with the models saved at ``models_at``."""
    work = job_dir(spark, "live-detector")
    models, found = load_models(spark, models_at)
    if not found:
        log.warning("no model set at %s: every new trade is skipped", models_at)
    store = TradeStore(spark, [tables.table_path(base, "trades")], f"{work}/appended")
    live = LiveDetector(spark, models, store, work)
    _wait(IngestJob(spark, store, work, on_new=live.process).start(message_stream(spark, base), f"{work}/checkpoint", DRAIN))
    return live


def stream_detect_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """The verdict on every trade that the stream adds to the store, by models of the trades stored before."""
    models_at = job_dir(spark, "models")
    train_all_models(spark, base, models_at)
    return run_detector(spark, base, models_at).verdicts()


def stream_symbol_summary(spark: SparkSession, base: str) -> DataFrame:
    return run_ingest(spark, base).symbol_summary()


def stream_overall_metrics(spark: SparkSession, base: str) -> DataFrame:
    return run_ingest(spark, base).overall_metrics()


def _run_windows(spark: SparkSession, base: str, name: str, seed_stored: bool, **kw) -> WindowJob:
    work = job_dir(spark, name)
    sink = MetricsTable(spark, f"{work}/table", tables.table_path(base, "stock_metrics") if seed_stored else None)
    job = WindowJob(spark, work, sink, **kw)
    _wait(job.start(message_stream(spark, base), f"{work}/checkpoint", DRAIN))
    return job


def stream_tumbling_metrics(spark: SparkSession, base: str) -> DataFrame:
    return _run_windows(spark, base, "tumbling", True, policy="drop", emit="closed", keep_emitted=True).emitted()


def stream_sliding_metrics(spark: SparkSession, base: str) -> DataFrame:
    job = _run_windows(spark, base, "sliding", False, policy="drop", emit="closed", size=300, slide=60,
                       keep_emitted=True)
    return job.emitted()


def stream_tumbling_flush(spark: SparkSession, base: str) -> DataFrame:
    job = _run_windows(spark, base, "tumbling-flush", False, policy="drop", emit="all")
    return job.sink.read().drop("created_at")


def aggregator_stream_metrics(spark: SparkSession, base: str) -> DataFrame:
    job = _run_windows(spark, base, "aggregator", True, policy="fold", emit="closed")
    job.flush()
    return job.sink.read()
