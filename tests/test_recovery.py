"""Jobs that pick up after an interrupted or incomplete run: resumed ingest, late-window repair, relay, live counters, models."""

import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import duck, rows_equal
from tickwise.operators import detector as det
from tickwise.operators import late, positions, validate, windows
from tickwise.plans import detector, ingest, metrics, streams
from tickwise.sources import tables
from tickwise.streaming import basic
from tickwise.streaming.tables import MetricsTable, TradeStore

CLASSIFIED = late.LATE_CLASSIFIED_SQL.format(valid=validate.VALID_TRADES_SQL)
REPAIRED = late.REPAIRED_METRICS_SQL.format(
    metrics=late.METRICS_BY_START_SQL.format(rows=CLASSIFIED, start="own_start", where=""), classified=CLASSIFIED)


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_resumed_run_matches_sql(spark, folder):
    rows_equal(ingest.resume_ingest_run(spark, folder), duck(folder), positions.RESUMED_RUN_SQL)


def test_run_in_two_parts_stores_what_one_run_stores(spark, folder, scratch):
    log, commits = tables.messages_table(spark, folder), tables.commits_table(spark, folder)

    def store(name):
        return TradeStore(spark, [tables.table_path(folder, "trades")], f"{scratch}/{name}")

    whole, parts = store("whole"), store("parts")
    ingest.resume_ingest(log, commits, whole, f"{scratch}/w")
    ends = positions.start_positions(log, commits, "trade-ingest")
    half = log.join(ends, ["topic", "partition"]).where("offset < (start_offset + end_offset) / 2").select(*log.columns)
    first = ingest.resume_ingest(half, commits, parts, f"{scratch}/1")
    reached = first.select(F.lit("trade-ingest").alias("group_id"), "topic", "partition", F.col("next_offset").alias("committed_offset"))
    ingest.resume_ingest(log, reached, parts, f"{scratch}/2")
    # A run whose positions were lost is run again from the old ones.
    again = ingest.resume_ingest(log, commits, parts, f"{scratch}/3")
    assert again.agg(F.sum("stored_trades")).first()[0] == 0
    ids = [s.read().select("trade_id") for s in (whole, parts)]
    assert ids[0].exceptAll(ids[1]).count() == ids[1].exceptAll(ids[0]).count() == 0


def test_repair_matches_sql_and_completes_the_stored_metrics(spark, folder, scratch):
    stored = MetricsTable(spark, f"{scratch}/metrics")
    stored.upsert(metrics.late_drop_metrics(spark, folder))
    rows_equal(metrics.repair_late_windows(spark, folder, stored), duck(folder), REPAIRED)
    everything = windows.window_metrics(ingest.validate_trades(spark, folder), "60 seconds")
    for _ in range(2):
        kept = stored.read().select(*everything.columns)
        assert kept.exceptAll(everything).count() == everything.exceptAll(kept).count() == 0
        metrics.repair_late_windows(spark, folder, stored)


def test_relayed_messages_decode_to_the_valid_trades(spark, folder):
    sent = streams.relay_trades_and_alerts(spark, folder).persist()
    valid = ingest.validate_trades(spark, folder).drop("arrived_at")
    trades = sent.where(F.col("topic") == basic.TRADE_TOPIC)
    back = validate.decode_messages(trades.withColumn("timestamp", F.lit(None))).select(*valid.columns)
    assert back.exceptAll(valid).count() == valid.exceptAll(back).count() == 0
    assert trades.join(valid, ["partition", "offset"]).where(F.decode("key", "UTF-8") != F.col("symbol")).count() == 0
    alerts = sent.where(F.col("topic") == basic.ALERT_TOPIC)
    assert alerts.count() == valid.where("volume > 50000").count() > 0
    assert alerts.where("key is not null").count() == 0
    one = alerts.select(F.json_object_keys(F.decode("value", "UTF-8")).alias("k")).distinct().collect()
    assert [sorted(r.k) for r in one] == [["price", "reason", "symbol", "timestamp", "volume"]]


def test_streamed_hours_equal_the_batch_hours(spark, folder):
    got, want = streams.stream_approx_active_symbols(spark, folder), ingest.approx_active_symbols(spark, folder)
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0


def test_missing_model_store_is_reported(spark, folder):
    rows = {r.location: r for r in detector.model_store_missing(spark, folder).collect()}
    assert not rows["empty"].loaded and rows["empty"].model_count == 0 and rows["empty"].failure
    assert rows["saved"].loaded and rows["saved"].failure is None
    assert rows["saved"].model_count == detector.baseline_stats(spark, folder).count()


def test_skipped_symbols_match_sql(spark, folder):
    rows_equal(detector.analyze_skipped_symbols(spark, folder), duck(folder), det.SKIPPED_SYMBOLS_SQL)
