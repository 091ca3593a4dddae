"""The ingest jobs keep no messages in memory, and no task's share of them grows with the input."""

import json
from datetime import datetime
from decimal import Decimal

import pytest

from tickwise.operators import ingest
from tickwise.plans import streams
from tickwise.schemas import MESSAGE_SCHEMA, STORED_TRADE_SCHEMA
from tickwise.streaming.tables import TradeStore

TIME = datetime(2026, 2, 2, 10)


@pytest.fixture
def folder(spark, tmp_path):
    """Made-up tables: one stored trade; messages with two new trades, one of them sent twice, and a broken body."""
    def message(offset, body):
        return (b"A", body.encode(), "trades", 0, offset, TIME.replace(minute=offset), 0)

    def trade(id, price):
        return json.dumps({"trade_id": id, "timestamp": "2026-02-02T11:00:00", "symbol": "A", "price": price, "volume": 10,
                           "trade_type": "BUY", "total_value": price * 10, "is_anomaly": id == "T2"})

    stored = [("T0", TIME, "A", Decimal("1.00"), 10, "BUY", Decimal("10.00"), False, TIME)]
    bodies = [trade("T1", 2.0), trade("T2", 3.0), trade("T1", 9.0), trade("T0", 9.0), "{broken"]
    spark.createDataFrame(stored, STORED_TRADE_SCHEMA).write.parquet(f"{tmp_path}/trades.parquet")
    spark.createDataFrame([message(i, b) for i, b in enumerate(bodies)], MESSAGE_SCHEMA).write.parquet(f"{tmp_path}/trade_messages.parquet")
    return str(tmp_path)


@pytest.fixture
def cached(spark, monkeypatch):
    """How many more tables are cached than before whenever a batch is stored."""
    count = lambda: spark.sparkContext._jsc.getPersistentRDDs().size()
    before, seen, append = count(), [], TradeStore.append

    def noted(self, rows, batch_id):
        append(self, rows, batch_id)
        seen.append(count() - before)

    monkeypatch.setattr(TradeStore, "append", noted)
    return seen


@pytest.fixture
def parts(spark, monkeypatch):
    """Into how many partitions each batch's new trades are dealt, with one row for each task."""
    seen, append, before = [], TradeStore.append, spark.conf.get("spark.sql.shuffle.partitions")

    def noted(self, rows, batch_id):
        seen.append(rows.rdd.getNumPartitions())
        append(self, rows, batch_id)

    monkeypatch.setattr(TradeStore, "append", noted)
    monkeypatch.setattr(ingest, "ROWS_PER_TASK", 1)
    spark.conf.set("spark.sql.shuffle.partitions", "2")
    yield seen
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_stored_trades(spark, folder, cached):
    job = streams.run_ingest(spark, folder)
    assert sorted((r.trade_id, float(r.price)) for r in job.store.read().collect()) == [("T0", 1.0), ("T1", 2.0), ("T2", 3.0)]
    assert [(r.offset, bytes(r.value), r.reason) for r in job.rejects().collect()] == [(4, b"{broken", "not_json")]
    assert [(r.topic, r.partition, r.committed_offset) for r in job.commits().collect()] == [("trades", 0, 5)]
    assert cached == [0]


def test_headline(spark, folder, cached):
    row = streams.stream_overall_metrics(spark, folder).first()
    assert (row.total_trades, row.total_volume, row.avg_price, row.active_symbols, row.anomaly_count) == (3, 30, 2.0, 1, 1)
    assert cached == [0]


def test_headline_of_more_rows_takes_more_tasks(spark, folder, parts):
    assert streams.stream_overall_metrics(spark, folder).first().total_trades == 3
    assert parts == [6]  # five messages and a stored trade


def test_symbol_summary(spark, folder, cached):
    rows = streams.stream_symbol_summary(spark, folder).collect()
    assert [(r.symbol, r.trade_count, r.avg_price, float(r.max_price), r.anomaly_count) for r in rows] == [("A", 3, 2.0, 3.0, 1)]
    assert cached == [0]


def test_summary_of_more_rows_takes_more_tasks(spark, folder, parts):
    assert [r.trade_count for r in streams.stream_symbol_summary(spark, folder).collect()] == [3]
    assert parts == [6]
