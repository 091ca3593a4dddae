"""Upserts are published whole or not at all, also by several writers."""

import os
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from tickwise.operators.upsert import STORED_COLUMNS
from tickwise.plans import ingest
from tickwise.schemas import METRICS_SCHEMA
from tickwise.sources import tables
from tickwise.streaming.tables import MetricsTable
from tickwise.streaming.versions import Versions


def metrics(spark, day, symbols, count):
    start = datetime(2026, 3, day, 10)
    return spark.createDataFrame([(start, start + timedelta(minutes=1), s, Decimal("1.00"), Decimal("1.00"), Decimal("1.00"), 5, count,
                                   Decimal("5.00")) for s in symbols], METRICS_SCHEMA)


def counts(table):
    return {(r.window_start.day, r.symbol): r.trade_count for r in table.read().collect()}


def test_a_run_stopped_before_publishing_changes_nothing(spark, scratch, monkeypatch):
    table = MetricsTable(spark, f"{scratch}/m")
    assert table.read().count() == 0
    table.upsert(metrics(spark, 2, "AB", 1).union(metrics(spark, 3, "A", 1)))
    created = {r.symbol: r.created_at for r in table.read().where("day(window_start) = 2").collect()}

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch:
        patch.setattr(Versions, "publish", stop)
        with pytest.raises(KeyboardInterrupt):
            table.upsert(metrics(spark, 2, "BC", 7))
    assert counts(table) == {(2, "A"): 1, (2, "B"): 1, (3, "A"): 1}
    table.upsert(metrics(spark, 2, "BC", 7))
    assert counts(table) == {(2, "A"): 1, (2, "B"): 7, (2, "C"): 7, (3, "A"): 1}
    assert {r.symbol: r.created_at for r in table.read().where("day(window_start) = 2").collect()}.items() >= created.items()


def test_a_writer_that_comes_second_starts_again(spark, scratch):
    one, two = MetricsTable(spark, f"{scratch}/m"), MetricsTable(spark, f"{scratch}/m")
    one.upsert(metrics(spark, 2, "A", 1))
    number, parts = two.prepare(metrics(spark, 2, "B", 2))
    one.upsert(metrics(spark, 2, "C", 3))
    assert not two.versions.publish(number, parts)
    two.upsert(metrics(spark, 2, "B", 2))
    assert counts(one) == {(2, "A"): 1, (2, "B"): 2, (2, "C"): 3}


def test_replaced_folders_go_once_no_recent_version_uses_them(spark, scratch, monkeypatch):
    monkeypatch.setattr(MetricsTable, "KEEP", 2)
    table = MetricsTable(spark, f"{scratch}/m")
    table.upsert(metrics(spark, 3, "A", 9))
    for i in range(5):
        table.upsert(metrics(spark, 2, "A", i))
    assert counts(table) == {(2, "A"): 4, (3, "A"): 9}
    assert len(os.listdir(f"{scratch}/m/data")) == 4


def test_two_writers_at_once_give_the_upsert_of_both(spark, small):
    rows = ingest.concurrent_metrics_upsert(spark, small)
    assert rows.columns == ["moment", *STORED_COLUMNS]
    stored = tables.metrics_table(spark, small).select(STORED_COLUMNS)
    stopped = rows.where("moment = 'stopped'").drop("moment")
    assert stopped.exceptAll(stored).count() == stored.exceptAll(stopped).count() == 0
    done, both = (x.drop("moment", "created_at") for x in (rows.where("moment = 'done'"), ingest.metrics_upsert(spark, small)))
    assert done.exceptAll(both).count() == both.exceptAll(done).count() == 0
