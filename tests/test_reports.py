"""Dashboard reports: empty inputs, look-back boundary, limit before filter."""

import datetime as dt
from decimal import Decimal

from tickwise.operators import reports
from tickwise.schemas import STORED_TRADE_SCHEMA


def _trades(spark, rows):
    return spark.createDataFrame(rows, STORED_TRADE_SCHEMA)


def _row(tid, ts, sym="A", price="10.00", vol=100, label=False):
    # A made-up stored trade for the test.
    p = Decimal(price)
    return (tid, ts, sym, p, vol, "BUY", p * vol, label, ts)


def test_overall_metrics_of_no_rows(spark):
    r = reports.overall_metrics(_trades(spark, [])).collect()
    assert len(r) == 1
    r = r[0]
    assert r["total_trades"] == 0 and r["active_symbols"] == 0
    assert r["total_volume"] is None and r["total_value"] is None and r["avg_price"] is None
    assert r["anomaly_count"] is None and r["last_update"] is None


def test_lookback_excludes_the_boundary(spark):
    t0 = dt.datetime(2024, 1, 1, 12)
    rows = [_row("T1", t0), _row("T2", t0 - dt.timedelta(hours=1)),
            _row("T3", t0 - dt.timedelta(hours=1) + dt.timedelta(microseconds=1))]
    got = {r["trade_id"] for r in reports.lookback(_trades(spark, rows), 1).collect()}
    assert got == {"T1", "T3"}
    assert reports.lookback(_trades(spark, rows), 0).count() == 3


def test_recent_anomalies_apply_the_limit_first(spark):
    t0 = dt.datetime(2024, 1, 1, 12)
    rows = [_row("T1", t0, label=True), _row("T2", t0 + dt.timedelta(seconds=1)),
            _row("T3", t0 + dt.timedelta(seconds=2), label=None), _row("T4", t0 - dt.timedelta(seconds=1), label=True)]
    recent = reports.recent_trades(_trades(spark, rows), 3)
    assert [r["trade_id"] for r in reports.labelled_only(recent).collect()] == ["T1"]


def test_report_columns_text(spark):
    rows = [_row("T1", dt.datetime(2024, 1, 1), price="-1.50", vol=1234567, label=None),
            _row("T2", dt.datetime(2024, 1, 2), price="1234.5", vol=5, label=True)]
    got = {r["trade_id"]: r for r in reports.report_columns(reports.recent_trades(_trades(spark, rows))).collect()}
    assert got["T1"]["price_text"] == "$-1.50" and got["T1"]["volume_text"] == "1,234,567"
    assert got["T1"]["value_text"] == "$-1,851,850.50" and got["T1"]["anomaly_text"] == "No"
    assert got["T2"]["price_text"] == "$1234.50" and got["T2"]["anomaly_text"] == "⚠️ Yes"


def test_per_symbol_reports_come_sorted(spark, small):
    from tickwise.plans import dashboard

    rows = dashboard.symbol_summary(spark, small).collect()
    keys = [(-r["total_value"], r["symbol"]) for r in rows]
    assert keys == sorted(keys)
    counts = dashboard.trade_counts_by_symbol(spark, small).collect()
    ckeys = [(-r["trade_count"], r["symbol"]) for r in counts]
    assert ckeys == sorted(ckeys)
    syms = [r["symbol"] for r in dashboard.distinct_symbols(spark, small).collect()]
    assert syms == sorted(syms, key=lambda s: s.encode("utf-8"))
