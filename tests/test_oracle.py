"""Every query with a SQL statement of what it returns, against DuckDB on the small tables."""

import os

import pytest

from tests.oracle import duck, rows_equal
from tickwise.operators import detector as det
from tickwise.operators import features as feat
from tickwise.operators import late, positions, reports, upsert, validate, windows
from tickwise.operators import ingest as ing
from tickwise.plans import dashboard, detector, features, ingest, metrics, streams
from tickwise.streaming import basic, windows as swin
from tickwise.streaming import ingest as sing

CLASSIFIED = late.LATE_CLASSIFIED_SQL.format(valid=validate.VALID_TRADES_SQL)
ALL_FEATURES = feat.FEATURES_SQL.format(source="trades")
LB = reports.LOOKBACK_WHERE

CASES = {
    "scan_trades": (dashboard.scan_trades, "SELECT * FROM trades"),
    "recent_trades": (dashboard.recent_trades, reports.RECENT_TRADES_SQL.format(limit=100)),
    "report_columns": (dashboard.report_columns, reports.REPORT_COLUMNS_SQL.format()),
    "symbol_time_series": (dashboard.symbol_time_series, reports.TIME_SERIES_SQL.format(extra="")),
    "lookback_filter": (dashboard.lookback_filter, reports.LOOKBACK_FILTER_SQL.format(hours=6)),
    "symbol_summary": (dashboard.symbol_summary, reports.SYMBOL_SUMMARY_SQL.format(where="")),
    "symbol_summary_lookback": (dashboard.symbol_summary_lookback,
                                reports.SYMBOL_SUMMARY_SQL.format(where=LB.format(hours=24))),
    "overall_metrics": (dashboard.overall_metrics, reports.OVERALL_METRICS_SQL.format(where="")),
    "overall_metrics_lookback": (dashboard.overall_metrics_lookback,
                                 reports.OVERALL_METRICS_SQL.format(where=LB.format(hours=1))),
    "volume_share": (dashboard.volume_share, reports.VOLUME_SHARE_SQL),
    "distinct_symbols": (dashboard.distinct_symbols, reports.DISTINCT_SYMBOLS_SQL),
    "trade_counts_by_symbol": (dashboard.trade_counts_by_symbol, reports.TRADE_COUNTS_BY_SYMBOL_SQL),
    "high_volume_alerts": (dashboard.high_volume_alerts, reports.HIGH_VOLUME_ALERTS_SQL),
    "trade_value": (dashboard.trade_value, reports.TRADE_VALUE_SQL),
    "tumbling_metrics": (dashboard.tumbling_metrics, windows.TUMBLING_METRICS_SQL.format(size=60)),
    "tumbling_metrics_daily": (dashboard.tumbling_metrics_daily, windows.TUMBLING_METRICS_SQL.format(size=86400)),
    "sliding_metrics": (dashboard.sliding_metrics, windows.SLIDING_METRICS_SQL),
    "window_totals": (dashboard.window_totals, windows.WINDOW_TOTALS_SQL),
    "consumer_lag": (dashboard.consumer_lag, positions.CONSUMER_LAG_SQL),
    "resume": (ingest.ingest_resume_from_commits, positions.RESUME_FROM_COMMITS_SQL),
    "decode_trades": (ingest.decode_trades, validate.DECODE_OUTPUT_SQL),
    "validate_trades": (ingest.validate_trades, validate.VALID_TRADES_SQL),
    "rejected_messages": (ingest.rejected_messages, validate.REJECTED_MESSAGES_SQL),
    "reject_reason_counts": (ingest.reject_reason_counts, validate.REJECT_REASON_COUNTS_SQL),
    "duplicate_trade_ids": (ingest.duplicate_trade_ids, ing.DUPLICATE_TRADE_IDS_SQL),
    "ingest_audit": (ingest.ingest_audit, ing.MESSAGE_OUTCOMES_SQL),
    "metrics_reconciliation": (ingest.metrics_reconciliation, upsert.METRICS_RECONCILIATION_SQL),
    "late_drop_metrics": (metrics.late_drop_metrics, late.METRICS_BY_START_SQL.format(
        rows=CLASSIFIED, start="own_start", where="WHERE NOT dropped")),
    "late_fold_metrics": (metrics.late_fold_metrics, late.METRICS_BY_START_SQL.format(
        rows=CLASSIFIED, start="effective_start", where="")),
    "late_row_counts": (metrics.late_row_counts, late.LATE_ROW_COUNTS_SQL.format(classified=CLASSIFIED)),
    "anomaly_features": (features.anomaly_features, feat.filled_features_sql(ALL_FEATURES)),
    "pct_change": (features.pct_change, feat.PCT_CHANGE_SQL.format(features=ALL_FEATURES)),
    "rolling_volatility": (features.rolling_volatility, feat.ROLLING_VOLATILITY_SQL.format(features=ALL_FEATURES)),
    "moving_averages": (features.moving_averages, feat.MOVING_AVERAGES_SQL.format(features=ALL_FEATURES)),
    "ma_ratios": (features.ma_ratios, feat.MA_RATIOS_SQL.format(features=ALL_FEATURES)),
    "scoring_slice": (detector.scoring_slice, det.SCORING_SLICE_SQL),
    "training_slice": (detector.training_slice, det.TRAINING_SLICE_SQL),
    "baseline_stats": (detector.baseline_stats, det.BASELINE_STATS_SQL),
    "scaled_features": (detector.scaled_features, det.SCALED_FEATURES_SQL),
    "trades_with_baseline": (detector.trades_with_baseline, det.TRADES_WITH_BASELINE_SQL),
    "zscore_anomalies": (detector.zscore_anomalies, det.ZSCORES_SQL),
    "anomaly_types": (detector.anomaly_types, det.ANOMALY_TYPES_SQL),
    "unmodelled_symbols": (detector.unmodelled_symbols, det.UNMODELLED_SYMBOLS_SQL),
    "stream_source": (streams.stream_source, basic.STREAM_SOURCE_SQL),
    "volume_alert_stream": (streams.volume_alert_stream, basic.VOLUME_ALERT_STREAM_SQL),
    "stream_ingest_counts": (streams.stream_ingest_counts, basic.STREAM_INGEST_COUNTS_SQL),
    "stream_symbol_summary": (streams.stream_symbol_summary, sing.STREAM_SYMBOL_SUMMARY_SQL),
    "stream_overall_metrics": (streams.stream_overall_metrics, sing.STREAM_OVERALL_METRICS_SQL),
    "stream_tumbling_metrics": (streams.stream_tumbling_metrics, swin.STREAM_TUMBLING_SQL),
    "stream_sliding_metrics": (streams.stream_sliding_metrics, swin.STREAM_SLIDING_SQL),
    "stream_tumbling_flush": (streams.stream_tumbling_flush, swin.STREAM_FLUSH_SQL),
}


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, folder, name):
    fn, sql = CASES[name]
    rows_equal(fn(spark, folder), duck(folder), sql)
