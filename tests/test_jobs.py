"""Jobs without a SQL statement of their result, checked by laws and brute force."""

import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import duck, rows_equal
from tickwise.operators import detector as det
from tickwise.operators import ingest as ing
from tickwise.operators import upsert, validate
from tickwise.plans import detector, ingest


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_ingest_idempotent_matches_sql_except_write_time(spark, folder):
    got = ingest.ingest_idempotent(spark, folder).drop("created_at")
    rows_equal(got, duck(folder), "SELECT * EXCLUDE (created_at) FROM (" + ing.INGEST_IDEMPOTENT_SQL + ")")


def test_metrics_upsert_replaces_measures_and_keeps_created_at(spark, folder):
    merged = ingest.metrics_upsert(spark, folder)
    recomputed = ingest.streamed_metrics(spark, folder)
    stored = spark.read.parquet(os.path.join(folder, "stock_metrics.parquet"))
    keys = ["window_start", "window_end", "symbol"]
    assert merged.count() == stored.select(*keys).union(recomputed.select(*keys)).distinct().count()
    # Recomputed keys carry the new measures exactly.
    cols = keys + ["avg_price", "min_price", "max_price", "total_volume", "trade_count", "total_value"]
    assert merged.select(*cols).join(recomputed.select(*cols), cols, "left_semi").count() == recomputed.count()
    # Stored keys keep created_at; untouched stored rows are unchanged.
    old = stored.select(*keys, F.col("created_at").alias("c0"))
    j = merged.join(old, keys)
    assert j.where(~F.col("created_at").eqNullSafe(F.col("c0"))).count() == 0
    untouched = stored.join(recomputed.select(*keys), keys, "left_anti")
    assert merged.join(untouched, untouched.columns, "left_semi").count() == untouched.count()
    assert upsert.merge_metrics(merged, recomputed).drop("created_at").exceptAll(merged.drop("created_at")).count() == 0


def test_approx_active_symbols_within_five_percent(spark, folder):
    got = {r["window_start"]: (r["exact_trades"], r["approx_symbols"])
           for r in ingest.approx_active_symbols(spark, folder).collect()}
    sql = ("SELECT time_bucket(INTERVAL '1 hour', \"timestamp\", TIMESTAMP '1970-01-01'), count(*), "
           "count(DISTINCT symbol) FROM (" + validate.VALID_TRADES_SQL + ") GROUP BY 1")
    exact = {r[0]: (r[1], r[2]) for r in duck(folder).execute(sql).fetchall()}
    assert set(got) == set(exact)
    for w, (n, approx) in got.items():
        assert n == exact[w][0]
        assert abs(approx - exact[w][1]) <= 0.05 * exact[w][1]


@pytest.fixture(scope="module")
def analysed(spark, folder):
    store = os.path.join(spark.conf.get("spark.checkpoint.dir"), "test-models")
    detector.save_models(detector.trained_models(spark, folder), store)
    models, ok = detector.load_models(spark, store)
    assert ok
    trades = spark.read.parquet(os.path.join(folder, "trades.parquet"))
    scored = det.scoring_slice(trades)
    detected = det.detect(scored, models).cache()
    return scored, models, detected


def test_train_all_models_rows(spark, folder, analysed):
    _, models, _ = analysed
    base = {r["symbol"]: r for r in detector.baseline_stats(spark, folder).collect()}
    rows = models.collect()
    assert {r["symbol"] for r in rows} == set(base)
    for r in rows:
        b = base[r["symbol"]]
        assert r["n_train"] == b["n_train"] and r["sample_size"] == min(256, b["n_train"])
        assert r["contamination"] == 0.05 and r["n_trees"] == 100
        assert abs(r["price_mean"] - b["price_mean"]) < 1e-9 and abs(r["volume_std"] - b["volume_std"]) < 1e-6
        assert -1.0 <= r["threshold"] < 0.0


def test_detected_rows_follow_the_rules(spark, analysed):
    scored, models, detected = analysed
    z_only = det.zscore_types(det.zscores(det.with_baseline(scored, models)))
    d = {r["trade_id"]: r for r in detected.collect()}
    for r in z_only.collect():
        assert r["trade_id"] in d
        assert d[r["trade_id"]]["types"][-len(r["types"]):] == r["types"]
    for r in d.values():
        assert r["types"] and -1.0 <= r["score"] < 0.0
    counts = {r["symbol"]: r["anomaly_count"] for r in det.anomaly_counts(detected).collect()}
    assert counts.pop(None) == len(d) == sum(counts.values())
    report = det.anomaly_report(detected).collect()
    per = {}
    for r in report:
        per.setdefault(r["symbol"], []).append(r)
    for sym, rows in per.items():
        rows.sort(key=lambda r: r["rank"])
        assert len(rows) <= 5 and [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        stamps = [(r["timestamp"], r["trade_id"]) for r in rows]
        assert stamps == sorted(stamps, reverse=True)
    agree = det.label_agreement(scored, models, detected).collect()
    modelled = scored.join(models.select("symbol"), "symbol", "left_semi").count()
    assert sum(r["trade_count"] for r in agree) == modelled
    assert sum(r["trade_count"] for r in agree if r["detected"]) == len(d)


def test_backtest_counts_every_trade_of_modelled_symbols(spark, folder, analysed):
    _, models, _ = analysed
    trades = spark.read.parquet(os.path.join(folder, "trades.parquet"))
    rows = det.backtest(trades, models).collect()
    expected = trades.join(models.select("symbol"), "symbol", "left_semi").count()
    assert sum(r["trade_count"] for r in rows) == expected
    assert sum(r["trade_count"] for r in rows if r["trained_on"]) == det.training_slice(trades).count()
    assert sum(r["hits"] for r in rows) > 0
    for r in rows:
        assert r["rule_hits"] <= r["hits"] <= r["labelled_count"]
        assert r["rule_detected"] <= r["detected"] <= r["trade_count"]
        assert r["precision"] == (r["hits"] / r["detected"] if r["detected"] else None)
        assert r["recall"] == (r["hits"] / r["labelled_count"] if r["labelled_count"] else None)


def test_scores_do_not_depend_on_the_size_of_scoring_groups(spark, analysed):
    scored, models, _ = analysed
    filled = det.slice_features(scored.join(models.select("symbol"), "symbol", "left_semi"))
    one, many = ({r["trade_id"]: r["score"] for r in det.score_features(
        filled, models, scored, {"trade_id": "string"}, group_rows=n).collect()} for n in (1000, 2))
    assert one == many and one
