"""Model store round trip, a missing store, and publish/decode round trip."""

import os

import pytest

from tests.oracle import norm
from tickwise.operators import detector, validate
from tickwise.plans import detector as plans
from tickwise.sources import tables, topic


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_saved_models_load_unchanged_and_score_the_same(spark, folder, tmp_path):
    trades = tables.trades_table(spark, folder)
    models = plans.trained_models(spark, folder).cache()
    store = str(tmp_path / "models")
    plans.save_models(models, store)
    loaded, ok = plans.load_models(spark, store)
    assert ok
    cols = [c for c in loaded.columns]
    a = sorted(tuple(norm(x) for x in r) for r in models.select(*cols).collect())
    b = sorted(tuple(norm(x) for x in r) for r in loaded.collect())
    assert a == b
    scored = detector.scoring_slice(trades, 100)
    s1 = {r["trade_id"]: r["score"] for r in detector.forest_scores(scored, models).collect()}
    s2 = {r["trade_id"]: r["score"] for r in detector.forest_scores(scored, loaded).collect()}
    assert s1 == s2 and s1


def test_missing_store_is_reported_not_raised(spark, tmp_path):
    loaded, ok = plans.load_models(spark, str(tmp_path / "nothing-here"))
    assert not ok and loaded.count() == 0


def test_published_messages_decode_to_the_stored_trades(spark, folder, tmp_path):
    trades = tables.trades_table(spark, folder)
    sent = topic.publish_to_folder(topic.encode_trades(trades), str(tmp_path / "topic"))
    assert sent.count() == trades.count()
    from pyspark.sql import functions as F
    msgs = sent.select(F.col("key"), F.col("value"), F.lit("t").alias("topic"), F.lit(0).alias("partition"),
                       F.monotonically_increasing_id().alias("offset"),
                       F.lit(None).cast("timestamp_ntz").alias("timestamp"), F.lit(1).alias("timestampType"))
    decoded = validate.decode_messages(msgs)
    cols = ["trade_id", "timestamp", "symbol", "price", "volume", "trade_type", "total_value", "is_anomaly"]
    assert decoded.where("reason IS NOT NULL").count() == 0
    got = sorted(tuple(norm(x) for x in r) for r in decoded.select(*cols).collect())
    exp = sorted(tuple(norm(x) for x in r) for r in trades.select(*cols).collect())
    assert got == exp
    keys = {r["trade_id"]: bytes(r["key"]).decode("utf-8") for r in sent.collect()}
    assert all(keys[r["trade_id"]] == r["symbol"] for r in trades.collect())
