"""Detector rules on small hand-made inputs: slice sizes, z-score edges, type order."""

import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import functions as F

from tickwise.operators import detector
from tickwise.schemas import FEATURES, STORED_TRADE_SCHEMA

T0 = dt.datetime(2024, 1, 1, 9, 30)


def _trades(spark, spec):
    # Made-up trades for the test: ``spec`` maps a symbol to its number of trades.
    rows = []
    for sym, n in spec.items():
        for i in range(n):
            ts = T0 + dt.timedelta(seconds=i)
            p = Decimal("100.00") + i % 7
            rows.append((f"{sym}-{i:05d}", ts, sym, p, 100 + i, "BUY", p * (100 + i), False, ts))
    return spark.createDataFrame(rows, STORED_TRADE_SCHEMA)


def test_training_slice_sizes(spark):
    s = detector.training_slice(_trades(spark, {"A": 19, "B": 20, "C": 1001}))
    got = {r["symbol"]: (r["n"], r["m"]) for r in
           s.groupBy("symbol").agg({"seq": "max", "*": "count"}).toDF("symbol", "m", "n").collect()}
    assert got == {"B": (20, 20), "C": (1000, 1000)}
    last = s.where("symbol = 'C'").agg({"timestamp": "max"}).first()[0]
    assert last == T0 + dt.timedelta(seconds=999)


def _models(spark, price_mean, price_std, threshold=-2.0):
    # A one-leaf forest scores every row -1; threshold 0 marks all as pattern, -2 none.
    row = ("S", 50, 0.05, price_mean, price_std, 1000.0, 10.0, [0.0] * len(FEATURES), [1.0] * len(FEATURES),
           1, 1, threshold, [-1], [0.0], [-1], [-1], [1])
    return spark.createDataFrame([row], detector.MODEL_STORE_SCHEMA)


def _scored(spark, prices, volume=1000):
    rows = [(f"T{i}", T0 + dt.timedelta(seconds=i), "S", Decimal(p), volume, "BUY", Decimal(p) * volume, False, T0)
            for i, p in enumerate(prices)]
    return spark.createDataFrame(rows, STORED_TRADE_SCHEMA).drop("created_at")


def test_zscore_boundary_is_strict(spark):
    z = detector.zscores(detector.with_baseline(_scored(spark, ["130.00", "130.01"]), _models(spark, 100.0, 10.0)))
    got = {r["trade_id"]: (r["price_z"], r["price_flag"]) for r in z.collect()}
    assert got["T0"][1] is False and abs(got["T0"][0] - 3.0) < 1e-12
    assert got["T1"][1] is True


def test_zero_deviation(spark):
    z = detector.zscores(detector.with_baseline(_scored(spark, ["100.00", "101.00"]), _models(spark, 100.0, 0.0)))
    got = {r["trade_id"]: (r["price_z"], r["price_flag"]) for r in z.collect()}
    assert got["T0"] == (None, False)
    assert math.isinf(got["T1"][0]) and got["T1"][1] is True


def test_types_are_ordered_pattern_price_volume(spark):
    scored = _scored(spark, ["200.00"], volume=5000)
    d = detector.detect(scored, _models(spark, 100.0, 10.0, threshold=0.0)).collect()
    assert len(d) == 1 and d[0]["types"] == ["pattern", "price", "volume"]
    assert d[0]["score"] == -1.0


def test_no_model_no_rows(spark):
    scored = _scored(spark, ["200.00"]).withColumn("symbol", F.lit("OTHER"))
    assert detector.detect(scored, _models(spark, 100.0, 10.0)).count() == 0
    assert [r["symbol"] for r in detector.unmodelled_symbols(scored, _models(spark, 100.0, 10.0)).collect()] == ["OTHER"]


def test_counts_have_a_total_row_even_when_empty(spark):
    scored = _scored(spark, ["100.00"])
    d = detector.detect(scored, _models(spark, 100.0, 10.0))
    rows = detector.anomaly_counts(d).collect()
    assert [(r["symbol"], r["anomaly_count"]) for r in rows] == [(None, 0)]
