"""The live detector against a plain walk over each symbol's trades, in one batch, in many and after a restart."""

import random
import statistics
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest

from tickwise.operators import detector, iforest
from tickwise.schemas import STORED_TRADE_SCHEMA
from tickwise.session import ship_package
from tickwise.streaming.detect import LiveDetector
from tickwise.streaming.tables import TradeStore

NEW = ("trade_id string, timestamp timestamp_ntz, symbol string, price decimal(10,2), volume int, trade_type string, "
       "total_value decimal(15,2), is_anomaly boolean, arrived_at timestamp_ntz, partition int, offset bigint")


def invented_trades(rng, n, symbols, day):
    """Made-up trades; some share a time."""
    out = []
    for i in range(n):
        price, volume = Decimal(rng.randint(9000, 11000)) / 100, rng.choice([0, *range(100, 900, 7)])
        out.append((f"T{day}-{rng.random()}", datetime(2026, 2, day, 10) + timedelta(seconds=rng.randrange(n // 2 + 1) * 40), rng.choice(symbols),
                    price, volume, "BUY", price * volume, None))
    return out


@pytest.fixture(scope="module")
def scene(spark, tmp_path_factory):
    rng = random.Random(12)
    folder = str(tmp_path_factory.mktemp("live"))
    stored = invented_trades(rng, 150, ["A", "B", "b", "B"], 2) + invented_trades(rng, 4, ["FEW"], 3)
    new = invented_trades(rng, 70, ["A", "B", "b", "FEW", "NEW"], 9)
    new[20] = (*new[20][:2], "A", Decimal("90000.00"), 99999, "BUY", Decimal("1.00"), True)
    arrival = [(datetime(2026, 2, 9, 18) + timedelta(seconds=i // 3), i % 3, 100 + i) for i in range(len(new))]
    spark.createDataFrame([(*t, t[1]) for t in stored], STORED_TRADE_SCHEMA).write.parquet(f"{folder}/trades")
    ship_package(spark)
    detector.train(spark.read.schema(STORED_TRADE_SCHEMA).parquet(f"{folder}/trades"), n_trees=8).write.parquet(f"{folder}/models")
    return folder, stored, [(*t, *a) for t, a in zip(new, arrival)]


def run(spark, folder, work, batches, from_batch=0):
    store = TradeStore(spark, [f"{folder}/trades"], f"{work}/appended")
    live = LiveDetector(spark, spark.read.parquet(f"{folder}/models"), store, work)
    for i, rows in enumerate(batches, from_batch):
        batch = spark.createDataFrame(rows, NEW)
        store.append(batch.selectExpr("*", "timestamp created_at"), i)
        live.process(batch, i)
    return live


def plain_verdicts(stored, new, models):
    history, out = {}, {}
    for t in sorted(stored, key=lambda t: (t[1], t[0])):
        history.setdefault(t[2], []).append(t)
    for t in new:
        rows = history.setdefault(t[2], [])
        rows.append(t)
        if t[2] not in models:
            continue
        m, last = models[t[2]], rows[-10:]
        p, v = [float(x[3]) for x in last], [float(x[4]) for x in last]
        mean_p, mean_v = statistics.fmean(p), statistics.fmean(v)
        change = lambda x: x[-1] / x[-2] - 1 if len(x) > 1 and x[-2] else 0.0
        features = [p[-1], v[-1], float(t[6]), change(p), statistics.stdev(p) if len(p) > 1 else 0.0, change(v), mean_v, v[-1] / mean_v if mean_v else 0.0,
                    t[1].hour, t[1].minute, statistics.fmean(p[-5:]), mean_p, (p[-1] - mean_p) / mean_p]
        x = (np.array([features]) - m["feature_mean"]) / np.array(m["feature_scale"])
        score = iforest.score({c: m[c] for c in iforest.FOREST_COLUMNS} | {"n_trees": m["n_trees"]}, m["sample_size"], x)[0]
        z = abs(p[-1] - m["price_mean"]) / m["price_std"]
        out[t[0]] = (score, z, z > 3)
    return out


def test_verdicts_are_those_of_a_plain_walk_however_the_stream_is_cut(spark, scene, tmp_path):
    folder, stored, new = scene
    models = {r.symbol: r.asDict() for r in spark.read.parquet(f"{folder}/models").collect()}
    assert set(models) == {"A", "B", "b"}
    expected = plain_verdicts(stored, new, models)
    whole = run(spark, folder, f"{tmp_path}/one", [new])
    run(spark, folder, f"{tmp_path}/many", [new[:1], new[1:30]])
    # The second batch is repeated after a restart, as if its commit had been lost.
    parts = run(spark, folder, f"{tmp_path}/many", [new[1:30], [], new[30:]], from_batch=1)
    for live in (whole, parts):
        rows = live.verdicts().collect()
        assert len(rows) == len(expected) and {r.trade_id for r in rows} == set(expected)
        for r in rows:
            assert (r.score, r.price_z, r.price_flag) == pytest.approx(expected[r.trade_id], abs=1e-9)
        assert {r.symbol: r.skipped_trades for r in live.skipped().collect()} == {
            s: sum(t[2] == s for t in new) for s in ("FEW", "NEW")}
    far = next(r for r in whole.verdicts().collect() if r.volume == 99999)
    assert far.price_flag and far.volume_flag and far.score < statistics.median(e[0] for e in expected.values())


def test_without_models_every_trade_is_skipped(spark, scene, tmp_path):
    folder, _, new = scene
    store = TradeStore(spark, [f"{folder}/trades"], f"{tmp_path}/appended")
    live = LiveDetector(spark, spark.createDataFrame([], detector.MODEL_STORE_SCHEMA), store, str(tmp_path))
    assert live.verdicts().count() == 0
    live.process(spark.createDataFrame(new, NEW), 0)
    assert live.verdicts().count() == 0 and sum(r.skipped_trades for r in live.skipped().collect()) == len(new)
