"""Chunked row frames give exactly what a whole-key window gives."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from tickwise.operators import features, rowframes


def _trades(spark):
    # Made-up trades for the test, drawn from a seeded generator.
    rng = random.Random(7)
    start = dt.datetime(2024, 1, 1, 9, 30)
    rows = []
    for i in range(900):
        # One hot symbol with most rows; repeated timestamps to exercise the trade_id tie-break.
        sym = "HOT" if rng.random() < 0.7 else rng.choice(["A", "B", "C"])
        ts = start + dt.timedelta(seconds=rng.randrange(0, 4 * 3600) // 3 * 3)
        price = Decimal(rng.choice(["0.00", "10.00", "10.50", "11.25", "9.99"]))
        rows.append((f"T{i:05d}", ts, sym, price, rng.randrange(0, 3000), price * 2))
    return spark.createDataFrame(rows, "trade_id string, timestamp timestamp_ntz, symbol string, "
                                       "price decimal(10,2), volume int, total_value decimal(15,2)")


def _plain(df):
    w = Window.partitionBy("symbol").orderBy("timestamp", "trade_id")
    return df.select("*", *[c.alias(n) for n, c in features.feature_columns(w).items()])


def _canon(df):
    cols = ["trade_id"] + list(features.feature_columns(Window.orderBy("x")).keys())
    out = {}
    for r in df.select(*cols).collect():
        out[r["trade_id"]] = tuple(None if v is None else round(float(v), 9) for v in r[1:])
    return out


def test_small_chunks_match_whole_key_windows(spark):
    df = _trades(spark)
    expected = _canon(_plain(df))
    for chunk_rows in (1, 7, 50):
        got = _canon(features.with_features(df, chunk_rows=chunk_rows))
        assert got == expected, chunk_rows


def test_chunks_cover_each_key_without_gaps(spark):
    placed, chunks = rowframes.chunked(_trades(spark), chunk_rows=13)
    sizes = {r["symbol"]: r["count"] for r in placed.groupBy("symbol").count().collect()}
    for sym, rows in _by_symbol(chunks).items():
        offset = 0
        for r in rows:
            assert r["_chunk_offset"] == offset
            offset += r["_chunk_n"]
        assert offset == sizes[sym]
    assert len(_by_symbol(chunks)["HOT"]) > 10


def _by_symbol(chunks):
    out = {}
    for r in chunks.orderBy("symbol", "_chunk").collect():
        out.setdefault(r["symbol"], []).append(r)
    return out
