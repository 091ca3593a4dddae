"""Window metrics and the late-row policies on a small hand-made trade sequence."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from tickwise.operators import late, windows

DAY = dt.datetime(2024, 1, 1)


def _t(h, m, s, us=0):
    return DAY.replace(hour=h, minute=m, second=s, microsecond=us)


# In arrival order: id, event time, symbol, price, volume, label.
SEQUENCE = [
    ("TRD1", _t(9, 30, 0), "AAPL", "175.00", 100, False),
    ("TRD2", _t(9, 30, 59, 999999), "AAPL", "175.01", 200, False),
    ("TRD3", _t(9, 31, 0), "MSFT", "380.00", 50000, True),
    ("TRD4", _t(9, 30, 58), "AAPL", "176.00", 300, False),
    ("TRD5", _t(9, 31, 10), "MSFT", "400.00", 50001, True),
    ("TRD6", _t(9, 30, 30), "AAPL", "170.00", 400, False),
    ("TRD7", _t(9, 33, 0), "AAPL", "180.00", 500, False),
]


def _valid(spark):
    rows = [(0, i, tid, ts, sym, Decimal(p), v, "BUY", Decimal(p) * v, lab, _t(10, 0, i))
            for i, (tid, ts, sym, p, v, lab) in enumerate(SEQUENCE)]
    schema = ("partition int, offset bigint, trade_id string, timestamp timestamp_ntz, symbol string, "
              "price decimal(10,2), volume int, trade_type string, total_value decimal(15,2), "
              "is_anomaly boolean, arrived_at timestamp_ntz")
    return spark.createDataFrame(rows, schema)


def _rows(df):
    return {(r["window_start"].strftime("%H:%M"), r["symbol"]):
            (str(r["avg_price"]), str(r["min_price"]), str(r["max_price"]), r["total_volume"], r["trade_count"],
             str(r["total_value"])) for r in df.collect()}


def test_event_time_windows(spark):
    got = _rows(windows.window_metrics(_valid(spark)))
    assert got[("09:30", "AAPL")] == ("174.00", "170.00", "176.00", 1000, 4, "173302.00")
    assert got[("09:31", "MSFT")] == ("390.00", "380.00", "400.00", 100001, 2, "39000400.00")
    assert got[("09:33", "AAPL")] == ("180.00", "180.00", "180.00", 500, 1, "90000.00")
    assert len(got) == 3


def test_watermark_drop_policy(spark):
    c = late.classify(_valid(spark), block_rows=2)
    assert [r["trade_id"] for r in c.where("dropped").collect()] == ["TRD6"]
    got = _rows(late.drop_metrics(c))
    assert got[("09:30", "AAPL")] == ("175.34", "175.00", "176.00", 600, 3, "105302.00")


def test_single_clock_fold_policy(spark):
    got = _rows(late.fold_metrics(late.classify(_valid(spark), block_rows=2)))
    assert got[("09:30", "AAPL")] == ("175.01", "175.00", "175.01", 300, 2, "52502.00")
    assert got[("09:31", "AAPL")] == ("173.00", "170.00", "176.00", 700, 2, "120800.00")
    assert got[("09:31", "MSFT")] == ("390.00", "380.00", "400.00", 100001, 2, "39000400.00")
    assert got[("09:33", "AAPL")] == ("180.00", "180.00", "180.00", 500, 1, "90000.00")


def test_arrival_blocks_do_not_change_the_result(spark):
    v = _valid(spark)
    one = late.classify(v, block_rows=10 ** 6).select("trade_id", "dropped", "effective_start")
    many = late.classify(v, block_rows=2).select("trade_id", "dropped", "effective_start")
    assert sorted(one.collect()) == sorted(many.collect())


def test_half_up_average_on_exact_ties(spark):
    rows = [("A", _t(9, 0, 0), Decimal("1.00")), ("A", _t(9, 0, 1), Decimal("1.01"))]
    df = spark.createDataFrame(rows, "symbol string, timestamp timestamp_ntz, price decimal(10,2)")
    df = df.withColumn("volume", F.lit(1)).withColumn("total_value", F.col("price"))
    assert str(windows.window_metrics(df).first()["avg_price"]) == "1.01"


def test_trades_that_all_arrive_at_once_are_dealt_to_many_tasks(spark, small):
    # A made-up bulk reload: every message carries the same arrival time.
    from tickwise.operators import validate
    from tickwise.sources import tables

    valid = validate.valid_trades(tables.messages_table(spark, small)).withColumn("arrived_at", F.lit("2026-04-01").cast("timestamp_ntz")).persist()
    one, many = (late.classify(valid, block_rows=n).select("partition", "offset", "prior_max", "seen_max", "dropped") for n in (10 ** 6, 100))
    assert many.count() == valid.count() and one.exceptAll(many).count() == 0
    blocks = late.with_running_max(valid, 100).select(F.spark_partition_id().alias("task")).distinct().count()
    assert blocks > 1
    valid.unpersist()
