"""Inputs that the given tables don't hold: folder tables, odd JSON bodies, constant prices. All made up here."""

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from tickwise import schemas
from tickwise.functions.decode import parse_object
from tickwise.operators import detector, positions
from tickwise.plans import ingest, streams


def test_streams_read_tables_kept_as_folders(spark, small, scratch):
    for name in ("trade_messages", "trades", "stock_metrics"):
        spark.read.parquet(f"{small}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for job in (streams.stream_source, streams.volume_alert_stream, streams.stream_ingest_counts):
        one, many = job(spark, small), job(spark, scratch)
        assert one.count() == many.count() > 0
        assert one.exceptAll(many).count() == 0


def test_counts_of_a_topic_without_files(spark, scratch):
    assert [tuple(r) for r in streams.stream_ingest_counts(spark, scratch).collect()] == [(0, 0)]


def test_a_body_is_one_json_object(spark):
    good = ['{"a":1}', '\n\t{"a":1}\r\n', ' {"a":[1,{"b":"}"}]} ', "{}"]
    bad = ['{"a":1}{"a":2}', '{"a":1} }', '{"a":1} junk}', '{"a":1},{"a":2}', '{"a":1},"#end"', '[{"a":1}]', '{"a":1', "", None,
           '"{}"', '{"a":1}]', '{"a":1}],["b"']
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(good + bad)], "i int, body string")
    found = {r.i for r in rows.where(parse_object(F.col("body")).isNotNull()).collect()}
    assert found == set(range(len(good)))


def test_a_fixed_price_is_no_anomaly(spark):
    start = dt.datetime(2026, 3, 2, 10)
    for price in ("33.33", "0.10"):
        rows = [(f"T{i}", start + dt.timedelta(seconds=i), "FIX", Decimal(price), 100 + i, "BUY", Decimal(price), False, start)
                for i in range(30)]
        trades = spark.createDataFrame(rows, schemas.STORED_TRADE_SCHEMA)
        part = detector.training_slice(trades)
        z = detector.zscores(detector.with_baseline(trades, detector.baseline_stats(part)))
        assert {(r.price_z, r.price_flag) for r in z.collect()} == {(None, False)}
        scaled = detector.scaled_features(part)
        assert scaled.where("abs(price_ma_5) > 1e-6 or abs(price_ma_10) > 1e-6 or abs(price_deviation_from_ma) > 1e-6").count() == 0


def test_resumed_run_commits_behind_what_it_read(spark, small):
    commits = spark.read.parquet(f"{small}/offset_commits.parquet")
    read = ingest.ingest_resume_from_commits(spark, small)
    after = positions.next_commits(read, commits, "trade-ingest")
    messages = spark.read.parquet(f"{small}/trade_messages.parquet")
    assert read.count() > 0 and positions.resume_from_commits(messages, after, "trade-ingest").count() == 0


def test_starting_offsets_name_every_partition(spark):
    commits = spark.createDataFrame([("g", "t", 1, 7), ("other", "t", 0, 3)],
                                    "group_id string, topic string, partition int, committed_offset bigint")
    assert json.loads(positions.starting_offsets(commits, "g", {"t": 3})) == {"t": {"0": -1, "1": 7, "2": -1}}
