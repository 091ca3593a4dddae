"""Decode and validation of raw message bodies, including malformed ones."""

import datetime as dt
from decimal import Decimal

from tickwise.operators import validate
from tickwise.schemas import MESSAGE_SCHEMA

GOOD = (b'{"trade_id": "TRD1", "timestamp": "2024-01-01T09:30:00.123456", "symbol": "AAPL", '
        b'"price": 175.0, "volume": 100, "trade_type": "BUY", "total_value": 17500.0, "is_anomaly": false}')


def _messages(spark, bodies):
    ts = dt.datetime(2024, 1, 1, 9, 30)
    rows = [(None, b, "t", 0, i, ts, 1) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def _decoded(spark, bodies):
    rows = validate.with_reason(_messages(spark, bodies)).orderBy("offset").collect()
    return rows


def _body(**over):
    fields = {"trade_id": '"TRD1"', "timestamp": '"2024-01-01T09:30:00"', "symbol": '"AAPL"',
              "price": "175.00", "volume": "100", "trade_type": '"BUY"', "total_value": "17500.00",
              "is_anomaly": "false"}
    fields.update(over)
    parts = [f'"{k}": {v}' for k, v in fields.items() if v is not None]
    return ("{" + ", ".join(parts) + "}").encode("utf-8")


def test_good_message_decodes_every_field(spark):
    r = _decoded(spark, [GOOD])[0]
    assert r["parsed"] and r["reason"] is None
    assert r["trade_id"] == "TRD1" and r["symbol"] == "AAPL" and r["trade_type"] == "BUY"
    assert r["timestamp"] == dt.datetime(2024, 1, 1, 9, 30, 0, 123456)
    assert r["price"] == Decimal("175.00") and r["volume"] == 100
    assert r["total_value"] == Decimal("17500.00") and r["is_anomaly"] is False


def test_bodies_that_are_not_one_json_object(spark):
    # Made-up broken bodies: truncated, text, array, empty, invalid UTF-8, null, trailing text,
    # and text that closes an array around the object.
    bodies = [GOOD[:40], b"hello", b"[" + GOOD + b"]", b"", b'{"trade_id": "\xff\xfe"}', None,
              GOOD + b" trailing", GOOD + b',"#end"] trailing', GOOD + b",1] trailing", GOOD + b"]", GOOD + b",{}"]
    rows = _decoded(spark, bodies)
    assert [r["parsed"] for r in rows] == [False] * len(bodies)
    assert {r["reason"] for r in rows} == {"not_json"}
    assert all(r["trade_id"] is None and r["is_anomaly"] is None for r in rows)


def test_field_types_are_strict(spark):
    bodies = [
        _body(price='"175.00"'),          # quoted number
        _body(volume="100.0"),            # float volume
        _body(volume="3000000000"),       # beyond 32 bits
        _body(timestamp='"2024-01-01T09:30:00+01:00"'),  # zoned
        _body(timestamp='"x"'),
        _body(timestamp='"2024-01-01T09:30:00\\n"'),  # ends in a line feed
        _body(price="123456789.0"),       # too large for decimal(10,2)
        _body(symbol='"ABCDEFGHIJK"'),    # 11 characters
        _body(symbol=None),               # missing
        _body(trade_id="12"),             # number, not string
    ]
    reasons = [r["reason"] for r in _decoded(spark, bodies)]
    assert reasons == ["bad_price", "bad_volume", "bad_volume", "bad_timestamp", "bad_timestamp", "bad_timestamp",
                       "bad_price", "bad_symbol", "bad_symbol", "bad_trade_id"]


def test_lenient_values_that_still_pass(spark):
    bodies = [
        _body(is_anomaly=None),            # absent -> false
        _body(is_anomaly="null"),          # explicit null -> null
        _body(price="1.005"),              # rounds half up
        _body(price="-3.50", trade_type='"HOLD"', extra='"x"'),
        _body(timestamp='"2024-01-01T09:30:00.5"'),
        _body(symbol='" aapl"'),
    ]
    rows = _decoded(spark, bodies)
    assert all(r["reason"] is None for r in rows)
    assert rows[0]["is_anomaly"] is False
    assert rows[1]["is_anomaly"] is None
    assert rows[2]["price"] == Decimal("1.01")
    assert rows[3]["price"] == Decimal("-3.50") and rows[3]["trade_type"] == "HOLD"
    assert rows[4]["timestamp"] == dt.datetime(2024, 1, 1, 9, 30, 0, 500000)
    assert rows[5]["symbol"] == " aapl"


def test_valid_and_rejected_partition_the_messages(spark, small):
    from tickwise.plans import ingest
    valid = ingest.validate_trades(spark, small).count()
    rejected = ingest.rejected_messages(spark, small).count()
    total = ingest.messages(spark, small).count()
    assert valid + rejected == total
