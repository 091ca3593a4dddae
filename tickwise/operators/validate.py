"""Decode, validate and quarantine trade messages.

``decode_messages`` keeps one row per message; ``validate`` splits the decoded
rows into valid trades and rejects with the first failing check. Both are
narrow, row-local projections: they pipeline inside the scan's stage with no
shuffle, so they run unchanged on a batch table or a stream.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickwise.functions import decode

# Rejection reasons, in the order the checks are applied.
REJECT_REASONS = ["not_json", "bad_trade_id", "bad_timestamp", "bad_symbol", "bad_price",
                  "bad_volume", "bad_trade_type", "bad_total_value"]

MAX_TRADE_ID = 255
MAX_SYMBOL = 10
MAX_TRADE_TYPE = 10


def decode_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per message: position, ``parsed`` flag, the eight typed trade fields and ``reason``.

    ``reason`` is the first failing validation check (null for a valid trade).
    ``keep`` lists extra message columns to carry along as ``_msg_<name>``
    (for example ``timestamp`` as the arrival time, or ``value`` for the
    quarantine table).

    The decoded columns leave through a Generate node (``inline`` of a
    one-element array). Catalyst pushes filters through projections by
    inlining them, so a filter on a decoded column (``reason IS NULL``, the
    ``timestamp IS NOT NULL`` a window adds) would otherwise re-run the JSON
    parse inside the filter; it never pushes a filter on generated columns
    below the Generate, so each message is parsed exactly once.
    """
    keep = keep or []
    carried = [f"_msg_{c}" for c in keep]
    body = decode.parse_object(decode.body_text(F.col("value")))
    staged = messages.select("partition", "offset", *[F.col(c).alias(f"_msg_{c}") for c in keep],
                             body.alias("_v"))
    # Pull each field out of the parsed body once; the typed readers below
    # then work on the small per-field VARIANTs.
    fields = staged.select("partition", "offset", *carried, F.col("_v").isNotNull().alias("parsed"),
                           *[decode.field(F.col("_v"), n).alias(f"_f_{n}") for n in decode.READERS])
    typed = fields.select("partition", "offset", *carried, "parsed",
                          *[F.when(F.col("parsed"), read(F.col(f"_f_{n}"))).alias(n)
                            for n, read in decode.READERS.items()])
    row = F.struct("parsed", *decode.READERS, reject_reason().alias("reason"))
    return typed.select("partition", "offset", *carried, F.inline(F.array(row)))


def reject_reason(parsed: Column | None = None) -> Column:
    """The first failing check of a decoded row, or null for a valid trade."""
    parsed = F.col("parsed") if parsed is None else parsed
    return (F.when(~parsed, "not_json")
            .when(F.col("trade_id").isNull() | (F.char_length("trade_id") > MAX_TRADE_ID), "bad_trade_id")
            .when(F.col("timestamp").isNull(), "bad_timestamp")
            .when(F.col("symbol").isNull() | (F.char_length("symbol") > MAX_SYMBOL), "bad_symbol")
            .when(F.col("price").isNull(), "bad_price")
            .when(F.col("volume").isNull(), "bad_volume")
            .when(F.col("trade_type").isNull() | (F.char_length("trade_type") > MAX_TRADE_TYPE), "bad_trade_type")
            .when(F.col("total_value").isNull(), "bad_total_value"))


def with_reason(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decoded messages with their rejection ``reason`` (null when valid)."""
    return decode_messages(messages, keep)


def valid_trades(messages: DataFrame) -> DataFrame:
    """Valid trades with their position and arrival time (the message timestamp)."""
    d = with_reason(messages, keep=["timestamp"])
    return (d.where(F.col("reason").isNull())
             .select("partition", "offset", "trade_id", "timestamp", "symbol", "price", "volume",
                     "trade_type", "total_value", "is_anomaly",
                     F.col("_msg_timestamp").alias("arrived_at")))


def rejected_messages(messages: DataFrame) -> DataFrame:
    """Every message that is not a valid trade, with its raw body and first failing check."""
    d = with_reason(messages, keep=["value"])
    return (d.where(F.col("reason").isNotNull())
             .select("partition", "offset", F.col("_msg_value").alias("value"), "reason"))


def reason_counts(rejected: DataFrame) -> DataFrame:
    """Number of rejected messages per reason (partial aggregation before the shuffle)."""
    return rejected.groupBy("reason").agg(F.count(F.lit(1)).alias("message_count"))


DECODE_TRADES_SQL = r"""
WITH m AS (
  SELECT partition, "offset", value, "timestamp" AS arrived_at, try(decode(value)) AS txt FROM trade_messages
), p AS (
  SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND ltrim(txt, ' ' || chr(9) || chr(10) || chr(13)) LIKE '{%'
                 THEN CAST(txt AS JSON) END AS j
  FROM m
), f AS (
  SELECT partition, "offset", value, arrived_at, j IS NOT NULL AS parsed,
    CASE WHEN json_type(j, '$.trade_id') = 'VARCHAR' THEN json_extract_string(j, '$.trade_id') END AS trade_id,
    CASE WHEN json_type(j, '$.timestamp') = 'VARCHAR'
          AND regexp_full_match(json_extract_string(j, '$.timestamp'), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?')
         THEN try_cast(json_extract_string(j, '$.timestamp') AS TIMESTAMP) END AS "timestamp",
    CASE WHEN json_type(j, '$.symbol') = 'VARCHAR' THEN json_extract_string(j, '$.symbol') END AS symbol,
    CASE WHEN json_type(j, '$.price') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
         THEN try_cast(json_extract_string(j, '$.price') AS DECIMAL(10,2)) END AS price,
    CASE WHEN json_type(j, '$.volume') IN ('UBIGINT', 'BIGINT')
         THEN try_cast(json_extract_string(j, '$.volume') AS INTEGER) END AS volume,
    CASE WHEN json_type(j, '$.trade_type') = 'VARCHAR' THEN json_extract_string(j, '$.trade_type') END AS trade_type,
    CASE WHEN json_type(j, '$.total_value') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
         THEN try_cast(json_extract_string(j, '$.total_value') AS DECIMAL(15,2)) END AS total_value,
    CASE WHEN j IS NULL THEN NULL
         WHEN json_type(j, '$.is_anomaly') IS NULL THEN false
         WHEN json_type(j, '$.is_anomaly') = 'BOOLEAN' THEN CAST(json_extract(j, '$.is_anomaly') AS BOOLEAN)
    END AS is_anomaly
  FROM p
)
SELECT *,
  CASE WHEN NOT parsed THEN 'not_json'
       WHEN trade_id IS NULL OR length(trade_id) > 255 THEN 'bad_trade_id'
       WHEN "timestamp" IS NULL THEN 'bad_timestamp'
       WHEN symbol IS NULL OR length(symbol) > 10 THEN 'bad_symbol'
       WHEN price IS NULL THEN 'bad_price'
       WHEN volume IS NULL THEN 'bad_volume'
       WHEN trade_type IS NULL OR length(trade_type) > 10 THEN 'bad_trade_type'
       WHEN total_value IS NULL THEN 'bad_total_value'
  END AS reason
FROM f
"""

DECODE_OUTPUT_SQL = """
SELECT partition, "offset", parsed, trade_id, "timestamp", symbol, price, volume, trade_type,
       total_value, is_anomaly
FROM (""" + DECODE_TRADES_SQL + """)
"""

VALID_TRADES_SQL = """
SELECT partition, "offset", trade_id, "timestamp", symbol, price, volume, trade_type, total_value,
       is_anomaly, arrived_at
FROM (""" + DECODE_TRADES_SQL + """) WHERE reason IS NULL
"""

REJECTED_MESSAGES_SQL = """
SELECT partition, "offset", value, reason FROM (""" + DECODE_TRADES_SQL + """) WHERE reason IS NOT NULL
"""

REJECT_REASON_COUNTS_SQL = """
SELECT reason, count(*) AS message_count FROM (""" + DECODE_TRADES_SQL + """)
WHERE reason IS NOT NULL GROUP BY reason
"""
