"""Declared schemas. Nothing is ever inferred."""

from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("timestampType", T.IntegerType()),
])

# The eight fields of a trade, as carried in a message body.
TRADE_FIELDS = ["trade_id", "timestamp", "symbol", "price", "volume",
                "trade_type", "total_value", "is_anomaly"]

TRADE_SCHEMA = T.StructType([
    T.StructField("trade_id", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("price", T.DecimalType(10, 2)),
    T.StructField("volume", T.IntegerType()),
    T.StructField("trade_type", T.StringType()),
    T.StructField("total_value", T.DecimalType(15, 2)),
    T.StructField("is_anomaly", T.BooleanType()),
])

STORED_TRADE_SCHEMA = T.StructType(
    TRADE_SCHEMA.fields + [T.StructField("created_at", T.TimestampNTZType())])

METRIC_KEYS = ["window_start", "window_end", "symbol"]
METRIC_MEASURES = ["avg_price", "min_price", "max_price", "total_volume",
                   "trade_count", "total_value"]

METRICS_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampNTZType()),
    T.StructField("window_end", T.TimestampNTZType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("avg_price", T.DecimalType(10, 2)),
    T.StructField("min_price", T.DecimalType(10, 2)),
    T.StructField("max_price", T.DecimalType(10, 2)),
    T.StructField("total_volume", T.LongType()),
    T.StructField("trade_count", T.IntegerType()),
    T.StructField("total_value", T.DecimalType(20, 2)),
])

STORED_METRICS_SCHEMA = T.StructType(
    METRICS_SCHEMA.fields + [T.StructField("created_at", T.TimestampNTZType())])

COMMITS_SCHEMA = T.StructType([
    T.StructField("group_id", T.StringType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()),
    T.StructField("committed_at", T.TimestampNTZType()),
    T.StructField("metadata", T.StringType()),
])

# The thirteen detector features, in model column order.
FEATURES = ["price", "volume", "total_value", "price_change", "price_volatility",
            "volume_change", "volume_ma", "volume_ratio", "hour", "minute",
            "price_ma_5", "price_ma_10", "price_deviation_from_ma"]
