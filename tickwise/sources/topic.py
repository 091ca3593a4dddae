"""The trade topic as a source and a sink.

A topic is read either from Kafka or, where no broker is at hand, from a
folder of Parquet files holding records with the same (key, value, topic,
partition, offset, timestamp) shape. Both give the declared message schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise import schemas

KAFKA_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def read_topic_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the message files of ``folder`` (those matching ``file_glob``) with the declared schema."""
    reader = (spark.readStream.schema(schemas.MESSAGE_SCHEMA)
                   .option("pathGlobFilter", file_glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def read_kafka_stream(spark: SparkSession, bootstrap: str, topic: str,
                      starting_offsets: str = "latest", **options: str) -> DataFrame:
    """Subscribe to a Kafka topic (needs the Kafka connector on the classpath).

    ``starting_offsets`` is "latest", "earliest" or a per-partition JSON such
    as ``operators.positions.starting_offsets`` builds from committed offsets.
    The timestamp is returned zone-less to match the file source.
    """
    reader = (spark.readStream.format("kafka")
                   .option("kafka.bootstrap.servers", bootstrap)
                   .option("subscribe", topic)
                   .option("startingOffsets", starting_offsets))
    for k, v in options.items():
        reader = reader.option(k, v)
    df = reader.load()
    return df.select("key", "value", "topic", "partition", "offset",
                     F.col("timestamp").cast("timestamp_ntz").alias("timestamp"), "timestampType")


#: The producer waits for all in-sync replicas and tries a failed send three more times.
PRODUCER_OPTIONS = {"kafka.acks": "all", "kafka.retries": "3"}


def json_text(record: Column) -> Column:
    """A struct as a JSON text; times keep six fraction digits and nulls are written."""
    return F.to_json(record, {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS", "ignoreNullFields": "false"})


def trade_json() -> Column:
    """The eight trade fields as a JSON text."""
    return json_text(F.struct(*schemas.TRADE_FIELDS))


def encode_trades(trades: DataFrame) -> DataFrame:
    """Keyed JSON messages: key = symbol as UTF-8, value = the eight fields as a JSON object.

    Times keep all six fraction digits and a null label is written as JSON null,
    so decoding a message gives back the trade's values exactly.
    """
    return trades.select("trade_id", F.encode("symbol", "UTF-8").alias("key"),
                         F.encode(trade_json(), "UTF-8").alias("value"))


def publish_to_folder(messages: DataFrame, folder: str) -> DataFrame:
    """Write encoded messages to a folder sink and return what the sink holds.

    The write job finishes only when every task's files are committed, which
    is the folder sink's acknowledgement; the returned rows are read back
    from the committed files.
    """
    messages.write.mode("overwrite").parquet(folder)
    return messages.sparkSession.read.schema("trade_id string, key binary, value binary").parquet(folder)


def write_kafka(messages: DataFrame, bootstrap: str, topic: str) -> None:
    """Publish (key, value) rows to Kafka; the producer waits for all in-sync replicas."""
    (messages.select("key", "value").write.format("kafka")
             .option("kafka.bootstrap.servers", bootstrap)
             .options(**PRODUCER_OPTIONS)
             .option("topic", topic).save())


def alert_json(alerts: DataFrame) -> Column:
    """An alert row as a JSON text record."""
    return F.to_json(F.struct(*[F.col(c) for c in alerts.columns]),
                     {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})
