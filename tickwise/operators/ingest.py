"""Store-once ingest: first arrival per trade_id, never rewriting a stored id.

Arrival order is (message timestamp, partition, offset). The anti-join against
the stored ids and the first-arrival window both key on ``trade_id``, so Spark
plans one hash exchange on ``trade_id`` for the batch and reuses it for the
window. Re-sends per id are few, and more rows are dealt to more partitions, so
no id partition grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickwise.operators.validate import DECODE_OUTPUT_SQL, VALID_TRADES_SQL
from tickwise.schemas import TRADE_FIELDS

ARRIVAL_ORDER = ["arrived_at", "partition", "offset"]
#: Messages and stored trades that one task compares by id, about.
ROWS_PER_TASK = 500_000


def first_arrivals(valid: DataFrame) -> DataFrame:
    """One row per trade_id: the copy that arrived first."""
    w = Window.partitionBy("trade_id").orderBy(*ARRIVAL_ORDER)
    return (valid.withColumn("_first", F.row_number().over(w))
                 .where(F.col("_first") == 1).drop("_first"))


def stored_matches(stored_ids: DataFrame, ids: DataFrame) -> DataFrame:
    """The stored ids among ``ids``.

    Written as a semi-join of the store against the incoming ids so the small
    side is the incoming one: for a micro-batch the planner broadcasts it and
    the store's id column is scanned without being shuffled.
    """
    return stored_ids.select("trade_id").join(ids.select("trade_id").distinct(), "trade_id", "left_semi")


def new_trades(valid: DataFrame, stored_ids: DataFrame, created_at=None, small_input: bool = False,
               keep: tuple[str, ...] = (), rows: int = 0) -> DataFrame:
    """Valid trades to append: not stored yet, first arrival wins, stamped with the write time.

    ``small_input`` (a micro-batch against a large store) first finds the few
    stored ids among the incoming ones with a broadcastable semi-join; for a
    whole-table replay a single shuffled anti-join is cheaper. ``keep`` names
    further columns of ``valid`` to carry along. ``rows`` tells how many rows both
    tables have; where the session's shuffle partitions are too few for them, more are used.
    """
    created_at = F.localtimestamp() if created_at is None else created_at
    stored_ids, parts = stored_ids.select("trade_id"), -(-rows // ROWS_PER_TASK)
    if parts > int(valid.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        valid, stored_ids = valid.repartition(parts, "trade_id"), stored_ids.repartition(parts, "trade_id")
    known = stored_matches(stored_ids, valid) if small_input else stored_ids
    fresh = valid.join(known, "trade_id", "left_anti")
    return first_arrivals(fresh).select(*TRADE_FIELDS, created_at.cast("timestamp_ntz").alias("created_at"), *keep)


def duplicate_ids(valid: DataFrame, stored: DataFrame) -> DataFrame:
    """trade_ids delivered more than once or already stored, and whether copies disagree.

    Copies are compared as a struct of the eight fields (nulls equal): the id
    conflicts when the smallest and largest copy differ. Only stored rows whose
    id was delivered take part (semi-join), so the store is never grouped whole.
    """
    copy = F.struct(*[F.col(c) for c in TRADE_FIELDS]).alias("copy")
    msgs = valid.select("trade_id", copy, F.lit(1).alias("from_message"))
    hits = (stored.join(valid.select("trade_id").distinct(), "trade_id", "left_semi")
                  .select("trade_id", copy, F.lit(0).alias("from_message")))
    grouped = (msgs.unionByName(hits).groupBy("trade_id")
                   .agg(F.sum("from_message").cast("long").alias("message_count"),
                        (F.min("from_message") == 0).alias("in_store"),
                        F.min("copy").alias("_lo"), F.max("copy").alias("_hi")))
    return (grouped.where((F.col("message_count") >= 2) | F.col("in_store"))
                   .select("trade_id", "message_count", "in_store",
                           (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicting")))


def account(decoded: DataFrame, stored: DataFrame) -> DataFrame:
    """What an ingest run does with each message: stored, repeated, already_stored or rejected.

    ``decoded`` has the typed fields, ``arrived_at`` and ``reason``. ``changed`` tells whether a
    skipped copy differs from the trade kept under its id. The kept trade is found by a minimum
    per id, stored ones first, so an id that was sent over and over is reduced before the shuffle.
    """
    copy = F.struct(*TRADE_FIELDS).alias("copy")
    valid = decoded.where(F.col("reason").isNull()).select("trade_id", *ARRIVAL_ORDER, copy)
    sent = valid.select("trade_id", F.struct(F.lit(True).alias("sent"), *ARRIVAL_ORDER, "copy").alias("kept"))
    nothing = [F.lit(None).cast(valid.schema[c].dataType).alias(c) for c in ARRIVAL_ORDER]
    held = (stored.join(valid.select("trade_id").distinct(), "trade_id", "left_semi")
                  .select("trade_id", F.struct(F.lit(False).alias("sent"), *nothing, copy).alias("kept")))
    kept = sent.union(held).groupBy("trade_id").agg(F.min("kept").alias("kept"))
    taken = (F.col("partition") == F.col("kept.partition")) & (F.col("offset") == F.col("kept.offset"))
    outcome = F.when(~F.col("kept.sent"), "already_stored").when(taken, "stored").otherwise("repeated")
    done = valid.join(kept, "trade_id").select("partition", "offset", "trade_id", outcome.alias("outcome"), "copy", "kept")
    rejected = decoded.where(F.col("reason").isNotNull()).select(
        "partition", "offset", "trade_id", F.lit("rejected").alias("outcome"), F.lit(None).cast("boolean").alias("changed"))
    changed = F.when(F.col("outcome") != "stored", ~F.col("copy").eqNullSafe(F.col("kept.copy")))
    return done.select("partition", "offset", "trade_id", "outcome", changed.alias("changed")).union(rejected)


INGEST_IDEMPOTENT_SQL = """
WITH v AS (""" + VALID_TRADES_SQL + """), fresh AS (
  SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY arrived_at, partition, "offset") AS rn
  FROM v WHERE trade_id NOT IN (SELECT trade_id FROM trades)
)
SELECT trade_id, "timestamp", symbol, price, volume, trade_type, total_value, is_anomaly,
       CAST(NULL AS TIMESTAMP) AS created_at
FROM fresh WHERE rn = 1
"""

DUPLICATE_TRADE_IDS_SQL = """
WITH v AS (""" + VALID_TRADES_SQL + """),
copies AS (
  SELECT trade_id, "timestamp", symbol, price, volume, trade_type, total_value, is_anomaly, 1 AS m FROM v
  UNION ALL
  SELECT trade_id, "timestamp", symbol, price, volume, trade_type, total_value, is_anomaly, 0 AS m
  FROM trades WHERE trade_id IN (SELECT trade_id FROM v)
), g AS (
  SELECT trade_id, CAST(sum(m) AS BIGINT) AS message_count, min(m) = 0 AS in_store,
         count(DISTINCT row("timestamp", symbol, price, volume, trade_type, total_value, is_anomaly)) > 1 AS conflicting
  FROM copies GROUP BY trade_id
)
SELECT * FROM g WHERE message_count >= 2 OR in_store
"""

MESSAGE_OUTCOMES_SQL = """
WITH v AS (
  SELECT *, row("timestamp", symbol, price, volume, trade_type, total_value, is_anomaly) AS copy
  FROM (""" + VALID_TRADES_SQL + """)
), candidates AS (
  SELECT trade_id, true AS sent, arrived_at, partition AS p, "offset" AS o, copy FROM v
  UNION ALL
  SELECT trade_id, false, NULL, NULL, NULL,
         row("timestamp", symbol, price, volume, trade_type, total_value, is_anomaly) FROM trades
), kept AS (
  SELECT * FROM candidates QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY sent, arrived_at, p, o, copy) = 1
)
SELECT d.partition, d."offset", d.trade_id,
       CASE WHEN v.partition IS NULL THEN 'rejected' WHEN NOT sent THEN 'already_stored'
            WHEN p = d.partition AND o = d."offset" THEN 'stored' ELSE 'repeated' END AS outcome,
       CASE WHEN outcome IN ('already_stored', 'repeated') THEN v.copy IS DISTINCT FROM kept.copy END AS changed
FROM (""" + DECODE_OUTPUT_SQL + """) d
LEFT JOIN v ON v.partition = d.partition AND v."offset" = d."offset"
LEFT JOIN kept ON kept.trade_id = v.trade_id
"""
