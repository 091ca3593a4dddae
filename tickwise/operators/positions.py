"""Consumer positions: lag per committed offset, and resuming from commits.

The commits table has one row per (group, topic, partition), so its size is
bounded by the topic layout, not by the data.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.operators.validate import VALID_TRADES_SQL


def consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Per commit: the partition's end offset and the messages at or after the commit."""
    positions = messages.select("topic", "partition", "offset")
    ends = positions.groupBy("topic", "partition").agg(F.max("offset").alias("end_offset"))
    c = commits.select("group_id", "topic", "partition", "committed_offset")
    behind = (positions.join(c, ["topic", "partition"])
                       .where(F.col("offset") >= F.col("committed_offset"))
                       .groupBy("group_id", "topic", "partition")
                       .agg(F.count(F.lit(1)).alias("lag_messages")))
    return (commits.select("group_id", "topic", "partition", "committed_offset")
                   .join(ends, ["topic", "partition"], "left")
                   .join(behind, ["group_id", "topic", "partition"], "left")
                   .select("group_id", "topic", "partition", "committed_offset", "end_offset",
                           F.coalesce("lag_messages", F.lit(0)).cast("long").alias("lag_messages")))


def resume_from_commits(messages: DataFrame, commits: DataFrame, group_id: str) -> DataFrame:
    """Messages a restarted consumer of ``group_id`` reads from a replayable table.

    Partitions the group committed are read from the committed offset on;
    partitions without a commit start at the latest position and add nothing.
    """
    c = commits.where(F.col("group_id") == group_id).select("topic", "partition", "committed_offset")
    return (messages.join(c, ["topic", "partition"])
                    .where(F.col("offset") >= F.col("committed_offset"))
                    .select("topic", "partition", "offset", "key", "value", "timestamp"))


def start_positions(messages: DataFrame, commits: DataFrame, group_id: str) -> DataFrame:
    """Every partition that has messages or a commit of the group: where a restarted consumer begins and the log ends.

    ``start_offset`` is null where the group has committed nothing; the consumer begins there at the end.
    """
    ends = messages.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))
    own = (commits.where(F.col("group_id") == group_id)
                  .select("topic", "partition", F.col("committed_offset").alias("start_offset")))
    return ends.join(own, ["topic", "partition"], "full")


def next_commits(read: DataFrame, commits: DataFrame, group_id: str) -> DataFrame:
    """The group's positions after a run that read the messages ``read``: behind the last one of each partition.

    Partitions that gave nothing keep their position.
    """
    ends = read.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end"))
    return (commits.where(F.col("group_id") == group_id).join(ends, ["topic", "partition"], "left")
                   .select("group_id", "topic", "partition",
                           F.greatest("committed_offset", "end").alias("committed_offset")))


def starting_offsets(commits: DataFrame, group_id: str, partitions: dict[str, int]) -> str:
    """Kafka ``startingOffsets`` JSON for the group, over all partitions of the topics it reads.

    ``partitions`` gives each topic's number of partitions; those without a
    commit are given -1 (latest). The commits of one group are one row per
    partition, so collecting them is bounded by the topic layout.
    """
    rows = commits.where(F.col("group_id") == group_id).select("topic", "partition", "committed_offset").collect()
    spec = {topic: {str(i): -1 for i in range(n)} for topic, n in partitions.items()}
    for r in rows:
        if r["topic"] in spec:
            spec[r["topic"]][str(r["partition"])] = int(r["committed_offset"])
    return json.dumps(spec)


CONSUMER_LAG_SQL = """
SELECT c.group_id, c.topic, c.partition, c.committed_offset,
       (SELECT max(m."offset") FROM trade_messages m WHERE m.topic = c.topic AND m.partition = c.partition) AS end_offset,
       (SELECT count(*) FROM trade_messages m WHERE m.topic = c.topic AND m.partition = c.partition
          AND m."offset" >= c.committed_offset) AS lag_messages
FROM offset_commits c
"""

RESUME_FROM_COMMITS_SQL = """
SELECT m.topic, m.partition, m."offset", m.key, m.value, m."timestamp"
FROM trade_messages m JOIN offset_commits c
  ON c.group_id = 'trade-ingest' AND c.topic = m.topic AND c.partition = m.partition
WHERE m."offset" >= c.committed_offset
"""

RESUMED_RUN_SQL = """
WITH own AS (
  SELECT topic, partition, committed_offset AS start_offset FROM offset_commits WHERE group_id = 'trade-ingest'
), r AS (
  SELECT m.topic, m.partition, m."offset", m."timestamp" AS arrived_at
  FROM trade_messages m JOIN own USING (topic, partition) WHERE m."offset" >= start_offset
), v AS (
  SELECT r.*, t.trade_id FROM r JOIN (""" + VALID_TRADES_SQL + """) t USING (partition, "offset")
), s AS (
  SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY arrived_at, partition, "offset") AS copy
  FROM v WHERE trade_id NOT IN (SELECT trade_id FROM trades)
), p AS (
  SELECT topic, partition, start_offset, end_offset
  FROM (SELECT topic, partition, max("offset") + 1 AS end_offset FROM trade_messages GROUP BY ALL)
  FULL JOIN own USING (topic, partition)
)
SELECT topic, partition, start_offset,
       (SELECT count(*) FROM r WHERE r.topic = p.topic AND r.partition = p.partition) AS read_messages,
       (SELECT count(*) FROM v WHERE v.topic = p.topic AND v.partition = p.partition) AS valid_messages,
       (SELECT count(*) FROM s WHERE copy = 1 AND s.topic = p.topic AND s.partition = p.partition) AS stored_trades,
       greatest(start_offset, end_offset) AS next_offset
FROM p
"""
