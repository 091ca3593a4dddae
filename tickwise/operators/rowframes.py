"""Row-count window frames per key that stay parallel when one key is huge.

``Window.partitionBy(key)`` puts all rows of a key in one task. A symbol with
a third of all trades would then be one task over a third of the data. Here
each key's history is cut into chunks of about ``chunk_rows`` rows (whole
time buckets, so the cut needs only per-bucket counts), and each chunk gets
the ``lookback`` rows that precede it as read-only context. Windows are then
partitioned by (key, chunk) and frames of up to ``lookback`` preceding rows
give exactly the same values as over the whole key.

Steps, all DataFrame operations:

1. count rows per (key, time bucket): a partial aggregate, small output
   (bounded by keys x buckets, not by rows);
2. over that count table, the rows before each bucket give its chunk id and
   each chunk's offset (rows of the key before it) and size;
3. the last ``lookback`` rows of every chunk are found with a reverse
   ``row_number`` per chunk, which Spark limits per partition before the
   shuffle, so only those few rows move; their position in the key follows
   from the chunk offset and size;
4. each such row is copied to the chunks that start within ``lookback`` rows
   after it (an equi-join on the chunk offset, never a range join);
5. the caller's window columns are computed over (key, chunk) in the rows'
   own order, where the copies sort before the chunk's rows, and the copies
   are dropped. Only this step shuffles every row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

DEFAULT_CHUNK_ROWS = 1_000_000
DEFAULT_BUCKET = "1 minute"


def chunked(df: DataFrame, key: str = "symbol", time_col: str = "timestamp",
            chunk_rows: int = DEFAULT_CHUNK_ROWS, bucket: str = DEFAULT_BUCKET) -> tuple[DataFrame, DataFrame]:
    """Rows tagged with ``_chunk``, and the chunk table (key, _chunk, _chunk_offset, _chunk_n)."""
    rows = df.withColumn("_bucket", F.window(F.col(time_col), bucket).start)
    counts = rows.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    by_time = Window.partitionBy(key).orderBy("_bucket")
    counts = (counts
              .withColumn("_before", F.coalesce(F.sum("_n").over(by_time.rowsBetween(Window.unboundedPreceding, -1)),
                                                F.lit(0)))
              .withColumn("_chunk", F.floor(F.col("_before") / F.lit(chunk_rows))))
    chunks = counts.groupBy(key, "_chunk").agg(F.min("_before").alias("_chunk_offset"),
                                               F.sum("_n").alias("_chunk_n"))
    placed = rows.join(counts.select(key, "_bucket", "_chunk"), [key, "_bucket"]).drop("_bucket")
    return placed, chunks


def with_row_frames(df: DataFrame, build: Callable[[WindowSpec], dict[str, Column]], lookback: int,
                    key: str = "symbol", order: Sequence[str] = ("timestamp", "trade_id"),
                    time_col: str = "timestamp", chunk_rows: int = DEFAULT_CHUNK_ROWS,
                    bucket: str = DEFAULT_BUCKET) -> DataFrame:
    """Add the columns ``build(w)`` returns, where ``w`` orders each key's rows by ``order``
    (which must be unique within a key) and frames look back at most ``lookback`` rows.
    """
    placed, chunks = chunked(df, key, time_col, chunk_rows, bucket)
    from_end = Window.partitionBy(key, "_chunk").orderBy(*[F.col(c).desc() for c in order])
    tail = (placed.withColumn("_from_end", F.row_number().over(from_end))
                  .where(F.col("_from_end") <= lookback)
                  .join(chunks, [key, "_chunk"])
                  .withColumn("_seq", F.col("_chunk_offset") + F.col("_chunk_n") - F.col("_from_end") + 1))
    # A row at position s is needed by a later chunk whose offset o satisfies s <= o < s + lookback.
    targets = (tail.drop("_chunk", "_chunk_offset", "_chunk_n", "_from_end")
                   .withColumn("_target", F.explode(F.sequence(F.col("_seq"), F.col("_seq") + lookback - 1))))
    context = (targets.join(chunks.select(key, "_chunk", F.col("_chunk_offset").alias("_target")),
                            [key, "_target"])
                      .drop("_target", "_seq").withColumn("_ctx", F.lit(True)))
    both = placed.withColumn("_ctx", F.lit(False)).unionByName(context)
    w = Window.partitionBy(key, "_chunk").orderBy(*order)
    cols = build(w)
    out = both.select("*", *[c.alias(n) for n, c in cols.items()])
    return out.where(~F.col("_ctx")).drop("_ctx", "_chunk")
