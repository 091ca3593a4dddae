"""Helpers shared by the text operators: cut lineage, size-checked broadcasts, Arrow columns."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.session import job_dir

#: Most rows that a narrow table (ids, hashes, positions) may have to be broadcast.
BROADCAST_ROWS = 1_000_000

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Cuts the lineage, so a lost executor costs at most the running stage, and
    drops the shuffle files of the written plan, which nothing reads again.
    """
    spark = df.sparkSession
    path = job_dir(spark, job)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path, compression="zstd")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def small_side(table: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a materialised narrow table for broadcast if it has at most ``max_rows`` rows.

    A larger one is returned as it is, and the join shuffles.
    """
    few = table.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(table) if few else table


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without the rows whose doc_id is in ``ids``; rows without a doc_id stay."""
    ids = materialize(ids.select("doc_id").distinct(), "dropped-ids")
    return docs.join(small_side(ids), "doc_id", "left_anti").select(docs.columns)


def utf8(column) -> F.Column:
    """A text column as UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit("")).cast("binary")


def blocks(batches: Iterator[pa.RecordBatch], max_bytes: int) -> Iterator[pa.Table]:
    """Join Arrow batches into tables, or slice them, so that each holds about ``max_bytes``.

    A single row larger than that makes a table of its own.
    """
    held, size = [], 0
    for batch in batches:
        rows = max(1, int(batch.num_rows * max_bytes / max(1, batch.nbytes)))
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            if held and size + part.nbytes > max_bytes:
                yield pa.Table.from_batches(held)
                held, size = [], 0
            held.append(part)
            size += part.nbytes
    if held:
        yield pa.Table.from_batches(held)
