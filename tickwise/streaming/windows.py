"""The window jobs on a stream: watermark drop or single-clock fold, exact per row.

Spark's own watermark advances only between micro-batches, so a late row in
the same batch as the row that makes it late would still be counted. These
jobs apply the late rule row by row in arrival order instead, inside
``foreachBatch``, with the operators of ``tickwise.operators.late``:

* the largest event time seen so far (the clock) is carried from batch to
  batch and seeds the batch's running maximum;
* per (window, symbol) partial aggregates of windows that can still change
  are kept as job state, one Parquet snapshot per batch id, so a replayed
  batch starts from the same state and produces the same output;
* closed windows (end at or before the watermark, or before the fold clock's
  window) leave the state. ``emit="closed"`` writes each window once when it
  closes (append semantics); ``emit="all"`` writes every touched window on
  every batch, open ones included (update semantics); ``stop`` flushes the
  windows still open.

State holds only open windows, so it is bounded by the watermark delay times
the number of active symbols, not by the history.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickwise.operators import late, validate, windows
from tickwise.streaming.tables import MetricsTable, Snapshots, exists
from tickwise.streaming.versions import latest_id

PARTIAL_SCHEMA = ("window_start timestamp_ntz, window_end timestamp_ntz, symbol string, "
                  "price_sum decimal(20,2), n bigint, min_price decimal(10,2), max_price decimal(10,2), "
                  "total_volume bigint, value_sum decimal(25,2)")


def combine(partials: DataFrame) -> DataFrame:
    """Merge partial aggregates of the same (window, symbol)."""
    return (partials.groupBy("window_start", "window_end", "symbol")
                    .agg(F.sum("price_sum").cast("decimal(20,2)").alias("price_sum"),
                         F.sum("n").alias("n"), F.min("min_price").alias("min_price"),
                         F.max("max_price").alias("max_price"),
                         F.sum("total_volume").cast("long").alias("total_volume"),
                         F.sum("value_sum").cast("decimal(25,2)").alias("value_sum")))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _write_small(spark: SparkSession, path: str, text: str) -> None:
    """Write a one-line marker file through the Hadoop file system (no Spark job)."""
    fs, p = _fs(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def _read_small(spark: SparkSession, path: str) -> str | None:
    """Contents of a marker file, or None when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    jio = spark.sparkContext._jvm.java.io
    reader = jio.BufferedReader(jio.InputStreamReader(fs.open(p), "UTF-8"))
    try:
        return reader.readLine() or ""
    finally:
        reader.close()


def _ntz(value: dt.datetime | None) -> Column:
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


class WindowJob:
    """Per-symbol window metrics from a message stream, late rows handled row by row.

    ``policy``: ``"drop"`` (5 s event-time watermark) or ``"fold"`` (one clock,
    late rows counted in the open window). ``size``/``slide`` in seconds.
    ``sink`` receives finished rows via upsert; with ``keep_emitted`` every
    emitted row is also kept per batch (``emitted()``), as an append-only log.
    """

    def __init__(self, spark: SparkSession, work_dir: str, sink: MetricsTable, policy: str = "drop",
                 emit: str = "closed", size: int = 60, slide: int | None = None,
                 delay_seconds: int = late.WATERMARK_DELAY_SECONDS, keep_emitted: bool = False):
        if policy not in ("drop", "fold"):
            raise ValueError("policy must be 'drop' or 'fold'")
        if emit not in ("closed", "all"):
            raise ValueError("emit must be 'closed' or 'all'")
        if policy == "fold" and slide:
            raise ValueError("the fold policy uses tumbling windows")
        self.spark = spark
        self.work_dir = work_dir.rstrip("/")
        self.sink = sink
        self.policy = policy
        self.emit = emit
        self.size = size
        self.slide = slide
        self.delay = delay_seconds
        self.keep_emitted = keep_emitted
        self.dropped = 0
        self.last_batch = -1
        self.snapshots = Snapshots(spark)

    # -- state snapshots -------------------------------------------------
    def _state_path(self, batch_id: int) -> str:
        return f"{self.work_dir}/state/{batch_id}"

    def _clock_path(self, batch_id: int) -> str:
        return f"{self.work_dir}/clock/{batch_id}"

    def _load(self, batch_id: int) -> tuple[DataFrame, dt.datetime | None]:
        """State and clock left by the latest batch before ``batch_id``; sets ``dropped`` to its total."""
        prev = latest_id(self.spark, f"{self.work_dir}/clock", before=batch_id)
        text = _read_small(self.spark, self._clock_path(prev)) if prev is not None else None
        if text is None:
            self.dropped = 0
            return self.spark.createDataFrame([], PARTIAL_SCHEMA), None
        clock_text, _, dropped = text.partition("\t")
        self.dropped = int(dropped or 0)
        state = self.spark.read.schema(PARTIAL_SCHEMA).parquet(self._state_path(prev))
        return state, (dt.datetime.fromisoformat(clock_text) if clock_text else None)

    def _save(self, batch_id: int, state: DataFrame, clock: dt.datetime | None) -> None:
        """Snapshot the open windows, then the clock and the running count of rows dropped as
        late; the clock file marks the snapshot complete."""
        state.write.mode("overwrite").parquet(self._state_path(batch_id))
        _write_small(self.spark, self._clock_path(batch_id),
                     f"{clock.isoformat() if clock else ''}\t{self.dropped}")
        self.snapshots.wrote(batch_id, self._clock_path(batch_id), self._state_path(batch_id))

    # -- per batch -----------------------------------------------------------
    def _batch_partials(self, c: DataFrame) -> DataFrame:
        """Partials of the counted rows of a classified batch."""
        if self.policy == "fold":
            rows = c.withColumn("window_start", F.col("effective_start"))
            rows = rows.withColumn("window_end", F.col("window_start") + F.make_dt_interval(secs=F.lit(self.size)))
        else:
            w = windows.window_bounds(F.col("timestamp"), f"{self.size} seconds",
                                      f"{self.slide} seconds" if self.slide else None)
            watermark = F.col("prior_max") - F.make_dt_interval(secs=F.lit(self.delay))
            rows = (c.withColumn("_w", w).select("*", F.col("_w.start").alias("window_start"),
                                                 F.col("_w.end").alias("window_end"))
                     .where(F.col("prior_max").isNull() | (F.col("window_end") > watermark)))
        partials = (rows.groupBy("window_start", "window_end", "symbol").agg(*windows.partial_columns())
                        .select("window_start", "window_end", "symbol", "price_sum", "n", "min_price",
                                "max_price", "total_volume",
                                F.col("value_sum").cast("decimal(25,2)").alias("value_sum")))
        return partials

    def _closed(self, clock: dt.datetime | None) -> Column:
        if clock is None:
            return F.lit(False)
        if self.policy == "fold":
            open_start = F.window(_ntz(clock), f"{self.size} seconds").start
            return F.col("window_start") < open_start
        return F.col("window_end") <= _ntz(clock - dt.timedelta(seconds=self.delay))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """foreachBatch body."""
        batch = batch.persist()
        try:
            state, clock = self._load(batch_id)
            valid = validate.valid_trades(batch).persist()
            classified = late.classify(valid, self.delay, self.size,
                                       seed_max=_ntz(clock), slide_seconds=self.slide).persist()
            stats = classified.agg(F.sum(F.col("dropped").cast("long")).alias("dropped"),
                                   F.max("timestamp").alias("batch_max")).first()
            if self.policy == "drop":
                self.dropped += stats["dropped"] or 0
            batch_max = stats["batch_max"]
            partials = self._batch_partials(classified)
            new_clock = max([t for t in (clock, batch_max) if t is not None], default=None)
            merged = combine(state.unionByName(partials)).persist()
            closed = self._closed(new_clock)
            if self.emit == "closed":
                out = merged.where(closed)
            else:
                touched = partials.select("window_start", "window_end", "symbol")
                out = merged.join(touched, ["window_start", "window_end", "symbol"], "left_semi")
            self._emit(windows.finish(out), batch_id)
            self._save(batch_id, merged.where(~closed), new_clock)
            self.last_batch = batch_id
            merged.unpersist()
            classified.unpersist()
            valid.unpersist()
        finally:
            batch.unpersist()

    def _emit(self, finished: DataFrame, batch_id: int, tag: str = "") -> None:
        """Upsert the batch's finished rows into the sink (and log them, replaced on replay)."""
        if self.keep_emitted:
            path = f"{self.work_dir}/emitted/{batch_id}{tag}"
            finished.write.mode("overwrite").parquet(path)
            finished = self.spark.read.schema(windows.METRICS_SCHEMA).parquet(path)
        self.sink.upsert(finished)

    def emitted(self) -> DataFrame:
        """Every row this job has emitted, across batches (later emissions of a key win in the sink)."""
        if not exists(self.spark, f"{self.work_dir}/emitted"):
            return self.spark.createDataFrame([], windows.METRICS_SCHEMA)
        return self.spark.read.schema(windows.METRICS_SCHEMA).parquet(f"{self.work_dir}/emitted/*")

    def flush(self) -> None:
        """Write the windows still open after the last batch (the job is stopping)."""
        last = latest_id(self.spark, f"{self.work_dir}/clock")
        if last is None:
            return
        state, _ = self._load(last + 1)
        self.last_batch = last
        self._emit(windows.finish(state), last, tag="-flush")

    def start(self, messages: DataFrame, checkpoint: str, trigger: dict | None = None):
        """Start the streaming query over a message stream."""
        trigger = trigger or {"processingTime": "2 seconds"}
        return (messages.writeStream.foreachBatch(self.process)
                        .option("checkpointLocation", checkpoint)
                        .trigger(**trigger).start())


def _late_sql():
    from tickwise.operators.validate import VALID_TRADES_SQL
    return late.LATE_CLASSIFIED_SQL.format(valid=VALID_TRADES_SQL)


# Closed one-minute windows of the drop policy: end at or before the final watermark.
STREAM_TUMBLING_SQL = """
SELECT * FROM (""" + late.METRICS_BY_START_SQL.format(rows=_late_sql(), start="own_start", where="WHERE NOT dropped") + """)
WHERE window_end <= (SELECT max("timestamp") FROM (""" + _late_sql() + """)) - INTERVAL '5 seconds'
"""

STREAM_FLUSH_SQL = late.METRICS_BY_START_SQL.format(rows=_late_sql(), start="own_start", where="WHERE NOT dropped")

STREAM_SLIDING_SQL = """
WITH c AS (""" + _late_sql() + """), x AS (
  SELECT c.*, own_start - INTERVAL (k * 60) SECOND AS window_start
  FROM c, range(0, 5) AS r(k)
), kept AS (
  SELECT * FROM x
  WHERE prior_max IS NULL OR window_start + INTERVAL '300 seconds' > prior_max - INTERVAL '5 seconds'
), g AS (
  SELECT window_start, symbol, CAST(sum(price * 100) AS HUGEINT) AS s, count(*) AS n,
         min(price) AS min_price, max(price) AS max_price,
         CAST(sum(volume) AS BIGINT) AS total_volume, sum(total_value) AS total_value
  FROM kept GROUP BY 1, 2
)
SELECT window_start, window_start + INTERVAL '300 seconds' AS window_end, symbol,
       CAST(CAST(sign(s) * ((2 * abs(s) + n) // (2 * n)) AS DECIMAL(38,0)) / 100 AS DECIMAL(10,2)) AS avg_price,
       min_price, max_price, total_volume, CAST(n AS INTEGER) AS trade_count,
       CAST(total_value AS DECIMAL(20,2)) AS total_value
FROM g
WHERE window_start + INTERVAL '300 seconds' <= (SELECT max("timestamp") FROM c) - INTERVAL '5 seconds'
"""
