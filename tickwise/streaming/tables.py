"""Writable tables the streaming jobs maintain, on plain Parquet folders.

``TradeStore``: the stored trades are one or more read-only base locations
plus an append folder with one sub-folder per micro-batch. Appends are
written as ``batch_id=<n>`` partitions in overwrite mode, so a replayed batch
rewrites its own rows and never duplicates them; reads for batch ``n`` see
only earlier batches.

``MetricsTable``: window metrics in a folder for each date. An upsert writes the dates
it touches anew and then publishes them in one step.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickwise import schemas
from tickwise.operators.upsert import STORED_COLUMNS, merge_metrics
from tickwise.session import checkpoint_root
from tickwise.sources.tables import read_metrics, read_trades
from tickwise.streaming.versions import Versions


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


class Snapshots:
    """The state folders that a running job writes, by batch id.

    Only the newest ``keep`` batches are needed to replay a batch or to restart, so older
    folders are removed, if this run wrote them. Those of earlier runs are left alone.
    """

    def __init__(self, spark: SparkSession, keep: int = 20):
        self.spark = spark
        self.keep = keep
        self.written: dict[int, list[str]] = {}

    def wrote(self, batch_id: int, *paths: str) -> None:
        self.written[batch_id] = list(paths)
        for old in sorted(self.written)[:-self.keep]:
            for path in self.written.pop(old):
                p = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
                p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


class TradeStore:
    """Stored trades: read-only base locations plus per-batch appended folders."""

    def __init__(self, spark: SparkSession, base: Sequence[str], append_dir: str):
        self.spark = spark
        self.base = list(base)
        self.append_dir = append_dir.rstrip("/")

    def _appended(self) -> DataFrame | None:
        if not exists(self.spark, self.append_dir):
            return None
        schema = T.StructType(schemas.STORED_TRADE_SCHEMA.fields + [T.StructField("batch_id", T.LongType())])
        return self.spark.read.schema(schema).parquet(self.append_dir)

    def read(self, before_batch: int | None = None) -> DataFrame:
        """All stored trades; with ``before_batch``, only appends of earlier batches."""
        df = read_trades(self.spark, self.base)
        app = self._appended()
        if app is not None:
            if before_batch is not None:
                app = app.where(F.col("batch_id") < before_batch)
            df = df.unionByName(app.drop("batch_id"))
        return df

    def next_batch(self) -> int:
        """A batch id that no stored trade carries yet, for runs outside a stream."""
        appended = self._appended()
        last = appended.agg(F.max("batch_id")).first()[0] if appended is not None else None
        return 0 if last is None else last + 1

    def batch_rows(self, batch_id: int) -> DataFrame:
        """The trades one batch appended."""
        return read_trades(self.spark, f"{self.append_dir}/batch_id={batch_id}")

    def append(self, rows: DataFrame, batch_id: int) -> None:
        """Write one batch's new trades into its own folder (replaces a replayed batch)."""
        (rows.select(*[f.name for f in schemas.STORED_TRADE_SCHEMA.fields])
             .write.mode("overwrite").parquet(f"{self.append_dir}/batch_id={batch_id}"))


class MetricsTable:
    """One-minute (or sliding) window metrics, keyed by (window_start, window_end, symbol).

    The rows of a date lie in one folder, which an upsert replaces. A new version of the table
    tells readers of it (`Versions`), so several jobs may write at the same time and a job that
    breaks off leaves the old rows in place.
    """

    #: Replaced folders stay for readers of this many older versions.
    KEEP = 20

    def __init__(self, spark: SparkSession, location: str, base: str | None = None):
        self.spark = spark
        self.location = location.rstrip("/")
        self.base = base
        self.versions = Versions(spark, f"{self.location}/versions")
        self._written: set[str] = set()
        self._replaced: dict[str, int] = {}

    def ensure(self) -> None:
        """Create the table, seeded from the base table when one is given."""
        if self.versions.latest()[0] is not None:
            return
        seed = read_metrics(self.spark, self.base) if self.base is not None else None
        self.versions.publish(0, self._write(seed) if seed is not None else {})

    def _write(self, rows: DataFrame) -> dict[str, str]:
        """Write rows into a new folder, which no reader looks into yet; returns it for each of their dates."""
        folder = uuid.uuid4().hex
        self._written.add(folder)
        # Each date's rows are brought together; adaptive execution splits the large ones.
        dated = rows.select(*STORED_COLUMNS, F.to_date("window_start").alias("window_date")).hint("rebalance", "window_date")
        dated.write.partitionBy("window_date").parquet(f"{self.location}/data/{folder}")
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.location}/data/{folder}")
        names = [s.getPath().getName() for s in path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).listStatus(path)]
        return {name.partition("=")[2]: folder for name in names if name.startswith("window_date=")}

    def _rows(self, parts: dict[str, str]) -> DataFrame:
        paths = [f"{self.location}/data/{folder}/window_date={date}" for date, folder in parts.items()]
        if not paths:
            return self.spark.createDataFrame([], schemas.STORED_METRICS_SCHEMA)
        return self.spark.read.schema(schemas.STORED_METRICS_SCHEMA).parquet(*paths)

    def read(self) -> DataFrame:
        """The newest published version."""
        return self._rows(self.versions.latest()[1])

    def prepare(self, new_rows: DataFrame) -> tuple[int, dict[str, str]]:
        """Merge ``new_rows`` into the dates they touch, unseen by readers; returns the version to publish."""
        self.ensure()
        number, parts = self.versions.latest()
        dates = [str(r[0]) for r in new_rows.select(F.to_date("window_start")).distinct().collect()]  # a row for each date
        current = self._rows({date: parts[date] for date in dates if date in parts})
        return number + 1, parts | self._write(merge_metrics(current, new_rows))

    def upsert(self, new_rows: DataFrame) -> None:
        """Replace measures of existing keys, insert new keys; only touched dates are rewritten."""
        checkpoint_root(self.spark)
        new_rows = new_rows.checkpoint()
        while True:
            number, parts = self.prepare(new_rows)
            if self.versions.publish(number, parts):
                break
        self._forget(number, set(parts.values()))

    def _forget(self, number: int, used: set[str]) -> None:
        """Remove folders that this object wrote and that were replaced long ago."""
        for folder in self._written - used:
            self._replaced.setdefault(folder, number)
        for folder in [f for f, since in self._replaced.items() if since <= number - self.KEEP]:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.location}/data/{folder}")
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
            self._written.discard(folder)
            del self._replaced[folder]


def create_tables(spark: SparkSession, root: str, trades_base: Sequence[str] = (),
                  metrics_base: str | None = None) -> tuple[TradeStore, MetricsTable]:
    """Open the job's output tables under ``root``, creating them if absent.

    The trades store appends to ``root/trades``; the metrics table lives in
    ``root/stock_metrics`` partitioned by date, seeded from ``metrics_base``
    when given. Existing tables are left as they are.
    """
    root = root.rstrip("/")
    store = TradeStore(spark, list(trades_base), f"{root}/trades")
    metrics = MetricsTable(spark, f"{root}/stock_metrics", metrics_base)
    metrics.ensure()
    return store, metrics
