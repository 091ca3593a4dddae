"""Session helpers: scratch locations and shipping the package to workers."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_SHIPPED: set[str] = set()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Spark jobs cut lineage and keep job state there. The setting is read from
    the session; it must be configured (tests set one when it is unset).
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set for this session")
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    run_id = run_id or uuid.uuid4().hex[:12]
    return f"{checkpoint_root(spark)}/tickwise/{job}/{run_id}"


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a fresh folder under the checkpoint root, and read from there."""
    path = job_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def set_aside(df: DataFrame, folder: str) -> Iterator[DataFrame]:
    """``df`` written once to a new folder inside ``folder`` and read from there; removed at the end.

    Unlike cached rows, these take no memory, and each reader takes only the columns it needs.
    """
    spark = df.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{uuid.uuid4().hex}")
    try:
        df.write.parquet(path.toString())
        yield spark.read.schema(df.schema).parquet(path.toString())
    finally:
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def ship_package(spark: SparkSession) -> None:
    """Make ``tickwise`` importable in the Python workers of every executor.

    Zips the package in memory, writes the archive once per SparkContext into
    the shared checkpoint folder (through the Hadoop file system, so it works
    for local and distributed stores alike) and adds it with ``addPyFile``.
    Where the package is installed on every node this only costs one upload.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    import io
    import zipfile

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _dirs, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    target = f"{job_dir(spark, 'pyfiles')}/tickwise.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, True)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)


def python_stage_partitions(spark: SparkSession) -> int:
    """Partition count for a CPU-heavy grouped Pandas UDF stage.

    Twice the cluster's cores, and never equal to ``spark.sql.shuffle.partitions``:
    an explicit repartition with the shuffle's own count and key is folded into
    the upstream exchange, which adaptive execution may then coalesce into a
    single Python worker when the input is small in bytes but heavy in CPU.
    """
    parts = 2 * spark.sparkContext.defaultParallelism
    if str(parts) == spark.conf.get("spark.sql.shuffle.partitions"):
        parts += 1
    return parts
