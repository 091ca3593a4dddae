"""Published versions of a table whose parts are replaced by several writers.

A version is a small file that names the folder of each part. It appears in one step, and
only one writer can publish a number. So readers see all of a change or nothing of it, and
a writer that comes second starts again from the first one's version.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession


def latest_id(spark: SparkSession, folder: str, before: int | None = None) -> int | None:
    """Largest numeric child name of ``folder`` (below ``before`` if given), or None.

    Jobs name per-batch snapshots by batch id; this finds the snapshot a batch
    starts from without assuming batch ids are consecutive.
    """
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return None
    ids = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.isdigit() and (before is None or int(name) < before):
            ids.append(int(name))
    return max(ids) if ids else None


class Versions:
    """The versions under ``location``; each maps the table's parts to folders."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")

    def _path(self, name: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.location}/{name}")

    def latest(self) -> tuple[int | None, dict[str, str]]:
        """Number and parts of the newest version; None and no parts if there is none."""
        number = latest_id(self.spark, self.location)
        if number is None:
            return None, {}
        path = self._path(str(number))
        file = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).open(path)
        try:
            return number, json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(file, "UTF-8"))
        finally:
            file.close()

    def publish(self, number: int, parts: dict[str, str]) -> bool:
        """Make ``parts`` version ``number``; False if another writer has published that number."""
        jvm, conf = self.spark._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        draft, final = self._path(f"_draft-{uuid.uuid4().hex}"), self._path(str(number))
        fs = draft.getFileSystem(conf)
        file = fs.create(draft, False)
        try:
            file.write(bytearray(json.dumps(parts).encode()))
        finally:
            file.close()
        # A rename that fails where the number is taken.
        options = self.spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        try:
            jvm.org.apache.hadoop.fs.FileContext.getFileContext(final.toUri(), conf).rename(draft, final, options)
            return True
        except Exception as exc:
            fs.delete(draft, False)
            if "FileAlreadyExistsException" in str(exc):
                return False
            raise
