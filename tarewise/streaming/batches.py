"""Micro-batch output in folders named after the batch id.

A batch that is repeated after a failure replaces its own folder instead of
adding a second copy. A folder counts once its ``_SUCCESS`` file is there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

KEPT_VERSIONS = 10


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id:012d}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _is_complete(spark: SparkSession, folder: str) -> bool:
    fs, done = _fs(spark, f"{folder}/_SUCCESS")
    return fs.exists(done)


def started_batches(spark: SparkSession, root: str) -> list[int]:
    """Batch ids with an output folder under ``root``, complete or not, ascending."""
    fs, hpath = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    names = [s.getPath().getName() for s in fs.listStatus(hpath) if s.isDirectory()]
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("batch_id="))


def read_batches(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The rows of all complete batches."""
    folders = [batch_folder(root, b) for b in started_batches(spark, root)]
    folders = [f for f in folders if _is_complete(spark, f)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def latest_folder(spark: SparkSession, root: str) -> str | None:
    """The folder of the newest complete batch, or None."""
    folders = (batch_folder(root, b) for b in reversed(started_batches(spark, root)))
    return next((f for f in folders if _is_complete(spark, f)), None)


class Versions:
    """A table that every micro-batch replaces by a new version.

    A repeated batch starts from the version before it again. Of the versions
    that this object wrote, the last few are kept for such repeats and for
    readers that are still at work; older ones are removed.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        self.spark, self.root, self.schema = spark, root, schema
        self._written: list[int] = []

    def before(self, batch_id: int | None = None) -> DataFrame:
        """The newest complete version, or the newest before ``batch_id``; without one, an empty table."""
        for b in reversed(started_batches(self.spark, self.root)):
            folder = batch_folder(self.root, b)
            if (batch_id is None or b < batch_id) and _is_complete(self.spark, folder):
                return self.spark.read.schema(self.schema).parquet(folder)
        return self.spark.createDataFrame([], self.schema)

    def save(self, rows: DataFrame, batch_id: int) -> None:
        rows.write.mode("overwrite").parquet(batch_folder(self.root, batch_id))
        self._written.append(batch_id)
        while len(self._written) > KEPT_VERSIONS:
            fs, old = _fs(self.spark, batch_folder(self.root, self._written.pop(0)))
            fs.delete(old, True)
