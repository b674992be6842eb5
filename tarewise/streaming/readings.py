"""The readings table as a stream, and stream-side removal of re-delivered copies.

Readings land as Parquet files: either a folder of part files that keeps
growing, or a single file. A folder is streamed as is; a single file is
streamed from its parent folder through a file-name filter, so the same code
reads a landing folder in production and a one-file table in tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarewise.sources.schemas import SCHEMAS
from tarewise.sources.tables import check_table, table_path


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def readings_stream(
    spark: SparkSession,
    data_dir: str,
    max_files_per_trigger: int | None = None,
    max_bytes_per_trigger: str | None = None,
) -> DataFrame:
    """Readings as a stream with the declared schema, in file (arrival) order.

    A bound on files or bytes per trigger keeps every micro-batch, and so the
    share of any one busy scale in it, bounded however far the stream is
    behind. The stored schema is checked first so a renamed or retyped
    column fails instead of streaming NULLs.
    """
    declared = SCHEMAS["readings"]
    path = table_path(data_dir, "readings")
    check_table(spark, path, "readings", declared)
    reader = spark.readStream.schema(declared).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if _is_dir(spark, path):
        return reader.load(path)
    parent, _, name = path.rpartition("/")
    return reader.option("pathGlobFilter", name).load(parent or ".")


def dedup_stream(readings: DataFrame, watermark: str | None = None) -> DataFrame:
    """The stream with every re-delivered copy of a reading dropped.

    Without ``watermark`` the set of seen reading ids is kept in the
    checkpointed state for good, so a copy arriving any time later, also
    after a restart, is dropped; that state grows with the number of
    readings. With a watermark delay such as ``"6 hours"`` on ``ts``, ids are
    forgotten once the watermark passes them, which bounds the state; copies
    must then arrive within that delay.
    """
    if watermark is None:
        return readings.dropDuplicates(["reading_id"])
    return readings.withWatermark("ts", watermark).dropDuplicatesWithinWatermark(["reading_id"])
