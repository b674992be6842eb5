"""Live jobs on the readings stream: display rows and the current-reading table.

Both write through ``foreachBatch`` so that each micro-batch lands in a
folder named after its batch id and is overwritten on a retry. A batch that
is replayed after a failure therefore replaces its own output instead of
adding a second copy, and the query's checkpoint makes a restart resume at
the first batch not yet committed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from tarewise.operators.settings import scale_config
from tarewise.plans.display import judge
from tarewise.sources.schemas import SCALE_KEY, SCHEMAS
from tarewise.streaming.batches import Versions, read_batches
from tarewise.streaming.stabilize import run_steadied

KEY = list(SCALE_KEY)

DISPLAY_STREAM_COLUMNS = [
    "reading_id", *KEY, "ts", "weight", "outcome", "auth_code", "capture_code", "direction_code",
    "weighing_id", "job_id", "vehicle_id", "tare_weight", "gross_weight", "net_weight",
]

SNAPSHOT_COLUMNS = [*KEY, "reading_id", "ts", "weight", "read_flag"]


def display_stream(
    readings: DataFrame, tables, out_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start the live display: every kept reading, stabilized per scale, judged by the current rules.

    The deadband is applied once, before judging. The tables are opened anew
    at each micro-batch, as assignments, tickets and settings change while the
    stream runs.
    """

    def judged(steady: DataFrame) -> DataFrame:
        reqs = steady.select(*KEY, "reading_id", "ts", "weight", F.col("weight").alias("w"))
        return judge(reqs, tables.reopened(), "dec19").select(*DISPLAY_STREAM_COLUMNS)

    return run_steadied(readings, lambda: scale_config(tables.reopened().settings), judged, out_dir, checkpoint, trigger)


def read_display_stream(spark: SparkSession, out_dir: str) -> DataFrame:
    """All display rows written so far by :func:`display_stream`."""
    return read_batches(spark, out_dir, _display_schema())


def _display_schema() -> StructType:
    types = {"ts": TimestampNTZType(), "outcome": StringType()}
    return StructType([StructField(c, types.get(c, LongType())) for c in DISPLAY_STREAM_COLUMNS])


def _latest_struct() -> F.Column:
    return F.struct("ts", "reading_id", "weight", "read_flag")


def scale_snapshot_stream(
    readings: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start keeping the current-reading table of every scale up to date.

    A streaming aggregate keeps each scale's latest (ts, reading_id) in the
    checkpointed state and emits, per micro-batch, only the scales that
    changed. Each batch upserts those into the previous table version and
    writes the result as a new version named after the batch id; the newest
    complete version is the table. A late row never wins over a later one,
    because both the state and the upsert keep the maximum.
    """
    latest = readings.groupBy(*KEY).agg(F.max(_latest_struct()).alias("r"))

    versions = Versions(readings.sparkSession, out_dir, SCHEMAS["readings"])

    def upsert(batch: DataFrame, batch_id: int) -> None:
        known = versions.before(batch_id).select(*KEY, _latest_struct().alias("r"))
        merged = known.unionByName(batch.select(*KEY, "r")).groupBy(*KEY).agg(F.max("r").alias("r"))
        versions.save(merged.select(*KEY, "r.reading_id", "r.ts", "r.weight", "r.read_flag"), batch_id)

    writer = latest.writeStream.outputMode("update").foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_scale_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest complete version of the table kept by :func:`scale_snapshot_stream`."""
    return Versions(spark, out_dir, SCHEMAS["readings"]).before().select(*SNAPSHOT_COLUMNS)


def append_stream(frame: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Write a stream's rows as Parquet with exactly-once file commits (the file sink's log)."""
    writer = frame.writeStream.format("parquet").option("path", out_dir).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def run_to_end(start: Callable[[], StreamingQuery]) -> None:
    """Start a query and wait until it has processed everything available."""
    query = start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
