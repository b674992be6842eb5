"""The per-scale deadband on the readings stream.

Between micro-batches each scale keeps one row: its anchor and the (ts,
reading_id) of the last reading it processed. Readings at or before that
position (late rows and copies of processed readings) are dropped. The rest go
through the same chunked scan as whole histories do, each scale from its own
anchor, so a busy scale's share of a micro-batch is spread over many tasks and
may be as large as the source allows.

The table of anchors has one version a batch and lies in the query's checkpoint.
A batch that is repeated starts from the anchors before it, so a stop and
restart neither loses nor repeats rows. Anchors never expire: a scale that is
quiet for a month keeps its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StructField, StructType, TimestampNTZType

from tarewise.operators.deadband import MONTH, partitions_for, stabilize_from
from tarewise.sources.schemas import SCALE_KEY
from tarewise.streaming.batches import Versions, batch_folder, read_batches

KEY = list(SCALE_KEY)

ANCHORS = StructType(
    [
        StructField("scale", StructType([StructField(k, LongType()) for k in KEY])),
        StructField("last", StructType([StructField("ts", TimestampNTZType()), StructField("reading_id", LongType()), StructField("anchor", LongType())])),
    ]
)

STEADY_COLUMNS = StructType(
    [
        StructField("reading_id", LongType()),
        *[StructField(k, LongType()) for k in KEY],
        StructField("ts", TimestampNTZType()),
        StructField("raw_weight", LongType()),
        StructField("weight", LongType()),
        StructField("anchor_changed", BooleanType()),
    ]
)


def stabilize_next(readings: DataFrame, anchors: DataFrame, config: DataFrame) -> DataFrame:
    """Steadied readings that lie after their scale's last processed one, each scale going on from its anchor."""
    known = anchors.select(F.col("scale").alias("_scale"), F.col("last").alias("_last"))
    rows = readings.select("reading_id", *KEY, "ts", "weight").withColumn("_scale", F.struct(*KEY)).join(known, "_scale", "left")
    later = (F.col("ts") > F.col("_last.ts")) | ((F.col("ts") == F.col("_last.ts")) & (F.col("reading_id") > F.col("_last.reading_id")))
    kept = rows.where(F.col("_last").isNull() | F.col("_last.ts").isNull() | later)
    first = F.broadcast(config.select("band", F.col("anchor").alias("_first")))
    begun = kept.crossJoin(first).withColumn("anchor", F.coalesce("_last.anchor", "_first"))
    return stabilize_from(begun.drop("_scale", "_last", "_first"), KEY, MONTH, partitions_for(readings))


def anchors_after(steady: DataFrame, anchors: DataFrame) -> DataFrame:
    """Each scale's anchor and position once ``steady`` is processed."""
    anchor = F.greatest(F.coalesce("weight", F.lit(0)), F.lit(0)).cast("bigint").alias("anchor")
    new = steady.select(F.struct(*KEY).alias("scale"), F.struct("ts", "reading_id", anchor).alias("last"))
    return anchors.unionByName(new).groupBy("scale").agg(F.max("last").alias("last"))


def run_steadied(
    readings: DataFrame,
    config: Callable[[], DataFrame],
    finish: Callable[[DataFrame], DataFrame],
    out_dir: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Start a query that writes ``finish`` of the steadied readings of each micro-batch.

    ``config`` gives the scale configuration as it is at each micro-batch.
    ``finish`` keeps one row a reading, with its scale, ts, reading_id and weight.
    """
    versions = Versions(readings.sparkSession, f"{checkpoint.rstrip('/')}/anchors", ANCHORS)

    def write(batch: DataFrame, batch_id: int) -> None:
        anchors = versions.before(batch_id)
        folder = batch_folder(out_dir, batch_id)
        rows = finish(stabilize_next(batch, anchors, config()))
        rows.write.mode("overwrite").parquet(folder)
        written = readings.sparkSession.read.schema(rows.schema).parquet(folder)
        versions.save(anchors_after(written, anchors), batch_id)

    writer = readings.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def stabilize_stream(
    readings: DataFrame, config: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Start steadying a readings stream: one output row per kept reading, written in the micro-batch it arrives in."""
    return run_steadied(readings, lambda: config, lambda steady: steady.select(*STEADY_COLUMNS.names), out_dir, checkpoint, trigger)


def read_stabilize_stream(spark: SparkSession, out_dir: str) -> DataFrame:
    """All readings steadied so far by :func:`stabilize_stream`."""
    return read_batches(spark, out_dir, STEADY_COLUMNS)
