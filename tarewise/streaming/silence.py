"""Alerts for scales that stop sending.

Each scale keeps the spans of time over which it sent at least once every 24 hours.
A micro-batch first folds its readings to one span per scale and day, then joins them
to the known spans; what lies between two spans is a silence. A late reading widens,
joins or adds spans, so a silence that was already reported ends, splits or goes away,
and the result depends on the readings alone, not on their order.

Spans and alerts are tables with one version a batch. A repeated batch starts from the
spans before it, so a restart neither loses nor repeats a silence. A scale has at most one
span a day, however many readings it sends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType, TimestampNTZType

from tarewise.sources.schemas import SCALE_KEY
from tarewise.streaming.batches import Versions

HOURS = 24
_KEY = [StructField(k, LongType()) for k in SCALE_KEY]
SPANS = StructType([*_KEY, StructField("begins", TimestampNTZType()), StructField("ends", TimestampNTZType())])
SILENCES = StructType([*_KEY, StructField("silent_since", TimestampNTZType()), StructField("resumed_at", TimestampNTZType())])


def joined_spans(spans: DataFrame) -> DataFrame:
    """Spans of each scale joined where at most 24 hours lie between them."""
    by_time = Window.partitionBy(*SCALE_KEY).orderBy("begins", "ends")
    before = F.max("ends").over(by_time.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("begins") > before + F.expr(f"INTERVAL {HOURS} HOURS"), F.lit(True))
    numbered = spans.withColumn("_apart", apart.cast("int")).withColumn("_span", F.sum("_apart").over(by_time))
    return numbered.groupBy(*SCALE_KEY, "_span").agg(F.min("begins").alias("begins"), F.max("ends").alias("ends")).drop("_span")


def spans_of(readings: DataFrame) -> DataFrame:
    """One span for each scale and day with readings."""
    return readings.groupBy(*SCALE_KEY, F.to_date("ts").alias("_day")).agg(F.min("ts").alias("begins"), F.max("ts").alias("ends")).drop("_day")


def silences(spans: DataFrame) -> DataFrame:
    """What lies between the spans of each scale, and after the last one if others have sent for 24 hours since."""
    latest = spans.agg(F.max("ends").alias("_latest"))
    following = F.lead("begins").over(Window.partitionBy(*SCALE_KEY).orderBy("begins"))
    gaps = spans.withColumn("resumed_at", following).crossJoin(F.broadcast(latest))
    silent = F.col("resumed_at").isNotNull() | (F.col("_latest") > F.col("ends") + F.expr(f"INTERVAL {HOURS} HOURS"))
    return gaps.where(silent).select(*SCALE_KEY, F.col("ends").alias("silent_since"), "resumed_at")


def silence_stream(readings: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Start watching a readings stream; after every micro-batch the silences known so far are a new version of the alerts."""
    spark = readings.sparkSession
    known, alerts = Versions(spark, f"{checkpoint.rstrip('/')}/spans", SPANS), Versions(spark, out_dir, SILENCES)

    def update(batch: DataFrame, batch_id: int) -> None:
        before = known.before(batch_id)
        known.save(joined_spans(before.unionByName(spans_of(batch))), batch_id)
        alerts.save(silences(known.before(batch_id + 1)), batch_id)

    writer = readings.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_silences(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest complete version of the alerts."""
    return Versions(spark, out_dir, SILENCES).before()
