"""Trucks on the scales: when each came and left, and how many scales of a branch were occupied.

A stay is a run of readings above the minimum tare. Runs are found within chunks of a
scale's history, so a busy scale spreads over many tasks. Only the first and the last
run of a chunk can go on in the next one; these few are then joined over the whole
history. The number of occupied scales is summed up the same way: within chunks
of a branch's moments, from what the chunks before it add up to.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarewise.operators.deadband import MONTH, spread, time_of
from tarewise.sources.schemas import SCALE_KEY

BRANCH_KEY = ["company_id", "branch_id"]


def _merged_run() -> list[Column]:
    """A run put together from parts that follow each other by ``arrived_at`` and ``first_reading_id``."""
    order = F.struct("arrived_at", "first_reading_id")
    return [
        F.min(order).alias("_first"),
        F.max_by("left_at", order).alias("left_at"),
        F.sum("readings").alias("readings"),
        F.max("max_weight").alias("max_weight"),
        F.max_by("last_weight", order).alias("last_weight"),
    ]


def truck_stays(steady: DataFrame, config: DataFrame, chunk_seconds: int = MONTH, partitions: int | None = None) -> DataFrame:
    """One row per stay of a truck on a scale, with when it came and left and what it weighed.

    ``steady`` holds readings with their steadied weight, each once, and ``config`` the
    minimum tare. Readings without a weight are skipped. ``left_at`` is the time of the
    next reading at or below the minimum tare, null while the truck is still there.
    Trucks that follow each other without such a reading count as one stay.
    ``partitions`` are those of ``deadband.partitions_for``.
    """
    known = steady.where("weight IS NOT NULL").crossJoin(F.broadcast(config.where("min_tare IS NOT NULL").select("min_tare")))
    rows = known.select(
        *SCALE_KEY, "reading_id", "ts", "weight",
        time_of(F.col("ts"), chunk_seconds).alias("_chunk"),
        (F.col("weight") > F.col("min_tare")).alias("_loaded"),
    )
    rows = spread(rows, [*SCALE_KEY, "_chunk"], partitions)
    chunk = Window.partitionBy(*SCALE_KEY, "_chunk").orderBy("ts", "reading_id")
    begins = F.coalesce(F.lag("_loaded").over(chunk) != F.col("_loaded"), F.lit(True))
    numbered = rows.withColumn("_begins", begins.cast("int")).withColumn("_run", F.sum("_begins").over(chunk))
    order = F.struct("ts", "reading_id")
    runs = numbered.groupBy(*SCALE_KEY, "_chunk", "_run", "_loaded").agg(
        F.min(order).alias("_first"),
        F.count("*").alias("readings"),
        F.max("weight").alias("max_weight"),
        F.max_by("weight", order).alias("last_weight"),
    )
    runs = runs.select("*", F.col("_first.ts").alias("arrived_at"), F.col("_first.reading_id").alias("first_reading_id")).drop("_first")
    in_chunk = Window.partitionBy(*SCALE_KEY, "_chunk").orderBy("_run")
    runs = runs.withColumn("left_at", F.lead("arrived_at").over(in_chunk)).withColumn("_next", F.lead("_run").over(in_chunk))

    columns = [*SCALE_KEY, "first_reading_id", "arrived_at", "left_at", "readings", "max_weight", "last_weight"]
    inner = runs.where("_loaded AND _run > 1 AND _next IS NOT NULL").select(*columns)

    # The runs at the chunks' borders: a chunk's first run may go on from the chunk before it.
    history = Window.partitionBy(*SCALE_KEY).orderBy("_chunk", "_run")
    edges = runs.where("_run = 1 OR _next IS NULL")
    apart = (F.col("_run") > 1) | (F.lag("_loaded").over(history) != F.col("_loaded"))
    edges = edges.withColumn("_apart", F.coalesce(apart, F.lit(True)).cast("int"))
    edges = edges.withColumn("left_at", F.coalesce("left_at", F.lead("arrived_at").over(history)))
    edges = edges.withColumn("_stay", F.sum("_apart").over(history)).where("_loaded")
    joined = edges.groupBy(*SCALE_KEY, "_stay").agg(*_merged_run())
    joined = joined.select("*", F.col("_first.arrived_at").alias("arrived_at"), F.col("_first.first_reading_id").alias("first_reading_id"))
    return inner.union(joined.select(*columns))


def branch_occupancy(stays: DataFrame, chunk_seconds: int = MONTH) -> DataFrame:
    """How many scales of each branch held a truck, with one row for each moment at which the number changes.

    A stay occupies its scale from ``arrived_at`` until just before ``left_at``. ``until``
    is the next change, null for the last one.
    """
    kept = stays.where("left_at IS NULL OR left_at > arrived_at")
    came = kept.select(*BRANCH_KEY, F.col("arrived_at").alias("since"), F.lit(1).alias("change"))
    left = kept.where("left_at IS NOT NULL").select(*BRANCH_KEY, F.col("left_at").alias("since"), F.lit(-1).alias("change"))
    moments = came.union(left).groupBy(*BRANCH_KEY, "since").agg(F.sum("change").alias("change")).where("change != 0")
    moments = moments.withColumn("_chunk", time_of(F.col("since"), chunk_seconds))

    history = Window.partitionBy(*BRANCH_KEY).orderBy("_chunk")
    chunks = moments.groupBy(*BRANCH_KEY, "_chunk").agg(F.sum("change").alias("_sum"), F.min("since").alias("_begins"))
    chunks = chunks.select(
        *[F.col(k).alias(f"_{k}") for k in BRANCH_KEY], F.col("_chunk").alias("_of"),
        (F.sum("_sum").over(history) - F.col("_sum")).alias("_before"), F.lead("_begins").over(history).alias("_after"),
    )
    same = (F.col("_chunk") == F.col("_of")) & F.col("company_id").eqNullSafe(F.col("_company_id")) & F.col("branch_id").eqNullSafe(F.col("_branch_id"))
    inside = Window.partitionBy(*BRANCH_KEY, "_chunk").orderBy("since")
    return moments.join(chunks, same).select(
        *BRANCH_KEY,
        "since",
        F.coalesce(F.lead("since").over(inside), F.col("_after")).alias("until"),
        (F.col("_before") + F.sum("change").over(inside)).alias("occupied"),
    )
