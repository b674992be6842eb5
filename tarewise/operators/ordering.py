"""Positions in a total order without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one
task. Instead the rows are range-partitioned on the order (a balanced split
sampled from the data), numbered inside each partition, and shifted by the
row counts of the partitions before it - a table with one row per
partition. The partitioning is checkpointed so that the counts and the rows
come from the same split. Everything runs JVM-side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarewise.session import shared_dir

# monotonically_increasing_id() puts the partition index above bit 33 and the
# row's index inside its partition below it.
_PARTITION_SHIFT = 33


def with_positions(df: DataFrame, order: Sequence[str], name: str = "position", partitions: int | None = None) -> DataFrame:
    """``df`` with a 1-based ``name`` column: each row's rank in ascending ``order``.

    ``order`` must be a unique key of ``df`` so that positions are
    deterministic.
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id().cast("bigint"))
        .checkpoint(eager=True)
    )
    # The checkpoint keeps each partition's rows in sorted order, so the row
    # index inside the partition is the local rank.
    local = F.monotonically_increasing_id() - F.shiftleft(F.col("_part"), _PARTITION_SHIFT) + F.lit(1)
    numbered = ranged.withColumn("_local", local)
    counts = numbered.groupBy("_part").agg(F.max("_local").alias("_n"))
    # One row per partition: a cumulative sum over a table bounded by the partition count.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).cast("bigint").alias("_offset"))
    out = numbered.join(F.broadcast(offsets), "_part", "inner")
    return out.withColumn(name, F.col("_offset") + F.col("_local")).drop("_part", "_local", "_offset")
