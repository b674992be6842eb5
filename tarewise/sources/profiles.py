"""What each scale weighed in any period, from daily sketches kept beside the readings.

An update reads only the readings files that no earlier one has read, and adds one
sketch per scale and day that they touch. A period's quantiles come from merging the
sketches of its days, so they cost the same however many readings a day held.

The names of the files read are written together with their sketches. An update that
broke off leaves nothing that counts, and the next one reads its files again. Files are
taken to stay as they are once written.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, LongType, StringType, StructField, StructType

from tarewise.operators.readings import KEY, dedup_readings
from tarewise.sources.schemas import SCHEMAS
from tarewise.sources.tables import check_table, data_files, table_path
from tarewise.streaming.batches import batch_folder, read_batches, started_batches

# Size of a sketch: ranks are off by about 0.4 % of the readings.
SKETCH_SIZE = 800
_STORED = StructType(
    [SCHEMAS["readings"][k] for k in KEY]
    + [StructField(name, kind) for name, kind in (("day", DateType()), ("readings", LongType()), ("sketch", BinaryType()), ("file", StringType()))]
)


def update_profiles(spark: SparkSession, data_dir: str, store: str) -> list[str]:
    """Add the sketches of readings files that ``store`` doesn't cover yet; returns these files.

    A reading delivered again counts once, also when its copy comes in a later file. The
    earlier files are searched for copies only within the new readings' time span.
    """
    path, declared = table_path(data_dir, "readings"), SCHEMAS["readings"]
    check_table(spark, path, "readings", declared)
    known = {r["file"] for r in read_batches(spark, store, _STORED).where("file IS NOT NULL").select("file").collect()}
    files = data_files(spark, path)
    new, old = [f for f in files if f not in known], [f for f in files if f in known]
    if not new:
        return []
    readings = dedup_readings(spark.read.schema(declared).parquet(*new).select(*KEY, "reading_id", "ts", "weight").where("weight IS NOT NULL"))
    if old:
        first, last = readings.agg(F.min("ts"), F.max("ts")).first()
        seen = spark.read.schema(declared).parquet(*old).where(F.col("ts").between(F.lit(first), F.lit(last)))
        readings = readings.join(seen.select("reading_id"), "reading_id", "left_anti")
    sketch = F.kll_sketch_agg_bigint("weight", SKETCH_SIZE)
    days = readings.groupBy(*KEY, F.to_date("ts").alias("day")).agg(F.count("*").alias("readings"), sketch.alias("sketch"))
    names = spark.createDataFrame([(f,) for f in new], "file string")
    folder = batch_folder(store, max(started_batches(spark, store), default=-1) + 1)
    days.unionByName(names, allowMissingColumns=True).write.parquet(folder)
    return new


def weight_profile(spark: SparkSession, store: str, period: Column, quantiles: Sequence[float] = (0.05, 0.5, 0.95)) -> DataFrame:
    """Number of readings and weight quantiles (``p5``, ``p50``, ...) of each scale and ``period``, an expression over ``day``."""
    days = read_batches(spark, store, _STORED).where("file IS NULL")
    merged = days.groupBy(*KEY, period.alias("period")).agg(F.sum("readings").alias("readings"), F.kll_merge_agg_bigint("sketch").alias("sketch"))
    found = [F.kll_sketch_get_quantile_bigint("sketch", F.lit(float(q))).alias(f"p{100 * q:g}") for q in quantiles]
    return merged.select(*KEY, "period", "readings", *found)
