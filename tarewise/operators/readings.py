"""Scale readings: current reading, copies, late arrivals and distributions.

Readings arrive in ``reading_id`` order; about 1% are delivered twice as
identical rows and some arrive hours after later readings of the same
scale. One scale can hold a large share of all readings, so nothing here
groups a scale's whole history into one task: per-scale results are
aggregates with map-side partial aggregation, and the one running
computation (late arrivals) is split into bounded id buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarewise.sources.schemas import SCALE_KEY

KEY = list(SCALE_KEY)

# Reading ids per bucket in the late-arrival scan. A bucket bounds the rows of
# the inner running window; the outer one sees (ids / bucket) rows per scale.
# 2**19 keeps both under about 700k rows up to some 4e11 readings.
LATE_BUCKET_IDS = 1 << 19


def dedup_readings(readings: DataFrame) -> DataFrame:
    """One row per distinct reading id (re-delivered copies are identical)."""
    return readings.dropDuplicates(["reading_id"])


def duplicate_readings(readings: DataFrame) -> DataFrame:
    """Reading ids delivered more than once, with their number of copies."""
    g = readings.groupBy("reading_id").agg(F.count(F.lit(1)).alias("copies"), F.max("scale_id").alias("scale_id"))
    return g.where(F.col("copies") > 1).select("reading_id", "scale_id", "copies")


def scale_snapshot(readings: DataFrame, carry: tuple[str, ...] = ("weight", "read_flag")) -> DataFrame:
    """Current reading of every scale: its row with the highest (ts, reading_id).

    A ``max`` over a struct led by (ts, reading_id) is a partial aggregate, so
    a scale's history is reduced map-side before the shuffle. Copies are
    identical and so cannot change the result; late rows count by their ts.
    ``carry`` names the reading's other columns to keep; only those (and the
    key, ts and id) are read from storage.
    """
    latest = readings.groupBy(*KEY).agg(F.max(F.struct("ts", "reading_id", *carry)).alias("r"))
    return latest.select(*KEY, "r.reading_id", "r.ts", *[f"r.{c}" for c in carry])


def current_reading(requests: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Each requested scale with its current weight and read flag (NULL if unknown)."""
    snap = snapshot.select(*KEY, "reading_id", "ts", *[c for c in ("weight", "read_flag") if c in snapshot.columns])
    return requests.select(*KEY).join(snap, KEY, "left")


def late_readings(readings: DataFrame, bucket_ids: int = LATE_BUCKET_IDS) -> DataFrame:
    """Readings that arrived after a later reading of the same scale.

    ``seen_ts`` is the highest ts among the scale's readings with a smaller
    id. It is computed as a prefix maximum in two levels: per-bucket maxima
    of ``bucket_ids`` consecutive ids (a small table, scanned per scale), and
    a running maximum inside each (scale, bucket), whose window never holds
    more than ``bucket_ids`` rows.
    """
    d = readings.select(*KEY, "reading_id", "ts").withColumn(
        "_bucket", F.floor(F.col("reading_id") / F.lit(bucket_ids)).cast("bigint")
    )
    per_bucket = d.groupBy(*KEY, "_bucket").agg(F.max("ts").alias("_bmax"))
    before = Window.partitionBy(*KEY).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    prior = per_bucket.select(*KEY, "_bucket", F.max("_bmax").over(before).alias("_prior"))
    inside = Window.partitionBy(*KEY, "_bucket").orderBy("reading_id").rangeBetween(Window.unboundedPreceding, -1)
    local = d.withColumn("_local", F.max("ts").over(inside))
    j = local.join(prior, [*KEY, "_bucket"], "inner")
    seen = F.greatest(F.col("_local"), F.col("_prior"))
    # A copy carries its reading's own time, which never makes it late, so copies can go last.
    late = j.withColumn("seen_ts", seen).where(F.col("ts") < F.col("seen_ts")).dropDuplicates(["reading_id"])
    lateness = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("seen_ts"))
    return late.select("reading_id", *KEY, "ts", "seen_ts", lateness.alias("lateness_us"))


def approx_weight_quantiles(readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 95th percentile of each scale's raw readings.

    Over distinct readings with a weight; ``readings`` is the exact count.
    ``percentile_approx`` keeps a mergeable sketch per scale (rank error at
    most n / accuracy), so a busy scale is summarised in parallel.
    """
    d = dedup_readings(readings).where(F.col("weight").isNotNull())
    q = F.percentile_approx("weight", [0.5, 0.95], accuracy)
    g = d.groupBy(*KEY).agg(F.count(F.lit(1)).alias("readings"), q.alias("q"))
    return g.select(*KEY, "readings", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"))
