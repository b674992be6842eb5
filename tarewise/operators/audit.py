"""Reports that find errors and fraud: what scales read at a change, odd loads, drifting scales, doubled vehicles.

Medians are exact and merge map-side, and histories are cut by time, so neither a busy
scale nor a busy branch lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tarewise.operators.deadband import time_of
from tarewise.operators.stays import BRANCH_KEY
from tarewise.sources.schemas import SCALE_KEY

DAY = 86400
MIN_TICKETS = 10
MAX_SPREADS = 5


def _median(column: str) -> Column:
    """The value at position ceil(n / 2) in ascending order."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {column})").cast("bigint")


def weight_at_assignment(assignments: DataFrame, readings: DataFrame, chunk_seconds: int = DAY) -> DataFrame:
    """What the scales of an assignment's branch last read when it was last changed, and who changed it.

    The latest reading at or before the change is looked up within its stretch of time;
    where that holds none before the change, the last reading of the stretches before
    it counts. Assignments without a branch, a time of change or such a reading keep
    nulls. Of readings at the same time the highest id is the latest.
    """
    by = F.when(F.col("updated_at").isNull(), F.col("created_user_id")).otherwise(F.col("updated_user_id"))
    changed = assignments.select("assignment_id", *BRANCH_KEY, F.coalesce("updated_at", "created_at").alias("at"), by.alias("changed_by"))
    reading = F.struct("ts", "reading_id", "scale_id", "weight")
    read = readings.select(*BRANCH_KEY, F.col("ts").alias("at"), reading.alias("reading"))
    # Readings and changes in one order; a change comes after the readings of its moment.
    both = read.withColumns({"assignment_id": F.lit(None).cast("bigint"), "changed_by": F.lit(None).cast("bigint")}).unionByName(
        changed.withColumn("reading", F.lit(None).cast(read.schema["reading"].dataType))
    )
    both = both.withColumn("chunk", time_of(F.col("at"), chunk_seconds))
    order = Window.partitionBy(*BRANCH_KEY, "chunk").orderBy("at", F.col("reading").isNull(), "reading.reading_id")
    inside = both.withColumn("reading", F.last("reading", ignorenulls=True).over(order)).where("assignment_id IS NOT NULL")

    history = Window.partitionBy(*BRANCH_KEY).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = both.groupBy(*BRANCH_KEY, "chunk").agg(F.max("reading").alias("last"))
    before = chunks.withColumn("before", F.max("last").over(history)).drop("last")
    found = inside.join(before, [*BRANCH_KEY, "chunk"], "left")
    known = F.when(F.col("at").isNotNull() & F.col("company_id").isNotNull() & F.col("branch_id").isNotNull(), F.coalesce("reading", "before"))
    return found.withColumn("found", known).select(
        "assignment_id", *BRANCH_KEY, F.col("at").alias("changed_at"), "changed_by",
        "found.reading_id", "found.scale_id", F.col("found.ts").alias("read_at"), "found.weight",
    )


def unusual_loads(weighings: DataFrame, min_tickets: int = MIN_TICKETS, max_spreads: int = MAX_SPREADS) -> DataFrame:
    """Closed tickets whose net weight is far from what the same vehicle usually carries.

    Far is more than ``max_spreads`` times the vehicle's median distance from its
    median load. Vehicles with fewer than ``min_tickets`` tickets are left out.
    """
    closed = weighings.where("deleted = false AND weighing_status >= 2 AND vehicle_id IS NOT NULL AND net_weight IS NOT NULL")
    usual = closed.groupBy("vehicle_id").agg(F.count("*").alias("tickets"), _median("net_weight").alias("typical_net"))
    tickets = closed.join(usual.where(F.col("tickets") >= min_tickets), "vehicle_id")
    tickets = tickets.withColumn("deviation", F.col("net_weight") - F.col("typical_net"))
    spread = tickets.select("vehicle_id", F.abs("deviation").alias("distance")).groupBy("vehicle_id").agg(_median("distance").alias("spread"))
    far = tickets.join(spread, "vehicle_id").where(F.abs("deviation") > F.col("spread") * max_spreads)
    return far.select("weighing_id", "company_id", "job_id", "vehicle_id", "net_weight", "tickets", "typical_net", "spread", "deviation")


def zero_drift(readings: DataFrame, config: DataFrame) -> DataFrame:
    """Days on which a scale's empty weight shifted by more than the band, so that it can be cleaned or calibrated.

    A day's empty weight is the median of the readings at or below the minimum tare. A
    scale has one such value a day, so its days are gone through in one row. It starts
    at level 0 and takes on the new weight at each shift.
    """
    known = config.where("band IS NOT NULL AND min_tare IS NOT NULL").select("band", "min_tare")
    rows = readings.select(*SCALE_KEY, "reading_id", F.to_date("ts").alias("day"), "weight").where("weight IS NOT NULL").distinct()
    empty = rows.crossJoin(F.broadcast(known)).where("weight <= min_tare")
    days = empty.groupBy(*SCALE_KEY, "day", "band").agg(F.count("*").alias("readings"), _median("weight").alias("empty_weight"))
    scales = days.groupBy(*SCALE_KEY, "band").agg(F.array_sort(F.collect_list(F.struct("day", "readings", "empty_weight"))).alias("days"))
    shifts = F.expr(
        """aggregate(days,
            struct(0L AS level, CAST(array() AS array<struct<day: date, readings: bigint, previous_level: bigint, empty_weight: bigint>>) AS found),
            (s, d) -> if(abs(d.empty_weight - s.level) > band,
                struct(d.empty_weight AS level, array_append(s.found, struct(d.day, d.readings, s.level AS previous_level, d.empty_weight)) AS found),
                s)).found"""
    )
    return scales.select(*SCALE_KEY, F.explode(shifts).alias("shift")).select(*SCALE_KEY, "shift.*")


def similar_plates(vehicles: DataFrame) -> DataFrame:
    """Vehicles of one company whose truck plates are equal (distance 0) or one character apart (distance 1).

    Two plates can only be one character apart if one of them, or what is left of it
    without one character, equals the same of the other. So plates meet over an
    index of these texts, each different plate once, and the distance is then measured.
    """
    plate = F.upper(F.trim("truck_plate"))
    kept = vehicles.where("deleted = false").select("company_id", "vehicle_id", "truck_plate", plate.alias("plate")).where("plate != ''")
    rest = F.expr("transform(sequence(1, length(plate)), i -> concat(substring(plate, 1, i - 1), substring(plate, i + 1)))")
    # As hashes: a false meeting is found out by the distance.
    texts = F.array_distinct(F.transform(F.concat(F.array("plate"), rest), lambda x: F.xxhash64(x)))
    index = kept.select("company_id", "plate").distinct().select("company_id", "plate", F.explode(texts).alias("text"))
    other = index.select("company_id", F.col("plate").alias("near"), "text")
    near = index.join(other, ["company_id", "text"]).where("plate < near").select("company_id", "plate", "near").distinct()
    near = near.where(F.levenshtein("plate", "near", 1) == 1)
    one, two = kept, kept.select("company_id", F.col("vehicle_id").alias("other_id"), F.col("truck_plate").alias("other_plate"), F.col("plate").alias("near"))
    apart = near.join(one, ["company_id", "plate"]).join(two, ["company_id", "near"]).withColumn("distance", F.lit(1).cast("bigint"))
    equal = one.withColumn("near", F.col("plate")).join(two, ["company_id", "near"]).where("vehicle_id < other_id").withColumn("distance", F.lit(0).cast("bigint"))
    columns = ["company_id", "vehicle_id", "truck_plate", "other_id", "other_plate", "distance"]
    pairs = apart.select(*columns).union(equal.select(*columns))
    first = F.col("vehicle_id") < F.col("other_id")
    return pairs.select(
        "company_id",
        F.least("vehicle_id", "other_id").alias("vehicle_id"),
        F.greatest("vehicle_id", "other_id").alias("other_vehicle_id"),
        F.when(first, F.col("truck_plate")).otherwise(F.col("other_plate")).alias("truck_plate"),
        F.when(first, F.col("other_plate")).otherwise(F.col("truck_plate")).alias("other_plate"),
        "distance",
    )
