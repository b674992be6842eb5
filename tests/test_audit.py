"""Stays, occupancy, drift, look-alike plates, exports and silence alerts on hand-made rows and against plain loops."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tarewise.operators.audit import similar_plates, unusual_loads, weight_at_assignment, zero_drift
from tarewise.operators.stays import branch_occupancy, truck_stays
from tarewise.sources.exports import QUARANTINE, REGISTER, checked_tickets, export_companies, publish_register, read_register
from tarewise.sources.schemas import SCHEMAS
from tarewise.sources.tables import Tables
from tarewise.streaming.silence import read_silences, silence_stream

T0 = dt.datetime(2024, 3, 30, 8)
STEADY = "company_id bigint, branch_id bigint, scale_id bigint, reading_id bigint, ts timestamp_ntz, weight bigint"


def _config(spark, band=20, min_tare=7000):
    return spark.createDataFrame([(band, min_tare, 0)], "band bigint, min_tare bigint, anchor bigint")


def _stays(rows, min_tare=7000):
    """A plain loop over each scale's readings."""
    found, scales = set(), defaultdict(list)
    for *scale, reading, ts, weight in rows:
        if weight is not None:
            scales[tuple(scale)].append((ts, reading, weight))
    for scale, readings in scales.items():
        stay = None
        for ts, reading, weight in sorted(readings):
            if weight > min_tare:
                stay = [*stay[:2], stay[2] + 1, max(stay[3], weight), weight] if stay else [reading, ts, 1, weight, weight]
            elif stay:
                found.add((*scale, *stay[:2], ts, *stay[2:]))
                stay = None
        if stay:
            found.add((*scale, *stay[:2], None, *stay[2:]))
    return found


@pytest.mark.parametrize("seconds", [1, 7, 60, 10**8])
def test_stays_equal_a_loop_for_any_chunk_length(spark, seconds):
    draw = random.Random(3)
    rows = [(1, 1, draw.choice([1, 1, 1, 2]), i, T0 + dt.timedelta(seconds=draw.randrange(400)), draw.choice([0, 7000, 7001, 9000, 9000, None])) for i in range(600)]
    rows += [(1, 2, 3, 1000 + i, T0 + dt.timedelta(seconds=i), 8000 + i) for i in range(90)]
    found = truck_stays(spark.createDataFrame(rows, STEADY), _config(spark), seconds).collect()
    assert {tuple(r) for r in found} == _stays(rows) and len(found) == len(_stays(rows))


def test_stays_are_spread_over_the_given_partitions(spark):
    rows = [(1, 1, i % 50, i, T0 + dt.timedelta(minutes=i), 9000 * (i // 50 % 2)) for i in range(3000)]
    found = truck_stays(spark.createDataFrame(rows, STEADY), _config(spark), partitions=30)
    assert found.select(F.spark_partition_id()).distinct().count() > 12
    assert {tuple(r) for r in found.collect()} == _stays(rows)


def test_stays_by_example(spark):
    rows = [(1, 1, 1, i, T0 + dt.timedelta(minutes=i), w) for i, w in enumerate([0, 15000, None, 15100, 7000, 40000])]
    steady = spark.createDataFrame(rows, STEADY)
    found = sorted((r["first_reading_id"], r["readings"], r["left_at"]) for r in truck_stays(steady, _config(spark)).collect())
    assert found == [(1, 2, T0 + dt.timedelta(minutes=4)), (5, 1, None)]
    assert truck_stays(steady, _config(spark, min_tare=None)).count() == 0


@pytest.mark.parametrize("seconds", [600, 3600, 10**8])
def test_occupancy_by_example(spark, seconds):
    at = [T0 + dt.timedelta(minutes=m) for m in (0, 30, 60, 120)]
    stays = [(1, 1, at[0], at[2]), (1, 1, at[1], at[2]), (1, 1, at[2], at[3]), (1, 1, at[1], at[1]), (2, None, at[1], None)]
    found = branch_occupancy(spark.createDataFrame(stays, "company_id bigint, branch_id bigint, arrived_at timestamp_ntz, left_at timestamp_ntz"), seconds)
    assert sorted(tuple(r) for r in found.where("company_id = 1").collect()) == [
        (1, 1, at[0], at[1], 1), (1, 1, at[1], at[2], 2), (1, 1, at[2], at[3], 1), (1, 1, at[3], None, 0)
    ]
    assert [tuple(r) for r in found.where("company_id = 2").collect()] == [(2, None, at[1], None, 1)]


def test_empty_weight_shifts_by_example(spark):
    rows = [(1, 1, 1, i, T0 + dt.timedelta(days=i), w) for i, w in enumerate([0, 20, 30, 40, 60])] + [(1, 1, 1, 9, T0, 9000), (1, 1, 2, 10, T0, None)]
    readings = spark.createDataFrame(rows + rows[:2], STEADY)
    found = sorted((r["day"], r["readings"], r["previous_level"], r["empty_weight"]) for r in zero_drift(readings, _config(spark)).collect())
    assert found == [(T0.date() + dt.timedelta(days=2), 1, 0, 30), (T0.date() + dt.timedelta(days=4), 1, 30, 60)]
    assert zero_drift(readings, _config(spark, band=None)).count() == 0


def test_plates_one_character_apart(spark):
    plates = ["ABC-1234", "abc-1234 ", "ABC-124", "ÑBC-1234", "ACB-1234", "", None, "X", "ABC-1234"]
    rows = [(i, 1 if i < 8 else 2, 1, p, None, None, None, None, False) for i, p in enumerate(plates)]
    found = similar_plates(spark.createDataFrame(rows, SCHEMAS["vehicles"])).collect()
    assert sorted((r["vehicle_id"], r["other_vehicle_id"], r["distance"]) for r in found) == [(0, 1, 0), (0, 2, 1), (0, 3, 1), (1, 2, 1), (1, 3, 1)]


def test_unusual_load_by_example(spark):
    nets = [20000 + 100 * i for i in range(9)] + [30000]
    rows = [(i, 1, 1, 5, 2, 1, 1, 1, n, False) for i, n in enumerate(nets)] + [(99, 1, 1, 6, 2, 1, 1, 1, 1, False)]
    found = unusual_loads(spark.createDataFrame(rows, SCHEMAS["weighings"])).collect()
    assert [(r["weighing_id"], r["typical_net"], r["spread"], r["deviation"]) for r in found] == [(9, 20400, 200, 9600)]


@pytest.mark.parametrize("seconds", [60, 86400, 10**8])
def test_reading_at_a_change_is_found_across_chunks(spark, small_dir, seconds):
    t = Tables(spark, small_dir)
    found = weight_at_assignment(t.assignments, t.readings, seconds)
    expected = weight_at_assignment(t.assignments, t.readings)
    assert found.exceptAll(expected).count() == expected.exceptAll(found).count() == 0


def test_a_second_register_leaves_no_ticket_twice(spark, small_dir, scratch_dir):
    t = Tables(spark, small_dir)
    tickets = checked_tickets(t)
    assert read_register(spark, f"{scratch_dir}/r", tickets.schema).count() == 0
    publish_register(tickets, f"{scratch_dir}/r")
    mended = t.with_table("weighings", t.weighings.withColumn("net_weight", F.col("gross_weight") - F.col("tare_weight")))
    publish_register(checked_tickets(mended), f"{scratch_dir}/r")
    good, faulty = (read_register(spark, f"{scratch_dir}/r", tickets.schema, place) for place in (REGISTER, QUARANTINE))
    assert good.where("reason IS NOT NULL").count() == faulty.where("reason IS NULL OR reason = 'net_mismatch'").count() == 0
    assert good.count() > 0 and faulty.count() > 0
    assert good.union(faulty).select("weighing_id").distinct().count() == good.count() + faulty.count() == tickets.count()


def test_exports_hold_one_company_each(spark, small_dir, scratch_dir):
    t = Tables(spark, small_dir)
    counts = {(r["company_id"], r["table_name"]): r["exported_rows"] for r in export_companies(t, scratch_dir).collect()}
    again = {(r["company_id"], r["table_name"]): r["exported_rows"] for r in export_companies(t, scratch_dir).collect()}
    assert counts == again and len(counts) == 12 * t.companies.count()
    vehicles = spark.read.parquet(f"{scratch_dir}/batch_id=000000000001/vehicles/tenant=1")
    assert vehicles.where("company_id != 1").count() == 0 and vehicles.count() == counts[1, "vehicles"]


def _silences(rows):
    found, scales = set(), defaultdict(set)
    for r in rows:
        scales[r["company_id"], r["branch_id"], r["scale_id"]].add(r["ts"])
    latest = max(r["ts"] for r in rows)
    for scale, times in scales.items():
        times = sorted(times)
        found |= {(*scale, a, b) for a, b in zip(times, times[1:], strict=False) if b - a > dt.timedelta(days=1)}
        if latest - times[-1] > dt.timedelta(days=1):
            found.add((*scale, times[-1], None))
    return found


def test_silences_are_reported_and_corrected_as_readings_arrive(spark, small_dir, scratch_dir):
    readings = Tables(spark, small_dir).readings
    landing = f"{scratch_dir}/readings.parquet"
    parts = [readings.where(F.pmod(F.hash("reading_id"), F.lit(3)) == i) for i in range(3)]
    arrived = []
    # The later parts hold readings from before and between those of the first one; each run is a restart.
    for part in parts:
        part.coalesce(2).write.mode("append").parquet(landing)
        arrived += part.collect()
        stream = spark.readStream.schema(SCHEMAS["readings"]).option("maxFilesPerTrigger", "1").parquet(landing)
        silence_stream(stream, f"{scratch_dir}/alerts", f"{scratch_dir}/checkpoint").awaitTermination()
        found = [tuple(r) for r in read_silences(spark, f"{scratch_dir}/alerts").collect()]
        assert set(found) == _silences(arrived) and len(found) == len(set(found))
    assert any(resumed is None for *_, resumed in found)
