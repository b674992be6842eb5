"""The deadband: the worked example, and the parallel scan against a plain loop."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tarewise.operators.deadband import (
    effective_anchor,
    in_band,
    stabilize_history,
    stabilize_sequence,
    stabilize_shared,
    stabilize_weight,
)
from tarewise.operators.settings import scale_config
from tarewise.sources.tables import Tables
from tarewise.streaming.stabilize import ANCHORS, stabilize_next

READING_SCHEMA = "reading_id bigint, ts timestamp_ntz, company_id bigint, branch_id bigint, scale_id bigint, weight bigint"


def _config(spark, band, anchor):
    return spark.createDataFrame([(band, 0, anchor)], "band bigint, min_tare bigint, anchor bigint")


def _brute(rows, band, anchor0, key_of):
    """A plain loop over readings sorted by (key, ts, reading_id), copies once."""
    seen, out, anchors = set(), {}, {}
    for r in sorted(rows, key=lambda r: (key_of(r), r["ts"], r["reading_id"])):
        if r["reading_id"] in seen:
            continue
        seen.add(r["reading_id"])
        k = key_of(r)
        a = anchors.get(k, effective_anchor(anchor0))
        w = r["weight"]
        if in_band(w, a, band):
            out[r["reading_id"]] = (w, a, False)
        else:
            out[r["reading_id"]] = (w, w, True)
            anchors[k] = effective_anchor(w)
    return out


def _as_dict(df):
    return {r["reading_id"]: (r["raw_weight"], r["weight"], r["anchor_changed"]) for r in df.collect()}


def test_worked_example(spark):
    t0 = dt.datetime(2024, 5, 1, 8, 0, 0)
    weights = [1020, 980, 1015, 1030, None, 15, -50, -45]
    rows = [(i + 1, t0 + dt.timedelta(seconds=i), 1, 1, 3, w) for i, w in enumerate(weights)]
    readings = spark.createDataFrame(rows, READING_SCHEMA)
    got = stabilize_history(readings, _config(spark, 20, 1000)).orderBy("reading_id").collect()
    assert [r["weight"] for r in got] == [1000, 1000, 1000, 1030, None, 0, -50, -45]
    assert [r["anchor_changed"] for r in got] == [False, False, False, True, True, False, True, True]


def test_null_band_or_anchor_passes_everything(spark):
    t0 = dt.datetime(2024, 5, 1)
    rows = [(i + 1, t0 + dt.timedelta(seconds=i), 1, 1, 1, w) for i, w in enumerate([0, 5, 5])]
    readings = spark.createDataFrame(rows, READING_SCHEMA)
    got = stabilize_history(readings, _config(spark, None, 0)).orderBy("reading_id").collect()
    assert [r["anchor_changed"] for r in got] == [True, True, True]
    got = stabilize_history(readings, _config(spark, 10, None)).orderBy("reading_id").collect()
    # A missing anchor reads back as 0, so the first reading is inside 0 +/- 10.
    assert [r["weight"] for r in got] == [0, 0, 0]


def test_late_rows_and_copies_take_their_place_by_time(spark):
    t0 = dt.datetime(2024, 5, 1)
    rows = [
        (1, t0 + dt.timedelta(seconds=10), 1, 1, 1, 500),
        (2, t0 + dt.timedelta(seconds=20), 1, 1, 1, 505),
        (3, t0 + dt.timedelta(seconds=5), 1, 1, 1, 100),  # arrives late, belongs first
        (3, t0 + dt.timedelta(seconds=5), 1, 1, 1, 100),  # re-delivered copy
    ]
    readings = spark.createDataFrame(rows, READING_SCHEMA)
    got = _as_dict(stabilize_history(readings, _config(spark, 10, 0)))
    assert got == {3: (100, 100, True), 1: (500, 500, True), 2: (505, 500, False)}


@pytest.mark.parametrize("seconds", [1, 3600, 86400, 10**9])
def test_parallel_scan_equals_loop_per_scale(spark, small_dir, seconds):
    t = Tables(spark, small_dir)
    cfg = scale_config(t.settings)
    c = cfg.first()
    rows = [r.asDict() for r in t.readings.collect()]
    expected = _brute(rows, c["band"], c["anchor"], lambda r: (r["company_id"], r["branch_id"], r["scale_id"]))
    got = _as_dict(stabilize_history(t.readings, cfg, chunk_seconds=seconds))
    assert got == expected


@pytest.mark.parametrize("seconds", [60, 3600, 10**9])
def test_shared_anchor_equals_loop(spark, small_dir, seconds):
    t = Tables(spark, small_dir)
    cfg = scale_config(t.settings)
    c = cfg.first()
    rows = [r.asDict() for r in t.readings.collect()]
    expected = _brute(rows, c["band"], c["anchor"], lambda r: ())
    got = _as_dict(stabilize_shared(t.readings, cfg, chunk_seconds=seconds))
    assert got == expected


@pytest.mark.parametrize("band", [0, 1, 5, 50])
def test_parallel_scan_with_narrow_and_wide_bands(spark, band):
    """Jittery plateaus cut into many chunks, for several band widths."""
    import random

    rnd = random.Random(band)
    t0 = dt.datetime(2024, 1, 1)
    rows, level = [], 0
    for i in range(3000):
        if i % 150 == 0:
            level = rnd.choice([0, 8000, 14000, 30000])
        w = None if rnd.random() < 0.02 else level + rnd.randrange(-6, 7) * 10
        rows.append((i + 1, t0 + dt.timedelta(seconds=i), 1, 1, 1 + i % 2, w))
    readings = spark.createDataFrame(rows, READING_SCHEMA)
    expected = _brute(
        [dict(zip(["reading_id", "ts", "company_id", "branch_id", "scale_id", "weight"], r)) for r in rows],
        band, 12000, lambda r: r["scale_id"],
    )
    cfg = _config(spark, band, 12000)
    got = _as_dict(stabilize_sequence(readings, cfg, ("company_id", "branch_id", "scale_id"), chunk_seconds=130))
    assert got == expected


def test_chunks_longer_than_an_arrow_batch(spark, small_dir):
    """A chunk goes on from one batch to the next, in its summary and in its replay."""
    t = Tables(spark, small_dir)
    cfg = scale_config(t.settings)
    whole = _as_dict(stabilize_history(t.readings, cfg))
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert _as_dict(stabilize_history(t.readings, cfg, chunk_seconds=10**7)) == whole
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_missing_scale_and_time_keep_their_readings(spark):
    t0 = dt.datetime(2024, 5, 1)
    rows = [(1, None, 1, 1, None, 100), (2, t0, 1, 1, None, 105), (3, t0, 1, 1, 1, 7), (4, None, None, None, None, None)]
    got = _as_dict(stabilize_history(spark.createDataFrame(rows, READING_SCHEMA), _config(spark, 10, 0)))
    assert got == {1: (100, 100, True), 2: (105, 100, False), 3: (7, 0, False), 4: (None, None, True)}
    assert not _as_dict(stabilize_history(spark.createDataFrame([], READING_SCHEMA), _config(spark, 10, 0)))


def test_current_reading_against_stored_anchor(spark):
    snap = spark.createDataFrame(
        [(1, 1, 1, 990), (1, 1, 2, 1010), (1, 1, 3, 1011), (1, 1, 4, None)],
        "company_id bigint, branch_id bigint, scale_id bigint, weight bigint",
    )
    got = {r["scale_id"]: (r["weight"], r["anchor_changed"]) for r in stabilize_weight(snap, _config(spark, 10, 1000)).collect()}
    assert got == {1: (1000, False), 2: (1000, False), 3: (1011, True), 4: (None, True)}
    for r in stabilize_weight(snap, _config(spark, 10, 1000)).where(~F.col("anchor_changed")).collect():
        assert abs(r["raw_weight"] - r["weight"]) <= 10


def _many_readings(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [(i, start + dt.timedelta(minutes=i), 1, 1, i % 50, 1000 + i * 7 % 45) for i in range(3000)]
    return spark.createDataFrame(rows, READING_SCHEMA)


def _tasks(df):
    return df.select(F.spark_partition_id()).distinct().count()


def test_more_readings_are_spread_over_more_tasks_with_a_shared_anchor(spark, monkeypatch):
    monkeypatch.setattr("tarewise.operators.deadband.READINGS_PER_TASK", 100)
    readings = _many_readings(spark)
    got = stabilize_shared(readings, _config(spark, 20, 1000))
    assert _tasks(got) > 12
    assert _as_dict(got) == _brute(readings.collect(), 20, 1000, lambda r: 0)


def test_more_readings_are_spread_over_more_tasks_with_an_anchor_a_scale(spark, monkeypatch):
    monkeypatch.setattr("tarewise.operators.deadband.READINGS_PER_TASK", 100)
    readings = _many_readings(spark)
    anchors = spark.createDataFrame([], ANCHORS)
    for got in (stabilize_history(readings, _config(spark, 20, 1000)), stabilize_next(readings, anchors, _config(spark, 20, 1000))):
        assert _tasks(got) > 12
        assert _as_dict(got) == _brute(readings.collect(), 20, 1000, lambda r: r["scale_id"])
