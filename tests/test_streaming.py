"""Streams equal their batch forms, across micro-batches and a restart from the checkpoint."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tarewise.operators.deadband import stabilize_history
from tarewise.operators.readings import dedup_readings, scale_snapshot
from tarewise.operators.settings import scale_config
from tarewise.plans.display import display_replay
from tarewise.sources.tables import Tables
from tarewise.streaming.live import (
    append_stream,
    display_stream,
    read_display_stream,
    read_scale_snapshot,
    run_to_end,
    scale_snapshot_stream,
)
from tarewise.streaming.readings import dedup_stream, readings_stream
from tarewise.streaming.stabilize import read_stabilize_stream, stabilize_stream
from tests.frames import spark_rows

KEY = ["company_id", "branch_id", "scale_id"]


def _land(df, folder):
    """Append one file of readings to the landing folder, as a new arrival."""
    df.coalesce(1).write.mode("append").parquet(f"{folder}/readings.parquet")


def _split(readings):
    """Arrival halves by reading id, with copies and late rows crossing the cut."""
    cut = readings.agg(F.percentile_approx("reading_id", 0.5)).first()[0]
    first = readings.where(F.col("reading_id") <= cut)
    # The second arrival repeats some already processed readings and brings rows dated before them.
    again = readings.where(F.col("reading_id") <= cut).where(F.col("reading_id") % 7 == 0)
    second = readings.where(F.col("reading_id") > cut).unionByName(again)
    return first, second


def _kept_after_restart(first, second):
    """Rows of the second arrival that lie after their scale's last processed position."""
    last = first.groupBy(*KEY).agg(F.max(F.struct("ts", "reading_id")).alias("p"))
    later = (F.col("ts") > F.col("p.ts")) | ((F.col("ts") == F.col("p.ts")) & (F.col("reading_id") > F.col("p.reading_id")))
    j = second.join(last, KEY, "left")
    return first.unionByName(j.where(F.col("p").isNull() | later).drop("p"))


def test_stabilize_stream_restart_equals_history_over_kept_rows(spark, small_dir, scratch_dir):
    t = Tables(spark, small_dir)
    cfg = scale_config(t.settings)
    first, second = _split(t.readings)
    land, out, ck = f"{scratch_dir}/land", f"{scratch_dir}/out", f"{scratch_dir}/ck"

    def run():
        run_to_end(lambda: stabilize_stream(readings_stream(spark, land), cfg, out, ck))

    _land(first, land)
    run()
    _land(second, land)
    run()  # a new query on the same checkpoint: state and progress resume
    run()  # nothing new arrived: nothing is added

    got_cols, got = spark_rows(read_stabilize_stream(spark, out))
    expected_df = stabilize_history(_kept_after_restart(first, second), cfg).select(*got_cols)
    _, expected = spark_rows(expected_df)
    assert got == expected
    assert max(got.values()) == 1


def test_stabilize_stream_in_one_batch_equals_history(spark, small_dir, scratch_dir):
    t = Tables(spark, small_dir)
    cfg = scale_config(t.settings)
    out = f"{scratch_dir}/out"
    run_to_end(lambda: stabilize_stream(readings_stream(spark, small_dir), cfg, out, f"{scratch_dir}/ck"))
    cols, got = spark_rows(read_stabilize_stream(spark, out))
    _, expected = spark_rows(stabilize_history(t.readings, cfg).select(*cols))
    assert got == expected


def test_display_stream_equals_replay_and_survives_restart(spark, small_dir, scratch_dir):
    t = Tables(spark, small_dir)
    first, second = _split(t.readings)
    land, out, ck = f"{scratch_dir}/land", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    _land(first, land)
    run_to_end(lambda: display_stream(readings_stream(spark, land), t, out, ck))
    _land(second, land)
    run_to_end(lambda: display_stream(readings_stream(spark, land), t, out, ck))

    rows = read_display_stream(spark, out)
    cols, got = spark_rows(rows)
    assert rows.count() == rows.select("reading_id").distinct().count()
    kept = t.with_table("readings", _kept_after_restart(first, second))
    _, expected = spark_rows(display_replay(kept).select(*cols))
    assert got == expected


def test_snapshot_stream_upserts_to_the_batch_snapshot(spark, small_dir, scratch_dir):
    t = Tables(spark, small_dir)
    first, second = _split(t.readings)
    land, out, ck = f"{scratch_dir}/land", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    _land(first, land)
    run_to_end(lambda: scale_snapshot_stream(readings_stream(spark, land), out, ck))
    cols, mid = spark_rows(read_scale_snapshot(spark, out))
    _, expected_mid = spark_rows(scale_snapshot(first).select(*cols))
    assert mid == expected_mid
    _land(second, land)
    run_to_end(lambda: scale_snapshot_stream(readings_stream(spark, land), out, ck))
    _, got = spark_rows(read_scale_snapshot(spark, out))
    _, expected = spark_rows(scale_snapshot(t.readings).select(*cols))
    assert got == expected


def test_dedup_stream_drops_copies_from_later_batches(spark, scratch_dir):
    t0 = dt.datetime(2024, 2, 1)
    schema = "reading_id bigint, ts timestamp_ntz, company_id bigint, branch_id bigint, scale_id bigint, weight bigint, read_flag boolean"
    a = spark.createDataFrame([(1, t0, 1, 1, 1, 10, True), (2, t0, 1, 1, 1, 20, True), (2, t0, 1, 1, 1, 20, True)], schema)
    b = spark.createDataFrame([(2, t0, 1, 1, 1, 20, True), (3, t0, 1, 1, 2, None, None)], schema)
    land, out, ck = f"{scratch_dir}/land", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    for part in (a, b):
        _land(part, land)
        run_to_end(lambda: append_stream(dedup_stream(readings_stream(spark, land)), out, ck))
    got = sorted(r["reading_id"] for r in spark.read.parquet(out).collect())
    assert got == [1, 2, 3]
    assert dedup_readings(a.unionByName(b)).count() == 3
