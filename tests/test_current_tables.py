"""Displays answer from the tables as they are now, also within one session or one running stream."""

from __future__ import annotations

import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tarewise import catalog
from tarewise.operators.history import ticket_tare_check
from tarewise.plans.display import scale_display
from tarewise.sources.tables import SchemaMismatch, Tables, scan_readings
from tarewise.streaming.live import display_stream, read_display_stream
from tarewise.streaming.readings import readings_stream

KEY = ["company_id", "branch_id", "scale_id"]


@pytest.fixture()
def copied_dir(sf_dir, scratch_dir):
    """A copy of the tables that a test may change."""
    return shutil.copytree(sf_dir, f"{scratch_dir}/tables", copy_function=shutil.copyfile)


def _delete_all(folder):
    """Mark every assignment deleted, from outside Spark."""
    path = f"{folder}/assignments.parquet"
    rows = pq.read_table(path)
    at = rows.column_names.index("deleted")
    pq.write_table(rows.set_column(at, rows.schema.field(at), pa.array([True] * len(rows))), path)


def test_display_follows_a_table_change_in_one_session(spark, copied_dir):
    before = {r["outcome"] for r in catalog.scale_display(spark, copied_dir).collect()}
    assert before != {"idle"}
    _delete_all(copied_dir)
    assert {r["outcome"] for r in catalog.scale_display(spark, copied_dir).collect()} == {"idle"}
    assert not spark._jsparkSession.sharedState().cacheManager().numCachedEntries()


def test_running_stream_sees_new_table_files(spark, copied_dir, scratch_dir):
    t = Tables(spark, copied_dir)
    t.assignments.count()
    land, out = f"{scratch_dir}/land", f"{scratch_dir}/out"
    t.readings.where("reading_id % 2 = 0").coalesce(1).write.parquet(f"{land}/readings.parquet")
    query = display_stream(readings_stream(spark, land), t, out, f"{scratch_dir}/ck", {"processingTime": "0 seconds"})
    try:
        query.processAllAvailable()
        first = read_display_stream(spark, out).select("reading_id", "outcome").collect()
        assert {r["outcome"] for r in first} != {"idle"}
        _delete_all(copied_dir)
        last = t.readings.agg(F.max("ts")).first()[0]
        later = t.readings.where("reading_id % 2 = 1").withColumn("ts", F.lit(last) + F.expr("INTERVAL 1 DAY"))
        later.coalesce(1).write.mode("append").parquet(f"{land}/readings.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    seen = {r["reading_id"] for r in first}
    new = [r for r in read_display_stream(spark, out).select("reading_id", "outcome").collect() if r["reading_id"] not in seen]
    assert new and {r["outcome"] for r in new} == {"idle"}


def test_a_mistyped_column_in_any_file_raises(spark, small_dir, scratch_dir):
    readings = Tables(spark, small_dir).readings
    path = f"{scratch_dir}/readings.parquet"
    readings.coalesce(1).write.parquet(path)
    readings.withColumn("weight", F.col("weight").cast("string")).coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch):
        scan_readings(spark, scratch_dir)


def test_a_request_gets_its_own_row(spark, sf_dir):
    t = Tables(spark, sf_dir)
    rows = catalog.scale_display_requests(spark, sf_dir)
    assert rows.count() == t.requests.count() == rows.select("request_id").distinct().count()
    alone = {tuple(r[k] for k in KEY): r.asDict() for r in catalog.scale_display(spark, sf_dir).collect()}
    for r in rows.collect():
        row = r.asDict()
        row.pop("request_id")
        if tuple(r[k] for k in KEY) in alone:
            assert row == alone[tuple(r[k] for k in KEY)]


def test_first_revision_shows_the_jobs_batch(spark, sf_dir):
    t = Tables(spark, sf_dir)
    jobs = t.jobs.withColumn("batch_size", F.lit(39000).cast("bigint")).withColumn("batch_tolerance", F.lit(7).cast("bigint"))
    active = scale_display(t.with_table("jobs", jobs), rules="nov17", labels=False).where("outcome = 'active'")
    assert {(r["batch_size"], r["batch_tolerance"]) for r in active.collect()} == {(39000, 7)}


def test_a_ticket_without_tare_passes_the_tare_check(spark):
    tickets = spark.createDataFrame(
        [(1, 1, 1, 1, None, 50000), (2, 1, 1, 1, 100, 50000), (3, 1, 1, 1, 15000, 50000)],
        "weighing_id bigint, company_id bigint, job_id bigint, vehicle_id bigint, tare_weight bigint, gross_weight bigint",
    ).selectExpr("*", "false AS deleted", "2L AS weighing_status")
    vehicles = spark.sql("SELECT 1L company_id, 1L vehicle_id, 15000L truck_tare, 0L trailer_tare, 500L tare_tolerance")
    found = ticket_tare_check(tickets, vehicles, spark.sql("SELECT 1000L min_tare")).collect()
    assert [r["weighing_id"] for r in found] == [2]


def test_a_column_missing_from_one_file_raises(spark, small_dir, scratch_dir):
    path = f"{scratch_dir}/readings.parquet"
    readings = Tables(spark, small_dir).readings
    readings.coalesce(1).write.parquet(path)
    assert scan_readings(spark, scratch_dir).count() == readings.count()
    readings.drop("weight").coalesce(1).write.mode("append").parquet(path)
    with pytest.raises(SchemaMismatch, match="missing column weight"):
        scan_readings(spark, scratch_dir)
    with pytest.raises(SchemaMismatch, match="missing column weight"):
        readings_stream(spark, scratch_dir)
