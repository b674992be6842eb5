"""Weight quantiles from stored sketches agree with the readings, however the files arrive."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from tarewise import catalog
from tarewise.sources.profiles import update_profiles, weight_profile
from tarewise.sources.schemas import SCHEMAS
from tests.test_reports import _rank_ok


def test_updates_read_new_files_only_and_count_copies_once(spark, scratch_dir):
    draw, start = random.Random(4), dt.datetime(2024, 1, 30)
    rows = [(i, start + dt.timedelta(minutes=7 * i), 1, 1, i % 3, draw.randrange(50_000), True) for i in range(3000)]
    rows += [(3000, start, 1, 1, 9, None, True), (3001, start, 1, 1, 8, 5, None)]
    # Late rows and copies of earlier rows come with the second file.
    first, second = rows[:2000], rows[1900:] + rows[:5]
    data, store = f"{scratch_dir}/data", f"{scratch_dir}/store"
    read = []
    for part in (first, second, []):
        spark.createDataFrame(part, SCHEMAS["readings"]).coalesce(1).write.mode("append").parquet(f"{data}/readings.parquet")
        read.append(update_profiles(spark, data, store))
    assert [len(files) for files in read[:2]] == [1, 1] and not set(read[0]) & set(read[1])
    assert update_profiles(spark, data, store) == []
    found = weight_profile(spark, store, F.trunc("day", "month"), (0.1, 0.5)).collect()
    weights: dict[tuple, list[int]] = {}
    for _, ts, _, _, scale, weight, _ in rows:
        if weight is not None:
            weights.setdefault((scale, ts.date().replace(day=1)), []).append(weight)
    assert {(r["scale_id"], r["period"]) for r in found} == set(weights)
    for r in found:
        values = weights[r["scale_id"], r["period"]]
        assert r["readings"] == len(values)
        assert _rank_ok(values, r["p10"], 0.1, 0.01) and _rank_ok(values, r["p50"], 0.5, 0.01)


def test_a_store_without_updates_is_empty(spark, scratch_dir):
    assert weight_profile(spark, f"{scratch_dir}/none", F.col("day")).count() == 0


def test_monthly_profiles_cover_every_weighed_reading(spark, small_dir):
    total = catalog.weight_profile(spark, small_dir).agg(F.sum("readings")).first()[0]
    assert total == catalog.dedup_readings(spark, small_dir).where("weight IS NOT NULL").count()
