"""Late arrivals across id buckets, against a plain loop."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tarewise.operators.readings import late_readings

SCHEMA = "reading_id bigint, ts timestamp_ntz, company_id bigint, branch_id bigint, scale_id bigint, weight bigint, read_flag boolean"


@pytest.mark.parametrize("bucket_ids", [1, 4, 37, 1 << 19])
def test_late_readings_equal_a_loop(spark, bucket_ids):
    rnd = random.Random(bucket_ids)
    t0 = dt.datetime(2024, 4, 1)
    rows = []
    for i in range(1, 1500):
        scale = rnd.choice([1, 1, 1, 2, 3])
        late = rnd.random() < 0.05
        ts = t0 + dt.timedelta(seconds=i * 10 - (rnd.randrange(1, 3 * 3600) if late else 0))
        rows.append((i, ts, 1, 1, scale, 100, True))
        if rnd.random() < 0.02:
            rows.append((i, ts, 1, 1, scale, 100, True))  # a re-delivered copy
    seen: dict[int, dt.datetime] = {}
    expected = {}
    for rid, ts, _, _, scale, _, _ in sorted(set(rows)):
        prior = seen.get(scale)
        if prior is not None and ts < prior:
            expected[rid] = int((prior - ts).total_seconds() * 1_000_000)
        seen[scale] = ts if prior is None else max(prior, ts)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["reading_id"]: r["lateness_us"] for r in late_readings(df, bucket_ids).collect()}
    assert got == expected
    assert all(v > 0 for v in got.values())
