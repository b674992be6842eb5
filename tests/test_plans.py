"""Physical plans stay JVM-side and never funnel a whole table into one task.

Python runs only in the deadband scan and the streams. Windows are
partitioned, except over tables bounded by construction: the k winners of a
top-k ranking and the one-row-per-partition offset table of the paging
positions. No plan contains a cartesian product.
"""

from __future__ import annotations

import contextlib
import io
import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tarewise import catalog

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "MapInArrow", "PythonUDF")
# Jobs whose work includes the deadband scan (Python inside tasks by design).
DEADBAND_JOBS = {"stabilize_history", "stabilize_shared", "anchor_change_counts", "display_replay", "capture_outcomes_daily", "truck_stays", "branch_occupancy"}
# Windows over bounded tables: top-k winners, per-partition offsets.
BOUNDED_WINDOW_JOBS = {"top_remaining_jobs", "listing_pages"}
STREAM_JOBS = {"stabilize_stream", "display_stream", "scale_snapshot_stream", "silent_scales"}

BATCH_JOBS = sorted(
    n for n in catalog.__all__
    if n not in STREAM_JOBS and n not in ("SparkSession", "DataFrame") and not n.isupper()
    and callable(getattr(catalog, n)) and getattr(catalog, n).__module__ == catalog.__name__
)


# A window whose input is gathered in one partition, sorted or not.
GATHERED_WINDOW = re.compile(r"Window \[[^\n]*\n(?:[^\n]*(?:Sort|WindowGroupLimit) \[[^\n]*\n)*[^\n]*Exchange SinglePartition")


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return buf.getvalue()


def test_the_window_check_finds_windows_over_one_partition(spark):
    numbers = spark.range(100).withColumn("k", F.col("id") % 3)
    row = F.row_number()
    assert GATHERED_WINDOW.search(_plan(numbers.withColumn("n", row.over(Window.orderBy("id")))))
    assert GATHERED_WINDOW.search(_plan(numbers.withColumn("n", F.count("*").over(Window.partitionBy()))))
    assert not GATHERED_WINDOW.search(_plan(numbers.withColumn("n", row.over(Window.partitionBy("k").orderBy("id")))))


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_shape(name, spark, small_dir):
    text = _plan(getattr(catalog, name)(spark, small_dir))
    if name not in DEADBAND_JOBS:
        found = [n for n in PYTHON_NODES if n in text]
        assert not found, f"{name} evaluates Python: {found}"
    assert "CartesianProduct" not in text
    if name not in BOUNDED_WINDOW_JOBS:
        assert not GATHERED_WINDOW.search(text), f"{name} has an unpartitioned window"
