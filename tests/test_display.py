"""The screen row: one per request, scales without readings, and the settings it writes back."""

from __future__ import annotations

from pyspark.sql import functions as F

from tarewise import catalog
from tarewise.plans.display import display_one_scale
from tarewise.sources import sinks
from tarewise.sources.tables import Tables

KEY = ["company_id", "branch_id", "scale_id"]


def test_one_row_per_scale(spark, sf_dir):
    d = catalog.scale_display(spark, sf_dir)
    snap = catalog.scale_snapshot(spark, sf_dir)
    assert d.count() == snap.count() == d.select(*KEY).distinct().count()
    outcomes = {r["outcome"] for r in d.select("outcome").distinct().collect()}
    assert outcomes <= {"active", "denied", "idle"}
    idle_or_denied = d.where(F.col("outcome") != "active")
    assert idle_or_denied.where(F.col("weighing_id").isNotNull() | (F.col("card_code") != "-")).count() == 0


def test_scale_without_readings_still_gets_a_row(spark, sf_dir):
    t = Tables(spark, sf_dir)
    busy = t.assignments.where((F.col("weigh_status") == 2) & (F.col("deleted") == F.lit(False))).select(
        "company_id", "branch_id"
    ).first()
    rows = display_one_scale(t, busy["company_id"], busy["branch_id"], 10**12).collect()
    assert len(rows) == 1
    row = rows[0]
    if row["outcome"] == "active":
        # A NULL weight takes the else branch of every comparison.
        assert row["capture_code"] in (2, 4)
        assert row["direction_code"] in (2, 3)


def test_settings_writes_change_only_their_item(spark, sf_dir, scratch_dir):
    t = Tables(spark, sf_dir)
    before = {(r[0], r[1], r[2]): r[3] for r in t.settings.collect()}
    display = catalog.scale_display(spark, sf_dir)
    after = sinks.save_capture_code(t.settings, display, f"{scratch_dir}/settings-a").collect()
    assert len(after) == len(before)
    changed = {(r[0], r[1], r[2]) for r in after if before[(r[0], r[1], r[2])] != r[3]}
    assert all(k[1:] == (54, 2) for k in changed)
    last = display.where(F.col("outcome") == "active").orderBy(*[F.col(k).desc() for k in KEY]).first()
    if last is not None:
        assert {r[3] for r in after if (r[1], r[2]) == (54, 2)} == {str(last["capture_code"])}
    anchored = sinks.save_anchor(
        t.settings,
        catalog.stabilize_weight(spark, sf_dir),
        f"{scratch_dir}/settings-b",
    ).collect()
    assert len(anchored) == len(before)
    assert all((r[1], r[2]) == (1000, 7) for r in anchored if before[(r[0], r[1], r[2])] != r[3])
