"""The weighing rules on hand-made rows: capture verdicts, weights, authorization and settings folds."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tarewise.operators.history import current_lot, lot_totals
from tarewise.operators.rules import capture_code, direction_code, provisional_weights, resolve_weights
from tarewise.operators.settings import code_labels, display_state, scale_config, with_code_label
from tarewise.plans.display import authorize_columns

CASE_SCHEMA = (
    "w bigint, open_tare bigint, tare_min bigint, gross_min bigint, min_tare bigint, prev_tare bigint, "
    "has_history boolean, tare_flag boolean"
)
SETTINGS_SCHEMA = "company_id bigint, group_id bigint, item_id bigint, value string, label string"


def _judge(spark, rows, rules):
    df = provisional_weights(spark.createDataFrame(rows, CASE_SCHEMA))
    df = df.withColumn("capture_code", capture_code(rules)).withColumn("direction_code", direction_code())
    tare, gross, net = resolve_weights(rules)
    out = df.select("capture_code", "direction_code", tare.alias("t"), gross.alias("g"), net.alias("n"))
    return [tuple(r) for r in out.collect()]


def test_current_rules_cases(spark):
    # w, open_tare, tare_min, gross_min, min_tare, prev_tare, has_history, tare_flag
    rows = [
        (12000, None, 11000, 13000, 7000, 0, False, True),  # tare inside the envelope: valid
        (13000, None, 11000, 13000, 7000, 0, False, True),  # tare equal to the upper bound: still valid
        (11000, None, 11000, 13000, 7000, 0, False, True),  # tare at the floor: out of range
        (6000, None, 5000, 13000, 7000, 0, False, True),  # floor is the minimum tare when higher
        (30000, 12000, 11000, 13000, 7000, 0, True, True),  # history: gross above gross_min
        (12500, 12000, 11000, 13000, 7000, 0, True, True),  # history: gross too low
        (30000, None, 11000, 13000, 7000, 12100, True, False),  # reused tare, no open ticket
        (None, None, 11000, 13000, 7000, 0, False, True),  # NULL weight: NULL tare takes the valid branch
    ]
    got = _judge(spark, rows, "dec19")
    assert got[0] == (2, 3, 12000, 0, 0)
    assert got[1] == (2, 3, 13000, 0, 0)
    assert got[2][0] == 5
    assert got[3][0] == 5
    assert got[4] == (3, 2, 12000, 30000, 18000)
    assert got[5] == (4, 2, 12000, 12500, 500)
    assert got[6] == (3, 3, 12100, 30000, 17900)
    assert got[7] == (2, 3, 0, 0, 0)


def test_second_revision_rejects_the_upper_bound(spark):
    rows = [(13000, None, 11000, 13000, 7000, 0, False, True)]
    assert _judge(spark, rows, "nov19")[0][0] == 5


def test_first_revision_follows_the_flag(spark):
    rows = [
        (12000, None, None, None, 7000, 0, False, True),  # void envelope: floor is the minimum tare
        (6000, None, None, None, 7000, 0, False, True),
        (30000, 12000, 11000, 13000, 7000, 11800, True, False),
        (12000, 12000, None, None, 7000, 11800, True, False),  # gross compared with the tare itself
    ]
    got = _judge(spark, rows, "nov17")
    assert got[0] == (2, 3, 12000, 0, 0)
    assert got[1][0] == 5
    assert got[2] == (3, 2, 11800, 30000, 18200)
    assert got[3][0] == 4


def test_revisions_differ_only_at_the_upper_bound(spark):
    """Current and second rules agree unless the provisional tare equals gross_min."""
    rnd = random.Random(7)

    def v(lo, hi, null=0.1):
        return None if rnd.random() < null else rnd.randrange(lo, hi, 500)

    rows = []
    for _ in range(3000):
        tare_min = v(5000, 15000)
        gross_min = None if tare_min is None else tare_min + rnd.choice([0, 500, 1000, 2000])
        rows.append(
            (v(0, 40000), v(0, 15000, 0.4), tare_min, gross_min, v(5000, 9000), rnd.choice([0, 0, 11000]),
             rnd.random() < 0.5, rnd.random() < 0.7)
        )
    df = provisional_weights(spark.createDataFrame(rows, CASE_SCHEMA))
    both = df.select(
        capture_code("dec19").alias("a"), capture_code("nov19").alias("b"), "prov_tare", "gross_min"
    ).collect()
    for r in both:
        if r["a"] != r["b"]:
            assert r["prov_tare"] == r["gross_min"]
            assert (r["a"], r["b"]) == (2, 5)
    assert {r["a"] for r in both} <= {2, 3, 4, 5}


def test_net_is_gross_minus_tare_for_gross_verdicts(spark):
    rnd = random.Random(3)
    rows = [
        (rnd.randrange(0, 40000, 10), rnd.choice([None, 0, 12000]), 11000, 13000, 7000, rnd.choice([0, 11900]),
         rnd.random() < 0.5, rnd.random() < 0.5)
        for _ in range(500)
    ]
    for code, _, t, g, n in _judge(spark, rows, "dec19"):
        if code in (3, 4):
            assert n == g - t
        else:
            assert g == 0 and n == 0


def test_authorization_table(spark):
    df = spark.createDataFrame(
        [(1, 1, 2), (2, 2, 2), (3, None, 1), (4, 1, 3), (None, None, None)],
        "assignment_id bigint, card_status bigint, job_status bigint",
    ).withColumn("state_auth", F.lit(6).cast("bigint"))
    outcome, auth = authorize_columns()
    got = [tuple(r) for r in df.select(outcome, auth).collect()]
    assert got == [("active", 6), ("denied", 4), ("denied", 4), ("denied", 5), ("idle", 6)]


def test_display_state_fold(spark):
    rows = [(1, 54, 1, "2", None), (1, 54, 2, "4", None), (1, 54, 3, "1", None)]
    assert tuple(display_state(spark.createDataFrame(rows, SETTINGS_SCHEMA)).first()) == (2, 1, 1)
    assert tuple(display_state(spark.createDataFrame(rows[:2], SETTINGS_SCHEMA)).first()) == (2, 4, None)
    assert tuple(display_state(spark.createDataFrame([], SETTINGS_SCHEMA)).first()) == (None, None, None)


def test_scale_config_fold(spark):
    rows = [(1, 1000, 1, "20", None), (3, 1000, 1, " ", None), (1, 1000, 7, None, None), (1, 1000, 5, "x", None)]
    assert tuple(scale_config(spark.createDataFrame(rows, SETTINGS_SCHEMA)).first()) == (20, 0, 0)
    assert tuple(scale_config(spark.createDataFrame([], SETTINGS_SCHEMA)).first()) == (None, None, None)
    bad = spark.createDataFrame([(1, 1000, 3, "7,5", None)], SETTINGS_SCHEMA)
    with pytest.raises(Exception):
        scale_config(bad).collect()


def test_current_lot_example(spark):
    w = spark.createDataFrame(
        [(1, 1, 5, 1, 100, False), (2, 1, 5, 2, 30, False), (3, 1, 5, 2, 40, False), (4, 1, 5, None, 9, False),
         (5, 1, 6, None, None, False), (6, 1, 7, 3, 50, True)],
        "weighing_id bigint, company_id bigint, job_id bigint, lot bigint, net_weight bigint, deleted boolean",
    )
    got = {r["job_id"]: (r["lot_to_close"], r["advance"]) for r in current_lot(lot_totals(w)).collect()}
    assert got == {5: (2, 70), 6: (1, 0)}


def test_ambiguous_label_fails_only_when_looked_up(spark):
    settings = spark.createDataFrame(
        [(1, 52, 2, None, "Tara válida"), (2, 52, 2, None, "Tara"), (1, 52, 3, None, "Bruto válido")], SETTINGS_SCHEMA
    )
    labels = code_labels(settings)
    ok = spark.createDataFrame([(3,)], "capture_code bigint")
    assert with_code_label(ok, labels, "capture", "capture_code", "l").first()["l"] == "Bruto válido"
    bad = spark.createDataFrame([(2,)], "capture_code bigint")
    with pytest.raises(Exception):
        with_code_label(bad, labels, "capture", "capture_code", "l").collect()
