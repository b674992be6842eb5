"""Approximate reports stay within their stated error of the exact answers."""

from __future__ import annotations

import math

import duckdb

from tarewise import catalog

KEY = ("company_id", "branch_id", "scale_id")


def _con(folder):
    c = duckdb.connect()
    for name in ("readings", "weighings", "jobs"):
        c.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return c


def _rank_ok(values: list[int], got: int, q: float, tol: float) -> bool:
    """``got`` occurs among ``values`` at a rank within ``tol * n`` of ceil(q * n)."""
    values = sorted(values)
    n = len(values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= max(tol * n, 1)


def test_distinct_vehicles_within_five_percent(spark, sf_dir):
    exact = dict(
        _con(sf_dir).execute(
            "SELECT job_id, count(DISTINCT vehicle_id) FROM weighings WHERE deleted = false GROUP BY job_id"
        ).fetchall()
    )
    got = {r["job_id"]: r["vehicles"] for r in catalog.approx_distinct_vehicles(spark, sf_dir).collect()}
    assert set(got) == set(exact)
    for job, n in exact.items():
        assert abs(got[job] - n) <= max(0.05 * n, 1), (job, n, got[job])


def test_weight_quantiles_within_one_percent_of_rank(spark, sf_dir):
    rows = _con(sf_dir).execute(
        "SELECT company_id, branch_id, scale_id, weight FROM (SELECT DISTINCT * FROM readings) WHERE weight IS NOT NULL"
    ).fetchall()
    per_scale: dict[tuple, list[int]] = {}
    for c, b, s, w in rows:
        per_scale.setdefault((c, b, s), []).append(w)
    got = catalog.approx_weight_quantiles(spark, sf_dir).collect()
    assert {tuple(r[k] for k in KEY) for r in got} == set(per_scale)
    for r in got:
        values = per_scale[tuple(r[k] for k in KEY)]
        assert r["readings"] == len(values)
        assert _rank_ok(values, r["p50"], 0.5, 0.01)
        assert _rank_ok(values, r["p95"], 0.95, 0.01)


def test_net_quantiles_within_one_percent_of_rank(spark, sf_dir):
    rows = _con(sf_dir).execute(
        "SELECT j.product_id, w.net_weight FROM weighings w JOIN jobs j ON j.job_id = w.job_id "
        "WHERE w.deleted = false AND w.weighing_status >= 2 AND w.net_weight IS NOT NULL AND j.product_id IS NOT NULL"
    ).fetchall()
    per_product: dict[int, list[int]] = {}
    for p, n in rows:
        per_product.setdefault(p, []).append(n)
    got = catalog.approx_net_quantiles(spark, sf_dir).collect()
    assert {r["product_id"] for r in got} == set(per_product)
    for r in got:
        values = per_product[r["product_id"]]
        assert r["tickets"] == len(values)
        assert _rank_ok(values, r["p50"], 0.5, 0.01)


def test_batch_progress_default(spark):
    from tarewise.operators.rules import batch_progress

    jobs = spark.createDataFrame(
        [(1, 1000, 2500), (2, 0, 2500), (3, None, 10), (4, 300, None), (5, 400, -900)],
        "job_id bigint, batch_size bigint, done_weight bigint",
    )
    got = {r["job_id"]: (r["batch_accumulated"], r["batch_remaining"]) for r in batch_progress(jobs).collect()}
    assert got == {1: (500, 500), 2: (None, None), 3: (None, None), 4: (None, None), 5: (-100, 500)}
