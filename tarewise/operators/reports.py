"""Operational reports over jobs, tickets and readings.

Rankings use ``orderBy().limit()``, which plans as a per-partition top-k
followed by a merge of k rows per partition; distributions use mergeable
sketches (HyperLogLog++ and the Greenwald-Khanna quantile summary) that
combine map-side, so a job or scale holding a large share of the rows is
summarised in parallel and never collected into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tarewise.operators.history import current_lot, lot_totals
from tarewise.operators.rules import job_progress

OPEN_STATUSES = (1, 2)


def top_remaining_jobs(jobs: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` open jobs (status 1 or 2) with the most weight still to re-weigh.

    Ties go to the lower job id; ``rank`` runs 1..k. Only the k winners reach
    the final numbering window.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, got {k}")
    open_jobs = jobs.where(F.col("job_status").isin(*OPEN_STATUSES))
    p = job_progress(open_jobs).where(F.col("remaining").isNotNull())
    top = p.orderBy(F.col("remaining").desc(), F.col("job_id").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("remaining").desc(), F.col("job_id").asc())).cast("bigint")
    return top.select(rank.alias("rank"), "job_id", "remaining", "instructed_weight", "reweighed")


def approx_distinct_vehicles(weighings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct vehicles that weighed for each job (live tickets)."""
    live = weighings.where(F.col("deleted") == F.lit(False))
    return live.groupBy("job_id").agg(F.approx_count_distinct("vehicle_id", rsd).cast("double").alias("vehicles"))


def approx_net_quantiles(weighings: DataFrame, jobs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median net weight of closed live tickets per product; exact ticket counts."""
    closed = weighings.where(
        (F.col("deleted") == F.lit(False)) & (F.col("weighing_status") >= 2) & F.col("net_weight").isNotNull()
    ).select("job_id", "net_weight")
    products = jobs.where(F.col("product_id").isNotNull()).select("job_id", "product_id")
    j = closed.join(products, "job_id", "inner")
    return j.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("tickets"),
        F.percentile_approx("net_weight", 0.5, accuracy).alias("p50"),
    )


def lot_close_due(weighings: DataFrame, jobs: DataFrame) -> DataFrame:
    """Open jobs (status 1 or 2) whose current lot has reached the lot size.

    The current lot and its net weight come from the live tickets of each
    (company, job), as the screen shows them; the lot size is the job's
    ``max_weighing``. A lot is due for closing when its weight is at least a
    positive lot size; ``excess`` is the weight beyond it.
    """
    lots = current_lot(lot_totals(weighings))
    sizes = jobs.where(F.col("job_status").isin(*OPEN_STATUSES)).select(
        "job_id", F.col("max_weighing").alias("lot_size")
    )
    due = lots.join(sizes, "job_id", "inner").where(
        (F.col("lot_size") > 0) & (F.col("advance") >= F.col("lot_size"))
    )
    return due.select(
        "company_id", "job_id", "lot_to_close", "advance", "lot_size",
        (F.col("advance") - F.col("lot_size")).alias("excess"),
    )


def production_report(weighings: DataFrame, jobs: DataFrame, products: DataFrame, qualities: DataFrame) -> DataFrame:
    """Re-weighed tonnage by company, product and quality (level 3) with subtotals (2, 1) and the grand total (0).

    Covers closed live tickets. Missing companies, products and qualities form groups of their
    own; only ``level`` tells them from a subtotal. Tickets are summed up by vehicle
    first, so the subtotals are made from few rows.
    """
    keys = ["company_id", "product_id", "quality_id"]
    closed = weighings.where("deleted = false AND weighing_status >= 2").select("company_id", "job_id", "vehicle_id", "net_weight")
    known = closed.join(jobs.select("job_id", "product_id", "quality_id"), "job_id", "left")
    by_vehicle = known.groupBy(*keys, "vehicle_id").agg(F.count("*").alias("tickets"), F.sum("net_weight").alias("net_weight"))
    summed = by_vehicle.rollup(*keys).agg(
        (3 - F.bit_count(F.grouping_id())).cast("bigint").alias("level"),
        F.sum("tickets").alias("tickets"),
        F.count_distinct("vehicle_id").alias("vehicles"),
        F.coalesce(F.sum("net_weight"), F.lit(0)).alias("net_weight"),
    )
    named = summed.where("tickets > 0").join(products, "product_id", "left").join(qualities, "quality_id", "left")
    return named.select("level", *keys, "product", "quality", "tickets", "vehicles", "net_weight")
