"""Which assignment a branch's scales are judged against.

A *candidate* is an assignment currently on a scale (``weigh_status`` 2)
whose card, open job, product, quality and undeleted vehicle all exist.
Candidates are tied to a branch, not to a scale, so every scale of a branch
sees the same candidate; when several exist we pick the lowest assignment id
and, among its open tickets, the highest ticket id.

Scale notes: the candidate filter is selective (a small share of all
assignments) and is pushed into the assignments scan. Joins to growing
dimensions (cards, vehicles, jobs) are left to the planner and adaptive
execution, which broadcasts a side only when its measured size is under the
threshold and otherwise shuffles. The pick itself is an aggregate with
map-side partial aggregation, so a branch with a huge share of candidates
never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarewise.operators.rules import tare_envelope_columns

ON_SCALE = 2
OPEN_JOB_STATUSES = (1, 2, 3)

CANDIDATE_COLUMNS = [
    "assignment_id",
    "company_id",
    "branch_id",
    "job_id",
    "vehicle_id",
    "card_code",
    "card_status",
    "job_status",
    "pile",
    "truck_plate",
    "trailer_plate",
    "product",
    "quality",
    "tare_flag",
    "tare_min",
    "gross_min",
]


def _on_scale(assignments: DataFrame) -> DataFrame:
    return assignments.where((F.col("deleted") == F.lit(False)) & (F.col("weigh_status") == ON_SCALE))


def _dims(t) -> dict[str, DataFrame]:
    cards = t.cards.select("company_id", "branch_id", "card_id", "card_code", "card_status")
    jobs = t.jobs.where(F.col("job_status").isin(*OPEN_JOB_STATUSES)).select(
        "job_id", "product_id", "quality_id", "job_status", "pile", "done_weight", "batch_size", "batch_tolerance"
    )
    tare_min, gross_min = tare_envelope_columns("dec19")
    vehicles = t.vehicles.where(F.col("deleted") == F.lit(False)).select(
        "company_id",
        "branch_id",
        "vehicle_id",
        "truck_plate",
        "trailer_plate",
        "truck_tare",
        "trailer_tare",
        "tare_tolerance",
        tare_min.alias("tare_min"),
        gross_min.alias("gross_min"),
    )
    # products and qualities are fixed-size reference tables.
    products = F.broadcast(t.products.select("product_id", "product"))
    qualities = F.broadcast(t.qualities.select("quality_id", "quality"))
    return {"cards": cards, "jobs": jobs, "vehicles": vehicles, "products": products, "qualities": qualities}


def weighing_candidates(t, extra: tuple[str, ...] = ()) -> DataFrame:
    """Assignments on a scale with their card, job, product, quality and vehicle.

    Card deletion and assignment status are not checked; the vehicle must be
    undeleted and in the assignment's own branch; the job is matched on its
    id alone and must be open or closed (status 1-3). A NULL tare flag means
    "take a new tare" and reads as true. ``extra`` keeps further columns
    (e.g. the vehicle's registered tares for the earliest rules).
    """
    d = _dims(t)
    a = _on_scale(t.assignments).select("assignment_id", "company_id", "branch_id", "job_id", "vehicle_id", "card_id", "tare_flag")
    joined = (
        a.join(d["cards"], ["company_id", "branch_id", "card_id"], "inner")
        .join(d["jobs"], "job_id", "inner")
        .join(d["products"], "product_id", "inner")
        .join(d["qualities"], "quality_id", "inner")
        .join(d["vehicles"], ["company_id", "branch_id", "vehicle_id"], "inner")
    )
    return joined.select(
        *[F.coalesce(F.col("tare_flag"), F.lit(True)).alias("tare_flag") if c == "tare_flag" else F.col(c) for c in CANDIDATE_COLUMNS],
        *extra,
    )


def open_tickets(weighings: DataFrame) -> DataFrame:
    """Undeleted tickets still open (status below 2), any company."""
    return weighings.where((F.col("deleted") == F.lit(False)) & (F.col("weighing_status") < 2)).select(
        "weighing_id", "job_id", "vehicle_id", F.col("tare_weight").alias("open_tare")
    )


def with_open_weighing(df: DataFrame, weighings: DataFrame) -> DataFrame:
    """Rows of ``df`` with their open tickets on (job, vehicle), any company: k rows for k tickets, else one.

    The ticket table is filtered (undeleted, status below 2) before the join,
    so only open tickets are shuffled.
    """
    return df.join(open_tickets(weighings), ["job_id", "vehicle_id"], "left")


def open_weighings(t) -> DataFrame:
    """Each candidate with its open tickets on (job, vehicle): k rows for k tickets, else one."""
    c = weighing_candidates(t).select("assignment_id", "company_id", "branch_id", "job_id", "vehicle_id")
    return with_open_weighing(c, t.weighings).select("assignment_id", "company_id", "branch_id", "weighing_id", "open_tare")


def candidate_count(t) -> DataFrame:
    """Per branch: candidate rows (one per open ticket, at least one per assignment).

    Open tickets are first counted per (job, vehicle) with a partial
    aggregate, so the ticket table never meets the candidates row by row.
    """
    c = weighing_candidates(t).select("company_id", "branch_id", "assignment_id", "job_id", "vehicle_id")
    per_pair = open_tickets(t.weighings).groupBy("job_id", "vehicle_id").agg(F.count(F.lit(1)).alias("k"))
    rows = c.join(per_pair, ["job_id", "vehicle_id"], "left").select(
        "company_id", "branch_id", "assignment_id", F.greatest(F.coalesce("k", F.lit(0)), F.lit(1)).alias("rows")
    )
    per_branch = rows.groupBy("company_id", "branch_id").agg(
        F.sum("rows").alias("candidates"), F.count_distinct("assignment_id").alias("assignments")
    )
    out = t.branches.select("company_id", "branch_id").join(per_branch, ["company_id", "branch_id"], "left")
    n = F.coalesce(F.col("candidates"), F.lit(0)).cast("bigint")
    return out.select(
        "company_id",
        "branch_id",
        n.alias("candidates"),
        F.coalesce(F.col("assignments"), F.lit(0)).cast("bigint").alias("assignments"),
        F.when(n == 0, "idle").when(n == 1, "single").otherwise("ambiguous").alias("state"),
    )


def first_candidate(candidates: DataFrame) -> DataFrame:
    """The candidate with the lowest assignment id of each branch, by a partial aggregate."""
    cols = [x for x in candidates.columns if x not in ("company_id", "branch_id")]
    lowest = candidates.groupBy("company_id", "branch_id").agg(F.min(F.struct(*cols)).alias("p"))
    return lowest.select("company_id", "branch_id", "p.*")


def pick_candidate(t, candidates: DataFrame | None = None) -> DataFrame:
    """The one candidate per branch: lowest assignment id, then its highest open ticket.

    Only the (job, vehicle) pairs of the first candidates are looked up among
    the open tickets, so the ticket table is filtered by a semi-join instead of
    being joined to every candidate.
    """
    first = first_candidate(candidates if candidates is not None else weighing_candidates(t))
    tickets = open_tickets(t.weighings).join(first.select("job_id", "vehicle_id"), ["job_id", "vehicle_id"], "left_semi")
    best = tickets.groupBy("job_id", "vehicle_id").agg(F.max(F.struct("weighing_id", "open_tare")).alias("o"))
    return first.join(best, ["job_id", "vehicle_id"], "left").select(
        *first.columns, F.col("o.weighing_id").alias("weighing_id"), F.col("o.open_tare").alias("open_tare")
    )


def candidate_drop_reasons(t) -> DataFrame:
    """Why each assignment on a scale is (not) a display candidate.

    The first failing check wins: deleted, no_card, job_not_open, no_product,
    no_quality, no_vehicle; NULL for a candidate. Lookups are left joins on
    unique keys, so each assignment yields exactly one row.
    """
    a = t.assignments.where(F.col("weigh_status") == ON_SCALE).select(
        "assignment_id", "company_id", "branch_id", "job_id", "vehicle_id", "card_id", "deleted"
    )
    d = _dims(t)
    cards = d["cards"].select("company_id", "branch_id", "card_id", F.lit(True).alias("has_card"))
    jobs = d["jobs"].select("job_id", "product_id", "quality_id", F.lit(True).alias("has_job"))
    products = d["products"].select("product_id", F.lit(True).alias("has_product"))
    qualities = d["qualities"].select("quality_id", F.lit(True).alias("has_quality"))
    vehicles = d["vehicles"].select("company_id", "branch_id", "vehicle_id", F.lit(True).alias("has_vehicle"))
    j = (
        a.join(cards, ["company_id", "branch_id", "card_id"], "left")
        .join(jobs, "job_id", "left")
        .join(products, "product_id", "left")
        .join(qualities, "quality_id", "left")
        .join(vehicles, ["company_id", "branch_id", "vehicle_id"], "left")
    )
    reason = (
        F.when(~F.coalesce(F.col("deleted") == F.lit(False), F.lit(False)), "deleted")
        .when(F.col("has_card").isNull(), "no_card")
        .when(F.col("has_job").isNull(), "job_not_open")
        .when(F.col("has_product").isNull(), "no_product")
        .when(F.col("has_quality").isNull(), "no_quality")
        .when(F.col("has_vehicle").isNull(), "no_vehicle")
    )
    return j.select("assignment_id", "company_id", "branch_id", reason.alias("reason"))
