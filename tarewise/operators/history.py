"""Ticket history: previous tare, lot totals and ticket checks.

Every "latest ticket" lookup is a ``max(struct(weighing_id, ...))``
aggregate rather than a ranking window: it combines map-side, so a
(company, job, vehicle) holding a third of all tickets is reduced in
parallel before the shuffle instead of being sorted in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarewise.operators.rules import tare_envelope_columns

TICKET_KEY = ["company_id", "job_id", "vehicle_id"]


def live_tickets(weighings: DataFrame) -> DataFrame:
    return weighings.where(F.col("deleted") == F.lit(False))


def weighing_history(weighings: DataFrame, keys_of: DataFrame, keys: list[str]) -> DataFrame:
    """Live tickets, open or closed, whose ``keys`` occur in ``keys_of``.

    A semi-join: each ticket is kept once however many rows of ``keys_of``
    share its key, so nothing fans out.
    """
    return live_tickets(weighings).join(keys_of.select(*keys), keys, "left_semi")


def previous_tare(weighings: DataFrame, rules: str = "dec19") -> DataFrame:
    """Tare to reuse per (company, job, vehicle), from the highest-id live ticket.

    Current rules reuse that ticket's tare only when its gross is positive
    (else 0) and never fall back to an older completed ticket;
    ``has_history`` marks that a ticket exists. The earliest rules take the
    latest ticket's tare whatever its state, NULL read as 0.
    """
    # max_by on the unique ticket id keeps primitive aggregation buffers, so this
    # stays a hash aggregate (a max over a struct would sort every partition).
    latest = (
        live_tickets(weighings)
        .groupBy(*TICKET_KEY)
        .agg(
            F.max("weighing_id").alias("latest_weighing_id"),
            F.max_by("tare_weight", "weighing_id").alias("latest_tare"),
            F.max_by("gross_weight", "weighing_id").alias("latest_gross"),
        )
    )
    zero = F.lit(0).cast("bigint")
    if rules == "nov17":
        return latest.select(*TICKET_KEY, F.coalesce(F.col("latest_tare"), zero).alias("prev_tare"))
    prev = F.when(F.coalesce(F.col("latest_gross") > 0, F.lit(False)), F.col("latest_tare")).otherwise(zero)
    return latest.select(
        *TICKET_KEY,
        "latest_weighing_id",
        F.coalesce(prev, zero).alias("prev_tare"),
        F.coalesce(F.col("company_id") > 0, F.lit(False)).alias("has_history"),
    )


def lot_totals(weighings: DataFrame) -> DataFrame:
    """Net weight and ticket count per (company, job, lot) over live tickets of all vehicles.

    A NULL lot is its own group, reported as lot 1 (so two rows may report
    lot 1); a group whose nets are all NULL weighs 0.
    """
    g = live_tickets(weighings).groupBy("company_id", "job_id", "lot").agg(
        F.sum("net_weight").alias("lot_weight"), F.count(F.lit(1)).alias("tickets")
    )
    return g.select(
        "company_id",
        "job_id",
        "lot",
        F.coalesce(F.col("lot"), F.lit(1).cast("bigint")).alias("reported_lot"),
        F.coalesce(F.col("lot_weight"), F.lit(0).cast("bigint")).alias("lot_weight"),
        "tickets",
    )


def current_lot(lots: DataFrame) -> DataFrame:
    """Lot to close per (company, job): the highest non-NULL lot and its weight.

    When the NULL lot is the only group, it is reported as lot 1 with its
    weight. (company, job) pairs without live tickets get no row; the display
    then shows lot 1 and weight 0.
    """
    best = lots.groupBy("company_id", "job_id").agg(F.max(F.struct("lot", "lot_weight")).alias("b"))
    return best.select(
        "company_id",
        "job_id",
        F.coalesce(F.col("b.lot"), F.lit(1).cast("bigint")).alias("lot_to_close"),
        F.col("b.lot_weight").alias("advance"),
    )


def vehicle_job_totals(weighings: DataFrame) -> DataFrame:
    """Ticket counts, open tickets, net total and latest ticket per (company, job, vehicle)."""
    return live_tickets(weighings).groupBy(*TICKET_KEY).agg(
        F.count(F.lit(1)).alias("tickets"),
        F.count(F.when(F.col("weighing_status") < 2, True)).alias("open_tickets"),
        F.coalesce(F.sum("net_weight"), F.lit(0).cast("bigint")).alias("net_total"),
        F.max("weighing_id").alias("latest_weighing_id"),
    )


def duplicate_open_tickets(weighings: DataFrame) -> DataFrame:
    """(job, vehicle) pairs with two or more open live tickets, any company."""
    open_ = live_tickets(weighings).where(F.col("weighing_status") < 2)
    g = open_.groupBy("job_id", "vehicle_id").agg(
        F.count(F.lit(1)).alias("open_tickets"),
        F.min("weighing_id").alias("first_id"),
        F.max("weighing_id").alias("last_id"),
    )
    return g.where(F.col("open_tickets") >= 2)


def ticket_net_check(weighings: DataFrame) -> DataFrame:
    """Closed live tickets whose stored net is not gross - tare (NULL-safe)."""
    expected = F.col("gross_weight") - F.col("tare_weight")
    closed = live_tickets(weighings).where(F.col("weighing_status") >= 2)
    return closed.where(~F.col("net_weight").eqNullSafe(expected)).select(
        "weighing_id", "company_id", "job_id", "tare_weight", "gross_weight", "net_weight", expected.alias("expected_net")
    )


def ticket_tare_check(weighings: DataFrame, vehicles: DataFrame, config: DataFrame) -> DataFrame:
    """Closed live tickets that the current screen rules would not have accepted.

    Each ticket is judged against its vehicle's registered envelope (company,
    vehicle): a tare is out of range at or below the floor (``tare_min``, or the
    configured minimum tare when that is higher) and above ``gross_min``; a NULL
    tare is neither, so it passes, as on the screen. The gross must lie above
    ``gross_min``, which a NULL does not. Tickets of unknown vehicles are
    not judged. ``config`` is the one-row scale configuration.
    """
    closed = live_tickets(weighings).where(F.col("weighing_status") >= 2).select(
        "weighing_id", "company_id", "job_id", "vehicle_id", "tare_weight", "gross_weight"
    )
    tare_min, gross_min = tare_envelope_columns("dec19")
    envelope = vehicles.select("company_id", "vehicle_id", tare_min.alias("tare_min"), gross_min.alias("gross_min"))
    j = closed.join(envelope, ["company_id", "vehicle_id"], "inner").crossJoin(
        F.broadcast(config.select(F.col("min_tare").alias("_min_tare")))
    )
    floor = F.when(F.col("tare_min") > F.col("_min_tare"), F.col("tare_min")).otherwise(F.col("_min_tare"))
    tare, gross = F.col("tare_weight"), F.col("gross_weight")
    tare_ok = ~F.coalesce((tare <= floor) | (tare > F.col("gross_min")), F.lit(False))
    gross_ok = F.coalesce(gross > F.col("gross_min"), F.lit(False))
    return j.select(
        "weighing_id", "company_id", "job_id", "vehicle_id", "tare_weight", "gross_weight", "tare_min", "gross_min",
        tare_ok.alias("tare_ok"), gross_ok.alias("gross_ok"),
    ).where(~F.col("tare_ok") | ~F.col("gross_ok"))


def vehicle_tare_review(weighings: DataFrame, vehicles: DataFrame, config: DataFrame) -> DataFrame:
    """What each undeleted vehicle weighs empty by its closed tickets, and whether its registered tare must be renewed.

    The measured tare is the lower median of its positive tares, from counts per
    distinct tare, so a busy vehicle is reduced before the shuffle. It must be
    renewed when the current rules would find that weight out of range.
    ``config`` is the one-row scale configuration.
    """
    tares = live_tickets(weighings).where((F.col("weighing_status") >= 2) & (F.col("tare_weight") > 0))
    median = F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY tare_weight)").cast("bigint")
    measured = tares.groupBy("vehicle_id").agg(F.count(F.lit(1)).alias("tickets"), median.alias("measured_tare"))
    tare_min, gross_min = tare_envelope_columns("dec19")
    zero = F.lit(0).cast("bigint")
    known = vehicles.where(F.col("deleted") == F.lit(False)).select(
        "vehicle_id", "company_id", (F.coalesce("truck_tare", zero) + F.coalesce("trailer_tare", zero)).alias("registered_tare"),
        tare_min.alias("tare_min"), gross_min.alias("gross_min"),
    )
    j = known.join(measured, "vehicle_id").crossJoin(F.broadcast(config.select("min_tare")))
    floor = F.when(F.col("tare_min") > F.col("min_tare"), F.col("tare_min")).otherwise(F.col("min_tare"))
    out_of_range = (F.col("measured_tare") <= floor) | (F.col("measured_tare") > F.col("gross_min"))
    return j.select(
        "vehicle_id", "company_id", "tickets", "registered_tare", "measured_tare",
        (F.col("measured_tare") - F.col("registered_tare")).alias("deviation"),
        F.coalesce(out_of_range, F.lit(False)).alias("renew"),
    )


def job_reconciliation(weighings: DataFrame, jobs: DataFrame) -> DataFrame:
    """For every job, the net weight of its closed tickets against the re-weighed weight stored with it.

    Tickets of no known job are summed in one more row with a NULL job id, if
    there are any open or closed ones.
    """
    closed, open_ = F.col("weighing_status") >= 2, F.col("weighing_status") < 2
    per_job = live_tickets(weighings).groupBy("job_id").agg(
        F.count_if(closed).alias("tickets"),
        F.count_if(open_).alias("open_tickets"),
        F.count_if(closed & F.col("net_weight").isNull()).alias("missing_net"),
        F.sum(F.when(closed, F.col("net_weight"))).alias("ticket_weight"),
    )
    sums = ["tickets", "open_tickets", "missing_net", "ticket_weight"]
    known = jobs.select("job_id", "job_status", "ordered_weight", "done_weight")
    of_jobs = known.join(per_job, "job_id", "left")
    # Aggregates already, at most one row for each unknown job.
    others = per_job.join(known.select("job_id"), "job_id", "left_anti").agg(*[F.sum(c).alias(c) for c in sums])
    others = others.where("tickets + open_tickets > 0").select(
        *[F.lit(None).cast("bigint").alias(c) for c in known.columns], *sums
    )
    both = of_jobs.select(*known.columns, *sums).unionByName(others).fillna(0, sums)
    return both.select(
        "*",
        (F.col("ticket_weight") - F.col("done_weight")).alias("difference"),
        (F.col("ordered_weight") - F.col("ticket_weight")).alias("remaining"),
    )
