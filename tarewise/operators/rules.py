"""The weighing rules: tare envelope, job progress, capture verdict, final weights.

Three revisions of the screen rules exist and stay selectable:

- ``dec19`` (current): deadband on the reading, two-sided tare check that
  accepts a tare equal to the upper bound, history-aware gross mode.
- ``nov19``: raw reading; a tare equal to the upper bound is rejected.
- ``nov17``: raw reading; tare flag alone decides the mode; missing terms
  void the envelope; progress includes the load on the scale.

All rules are plain column expressions, evaluated inside whole-stage code
generation. A NULL condition always takes the *else* branch, exactly as the
screens behave (a NULL provisional tare is "valid", a NULL gross "too low"),
so conditions are never negated to swap branches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RULES = ("dec19", "nov19", "nov17")

# Capture codes (settings group 52) and direction codes (group 53).
WAITING, TARE_VALID, GROSS_VALID, GROSS_TOO_LOW, TARE_OUT_OF_RANGE = 1, 2, 3, 4, 5
DIRECTION_OUT, DIRECTION_IN = 2, 3

# The earliest rules show a fixed instructed weight and batch remainder.
NOV17_INSTRUCTED_WEIGHT = 1500000
NOV17_BATCH_REMAINING = 1500


def _long(v) -> Column:
    return F.lit(v).cast("bigint")


def _cond(c: Column) -> Column:
    """A condition where NULL means false, so ``when`` falls to its else branch."""
    return F.coalesce(c, F.lit(False))


def tare_envelope_columns(rules: str = "dec19") -> tuple[Column, Column]:
    """(tare_min, gross_min) of a vehicle row: registered tares -/+ the tolerance.

    Current rules count a NULL term as 0; the earliest rules let any NULL term
    void both bounds.
    """
    truck, trailer, tol = F.col("truck_tare"), F.col("trailer_tare"), F.col("tare_tolerance")
    if rules != "nov17":
        truck, trailer, tol = (F.coalesce(c, _long(0)) for c in (truck, trailer, tol))
    return truck + trailer - tol, truck + trailer + tol


def tare_envelope(vehicles: DataFrame, rules: str = "dec19") -> DataFrame:
    """Tare bounds of every vehicle, deleted or not."""
    tare_min, gross_min = tare_envelope_columns(rules)
    return vehicles.select("vehicle_id", "company_id", tare_min.alias("tare_min"), gross_min.alias("gross_min"))


def job_progress(jobs: DataFrame, rules: str = "dec19") -> DataFrame:
    """Instructed, re-weighed and remaining weight and lot size of every job.

    ``remaining`` is ordered - done, negative when over-delivered. The earliest
    rules show a fixed instructed weight, the ordered weight as re-weighed,
    the job's ``lot_to`` as the lot to close and the batch limit as the
    accumulated batch.
    """
    remaining = (F.col("ordered_weight") - F.col("done_weight")).alias("remaining")
    if rules == "nov17":
        return jobs.select(
            "job_id",
            _long(NOV17_INSTRUCTED_WEIGHT).alias("instructed_weight"),
            F.col("ordered_weight").alias("reweighed"),
            remaining,
            F.col("max_weighing").alias("lotization"),
            F.col("max_weighing").alias("lot_size"),
            F.col("lot_to").alias("lot_to_close"),
            _long(NOV17_BATCH_REMAINING).alias("batch_remaining"),
            F.col("batch_limit").alias("batch_accumulated"),
        )
    return jobs.select(
        "job_id",
        F.col("ordered_weight").alias("instructed_weight"),
        F.col("done_weight").alias("reweighed"),
        remaining,
        F.col("max_weighing").alias("lotization"),
        F.col("max_weighing").alias("lot_size"),
        "batch_size",
        "batch_tolerance",
    )


def default_batch_accumulate(batch_size: Column, done_weight: Column) -> Column:
    """Weight accumulated in the running batch: done weight modulo batch size.

    The screens call a site-specific function here whose body is not part of
    the rules; this default is an assumption (NULL for a batch size of 0) and
    can be replaced through ``accumulate=``.
    """
    return F.try_mod(done_weight, batch_size)


def batch_progress_columns(
    accumulate: Callable[[Column, Column], Column] | None = None,
) -> tuple[Column, Column]:
    """(batch_accumulated, batch_remaining) from ``batch_size`` and ``done_weight``."""
    f = (accumulate or default_batch_accumulate)(F.col("batch_size"), F.col("done_weight"))
    return f, F.col("batch_size") - f


def batch_progress(jobs: DataFrame, accumulate: Callable[[Column, Column], Column] | None = None) -> DataFrame:
    """Accumulated and remaining batch weight of every job (see ``default_batch_accumulate``)."""
    acc, rem = batch_progress_columns(accumulate)
    return jobs.select(
        "job_id", "batch_size", "done_weight", acc.alias("batch_accumulated"), rem.alias("batch_remaining")
    )


def provisional_weights(df: DataFrame) -> DataFrame:
    """``prov_tare``/``prov_gross`` from the open ticket's tare and the weight ``w``.

    Without an open tare (NULL or 0) the weight on the deck is a tare;
    otherwise the open ticket's tare stands and the weight is a gross.
    """
    no_open_tare = _cond(F.col("open_tare").isNull() | (F.col("open_tare") == 0))
    return df.withColumn("prov_tare", F.when(no_open_tare, F.col("w")).otherwise(F.col("open_tare"))).withColumn(
        "prov_gross", F.when(no_open_tare, _long(0)).otherwise(F.col("w"))
    )


def capture_code(rules: str = "dec19") -> Column:
    """The capture verdict of an active scale (codes 2-5).

    Expects ``w``, ``prov_tare``, ``tare_min``, ``gross_min``, ``min_tare``,
    ``prev_tare``, ``has_history`` and ``tare_flag`` columns.
    """
    w, prov_tare = F.col("w"), F.col("prov_tare")
    tare_min, gross_min, min_tare = F.col("tare_min"), F.col("gross_min"), F.col("min_tare")
    if rules == "nov17":
        tare_mode = _cond(F.col("tare_flag"))
        tare_code = F.when(_cond(prov_tare < F.coalesce(tare_min, min_tare)), _long(TARE_OUT_OF_RANGE)).otherwise(
            _long(TARE_VALID)
        )
        gross_code = F.when(_cond(w > F.coalesce(gross_min, prov_tare)), _long(GROSS_VALID)).otherwise(
            _long(GROSS_TOO_LOW)
        )
        return F.when(tare_mode, tare_code).otherwise(gross_code)

    floor = F.when(_cond(tare_min > min_tare), tare_min).otherwise(min_tare)
    gross_mode = F.when(_cond(F.col("prev_tare") > 0), ~F.col("tare_flag")).otherwise(F.col("has_history"))
    above = prov_tare >= gross_min if rules == "nov19" else prov_tare > gross_min
    gross_code = F.when(_cond(w > gross_min), _long(GROSS_VALID)).otherwise(_long(GROSS_TOO_LOW))
    tare_code = F.when(_cond((prov_tare <= floor) | above), _long(TARE_OUT_OF_RANGE)).otherwise(_long(TARE_VALID))
    return F.when(_cond(gross_mode), gross_code).otherwise(tare_code)


def direction_code() -> Column:
    """3 (onto the scale) when the provisional gross is 0, else 2."""
    return F.when(_cond(F.col("prov_gross") == 0), _long(DIRECTION_IN)).otherwise(_long(DIRECTION_OUT))


def resolve_weights(rules: str = "dec19", code_col: str = "capture_code") -> tuple[Column, Column, Column]:
    """(tare_weight, gross_weight, net_weight) shown for an active scale.

    Current rules follow the capture code: a tare verdict shows only the tare;
    a gross verdict shows the reused or provisional tare, the weight, and the
    unclamped difference. The earliest rules follow the tare flag instead.
    """
    w, prov_tare, prev_tare = F.col("w"), F.col("prov_tare"), F.col("prev_tare")
    zero = _long(0)
    if rules == "nov17":
        tare_mode = _cond(F.col("tare_flag"))
        tare = F.when(tare_mode, F.coalesce(prov_tare, zero)).otherwise(prev_tare)
        gross = F.when(tare_mode, zero).otherwise(w)
        net = F.when(tare_mode, zero).otherwise(w - prev_tare)
        return tare, gross, net
    gross_verdict = _cond(F.col(code_col).isin(GROSS_VALID, GROSS_TOO_LOW))
    used_tare = F.when(_cond(prev_tare > 0), prev_tare).otherwise(prov_tare)
    tare = F.when(gross_verdict, used_tare).otherwise(F.coalesce(prov_tare, zero))
    gross = F.when(gross_verdict, w).otherwise(zero)
    net = F.when(gross_verdict, w - used_tare).otherwise(zero)
    return tare, gross, net


def projected_advance() -> Column:
    """Earliest rules' progress: done weight plus the net now on the scale."""
    prev_tare = F.col("prev_tare")
    return F.col("done_weight") + F.when(_cond(prev_tare == 0), _long(0)).otherwise(F.col("w") - prev_tare)
