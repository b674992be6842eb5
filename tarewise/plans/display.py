"""The scale display: the row a scale's screen shows, for every scale at once.

Each request is a scale (or a reading of a scale) with the weight to judge.
The branch's candidate decides the outcome:

- ``idle``: the branch has no candidate;
- ``active``: the candidate's card is active (status 1) and its job open
  (status below 3) - the weight is then classified as a tare or a gross;
- ``denied``: otherwise, with authorization code 5 for a closed job, else 4.

Plan shape. Everything that depends only on the candidate (previous tare,
current lot, job progress) is computed on the picked candidates - at most
one row per branch - after semi-joining the ticket table down to them.
Requests (every scale, or every reading ever taken) meet that small frame in one
join, which adaptive execution turns into a broadcast by the frame's measured
size, and a projection of column expressions; nothing per request leaves the
JVM. Nothing is kept between calls, so every call sees the tables as they are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarewise.operators.candidates import first_candidate, pick_candidate, weighing_candidates
from tarewise.operators.deadband import stabilize_weight
from tarewise.operators.history import current_lot, lot_totals, previous_tare, weighing_history
from tarewise.operators.readings import scale_snapshot
from tarewise.operators.rules import (
    RULES,
    batch_progress_columns,
    capture_code,
    direction_code,
    job_progress,
    projected_advance,
    provisional_weights,
    resolve_weights,
    tare_envelope_columns,
)
from tarewise.operators.settings import (
    CONFIG_GROUP,
    MIN_TARE_ITEM,
    code_labels,
    display_state,
    scale_config,
    setting_value,
    with_code_label,
)
from tarewise.sources.schemas import SCALE_KEY

KEY = list(SCALE_KEY)

DISPLAY_COLUMNS = [
    "company_id",
    "branch_id",
    "scale_id",
    "outcome",
    "weighing_id",
    "auth_code",
    "auth_label",
    "capture_code",
    "capture_label",
    "direction_code",
    "direction_label",
    "job_id",
    "vehicle_id",
    "card_code",
    "pile",
    "truck_plate",
    "trailer_plate",
    "product",
    "quality",
    "tare_weight",
    "gross_weight",
    "net_weight",
    "instructed_weight",
    "reweighed",
    "remaining",
    "lotization",
    "lot_size",
    "advance",
    "lot_to_close",
    "tare_min",
    "gross_min",
    "batch_size",
    "batch_tolerance",
    "batch_accumulated",
    "batch_remaining",
    "tare_flag",
]

TEXT_COLUMNS = ["card_code", "pile", "truck_plate", "trailer_plate", "product", "quality"]
NUMBER_COLUMNS = [
    "job_id",
    "vehicle_id",
    "tare_weight",
    "gross_weight",
    "net_weight",
    "instructed_weight",
    "reweighed",
    "remaining",
    "lotization",
    "lot_size",
    "advance",
    "lot_to_close",
    "tare_min",
    "gross_min",
    "batch_size",
    "batch_tolerance",
    "batch_accumulated",
    "batch_remaining",
]

ACTIVE, DENIED, IDLE = "active", "denied", "idle"


def _check_rules(rules: str) -> None:
    if rules not in RULES:
        raise ValueError(f"unknown rules {rules!r}; expected one of {RULES}")


def _zero() -> Column:
    return F.lit(0).cast("bigint")


def candidate_context(
    t, rules: str = "dec19", accumulate: Callable[[Column, Column], Column] | None = None, company_id: int | None = None
) -> DataFrame:
    """The picked candidate of each branch with everything the screen needs about it.

    At most one row per (company, branch): every lookup adds columns to the
    picked rows without adding rows. With ``company_id``, only that company's
    ticket history is read.
    """
    _check_rules(rules)
    # The current rules take the batch columns from the job's progress.
    batch = ("batch_size", "batch_tolerance") if rules == "nov17" else ()
    picked = pick_candidate(t, weighing_candidates(t, extra=("truck_tare", "trailer_tare", "tare_tolerance", "done_weight", *batch)))
    history = t.weighings if company_id is None else t.weighings.where(F.col("company_id") == company_id)
    ticket_keys = ["company_id", "job_id", "vehicle_id"]
    # The semi-joins reduce the ticket table to the picked candidates' tickets before any grouping.
    tickets = weighing_history(history, picked, ticket_keys)
    prev = previous_tare(tickets, rules)
    ctx = picked.join(prev.select(*ticket_keys, "prev_tare", *([] if rules == "nov17" else ["has_history"])), ticket_keys, "left")
    ctx = ctx.withColumn("prev_tare", F.coalesce("prev_tare", _zero()))
    if rules != "nov17":
        ctx = ctx.withColumn("has_history", F.coalesce("has_history", F.lit(False)))
        job_tickets = weighing_history(history, picked, ["company_id", "job_id"])
        lots = current_lot(lot_totals(job_tickets))
        ctx = ctx.join(lots, ["company_id", "job_id"], "left").withColumn(
            "advance", F.coalesce("advance", _zero())
        ).withColumn("lot_to_close", F.coalesce("lot_to_close", F.lit(1).cast("bigint")))
    ctx = ctx.join(job_progress(t.jobs, rules), "job_id", "left")
    if rules == "nov17":
        tare_min, gross_min = tare_envelope_columns("nov17")
        ctx = ctx.withColumn("tare_min", tare_min).withColumn("gross_min", gross_min)
    else:
        acc, rem = batch_progress_columns(accumulate)
        ctx = ctx.withColumn("batch_accumulated", acc).withColumn("batch_remaining", rem)
    return ctx


def _settings_row(t, rules: str) -> DataFrame:
    """One row: stored display state and the minimum tare the rules read."""
    state = display_state(t.settings).select(
        F.col("auth_code").alias("state_auth"),
        F.col("capture_code").alias("state_capture"),
        F.col("direction_code").alias("state_direction"),
    )
    if rules == "dec19":
        min_tare = scale_config(t.settings).select(F.col("min_tare"))
    else:
        min_tare = setting_value(t.settings, CONFIG_GROUP, MIN_TARE_ITEM).select(F.col("value").alias("min_tare"))
    return state.crossJoin(min_tare)


def authorize_columns() -> tuple[Column, Column]:
    """(outcome, auth_code) of a request joined to its branch's candidate."""
    active = F.coalesce((F.col("card_status") == 1) & (F.col("job_status") < 3), F.lit(False))
    outcome = F.when(F.col("assignment_id").isNull(), F.lit(IDLE)).when(active, F.lit(ACTIVE)).otherwise(F.lit(DENIED))
    denied_code = F.when(F.coalesce(F.col("job_status") == 3, F.lit(False)), F.lit(5)).otherwise(F.lit(4)).cast("bigint")
    auth = F.when(outcome == DENIED, denied_code).otherwise(F.col("state_auth"))
    return outcome, auth


def fill_placeholders(j: DataFrame, extra: list[str]) -> DataFrame:
    """The screen's columns: the candidate's values when active, placeholders otherwise.

    Denied and idle rows show 0 for numbers, '-' for texts, no ticket id and
    a true tare flag, with the stored capture and direction codes. Active
    rows show the open ticket id or 0, and 0 for missing envelope bounds.
    """
    active = F.col("outcome") == ACTIVE
    cols = [
        *[F.col(c) for c in KEY],
        *[F.col(c) for c in extra],
        F.col("outcome"),
        F.when(active, F.coalesce(F.col("weighing_id"), _zero())).alias("weighing_id"),
        F.col("auth_code"),
        F.when(active, F.col("capture_code_active")).otherwise(F.col("state_capture")).alias("capture_code"),
        F.when(active, F.col("direction_active")).otherwise(F.col("state_direction")).alias("direction_code"),
    ]
    for c in TEXT_COLUMNS:
        cols.append(F.when(active, F.col(c)).otherwise(F.lit("-")).alias(c))
    for c in NUMBER_COLUMNS:
        value = F.col(c)
        if c in ("tare_min", "gross_min"):
            value = F.coalesce(value, _zero())
        cols.append(F.when(active, value).otherwise(_zero()).alias(c))
    cols.append(F.when(active, F.col("tare_flag")).otherwise(F.lit(True)).alias("tare_flag"))
    return j.select(*cols)


def judge(
    requests: DataFrame,
    t,
    rules: str = "dec19",
    accumulate: Callable[[Column, Column], Column] | None = None,
    labels: bool = True,
    company_id: int | None = None,
) -> DataFrame:
    """Display rows for requests that already carry the weight to judge as ``w``.

    ``requests`` holds the scale key, ``w`` and any columns to pass through
    (reading id, time, raw weight). No deadband is applied here, so callers
    that stabilise readings themselves (history replay, streams) apply it
    exactly once. Returns the request columns plus ``DISPLAY_COLUMNS``.
    """
    _check_rules(rules)
    ctx = candidate_context(t, rules, accumulate, company_id)
    extra = [c for c in requests.columns if c not in KEY and c != "w"]
    j = requests.join(ctx, ["company_id", "branch_id"], "left").crossJoin(
        F.broadcast(_settings_row(t, rules))
    )
    outcome, auth = authorize_columns()
    j = j.withColumn("outcome", outcome).withColumn("auth_code", auth)
    j = provisional_weights(j).withColumn("capture_code_active", capture_code(rules))
    j = j.withColumn("direction_active", direction_code())
    tare, gross, net = resolve_weights(rules, code_col="capture_code_active")
    j = j.withColumn("tare_weight", tare).withColumn("gross_weight", gross).withColumn("net_weight", net)
    if rules == "nov17":
        j = j.withColumn("advance", projected_advance())

    out = fill_placeholders(j, extra)
    if labels:
        lab = code_labels(t.settings)
        out = with_code_label(out, lab, "auth", "auth_code", "auth_label")
        out = with_code_label(out, lab, "capture", "capture_code", "capture_label")
        out = with_code_label(out, lab, "direction", "direction_code", "direction_label")
    else:
        for name in ("auth_label", "capture_label", "direction_label"):
            out = out.withColumn(name, F.lit(None).cast("string"))
    return out.select(*KEY, *extra, *DISPLAY_COLUMNS[3:])


def requests_for(t, requests: DataFrame | None = None) -> DataFrame:
    """Each request, with its other columns, and its scale's current reading; by default every scale that has readings."""
    snap = scale_snapshot(t.readings, carry=("weight",))
    if requests is None:
        return snap
    return requests.join(snap.select(*KEY, "weight"), KEY, "left")


def scale_display(
    t,
    requests: DataFrame | None = None,
    rules: str = "dec19",
    accumulate: Callable[[Column, Column], Column] | None = None,
    labels: bool = True,
    company_id: int | None = None,
) -> DataFrame:
    """The screen row of every requested scale (default: every scale) under ``rules``.

    The current rules steady the current reading with the deadband against
    the stored anchor first; the earlier revisions judge the raw reading.
    Columns of ``requests`` beside the scale key are passed through.
    ``company_id`` may name the one company that all requests are for.
    Pure: no settings are written (see the sinks for that).
    """
    _check_rules(rules)
    reqs = requests_for(t, requests)
    if rules == "dec19":
        reqs = stabilize_weight(reqs, scale_config(t.settings))
    passed = [] if requests is None else [c for c in requests.columns if c not in KEY]
    reqs = reqs.select(*KEY, *passed, F.col("weight").alias("w"))
    return judge(reqs, t, rules, accumulate, labels, company_id)


def authorize(t) -> DataFrame:
    """Outcome (active, denied, idle) and authorization code of every scale."""
    first = first_candidate(weighing_candidates(t).select("company_id", "branch_id", "assignment_id", "card_status", "job_status"))
    reqs = t.readings.select(*KEY).distinct()
    state = F.broadcast(display_state(t.settings).select(F.col("auth_code").alias("state_auth")))
    j = reqs.join(first, ["company_id", "branch_id"], "left").crossJoin(state)
    outcome, auth = authorize_columns()
    return j.select(*KEY, outcome.alias("outcome"), auth.alias("auth_code"))


def capture_evaluation(t) -> DataFrame:
    """Capture code, direction and final weights of every active scale (current rules)."""
    d = scale_display(t)
    return d.where(F.col("outcome") == ACTIVE).select(
        *KEY, "capture_code", "direction_code", "tare_weight", "gross_weight", "net_weight"
    )


def display_one_scale(t, company_id: int, branch_id: int, scale_id: int, rules: str = "dec19") -> DataFrame:
    """The display row of one requested scale, as a screen asks for it.

    The scale key is pushed into the readings scan and the branch into the
    assignments scan, so a single request reads only its own scale's and
    branch's rows. A scale without readings still gives one row (its weight
    is NULL and takes the else branch of every comparison).
    """
    spark = t.spark
    key = (F.col("company_id") == company_id) & (F.col("branch_id") == branch_id)
    scoped = t.with_table("readings", t.readings.where(key & (F.col("scale_id") == scale_id))).with_table(
        "assignments", t.assignments.where(key)
    )
    request = spark.createDataFrame([(company_id, branch_id, scale_id)], "company_id bigint, branch_id bigint, scale_id bigint")
    return scale_display(scoped, request, rules, company_id=company_id)


def display_replay(t, accumulate: Callable[[Column, Column], Column] | None = None) -> DataFrame:
    """A display row for every reading ever taken, judged against today's tables.

    Each reading is first steadied by the per-scale deadband over its
    scale's whole history; that weight is then judged as the current weight,
    without applying the deadband again. Old readings meet current
    assignments and tickets (the tables hold no history to travel back to).
    """
    from tarewise.operators.deadband import stabilize_history

    steady = stabilize_history(t.readings, scale_config(t.settings))
    reqs = steady.select(*KEY, "reading_id", "ts", F.col("weight"), F.col("weight").alias("w"))
    return judge(reqs, t, "dec19", accumulate)


def revision_drift(t) -> DataFrame:
    """Per scale: outcome and the capture code under each of the three rule revisions.

    The readings, candidates and tickets are read once; only the weight, the
    envelope and the minimum tare differ between the revisions.
    """
    reqs = stabilize_weight(requests_for(t), scale_config(t.settings))
    earlier_min = setting_value(t.settings, CONFIG_GROUP, MIN_TARE_ITEM).select(F.col("value").alias("earlier_min_tare"))
    j = reqs.join(candidate_context(t), ["company_id", "branch_id"], "left")
    j = j.crossJoin(F.broadcast(_settings_row(t, "dec19").crossJoin(earlier_min)))
    outcome, _ = authorize_columns()
    j = provisional_weights(j.withColumn("outcome", outcome).withColumn("w", F.col("weight")))
    j = j.withColumn("code_dec19", capture_code("dec19"))
    j = provisional_weights(j.withColumn("w", F.col("raw_weight")).withColumn("min_tare", F.col("earlier_min_tare")))
    j = j.withColumn("code_nov19", capture_code("nov19"))
    tare_min, gross_min = tare_envelope_columns("nov17")
    j = j.withColumn("tare_min", tare_min).withColumn("gross_min", gross_min).withColumn("code_nov17", capture_code("nov17"))
    a, b, c = (F.when(F.col("outcome") == ACTIVE, F.col(f"code_{r}")).otherwise(F.col("state_capture")) for r in ("dec19", "nov19", "nov17"))
    j = j.select(*KEY, "outcome", a.alias("capture_dec19"), b.alias("capture_nov19"), c.alias("capture_nov17"))
    same = F.col("capture_dec19").eqNullSafe(F.col("capture_nov19")) & F.col("capture_nov19").eqNullSafe(F.col("capture_nov17"))
    return j.withColumn("differs", ~same)


def scale_status_summary(display: DataFrame) -> DataFrame:
    """Per branch: scales active, denied for an inactive card, denied for a closed job, idle."""
    outcome, auth = F.col("outcome"), F.col("auth_code")
    return display.groupBy("company_id", "branch_id").agg(
        F.count(F.lit(1)).alias("scales"),
        F.count(F.when(outcome == ACTIVE, True)).alias("active"),
        F.count(F.when((outcome == DENIED) & (auth == 4), True)).alias("denied_card"),
        F.count(F.when((outcome == DENIED) & (auth == 5), True)).alias("denied_closed"),
        F.count(F.when(outcome == IDLE, True)).alias("idle"),
    )


def capture_outcomes_daily(replay: DataFrame) -> DataFrame:
    """Daily count of display verdicts (outcome, capture code) per scale."""
    return replay.groupBy(*KEY, F.to_date("ts").alias("day"), "outcome", "capture_code").agg(
        F.count(F.lit(1)).alias("readings")
    )
