"""Every job of the library as a function of (spark, data_dir).

Each function reads the tables of one data folder (``<data_dir>/<table>.parquet``)
and returns the job's result as a lazy DataFrame, with the parameters a
screen or report uses by default. Call the operator modules directly for
other parameters or for frames you already hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarewise.operators import audit as _audit
from tarewise.operators import candidates as _cand
from tarewise.operators import deadband as _band
from tarewise.operators import history as _hist
from tarewise.operators import listing as _list
from tarewise.operators import readings as _read
from tarewise.operators import reports as _rep
from tarewise.operators import rules as _rules
from tarewise.operators import settings as _set
from tarewise.operators import stays as _stays
from tarewise.plans import display as _disp
from tarewise.sources import exports as _exports
from tarewise.sources import profiles as _profiles
from tarewise.sources import sinks as _sinks
from tarewise.session import run_dir as _run_dir
from tarewise.sources.tables import Tables, scan_readings as _scan_readings
from tarewise.streaming import live as _live
from tarewise.streaming import silence as _silence
from tarewise.streaming import stabilize as _steady
from tarewise.streaming.readings import readings_stream as _readings_stream

# The listing a client opens by default: company 1, all branches, job 1,
# local time five hours behind the stored time, status 1, no search text.
LISTING_DEFAULTS = {"company_id": 1, "branch_id": 0, "job_id": 1, "offset_minutes": -300, "status": 1, "search": ""}
# The scale the screens were first set up for.
DEFAULT_SCALE = (1, 1, 3)
# The search pattern of the cross-company assignment search report.
DEFAULT_SEARCH = "A[BC]-1_"

SCALE_KEY = ["company_id", "branch_id", "scale_id"]


def _t(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir)


# --- candidates and the display's inputs -------------------------------------------


def weighing_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assignments now on a scale with their card, open job, product, quality and undeleted vehicle, as the screen sees them."""
    return _cand.weighing_candidates(_t(spark, data_dir))


def open_weighings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each candidate with its open tickets on (job, vehicle): one row per ticket, or one row without."""
    return _cand.open_weighings(_t(spark, data_dir))


def candidate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate rows per branch, to find idle (none) and ambiguous (several) branches."""
    return _cand.candidate_count(_t(spark, data_dir))


def pick_candidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The one candidate each branch's scales are judged against: lowest assignment, then its highest open ticket."""
    return _cand.pick_candidate(_t(spark, data_dir)).select(
        "company_id", "branch_id", "assignment_id", "weighing_id", "open_tare", "job_id", "vehicle_id",
        "card_status", "job_status", "tare_flag", "tare_min", "gross_min",
    )


def candidate_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each assignment marked as on a scale does or does not reach the screen."""
    return _cand.candidate_drop_reasons(_t(spark, data_dir))


def authorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each scale is active, denied or idle, with its authorization code."""
    return _disp.authorize(_t(spark, data_dir))


def previous_tare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tare to reuse per company, job and vehicle, from the latest ticket under the current rules."""
    return _hist.previous_tare(_t(spark, data_dir).weighings)


def previous_tare_nov17(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tare of the latest ticket per company, job and vehicle, as the first rule revision takes it."""
    return _hist.previous_tare(_t(spark, data_dir).weighings, rules="nov17")


def lot_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net weight and ticket count per company, job and lot over all vehicles."""
    return _hist.lot_totals(_t(spark, data_dir).weighings)


def current_lot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lot to close and its net weight for every company and job."""
    return _hist.current_lot(_hist.lot_totals(_t(spark, data_dir).weighings))


def capture_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture verdict, direction and final weights of every active scale under the current rules."""
    return _disp.capture_evaluation(_t(spark, data_dir))


# --- settings ----------------------------------------------------------------------


def scale_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deadband half-width, minimum tare and stored anchor, folded from the settings into one row."""
    return _set.scale_config(_t(spark, data_dir).settings)


def display_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored authorization, capture and direction codes, folded from the settings into one row."""
    return _set.display_state(_t(spark, data_dir).settings)


def code_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label of every authorization, capture and direction code, with ambiguous ones marked."""
    return _set.code_labels(_t(spark, data_dir).settings)


def setting_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """The minimum-tare setting as one integer, as the earlier rule revisions read it."""
    return _set.setting_value(_t(spark, data_dir).settings, _set.CONFIG_GROUP, _set.MIN_TARE_ITEM)


def status_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The label of each assignment status per company, as the listing joins it."""
    return _set.status_labels(_t(spark, data_dir).settings)


def save_capture_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settings after storing the capture code of the last active screen (a new snapshot)."""
    t = _t(spark, data_dir)
    return _sinks.save_capture_code(t.settings, _disp.scale_display(t, labels=False))


def save_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settings after storing the last reading that left the deadband as the new anchor (a new snapshot)."""
    t = _t(spark, data_dir)
    steady = _band.stabilize_weight(_read.scale_snapshot(t.readings, ("weight",)), _set.scale_config(t.settings))
    return _sinks.save_anchor(t.settings, steady)


# --- readings ----------------------------------------------------------------------


def scan_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored reading, copies included, under the declared schema."""
    return _scan_readings(spark, data_dir)


def scale_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current reading of every scale: its latest reading by time, then reading id."""
    return _read.scale_snapshot(_t(spark, data_dir).readings)


def dedup_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings with every re-delivered copy removed."""
    return _read.dedup_readings(_t(spark, data_dir).readings)


def duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading ids delivered more than once, with their number of copies."""
    return _read.duplicate_readings(_t(spark, data_dir).readings)


def late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings that arrived after a later reading of the same scale, with how late they were."""
    return _read.late_readings(_t(spark, data_dir).readings)


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 95th percentile of each scale's raw readings."""
    return _read.approx_weight_quantiles(_t(spark, data_dir).readings)


def weight_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly weight quantiles of every scale, merged from daily sketches that are stored as files arrive."""
    store = _run_dir(spark, "weight-profiles")
    _profiles.update_profiles(spark, data_dir, store)
    return _profiles.weight_profile(spark, store, F.trunc("day", "month"))


def stabilize_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deadband applied to each scale's current reading against the stored anchor."""
    t = _t(spark, data_dir)
    steady = _band.stabilize_weight(_read.scale_snapshot(t.readings, ("weight",)), _set.scale_config(t.settings))
    return steady.select(*SCALE_KEY, "raw_weight", "weight", "anchor_changed")


def stabilize_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deadband over every scale's whole history, each accepted reading becoming the next anchor."""
    t = _t(spark, data_dir)
    return _band.stabilize_history(t.readings, _set.scale_config(t.settings))


def stabilize_shared(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deadband with one anchor shared by all scales, as one global sequence of readings."""
    t = _t(spark, data_dir)
    return _band.stabilize_shared(t.readings, _set.scale_config(t.settings))


def anchor_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily readings, anchor changes and missing weights per scale, to watch how stable each scale is."""
    t = _t(spark, data_dir)
    return _band.anchor_change_counts(_band.stabilize_history(t.readings, _set.scale_config(t.settings)))


def truck_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stay of a truck on a scale over the whole history: when it came and left and what it weighed."""
    t = _t(spark, data_dir)
    config = _set.scale_config(t.settings)
    steady = _band.stabilize_history(t.readings, config)
    return _stays.truck_stays(steady, config, partitions=_band.partitions_for(t.readings))


def branch_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many scales of each branch held a truck at the same time, to see where scales are short."""
    return _stays.branch_occupancy(truck_stays(spark, data_dir))


def zero_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which a scale's empty weight shifted, so that it can be cleaned or calibrated."""
    t = _t(spark, data_dir)
    return _audit.zero_drift(t.readings, _set.scale_config(t.settings))


def weight_at_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a branch's scales last read when an assignment was last changed, and who changed it."""
    t = _t(spark, data_dir)
    return _audit.weight_at_assignment(t.assignments, t.readings)


# --- rules ----------------------------------------------------------------------


def tare_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower and upper tare bounds of every vehicle under the current rules."""
    return _rules.tare_envelope(_t(spark, data_dir).vehicles)


def tare_envelope_nov17(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tare bounds of every vehicle under the first rule revision, where a missing term voids the bound."""
    return _rules.tare_envelope(_t(spark, data_dir).vehicles, rules="nov17")


def job_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instructed, re-weighed and remaining weight and lot size of every job."""
    return _rules.job_progress(_t(spark, data_dir).jobs)


def job_progress_nov17(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job progress columns as the first rule revision shows them."""
    return _rules.job_progress(_t(spark, data_dir).jobs, rules="nov17")


def batch_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accumulated and remaining batch weight of every job."""
    return _rules.batch_progress(_t(spark, data_dir).jobs)


# --- the display ----------------------------------------------------------------------


def scale_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """The screen row of every scale under the current rules."""
    return _disp.scale_display(_t(spark, data_dir))


def scale_display_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """The screen row for every row of the requests table, scales without readings included."""
    t = _t(spark, data_dir)
    return _disp.scale_display(t, t.requests)


# Columns the earlier revisions' screens show.
_NOV19_COLUMNS = [
    *SCALE_KEY, "outcome", "weighing_id", "auth_code", "capture_code", "direction_code", "job_id", "vehicle_id",
    "tare_weight", "gross_weight", "net_weight", "advance", "lot_to_close", "tare_min", "gross_min", "tare_flag",
]
_NOV17_COLUMNS = [
    *SCALE_KEY, "outcome", "weighing_id", "auth_code", "capture_code", "direction_code", "job_id", "vehicle_id",
    "tare_weight", "gross_weight", "net_weight", "instructed_weight", "reweighed", "advance", "lot_to_close",
    "batch_accumulated", "batch_remaining", "tare_min", "gross_min", "tare_flag",
]
_ONE_SCALE_COLUMNS = [
    *SCALE_KEY, "outcome", "weighing_id", "auth_code", "capture_code", "direction_code", "job_id", "vehicle_id",
    "tare_weight", "gross_weight", "net_weight", "advance", "lot_to_close", "tare_flag",
]


def scale_display_nov19(spark: SparkSession, data_dir: str) -> DataFrame:
    """The screen row of every scale under the second rule revision."""
    return _disp.scale_display(_t(spark, data_dir), rules="nov19", labels=False).select(*_NOV19_COLUMNS)


def scale_display_nov17(spark: SparkSession, data_dir: str) -> DataFrame:
    """The screen row of every scale under the first rule revision."""
    return _disp.scale_display(_t(spark, data_dir), rules="nov17", labels=False).select(*_NOV17_COLUMNS)


def display_one_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """The screen row of one requested scale (company 1, branch 1, scale 3), reading only its rows."""
    return _disp.display_one_scale(_t(spark, data_dir), *DEFAULT_SCALE).select(*_ONE_SCALE_COLUMNS)


def display_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """A screen row for every reading ever taken, judged with its steadied weight against today's tables."""
    return _disp.display_replay(_t(spark, data_dir)).select(
        "reading_id", *SCALE_KEY, "ts", "weight", "outcome", "auth_code", "capture_code", "direction_code",
        "weighing_id", "job_id", "vehicle_id", "tare_weight", "gross_weight", "net_weight",
    )


def revision_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scale, the outcome and the capture code under each rule revision, to see where they differ."""
    return _disp.revision_drift(_t(spark, data_dir))


def scale_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per branch, how many scales are active, denied for a card, denied for a closed job, or idle."""
    return _disp.scale_status_summary(_disp.scale_display(_t(spark, data_dir), labels=False))


def capture_outcomes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily count of screen verdicts per scale over the whole reading history."""
    return _disp.capture_outcomes_daily(_disp.display_replay(_t(spark, data_dir)))


# --- the listing ----------------------------------------------------------------------


def list_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One page of a job's live vehicle and card assignments, searchable, with audit names and a total."""
    d = LISTING_DEFAULTS
    return _list.list_assignments(
        _t(spark, data_dir), d["company_id"], d["branch_id"], d["job_id"], d["offset_minutes"], d["status"], d["search"], 1, 10
    )


def listing_search_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second page, of three rows, of a job's assignments with one of the letters a to h before a hyphen."""
    d = LISTING_DEFAULTS
    return _list.list_assignments(
        _t(spark, data_dir), d["company_id"], d["branch_id"], d["job_id"], d["offset_minutes"], d["status"], "[abcdefgh]-", 2, 3
    )


def listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page of one listing at once, each row tagged with its page number."""
    d = LISTING_DEFAULTS
    pages = _list.listing_pages(
        _t(spark, data_dir), d["company_id"], d["branch_id"], d["job_id"], d["status"], d["search"], 10, d["offset_minutes"]
    )
    return pages.select("page", "assignment_id", "card_code", "status_label", "created_date", "total_elements")


def assignment_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row any listing can show, for all companies, branches, jobs and statuses, unpaged."""
    return _list.assignment_register(_t(spark, data_dir))


def listing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listing's total for every company, branch, job and status with an empty search."""
    return _list.listing_totals(_t(spark, data_dir))


def listing_drop_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why each assignment is or is not shown by the listing."""
    return _list.listing_drop_reasons(_t(spark, data_dir))


def format_audit_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Creation and update times of every assignment as the listing prints them."""
    return _list.format_audit_times(_t(spark, data_dir).assignments, LISTING_DEFAULTS["offset_minutes"])


def search_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live assignments of all companies whose plates, card code or description match a search pattern."""
    return _list.search_assignments(_t(spark, data_dir), DEFAULT_SEARCH)


# --- streams ------------------------------------------------------------------------
# Each runs its streaming query over every reading available now (a bounded
# number of files per micro-batch), into a fresh folder under the session's
# shared checkpoint folder, and returns the table the query wrote.

STREAM_FILES_PER_TRIGGER = 64


def stabilize_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-scale deadband over the readings stream, anchors kept beside the checkpoint."""
    t = _t(spark, data_dir)
    root = _run_dir(spark, "stabilize-stream")
    stream = _readings_stream(spark, data_dir, STREAM_FILES_PER_TRIGGER)
    _live.run_to_end(lambda: _steady.stabilize_stream(stream, _set.scale_config(t.settings), f"{root}/out", f"{root}/checkpoint"))
    return _steady.read_stabilize_stream(spark, f"{root}/out")


def display_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live screen rows: every arriving reading steadied per scale and judged by the current rules."""
    t = _t(spark, data_dir)
    root = _run_dir(spark, "display-stream")
    stream = _readings_stream(spark, data_dir, STREAM_FILES_PER_TRIGGER)
    _live.run_to_end(lambda: _live.display_stream(stream, t, f"{root}/out", f"{root}/checkpoint"))
    return _live.read_display_stream(spark, f"{root}/out")


def scale_snapshot_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-reading table of every scale, kept up to date from the readings stream by upsert."""
    root = _run_dir(spark, "snapshot-stream")
    stream = _readings_stream(spark, data_dir, STREAM_FILES_PER_TRIGGER)
    _live.run_to_end(lambda: _live.scale_snapshot_stream(stream, f"{root}/out", f"{root}/checkpoint"))
    return _live.read_scale_snapshot(spark, f"{root}/out")


def silent_scales(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each scale sent nothing for more than 24 hours, found in the readings stream, and when it came back."""
    root = _run_dir(spark, "silence-stream")
    stream = _readings_stream(spark, data_dir, STREAM_FILES_PER_TRIGGER)
    _live.run_to_end(lambda: _silence.silence_stream(stream, f"{root}/out", f"{root}/checkpoint"))
    return _silence.read_silences(spark, f"{root}/out")


# --- tickets and reports ----------------------------------------------------------------


def ticket_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """The closed tickets published as a checked register, faulty ones set aside with their reason; returns both."""
    root = _run_dir(spark, "ticket-register")
    tickets = _exports.checked_tickets(_t(spark, data_dir))
    _exports.publish_register(tickets, root)
    return _exports.read_register(spark, root, tickets.schema)


def tenant_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every company's own tables written apart from the others'; returns the number of rows of each."""
    return _exports.export_companies(_t(spark, data_dir), _run_dir(spark, "tenant-export"))


def vehicle_job_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ticket counts and net weight per company, job and vehicle."""
    return _hist.vehicle_job_totals(_t(spark, data_dir).weighings)


def unusual_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed tickets whose net weight is far from what the same vehicle usually carries, to find fraud and errors."""
    return _audit.unusual_loads(_t(spark, data_dir).weighings)


def similar_plates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles of one company that may be registered twice, as their plates are equal or one character apart."""
    return _audit.similar_plates(_t(spark, data_dir).vehicles)


def production_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-weighed tonnage by company, product and quality, with subtotals and a grand total."""
    t = _t(spark, data_dir)
    return _rep.production_report(t.weighings, t.jobs, t.products, t.qualities)


def duplicate_open_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Job and vehicle pairs with more than one open ticket, which make the screen ambiguous."""
    return _hist.duplicate_open_tickets(_t(spark, data_dir).weighings)


def ticket_net_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed tickets whose stored net weight is not gross minus tare."""
    return _hist.ticket_net_check(_t(spark, data_dir).weighings)


def ticket_tare_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed tickets whose tare or gross the current rules would reject for their vehicle."""
    t = _t(spark, data_dir)
    return _hist.ticket_tare_check(t.weighings, t.vehicles, _set.scale_config(t.settings))


def vehicle_tare_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each vehicle weighs empty by its tickets, and whether its registered tare must be renewed."""
    t = _t(spark, data_dir)
    return _hist.vehicle_tare_review(t.weighings, t.vehicles, _set.scale_config(t.settings))


def job_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The weight each job's tickets account for against the re-weighed weight stored with the job."""
    t = _t(spark, data_dir)
    return _hist.job_reconciliation(t.weighings, t.jobs)


def lot_close_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open jobs whose current lot has reached its lot size, with the excess weight."""
    t = _t(spark, data_dir)
    return _rep.lot_close_due(t.weighings, t.jobs)


def top_remaining_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 open jobs with the most weight still to re-weigh."""
    return _rep.top_remaining_jobs(_t(spark, data_dir).jobs, 20)


def approx_distinct_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate number of distinct vehicles that weighed for each job."""
    return _rep.approx_distinct_vehicles(_t(spark, data_dir).weighings)


def approx_net_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median net weight of closed tickets per product."""
    t = _t(spark, data_dir)
    return _rep.approx_net_quantiles(t.weighings, t.jobs)


__all__ = [n for n, v in dict(globals()).items() if callable(v) and not n.startswith("_") and n not in ("F", "Tables")]
