"""Declared schemas of the weighbridge tables.

Every id, code and weight is a 64-bit integer so that sums over a whole job
or company never overflow; times are ``timestamp_ntz`` (wall-clock time at
the site, no zone). Only the first column of each table is a declared key.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES = {"long": LongType(), "str": StringType(), "bool": BooleanType(), "ts": TimestampNTZType()}


def _schema(*fields: tuple[str, str]) -> StructType:
    return StructType([StructField(name, _TYPES[kind], True) for name, kind in fields])


SCHEMAS: dict[str, StructType] = {
    "companies": _schema(("company_id", "long"), ("company_name", "str")),
    "branches": _schema(("branch_id", "long"), ("company_id", "long"), ("branch_name", "str")),
    "users": _schema(("user_id", "long"), ("company_id", "long"), ("login", "str")),
    "products": _schema(("product_id", "long"), ("product", "str")),
    "qualities": _schema(("quality_id", "long"), ("quality", "str")),
    "settings": _schema(
        ("company_id", "long"),
        ("group_id", "long"),
        ("item_id", "long"),
        ("value", "str"),
        ("label", "str"),
    ),
    "vehicles": _schema(
        ("vehicle_id", "long"),
        ("company_id", "long"),
        ("branch_id", "long"),
        ("truck_plate", "str"),
        ("trailer_plate", "str"),
        ("truck_tare", "long"),
        ("trailer_tare", "long"),
        ("tare_tolerance", "long"),
        ("deleted", "bool"),
    ),
    "cards": _schema(
        ("card_id", "long"),
        ("company_id", "long"),
        ("branch_id", "long"),
        ("card_code", "str"),
        ("card_description", "str"),
        ("card_status", "long"),
        ("deleted", "bool"),
    ),
    "jobs": _schema(
        ("job_id", "long"),
        ("product_id", "long"),
        ("quality_id", "long"),
        ("job_status", "long"),
        ("pile", "str"),
        ("ordered_weight", "long"),
        ("done_weight", "long"),
        ("max_weighing", "long"),
        ("lot_to", "long"),
        ("batch_size", "long"),
        ("batch_tolerance", "long"),
        ("batch_limit", "long"),
    ),
    "assignments": _schema(
        ("assignment_id", "long"),
        ("company_id", "long"),
        ("branch_id", "long"),
        ("job_id", "long"),
        ("vehicle_id", "long"),
        ("card_id", "long"),
        ("status", "long"),
        ("weigh_status", "long"),
        ("tare_flag", "bool"),
        ("deleted", "bool"),
        ("created_company_id", "long"),
        ("created_user_id", "long"),
        ("created_at", "ts"),
        ("updated_company_id", "long"),
        ("updated_user_id", "long"),
        ("updated_at", "ts"),
    ),
    "weighings": _schema(
        ("weighing_id", "long"),
        ("company_id", "long"),
        ("job_id", "long"),
        ("vehicle_id", "long"),
        ("weighing_status", "long"),
        ("lot", "long"),
        ("tare_weight", "long"),
        ("gross_weight", "long"),
        ("net_weight", "long"),
        ("deleted", "bool"),
    ),
    "readings": _schema(
        ("reading_id", "long"),
        ("ts", "ts"),
        ("company_id", "long"),
        ("branch_id", "long"),
        ("scale_id", "long"),
        ("weight", "long"),
        ("read_flag", "bool"),
    ),
    "requests": _schema(("request_id", "long"), ("company_id", "long"), ("branch_id", "long"), ("scale_id", "long")),
}

TABLE_NAMES = tuple(SCHEMAS)

# Key of a scale: readings, snapshots and display rows are all per scale.
SCALE_KEY = ("company_id", "branch_id", "scale_id")
