"""Reading the key-value settings table: scale configuration, display state, labels.

Settings is a small table keyed by (company, group, item) with a text value
and a label. The display reads it **without** a company condition, so rows of
every company take part; where several companies hold the same item, the
highest company id wins (the fold order is ascending (item, company)).

Settings groups used here:

- 1: assignment status labels per company (item = status, only items > 0)
- 51, 52, 53: authorization, capture and direction code labels
- 54: stored display state, items 1 = authorization, 2 = capture, 3 = direction
- 1000: scale configuration, items 1 = deadband half-width, 3 = minimum tare,
  7 = last accepted weight (the deadband anchor)
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarewise.functions.values import setting_int

AUTH_GROUP, CAPTURE_GROUP, DIRECTION_GROUP = 51, 52, 53
STATE_GROUP = 54
CONFIG_GROUP = 1000
BAND_ITEM, MIN_TARE_ITEM, ANCHOR_ITEM = 1, 3, 7
STATUS_LABEL_GROUP = 1

# Label group of each code kind the display shows.
CODE_KINDS = {"auth": AUTH_GROUP, "capture": CAPTURE_GROUP, "direction": DIRECTION_GROUP}


def scale_config(settings: DataFrame) -> DataFrame:
    """One row (band, min_tare, anchor) folded from group 1000.

    Each is the maximum over all selected rows (items 1, 3, 7 of any company)
    of "the value if the row is that item, else 0", so a missing, NULL or
    negative item reads 0 as long as some other item exists; with no rows at
    all the single row is NULL. A global aggregate: always exactly one row.
    """
    rows = settings.where((F.col("group_id") == CONFIG_GROUP) & F.col("item_id").isin(BAND_ITEM, MIN_TARE_ITEM, ANCHOR_ITEM))
    v = setting_int("value")

    def pick(item: int) -> F.Column:
        return F.max(F.when(F.col("item_id") == item, v).otherwise(F.lit(0).cast("bigint")))

    return rows.agg(
        pick(BAND_ITEM).alias("band"),
        pick(MIN_TARE_ITEM).alias("min_tare"),
        pick(ANCHOR_ITEM).alias("anchor"),
    )


def setting_value(settings: DataFrame, group_id: int, item_id: int) -> DataFrame:
    """One integer setting (the highest company's row), NULL when absent; one row."""
    rows = settings.where((F.col("group_id") == group_id) & (F.col("item_id") == item_id))
    return rows.agg(F.max_by(setting_int("value"), F.col("company_id")).alias("value"))


def display_state(settings: DataFrame) -> DataFrame:
    """The stored (auth_code, capture_code, direction_code) folded from group 54.

    Rows of items 1-3 of every company are read in ascending (item, company)
    order, each overwriting the previous row's codes: authorization keeps the
    last item-1 value; capture is the last row's value only when that row is
    item 2, otherwise 1; direction is the last row's value only when that row
    is item 3, otherwise NULL. No rows: NULLs. Always exactly one row.
    """
    rows = settings.where((F.col("group_id") == STATE_GROUP) & F.col("item_id").isin(1, 2, 3)).select(
        "item_id", "company_id", setting_int("value").alias("v")
    )
    order = F.struct("item_id", "company_id")
    last = F.max_by(F.struct("item_id", "v"), order)
    folded = rows.agg(
        F.max_by(F.col("v"), F.when(F.col("item_id") == 1, order)).alias("auth_code"),
        last.alias("last"),
        F.count(F.lit(1)).alias("n"),
    )
    return folded.select(
        "auth_code",
        F.when(F.col("n") == 0, F.lit(None))
        .when(F.col("last.item_id") == 2, F.col("last.v"))
        .otherwise(F.lit(1))
        .cast("bigint")
        .alias("capture_code"),
        F.when(F.col("last.item_id") == 3, F.col("last.v")).cast("bigint").alias("direction_code"),
    )


def code_labels(settings: DataFrame) -> DataFrame:
    """Label of every authorization, capture and direction code (groups 51-53).

    No company condition: when two companies hold the same (group, item) the
    label is ambiguous, so it is NULL with ``duplicated`` true, and a display
    that looks that code up must fail (see :func:`with_code_label`).
    """
    kind = F.create_map(*[x for k, g in CODE_KINDS.items() for x in (F.lit(g), F.lit(k))])
    rows = settings.where(F.col("group_id").isin(*CODE_KINDS.values()))
    grouped = rows.groupBy("group_id", "item_id").agg(F.count(F.lit(1)).alias("n"), F.max("label").alias("label"))
    return grouped.select(
        kind[F.col("group_id")].alias("kind"),
        F.col("item_id").alias("code"),
        F.when(F.col("n") == 1, F.col("label")).alias("label"),
        (F.col("n") > 1).alias("duplicated"),
    )


def with_code_label(df: DataFrame, labels: DataFrame, kind: str, code_col: str, label_col: str) -> DataFrame:
    """Attach the label of ``code_col``; NULL when absent, a query failure when ambiguous.

    The label table has at most one row per (kind, code) of three fixed
    settings groups, so it is tiny whatever the fact size and is broadcast.
    The failure sits inside the returned column, so it cannot be pruned away.
    """
    lab = labels.where(F.col("kind") == kind).select(
        F.col("code").alias("_code"), F.col("label").alias("_label"), F.col("duplicated").alias("_dup")
    )
    joined = df.join(F.broadcast(lab), df[code_col] == lab["_code"], "left")
    fail = F.raise_error(F.concat(F.lit(f"ambiguous {kind} label for code "), F.col(code_col).cast("string")))
    return joined.withColumn(label_col, F.when(F.col("_dup"), fail.cast("string")).otherwise(F.col("_label"))).drop(
        "_code", "_label", "_dup"
    )


def status_labels(settings: DataFrame) -> DataFrame:
    """Per company, the label of each assignment status (group 1, items above 0)."""
    return settings.where((F.col("group_id") == STATUS_LABEL_GROUP) & (F.col("item_id") > 0)).select(
        "company_id", F.col("item_id").alias("status"), "label"
    )
