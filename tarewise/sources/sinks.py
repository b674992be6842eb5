"""Writing settings back: the stored capture code and the deadband anchor.

The display keeps two pieces of state in the settings table: the capture
code of the last active screen (group 54, item 2) and the last reading that
left the deadband (group 1000, item 7). Parquet files are not updated in
place, so each write produces a new settings snapshot in a fresh folder and
the caller switches to it. Rows are only ever changed, never inserted: a
company without the item keeps not having it.

Both writes take "the last" qualifying row by the scale key, a global
``max_by`` that reduces map-side to one row before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarewise.operators.settings import ANCHOR_ITEM, CONFIG_GROUP, STATE_GROUP
from tarewise.session import run_dir
from tarewise.sources.schemas import SCALE_KEY, SCHEMAS

CAPTURE_ITEM = 2


def _last_value(rows: DataFrame, value: Column) -> DataFrame:
    """One row: whether ``rows`` is non-empty, and ``value`` of its last row by scale key.

    The value is wrapped in a struct so a NULL value still wins when it is last.
    """
    order = F.struct(*SCALE_KEY)
    return rows.agg(
        (F.count(F.lit(1)) > 0).alias("_found"),
        F.max_by(F.struct(value.alias("v")), order).alias("_last"),
    ).select("_found", F.col("_last.v").alias("_value"))


def overwrite_item(settings: DataFrame, group_id: int, item_id: int, update: DataFrame) -> DataFrame:
    """Settings with every (group, item) row of any company set to ``update``'s value.

    ``update`` is one row (``_found``, ``_value``); without a qualifying row
    the table is returned unchanged. A NULL value overwrites.
    """
    hit = (F.col("group_id") == group_id) & (F.col("item_id") == item_id) & F.col("_found")
    j = settings.crossJoin(F.broadcast(update))
    return j.select(
        "company_id",
        "group_id",
        "item_id",
        F.when(F.coalesce(hit, F.lit(False)), F.col("_value")).otherwise(F.col("value")).alias("value"),
        "label",
    )


def write_snapshot(spark: SparkSession, settings: DataFrame, path: str | None = None) -> DataFrame:
    """Write a settings snapshot to ``path`` (default: a fresh folder) and read it back."""
    target = path or run_dir(spark, "settings")
    settings.write.mode("errorifexists").parquet(target)
    return spark.read.schema(SCHEMAS["settings"]).parquet(target)


def save_capture_code(settings: DataFrame, display: DataFrame, path: str | None = None) -> DataFrame:
    """Store the capture code of the last active display row in settings (54, 2)."""
    active = display.where(F.col("outcome") == "active")
    update = _last_value(active, F.col("capture_code").cast("string"))
    new = overwrite_item(settings, STATE_GROUP, CAPTURE_ITEM, update)
    return write_snapshot(settings.sparkSession, new, path)


def save_anchor(settings: DataFrame, stabilized: DataFrame, path: str | None = None) -> DataFrame:
    """Store the raw weight of the last reading that left the deadband as the anchor (1000, 7)."""
    changed = stabilized.where(F.col("anchor_changed"))
    update = _last_value(changed, F.col("raw_weight").cast("string"))
    new = overwrite_item(settings, CONFIG_GROUP, ANCHOR_ITEM, update)
    return write_snapshot(settings.sparkSession, new, path)
