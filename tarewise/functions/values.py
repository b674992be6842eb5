"""Reading integers out of the text ``value`` column of settings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def setting_int(value: Column | str) -> Column:
    """A settings value as a 64-bit integer.

    Empty or all-space text reads as 0 and NULL stays NULL, as the screens
    have always read it. Any other text that is not an integer fails the
    query instead of turning into NULL, whatever the session's ANSI setting.
    """
    v = F.col(value) if isinstance(value, str) else value
    parsed = F.trim(v).try_cast("bigint")
    return (
        F.when(v.isNull(), F.lit(None).cast("bigint"))
        .when(F.trim(v) == "", F.lit(0).cast("bigint"))
        .when(parsed.isNull(), F.raise_error(F.concat(F.lit("setting value is not an integer: "), v)).cast("bigint"))
        .otherwise(parsed)
    )
