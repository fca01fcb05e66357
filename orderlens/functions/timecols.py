"""Time helpers: lenient text timestamps, week starts and day gaps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlens.functions.text import strip_sql

# Accepted text layouts: ISO date and time, minutes with optional seconds, parted by
# a space or by 'T' (then an optional 'Z', UTC, may end it); or dd/mm/yyyy hh:mm.
ISO_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})(?: (?!.*Z)|T)(\d{2}):(\d{2})(:\d{2})?Z?$"
DMY_PATTERN = r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})$"


def _sql_str(s: str) -> str:
    return "'" + s.replace("\\", "\\\\").replace("'", "\\'") + "'"


def parse_text_timestamp_sql(expr: str) -> str:
    """Spark SQL parsing text to ``timestamp_ntz``; unrecognised or impossible values give null.

    Text matching a layout is rewritten to ``yyyy-mm-dd hh:mm[:ss]`` and
    cast with ``try_cast``, so zero dates and junk become null rather than
    raising, independent of the session time zone.
    """
    s = strip_sql(f"cast({expr} as string)")
    iso, dmy = _sql_str(ISO_PATTERN), _sql_str(DMY_PATTERN)
    iso_text = (
        f"regexp_replace({s}, {iso}, '$1-$2-$3 $4:$5$6')"
    )
    dmy_text = f"concat(regexp_replace({s}, {dmy}, '$3-$2-$1 $4:$5'), ':00')"
    return (
        f"try_cast(CASE WHEN {s} RLIKE {iso} THEN {iso_text} "
        f"WHEN {s} RLIKE {dmy} THEN {dmy_text} END AS timestamp_ntz)"
    )


def parse_text_timestamp(col: Column | str) -> Column:
    """Parse text to ``timestamp_ntz`` value by value; anything unrecognised becomes null."""
    if isinstance(col, str):
        return F.expr(parse_text_timestamp_sql(f"`{col}`"))
    raise TypeError("pass a column name")


def week_start(ts: Column | str) -> Column:
    """Date of the Monday that starts the week of ``ts`` (Sunday 23:00 maps six days back)."""
    d = F.to_date(F.col(ts) if isinstance(ts, str) else ts)
    # dayofweek: Sunday 1 .. Saturday 7, so (dow + 5) % 7 is the distance back to Monday.
    return F.date_sub(d, (F.dayofweek(d) + 5) % 7)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days of 86,400 s from ``start`` to ``end``, floored (1 h before gives -1)."""
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    micros = F.timestamp_diff("MICROSECOND", s, e)
    return F.floor(micros / F.lit(86_400_000_000.0)).cast("bigint")
