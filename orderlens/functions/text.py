"""Text normalisation: leading and trailing white space, and case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed at both ends of text values: space, tab, newline,
# carriage return, vertical tab and form feed.
WHITESPACE = " \t\n\r\x0b\x0c"
_WHITESPACE_SQL = "' ' || char(9) || char(10) || char(13) || char(11) || char(12)"


def strip_sql(expr: str) -> str:
    """Spark SQL removing leading and trailing white space from ``expr``."""
    return f"btrim({expr}, {_WHITESPACE_SQL})"


def strip_text(col: Column | str) -> Column:
    """Remove leading and trailing white space, tabs included; null stays null."""
    if isinstance(col, str):
        return F.expr(strip_sql(f"`{col}`"))
    return F.btrim(col, F.lit(WHITESPACE))


def lower_text(col: Column | str) -> Column:
    """Strip, then lowercase; null stays null."""
    if isinstance(col, str):
        return F.expr(f"lower({strip_sql(f'`{col}`')})")
    return F.lower(strip_text(col))
