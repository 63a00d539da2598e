"""Strict typing of date text.

A date text parses when, after removing surrounding spaces, it is a
four-digit year, a one- or two-digit month and a one- or two-digit day joined
by '-', and names a real calendar date. Anything else gives NULL instead of
an error. Spark's bare ``try_cast`` is laxer (it accepts '2020' or
'2020-03-04 junk'), so the shape is checked first with a regular
expression; text of that shape is then cast, which checks the calendar
(month 13 or February 30 give NULL). The cast is Spark's built-in date
parser, about twice as fast as a pattern-driven ``try_to_date`` and equal
to it on text of this shape. Both steps run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Shape of an accepted date text: four-digit year, one- or two-digit month and day, and
# nothing after it ('$' would allow a final newline).
DATE_TEXT_SHAPE = "(?s)^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}(?!.)"


def _as_column(text: Column | str) -> Column:
    return F.col(text) if isinstance(text, str) else text


def strict_date(text: Column | str) -> Column:
    """Parse date text strictly; NULL for NULL or anything not a real date."""
    trimmed = F.trim(_as_column(text))
    return F.when(trimmed.rlike(DATE_TEXT_SHAPE), trimmed.try_cast("date"))


def strict_date_sql(expr: str) -> str:
    """The same parse as Spark SQL text, for persistent view definitions."""
    return (
        f"CASE WHEN trim({expr}) RLIKE '{DATE_TEXT_SHAPE}' "
        f"THEN try_cast(trim({expr}) AS DATE) END"
    )
