"""Typing of money amounts that arrive as text.

An amount text is valid when, with surrounding spaces removed, it is an
optional sign, digits and optionally a point and more digits, and it rounds
(to 2 decimals, half away from zero) to a magnitude below 10^8, so that it
fits decimal(10,2). NULL is valid and stays NULL.

Rounding half away from zero at 2 decimals depends only on the third
fractional digit, so the text is cut to three fractional digits before it is
read as a decimal. That keeps the result exact for any number of fractional
digits, with no double rounding, and the whole parse stays a codegen'd
column expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted shape of an amount text after trimming.
AMOUNT_TEXT_SHAPE = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# Largest number of integer digits (leading zeros removed) that fits decimal(10,2).
AMOUNT_INTEGER_DIGITS = 8
AMOUNT_LIMIT = 10**8
AMOUNT_TYPE = "decimal(10,2)"


def _as_column(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _parts(text: Column | str) -> tuple[Column, Column, Column]:
    """(well_formed, magnitude rounded to 2 decimals, is_negative) of a text."""
    trimmed = F.trim(_as_column(text))
    well_formed = trimmed.rlike(AMOUNT_TEXT_SHAPE)
    integer_digits = F.regexp_extract(trimmed, r"^[+-]?0*([0-9]*)", 1)
    fraction = F.regexp_extract(trimmed, r"\.([0-9]+)\z", 1)
    three_places = F.rpad(F.substring(fraction, 1, 3), 3, "0")
    integer_part = F.when(integer_digits == "", F.lit("0")).otherwise(integer_digits)
    magnitude = F.when(
        well_formed & (F.length(integer_digits) <= AMOUNT_INTEGER_DIGITS),
        F.concat(integer_part, F.lit("."), three_places).try_cast("decimal(11,3)"),
    )
    rounded = F.round(magnitude, 2)
    negative = F.substring(trimmed, 1, 1) == "-"
    return well_formed, rounded, negative


def amount_text_is_valid(text: Column | str) -> Column:
    """True for NULL and for texts that type to decimal(10,2); never NULL."""
    well_formed, rounded, _ = _parts(text)
    fits = well_formed & rounded.isNotNull() & (rounded < F.lit(AMOUNT_LIMIT))
    return _as_column(text).isNull() | F.coalesce(fits, F.lit(False))


def parse_amount_text(text: Column | str) -> Column:
    """decimal(10,2) value of an amount text; NULL for NULL or invalid text."""
    well_formed, rounded, negative = _parts(text)
    fits = well_formed & rounded.isNotNull() & (rounded < F.lit(AMOUNT_LIMIT))
    signed = F.when(negative, -rounded).otherwise(rounded)
    return F.when(fits, signed.cast(AMOUNT_TYPE))
