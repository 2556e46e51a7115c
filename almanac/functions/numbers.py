"""Exact parsing, rounding and unit conversion of readings written as decimal text.

Readings are parsed straight from text into DECIMAL and only multiplied, never divided, so the
results are exact and independent of binary floating point.  Results are cast to DOUBLE at the very
end, after rounding.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# A reading is valid when it is a plain decimal: optional sign, digits, optional fraction
# ("12", "-0.5", "+.5"); exponents, commas, spaces inside and Unicode minus signs are not.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)$"
# A date part is a plain integer with an optional sign.
PLAIN_INTEGER = r"^[+-]?[0-9]+$"
# The token archives use for a reading that was not taken.
MISSING_TOKEN = "NaN"

# Working type for readings: 20 integer digits and 12 decimals.  Further decimals are cut, not rounded,
# so that a reading is rounded only once.
READING_DECIMAL = "decimal(32,12)"
SPARE_DECIMALS = r"(\.[0-9]{12})[0-9]+$"

# Hectopascals per tenth of an inch of mercury (33.86389 hPa per inch, divided by ten).
TENTH_INCH_HPA = Decimal("3.386389")
# Hectopascals per millimetre of mercury.
MMHG_HPA = Decimal("1.33322")


def parse_integer(text: Column) -> Column:
    """Base-10 integer with optional sign; null for blanks, fractions, letters or overflow."""
    return F.when(text.rlike(PLAIN_INTEGER), text.try_cast("int"))


def is_missing(text: Column) -> Column:
    """True when the text is exactly the missing-reading token."""
    return text == F.lit(MISSING_TOKEN)


def is_plain_decimal(text: Column) -> Column:
    return text.rlike(PLAIN_DECIMAL)


def parse_decimal(text: Column) -> Column:
    """Exact decimal value of plain-decimal text; null for anything else (including 'NaN')."""
    return F.when(is_plain_decimal(text), F.regexp_replace(text, SPARE_DECIMALS, "$1").try_cast(READING_DECIMAL))


def reading_status(text: Column) -> Column:
    """'missing' for the missing token, 'number' for a plain decimal, else 'invalid' (null too)."""
    return (
        F.when(is_missing(text), F.lit("missing"))
        .when(parse_decimal(text).isNotNull(), F.lit("number"))
        .otherwise(F.lit("invalid"))
    )


def round_half_up(value: Column, scale: int = 2) -> Column:
    """Round a DECIMAL to ``scale`` places, ties away from zero (0.125 -> 0.13, -0.125 -> -0.13)."""
    return F.round(value, scale)


def round_away_from_zero(value: Column, scale: int = 2) -> Column:
    """Cut a DECIMAL to ``scale`` places; any nonzero remainder moves it one step away from zero."""
    return F.when(value >= 0, F.ceil(value, F.lit(scale))).otherwise(F.floor(value, F.lit(scale)))


def tenth_inch_to_hpa(value: Column, hpa_per_inch: Decimal | None = None) -> Column:
    """Tenths of an inch of mercury to hPa, exact product rounded half-up to two decimals."""
    return round_half_up(value * F.lit(TENTH_INCH_HPA if hpa_per_inch is None else hpa_per_inch.scaleb(-1)))


def mmhg_to_hpa(value: Column) -> Column:
    """Millimetres of mercury to hPa, exact product rounded away from zero to two decimals."""
    return round_away_from_zero(value * F.lit(MMHG_HPA))


def as_double(value: Column) -> Column:
    return value.cast("double")
