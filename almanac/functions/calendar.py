"""Calendar checks on integer date parts, in the proleptic Gregorian calendar."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_leap_year(year: Column) -> Column:
    return ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)


def days_in_month(year: Column, month: Column) -> Column:
    return (
        F.when(month.isin(1, 3, 5, 7, 8, 10, 12), F.lit(31))
        .when(month.isin(4, 6, 9, 11), F.lit(30))
        .when(month == 2, F.when(is_leap_year(year), F.lit(29)).otherwise(F.lit(28)))
    )


def is_real_date(year: Column, month: Column, day: Column) -> Column:
    """True when (year, month, day) names a real day; false for month 13, 31 April, 29 Feb 1900..."""
    valid = (
        year.isNotNull()
        & month.between(1, 12)
        & (day >= 1)
        & (day <= days_in_month(year, month))
    )
    return F.coalesce(valid, F.lit(False))


def real_date(year: Column, month: Column, day: Column) -> Column:
    """DATE for valid parts, null otherwise (never raises)."""
    return F.when(is_real_date(year, month, day), F.make_date(year, month, day))


def days_in_year(year: Column) -> Column:
    return F.when(is_leap_year(year), F.lit(366)).otherwise(F.lit(365))


def utc_day(timestamp: Column) -> Column:
    """UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(timestamp) / F.lit(86_400_000_000)).cast("int"))
