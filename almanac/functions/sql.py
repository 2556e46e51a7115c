"""The unit conversions as functions callable from SQL.

They are SQL-bodied temporary functions, so Catalyst inlines them into the calling plan: no Python
runs per row and the conversions stay inside generated code.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from almanac.functions.numbers import READING_DECIMAL

TENTH_INCH_FUNCTION = "tenth_inch_to_hpa"
MMHG_FUNCTION = "mmhg_to_hpa"

_PLAIN = r"'^[+-]?([0-9]+(\\.[0-9]+)?|\\.[0-9]+)$'"
_TRIMMED = "btrim(CAST(reading AS STRING), '" + "".join(chr(c) for c in range(1, 0x21)) + "')"
_VALUE = f"try_cast({_TRIMMED} AS {READING_DECIMAL})"


def register_conversions(spark: SparkSession) -> None:
    """Register ``tenth_inch_to_hpa(reading)`` and ``mmhg_to_hpa(reading)`` for this session.

    Both take the reading as text (or a number) and return DOUBLE hPa at two decimals, null for
    'NaN' or anything that is not a plain decimal.  Tenths of an inch use x 3.386389 rounded half
    up; mmHg uses x 1.33322 with any remainder rounded away from zero.
    """
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {TENTH_INCH_FUNCTION}(reading STRING) RETURNS DOUBLE
        RETURN CASE WHEN {_TRIMMED} RLIKE {_PLAIN}
               THEN CAST(round({_VALUE} * 3.386389BD, 2) AS DOUBLE) END""")
    spark.sql(f"""
        CREATE OR REPLACE TEMPORARY FUNCTION {MMHG_FUNCTION}(reading STRING) RETURNS DOUBLE
        RETURN CASE WHEN {_TRIMMED} RLIKE {_PLAIN}
               THEN CAST(CASE WHEN {_VALUE} >= 0 THEN ceil({_VALUE} * 1.33322BD, 2)
                              ELSE floor({_VALUE} * 1.33322BD, 2) END AS DOUBLE) END""")
