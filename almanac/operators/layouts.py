"""Declarative fixed-width layouts.

A layout is data: an ordered list of fields, each a 0-based half-open character slice with a rule
that says how its trimmed text is parsed and validated, plus the minimum line length and the
first-line width gate a file must pass.  One decoder serves every layout.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field, replace

# Field rules.
INT = "int"  # date part: must be an integer
NUMBER = "number"  # reading: 'NaN' is null, blank or junk makes the line malformed
TEXT = "text"  # reading passed through: blank or 'NaN' is null, junk makes the line malformed
INCH = "inch"  # NUMBER in tenths of an inch of mercury, converted to hPa (half-up)
MMHG = "mmhg"  # NUMBER in mmHg, converted to hPa (away from zero)
NOTE = "note"  # free text: never malformed, blank is null

READING_RULES = (NUMBER, TEXT, INCH, MMHG)


@dataclass(frozen=True)
class Field:
    name: str
    start: int
    end: int | None  # None: the field runs to the end of the line
    rule: str

    @property
    def open_ended(self) -> bool:
        return self.end is None


@dataclass(frozen=True)
class Gate:
    """First-line width check: ``exact`` demands that width, ``min`` at least that width."""

    kind: str
    width: int


@dataclass(frozen=True)
class Layout:
    name: str
    kind: str  # 'temperature' or 'pressure'
    fields: tuple[Field, ...]
    min_length: int  # shorter lines are malformed
    gate: Gate | None = None
    era: str | None = None  # dataset label of the era the layout feeds
    description: str = field(default="", compare=False)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.fields]

    @property
    def reading_columns(self) -> list[str]:
        return [f.name for f in self.fields if f.rule in READING_RULES]


def _fields(*specs: tuple[str, int, int | None, str]) -> tuple[Field, ...]:
    return tuple(Field(*spec) for spec in specs)


# Daily temperature, 1756-1858: three readings a day, passed through.
T1 = Layout(
    "T1", "temperature",
    _fields(("year", 1, 5, INT), ("month", 7, 9, INT), ("day", 11, 13, INT),
            ("morning", 15, 21, TEXT), ("noon", 22, 27, TEXT), ("evening", 29, 34, TEXT)),
    min_length=34, gate=Gate("exact", 34), era="1756_1858",
    description="three readings a day, passed through",
)

# Daily temperature, 1859-1960: adds minimum and maximum.
T2 = Layout(
    "T2", "temperature",
    _fields(("year", 0, 4, INT), ("month", 5, 8, INT), ("day", 8, 11, INT),
            ("morning", 11, 17, NUMBER), ("noon", 17, 22, NUMBER), ("evening", 22, 29, NUMBER),
            ("tmin", 29, 34, NUMBER), ("tmax", 34, 40, NUMBER)),
    min_length=40, gate=Gate("exact", 40), era="1859_1960",
    description="readings plus minimum and maximum, two decimals",
)

# Daily temperature, 1961-2017: adds the estimated diurnal mean in an open-ended last field.
T3 = Layout(
    "T3", "temperature",
    T2.fields + _fields(("estimated_diurnal_mean", 40, None, NUMBER)),
    min_length=40, gate=Gate("min", 46), era="1961_TillDate",
    description="T2 plus the estimated diurnal mean, lines of 46 or 47 characters",
)

# Barometer 1756-1858: reading and instrument temperature three times a day, unit unknown.
P1 = Layout(
    "P1", "pressure",
    _fields(("year", 0, 4, INT), ("month", 4, 8, INT), ("day", 8, 11, INT),
            ("morning_baro_raw", 11, 18, TEXT), ("morning_baro_temp", 18, 25, TEXT),
            ("noon_baro_raw", 25, 32, TEXT), ("noon_baro_temp", 32, 39, TEXT),
            ("evening_baro_raw", 39, 46, TEXT), ("evening_baro_temp", 46, None, TEXT)),
    min_length=46, era="1756_1858",
    description="barometer and its temperature, unconverted",
)

# Barometer 1859-1861: barometer and air pressure in tenths of an inch, converted to hPa.
P2 = Layout(
    "P2", "pressure",
    _fields(("year", 0, 4, INT), ("month", 4, 8, INT), ("day", 8, 11, INT),
            ("morning_baro_hpa", 11, 19, INCH), ("morning_baro_temp", 19, 25, TEXT),
            ("morning_pressure_hpa", 25, 32, INCH),
            ("noon_baro_hpa", 32, 40, INCH), ("noon_baro_temp", 40, 46, TEXT),
            ("noon_pressure_hpa", 46, 53, INCH),
            ("evening_baro_hpa", 53, 61, INCH), ("evening_baro_temp", 61, 67, TEXT),
            ("evening_pressure_hpa", 67, 73, INCH)),
    min_length=73, era="1859_1861",
    description="tenths of an inch converted to hPa",
)

# Air pressure 1862-1937 in mmHg, converted to hPa; morning read from its own slice.
P3 = Layout(
    "P3", "pressure",
    _fields(("year", 0, 6, INT), ("month", 6, 10, INT), ("day", 10, 14, INT),
            ("morning_pressure_hpa", 14, 21, MMHG), ("noon_pressure_hpa", 21, 28, MMHG),
            ("evening_pressure_hpa", 28, 34, MMHG)),
    min_length=34, era="1862_1937",
    description="mmHg converted to hPa, rounded away from zero",
)

# The historical reading of P3 that took morning pressure from the noon slice.
P3_LEGACY = replace(
    P3,
    name="P3_LEGACY",
    fields=_fields(("year", 0, 6, INT), ("month", 6, 10, INT), ("day", 10, 14, INT),
                   ("morning_pressure_hpa", 21, 28, MMHG), ("noon_pressure_hpa", 21, 28, MMHG),
                   ("evening_pressure_hpa", 28, 34, MMHG)),
    description="P3 with morning copied from the noon slice",
)

# Air pressure 1938-1960 in hPa, passed through.
P4 = Layout(
    "P4", "pressure",
    _fields(("year", 0, 6, INT), ("month", 6, 10, INT), ("day", 10, 14, INT),
            ("morning_pressure_hpa", 14, 22, TEXT), ("noon_pressure_hpa", 22, 30, TEXT),
            ("evening_pressure_hpa", 30, 37, TEXT)),
    min_length=37, era="1938_1960",
    description="hPa passed through",
)

# Air pressure 1961-2017 in hPa, two decimals.
P5 = Layout(
    "P5", "pressure",
    _fields(("year", 0, 5, INT), ("month", 5, 8, INT), ("day", 8, 11, INT),
            ("morning_pressure_hpa", 11, 18, NUMBER), ("noon_pressure_hpa", 18, 25, NUMBER),
            ("evening_pressure_hpa", 25, 31, NUMBER)),
    min_length=31, era="1961_2017",
    description="hPa at two decimals; fields may touch",
)

LAYOUTS: dict[str, Layout] = {lay.name: lay for lay in (T1, T2, T3, P1, P2, P3, P4, P5)}
TEMPERATURE_LAYOUTS = (T1, T2, T3)
PRESSURE_LAYOUTS = (P1, P2, P3, P4, P5)

# Unified column orders: names merged in first-seen order over the layouts of each kind.
TEMPERATURE_COLUMNS = ["year", "month", "day", "morning", "noon", "evening", "tmin", "tmax",
                       "estimated_diurnal_mean"]
PRESSURE_COLUMNS = ["year", "month", "day",
                    "morning_baro_raw", "morning_baro_temp", "noon_baro_raw", "noon_baro_temp",
                    "evening_baro_raw", "evening_baro_temp",
                    "morning_baro_hpa", "morning_pressure_hpa", "noon_baro_hpa", "noon_pressure_hpa",
                    "evening_baro_hpa", "evening_pressure_hpa"]
DATE_COLUMNS = ["year", "month", "day"]


def merged_columns(layouts: Iterable[Layout]) -> list[str]:
    """The field names of all ``layouts`` in first-seen order."""
    return list(dict.fromkeys(name for lay in layouts for name in lay.columns))


def with_remark(lay: Layout, name: str = "remark") -> Layout:
    """``lay`` with a last field for whatever follows its readings."""
    return replace(lay, fields=(*lay.fields, Field(name, lay.fields[-1].end, None, NOTE)))


def layout(name: str) -> Layout:
    return LAYOUTS[name]


def typed_schema(columns: list[str]):
    """StructType of decoded columns: INT date parts, DOUBLE readings, all nullable."""
    from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

    return StructType([StructField(c, IntegerType() if c in DATE_COLUMNS else DoubleType(), True)
                       for c in columns])
