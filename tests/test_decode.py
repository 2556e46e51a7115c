"""Decoding of lines whose layouts vary: same results as layout by layout, in code that the JVM compiles.

All lines here are made up for the tests.
"""

import re

import pytest
from pyspark.sql import functions as F

from almanac.operators.decode import decode, decode_mixed, decode_sound
from almanac.operators.layouts import INT, PRESSURE_LAYOUTS, T1, TEMPERATURE_LAYOUTS, merged_columns

# The JVM interprets longer methods instead of compiling them.
LONGEST_COMPILED = 8000
# Sound readings that can't be cast as they are: more than two decimals, or very large.
EXACT = ["1.005", "-1.005", ".125", "2.675", "-2.995", "1.0049", "29.9999", "9999999", "0.0049", "-.005"]
TEXTS = ["12", "-2.5", "-0.0", "+3", ".5", "NaN", "", "9.125", "7.", "1e2", "\t4.5", "-", "12 3", " 1", "1d", "99999", "2.675", "-.25"]


def lines_of(lay, reading="12"):
    """A line of numbers, and others that have each of the texts in each of the fields, at either end of it."""
    plain = [f"{12 if f.rule == INT else reading:>{(f.end or f.start + 6) - f.start}}" for f in lay.fields]
    gaps = [f.start - (0 if n == 0 else lay.fields[n - 1].end) for n, f in enumerate(lay.fields)]
    for k, fld in enumerate(lay.fields):
        width = (fld.end or fld.start + 6) - fld.start
        for text in TEXTS:
            for padded in (text.rjust(width), text.ljust(width)):
                parts = [*plain[:k], padded[:width], *plain[k + 1:]]
                yield "".join(" " * gap + part for gap, part in zip(gaps, parts))
    whole = "".join(" " * gap + part for gap, part in zip(gaps, plain))
    yield from (whole, whole + " x", whole[:-1], whole[:5], "", whole.replace(" ", "\t"))


@pytest.mark.parametrize("layouts", [TEMPERATURE_LAYOUTS, PRESSURE_LAYOUTS], ids=["temperature", "pressure"])
def test_mixed_layouts_decode_as_each_layout_alone(spark, layouts):
    for lay in layouts:
        if any(a.end is None or a.end > b.start for a, b in zip(lay.fields, lay.fields[1:])):
            continue
        lines = spark.createDataFrame([(lay.name, n, v) for n, v in enumerate([*lines_of(lay), *lines_of(lay, "-1.5"), *lines_of(lay, "2.75")])],
                                      "layout string, n int, value string")
        columns = ["n", *lay.columns, "malformed", "problem"]
        mixed = decode_mixed(lines, layouts, merged_columns(layouts), keep=["n"]).select(columns)
        alone = {r["n"]: r for r in decode(lines, lay, keep=["n"]).select(columns).collect()}
        for row in mixed.collect():
            assert repr(row[1:-2] if not row["malformed"] else ()) == repr(alone[row["n"]][1:-2] if not row["malformed"] else ())
            assert row[-2:] == alone[row["n"]][-2:]
        checked = decode_mixed(lines, layouts, [], keep=["n"], with_problem=False).collect()
        assert {r["n"]: r["malformed"] for r in checked} == {n: r["malformed"] for n, r in alone.items()}


@pytest.mark.parametrize("layouts", [TEMPERATURE_LAYOUTS, PRESSURE_LAYOUTS], ids=["temperature", "pressure"])
def test_sound_lines_decode_as_if_they_were_judged(spark, layouts):
    texts = [(lay.name, v) for lay in layouts for reading in ("12", "-1.5", "2.75", "-0.0", *EXACT) for v in lines_of(lay, reading)]
    lines = spark.createDataFrame([(n, *t) for n, t in enumerate(texts)], "n int, layout string, value string")
    columns = merged_columns(layouts)
    judged = {r["n"]: r for r in decode_mixed(lines, layouts, columns, keep=["n"]).where("NOT malformed").collect()}
    sound = decode_sound(lines.where(F.col("n").isin(list(judged))), layouts, columns, keep=["n"]).collect()
    assert len(sound) == len(judged) > 1000
    for row in sound:
        assert repr(row) == repr(judged[row["n"]]), texts[row["n"]]


@pytest.mark.parametrize("layouts", [TEMPERATURE_LAYOUTS, PRESSURE_LAYOUTS], ids=["temperature", "pressure"])
def test_generated_code_is_short_enough_to_be_compiled(spark, layouts, capsys):
    lines = spark.range(3).selectExpr("id AS n", f"'{layouts[0].name}' || left('', id) AS layout", "CAST(id AS STRING) AS value")
    for columns in ([], merged_columns(layouts)):
        decode_mixed(lines, layouts, columns, keep=["n"]).explain("codegen")
        sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
        assert sizes and max(sizes) < LONGEST_COMPILED
    decode_sound(lines, layouts, columns, keep=["n"]).explain("codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < LONGEST_COMPILED


def test_each_field_of_a_plain_line_is_cut_out_once(spark):
    lines = spark.createDataFrame([("T1", " 1846  3  21   -3.2  1.5   -0.4")], "layout string, value string")
    plan = decode_mixed(lines, [T1], T1.columns)._jdf.queryExecution().analyzed().toString()
    # Other lines have one expression for all their fields.
    assert plan.count("substr(") == len(T1.fields) + 1
