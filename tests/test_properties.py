"""Properties: decoding undoes rendering, unions add up, aligning is idempotent, split files agree."""

from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from almanac.operators.decode import decode
from almanac.operators.layouts import P5, T2, TEMPERATURE_COLUMNS, typed_schema
from almanac.operators.unify import align, union_all

reading = st.decimals(min_value=Decimal("-99.9"), max_value=Decimal("999.9"), places=1)


def render(layout, values):
    """Right-align each value in its slice, filling gaps with spaces."""
    line = [" "] * layout.min_length
    for fld, value in zip(layout.fields, values):
        text = str(value).rjust(fld.end - fld.start)
        line[fld.start:fld.end] = list(text)
    return "".join(line)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(1756, 2017), st.integers(1, 12), st.integers(1, 31),
                          reading, reading, reading), min_size=1, max_size=20))
def test_p5_round_trip(spark, rows):
    lines = [(render(P5, r),) for r in rows]
    decoded = decode(spark.createDataFrame(lines, "value string"), P5).collect()
    assert [tuple(d[c] for c in P5.columns) for d in decoded] == [
        (y, m, d, float(a), float(b), float(c)) for y, m, d, a, b, c in rows]
    assert not any(d["malformed"] for d in decoded)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(1859, 1960), st.integers(1, 12), st.integers(1, 31)), min_size=1, max_size=10),
       st.integers(0, 5), st.integers(0, 5))
def test_union_counts_and_align_idempotent(spark, dates, extra_a, extra_b):
    t2 = spark.createDataFrame([(y, m, d, 1.0, 2.0, 3.0, 0.5, 4.0) for y, m, d in dates],
                               typed_schema(T2.columns))
    t1 = spark.createDataFrame([(1800, 1, 1, 1.0, 2.0, 3.0)] * extra_a, typed_schema(T2.columns[:6]))
    t3 = spark.createDataFrame([(1990, 1, 1, 1.0, 2.0, 3.0, 0.5, 4.0, 2.0)] * extra_b, typed_schema(TEMPERATURE_COLUMNS))
    unified = union_all([t1, t2, t3])
    assert unified.columns == TEMPERATURE_COLUMNS
    assert unified.count() == len(dates) + extra_a + extra_b
    target = typed_schema(TEMPERATURE_COLUMNS)
    once = align(t1, target)
    assert sorted(align(once, target).collect()) == sorted(once.collect())


def test_decode_does_not_depend_on_partitioning(spark):
    lines = [(render(T2, (1859 + i % 50, 1 + i % 12, 1 + i % 28, "1.5", "-2.0", "0.125", "-1.1", "3.3")),)
             for i in range(200)]
    df = spark.createDataFrame(lines, "value string")
    one = sorted(decode(df.coalesce(1), T2).collect())
    many = sorted(decode(df.repartition(7), T2).collect())
    assert one == many
