"""Schema unification: first-seen order, case-sensitive names, typed null padding, UNION ALL."""

from almanac.operators.unify import align, superset_schema, union_all


def test_superset_order_and_case(spark):
    a = spark.createDataFrame([(1, 2.0)], "year int, morning double")
    b = spark.createDataFrame([(1, 2.0, 3.0)], "year int, Morning double, tmin double")
    schema = superset_schema([a, b])
    assert [f.name for f in schema.fields] == ["year", "morning", "Morning", "tmin"]


def test_align_pads_with_typed_nulls_and_is_idempotent(spark):
    a = spark.createDataFrame([(1, 2.0)], "year int, morning double")
    b = spark.createDataFrame([(3, 4.0, 5.0)], "year int, morning double, tmin double")
    target = superset_schema([a, b])
    aligned = align(a, target)
    assert aligned.schema == target
    assert aligned.first()["tmin"] is None
    assert align(aligned, target).collect() == aligned.collect()


def test_union_keeps_duplicates(spark):
    a = spark.createDataFrame([(1, 2.0), (1, 2.0)], "year int, morning double")
    b = spark.createDataFrame([(1, 2.0, None)], "year int, morning double, tmin double")
    unified = union_all([a, b])
    assert unified.count() == 3
    assert unified.columns == ["year", "morning", "tmin"]
