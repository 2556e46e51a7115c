"""Plan checks: decoding stays in the JVM and a plain decode needs no shuffle; filters reach the scan."""

from almanac.operators.decode import decode
from almanac.operators.ingest import Ingest
from almanac.operators.layouts import T2
from almanac.sources.archive import open_archive
from tests.conftest import data_dir


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_decode_is_narrow_and_jvm_only(spark):
    lines = spark.read.parquet(f"{data_dir('sf0.001')}/temperature_lines.parquet")
    text = plan(decode(lines, T2))
    assert "Exchange" not in text
    assert "Python" not in text and "ArrowEval" not in text


def test_scanning_lines_moves_nothing(spark):
    from almanac.plans.files import text_scan

    assert "Exchange" not in plan(text_scan(spark, data_dir("sf0.001")))


def test_lines_can_be_spread_before_decoding(spark):
    from almanac.operators.ingest import SPREAD_LINES

    archive = open_archive(spark, data_dir("sf0.001"))
    rows = Ingest(archive, "temperature").loaded.count()
    spark.conf.set(SPREAD_LINES, "true")
    try:
        spread = Ingest(archive, "temperature").loaded
        assert "REPARTITION_BY_COL" in plan(spread) and spread.count() == rows
    finally:
        spark.conf.unset(SPREAD_LINES)


def test_ingest_has_no_python(spark):
    text = plan(Ingest(open_archive(spark, data_dir("sf0.001")), "pressure").loaded)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_scan_reads_only_needed_columns(spark):
    archive = open_archive(spark, data_dir("sf0.001"))
    text = plan(archive.manifest.where("layout = 'T2'").select("path"))
    assert "PushedFilters: [IsNotNull(layout), EqualTo(layout,T2)]" in text
    assert "ReadSchema: struct<path:string,layout:string>" in text


def test_filters_on_decoded_columns_do_not_repeat_the_decode(spark):
    from pyspark.sql import functions as F

    from almanac.operators.layouts import TEMPERATURE_LAYOUTS
    from almanac.plans.observations import station_observations

    archive = open_archive(spark, data_dir("sf0.001"))
    df = station_observations(archive).where(F.col("row_mean").isNotNull() & (F.col("tmax") > 0))
    # The file report has one pattern of plain lines per layout.  It and the decode of loaded lines have one check for
    # integers and one for decimals, for the fields of lines that can't be cast as they are.
    assert plan(df).count("RLIKE") == len(TEMPERATURE_LAYOUTS) + 2 * 2


def test_session_helper_keeps_existing_settings(spark):
    from almanac.session import build_session, recommended_conf

    assert recommended_conf(64)["spark.sql.shuffle.partitions"] == "64"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    same = build_session()
    assert same.conf.get("spark.sql.shuffle.partitions") == before
    assert same.conf.get("spark.sql.adaptive.enabled") == "true"
