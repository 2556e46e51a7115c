"""Sinks: append doubles rows, overwrite replaces, requested file counts are honoured, reruns are idempotent."""

from pyspark.sql import functions as F

from almanac.plans import datasets, temperature
from almanac.plans.datasets import PublishStopped, TemperatureOutputs, publish_temperature
from almanac.sources.archive import open_archive
from almanac.sources.storage import AVRO, data_files, fresh_dir, read_dataset, write_dataset
from tests.conftest import data_dir


def test_append_and_overwrite(spark):
    df = spark.range(10).withColumn("x", F.col("id") * 2)
    target = fresh_dir(spark, "sink-test")
    write_dataset(df, target, AVRO)
    write_dataset(df, target, AVRO, mode="append")
    assert read_dataset(spark, target, AVRO).count() == 20
    write_dataset(df, target, AVRO, mode="overwrite")
    assert read_dataset(spark, target, AVRO).count() == 10


def test_append_does_not_read_the_lines_again(spark, monkeypatch):
    read = []

    def write(df, *args, **options):
        read.extend(df.inputFiles())
        write_dataset(df, *args, **options)

    monkeypatch.setattr(datasets, "write_dataset", write)
    datasets.avro_append(spark, data_dir("sf0.001"))
    assert read and not [path for path in read if "temperature_lines" in path]


def test_file_counts(spark):
    df = spark.range(1000).repartition(6)
    a, b = fresh_dir(spark, "coalesce"), fresh_dir(spark, "repartition")
    write_dataset(df, a, "parquet", files=2)
    write_dataset(df, b, "parquet", files=3, shuffle=True)
    assert data_files(spark, a) <= 2
    assert data_files(spark, b) == 3


def test_rerun_after_stop_equals_clean_run(spark):
    tables = data_dir("sf0.001")
    archive = open_archive(spark, tables)
    outputs = TemperatureOutputs(fresh_dir(spark, "rerun"))
    try:
        publish_temperature(archive, outputs, stop_after=2)
    except PublishStopped:
        pass
    publish_temperature(archive, outputs)
    publish_temperature(archive, outputs)
    rerun = temperature.published_rows(spark, outputs)
    clean = temperature.temperature_publish(spark, tables)
    assert sorted(rerun.collect()) == sorted(clean.collect())
