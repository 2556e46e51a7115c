"""Micro-batch ingest is idempotent per batch id and never takes a path twice (rows made up for the test)."""

import datetime

from almanac.operators.ingest import Ingest
from almanac.operators.layouts import TEMPERATURE_COLUMNS
from almanac.sources.archive import open_archive
from almanac.sources.storage import fresh_dir
from almanac.streaming.ingest import StreamOutputs, ingested_temperature, process_listings
from tests.archive_builder import STATION, write_archive

T2 = "1859  1  1  -2.5   1.0 -11.2 -12.0   1.5"
UTC = datetime.timezone.utc


def listing(spark, rows):
    return spark.createDataFrame(rows, "path string, layout string, station_id bigint, series string, received_at timestamp")


def test_replay_and_relisting(spark):
    files = {"s/a_1859_1859.txt": ("T2", [T2, T2]), "s/b_1859_1859.txt": ("T2", [T2]),
             "s/c_1859_1859.txt": ("T2", [T2, T2, T2])}
    archive = open_archive(spark, write_archive(spark, files))
    outputs = StreamOutputs(fresh_dir(spark, "stream-test"))
    t1, t2 = datetime.datetime(2018, 1, 1, tzinfo=UTC), datetime.datetime(2019, 1, 1, tzinfo=UTC)
    first = listing(spark, [("s/a_1859_1859.txt", "T2", STATION, "manual", t1),
                            ("s/b_1859_1859.txt", "P5", STATION, "manual", t1)])
    process_listings(archive, outputs, "temperature", first, 0)
    process_listings(archive, outputs, "temperature", first, 0)  # replay after a stop
    assert ingested_temperature(spark, outputs).count() == 2
    second = listing(spark, [("s/a_1859_1859.txt", "T2", STATION, "manual", t2),   # re-listed: ignored
                             ("s/b_1859_1859.txt", "T2", STATION, "manual", t2),   # first listed as P5: ignored
                             ("s/c_1859_1859.txt", "T2", STATION, "manual", t2)])
    process_listings(archive, outputs, "temperature", second, 1)
    rows = ingested_temperature(spark, outputs)
    assert rows.columns == ["path", "line_no", "first_received_at", *TEMPERATURE_COLUMNS]
    assert sorted((r["path"], r["line_no"]) for r in rows.collect()) == [
        ("s/a_1859_1859.txt", 1), ("s/a_1859_1859.txt", 2),
        ("s/c_1859_1859.txt", 1), ("s/c_1859_1859.txt", 2), ("s/c_1859_1859.txt", 3)]


def test_a_batch_reads_only_its_range_of_paths(spark):
    archive = open_archive(spark, write_archive(spark, {f"s/{c}_1859_1859.txt": ("T2", [T2]) for c in "abc"}))
    ingest = Ingest(archive, "temperature", path_range=("s/b", "s/bz"))
    assert [r["path"] for r in ingest.lines.collect()] == ["s/b_1859_1859.txt"]
    plan = ingest.lines._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(path,s/b)" in plan and "LessThanOrEqual(path,s/bz)" in plan
