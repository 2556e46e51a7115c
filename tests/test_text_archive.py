"""Validating and decoding delivered text files end to end (file contents made up for the test)."""

import datetime
import os
import tempfile

from almanac.operators.ingest import Ingest, ingest_report
from almanac.sources.text_files import TextArchive

T2 = "1859  1  1  -2.5   1.0 -11.2 -12.0   1.5"
T3 = "1961  7 15  15.2  21.0  17.4  12.1  22.3  17.6"
P5 = "1961  1  1 1013.2  998.7 1001.0"


def _write(folder, name, lines, newline="\n"):
    path = os.path.join(folder, name)
    with open(path, "w", newline="") as fh:
        fh.write(newline.join(lines) + newline)
    return "file:" + path


def test_text_archive_gates_and_decodes(spark):
    root = tempfile.mkdtemp(prefix="almanac-text-archive-")
    temp, baro = os.path.join(root, "temp"), os.path.join(root, "baro")
    os.makedirs(temp)
    os.makedirs(baro)
    files = {
        _write(temp, "S_daily_temp_obs_1859_1859.txt", [T2] * 3, "\r\n"): ("T2", "loaded", 3, 0),
        _write(temp, "W_daily_temp_obs_1859_1859.txt", [T2 + " ", T2]): ("T2", "wrong_width", 2, 0),
        _write(temp, "B_daily_temp_obs_1961_1969.txt", [T3] * 2999 + [T3[:40]]): ("T3", "malformed", 3000, 1),
        _write(baro, "S_barometer_1961_1961.txt", [P5] * 5): ("P5", "loaded", 5, 0),
    }
    when = datetime.datetime(2018, 1, 1, tzinfo=datetime.timezone.utc)
    spark.createDataFrame([(p, lay, 1, "manual", when) for p, (lay, *_rest) in files.items()],
                          "path string, layout string, station_id bigint, series string, received_at timestamp") \
        .write.parquet(os.path.join(root, "file_manifest.parquet"))
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        archive = TextArchive(spark, root, temp, baro)
        got = {r["path"]: (r["layout"], r["status"], r["lines"], r["bad_lines"]) for r in ingest_report(archive).collect()}
        loaded = Ingest(archive, "temperature").loaded.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == files
    assert len(loaded) == 3 and all(r["tmax"] == 1.5 for r in loaded)
