"""Build small archives (manifest, line tables, stations) in a scratch folder for tests."""

from __future__ import annotations

import datetime
import tempfile

STATION = 40000000000


def write_archive(spark, files: dict[str, tuple[str, list[str]]], extra_listings=()) -> str:
    """files: path -> (layout, lines).  Every file is listed once; ``extra_listings`` adds rows."""
    folder = tempfile.mkdtemp(prefix="almanac-archive-")
    when = datetime.datetime(2018, 5, 1, tzinfo=datetime.timezone.utc)
    listings = [(p, lay, STATION, "manual", when) for p, (lay, _) in files.items()] + list(extra_listings)
    spark.createDataFrame(listings, "path string, layout string, station_id bigint, series string, received_at timestamp") \
        .write.parquet(f"{folder}/file_manifest.parquet")
    t_rows, p_rows = [], []
    for path, (lay, lines) in files.items():
        target = t_rows if lay.startswith("T") else p_rows
        target += [(path, i + 1, v) for i, v in enumerate(lines)]
    for name, rows in (("temperature_lines", t_rows), ("pressure_lines", p_rows)):
        spark.createDataFrame(rows, "path string, line_no bigint, value string").write.parquet(f"{folder}/{name}.parquet")
    spark.createDataFrame([(STATION, "QVA00000", "Test Station", "QVA", 60.0, 10.0, None, 1756, None)],
                          "station_id bigint, station_code string, name string, network string, latitude double, "
                          "longitude double, elevation_m double, opened_year int, closed_year int") \
        .write.parquet(f"{folder}/stations.parquet")
    return folder
