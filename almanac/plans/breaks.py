"""Months in which a station's temperatures shifted against those of all others, as after an unrecorded move."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almanac.plans.climate import station_anomalies
from almanac.plans.observations import daily_temperature
from almanac.sources.archive import open_archive

MIN_SEGMENT = 12
CRITICAL = 10.0


def split_points(values: Sequence[float], min_segment: int = MIN_SEGMENT, critical: float = CRITICAL) -> dict[int, float]:
    """Where a series shifts: the index of each segment's first value after the first segment, and its statistic.

    This is the standard normal homogeneity test.  A segment is standardised and split where its two parts' means
    stand out most, as long as the statistic exceeds ``critical``; then both parts are tested likewise.
    """
    series, found, open_segments = np.asarray(values, float), {}, [(0, len(values))]
    while open_segments:
        low, high = open_segments.pop()
        part, n = series[low:high], high - low
        if n < 2 * min_segment or part.std() < 1e-9:
            continue
        sums = np.cumsum((part - part.mean()) / part.std())
        k = np.arange(min_segment, n - min_segment + 1)
        statistic = sums[k - 1] ** 2 / k + (sums[-1] - sums[k - 1]) ** 2 / (n - k)
        best = int(statistic.argmax())
        if statistic[best] > critical:
            middle = low + int(k[best])
            found[middle] = float(statistic[best])
            open_segments += [(low, middle), (middle, high)]
    return dict(sorted(found.items()))


def _station_shifts(months: pd.DataFrame) -> pd.DataFrame:
    months = months.sort_values(["year", "month"], ignore_index=True)
    found = split_points(months["difference"])
    edges = [0, *found, len(months)]
    means = [months["difference"][a:b].mean() for a, b in zip(edges, edges[1:])]
    return months.loc[list(found), ["station_id", "year", "month"]].assign(statistic=list(found.values()), shift=np.diff(means))


def station_shifts(anomalies: DataFrame) -> DataFrame:
    """Per shift of a station: year and month of the first value after it, its statistic, and by how much.

    ``anomalies`` has station_id, year, month and anomaly, once each.  Each is compared with the mean of all other
    stations in the same month.  Splitting a series again and again has no counterpart among Spark's functions, so
    one task takes a station's months: 3,144 at most from 1756 to 2017, however many rows the station has.
    """
    month = Window.partitionBy("year", "month")
    others = (F.sum("anomaly").over(month) - F.col("anomaly")) / F.nullif(F.count("*").over(month) - 1, F.lit(0))
    compared = anomalies.select("station_id", "year", "month", (F.col("anomaly") - others).alias("difference")).dropna()
    return compared.groupBy("station_id").applyInPandas(
        _station_shifts, "station_id bigint, year int, month int, statistic double, shift double")


def undocumented_station_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shifts of every registered station's temperatures against all other stations."""
    archive = open_archive(spark, tables_dir)
    anomalies = station_anomalies(daily_temperature(archive))
    return station_shifts(anomalies.join(archive.stations.select("station_id"), "station_id", "left_semi"))
