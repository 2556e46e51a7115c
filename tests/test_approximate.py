"""Approximate jobs stay within their stated error against exact answers computed here."""

import math

from pyspark.sql import functions as F

from almanac.plans import climate
from almanac.plans.observations import station_observations
from almanac.sources.archive import open_archive
from tests.conftest import data_dir


def test_approx_distinct_days_within_five_percent(spark):
    tables = data_dir("sf0.01")
    approx = {r[0]: r[1] for r in climate.approx_distinct_days(spark, tables).collect()}
    exact = {r[0]: r[1] for r in station_observations(open_archive(spark, tables))
             .groupBy("station_id").agg(F.count_distinct("date")).collect()}
    assert approx.keys() == exact.keys()
    for station, n in exact.items():
        assert approx[station] >= 1 and abs(approx[station] - n) <= 0.05 * n


def test_approx_percentiles_within_rank_error(spark):
    tables = data_dir("sf0.01")
    got = climate.approx_monthly_percentiles(spark, tables).collect()
    obs = station_observations(open_archive(spark, tables)).where(F.col("noon").isNotNull())
    values = {}
    for r in obs.select("station_id", "month", "noon").collect():
        values.setdefault((r[0], r[1]), []).append(r[2])
    assert len(got) == len(values)
    for row in got:
        group = sorted(values[(row["station_id"], row["month"])])
        n = len(group)
        assert row["n"] == n
        for q, v in ((0.1, row["p10"]), (0.5, row["p50"]), (0.9, row["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(group) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1
