"""Nearest stations against comparing all pairs, and the neighbour check on hand-worked days."""

from __future__ import annotations

import datetime
import math
import random

import pytest

from almanac.operators.nearest import nearest_places
from almanac.plans.neighbours import expected_from_neighbours


def _distance(a, b):
    half = (math.sin((math.radians(b[0]) - math.radians(a[0])) / 2) ** 2
            + math.cos(math.radians(a[0])) * math.cos(math.radians(b[0])) * math.sin((math.radians(b[1]) - math.radians(a[1])) / 2) ** 2)
    return 2 * math.asin(min(1, math.sqrt(half)))


def _places():
    """Places all over the globe, a crowded town, both poles, the date line and repeated positions."""
    rng = random.Random(11)
    found = [(math.degrees(math.asin(rng.uniform(-1, 1))), rng.uniform(-180, 180)) for _ in range(120)]
    found += [(59.3 + rng.uniform(0, 0.01), 18.0 + rng.uniform(0, 0.01)) for _ in range(60)]
    found += [(90.0, 0.0), (-90.0, 10.0), (0.0, 180.0), (0.0, -180.0), (0.1, 179.9), (59.3, 18.0), (59.3, 18.0), (59.3, 18.0)]
    return dict(enumerate(found, 100))


@pytest.mark.parametrize("k", [1, 10, 500])
def test_nearest_places_equal_all_pairs(spark, k):
    places = _places()
    rows = [(i, lat, lon) for i, (lat, lon) in places.items()] + [(1, None, 5.0)]
    found = {}
    for row in nearest_places(spark.createDataFrame(rows, "station_id bigint, latitude double, longitude double"), k).collect():
        found.setdefault(row.station_id, []).append((row.distance, row.neighbour_id))
    assert found.keys() == places.keys()
    for i, place in places.items():
        distances = {j: _distance(place, other) for j, other in places.items() if j != i}
        want, got = sorted(distances.values())[:k], sorted(found[i])
        assert len(got) == len(want) and len({j for _, j in got}) == len(got)
        # The last digits of a sine may differ between the two sides.
        assert [d for d, _ in got] == pytest.approx(want, abs=1e-9)
        assert [distances[j] for _, j in got] == pytest.approx(want, abs=1e-9)


def test_ties_go_to_the_smaller_id(spark):
    rows = [(i, 59.3, 18.0) for i in range(40, 10, -1)] + [(5, -59.3, 18.0)]
    found = nearest_places(spark.createDataFrame(rows, "station_id bigint, latitude double, longitude double"), 3)
    assert {r.neighbour_id for r in found.where("station_id > 13").collect()} == {11, 12, 13}


def test_neighbours_make_up_for_their_usual_difference(spark):
    start = datetime.date(1961, 1, 1)
    days = []
    for n in range(4):
        day = start + datetime.timedelta(n)
        days += [(1, day, 10.0 + n), (2, day, 12.0 + n)]  # station 2 is always two degrees warmer
        if n < 2:
            days.append((3, day, 0.0))  # too few common days
    days[-2] = (1, days[-2][1], 17.0)  # the last day of station 1 is four degrees off
    df = spark.createDataFrame(days, "station_id bigint, date date, daily_mean double")
    pairs = spark.createDataFrame([(1, 2), (1, 3), (3, 1)], "station_id bigint, neighbour_id bigint")
    rows = expected_from_neighbours(df, pairs, min_days=3).orderBy("date").collect()
    # The usual difference is (-2 - 2 - 2 + 2) / 4 = -1.
    assert [(r.station_id, r.neighbours, r.daily_mean, r.expected, r.residual) for r in rows] == [
        (1, 1, 10.0, 11.0, -1.0), (1, 1, 11.0, 12.0, -1.0), (1, 1, 12.0, 13.0, -1.0), (1, 1, 17.0, 14.0, 3.0)]
