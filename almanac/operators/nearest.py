"""The nearest neighbours of places on a sphere, without comparing all pairs.

Places are points on the unit sphere.  They lie in nested grids of cubes, each half as wide as the one before.  A
point picks the finest grid whose cube around it holds more than ``k`` points.  Its ``k`` nearest are then no farther
than that cube's diagonal, less than two cubes' widths, so the cubes up to two steps away hold them all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Grids from one cube around the whole sphere down to cubes of about 200 m.
LEVELS = 17
_AXES = ("x", "y", "z")


def central_angle(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """The great-circle distance of two places in radians, from degrees; exactly zero for the same place."""
    half = (F.pow(F.sin((F.radians(lat_b) - F.radians(lat_a)) / 2), 2)
            + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * F.pow(F.sin((F.radians(lon_b) - F.radians(lon_a)) / 2), 2))
    return 2 * F.asin(F.least(F.sqrt(half), F.lit(1.0)))


def nearest_places(places: DataFrame, k: int, place_id: str = "station_id", latitude: str = "latitude",
                   longitude: str = "longitude") -> DataFrame:
    """For each place its ``k`` nearest others: place_id, neighbour_id, distance (radians).

    Ties are broken by the smaller id.  All others are returned where there are fewer than ``k``.  Places without a
    position have no neighbours and are none.
    """
    lat, lon = F.radians(latitude), F.radians(longitude)
    points = places.select(F.col(place_id).alias("id"), F.col(latitude).alias("lat"), F.col(longitude).alias("lon"),
                           (F.cos(lat) * F.cos(lon)).alias("x"), (F.cos(lat) * F.sin(lon)).alias("y"), F.sin(lat).alias("z"))
    points = points.where("x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL")
    # At level n a cube is 2 / 2^n wide; the sphere fits into the one cube of level 0.
    cubes = [F.least(F.floor((F.col(axis) + 1) / 2 * F.pow(F.lit(2.0), F.col("level"))),
                     F.pow(F.lit(2.0), F.col("level")).cast("bigint") - 1).alias(f"c{axis}") for axis in _AXES]
    placed = points.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1)))).select("*", *cubes)
    cube = ["level", "cx", "cy", "cz"]
    filled = placed.groupBy(cube).agg(F.count(F.lit(1)).alias("points")).where((F.col("points") > k) | (F.col("level") == 0))
    own = placed.join(filled, cube).groupBy("id", "lat", "lon").agg(F.max(F.struct(*cube)).alias("cube")).select("id", "lat", "lon", "cube.*")
    around = F.sequence(F.lit(-2), F.lit(2))
    seen = own
    for axis in _AXES:
        seen = seen.withColumn(f"d{axis}", F.explode(around)).withColumn(f"c{axis}", F.col(f"c{axis}") + F.col(f"d{axis}")).drop(f"d{axis}")
    others = placed.select(*cube, F.col("id").alias("neighbour_id"), F.col("lat").alias("other_lat"), F.col("lon").alias("other_lon"))
    pairs = seen.join(others, cube).where("id <> neighbour_id").select(
        F.col("id").alias(place_id), "neighbour_id",
        central_angle(F.col("lat"), F.col("lon"), F.col("other_lat"), F.col("other_lon")).alias("distance"))
    order = Window.partitionBy(place_id).orderBy("distance", "neighbour_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).drop("rank")
