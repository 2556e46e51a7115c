"""The file manifest: one authoritative listing per path.

A path may be listed several times (exact duplicates, or re-listed later with other values).  The
authoritative listing is the latest one: greatest ``received_at``; among tied listings the smallest
layout code, then the smallest station and series, nulls last.  It is picked with one grouped
``min_by`` over a sort key, which aggregates partially on the map side, so even a path listed
millions of times costs one small partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_FAR_FUTURE = 2**62


def _latest_first_key() -> Column:
    received = F.coalesce(-F.unix_micros("received_at"), F.lit(_FAR_FUTURE))
    return F.struct(
        received.alias("received"),
        F.col("layout").isNull().alias("layout_null"),
        F.col("layout").alias("layout"),
        F.col("station_id").isNull().alias("station_null"),
        F.col("station_id").alias("station_id"),
        F.col("series").isNull().alias("series_null"),
        F.col("series").alias("series"),
    )


def _earliest_first_key() -> Column:
    received = F.coalesce(F.unix_micros("received_at"), F.lit(_FAR_FUTURE))
    return F.struct(
        received.alias("received"),
        F.col("layout").isNull().alias("layout_null"),
        F.col("layout").alias("layout"),
        F.col("station_id").isNull().alias("station_null"),
        F.col("station_id").alias("station_id"),
        F.col("series").isNull().alias("series_null"),
        F.col("series").alias("series"),
    )


def _pick(manifest: DataFrame, key: Column) -> DataFrame:
    listing = F.struct("layout", "station_id", "series", "received_at")
    return (
        manifest.groupBy("path")
        .agg(
            F.min_by(listing, key).alias("pick"),
            F.min("received_at").alias("first_received_at"),
            F.count(F.lit(1)).alias("listings"),
        )
        .select("path", "pick.layout", "pick.station_id", "pick.series", "pick.received_at",
                "first_received_at", "listings")
    )


def latest_listings(manifest: DataFrame) -> DataFrame:
    """One row per listed path: its latest listing's layout, station, series and time.

    Columns: path, layout, station_id, series, received_at, first_received_at, listings.
    """
    return _pick(manifest, _latest_first_key())


def first_listings(manifest: DataFrame) -> DataFrame:
    """One row per listed path, taken from its earliest listing (what an arrival-order ingest sees)."""
    return _pick(manifest, _earliest_first_key())


def layout_kind(layout: Column) -> Column:
    """'temperature' for T layouts, 'pressure' for P layouts, null otherwise."""
    return (
        F.when(layout.startswith("T"), F.lit("temperature"))
        .when(layout.startswith("P"), F.lit("pressure"))
    )
