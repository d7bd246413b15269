"""Stations near each other, found through the cells of a grid."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EARTH_KM = 6371.0


def neighbours(stations: DataFrame, within_km: float) -> DataFrame:
    """(loc_id, neighbour, km) of all pairs of different stations at most so far apart, in both directions.

    ``stations`` has loc_id, latitude_dd and longitude_dd; without a coordinate a station has
    no neighbours.  Places are points in space, whose straight distance is never more than
    that along the surface; so cells as wide as the distance hold all neighbours of a station in
    its own cell and those that touch it, near the poles and the date line too.
    """
    lat, lon = F.radians("latitude_dd"), F.radians("longitude_dd")
    axes = {"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)}
    points = stations.where("latitude_dd is not null and longitude_dd is not null").select(
        "loc_id", *[(EARTH_KM * at).alias(axis) for axis, at in axes.items()])
    cells = {axis: F.floor(F.col(axis) / within_km) for axis in axes}
    own = points.withColumnsRenamed({"loc_id": "neighbour", **{a: f"{a}2" for a in axes}}).withColumns(
        {f"cell_{a}": F.floor(F.col(f"{a}2") / within_km) for a in axes})
    around = points
    for axis, cell in cells.items():
        around = around.withColumn(f"cell_{axis}", F.explode(F.sequence(cell - 1, cell + 1)))
    straight = F.sqrt(sum((F.col(a) - F.col(f"{a}2")) ** 2 for a in axes))
    km = 2 * EARTH_KM * F.asin(F.least(straight / (2 * EARTH_KM), F.lit(1.0)))
    return (around.join(own, [f"cell_{a}" for a in axes]).where("loc_id != neighbour")
            .select("loc_id", "neighbour", km.alias("km")).where(F.col("km") <= within_km))
