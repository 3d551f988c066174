"""Great-circle distance and a grid-cell spatial join.

A plain equi join on market pairs every point with every site of its market, which grows with the square
of a market's size. Instead each site is copied into the grid cells its search radius can reach, and each
point looks only in its own cell, so the join key is (market, cell) and the candidate pairs stay local.
The result is exact: the distance test is still applied to every candidate pair.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6371008.8
METERS_PER_MILE = 1609.344
# Shortest length of one degree of latitude, in miles (polar value, so the cell ranges never fall short).
MILES_PER_LAT_DEGREE = 68.70


def valid_coordinates(lat: Column, lon: Column) -> Column:
    return lat.isNotNull() & lon.isNotNull() & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)


def haversine_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Great-circle distance in miles on a sphere of radius 6,371,008.8 m."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    c = 2 * F.asin(F.least(F.lit(1.0), F.sqrt(a)))
    return c * F.lit(EARTH_RADIUS_M / METERS_PER_MILE)


def _lat_cell(lat: Column, cell_deg: float) -> Column:
    return F.floor((lat + 90.0) / cell_deg).cast("int")


def _lon_cell(lon: Column, cell_deg: float) -> Column:
    n = int(math.ceil(360.0 / cell_deg))
    return F.pmod(F.floor((lon + 180.0) / cell_deg).cast("int"), F.lit(n))


def point_cells(points: DataFrame, lat: str, lon: str, cell_deg: float) -> DataFrame:
    """Give every point its single grid cell."""
    return points.withColumns({"_cy": _lat_cell(F.col(lat), cell_deg), "_cx": _lon_cell(F.col(lon), cell_deg)})


def reach_cells(sites: DataFrame, lat: str, lon: str, radius_miles: Column, cell_deg: float) -> DataFrame:
    """Copy every site into each grid cell that a circle of ``radius_miles`` around it can touch."""
    n_lon = int(math.ceil(360.0 / cell_deg))
    dlat = radius_miles / MILES_PER_LAT_DEGREE
    lat_hi = F.least(F.lit(90.0), F.col(lat) + dlat)
    lat_lo = F.greatest(F.lit(-90.0), F.col(lat) - dlat)
    worst = F.greatest(F.abs(lat_hi), F.abs(lat_lo))
    cos_worst = F.cos(F.radians(worst))
    # Near a pole (or for a huge radius) every longitude is reachable.
    dlon = F.when(cos_worst < 1e-6, F.lit(360.0)).otherwise(dlat / cos_worst)
    full_circle = dlon * 2 >= 360.0 - cell_deg
    lon_from = F.when(full_circle, F.lit(0)).otherwise(F.floor((F.col(lon) - dlon + 180.0) / cell_deg).cast("int"))
    lon_to = F.when(full_circle, F.lit(n_lon - 1)).otherwise(F.floor((F.col(lon) + dlon + 180.0) / cell_deg).cast("int"))
    with_ranges = sites.withColumns({
        "_cy": F.explode(F.sequence(_lat_cell(lat_lo, cell_deg), _lat_cell(lat_hi, cell_deg))),
    })
    return with_ranges.withColumn("_cx", F.explode(F.array_distinct(
        F.transform(F.sequence(lon_from, lon_to), lambda c: F.pmod(c, F.lit(n_lon)))
    )))


def pairs_within(
    points: DataFrame,
    sites: DataFrame,
    keys: list[str],
    radius_miles: Column,
    cell_deg: float,
    point_lat: str = "p_lat",
    point_lon: str = "p_lon",
    site_lat: str = "s_lat",
    site_lon: str = "s_lon",
) -> DataFrame:
    """All (point, site) pairs sharing ``keys`` whose distance is at most the site's radius.

    ``radius_miles`` is evaluated on ``sites`` (a literal or a site column). Adds ``miles``. Cells are widened until a
    whole number of them goes round the globe, so that neighbours across longitude 180 meet.
    """
    cell_deg = 360.0 / max(1, math.floor(360.0 / cell_deg))
    p = point_cells(points, point_lat, point_lon, cell_deg)
    s = reach_cells(sites.withColumn("_radius", radius_miles), site_lat, site_lon, F.col("_radius"), cell_deg)
    joined = p.join(s, keys + ["_cy", "_cx"])
    miles = haversine_miles(F.col(point_lat), F.col(point_lon), F.col(site_lat), F.col(site_lon))
    return joined.withColumn("miles", miles).filter(F.col("miles") <= F.col("_radius")).drop("_cy", "_cx")
