"""Nearest place on the globe for every point, exact at any distance and without comparing all pairs.

Points and places are laid into nested cubes over the unit sphere, where straight
distances order places as great-circle distances do, with no seam at the date line
or the poles. The search goes from coarse cubes to fine ones: every cube of points
keeps only the cubes that may hold the nearest place of one of its points. So a
cube meets a few neighbours at each level, however many points lie in it and
however far away the nearest place is.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from canopy.session import checkpointed

EARTH_RADIUS_KM = 6371.0
LEVELS = 6              # each splits an edge in four; the finest cubes are 3 km wide
AXES = ("x", "y", "z")
ROUNDING = 1e-9         # slack for rounding, about 6 mm


def on_globe(latitude: Column, longitude: Column) -> Column:
    """True for a position in degrees; false for null, NaN and degrees out of range."""
    return F.coalesce(latitude.between(-90, 90) & longitude.between(-180, 180), F.lit(False))


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Kilometres between two positions in degrees, on a sphere."""
    def half_sine(a: Column, b: Column) -> Column:
        return F.pow(F.sin(F.radians(b - a) / 2), 2)

    h = half_sine(lat1, lat2) + F.cos(F.radians(lat1)) * F.cos(F.radians(lat2)) * half_sine(lon1, lon2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.when(h > 1, 1.0).otherwise(h)))


def _cube(index: tuple[Column, ...], level: int) -> Column:
    """Number of the cube at ``level`` that holds a finest cube."""
    x, y, z = (F.shiftright(i, 2 * (LEVELS - level)) for i in index)
    return (x * 4 ** level + y) * 4 ** level + z


def _centre(cube: Column, level: int) -> tuple[Column, ...]:
    side = 4 ** level
    parts = F.floor(cube / side ** 2), F.floor(cube / side) % side, cube % side
    return tuple((p + 0.5) * (2 / side) - 1 for p in parts)


def _apart(a: tuple[Column, ...], b: tuple[Column, ...]) -> Column:
    return F.sqrt(sum((F.pow(p - q, 2) for p, q in zip(a, b, strict=True)), F.lit(0.0)))


def _placed(df: DataFrame) -> DataFrame:
    """Rows with their point on the unit sphere and, as ``cube``, the finest cube around it."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    df = df.withColumns({"x": F.cos(lat) * F.cos(lon), "y": F.cos(lat) * F.sin(lon), "z": F.sin(lat)})
    side = 4 ** LEVELS
    index = tuple(F.greatest(F.lit(0), F.least(F.lit(side - 1), F.floor((F.col(a) + 1) * (side / 2)))).cast("long") for a in AXES)
    return df.withColumn("cube", _cube(index, LEVELS))


def _level(cubes: DataFrame, name: str, level: int) -> DataFrame:
    """Occupied cubes of a level, each with the cube around it one level up."""
    side = 4 ** LEVELS
    index = F.floor(F.col("cube") / side ** 2), F.floor(F.col("cube") / side) % side, F.col("cube") % side
    return cubes.select(_cube(index, max(level - 1, 0)).alias(f"{name}_outer"), _cube(index, level).alias(name)).distinct()


def _closest(pairs: DataFrame, distance: Column, slack: float) -> DataFrame:
    """Of every cube of points, the pairs that rounding and the size of the cubes leave in question."""
    least = F.min("apart").over(Window.partitionBy("near"))
    return pairs.withColumn("apart", distance).withColumn("least", least).where(F.col("apart") <= F.col("least") + slack + ROUNDING)


def nearest_places(points: DataFrame, places: DataFrame, key: str) -> DataFrame:
    """The nearest place of every point: ``key``, ``nearest_code``, ``nearest_km``.

    ``points`` holds a unique ``key`` and ``places`` a ``code``, both with ``latitude``
    and ``longitude`` in degrees on the globe. Of equally near places the smallest
    code wins. Without any place the result is empty.
    """
    points = _placed(points.select(key, "latitude", "longitude"))
    places = checkpointed(_placed(places.groupBy("latitude", "longitude").agg(F.min("code").alias("code"))))
    cubes, far_cubes = checkpointed(points.select("cube").distinct()), places.select("cube").distinct()
    pairs = _level(cubes, "near", 0).join(_level(far_cubes, "far", 0).withColumnRenamed("far_outer", "near_outer"), "near_outer").select("near", "far")
    for level in range(1, LEVELS + 1):
        inner = (pairs.withColumnsRenamed({"near": "near_outer", "far": "far_outer"})
                 .join(_level(cubes, "near", level), "near_outer").join(_level(far_cubes, "far", level), "far_outer"))
        width = math.sqrt(3) * 2 / 4 ** level       # from corner to corner
        pairs = _closest(inner, _apart(_centre(F.col("near"), level), _centre(F.col("far"), level)), 2 * width).select("near", "far")
    width = math.sqrt(3) * 2 / 4 ** LEVELS
    found = pairs.join(places.withColumnRenamed("cube", "far"), "far")
    found = _closest(found, _apart(_centre(F.col("near"), LEVELS), tuple(map(F.col, AXES))), width)
    found = found.select(F.col("near").alias("cube"), "code", F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    km = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
    best = points.join(found, "cube").groupBy(key).agg(F.min(F.struct(km.alias("km"), "code")).alias("best"))
    return best.select(key, F.col("best.code").alias("nearest_code"), F.col("best.km").alias("nearest_km"))
