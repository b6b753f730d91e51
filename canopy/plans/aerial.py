"""Aerial photos checked against the contracts they are filed under.

A photo taken over one plantation and filed in the folder of another shows as a
nearest contract that differs from the filed one, with both distances.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.text import norm_code, strip
from canopy.operators.latest import with_code
from canopy.operators.nearest import great_circle_km, nearest_places, on_globe
from canopy.sources.tables import read_table


def tagged_degrees(axis: str, positive: str, negative: str) -> Column:
    """Signed degrees from the tags of one axis; null if a part or the reference is missing or unusable."""
    def part(i: int) -> Column:
        below = F.get(f"{axis}_den", F.lit(i))
        return F.when(below != 0, F.get(f"{axis}_num", F.lit(i)) / below)

    side = F.upper(strip(f"{axis}_ref"))
    return (part(0) + part(1) / 60 + part(2) / 3600) * F.when(side == positive, 1).when(side == negative, -1)


def contract_places(contract_loads: DataFrame) -> DataFrame:
    """Code and position of every contract whose newest load has a usable one.

    Of different rows loaded at the same moment, the northernmost counts, then the easternmost.
    """
    newest = with_code(contract_loads).where("contract_code is not null").groupBy(F.col("contract_code").alias("code")).agg(
        F.max(F.struct("loaded_at", "latitude", "longitude")).alias("load"))
    return newest.select("code", "load.latitude", "load.longitude").where(on_globe(F.col("latitude"), F.col("longitude")))


def photo_contracts(photo_tags: DataFrame, contract_loads: DataFrame) -> DataFrame:
    """Every JPG photo with a position, the contract nearest to it and the distance to the one it is filed under.

    The folder that holds the file names the filed contract. ``nearest_code`` is null
    if no contract has a position, ``filed_km`` if the filed one has none.
    """
    photos = photo_tags.where(F.lower("path").endswith(".jpg")).select(
        "path", tagged_degrees("lat", "N", "S").alias("latitude"), tagged_degrees("lon", "E", "W").alias("longitude"),
        norm_code(F.regexp_extract("path", "([^/]*)/[^/]*$", 1)).alias("filed_code"))
    photos = photos.where(on_globe(F.col("latitude"), F.col("longitude")))
    places = contract_places(contract_loads)
    filed = places.select(F.col("code").alias("filed_code"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))
    km = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
    return (photos.join(nearest_places(photos, places, "path"), "path", "left").join(filed, "filed_code", "left")
            .select("path", "latitude", "longitude", "nearest_code", "nearest_km", "filed_code", km.alias("filed_km")))


def photo_contracts_job(spark: SparkSession, folder: str) -> DataFrame:
    """All photos whose tags are listed in a data folder, against its contracts."""
    return photo_contracts(read_table(spark, folder, "photo_tags"), read_table(spark, folder, "contract_loads"))
