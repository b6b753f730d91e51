"""GPS positions of field photos, projected to planar (UTM) coordinates.

Photos are read with the ``binaryFile`` source, so each task decodes the
files of its own partition: the only per-file Python is a small reader of the
EXIF GPS block (``mapInPandas``, Arrow batches). Files without a GPS block are
skipped. The projection to UTM is plain column arithmetic on the JVM.
"""

from __future__ import annotations

import struct

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from canopy.functions.geo import transverse_mercator
from canopy.sources.tables import read_table

GPS_SCHEMA = "file string, lat double, lon double, alt double"

# WGS84 ellipsoid and UTM constants: semi-major axis (m), flattening, scale on
# the central meridian, false easting (m) and false northing south (m).
WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM_FALSE_NORTHING_SOUTH = 10000000.0

# EXIF tags: the GPS block pointer in the first directory, and GPS fields.
TAG_GPS_POINTER = 0x8825
GPS_LAT_REF, GPS_LAT, GPS_LON_REF, GPS_LON, GPS_ALT_REF, GPS_ALT = 1, 2, 3, 4, 5, 6


def _exif_block(data: bytes) -> bytes | None:
    """The TIFF part of a JPEG's APP1 Exif segment, if any."""
    if data[:2] != b"\xff\xd8":
        return None
    i = 2
    while i + 4 <= len(data) and data[i] == 0xFF:
        marker, size = data[i + 1], struct.unpack(">H", data[i + 2:i + 4])[0]
        if marker == 0xE1 and data[i + 4:i + 10] == b"Exif\x00\x00":
            return data[i + 10:i + 2 + size]
        if marker == 0xDA:
            return None
        i += 2 + size
    return None


def _directory(tiff: bytes, offset: int, order: str) -> dict[int, tuple[int, int, bytes]]:
    """Entries (type, count, value-or-offset bytes) of one TIFF directory."""
    (n,) = struct.unpack(order + "H", tiff[offset:offset + 2])
    out = {}
    for k in range(n):
        e = offset + 2 + 12 * k
        tag, typ, count = struct.unpack(order + "HHI", tiff[e:e + 8])
        out[tag] = (typ, count, tiff[e + 8:e + 12])
    return out


def _rationals(tiff: bytes, entry, order: str) -> list[float]:
    typ, count, raw = entry
    (off,) = struct.unpack(order + "I", raw)
    vals = struct.unpack(order + "I" * (2 * count), tiff[off:off + 8 * count])
    return [vals[2 * i] / vals[2 * i + 1] if vals[2 * i + 1] else 0.0 for i in range(count)]


def gps_from_jpeg(data: bytes) -> tuple[float, float, float | None] | None:
    """(lat, lon, alt) in signed degrees and metres from a JPEG's EXIF, or None without a GPS block.

    Degrees are d + m/60 + s/3600; the hemisphere references give the sign
    (S and W negative) and an altitude reference of 1 means below sea level.
    """
    tiff = _exif_block(data)
    if not tiff or len(tiff) < 8:
        return None
    order = "<" if tiff[:2] == b"II" else ">"
    (first,) = struct.unpack(order + "I", tiff[4:8])
    ifd0 = _directory(tiff, first, order)
    if TAG_GPS_POINTER not in ifd0:
        return None
    (gps_off,) = struct.unpack(order + "I", ifd0[TAG_GPS_POINTER][2])
    gps = _directory(tiff, gps_off, order)
    if GPS_LAT not in gps or GPS_LON not in gps:
        return None

    def degrees(tag, ref_tag, negative):
        d, m, s = (_rationals(tiff, gps[tag], order) + [0.0, 0.0, 0.0])[:3]
        ref = gps.get(ref_tag, (2, 2, b"\x00\x00\x00\x00"))[2][:1]
        value = d + m / 60 + s / 3600
        return -value if ref == negative else value

    lat = degrees(GPS_LAT, GPS_LAT_REF, b"S")
    lon = degrees(GPS_LON, GPS_LON_REF, b"W")
    alt = None
    if GPS_ALT in gps:
        alt = _rationals(tiff, gps[GPS_ALT], order)[0]
        if GPS_ALT_REF in gps and gps[GPS_ALT_REF][2][:1] == b"\x01":
            alt = -alt
    return lat, lon, alt


def _decode(batches):
    for pdf in batches:
        rows = []
        for path, content in zip(pdf["path"], pdf["content"]):
            try:
                pos = gps_from_jpeg(bytes(content))
            except (struct.error, IndexError, ZeroDivisionError):
                pos = None
            if pos is not None:
                rows.append((path, *pos))
        yield pd.DataFrame(rows, columns=["file", "lat", "lon", "alt"])


def read_photo_positions(spark: SparkSession, folder: str, glob: str = "*.[jJ][pP]*[gG]") -> DataFrame:
    """(file, lat, lon, alt) for every photo under ``folder`` that carries GPS tags."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", glob).load(folder).select("path", "content"))
    return files.mapInPandas(_decode, GPS_SCHEMA)


def utm_coordinates(lat: str | Column, lon: str | Column, zone: int) -> tuple[Column, Column]:
    """Easting and northing (m) in UTM ``zone`` of WGS84 degrees, by the transverse Mercator series.

    Points south of the equator get the 10,000 km false northing.
    """
    la = F.radians(F.col(lat) if isinstance(lat, str) else lat)
    lo = F.radians(F.col(lon) if isinstance(lon, str) else lon)
    lon0 = F.radians(F.lit(float(zone * 6 - 183)))
    e2 = WGS84_F * (2 - WGS84_F)
    ep2 = e2 / (1 - e2)
    n = WGS84_A / F.sqrt(1 - e2 * F.sin(la) * F.sin(la))
    t = F.tan(la) * F.tan(la)
    c = ep2 * F.cos(la) * F.cos(la)
    a = F.cos(la) * (lo - lon0)
    m = WGS84_A * ((1 - e2 / 4 - 3 * e2 ** 2 / 64 - 5 * e2 ** 3 / 256) * la
                   - (3 * e2 / 8 + 3 * e2 ** 2 / 32 + 45 * e2 ** 3 / 1024) * F.sin(2 * la)
                   + (15 * e2 ** 2 / 256 + 45 * e2 ** 3 / 1024) * F.sin(4 * la)
                   - (35 * e2 ** 3 / 3072) * F.sin(6 * la))
    easting = UTM_K0 * n * (a + (1 - t + c) * F.pow(a, 3) / 6
                            + (5 - 18 * t + t * t + 72 * c - 58 * ep2) * F.pow(a, 5) / 120) + UTM_FALSE_EASTING
    northing = UTM_K0 * (m + n * F.tan(la) * (a * a / 2 + (5 - t + 9 * c + 4 * c * c) * F.pow(a, 4) / 24
                                               + (61 - 58 * t + t * t + 600 * c - 330 * ep2) * F.pow(a, 6) / 720))
    northing = F.when(la < 0, northing + UTM_FALSE_NORTHING_SOUTH).otherwise(northing)
    return easting, northing


def photo_positions(spark: SparkSession, folder: str, zone: int = 17) -> DataFrame:
    """GPS-tagged photos under ``folder`` with their UTM easting and northing in ``zone``."""
    pos = read_photo_positions(spark, folder)
    easting, northing = utm_coordinates("lat", "lon", zone)
    return pos.select("file", "lat", "lon", "alt", easting.alias("easting"), northing.alias("northing"))


def tagged_positions(photo_tags: DataFrame, zone: int = 17) -> DataFrame:
    """Positions of JPEG photos from a table of their tags, in degrees and in metres of a UTM ``zone``.

    Files without a usable position are left out: a part or a hemisphere is
    missing, or degrees are out of range. Nought over nought is nought, as cameras
    write it for absent seconds; any other number over nought is no number. Points
    of both hemispheres share one grid, so northing is below zero south of the equator.
    """
    def ratio(above: Column, below: Column) -> Column:
        return F.when(below != 0, above / below).when(above == 0, 0.0)

    def degrees(axis: str, positive: str, negative: str, most: int) -> Column:
        parts = [ratio(F.get(f"{axis}_num", F.lit(i)), F.get(f"{axis}_den", F.lit(i))) / 60 ** i for i in range(3)]
        side = F.upper(F.trim(f"{axis}_ref"))
        value = (parts[0] + parts[1] + parts[2]) * F.when(side == positive, 1).when(side == negative, -1)
        return F.when(F.abs(value) <= most, value)

    found = photo_tags.where(F.lower("path").rlike(r"\.jpe?g$")).select(
        F.col("path").alias("file"), "taken_at", degrees("lat", "N", "S", 90).alias("lat"), degrees("lon", "E", "W", 180).alias("lon"),
        ratio(F.col("alt_num"), F.col("alt_den")).alias("alt")).where("lat is not null and lon is not null")
    meridian = zone * 6 - 183.0
    near = (F.abs(F.col("lon") - meridian) <= 45) & (F.abs("lat") <= 84)        # where the projection is exact
    east, north = transverse_mercator(F.col("lat"), F.col("lon"), meridian)
    return found.select("*", F.when(near, east + UTM_FALSE_EASTING).alias("easting"), F.when(near, north).alias("northing"))


def tagged_positions_job(spark: SparkSession, folder: str) -> DataFrame:
    """Positions of all photos whose tags are listed in a data folder."""
    return tagged_positions(read_table(spark, folder, "photo_tags"))
