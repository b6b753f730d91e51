"""Map projection of geographic positions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 ellipsoid and the scale on a UTM zone's central meridian.
AXIS, FLATTENING, SCALE = 6378137.0, 1 / 298.257223563, 0.9996


def transverse_mercator(latitude: Column, longitude: Column, meridian: float) -> tuple[Column, Column]:
    """Metres east of a central meridian and north of the equator, from WGS84 degrees.

    Krueger's series to the fourth order: right to well under a centimetre up to
    45 degrees from the meridian.
    """
    n = FLATTENING / (2 - FLATTENING)
    radius = SCALE * AXIS / (1 + n) * (1 + n ** 2 / 4 + n ** 4 / 64)
    series = (n / 2 - 2 * n ** 2 / 3 + 5 * n ** 3 / 16 + 41 * n ** 4 / 180,
              13 * n ** 2 / 48 - 3 * n ** 3 / 5 + 557 * n ** 4 / 1440,
              61 * n ** 3 / 240 - 103 * n ** 4 / 140,
              49561 * n ** 4 / 161280)
    sine, away = F.sin(F.radians(latitude)), F.radians(longitude - meridian)
    e = 2 * math.sqrt(n) / (1 + n)
    t = F.sinh(F.atanh(sine) - e * F.atanh(e * sine))       # tangent of the conformal latitude
    north, east = F.atan2(t, F.cos(away)), F.atanh(F.sin(away) / F.sqrt(1 + t * t))
    x = east + sum((a * F.cos(2 * k * north) * F.sinh(2 * k * east) for k, a in enumerate(series, 1)), F.lit(0.0))
    y = north + sum((a * F.sin(2 * k * north) * F.cosh(2 * k * east) for k, a in enumerate(series, 1)), F.lit(0.0))
    return radius * x, radius * y
