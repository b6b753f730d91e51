"""Photo positions: EXIF GPS decoding and the UTM projection, on files built here."""

from __future__ import annotations

import os
import struct
import tempfile

import pytest
from pyspark.sql import functions as F

from canopy.sources.photos import gps_from_jpeg, photo_positions, tagged_positions, utm_coordinates


def _jpeg_with_gps(lat_dms, lat_ref, lon_dms, lon_ref, alt=None):
    """A minimal JPEG whose only content is an EXIF block with GPS tags (made up for the test)."""
    def rationals(values):
        return b"".join(struct.pack("<II", int(round(v * 100)), 100) for v in values)

    gps_at = 8 + 18
    n = 6 if alt is not None else 4
    data_at = gps_at + 2 + 12 * n + 4
    lat_at, lon_at, alt_at = data_at, data_at + 24, data_at + 48
    entries = [struct.pack("<HHI", 1, 2, 2) + lat_ref.encode() + b"\x00\x00\x00",
               struct.pack("<HHII", 2, 5, 3, lat_at),
               struct.pack("<HHI", 3, 2, 2) + lon_ref.encode() + b"\x00\x00\x00",
               struct.pack("<HHII", 4, 5, 3, lon_at)]
    if alt is not None:
        entries += [struct.pack("<HHI", 5, 1, 1) + b"\x00\x00\x00\x00", struct.pack("<HHII", 6, 5, 1, alt_at)]
    tiff = (b"II*\x00" + struct.pack("<I", 8)
            + struct.pack("<H", 1) + struct.pack("<HHII", 0x8825, 4, 1, gps_at) + struct.pack("<I", 0)
            + struct.pack("<H", n) + b"".join(entries) + struct.pack("<I", 0)
            + rationals(lat_dms) + rationals(lon_dms) + (rationals([alt]) if alt is not None else b""))
    app1 = b"Exif\x00\x00" + tiff
    return b"\xff\xd8" + b"\xff\xe1" + struct.pack(">H", len(app1) + 2) + app1 + b"\xff\xda\x00\x02\xff\xd9"


def test_gps_block_decodes_with_hemisphere_signs():
    lat, lon, alt = gps_from_jpeg(_jpeg_with_gps([9, 55, 41.16], "N", [84, 5, 26.52], "W", alt=1150))
    assert lat == pytest.approx(9.9281) and lon == pytest.approx(-84.0907) and alt == pytest.approx(1150)
    lat, lon, _ = gps_from_jpeg(_jpeg_with_gps([33, 30, 0], "S", [70, 15, 0], "W"))
    assert (lat, lon) == (pytest.approx(-33.5), pytest.approx(-70.25))
    assert gps_from_jpeg(b"\xff\xd8\xff\xda\x00\x02\xff\xd9") is None
    assert gps_from_jpeg(b"not a photo") is None


def test_utm_on_the_central_meridian_and_symmetry(spark):
    df = spark.createDataFrame([(0.0, -81.0), (10.0, -80.0), (10.0, -82.0), (-10.0, -81.0)], "lat double, lon double")
    e, n = utm_coordinates("lat", "lon", 17)
    got = [(r[0], r[1]) for r in df.select(e, n).collect()]
    assert got[0] == (pytest.approx(500000.0), pytest.approx(0.0, abs=1e-6))
    assert got[1][0] - 500000 == pytest.approx(500000 - got[2][0])
    assert got[1][1] == pytest.approx(got[2][1])
    assert got[3][0] == pytest.approx(500000.0) and got[3][1] == pytest.approx(10_000_000 - 0.9996 * 1105854.83, abs=1.0)


def test_photo_positions_reads_a_folder_and_skips_untagged_files(spark):
    folder = tempfile.mkdtemp(prefix="canopy-photos-")
    with open(os.path.join(folder, "a.jpg"), "wb") as fh:
        fh.write(_jpeg_with_gps([9, 55, 41.16], "N", [84, 5, 26.52], "W", alt=1150))
    with open(os.path.join(folder, "b.jpg"), "wb") as fh:
        fh.write(b"\xff\xd8\xff\xda\x00\x02\xff\xd9")
    out = photo_positions(spark, folder).collect()
    assert len(out) == 1 and out[0].file.endswith("a.jpg")
    assert 100000 < out[0].easting < 900000 and 1_000_000 < out[0].northing < 1_200_000
    assert out[0].lat == pytest.approx(9.9281)


def test_positions_from_a_table_of_tags(spark):
    """The tags are made up for the test: only the first three files have a usable position."""
    w, d = [84, 5, 2652], [1, 1, 100]
    rows = [("a.jpg", "N", [9, 5541160, 0], [1, 100000, 0], "W", w, d, 1150, 10), ("b.JPG", " s", [9, 30, 0], [1, 1, 1], "w", w, d, 5, 0),
            ("c.jpeg", "N", [0, 0, 0], [1, 1, 1], "W", [81, 0, 0], [1, 1, 1], None, None),
            ("d.png", "N", [9, 30, 0], [1, 1, 1], "W", w, d, 1, 1), ("e.jpg", None, [9, 30, 0], [1, 1, 1], "W", w, d, 1, 1),
            ("f.jpg", "N", [9, 30, 7], [1, 1, 0], "W", w, d, 1, 1), ("g.jpg", "N", [9, 30], [1, 1], "W", w, d, 1, 1),
            ("h.jpg", None, None, None, None, None, None, None, None), (None, "N", [99, 0, 0], [1, 1, 1], "W", w, d, 1, 1)]
    tags = spark.createDataFrame(rows, "path string, lat_ref string, lat_num array<bigint>, lat_den array<bigint>, lon_ref string, "
                                       "lon_num array<bigint>, lon_den array<bigint>, alt_num bigint, alt_den bigint").selectExpr("*", "null taken_at")
    a, b, c = tagged_positions(tags).orderBy("file").collect()
    assert (a.lat, a.lon, a.alt) == (pytest.approx(9 + 55.4116 / 60), pytest.approx(-84.0907), 115.0)
    assert b.lat == -9.5 and b.alt is None and b.northing < 0 < a.northing
    assert (c.easting, c.northing) == (pytest.approx(500_000), pytest.approx(0, abs=1e-6))
