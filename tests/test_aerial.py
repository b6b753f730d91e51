"""Nearest contracts of photos, on positions made up for the test."""

import math
import random

import pytest

from canopy.operators.nearest import nearest_places
from canopy.plans import aerial

PHOTO = "path string, lat_ref string, lat_num array<long>, lat_den array<long>, lon_ref string, lon_num array<long>, lon_den array<long>"
LOAD = "contract_code string, latitude double, longitude double, loaded_at timestamp, note string"


def plain_km(a, b):
    (p, q), (r, s) = (map(math.radians, v) for v in (a, b))
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_nearest_places_match_a_search_of_all_pairs(spark):
    rng = random.Random(5)
    places = [(f"P{i:03}", rng.gauss(10, 2), rng.gauss(-84, 3)) for i in range(150)]
    places += [("A", 10.0, -84.0), ("B", 10.0, -84.0), ("POLE", 89.9, 10.0), ("DATE", -17.0, 179.9)]      # A and B share a place
    points = [(i, rng.gauss(10, 2), rng.gauss(-84, 3)) for i in range(150)] + [(i, rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in range(150, 300)]
    points += [(300, 10.0, -84.0), (301, 89.9, -170.0), (302, -17.0, -179.9), (303, -10.0, 96.0), (304, 90.0, 0.0), (305, 0.0, 180.0)]
    got = nearest_places(spark.createDataFrame(points, "id long, latitude double, longitude double"),
                         spark.createDataFrame(places, "code string, latitude double, longitude double"), "id").collect()
    assert len(got) == len(points)
    at = {i: (lat, lon) for i, lat, lon in points}
    for row in got:
        km, code = min((plain_km(at[row.id], (lat, lon)), code) for code, lat, lon in places)
        assert row.nearest_km == pytest.approx(km, abs=1e-6) and row.nearest_code == code


def test_photos_meet_their_contracts(spark):
    def photo(path, north="N", east="W", seconds=0, below=1):
        return path, north, [10, 30, seconds], [1, 1, 1], east, [84, 0, 0], [1, 1, below]
    photos = [photo("f/CR/cr0001 /a.JPG", " n"), photo("f/CR0002/b.jpg"), photo("f/CR0003/c.jpg", "S", "w"), photo("alone.jpg"),
              photo("f/CR0001/d.png"), photo("f/CR0001/e.jpg", None), photo("f/CR0001/f.jpg", below=0), photo("f/CR0001/g.jpg", "X"),
              ("f/CR0001/h.jpg", "N", [10, 30], [1, 1], "W", [84, 0, 0], [1, 1, 1]), ("f/CR0001/i.jpg", "N", [95, 0, 0], [1, 1, 1], "W", [84, 0, 0], [1, 1, 1])]
    loads = [("CR0001", 50.0, 50.0, "2024-01-01"), ("cr0001 ", 10.5, -84.0, "2025-01-01"), ("CR0001", 10.4, -80.0, "2025-01-01"), ("CR0001", None, -84.0, "2025-01-01"),
             ("CR0002", 10.5, -85.0, "2024-01-01"), ("CR0003", 10.5, -84.0, "2024-01-01"), ("CR0003", float("nan"), -84.0, "2025-01-01"), (None, 10.5, -84.0, "2025-01-01")]
    tags = spark.createDataFrame(photos, PHOTO)
    contracts = spark.createDataFrame([(*row, "x") for row in loads], LOAD.replace("timestamp", "string")).selectExpr("* except (loaded_at)", "timestamp(loaded_at) loaded_at")
    rows = {r.path: r for r in aerial.photo_contracts(tags, contracts).collect()}
    assert set(rows) == {"f/CR/cr0001 /a.JPG", "f/CR0002/b.jpg", "f/CR0003/c.jpg", "alone.jpg"}
    own, other, south, alone = (rows[p] for p in ("f/CR/cr0001 /a.JPG", "f/CR0002/b.jpg", "f/CR0003/c.jpg", "alone.jpg"))
    assert (own.nearest_code, own.nearest_km, own.filed_code, own.filed_km) == ("CR0001", 0.0, "CR0001", 0.0)
    assert other.nearest_code == "CR0001" and other.filed_km == pytest.approx(plain_km((10.5, -84), (10.5, -85)))
    assert south.latitude == -10.5 and south.filed_code == "CR0003" and south.filed_km is None
    assert alone.filed_code is None and alone.filed_km is None
    nowhere = aerial.photo_contracts(tags, contracts.limit(0)).collect()
    assert len(nowhere) == 4 and all(r.nearest_code is None and r.nearest_km is None for r in nowhere)
    assert aerial.photo_contracts(tags.limit(0), contracts).collect() == []
