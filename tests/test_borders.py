"""Closest borders, compared with a fine walk along every edge of borders made up for the test."""

import random

import numpy as np
import pytest

from cardlens.operators import borders
from cardlens.schema import SHAPES_SCHEMA

SQUARE = [(0.0, 0.0), (4.0, 0.0), (4.0, 4.0), (0.0, 4.0)]


def shapes(spark, countries):
    """From (country, ring) with a ring of (lon, lat)."""
    return spark.createDataFrame([(k, name, [ring]) for k, (name, ring) in enumerate(countries)], SHAPES_SCHEMA)


def nearest(spark, places, countries):
    lookup = spark.createDataFrame([(*place, "N/A") for place in places], "latitude double, longitude double, country string")
    index = borders.border_index(borders.places_without_country(lookup), shapes(spark, countries))
    return {(r["latitude"], r["longitude"]): (r["country"], r["distance_km"]) for r in borders.nearest_country(lookup, index).collect()}


def on_sphere(lat, lon):
    lat, lon = np.radians(lat), np.radians(lon)
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], -1)


def walked_km(lat, lon, ring):
    """Shortest distance to a ring: many steps along each edge, then smaller ones around the best."""
    best = 2.0
    for (x1, y1), (x2, y2) in zip(ring, ring[1:] + ring[:1]):
        low, high = 0.0, 1.0
        for steps in (3000, 100, 100):
            t = np.linspace(low, high, steps)
            chord = np.linalg.norm(on_sphere(y1 + (y2 - y1) * t, x1 + (x2 - x1) * t) - on_sphere(lat, lon), axis=-1)
            k = chord.argmin()
            low, high = t[max(k - 1, 0)], t[min(k + 1, steps - 1)]
        best = min(best, chord.min())
    return 2 * 6371 * np.arcsin(best / 2)


def test_random_places_against_every_edge(spark):
    rng = random.Random(3)
    countries = []
    for name in "ABCDEF":
        x, y, size = rng.uniform(-180, 140), rng.uniform(-88, 60), rng.uniform(1, 28)
        countries.append((name, [(x, y), (x + size, y + rng.uniform(0, 5)), (x + rng.uniform(0, size), y + size)]))
    places = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(40)] + [(90.0, 0.0), (-90.0, 180.0), (0.0, -180.0), (0.0, 180.0)]
    got = nearest(spark, places, countries)
    assert len(got) == len(places)
    for place in places:
        km, country = min((walked_km(*place, ring), name) for name, ring in countries)
        assert got[place] == (country, pytest.approx(km, abs=0.001)), place


def test_ties_the_date_line_and_places_off_earth(spark):
    east = [(176.0, 0.0), (179.0, 0.0), (179.0, 4.0), (176.0, 4.0)]
    countries = [("West", SQUARE), ("East", east), ("Both", [(4.0, 0.0), (8.0, 0.0), (8.0, -4.0)])]
    got = nearest(spark, [(2.0, -179.0), (-1.0, 3.0), (-3.0, 4.0), (91.0, 0.0), (0.0, 181.0)], countries)
    assert got[(2.0, -179.0)] == ("East", pytest.approx(222.3, abs=0.2))
    assert got[(-1.0, 3.0)] == ("West", pytest.approx(111.19, abs=0.01))
    assert set(got) == {(2.0, -179.0), (-1.0, 3.0), (-3.0, 4.0)}
    # Two countries share a corner, and the first name is taken.
    assert nearest(spark, [(5.0, 5.0)], [("Z", SQUARE), ("Y", [(4.0, 4.0), (4.0, 3.0), (9.0, 3.0)])])[(5.0, 5.0)][0] == "Y"


def test_no_borders_or_no_places(spark):
    assert nearest(spark, [(1.0, 1.0)], []) == {}
    assert nearest(spark, [], [("A", SQUARE)]) == {}
