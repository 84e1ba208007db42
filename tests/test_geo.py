"""Country lookup: geometry cases and a brute-force check of the even-odd rule."""

import random

from pyspark.sql import functions as F

from cardlens.operators.geo import country_index, resolve_points, with_country
from cardlens.schema import SHAPES_SCHEMA


def ring(*pts, close=True):
    pts = list(pts) + ([pts[0]] if close else [])
    return [{"lon": float(x), "lat": float(y)} for x, y in pts]


# Made-up boundary shapes for the tests:
#  - "Bravo": a concave U shape
#  - "Charlie": a square with a square hole, and "Delta" filling that hole exactly
#  - "Echo" and "Alpha" overlapping in a disputed square (Alpha wins there)
#  - "Foxtrot": a triangle given without its closing point
SHAPES = [
    (1, "Bravo", [ring((0, 0), (30, 0), (30, 30), (20, 30), (20, 10), (10, 10), (10, 30), (0, 30))]),
    (2, "Charlie", [ring((40, 0), (70, 0), (70, 30), (40, 30)), ring((50, 10), (60, 10), (60, 20), (50, 20))]),
    (3, "Delta", [ring((50, 10), (60, 10), (60, 20), (50, 20))]),
    (4, "Echo", [ring((80, 0), (100, 0), (100, 20), (80, 20))]),
    (5, "Alpha", [ring((90, 10), (110, 10), (110, 30), (90, 30))]),
    (6, "Foxtrot", [ring((-60, -40), (-20, -40), (-40, -10), close=False)]),
]


def shapes_df(spark):
    return spark.createDataFrame(SHAPES, SHAPES_SCHEMA)


def inside(px, py, rings):
    crossings = 0
    for r in rings:
        pts = [(p["lon"], p["lat"]) for p in r]
        for i in range(len(pts)):
            (x1, y1), (x2, y2) = pts[i], pts[(i + 1) % len(pts)]
            if (y1 > py) != (y2 > py) and px < x1 + (x2 - x1) * (py - y1) / (y2 - y1):
                crossings += 1
    return crossings % 2 == 1


def brute_force(px, py):
    if not (-90 <= py <= 90 and -180 <= px <= 180):
        return "N/A"
    names = [name for _, name, rings in SHAPES if inside(px, py, rings)]
    return min(names) if names else "N/A"


def resolve(spark, points):
    df = spark.createDataFrame(points, "latitude double, longitude double")
    return {(r["latitude"], r["longitude"]): r["country"] for r in resolve_points(df, country_index(shapes_df(spark))).collect()}


def test_named_cases(spark):
    cases = {
        (5.0, 15.0): "Bravo",  # bottom of the U
        (20.0, 15.0): "N/A",  # inside the notch of the U
        (25.0, 25.0): "Bravo",  # right arm
        (5.0, 45.0): "Charlie",  # around the hole
        (15.0, 55.0): "Delta",  # in the hole, filled by another country
        (15.0, 95.0): "Alpha",  # disputed overlap: smallest name
        (5.0, 85.0): "Echo",
        (-30.0, -40.0): "Foxtrot",  # unclosed ring
        (95.0, 10.0): "N/A",  # latitude out of range
        (10.0, 200.0): "N/A",  # longitude out of range
        (0.0, 0.0 + 1e-6): "Bravo",
        (-50.0, 150.0): "N/A",  # nowhere
    }
    got = resolve(spark, list(cases))
    assert got == cases


def test_random_points_match_brute_force(spark):
    rng = random.Random(7)
    points = [(round(rng.uniform(-50, 40), 3), round(rng.uniform(-70, 120), 3)) for _ in range(3000)]
    got = resolve(spark, points)
    assert all(got[(lat, lon)] == brute_force(lon, lat) for lat, lon in points)


def test_with_country_keeps_every_row_once_with_hot_points(spark):

    rows = [(i, 15.0 if i % 3 else 0.0, 55.0 if i % 3 else 0.0) for i in range(3000)]  # made-up payments, one hot point
    base = spark.createDataFrame(rows, "id long, lat double, lon double")
    tx = base.select(
        F.struct(F.col("id"), F.lit("n").alias("name"), F.lit(1).cast("long").alias("ccc")).alias("client"),
        F.struct(F.col("lat").alias("latitude"), F.col("lon").alias("longitude"), F.lit("c").alias("city"), F.lit("").alias("country")).alias(
            "geolocation"
        ),
    )
    out = with_country(tx, shapes_df(spark))
    assert out.count() == 3000
    assert out.select("client.id").distinct().count() == 3000
    counts = {r["country"]: r["count"] for r in out.groupBy("geolocation.country").count().collect()}
    assert counts == {"Delta": 2000, "Bravo": 1000}


def test_with_country_plan_has_no_nested_loop_or_python(spark):
    tx = spark.createDataFrame([(1.0, 2.0)], "latitude double, longitude double").select(
        F.struct(F.lit(1).cast("long").alias("id")).alias("client"),
        F.struct("latitude", "longitude", F.lit("c").alias("city"), F.lit("").alias("country")).alias("geolocation"),
    )
    plan = with_country(tx, shapes_df(spark))._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoopJoin" not in plan and "Python" not in plan
