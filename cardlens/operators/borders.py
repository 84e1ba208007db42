"""Closest country of places that lie outside every border.

Borders are cut into short pieces. A cell of one degree gets the pieces that may be the
closest one to any place in it: those no farther from its centre than the closest piece plus
the cell's width. The pieces are sorted out cell by cell from large cells to small ones, each
cell starting with the pieces of the larger one around it, so places far out at sea are no
special case. The number of cells is bounded by the size of the Earth, not by the payments.

All distances are taken on a sphere, so the 180th meridian and the poles need no care.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.operators.geo import MAX_BROADCAST_BYTES, boundary_edges
from cardlens.operators.travel import EARTH_RADIUS_KM, great_circle_km
from cardlens.schema import NO_COUNTRY

#: Sides of the cells in degrees; each is a multiple of the next.
CELL_SIDES = (30, 6, 1)
PIECE_DEG = 1.0
#: Countries at most this much farther than the closest one are equally close.
TIE_KM = 0.001
ENDS = ["lon_a", "lat_a", "lon_b", "lat_b"]
CANDIDATE_BYTES = 64


def border_pieces(shapes: DataFrame) -> DataFrame:
    """``country`` and the two ends of every piece of border, at most ``PIECE_DEG`` degrees long either way."""
    edges = boundary_edges(shapes).dropna().drop("polygon_id").distinct()
    count = F.greatest(F.ceil(F.greatest(F.abs(F.col("x2") - F.col("x1")), F.abs(F.col("y2") - F.col("y1"))) / PIECE_DEG), F.lit(1))
    cut = edges.withColumn("count", count).withColumn("k", F.explode(F.sequence(F.lit(0), F.col("count") - 1)))
    along = lambda a, b, k: F.col(a) + (F.col(b) - F.col(a)) * k / F.col("count")
    ends = [along(f"{axis}1", f"{axis}2", k).alias(end) for end, axis, k in zip(ENDS, "xyxy", [F.col("k")] * 2 + [F.col("k") + 1] * 2)]
    return cut.select("country", *ends)


def _reach_km(width: Column, height: Column) -> Column:
    """No point of a box or line of that many degrees is farther from its middle."""
    return F.radians(F.sqrt(width * width + height * height) / 2) * EARTH_RADIUS_KM


def _cell(side: int) -> list[Column]:
    return [F.floor(F.col("latitude") / side).alias("row"), F.floor(F.col("longitude") / side).alias("col")]


def border_index(places: DataFrame, shapes: DataFrame) -> DataFrame:
    """For each cell (``row``, ``col``) of one degree with places, the pieces of border that may be closest to one of them."""
    small = places.select(*_cell(CELL_SIDES[-1])).distinct()
    found, outer = border_pieces(shapes), None
    for side in CELL_SIDES:
        per_side = side // CELL_SIDES[-1]
        if outer is None:
            # The few largest cells cover the Earth, and all of them start with every piece.
            rows, cols = (F.sequence(F.lit(-half // side), F.lit(half // side)) for half in (90, 180))
            found = found.withColumn("row", F.explode(rows)).withColumn("col", F.explode(cols))
        else:
            cells = small.select(*[F.floor(F.col(c) / per_side).alias(c) for c in ("row", "col")]).distinct()
            around = [F.floor(F.col(c) / (outer // side)).alias(f"outer_{c}") for c in ("row", "col")]
            inherited = found.withColumnsRenamed({"row": "outer_row", "col": "outer_col"})
            found = cells.select("*", *around).join(inherited, ["outer_row", "outer_col"]).drop("outer_row", "outer_col")
        middle = [(F.col(c) + 0.5) * side for c in ("row", "col")]
        away = great_circle_km(*middle, (F.col("lat_a") + F.col("lat_b")) / 2, (F.col("lon_a") + F.col("lon_b")) / 2)
        length = _reach_km(F.col("lon_b") - F.col("lon_a"), F.col("lat_b") - F.col("lat_a"))
        closest = F.min("away").over(Window.partitionBy("row", "col"))
        limit = F.col("closest") + 2 * _reach_km(F.lit(side), F.lit(side)) + length + 2 * TIE_KM
        found = found.withColumn("away", away).withColumn("closest", closest).where(F.col("away") <= limit).drop("away", "closest")
        outer = side
    return found


def _with_closest_point(pairs: DataFrame) -> DataFrame:
    """``pairs`` of place and piece with ``t``, how far along the piece (0 to 1) its point closest to the place lies.

    A first guess on a flat map is refined by two Newton steps on the cosine of the distance.
    """
    lat, lon = F.radians("latitude"), F.radians("longitude")
    up, right = F.radians(F.col("lat_b") - F.col("lat_a")), F.radians(F.col("lon_b") - F.col("lon_a"))
    within: Callable[[Column], Column] = lambda t: F.greatest(F.lit(0.0), F.least(F.lit(1.0), t))

    east = F.col("longitude") - F.col("lon_a")
    shrink = F.cos(F.radians((F.col("lat_a") + F.col("lat_b")) / 2))
    east = F.radians(east - 360 * F.round(east / 360)) * shrink
    north = F.radians(F.col("latitude") - F.col("lat_a"))
    square = up * up + right * right * shrink * shrink
    guess = F.coalesce(F.try_divide(north * up + east * right * shrink, square), F.lit(0.0))
    pairs = pairs.withColumn("t", within(guess))
    for _ in range(2):
        y, turn = F.radians("lat_a") + F.col("t") * up, F.radians("lon_a") + F.col("t") * right - lon
        cosine = F.sin(lat) * F.sin(y) + F.cos(lat) * F.cos(y) * F.cos(turn)
        slope = up * (F.sin(lat) * F.cos(y) - F.cos(lat) * F.sin(y) * F.cos(turn)) - right * F.cos(lat) * F.cos(y) * F.sin(turn)
        bend = 2 * up * right * F.cos(lat) * F.sin(y) * F.sin(turn) - up * up * cosine - right * right * F.cos(lat) * F.cos(y) * F.cos(turn)
        pairs = pairs.withColumn("t", F.when(bend < 0, within(F.col("t") - slope / bend)).otherwise(F.col("t")))
    return pairs


def nearest_country(lookup: DataFrame, index: DataFrame) -> DataFrame:
    """The closest country and its distance for each place of ``lookup`` that has none.

    ``lookup`` has one row per ``latitude, longitude`` with ``country``. Places that are not on Earth
    have no row, and without any border no place has one. ``index`` comes from :func:`border_index` over
    :func:`places_without_country`; it is read twice, so store it first.
    """
    if index.count() * CANDIDATE_BYTES <= MAX_BROADCAST_BYTES:
        index = F.broadcast(index)
    places = places_without_country(lookup).select("*", *_cell(CELL_SIDES[-1]))
    pairs = _with_closest_point(places.join(index, ["row", "col"]))
    to = lambda t: great_circle_km(
        F.col("latitude"), F.col("longitude"), F.col("lat_a") + t * (F.col("lat_b") - F.col("lat_a")), F.col("lon_a") + t * (F.col("lon_b") - F.col("lon_a"))
    )
    km = F.least(to(F.lit(0.0)), to(F.lit(1.0)), to(F.col("t")))
    countries = pairs.groupBy("latitude", "longitude", "country").agg(F.min(km).alias("km"))
    best = countries.groupBy("latitude", "longitude").agg(F.min("km").alias("distance_km"), F.collect_list(F.struct("country", "km")).alias("near"))
    tied = F.filter("near", lambda c: c["km"] <= F.col("distance_km") + TIE_KM)
    return best.select("latitude", "longitude", F.array_min(F.transform(tied, lambda c: c["country"])).alias("country"), "distance_km")


def places_without_country(lookup: DataFrame) -> DataFrame:
    """``latitude, longitude`` of the places on Earth that lie in no country."""
    on_earth = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    return lookup.where((F.col("country") == NO_COUNTRY) & on_earth).select("latitude", "longitude")
