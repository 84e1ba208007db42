"""Country of a coordinate from a table of boundary polygons.

A point (longitude, latitude) lies in a polygon when a ray cast from it towards
growing longitude crosses the polygon's rings an odd number of times (even-odd rule
over all rings, so holes work). The boundary table is turned into an index of cells,
``band_deg`` degrees of latitude by ``CELL_DEG`` of longitude. A cell lists the polygons
that reach into it, each with the edges that a ray from inside the cell can cross. A
distinct coordinate meets its one cell and is tested against that cell's edges only.

The index depends on the boundary table alone. It is broadcast when a count of its
edges shows that it is small; otherwise both sides are shuffled on the cell.

Coordinates are resolved once each; the result is a reusable lookup table
(:func:`counted_lookup`) that :func:`attach_country` joins back to the payments.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardlens.operators.joins import key_counts, split_left_join
from cardlens.schema import NO_COUNTRY

BAND_DEG = 1.0
CELL_DEG = 10.0
EDGE_BYTES = 32
MAX_BROADCAST_BYTES = 64 * 2**20


def boundary_edges(shapes: DataFrame) -> DataFrame:
    """One row per polygon edge: polygon id, country and the segment's endpoints.

    Each ring is closed implicitly (last point joined to the first), so an
    unclosed ring still gives a closed boundary; a closing point equal to the
    first adds only a zero-length edge, which never counts as a crossing.
    """
    rings = shapes.select("polygon_id", "country", F.explode("rings").alias("ring"))
    nxt = F.concat(F.slice("ring", 2, F.size("ring")), F.slice("ring", 1, 1))
    pairs = F.arrays_zip(F.col("ring").alias("a"), nxt.alias("b"))
    return rings.select("polygon_id", "country", F.explode(pairs).alias("e")).select(
        "polygon_id",
        "country",
        F.col("e.a.lon").alias("x1"),
        F.col("e.a.lat").alias("y1"),
        F.col("e.b.lon").alias("x2"),
        F.col("e.b.lat").alias("y2"),
    )


def cell_edges(shapes: DataFrame, band_deg: float = BAND_DEG) -> DataFrame:
    """One row per cell and edge that a ray from inside the cell can cross.

    An edge is listed in the latitude bands that it spans, from the western end of its
    polygon up to its own eastern end.
    """
    edges = boundary_edges(shapes)
    extent = edges.groupBy("polygon_id").agg(
        F.min(F.least("x1", "x2")).alias("min_lon"), F.max(F.greatest("x1", "x2")).alias("max_lon")
    )
    bands = F.sequence(F.floor(F.least("y1", "y2") / band_deg), F.floor(F.greatest("y1", "y2") / band_deg))
    cells = F.sequence(F.floor(F.col("min_lon") / CELL_DEG), F.floor(F.greatest("x1", "x2") / CELL_DEG))
    crossing = edges.where(F.col("y1") != F.col("y2")).join(extent, "polygon_id")
    return crossing.withColumn("band", F.explode(bands)).withColumn("cell", F.explode(cells))


def _crossings(edges: Column, lon: Column, lat: Column) -> Column:
    """Number of edges crossed by the ray from (lon, lat) towards +longitude."""

    def step(acc: Column, e: Column) -> Column:
        straddles = (e["y1"] > lat) != (e["y2"] > lat)
        x_at = e["x1"] + (e["x2"] - e["x1"]) * F.try_divide(lat - e["y1"], e["y2"] - e["y1"])
        return acc + F.when(straddles & (lon < x_at), F.lit(1)).otherwise(F.lit(0))

    return F.aggregate(edges, F.lit(0), step)


def _in_range(lat: Column, lon: Column) -> Column:
    return lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)


def country_index(shapes: DataFrame, band_deg: float = BAND_DEG) -> DataFrame:
    """One row per cell with its polygons, marked for broadcast if its edges take up to
    ``MAX_BROADCAST_BYTES``. Build it once per job and reuse it."""
    edges = cell_edges(shapes, band_deg)
    index = (
        edges.groupBy("band", "cell", "polygon_id", "country", "min_lon", "max_lon")
        .agg(F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges"))
        .groupBy("band", "cell")
        .agg(F.collect_list(F.struct("country", "min_lon", "max_lon", "edges")).alias("polygons"))
    )
    return F.broadcast(index) if edges.count() * EDGE_BYTES <= MAX_BROADCAST_BYTES else index


def point_country(polygons: Column, lon: Column, lat: Column) -> Column:
    """Smallest country name among ``polygons`` containing the point, else ``N/A``."""
    containing = F.filter(
        polygons, lambda p: lon.between(p["min_lon"], p["max_lon"]) & ((_crossings(p["edges"], lon, lat) % 2) == 1)
    )
    return F.coalesce(F.array_min(F.transform(containing, lambda p: p["country"])), F.lit(NO_COUNTRY))


def resolve_points(points: DataFrame, index: DataFrame, band_deg: float = BAND_DEG) -> DataFrame:
    """Add ``country`` to a table of distinct points (``latitude``, ``longitude``).

    ``index`` comes from :func:`country_index` with the same ``band_deg``. Out-of-range
    points get ``N/A``. Extra columns of ``points`` are kept.
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    keyed = points.withColumn("_band", F.when(_in_range(lat, lon), F.floor(lat / band_deg))).withColumn(
        "_cell", F.floor(lon / CELL_DEG)
    )
    joined = keyed.join(index, (keyed["_band"] == index["band"]) & (keyed["_cell"] == index["cell"]), "left")
    others = [c for c in points.columns if c not in ("latitude", "longitude")]
    return joined.select("latitude", "longitude", *others, point_country(F.col("polygons"), lon, lat).alias("country"))


def _coordinates(tx: DataFrame) -> DataFrame:
    return tx.select(
        F.col("geolocation.latitude").alias("latitude"), F.col("geolocation.longitude").alias("longitude")
    )


def country_lookup(tx: DataFrame, shapes: DataFrame, band_deg: float = BAND_DEG) -> DataFrame:
    """One row per distinct payment coordinate with its country: a reusable lookup table."""
    return resolve_points(_coordinates(tx).distinct(), country_index(shapes, band_deg), band_deg)


def counted_lookup(tx: DataFrame, index: DataFrame, band_deg: float = BAND_DEG) -> DataFrame:
    """The lookup table with ``_rows``, the payments at each coordinate."""
    return resolve_points(key_counts(_coordinates(tx), ["latitude", "longitude"]), index, band_deg)


def attach_country(tx: DataFrame, lookup: DataFrame) -> DataFrame:
    """Set ``geolocation.country`` from a per-coordinate lookup carrying fact counts.

    ``lookup`` has ``latitude``, ``longitude``, ``country`` and ``_rows`` (payments
    per coordinate). Rows whose coordinate is missing from it get ``N/A``.
    """
    keyed = tx.withColumn("latitude", F.col("geolocation.latitude")).withColumn(
        "longitude", F.col("geolocation.longitude")
    )
    joined = split_left_join(keyed, lookup.select("latitude", "longitude", "country", "_rows"), ["latitude", "longitude"])
    country = F.coalesce(F.col("country"), F.lit(NO_COUNTRY))
    return joined.withColumn("geolocation", F.col("geolocation").withField("country", country)).select(*tx.columns)


def with_country(
    tx: DataFrame, shapes: DataFrame | None = None, band_deg: float = BAND_DEG, index: DataFrame | None = None
) -> DataFrame:
    """Every transaction once, with ``geolocation.country`` set from the boundary table.

    Pass a prebuilt ``index`` (:func:`country_index`) to reuse it across calls. The join
    reads ``tx`` and its lookup several times: over a source that is costly to read, store
    :func:`counted_lookup` first and call :func:`attach_country`.
    """
    if index is None:
        index = country_index(shapes, band_deg)
    return attach_country(tx, counted_lookup(tx, index, band_deg))


def without_country(enriched: DataFrame) -> DataFrame:
    """The transactions as they were before their countries were looked up."""
    return enriched.withColumn("geolocation", F.col("geolocation").withField("country", F.lit("")))


def shape_profile(shapes: DataFrame) -> DataFrame:
    """Per polygon: ring and point counts, closure, coordinate range and bounding box."""
    points = F.flatten("rings")
    closed = F.forall(
        "rings",
        lambda r: (F.size(r) >= 4) & (r[0]["lon"] == r[F.size(r) - 1]["lon"]) & (r[0]["lat"] == r[F.size(r) - 1]["lat"]),
    )
    in_range = F.forall(points, lambda p: p["lon"].between(-180.0, 180.0) & p["lat"].between(-90.0, 90.0))
    lons = F.transform(points, lambda p: p["lon"])
    lats = F.transform(points, lambda p: p["lat"])
    return shapes.select(
        "polygon_id",
        "country",
        F.size("rings").alias("rings"),
        F.size(points).alias("points"),
        closed.alias("closed"),
        in_range.alias("in_range"),
        F.array_min(lons).alias("min_lon"),
        F.array_max(lons).alias("max_lon"),
        F.array_min(lats).alias("min_lat"),
        F.array_max(lats).alias("max_lat"),
    )


def city_country_counts(enriched: DataFrame) -> DataFrame:
    """Rows per (city, looked-up country) and each pair's share of its city."""
    pairs = enriched.groupBy(
        F.col("geolocation.city").alias("city"), F.col("geolocation.country").alias("country")
    ).agg(F.count(F.lit(1)).alias("transactionsCount"))
    city_total = F.sum("transactionsCount").over(Window.partitionBy("city"))
    return pairs.withColumn("share", F.col("transactionsCount") / city_total)


def leisure_per_country(enriched: DataFrame, category: str = "Ocio") -> DataFrame:
    """Leisure rows and their total amount per looked-up country."""
    return (
        enriched.where(F.col("category") == category)
        .groupBy(F.col("geolocation.country").alias("country"))
        .agg(F.count(F.lit(1)).alias("transactionsCount"), F.sum("amount").alias("amount_total"))
    )
