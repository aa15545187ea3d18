"""Point-in-polygon joins without a spatial library.

Polygons arrive as GeoJSON coordinate text. They are exploded to edges, and
every edge is copied to each latitude band it spans. A horizontal ray from a
point east crosses only edges whose latitude span holds the point, and those
all sit in the point's band, so a point needs only its band's edges:

    inside  <=>  odd number of eastward ray crossings  OR  on an edge

(even-odd rule within one part; its holes come out right because their rings
add crossings). Points join an index of square cells, an equi-join, and the
parity is evaluated with higher-order array functions in the JVM. Cells wholly
inside a part need no test at all.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Band height in degrees. Edges are copied into every band they span, points
# look only at their own band.
DEFAULT_BAND = 0.1
# Distance (in degrees) within which a point counts as lying on an edge.
EDGE_TOLERANCE = 1e-9
# A banded edge table up to this size is broadcast; larger ones are
# shuffle-joined on the band number.
BROADCAST_MAX_BYTES = 64 << 20
EDGE_BYTES, ROW_BYTES = 48, 200

_POLYGON = "array<array<array<double>>>"
_MULTI = "array<array<array<array<double>>>>"


def parse_parts(geometry_type: Column, coordinates: Column) -> Column:
    """GeoJSON coordinates as `array<part<ring<vertex<[x, y]>>>>`; null for other types."""
    return (F.when(geometry_type == "Polygon", F.array(F.from_json(coordinates, _POLYGON)))
            .when(geometry_type == "MultiPolygon", F.from_json(coordinates, _MULTI)))


def polygon_edges(features: DataFrame, id_cols: Sequence[str], geometry_type: str = "geometry_type",
                  coordinates: str = "coordinates") -> DataFrame:
    """One row per ring edge: ids, part, ring, x1, y1, x2, y2.

    Each ring is closed implicitly (the last vertex joins the first); repeated
    closing vertices give a zero-length edge, which is dropped.
    """
    parts = features.select(*id_cols, parse_parts(F.col(geometry_type), F.col(coordinates)).alias("_parts"))
    rings = (parts.select(*id_cols, F.posexplode("_parts").alias("part", "_rings"))
             .select(*id_cols, "part", F.posexplode("_rings").alias("ring", "_v")))
    n = F.size("_v")
    idx = F.sequence(F.lit(0), n - 1)
    edges = F.transform(idx, lambda i: F.struct(
        F.col("_v")[i][0].alias("x1"), F.col("_v")[i][1].alias("y1"),
        F.col("_v")[(i + 1) % n][0].alias("x2"), F.col("_v")[(i + 1) % n][1].alias("y2")))
    out = (rings.where(n >= 2).select(*id_cols, "part", "ring", F.explode(edges).alias("e"))
           .select(*id_cols, "part", "ring", "e.x1", "e.y1", "e.x2", "e.y2"))
    return out.where((F.col("x1") != F.col("x2")) | (F.col("y1") != F.col("y2")))


def band_of(lat: Column, band: float) -> Column:
    return F.floor(lat / F.lit(band)).cast("long")


def banded_edges(edges: DataFrame, group_cols: Sequence[str], band: float = DEFAULT_BAND) -> DataFrame:
    """Edge arrays per `group_cols` and latitude band, with the group's bounding box."""
    bbox = edges.groupBy(*group_cols).agg(
        F.least(F.min("x1"), F.min("x2")).alias("min_x"), F.greatest(F.max("x1"), F.max("x2")).alias("max_x"),
        F.least(F.min("y1"), F.min("y2")).alias("min_y"), F.greatest(F.max("y1"), F.max("y2")).alias("max_y"))
    lo = band_of(F.least("y1", "y2"), band)
    hi = band_of(F.greatest("y1", "y2"), band)
    spread = edges.withColumn("band", F.explode(F.sequence(lo, hi)))
    arrays = spread.groupBy(*group_cols, "band").agg(
        F.collect_list(F.struct("x1", "y1", "x2", "y2")).alias("edges"))
    return arrays.join(bbox, list(group_cols))


def crossings(edges: Column, px: Column, py: Column) -> Column:
    """Number of edges crossed by the eastward ray from (px, py)."""
    def step(acc, e):
        straddles = (e["y1"] > py) != (e["y2"] > py)
        x_at = e["x1"] + (py - e["y1"]) * (e["x2"] - e["x1"]) / (e["y2"] - e["y1"])
        return acc + F.when(straddles & (px < x_at), F.lit(1)).otherwise(F.lit(0))

    return F.aggregate(edges, F.lit(0), step)


def on_boundary(edges: Column, px: Column, py: Column, tol: float = EDGE_TOLERANCE) -> Column:
    """True when (px, py) lies on some edge, within `tol` degrees."""
    t = F.lit(tol)

    def on(e):
        dx, dy = e["x2"] - e["x1"], e["y2"] - e["y1"]
        cross = dx * (py - e["y1"]) - dy * (px - e["x1"])
        length = F.sqrt(dx * dx + dy * dy)
        within_x = (px >= F.least(e["x1"], e["x2"]) - t) & (px <= F.greatest(e["x1"], e["x2"]) + t)
        within_y = (py >= F.least(e["y1"], e["y2"]) - t) & (py <= F.greatest(e["y1"], e["y2"]) + t)
        return (F.abs(cross) <= t * length) & within_x & within_y

    return F.exists(edges, on)


def inside_expr(edges: Column, px: Column, py: Column, inclusive: bool = True) -> Column:
    odd = (crossings(edges, px, py) % 2) == 1
    return (odd | on_boundary(edges, px, py)) if inclusive else odd


def checked_broadcast(bands: DataFrame, edges: Column, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Broadcast a banded polygon table only when all its rows and edges take at most `max_bytes`.

    `edges` is the number of edges in a row.

    The sum runs on the polygon side only. Beyond the bound the table is left
    to a shuffle join, which adaptive execution can split on skew.
    """
    size = bands.agg(F.sum(edges * EDGE_BYTES + ROW_BYTES)).first()[0] or 0
    return F.broadcast(bands) if size <= max_bytes else bands


def valid_point(lon: Column, lat: Column) -> Column:
    """Finite coordinates within longitude -180..180 and latitude -90..90."""
    return (lon.isNotNull() & lat.isNotNull() & ~F.isnan(lon) & ~F.isnan(lat)
            & lon.between(-180.0, 180.0) & lat.between(-90.0, 90.0))


def mark_inside(rows: DataFrame, region_edges: DataFrame, lon: str = "Longitude", lat: str = "Latitude",
                out: str = "inside") -> DataFrame:
    """Add a boolean `out`: the row's point lies inside some part of the region (`feature_no`), holes left out (never null)."""
    near = near_features(rows, region_edges, ["feature_no"], lon, lat, "_region")
    return near.withColumn(out, F.size("_region") > 0).drop("_region")


def cell_covering(feature_edges: DataFrame, feature_cols: Sequence[str], cell: float = DEFAULT_BAND) -> DataFrame:
    """Which square cells each feature part reaches into: `_band, _cell`, the part's columns and bounding box, and `edges`.

    A cell that no edge of the part comes near lies wholly inside or outside. Inside cells have no `edges`: their points need
    no test. Outside cells are left out. Other cells hold the part's edges in their latitude band.
    """
    parts = banded_edges(feature_edges, [*feature_cols, "part"], cell)
    cells = parts.withColumn("_cell", F.explode(F.sequence(band_of(F.col("min_x"), cell), band_of(F.col("max_x"), cell))))
    west, south = F.col("_cell") * F.lit(cell), F.col("band") * F.lit(cell)
    border = F.exists("edges", lambda e: (F.greatest(e["x1"], e["x2"]) >= west - EDGE_TOLERANCE)
                      & (F.least(e["x1"], e["x2"]) <= west + cell + EDGE_TOLERANCE))
    within = inside_expr(F.col("edges"), west + cell / 2, south + cell / 2, inclusive=False)
    return (cells.withColumn("_border", border).where(F.col("_border") | within)
            .withColumn("edges", F.when(F.col("_border"), F.col("edges")).otherwise(F.array().cast(parts.schema["edges"].dataType)))
            .withColumnRenamed("band", "_band").drop("_border"))


def near_features(rows: DataFrame, feature_edges: DataFrame, feature_cols: Sequence[str], lon: str, lat: str, out: str,
                  cell: float = DEFAULT_BAND) -> DataFrame:
    """Add an array `out` of the features (`feature_cols`) with the row's point inside or on them.

    Features are indexed by square cells: one row per cell holds the feature parts that reach into it (`cell_covering`).
    Each part is tested alone, so overlapping ones all count. Rows without a valid point get keys that no cell has, spread
    over tasks.
    """
    part = F.struct(*feature_cols, "min_x", "max_x", "min_y", "max_y", "edges")
    cells = cell_covering(feature_edges, feature_cols, cell).groupBy("_band", "_cell").agg(F.collect_list(part).alias("_near"))
    index = checked_broadcast(cells, F.aggregate("_near", F.lit(0), lambda n, f: n + F.size(f["edges"])))
    px, py = F.col(lon).cast("double"), F.col(lat).cast("double")
    nowhere = -F.lit(1 << 20) - F.pmod(F.monotonically_increasing_id(), F.lit(4096))
    keyed = rows.withColumns({"_band": F.when(valid_point(px, py), band_of(py, cell)).otherwise(nowhere),
                              "_cell": F.when(valid_point(px, py), band_of(px, cell))
                              .otherwise(F.lit(0)).cast("long")})
    holding = F.filter("_near", lambda f: (F.size(f["edges"]) == 0) | (
        px.between(f["min_x"], f["max_x"]) & py.between(f["min_y"], f["max_y"]) & inside_expr(f["edges"], px, py)))
    found = F.array_distinct(F.transform(holding, lambda f: F.struct(*[f[c].alias(c) for c in feature_cols])))
    return (keyed.join(index, ["_band", "_cell"], "left")
            .withColumn(out, F.coalesce(found, F.array())).drop("_band", "_cell", "_near"))
