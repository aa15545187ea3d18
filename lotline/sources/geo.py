"""Region outline and school-district layers as edge tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotline.functions.text import strip
from lotline.operators.spatial import polygon_edges
from lotline.rules import DISTRICT_LAYERS


def region_feature(boundary: DataFrame, feature_no: int = 0) -> DataFrame:
    """The region polygon: only the given feature (others, like envelopes, are ignored)."""
    return boundary.where(F.col("feature_no") == feature_no)


def region_edges(boundary: DataFrame, feature_no: int = 0) -> DataFrame:
    return polygon_edges(region_feature(boundary, feature_no), ["feature_no"])


def district_features(districts: DataFrame, layers: Sequence[str] = DISTRICT_LAYERS) -> DataFrame:
    """District features with a geometry in the known layers; names and codes trimmed, null as ''."""
    return districts.where(
        F.col("coordinates").isNotNull() & F.col("geometry_type").isin("Polygon", "MultiPolygon")
        & F.col("DistrictType").isin(*layers)
    ).select(
        "feature_no",
        F.col("DistrictType").alias("layer"),
        F.coalesce(strip("DistrictName"), F.lit("")).alias("name"),
        F.coalesce(strip("CDCode"), F.lit("")).alias("code"),
        "geometry_type", "coordinates",
    )


def district_edges(districts: DataFrame, layers: Sequence[str] = DISTRICT_LAYERS) -> DataFrame:
    return polygon_edges(district_features(districts, layers), ["feature_no", "layer", "name", "code"])


def _vertex_stats(features: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Parts, vertices (closing vertices included) and bounding box per group."""
    from lotline.operators.spatial import parse_parts

    parts = features.select(*group_cols, "feature_no",
                            parse_parts(F.col("geometry_type"), F.col("coordinates")).alias("_parts"))
    rings = parts.select(*group_cols, "feature_no", F.explode("_parts").alias("_rings"))
    verts = rings.select(*group_cols, "feature_no", F.explode("_rings").alias("_ring")).select(
        *group_cols, "feature_no", F.explode("_ring").alias("_v"))
    part_counts = rings.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("parts"),
                                                 F.count_distinct("feature_no").alias("features"))
    bbox = verts.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("vertices"), F.min(F.col("_v")[0]).alias("min_lon"),
        F.min(F.col("_v")[1]).alias("min_lat"), F.max(F.col("_v")[0]).alias("max_lon"),
        F.max(F.col("_v")[1]).alias("max_lat"))
    return part_counts.join(bbox, list(group_cols), "left")


def boundary_summary(boundary: DataFrame, districts: DataFrame, feature_no: int = 0,
                     layers: Sequence[str] = DISTRICT_LAYERS) -> DataFrame:
    """The region outline (one row) and district features per layer: parts, vertices, bounding box."""
    region = region_feature(boundary, feature_no).withColumn("layer", F.lit("Region"))
    r = _vertex_stats(region, ["layer"]).join(
        region.groupBy("layer").agg(F.first("geometry_type").alias("geometry_type")), "layer")
    d = _vertex_stats(district_features(districts, layers), ["layer"]).withColumn(
        "geometry_type", F.lit(None).cast("string"))
    cols = ["layer", "features", "geometry_type", "parts", "vertices", "min_lon", "min_lat", "max_lon", "max_lat"]
    return r.select(*cols).unionByName(d.select(*cols)).select(
        "layer", F.col("features").cast("long"), "geometry_type", F.col("parts").cast("long"),
        F.col("vertices").cast("long"), "min_lon", "min_lat", "max_lon", "max_lat")
