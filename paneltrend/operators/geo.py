"""Region shapes: typed coordinates from GeoJSON, extents, view-box filter and joins to metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

POLYGONS_TYPE = "array<array<array<array<double>>>>"


def geojson_polygons(geometry: Column) -> tuple[Column, Column]:
    """The GeoJSON type and the geometry as a list of polygons (rings of [lon, lat] points).

    ``coordinates`` is first read as raw JSON text, then typed: a Polygon is
    wrapped into a one-element list, a MultiPolygon keeps its list.
    """
    g = F.from_json(geometry, "type string, coordinates string")
    coords = g["coordinates"]
    as_multi = F.when(g["type"] == "Polygon", F.concat(F.lit("["), coords, F.lit("]"))).otherwise(coords)
    return g["type"], F.from_json(as_multi, POLYGONS_TYPE)


def load_regions(features: DataFrame, geometry: str = "geometry") -> DataFrame:
    """Shapes with codes, labels, ``geometry_type``, typed ``polygons`` and ``n_points``."""
    kind, polygons = geojson_polygons(F.col(geometry))
    typed = features.select(
        "istat_id", "iso_3166_2", "label_en", "label_it", kind.alias("geometry_type"), polygons.alias("polygons")
    )
    return typed.select("*", F.size(F.flatten(F.flatten("polygons"))).cast("int").alias("n_points"))


def extents(regions: DataFrame, polygons: str = "polygons") -> DataFrame:
    """Add the bounding box of every point of every ring: min/max longitude and latitude."""
    points = F.flatten(F.flatten(F.col(polygons)))
    lon = F.transform(points, lambda p: p[0])
    lat = F.transform(points, lambda p: p[1])
    return regions.select(
        "*",
        F.array_min(lon).alias("min_lon"),
        F.array_min(lat).alias("min_lat"),
        F.array_max(lon).alias("max_lon"),
        F.array_max(lat).alias("max_lat"),
    )


DEFAULT_VIEW = (8.0, 38.0, 12.0, 42.0)


def regions_in_view(regions: DataFrame, bbox: tuple[float, float, float, float] = DEFAULT_VIEW) -> DataFrame:
    """Shapes (with extents) whose box overlaps ``bbox`` = (min_lon, min_lat, max_lon, max_lat).

    Touching edges count. Bounding-box overlap is a superset of exact intersection.
    """
    min_lon, min_lat, max_lon, max_lat = bbox
    return regions.where(
        (F.col("min_lon") <= F.lit(max_lon))
        & (F.col("max_lon") >= F.lit(min_lon))
        & (F.col("min_lat") <= F.lit(max_lat))
        & (F.col("max_lat") >= F.lit(min_lat))
    )


def join_regions(regions: DataFrame, metrics: DataFrame, how: str = "inner") -> DataFrame:
    """Shapes joined to per-region metrics on ``istat_id = region`` (exact text).

    ``how="inner"`` hides shapes without metrics; ``"left"`` keeps them with nulls.
    Metrics of regions without a shape never appear.
    """
    m = metrics.withColumnRenamed("region", "istat_id")
    return regions.join(m, "istat_id", how)
