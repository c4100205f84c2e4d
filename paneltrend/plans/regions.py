"""Region shape jobs: typed shapes, view-box filter and the dashboard map's join to stats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paneltrend.operators import geo, reports, tiles
from paneltrend.plans.inputs import stats
from paneltrend.sources.tables import read_table


def _shapes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "region_shapes")


def load_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Region shapes with typed nested coordinates, their type and point count."""
    return geo.load_regions(_shapes(spark, tables_dir))


def regions_in_view(
    spark: SparkSession, tables_dir: str, bbox: tuple[float, float, float, float] = geo.DEFAULT_VIEW
) -> DataFrame:
    """Shapes whose extent overlaps the view box, with that extent."""
    shaped = geo.extents(geo.load_regions(_shapes(spark, tables_dir)))
    return geo.regions_in_view(shaped, bbox).select("istat_id", "min_lon", "min_lat", "max_lon", "max_lat")


def region_map_tiles(spark: SparkSession, tables_dir: str, zooms: Sequence[int] = tuple(range(11))) -> DataFrame:
    """The region shapes cut into map tiles, so that a map loads only what lies in view."""
    shapes = geo.load_regions(_shapes(spark, tables_dir))
    return tiles.map_tiles(shapes, ["istat_id", "label_it"], zooms)


def _region_map(spark: SparkSession, tables_dir: str, shapes: DataFrame, how: str) -> DataFrame:
    counts = reports.region_counts(stats(spark, tables_dir))
    return geo.join_regions(shapes.select("istat_id", "label_it"), counts, how).select("istat_id", "label_it", "doc_count")


def join_regions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shapes with their number of stored stats rows; shapes without stats hidden."""
    return _region_map(spark, tables_dir, _shapes(spark, tables_dir), "inner")


def join_regions_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every shape with its number of stored stats rows, null when it has none."""
    return _region_map(spark, tables_dir, _shapes(spark, tables_dir), "left")


def dashboard_region_map(
    spark: SparkSession, tables_dir: str, bbox: tuple[float, float, float, float] = geo.DEFAULT_VIEW
) -> DataFrame:
    """The dashboard map: shapes inside the view box joined to their stored row counts."""
    shapes = _shapes(spark, tables_dir)
    shaped = geo.extents(geo.load_regions(shapes))
    in_view = geo.regions_in_view(shaped, bbox).select("istat_id", "label_it")
    return _region_map(spark, tables_dir, in_view, "inner")


# Reference SQL (DuckDB dialect) over the same tables, used by the tests to check the plans above.

_EXTENTS_SQL = """
WITH pts AS (
  SELECT istat_id, label_it,
    CASE WHEN json_extract_string(geometry, '$.type') = 'Polygon'
         THEN CAST([json_extract(geometry, '$.coordinates')] AS DOUBLE[][][][])
         ELSE CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][]) END AS polygons
  FROM region_shapes),
flat AS (SELECT istat_id, label_it, flatten(flatten(polygons)) AS p FROM pts),
ext AS (
  SELECT istat_id, label_it,
    list_min(list_transform(p, lambda q: q[1])) AS min_lon, list_min(list_transform(p, lambda q: q[2])) AS min_lat,
    list_max(list_transform(p, lambda q: q[1])) AS max_lon, list_max(list_transform(p, lambda q: q[2])) AS max_lat
  FROM flat)
"""

REGIONS_IN_VIEW_SQL = (
    _EXTENTS_SQL
    + """
SELECT istat_id, min_lon, min_lat, max_lon, max_lat FROM ext
WHERE min_lon <= 12 AND max_lon >= 8 AND min_lat <= 42 AND max_lat >= 38
"""
)

JOIN_REGIONS_SQL = """
SELECT r.istat_id, r.label_it, c.doc_count
FROM region_shapes r JOIN (SELECT region, COUNT(*) AS doc_count FROM stats_history GROUP BY region) c
  ON r.istat_id = c.region
"""

JOIN_REGIONS_LEFT_SQL = """
SELECT r.istat_id, r.label_it, c.doc_count
FROM region_shapes r LEFT JOIN (SELECT region, COUNT(*) AS doc_count FROM stats_history GROUP BY region) c
  ON r.istat_id = c.region
"""

DASHBOARD_REGION_MAP_SQL = (
    _EXTENTS_SQL
    + """
SELECT e.istat_id, e.label_it, c.doc_count
FROM ext e JOIN (SELECT region, COUNT(*) AS doc_count FROM stats_history GROUP BY region) c ON e.istat_id = c.region
WHERE e.min_lon <= 12 AND e.max_lon >= 8 AND e.min_lat <= 42 AND e.max_lat >= 38
"""
)

LOAD_REGIONS_SQL = """
WITH pts AS (
  SELECT istat_id, iso_3166_2, label_en, label_it, json_extract_string(geometry, '$.type') AS geometry_type,
    CASE WHEN json_extract_string(geometry, '$.type') = 'Polygon'
         THEN CAST([json_extract(geometry, '$.coordinates')] AS DOUBLE[][][][])
         ELSE CAST(json_extract(geometry, '$.coordinates') AS DOUBLE[][][][]) END AS polygons
  FROM region_shapes)
SELECT *, CAST(len(flatten(flatten(polygons))) AS INTEGER) AS n_points FROM pts
"""
