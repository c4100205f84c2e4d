"""Shapes cut into the square tiles of a web map.

A shape covers a point if a ray from it crosses the rings of one of its polygons an odd number of times,
so holes and rings that cross themselves need no special care: each ring is clipped on its own, and
where clipping folds it along a tile's edge it covers nothing.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

TINY = 1e-12  # of a tile's side; thinner parts come from rounding

Ring = list[tuple[float, float]]
Shape = list[list[Ring]]


def on_map(lon: float, lat: float) -> tuple[float, float]:
    """A place on the map's plane, where the world is the square from (0, 0) to (1, 1)."""
    b = math.radians(lat)
    return (lon + 180) / 360, (1 - math.log(math.tan(b) + 1 / math.cos(b)) / math.pi) / 2


def cut_ring(ring: Ring, axis: int, limit: float, sign: int) -> Ring:
    """The part of an open ring where ``sign`` * (coordinate - ``limit``) >= 0, joined along the limit."""
    kept: Ring = []
    for i, p in enumerate(ring):
        q = ring[i - 1]
        a, b = sign * (q[axis] - limit), sign * (p[axis] - limit)
        if (a < 0) != (b < 0):
            across = q[1 - axis] + (p[1 - axis] - q[1 - axis]) * (a / (a - b))
            kept.append((limit, across) if axis == 0 else (across, limit))
        if b >= 0:
            kept.append(p)
    return kept


def covers(polygon: list[Ring]) -> bool:
    """Whether the rings of a polygon cover any area.

    Between two neighbouring heights of vertices the edges are straight. If they pair up on two lines
    there, they lie on each other everywhere and cover nothing.
    """
    edges = np.array([(*a, *b) for ring in polygon for a, b in zip(ring, ring[1:] + ring[:1], strict=True) if a[1] != b[1]]).reshape(-1, 4)
    heights = np.unique(edges[:, [1, 3]])
    gaps = np.diff(heights)
    for i in np.argsort(-gaps):
        if gaps[i] <= TINY:
            break
        for share in (0.31, 0.62):
            y = heights[i] + share * gaps[i]
            x0, y0, x1, y1 = edges[(edges[:, 1] < y) != (edges[:, 3] < y)].T
            x = np.sort(x0 + (x1 - x0) * (y - y0) / (y1 - y0))
            if (x[1::2] - x[::2]).max(initial=0) > TINY:
                return True
    return False


def cut_shape(shape: Shape, x: float, y: float, size: float) -> Shape:
    """What a square covers of a shape, scaled so that the square goes from (0, 0) to (1, 1)."""
    found = []
    for polygon in shape:
        rings = []
        for ring in polygon:
            for axis, low in ((0, x), (1, y)):
                ring = cut_ring(cut_ring(ring, axis, low, 1), axis, low + size, -1)
            if len(ring) > 2:
                rings.append([((px - x) / size, (py - y) / size) for px, py in ring])
        if rings and covers(rings):
            found.append(rings)
    return found


def tiles_of(shape: Shape, zooms: Sequence[int]) -> Iterator[tuple[int, int, int, Shape]]:
    """Zoom, x and y of each tile that a shape on the map's plane covers in part, with that part.

    Each tile is cut from the one above it, so the work follows the tiles that the shape really covers.
    """
    first, last = min(zooms), max(zooms)
    whole = [[[(px * 2**first, py * 2**first) for px, py in ring] for ring in polygon] for polygon in shape]
    points = np.array([p for polygon in whole for ring in polygon for p in ring]).reshape(-1, 2)
    if not len(points):
        return
    (x0, y0), (x1, y1) = np.floor(points.min(0)).astype(int).tolist(), np.ceil(points.max(0)).astype(int).tolist()
    open_tiles = [(first, x, y, cut_shape(whole, x, y, 1)) for x in range(x0, max(x1, x0 + 1)) for y in range(y0, max(y1, y0 + 1))]
    while open_tiles:
        zoom, x, y, part = open_tiles.pop()
        if not part:
            continue
        if zoom in zooms:
            yield zoom, x, y, part
        if zoom < last:
            open_tiles += [(zoom + 1, 2 * x + i, 2 * y + j, cut_shape(part, i / 2, j / 2, 0.5)) for i in (0, 1) for j in (0, 1)]


def map_tiles(regions: DataFrame, keep: Sequence[str], zooms: Sequence[int] = tuple(range(11))) -> DataFrame:
    """One row per map tile and region that covers a part of it: zoom, x, y, the ``keep`` columns and ``shape``.

    ``regions`` has ``polygons`` as ``geo.load_regions`` gives them. ``shape`` is the covered part: polygons of
    closed rings of [x, y] points, 0 to 1 within the tile. Regions without a shape give no rows.
    """

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for i, polygons in enumerate(part["polygons"]):
                shape = [[[on_map(p[0], p[1]) for p in ring[:-1]] for ring in polygon] for polygon in polygons] if polygons is not None else []
                rows = [(z, x, y, [[[*map(list, ring), list(ring[0])] for ring in polygon] for polygon in cut]) for z, x, y, cut in tiles_of(shape, zooms)]
                found = pd.DataFrame(rows, columns=["zoom", "x", "y", "shape"])
                yield found.assign(**{c: part[c].iloc[i] for c in keep})[["zoom", "x", "y", *keep, "shape"]]

    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in regions.select(*keep).schema]
    schema = ", ".join(["zoom int", "x int", "y int", *kept, "shape array<array<array<array<double>>>>"])
    return regions.select(*keep, "polygons").mapInPandas(run, schema)
