"""Map tiles against points drawn at random, and downloads against files on disk."""

from __future__ import annotations

import datetime as dt
import random

from paneltrend.operators import tiles
from paneltrend.operators.geo import load_regions
from paneltrend.plans.fetching import download_runs
from paneltrend.sources.downloads import download, fetch_url, missing_files


def _inside(shape, x: float, y: float) -> bool:
    """Whether a ray to the right crosses the closed rings of one polygon an odd number of times."""

    def crossings(polygon) -> int:
        edges = [(a, b) for ring in polygon for a, b in zip(ring, ring[1:], strict=False)]
        return sum((a[1] < y) != (b[1] < y) and a[0] + (b[0] - a[0]) * (y - a[1]) / (b[1] - a[1]) > x for a, b in edges)

    return any(crossings(polygon) % 2 for polygon in shape)


def _made_up_shapes(rnd: random.Random) -> list:
    def ring(lon, lat, size, n):
        points = [[lon + rnd.uniform(-size, size), lat + rnd.uniform(-size, size)] for _ in range(n)]
        return [*points, points[0]]

    shapes = [[[ring(8, 40, 3, 9), ring(8, 40, 1, 4)], [ring(20, 42, 2, 5)]], [[ring(-120, -50, 30, 30)]], [[ring(0, 0, 0.01, 4)]]]
    square = [[0.0, 0.0], [22.5, 0.0], [22.5, 20.0], [0.0, 20.0], [0.0, 0.0]]
    return [*shapes, [[square]], [[square, square]], []]


def test_tiles_cover_the_same_points_as_the_shapes(spark):
    rnd = random.Random(8)
    shapes = _made_up_shapes(rnd)
    regions = spark.createDataFrame([(str(i), s) for i, s in enumerate(shapes)] + [("null", None)], "id string, polygons array<array<array<array<double>>>>")
    rows = tiles.map_tiles(regions, ["id"], zooms=[2, 3, 6]).collect()
    found = {(r.zoom, r.x, r.y, r.id): r.shape for r in rows}
    assert len(found) == len(rows) and {r.id for r in rows} == {"0", "1", "2", "3"}
    assert all(0 <= c <= 1 for r in rows for polygon in r.shape for ring in polygon for p in ring for c in p)
    for i, shape in enumerate(shapes):
        plane = [[[tiles.on_map(*p) for p in ring] for ring in polygon] for polygon in shape]
        points = [p for polygon in plane for ring in polygon for p in ring]
        for _ in range(400 if points else 0):
            a, b = rnd.choice(points), rnd.choice(points)
            u, v = (a[0] + b[0]) / 2 + rnd.uniform(-1e-3, 1e-3), (a[1] + b[1]) / 2 + rnd.uniform(-1e-3, 1e-3)
            for zoom in (2, 3, 6):
                x, y = u * 2**zoom, v * 2**zoom
                assert _inside(found.get((zoom, int(x), int(y), str(i)), []), x % 1, y % 1) == _inside(plane, u, v)
    # The square ends on a tile's edge: the next tile holds none of it.
    assert {(r.x, r.y) for r in rows if r.id == "3" and r.zoom == 3} == {(4, 3)}


def test_rings_that_touch_a_tile_only_cover_nothing():
    assert not tiles.covers([[(0.0, 0.0), (0.0, 1.0), (0.0, 0.5)]])
    assert tiles.covers([[(0.0, 0.0), (1.0, 1.0), (1.0, 0.0), (0.0, 1.0)]])  # a bow tie
    assert tiles.tiles_of([], [0]) is not None and list(tiles.tiles_of([], [0])) == []


def test_shapes_of_the_tables_become_tiles(spark, data_dir):
    shapes = load_regions(spark.read.parquet(f"{data_dir}/sf0.01/region_shapes.parquet"))
    found = tiles.map_tiles(shapes, ["istat_id"], zooms=[0, 5]).groupBy("zoom").count().collect()
    counts = {r.zoom: r["count"] for r in found}
    assert counts[0] == shapes.count() <= counts[5]


def test_a_calendar_of_file_addresses_is_downloaded(spark, tmp_path):
    days = [dt.date(2024, 1, 1) + dt.timedelta(days=i) for i in range(9)]
    for day in days[::2]:
        (tmp_path / f"d-{day:%Y%m%d}.csv").write_bytes(f"a,b\r\n{day},é\n".encode())
    template = f"file://{tmp_path}/d-%s.csv"
    runs = [(1, "production", days[7], None, None), (2, "production", days[8], None, None), (3, "simulation", days[8], days[0], days[1]), (4, "other", days[8], None, None)]
    calendar = spark.createDataFrame([(*r, template) for r in runs], "run_id long, mode string, run_date date, start_date date, end_date date, url_template string")
    rows = {r.url[-12:-4]: r for r in download_runs(calendar, pause=0).collect()}
    assert {d: (r.n_runs, r.attempts, r.status) for d, r in rows.items()} == {
        f"{day:%Y%m%d}": ((day >= days[0] and day < days[7]) + (days[1] <= day) + (day <= days[1]), 1, 404 if i % 2 else 200) for i, day in enumerate(days[:8])
    }
    assert rows["20240101"].message == "a,b\r\n2024-01-01,é\n" and rows["20240102"].message is None


def test_failed_requests_are_repeated(spark):
    def fetch(url, request):
        return {"a": (200, b""), "b": (500 if request < 3 else 200, b"x"), "c": (503, None), "d": (404, None)}[url]

    addresses = spark.createDataFrame([(u, 7) for u in "abcd"], "url string, n int")
    got = download(addresses, fetch, pause=0)
    assert {tuple(r) for r in got.collect()} == {("a", 7, 1, 200, ""), ("b", 7, 3, 200, "x"), ("c", 7, 3, 503, None), ("d", 7, 1, 404, None)}
    assert {r.url for r in missing_files(got).collect()} == {"c", "d"}
    assert fetch_url("no address", 1) == (404, None) and fetch_url("file:///no/such/file", 1) == (404, None)
