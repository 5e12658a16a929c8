"""Heat surface, tests in localities and light inside outlines against plain computations."""

import math
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from noctua.operators.heat import fading, heat_surface
from noctua.operators.outlines import cell_statistics, hull
from noctua.operators.rank_test import group_tests, rank_sum_tail
from noctua.plans import regions
from noctua.plans.inputs import integrated_points, tables, with_luminosity
from noctua.operators.places import valid_current_places


def test_heat_is_the_sum_over_all_places(spark):
    rng = np.random.default_rng(1)
    lon, lat = rng.normal(0.0, 0.12, 60), rng.normal(0.0, 0.12, 60)  # around a corner of four tiles
    light = rng.choice([0.0, 1.5, 7.0], 60)
    lon[:5], lat[:5] = lon[0], lat[0]
    n = 256 << 10
    x = np.floor(n * (lon + 180) / 360)
    y = np.floor(n * (1 - np.log(np.tan(np.pi / 4 + np.radians(lat) / 2)) / np.pi) / 2)
    expected = {}
    for px, py, value in zip(x, y, light):
        for dx in range(-35, 36):
            for dy in range(-35, 36):
                d = math.hypot(dx, dy)
                if value and d < 35:
                    expected[px + dx, py + dy] = expected.get((px + dx, py + dy), 0) + value * min(1, (35 - d) / 30)
    df = spark.createDataFrame(list(zip(lon.tolist(), lat.tolist(), light.tolist())), "longitude double, latitude double, luminosity double")
    got = {(r.x, r.y): r.heat for r in heat_surface(df).collect()}
    assert got == pytest.approx(expected) and fading(20, 15).shape == (69, 69)


def u_of(group, other):
    return sum((a > b) + (a == b) / 2 for a in group for b in other)


@pytest.mark.parametrize("values", [[1, 2, 3, 4, 5, 6, 7], [0, 0, 0, 1, 1, 5, 9, 9], [3, 1, 1], [0, 0, 0, 0, 2]])
def test_exact_p_counts_every_choice(values):
    _, sizes = np.unique(values, return_counts=True)
    for size in range(1, len(values)):
        us = []
        for chosen in combinations(range(len(values)), size):
            us.append(u_of([values[i] for i in chosen], [v for i, v in enumerate(values) if i not in chosen]))
        off = np.abs(np.array(us) - size * (len(values) - size) / 2)
        for o in set(off):
            assert rank_sum_tail(sizes, min(size, len(values) - size), o) == pytest.approx((off >= o - 1e-9).mean(), abs=1e-9)


def test_large_areas_are_rounded_within_tolerance(monkeypatch):
    sizes = np.ones(3000, int)
    fine = [rank_sum_tail(sizes, 8, off) for off in (100, 3000, 9000)]
    assert fine[0] > fine[1] > fine[2] > 0
    monkeypatch.setattr("noctua.operators.rank_test.STEPS", 3000)
    assert [rank_sum_tail(sizes, 8, off) for off in (100, 3000, 9000)] == pytest.approx(fine, abs=1e-3)


def test_groups_of_a_locality(spark, sf0001):
    points = integrated_points(spark, sf0001).select("locality", "category_group", "luminosity").toPandas()
    points = points[points.locality.fillna("").str.strip() != ""]
    got = regions.locality_category_test(spark, sf0001).collect()
    assert {(r.locality, r.category_group) for r in got} == set(zip(points.locality, points.category_group))
    for r in got:
        area = points[points.locality == r.locality]
        own, other = (area[(area.category_group == r.category_group) == k].luminosity for k in (True, False))
        assert (r.n1, r.n2, r.exact) == (len(own), len(other), min(len(own), len(other)) <= 8)
        assert (r["mean"], r["median"]) == pytest.approx((own.mean(), own.median()))
        if len(other) and area.luminosity.nunique() > 1:
            assert r.u == u_of(own, other) and r.significant == (r.p < 0.05)
        else:
            assert (r.u, r.p, r.significant) == (None, None, None)
    two = spark.createDataFrame([("a", g, float(v)) for g, v in zip("xxyyyyyyyyyxxxxxxxxx", range(20))], "l string, g string, v double")
    assert len({round(r.p, 12) for r in group_tests(two, "l", "g", "v").collect()}) == 1


def inside(shape, x, y):
    turns = [(b[0] - a[0]) * (y - a[1]) - (b[1] - a[1]) * (x - a[0]) for a, b in zip(shape, np.roll(shape, -1, axis=0))]
    return min(turns) >= 0


def test_cells_inside_outlines(spark, sf0001):
    t = tables(spark, sf0001)
    places = with_luminosity(valid_current_places(t.places), t, None).where("tile_id IS NOT NULL").select("locality", "longitude", "latitude").toPandas()
    tile = t.light_tiles.where("year = 2023").toPandas().iloc[0]
    cells = t.light_pixels.where(f"tile_id = {tile.tile_id}").distinct().toPandas().drop_duplicates(["px_row", "px_col"])
    cells.loc[cells.value == tile.nodata, "value"] = np.nan
    x, y = tile.west + (cells.px_col + 0.5) * tile.dx, tile.north - (cells.px_row + 0.5) * tile.dy
    expected = {}
    for name, own in places.groupby("locality"):
        if name.strip():
            shape = hull(own[["longitude", "latitude"]].to_numpy())
            within = np.array([len(shape) > 2 and inside(shape, a, b) for a, b in zip(x, y)])
            v = cells.value[within].dropna()
            expected[name] = [len(own), within.sum(), len(v), *((v.mean(), v.median(), v.sum()) if len(v) else (None,) * 3)]
    got = {r[0]: list(r)[1:] for r in regions.locality_outline_light(spark, sf0001).collect()}
    assert got.keys() == expected.keys() and any(v[1] for v in got.values())
    for name in got:
        assert pd.Series(got[name], dtype=float).to_numpy() == pytest.approx(pd.Series(expected[name], dtype=float).to_numpy(), nan_ok=True)


def test_cells_of_overlapping_groups(spark):
    """Groups share cells and reach over bands and tiles; some cells are missing or NULL."""
    rng = np.random.default_rng(3)
    light = {(t, r, c): v for t in (1, 2) for r in range(70) for c in range(50)
             if (v := rng.choice([0.0, 7.5, rng.gamma(1.0), None, "missing"], p=[0.2, 0.1, 0.6, 0.05, 0.05])) != "missing"}
    spans = [("wide", t, r, 0, 49) for t in (1, 2) for r in range(70)] + [("part", 1, r, 10, 10 + r) for r in range(25, 36)]
    spans += [("two", 2, 69, 3, 4), ("outside", 3, 5, 0, 9)]
    cells = spark.createDataFrame([(*k, None if v is None else float(v)) for k, v in light.items()], "tile_id long, px_row int, px_col int, value double")
    got = {r[0]: list(r)[1:] for r in cell_statistics(
        spark.createDataFrame(spans, "name string, tile_id long, px_row int, c0 int, c1 int"), cells, "name").collect()}
    assert got.keys() == {"wide", "part", "two", "outside"}
    for name in got:
        own = [light.get((t, r, c)) for n, t, r, c0, c1 in spans if n == name for c in range(c0, c1 + 1)]
        v = np.array([x for x in own if x is not None], float)
        assert got[name][:2] == [len(own), len(v)]
        assert got[name][2:] == ([pytest.approx(x, rel=1e-12) for x in (v.mean(), np.median(v), v.sum())] if len(v) else [None] * 3)


def test_heat_tiles_are_written(spark, sf0001, tmp_path):
    rows = regions.heat_surface(spark, sf0001, out=str(tmp_path / "heat"))
    assert rows.count() == rows.select("x", "y").distinct().count() > 3000
    assert list((tmp_path / "heat").glob("tile_x=*/tile_y=*/*.parquet"))
