"""Mosaic, grouping, release and report jobs against plain Python versions."""

import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from noctua.operators import places as P
from noctua.operators import raster as R
from noctua.plans import inputs, jobs, mosaic
from noctua.sources.tables import Tables
from noctua.streaming.ingest import merge_batch

RADIUS = 6378137.0


def mosaic_grid(folder, year):
    """Value of every mosaic cell by its position on the common grid, and its key."""
    tiles = pd.read_parquet(os.path.join(folder, "mosaic_tiles.parquet"))
    west, north = tiles.west.min(), tiles.north.max()
    tiles = tiles[tiles.year == year].set_index("tile_id")
    cells = {}
    for r in pd.read_parquet(os.path.join(folder, "mosaic_pixels.parquet")).itertuples():
        if r.tile_id in tiles.index:
            t = tiles.loc[r.tile_id]
            at = (round((north - t.north) / t.dy) + r.px_row, round((t.west - west) / t.dx) + r.px_col)
            bad = math.isnan(r.value) or r.value == t.nodata
            cells[at] = (None if bad else r.value, (r.tile_id, r.px_row, r.px_col))
    dx, dy = tiles.dx.iloc[0], tiles.dy.iloc[0]

    def cell_of(lon, lat):
        if abs(lat) >= 90:
            return None
        x, y = RADIUS * math.radians(lon), RADIUS * math.log(math.tan(math.pi / 4 + math.radians(lat) / 2))
        at = math.floor((north - y) / dy), math.floor((x - west) / dx)
        return at if at in cells else None
    return cells, cell_of


def components_of(nodes, linked):
    group, left = {}, set(nodes)
    while left:
        start = left.pop()
        found, todo = [start], [start]
        while todo:
            near = [n for n in linked(todo.pop(), left)]
            left -= set(near)
            todo += near
            found += near
        group[start] = found
    return list(group.values())


def test_mosaic_light_of_every_place(spark, sf0001):
    (old, _), (new, cell_of) = mosaic_grid(sf0001, 2022), mosaic_grid(sf0001, 2023)
    rows = mosaic.mosaic_place_light(spark, sf0001).collect()
    assert len(rows) == P.valid_current_places(Tables(spark, sf0001).places).count()
    for r in rows:
        at = cell_of(r.longitude, r.latitude)
        before, after = (old[at][0] or 0.0, new[at][0] or 0.0) if at else (0.0, 0.0)
        assert (r.tile_id, r.px_row, r.px_col) == (new[at][1] if at else (None, None, None))
        assert (r.light_before, r.light_after, r.change) == (before, after, after - before)


def test_settlements_cross_tile_seams(spark, sf0001):
    (old, _), (new, cell_of) = mosaic_grid(sf0001, 2022), mosaic_grid(sf0001, 2023)
    value = lambda cells, at: cells[at][0] if at in cells else None
    lit = {at for at, (v, _) in new.items() if v is not None and v > 5}
    sides = lambda c, left: {(c[0] + 1, c[1]), (c[0] - 1, c[1]), (c[0], c[1] + 1), (c[0], c[1] - 1)} & left
    places = [cell_of(r.longitude, r.latitude) for r in P.valid_current_places(Tables(spark, sf0001).places).collect()]
    expected = {}
    for cells in components_of(lit, sides):
        change = [new[c][0] - old[c][0] for c in cells if value(old, c) is not None]
        expected[min(new[c][1] for c in cells)] = (
            len(cells), sum((value(old, c) or 0) <= 5 for c in cells), sum(new[c][0] for c in cells),
            np.mean(change) if change else None, sum(p in set(cells) for p in places))
    got = {tuple(r[:3]): tuple(r[3:]) for r in mosaic.settlement_growth(spark, sf0001).collect()}
    assert got.keys() == expected.keys()
    for key, row in got.items():
        assert row == pytest.approx(expected[key])


def test_release_update_gives_the_table_of_all_releases(spark, sf0001, tmp_path):
    out = str(tmp_path / "update")
    changes = jobs.release_update(spark, sf0001, out)
    columns = ["fsq_id", "latitude", "longitude", "category_name", "category_group", "luminosity"]
    whole = {tuple(r) for r in inputs.integrated_points(spark, sf0001).select(*columns).collect()}
    assert {tuple(r) for r in spark.read.parquet(f"{out}/updated").select(*columns).collect()} == whole
    stored = {r.fsq_id: r for r in spark.read.parquet(f"{out}/stored").collect()}
    new = {r[0]: r for r in whole}
    for r in changes.collect():
        old, now = stored.get(r.fsq_id), new.get(r.fsq_id)
        expected = "added" if not old else "removed" if not now else "unchanged" if tuple(old)[1:4] == now[1:4] else "changed"
        assert r.status == expected
    assert changes.count() == len(stored.keys() | new.keys())


def test_table_report_refuses_bad_tables(spark, sf0001):
    points = inputs.clustered_points(spark, sf0001)
    with pytest.raises(ValueError, match="luminosity"):
        jobs.table_report(points.drop("luminosity"))
    with pytest.raises(ValueError, match="stored 2 times"):
        jobs.table_report(points.unionByName(points.limit(1)))


def test_unknown_reference_system_fails(spark, sf0001):
    t = Tables(spark, sf0001)
    scenes = R.scenes(t.light_tiles).withColumn("crs", F.lit("EPSG:9999"))
    with pytest.raises(Exception, match="unsupported reference system"):
        R.locate(t.places, scenes).select("tile_id").collect()


def test_stored_places_keep_their_number_of_buckets(spark, sf0001, tmp_path):
    places = Tables(spark, sf0001).places.limit(50)
    merge_batch(places, 0, str(tmp_path / "table"), buckets=6)
    with pytest.raises(ValueError, match="6 buckets"):
        merge_batch(places, 1, str(tmp_path / "table"), buckets=4)
