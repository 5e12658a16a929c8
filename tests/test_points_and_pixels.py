"""Edge cases of the shared inputs on a hand-built world."""

import math

import pytest

from noctua.plans import analysis, layers, light, places
from noctua.sources.tables import MissingColumnError, read_places
from world import write_world


@pytest.fixture(scope="module")
def world(tmp_path_factory):
    return write_world(str(tmp_path_factory.mktemp("world")))


def by_id(df):
    return {r["fsq_id"]: r for r in df.collect()}


def test_study_points_edges_and_releases(spark, world):
    got = by_id(places.bbox_filter(spark, world))
    # Edges are inclusive; missing, NaN and moved points are out; repeats once;
    # a place seen only in the older release is current.
    assert set(got) == {"a01", "a02", "a03", "a04", "a05", "a06", "a07", "a08", "a13", "a14", "a15", "a17", "a18"}
    # The newer release wins even though the older row was refreshed later.
    assert places.categorize_pois(spark, world).where("fsq_id = 'a13'").first().category_name == "Pharmacy"
    assert "a17" in by_id(places.categorize_pois(spark, world))


def test_category_groups_are_exact(spark, world):
    g = {r.fsq_id: r.category_group for r in places.categorize_pois(spark, world).collect()}
    assert g["a01"] == "Education" and g["a05"] == "Other"      # 'school' is not 'School'
    assert g["a08"] == "Other" and g["a07"] == "Other"          # trailing space, null
    assert g["a15"] == "Commercial" and g["a06"] == "Essential Services"


def test_pixel_of_point_edges_and_nodata(spark, world):
    raw = by_id(light.raster_sample_raw(spark, world))
    assert (raw["a01"].px_row, raw["a01"].px_col) == (0, 0)      # west edge belongs to the cell
    assert raw["a02"].px_row == 0                                 # north edge too
    assert raw["a03"].tile_id is None and raw["a04"].tile_id is None  # east and south edges do not
    filled = {r.fsq_id: r.luminosity for r in light.raster_sample_filled(spark, world).collect()}
    assert filled["a03"] == 0.0 and filled["a04"] == 0.0
    assert raw["a18"].value == 150.0
    # a05 and a06 share cell (1, 0) with a18.
    assert raw["a05"].px_row == 1 and raw["a05"].px_col == 0
    nan_cell = [r for r in raw.values() if (r.px_row, r.px_col) == (0, 1)]
    assert all(r.value is None for r in nan_cell)


def test_zones_are_closed_on_the_right(spark, world):
    z = {(r.px_row, r.px_col): (r.value, r.zone, r.zone_name) for r in light.luminosity_zones(spark, world).collect()}
    assert z[(0, 1)][1] == 0 and z[(0, 1)][2] is None
    assert z[(0, 3)][1] == 1           # negative
    assert z[(1, 1)][1] == 1           # exactly 1
    assert z[(2, 2)][1] == 2           # next double above 1
    assert z[(1, 2)][1] == 2           # exactly 5
    assert z[(1, 3)][1] == 3           # exactly 15
    assert z[(2, 0)][1] == 4           # exactly 35
    assert z[(2, 1)][1] == 5 and z[(2, 1)][2] == "Very High"
    assert len(z) == 16                # the repeated row counts once


def test_clip_masks_and_raises(spark, world):
    rows = light.raster_clip(spark, world, area_id=3).collect()
    # Box 3 cuts through cells: whole-cell window kept, centres outside masked.
    assert {(r.px_row, r.px_col) for r in rows} == {(r, c) for r in range(1, 4) for c in range(0, 3)}
    assert any(r.value is None for r in rows)
    with pytest.raises(Exception):
        light.raster_clip(spark, world, area_id=4).collect()


def test_quality_counts(spark, world):
    q = {r.tile_id: r for r in light.raster_quality(spark, world, year=2022).collect()}
    assert q[2022].total == 16 and q[2022].valid == 15


def test_missing_column_is_an_error(spark, tmp_path):
    import pandas as pd
    pd.DataFrame({"fsq_id": ["x"], "latitude": [1.0]}).to_parquet(tmp_path / "p.parquet")
    with pytest.raises(MissingColumnError, match="longitude"):
        read_places(spark, str(tmp_path / "p.parquet"))


def test_unsupported_crs_is_an_error(spark, world):
    with pytest.raises(ValueError):
        places.crs_align(spark, world, target="EPSG:32643")
    r = places.crs_align(spark, world).where("fsq_id = 'a01'").first()
    assert math.isclose(r.x, 6378137.0 * math.radians(10.0))


def test_anomaly_threshold_ties(spark, world):
    rows = layers.anomaly_flags(spark, world).collect()
    t = rows[0].threshold
    assert all((r.luminosity > t) == r.high_luminosity for r in rows)
    at_t = [r for r in rows if r.luminosity == t]
    assert all(not r.high_luminosity for r in at_t)


def test_histogram_counts_sum(spark, world):
    h = analysis.luminosity_histogram(spark, world, source="pixels", bins=7).collect()
    assert len(h) == 7 and sum(r["count"] for r in h) == 15   # 16 cells, only the NaN one dropped


def test_shuffled_scene_lookup_equals_broadcast(spark, world):
    """The large-catalog path (no broadcast, many grid buckets) finds the same
    cells as the small-catalog path."""
    from noctua.operators import raster as R
    from noctua.sources.tables import Tables
    t = Tables(spark, world)
    pts = places.bbox_filter(spark, world, area_id=1)
    sc, small = R.scene_catalog(t.light_tiles, 2023)
    fast = {tuple(r) for r in R.locate(pts, sc, small=True).select("fsq_id", "tile_id", "px_row", "px_col").collect()}
    slow = {tuple(r) for r in R.locate(pts, R.scenes(t.light_tiles, 2023), cell_deg=0.3, small=False)
            .select("fsq_id", "tile_id", "px_row", "px_col").collect()}
    assert fast == slow and len(fast) == pts.count()
    a = {tuple(r) for r in R.pixel_table(t.light_pixels, sc, small=True).collect()}
    b = {tuple(r) for r in R.pixel_table(t.light_pixels, R.scenes(t.light_tiles, 2023), small=False).collect()}
    assert len(a) == 16 and len({k[:3] for k in a}) == 16
    assert {k[:3] for k in a} == {k[:3] for k in b}
