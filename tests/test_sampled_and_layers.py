"""Jobs without a fixed answer: sampled statistics within their error bounds,
approximate quantiles within their rank bound, and map colours."""

import os

import numpy as np
import pytest
from noctua.plans import layers, light
from noctua.plans.inputs import integrated_points


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_approximate_quantiles_within_rank_bound(spark, folder):
    from noctua.operators import raster as R
    from noctua.sources.tables import Tables
    vals = np.sort(np.array([r.value for r in R.scene_pixels(Tables(spark, folder), 2023)
                             .where("value IS NOT NULL").collect()]))
    n = len(vals)
    got = light.raster_stats_approx(spark, folder).first()
    for name, p in (("median", 0.5), ("p10", 0.1), ("p25", 0.25), ("p75", 0.75), ("p90", 0.9),
                    ("p95", 0.95), ("p99", 0.99)):
        ranks = np.nonzero(vals == got[name])[0]
        assert len(ranks) > 0
        assert np.min(np.abs(ranks - p * (n - 1))) <= max(0.001 * n, 0.5)
    assert got["count"] == n and got["max"] == vals[-1]


def test_intensity_colours(spark, folder):
    rows = layers.luminosity_intensity(spark, folder).collect()
    top = max(rows, key=lambda r: r.luminosity)
    assert top.color == "#ff0000" and top.intensity == 1.0
    for r in rows:
        if r.luminosity == 0:
            assert r.color == "#00ff00"
        assert len(r.color) == 7


def test_marker_layer_modes(spark, folder):
    cat = {r.fsq_id: r for r in layers.marker_layer(spark, folder, "category").collect()}
    assert set(r.color for r in cat.values()) <= {"#FF6B6B", "#4ECDC4", "#45B7D1", "#96CEB4", "#FECA57"}
    assert all(r.label.count(" | ") == 2 for r in cat.values())
    an = layers.marker_layer(spark, folder, "anomaly").collect()
    assert set(r.color for r in an) <= {"#28a745", "#ffc107", "#dc3545"}
    with pytest.raises(ValueError):
        layers.marker_layer(spark, folder, "size")


def test_bounded_sample_size(spark, folder):
    a = layers.bounded_sample(spark, folder, n=50, seed=1).collect()
    b = layers.bounded_sample(spark, folder, n=50, seed=1).collect()
    assert len(a) == 50 and {r.fsq_id for r in a} == {r.fsq_id for r in b}
