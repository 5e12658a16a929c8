"""Statistics from tile summaries against those of all stored cells."""

import numpy as np
import pytest

from noctua.plans.mosaic import light_stats_update
from noctua.sources.tables import Tables


def test_statistics_after_every_arrival(spark, sf0001):
    t = Tables(spark, sf0001)
    tiles = t.mosaic_tiles.toPandas()
    cells = t.mosaic_pixels.toPandas().drop_duplicates(["tile_id", "px_row", "px_col"])
    valid = {r.tile_id: v[~np.isnan(v) & (v != r.nodata)] for r in tiles.itertuples() for v in [cells.value[cells.tile_id == r.tile_id].to_numpy()]}
    stored = {(r.west, r.north): r.tile_id for r in tiles[tiles.year == 2022].itertuples()}
    arrivals = [None, *tiles[tiles.year == 2023].sort_values("tile_id").itertuples()]
    rows = sorted(light_stats_update(spark, sf0001).collect(), key=lambda r: r.step)
    assert len(rows) == len(arrivals)
    for row, tile in zip(rows, arrivals, strict=True):
        if tile:
            stored[tile.west, tile.north] = tile.tile_id
        v = np.sort(np.concatenate([valid[i] for i in stored.values()]))
        n = len(v)
        assert (row.tile_id, row["count"], row.min, row.max) == (tile and tile.tile_id, n, v[0], v[-1])
        assert (row.mean, row.std, row.sum) == pytest.approx((v.mean(), v.std(), v.sum()))
        for name, p in (("median", 0.5), ("p10", 0.1), ("p99", 0.99)):
            low, high = p * (n - 1) - 0.001 * n, p * (n - 1) + 0.001 * n
            assert v[max(0, int(np.floor(low)))] <= row[name] <= v[min(n - 1, int(np.ceil(high)))]
