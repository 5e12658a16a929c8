"""Rasters written as GeoTIFF files come back cell by cell; damaged files are errors."""

import math
import struct

import pytest
from noctua.sources import geotiff
from noctua.sources.geotiff import read_geotiffs, write_geotiffs

GRID = "source string, tile_id long, year int, west double, north double, dx double, dy double, width int, height int, crs string"


@pytest.fixture
def written(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(geotiff, "STRIP_CELLS", 10)  # strips of three rows
    tiles = spark.createDataFrame([("a", 1, 2023, 0.1, 7 / 3, 0.1, 1 / 3, 3, 7, "EPSG:4326"), ("a", 2, 2022, -5e6, 1e6, 463.3, 463.3, 40, 2, "EPSG:3857")], GRID)
    cells = spark.createDataFrame([(1, 0, 0, -0.0), (1, 4, 2, 0.1), (1, 6, 1, -999.0), (1, 5, 0, None), (1, 7, 0, 8.0)],
                                  "tile_id long, px_row int, px_col int, value double")
    for _ in range(2):
        write_geotiffs(cells, tiles, str(tmp_path))
    return tmp_path


def test_every_cell_comes_back(spark, written):
    rows = read_geotiffs(spark, str(written)).collect()
    assert sorted(p.name for p in written.iterdir()) == ["a_1.tif", "a_2.tif"]
    first = {(r.px_row, r.px_col): r.value for r in rows if r.tile_id == 1}
    assert len(rows) == 21 + 80 and len(first) == 21
    assert {k: v for k, v in first.items() if v is not None} == {(0, 0): 0.0, (4, 2): 0.1, (6, 1): -999.0}
    assert math.copysign(1, first[0, 0]) == -1
    assert {tuple(r)[:10] for r in rows} == {("a", 1, 2023, 0.1, 7 / 3, 0.1, 1 / 3, 3, 7, "EPSG:4326"),
                                            ("a", 2, 2022, -5e6, 1e6, 463.3, 463.3, 40, 2, "EPSG:3857")}


@pytest.mark.parametrize("damage", [lambda b: b[:-20], lambda b: b[:12] + bytes([b[12] ^ 1]) + b[13:], lambda b: b[:60], lambda b: b"",
                                    lambda b: b.replace(b'"year": 2023', b'"year": 2028')])
def test_damaged_files_are_errors(spark, written, damage):
    path = written / "a_1.tif"
    path.write_bytes(damage(path.read_bytes()))
    with pytest.raises(Exception, match="damaged"):
        read_geotiffs(spark, str(written)).collect()


def test_files_of_other_programs(spark, tmp_path):
    """A made-up file in the other byte order: plain 16-bit numbers in blocks of 2 x 2."""
    blocks = [struct.pack(">4h", *v) for v in ((1, 2, 4, 5), (3, 0, 6, 0), (7, -1, 0, 0), (9, 0, 0, 0))]
    doubles = struct.pack(">9d", 0.5, 0.5, 0, 0, 0, 0, 10, 20, 0)
    keys, at = struct.pack(">8H", 1, 1, 0, 1, 2048, 0, 1, 4326), 8
    offsets = struct.pack(">4I", *(at + 8 * i for i in range(4)))
    sizes = struct.pack(">4I", 8, 8, 8, 8)
    body = b"".join(blocks) + doubles + keys + offsets + sizes
    start = at + 32
    entries = [(256, 3, 1, 3 << 16), (257, 3, 1, 3 << 16), (258, 3, 1, 16 << 16), (322, 3, 1, 2 << 16), (323, 3, 1, 2 << 16),
               (324, 4, 4, start + 88), (325, 4, 4, start + 104), (339, 3, 1, 2 << 16), (33550, 12, 3, start),
               (33922, 12, 6, start + 24), (34735, 3, 8, start + 72), (42113, 2, 3, int.from_bytes(b"-1\0\0"))]
    directory = struct.pack(">H", len(entries)) + b"".join(struct.pack(">HHII", *e) for e in entries) + bytes(4)
    (tmp_path / "other.tif").write_bytes(b"MM" + struct.pack(">HI", 42, at + len(body)) + body + directory)
    rows = sorted(read_geotiffs(spark, str(tmp_path)).collect(), key=lambda r: (r.px_row, r.px_col))
    assert [r.value for r in rows] == [1, 2, 3, 4, 5, 6, 7, None, 9]
    assert rows[0][:10] == (None, None, None, 10.0, 20.0, 0.5, 0.5, 3, 3, "EPSG:4326")
