"""Light rasters as GeoTIFF files, which other GIS programs can open.

Each tile becomes one single-band file of 64-bit numbers. Its rows are cut into strips,
which are packed by many tasks and put together by one, strip after strip. For reading,
a first pass takes only the directory of each file and lists its blocks by their place in
the file. The blocks are then dealt to tasks, so one large file is read by many.

The files need a folder that every executor sees under the same path.
"""

from __future__ import annotations

import json
import os
import struct
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from pathlib import Path
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from noctua.operators.raster import small_side

STRIP_CELLS = 1 << 16
TASK_BYTES = 8 << 20
BIG_FILE = 3_000_000_000  # offsets of 4 bytes end at 4 GB

# Field numbers of the TIFF and GeoTIFF formats.
WIDTH, HEIGHT, BITS, COMPRESSION, PHOTOMETRIC, DESCRIPTION = 256, 257, 258, 259, 262, 270
OFFSETS, SAMPLES, STRIP_ROWS, SIZES, PREDICTOR = 273, 277, 278, 279, 317
BLOCK_WIDTH, BLOCK_HEIGHT, BLOCK_OFFSETS, BLOCK_SIZES, SAMPLE_FORMAT = 322, 323, 324, 325, 339
PIXEL_SCALE, TIE_POINT, GEO_KEYS, NODATA = 33550, 33922, 34735, 42113
MODEL_KEY, RASTER_KEY, GEOGRAPHIC_KEY, PROJECTED_KEY = 1024, 1025, 2048, 3072
# Number of each type of value, by its letter in Python's struct module.
TYPES = {"B": 1, "s": 2, "H": 3, "I": 4, "d": 12, "Q": 16}
LETTERS = {number: letter for letter, number in TYPES.items()}

TILE = ("source string, tile_id long, year int, west double, north double, dx double, dy double, "
        "width int, height int, crs string")
BLOCK = f"{TILE}, nodata double, path string, kind string, packed boolean, top int, left int, rows int, columns int, offset long, bytes long"
CELL = f"{TILE}, px_row int, px_col int, value double"


def local_path(folder: str) -> Path:
    path = folder.removeprefix("file://") if folder.startswith("file://") else folder.removeprefix("file:")
    if "://" in path:
        raise ValueError(f"{folder} is no folder on a shared mount")
    return Path(path)


def _geo_keys(crs: str) -> tuple[int, ...]:
    if not crs.startswith("EPSG:"):
        raise ValueError(f"unknown reference system {crs}")
    code = int(crs.removeprefix("EPSG:"))
    model, key = (2, GEOGRAPHIC_KEY) if 4000 <= code < 5000 else (1, PROJECTED_KEY)
    return (1, 1, 0, 3, MODEL_KEY, 0, 1, model, RASTER_KEY, 0, 1, 1, key, 0, 1, code)


def _checksum(names: dict, fields: dict[int, tuple]) -> int:
    rest = sorted((tag, tuple(values)) for tag, values in fields.items() if tag != DESCRIPTION)
    return zlib.crc32(repr((sorted(names.items()), rest)).encode())


def _directory(fields: dict[int, tuple[str, tuple | bytes]], at: int, big: bool) -> tuple[bytes, int]:
    """The long values followed by the directory, to be written at `at`, and where the directory begins."""
    count, room = ("Q", 8) if big else ("I", 4)
    values, entries = b"", b""
    for tag, (letter, items) in sorted(fields.items()):
        data = items if letter == "s" else struct.pack(f"<{len(items)}{letter}", *items)
        entries += struct.pack(f"<HH{count}", tag, TYPES[letter], len(items))
        if len(data) <= room:
            entries += data.ljust(room, b"\0")
        else:
            entries += struct.pack(f"<{count}", at + len(values))
            values += data + bytes(len(data) % 2)
    return values + struct.pack("<Q" if big else "<H", len(fields)) + entries + bytes(room), at + len(values)


def _write_tile(folder: Path, tile: dict, strips: Iterable[tuple[int, bytes]]) -> str:
    """Write a tile's strips in order, those without cells as NaN. The file gets its name when complete."""
    width, height, rows = tile["width"], tile["height"], tile["strip_rows"]
    big = width * height * 8 > BIG_FILE
    path = folder / f"{tile['source']}_{tile['tile_id']}.tif"
    draft = folder / f".{path.name}-{TaskContext.get().taskAttemptId()}"
    offsets, sizes = [], []
    with open(draft, "wb") as file:
        file.write(struct.pack("<2sHHHQ", b"II", 43, 8, 0, 0) if big else struct.pack("<2sHI", b"II", 42, 0))
        for strip, data in chain(strips, [(-(-height // rows), None)]):
            for missing in range(len(sizes), strip):
                offsets.append(file.tell())
                sizes.append(file.write(zlib.compress(np.full(min(rows, height - missing * rows) * width, np.nan).tobytes())))
            if data is not None:
                offsets.append(file.tell())
                sizes.append(file.write(data))
        file.write(bytes(file.tell() % 2))
        place = "Q" if big else "I"
        fields = {WIDTH: ("I", (width,)), HEIGHT: ("I", (height,)), BITS: ("H", (64,)), COMPRESSION: ("H", (8,)),
                  PHOTOMETRIC: ("H", (1,)), OFFSETS: (place, tuple(offsets)), SAMPLES: ("H", (1,)), STRIP_ROWS: ("I", (rows,)),
                  SIZES: (place, tuple(sizes)), SAMPLE_FORMAT: ("H", (3,)), PIXEL_SCALE: ("d", (tile["dx"], tile["dy"], 0.0)),
                  TIE_POINT: ("d", (0.0, 0.0, 0.0, tile["west"], tile["north"], 0.0)), GEO_KEYS: ("H", _geo_keys(tile["crs"])),
                  NODATA: ("s", b"nan\0")}
        names = {name: tile[name] for name in ("source", "tile_id", "year")}
        check = _checksum(names, {tag: values for tag, (_, values) in fields.items()})
        fields[DESCRIPTION] = "s", json.dumps(names | {"check": check}).encode() + b"\0"
        directory, at = _directory(fields, file.tell(), big)
        file.write(directory)
        file.seek(8 if big else 4)
        file.write(struct.pack(f"<{place}", at))
    os.replace(draft, path)
    return str(path)


def _strip(cells: pa.Table) -> pa.Table:
    """The cells of one strip as compressed numbers, NaN where there is none."""
    one = cells.slice(0, 1).to_pylist()[0]
    top = one["strip"] * one["strip_rows"]
    grid = np.full((min(one["strip_rows"], one["height"] - top), one["width"]), np.nan)
    grid[np.asarray(cells["px_row"]) - top, np.asarray(cells["px_col"])] = cells["value"].to_numpy()
    return pa.table({"tile_id": [one["tile_id"]], "strip": [one["strip"]], "data": [zlib.compress(grid.astype("<f8").tobytes())]})


def write_geotiffs(cells: DataFrame, tiles: DataFrame, folder: str) -> None:
    """Write one file for each tile, named by its source and tile_id.

    `cells` has each cell once (tile_id, px_row, px_col, value); those outside their tile
    are left out, missing and null ones become NaN. `tiles` has the columns source,
    tile_id, year, west, north, dx, dy, width, height and crs. A repeated run or task
    replaces the files by equal ones."""
    target = local_path(folder)
    target.mkdir(parents=True, exist_ok=True)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for _, own in groupby(rows, key=lambda row: row["tile_id"]):
            first = next(own)
            strips = ((row["strip"], row["data"]) for row in chain([first], own) if row["strip"] is not None)
            yield pa.RecordBatch.from_pydict({"path": [_write_tile(target, first, strips)]})

    tiles = tiles.select("source", "tile_id", "year", "west", "north", "dx", "dy", "width", "height", "crs",
                         F.greatest(F.lit(1), F.floor(F.lit(STRIP_CELLS) / F.col("width"))).cast("long").alias("strip_rows"))
    inside = F.col("px_row").between(0, F.col("height") - 1) & F.col("px_col").between(0, F.col("width") - 1)
    strips = (cells.join(small_side(tiles.select("tile_id", "width", "height", "strip_rows")), "tile_id").where(inside)
              .withColumn("strip", F.floor(F.col("px_row") / F.col("strip_rows"))).groupBy("tile_id", "strip")
              .applyInArrow(_strip, "tile_id long, strip long, data binary"))
    (tiles.join(strips, "tile_id", "left").repartition("tile_id").sortWithinPartitions("tile_id", "strip")
     .mapInArrow(write, "path string").write.format("noop").mode("overwrite").save())


def _fields(file: BinaryIO) -> tuple[str, dict[int, tuple | bytes]]:
    """The byte order of a TIFF file and the values of its first directory."""
    order = {b"II": "<", b"MM": ">"}[file.read(2)]

    def get(letters: str) -> tuple:
        return struct.unpack(order + letters, file.read(struct.calcsize(order + letters)))

    count, room, entries = {42: ("I", 4, "H"), 43: ("Q", 8, "Q")}[get("H")[0]]
    if room == 8:
        get("HH")
    file.seek(get(count)[0])
    fields = {}
    for (tag, number, size), data in [(get(f"HH{count}"), file.read(room)) for _ in range(get(entries)[0])]:
        if letter := LETTERS.get(number):
            length = struct.calcsize(f"{order}{size}{letter}")
            if length > room:
                file.seek(struct.unpack(order + count, data)[0])
                data = file.read(length)
            fields[tag] = data[:length] if letter == "s" else struct.unpack(f"{order}{size}{letter}", data[:length])
    return order, fields


def _blocks(path: str) -> Iterator[dict]:
    """Where each block of a file lies, with the tile it belongs to."""
    try:
        with open(local_path(path), "rb") as file:
            order, f = _fields(file)
        text = f.get(DESCRIPTION, b"").rstrip(b"\0")
        names = json.loads(text) if text.startswith(b"{") else {}
        if "check" in names and names.pop("check") != _checksum(names, f):
            raise ValueError("wrong checksum")
        if f.get(SAMPLES, (1,))[0] != 1 or f.get(PREDICTOR, (1,))[0] != 1 or f.get(COMPRESSION, (1,))[0] not in (1, 8):
            raise ValueError("only single bands, plain or deflated, are read")
        (width,), (height,), (dx, dy, _), keys = f[WIDTH], f[HEIGHT], f[PIXEL_SCALE], f[GEO_KEYS]
        column, row, _, x, y, _ = f[TIE_POINT][:6]
        code = next(keys[i + 3] for i in range(4, len(keys), 4) if keys[i] in (GEOGRAPHIC_KEY, PROJECTED_KEY))
        tile = {"source": names.get("source"), "tile_id": names.get("tile_id"), "year": names.get("year"), "west": x - column * dx,
                "north": y + row * dy, "dx": dx, "dy": dy, "width": width, "height": height, "crs": f"EPSG:{code}", "path": path,
                "nodata": float(f[NODATA].rstrip(b"\0 ")) if NODATA in f else None, "packed": f.get(COMPRESSION, (1,))[0] == 8,
                "kind": f"{order}{'uif'[f.get(SAMPLE_FORMAT, (1,))[0] - 1]}{f[BITS][0] // 8}"}
        squares = BLOCK_OFFSETS in f
        columns = f[BLOCK_WIDTH][0] if squares else width
        rows = f[BLOCK_HEIGHT][0] if squares else min(height, f.get(STRIP_ROWS, (height,))[0])
        places = zip(f[BLOCK_OFFSETS if squares else OFFSETS], f[BLOCK_SIZES if squares else SIZES], strict=True)
    except (struct.error, KeyError, ValueError, IndexError, StopIteration) as fault:
        raise ValueError(f"{path} is damaged or of an unknown kind: {fault}") from fault
    in_row = -(-width // columns)
    for i, (offset, size) in enumerate(places):
        top = i // in_row * rows
        yield tile | {"top": top, "left": i % in_row * columns, "rows": rows if squares else min(rows, height - top),
                      "columns": columns, "offset": offset, "bytes": size}


def _cells(block: dict) -> pa.RecordBatch:
    with open(local_path(block["path"]), "rb") as file:
        file.seek(block["offset"])
        data = file.read(block["bytes"])
    try:
        if len(data) < block["bytes"]:
            raise ValueError("the file is cut off")
        data = zlib.decompress(data) if block["packed"] else data
        grid = np.frombuffer(data, block["kind"]).reshape(block["rows"], block["columns"])
    except (zlib.error, ValueError) as fault:
        raise ValueError(f"{block['path']} is damaged: {fault}") from fault
    grid = grid[:block["height"] - block["top"], :block["width"] - block["left"]].astype(np.float64)
    row, column = np.indices(grid.shape, np.int32).reshape(2, -1)
    value = grid.ravel()
    nothing = np.isnan(value) | (value == (np.nan if block["nodata"] is None else block["nodata"]))
    kinds = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "double": pa.float64()}
    same = {name: pa.repeat(pa.scalar(block[name], kinds[kind]), len(value)) for name, kind in (c.split() for c in TILE.split(", "))}
    return pa.RecordBatch.from_pydict(same | {"px_row": row + np.int32(block["top"]), "px_col": column + np.int32(block["left"]),
                                              "value": pa.array(value, mask=nothing)})


def read_geotiffs(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each cell of all .tif files of a folder, with its tile's grid.

    NaN and the value that a file declares as nodata read as null. source, tile_id and
    year are null in files of other programs. A damaged or cut-off file raises."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.tif").load(folder).select("path", "length")
    size = files.agg(F.sum("length")).first()[0] or 0
    for path in local_path(folder).glob("*.tif"):
        if not path.stat().st_size:  # Spark leaves out empty files
            raise ValueError(f"{path} is damaged: it is empty")

    def blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path.as_py() for batch in batches for path in batch.column(0)):
            yield pa.RecordBatch.from_pylist(list(_blocks(path)), schema=layout)

    def cells(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_cells(block) for batch in batches for block in batch.to_pylist())

    kinds = {"string": pa.string(), "long": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_()}
    layout = pa.schema([(name, kinds[kind]) for name, kind in (c.split() for c in BLOCK.split(", "))])
    return (files.select("path").mapInArrow(blocks, BLOCK).repartition(size // TASK_BYTES + 1).mapInArrow(cells, CELL))
