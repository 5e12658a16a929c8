"""A heat surface: the light of places blended over the pixels of a web map."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE = 256


def map_pixel(lon: str, lat: str, zoom: int):
    """Column and row of a place among the 256 * 2^zoom pixels of the world map."""
    n = TILE << zoom
    y = n * (1 - F.ln(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2)) / math.pi) / 2
    return F.floor(n * (F.col(lon) + 180) / 360).cast("int"), F.floor(y).cast("int")


def fading(radius: float, blur: float) -> np.ndarray:
    """Share of a pixel's light that reaches the pixels around it: all of it up to
    radius - blur, then less and less, and nothing from radius + blur on."""
    reach = math.ceil(radius + blur) - 1
    away = np.arange(-reach, reach + 1)
    distance = np.hypot(away[:, None], away)
    return np.clip((radius + blur - distance) / (2 * blur), 0, 1)


def heat_surface(points: DataFrame, zoom: int = 10, radius: float = 20, blur: float = 15, lon: str = "longitude",
                 lat: str = "latitude", light: str = "luminosity") -> DataFrame:
    """(tile_x, tile_y, x, y, heat) of every map pixel that light reaches.

    Places of one pixel are added up first. Each map tile also gets the lit pixels of its
    neighbours that reach over its border, so tiles are blended independently, and a
    task holds the pixels of one tile however many places they have."""
    share = fading(radius, blur)
    reach = len(share) // 2
    x, y = map_pixel(lon, lat, zoom)
    lit = points.where(F.col(light) > 0).groupBy(x.alias("x"), y.alias("y")).agg(F.sum(light).alias("light")).where("x IS NOT NULL AND y IS NOT NULL")
    tiles = lambda c: F.explode(F.sequence(F.floor((F.col(c) - reach) / TILE), F.floor((F.col(c) + reach) / TILE)).cast("array<int>"))

    def blend(table: pa.Table) -> pa.Table:
        table = table.sort_by([("y", "ascending"), ("x", "ascending")])
        tx, ty = table["tile_x"][0].as_py(), table["tile_y"][0].as_py()
        heat = np.zeros((TILE + 4 * reach,) * 2)  # with room for what reaches over the border
        rows, columns = np.asarray(table["y"]) - ty * TILE + reach, np.asarray(table["x"]) - tx * TILE + reach
        for row, column, value in zip(rows.tolist(), columns.tolist(), np.asarray(table["light"]).tolist(), strict=True):
            heat[row:row + len(share), column:column + len(share)] += value * share
        heat = heat[2 * reach:2 * reach + TILE, 2 * reach:2 * reach + TILE]
        at_y, at_x = np.nonzero(heat)
        same = lambda v: np.full(len(at_x), v, np.int32)
        return pa.table({"tile_x": same(tx), "tile_y": same(ty), "x": (at_x + tx * TILE).astype(np.int32),
                         "y": (at_y + ty * TILE).astype(np.int32), "heat": heat[at_y, at_x]})

    return (lit.withColumn("tile_x", tiles("x")).withColumn("tile_y", tiles("y")).groupBy("tile_x", "tile_y")
            .applyInArrow(blend, "tile_x int, tile_y int, x int, y int, heat double"))
