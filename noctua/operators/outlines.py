"""Outlines of groups of points, and the raster cells inside them."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from noctua.functions.columns import grid_lon_lat, grid_xy
from noctua.session import materialize

# Rows of cells that a task looks at together.
BAND = 32
# Ranges of values that cells are counted by before a median is looked up in one of them.
BINS = 256


def hull(points: np.ndarray) -> np.ndarray:
    """Corners of the smallest convex shape around points (x, y), counter-clockwise.

    Points on one line leave their two ends."""
    points = np.unique(points, axis=0)
    if len(points) < 3:
        return points
    sides = []
    for order in (points.tolist(), points[::-1].tolist()):
        side: list = []
        for x, y in order:
            while len(side) > 1 and (side[-1][0] - side[-2][0]) * (y - side[-2][1]) <= (side[-1][1] - side[-2][1]) * (x - side[-2][0]):
                side.pop()
            side.append((x, y))
        sides += side[:-1]
    return np.array(sides)


def outlines(points: DataFrame, group: str, lon: str = "longitude", lat: str = "latitude") -> DataFrame:
    """(group, n, corners): each group's convex outline and number of points.

    Hulls can be merged: each task sends the corners of what it holds of a group, so
    a group of any size is a few rows when it comes together."""
    columns = f"{group} string, n long, corners array<struct<x:double,y:double>>"
    corners = lambda shapes: pa.array([[{"x": x, "y": y} for x, y in s.tolist()] for s in shapes],
                                      pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64())])))

    def partial(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shapes, sizes = defaultdict(lambda: np.zeros((0, 2))), defaultdict(int)
        for batch in batches:
            names = batch[group].dictionary_encode()
            own, xy = np.asarray(names.indices), np.stack([np.asarray(batch[lon]), np.asarray(batch[lat])], axis=1)
            order = np.argsort(own, kind="stable")
            for part in np.split(order, np.flatnonzero(np.diff(own[order])) + 1) if len(order) else []:
                name = names.dictionary[int(own[part[0]])].as_py()
                shapes[name], sizes[name] = hull(np.concatenate([shapes[name], xy[part]])), sizes[name] + len(part)
        yield pa.RecordBatch.from_arrays([pa.array(list(shapes), pa.string()), pa.array(list(sizes.values()), pa.int64()), corners(shapes.values())],
                                         [group, "n", "corners"])

    def merge(table: pa.Table) -> pa.Table:
        points = table["corners"].combine_chunks().flatten()
        shape = hull(np.stack([np.asarray(points.field("x")), np.asarray(points.field("y"))], axis=1))
        return pa.table({group: table[group][:1], "n": [sum(table["n"].to_pylist())], "corners": corners([shape])})

    return points.select(group, lon, lat).mapInArrow(partial, columns).groupBy(group).applyInArrow(merge, columns)


def spans_inside(shapes: DataFrame, scenes: DataFrame, group: str) -> DataFrame:
    """(group, tile_id, px_row, c0, c1): the cells whose centres lie in an outline, as the
    first and last column in each row.

    For every row of cells, the outline's edges give the stretch that lies inside."""
    x, y = (lambda c: F.transform("corners", lambda p: p[c])), F.col
    boxed = shapes.select(group, "corners", F.array_min(x("x")).alias("w"), F.array_max(x("x")).alias("e"),
                          F.array_min(x("y")).alias("s"), F.array_max(x("y")).alias("n")).where("size(corners) > 2")
    (left, bottom), (right, top) = grid_xy("w", "s"), grid_xy("e", "n")
    placed = boxed.crossJoin(F.broadcast(scenes.select("tile_id", "west", "north", "dx", "dy", "width", "height", "crs"))).withColumns({
        "r0": F.greatest(F.floor((y("north") - top) / y("dy")), F.lit(0)), "r1": F.least(F.floor((y("north") - bottom) / y("dy")), y("height") - 1),
        "meets": (right >= y("west")) & (left <= y("west") + y("width") * y("dx"))}).where("meets AND r0 <= r1")
    rows = placed.withColumn("px_row", F.explode(F.sequence("r0", "r1").cast("array<int>")))
    rows = rows.withColumn("at", grid_lon_lat(y("west"), y("north") - (y("px_row") + 0.5) * y("dy"))[1])
    following = F.concat(F.slice("corners", 2, F.size("corners") - 1), F.slice("corners", 1, 1))
    crossed = F.filter(F.zip_with("corners", following, lambda a, b: F.when(
        (F.least(a["y"], b["y"]) <= y("at")) & (y("at") <= F.greatest(a["y"], b["y"])) & (a["y"] != b["y"]),
        a["x"] + (y("at") - a["y"]) / (b["y"] - a["y"]) * (b["x"] - a["x"]))), lambda c: c.isNotNull())
    ends = rows.withColumn("crossed", crossed).where("size(crossed) > 0").withColumns({"from": F.array_min("crossed"), "to": F.array_max("crossed")})
    column = lambda lon: (grid_xy(lon, "at")[0] - y("west")) / y("dx") - 0.5
    return ends.withColumns({"c0": F.greatest(F.ceil(column("from")), F.lit(0)), "c1": F.least(F.floor(column("to")), y("width") - 1)}).where("c0 <= c1").select(group, "tile_id", "px_row", F.col("c0").cast("int").alias("c0"), F.col("c1").cast("int").alias("c1"))


def cell_statistics(spans: DataFrame, cells: DataFrame, group: str) -> DataFrame:
    """(group, n_cells, n_valid, mean, median, total) of the cells in each group's spans.

    `cells` has (tile_id, px_row, px_col, value), each cell once; cells that it lacks or
    that are NULL are not valid. Groups may overlap. Bands of rows are laid out as
    arrays and counted by ranges of values, so no row is made for a cell of a group. Only
    the values of the range that holds a group's median are listed, with their numbers."""
    edges = cells.agg(F.percentile_approx("value", [i / BINS for i in range(1, BINS)], 10_000)).first()[0]
    edges = np.unique(np.array(edges or [], float))

    def groups(spans: pa.Table, cells: pa.Table) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each group its first span's place in the table, and the range numbers (from 1, or 0 if not
        valid) and values of its cells."""
        if not len(spans):
            return
        row, c0, c1 = (np.asarray(spans[c]) for c in ("px_row", "c0", "c1"))
        first, left = row.min(), c0.min()
        values = np.full((row.max() - first + 1, c1.max() - left + 1), np.nan)
        y, x = np.asarray(cells["px_row"]) - first, np.asarray(cells["px_col"]) - left
        held = (y >= 0) & (y < values.shape[0]) & (x >= 0) & (x < values.shape[1])
        values[y[held], x[held]] = cells["value"].to_numpy()[held]
        ranges = np.where(np.isnan(values), 0, np.searchsorted(edges, values, side="right") + 1)
        own = np.asarray(spans[group].combine_chunks().dictionary_encode().indices)
        order = np.argsort(own, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(own[order])) + 1):
            cut = [(row[i] - first, slice(c0[i] - left, c1[i] - left + 1)) for i in part]
            yield int(part[0]), np.concatenate([ranges[c] for c in cut]), np.concatenate([values[c] for c in cut])

    def per_band(spans: DataFrame, task, columns: str) -> DataFrame:
        band = F.floor(F.col("px_row") / BAND).alias("band")
        return (spans.select("*", band).groupBy("tile_id", "band")
                .cogroup(cells.select("*", band).groupBy("tile_id", "band")).applyInArrow(task, f"{group} string, {columns}"))

    def table(spans: pa.Table, found: list, names: tuple) -> pa.Table:
        """Rows of arrays, each with the place of its group in the spans."""
        at = np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int64)
        kinds = (np.int64, np.int64, np.float64) if len(names) == 3 else (np.float64, np.int64)
        arrays = [np.concatenate([np.zeros(0), *(f[k] for f in found)]).astype(kind) for k, kind in enumerate(kinds, 1)]
        return pa.table([spans[group].take(pa.array(at)), *map(pa.array, arrays)], [group, *names])

    def count(spans: pa.Table, cells: pa.Table) -> pa.Table:
        found = []
        for at, ranges, values in groups(spans, cells):
            n = np.bincount(ranges)
            total = np.bincount(ranges, np.where(ranges > 0, values, 0.0))
            some = np.flatnonzero(n)
            found.append((at, some, n[some], total[some]))
        return table(spans, found, ("range", "n", "total"))

    def listed(spans: pa.Table, cells: pa.Table) -> pa.Table:
        low, high, found = np.asarray(spans["low"]), np.asarray(spans["high"]), []
        for at, ranges, values in groups(spans, cells):
            found.append((at, *np.unique(values[(ranges == low[at]) | (ranges == high[at])], return_counts=True)))
        return table(spans, found, ("value", "n"))

    counts = materialize(per_band(spans, count, "range long, n long, total double").groupBy(group, "range").agg(
        F.sum("n").alias("n"), F.sum("total").alias("total")), "cell_counts")
    valid = F.col("range") > 0
    totals = counts.groupBy(group).agg(F.sum("n").alias("n_cells"), F.coalesce(F.sum(F.when(valid, F.col("n"))), F.lit(0)).alias("n_valid"),
                                       F.sum(F.when(valid, F.col("total"))).alias("total"))
    # The median is the mean of the values at these two ranks, from 0.
    ranks = totals.where("n_valid > 0").select(group, F.floor((F.col("n_valid") - 1) / 2).alias("k0"), F.floor(F.col("n_valid") / 2).alias("k1"))
    upto = lambda order: Window.partitionBy(group).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = (counts.where(valid).withColumn("end", F.sum("n").over(upto("range"))).join(ranks, group)
              .where((F.col("end") > F.col("k0")) & (F.col("end") - F.col("n") <= F.col("k1"))).groupBy(group, "k0", "k1")
              .agg(F.min("range").alias("low"), F.max("range").alias("high"), F.min(F.col("end") - F.col("n")).alias("before")))
    middle = materialize(middle, "median_ranges")
    values = per_band(spans.join(middle.select(group, "low", "high"), group), listed, "value double, n long")
    run = (values.groupBy(group, "value").agg(F.sum("n").alias("n")).withColumn("end", F.sum("n").over(upto("value")))
           .join(middle, group).withColumn("end", F.col("end") + F.col("before")))
    at = lambda k: F.min(F.when(F.col("end") > F.col(k), F.col("value")))
    medians = run.groupBy(group).agg(((at("k0") + at("k1")) / 2).alias("median"))
    return totals.join(medians, group, "left").select(
        group, "n_cells", "n_valid", F.try_divide("total", "n_valid").alias("mean"), "median", "total")
